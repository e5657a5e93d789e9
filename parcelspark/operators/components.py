"""Connected components of permits that list a common parcel.

The permit-parcel relation is bipartite. Linking every pair of permits of one parcel would be
quadratic for a parcel that a third of all permits list, so labels travel through the parcels
instead: each round a parcel takes the smallest label among its permits and each permit the smallest
label among its parcels, followed by a pointer-jumping step (a permit adopts the label of the permit
its label names). It also tells its new label to the permit that its old label named, so groups join
whole and a long chain takes few rounds (Shiloach and Vishkin, 1982). All steps are aggregations with
map-side combining, so a hot parcel costs one partial minimum per partition. Rounds repeat until no label changes; the edges and each round's
labels are written, so neither is computed again. (A checkpoint would not do: it keeps the size that
the optimizer estimated for its plan, a product over all joins so far, whose digits triple each round
until they fill the driver.) Labels are merged by sorting, never broadcast, so the driver holds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.session import written


def components(edges: DataFrame, node: str = "permit_id", via: str = "parcel_ref") -> DataFrame:
    """(node, component, size): component = smallest node id of the group, size = its node count."""
    edges = written(edges.select(node, via).dropDuplicates(), "component-edges")
    labels = written(edges.select(node).distinct().withColumn("label", F.col(node)), "component-labels")
    while True:
        via_min = edges.join(labels.hint("merge"), node).groupBy(via).agg(F.min("label").alias("_m"))
        proposed = edges.join(via_min.hint("merge"), via).groupBy(node).agg(F.min("_m").alias("_p"))
        jumped = (
            proposed.join(labels.select(F.col(node).alias("_p"), F.col("label").alias("_pl")).hint("merge"), "_p", "left")
            .select(node, F.least(F.col("_p"), F.coalesce(F.col("_pl"), F.col("_p"))).alias("_new"))
        )
        new = F.coalesce(F.col("_new"), F.col("label"))
        unknown = F.lit(None).cast(labels.schema["label"].dataType)
        own = F.struct(F.col(node), new.alias("_to"), F.col("label").alias("_was"))
        named = F.struct(F.col("label").alias(node), new.alias("_to"), unknown.alias("_was"))
        told = labels.join(jumped.hint("merge"), node, "left").select(F.inline(F.array(own, named)))
        nxt = told.groupBy(node).agg(F.min("_to").alias("label"), F.max("_was").alias("_was"))
        nxt = written(nxt.select(node, "label", (F.col("label") < F.col("_was")).alias("_changed")), "component-labels")
        changed = nxt.where("_changed").limit(1).count()
        labels = nxt.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes.hint("merge"), "label").select(node, F.col("label").alias("component"), "size")
