"""Near-duplicate embeddings by an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells. A vector visits the cells
nearest to it in order of the summed distances of both halves (multi-sequence traversal), as many as
needed to reach the wanted recall for neighbours at the similarity threshold. It is then compared
exactly with the vectors there. Equal vectors are compared once. Crowded cells are cut into blocks that
meet in tasks of their own, and a task returns sums and a spanning forest, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import map_arrow, written
from parcelspark.operators.components import components

#: Vectors that the codebooks and the number of visited cells are learned from.
SAMPLE_VECTORS = 4096
RECALL = 0.99
#: Vectors to a cell of the grid, roughly, and rows of one cell that meet in a task.
CELL_VECTORS, BLOCK_ROWS = 2000, 1000
MOST_CENTRES = 256


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (half**2).sum(axis=1)[:, None] - 2 * half @ centres.T + (centres**2).sum(axis=1)


class MultiIndex:
    """Codebooks of both halves, and how many cells a vector visits."""

    def __init__(self, sample: np.ndarray, centres: int, cosine: float) -> None:
        sample, random = _unit(sample), np.random.default_rng(5)
        self.cut, centres = sample.shape[1] // 2, min(centres, len(sample))
        # Vectors that shaped the codebooks lie closer to their centres than others, so a part is kept to measure with.
        fit = sample[: max(centres, len(sample) // 2)]
        self.books = [self._means(half, centres, random) for half in (fit[:, : self.cut], fit[:, self.cut :])]
        self.visits = self.cells = centres * centres
        asked = sample[len(fit) :] if len(sample) > len(fit) else sample
        cells = self.nearest(asked)
        places = [np.argmax(cells == self.nearest(near, 1), axis=1) for near in self._partners(asked, cosine, random)]
        self.visits = max(int(np.quantile(place, RECALL, method="higher")) for place in places) + 1

    @staticmethod
    def _partners(vectors: np.ndarray, cosine: float, random: np.random.Generator) -> list[np.ndarray]:
        """For each vector, partners at exactly the threshold: towards the most similar other vector, towards any other, and anywhere.

        Real neighbours differ where the data vary, which moves them over more cells than a random direction does.
        """
        alike = vectors @ vectors.T
        alike[alike > 1 - 1e-6] = -1
        found = []
        for other in (vectors[alike.argmax(axis=1)], np.roll(vectors, 1, axis=0), random.normal(size=vectors.shape)):
            away = other - (other * vectors).sum(axis=1, keepdims=True) * vectors
            found.append(cosine * vectors + np.sqrt(1 - cosine**2) * _unit(away + 1e-12))
        return found

    @staticmethod
    def _means(half: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
        centres = half[random.choice(len(half), count, replace=False)]
        for _ in range(10):
            own = _distances(half, centres).argmin(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, own, half)
            held = np.bincount(own, minlength=count)[:, None]
            centres = np.where(held > 0, sums / np.maximum(held, 1), centres)
        return centres

    def nearest(self, vectors: np.ndarray, visits: int | None = None) -> np.ndarray:
        """The nearest cells of unit vectors, nearest first.

        The cell of the r-th and s-th nearest centres has at least r * s cells no farther than itself,
        so only ranks with r * s <= visits are looked at.
        """
        visits = min(visits or self.visits, self.cells)
        left, right = (_distances(h, b) for h, b in zip((vectors[:, : self.cut], vectors[:, self.cut :]), self.books, strict=True))
        by_left, by_right = left.argsort(axis=1), right.argsort(axis=1)
        count = left.shape[1]
        r, s = (x.ravel() for x in np.indices((count, count)))
        r, s = r[(r + 1) * (s + 1) <= visits], s[(r + 1) * (s + 1) <= visits]
        total = np.take_along_axis(left, by_left, 1)[:, r] + np.take_along_axis(right, by_right, 1)[:, s]
        order = total.argsort(axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(by_left, r[order], 1) * count + np.take_along_axis(by_right, s[order], 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _places(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Every vector in its own cell, and in the cells of higher number that it visits."""
    shared = nodes.sparkSession.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                cells = shared.value.nearest(_unit(_matrix(part.column("vector"))))
                row, visit = np.nonzero((cells > cells[:, :1]) | (np.arange(cells.shape[1]) == 0))
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(cells[row, visit]), pa.array(visit == 0)], names=[*taken.schema.names, "cell", "home"]
                )

    return map_arrow(nodes, place, "node long, label string, copies long, vector array<float>, cell long, home boolean")


def _compare(group: pa.Table, cosine: float) -> pa.Table:
    """Links between the targets and the queries of one task: (node, links, via)."""
    node, copies, home = (group.column(c).to_numpy() for c in ("node", "copies", "home"))
    target = group.column("target").to_numpy()
    unit = _unit(_matrix(group.column("vector").combine_chunks()))
    t, q = np.flatnonzero(target), np.flatnonzero(~target)
    linked = (unit[t] @ unit[q].T >= cosine) & (node[t][:, None] != node[q])
    links = np.zeros(len(node), dtype=np.int64)
    links[q] = copies[t] @ linked
    links[t] = (linked & ~home[q]) @ copies[q]
    via_t, via_q, far = node[t], node[q], np.iinfo(np.int64).max
    while linked.any():
        new_q = np.minimum(via_q, np.where(linked, via_t[:, None], far).min(axis=0))
        new_t = np.minimum(via_t, np.where(linked, new_q, far).min(axis=1))
        if (new_q == via_q).all() and (new_t == via_t).all():
            break
        via_t, via_q = new_t, new_q
    via = np.empty(len(node), dtype=np.int64)
    via[t], via[q] = via_t, via_q
    some = np.zeros(len(node), dtype=bool)
    some[t], some[q] = linked.any(axis=1), linked.any(axis=0)
    return pa.table({"node": node[some], "links": links[some], "via": via[some]})


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, NaN or infinite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def similar_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Per row of `vectors` (vec_id, embedding, label): n_links, component_id and whether it is kept.

    Vectors of one label link from a cosine of `cosine` on, in double precision; no pair below it
    links. component_id is the smallest vec_id reachable by links, and that vector is kept. A null
    label, a null, empty or zero vector and one with a null or non-finite component link with nothing.
    Vectors of different lengths never link. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<float>").alias("vector"))
    usable = _usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    same = F.when(usable, F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64(F.lit(1), "vector", "label").alias("b")))
    rows = written(rows.withColumn("same", same), "vectors")
    nodes = written(
        rows.where("same is not null").groupBy("same").agg(
            F.min("vec_id").alias("node"), F.first("label").alias("label"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")
        ).withColumn("size", F.size("vector")),
        "distinct-vectors",
    )
    found = None
    for size, count in sorted(tuple(r) for r in nodes.groupBy("size").count().collect()):
        part = nodes.where(F.col("size") == size).select("node", "label", "copies", "vector")
        sample = part.select("node", "vector").orderBy(F.xxhash64("node")).limit(SAMPLE_VECTORS).toArrow()
        centres = min(MOST_CENTRES, max(2, round((count / CELL_VECTORS) ** 0.5)))
        places = written(_places(part, MultiIndex(_matrix(sample.column("vector").combine_chunks()), centres, cosine)), "cells")
        crowds = places.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
        placed = places.join(crowds, ["label", "cell"]).withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        targets = placed.where("home").withColumn("other", every).withColumnsRenamed({"own": "i", "other": "j"}).withColumn("target", F.lit(True))
        queries = placed.withColumn("other", every).withColumnsRenamed({"own": "j", "other": "i"}).withColumn("target", F.lit(False))
        links = targets.unionByName(queries).groupBy("label", "cell", "i", "j").applyInArrow(
            lambda group: _compare(group, cosine), "node long, links long, via long"
        )
        found = links if found is None else found.unionByName(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = written(found, "vector-links")
    sums = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found, "node", "via").select("node", "component")
    nodes = nodes.select("same", "node", "copies").join(sums, "node", "left").join(groups, "node", "left").select(
        F.col("same").alias("_same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(nodes, F.col("same") == F.col("_same"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
