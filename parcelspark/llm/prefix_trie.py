"""The prefix trie of conversations: which openings they share, and what computing each one once would save.

A conversation is a path of turns, each a hash of 16 bytes. Paths are dealt to shards by ranges between
splitters from a sample, and sorted there, so all members of a node are neighbours. Only nodes on a
splitter's path can have members in two shards. These form the skeleton: it is broadcast as the splitters
themselves, and its nodes are added up from the shards' partial figures. Every other node is finished by
one scan over its shard. Equal paths are dealt by conversation id, so one that a third of all
conversations share is spread over many shards too.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import map_arrow, written

#: Sampled conversations for each shard; the splitters are chosen among them.
SAMPLE_PER_SHARD = 20
#: Ids in one piece of a skeleton node's member list.
PIECE_IDS = 10_000
#: Bytes of a turn's hash.
STEP = 16

FIGURES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_PARTS = f"{FIGURES}, node string, parent string, size long, shard long, piece long, ids string"
_NAMES = [c.split()[0] for c in _PARTS.split(", ")]
_TYPES = [pa.string() if c.endswith("string") else pa.int64() for c in _PARTS.split(", ")]
_ROOT = hashlib.md5(b"").hexdigest()


def gather_turns(rows: DataFrame) -> DataFrame:
    """`conv_id` and `turns`, its turns in order as structs of hash and bytes of text, for `rows` (conv_id, turn, role, text).

    Null turns come first; turns of one number are put in the order of their hashes. A null role or text is
    an empty one. Rows without conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat_ws(":", F.length(role), role, text)).alias("hash"), F.octet_length(text).cast("long").alias("size"))
    turns = rows.where("conv_id IS NOT NULL").select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["hash"].alias("hash"), t["size"].alias("size"))).alias("turns"))


class _Node:
    """An open node of the scan; `shared` says whether other shards may have members of it."""

    __slots__ = ("children", "ends", "held", "id", "leaves", "low", "high", "members", "pieces", "saved", "shared", "size", "smallest", "waiting")

    def __init__(self, size: int, low: bool, high: bool, name: str):
        self.size, self.low, self.high, self.shared, self.id = size, low, high, low or high, name
        self.members = self.children = self.leaves = self.saved = self.pieces = 0
        self.smallest = None
        self.ends = None
        self.held: list[int] = []
        self.waiting: list[list] = []


class _Scan:
    """Builds the nodes of one shard from its sorted paths. Finished rows gather in `out`."""

    def __init__(self, shard: int, low: bytes, high: bytes):
        self.shard, self.low, self.high = shard, low, high
        self.out: list[list] = []
        self.path = b""
        self.open = [_Node(0, True, True, _ROOT)]

    def add(self, path: bytes, conv_id: int, sizes: list[int]) -> None:
        depth, same = len(path) // STEP, 0
        limit = min(depth, len(self.path) // STEP)
        while same < limit and path[same * STEP : same * STEP + STEP] == self.path[same * STEP : same * STEP + STEP]:
            same += 1
        self._close(same)
        for d in range(same, depth):
            step, above = path[d * STEP : d * STEP + STEP], self.open[-1]
            low = above.low and self.low[d * STEP : d * STEP + STEP] == step
            high = above.high and self.high[d * STEP : d * STEP + STEP] == step
            name = hashlib.md5(above.id.encode() + step).hexdigest() if low or high else ""
            self.open.append(_Node(sizes[d], low, high, name))
        self.path = path
        node = self.open[-1]
        node.members += 1
        node.smallest = conv_id if node.smallest is None else min(node.smallest, conv_id)
        if node.shared:
            node.held.append(conv_id)
            if len(node.held) == PIECE_IDS:
                self._piece(node)
        elif node.ends is None:
            node.ends = hashlib.sha256(b"%d" % conv_id)
        else:
            node.ends.update(b",%d" % conv_id)

    def finish(self) -> None:
        self._close(0)
        self._shared(self.open[0], 0, None)

    def _piece(self, node: _Node) -> None:
        ids = ",".join(map(str, node.held))
        self.out.append([*[None] * 8, node.id, None, None, self.shard, node.pieces, ids])
        node.pieces += 1
        node.held = []

    def _shared(self, node: _Node, depth: int, parent: str | None) -> None:
        if node.held:
            self._piece(node)
        self.out.append([
            node.smallest, depth, None, node.members, node.children, node.leaves, node.saved, None, node.id, parent, node.size, self.shard, None, None,
        ])

    def _close(self, depth: int) -> None:
        while len(self.open) > depth + 1:
            node, above = self.open.pop(), self.open[-1]
            above.members += node.members
            above.smallest = node.smallest if above.smallest is None else min(above.smallest, node.smallest)
            if node.shared:
                self._shared(node, len(self.open), above.id)
                continue
            for row in node.waiting:
                row[2] = node.smallest
            self.out += node.waiting
            leaves, saved = node.leaves + (not node.children), node.saved + (node.members - 1) * node.size
            above.children += 1
            above.leaves += leaves
            above.saved += saved
            ends = (node.ends or hashlib.sha256()).hexdigest()
            row = [node.smallest, len(self.open), None, node.members, node.children, leaves, saved, ends, *[None] * 6]
            if above.shared:
                row[9] = above.id
                self.out.append(row)
            else:
                above.waiting.append(row)


def _batch(rows: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], names=_NAMES)


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """At most `shards` - 1 (path, conv_id) pairs that part the conversations into shares of about the same size."""
    sample = paths.orderBy(F.xxhash64("conv_id"), "conv_id").limit(shards * SAMPLE_PER_SHARD).select("path", "conv_id").collect()
    ordered = sorted({(bytes(r["path"]), r["conv_id"]) for r in sample})
    step = max(1, -(-len(ordered) // shards))
    return ordered[step::step]


def _scanned(paths: DataFrame, shards: int) -> DataFrame:
    """Finished nodes, partial figures of skeleton nodes, and pieces of their member lists."""
    splitters = paths.sparkSession.sparkContext.broadcast(_splitters(paths, shards))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
            places = pa.array([bisect_right(splitters.value, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, places], names=[*batch.schema.names, "shard"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = [b"", *[path for path, _ in splitters.value], b""]
        running = None
        for batch in batches:
            for path, conv_id, sizes, shard in zip(*[batch.column(c).to_pylist() for c in ("path", "conv_id", "sizes", "shard")], strict=True):
                if running is None or running.shard != shard:
                    if running:
                        running.finish()
                        yield _batch(running.out)
                    running = _Scan(shard, edges[shard], edges[shard + 1])
                running.add(path, conv_id, sizes)
                if len(running.out) >= 10_000:
                    yield _batch(running.out)
                    running.out = []
        if running:
            running.finish()
            yield _batch(running.out)

    dealt = map_arrow(paths, deal, "conv_id long, path binary, sizes array<long>, shard int")
    placed = dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "path", "conv_id")
    return written(map_arrow(placed, scan, _PARTS), "trie-parts")


def _ends(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each skeleton node's own members, read piece by piece in order."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if name == node:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    done.append((node, running.hexdigest()))
                node, running = name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], names=["node", "ends_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])

    ordered = pieces.select("node", "shard", "piece", "ids").repartition("node").sortWithinPartitions("node", "shard", "piece")
    return map_arrow(ordered, digest, "node string, ends_sha256 string")


def _skeleton(parts: DataFrame) -> DataFrame:
    """The skeleton nodes with all their figures, and `node`, their name.

    The shards' figures are added up by Spark. What is left has a row for each turn on a splitter's path, and
    its subtree sums are taken from the leaves up.
    """
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    reduced = parts.where("node IS NOT NULL AND ids IS NULL").groupBy("node", "parent", "depth", "size").agg(F.min("conv_id").alias("conv_id"), *sums)
    nodes = {r["node"]: r.asDict() for r in reduced.collect()}
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        above = nodes.get(node["parent"])
        node["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    names = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    schema = "node string, " + ", ".join(f"{c} long" for c in names[1:])
    rows = parts.sparkSession.createDataFrame([[n[c] for c in names] for n in nodes.values()], schema)
    ends = rows.join(_ends(parts.where("ids IS NOT NULL")), "node", "left")
    return written(ends.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))), "trie-skeleton")


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """One row for each distinct opening of `conversations` (conv_id, turns as `gather_turns` gives them).

    A node of depth d stands for the same first d turns; its members are the conversations that begin with
    them, and `conv_id` is the smallest. `parent_conv_id` is its parent's conv_id, null for the root.
    `n_convs` counts members, `n_children` children, `n_leaves` the childless nodes of its subtree.
    `saved_tokens` adds up, over the subtree, the bytes of each node's last text times its members but one.
    `ends_sha256` is the hash of the ids that end here, ascending and joined by commas. A conversation
    without turns (empty or null) belongs to the root alone; no conversations give no nodes.
    """
    shards = shards or int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = F.coalesce("turns", F.array().cast("array<struct<hash:string,size:bigint>>"))
    paths = conversations.select("conv_id", turns.alias("turns")).select(
        "conv_id", F.unhex(F.array_join(F.col("turns.hash"), "")).alias("path"), F.col("turns.size").alias("sizes")
    )
    parts = _scanned(written(paths, "conversation-paths"), shards)
    skeleton = _skeleton(parts)
    names = [c.split()[0] for c in FIGURES.split(", ")]
    finished = parts.where("node IS NULL")
    # The skeleton has at most one row for each turn of one splitter a shard, whatever the number of conversations.
    above = F.broadcast(skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above")))
    joined = finished.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    return joined.select(*names).unionByName(skeleton.select(*names))
