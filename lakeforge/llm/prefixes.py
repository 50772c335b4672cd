"""The prefix trie of a set of conversations: which openings they share, and what sharing them saves.

Each node is a distinct sequence of first turns.  Conversations are written as paths of turn
digests, equal ones folded into one path with a weight, and dealt to shards by ranges of paths.  A
node can reach beyond its shard only if it begins a splitter between two shards.  These nodes are
the skeleton; a shard finishes all others by itself in one pass over its sorted paths.  The parts of
each skeleton node are added up across shards, and its totals follow from those of its children.

A conversation's digests (32 characters a turn) meet in one task, so do the paths of a shard.
Null roles and texts count as empty.  Turns sort by their place, null first, then role and text
digest; repeated rows are turns of their own.  No conversations give no nodes."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.shared import kept

STEP = 32  # characters of a path for each turn
SHARD_TURNS = 200_000  # turns of the paths in a shard, on average
SAMPLE = 50  # paths looked at for each splitter
NOBODY = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None, conv: str, place: str, role: str, text: str) -> DataFrame:
    """(conv, path, words) of each conversation; those named in ``conversations`` may have no turns."""
    said, by = (F.coalesce(F.col(c), F.lit("")) for c in (text, role))
    digest = F.substring(F.sha2(F.concat(F.length(by).cast("string"), F.lit(":"), by, said), 256), 1, STEP)
    words = F.regexp_count(said, F.lit(r"[^\x20\x09-\x0D]+"))
    rows = turns.select(F.col(conv).alias("conv"), F.struct(F.col(place).alias("place"), by.alias("role"), digest.alias("digest"), words.alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col(conv).alias("conv"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    steps = rows.groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return steps.select("conv", F.array_join("turns.digest", "").alias("path"), F.col("turns.words").alias("words"))


def fold_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by path and conversation, folded into one for each path, however many share it."""
    path, row, digest = None, None, hashlib.sha256()
    names = ["path", "words", "members", "least", "ends"]
    kinds = [pa.string(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
    write = lambda rows: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
    for batch in batches:
        done = []
        for i, (own, conv) in enumerate(zip(batch["path"].to_pylist(), batch["conv"].to_pylist())):
            if own != path:
                if row:
                    done.append((*row, digest.hexdigest()))
                path, row, digest = own, [own, batch["words"][i].as_py(), 0, None], hashlib.sha256()
            digest.update(f"{',' if row[2] else ''}{conv}".encode())
            row[2] += 1
            row[3] = conv if row[3] is None else row[3]
        if done:
            yield write(done)
    if row:
        yield write([(*row, digest.hexdigest())])


def shared_steps(a: str, b: str) -> int:
    """How many first turns two paths share."""
    at, end = 0, min(len(a), len(b))
    while at < end and a[at : at + STEP] == b[at : at + STEP]:
        at += STEP
    return at // STEP


@dataclass
class Node:
    """Sums over what is known of a node's subtree; ``name`` is set for nodes of the skeleton."""

    depth: int
    words: int
    name: str | None = None
    parent: str | None = None
    members: int = 0
    least: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    below: list[Node] = field(default_factory=list)  # finished children, until the least member is known

    def take(self, members: int, least: int | None) -> None:
        self.members += members
        self.least = least if self.least is None else self.least if least is None else min(self.least, least)

    def finish(self) -> None:
        """Count the node itself, when all its children are in."""
        self.leaves += self.children == 0
        self.saved += (self.members - 1) * self.words

    def adopt(self, child: Node) -> None:
        self.take(child.members, child.least)
        self.children += 1
        self.leaves += child.leaves
        self.saved += child.saved


FIELDS = ("depth", "words", "members", "least", "children", "leaves", "saved", "ends", "name", "parent")
NODES = "depth int, words long, members long, least long, children long, leaves long, saved long, ends string, name string, parent string, parent_least long"


def shard_nodes(paths: list[tuple[str, list[int], int, int, str]], low: str, high: str) -> Iterator[tuple]:
    """Rows of ``NODES`` for one shard's paths (path, words, members, least, ends), which lie between two splitters.

    Nodes that begin a splitter are parts with a name; the children of such nodes carry that name
    as their parent, as its least member is not known yet."""
    row = lambda node, parent_least=None: (*(getattr(node, f) for f in FIELDS), parent_least)
    root = Node(0, 0, name="")
    stack, last = [root], ""

    def close() -> Iterator[tuple]:
        node = stack.pop()
        if node.name is None:
            node.finish()
            stack[-1].adopt(node)
            stack[-1].below.append(node)
            node.parent = stack[-1].name
        else:
            yield row(node)
        for child in node.below:
            yield row(child, None if node.name is not None else node.least)
        node.below = []

    for path, words, members, least, ends in sorted(paths):
        while len(stack) - 1 > shared_steps(last, path):
            yield from close()
        named = max(shared_steps(path, low), shared_steps(path, high))
        for depth in range(len(stack), len(path) // STEP + 1):
            node = Node(depth, words[depth - 1])
            if depth <= named:
                node.parent = stack[-1].name
                node.name = hashlib.sha256((node.parent + path[(depth - 1) * STEP : depth * STEP]).encode()).hexdigest()[:STEP]
            stack.append(node)
        stack[-1].take(members, least)
        stack[-1].ends = ends
        last = path
    while stack:
        yield from close()


def joined_skeleton(spark: SparkSession, parts: DataFrame) -> DataFrame:
    """The skeleton's nodes with their totals.  There are at most as many as turns in the splitters."""
    sums = [F.sum(c).alias(c) for c in ("members", "children", "leaves", "saved")]
    same = [F.max(c).alias(c) for c in ("depth", "words", "ends", "parent")]
    rows = parts.groupBy("name").agg(*sums, *same, F.min("least").alias("least")).collect()
    nodes = {r.name: Node(**r.asDict()) for r in sorted(rows, key=lambda r: -r.depth)}
    for node in nodes.values():  # the deepest first
        node.finish()
        if node.depth:
            nodes[node.parent].adopt(node)
    return spark.createDataFrame([(*(getattr(n, f) for f in FIELDS), nodes[n.parent].least if n.depth else None) for n in nodes.values()], NODES)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", place_col: str = "turn", role_col: str = "role",
                text_col: str = "text", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each node: depth (0 for the root), least (smallest conversation that starts with
    it), parent_least (that of its parent), members, children, leaves (childless nodes in its
    subtree), saved (words that need not be repeated in its subtree, as all members share them) and
    ends (SHA-256 of the sorted, comma-joined ids of the conversations that end there).

    ``conversations`` names conversations that count even if they have no turns."""
    spark = turns.sparkSession
    paths = conversation_paths(turns, conversations, conv_col, place_col, role_col, text_col)
    sorted_paths = paths.repartition("path").sortWithinPartitions("path", "conv")
    paths = kept(sorted_paths.mapInArrow(fold_equal, "path string, words array<int>, members long, least long, ends string"), "conversation-paths")
    size = paths.agg(F.count("*").alias("paths"), F.coalesce(F.sum(F.size("words") + 1), F.lit(0)).alias("turns")).first()
    shards = max(1, -(-size.turns // shard_turns))
    splitters = []
    if shards > 1:
        share = min(1.0, SAMPLE * shards / size.paths)
        sample = sorted(r.path for r in paths.where(F.pmod(F.xxhash64("path"), F.lit(1_000_000)) < int(1_000_000 * share) + 1).select("path").collect())
        splitters = sorted({sample[i * len(sample) // shards] for i in range(1, shards)} if sample else ())
    shared = spark.sparkContext.broadcast(["", *splitters, ""])

    @F.arrow_udf("int")
    def shard_of(paths: pa.Array) -> pa.Array:
        return pa.array([bisect_right(shared.value, p, 1, len(shared.value) - 1) - 1 for p in paths.to_pylist()], pa.int32())

    kinds = [pa.int32(), *[pa.int64()] * 6, *[pa.string()] * 3, pa.int64()]

    def grow(shard: pa.Table) -> pa.Table:
        k = shard["shard"][0].as_py()
        rows = zip(*(shard[c].to_pylist() for c in ("path", "words", "members", "least", "ends")))
        found = zip(*shard_nodes(list(rows), shared.value[k], shared.value[k + 1]))
        return pa.table([pa.array(c, t) for c, t in zip(found, kinds)], [*FIELDS, "parent_least"])

    nodes = kept(paths.withColumn("shard", shard_of(F.col("path"))).groupBy("shard").applyInArrow(grow, NODES), "trie-nodes")
    skeleton = joined_skeleton(spark, nodes.where("name IS NOT NULL"))
    above = skeleton.select(F.col("name").alias("parent"), F.col("least").alias("above"))
    others = nodes.where("name IS NULL").join(above, "parent", "left").withColumn("parent_least", F.coalesce("above", "parent_least"))
    columns = ["depth", "least", "parent_least", "members", "children", "leaves", "saved", "ends"]
    return others.select(columns).union(skeleton.select(columns)).withColumn("ends", F.coalesce("ends", F.lit(NOBODY)))
