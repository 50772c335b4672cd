"""Near-duplicate vectors by cosine, found through balanced binary codes.

Iterative quantisation learns, from a bounded sample, rotations after which the signs of the
components are balanced codes that lose little.  The code is cut into words, each the key of one
hash table: two close vectors agree in all bits of some word with high probability.  There are as
many tables as it takes to find ``recall`` of the pairs that are just similar enough, measured on
made pairs at exactly that angle; closer pairs are found more surely.  What meets in a table is
compared by its original vectors.

Exact copies are folded first, so a vector with many copies is compared once.  A pair that meets in
several tables counts in the first of them only, so no list of pairs is ever shuffled: a task
returns numbers of links, and one link for each vector to the group that it joined.  Tables spread
evenly; a bucket that many near copies fill is split into blocks that are compared by different
tasks.  Memory stays bounded, but the time for such a bucket grows with the square of its distinct
vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.components import components
from lakeforge.llm.shared import kept
from lakeforge.llm.vectors import usable

SAMPLE = 10_000  # vectors that the rotations are learned from
BUCKET = 1_000  # distinct vectors in a bucket of one table, on average
BLOCK = 2_000  # vectors of one bucket that a task compares with as many others; larger buckets are split
MOST_TABLES = 200


def learn_rotation(x: np.ndarray, rng: np.random.Generator, turns: int = 25) -> np.ndarray:
    """A rotation that brings unit vectors close to the corners of a cube, so that signs lose little."""
    rotation = np.linalg.qr(rng.standard_normal((x.shape[1], x.shape[1])))[0]
    for _ in range(turns):
        u, _, v = np.linalg.svd(np.where(x @ rotation >= 0, 1.0, -1.0).T @ x)
        rotation = (u @ v).T
    return rotation


@dataclass
class CodeTables:
    """Directions whose signs are the bits of a code, ``bits`` for each table."""

    directions: np.ndarray
    bits: int

    @classmethod
    def learn(cls, x: np.ndarray, rows: int, cosine: float, recall: float, seed: int = 3) -> CodeTables:
        rng = np.random.default_rng(seed)
        bits = max(1, int(np.ceil(np.log2(max(2, rows / BUCKET)))))
        far = rng.standard_normal(x.shape)
        far -= (far * x).sum(axis=1, keepdims=True) * x
        far /= np.maximum(np.linalg.norm(far, axis=1, keepdims=True), 1e-12)
        pairs = x, cosine * x + np.sqrt(1 - cosine**2) * far  # just similar enough
        found, columns, ready = np.zeros(len(x), bool), np.zeros((x.shape[1], 0)), 0
        while ready < MOST_TABLES and found.mean() < recall:
            while columns.shape[1] < (ready + 1) * bits:
                columns = np.hstack([columns, learn_rotation(x, rng)])
            word = columns[:, ready * bits : (ready + 1) * bits]
            found |= ((pairs[0] @ word >= 0) == (pairs[1] @ word >= 0)).all(axis=1)
            ready += 1
        return cls(columns[:, : ready * bits], bits)

    def words(self, x: np.ndarray) -> np.ndarray:
        """The word of each row in each table."""
        signs = (x @ self.directions >= 0).reshape(len(x), -1, self.bits)
        return signs @ (1 << np.arange(self.bits))


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of length one, in double precision whatever their scale."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def compare(x: np.ndarray, words: np.ndarray, copies: np.ndarray, table: int, cosine: float, split: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row: links (copies of others counted) that no earlier table has, and a row of its group.

    Rows before ``split`` are compared with those from it on; with ``split`` 0, all with all."""
    links, group = np.zeros(len(x), np.int64), np.arange(len(x))
    ours, theirs = (slice(0, split), slice(split, None)) if split else (slice(None), slice(None))
    for at in range(ours.start or 0, len(x[ours]), 256):
        rows = np.arange(at, min(at + 256, len(x[ours])))
        near = x[rows] @ x[theirs].T >= cosine
        if not split:
            near[np.arange(len(rows)), rows] = False
        hit = np.flatnonzero(near.any(axis=1))
        new = near[hit]
        for t in range(table):
            new = new & (words[rows[hit], t, None] != words[theirs, t])
        links[rows[hit]] += new @ copies[theirs]
        if split:
            links[theirs] += copies[rows[hit]] @ new
        for k in hit:
            names = np.unique(group[theirs][near[k]])
            least = min(int(names[0]), int(group[rows[k]]))
            if len(names) > 1 or names[0] != group[rows[k]]:
                group[np.isin(group, names) | (group == group[rows[k]])] = least
    return links, group


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.97, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, links, component) for each row: how many other vectors have at least that cosine with it,
    and the smallest id that links lead to, its own included.

    Vectors that are null, zero, or hold null or non-finite components link with nothing, nor do
    those whose length differs from most.  Rows that repeat an id are vectors of their own; a null id
    names a component only if no other id is in it."""
    spark = vectors.sparkSession
    everything = vectors.select(F.col(id_col).alias("id"), F.when(usable(F.col(vector_col)), F.col(vector_col)).alias("vector"))
    lengths = everything.where("vector IS NOT NULL").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    alone = lambda rows: rows.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    if lengths is None:
        return alone(everything)
    takes_part = F.coalesce(F.size("vector") == lengths.size, F.lit(False))
    # Two hashes of 64 bits name a vector, so that its copies meet without being sorted by content.
    rows = everything.where(takes_part).withColumn("key", F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))
    folded = rows.groupBy("key").agg(F.first("vector").alias("vector"), F.min("id").alias("least"), F.count("*").alias("copies"))
    distinct = kept(folded.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    count = distinct.count()
    share = int(1_000_000 * min(1.0, SAMPLE / count)) + 1
    sample = distinct.where(F.pmod(F.col("key.a"), F.lit(1_000_000)) < share).orderBy("key").limit(2 * SAMPLE).select("vector").toArrow()
    if not len(sample):
        sample = distinct.limit(1).select("vector").toArrow()
    tables = spark.sparkContext.broadcast(CodeTables.learn(unit_rows(sample["vector"]), count, cosine, recall))

    @F.arrow_udf("array<long>")
    def words_of(vectors: pa.Array) -> pa.Array:
        words = tables.value.words(unit_rows(vectors))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1) * words.shape[1], pa.int32()), pa.array(words.ravel(), pa.int64()))

    coded = kept(distinct.select("node", "copies", "vector", words_of(F.col("vector")).alias("words")), "vector-codes")
    sizes = coded.select(F.posexplode("words").alias("table", "word")).groupBy("table", "word").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    posted = coded.select("*", F.posexplode("words").alias("table", "word")).join(sizes.where("parts > 1"), ["table", "word"], "left")
    posted = posted.withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    dealt = posted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def link(block: pa.Table) -> pa.Table:
        block = block.sort_by([("own", "ascending"), ("node", "ascending")])
        own, node, table = block["own"].to_numpy(), block["node"].to_numpy(), block["table"][0].as_py()
        apart = block["low"][0].as_py() != block["high"][0].as_py()
        split = int(np.searchsorted(own, own[0], "right")) if apart else 0
        if len(node) < 2 or split == len(node):
            return pa.table({"node": node[:0], "links": node[:0], "group": node[:0]})
        x = unit_rows(block["vector"])
        words = block["words"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        links, group = compare(x, words, block["copies"].to_numpy(), table, cosine, split)
        joined = (links > 0) | (group != np.arange(len(group)))
        return pa.table({"node": node[joined], "links": links[joined], "group": node[group[joined]]})

    found = kept(dealt.groupBy("table", "word", "low", "high").applyInArrow(link, "node long, links long, group long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("group").alias("b")))
    named = distinct.select("key", "node", "least", "copies").join(links, "node", "left").join(roots, "node", "left")
    named = kept(named.select("key", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "node").alias("root")), "vector-roots")
    least = named.groupBy("root").agg(F.min("least").alias("component"))
    result = rows.select("id", "key").join(named.join(least, "root").select("key", "links", "component"), "key").select("id", "links", "component")
    return result.union(alone(everything.where(~takes_part)))
