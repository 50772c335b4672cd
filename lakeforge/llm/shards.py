"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters the records by seeded hash into buckets that fit in a task's memory; the
second shuffles each bucket (Fisher-Yates, seeded) and writes it.  The order in a shard is random
over the whole shard, repeats for the same seed, and needs no sort of the corpus.

A record's shard depends on its id and the number of shards alone.  Each shard draws a number for
the id and the highest wins, so one more shard takes records from all others and moves none
between them.  Records that repeat an id share its shard; null ids count as one id.  Records that
are equal and many are numbered, so that they spread over the buckets of their shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.shared import kept
from lakeforge.session import fresh_dir

BUCKET_BYTES = 32_000_000  # text in a bucket, on average
ROW_BYTES = 16  # what a record takes besides its text, at least
DEALT = 1000  # equal records that one row stands for until they are dealt out


def shard_of(key: Column, shards: int) -> Column:
    """The shard that draws the highest number for the key."""
    if shards == 1:
        return F.lit(0)
    draws = [F.struct(F.xxhash64(key, F.lit(k)).alias("draw"), F.lit(k).alias("shard")) for k in range(shards)]
    return F.greatest(*draws)["shard"]


def _numbered_copies(rows: DataFrame, many: DataFrame) -> DataFrame:
    """``rows`` with ``copy``, which counts the equal ones among those whose key is in ``many``; 0 for all others.

    Equal rows travel as one row and a count, and are dealt out again by many tasks."""
    single = rows.join(F.broadcast(many), "key", "left_anti").select("id", "text", "shard", F.lit(0).cast("long").alias("copy"))
    if many.isEmpty():
        return single
    counts = rows.join(F.broadcast(many), "key", "left_semi").groupBy("id", "text", "shard").agg(F.count("*").alias("n"))
    parts = counts.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(DEALT).cast("long")))).repartition("id", "first")
    copies = F.sequence(F.col("first"), F.least(F.col("first") + DEALT, "n") - 1)
    return single.union(parts.select("id", "text", "shard", F.explode(copies).alias("copy")))


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text", seed: int = 0,
                 bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write id and text of all rows to the new folder ``path``, one sub-folder for each shard.

    ``bucket`` and ``place`` order the records of a shard; ``read_shards`` turns them into slots."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.select("id", "text", shard_of(F.col("id"), shards).alias("shard"), F.xxhash64("id", "text").alias("key"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    sizes = kept(rows.groupBy("shard", "key").agg(F.count("*").alias("n"), F.sum(size).alias("bytes")), "record-sizes")
    total = {r.shard: r.bytes for r in sizes.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    buckets = F.get(F.array(*(F.lit(total.get(k, 0) // bucket_bytes + 1) for k in range(shards))), F.col("shard"))
    numbered = _numbered_copies(rows, sizes.where((F.col("n") > 1) & (F.col("bytes") > bucket_bytes // 8)).select("key"))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "id", F.crc32("text"), "copy"), buckets).cast("int")
    scattered = numbered.select("id", "text", "shard", bucket.alias("bucket"))

    def shuffle(part: pa.Table) -> pa.Table:
        shard, number = part["shard"][0].as_py(), part["bucket"][0].as_py()
        order = pc.sort_indices(part, [("id", "ascending"), ("text", "ascending")])  # however the rows arrived
        mixed = part.take(pa.array(order.to_numpy()[np.random.default_rng([seed, shard, number]).permutation(len(part))]))
        return mixed.append_column("place", pa.array(np.arange(len(part)), pa.int64()))

    kind = rows.schema["id"].dataType.simpleString()
    mixed = scattered.groupBy("shard", "bucket").applyInArrow(shuffle, f"id {kind}, text string, shard int, bucket int, place long")
    mixed.write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """(id, text, shard, slot): the written records; slots count from 0 without gaps in each shard."""
    rows = spark.read.schema(f"id {id_type}, text string, bucket int, place long, shard int").parquet(path)
    counts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    starts = kept(counts.select("shard", "bucket", before.alias("start")), "bucket-starts")  # its known size decides how it is joined
    return rows.join(starts, ["shard", "bucket"]).select("id", "text", "shard", (F.col("start") + F.col("place")).alias("slot"))


def shuffled_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", **options) -> DataFrame:
    """The records of new shards in the shared folder, read back."""
    path = fresh_dir(docs.sparkSession, "shards")
    write_shards(docs, path, shards, id_col, **options)
    return read_shards(docs.sparkSession, path, docs.schema[id_col].dataType.simpleString())
