"""Shuffled shards and WARC archives, written to a folder and read back."""

from __future__ import annotations

import collections
import os
import tempfile

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from lakeforge.llm import shards, warc

TEXTS = [None, "", "é𝒳", "long " * 5000, "same", "same"] + [f"text {i}" for i in range(300)]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_shards_hold_every_record_once_in_a_fixed_order(spark):
    rows = [*enumerate(TEXTS), (4, "same"), (None, "no id"), (None, None)]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, shard long")
    read = lambda df, **o: [tuple(r) for r in shards.shuffled_shards(df, 3, bucket_bytes=2000, **o).collect()]
    got = read(docs)
    assert collections.Counter(r[:2] for r in got) == collections.Counter(rows)
    for shard in range(3):
        slots = sorted(r[3] for r in got if r[2] == shard)
        assert slots == [*range(len(slots))] and len(slots) > 60
    by_slot = lambda rs: sorted(rs, key=lambda r: r[2:])
    assert by_slot(read(docs.repartition(7, "text"))) == by_slot(got)
    assert by_slot(read(docs, seed=1)) != by_slot(got)
    ids = [r[0] for r in by_slot(got) if r[2] == 0 and r[0] is not None]
    assert ids != sorted(ids)
    assert read(docs.where("false")) == []


def test_equal_records_spread_over_buckets(spark, folder):
    rows = [(7, "same text")] * 5000 + [(None, None)] * 3000 + [(i, f"text {i}") for i in range(2000)]
    shards.write_shards(spark.createDataFrame(rows, "doc_id long, text string"), f"{folder}/s", 3, bucket_bytes=5000)
    got = spark.read.parquet(f"{folder}/s").select("id", "text", "shard", "bucket").collect()
    assert collections.Counter((r.id, r.text) for r in got) == collections.Counter(rows)
    assert max(collections.Counter((r.shard, r.bucket) for r in got).values()) < 600


def test_one_more_shard_only_takes(spark):
    df = spark.range(5000).select(shards.shard_of(F.col("id"), 8).alias("a"), shards.shard_of(F.col("id"), 9).alias("b"))
    rows = df.collect()
    assert all(r.b in (r.a, 8) for r in rows)
    assert all(400 < n < 760 for n in collections.Counter(r.b for r in rows).values())


def test_archive_round_trip(spark, folder):
    pages = [(i, f"http://a.example/{i}?é\r\nX: y", t) for i, t in enumerate(TEXTS)] + [(None, None, "same"), (-5, None, None), (4, "again", "same")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, refers_to string")
    folder = f"file://{folder}/a"
    manifest = warc.write_archive(df, folder, file_bytes=2000, range_bytes=20_000)
    assert manifest.count() > 5
    got = warc.read_archive(manifest, folder, payloads=True).collect()
    assert len(got) == len(pages)
    last = {}
    for i, _, t in pages:
        last[t or ""] = max(last.get(t or "", -9), -9 if i is None else i)
    want = collections.Counter()
    for i, _, t in pages:
        revisit = i is not None and last[t or ""] != i
        raw = (t or "").encode()
        want[i, "revisit" if revisit else "response", last[t or ""] if revisit else None, len(raw), warc.digest(raw), b"" if revisit else raw] += 1
    assert collections.Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, bytes(r.payload)) for r in got) == want


def test_archive_is_the_same_each_time_and_damage_is_seen(spark, folder):
    df = spark.createDataFrame([(i, "u", t) for i, t in enumerate(TEXTS)], "page_id long, url string, html string")
    a, b = (warc.write_archive(x, f"{folder}/{n}", range_bytes=30_000) for n, x in (("a", df), ("b", df.repartition(5, "html"))))
    assert sorted(a.collect()) == sorted(b.collect())
    name = a.first().file
    files = fs.LocalFileSystem()
    assert sorted(os.listdir(f"{folder}/a")) == sorted(r.file for r in a.collect())
    raw = bytearray(files.open_input_stream(f"{folder}/a/{name}", compression=None).read())
    raw[len(raw) // 2] ^= 255
    with files.open_output_stream(f"{folder}/a/{name}", compression=None) as out:
        out.write(bytes(raw))
    with pytest.raises(Exception):
        warc.read_archive(a, f"{folder}/a").collect()


def test_empty_archive(spark, folder):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    manifest = warc.write_archive(df, f"{folder}/a")
    assert manifest.count() == 0 and warc.read_archive(manifest, f"{folder}/a").count() == 0


def test_ranges_follow_the_pages_and_not_their_ids(spark):
    pages = spark.range(20_000).select("id", F.lit("u").alias("url"), F.repeat(F.lit("x"), (F.col("id") % 700).cast("int")).alias("payload"))
    far = spark.createDataFrame([(2**62, "u", "far off"), (-(2**62), "u", None), (None, "u", None)], "id long, url string, payload string")
    for rows in (pages, pages.union(far)):
        number, ranges = warc.range_of(rows, 500_000)
        sizes = [r.bytes for r in rows.groupBy(number.alias("range")).agg(F.sum(F.coalesce(F.length("payload"), F.lit(0)) + 500).alias("bytes")).collect()]
        assert len(sizes) == ranges == 34 and max(sizes) < 800_000


def test_files_of_a_range_end_by_their_compressed_size(spark, folder):
    df = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.sha2(F.col("id").cast("string"), 512).alias("html"))
    sizes = [r.bytes for r in warc.write_archive(df, f"{folder}/a", file_bytes=200_000).orderBy("file").collect()]
    assert len(sizes) > 3 and all(200_000 <= s < 201_000 for s in sizes[:-1])
