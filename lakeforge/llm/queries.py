"""The corpus operators applied to the tables of a data folder, each over every row and whole texts.

Every function takes ``(spark, data_dir)`` and derives a compact result, mostly digests, from the
operator's output, so that two runs or two versions can be compared without their texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm import chats, contamination, divergences, languages, licences, pieces, secrets, shards, simhash, vector_groups, vectors, warc
from lakeforge.sources.tables import read_table

LABELLED_FINDINGS = 4000


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones.

    ``held_out`` documents never teach, so their labels measure how well the rest is predicted."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = languages.fit(docs.where(~held_out))
    found = languages.predict(spark, model, F.col("text"))
    rows = docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind a document holds, and where."""
    network = secrets.train(secrets.labelled_findings(LABELLED_FINDINGS))
    docs = read_table(spark, data_dir, "documents").select("doc_id", secrets.scan(spark, network, F.col("text")).alias("found"))
    exact = F.filter("found", lambda s: s.kind != "token")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", *map(count, ("assign", "access", "hex")), sha256(places(exact)).alias("base_sha256"), places(F.col("found")).alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and the digest of their decoded text."""
    table = pieces.read_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", pieces.encode(spark, table, F.col("text")).alias("ids"))
    docs = docs.withColumn("decoded", pieces.decode(spark, table, F.col("ids")))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), sha256(F.array_join("ids", ",")).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256")
    )


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items those are."""
    found = contamination.with_leaks(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc.doc_id", "found.*").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    return licences.licence_report(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` formatted for training and read back: digests of its turns and of the learned text.

    Each turn answers the one before it, so a conversation is a tree with one path."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    messages = turns.select(F.col("conv_id").alias("tree"), place.alias("node"), "role", "text", F.lit(0.0).alias("score"))
    found = chats.format_conversations(messages.withColumn("parent", F.col("node") - 1))
    found = found.withColumn("turns", chats.read_turns(F.col("formatted"))).withColumn("learned", chats.learned_text(F.col("formatted"), F.col("loss")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return found.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), sha256(told).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), sha256(F.col("learned")).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC files and read back: each record's kind, payload size and digest."""
    found = warc.archive_and_read(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, data_dir: str, shard_count: int = 8) -> DataFrame:
    """All documents in shuffled shards, read back from them, and where one more shard would put each."""
    found = shards.shuffled_shards(read_table(spark, data_dir, "documents"), shard_count)
    text = F.coalesce("text", F.lit(""))
    return found.select(
        F.col("id").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shards.shard_of(F.col("id"), shard_count + 1).alias("grown_shard"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    found = vectors.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near copies each vector has, and the one that stays of each group."""
    found = vector_groups.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each of them apart."""
    return divergences.source_divergences(read_table(spark, data_dir, "documents"))
