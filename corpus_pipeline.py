"""From raw documents to token ids, in five stages that each keep what the last one kept.

    python corpus_pipeline.py DATA_DIR

Every stage takes ``(spark, docs, data_dir)``; its result is written to the shared folder and
read again as the next stage's documents, so a lost executor never repeats an earlier stage.
All but the last return the columns of ``documents``."""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import contamination, languages, pieces, secrets, simhash
from lakeforge.llm.queries import LABELLED_FINDINGS
from lakeforge.llm.shared import kept, numbered
from lakeforge.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any language (no letters, or no text) go; missing labels are filled in."""
    model = languages.fit(docs)
    found = docs.select(F.struct(*docs.columns).alias("doc"), languages.predict(spark, model, F.col("text"))["lang"].alias("lang"))
    stay = found.where(F.col("lang") != languages.UNDETERMINED) if model.languages else found.where(F.col("doc.text").rlike(r"\p{L}"))
    return stay.select(F.col("doc").withField("lang", F.coalesce("doc.lang", "lang")).alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates one row stays: the one with the smallest id, null ids last."""
    rows = numbered(docs, "numbered-documents")
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = simhash.near_duplicates(rows.select(key.alias("key"), F.col("doc.text").alias("text")), "key")
    extra = groups.where("id.row <> component.row").select("id.row")
    return rows.join(extra, "row", "left_anti").select("doc.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of benchmark items are cut out; documents that are mostly such passages go."""
    return contamination.remove_leaks(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Secrets are replaced by a mark."""
    network = secrets.train(secrets.labelled_findings(LABELLED_FINDINGS))
    found = docs.select(F.struct(*docs.columns).alias("doc"), secrets.scan(spark, network, F.col("text")).alias("found"))
    return found.select(F.col("doc").withField("text", secrets.redact(F.col("doc.text"), F.col("found"))).alias("doc")).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, number of tokens and SentencePiece ids of each document that is left."""
    table = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = docs.select("doc_id", pieces.encode(spark, table, F.col("text")).alias("ids"))
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    from lakeforge.session import local_session

    session = local_session()
    session.sparkContext.setCheckpointDir(os.path.abspath("corpus-checkpoints"))
    run(session, sys.argv[1]).show()
