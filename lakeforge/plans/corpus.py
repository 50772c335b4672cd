"""Pattern counts and matches over a text corpus (``documents.text``), as built-in regex
expressions evaluated inside each task — whole texts, no per-row Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions import text
from lakeforge.sources.tables import read_table

# A word: a maximal run of Unicode letters, numbers or underscore.
WORD = r"[\p{L}\p{N}_]+"
# A word immediately followed by an exclamation mark.  Matching starts only at a word's
# first character (lookbehind) and the run is possessive, so a word that is not followed
# by '!' is rejected in one pass instead of being retried from each of its characters.
WORD_BEFORE_BANG = r"(?<![\p{L}\p{N}_])([\p{L}\p{N}_]++)!"


def pattern_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Per document: '@' signs, '!' marks, accented letters (either case) and words."""
    t = F.col(text_col)
    return docs.select(
        "doc_id",
        text.count_char(t, "@").alias("at_signs"),
        text.count_char(t, "!").alias("exclamations"),
        text.count_any_of(t, text.ACCENTED_LETTERS).alias("accented"),
        F.regexp_count(t, F.lit(WORD)).cast("int").alias("words"),
    )


def corpus_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pattern_counts(read_table(spark, data_dir, "documents"))


CORPUS_PATTERN_COUNTS_SQL = r"""
SELECT doc_id,
  CAST(length(text) - length(replace(text, '@', '')) AS INTEGER) AS at_signs,
  CAST(length(text) - length(replace(text, '!', '')) AS INTEGER) AS exclamations,
  CAST(length(text) - length(regexp_replace(text, '[áéíóúãõçÁÉÍÓÚÃÕÇ]', '', 'g')) AS INTEGER) AS accented,
  CAST(len(regexp_extract_all(text, '[\p{L}\p{N}_]+')) AS INTEGER) AS words
FROM documents
"""


def words_before_bang(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every word directly followed by '!', numbered in order of appearance per document."""
    found = docs.select("doc_id", F.regexp_extract_all(F.col(text_col), F.lit(WORD_BEFORE_BANG), 1).alias("m"))
    return found.select("doc_id", F.posexplode("m").alias("pos", "word")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("match_no"), "word"
    )


def corpus_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return words_before_bang(read_table(spark, data_dir, "documents"))


CORPUS_PATTERN_MATCHES_SQL = r"""
WITH m AS (SELECT doc_id, regexp_extract_all(text, '([\p{L}\p{N}_]+)!', 1) AS m FROM documents WHERE text IS NOT NULL)
SELECT doc_id, CAST(generate_subscripts(m, 1) AS INTEGER) AS match_no, unnest(m) AS word FROM m
"""
