"""Intermediate tables in the shared folder, and the word rule that the corpus scans agree on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.session import fresh_dir

# Words are runs of ASCII letters and digits and of every character beyond ASCII; A-Z count as a-z.
_SPACED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; null has none."""
    return (text or "").encode().translate(_SPACED).split()


def spaced(text: str) -> bytes:
    """The text with A-Z lowered and a space for each character outside words; byte places stay."""
    return text.encode().translate(_SPACED)


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage and keeps the work when executors are lost; Spark also learns the size."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """(row, doc): every row of ``docs`` with a number of its own, written once so that the numbers stay.

    Ids may be null or repeat; these numbers tell all rows apart."""
    return kept(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), name)
