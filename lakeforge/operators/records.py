"""Record decoding: binary message logs, JSON text with a rescue column, generated columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def decode_messages(messages: DataFrame, schema: StructType, value: str = "value") -> DataFrame:
    """Message values (UTF-8 JSON bytes) decoded into typed columns with ``schema``."""
    parsed = F.from_json(F.col(value).cast("string"), schema)
    return messages.select(parsed.alias("__r")).select(*[F.col(f"__r.{f.name}").alias(f.name) for f in schema.fields])


def encode_messages(df: DataFrame, key: Column, topic: str, timestamp_ms: Column) -> DataFrame:
    """Rows as messages: key and JSON value as bytes (NULL fields written as null)."""
    value = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return df.select(
        key.cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"), F.monotonically_increasing_id().alias("offset"),
        timestamp_ms.alias("timestamp"),
    )


def parse_with_rescue(records: DataFrame, schema: StructType, text: str = "value", rescued: str = "rescued") -> DataFrame:
    """Parse JSON text with a fixed schema, keeping fields that do not fit in a side column.

    Each record is read once as a map of field name to raw text; schema fields are cast
    from it (NULL when the text does not parse), and the fields absent from the schema or
    not parseable are kept as a JSON object with sorted keys (NULL when there are none)."""
    raw = F.from_json(F.col(text), "map<string,string>")
    df = records.select(raw.alias("__m"))
    typed = {f.name: F.col("__m")[f.name].try_cast(f.dataType) for f in schema.fields}
    known = F.array(*[F.lit(f.name) for f in schema.fields])
    types = {f.name: f.dataType for f in schema.fields}

    def misfit(k: Column, v: Column) -> Column:
        bad = F.lit(False)
        for name, dtype in types.items():
            bad = bad | ((k == name) & v.isNotNull() & v.try_cast(dtype).isNull())
        return ~F.array_contains(known, k) | bad

    left = F.map_filter("__m", misfit)
    ordered = F.map_from_entries(F.array_sort(F.map_entries(left)))
    side = F.when(F.size(left) > 0, F.to_json(ordered))
    return df.select(*[expr.alias(name) for name, expr in typed.items()], side.alias(rescued))


class GeneratedValueMismatch(Exception):
    """Supplied values of a generated column disagree with its rule."""


def fill_generated(df: DataFrame, name: str, rule: Column) -> DataFrame:
    """Compute the generated column ``name`` from its rule (when it is not supplied)."""
    return df.withColumn(name, rule)


def check_generated(df: DataFrame, name: str, rule: Column) -> DataFrame:
    """Reject a load whose supplied ``name`` differs from the rule (NULL-safe); returns ``df``."""
    bad = df.filter(~F.col(name).eqNullSafe(rule)).count()
    if bad:
        raise GeneratedValueMismatch(f"{bad} rows supply a {name} that differs from its rule; load rejected")
    return df
