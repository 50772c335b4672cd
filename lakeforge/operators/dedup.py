"""Deduplication: latest row per key, one row per key, consolidation of dirty records.

All of these are aggregations, not windows: Spark combines map-side before the shuffle,
so a hot key holding a large share of the rows is reduced to one row per input
partition before it reaches the single reducer of that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegralType, StringType, TimestampType


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns.

    Exact repeats collapse to one row.  Different rows tied on ``order`` are broken by the
    remaining columns in column order, so the result is repeatable.
    """
    keys, order = _names(keys), _names(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("__latest"))
        .select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in order + rest])
        .select(*df.columns)
    )


def earliest_per_key(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` columns (ties as in ``latest_per_key``)."""
    keys, order = _names(keys), _names(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (
        df.groupBy(*keys)
        .agg(F.min(packed).alias("__first"))
        .select(*keys, *[F.col(f"__first.{c}").alias(c) for c in order + rest])
        .select(*df.columns)
    )


def one_per_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One row per key where rows equal in the key are copies (``dropDuplicates`` on the key)."""
    return df.dropDuplicates(_names(keys))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical rows kept once; NULLs compare equal, nested values included.

    Rows are first dealt out by their plain columns, and copies are looked for only among those that
    meet.  A plain ``distinct`` looks for them in each input split too, and then holds a whole split of
    mostly different rows in memory."""
    plain = [f.name for f in df.schema if isinstance(f.dataType, (StringType, IntegralType, DateType, TimestampType, BooleanType))]
    return (df.repartition(*plain) if plain else df).distinct()


def consolidate(df: DataFrame, keys: str | Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Drop rows with a NULL key, then one row per key with per-column aggregates
    (values may come from different rows, as with ``max`` per column)."""
    keys = _names(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond).groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
