"""Streaming jobs: several files, restarts and replays end where one batch run ends."""

from __future__ import annotations

import pytest
from lakeforge.sources.tables import read_table
from tests.conftest import assert_same, data_dir, duck


def _split(spark, df, parts: int, folder: str, start: int = 0, end: int | None = None) -> None:
    """Write ``df`` as ``parts`` files into ``folder`` (only parts ``start..end`` now)."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(_local(folder), exist_ok=True)
    chunks = df.randomSplit([1.0] * parts, seed=7)
    for i, chunk in enumerate(chunks[start:end], start):
        table = pa.Table.from_pylist([r.asDict(recursive=True) for r in chunk.collect()], schema=_arrow(df))
        pq.write_table(table, f"{_local(folder)}/part{i}.parquet")


def _local(path: str) -> str:
    """The local file-system path of a ``file:`` URI (tests run on one machine)."""
    return path[len("file:"):] if path.startswith("file:") else path


def _arrow(df):
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df.schema)


def test_readings_two_streams_match_sql(spark):
    from lakeforge.streaming import analytics

    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        assert_same(analytics.daily_reading_mean(spark, folder), duck(folder), analytics.DAILY_READING_MEAN_SQL)
