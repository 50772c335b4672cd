"""Profiles: describe a numeric column per group, count missing values per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame, groups: Sequence[str], value: str, quantiles: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Exact percentiles per group with linear interpolation between closest ranks.

    No group is gathered in one task: values are first counted (a histogram, combined
    map-side), range-partitioned on (group, value) so a large group spans several
    partitions, and given running counts within each partition plus the count of the same
    group in earlier partitions (one row per partition and group).  The two values around
    each wanted rank are then picked and interpolated."""
    v = F.col(value)
    hist = df.filter(v.isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("__c"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        hist.repartitionByRange(parts, *[F.col(g) for g in groups], v)
        .withColumn("__pid", F.spark_partition_id())
        .checkpoint()
    )
    within = Window.partitionBy("__pid", *groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("__end", F.sum("__c").over(within))
    totals = ranged.groupBy("__pid", *groups).agg(F.sum("__c").alias("__t"))
    earlier = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = totals.select(
        "__pid", *groups, F.coalesce(F.sum("__t").over(earlier), F.lit(0)).alias("__off"),
        F.sum("__t").over(whole).alias("__n"),
    )
    keys = [local["__pid"] == offsets["__pid"]] + [local[g].eqNullSafe(offsets[g]) for g in groups]
    placed = local.join(offsets, keys).select(
        *[local[g].alias(g) for g in groups], local[value].alias(value),
        (offsets["__off"] + local["__end"] - local["__c"]).alias("__start"),
        (offsets["__off"] + local["__end"]).alias("__stop"), offsets["__n"].alias("__n"),
    )
    picks = []
    for i, q in enumerate(quantiles):
        pos = (F.col("__n") - 1) * F.lit(q)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("__start") <= rank) & (rank < F.col("__stop"))
            picks.append(F.max(F.when(hit, v)).alias(f"__{side}{i}"))
    chosen = placed.groupBy(*groups).agg(F.max("__n").alias("__n"), *picks)
    out = []
    for i, (q, name) in enumerate(zip(quantiles, names)):
        pos = (F.col("__n") - 1) * F.lit(q)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"__lo{i}").cast("double"), F.col(f"__hi{i}").cast("double")
        out.append((lo + frac * (hi - lo)).alias(name))
    return chosen.select(*groups, *out)


def describe_by(df: DataFrame, groups: Sequence[str], value: str, quantiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """Per group: n, mean, sample deviation (NULL for one value), min, exact quantiles with
    linear interpolation between closest ranks (p25, p50, p75 by default), max."""
    v = F.col(value)
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    moments = df.groupBy(*groups).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    )
    pct = exact_percentiles(df, groups, value, quantiles, names)
    keys = [moments[g].eqNullSafe(pct[g]) for g in groups]
    return moments.join(pct, keys, "left").select(
        *[moments[g].alias(g) for g in groups], "n", "mean", "std", "min", *[pct[n] for n in names], "max"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: total rows, NULL count, and count of blank text (empty after trim).

    A single aggregation pass computes every counter; ``stack`` turns the one-row result
    into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        if dict(df.dtypes)[c] == "string":
            aggs.append(F.count_if(F.trim(F.col(c)) == "").alias(f"e__{c}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e__{c}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `n__{c}`, `e__{c}`" for c in df.columns)
    return wide.selectExpr(
        f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count, empty_count)", "__total AS total_rows"
    ).select("column_name", "total_rows", "null_count", "empty_count")
