"""Parquet tables at paths: create, overwrite, replace partitions, upsert by key.

Plain Parquet has no transactions, so every change is written so that a rerun after a
failure ends in the same state:

* a full load overwrites the whole folder;
* a partition-scoped change first writes the new contents of the touched partitions to a
  staging folder (cutting the lineage to the table being replaced), then overwrites only
  those partitions from the staged copy (dynamic partition overwrite).

One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.dedup import latest_per_key
from lakeforge.operators.merge import upsert
from lakeforge.session import fresh_dir


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let each task that lists a table's folders take many of them.

    Spark's default is a task for each of up to 10,000 folders, which costs far more time and
    traffic to the driver than the names of the files.  A lower setting is kept."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > tasks:
        spark.conf.set(LISTING_TASKS, tasks)


def read_path(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or ``None`` when nothing has been written there yet."""
    list_in_few_tasks(spark)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def partition_last(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Move partition columns to the end, the column order of a partitioned table, so a
    positional ``INSERT`` lines columns up."""
    return df.select(*[c for c in df.columns if c not in partition_by], *partition_by)


def clustered_for(df: DataFrame, partition_by: Sequence[str] | None) -> DataFrame:
    """Group rows by their partition value before a partitioned write (few files per
    folder).  A rebalance rather than a plain hash repartition: AQE splits a partition value
    that holds an oversized share of the rows over several tasks and merges small ones, so a
    hot value never lands whole in one writer."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def writing_tasks(spark: SparkSession) -> int:
    """Tasks for a write into very many small partitions: enough to keep all cores busy to the end."""
    return 2 * spark.sparkContext.defaultParallelism


def dealt_for(df: DataFrame, partition_by: Sequence[str], small: bool) -> DataFrame:
    """Group rows for a partitioned write; ``small`` says that there are many partitions of few rows each.

    A file then takes longer to open than to fill, so the partitions are dealt to all cores
    however few bytes they hold together; a rebalance would merge them into a task or two."""
    return df.repartition(writing_tasks(df.sparkSession), *partition_by) if small else clustered_for(df, partition_by)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, small: bool = False) -> None:
    writer = dealt_for(df, partition_by, small).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage(df: DataFrame, name: str = "staging") -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back (cuts lineage)."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], small: bool = False) -> None:
    """Overwrite only the partitions present in ``df``; others keep their files."""
    (
        dealt_for(df, partition_by, small).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_or_empty(df: DataFrame, path: str, partition_by: Sequence[str], touched: Sequence[dict]) -> None:
    """Overwrite the ``touched`` partitions with their rows in ``df``; one without rows is left empty."""
    filled = {tuple(row) for row in df.select(*partition_by).distinct().collect()}
    replace_partitions(df, path, partition_by)
    for values in touched:
        if tuple(values[c] for c in partition_by) not in filled:  # it gets an empty file, as nothing overwrites it
            folder = "/".join([path, *(f"{c}={values[c]}" for c in partition_by)])
            df.drop(*partition_by).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def upsert_partitioned(
    spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str],
    columns: Sequence[str] | None = None, newest_by: str | None = None, small: bool = False,
) -> None:
    """Create the table from ``source`` on first use, else upsert ``source`` by ``keys``.

    Only partitions the source touches are read and rewritten.  The partition columns must
    be fixed by the key (a key never moves between partitions).  With ``newest_by`` the row
    with the greater value of that column wins instead of the source row, so rerunning an
    older batch after a newer one changes nothing.  ``small``: as for ``dealt_for``.
    """
    columns = list(columns or source.columns)
    source = source.select(*columns)
    target = read_path(spark, path)
    if target is None:
        overwrite(source, path, partition_by, small)
        return
    touched = source.select(*partition_by).distinct()
    types = dict(source.dtypes)
    current = target.join(touched, list(partition_by), "left_semi").select(
        *[F.col(c).cast(types[c]).alias(c) for c in columns]
    )
    if newest_by is None:
        merged = upsert(current, source, keys)
    else:
        merged = latest_per_key(current.unionByName(source), keys, newest_by)
    merged = stage(merged, "upsert")
    replace_partitions(merged.select(*columns), path, partition_by, small)


KEY_PART = "key_part"


def with_key_part(df: DataFrame, keys: Sequence[str | Column], parts: int) -> DataFrame:
    """Add the partition column of a table that is split by a hash of its key.

    A batch then reads and rewrites only the parts that its keys fall into."""
    return df.withColumn(KEY_PART, F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))


def merge_partitioned(
    spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str], clauses, partition_by: Sequence[str],
) -> DataFrame:
    """Merge ``source`` into the partitioned table at ``path`` with ordered clauses, reading
    and rewriting only the partitions the source touches (the partition columns must be whole
    numbers fixed by the key).  Returns the whole table."""
    from lakeforge.operators.merge import merge

    target = spark.read.parquet(path)
    types = dict(target.dtypes)
    touched = source.select(*partition_by).distinct()
    current = target.join(touched, list(partition_by), "left_semi").select(
        *[F.col(c).cast(types[c]).alias(c) for c in target.columns]
    )
    merged = stage(merge(current, source, keys, clauses, check_source=False), "merge")
    replace_or_empty(merged, path, partition_by, [row.asDict() for row in current.select(*partition_by).distinct().collect()])
    return spark.read.schema(target.schema).parquet(path)


def replace_matching_partitions(
    spark: SparkSession, source: DataFrame, path: str, partition_by: Sequence[str], small: bool = False
) -> None:
    """Replace whole partitions with the source's rows for them (no key matching)."""
    target = read_path(spark, path)
    if target is None:
        overwrite(source, path, partition_by, small)
        return
    replace_partitions(stage(source, "partitions"), path, partition_by, small)


def read_as(spark: SparkSession, path: str, like: DataFrame | dict[str, str]) -> DataFrame:
    """Read a (partitioned) table with the column order and types of ``like``; partition
    values read back from folder names are cast to their original types."""
    types = dict(like.dtypes) if isinstance(like, DataFrame) else like
    table = read_path(spark, path)
    if table is None:
        return spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in types.items()))
    return table.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def append_conforming(spark: SparkSession, path: str, batch: DataFrame, evolve: bool = False) -> DataFrame:
    """Append ``batch`` to the table at ``path`` by column name, checking its schema first.

    A batch with new columns is rejected (the table is left unchanged) unless ``evolve`` is
    on; then the table is rewritten with the new columns, NULL for the old rows."""
    from lakeforge.operators.quality import conform, schema_differences

    table = read_path(spark, path)
    if table is None:
        overwrite(batch, path)
        return spark.read.parquet(path)
    combined = conform(table, batch, evolve)
    added, _ = schema_differences(table.schema, batch.schema)
    if added:
        staged = stage(combined, "evolved")
        overwrite(staged, path)
    else:
        filled = [F.col(f.name) if f.name in batch.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema]
        batch.select(*filled).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def partition_counts(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Rows per partition value, read from the folder layout (the scan is pruned per value)."""
    return spark.read.parquet(path).groupBy(partition_col).agg(F.count(F.lit(1)).alias("rows"))
