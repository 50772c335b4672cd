"""Dataset layout and copies: JSON export, date partitions, compaction, clustering,
independent copies with a two-way reconciliation, and external tables of a raw layer.

Every rewrite goes to a new folder (an existing folder is never replaced); readers are
switched (a view re-pointed) only after the write has succeeded and been checked.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions import times
from lakeforge.session import fresh_dir
from lakeforge.sources import files, store
from lakeforge.sources.schemas import RACING_SCHEMAS, schema_of
from lakeforge.sources.tables import read_table, table_path

MIB = 1024 * 1024


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


# ---------------------------------------------------------------- exports and partitions


def events_json_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the clickstream as JSON records and read the folder back with the declared schema."""
    out = folder or fresh_dir(spark, "events-json")
    files.write_json_records(events(spark, data_dir), out)
    return files.read_json_records(spark, out, schema_of("web_events"))


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", times.utc_date_of_micros(F.col("event_timestamp")))


def write_by_date(df: DataFrame, folder: str) -> None:
    """One sub-folder per UTC event date.

    Rows are first grouped by date (a rebalance that splits an oversized day) so each
    folder gets few files."""
    dated = with_event_date(df)
    store.clustered_for(dated, ["event_date"]).write.mode("errorifexists").partitionBy("event_date").parquet(folder)


def events_by_date_partitions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the clickstream partitioned by event date; rows per partition written."""
    out = folder or fresh_dir(spark, "events-by-date")
    write_by_date(events(spark, data_dir), out)
    return spark.read.parquet(out).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


EVENTS_BY_DATE_PARTITIONS_SQL = """
SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS event_date, count(*) AS rows FROM web_events GROUP BY 1
"""

# ---------------------------------------------------------------- compaction and clustering


def dataset_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """(files, bytes) of the Parquet files under ``path``, from file metadata only."""
    row = files.file_profile(spark, path).first()
    return int(row["files"] or 0), int(row["total_bytes"] or 0)


def compact(spark: SparkSession, source: str, target: str, target_bytes: int = 128 * MIB, view: str | None = None) -> DataFrame:
    """Rewrite ``source`` into about ``total size / target_bytes`` files at ``target``.

    ``coalesce`` merges input partitions without a shuffle.  After the write the row counts
    are compared; only then is ``view`` (if given) pointed at the new folder."""
    n_files, n_bytes = dataset_size(spark, source)
    wanted = max(1, math.ceil(n_bytes / target_bytes))
    df = spark.read.parquet(source)
    out = df.coalesce(wanted) if df.rdd.getNumPartitions() > wanted or n_files > wanted else df
    out.write.mode("errorifexists").parquet(target)
    compacted = spark.read.parquet(target)
    if compacted.count() != df.count():
        raise RuntimeError(f"compacted copy at {target} lost rows; readers not switched")
    if view:
        compacted.createOrReplaceTempView(view)
    return compacted


def compact_event_files(spark: SparkSession, data_dir: str, target_bytes: int = 128 * MIB) -> DataFrame:
    """The clickstream rewritten into files near ``target_bytes`` in a new folder."""
    return compact(spark, table_path(data_dir, "web_events"), fresh_dir(spark, "events-compact"), target_bytes)


def pack_small_files(spark: SparkSession, source: str, target: str, target_bytes: int = 128 * MIB, view: str | None = None) -> DataFrame:
    """The rows of ``source``, with its small files packed by size into files near ``target_bytes`` at ``target``.

    Files of at least half that size are neither read nor written: readers take them from where they are.
    ``view`` (if given) is switched only after the packed rows have been counted."""
    listing = files.file_listing(spark, source).select("path", (F.col("length") * 2 < target_bytes).alias("small")).collect()
    small, large = ([r.path for r in listing if r.small is side] for side in (True, False))
    if len(small) < 2:
        found = spark.read.parquet(source)
    else:
        packing = spark.newSession()  # its settings make each read task take whole files up to the target size
        packing.conf.set("spark.sql.files.maxPartitionBytes", target_bytes)
        packing.conf.set("spark.sql.files.openCostInBytes", 0)
        packing.conf.set("spark.sql.files.minPartitionNum", 1)
        rows = packing.read.option("basePath", source).parquet(*small)
        rows.write.mode("errorifexists").parquet(target)
        found = spark.read.schema(rows.schema).parquet(target)
        if found.count() != rows.count():
            raise RuntimeError(f"packed copy at {target} lost rows; readers not switched")
        if large:
            found = spark.read.option("basePath", source).parquet(*large).unionByName(found)
    if view:
        found.createOrReplaceTempView(view)
    return found


def pack_daily_events(spark: SparkSession, data_dir: str, target_bytes: int = 128 * MIB) -> DataFrame:
    """The clickstream kept in daily folders, with the files of quiet days packed together: files and rows before and after."""
    daily, packed = fresh_dir(spark, "events-by-date"), fresh_dir(spark, "events-packed")
    write_by_date(events(spark, data_dir), daily)
    states = {"daily": spark.read.parquet(daily), "packed": pack_small_files(spark, daily, packed, target_bytes)}
    count = lambda name, rows: rows.groupBy(F.col("_metadata.file_path").alias("file")).count().agg(
        F.lit(name).alias("layout"), F.count("*").alias("files"), F.coalesce(F.sum("count"), F.lit(0)).alias("rows"))
    found = [count(name, rows) for name, rows in states.items()]
    return found[0].union(found[1])


SORTED_ROWS = 1_000_000  # most rows of a clustered file: a task sorts its whole file in memory


def clustered_files(spark: SparkSession, path: str, target_bytes: int, least: int) -> int:
    """Files for a clustered copy of ``path``: near ``target_bytes``, but of no more than about ``SORTED_ROWS`` rows."""
    _, n_bytes = dataset_size(spark, path)
    return max(least, math.ceil(n_bytes / target_bytes), math.ceil(spark.read.parquet(path).count() / SORTED_ROWS))


def cluster(df: DataFrame, columns: list[str], partitions: int) -> DataFrame:
    """Range-partition and sort by ``columns`` so each output file covers a narrow key range.

    Ranging on the full sort key (not the first column alone) lets a hot key spread over
    several files instead of one oversized task."""
    return df.repartitionByRange(partitions, *columns).sortWithinPartitions(*columns)


SPLITTER_SAMPLE = 20_000  # values that the ranges of each column are learned from
RANGE_BITS = 5  # 2**5 ranges for each column


def range_number(df: DataFrame, column: str) -> Column:
    """Which of ``2**RANGE_BITS`` ranges of about equally many rows a value lies in (0 for null)."""
    rows = df.select(column).where(F.col(column).isNotNull())
    share = min(1.0, SPLITTER_SAMPLE / max(1, rows.count()))
    values = sorted(r[0] for r in rows.sample(share, seed=1).limit(2 * SPLITTER_SAMPLE).collect())
    count = 2**RANGE_BITS
    splitters = sorted({values[i * len(values) // count] for i in range(1, count)}) if values else []
    return sum((F.coalesce(F.col(column) >= F.lit(s), F.lit(False)).cast("int") for s in splitters), F.lit(0))


def cluster_all_ways(df: DataFrame, columns: list[str], partitions: int) -> DataFrame:
    """Order rows along a space-filling curve over several columns, so that a filter on any one of
    them alone skips most files.

    The bits of the columns' range numbers are interleaved.  Rows with one number are ordered by the
    columns themselves, so that a value with very many rows spreads over several files."""
    ranges = [range_number(df, c) for c in columns]
    bits = [F.shiftleft(F.shiftright(r, bit).bitwiseAND(F.lit(1)), bit * len(columns) + k) for bit in range(RANGE_BITS) for k, r in enumerate(ranges)]
    place = bits[0]
    for bit in bits[1:]:
        place = place.bitwiseOR(bit)
    return df.withColumn("__place", place).repartitionByRange(partitions, "__place", *columns).sortWithinPartitions("__place", *columns).drop("__place")


def read_share(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """(column_name, files, rows, read_share): the share of files that a lookup of one value must read,
    judged by each file's lowest and highest value and averaged over all rows.

    Only the ranges of the files reach the driver; rows are counted between the ends of those ranges."""
    table = spark.read.parquet(folder)
    ranges = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(column).alias("low"), F.max(column).alias("high"), F.count("*").alias("n")).collect()
    ends = sorted({x for r in ranges for x in (r.low, r.high) if x is not None})
    shared = spark.sparkContext.broadcast(ends)

    @F.arrow_udf("long")
    def cell_of(values: pa.Array) -> pa.Array:
        """Odd numbers for the ends themselves, even ones for what lies between them."""
        ends, out = shared.value, []
        for value in values.to_pylist():
            at = bisect_left(ends, value)
            out.append(2 * at + (at < len(ends) and ends[at] == value))
        return pa.array(out, pa.int64())

    values = table.where(F.col(column).isNotNull()).groupBy(column).count()
    counts = {r.cell: r.n for r in values.groupBy(cell_of(F.col(column)).alias("cell")).agg(F.sum("count").alias("n")).collect()}
    before = [0, *accumulate(counts.get(cell, 0) for cell in range(2 * len(ends) + 1))]
    place = {end: 2 * i + 1 for i, end in enumerate(ends)}
    rows = sum(r.n for r in ranges)
    read = sum(before[place[r.high] + 1] - before[place[r.low]] for r in ranges if r.low is not None)
    share = read / (rows * len(ranges)) if rows else 0.0
    return spark.createDataFrame([(column, len(ranges), rows, share)], "column_name string, files long, rows long, read_share double")


def cluster_events_two_ways(spark: SparkSession, data_dir: str, folder: str | None = None, target_bytes: int = 128 * MIB) -> DataFrame:
    """The clickstream rewritten so that lookups by user and by time both skip most files; what each must read."""
    out, columns = folder or fresh_dir(spark, "events-clustered"), ["user_id", "event_timestamp"]
    parts = clustered_files(spark, table_path(data_dir, "web_events"), target_bytes, 16)
    cluster_all_ways(events(spark, data_dir), columns, parts).write.mode("errorifexists").parquet(out)
    return read_share(spark, out, columns[0]).union(read_share(spark, out, columns[1]))


def cluster_events_by_user(
    spark: SparkSession, data_dir: str, folder: str | None = None, target_bytes: int = 128 * MIB
) -> DataFrame:
    """The clickstream rewritten so rows of one user sit together (sorted by user, time)."""
    out = folder or fresh_dir(spark, "events-clustered")
    parts = clustered_files(spark, table_path(data_dir, "web_events"), target_bytes, 2)
    cluster(events(spark, data_dir), ["user_id", "event_timestamp"], parts).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- copies


def reconcile(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Row counts of both sides and rows missing from / extra in the copy, with multiplicity.

    Both sides are stacked and equal rows counted together, so each is read and shuffled once."""
    sides = [df.select(F.struct(*source.columns).alias("row"), F.lit(k).alias("side")) for k, df in enumerate((source, copy))]
    rows = sides[0].union(sides[1]).groupBy("row").agg(F.count_if(F.col("side") == 0).alias("a"), F.count_if(F.col("side") == 1).alias("b"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return rows.agg(
        total(F.col("a")).alias("source_rows"), total(F.col("b")).alias("copy_rows"),
        total(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("missing_rows"), total(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("extra_rows"),
    )


def copy_table(spark: SparkSession, df: DataFrame, folder: str, fmt: str = "parquet") -> DataFrame:
    """An independent copy of ``df`` in ``folder`` and format ``fmt``, read back with the
    original schema."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.save(folder)
    reader = spark.read.schema(df.schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(folder)


def copy_table_reconcile(spark: SparkSession, data_dir: str, folder: str | None = None, fmt: str = "json") -> DataFrame:
    """Copy the results feed to another folder and format, then reconcile both directions."""
    source = read_table(spark, data_dir, "results")
    copy = copy_table(spark, source, folder or fresh_dir(spark, f"results-{fmt}"), fmt)
    return reconcile(source, copy)


COPY_TABLE_RECONCILE_SQL = """
SELECT count(*) AS source_rows, count(*) AS copy_rows, CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows
FROM results
"""

# ---------------------------------------------------------------- raw layer


def register_external(spark: SparkSession, database: str, name: str, folder: str, fmt: str = "parquet", **options) -> None:
    """Register ``folder`` as external table ``database.name`` with the feed's declared schema.

    No data is copied, and dropping the table leaves the files in place.  An earlier
    external registration of the name is replaced; a managed table of that name (whose drop
    would delete its files) is an error."""
    full = f"{database}.{name}"
    if spark.catalog.tableExists(full):
        if spark.catalog.getTable(full).tableType != "EXTERNAL":
            raise ValueError(f"{full} exists and is not an external table; not replacing it")
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(f"{database}.{name}", path=folder, source=fmt, schema=schema_of(name), **options)


def raw_layer(spark: SparkSession, database: str, location: str, folders: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """Create the raw layer database if absent and register every landing folder in it;
    returns table name, row count through the catalog and whether the table is external."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, folder in folders.items():
        register_external(spark, database, name, folder, fmt)
    rows = []
    for name in folders:
        table = spark.catalog.getTable(f"{database}.{name}")
        rows.append((name, spark.table(f"{database}.{name}").count(), table.tableType == "EXTERNAL"))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, is_external boolean")


def raw_layer_tables(spark: SparkSession, data_dir: str, database: str = "raw_layer") -> DataFrame:
    """Register the racing feeds of ``data_dir`` as external tables of a raw layer database."""
    location = fresh_dir(spark, "raw-layer-db")
    folders = {name: table_path(data_dir, name) for name in RACING_SCHEMAS}
    return raw_layer(spark, database, location, folders)


RAW_LAYER_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, true AS is_external FROM {n}" for n in RACING_SCHEMAS
)

# Every clickstream row as stored: what an export, compaction or clustering must give back.
EVENT_ROWS_SQL = "SELECT * FROM web_events"
