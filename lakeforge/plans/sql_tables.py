"""Results kept with SQL table statements: CREATE TABLE AS SELECT, partition overwrite,
INSERT INTO, views of three scopes, REFRESH, DESCRIBE and SHOW.

The current results are built in two steps: a table created from the earlier batches,
then ``INSERT OVERWRITE`` of only the races the later batches touch (the table is created
with dynamic partition overwrite as its own option), each replaced by its full current
rows in table column order (partition column last).  Every run uses a new database, so
no earlier run's files are ever touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.plans.racing_reports import current_results
from lakeforge.session import fresh_dir
from lakeforge.sources import store
from lakeforge.sources.tables import read_table


def kind_of(spark: SparkSession, name: str) -> str:
    """Whether the catalog holds a table or a view under ``name``, and of which sort."""
    found = spark.catalog.getTable(name)
    if found.tableType == "TEMPORARY":
        return "view:global" if found.namespace == ["global_temp"] else "view:temporary"
    return "view:stored" if found.tableType == "VIEW" else f"table:{found.tableType.lower()}"


def results_sql_tables(spark: SparkSession, data_dir: str, database: str = "racing_sql") -> DataFrame:
    """Build the current results with SQL table statements; one row per object made:
    name, kind and rows through the catalog."""
    db = f"{database}_{uuid.uuid4().hex[:8]}"
    tag = db.rsplit("_", 1)[-1]
    spark.sql(f"CREATE DATABASE {db} COMMENT 'current race results' LOCATION '{fresh_dir(spark, db)}'")
    results = read_table(spark, data_dir, "results")
    middle = results.agg(F.max("file_date").alias("hi"), F.min("file_date").alias("lo")).first()
    cut = middle["lo"] if middle["lo"] == middle["hi"] else middle["lo"] + (middle["hi"] - middle["lo"]) / 2
    results.createOrReplaceTempView(f"results_{tag}")
    store.partition_last(current_results(results), ["raceId"]).createOrReplaceTempView(f"current_{tag}")
    current_results(results.filter(F.col("file_date") <= F.lit(cut))).createOrReplaceTempView(f"early_{tag}")

    store.list_in_few_tasks(spark)
    by_race = f"/*+ REPARTITION({store.writing_tasks(spark)}, raceId) */"  # one file a race, written by all cores
    spark.sql(
        f"CREATE TABLE {db}.results USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (raceId) "
        f"COMMENT 'current results' AS SELECT {by_race} * FROM early_{tag}"
    )
    spark.sql(f"CREATE TABLE {db}.load_log (step STRING, row_count BIGINT) USING parquet")
    spark.sql(f"INSERT INTO {db}.load_log SELECT 'created', count(*) FROM {db}.results")
    spark.sql(
        f"INSERT OVERWRITE TABLE {db}.results PARTITION (raceId) "
        f"SELECT {by_race} * FROM current_{tag} WHERE raceId IN "
        f"(SELECT raceId FROM results_{tag} WHERE file_date > :cut)", args={"cut": cut}
    )
    spark.sql(f"REFRESH TABLE {db}.results")
    spark.sql(f"INSERT INTO {db}.load_log SELECT 'overwritten', count(*) FROM {db}.results")

    spark.sql(f"CREATE OR REPLACE TEMP VIEW winners_{tag} AS SELECT * FROM {db}.results WHERE position = 1")
    spark.sql(f"CREATE OR REPLACE GLOBAL TEMP VIEW classified_{tag} AS SELECT * FROM {db}.results WHERE position IS NOT NULL")
    spark.sql(f"CREATE VIEW {db}.podiums AS SELECT * FROM {db}.results WHERE position <= 3")

    objects = {"results": f"{db}.results", "load_log": f"{db}.load_log", "podiums": f"{db}.podiums",
               "winners": f"winners_{tag}", "classified": f"global_temp.classified_{tag}"}
    rows = [(name, kind_of(spark, ref), spark.table(ref).count()) for name, ref in objects.items()]
    return spark.createDataFrame(rows, "name string, kind string, row_count bigint")


RESULTS_SQL_TABLES_SQL = """
WITH cur AS (SELECT DISTINCT * FROM results QUALIFY rank() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1)
SELECT 'results' AS name, 'table:managed' AS kind, count(*) AS row_count FROM cur
UNION ALL SELECT 'load_log', 'table:managed', 2
UNION ALL SELECT 'podiums', 'view:stored', count(*) FROM cur WHERE position <= 3
UNION ALL SELECT 'winners', 'view:temporary', count(*) FROM cur WHERE position = 1
UNION ALL SELECT 'classified', 'view:global', count(*) FROM cur WHERE position IS NOT NULL
"""
