"""Sales and lending analyses over the order lines: product revenue by year, part
availability, and library-style loans (a line is a loan of the part's title)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.sources.tables import read_table

MONEY = "decimal(18,2)"


def line_revenue(lines: DataFrame) -> DataFrame:
    """Revenue of a line, price × (1 − discount), in exact decimals rounded half-up to cents."""
    price = F.col("l_extendedprice").cast(MONEY)
    discount = F.col("l_discount").cast(MONEY)
    return lines.withColumn("revenue", F.round(price * (F.lit(1).cast(MONEY) - discount), 2).cast(MONEY))


def product_sales_by_year(spark: SparkSession, data_dir: str, min_total: str = "100.00") -> DataFrame:
    """Per product and order year: line count, min, max, mean and total revenue, for groups
    whose total exceeds ``min_total``.  Lines are aggregated before the part names join."""
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey", "l_extendedprice", "l_discount")
    orders = read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("l_orderkey"), F.year("o_orderdate").alias("order_year")
    )
    parts = read_table(spark, data_dir, "part").select(F.col("p_partkey"), "p_name")
    rev = line_revenue(lines).join(orders, "l_orderkey").join(
        parts.select(F.col("p_partkey").alias("l_partkey")), "l_partkey", "left_semi"
    )
    agg = rev.groupBy(F.col("l_partkey").alias("p_partkey"), "order_year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("revenue").alias("min_rev"),
        F.max("revenue").alias("max_rev"),
        F.round(F.avg("revenue"), 2).cast(MONEY).alias("mean_rev"),
        F.sum("revenue").cast(MONEY).alias("total_rev"),
    ).filter(F.col("total_rev") > F.lit(min_total).cast(MONEY))
    return agg.join(parts, "p_partkey").select(
        "p_partkey", F.col("order_year").cast("int"), "p_name", "lines", "min_rev", "max_rev", "mean_rev", "total_rev"
    )


PRODUCT_SALES_BY_YEAR_SQL = """
WITH l AS (SELECT l.l_partkey, year(o.o_orderdate) AS order_year,
                  round(CAST(l.l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l.l_discount AS DECIMAL(18,2))), 2) AS revenue
           FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN part p ON l.l_partkey = p.p_partkey)
SELECT l.l_partkey AS p_partkey, CAST(l.order_year AS INTEGER) AS order_year, p.p_name, count(*) AS lines,
       CAST(min(revenue) AS DECIMAL(18,2)) AS min_rev, CAST(max(revenue) AS DECIMAL(18,2)) AS max_rev,
       CAST(CAST((2 * CAST(sum(revenue) * 100 AS HUGEINT) + count(revenue)) // (2 * count(revenue)) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(18,2)) AS mean_rev,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS total_rev
FROM l JOIN part p ON l.l_partkey = p.p_partkey
GROUP BY l.l_partkey, l.order_year, p.p_name HAVING sum(revenue) > 100.00
"""


def part_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity and number of lines per part over all order lines."""
    return read_table(spark, data_dir, "lineitem").groupBy("l_partkey").agg(
        F.sum("l_quantity").alias("total_quantity"), F.count(F.lit(1)).alias("lines")
    )


PART_AVAILABILITY_SQL = "SELECT l_partkey, sum(l_quantity) AS total_quantity, count(*) AS lines FROM lineitem GROUP BY l_partkey"


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One loan per order line: lent on the order date, returned on the ship date unless that
    falls before the lending date (then not returned)."""
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey", "l_shipdate")
    orders = read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("l_orderkey"), F.to_date("o_orderdate").alias("lent")
    )
    ship = F.to_date("l_shipdate")
    return lines.join(orders, "l_orderkey", "left").select(
        "l_partkey", "lent", F.when(ship < F.col("lent"), F.lit(None)).otherwise(ship).alias("returned")
    )


def loan_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open loans, the author with most distinct titles lent (ties: lowest name), and the
    mean loan length in whole days over returned loans — one row."""
    ln = loans(spark, data_dir)
    stats = ln.agg(
        F.count_if(F.col("returned").isNull()).alias("open_loans"),
        F.avg(F.datediff("returned", "lent")).alias("mean_loan_days"),
    )
    parts = read_table(spark, data_dir, "part").select(F.col("p_partkey").alias("l_partkey"), "p_name", "p_brand")
    titles = (
        read_table(spark, data_dir, "lineitem").select("l_partkey").join(parts, "l_partkey")
        .filter(F.col("p_brand").isNotNull())
        .groupBy("p_brand").agg(F.count_distinct("p_name").alias("titles"))
    )
    top = titles.orderBy(F.desc("titles"), F.asc("p_brand")).limit(1)
    # The two one-row results are stacked and collapsed by one aggregation (no join).
    stacked = stats.select(
        "open_loans", "mean_loan_days", F.lit(None).cast("string").alias("top_author"),
        F.lit(None).cast("bigint").alias("top_author_titles"),
    ).unionByName(top.select(
        F.lit(None).cast("bigint").alias("open_loans"), F.lit(None).cast("double").alias("mean_loan_days"),
        F.col("p_brand").alias("top_author"), F.col("titles").alias("top_author_titles"),
    ))
    return stacked.agg(
        F.max("open_loans").alias("open_loans"), F.max("top_author").alias("top_author"),
        F.max("top_author_titles").alias("top_author_titles"), F.max("mean_loan_days").alias("mean_loan_days"),
    )


LOAN_ANALYSIS_SQL = """
WITH ln AS (SELECT l.l_partkey, CAST(o.o_orderdate AS DATE) AS lent,
                   CASE WHEN CAST(l.l_shipdate AS DATE) < CAST(o.o_orderdate AS DATE) THEN NULL ELSE CAST(l.l_shipdate AS DATE) END AS returned
            FROM lineitem l LEFT JOIN orders o ON l.l_orderkey = o.o_orderkey),
s AS (SELECT count(*) FILTER (WHERE returned IS NULL) AS open_loans, avg(returned - lent) AS mean_loan_days FROM ln),
t AS (SELECT p.p_brand AS top_author, count(DISTINCT p.p_name) AS top_author_titles
      FROM ln JOIN part p ON ln.l_partkey = p.p_partkey WHERE p.p_brand IS NOT NULL
      GROUP BY p.p_brand ORDER BY top_author_titles DESC, top_author ASC LIMIT 1)
SELECT s.open_loans, t.top_author, t.top_author_titles, s.mean_loan_days FROM s LEFT JOIN t ON true
"""
