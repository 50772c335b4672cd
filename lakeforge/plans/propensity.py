"""Who will buy: a model learned from users' earlier clickstream.

Events before a cutoff describe each user, purchases from it on are what the model learns to
foresee.  Features are one aggregation over all events, and Spark fits the model over all users that
are not held out, so nothing is sampled and no user's events are gathered in one place."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.plans.clickstream import revenue_col
from lakeforge.sources.store import stage
from lakeforge.sources.tables import read_table

CUTOFF = 1_678_838_400_000_000  # 2023-03-15 00:00 UTC in microseconds
HOUR = 3_600_000_000
NEAR_PURCHASE = ("cart", "checkout", "shipping", "payment", "finalize", "add_item", "product_view")
FEATURES = ("events", "purchases", "revenue", "lines", "days", "idle_hours", "known_hours", *(f"n_{name}" for name in NEAR_PURCHASE))


def user_features(events: DataFrame, cutoff: int) -> DataFrame:
    """One row per user seen before the cutoff: features from earlier events, and ``bought`` from later ones."""
    at = F.col("event_timestamp")
    early, bought = at < cutoff, revenue_col().isNotNull()
    log = lambda c: F.log1p(F.coalesce(c, F.lit(0)).cast("double"))
    columns = {
        "events": log(F.count_if(early)),
        "purchases": log(F.count_if(early & bought)),
        "revenue": log(F.sum(F.when(early, F.greatest(revenue_col(), F.lit(0.0))))),
        "lines": log(F.sum(F.when(early, F.greatest(F.size("items"), F.lit(0))))),
        "days": log(F.size(F.collect_set(F.when(early, F.floor(at / (24 * HOUR)))))),
        "idle_hours": log((cutoff - F.max(F.when(early, at))) / HOUR),
        "known_hours": log((cutoff - F.min(F.when(early, at))) / HOUR),
        **{f"n_{name}": log(F.count_if(early & (F.col("event_name") == name))) for name in NEAR_PURCHASE},
    }
    found = events.groupBy("user_id").agg(F.max(early).alias("seen"), F.coalesce(F.max(~early & bought), F.lit(False)).alias("bought"), *[c.alias(n) for n, c in columns.items()])
    return found.where("seen").drop("seen")


def purchase_propensity(spark: SparkSession, data_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """(user_id, bought, held_out, probability): the chance that a user buys at or after the cutoff.

    A fifth of the users, chosen by a hash of their id, is held out to measure the model.  If the
    others all did the same, everybody gets the share of buyers among them (0 if there are none)."""
    users = user_features(read_table(spark, data_dir, "web_events"), cutoff)
    users = stage(users.withColumn("held_out", F.pmod(F.xxhash64("user_id"), F.lit(5)) == 0), "user-features")
    shown = users.where("NOT held_out").withColumn("label", F.col("bought").cast("double"))
    share = shown.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return users.select("user_id", "bought", "held_out", F.lit(share).alias("probability"))
    steps = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]
    scored = Pipeline(stages=steps).fit(shown).transform(users)
    return scored.select("user_id", "bought", "held_out", vector_to_array("probability")[1].alias("probability"))
