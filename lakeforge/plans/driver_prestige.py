"""Drivers of all eras compared by whom they beat.

A driver hands their own standing on to those who beat them, so drivers who never met are linked
through shared rivals.  In every race a driver loses once to each driver who finished before them;
the field of a race is small, so its pairs are few, and they are counted once before the scores are
worked out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.plans.racing_reports import current_results
from lakeforge.sources.store import stage
from lakeforge.sources.tables import read_table

HANDED_ON = 0.85  # share of a driver's score that goes to those who beat them
PRECISION = 0.0005  # largest relative error of a score
STEPS = 6  # steps planned together before their result is written


def defeats(places: DataFrame) -> DataFrame:
    """(loser, winner, share) from (race, driver, place): the share of the loser's defeats that were against the winner."""
    loser = places.select("race", F.col("driver").alias("loser"), F.col("place").alias("behind"))
    winner = places.select("race", F.col("driver").alias("winner"), "place")
    met = loser.join(winner, "race").where("behind > place").groupBy("loser", "winner").agg(F.count("*").alias("losses"))
    met = stage(met, "defeats")
    totals = met.groupBy("loser").agg(F.sum("losses").alias("total"))
    return met.join(totals, "loser").select("loser", "winner", "losses", (F.col("losses") / F.col("total")).alias("share"))


def prestige(drivers: DataFrame, beaten: DataFrame) -> DataFrame:
    """(driver, score) for every row of ``drivers``; the scores add up to 1.

    Undefeated drivers hand their score to everybody alike.  That only scales all scores, so each
    driver starts from 1, takes what the beaten ones hand on, and the sum is set to 1 at the end.

    After every few steps all scores are scaled so that what is handed on adds up; what is then
    still missing bounds the error of each score, and the steps end when it is small enough."""

    def step(scores: DataFrame) -> DataFrame:
        given = beaten.join(scores.withColumnRenamed("driver", "loser"), "loser")
        given = given.select(F.col("winner").alias("driver"), (HANDED_ON * F.col("share") * F.col("score")).alias("score"))
        return drivers.select("driver", F.lit(1.0).alias("score")).union(given).groupBy("driver").agg(F.sum("score").alias("score"))

    losers = beaten.select(F.col("loser").alias("driver")).distinct().withColumn("loses", F.lit(True))
    scores = drivers.select("driver", F.lit(1.0).alias("score"))
    while True:
        for _ in range(STEPS):
            scores = step(scores)
        scores = stage(scores, "prestige")
        after = step(scores).withColumnRenamed("score", "after")
        found = scores.join(after, "driver").join(losers, "driver", "left").agg(
            F.count("*").alias("n"), F.sum("score").alias("total"), F.sum(F.when(F.col("loses"), F.col("score")).otherwise(0.0)).alias("handing"),
            F.sum(F.abs(F.col("after") - F.col("score"))).alias("change"),
        ).first()
        if not found.n or found.change / (1 - HANDED_ON) <= PRECISION:
            return scores.withColumn("score", F.col("score") / F.lit(found.total))
        scores = scores.withColumn("score", F.col("score") * F.lit(found.n / (found.total - HANDED_ON * found.handing)))


def driver_prestige(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races, losses and score of every driver with a result."""
    results = current_results(read_table(spark, data_dir, "results"), ["raceId", "driverId", "positionOrder"]).where("driverId IS NOT NULL")
    places = results.groupBy(F.col("raceId").alias("race"), F.col("driverId").alias("driver")).agg(F.min("positionOrder").alias("place"))
    places = stage(places, "race-places")
    beaten = stage(defeats(places), "defeat-shares")
    drivers = stage(places.groupBy("driver").agg(F.count("race").alias("races")), "drivers")
    losses = beaten.groupBy(F.col("loser").alias("driver")).agg(F.sum("losses").alias("losses"))
    names = read_table(spark, data_dir, "drivers").groupBy(F.col("driverId").alias("driver")).agg(F.min("driverRef").alias("driver_ref"))
    return drivers.join(prestige(drivers, beaten), "driver").join(losses, "driver", "left").join(names, "driver", "left").select(
        F.col("driver").alias("driver_id"), "driver_ref", "races", F.coalesce("losses", F.lit(0)).alias("losses"), "score"
    )
