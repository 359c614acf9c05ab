"""Forecast daily series a few days ahead with weights learned from their own past.

A forecast starts from the series' mean and moves towards its latest value, its
mean over the last weeks and its level at the same time a year before.  How
far it moves is learned for each metric and each number of days ahead, by least
squares over all earlier days of all the metric's series.  Spark sums up the
products; only one small equation for each metric and day ahead is solved on the driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

DAYS_AHEAD = 7
RECENT_DAYS = 28
# Days around the same date a year before.
SEASON = (372, 358)
PULLS = ("latest", "recent", "season")
# Keeps weights near zero where a metric has few facts; counted in variances of ten days.
RIDGE = 10.0


def _pulls(ahead: int) -> Column:
    """What is known ``ahead`` days before a row: the mean so far and each pull's distance from it."""
    days = Window.partitionBy("metric_id", "station_id").orderBy("_day")
    past = days.rangeBetween(Window.unboundedPreceding, -ahead)
    mean = F.avg("_value").over(past)
    known = {"latest": F.last("_value", ignorenulls=True).over(past),
             "recent": F.avg("_value").over(days.rangeBetween(-ahead - RECENT_DAYS + 1, -ahead)),
             "season": F.avg("_value").over(days.rangeBetween(-SEASON[0], -SEASON[1]))}
    return F.struct(F.lit(ahead).alias("ahead"), mean.alias("mean"),
                    *[F.coalesce(known[p] - mean, F.lit(0.0)).alias(p) for p in PULLS])


def _weights(past: DataFrame) -> list[tuple]:
    """``(metric_id, ahead, weight of each pull)``, from sums of products over all past days."""
    miss = F.col("_value") - F.col("p.mean")
    pulls = [F.col(f"p.{p}") for p in PULLS]
    sums = past.groupBy("metric_id", "p.ahead").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(a * b) for a in pulls for b in pulls]).alias("products"),
        F.array(*[F.sum(a * miss) for a in pulls]).alias("targets"))
    weights = []
    for row in sums.toLocalIterator():
        products = np.array(row.products).reshape(len(PULLS), len(PULLS))
        ridge = RIDGE * max(np.trace(products) / row.n, 1e-9)
        solved = np.linalg.solve(products + ridge * np.eye(len(PULLS)), np.array(row.targets))
        weights.append((row.metric_id, row.ahead, *map(float, solved)))
    return weights


def forecast_series(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """``predicted`` for each series and each of the seven days after ``as_of``.

    ``facts`` has one row per ``metric_id``, ``station_id`` and ``date`` with its
    ``measure``.  Facts after ``as_of`` are ignored, and a series without an earlier
    one gets no forecast.  Values below zero, which no concentration takes, become zero.
    """
    spark, day = facts.sparkSession, F.lit(as_of).cast("date")
    known = facts.where((F.col("date") <= day) & F.col("measure").isNotNull()).select(
        "metric_id", "station_id", "date", F.col("measure").cast("double").alias("_value"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(DAYS_AHEAD)))
    coming = known.select("metric_id", "station_id").distinct().select("metric_id", "station_id", ahead.alias("_ahead")).select(
        "metric_id", "station_id", F.date_add(day, F.col("_ahead")).alias("date"), F.lit(None).cast("double").alias("_value"))
    rows = known.unionByName(coming).withColumn("_day", F.unix_date("date"))
    rows = rows.select("metric_id", "station_id", "date", "_value", F.array(*map(_pulls, range(1, DAYS_AHEAD + 1))).alias("_pulls"))
    past = rows.where("_value is not null").select("metric_id", "_value", F.explode("_pulls").alias("p"))
    weights = spark.createDataFrame(_weights(past.where("p.mean is not null")), "metric_id int, _ahead int, " + ", ".join(
        f"_{p} double" for p in PULLS))
    # A coming day's own distance from as_of says which of its pulls apply.
    future = rows.where("_value is null").withColumn("_ahead", F.date_diff("date", day)).withColumn(
        "p", F.element_at("_pulls", F.col("_ahead")))
    moved = sum((F.coalesce(f"_{p}", F.lit(0.0)) * F.col(f"p.{p}") for p in PULLS), F.col("p.mean"))
    return future.join(F.broadcast(weights), ["metric_id", "_ahead"], "left").select(
        "metric_id", "station_id", "date", F.greatest(moved, F.lit(0.0)).alias("predicted"))
