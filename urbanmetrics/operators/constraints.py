"""Warehouse constraints on conformed facts.

A fact is valid when no column is NULL and both keys exist in their
dimensions.  Violations are reported row by row with the sorted, distinct list
of reasons, so a load can set them aside before writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from urbanmetrics.operators.joins import bounded_broadcast

# Reason codes, in the sorted order they are reported.
REASONS = ["date_null", "measure_null", "metric_null", "metric_unknown", "station_null", "station_unknown"]


def with_reasons(facts: DataFrame, dim_station: DataFrame, dim_metric: DataFrame) -> DataFrame:
    """Add ``reasons array<string>`` (empty when the row is valid)."""
    metrics = bounded_broadcast(dim_metric.select(F.col("metric_id").cast("int").alias("_mk"))
                                .distinct().withColumn("_metric_known", F.lit(True)))
    stations = bounded_broadcast(dim_station.select(F.col("station_id").cast("bigint").alias("_sk"))
                                 .distinct().withColumn("_station_known", F.lit(True)))
    df = (facts.join(metrics, facts["metric_id"] == F.col("_mk"), "left")
          .join(stations, facts["station_id"] == F.col("_sk"), "left"))
    checks = [
        F.when(F.col("date").isNull(), F.lit("date_null")),
        F.when(F.col("measure").isNull(), F.lit("measure_null")),
        F.when(F.col("metric_id").isNull(), F.lit("metric_null")),
        F.when(F.col("metric_id").isNotNull() & F.col("_metric_known").isNull(), F.lit("metric_unknown")),
        F.when(F.col("station_id").isNull(), F.lit("station_null")),
        F.when(F.col("station_id").isNotNull() & F.col("_station_known").isNull(), F.lit("station_unknown")),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*checks)))
    return df.withColumn("reasons", reasons).drop("_mk", "_sk", "_metric_known", "_station_known")


def check_fact_constraints(facts: DataFrame, dim_station: DataFrame, dim_metric: DataFrame) -> DataFrame:
    """Each violating row with its four fact columns and ``reasons``."""
    checked = with_reasons(facts, dim_station, dim_metric)
    return checked.where(F.size("reasons") > 0)


def split_valid(facts: DataFrame, dim_station: DataFrame, dim_metric: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``; rejected rows carry ``reasons``.

    The checked rows are computed once per consumer; callers that use both
    sides should persist or checkpoint ``facts`` first.
    """
    checked = with_reasons(facts, dim_station, dim_metric)
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    rejected = checked.where(F.size("reasons") > 0)
    return valid, rejected
