"""Alerts for pollutants that reach the top of their scale, from landings as they arrive.

Each micro-batch conforms its landings and logs an alert for every metric,
station and day that reached the top and had no alert yet.  Batches are written
under their id, so a replayed one replaces itself and a restart raises nothing twice.
A landing may arrive in several batches, and an earlier one after a later one; the
log then holds a correction, and :func:`read_alerts` takes the alert of the earliest
landing with that landing's largest measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from urbanmetrics.operators.conform import conform_air_quality
from urbanmetrics.operators.constraints import split_valid
from urbanmetrics.operators.joins import bounded_broadcast
from urbanmetrics.operators.merge import TRIPLE
from urbanmetrics.session import ensure_spark_checkpoint, path_exists
from urbanmetrics.streaming.common import file_stream, run_available

ALERT_SCHEMA = "metric_id int, station_id bigint, date date, measure decimal(10,2), alerted_on date"


def _first_alert() -> Column:
    """The earliest landing's largest measure."""
    return F.min(F.struct("alerted_on", (-F.col("measure")).alias("down"))).alias("first")


def _first_alerts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*TRIPLE).agg(_first_alert()).select(
        *TRIPLE, (-F.col("first.down")).cast("decimal(10,2)").alias("measure"), "first.alerted_on")


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """One row for each metric, station and day that raised an alert."""
    if not path_exists(spark, alerts):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return _first_alerts(spark.read.schema(ALERT_SCHEMA).parquet(alerts))


def alert_stream(spark: SparkSession, source: str, schema, code_map: DataFrame, dim_station: DataFrame,
                 dim_metric: DataFrame, alerts: str, checkpoint: str) -> None:
    """Log the alerts of every air-quality landing that has arrived in ``source``.

    A metric without a ``scale_max`` alerts at 100.
    """
    ensure_spark_checkpoint(spark)
    tops = bounded_broadcast(dim_metric.select(F.col("metric_id").cast("int"), F.coalesce("scale_max", F.lit(100.0)).alias("top")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, _ = split_valid(conform_air_quality(batch, code_map, "landed_on"), dim_station, dim_metric)
        reached = valid.join(tops, "metric_id").where(F.col("measure").cast("double") >= F.col("top"))
        reached = _first_alerts(reached.withColumnRenamed("landed_on", "alerted_on")).checkpoint()
        if path_exists(spark, alerts):
            logged = spark.read.schema(f"{ALERT_SCHEMA}, batch_id long").parquet(alerts).where(F.col("batch_id") < batch_id)
            # Only this batch's keys are looked up, so the log itself is never shuffled.
            logged = logged.join(bounded_broadcast(reached.select(*TRIPLE)), TRIPLE, "left_semi")
            known = _first_alerts(logged).select(*TRIPLE, F.struct("alerted_on", (-F.col("measure")).alias("down")).alias("known"))
            own = F.struct("alerted_on", (-F.col("measure")).alias("down"))
            reached = reached.join(known, TRIPLE, "left").where(F.col("known").isNull() | (own < F.col("known"))).drop("known")
        reached.write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")

    run_available(file_stream(spark, source, schema), handle, checkpoint, "pollution-alerts")
