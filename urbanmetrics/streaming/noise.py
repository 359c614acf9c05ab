"""Continuous noise landing by data day.

The noise feed is cumulative and republishes rows unchanged, so each
micro-batch lands only rows that are not yet in their data-day partition
(rows compare on every column but ``published_on``, NULLs equal).  Late
publications append into their own day's partition.  A replayed batch finds
its rows already landed and appends nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from urbanmetrics.functions.dates import date_from_parts
from urbanmetrics.plans.landing import NOISE_COLUMNS, NOISE_LANDED_SCHEMA
from urbanmetrics.session import ensure_spark_checkpoint, path_exists
from urbanmetrics.sinks.files import cluster_by
from urbanmetrics.streaming.common import file_stream, run_available


def new_rows(batch: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Distinct real-day rows of the batch that are not landed yet."""
    rows = batch.select(*NOISE_COLUMNS).distinct().withColumn("data_day", date_from_parts("anio", "mes", "dia"))
    rows = rows.where(F.col("data_day").isNotNull())
    if landed is None:
        return rows
    days = rows.select("data_day").distinct()
    # Only the partitions of the batch's days are read.
    existing = landed.join(days, "data_day", "left_semi")
    cond = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(existing[c]) for c in NOISE_COLUMNS + ["data_day"]])
    return rows.join(existing, cond, "left_anti")


def land_noise_stream(spark: SparkSession, source: str, landing: str, checkpoint: str, schema) -> None:
    """Land every noise publication that has arrived in ``source`` into ``landing``."""
    ensure_spark_checkpoint(spark)
    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = spark.read.schema(NOISE_LANDED_SCHEMA).parquet(landing) if path_exists(spark, landing) else None
        # Materialise before appending: the rows depend on the folder being appended to.
        fresh = new_rows(batch, landed).checkpoint(eager=True)
        cluster_by(fresh, "data_day").write.mode("append").partitionBy("data_day").parquet(landing)

    run_available(file_stream(spark, source, schema), handle, checkpoint, "noise-landing")


def read_landed_noise(spark: SparkSession, landing: str) -> DataFrame:
    return spark.read.schema(NOISE_LANDED_SCHEMA).parquet(landing)
