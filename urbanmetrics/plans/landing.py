"""Landing jobs: raw feeds written as partitions of the landing zone.

Every landing writes one partition per day with dynamic partition overwrite,
so a daily run (the job restricted to one day) or a rerun replaces exactly its
own partitions and never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from urbanmetrics.functions.dates import date_from_parts, to_day
from urbanmetrics.functions.measures import HOUR_COLUMNS
from urbanmetrics.operators.grid import GRID_VARIABLES, LANDED_TYPE, flatten_payloads
from urbanmetrics.session import list_folder, new_run_folder
from urbanmetrics.sinks.files import write_partitions
from urbanmetrics.tables import Tables

HOURLY_KEYS = ["ESTACION", "MAGNITUD", "PUNTO_MUESTREO", "ANO", "MES", "DIA"]
HOURLY_LANDED_SCHEMA = ", ".join(
    ["ESTACION int", "MAGNITUD int", "PUNTO_MUESTREO string", "ANO int", "MES int", "DIA int"]
    + [f"{h} decimal(14,5)" for h in HOUR_COLUMNS] + ["ingest_date date"])
NOISE_COLUMNS = ["NMT", "anio", "mes", "dia", "tipo", "LAEQ", "LAS01", "LAS10", "LAS50", "LAS90", "LAS99"]
NOISE_LANDED_SCHEMA = ("NMT int, anio int, mes int, dia int, tipo string, LAEQ decimal(10,3), LAS01 decimal(10,3), "
                       "LAS10 decimal(10,3), LAS50 decimal(10,3), LAS90 decimal(10,3), LAS99 decimal(10,3), "
                       "data_day date")
GRID_LANDED_SCHEMA = ", ".join(["district string", "time timestamp_ntz"]
                               + [f"{v} decimal(14,5)" for v in GRID_VARIABLES] + ["ingest_date date"])


def hourly_snapshot(raw: DataFrame, run_day=None) -> DataFrame:
    """Key and hour columns with ``ingest_date``; validity flags are dropped, never applied."""
    if run_day is not None:
        raw = raw.where(F.col("landed_on") == F.lit(to_day(run_day)))
    return raw.select(*HOURLY_KEYS, *HOUR_COLUMNS, F.col("landed_on").alias("ingest_date"))


def _land_hourly(spark, raw, name, run_day, out):
    out = out or new_run_folder(spark, f"{name}-landing")
    path = f"{out}/{name}"
    write_partitions(hourly_snapshot(raw, run_day), path, "ingest_date")
    return spark.read.schema(HOURLY_LANDED_SCHEMA).parquet(path)


def land_air_snapshot(spark: SparkSession, tables: str, run_day=None, out: str | None = None) -> DataFrame:
    """Land the air feed by run day (all run days unless ``run_day`` is given)."""
    return _land_hourly(spark, Tables(spark, tables).air_hourly, "air_quality", run_day, out)


def land_city_weather_snapshot(spark: SparkSession, tables: str, run_day=None, out: str | None = None) -> DataFrame:
    """Land the municipal weather feed by run day."""
    return _land_hourly(spark, Tables(spark, tables).weather_hourly, "city_weather", run_day, out)


def gridded_rows(payloads: DataFrame) -> DataFrame:
    """Hourly rows of every response, tagged with district, landed under the request day."""
    flat = flatten_payloads(payloads, LANDED_TYPE, keep=("district", "requested_on"))
    return flat.select("district", "time", *GRID_VARIABLES, F.col("requested_on").alias("ingest_date"))


def land_gridded_weather(spark: SparkSession, tables: str, run_day=None, out: str | None = None) -> DataFrame:
    """Land the flattened gridded-weather responses by request day."""
    payloads = Tables(spark, tables).grid_payloads
    if run_day is not None:
        payloads = payloads.where(F.col("requested_on") == F.lit(to_day(run_day)))
    out = out or new_run_folder(spark, "gridded-landing")
    path = f"{out}/gridded_weather"
    write_partitions(gridded_rows(payloads), path, "ingest_date")
    return spark.read.schema(GRID_LANDED_SCHEMA).parquet(path)


def noise_by_day(noise: DataFrame, mark, run_date) -> DataFrame:
    """The cumulative noise feed as known on ``run_date``, per data day in ``[mark, run_date]``.

    Rows equal in every column but ``published_on`` count once; rows naming no
    real day are dropped.  Empty when ``mark`` is after ``run_date``.
    """
    m, r = to_day(mark), to_day(run_date)
    known = noise.where(F.col("published_on") <= F.lit(r)).select(*NOISE_COLUMNS).distinct()
    known = known.withColumn("data_day", date_from_parts("anio", "mes", "dia"))
    return known.where(F.col("data_day").between(F.lit(m), F.lit(r)))


def land_noise_by_day(spark: SparkSession, tables: str, mark="2024-01-02", run_date="2024-01-09",
                      out: str | None = None) -> DataFrame:
    """Split the published noise feed into one partition per data day, from the mark to the run day.

    Days without rows write nothing; January is landed like any month.
    """
    rows = noise_by_day(Tables(spark, tables).noise_daily, mark, run_date)
    out = out or new_run_folder(spark, "noise-landing")
    path = f"{out}/noise"
    write_partitions(rows, path, "data_day")
    if not any(name.startswith("data_day=") for name in list_folder(spark, path)):
        return spark.createDataFrame([], NOISE_LANDED_SCHEMA)
    landed = spark.read.schema(NOISE_LANDED_SCHEMA).parquet(path)
    return landed.where(F.col("data_day").between(F.lit(to_day(mark)), F.lit(to_day(run_date))))
