"""Access to the warehouse and raw tables stored as Parquet in one folder.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of part files).
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from urbanmetrics.functions.measures import HOUR_COLUMNS

RAW_TABLES = ("air_hourly", "weather_hourly", "noise_daily", "grid_payloads")
DIMENSIONS = ("dim_metric", "dim_station", "code_map")
NEWS_TABLES = ("news_pages", "news_landed", "news_store", "noise_stations")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def read_wide_hours(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An hour-wide feed whose hours have six digits more than the table declares.

    Faulty sensors report values near 10^9, and some stored ones have a digit more
    than ``decimal(14,5)`` allows.  Arrays and Python functions fail on those
    unless the column has room for them.
    """
    wide = [T.StructField(f.name, T.DecimalType(20, 5)) if f.name in HOUR_COLUMNS else f
            for f in read_table(spark, folder, name).schema]
    return spark.read.schema(T.StructType(wide)).parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).air_hourly`` reads that table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
