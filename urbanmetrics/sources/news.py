"""Readers for landed news files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from urbanmetrics.functions.dates import file_stamp, stamp_date, trailing_window

LANDED_NEWS_SCHEMA = "title string, link string, description string, journal string"
STORE_SCHEMA = "title string, link string, description string, journal string, date date, sentiment float"


def daily_file_glob(folder: str, prefix: str, days, suffix: str) -> str:
    """One glob naming each day's file; days whose file is missing are skipped by the scan."""
    names = ",".join(f"{prefix}{file_stamp(d)}{suffix}" for d in days)
    return f"{folder.rstrip('/')}/{{{names}}}"


def read_news_week(spark: SparkSession, folder: str, as_of, prefix: str = "noticias_") -> DataFrame:
    """The week's daily landed news files (each one JSON array), with ``date`` from the file name.

    Missing days are skipped; the scan fails when no file of the week exists.
    A schema is always given, so a file holding ``[]`` simply adds no rows.
    """
    import datetime as dt
    start, end = trailing_window(as_of)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    glob = daily_file_glob(folder, prefix, days, ".json")
    raw = spark.read.schema(LANDED_NEWS_SCHEMA).option("multiLine", True).json(glob)
    return raw.select("title", "link", "description", "journal",
                      stamp_date(F.col("_metadata.file_name")).alias("date"))


def read_json_lines(spark: SparkSession, folder: str, schema: str = STORE_SCHEMA) -> DataFrame:
    """Every ``*.json`` part file of a folder, one document per line; other files are ignored."""
    return spark.read.schema(schema).option("pathGlobFilter", "*.json").json(folder)
