"""Row selections and small reshapes used across the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from urbanmetrics.functions.dates import to_day
from urbanmetrics.functions.links import link_date


def filter_day(df: DataFrame, day, year: str = "anio", month: str = "mes", dom: str = "dia") -> DataFrame:
    """Rows whose year, month and day columns name ``day``."""
    d = to_day(day)
    return df.where((F.col(year) == d.year) & (F.col(month) == d.month) & (F.col(dom) == d.day))


def filter_same_day_links(df: DataFrame, run_date_col: str = "landed_on") -> DataFrame:
    """Headlines whose link date equals their run day."""
    return df.where(link_date(F.col("link"), F.col("journal")) == F.col(run_date_col))


def fill_missing_measure(df: DataFrame, value=0) -> DataFrame:
    """NULL measures become ``value`` (the gridded feed's convention)."""
    return df.withColumn("measure", F.coalesce(F.col("measure"), F.lit(value).cast(df.schema["measure"].dataType)))


def find_documents(df: DataFrame, where: dict, include=None, exclude=None) -> DataFrame:
    """Equality selection with an include or an exclude projection."""
    out = df
    for column, value in where.items():
        out = out.where(F.col(column) == F.lit(value))
    if include:
        return out.select(*include)
    return out.drop(*exclude or ())


def unpivot_metrics(df: DataFrame, ids: list[str], metrics: list[str], name: str = "metric",
                    value: str = "measure") -> DataFrame:
    """Metric columns to ``(name, value)`` rows; NULL values are kept."""
    return df.unpivot(ids, metrics, name, value)


def metric_snapshot(facts: DataFrame, metric_id: int, day) -> DataFrame:
    """All facts of one metric on one day (the date filter prunes files)."""
    return facts.where((F.col("metric_id") == metric_id) & (F.col("date") == F.lit(to_day(day))))


def station_history(facts: DataFrame, station_id: int, metric_id: int) -> DataFrame:
    """One station's series for one metric, ordered by date then key."""
    return facts.where((F.col("station_id") == station_id) & (F.col("metric_id") == metric_id)).orderBy(
        "date", "measure_id")
