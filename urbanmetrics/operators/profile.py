"""Data profiles of the raw feeds: NULLs, code frequencies, completeness, lag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from urbanmetrics.functions.dates import date_from_parts
from urbanmetrics.functions.measures import HOUR_COLUMNS


def null_profile(df: DataFrame) -> DataFrame:
    """``(column_name, null_rows)`` for every column with at least one NULL.

    One scan counts all columns at once; the single result row is unpivoted.
    """
    counts = df.select(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column_name", "null_rows")
    return long.where(F.col("null_rows") > 0).select("column_name", F.col("null_rows").cast("bigint"))


def value_counts(df: DataFrame, column: str, name: str = "rows") -> DataFrame:
    """Rows per value of ``column`` (NULL excluded), most frequent first."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(name).desc(), F.col(column).asc()))


def reported_hours(columns=HOUR_COLUMNS):
    """Number of non-NULL hour values in a row."""
    return reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in columns])


def hourly_completeness(feed_name: str, raw: DataFrame) -> DataFrame:
    """Landings and best reported-hour count per station, metric code and data day."""
    df = raw.select("ESTACION", "MAGNITUD", date_from_parts("ANO", "MES", "DIA").alias("data_day"),
                    "landed_on", reported_hours().alias("_hours"))
    out = df.groupBy("ESTACION", "MAGNITUD", "data_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("landed_on").alias("landings"),
        F.max("_hours").cast("int").alias("best_hours"))
    return out.select(F.lit(feed_name).alias("feed"), "ESTACION", "MAGNITUD", "data_day", "rows", "landings",
                      "best_hours", (F.col("best_hours") == 24).cast("int").alias("full_days"))


def preview(df: DataFrame, order: list[str], n: int = 5, last: bool = False) -> DataFrame:
    """First (or last) ``n`` rows by an explicit order: a top-k, never a full sort to the driver."""
    keys = [F.col(c).desc() if last else F.col(c).asc() for c in order]
    return df.orderBy(*keys).limit(n)


def peak_level(df: DataFrame, column: str) -> DataFrame:
    """Largest value of one column as a one-row table."""
    return df.agg(F.max(column).alias(f"max_{column}"))
