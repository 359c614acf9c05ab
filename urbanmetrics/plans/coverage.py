"""Coverage reports: stale series, scale calibration, gaps, missing and late landings, invalid hours."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from urbanmetrics.functions.dates import date_from_parts, day_spine, to_day
from urbanmetrics.functions.measures import FLAG_COLUMNS, HOUR_COLUMNS
from urbanmetrics.operators.grid import flatten_payloads
from urbanmetrics.operators.joins import bounded_broadcast
from urbanmetrics.tables import Tables, read_wide_hours


def fact_series_staleness(spark: SparkSession, tables: str) -> DataFrame:
    """Per (metric, station) series: first and last fact day and days behind the table's latest day.

    A series far behind the rest points at a dead or unmapped sensor.
    """
    facts = Tables(spark, tables).fact_measure
    series = facts.groupBy("metric_id", "station_id").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("facts"))
    latest = facts.agg(F.max("date").alias("_latest")).withColumn("_k", F.lit(1))
    # The one-row aggregate joins on a constant key (a broadcast equi-join).
    out = series.withColumn("_k", F.lit(1)).join(F.broadcast(latest), "_k")
    return out.select("metric_id", "station_id", "first_day", "last_day", "facts",
                      F.date_diff("_latest", "last_day").alias("days_behind"))


def display_scale_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Per metric: facts, and how many sit at or beyond each end of the display range.

    Metrics without a range use [0, 100].  Large shares at either end suggest
    the display scale needs review.
    """
    t = Tables(spark, tables)
    scales = bounded_broadcast(t.dim_metric.select("metric_id", "metric_name", "scale_min", "scale_max"))
    df = t.fact_measure.join(scales, "metric_id", "left")
    lo = F.coalesce(F.col("scale_min"), F.lit(0.0))
    hi = F.coalesce(F.col("scale_max"), F.lit(100.0))
    m = F.col("measure").cast("double")
    out = df.groupBy("metric_id", "metric_name").agg(
        F.count(F.lit(1)).alias("facts"), F.count_if(m <= lo).alias("at_or_below_min"),
        F.count_if(m >= hi).alias("at_or_above_max"), F.min("measure").alias("min_measure"),
        F.max("measure").alias("max_measure"), F.first(lo).alias("scale_min"), F.first(hi).alias("scale_max"))
    return out.select("metric_id", "metric_name", "facts", "at_or_below_min", "at_or_above_max",
                      (F.col("at_or_above_max") / F.col("facts")).alias("share_at_or_above_max"),
                      "min_measure", "max_measure", "scale_min", "scale_max")


def grid_coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of data days without any hourly value for a district, between its first and last covered day.

    Covered days come from every non-error response (the calendar day of each
    parseable hour).  Each gap is reported once with its first and last
    missing day; a window over each district's sorted covered days finds them,
    with no spine of all days.
    """
    hours = flatten_payloads(Tables(spark, tables).grid_payloads)
    days = hours.select("district", F.to_date("time").alias("day")).where(F.col("day").isNotNull()).distinct()
    w = Window.partitionBy("district").orderBy("day")
    nxt = days.withColumn("_next", F.lead("day").over(w))
    gaps = nxt.where(F.date_diff("_next", "day") > 1)
    return gaps.select("district", F.date_add("day", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"),
                       (F.date_diff("_next", "day") - 1).alias("missing_days"))


def station_gap_report(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of days without a fact inside each (metric, station) series.

    Distinct fact days are ordered per series and each jump of more than one
    day is a gap; a series holds at most one row per day, so the window never
    grows with duplicate loads or the busy station's volume.
    """
    facts = Tables(spark, tables).fact_measure
    days = facts.select("metric_id", "station_id", "date").distinct()
    w = Window.partitionBy("metric_id", "station_id").orderBy("date")
    nxt = days.withColumn("_next", F.lead("date").over(w))
    gaps = nxt.where(F.date_diff("_next", "date") > 1)
    return gaps.select("metric_id", "station_id", F.date_add("date", 1).alias("gap_start"),
                       F.date_sub("_next", 1).alias("gap_end"),
                       (F.date_diff("_next", "date") - 1).alias("missing_days"))


def missing_landing_days(spark: SparkSession, tables: str, start="2023-01-01", run_date="2024-12-31") -> DataFrame:
    """Per feed, the days from ``start`` to ``run_date`` for which nothing landed, to fetch them again.

    Noise lands by data day; the other feeds by landing or request day.  A day
    with only error responses of the weather grid counts as missing.
    """
    t = Tables(spark, tables)
    noise = t.noise_daily.where(F.col("published_on") <= F.lit(to_day(run_date)))
    landed = {
        "air": t.air_hourly.select("landed_on"),
        "weather": t.weather_hourly.select("landed_on"),
        "noise": noise.select(date_from_parts("anio", "mes", "dia")),
        "grid": flatten_payloads(t.grid_payloads, keep=("requested_on",)).select("requested_on"),
    }
    present = reduce(DataFrame.union, [df.toDF("missing_day").distinct().select(F.lit(feed).alias("feed"), "missing_day")
                                       for feed, df in landed.items()])
    feeds = F.explode(F.array(*map(F.lit, landed))).alias("feed")
    wanted = day_spine(spark, start, run_date).select(feeds, F.col("day").alias("missing_day"))
    return wanted.join(present, ["feed", "missing_day"], "left_anti")


def late_air_landings(spark: SparkSession, tables: str) -> DataFrame:
    """Air and weather rows first landed on or after the Monday batch that covers their data day.

    Such rows were never loaded, so they size a reload.  A row landed again
    unchanged counts once; a late correction counts even if an earlier value
    landed in time.
    """
    def late(feed: str, raw: DataFrame) -> DataFrame:
        first = raw.groupBy(*[c for c in raw.columns if c != "landed_on"]).agg(F.min("landed_on").alias("landed_on"))
        return (first.withColumn("data_day", date_from_parts("ANO", "MES", "DIA"))
                .withColumn("missed_batch", F.next_day("data_day", "Mon"))
                .where(F.col("landed_on") >= F.col("missed_batch"))
                .select(F.lit(feed).alias("feed"), "ESTACION", "MAGNITUD", "PUNTO_MUESTREO", "data_day", "landed_on",
                        "missed_batch", (F.date_diff("landed_on", "missed_batch") + 1).cast("int").alias("days_late")))
    t = Tables(spark, tables)
    return late("air", t.air_hourly).unionByName(late("weather", t.weather_hourly))


def invalid_hours_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, how hours flagged invalid distort the daily means, which include them.

    A complete row is distorted when its mean over valid hours, rounded to two
    places, differs from the mean over all 24, or when no hour is valid.
    """
    def total(hours):
        return F.aggregate(hours, F.lit(0).cast("decimal(20,5)"), lambda a, x: (a + x).cast("decimal(20,5)"))

    def mean(hours):
        return F.round(F.try_divide(total(hours), F.size(hours).cast("decimal(2,0)")), 2)

    rows = reduce(DataFrame.union, [
        read_wide_hours(spark, tables, f"{feed}_hourly").select(
            F.lit(feed).alias("feed"), "ESTACION", "MAGNITUD", F.array(*HOUR_COLUMNS).alias("hours"),
            F.array(*FLAG_COLUMNS).alias("flags"))
        for feed in ("air", "weather")])
    reported = F.filter("hours", lambda x: x.isNotNull())
    valid = F.filter("hours", lambda x, i: x.isNotNull() & (F.get("flags", i) == "V"))
    rows = rows.select("feed", "ESTACION", "MAGNITUD", reported.alias("reported"), valid.alias("valid"))
    complete = F.size("reported") == len(HOUR_COLUMNS)
    distorted = complete & ((F.size("valid") == 0) | (mean(F.col("reported")) != mean(F.col("valid"))))
    sums = rows.groupBy("feed", "ESTACION", "MAGNITUD").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.size("reported")).alias("reported_hours"),
        F.sum(F.size("valid")).alias("valid_hours"), F.count_if(distorted).alias("distorted_rows"),
        F.sum(total(F.col("reported"))).alias("of_reported"), F.sum(total(F.col("valid"))).alias("of_valid"))
    return sums.select(
        "feed", "ESTACION", "MAGNITUD", "rows", "reported_hours",
        (F.col("reported_hours") - F.col("valid_hours")).alias("invalid_hours"), "distorted_rows",
        F.try_divide(F.col("of_reported").cast("double"), "reported_hours").alias("mean_reported"),
        F.try_divide(F.col("of_valid").cast("double"), "valid_hours").alias("mean_valid"))
