"""Jobs over the raw sensor feeds: conforming, code audits and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from urbanmetrics.functions.dates import date_from_parts, to_day, trailing_window
from urbanmetrics.functions.measures import code_text
from urbanmetrics.operators import conform as cf
from urbanmetrics.operators import constraints
from urbanmetrics.operators.codes import known_codes
from urbanmetrics.operators.grid import first_observation_day, flatten_payloads
from urbanmetrics.operators.joins import bounded_broadcast
from urbanmetrics.sources.feeds import station_catalog
from urbanmetrics.operators.profile import hourly_completeness as _completeness, null_profile as _null_profile, \
    value_counts
from urbanmetrics.tables import Tables


def conform_air_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every air-quality row as a daily fact (keys, 24-hour mean, day)."""
    t = Tables(spark, tables)
    return cf.conform_air_quality(t.air_hourly, t.code_map)


def conform_city_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Every municipal weather row as a daily fact."""
    t = Tables(spark, tables)
    return cf.conform_city_weather(t.weather_hourly, t.code_map)


def conform_noise(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-day noise rows as six facts each."""
    t = Tables(spark, tables)
    return cf.conform_noise(t.noise_daily, t.code_map)


def conform_gridded_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Daily district means of the gridded variables, six facts per district and day."""
    t = Tables(spark, tables)
    return cf.conform_gridded_weather(t.grid_payloads, t.code_map)


def union_conformed_facts(spark: SparkSession, tables: str) -> DataFrame:
    """The four conformed feeds as one batch, NULLs and duplicates kept."""
    t = Tables(spark, tables)
    return cf.conform_all(t.air_hourly, t.weather_hourly, t.noise_daily, t.grid_payloads, t.code_map)


def check_fact_constraints(spark: SparkSession, tables: str) -> DataFrame:
    """Every conformed row that breaks a warehouse constraint, with its reasons."""
    t = Tables(spark, tables)
    return constraints.check_fact_constraints(union_conformed_facts(spark, tables), t.dim_station, t.dim_metric)


def unmapped_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Feed codes absent from the code map, with row counts and first/last landing."""
    t = Tables(spark, tables)

    def codes(df, feed, kind, code, landing):
        # Pre-aggregate per code before the union and the anti join.
        return (df.select(code.alias("code"), F.col(landing).alias("_day"))
                .groupBy("code").agg(F.count(F.lit(1)).alias("rows"), F.min("_day").alias("first_seen"),
                                     F.max("_day").alias("last_seen"))
                .select(F.lit(feed).alias("feed"), F.lit(kind).alias("kind"), "code", "rows", "first_seen",
                        "last_seen"))

    parts = [
        codes(t.air_hourly, "air", "station", code_text("ESTACION"), "landed_on"),
        codes(t.air_hourly, "air", "metric", code_text("MAGNITUD"), "landed_on"),
        codes(t.weather_hourly, "weather", "station", code_text("ESTACION"), "landed_on"),
        codes(t.weather_hourly, "weather", "metric", code_text("MAGNITUD"), "landed_on"),
        codes(t.noise_daily, "noise", "station", code_text("NMT"), "published_on"),
        codes(t.grid_payloads, "grid", "station", F.col("district"), "requested_on"),
    ]
    seen = reduce(lambda a, b: a.unionByName(b), parts)
    known = bounded_broadcast(known_codes(t.code_map))
    return seen.join(known, ["feed", "kind", "code"], "left_anti")


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """NULL count per air-feed column, only columns that have NULLs."""
    return _null_profile(Tables(spark, tables).air_hourly)


def code_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Air-feed rows per metric code, most frequent first."""
    return value_counts(Tables(spark, tables).air_hourly, "MAGNITUD")


def hourly_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Landings and best reported hours per feed, station, metric code and data day."""
    t = Tables(spark, tables)
    return _completeness("air", t.air_hourly).unionByName(_completeness("weather", t.weather_hourly))


def landing_lag_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per feed and number of days between data day and landing."""
    t = Tables(spark, tables)
    parts = [
        t.air_hourly.select(F.lit("air").alias("feed"),
                            F.date_diff("landed_on", date_from_parts("ANO", "MES", "DIA")).alias("lag_days")),
        t.weather_hourly.select(F.lit("weather").alias("feed"),
                                F.date_diff("landed_on", date_from_parts("ANO", "MES", "DIA")).alias("lag_days")),
        t.noise_daily.select(F.lit("noise").alias("feed"),
                             F.date_diff("published_on", date_from_parts("anio", "mes", "dia")).alias("lag_days")),
        t.grid_payloads.select(F.lit("grid").alias("feed"),
                               F.date_diff("requested_on", first_observation_day()).alias("lag_days")),
    ]
    lags = reduce(lambda a, b: a.unionByName(b), parts).where(F.col("lag_days").isNotNull())
    return lags.groupBy("feed", F.col("lag_days").cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows"))


def landing_high_water_mark(spark: SparkSession, tables: str, default_day="2023-01-01") -> DataFrame:
    """Latest landed day per feed, or ``default_day`` when nothing has landed."""
    t = Tables(spark, tables)
    default = F.lit(to_day(default_day))
    marks = [
        t.air_hourly.agg(F.max("landed_on").alias("m")).select(F.lit("air").alias("feed"), "m"),
        t.weather_hourly.agg(F.max("landed_on").alias("m")).select(F.lit("weather").alias("feed"), "m"),
        t.noise_daily.agg(F.max(date_from_parts("anio", "mes", "dia")).alias("m"))
        .select(F.lit("noise").alias("feed"), "m"),
        t.grid_payloads.agg(F.max("requested_on").alias("m")).select(F.lit("grid").alias("feed"), "m"),
    ]
    out = reduce(lambda a, b: a.unionByName(b), marks)
    return out.select("feed", F.coalesce(F.col("m"), default).alias("high_water_mark"))


def read_landing_window(spark: SparkSession, tables: str, as_of="2024-03-11") -> DataFrame:
    """Air rows landed in the seven days before ``as_of``; fails when none landed."""
    start, end = trailing_window(as_of)
    rows = Tables(spark, tables).air_hourly.where(F.col("landed_on").between(F.lit(start), F.lit(end)))
    if rows.isEmpty():
        raise ValueError(f"no air landing between {start} and {end}")
    return rows


def late_noise_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Noise rows first published on or after the Monday batch covering their day.

    The batch covering day d runs on the first Monday after d and reads what
    was published by the day before, so such rows were never loaded.
    """
    noise = Tables(spark, tables).noise_daily
    value_cols = [c for c in noise.columns if c != "published_on"]
    first = noise.groupBy(*value_cols).agg(F.min("published_on").alias("published_on"))
    first = first.withColumn("data_day", date_from_parts("anio", "mes", "dia")).where(F.col("data_day").isNotNull())
    first = first.withColumn("missed_batch", F.next_day("data_day", "Mon"))
    late = first.where(F.col("published_on") >= F.col("missed_batch"))
    return late.select("NMT", "data_day", "tipo", "published_on", "missed_batch",
                       (F.date_diff("published_on", "missed_batch") + 1).cast("int").alias("days_late"))


def peak_noise_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Peak LAEQ and LAS01 per noise station and period, with the earliest peak day.

    One aggregation: the struct (LAEQ, has real day, -day) is maximal at the
    peak level's earliest real day.
    """
    noise = Tables(spark, tables).noise_daily
    day = date_from_parts("anio", "mes", "dia")
    df = noise.select("NMT", "tipo", "LAEQ", "LAS01", day.alias("_day"))
    ranked = F.struct(F.col("LAEQ"), F.col("_day").isNotNull().alias("_real"),
                      (-F.unix_date("_day")).alias("_neg"), F.col("_day"))
    out = df.groupBy("NMT", "tipo").agg(
        F.count(F.lit(1)).alias("rows"), F.max("LAEQ").alias("max_laeq"), F.max("LAS01").alias("max_las01"),
        F.max(F.when(F.col("LAEQ").isNotNull(), ranked)).alias("_peak"))
    peak_day = F.when(F.col("_peak._real"), F.col("_peak._day"))
    return out.select("NMT", "tipo", "rows", "max_laeq", "max_las01", peak_day.alias("peak_day"))


def flatten_grid_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Every gridded-weather response as one typed row per hour."""
    flat = flatten_payloads(Tables(spark, tables).grid_payloads)
    return flat.drop("time_text")


def weekly_air_report(spark: SparkSession, tables: str, as_of="2024-01-15") -> DataFrame:
    """Each air station's daily means per pollutant for the week before ``as_of``, with names."""
    t = Tables(spark, tables)
    start, end = trailing_window(as_of)
    # Coarse filter on the year columns reaches the scan; the exact day filter follows.
    air = t.air_hourly.where(F.col("ANO").between(start.year, end.year))
    facts = cf.conform_air_quality(air, t.code_map)
    facts = facts.where(F.col("date").between(F.lit(start), F.lit(end)) & F.col("metric_id").isNotNull()
                        & F.col("station_id").isNotNull() & F.col("measure").isNotNull())
    stations = bounded_broadcast(t.dim_station.select(F.col("station_id").cast("bigint"), "station_name",
                                                      "district_name"))
    metrics = bounded_broadcast(t.dim_metric.select("metric_id", "metric_name"))
    out = facts.join(stations, "station_id").join(metrics, "metric_id")
    return out.select("date", "station_id", "station_name", "district_name", "metric_id", "metric_name", "measure")


def read_noise_station_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The noise station catalog with numeric code and start day."""
    return station_catalog(Tables(spark, tables).noise_stations)
