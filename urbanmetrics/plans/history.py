"""Histories finer or longer than the daily facts: single hours, levels by wind, and yearly noise exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from urbanmetrics.functions.dates import date_from_parts
from urbanmetrics.functions.measures import FLAG_COLUMNS, HOUR_COLUMNS, code_text
from urbanmetrics.operators.codes import map_codes
from urbanmetrics.plans.districts import LAST_POLLUTANT, WEATHER_METRICS
from urbanmetrics.session import new_run_folder
from urbanmetrics.sinks.files import write_table
from urbanmetrics.tables import Tables

WIND_DIRECTION = WEATHER_METRICS["wind_direction"]
#: Eighths of the compass, clockwise; north lies around 0 degrees.
COMPASS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

def _latest_hours(raw: DataFrame, code_map: DataFrame, feed: str) -> DataFrame:
    """Per metric, station and day one column for each hour: its value in the latest landing that has one.

    The hours are reduced side by side, so that a day's row travels once, not 24 times.
    """
    rows = raw.select(code_text("ESTACION").alias("_station_code"), code_text("MAGNITUD").alias("_metric_code"),
                      date_from_parts("ANO", "MES", "DIA").alias("date"), "landed_on", *HOUR_COLUMNS, *FLAG_COLUMNS)
    rows = map_codes(rows, code_map, feed, "station", "_station_code")
    rows = map_codes(rows, code_map, feed, "metric", "_metric_code").dropna(subset=["metric_id", "station_id", "date"])

    def latest(hour: str, flag: str) -> Column:
        reading = F.struct("landed_on", F.col(hour).alias("value"), (F.col(flag) == "V").alias("valid"))
        return F.max(F.when(F.col(hour).isNotNull(), reading)).alias(hour)

    return rows.groupBy("metric_id", "station_id", "date").agg(*map(latest, HOUR_COLUMNS, FLAG_COLUMNS))


def _hours_by_day(t: Tables) -> DataFrame:
    """The latest readings of both hour-wide feeds, a row for each metric, station and day."""
    days = _latest_hours(t.air_hourly, t.code_map, "air").union(_latest_hours(t.weather_hourly, t.code_map, "weather"))
    # Both feeds may report the same metric of a station.
    return days.groupBy("metric_id", "station_id", "date").agg(*[F.max(h).alias(h) for h in HOUR_COLUMNS])


def hourly_history(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every hour of air quality and municipal weather, written by day.

    Later landings correct earlier ones, but one that lacks an hour doesn't
    erase it.  Of two values in one landing the larger one stays.  ``valid`` says
    whether the value was published as valid; invalid ones are kept, too.
    """
    days = _hours_by_day(Tables(spark, tables))
    hours = days.select("metric_id", "station_id", "date", F.posexplode(F.array(*HOUR_COLUMNS)).alias("hour", "reading"))
    hours = hours.where(F.col("reading").isNotNull()).select(
        "metric_id", "station_id", "date", (F.col("hour") + 1).alias("hour"), "reading.value", "reading.valid",
        "reading.landed_on")
    out = out or new_run_folder(spark, "hourly-history")
    write_table(hours, f"{out}/hours", partition_col="date")
    return spark.read.parquet(f"{out}/hours").select(*hours.columns)


def pollution_by_wind(spark: SparkSession, tables: str) -> DataFrame:
    """Each station's pollutant levels by the eighth of the compass the hour's wind came from.

    Only hours published as valid count, since invalid ones are often 0, which
    would read as north wind.  Pollutants meet the wind by whole days, hours side by side.
    """
    days = _hours_by_day(Tables(spark, tables)).select("metric_id", "station_id", "date", F.array(*HOUR_COLUMNS).alias("hours"))
    wind = days.where(F.col("metric_id") == WIND_DIRECTION).select("station_id", "date", F.col("hours").alias("wind"))
    pairs = (days.where(F.col("metric_id").between(1, LAST_POLLUTANT)).join(wind, ["station_id", "date"])
             .select("station_id", "metric_id", F.explode(F.arrays_zip("hours", "wind")).alias("pair"))
             .where("pair.hours.valid and pair.wind.valid and pair.wind.value between 0 and 360"))
    eighth = (F.floor((F.col("pair.wind.value") + 22.5) / 45) % 8).cast("int")
    level = F.col("pair.hours.value")
    return pairs.groupBy("station_id", "metric_id", F.get(F.array(*map(F.lit, COMPASS)), eighth).alias("sector")).agg(
        F.count(F.lit(1)).alias("hours"), (F.sum(level).cast("double") / F.count(level)).alias("mean_value"),
        F.median(level.cast("double")).alias("median_value"))


def _energy(level: Column | str) -> Column:
    """Sound energy of a level in decibels."""
    return F.pow(F.lit(10.0), (F.col(level) if isinstance(level, str) else level) / 10)


def yearly_noise_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Each noise station's yearly day, evening and night levels, and the level of all three together.

    Levels are averaged by their energy.  The joint level weighs the periods by
    their hours and counts the evening as 5 and the night as 10 decibels louder.
    Of republished rows the latest counts.
    """
    noise = Tables(spark, tables).noise_daily.select(
        "NMT", "tipo", date_from_parts("anio", "mes", "dia").alias("day"), "published_on", "LAEQ")
    noise = noise.where(F.col("tipo").isin("D", "E", "N") & F.col("LAEQ").isNotNull() & F.col("day").isNotNull())
    latest = noise.groupBy("NMT", "day", "tipo").agg(F.max(F.struct("published_on", "LAEQ")).alias("last"))
    latest = latest.select("NMT", "day", "tipo", F.col("last.LAEQ").cast("double").alias("level"))
    means = latest.groupBy("NMT", F.year("day").alias("year")).agg(
        F.count_distinct("day").alias("days"),
        *[(10 * F.log10(F.avg(F.when(F.col("tipo") == kind, _energy("level"))))).alias(name)
          for kind, name in (("D", "day_level"), ("E", "evening_level"), ("N", "night_level"))])
    energy = 12 * _energy("day_level") + 4 * _energy(F.col("evening_level") + 5) + 8 * _energy(F.col("night_level") + 10)
    return means.withColumn("lden", 10 * F.log10(energy / 24))
