"""Conform the four raw sensor feeds into warehouse facts.

Every conformer returns ``metric_id int, station_id bigint,
measure decimal(10,2), date date`` and, when ``landing`` is given, the name of
the column that carries each row's landing day (``landed_on``,
``published_on`` or ``requested_on``) kept as ``landed_on``.  Rows are never
dropped here: unknown codes, NULL means and impossible days stay as NULLs for
validation to report.

Plan shape: the hour-wide feeds are a single narrow stage (projection plus two
broadcast lookups); the gridded feed has one aggregation, whose partial
aggregate runs before the shuffle, and the unpivot runs after it on the
aggregated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from urbanmetrics.functions.dates import date_from_parts
from urbanmetrics.functions.measures import code_text, hourly_mean, round_measure
from urbanmetrics.operators.codes import map_codes
from urbanmetrics.operators.grid import GRID_VARIABLES, LANDED_TYPE, flatten_payloads

FACT_COLUMNS = ["metric_id", "station_id", "measure", "date"]
NOISE_LEVELS = ["LAEQ", "LAS01", "LAS10", "LAS50", "LAS90", "LAS99"]


def to_fact_schema(df: DataFrame, landing: bool = False) -> DataFrame:
    """Cast to the warehouse fact types (by name) and fix the column order."""
    cols = [F.col("metric_id").cast("int").alias("metric_id"),
            F.col("station_id").cast("bigint").alias("station_id"),
            F.col("measure").cast("decimal(10,2)").alias("measure"),
            F.col("date").cast("date").alias("date")]
    if landing:
        cols.append(F.col("landed_on").cast("date").alias("landed_on"))
    return df.select(*cols)


def conform_hourly(raw: DataFrame, code_map: DataFrame, feed: str, landing: str | None = None) -> DataFrame:
    """Hour-wide rows (air or municipal weather) to one daily fact each.

    ``measure`` is the 24-hour mean (any NULL hour gives NULL), ``date`` the
    day ANO-MES-DIA (NULL when it does not exist), keys come from the feed's
    station and metric maps with codes compared as decimal text.
    """
    extra = [F.col(landing).alias("landed_on")] if landing else []
    df = raw.select(
        code_text("ESTACION").alias("_station_code"),
        code_text("MAGNITUD").alias("_metric_code"),
        hourly_mean().alias("measure"),
        date_from_parts("ANO", "MES", "DIA").alias("date"),
        *extra,
    )
    df = map_codes(df, code_map, feed, "station", "_station_code")
    df = map_codes(df, code_map, feed, "metric", "_metric_code")
    return to_fact_schema(df, landing is not None)


def conform_air_quality(raw: DataFrame, code_map: DataFrame, landing: str | None = None) -> DataFrame:
    return conform_hourly(raw, code_map, "air", landing)


def conform_city_weather(raw: DataFrame, code_map: DataFrame, landing: str | None = None) -> DataFrame:
    return conform_hourly(raw, code_map, "weather", landing)


def conform_noise(raw: DataFrame, code_map: DataFrame, landing: str | None = None, period: str = "T") -> DataFrame:
    """Whole-day noise rows (``tipo`` = ``period``) to six facts, one per level.

    NULL levels stay as NULL measures, so the output has exactly six rows per
    kept input row.
    """
    extra = [F.col(landing).alias("landed_on")] if landing else []
    df = raw.where(F.col("tipo") == period).select(
        code_text("NMT").alias("_station_code"),
        date_from_parts("anio", "mes", "dia").alias("date"),
        *extra,
        *NOISE_LEVELS,
    )
    ids = ["_station_code", "date"] + (["landed_on"] if landing else [])
    long = df.unpivot(ids, NOISE_LEVELS, "_metric_code", "level")
    long = long.withColumn("measure", round_measure(F.col("level")))
    long = map_codes(long, code_map, "noise", "station", "_station_code")
    long = map_codes(long, code_map, "noise", "metric", "_metric_code")
    return to_fact_schema(long, landing is not None)


def grid_day_sums(payloads: DataFrame, by_request: bool = False, landing_max: bool = False) -> DataFrame:
    """Sum ``_s_<variable>`` and count ``_n_<variable>`` per district and calendar day of the hour.

    Hours whose time is unparseable form their own NULL-day group.
    ``by_request`` also groups by the request day (one landing each);
    ``landing_max`` keeps the latest request day of the group.  Either way that
    day is the column ``landed_on``.
    """
    hours = flatten_payloads(payloads, LANDED_TYPE, keep=("district", "requested_on"))
    hours = hours.withColumn("date", F.to_date("time")).withColumnRenamed("requested_on", "landed_on")
    keys = ["district", "date"] + (["landed_on"] if by_request else [])
    aggs = []
    for v in GRID_VARIABLES:
        aggs.append(F.sum(v).alias(f"_s_{v}"))
        aggs.append(F.count(v).alias(f"_n_{v}"))
    if landing_max and not by_request:
        aggs.append(F.max("landed_on").alias("landed_on"))
    return hours.groupBy(*keys).agg(*aggs)


def conform_grid_sums(sums: DataFrame, code_map: DataFrame, landing: bool = False) -> DataFrame:
    """Six facts per group of :func:`grid_day_sums`, one per variable.

    The mean ignores NULLs and is 0 when every value is NULL, rounded half away
    from zero to two places.
    """
    ids = ["district", "date"] + (["landed_on"] if landing else [])
    means = []
    for v in GRID_VARIABLES:
        mean = F.col(f"_s_{v}").cast("decimal(20,5)") / F.col(f"_n_{v}").cast("decimal(20,0)")
        means.append(F.when(F.col(f"_n_{v}") > 0, round_measure(mean))
                     .otherwise(F.lit(0).cast("decimal(10,2)")).alias(v))
    long = sums.select(*ids, *means).unpivot(ids, GRID_VARIABLES, "_metric_code", "measure")
    long = map_codes(long, code_map, "grid", "station", "district")
    long = map_codes(long, code_map, "grid", "metric", "_metric_code")
    return to_fact_schema(long, landing)


def conform_gridded_weather(payloads: DataFrame, code_map: DataFrame, by_request: bool = False,
                            landing: bool = False) -> DataFrame:
    """Daily district means to six facts per group, one per variable.

    ``by_request`` conforms each request day separately (per landing);
    otherwise all given responses of a district and day are averaged together.
    With ``landing`` the landing day is kept as ``landed_on`` (the request day,
    or the latest request day of the group).
    """
    return conform_grid_sums(grid_day_sums(payloads, by_request, landing_max=landing), code_map, landing)


def union_facts(*parts: DataFrame) -> DataFrame:
    """UNION ALL by column name; NULLs and duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def conform_all(air: DataFrame, weather: DataFrame, noise: DataFrame, grid: DataFrame, code_map: DataFrame,
                landing: bool = False, grid_by_request: bool = False) -> DataFrame:
    """The four conformed feeds as one fact batch."""
    return union_facts(
        conform_air_quality(air, code_map, "landed_on" if landing else None),
        conform_city_weather(weather, code_map, "landed_on" if landing else None),
        conform_noise(noise, code_map, "published_on" if landing else None),
        conform_gridded_weather(grid, code_map, by_request=grid_by_request, landing=landing),
    )
