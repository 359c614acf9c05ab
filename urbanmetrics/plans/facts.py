"""Questions answered from the fact table and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from urbanmetrics.functions.colour import scale_bounds, scale_color
from urbanmetrics.functions.dates import to_day
from urbanmetrics.operators.forecast import forecast_series
from urbanmetrics.operators.joins import bounded_broadcast
from urbanmetrics.operators.merge import TRIPLE, latest_stored
from urbanmetrics.plans.districts import LAST_POLLUTANT
from urbanmetrics.session import new_run_folder
from urbanmetrics.tables import Tables


def _stations(t: Tables, *cols) -> DataFrame:
    return bounded_broadcast(t.dim_station.select(F.col("station_id").cast("bigint"), *cols))


def _metrics(t: Tables, *cols) -> DataFrame:
    return bounded_broadcast(t.dim_metric.select(F.col("metric_id").cast("int"), *cols))


def label_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Every fact with metric name, station name and district (star join)."""
    t = Tables(spark, tables)
    out = (t.fact_measure.join(_metrics(t, "metric_name"), "metric_id")
           .join(_stations(t, "station_name", "district_name"), "station_id"))
    return out.select("measure_id", "date", "metric_id", "metric_name", "station_id", "station_name",
                      "district_name", "measure")


def colour_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Every fact coloured on its metric's display range."""
    t = Tables(spark, tables)
    scales = _metrics(t, "scale_min", "scale_max")
    df = t.fact_measure.join(scales, "metric_id", "left")
    lo, hi = scale_bounds("scale_min", "scale_max")
    df = df.withColumn("lo", lo).withColumn("hi", hi)
    return df.select("measure_id", "metric_id", "measure", "lo", "hi",
                     scale_color("measure", "lo", "hi").alias("color"))


def _latest_day(facts: DataFrame) -> DataFrame:
    return facts.agg(F.max("date").alias("_day"))


def metric_snapshot(spark: SparkSession, tables: str, metric_id: int = 4, day=None) -> DataFrame:
    """All facts of one metric on one day (default: its latest day), with station names."""
    t = Tables(spark, tables)
    facts = t.fact_measure.where(F.col("metric_id") == metric_id)
    if day is None:
        # The one-row aggregate joins as a broadcast equi-join on the date.
        facts = facts.join(F.broadcast(_latest_day(facts)), F.col("date") == F.col("_day")).drop("_day")
    else:
        facts = facts.where(F.col("date") == F.lit(to_day(day)))
    out = facts.join(_stations(t, "station_name"), "station_id", "left")
    return out.select("measure_id", "station_id", "station_name", "measure")


def station_history(spark: SparkSession, tables: str, station_id: int = 1, metric_id: int = 4) -> DataFrame:
    """One station's series for one metric, ordered by date then key, with names."""
    t = Tables(spark, tables)
    facts = t.fact_measure.where((F.col("station_id") == station_id) & (F.col("metric_id") == metric_id))
    out = facts.join(_stations(t, "station_name"), "station_id", "left").join(_metrics(t, "metric_name"),
                                                                              "metric_id", "left")
    return out.select("measure_id", "date", "measure", "station_name", "metric_name").orderBy("date",
                                                                                            "measure_id")


def reporting_stations_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct reporting stations and fact rows per metric and day."""
    facts = Tables(spark, tables).fact_measure
    return facts.groupBy("metric_id", "date").agg(F.count_distinct("station_id").alias("stations"),
                                                  F.count(F.lit(1)).alias("facts"))


def recent_facts_per_series(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The ``k`` most recent facts of every (metric, station) series.

    A series can hold years of rows and the busy station a tenth of all facts.
    The ranking is a ``row_number() <= k`` filter, which Spark plans as a
    partial top-k (``WindowGroupLimit``) in every map task before the shuffle,
    so at most ``k`` rows per series and task travel and no whole series is
    sorted in one task.
    """
    facts = Tables(spark, tables).fact_measure
    series = ["metric_id", "station_id"]
    rank = F.row_number().over(Window.partitionBy(*series).orderBy(F.col("date").desc(),
                                                                    F.col("measure_id").desc()))
    ranked = facts.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("metric_id", "station_id", F.col("rank").cast("int"), "measure_id", "date", "measure")


def station_monthly_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly day count, min, max and mean per station and metric over de-duplicated facts."""
    daily = latest_stored(Tables(spark, tables).fact_measure)
    month = F.trunc("date", "month").alias("month")
    return daily.groupBy("station_id", "metric_id", month).agg(
        F.count(F.lit(1)).alias("days"), F.min("measure").alias("min_measure"),
        F.max("measure").alias("max_measure"),
        # Exact decimal sum, one rounding to double, then the division: no decimal-average truncation.
        (F.sum("measure").cast("double") / F.count(F.lit(1))).alias("mean_measure"))


def red_days_by_station(spark: SparkSession, tables: str) -> DataFrame:
    """Days at or above the top of the display range per station and metric."""
    t = Tables(spark, tables)
    daily = latest_stored(t.fact_measure)
    scales = _metrics(t, "scale_max")
    daily = daily.join(scales, "metric_id", "left").withColumn(
        "_hi", F.coalesce(F.col("scale_max"), F.lit(100.0)))
    red = F.col("measure").cast("double") >= F.col("_hi")
    return daily.groupBy("station_id", "metric_id").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(red).alias("red_days"),
        F.min(F.when(red, F.col("date"))).alias("first_red"), F.max(F.when(red, F.col("date"))).alias("last_red"))


def duplicate_fact_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Triples loaded more than once, with how their values differ."""
    facts = Tables(spark, tables).fact_measure
    out = facts.groupBy(*TRIPLE).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("measure").alias("distinct_measures"),
        F.min("measure").alias("min_measure"), F.max("measure").alias("max_measure"),
        F.min("measure_id").alias("first_id"), F.max("measure_id").alias("last_id"),
        F.max_by("measure", "measure_id").alias("last_measure"))
    return out.where(F.col("copies") >= 2)


def approx_metric_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile per metric (rank error <= n / accuracy)."""
    facts = Tables(spark, tables).fact_measure
    q = F.percentile_approx("measure", [0.5, 0.9, 0.99], accuracy)
    out = facts.groupBy("metric_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("metric_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


# Log2 of the HLL sketch size: exact while a group's cardinality is small, then a
# relative standard error of about 1.04 / sqrt(2**14) = 0.8%; 16 KiB per group at most.
SKETCH_LG_K = 14


def distinct_estimate(col) -> F.Column:
    """Approximate distinct count with a mergeable HLL sketch (exact for small groups)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K))


def approx_station_day_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct station-days and exact fact count per metric and month.

    A station-day is hashed to one 64-bit value for the sketch.
    """
    facts = Tables(spark, tables).fact_measure
    month = F.trunc("date", "month").alias("month")
    return facts.groupBy("metric_id", month).agg(
        distinct_estimate(F.xxhash64("station_id", "date")).alias("station_days"),
        F.count(F.lit(1)).alias("facts"))


DIM_STATION_SCHEMA = ("station_id bigint, station_name string, district_name string, "
                      "longitude decimal(9,7), latitude decimal(9,7)")
DIM_METRIC_SCHEMA = "metric_id int, metric_name string, scale_min double, scale_max double"
NAME_MAX = 100


def _check_dimension(df: DataFrame, key: str, names: list[str], label: str) -> None:
    checks = [F.count_if(F.col(key).isNull()).alias("null_keys"),
              (F.count(F.lit(1)) - F.count_distinct(key)).alias("extra")]
    for n in names:
        checks.append(F.count_if(F.col(n).isNull() | (F.length(n) > NAME_MAX)).alias(f"bad_{n}"))
    row = df.agg(*checks).first()
    problems = {k: v for k, v in row.asDict().items() if v}
    if problems:
        raise ValueError(f"{label} fails its checks: {problems}")


def seed_dimensions(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write both dimensions with declared types after checking keys and names.

    Fails on NULL or repeated keys and NULL or over-long names; each write
    replaces the earlier version.  Returns the station dimension.
    """
    t = Tables(spark, tables)
    stations = t.dim_station.selectExpr(*[f"cast({c.split()[0]} as {c.split()[1]}) as {c.split()[0]}"
                                          for c in DIM_STATION_SCHEMA.split(", ")])
    metrics = t.dim_metric.selectExpr(*[f"cast({c.split()[0]} as {c.split()[1]}) as {c.split()[0]}"
                                        for c in DIM_METRIC_SCHEMA.split(", ")])
    _check_dimension(stations, "station_id", ["station_name", "district_name"], "dim_station")
    _check_dimension(metrics, "metric_id", ["metric_name"], "dim_metric")
    out = out or new_run_folder(spark, "dimensions")
    metrics.write.mode("overwrite").parquet(f"{out}/dim_metric")
    stations.write.mode("overwrite").parquet(f"{out}/dim_station")
    return spark.read.schema(DIM_STATION_SCHEMA).parquet(f"{out}/dim_station")


def forecast_pollutants(spark: SparkSession, tables: str, as_of: str = "2024-12-01") -> DataFrame:
    """Every station's pollutant levels for the seven days after ``as_of``, learned from the facts up to that day."""
    facts = Tables(spark, tables).fact_measure.where(F.col("metric_id").between(1, LAST_POLLUTANT))
    return forecast_series(latest_stored(facts), to_day(as_of))
