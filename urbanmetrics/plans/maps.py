"""Map jobs: station cells, per-day metric maps and nearest-station lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from urbanmetrics.functions.colour import scale_bounds, scale_color
from urbanmetrics.functions.dates import date_from_parts
from urbanmetrics.functions.measures import code_text
from urbanmetrics.operators.codes import code_lookup
from urbanmetrics.operators.joins import bounded_broadcast, table_size
from urbanmetrics.operators.merge import latest_stored
from urbanmetrics.operators.spatial import nearest_sites, voronoi_cells
from urbanmetrics.session import ensure_spark_checkpoint
from urbanmetrics.tables import Tables


def station_sites(dim_station: DataFrame) -> DataFrame:
    """Stations as planar sites: stored longitudes are degrees west, so x = -longitude."""
    return dim_station.select(F.col("station_id").cast("bigint"), (-F.col("longitude").cast("double")).alias("x"),
                              F.col("latitude").cast("double").alias("y"))


def station_cells(spark: SparkSession, tables: str) -> DataFrame:
    """The whole network's nearest-station cells with polygon and area."""
    sites = station_sites(Tables(spark, tables).dim_station)
    return voronoi_cells(sites).select("station_id", "vertices", "area")


def metric_map(spark: SparkSession, tables: str) -> DataFrame:
    """Per metric and day: each reporting station's cell, value and colour.

    A station's value is its fact with the lowest key that day.
    """
    t = Tables(spark, tables)
    first = t.fact_measure.groupBy("metric_id", "date", "station_id").agg(
        F.min_by("measure", "measure_id").alias("measure"))
    sites = station_sites(t.dim_station)
    cells = voronoi_cells(first.join(bounded_broadcast(sites), "station_id"), ["metric_id", "date"], keep=["measure"],
                          most=table_size(sites)[0])
    # Names and scales join the finished cells, so that the facts travel without them.
    names = bounded_broadcast(t.dim_station.select(F.col("station_id").cast("bigint"), "station_name"))
    scales = bounded_broadcast(t.dim_metric.select("metric_id", "scale_min", "scale_max"))
    lo, hi = scale_bounds("scale_min", "scale_max")
    out = cells.join(names, "station_id").join(scales, "metric_id", "left")
    return out.select("metric_id", "date", "station_id", "station_name", "measure",
                      scale_color("measure", lo, hi).alias("color"), "vertices")


def noise_period_map(spark: SparkSession, tables: str, period: str = "N") -> DataFrame:
    """Per day, the noise stations' LAEQ for one period as coloured cells.

    A station's value is the LAEQ of its earliest published row that day
    (ties to the larger level); colours use the LAEQ metric's display range.
    """
    t = Tables(spark, tables)
    rows = t.noise_daily.where(F.col("tipo") == period).select(
        code_text("NMT").alias("_code"), date_from_parts("anio", "mes", "dia").alias("date"), "LAEQ",
        "published_on").where(F.col("date").isNotNull())
    codes = bounded_broadcast(code_lookup(t.code_map, "noise", "station", "_code"))
    sites = station_sites(t.dim_station)
    rows = rows.join(codes, "_code").join(bounded_broadcast(sites), "station_id")
    pick = F.min(F.struct(F.col("published_on"), F.col("LAEQ").isNull().alias("_null"), (-F.col("LAEQ")).alias("_neg"),
                          F.col("LAEQ").alias("laeq")))
    daily = rows.groupBy("date", "station_id", "x", "y").agg(pick.alias("_p")).select(
        "date", "station_id", "x", "y", F.col("_p.laeq").alias("laeq"))
    cells = voronoi_cells(daily, ["date"], keep=["laeq"], most=table_size(sites)[0])
    laeq_metric = code_lookup(t.code_map, "noise", "metric", "_m").where(F.col("_m") == "LAEQ")
    scale = bounded_broadcast(t.dim_metric.join(laeq_metric, "metric_id").select("scale_min", "scale_max"))
    lo, hi = scale_bounds("scale_min", "scale_max")
    # The one-row scale joins on a constant key (a broadcast equi-join).
    out = cells.withColumn("_k", F.lit(1)).join(scale.withColumn("_k", F.lit(1)), "_k", "left")
    return out.select("date", "station_id", "laeq", scale_color("laeq", lo, hi).alias("color"), "vertices")


def nearest_station(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest warehouse station of every noise catalog location (ties: lowest id)."""
    t = Tables(spark, tables)
    points = t.noise_stations.select("NMT", F.col("LONGITUD").cast("double").alias("x"),
                                     F.col("LATITUD").cast("double").alias("y"))
    return nearest_sites(points, station_sites(t.dim_station), point_key="NMT")


def fill_station_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Every series' days from its first to its last fact, gaps filled from the nearest station that reported.

    ``source_station_id`` and ``distance`` say where a value comes from; they and
    ``measure`` are NULL on days without any report of the metric.  Only stored
    facts serve as sources.
    """
    t = Tables(spark, tables)
    ensure_spark_checkpoint(spark)
    sites = station_sites(t.dim_station)
    places = bounded_broadcast(sites)
    facts = latest_stored(t.fact_measure).join(places, "station_id")
    facts = facts.select("metric_id", "station_id", "date", "measure").checkpoint()  # read by every step below
    spans = facts.groupBy("metric_id", "station_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = spans.select("metric_id", "station_id", F.explode(F.sequence("first", "last")).alias("date"))
    missing = days.join(facts, ["metric_id", "station_id", "date"], "left_anti")
    # A station either reports a metric on a day or lacks it, so no group has more rows than there are stations.
    filled = nearest_sites(missing.join(places, "station_id").withColumnRenamed("station_id", "place_id"),
                           facts.join(places, "station_id"), "place_id", ["metric_id", "date"], keep=["measure"],
                           most=table_size(sites)[0])
    own = facts.select("metric_id", "station_id", "date", "measure", F.col("station_id").alias("source_station_id"),
                       F.lit(0.0).alias("distance"))
    return own.unionByName(filled.select("metric_id", F.col("place_id").alias("station_id"), "date", "measure",
                                         F.col("station_id").alias("source_station_id"), "distance"))
