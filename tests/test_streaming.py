"""Streaming jobs on small arrivals built here: restarts, replays and late files."""

import datetime as dt
import json
import os
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from urbanmetrics.operators.grid import GRID_VARIABLES
from urbanmetrics.session import checkpoint_root
from urbanmetrics.streaming.alerts import alert_stream, read_alerts
from urbanmetrics.streaming.facts import current_facts, ingest_feed_stream, merge_new_landings
from urbanmetrics.streaming.headlines import land_headlines_stream, read_landed_headlines
from urbanmetrics.streaming.news import current_store, upsert_news_stream
from urbanmetrics.streaming.noise import land_noise_stream, read_landed_noise

NOISE_SCHEMA = ("NMT int, anio int, mes int, dia int, tipo string, LAEQ decimal(10,3), LAS01 decimal(10,3), "
                "LAS10 decimal(10,3), LAS50 decimal(10,3), LAS90 decimal(10,3), LAS99 decimal(10,3), published_on date")


def _folder(spark, name):
    path = os.path.join(checkpoint_root(spark).replace("file:", ""), "tests", f"{name}-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def _noise(nmt, day, published, level="50.000", tipo="T"):
    lv = Decimal(level)
    return (nmt, day.year, day.month, day.day, tipo, lv, lv, lv, lv, None, lv, published)


def test_noise_stream_restart_and_late_rows(spark):
    root = _folder(spark, "noise")
    source, landing, ckpt = f"{root}/src", f"{root}/landing", f"{root}/ckpt"
    d1, d2 = dt.date(2024, 1, 5), dt.date(2024, 1, 6)
    schema = spark.createDataFrame([], NOISE_SCHEMA).schema
    first = [_noise(1, d1, dt.date(2024, 1, 8)), _noise(2, d1, dt.date(2024, 1, 8)),
             (3, 2024, 2, 30, "T", None, None, None, None, None, None, dt.date(2024, 3, 1))]  # no such day
    spark.createDataFrame(first, NOISE_SCHEMA).write.mode("append").parquet(source)
    land_noise_stream(spark, source, landing, ckpt, schema)
    # Republished copy of a landed row, a late row for d1 and a new day, after a restart.
    later = [_noise(1, d1, dt.date(2024, 1, 9)), _noise(3, d1, dt.date(2024, 2, 1)), _noise(1, d2, dt.date(2024, 1, 9))]
    spark.createDataFrame(later, NOISE_SCHEMA).write.mode("append").parquet(source)
    land_noise_stream(spark, source, landing, ckpt, schema)
    land_noise_stream(spark, source, landing, ckpt, schema)  # nothing new: no change
    rows = sorted((r.NMT, r.data_day) for r in read_landed_noise(spark, landing).collect())
    assert rows == [(1, d1), (1, d2), (2, d1), (3, d1)]


def test_news_stream_equals_ordered_application(spark):
    root = _folder(spark, "news")
    store_path = f"{root}/store"
    store_schema = "title string, link string, description string, journal string, date date, sentiment float"
    spark.createDataFrame([("kept", "k", "d", "J", dt.date(2024, 1, 1), 0.25),
                           ("t", "l0", "old", "J", dt.date(2024, 1, 1), 0.1)], store_schema).write.parquet(store_path)
    landed_schema = "title string, link string, description string, journal string, landed_on date"
    src = f"{root}/landed"
    spark.createDataFrame([("t", "l1", "first", "J", dt.date(2024, 1, 2))], landed_schema).write.mode(
        "append").parquet(src)
    schema = spark.createDataFrame([], landed_schema).schema
    upsert_news_stream(spark, src, store_path, f"{root}/versions", f"{root}/ckpt", schema)
    spark.createDataFrame([("t", "l2", None, "J", dt.date(2024, 1, 3)),
                           ("n", "x", None, "K", dt.date(2024, 1, 3))], landed_schema).write.mode(
        "append").parquet(src)
    upsert_news_stream(spark, src, store_path, f"{root}/versions", f"{root}/ckpt", schema)
    rows = {r.title: r for r in current_store(spark, store_path, f"{root}/versions").collect()}
    assert rows["kept"].sentiment == 0.25 and rows["kept"].link == "k"
    assert rows["t"].link == "l2" and rows["t"].description == "first" and rows["t"].date == dt.date(2024, 1, 3)
    assert -1.0 <= rows["t"].sentiment <= 1.0 and rows["n"].sentiment is not None


def test_fact_stream_merges_late_landings(spark):
    root = _folder(spark, "facts")
    hours = ", ".join(f"H{h:02d} decimal(14,5)" for h in range(1, 25))
    flags = ", ".join(f"V{h:02d} string" for h in range(1, 25))
    schema = (f"ESTACION int, MAGNITUD int, PUNTO_MUESTREO string, ANO int, MES int, DIA int, {hours}, {flags}, "
              "landed_on date")

    def row(value, landed, day=1):
        return (4, 8, "P", 2024, 5, day, *[Decimal(value)] * 24, *["V"] * 24, landed)

    code_map = spark.createDataFrame([("air", "station", "4", 1, None), ("air", "metric", "8", None, 4)],
                                     "feed string, kind string, code string, station_id bigint, metric_id int")
    stations = spark.createDataFrame([(1,)], "station_id bigint")
    metrics = spark.createDataFrame([(4,)], "metric_id int")
    stored = spark.createDataFrame([(10, 4, 1, Decimal("9.00"), dt.date(2024, 5, 1)),
                                    (11, 4, 1, Decimal("3.00"), dt.date(2024, 4, 1))],
                                   "measure_id bigint, metric_id int, station_id bigint, measure decimal(10,2), date date")
    src = f"{root}/air"
    spark.createDataFrame([row("1", dt.date(2024, 5, 1))], schema).write.mode("append").parquet(src)

    def run():
        ingest_feed_stream(spark, "air", src, spark.createDataFrame([], schema).schema, code_map,
                           stations, metrics, f"{root}/log", f"{root}/quarantine", f"{root}/ckpt")
        merge_new_landings(spark, stored, f"{root}/log", f"{root}/facts")
        return sorted(tuple(r) for r in current_facts(spark, stored, f"{root}/facts").select(
            "measure_id", F.dayofmonth("date"), F.col("measure").cast("int")).collect())

    assert run() == [(11, 1, 3), (12, 1, 1)]
    spark.createDataFrame([row("7", dt.date(2024, 5, 3), day=2)], schema).write.mode("append").parquet(src)
    assert run() == [(11, 1, 3), (12, 1, 1), (13, 2, 7)]
    spark.createDataFrame([row("2", dt.date(2024, 5, 3)), row("5", dt.date(2024, 5, 2), day=2)], schema).coalesce(
        1).write.mode("append").parquet(src)  # a late rise of day 1, and a landing of day 2 older than the merged one
    assert run() == run() == [(11, 1, 3), (13, 2, 7), (14, 1, 2)]  # the second run finds nothing new
    merges = spark.read.parquet(f"{root}/facts/merges").orderBy("run").collect()
    assert [[day.day for day in m.dates] for m in merges] == [[1], [2], [1, 2]]
    files = spark.read.parquet(f"{root}/log-files").collect()
    assert len({r.source_file for r in files}) == len(files) and sum(r.rows for r in files) == 4


def test_alerts_are_raised_once_and_keep_their_first_landing(spark):
    root = _folder(spark, "alerts")
    hours = ", ".join(f"H{h:02d} decimal(14,5)" for h in range(1, 25))
    schema = f"ESTACION int, MAGNITUD int, ANO int, MES int, DIA int, {hours}, landed_on date"

    def row(day, value, landed, station=4):
        return (station, 8, 2024, 5, day, *[Decimal(value)] * 24, dt.date(2024, 5, landed))

    code_map = spark.createDataFrame([("air", "station", "4", 1, None), ("air", "metric", "8", None, 4)],
                                     "feed string, kind string, code string, station_id bigint, metric_id int")
    stations, metrics = spark.createDataFrame([(1,)], "station_id bigint"), spark.createDataFrame(
        [(4, None)], "metric_id int, scale_max double")  # alerts at 100
    waves = [[row(1, "99.99", 2), row(2, "100", 3), row(2, "100", 3), row(3, "500", 3, station=9)],  # station 9 is unknown
             [row(2, "120", 3), row(1, "101", 4)],  # the rest of a landing; a late rise of day 1
             [row(2, "300", 5), row(1, "5", 5)]]    # later landings change nothing
    src = f"{root}/air"
    logged = []
    for wave in waves:
        spark.createDataFrame(wave, schema).write.mode("append").parquet(src)
        for _ in range(2):  # a restart without new landings raises nothing
            alert_stream(spark, src, spark.createDataFrame([], schema).schema, code_map, stations, metrics,
                         f"{root}/alerts", f"{root}/ckpt")
        logged.append(spark.read.parquet(f"{root}/alerts").count())
    assert logged == [1, 3, 3]
    assert sorted((r.date.day, r.measure, r.alerted_on.day) for r in read_alerts(spark, f"{root}/alerts").collect()) == [
        (1, Decimal("101.00"), 4), (2, Decimal("120.00"), 3)]
    assert read_alerts(spark, f"{root}/none").count() == 0


def test_grid_means_do_not_depend_on_where_the_stream_stops(spark):
    day = dt.date(2024, 5, 1)
    code_map = spark.createDataFrame([("grid", "station", "North", 1, None), ("grid", "metric", "cloud_cover", None, 4)],
                                     "feed string, kind string, code string, station_id bigint, metric_id int")
    stations = spark.createDataFrame([(1,)], "station_id bigint")
    metrics = spark.createDataFrame([(4,)], "metric_id int")
    stored = spark.createDataFrame(
        [], "measure_id bigint, metric_id int, station_id bigint, measure decimal(10,2), date date")
    schema = "district string, requested_on date, payload string"

    def facts(stops: bool):
        root = _folder(spark, "grid")
        for hour, value in enumerate((10, 20, 60)):  # one request day in three files
            payload = json.dumps({"hourly": {"time": [f"2024-04-01T0{hour}:00"], **{v: [value] for v in GRID_VARIABLES}}})
            rows = spark.createDataFrame([("North", day, payload)], schema)
            rows.coalesce(1).write.mode("append").parquet(f"{root}/raw")
            if stops or hour == 2:
                ingest_feed_stream(spark, "grid", f"{root}/raw", rows.schema, code_map, stations, metrics,
                                   f"{root}/log", f"{root}/quarantine", f"{root}/ckpt")
                merge_new_landings(spark, stored, f"{root}/log", f"{root}/facts")
        return [tuple(r) for r in current_facts(spark, stored, f"{root}/facts").select("measure", "date").collect()]

    assert facts(stops=True) == facts(stops=False) == [(Decimal("30.00"), dt.date(2024, 4, 1))]


def test_headline_stream_uses_fetches_up_to_the_end_of_the_day(spark):
    root = _folder(spark, "heads")
    schema = "fetch_id bigint, url string, journal string, status int, html string, fetched_at timestamp_ntz"
    link = "https://m.example/city/2024-01-02/story.html"
    src = f"{root}/pages"
    # Made-up pages: an unrelated page first, then a section front and two fetches of its article.
    first = [(1, "https://m.example/", "EL_MIRADOR", 200, "<h2>no link</h2>", dt.datetime(2024, 1, 1, 20))]
    second = [(2, "https://m.example/city/", "EL_MIRADOR", 200, f'<h2><a href="{link}">Story</a></h2>',
               dt.datetime(2024, 1, 2, 20)),
              (3, link, "EL_MIRADOR", 200, "<h2>Same day</h2>", dt.datetime(2024, 1, 2, 21))]
    third = [(4, link, "EL_MIRADOR", 200, "<h2>Next day</h2>", dt.datetime(2024, 1, 3, 9))]
    table_schema = spark.createDataFrame([], schema).schema

    def run():
        land_headlines_stream(spark, src, f"{root}/state", f"{root}/landing", f"{root}/ckpt", table_schema)

    for rows in (first, second, third):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        run()
    got = [tuple(r) for r in read_landed_headlines(spark, f"{root}/landing").collect()]
    assert got == [("Story", link, "Same day", "EL_MIRADOR", dt.date(2024, 1, 2))]
