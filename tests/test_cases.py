"""Hand-computed cases for the documented behaviours, on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from urbanmetrics.functions.colour import display_date, display_journal, gauge_position, scale_color
from urbanmetrics.functions.dates import (date_from_parts, day_spine, last_sunday, last_sunday_col,
                                          trailing_window)
from urbanmetrics.functions.links import link_date, polarity
from urbanmetrics.operators import conform as cf
from urbanmetrics.operators.constraints import check_fact_constraints, split_valid
from urbanmetrics.operators.headlines import extract_headlines, latest_descriptions
from urbanmetrics.operators.newsstore import upsert_news
from urbanmetrics.operators.profile import null_profile
from urbanmetrics.plans.coverage import invalid_hours_impact

from tests.helpers import write_faulty_feed

HOURS = ", ".join(f"H{h:02d} decimal(14,5)" for h in range(1, 25))
RAW_SCHEMA = f"ESTACION int, MAGNITUD int, PUNTO_MUESTREO string, ANO int, MES int, DIA int, {HOURS}, landed_on date"
CODE_MAP = [("air", "station", "4", 1, None), ("air", "metric", "8", None, 4),
            ("air", "station", "4", 1, None),  # a repeated map row must not duplicate facts
            ("weather", "station", "102", 25, None), ("weather", "metric", "83", None, 20),
            ("noise", "station", "3", 9, None)] + [
    ("noise", "metric", c, None, 25 + i) for i, c in enumerate(["LAEQ", "LAS01", "LAS10", "LAS50", "LAS90", "LAS99"])
] + [("grid", "station", "Centro", 31, None)] + [
    ("grid", "metric", v, None, 31 + i) for i, v in enumerate(
        ["snowfall", "snow_depth", "cloud_cover", "soil_temperature_0_to_7cm", "soil_moisture_0_to_7cm",
         "terrestrial_radiation"])]
CODE_SCHEMA = "feed string, kind string, code string, station_id bigint, metric_id int"


def hourly_row(station, metric, y, m, d, hours):
    return (station, metric, "P", y, m, d, *[None if h is None else Decimal(str(h)) for h in hours],
            dt.date(2024, 5, 2))


def test_air_mean_and_unknown_codes(spark):
    code_map = spark.createDataFrame(CODE_MAP, CODE_SCHEMA)
    hours = list(range(1, 25))
    with_gap = hours[:6] + [None] + hours[7:]
    raw = spark.createDataFrame([
        hourly_row(4, 8, 2024, 5, 1, hours),
        hourly_row(4, 8, 2024, 5, 1, with_gap),
        hourly_row(999, 8, 2024, 4, 31, hours),  # unmapped station, impossible day
        hourly_row(4, 8, 2024, 5, 1, [999999999] * 24),  # sensor fault: mean beyond decimal(10,2)
    ], RAW_SCHEMA)
    rows = sorted(cf.conform_air_quality(raw, code_map).collect(), key=str)
    assert [tuple(r) for r in rows] == sorted([
        (4, 1, Decimal("12.50"), dt.date(2024, 5, 1)),
        (4, 1, None, dt.date(2024, 5, 1)),
        (4, None, Decimal("12.50"), None),
        (4, 1, None, dt.date(2024, 5, 1)),
    ], key=str)


def test_weather_mean_is_arithmetic(spark):
    code_map = spark.createDataFrame(CODE_MAP, CODE_SCHEMA)
    raw = spark.createDataFrame([hourly_row(102, 83, 2024, 5, 1, [20] * 12 + [0] * 12)], RAW_SCHEMA)
    assert [tuple(r) for r in cf.conform_city_weather(raw, code_map).collect()] == [
        (20, 25, Decimal("10.00"), dt.date(2024, 5, 1))]


def test_half_away_from_zero(spark):
    code_map = spark.createDataFrame(CODE_MAP, CODE_SCHEMA)
    # Sum 0.12 -> mean 0.005 exactly, rounds up; a sum one unit smaller rounds down.
    up = [Decimal("0.12")] + [Decimal(0)] * 23
    down = [Decimal("0.11999")] + [Decimal(0)] * 23
    neg = [Decimal("-0.12")] + [Decimal(0)] * 23
    raw = spark.createDataFrame([hourly_row(4, 8, 2024, 5, 1, h) for h in (up, down, neg)], RAW_SCHEMA)
    got = sorted(r.measure for r in cf.conform_air_quality(raw, code_map).collect())
    assert got == [Decimal("-0.01"), Decimal("0.00"), Decimal("0.01")]


def test_noise_six_facts_and_period(spark):
    code_map = spark.createDataFrame(CODE_MAP, CODE_SCHEMA)
    schema = ("NMT int, anio int, mes int, dia int, tipo string, LAEQ decimal(10,3), LAS01 decimal(10,3), "
              "LAS10 decimal(10,3), LAS50 decimal(10,3), LAS90 decimal(10,3), LAS99 decimal(10,3), published_on date")
    lv = [Decimal("61.300"), None, Decimal("1.005"), Decimal("2"), Decimal("3"), Decimal("4")]
    raw = spark.createDataFrame([(3, 2024, 1, 5, "T", *lv, dt.date(2024, 1, 8)),
                                 (3, 2024, 1, 5, "N", *lv, dt.date(2024, 1, 8))], schema)
    rows = {r.metric_id: r for r in cf.conform_noise(raw, code_map).collect()}
    assert len(rows) == 6
    assert rows[25].measure == Decimal("61.30") and rows[25].station_id == 9
    assert rows[26].measure is None
    assert rows[27].measure == Decimal("1.01")


def test_grid_daily_means(spark):
    code_map = spark.createDataFrame(CODE_MAP, CODE_SCHEMA)
    times = ["2024-05-01T00:00", "2024-05-01T01:00", "2024-05-01T02:00"]
    payload = ('{"hourly": {"time": %s, "snowfall": [0, 0, 0], "snow_depth": [null, null, null], '
               '"cloud_cover": [10, null, 20], "soil_temperature_0_to_7cm": [1, 2, 3], '
               '"soil_moisture_0_to_7cm": [0.1, 0.2, 0.3], "terrestrial_radiation": [0, 0, 0]}}') % str(times).replace("'", '"')
    payloads = spark.createDataFrame([("Centro", dt.date(2024, 5, 3), payload),
                                      ("Centro", dt.date(2024, 5, 3), '{"error": true, "reason": "x"}')],
                                     "district string, requested_on date, payload string")
    rows = {r.metric_id: r for r in cf.conform_gridded_weather(payloads, code_map).collect()}
    assert rows[33].measure == Decimal("15.00") and rows[33].station_id == 31
    assert rows[32].measure == Decimal("0.00")
    assert rows[35].measure == Decimal("0.20")
    assert len(rows) == 6


def test_constraints_law(spark):
    facts = spark.createDataFrame([(4, 1, Decimal("1.00"), dt.date(2024, 1, 1)),
                                   (None, 1, None, None), (99, 77, Decimal("1.00"), dt.date(2024, 1, 1))],
                                  "metric_id int, station_id bigint, measure decimal(10,2), date date")
    stations = spark.createDataFrame([(1,)], "station_id bigint")
    metrics = spark.createDataFrame([(4,)], "metric_id int")
    bad = {tuple(r.reasons) for r in check_fact_constraints(facts, stations, metrics).collect()}
    assert bad == {("date_null", "measure_null", "metric_null"), ("metric_unknown", "station_unknown")}
    valid, rejected = split_valid(facts, stations, metrics)
    assert valid.count() + rejected.count() == facts.count()


def test_dates(spark):
    assert last_sunday("2024-05-19") == dt.date(2024, 5, 19)
    assert last_sunday("2024-05-20") == dt.date(2024, 5, 19)
    assert last_sunday("2024-05-25") == dt.date(2024, 5, 19)
    assert trailing_window("2024-05-20") == (dt.date(2024, 5, 13), dt.date(2024, 5, 19))
    row = spark.range(1).select(date_from_parts(F.lit(2024), F.lit(2), F.lit(30)).alias("bad"),
                                date_from_parts(F.lit(2024), F.lit(2), F.lit(29)).alias("leap"),
                                last_sunday_col(F.lit(dt.date(2024, 5, 25))).alias("sun")).first()
    assert row.bad is None and row.leap == dt.date(2024, 2, 29) and row.sun == dt.date(2024, 5, 19)
    assert day_spine(spark, "2024-01-03", "2024-01-01").count() == 0
    assert day_spine(spark, "2024-01-01", "2024-01-03").count() == 3


@pytest.mark.parametrize("journal, link, expected", [
    ("EL_MIRADOR", "https://a.example/city/2024-04-02/x.html", dt.date(2024, 4, 2)),
    ("GACETA_SUR", "https://b.example/city/x-20240402180803-nt.html", dt.date(2024, 4, 2)),
    ("GACETA_SUR", "https://b.example/", None),
    ("EL_MIRADOR", "/x", None),
    ("OTHER", "https://a.example/city/2024-04-02/x.html", None),
])
def test_link_dates(spark, journal, link, expected):
    df = spark.createDataFrame([(journal, link)], "journal string, link string")
    assert df.select(link_date("link", "journal")).first()[0] == expected


def test_headline_extraction(spark):
    html = ('<h2> New: <a href="/x">A &amp; B</a></h2><h2>plain</h2>'
            '<H2 class="t">\n<a href=\'/y\'><b>Two</b></a> <a href="/z">anchors</a>&nbsp;</H2>')
    pages = spark.createDataFrame([(1, "J", 200, html)], "fetch_id bigint, journal string, status int, html string")
    rows = [tuple(r) for r in extract_headlines(pages).orderBy("position").collect()]
    assert rows == [(1, "J", 1, "New: A & B", "/x"), (1, "J", 2, "Two anchors", "/y")]


def test_descriptions(spark):
    pages = spark.createDataFrame([
        ("u1", dt.datetime(2024, 1, 1, 20), 1, 200, "<p>no heading</p>"),
        ("u2", dt.datetime(2024, 1, 1, 20), 2, 404, "gone"),
        ("u3", dt.datetime(2024, 1, 1, 20), 3, 200, "<h2> First </h2><h2>Second</h2>"),
        ("u3", dt.datetime(2024, 1, 1, 19), 4, 200, "<h2>Older</h2>"),
    ], "url string, fetched_at timestamp_ntz, fetch_id bigint, status int, html string")
    got = {r.url: r.description for r in latest_descriptions(pages).collect()}
    assert got == {"u1": "No description found.", "u2": "Error: Unable to fetch the webpage with status code 404",
                   "u3": "First"}


def test_polarity_gauge_labels(spark):
    df = spark.createDataFrame([("LABEL_0", 0.9, "EL_MIRADOR"), ("LABEL_1", 0.75, "GACETA_SUR")],
                               "label string, score double, journal string")
    rows = df.select(polarity("label", "score").alias("s"), display_journal("journal").alias("j")).collect()
    assert [round(r.s, 6) for r in rows] == [-0.8, 0.5]
    assert [r.j for r in rows] == ["EL MIRADOR", "GACETA SUR"]
    g = spark.createDataFrame([(-0.8,), (0.5,)], "s float").select(gauge_position("s").alias("g")).collect()
    assert [round(r.g, 4) for r in g] == [10.0, 75.0]
    d = spark.range(1).select(display_date(F.lit(dt.date(2024, 5, 21)))).first()[0]
    assert d == "2024/05/21"


def test_colour_ramp(spark):
    df = spark.createDataFrame([(-5.0,), (20.0,), (99.0,), (None,), (10.0,)], "v double")
    got = [r.c for r in df.select(scale_color("v", F.lit(0.0), F.lit(40.0)).alias("c")).collect()]
    assert got == ["#008000", "#ffff00", "#ff0000", "#808080", "#80c000"]


def test_upsert_sets_only_present_fields(spark):
    store = spark.createDataFrame([("t", "l", "old", "J", dt.date(2024, 1, 1), 0.1)],
                                  "title string, link string, description string, journal string, date date, "
                                  "sentiment float")
    incoming = spark.createDataFrame([("t", "l2", None, "J", dt.date(2024, 1, 2), 0.5),
                                      ("new", "n", None, "J", dt.date(2024, 1, 2), None)],
                                     "title string, link string, description string, journal string, date date, "
                                     "sentiment float")
    once = upsert_news(store, incoming)
    rows = {r.title: r for r in once.collect()}
    assert rows["t"].description == "old" and rows["t"].link == "l2" and abs(rows["t"].sentiment - 0.5) < 1e-6
    assert rows["new"].sentiment is None
    empty_fields = spark.createDataFrame([("t", None, None, None, None, None)], incoming.schema)
    assert upsert_news(once, empty_fields).where("title = 't'").count() == 1
    twice = upsert_news(once, incoming)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_null_profile(spark):
    df = spark.createDataFrame([(1, None, "a"), (None, None, "b")], "a int, b int, c string")
    assert sorted(map(tuple, null_profile(df).collect())) == [("a", 1), ("b", 2)]


def test_hours_beyond_the_declared_precision_count_in_full(spark, tmp_path):
    for feed in ("air", "weather"):
        write_faulty_feed(str(tmp_path / f"{feed}_hourly.parquet"))
    rows = invalid_hours_impact(spark, str(tmp_path)).collect()
    assert sorted(r.feed for r in rows) == ["air", "weather"]
    for row in rows:
        assert (row.rows, row.reported_hours, row.invalid_hours, row.distorted_rows) == (1, 24, 1, 1)
        assert row.mean_reported == pytest.approx((2 * 1000000001.36936 + 44) / 24)
        assert row.mean_valid == pytest.approx((1000000001.36936 + 44) / 23)
