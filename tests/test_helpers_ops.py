"""Small operators and helpers on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from urbanmetrics.functions.dates import file_stamp, stamp_date
from urbanmetrics.operators.profile import peak_level, preview, value_counts
from urbanmetrics.operators.selection import (fill_missing_measure, filter_day, find_documents, unpivot_metrics)
from urbanmetrics.operators.spatial import padded_bounds, stations_with_data


def test_filter_day_and_fill(spark):
    df = spark.createDataFrame([(2024, 1, 5, None), (2024, 1, 6, Decimal("1.50"))],
                               "anio int, mes int, dia int, measure decimal(10,2)")
    assert filter_day(df, "2024-01-05").count() == 1
    filled = fill_missing_measure(df).orderBy("dia").collect()
    assert [r.measure for r in filled] == [Decimal("0.00"), Decimal("1.50")]


def test_find_documents_projections(spark):
    df = spark.createDataFrame([("t1", "A", 0.5), ("t2", "B", -0.5)], "title string, journal string, sentiment float")
    assert [tuple(r) for r in find_documents(df, {"journal": "A"}, include=["title"]).collect()] == [("t1",)]
    assert find_documents(df, {"journal": "B"}, exclude=["sentiment"]).columns == ["title", "journal"]


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([(1, 1.0, None)], "id int, a double, b double")
    rows = sorted(map(tuple, unpivot_metrics(df, ["id"], ["a", "b"]).collect()), key=str)
    assert rows == [(1, "a", 1.0), (1, "b", None)]


def test_profile_helpers(spark):
    df = spark.createDataFrame([(3,), (1,), (3,), (None,), (2,)], "m int")
    assert [tuple(r) for r in value_counts(df, "m").collect()] == [(3, 2), (1, 1), (2, 1)]
    assert [r.m for r in preview(df.where("m is not null"), ["m"], n=2).collect()] == [1, 2]
    assert [r.m for r in preview(df.where("m is not null"), ["m"], n=1, last=True).collect()] == [3]
    assert peak_level(df, "m").first()[0] == 3


def test_spatial_helpers(spark):
    sites = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 2.0)], "station_id bigint, x double, y double")
    b = padded_bounds(sites).first()
    assert (round(b.x_min, 9), round(b.x_max, 9), round(b.y_min, 9), round(b.y_max, 9)) == (-0.2, 1.2, -0.2, 2.2)
    facts = spark.createDataFrame([(2,), (2,)], "station_id bigint")
    assert [r.station_id for r in stations_with_data(sites, facts).collect()] == [2]


def test_file_stamps(spark):
    assert file_stamp("2024-05-21") == "2024_05_21"
    df = spark.createDataFrame([("noticias_2024_05_21.json",), ("x.json",)], "name string")
    assert [r[0] for r in df.select(stamp_date(F.col("name"))).collect()] == [dt.date(2024, 5, 21), None]
