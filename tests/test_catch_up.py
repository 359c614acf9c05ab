"""Catching up on weekly loads and news runs, and merging a batch twice."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from urbanmetrics.operators.merge import merge_facts
from urbanmetrics.plans import news, warehouse
from urbanmetrics.session import list_folder, new_run_folder, path_exists, write_bytes
from urbanmetrics.tables import Tables


def test_each_monday_loads_what_its_own_run_would(spark, tables_tiny):
    t = Tables(spark, tables_tiny)
    top = t.fact_measure.agg(F.max("measure_id")).first()[0]
    out = new_run_folder(spark, "catch-up")
    rows = warehouse.catch_up_weekly_loads(spark, tables_tiny, out=out).collect()
    assert sorted(r.measure_id for r in rows) == list(range(top + 1, top + 1 + len(rows)))
    ordered = sorted(rows, key=lambda r: r.measure_id)
    assert all((a.as_of, a.date) <= (b.as_of, b.date) for a, b in zip(ordered, ordered[1:]))
    weeks = {r.as_of: r.missing for r in spark.read.parquet(f"{out}/weeks").collect()}
    assert {r.as_of for r in rows} <= {day for day, missing in weeks.items() if not missing}
    assert all(day.weekday() == 0 for day in weeks)
    for day in (min(r.as_of for r in rows), dt.date(2024, 3, 11)):
        if weeks[day]:
            with pytest.raises(ValueError):
                warehouse.weekly_fact_load(spark, tables_tiny, day)
            continue
        alone = warehouse.weekly_fact_load(spark, tables_tiny, day).drop("measure_id").collect()
        assert sorted(map(tuple, alone)) == sorted(tuple(r)[2:] for r in rows if r.as_of == day)
    assert spark.read.parquet(f"{out}/fact_measure_appended").count() == len(rows)


def test_a_week_without_a_feed_is_reported(spark):
    def feed(*days):
        return spark.createDataFrame([(dt.date(2024, 1, d),) for d in days], "as_of date")
    found = warehouse.missing_feeds({"air": feed(1, 1, 15, 22), "noise": feed(1, 22)}).collect()
    assert {r.as_of.day: r.missing for r in found} == {1: [], 8: ["air", "noise"], 15: ["noise"], 22: []}


def test_three_weeks_of_news(spark, tmp_path):
    def day(n):
        return dt.date(2024, 1, n)
    landed = [("a", "l1", "first", "J", day(1)), ("a", "l2", None, "J", day(7)), ("b", "l3", "d", "J", day(3)),
              ("stored", "l4", None, "J", day(8)), ("b", "l5", None, "J", day(14)), ("A", "l6", None, "J", day(28))]
    kinds = "title string, link string, description string, journal string"
    spark.createDataFrame(landed, f"{kinds}, landed_on date").write.parquet(f"{tmp_path}/news_landed.parquet")
    spark.createDataFrame([("stored", "l0", "old", "J", day(1), None), ("other", "l", None, "J", day(1), 0.5)],
                          f"{kinds}, date date, sentiment float").write.parquet(f"{tmp_path}/news_store.parquet")
    out = new_run_folder(spark, "three-weeks")
    rows = news.catch_up_weekly_news(spark, str(tmp_path), out=out).orderBy("as_of").collect()
    assert [tuple(r) for r in rows] == [(day(8), 3, 2, 0, 4), (day(15), 2, 0, 2, 4), (dt.date(2024, 1, 29), 1, 1, 0, 5)]
    newest, _ = news.store_versions(spark, out)
    store = {r.title: (r.link, r.description, r.date) for r in spark.read.parquet(newest).collect()}
    assert store == {"a": ("l2", "first", day(7)), "b": ("l5", "d", day(14)), "stored": ("l4", "old", day(8)),
                     "other": ("l", None, day(1)), "A": ("l6", None, day(28))}
    changes = spark.read.parquet(f"{out}/store_changes")
    first = news.store_after(spark.read.parquet(f"{tmp_path}/news_store.parquet"), changes, day(8))
    assert {r.title: r.link for r in first.collect()} == {"a": "l2", "b": "l3", "stored": "l0", "other": "l"}


def test_chained_runs_equal_the_weekly_job(spark, tables_tiny):
    once, chain = new_run_folder(spark, "news-at-once"), new_run_folder(spark, "news-chain")
    report = news.catch_up_weekly_news(spark, tables_tiny, out=once).orderBy("as_of").limit(2).collect()
    for run in report:
        assert news.weekly_news_sentiment(spark, tables_tiny, run.as_of, out=chain).count() == run.documents
    newest, _ = news.store_versions(spark, chain)
    expected = spark.read.parquet(newest)
    store = news.store_after(Tables(spark, tables_tiny).news_store, spark.read.parquet(f"{once}/store_changes"), run.as_of)
    assert expected.count() == run.store_titles == store.count()
    assert expected.exceptAll(store.select(*expected.columns)).isEmpty()


def test_second_merge_changes_nothing(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    schema = "measure_id bigint, metric_id int, station_id bigint, measure decimal(10,2), date date"
    stored = [(1, 4, 1, Decimal("5.00"), d1), (2, 4, 2, Decimal("6.00"), d1), (3, 4, 2, Decimal("6.00"), d1),
              (4, 4, 3, Decimal("7.00"), d1), (9, 4, 9, Decimal("7.00"), d1)]
    batch = spark.createDataFrame([(4, k, Decimal("6.00") if k > 1 else Decimal("5.00"), d1, d2) for k in (1, 2, 3, 4)],
                                  "metric_id int, station_id bigint, measure decimal(10,2), date date, landed_on date")
    once = merge_facts(spark.createDataFrame(stored, schema), batch).collect()
    ids = {r.station_id: r.measure_id for r in once}
    assert len(once) == 5 and (ids[1], ids[9]) == (1, 9) and {ids[2], ids[3], ids[4]} == {10, 11, 12}
    assert sorted(merge_facts(spark.createDataFrame(once, schema), batch).collect()) == sorted(once)


def test_republished_noise_takes_its_latest_day(spark, tables_tiny):
    t = Tables(spark, tables_tiny)
    row = t.noise_daily.limit(1).withColumns({"anio": F.lit(2024), "mes": F.lit(3), "dia": F.lit(5)})

    class Feeds:
        air_hourly, weather_hourly, grid_payloads = t.air_hourly, t.weather_hourly, t.grid_payloads
        noise_daily = row.drop("published_on").crossJoin(spark.createDataFrame(
            [(dt.date(2024, 3, d),) for d in (6, 8, 11)], "published_on date"))
    found = warehouse.select_week(Feeds, "2024-03-11")["noise"].collect()
    assert [r.published_on for r in found] == [dt.date(2024, 3, 8)]


def test_paths_follow_the_default_file_system(spark, tmp_path):
    """A path without a scheme belongs to the file system that Spark would use, here one rooted elsewhere."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    write_bytes(spark, f"{tmp_path}/folder/file", b"x")
    try:
        conf.set("fs.viewfs.mounts.link./shared", f"file://{tmp_path}")
        conf.set("fs.viewfs.mounttable.mounts.link./shared", f"file://{tmp_path}")
        conf.set("fs.defaultFS", "viewfs://mounts/")
        assert list_folder(spark, "/shared/folder") == ["file"] and path_exists(spark, "/shared/folder/file")
        assert not path_exists(spark, f"{tmp_path}/folder")
    finally:
        conf.set("fs.defaultFS", before)
    assert list_folder(spark, f"{tmp_path}/folder") == ["file"] and list_folder(spark, f"{tmp_path}/none") == []


def test_equal_levels_all_day_give_the_known_joint_level(spark, tmp_path):
    from urbanmetrics.plans.history import yearly_noise_indicators
    day = dt.date(2024, 2, 1)
    rows = [(1, 2024, 1, 9, kind, level, published) for kind in "DEN"
            for level, published in ((Decimal("80"), day), (Decimal("60"), dt.date(2024, 2, 2)))]
    rows += [(1, 2024, 2, 30, "D", Decimal("99"), day), (1, 2024, 1, 9, "T", Decimal("99"), day), (2, 2024, 1, 9, "D", Decimal("60"), day)]
    spark.createDataFrame(rows, "NMT int, anio int, mes int, dia int, tipo string, LAEQ decimal(10,3), published_on date").write.parquet(
        f"{tmp_path}/noise_daily.parquet")
    first, second = yearly_noise_indicators(spark, str(tmp_path)).orderBy("NMT").collect()
    assert first.days == 1 and round(first.lden, 3) == 66.395 and round(first.day_level, 9) == 60
    assert second.lden is None and second.night_level is None
