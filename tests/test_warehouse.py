"""Weekly loads, merges and dimension seeding over the sf0.01 tables and small rows built here."""


import pytest
from pyspark.sql import functions as F

from urbanmetrics.plans import facts, news, warehouse
from urbanmetrics.session import list_folder, new_run_folder
from urbanmetrics.sinks.files import write_partitions
from urbanmetrics.tables import Tables


def test_weekly_load_keys_continue_in_date_order(spark, tables_sf001):
    t = Tables(spark, tables_sf001)
    start = t.fact_measure.agg(F.max("measure_id")).first()[0]
    rows = warehouse.weekly_fact_load(spark, tables_sf001, "2024-03-11").collect()
    batch = warehouse.weekly_batch(t, "2024-03-11")
    valid = batch.dropna().join(t.dim_metric.select("metric_id"), "metric_id").join(
        t.dim_station.select("station_id"), "station_id")
    assert len(rows) == valid.count()
    ids = sorted(r.measure_id for r in rows)
    assert ids == list(range(start + 1, start + len(rows) + 1))
    by_id = sorted(rows, key=lambda r: r.measure_id)
    assert all(a.date <= b.date for a, b in zip(by_id, by_id[1:]))


def test_weekly_load_strict_fails_before_writing(spark, tables_sf001):
    t = Tables(spark, tables_sf001)
    from urbanmetrics.operators.constraints import check_fact_constraints
    bad = check_fact_constraints(warehouse.weekly_batch(t, "2024-03-11"), t.dim_station, t.dim_metric)
    if bad.isEmpty():
        pytest.skip("no invalid row in this week")
    out = new_run_folder(spark, "strict-test")
    with pytest.raises(ValueError):
        warehouse.weekly_fact_load(spark, tables_sf001, "2024-03-11", out=out, strict=True)
    assert list_folder(spark, out) == []
    assert warehouse.weekly_fact_load(spark, tables_sf001, "2024-03-11", out=out).count() > 0


def test_two_weeks_in_one_folder_build_on_each_other(spark, tables_sf001):
    out = new_run_folder(spark, "two-weeks")
    start = Tables(spark, tables_sf001).fact_measure.agg(F.max("measure_id")).first()[0]
    first = warehouse.weekly_fact_load(spark, tables_sf001, "2024-03-11", out=out)
    ids = [r.measure_id for r in first.collect()]
    later = [r.measure_id for r in warehouse.weekly_fact_load(spark, tables_sf001, "2024-03-18", out=out).collect()]
    assert sorted(ids) + sorted(later) == list(range(start + 1, start + 1 + len(ids) + len(later)))


def test_second_news_week_starts_from_the_first_ones_store(spark, tables_sf001):
    out = new_run_folder(spark, "two-news-weeks")
    titles = {r.title for r in news.weekly_news_sentiment(spark, tables_sf001, "2024-03-11", out=out).collect()}
    titles |= {r.title for r in news.weekly_news_sentiment(spark, tables_sf001, "2024-03-18", out=out).collect()}
    newest, _ = news.store_versions(spark, out)
    assert newest.endswith("news_store_v00002")
    assert titles <= {r.title for r in spark.read.parquet(newest).select("title").collect()}


def test_a_day_with_most_rows_is_written_by_several_tasks(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(0, 200_000, numPartitions=8).selectExpr("id", "uuid() AS word", "if(id % 100 = 0, 'b', 'a') AS day")
        path = f"{new_run_folder(spark, 'heavy-day')}/rows"
        write_partitions(rows, path, "day")
    finally:
        spark.conf.set(size, before)
    assert len([n for n in list_folder(spark, f"{path}/day=a") if n.startswith("part-")]) > 1


def test_weekly_batch_fails_without_landings(spark, tables_sf001):
    with pytest.raises(ValueError):
        warehouse.weekly_fact_batch(spark, tables_sf001, "2030-01-07")


def test_merge_laws(spark, tables_sf001):
    t = Tables(spark, tables_sf001)
    existing = t.fact_measure
    merged = warehouse.merge_facts(spark, tables_sf001, "2024-03-11")
    triple = ["metric_id", "station_id", "date"]
    batch = warehouse.weekly_batch(t, "2024-03-11").dropna().select(*triple).distinct()
    untouched = existing.join(batch, triple, "left_anti")
    kept = merged.join(batch, triple, "left_anti")
    cols = existing.columns
    assert sorted(map(tuple, untouched.select(*cols).collect())) == sorted(map(tuple, kept.select(*cols).collect()))
    top = existing.agg(F.max("measure_id")).first()[0]
    fresh = merged.join(batch, triple, "left_semi")
    # A stored row stays only where it was its triple's only one and its measure is right.
    single = existing.groupBy(*triple).agg(F.max("measure").alias("measure"), F.count("*").alias("n")).where("n = 1")
    stayed = fresh.where(F.col("measure_id") <= top)
    assert stayed.count() == fresh.join(single, [*triple, "measure"], "left_semi").count()
    assert stayed.join(existing, existing.columns, "left_anti").isEmpty()
    assert fresh.groupBy(*triple).count().where("count > 1").isEmpty()
    assert merged.select("measure_id").distinct().count() == merged.count()


def test_seed_dimensions_rejects_repeated_keys(spark, tmp_path):
    stations = spark.createDataFrame([(1, "A", "D", 3.1, 40.1), (1, "B", "D", 3.2, 40.2)],
                                     "station_id bigint, station_name string, district_name string, "
                                     "longitude double, latitude double")
    metrics = spark.createDataFrame([(1, "m", None, None)], "metric_id int, metric_name string, "
                                                             "scale_min double, scale_max double")
    folder = tmp_path / "tables"
    stations.write.parquet(str(folder / "dim_station.parquet"))
    metrics.write.parquet(str(folder / "dim_metric.parquet"))
    with pytest.raises(ValueError):
        facts.seed_dimensions(spark, str(folder))


def test_assign_measure_ids_over_all_valid_facts(spark, tables_sf001):
    t = Tables(spark, tables_sf001)
    start = t.fact_measure.agg(F.max("measure_id")).first()[0]
    rows = warehouse.assign_measure_ids(spark, tables_sf001).collect()
    from urbanmetrics.operators import conform as cf
    from urbanmetrics.operators.constraints import split_valid
    valid, _ = split_valid(cf.conform_all(t.air_hourly, t.weather_hourly, t.noise_daily, t.grid_payloads, t.code_map),
                           t.dim_station, t.dim_metric)
    assert len(rows) == valid.count()
    ids = sorted(r.measure_id for r in rows)
    assert ids == list(range(start + 1, start + len(rows) + 1))
    by_id = sorted(rows, key=lambda r: r.measure_id)
    assert all(a.date <= b.date for a, b in zip(by_id, by_id[1:]))
    assert sorted((r.metric_id, r.station_id, r.measure, r.date) for r in rows) == sorted(
        tuple(r) for r in valid.collect())


def test_merge_on_date_partitioned_table_matches(spark, tables_tiny, tmp_path):
    copy = tmp_path / "tables"
    for name in ("air_hourly", "weather_hourly", "noise_daily", "grid_payloads", "code_map", "dim_station",
                 "dim_metric"):
        spark.read.parquet(f"{tables_tiny}/{name}.parquet").write.parquet(str(copy / f"{name}.parquet"))
    spark.read.parquet(f"{tables_tiny}/fact_measure.parquet").write.partitionBy("date").parquet(
        str(copy / "fact_measure.parquet"))
    assert warehouse.date_partitioned(spark, str(copy / "fact_measure.parquet"))
    cols = ["metric_id", "station_id", "measure", "date"]
    plain = warehouse.merge_facts(spark, tables_tiny, "2024-03-11").select(*cols)
    partitioned = warehouse.merge_facts(spark, str(copy), "2024-03-11").select(*cols)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, partitioned.collect()))


def test_load_facts_modes(spark, tmp_path):
    from decimal import Decimal
    import datetime as dt
    from urbanmetrics.sinks.warehouse import load_facts
    schema = "measure_id bigint, metric_id int, station_id bigint, measure decimal(10,2), date date"
    d1 = dt.date(2024, 1, 1)
    existing = spark.createDataFrame([(5, 4, 1, Decimal("1.00"), d1)], schema)
    batch = spark.createDataFrame([(4, 1, Decimal("2.00"), d1, d1), (4, 2, Decimal("3.00"), d1, d1)],
                                  "metric_id int, station_id bigint, measure decimal(10,2), date date, landed_on date")
    appended = load_facts(batch, existing, str(tmp_path / "append"), "append").collect()
    assert sorted(r.measure_id for r in appended) == [6, 7]
    merged = load_facts(batch, existing, str(tmp_path / "merge"), "merge").collect()
    assert sorted((r.station_id, r.measure) for r in merged) == [(1, Decimal("2.00")), (2, Decimal("3.00"))]
    with pytest.raises(ValueError):
        load_facts(batch, existing, str(tmp_path / "x"), "replace")
