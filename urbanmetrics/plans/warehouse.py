"""Weekly fact batches, validated loads, merges and rebuilds of the fact table.

Input tables live in one folder (``tables``).  Written output (exports,
quarantines, appended facts, new table versions) goes to ``out``, by default a
fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from urbanmetrics.functions.dates import date_from_parts, file_stamp, last_sunday, to_day, trailing_window
from urbanmetrics.operators import conform as cf
from urbanmetrics.operators.constraints import split_valid, with_reasons
from urbanmetrics.operators.keys import assign_measure_ids as _assign_ids, max_measure_id
from urbanmetrics.operators.merge import TRIPLE, latest_per_triple, latest_stored, merge_facts as _merge
from urbanmetrics.session import ensure_spark_checkpoint, list_folder, new_run_folder
from urbanmetrics.sinks.files import append_partitions, export_csv, write_table, write_version
from urbanmetrics.sinks.warehouse import last_measure_id, load_facts
from urbanmetrics.tables import Tables, table_path

FACT_OUT = ["measure_id", "metric_id", "station_id", "measure", "date"]


def select_week(t: Tables, as_of) -> dict[str, DataFrame]:
    """The raw rows of the seven landing days before ``as_of``, per feed.

    The week selects landings, not data days: air and weather by ``landed_on``,
    grid responses by ``requested_on``.  Noise is a cumulative feed, so it
    selects rows whose data day is in the week and that were published by the
    day before ``as_of``; republished copies count once, at their latest
    publication by then.
    """
    start, end = trailing_window(as_of)

    def in_week(c):
        return F.col(c).between(F.lit(start), F.lit(end))
    noise = t.noise_daily.where(F.col("published_on") <= F.lit(end))
    # The year bound reaches the scan; the exact day bound follows.
    noise = noise.where(F.col("anio").between(start.year, end.year))
    noise = noise.where(date_from_parts("anio", "mes", "dia").between(F.lit(start), F.lit(end)))
    value_cols = [c for c in noise.columns if c != "published_on"]
    noise = noise.groupBy(*value_cols).agg(F.max("published_on").alias("published_on"))
    return {
        "air": t.air_hourly.where(in_week("landed_on")),
        "weather": t.weather_hourly.where(in_week("landed_on")),
        "noise": noise,
        "grid": t.grid_payloads.where(in_week("requested_on")),
    }


def weekly_batch(t: Tables, as_of, landing: bool = False, check_feeds: bool = True) -> DataFrame:
    """Conformed fact batch of the week before ``as_of``; fails when a feed has no landing."""
    week = select_week(t, as_of)
    if check_feeds:
        # One job: a one-row probe per feed, united.
        probes = [df.select(F.lit(feed).alias("feed")).limit(1) for feed, df in week.items()]
        present = {r["feed"] for r in reduce(lambda a, b: a.unionByName(b), probes).collect()}
        missing = [feed for feed in week if feed not in present]
        if missing:
            raise ValueError(f"no landing in the week before {as_of} for: {', '.join(missing)}")
    return cf.conform_all(week["air"], week["weather"], week["noise"], week["grid"], t.code_map, landing=landing)


def weekly_fact_batch(spark: SparkSession, tables: str, as_of="2024-03-11", out: str | None = None) -> DataFrame:
    """Build the weekly fact batch and export it as CSV in ``fact_batch_<last Sunday>``.

    The export fails instead of overwriting an existing folder.
    """
    t = Tables(spark, tables)
    batch = weekly_batch(t, as_of)
    out = out or new_run_folder(spark, "weekly-fact-batch")
    return _exported(batch, f"{out}/fact_batch_{file_stamp(last_sunday(as_of))}")


def _exported(batch: DataFrame, folder: str) -> DataFrame:
    """Export a batch as CSV and return the exported rows, so that it is computed once."""
    export_csv(batch, folder)
    return batch.sparkSession.read.schema("metric_id int, station_id bigint, measure decimal(10,2), date date") \
        .option("header", True).csv(folder)


def _quarantine(rejected: DataFrame, folder: str) -> None:
    rejected.write.mode("errorifexists").parquet(folder)


def weekly_fact_load(spark: SparkSession, tables: str, as_of="2024-03-11", out: str | None = None,
                     fact_target: str | None = None, strict: bool = False) -> DataFrame:
    """Validate the weekly batch, quarantine bad rows, key good rows and append them.

    New keys continue after the largest existing ``measure_id`` in date order.
    In strict mode any invalid row fails the whole load before anything is
    written.  Returns the appended rows.
    """
    ensure_spark_checkpoint(spark)
    t = Tables(spark, tables)
    out = out or new_run_folder(spark, "weekly-fact-load")
    stamp = file_stamp(last_sunday(as_of))
    batch = weekly_batch(t, as_of)
    if strict and not split_valid(batch, t.dim_station, t.dim_metric)[1].isEmpty():
        raise ValueError(f"weekly load {as_of}: invalid rows found; nothing was written")
    valid, rejected = split_valid(_exported(batch, f"{out}/fact_batch_{stamp}"), t.dim_station, t.dim_metric)
    _quarantine(rejected.withColumn("batch", F.lit(stamp)), f"{out}/quarantine/batch={stamp}")
    target = fact_target or f"{out}/fact_measure_appended"
    # The target may already hold earlier loads; the returned rows are this load's only.
    return load_facts(valid, t.fact_measure, target, mode="append")


def landings_by_monday(t: Tables) -> dict[str, DataFrame]:
    """The raw rows of each feed with the Monday whose weekly batch selects them, as ``as_of``.

    A landing belongs to the next Monday after it.  Noise belongs to the next
    Monday after its data day, if it was published before; republished copies
    count once, as in :func:`select_week`.
    """
    noise = t.noise_daily.withColumn("as_of", F.next_day(date_from_parts("anio", "mes", "dia"), "Mon"))
    noise = noise.where(F.col("published_on") < F.col("as_of")).drop("published_on").distinct()
    return {
        "air": t.air_hourly.withColumn("as_of", F.next_day("landed_on", "Mon")),
        "weather": t.weather_hourly.withColumn("as_of", F.next_day("landed_on", "Mon")),
        "noise": noise,
        "grid": t.grid_payloads.withColumn("as_of", F.next_day("requested_on", "Mon")),
    }


def missing_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """``as_of`` and ``missing`` feeds for every Monday from the first to the last one with a landing."""
    seen = reduce(lambda a, b: a.union(b), [df.select("as_of", F.lit(feed).alias("feed")).distinct()
                                            for feed, df in feeds.items()]).where(F.col("as_of").isNotNull())
    weeks = seen.agg(F.min("as_of").alias("first"), F.max("as_of").alias("last")).where(F.col("first").isNotNull())
    weeks = weeks.select(F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("as_of"))
    present = F.coalesce(F.collect_set("feed"), F.array().cast("array<string>"))
    missing = F.array_except(F.array(*[F.lit(feed) for feed in feeds]), present)
    return weeks.join(seen, "as_of", "left").groupBy("as_of").agg(missing.alias("missing"))


def catch_up_weekly_loads(spark: SparkSession, tables: str, out: str | None = None, fact_target: str | None = None,
                          since=None) -> DataFrame:
    """Run the weekly load of every Monday of the landed history, oldest first.

    Each load appends to the table that the one before left.  All of them are one
    plan: landings carry their Monday, and one sort numbers the facts by Monday
    and date.  ``since`` leaves out earlier Mondays, which are loaded already.

    Written under ``out``: the appended facts (or to ``fact_target``), each
    load's invalid rows with their reasons (``quarantine/as_of=...``), and the
    Mondays skipped because a feed is missing (``skipped``).  Returns the appended
    rows with their Monday.
    """
    ensure_spark_checkpoint(spark)
    t = Tables(spark, tables)
    out = out or new_run_folder(spark, "catch-up-loads")
    feeds = landings_by_monday(t)
    if since is not None:
        feeds = {feed: df.where(F.col("as_of") >= F.lit(to_day(since))) for feed, df in feeds.items()}
    missing_feeds(feeds).write.mode("errorifexists").parquet(f"{out}/weeks")
    weeks = spark.read.parquet(f"{out}/weeks")  # one row for each week
    weeks.where(F.size("missing") > 0).write.mode("errorifexists").json(f"{out}/skipped")
    loaded = F.broadcast(weeks.where(F.size("missing") == 0).select("as_of"))
    air, weather, noise, grid = (feeds[feed].join(loaded, "as_of").withColumnRenamed("as_of", "_monday").drop(day)
                                 .withColumnRenamed("_monday", day)
                                 for feed, day in (("air", "landed_on"), ("weather", "landed_on"),
                                                   ("noise", "published_on"), ("grid", "requested_on")))
    facts = cf.conform_all(air, weather, noise, grid, t.code_map, landing=True, grid_by_request=True)
    checked = with_reasons(facts.withColumnRenamed("landed_on", "as_of"), t.dim_station, t.dim_metric)
    checked = checked.checkpoint(eager=True)
    write_table(checked.where(F.size("reasons") > 0), f"{out}/quarantine", partition_col="as_of")
    target = fact_target or f"{out}/fact_measure_appended"
    keyed = _assign_ids(checked.where(F.size("reasons") == 0).drop("reasons"),
                        last_measure_id(t.fact_measure, target), order_cols=("as_of", "date"))
    append_partitions(keyed.select(*FACT_OUT), target, "date")
    return keyed.select("as_of", *FACT_OUT)


def assign_measure_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Key every valid conformed fact after the largest existing key, in date order."""
    t = Tables(spark, tables)
    facts = cf.conform_all(t.air_hourly, t.weather_hourly, t.noise_daily, t.grid_payloads, t.code_map)
    valid, _ = split_valid(facts, t.dim_station, t.dim_metric)
    return _assign_ids(valid, max_measure_id(t.fact_measure)).select(*FACT_OUT)


def merge_facts(spark: SparkSession, tables: str, as_of="2024-03-11", out: str | None = None) -> DataFrame:
    """Merge the valid weekly batch into the fact table on (metric, station, date).

    The merged table is written as a new version; the table being read is
    never overwritten.
    """
    t = Tables(spark, tables)
    batch = weekly_batch(t, as_of, landing=True)
    valid, _ = split_valid(batch, t.dim_station, t.dim_metric)
    merged = _merge(t.fact_measure.select(*FACT_OUT), valid)
    out = out or new_run_folder(spark, "merge-facts")
    if date_partitioned(spark, table_path(tables, "fact_measure")):
        # Files already align with dates: copy them task by task, no shuffle of the fact table.
        write_version(merged, f"{out}/fact_measure", "date")
    else:
        # First partitioned version of an unpartitioned table: cluster rows by date once.
        write_table(merged, f"{out}/fact_measure", partition_col="date")
    return spark.read.parquet(f"{out}/fact_measure").select(*FACT_OUT)


def date_partitioned(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds ``date=`` partition folders (one listing of its top level)."""
    return any(name.startswith("date=") for name in list_folder(spark, path))


def conform_history(t: Tables) -> DataFrame:
    """Every raw landing conformed with its landing day (grid per request day)."""
    return cf.conform_all(t.air_hourly, t.weather_hourly, t.noise_daily, t.grid_payloads, t.code_map,
                          landing=True, grid_by_request=True)


def rebuilt_facts(t: Tables, quarantine: str | None = None) -> DataFrame:
    """One fact per triple from the whole raw history: latest landing wins.

    With a quarantine folder the checked history is checkpointed once, so the
    raw feeds are scanned and conformed a single time for both outputs.
    """
    checked = with_reasons(conform_history(t), t.dim_station, t.dim_metric)
    if quarantine:
        ensure_spark_checkpoint(t.spark)
        checked = checked.checkpoint(eager=True)
        _quarantine(checked.where(F.size("reasons") > 0), quarantine)
    return latest_per_triple(checked.where(F.size("reasons") == 0).drop("reasons"))


def backfill_facts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Rebuild all daily facts from the raw history, written partitioned by date.

    Invalid conformed rows are quarantined with their reasons.
    """
    t = Tables(spark, tables)
    out = out or new_run_folder(spark, "backfill-facts")
    facts = rebuilt_facts(t, quarantine=f"{out}/quarantine")
    write_table(facts, f"{out}/facts", partition_col="date")
    return spark.read.parquet(f"{out}/facts").select("metric_id", "station_id", "measure", "date")


def fact_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the warehouse with facts rebuilt from raw landings, per triple."""
    t = Tables(spark, tables)
    raw = rebuilt_facts(t).withColumnRenamed("measure", "raw_measure")
    stored = latest_stored(t.fact_measure).select(*TRIPLE, F.col("measure").alias("stored_measure"))
    both = raw.join(stored, TRIPLE, "full_outer")
    status = (F.when(F.col("raw_measure").isNull(), "stored_only")
              .when(F.col("stored_measure").isNull(), "raw_only")
              .when(F.col("raw_measure") == F.col("stored_measure"), "match")
              .otherwise("differs"))
    return both.select(*TRIPLE, "raw_measure", "stored_measure", status.alias("status"))
