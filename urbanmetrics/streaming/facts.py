"""Continuous ingest of raw landings into the fact table.

One stream per feed reads that feed's landing files.  Each micro-batch
conforms its landings (grid means per district, day and request day),
validates them, quarantines the rejects with their reasons and appends the
valid facts, with their landing day, to a conformed log under its batch id
(overwritten on replay).  The names of the files in each batch are logged beside
it, under ``<log>-files``.

:func:`merge_new_landings` merges the batches logged since its last run into the
fact table: per (metric, station, date) the row with the latest landing day
wins, ties to the larger measure, and triples absent from the log keep their
stored rows.  It rewrites only the dates that these batches hold, late ones
included.  :func:`current_facts` reads the resulting table.

Gridded weather is averaged over a whole request day, whose files may arrive in
several batches.  Each batch logs its sums and counts, and conforms the request
days it touches anew from all sums logged so far; the merge takes a request day
from the last batch that touched it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from urbanmetrics.operators import conform as cf
from urbanmetrics.operators.constraints import split_valid
from urbanmetrics.operators.keys import max_measure_id
from urbanmetrics.operators.merge import merge_facts
from urbanmetrics.session import ensure_spark_checkpoint, path_exists
from urbanmetrics.streaming.common import file_stream, run_available

SOURCE_FILE = "source_file"
LOG_SCHEMA = "metric_id int, station_id bigint, measure decimal(10,2), date date, landed_on date, feed string, batch_id long"
FACT_SCHEMA = "measure_id bigint, metric_id int, station_id bigint, measure decimal(10,2), date date"
FACT_COLUMNS = ["measure_id", "metric_id", "station_id", "measure", "date"]
MERGE_SCHEMA = "run string, last_id bigint, dates array<date>, batches array<struct<feed:string,batch_id:bigint>>"


def conform_landing(feed: str, rows: DataFrame, code_map: DataFrame) -> DataFrame:
    if feed == "air":
        return cf.conform_air_quality(rows, code_map, "landed_on")
    if feed == "weather":
        return cf.conform_city_weather(rows, code_map, "landed_on")
    if feed == "noise":
        return cf.conform_noise(rows, code_map, "published_on")
    raise ValueError(f"unknown feed {feed}")


def grid_request_days(rows: DataFrame, code_map: DataFrame, sums: str, batch_id: int) -> DataFrame:
    """Log the sums of a batch of responses under ``sums``; conform its request days from all sums up to this batch."""
    own = cf.grid_day_sums(rows, by_request=True)
    own.write.mode("overwrite").parquet(f"{sums}/batch_id={batch_id}")
    logged = rows.sparkSession.read.schema(own.schema.add("batch_id", "long")).parquet(sums)
    touched = F.broadcast(rows.select(F.col("requested_on").alias("day")).distinct())  # one row for each request day
    logged = logged.where(F.col("batch_id") <= batch_id).join(touched, F.col("landed_on").eqNullSafe(F.col("day")), "left_semi")
    keys = ["district", "date", "landed_on"]
    parts = [c for c in own.columns if c not in keys]
    return cf.conform_grid_sums(logged.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in parts]), code_map, landing=True)


def ingest_feed_stream(spark: SparkSession, feed: str, source: str, schema, code_map: DataFrame,
                       dim_station: DataFrame, dim_metric: DataFrame, log: str, quarantine: str,
                       checkpoint: str) -> None:
    """Conform and log every landing file of one feed that has arrived in ``source``."""
    ensure_spark_checkpoint(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.checkpoint(eager=True)
        rows.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            f"{log}-files/feed={feed}/batch_id={batch_id}")
        rows = rows.drop(SOURCE_FILE)
        facts = (grid_request_days(rows, code_map, f"{log}-grid-sums", batch_id) if feed == "grid"
                 else conform_landing(feed, rows, code_map)).checkpoint(eager=True)
        valid, rejected = split_valid(facts, dim_station, dim_metric)
        rejected.write.mode("overwrite").parquet(f"{quarantine}/feed={feed}/batch_id={batch_id}")
        valid.write.mode("overwrite").parquet(f"{log}/feed={feed}/batch_id={batch_id}")

    stream = file_stream(spark, source, schema).select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))
    run_available(stream, handle, checkpoint, f"fact-ingest-{feed}")


def _merges(spark: SparkSession, store: str) -> DataFrame:
    """One row for each finished merge: its run, largest key, dates and the last batch of each feed."""
    folder = f"{store}/merges"
    return (spark.read.schema(MERGE_SCHEMA).parquet(folder) if path_exists(spark, folder)
            else spark.createDataFrame([], MERGE_SCHEMA))


def current_facts(spark: SparkSession, base: DataFrame, store: str) -> DataFrame:
    """The fact table: each date from the last merge that rewrote it, all others from ``base``."""
    if not path_exists(spark, f"{store}/merges"):
        return base.select(*FACT_COLUMNS)
    dates = _merges(spark, store).select("run", F.explode("dates").alias("date"))
    latest = dates.groupBy("date").agg(F.max("run").alias("run"))  # one row for each day, so small enough to broadcast
    rewritten = spark.read.schema(f"{FACT_SCHEMA}, run string").parquet(f"{store}/facts")
    untouched = base.join(F.broadcast(latest.select("date")), "date", "left_anti")
    return untouched.select(*FACT_COLUMNS).unionByName(
        rewritten.join(F.broadcast(latest), ["run", "date"], "left_semi").select(*FACT_COLUMNS))


def _current_landings(logged: DataFrame) -> DataFrame:
    """Logged facts without the request days of gridded weather that a later batch conformed anew."""
    grid = logged.where("feed = 'grid'")
    last = grid.groupBy("landed_on").agg(F.max("batch_id").alias("batch_id"))
    return logged.where("feed <> 'grid'").unionByName(grid.join(last, ["landed_on", "batch_id"]))


def merge_new_landings(spark: SparkSession, base: DataFrame, log: str, store: str) -> None:
    """Merge the batches logged since the last merge into the fact table kept in ``store``.

    ``base`` is the table before the first merge; it stays as it is.  A merge
    counts once its row in ``<store>/merges`` is written, as the last step.  One
    that fails before leaves the table unchanged, and the next one takes its
    batches again.  Only one merge may run at a time.
    """
    if not path_exists(spark, log):
        return
    logged = spark.read.schema(LOG_SCHEMA).parquet(log)
    merges = _merges(spark, store)
    new = logged
    for feed, last in merges.select(F.inline("batches")).groupBy("feed").agg(F.max("batch_id")).collect():
        new = new.where((F.col("feed") != feed) | (F.col("batch_id") > last))
    arrived = new.groupBy("feed").agg(F.max("batch_id"), F.collect_set("date")).collect()  # one row for each feed
    if not arrived:
        return
    dates = sorted(set().union(*[days for _, _, days in arrived]))
    touched = F.broadcast(spark.createDataFrame([(day,) for day in dates], "date date"))

    def of_these_dates(facts: DataFrame) -> DataFrame:
        return facts.where(F.col("date").between(dates[0], dates[-1])).join(touched, "date", "left_semi")

    stored = current_facts(spark, base, store)
    runs, last_id = merges.agg(F.count(F.lit(1)), F.max("last_id")).first()
    if last_id is None:
        last_id = max_measure_id(stored)
    run = f"{runs:08d}-{uuid.uuid4().hex}"
    folder = f"{store}/facts/run={run}"
    merge_facts(of_these_dates(stored), of_these_dates(_current_landings(logged)), last_id).write.parquet(folder)
    last_id = max(last_id, max_measure_id(spark.read.schema(FACT_SCHEMA).parquet(folder)))
    done = [(run, last_id, dates, [(feed, batch) for feed, batch, _ in arrived])]
    spark.createDataFrame(done, MERGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/merges")
