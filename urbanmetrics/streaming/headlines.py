"""Continuous headline landing from fetched pages.

Pages arrive in fetch order.  Each micro-batch adds two small day-partitioned
logs -- the same-day headlines of its pages and one description per fetched
page -- and then re-lands every day that the new pages can affect: a headline
of day D takes its description from the latest fetch of its link made no
later than the end of D, so pages fetched on day F only change days D >= F.
Fetches before the batch's first day are carried as a compacted state (the
latest fetch per url), so a batch reads only its own days of the logs.
Landing a day overwrites its partition, and logs and state are written per
batch id, so a replayed batch reproduces the same output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from urbanmetrics.operators import headlines as hl
from urbanmetrics.session import ensure_spark_checkpoint, list_folder, path_exists, ship_package
from urbanmetrics.sinks.files import write_partitions
from urbanmetrics.streaming.common import file_stream, run_available

LANDED_SCHEMA = "title string, link string, description string, journal string, landed_on date"


def land_headlines_stream(spark: SparkSession, source: str, state: str, landing: str, checkpoint: str,
                          schema) -> None:
    """Process every page file that has arrived in ``source``; land JSON partitions in ``landing``."""
    ensure_spark_checkpoint(spark)
    ship_package(spark)
    heads_log = f"{state}/headlines"
    desc_log = f"{state}/descriptions"
    compact = f"{state}/latest_before"

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.checkpoint(eager=True)
        if pages.isEmpty():
            return
        heads = hl.same_day_headlines(pages).select("fetch_id", "position", "title", "link", "journal", "landed_on")
        heads.write.mode("overwrite").partitionBy("landed_on").parquet(f"{heads_log}/batch_id={batch_id}")
        descs = hl.with_description(pages, "url", "fetched_at", "fetch_id").withColumn("fetch_day", F.to_date("fetched_at"))
        descs.write.mode("overwrite").partitionBy("fetch_day").parquet(f"{desc_log}/batch_id={batch_id}")
        first_day = pages.agg(F.min(F.to_date("fetched_at")).alias("d")).first()["d"]
        # Read the logs with the schemas written, so days without rows never break schema inference.
        head_rows = spark.read.schema(heads.schema).parquet(heads_log)
        desc_rows = spark.read.schema(descs.schema).parquet(desc_log)
        older = latest_before(spark, desc_rows, compact, batch_id, first_day)
        land_days(head_rows, desc_rows, older, landing, first_day)

    run_available(file_stream(spark, source, schema), handle, checkpoint, "headline-landing")


DESC_COLUMNS = ["url", "fetched_at", "fetch_id", "description"]


def _latest_per_url(df: DataFrame) -> DataFrame:
    best = F.max(F.struct("fetched_at", "fetch_id", "description")).alias("_b")
    return df.groupBy("url").agg(best).select("url", "_b.fetched_at", "_b.fetch_id", "_b.description")


def latest_before(spark: SparkSession, log: DataFrame, compact: str, batch_id: int, day) -> DataFrame:
    """Latest fetch per url among pages fetched before ``day``, kept as a compacted state.

    The state written by the previous batch covers days before that batch's
    first day; only the pages fetched between the two first days are folded
    in.  Version folders are named ``v<batch>_<day>``; a replayed batch
    rewrites its own version from the same predecessor.  A first day earlier
    than the previous one (pages out of order) rebuilds the state from the log.
    """
    versions = sorted(n for n in list_folder(spark, compact) if n.startswith("v"))
    earlier = [n for n in versions if int(n[1:11]) < batch_id]
    if earlier:
        prev_name = earlier[-1]
        prev_day = dt.date.fromisoformat(prev_name[12:])
    if earlier and prev_day <= day:
        prev = spark.read.schema(state_schema(log)).parquet(f"{compact}/{prev_name}")
        fresh = log.where((F.col("fetch_day") >= F.lit(prev_day)) & (F.col("fetch_day") < F.lit(day)))
        state = _latest_per_url(prev.unionByName(fresh.select(*DESC_COLUMNS)))
    else:
        state = _latest_per_url(log.where(F.col("fetch_day") < F.lit(day)).select(*DESC_COLUMNS))
    path = f"{compact}/v{batch_id:010d}_{day.isoformat()}"
    state.write.mode("overwrite").parquet(path)
    return spark.read.schema(state_schema(log)).parquet(path)


def state_schema(log: DataFrame):
    return log.select(*DESC_COLUMNS).schema


def land_days(head_rows: DataFrame, desc_rows: DataFrame, older: DataFrame, landing: str, from_day) -> None:
    """(Re)land every day on or after ``from_day``.

    ``older`` holds the latest fetch per url before ``from_day``; fetches from
    ``from_day`` on are read from the day-partitioned log.  Both sides are
    collapsed before they meet -- fetches to the latest per (url, fetch day),
    headlines to distinct (link, day) -- so a link carried by many headlines
    and fetched many times costs at most one row per fetch day, never
    headlines times fetches.
    """
    heads = head_rows.where(F.col("landed_on") >= F.lit(from_day))
    recent = desc_rows.where(F.col("fetch_day") >= F.lit(from_day))
    latest = F.max(F.struct("fetched_at", "fetch_id", "description")).alias("_c")
    per_day = recent.groupBy("url", "fetch_day").agg(latest)
    before = older.select("url", F.lit(None).cast("date").alias("fetch_day"),
                          F.struct("fetched_at", "fetch_id", "description").alias("_c"))
    candidates = per_day.unionByName(before).withColumnRenamed("url", "link")
    wanted = heads.select("link", "landed_on").distinct()
    # A fetch made on day F counts for every headline day D >= F (it precedes the end of D).
    pairs = wanted.join(candidates, "link").where(F.col("fetch_day").isNull()
                                                   | (F.col("fetch_day") <= F.col("landed_on")))
    described = pairs.groupBy("link", "landed_on").agg(F.max("_c").alias("_c")).select(
        "link", "landed_on", F.col("_c.description").alias("description"))
    out = heads.join(described, ["link", "landed_on"], "left")
    write_partitions(out.select("title", "link", "description", "journal", "landed_on"), landing, "landed_on",
                     fmt="json")


def read_landed_headlines(spark: SparkSession, landing: str) -> DataFrame:
    if not path_exists(spark, landing):
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).json(landing)
