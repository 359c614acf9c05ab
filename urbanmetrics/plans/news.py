"""Jobs over fetched pages, landed headlines and the scored news store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from urbanmetrics.functions.colour import display_date, display_journal, gauge_position
from urbanmetrics.functions.dates import file_stamp, last_sunday, to_day, trailing_window
from urbanmetrics.functions.links import HYPHEN_STAMPED, SLASH_DATED, link_date
from urbanmetrics.operators import headlines as hl
from urbanmetrics.operators.newsstore import (STORE_COLUMNS, STORE_SCHEMA, collapse_incoming, landed_as_documents,
                                              upsert_news)
from urbanmetrics.operators.selection import find_documents
from urbanmetrics.operators.sentiment import lexicon_model, score_distinct
from urbanmetrics.plans.facts import distinct_estimate
from urbanmetrics.session import list_folder, new_run_folder
from urbanmetrics.sinks.files import export_json_lines, write_partitions
from urbanmetrics.tables import Tables


def extract_headlines(spark: SparkSession, tables: str) -> DataFrame:
    """Every linked headline of every successfully fetched page."""
    pages = Tables(spark, tables).news_pages.where(F.col("status") == 200)
    return hl.extract_headlines(pages).select("fetch_id", "position", "journal", "title", "link")


def describe_headlines(spark: SparkSession, tables: str) -> DataFrame:
    """Every extracted headline with the description of the page its link points to."""
    pages = Tables(spark, tables).news_pages
    heads = hl.extract_headlines(pages.where(F.col("status") == 200))
    out = hl.attach_descriptions(heads, hl.latest_descriptions(pages))
    return out.select("fetch_id", "position", "link", "description")


def daily_news(pages: DataFrame) -> DataFrame:
    """Each day's same-day linked headlines with descriptions, as landed documents."""
    heads = hl.same_day_headlines(pages)
    out = hl.attach_descriptions(heads, hl.latest_descriptions(pages))
    return out.select("title", "link", "description", "journal", "landed_on")


def land_daily_news(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Land every day's same-day headlines as JSON partitions by ``landed_on``.

    Re-running a day replaces only that day's partition.
    """
    news = daily_news(Tables(spark, tables).news_pages)
    out = out or new_run_folder(spark, "news-landing")
    write_partitions(news, f"{out}/news", "landed_on", fmt="json")
    return spark.read.schema("title string, link string, description string, journal string, landed_on date") \
        .json(f"{out}/news")


def headline_link_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed headline with its link date and whether it is the landing day."""
    landed = Tables(spark, tables).news_landed
    d = link_date(F.col("link"), F.col("journal"))
    return landed.select("title", "link", "journal", "landed_on", d.alias("link_date"),
                         F.coalesce(d == F.col("landed_on"), F.lit(False)).alias("same_day"))


def score_headlines(spark: SparkSession, tables: str, model_factory=lexicon_model) -> DataFrame:
    """Label, score and sentiment of every distinct landed title."""
    landed = Tables(spark, tables).news_landed
    return score_distinct(landed, "title", model_factory).select("title", "label", "score", "sentiment")


def week_documents(landed: DataFrame, as_of) -> DataFrame:
    start, end = trailing_window(as_of)
    return landed_as_documents(landed.where(F.col("landed_on").between(F.lit(start), F.lit(end))))


def score_documents(docs: DataFrame, model_factory=lexicon_model) -> DataFrame:
    """Documents with ``sentiment`` from their title; equal titles score equally."""
    scores = score_distinct(docs, "title", model_factory).select("title", "sentiment")
    return docs.join(scores, "title", "left")


def store_versions(spark: SparkSession, out: str) -> tuple[str | None, str]:
    """The newest complete store version under ``out``, if any, and the folder for the next one."""
    names = sorted(n for n in list_folder(spark, out) if n.startswith("news_store_v"))
    complete = [f"{out}/{n}" for n in names if "_SUCCESS" in list_folder(spark, f"{out}/{n}")]
    number = int(names[-1].rpartition("_v")[2]) + 1 if names else 1
    return (complete[-1] if complete else None), f"{out}/news_store_v{number:05d}"


def weekly_news_sentiment(spark: SparkSession, tables: str, as_of="2024-03-11", out: str | None = None,
                          model_factory=lexicon_model) -> DataFrame:
    """Score last week's landed headlines, export them and upsert them into the store.

    Exports JSON Lines to ``news_sentiment_<last Sunday>`` (replacing it) and
    writes the merged store as the next numbered version (``news_store_v00001``,
    ...) under ``out``.  A run starts from the newest version there, and the
    first one from the ``news_store`` table.  Fails when nothing landed in the
    week.  Returns the scored documents.
    """
    t = Tables(spark, tables)
    docs = week_documents(t.news_landed, as_of)
    if docs.isEmpty():
        raise ValueError(f"no headlines landed in the week before {as_of}")
    scored = score_documents(docs, model_factory).select("title", "link", "description", "journal", "date",
                                                         "sentiment")
    out = out or new_run_folder(spark, "weekly-news")
    folder = f"{out}/news_sentiment_{file_stamp(last_sunday(as_of))}"
    export_json_lines(scored, folder)
    exported = spark.read.schema("title string, link string, description string, journal string, date date, "
                                 "sentiment float").json(folder)
    newest, target = store_versions(spark, out)
    store = spark.read.parquet(newest) if newest else t.news_store
    upsert_news(store, exported).write.mode("errorifexists").parquet(target)
    return exported


def catch_up_weekly_news(spark: SparkSession, tables: str, out: str | None = None,
                         model_factory=lexicon_model) -> DataFrame:
    """Run the weekly news job for every Monday after a landed headline, oldest first, and report each run.

    All weeks are scored and merged in one plan.  Under ``out`` it writes each
    week's scored headlines as JSON Lines (``news_sentiment/as_of=...``), what
    each run inserted or changed in the store (``store_changes/as_of=...``, from
    which :func:`store_after` gives the store after any run), and the last run's
    whole store as the next numbered version, where later weekly runs go on.

    Returns, for each Monday, its ``documents``, the titles ``inserted`` and
    ``updated``, and ``store_titles``, the size of the store after the run.
    """
    t = Tables(spark, tables)
    out = out or new_run_folder(spark, "catch-up-news")
    newest, target = store_versions(spark, out)
    store = (spark.read.parquet(newest) if newest else t.news_store).select(*STORE_COLUMNS)
    scored = score_documents(landed_as_documents(t.news_landed), model_factory)
    scored = scored.select(*STORE_COLUMNS, F.next_day("date", "Mon").alias("as_of"))
    write_partitions(scored, f"{out}/news_sentiment", "as_of", fmt="json")
    scored = spark.read.schema(f"{STORE_SCHEMA}, as_of date").json(f"{out}/news_sentiment")

    # A title's fields after each run: the last one given by then, or the stored one.
    runs = collapse_incoming(scored, keys=("title", "as_of"))
    held = store.withColumn("as_of", F.lit(None).cast("date")).withColumn("copies", F.lit(0).cast("long"))
    so_far = Window.partitionBy("title").orderBy(F.col("as_of").asc_nulls_first())
    versions = runs.select(*held.columns).union(held.join(runs.select("title"), "title", "left_semi"))
    versions = versions.select("title", "as_of", "copies", F.row_number().over(so_far).alias("version"),
                               *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in STORE_COLUMNS[1:]])
    write_partitions(versions.where(F.col("as_of").isNotNull()), f"{out}/store_changes", "as_of")
    changes = spark.read.schema(f"{STORE_SCHEMA}, copies long, version int, as_of date").parquet(f"{out}/store_changes")
    store_after(store, changes).write.mode("errorifexists").parquet(target)

    report = changes.groupBy("as_of").agg(F.sum("copies").alias("documents"), F.count_if(F.col("version") == 1).alias("inserted"),
                                          F.count_if(F.col("version") > 1).alias("updated"))
    earlier = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each week
    return report.withColumn("store_titles", F.sum("inserted").over(earlier) + F.lit(store.count()))


def store_after(store: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """The store that the runs up to ``as_of`` (default: all) made of ``store``."""
    if as_of is not None:
        changes = changes.where(F.col("as_of") <= F.lit(to_day(as_of)))
    row = F.struct(*STORE_COLUMNS[1:])
    latest = changes.groupBy("title").agg(F.max_by(row, "as_of").alias("row")).select("title", "row.*")
    return store.join(latest, "title", "left_anti").select(*STORE_COLUMNS).union(latest)


def upsert_news_store(spark: SparkSession, tables: str, start="2024-03-04", end="2024-03-10",
                      out: str | None = None) -> DataFrame:
    """Merge the landed headlines of ``[start, end]`` into the store; written as a new version."""
    t = Tables(spark, tables)
    landed = t.news_landed.where(F.col("landed_on").between(F.lit(to_day(start)), F.lit(to_day(end))))
    merged = upsert_news(t.news_store, landed_as_documents(landed))
    out = out or new_run_folder(spark, "news-store")
    merged.write.mode("errorifexists").parquet(f"{out}/news_store")
    return spark.read.parquet(f"{out}/news_store")


def rebuild_news_store(spark: SparkSession, tables: str, out: str | None = None,
                       model_factory=lexicon_model) -> DataFrame:
    """Rebuild the scored store from all fetched pages, written as the next store version under ``out``."""
    docs = landed_as_documents(daily_news(Tables(spark, tables).news_pages))
    latest = score_documents(collapse_incoming(docs), model_factory)
    _, target = store_versions(spark, out or new_run_folder(spark, "news-store-rebuild"))
    latest.select("title", "link", "description", "journal", F.col("date").cast("date"),
                  F.col("sentiment").cast("float")).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def unseen_news(spark: SparkSession, tables: str) -> DataFrame:
    """Landed titles the store does not hold yet (a dry run of the merge)."""
    t = Tables(spark, tables)
    landed = t.news_landed.groupBy("title").agg(F.count(F.lit(1)).alias("rows"),
                                                F.min("landed_on").alias("first_landed"),
                                                F.max("landed_on").alias("last_landed"))
    return landed.join(t.news_store.select("title"), "title", "left_anti")


def latest_per_title(spark: SparkSession, tables: str) -> DataFrame:
    """One document per exact landed title; later non-NULL fields win."""
    docs = landed_as_documents(Tables(spark, tables).news_landed)
    out = collapse_incoming(docs, fields=("link", "description", "journal", "date"))
    return out.select("title", "link", "description", "journal", "date", "copies")


def news_for_day(spark: SparkSession, tables: str, day=None) -> DataFrame:
    """One day's stored headlines (default: the latest day) with gauge and labels."""
    store = Tables(spark, tables).news_store
    if day is None:
        latest = store.agg(F.max("date").alias("_day"))
        rows = store.join(F.broadcast(latest), F.col("date") == F.col("_day")).drop("_day")
    else:
        rows = store.where(F.col("date") == F.lit(to_day(day)))
    return rows.select("title", "link", "description", display_journal("journal").alias("journal_label"),
                       display_date("date").alias("date_label"), "sentiment",
                       gauge_position("sentiment").alias("gauge"))


def find_news_documents(spark: SparkSession, tables: str, journal: str = HYPHEN_STAMPED,
                        fields=("title", "date", "sentiment")) -> DataFrame:
    """Stored headlines of one journal with only the requested fields."""
    store = Tables(spark, tables).news_store
    return store.where(F.col("journal") == journal).select(*fields)


def news_without_fields(spark: SparkSession, tables: str, where: dict | None = None,
                        exclude=("journal", "link", "description")) -> DataFrame:
    """Stored headlines whose fields equal all values of ``where``, without the excluded fields.

    Fields that the store gains later are returned, too; a missing value equals none.
    """
    return find_documents(Tables(spark, tables).news_store, where or {}, exclude=exclude)


def cross_journal_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Titles landed by both newspapers and when each first carried them."""
    landed = Tables(spark, tables).news_landed
    out = landed.groupBy("title").agg(
        F.min(F.when(F.col("journal") == SLASH_DATED, F.col("landed_on"))).alias("first_el_mirador"),
        F.min(F.when(F.col("journal") == HYPHEN_STAMPED, F.col("landed_on"))).alias("first_gaceta_sur"),
        F.count(F.lit(1)).alias("rows"))
    return out.where(F.col("first_el_mirador").isNotNull() & F.col("first_gaceta_sur").isNotNull())


def daily_sentiment_by_journal(spark: SparkSession, tables: str) -> DataFrame:
    """Stored sentiment per newspaper and day."""
    store = Tables(spark, tables).news_store
    s = F.col("sentiment")
    return store.groupBy("journal", "date").agg(
        F.count(F.lit(1)).alias("articles"), F.count(s).alias("scored"),
        F.avg(s.cast("double")).alias("mean_sentiment"), F.count_if(s > 0).alias("positive"),
        F.count_if(s < 0).alias("negative"))


def fetch_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Fetches per newspaper and day with failures and their distinct status codes."""
    pages = Tables(spark, tables).news_pages
    failed = F.col("status") != 200
    return pages.groupBy("journal", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(failed).alias("failures"),
        F.array_sort(F.collect_set(F.when(failed, F.col("status")))).alias("statuses"))


def approx_distinct_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct landed titles per newspaper and month (mergeable HLL sketches)."""
    landed = Tables(spark, tables).news_landed
    return landed.groupBy("journal", F.trunc("landed_on", "month").alias("month")).agg(
        distinct_estimate(F.col("title")).alias("titles"))
