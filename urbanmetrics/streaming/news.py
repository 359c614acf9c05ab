"""Continuous scoring and upsert of landed headlines into the news store.

Landed headlines arrive in landing-day order.  Each micro-batch scores its
distinct titles, collapses its documents per title (last non-NULL field
wins) and writes store version ``batch_id`` from the previous version, so
the store after the last batch equals applying every document in order.  A
replayed batch rewrites its own version from the same predecessor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanmetrics.operators.newsstore import STORE_SCHEMA, landed_as_documents, upsert_news
from urbanmetrics.operators.sentiment import lexicon_model, score_distinct
from urbanmetrics.session import list_folder, ship_package
from urbanmetrics.streaming.common import file_stream, run_available


def version_path(versions: str, batch_id: int) -> str:
    return f"{versions}/v{batch_id:010d}"


def upsert_news_stream(spark: SparkSession, source: str, base_store: str, versions: str, checkpoint: str,
                       schema, model_factory=lexicon_model) -> None:
    """Score and upsert every landed-headline file that has arrived in ``source``."""
    ship_package(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A missing earlier version stops the stream: starting over would lose every upsert since the base store.
        store = spark.read.schema(STORE_SCHEMA).parquet(version_path(versions, batch_id - 1) if batch_id else base_store)
        docs = landed_as_documents(batch)
        scores = score_distinct(docs, "title", model_factory).select("title", "sentiment")
        upsert_news(store, docs.join(scores, "title", "left")).write.mode("overwrite").parquet(
            version_path(versions, batch_id))

    run_available(file_stream(spark, source, schema), handle, checkpoint, "news-upsert")


def current_store(spark: SparkSession, base_store: str, versions: str) -> DataFrame:
    """The newest written store version, or the base store when none exists."""
    names = [n for n in list_folder(spark, versions) if n.startswith("v")]
    path = f"{versions}/{names[-1]}" if names else base_store
    return spark.read.schema(STORE_SCHEMA).parquet(path)
