"""Idempotent merges of fact batches into the fact table.

A batch row's winner per (metric_id, station_id, date) is the one with the
latest landing day, ties to the larger measure.  A triple whose only stored row
already has the winner's measure stays as it is.  For any other one, a row with
a new id replaces all stored rows.  Merging the same batch again therefore
changes nothing, ids included.  Only the batch and the stored rows of its
triples are aggregated; the fact table itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from urbanmetrics.operators.joins import bounded_broadcast
from urbanmetrics.operators.keys import assign_measure_ids, max_measure_id
from urbanmetrics.session import ensure_spark_checkpoint

TRIPLE = ["metric_id", "station_id", "date"]


# Orders (landing day, measure) as one long: day number times a span wider than
# every decimal(10,2) measure in cents, plus the shifted cents.  A single long
# ordering keeps the aggregation a hash aggregate (a struct ordering would not).
_CENTS_SPAN = 20_000_000_002
_CENTS_SHIFT = 10_000_000_001


def landing_order(landed_on="landed_on", measure="measure"):
    """Long key increasing with the landing day, then with the measure."""
    cents = (F.col(measure) * 100).cast("bigint")
    return F.unix_date(F.col(landed_on)).cast("bigint") * F.lit(_CENTS_SPAN) + cents + F.lit(_CENTS_SHIFT)


def latest_per_triple(batch: DataFrame) -> DataFrame:
    """One row per triple: latest ``landed_on``, ties to the larger measure."""
    return batch.groupBy(*TRIPLE).agg(F.max_by("measure", landing_order()).alias("measure")).select(
        *TRIPLE[:2], "measure", "date")


def merge_facts(existing: DataFrame, batch: DataFrame, start_id: int | None = None) -> DataFrame:
    """Whole merged table: untouched rows plus one new-keyed row for each new or changed batch triple.

    ``batch`` holds valid facts with ``landed_on``; ``start_id`` defaults to the
    largest existing key, so new keys are larger than every existing one.  The
    batch's winners are materialised once; their triples reach the fact table
    as a size-checked broadcast.
    """
    ensure_spark_checkpoint(batch.sparkSession)
    winners = latest_per_triple(batch).checkpoint(eager=True)
    if start_id is None:
        start_id = max_measure_id(existing)
    stored = existing.join(bounded_broadcast(winners.select(*TRIPLE)), TRIPLE, "left_semi")
    single = stored.groupBy(*TRIPLE).agg(F.max("measure").alias("measure"), F.count(F.lit(1)).alias("_rows"))
    single = single.where(F.col("_rows") == 1).drop("_rows")
    changed = winners.join(single, [*TRIPLE, "measure"], "left_anti").checkpoint(eager=True)
    kept = existing.join(bounded_broadcast(changed.select(*TRIPLE)), TRIPLE, "left_anti")
    fresh = assign_measure_ids(changed.select(*TRIPLE[:2], "measure", "date"), start_id)
    cols = ["measure_id", "metric_id", "station_id", "measure", "date"]
    return kept.select(*cols).unionByName(fresh.select(*cols))


def latest_stored(facts: DataFrame) -> DataFrame:
    """The stored row with the largest ``measure_id`` per triple."""
    return facts.groupBy(*TRIPLE).agg(F.max("measure_id").alias("measure_id"),
                                      F.max_by("measure", "measure_id").alias("measure"))
