"""Loading validated facts into the fact table.

``append`` keys the facts after the largest existing key and appends them
into their date partitions (repeating a load duplicates facts, as a plain bulk
copy would).  ``merge`` writes a new table version in which each loaded
(metric, station, date) has exactly one row -- the latest landing wins -- so
repeating it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from urbanmetrics.operators.keys import assign_measure_ids, max_measure_id
from urbanmetrics.operators.merge import merge_facts
from urbanmetrics.session import list_folder
from urbanmetrics.sinks.files import append_partitions, write_version

FACT_COLUMNS = ["measure_id", "metric_id", "station_id", "measure", "date"]


def last_measure_id(existing: DataFrame, target: str) -> int:
    """The largest key in ``existing`` and in the facts already appended to ``target``."""
    spark, last = existing.sparkSession, max_measure_id(existing)
    if any(name.startswith("date=") for name in list_folder(spark, target)):
        last = max(last, max_measure_id(spark.read.parquet(target)))
    return last


def load_facts(valid: DataFrame, existing: DataFrame, target: str, mode: str = "append") -> DataFrame:
    """Load valid facts (``metric_id, station_id, measure, date`` and, to merge, ``landed_on``).

    ``append`` appends into ``target`` and returns the appended rows; their keys
    follow the largest one in ``existing`` and in ``target``, so loads into one
    target build on each other.
    ``merge`` writes the merged table to the new folder ``target`` and returns it.
    """
    spark = valid.sparkSession
    if mode == "append":
        start = last_measure_id(existing, target)
        keyed = assign_measure_ids(valid.select("metric_id", "station_id", "measure", "date"), start)
        append_partitions(keyed, target, "date")
        loaded = spark.read.parquet(target).where(F.col("measure_id") > start)
        return loaded.where(F.col("measure_id") <= max(start, max_measure_id(loaded))).select(*FACT_COLUMNS)
    if mode == "merge":
        write_version(merge_facts(existing.select(*FACT_COLUMNS), valid), target, "date")
        return spark.read.parquet(target).select(*FACT_COLUMNS)
    raise ValueError(f"unknown load mode {mode!r}; use 'append' or 'merge'")
