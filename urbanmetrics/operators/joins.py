"""Join helpers for lookups against small, checked tables."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame, functions as F

# Largest lookup side that is shipped whole to every task.  Dimensions, code
# maps and display scales hold hundreds to a few hundred thousand rows even
# with many cities; beyond the bound the join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000
# Most text that such a side may hold.
BROADCAST_MAX_TEXT_BYTES = 256 << 20

_SIZES: "weakref.WeakKeyDictionary[DataFrame, tuple[int, int]]" = weakref.WeakKeyDictionary()


def table_size(df: DataFrame) -> tuple[int, int]:
    """Rows of a lookup table and bytes of its text, measured once per DataFrame object."""
    if df not in _SIZES:
        texts = [F.coalesce(F.sum(F.octet_length(F.col(f"`{name}`"))), F.lit(0)) for name, kind in df.dtypes
                 if kind == "string"]
        rows, *sizes = df.agg(F.count(F.lit(1)), *texts).first()
        _SIZES[df] = rows, sum(sizes)
    return _SIZES[df]


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bounded_by: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast only after measuring that the side is within ``max_rows`` and the bound on text.

    Measuring a small lookup table is one cheap job.  When ``bounded_by`` is
    given, ``df`` is derived from it (a filter or projection of it), so its
    size bounds ``df``'s and one measurement serves every lookup cut from the same
    table.  A side above the bound is returned unchanged, so Spark (with
    adaptive execution) chooses a shuffle-based join instead of shipping an
    unbounded table to every task.
    """
    rows, text = table_size(bounded_by if bounded_by is not None else df)
    return F.broadcast(df) if rows <= max_rows and text <= BROADCAST_MAX_TEXT_BYTES else df


def python_parallelism(spark) -> int:
    """Tasks to give a Python-heavy stage: at least the cluster's cores and the shuffle width."""
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:
        cores = 8
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def spread(df: DataFrame, *cols) -> DataFrame:
    """Hash-spread rows over an explicit number of tasks before per-row Python work.

    Adaptive execution coalesces small shuffles into one or two partitions,
    which would leave a single Python worker doing all the clipping or
    scoring; an explicit partition count keeps every core busy.
    """
    n = python_parallelism(df.sparkSession)
    return df.repartition(n, *cols) if cols else df.repartition(n)
