"""Interleave sources so that every prefix of the mix follows target weights.

Each source's documents form blocks of equal size.  Pfair scheduling gives the
``j``-th block of a source with weight ``w`` the release time ``j / w`` and the
deadline ``(j + 1) / w``; each time slot takes the released block with the
earliest deadline.  After any number of slots every source is then less than one
block away from its share.

When a source runs out, time passes faster for the others, so that they share
its slots by their weights.  The blocks, not the documents, are scheduled on the
driver.  Their number is bounded: more documents make larger blocks.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanmetrics.llm.storage import free_names, materialise
from urbanmetrics.operators.joins import bounded_broadcast
from urbanmetrics.session import ship_package

#: Blocks that one schedule may hold, besides one for each source.
MAX_BLOCKS = 500_000


def schedule_blocks(blocks: Mapping, weights: Mapping) -> list:
    """The source of each slot, given every source's number of blocks and positive weight."""
    if min(weights.values(), default=1) <= 0:
        raise ValueError("weights must be positive")
    left = {source: n for source, n in blocks.items() if n}
    active = sum(weights[source] for source in left)
    waiting = [(0.0, str(source), source) for source in left]
    heapq.heapify(waiting)
    ready: list = []
    served: Counter = Counter()
    slots, now = [], 0.0
    while waiting or ready:
        # Rounding errors must not hold back a block that is due now.
        while waiting and (waiting[0][0] <= now * (1 + 1e-12) or not ready):
            released, name, source = heapq.heappop(waiting)
            heapq.heappush(ready, ((served[source] + 1) / weights[source], name, source))
            if released > now:
                now = released
        _, name, source = heapq.heappop(ready)
        slots.append(source)
        served[source] += 1
        now += 1 / active
        if served[source] < left[source]:
            heapq.heappush(waiting, (served[source] / weights[source], name, source))
        else:
            active = max(active - weights[source], 1e-300)
    return slots


def _number_rows(source: str, place: str):
    """Append, as column ``place``, each row's place among the rows of its source within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            codes = batch.column(source).dictionary_encode()
            which = codes.indices.to_numpy()
            order = np.argsort(which, kind="stable")
            counts = np.bincount(which, minlength=len(codes.dictionary))
            places = np.empty(len(which), np.int64)
            places[order] = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
            names = codes.dictionary.to_pylist()
            places += np.array([seen[n] for n in names], np.int64)[which]
            seen.update(dict(zip(names, counts.tolist())))
            yield batch.append_column(place, pa.array(places))
    return run


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, source_col: str = "source",
                block_docs: int = 16, flatten: float = 0.5) -> DataFrame:
    """All documents with the columns ``mix_slot`` and ``mix_block``, sorted into the mixed order.

    Args:
        weights: target weight of each source; sources without one get the mean
            weight.  Without any weights, a source's weight is its number of
            documents to the power ``flatten``, which lifts small sources.
        block_docs: fewest documents in a block; a source's last block may be
            shorter.  Blocks grow once there would be more than ``MAX_BLOCKS``.

    No row is dropped or repeated.  Rows without a source form a source of their
    own, and repeated rows are rows of their own.  An empty table gives an empty
    result.  A new column whose name is taken gets an underscore appended.
    """
    spark = docs.sparkSession
    ship_package(spark)
    slot, block, source, task, place = free_names(
        docs.columns, "mix_slot", "mix_block", "mix_source", "mix_task", "mix_place")
    named = docs.withColumn(source, F.coalesce(F.concat(F.lit("="), F.col(f"`{source_col}`")), F.lit("")))
    named = named.withColumn(task, F.spark_partition_id())
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in named.schema.fields)
    numbered = materialise(named.mapInArrow(_number_rows(source, place), f"{kinds}, `{place}` long"), "numbered-documents")

    earlier = Window.partitionBy(source).orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy(source, task).agg(F.count("*").alias("n"))
    offsets = materialise(offsets.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "mix-offsets")
    total = {r[0]: r[1] for r in offsets.groupBy(source).agg(F.sum("n")).collect()}
    if weights:
        mean = sum(weights.values()) / len(weights)
        targets = {s: weights.get(s[1:], mean) if s else mean for s in total}
    else:
        targets = {s: n ** flatten for s, n in total.items()}
    block_docs = max(block_docs, -(-sum(total.values()) // MAX_BLOCKS))
    slots = schedule_blocks({s: -(-n // block_docs) for s, n in total.items()}, targets)

    # A source's blocks take its slots in turn.
    codes, names = np.unique(np.array(slots, object), return_inverse=True) if slots else (np.array([]), np.zeros(0, int))
    order = np.argsort(names, kind="stable")
    begins = np.searchsorted(names[order], np.arange(len(codes)))
    schedule = spark.createDataFrame(pa.table({
        source: pa.array([slots[k] for k in order.tolist()], pa.string()), slot: pa.array(order.astype(np.int64)),
        block: pa.array((np.arange(len(order)) - begins[names[order]]).astype(np.int64))}))
    schedule = materialise(schedule, "mix-schedule")
    offsets = offsets.select(source, task, F.col("before").alias(f"{place}_before"))
    placed = (numbered.join(bounded_broadcast(offsets), [source, task])
              .withColumn(block, F.floor((F.col(f"{place}_before") + F.col(place)) / block_docs))
              .join(F.broadcast(schedule), [source, block]))
    own = [F.col(f"`{c}`") for c in docs.columns]
    return (placed.select(*own, slot, block, task, place).repartitionByRange(slot, task, place)
            .sortWithinPartitions(slot, task, place).drop(task, place))
