"""Surrogate keys that continue an existing sequence.

Keys ``start+1 .. start+n`` are handed out in date order without a global
single-partition window: rows are range-partitioned by (date, tie-breaker)
so a heavy date still spreads over several tasks, the sorted rows are
checkpointed so partition contents are stable even if an executor is lost,
and each partition's offset is the running sum of the partition sizes before
it (one small row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from urbanmetrics.session import ensure_spark_checkpoint


def assign_measure_ids(df: DataFrame, start_id: int, order_cols: Sequence[str] = ("date",),
                       num_partitions: int | None = None) -> DataFrame:
    """Add ``measure_id`` = start_id+1 .. start_id+n; rows earlier by ``order_cols`` never get larger ids."""
    spark = df.sparkSession
    ensure_spark_checkpoint(spark)
    cols = df.columns
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    tie = F.xxhash64(*[F.col(c) for c in cols])
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ordered = (df.withColumn("_tie", tie)
               .repartitionByRange(n, *order, F.col("_tie"))
               .sortWithinPartitions(*order, "_tie")
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_base"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = F.broadcast(offsets.select("_part", "_offset", "_base"))
    keyed = ordered.join(offsets, "_part").withColumn(
        "measure_id", (F.lit(int(start_id)) + F.col("_offset") + (F.col("_row") - F.col("_base")) + 1).cast("bigint"))
    return keyed.select("measure_id", *cols)


def max_measure_id(facts: DataFrame) -> int:
    """Largest key in the fact table, 0 when it is empty."""
    row = facts.agg(F.max("measure_id").alias("m")).first()
    return int(row["m"] or 0)
