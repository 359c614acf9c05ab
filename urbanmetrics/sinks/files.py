"""Partitioned and exported writes.

Landing writes use dynamic partition overwrite, so re-running a day replaces
that day's partition and nothing else.  Exports refuse to overwrite unless
asked to.  Writes are parallel (no ``coalesce(1)``) unless a single file is
requested explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from urbanmetrics.operators.joins import python_parallelism

# Upper bound on rows per written file, so a large day still splits into several files.
MAX_RECORDS_PER_FILE = 5_000_000


def cluster_by(df: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by the partition column, so that a task writes few files.

    Adaptive execution splits a value with many rows over several tasks and
    joins small ones, so no day is written by one task alone.
    """
    return df.hint("rebalance", partition_col)


def range_by(df: DataFrame, partition_col: str) -> DataFrame:
    """Deal the rows of a whole table to tasks in ranges of the partition column, about as many to each.

    :func:`cluster_by` joins small values into one task, which would then write
    all folders of a long history.  Here every core writes its share of them,
    and a value with many rows is split.  Spark samples the rows to find the
    ranges, so ``df`` should be cheap to read twice.
    """
    spread_within = F.xxhash64(*[F.col(f"`{name}`") for name in df.columns])
    return df.repartitionByRange(python_parallelism(df.sparkSession), F.col(partition_col), spread_within)


def write_partitions(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched."""
    (cluster_by(df, partition_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(partition_col).format(fmt).save(path))


def append_partitions(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    """Append rows into their partitions."""
    (cluster_by(df, partition_col).write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(partition_col).format(fmt).save(path))


def export_csv(df: DataFrame, folder: str, single_file: bool = False) -> None:
    """CSV with header into a new folder; fails if the folder exists."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).csv(folder)


def export_json_lines(df: DataFrame, folder: str) -> None:
    """JSON Lines into ``folder``, replacing it; non-ASCII text is kept as is."""
    df.write.mode("overwrite").option("encoding", "UTF-8").json(folder)


def write_table(df: DataFrame, path: str, partition_col: str | None = None, mode: str = "errorifexists") -> None:
    """Write a table version as Parquet."""
    w = df.write.mode(mode)
    if partition_col:
        w = (range_by(df, partition_col).write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
             .partitionBy(partition_col))
    w.parquet(path)


def write_version(df: DataFrame, path: str, partition_col: str) -> None:
    """Write a new table version partitioned by ``partition_col`` without a shuffle.

    Rows are written by the tasks that read them, so rows copied from a table
    already partitioned this way go file to file; ``maxRecordsPerFile`` bounds
    file size.  Fails if the version folder exists.
    """
    (df.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(partition_col).parquet(path))
