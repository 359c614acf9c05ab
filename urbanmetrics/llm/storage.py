"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from urbanmetrics.session import delete_folder, new_run_folder

_written: list[str] = []


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read from there.

    The written files cut the lineage: a lost executor costs a re-read, not a
    recomputation, and values that depend on the task layout stay fixed.
    """
    folder = new_run_folder(df.sparkSession, name)
    _written.append(folder)
    df.write.parquet(f"{folder}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")


def free_tables(spark: SparkSession) -> None:
    """Delete the tables that :func:`materialise` wrote so far in this process.

    Call it when every result that reads them is stored elsewhere.
    """
    while _written:
        delete_folder(spark, _written.pop())


def free_names(taken: Iterable[str], *names: str) -> list[str]:
    """Each name with as many underscores appended as it takes to differ from all columns ``taken``."""
    taken, found = {name.lower() for name in taken}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
