"""Shared stream plumbing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files appearing in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_available(stream: DataFrame, handler, checkpoint: str, name: str | None = None) -> None:
    """Process every file that has arrived, batch by batch, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
