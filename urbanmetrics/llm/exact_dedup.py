"""Exact deduplication against a persistent digest index.

The index is a Parquet table with one row per distinct text, bucketed and
sorted by the text's digest.  New documents collapse to one row per digest, a
sort-merge anti-join with the index finds the digests not seen before, and
those are appended.  The index side of that join is never shuffled.

Digests are added before the caller has stored the documents.  A caller that
names its batches may therefore repeat one that failed: a batch never counts the
digests that it added itself as seen.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmetrics.llm.storage import free_names, materialise
from urbanmetrics.operators.joins import bounded_broadcast


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " "), 256))


class DigestIndex:
    """The digests of all texts kept so far, stored at ``path``.

    Opening the same path again continues the index; ``buckets`` must stay the
    same for one path.  Choose it so that a bucket holds at most a few GB of
    digests (about 45 bytes each).
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, batch STRING) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def unseen(self, firsts: DataFrame, batch: str | None = None) -> DataFrame:
        """The rows whose ``digest`` no other batch has added."""
        seen = self.rows() if batch is None else self.rows().where(~F.col("batch").eqNullSafe(F.lit(batch)))
        return firsts.join(seen.select("digest").hint("merge"), "digest", "left_anti")

    def append(self, firsts: DataFrame, batch: str | None = None) -> None:
        """Add unseen digests, one file for each bucket, however many tasks write them."""
        if batch is not None:
            firsts = self.unseen(firsts)  # an earlier attempt may have added them
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))  # Spark's own bucket number
        firsts.select("digest", "keep_id", F.lit(batch).cast("string").alias("batch")).repartition(
            self.buckets, bucket).write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def _first(id_col: str, tie: str) -> Column:
    """Orders equal texts: smallest id first, missing ids last."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("keep_id"), F.col(tie).alias("tie"))


def report_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                      text_col: str = "text", batch: str | None = None) -> DataFrame:
    """Say for every document whether it stays, and add the new texts to the index.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the document that
    stays for this text, perhaps from an earlier batch), ``group_size`` (equal
    texts in this batch), ``kept`` and ``text_sha256``.  Of equal texts the row
    with the smallest id stays; exactly one row stays even if ids repeat, and a
    row without an id stays only where no equal row has one.  Missing texts
    count as empty.  Extra columns are ignored; an empty table gives an empty
    result.  Repeating a named ``batch`` gives the same result again.
    """
    hashed = materialise(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"),
                                     F.monotonically_increasing_id().alias("row")), "digests")
    groups = hashed.groupBy("digest").agg(F.min(_first("doc_id", "row")).alias("first"),
                                          F.count("*").alias("group_size"))
    groups = materialise(groups.select("digest", "first.keep_id", F.col("first.tie").alias("first_row"), "group_size"),
                         "digest-groups")
    fresh = materialise(index.unseen(groups, batch), "new-digests")
    index.append(fresh, batch)
    decided = (index.rows().join(groups.select("digest", "group_size"), "digest")
               .join(fresh.select("digest", "first_row"), "digest", "left"))
    decided = materialise(decided, "decisions")
    return hashed.join(decided, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.coalesce("first_row", F.lit(-1))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def keep_new_documents(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                       text_col: str = "text", batch: str | None = None) -> DataFrame:
    """The documents that :func:`report_duplicates` would keep, with all their columns.

    The choice is made on digests and row hashes alone.  The texts are then read
    again and joined with the chosen rows: in place while those are within the
    bound for broadcasts, otherwise each text is shuffled once.
    """
    row_hash, = free_names(docs.columns, "row_hash")
    hashed = docs.withColumn(row_hash, F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    rows = materialise(hashed.select(text_digest(F.col(f"`{text_col}`")).alias("digest"), F.col(f"`{id_col}`").alias("keep_id"),
                                     F.col(row_hash).alias("row_hash")), "row-digests")
    # Rows that are equal in every column share a hash; one of them is as good as another.
    rows = rows.groupBy("digest", "keep_id", "row_hash").agg(F.count("*").alias("copies"))
    firsts = rows.groupBy("digest").agg(F.min_by(F.struct("row_hash", "copies"), _first("keep_id", "row_hash")).alias("row"),
                                        F.min(_first("keep_id", "row_hash")).alias("first"))
    fresh = materialise(index.unseen(firsts.select("digest", "first.keep_id", "row.*"), batch), "new-digests")
    index.append(fresh, batch)
    chosen = fresh.select(F.col("row_hash").alias(row_hash), "copies")
    single, repeated = chosen.where("copies = 1").drop("copies"), chosen.where("copies > 1").drop("copies")
    kept = hashed.join(bounded_broadcast(single, bounded_by=fresh), row_hash, "left_semi")
    again = hashed.join(bounded_broadcast(repeated), row_hash, "left_semi").dropDuplicates([row_hash])
    return kept.union(again).select(*[F.col(f"`{c}`") for c in docs.columns])
