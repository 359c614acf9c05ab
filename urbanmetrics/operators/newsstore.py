"""The scored-headline store, keyed by exact title.

Incoming documents apply in order of ``(date, journal, link, description
with NULL first)``; each sets only its non-NULL fields.  Applying them in turn
is the same as taking, per title and field, the last non-NULL incoming value
and falling back to the stored one, which is one aggregation and joins on
``title`` -- no per-document round trips and no dependence on
file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from urbanmetrics.operators.joins import bounded_broadcast

STORE_COLUMNS = ["title", "link", "description", "journal", "date", "sentiment"]
STORE_SCHEMA = "title string, link string, description string, journal string, date date, sentiment float"


def document_order():
    """Sort key of incoming documents; NULL descriptions sort first."""
    return F.struct(F.col("date"), F.col("journal"), F.col("link"),
                    F.col("description").isNotNull().alias("_has_desc"), F.col("description"))


def last_non_null(col: str):
    """The value of ``col`` in the last document (by :func:`document_order`) where it is set."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), document_order()))


def collapse_incoming(docs: DataFrame, fields=("link", "description", "journal", "date", "sentiment"),
                      keys=("title",)) -> DataFrame:
    """One row per title (or other keys) with each field's last non-NULL value and the copy count."""
    present = [f for f in fields if f in docs.columns]
    return docs.groupBy(*keys).agg(*[last_non_null(f).alias(f) for f in present],
                                     F.count(F.lit(1)).alias("copies"))


def upsert_news(store: DataFrame, incoming: DataFrame) -> DataFrame:
    """The whole store after applying ``incoming`` documents by exact title.

    ``incoming`` has ``title, link, description, journal, date`` and optionally
    ``sentiment``; unseen titles are inserted (sentiment NULL unless given).

    Stored rows pick up their incoming fields through a left join, and unseen
    titles are the incoming rows without a match.  While the collapsed incoming
    titles are within the broadcast bounds, the store is never shuffled.
    """
    inc = collapse_incoming(incoming).drop("copies")
    inc = inc.select("title", *[F.col(c).alias(f"_in_{c}") for c in inc.columns if c != "title"],
                     F.lit(True).alias("_in_seen"))
    cur = store.select(*STORE_COLUMNS)
    updated = cur.join(bounded_broadcast(inc), "title", "left")
    matched = updated.where(F.col("_in_seen").isNotNull()).select("title").distinct()
    fresh = inc.join(bounded_broadcast(matched, bounded_by=inc), "title", "left_anti")
    for c in STORE_COLUMNS[1:]:
        fresh = fresh.withColumn(c, F.lit(None).cast(store.schema[c].dataType))
    merged = updated.unionByName(fresh.select(*updated.columns))
    cols = [F.col("title")]
    for c in STORE_COLUMNS[1:]:
        if f"_in_{c}" in inc.columns:
            cols.append(F.coalesce(F.col(f"_in_{c}"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    out = merged.select(*cols)
    return out.select(F.col("title"), F.col("link"), F.col("description"), F.col("journal"),
                      F.col("date").cast("date"), F.col("sentiment").cast("float"))


def landed_as_documents(landed: DataFrame) -> DataFrame:
    """Landed headlines as store documents: ``date`` is the landing day."""
    return landed.select("title", "link", "description", "journal", F.col("landed_on").alias("date"))
