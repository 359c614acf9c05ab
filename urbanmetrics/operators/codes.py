"""Translate feed codes to warehouse keys through the code map.

The code map has one row per (feed, kind, code) with either ``station_id`` or
``metric_id`` set.  One station can carry a different code in each feed and
codes of different feeds can be equal, so every lookup is keyed by feed and
kind.  An unknown code maps to NULL (a left join), which validation reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from urbanmetrics.operators.joins import bounded_broadcast

KEY_FOR_KIND = {"station": "station_id", "metric": "metric_id"}
KEY_TYPE = {"station_id": "bigint", "metric_id": "int"}


def code_lookup(code_map: DataFrame, feed: str, kind: str, code_alias: str, key_alias: str | None = None) -> DataFrame:
    """``(code_alias, key)`` for one feed and kind, one row per code."""
    key = KEY_FOR_KIND[kind]
    out = (code_map.where((F.col("feed") == feed) & (F.col("kind") == kind))
           .select(F.col("code").alias(code_alias), F.col(key).cast(KEY_TYPE[key]).alias(key_alias or key))
           .dropDuplicates([code_alias]))
    return out


def map_codes(df: DataFrame, code_map: DataFrame, feed: str, kind: str, code_col: str | Column,
              key_alias: str | None = None) -> DataFrame:
    """Left-join the warehouse key for ``code_col`` (text) of ``feed``/``kind``.

    The lookup side is broadcast after a size check, so the fact side is
    never shuffled for the lookup.
    """
    key = key_alias or KEY_FOR_KIND[kind]
    tmp = f"_code_{kind}"
    lookup = bounded_broadcast(code_lookup(code_map, feed, kind, tmp, key), bounded_by=code_map)
    code = F.col(code_col) if isinstance(code_col, str) else code_col
    return df.join(lookup, code == F.col(tmp), "left").drop(tmp)


def known_codes(code_map: DataFrame) -> DataFrame:
    """Distinct ``(feed, kind, code)`` triples of the map."""
    return code_map.select("feed", "kind", "code").distinct()
