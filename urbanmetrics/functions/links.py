"""Headline link dates and classifier polarity."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Journal codes and how each one puts the publication day into its links.
SLASH_DATED = "EL_MIRADOR"    # .../<yyyy-MM-dd>/<slug>.html
HYPHEN_STAMPED = "GACETA_SUR"  # .../<slug>-<yyyyMMddHHmmss>-nt.html


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def link_date(link, journal) -> Column:
    """Publication day encoded in a headline link, or NULL.

    For the slash-dated journal it is the second-last ``/`` segment read as
    ``yyyy-MM-dd``; for the stamped journal the first eight characters of the
    second-last ``-`` token of the last ``/`` segment, read as ``yyyyMMdd``.
    Malformed links and other journals give NULL.
    """
    link, journal = _col(link), _col(journal)
    parts = F.split(link, "/")
    slash = F.try_to_date(F.try_element_at(parts, F.lit(-2)), "yyyy-MM-dd")
    last = F.try_element_at(parts, F.lit(-1))
    token = F.try_element_at(F.split(last, "-"), F.lit(-2))
    stamped = F.try_to_date(F.substring(token, 1, 8), "yyyyMMdd")
    return (F.when(journal == SLASH_DATED, slash)
            .when(journal == HYPHEN_STAMPED, F.when(F.length(token) >= 8, stamped)))


def polarity(label, score) -> Column:
    """P(positive) - P(negative) of a binary classifier's top label.

    ``LABEL_0`` is the negative class: ``1 - 2*score``; any other label gives
    ``2*score - 1``.
    """
    label, score = _col(label), _col(score).cast("double")
    return F.when(score.isNull(), F.lit(None)).when(
        label == "LABEL_0", F.lit(1.0) - score * 2.0).otherwise(score * 2.0 - F.lit(1.0)).cast("float")
