"""Headlines and descriptions from fetched newspaper pages.

Pages are scanned with JVM regular expressions: every ``<h2>`` element is
found, headings that contain an ``<a>`` element become headlines, the first
anchor's ``href`` is the link and the heading's text (tags removed, entities
decoded, outer white space stripped) is the title.  Only entity decoding runs
in Python, through an Arrow-batched helper applied to strings that contain
``&``.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from urbanmetrics.functions.links import link_date
from urbanmetrics.operators.joins import bounded_broadcast
from urbanmetrics.session import ensure_spark_checkpoint, ship_package

# What a tag holds after its name; a quoted value may contain ">".
ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
NAME_ENDS = r"(?=[\s/>])"
# Comments, scripts and styles hold no headings and no visible text.
UNSEEN = rf"(?is)<!--.*?-->|<(script|style){NAME_ENDS}{ATTRIBUTES}>.*?</\1\s*>"
H2_BLOCK = rf"(?is)<h2{NAME_ENDS}{ATTRIBUTES}>(.*?)</h2\s*>"
HAS_ANCHOR = rf"(?is)<a{NAME_ENDS}{ATTRIBUTES}>"
FIRST_ANCHOR_TAG = rf"(?is)(<a{NAME_ENDS}{ATTRIBUTES}>)"
# The attributes before an anchor's own href, each quoted value as a whole.
BEFORE_HREF = r"""(?is)^<a(?>=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]|=)*?(?<=[\s/"'])href\s*=\s*"""
# A "<" opens a tag only before a letter, "/", "!" or "?".
TAG = rf"</?[a-zA-Z]{ATTRIBUTES}>|<[/!?][^>]*>"
# White space as Python's str.strip() sees it (includes no-break and other separators).
OUTER_SPACE = r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$"
NO_DESCRIPTION = "No description found."
FETCH_ERROR = "Error: Unable to fetch the webpage with status code "


@F.pandas_udf(T.StringType())
def _unescape(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else _html.unescape(v))


def decode_entities(c: Column) -> Column:
    """HTML entities decoded; Python gets NULL for strings without ``&``."""
    return F.coalesce(_unescape(F.when(c.contains("&"), c)), c)


def seen_html(html: Column) -> Column:
    """A page without its comments, scripts and styles."""
    return F.regexp_replace(html, UNSEEN, "")


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, OUTER_SPACE, "")


def fragment_text(fragment: Column) -> Column:
    """Visible text of an HTML fragment: tags removed, entities decoded, stripped."""
    return strip_space(decode_entities(F.regexp_replace(fragment, TAG, "")))


def first_href(fragment: Column) -> Column:
    """``href`` of the first ``<a>`` tag in the fragment, entities decoded; NULL if absent."""
    tag = F.regexp_extract(fragment, FIRST_ANCHOR_TAG, 1)
    raw = F.lit(None).cast("string")
    for value in (r"([^\s\"'>][^\s>]*)", "'([^']*)'", '"([^"]*)"'):
        raw = F.when(tag.rlike(BEFORE_HREF + value), F.regexp_extract(tag, BEFORE_HREF + value, 1)).otherwise(raw)
    return decode_entities(raw)


def extract_headlines(pages: DataFrame, keep=("fetch_id", "journal")) -> DataFrame:
    """One row per ``<h2>`` containing an ``<a>``, in document order.

    Output: the ``keep`` columns, ``position`` (1-based among linked
    headings), ``title`` and ``link``.
    """
    ship_package(pages.sparkSession)
    blocks = F.filter(F.regexp_extract_all(seen_html(F.col("html")), F.lit(H2_BLOCK), 1), lambda b: b.rlike(HAS_ANCHOR))
    rows = pages.select(*keep, F.posexplode(blocks).alias("_pos", "_frag"))
    return rows.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"),
                       fragment_text(F.col("_frag")).alias("title"), first_href(F.col("_frag")).alias("link"))


def with_description(pages: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns and what each linked page contributes as ``description``.

    A failed fetch gives the error text with its status; otherwise the text of
    the first ``<h2>``, or ``No description found.`` when there is none.
    """
    status, html = F.col("status"), F.col("html")
    first = F.get(F.regexp_extract_all(seen_html(html), F.lit(H2_BLOCK), F.lit(1)), F.lit(0))
    raw = (F.when(status != 200, F.concat(F.lit(FETCH_ERROR), status.cast("string")))
           .otherwise(F.coalesce(F.regexp_replace(first, TAG, ""), F.lit(NO_DESCRIPTION))))
    # Decoding reads the raw text several times, so it stays a step of its own, which the page body doesn't reach.
    return pages.select(*keep, raw.alias("_raw")).select(
        *keep, strip_space(decode_entities(F.col("_raw"))).alias("description"))


def latest_descriptions(pages: DataFrame) -> DataFrame:
    """One row per url: the description of its latest fetch (then highest fetch_id).

    The description is computed per page before the shuffle, so only short
    strings travel, never page bodies.
    """
    ship_package(pages.sparkSession)
    per_page = with_description(pages, "url", "fetched_at", "fetch_id")
    best = F.max(F.struct("fetched_at", "fetch_id", "description")).alias("_b")
    return per_page.groupBy("url").agg(best).select("url", F.col("_b.description").alias("description"))


def attach_descriptions(headlines: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Left-join each headline's linked page description (NULL when not fetched).

    Descriptions hold one short row per url; within the broadcast bound they
    are shipped to the headlines, so a link carried by many headlines never
    piles up in one shuffle partition.  They are kept once, so that measuring
    their text doesn't extract them again.
    """
    ensure_spark_checkpoint(descriptions.sparkSession)
    kept = descriptions.select(F.col("url").alias("_url"), F.col("description")).checkpoint(eager=True)
    d = bounded_broadcast(kept)
    return headlines.join(d, headlines["link"] == F.col("_url"), "left").drop("_url")


def same_day_headlines(pages: DataFrame) -> DataFrame:
    """Headlines of successful fetches whose link date equals the fetch day."""
    ok = pages.where(F.col("status") == 200).withColumn("landed_on", F.to_date("fetched_at"))
    heads = extract_headlines(ok, keep=("fetch_id", "journal", "landed_on"))
    return heads.where(link_date(F.col("link"), F.col("journal")) == F.col("landed_on"))
