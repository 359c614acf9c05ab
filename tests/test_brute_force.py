"""Jobs without an exact SQL statement, checked against brute force or their stated tolerance."""

import collections
import datetime as dt
import math
import os
from html.parser import HTMLParser

import duckdb
import pytest

from urbanmetrics.plans import facts, news


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{request.param} tables not present")
    return folder


class _Headings(HTMLParser):
    """Collects every h2 with its text and the href of its first anchor."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.items, self.cur = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "h2":
            self.cur = {"text": [], "href": None, "a": False}
        elif tag == "a" and self.cur is not None and not self.cur["a"]:
            self.cur["a"], self.cur["href"] = True, dict(attrs).get("href")

    def handle_endtag(self, tag):
        if tag == "h2" and self.cur is not None:
            self.items.append(self.cur)
            self.cur = None

    def handle_data(self, data):
        if self.cur is not None:
            self.cur["text"].append(data)


def headings(html):
    parser = _Headings()
    parser.feed(html)
    parser.close()
    return parser.items


def link_day(link, journal):
    seg = link.split("/")
    try:
        if journal == "EL_MIRADOR" and len(seg) >= 2:
            return dt.datetime.strptime(seg[-2], "%Y-%m-%d").date() if len(seg[-2]) == 10 else None
        if journal == "GACETA_SUR":
            tok = seg[-1].split("-")
            if len(tok) >= 2 and len(tok[-2]) >= 8 and tok[-2][:8].isdigit():
                return dt.datetime.strptime(tok[-2][:8], "%Y%m%d").date()
    except ValueError:
        return None
    return None


@pytest.fixture(scope="module")
def pages(tables):
    return duckdb.sql(f"SELECT fetch_id, url, journal, status, html, fetched_at "
                      f"FROM '{tables}/news_pages.parquet'").fetchall()


def _description(pages, url):
    best = None
    for fid, u, _, status, html, fetched in pages:
        if u == url and (best is None or (fetched, fid) > best[0]):
            best = ((fetched, fid), status, html)
    if best is None:
        return None
    if best[1] != 200:
        return f"Error: Unable to fetch the webpage with status code {best[1]}"
    hs = headings(best[2])
    return "".join(hs[0]["text"]).strip() if hs else "No description found."


def test_extract_and_describe_headlines(spark, tables, pages):
    expected, described = collections.Counter(), collections.Counter()
    for fid, _, journal, status, html, _ in pages:
        if status != 200:
            continue
        pos = 0
        for h in headings(html):
            if h["a"]:
                pos += 1
                expected[(fid, pos, journal, "".join(h["text"]).strip(), h["href"])] += 1
                described[(fid, pos, h["href"], _description(pages, h["href"]))] += 1
    got = collections.Counter(tuple(r) for r in news.extract_headlines(spark, tables).collect())
    assert got == expected
    got = collections.Counter(tuple(r) for r in news.describe_headlines(spark, tables).collect())
    assert got == described


def test_land_daily_news(spark, tables, pages):
    expected = collections.Counter()
    for _, _, journal, status, html, fetched in pages:
        if status != 200:
            continue
        for h in headings(html):
            if h["a"] and h["href"] is not None and link_day(h["href"], journal) == fetched.date():
                expected[("".join(h["text"]).strip(), h["href"], _description(pages, h["href"]), journal,
                          fetched.date())] += 1
    got = collections.Counter(tuple(r) for r in news.land_daily_news(spark, tables).collect())
    assert got == expected


def test_approx_quantiles_within_rank_error(spark, tables):
    rows = duckdb.sql(f"SELECT metric_id, measure FROM '{tables}/fact_measure.parquet'").fetchall()
    by_metric = collections.defaultdict(list)
    for m, v in rows:
        by_metric[m].append(v)
    for r in facts.approx_metric_quantiles(spark, tables).collect():
        values = sorted(by_metric[r.metric_id])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for v in values if v < got) + 1
            hi = sum(1 for v in values if v <= got)
            assert lo <= hi, "the estimate is a value of the metric"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_counts_within_five_percent(spark, tables):
    exact = dict(((m, mo), (sd, f)) for m, mo, sd, f in duckdb.sql(
        f"SELECT metric_id, date_trunc('month', date)::DATE, count(DISTINCT (station_id, date)), count(*) "
        f"FROM '{tables}/fact_measure.parquet' GROUP BY ALL").fetchall())
    for r in facts.approx_station_day_coverage(spark, tables).collect():
        sd, f = exact[(r.metric_id, r.month)]
        assert r.facts == f and abs(r.station_days - sd) <= 0.05 * sd
    titles = dict(((j, mo), n) for j, mo, n in duckdb.sql(
        f"SELECT journal, date_trunc('month', landed_on)::DATE, count(DISTINCT title) "
        f"FROM '{tables}/news_landed.parquet' GROUP BY ALL").fetchall())
    got = news.approx_distinct_titles(spark, tables).collect()
    assert len(got) == len(titles)
    for r in got:
        assert abs(r.titles - titles[(r.journal, r.month)]) <= 0.05 * titles[(r.journal, r.month)]


def test_sentiment_laws(spark, tables):
    rows = news.score_headlines(spark, tables).collect()
    titles = duckdb.sql(f"SELECT count(DISTINCT title) FROM '{tables}/news_landed.parquet'").fetchall()[0][0]
    assert len(rows) == titles == len({r.title for r in rows})
    for r in rows:
        assert -1.0 <= r.sentiment <= 1.0 and 0.0 <= r.score <= 1.0
        rule = 1 - 2 * r.score if r.label == "LABEL_0" else 2 * r.score - 1
        assert abs(r.sentiment - rule) < 1e-6
    scored = news.weekly_news_sentiment(spark, tables, "2024-03-11").collect()
    per_title = collections.defaultdict(set)
    for r in scored:
        per_title[r.title].add(r.sentiment)
    assert all(len(v) == 1 for v in per_title.values())
