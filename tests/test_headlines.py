"""Headlines from markup that simple patterns misread.  The pages are made up for the test."""

import datetime as dt

from urbanmetrics.operators.headlines import extract_headlines, latest_descriptions
from urbanmetrics.plans import news

PAGES = [
    ('<!-- <h2><a href="/old">Old</a></h2> --><h2><a href="/new">New</a></h2>', [("New", "/new")]),
    ('<script>var x = "<h2><a href=1>no</a></h2>";</script><style>h2 > a {}</style><h2><a href=\'/b\'>B</a></h2>',
     [("B", "/b")]),
    ('<h2 title="a > b"><a data-x=" href=\'/wrong\'" title="1 > 0" href="/right?a=1&amp;b=2">3 < 5 and 7 > 6</a></h2>',
     [("3 < 5 and 7 > 6", "/right?a=1&b=2")]),
    ('<H2 class=x>\n <A HREF=/plain class=y>R&eacute;gion <b>sud</b></A> </H2>', [("Région sud", "/plain")]),
    ("<h2>no link</h2><h2><abbr>x</abbr></h2><h2><a>no address</a></h2>", [("no address", None)]),
    ("", []), (None, []),
]


def test_headlines_from_odd_markup(spark):
    pages = spark.createDataFrame([(i, "j", html) for i, (html, _) in enumerate(PAGES)],
                                  "fetch_id int, journal string, html string")
    rows = extract_headlines(pages).orderBy("fetch_id", "position").collect()
    assert [(r.fetch_id, r.title, r.link) for r in rows] == [
        (i, title, link) for i, (_, found) in enumerate(PAGES) for title, link in found]


def test_descriptions_leave_the_page_body_before_python(spark):
    day = dt.datetime(2024, 1, 1)
    pages = spark.createDataFrame(
        [("a", day, 1, 200, "<!--<h2>x</h2>--><h2>Caf&eacute; 1 < 2</h2>"), ("b", day, 2, 404, None), ("c", day, 3, 200, "<p>")],
        "url string, fetched_at timestamp, fetch_id int, status int, html string")
    found = latest_descriptions(pages)
    assert {r.url: r.description for r in found.collect()} == {
        "a": "Café 1 < 2", "b": "Error: Unable to fetch the webpage with status code 404", "c": "No description found."}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    python = next(line for line in plan.splitlines() if "ArrowEvalPython" in line)
    assert "html" not in python.split("],")[1]


def test_rebuilt_store_holds_each_landed_title_once(spark, tables_tiny):
    store = news.rebuild_news_store(spark, tables_tiny)
    landed = news.land_daily_news(spark, tables_tiny).select("title").distinct()
    titles = [r.title for r in store.collect()]
    assert len(titles) == len(set(titles)) and set(titles) == {r.title for r in landed.collect()}
    assert store.where("sentiment is null or abs(sentiment) > 1").isEmpty()
