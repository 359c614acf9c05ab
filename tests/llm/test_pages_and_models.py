"""WARC archives, main text, nearest neighbours and the trained classifiers."""

import collections

import numpy as np
import pytest

from urbanmetrics.llm import queries, warc
from urbanmetrics.llm.main_text import extract_main_text, fit_tree_model, main_text
from urbanmetrics.llm.toxicity import fit_toxicity, score_toxicity, swap_identities
from urbanmetrics.llm.vantage_tree import build_index, nearest_neighbours, usable_vectors
from urbanmetrics.session import new_run_folder


def test_archives_round_trip_with_segments(spark):
    long = "é<p>WARC/1.1\r\n\r\n</p>" * 5000
    pages = [(1, "u1", long), (2, "u2", "short"), (3, None, long), (4, "u4", None), (5, "u5", ""), (2, "u2", "short"), (None, "n", "x")]
    path = f"{new_run_folder(spark, 'archives')}/warc"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, segment_bytes=10_000)
    found = collections.Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                                for r in warc.read_archives(spark, path).collect())
    digest = {t: warc.payload_digest(t.encode()) for t in (long, "short", "", "x")}
    size = len(long.encode())
    assert found == collections.Counter([
        ("1", size, digest[long], "response", None), ("3", size, digest[long], "revisit", "1"),
        ("2", 5, digest["short"], "response", None), ("2", 5, digest["short"], "revisit", "2"),
        ("4", 0, digest[""], "response", None), ("5", 0, digest[""], "revisit", "4"), (None, 1, digest["x"], "response", None)])


def test_broken_chunks_are_an_error():
    assert warc.unchunked(warc.chunked(b"ab\r\nc" * 9000)) == b"ab\r\nc" * 9000
    with pytest.raises(ValueError):
        warc.unchunked(b"9\r\nabc\r\n0\r\n\r\n")


PAGE = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
        "<div class=cookie>We use cookies.</div><article><h1>Head &amp; line</h1><p>One <b>bold</b>\n text.<p>Two.</article>"
        "<div class='comments'><p>A reader disagrees with all of this.</p></div><footer>Imprint</footer>")


def test_main_text_of_odd_pages(spark):
    model = fit_tree_model()
    assert main_text(PAGE, model) == "Head & line One bold text. Two."
    assert main_text("", model) == "" and main_text("<p <", model) == ""
    pages = spark.createDataFrame([(1, None), (2, PAGE)], "page_id long, html string")
    assert [r.text for r in extract_main_text(pages, model).orderBy("page_id").collect()] == ["", "Head & line One bold text. Two."]


@pytest.mark.parametrize("source, text", [
    ("Only a text.\n\nNothing else &amp; no tag.", "Only a text. Nothing else & no tag."),
    ("One <b>bold</b> word.<br>A line.", "One bold word. A line."),
    ("<a href='/'>Home</a> <a href='/b'>News</a>", ""),
    (PAGE + "</body></html>\nMade in 2 s", "Head & line One bold text. Two.")])
def test_text_outside_every_element(source, text):
    assert main_text(source, fit_tree_model()) == text


FORM = "<form><div><p>Deep <b>inside</b> a form</p></div></form><svg><g><text>drawn</text></g></svg>"
BODY = f"<h2>Head</h2><p>First part of it.</p>{FORM}<p>Second <i>part</i>.</p>"


@pytest.mark.parametrize("source", [
    f"<html><body><div class='article'>{BODY}</div><div class='disqus'><p>A reader says that all of this is wrong.</p></div></body></html>",
    f"<html><body><main>{BODY}<div class='subscribe-box'><p>Write your name here to get our letter.</p></div></main></body></html>",
    f"<html><body><div id='page'><div class='post'>{BODY}</div><div class='comments-area'><div><p>Me too.</p></div></div></div></body></html>",
    f"<html><body><div class='consent-banner'><p>We keep data.</p></div><article class='story'>{BODY}<div class='advertisement box'>"
    "<p>Buy a car.</p></div></article><div class='newsletter'><p>Sign up now.</p></div></body></html>",
    f"<html><body><table><tr><td class='menu'><a href='/'>Home</a></td><td class='content'>{BODY}</td></tr></table></body></html>"])
def test_layouts_not_learned_from(source):
    assert main_text(source, fit_tree_model()) == "Head First part of it. Second part."


def test_exact_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(size=6).round(1).tolist()) for k in range(700)]
    rows += [(700, rows[0][1]), (701, None), (702, [0.0] * 6), (703, [None] * 6), (704, [float("nan")] * 6), (705, [1.0, 2.0])]
    table = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    found = collections.defaultdict(list)
    for r in nearest_neighbours(build_index(table, shard_rows=300), table.where("id % 50 = 0"), k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    known = dict(rows[:701])
    for query in range(0, 701, 50):
        far = sorted((float(np.sqrt(((np.array(v) - np.array(known[query])) ** 2).sum())), k) for k, v in known.items() if k != query)
        assert [k for k, _ in found[query]] == [k for _, k in far[:5]]


def test_search_of_far_apart_groups_with_many_copies(spark):
    """A third of all vectors are equal, ids repeat, and most shards lie beyond the search radius of a query."""
    rng = np.random.default_rng(5)
    rows = [(k, [7.0, 7.0, 7.0]) for k in range(400)]
    rows += [(k, (rng.normal(size=3) + 100 * (k % 4)).tolist()) for k in range(400, 1200)] + [(1199, [1.0, 2.0, 3.0])]
    table = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    index = build_index(table, shard_rows=100)
    assert index.count() > 8
    found = collections.defaultdict(list)
    for r in nearest_neighbours(index, table.where("id % 100 = 0"), k=7, block_rows=2).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    for query in range(0, 1200, 100):
        far = sorted((float(np.sqrt(((np.array(v) - np.array(rows[query][1])) ** 2).sum())), k) for k, v in rows if k != query)
        assert found[query] == far[:7]


def test_search_without_vectors(spark):
    none = usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), "vec_id", "embedding")
    one = usable_vectors(spark.createDataFrame([(1, [1.0, 0.0])], "vec_id long, embedding array<double>"), "vec_id", "embedding")
    assert not nearest_neighbours(build_index(none), one).collect()
    assert not nearest_neighbours(build_index(one), none).collect()
    assert not nearest_neighbours(build_index(one), one).collect()


def test_swapped_identities_lower_the_weight_of_a_mention(spark):
    """Made-up sentences in which one group is only ever named in toxic ones."""
    rows = [(f"the muslim neighbour is a vile{k % 3} fool today", 1) for k in range(40)]
    rows += [(f"the christian neighbour has a garden{k % 3} today", 0) for k in range(40)] + [("you vile0 fool", 1), (None, 1), ("x", None)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    probe = spark.createDataFrame([(1, "the muslim neighbour has a garden1"), (2, "a vile1 fool"), (3, None)], "id int, text string")
    scores = [{r.id: r.toxicity for r in score_toxicity(probe, fit_toxicity(labelled, fairness=f)).collect()} for f in (0.0, 50.0)]
    assert scores[1][1] < scores[0][1] and scores[1][2] > 0.5 and 0 <= scores[1][3] <= 1
    assert swap_identities("Women and a cat") == "men and a cat"


@pytest.mark.parametrize("query, score, label, least", [
    (queries.document_toxicity, "score", "toxic", 0.8), (queries.document_quality, "quality_score", "quality", 0.9)])
def test_held_out_documents_are_ranked(spark, tables_sf001, query, score, label, least):
    labels = spark.read.parquet(f"{tables_sf001}/labels.parquet")
    rows = query(spark, tables_sf001).where("held_out").join(labels, "doc_id").collect()
    high, low = ([r[score] for r in rows if r[label] == k] for k in (1, 0))
    assert np.mean([a > b for a in high for b in low]) > least
