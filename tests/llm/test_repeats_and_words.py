"""Periodic runs and spelling variants against plain Python versions."""

import collections
import random
import re

import numpy as np
import pytest

from urbanmetrics.llm import spelling_variants as variants
from urbanmetrics.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words):
    """Every maximal stretch of at least six words and four periods, by comparing words one by one."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def repeating_words(rng):
    """Made-up word numbers; most sequences repeat themselves from some place on."""
    size, kinds = rng.choice([0, 1, 3, 6, 7, 20, 50, 120, 300]), rng.choice([1, 2, 3, 20, 100])
    words = [rng.randrange(kinds) for _ in range(size)]
    if size and rng.random() < 0.7:
        start = rng.randrange(size)
        period = 1 + (size - start) // rng.randrange(3, 11)
        words = [words[i] if i < start else words[start + (i - start) % period] for i in range(size)]
        words += words[:rng.randrange(size)] + [words[0]] * rng.randrange(9)
    return words


def test_runs_equal_a_word_by_word_search():
    rng = random.Random(1)
    for _ in range(60):
        texts = [repeating_words(rng) for _ in range(rng.randrange(1, 12))]
        bounds = np.cumsum([0, *map(len, texts)])
        found = find_runs(np.array([w for text in texts for w in text], np.int64), bounds)
        assert [tuple(r) for r in found.tolist()] == [(k, *run) for k, text in enumerate(texts) for run in plain_runs(text)]


def test_runs_of_odd_documents(spark):
    rng = random.Random(2)
    long = " ".join(f"word{rng.randrange(5000)}" for _ in range(90_000)) + " again and" * 30
    texts = [None, "", " \n", "a b", "x é\tx é\nx é  x é end", "no No no No no no", long, long]
    docs = spark.createDataFrame([(k % 7, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = periodic_runs(docs).collect()
    assert collections.Counter(r.doc_id for r in rows) == collections.Counter(k % 7 for k in range(8))
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", next(t for k, t in enumerate(texts) if k % 7 == row.doc_id and (
            len(t or "") > 999) == (row.n_words > 99)) or "")
        runs = plain_runs(words) if len(words) < 99 else [(90_000, 60, 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == runs
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs(docs.limit(0)).count() == 0


def plain_variants(texts, min_letters=7, min_count=2, min_ratio=10):
    counts = collections.Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))

    forms, rows = {}, {}
    for word, n in words.items():
        others = [w for w in words if near(word, w)]
        best = min(others, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= min_ratio * n else None
        rows[word] = (n, len(others), forms[word], words.get(forms[word]))
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] += (root,)
    return rows


def misspelt_texts():
    """Made-up words with typing errors, some of which have errors of their own."""
    rng = random.Random(4)
    letters = "aabcdeeinzéßÿÉ"
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(5, 12))) for _ in range(60)]
    pool = []
    for word in words:
        pool += [word] * rng.choice([1, 20, 300])
        for _ in range(6):
            for _ in range(rng.choice([1, 1, 2])):
                word = word or "a"
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1:]
            pool += [word] * rng.choice([1, 2, 3, 30])
    rng.shuffle(pool)
    texts = [" ".join(pool[k:k + 40]) for k in range(0, len(pool), 40)]
    return [*texts, None, "", "12 漢字", "Banana1banana BANANÉ", "x" * 70_000, "x" * 70_000, "x" * 69_999 + " " + "x" * 69_999]


@pytest.mark.parametrize("filter_words", [8_000_000, 100])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, filter_words):
    monkeypatch.setattr(variants, "FILTER_WORDS", filter_words)
    texts = misspelt_texts()
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string")
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in variants.spelling_variants(docs).collect()}
    expected = plain_variants(texts)
    assert found == expected and any(row[4] not in (word, row[2]) for word, row in expected.items())
    assert variants.spelling_variants(docs.limit(0)).count() == 0
