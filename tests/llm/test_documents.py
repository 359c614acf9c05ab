"""Near and exact copies, languages, mixing and tokens against plain Python versions."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from urbanmetrics.llm import arrow_text, byte_bpe, language_id, minhash_groups, mixing
from urbanmetrics.llm.exact_dedup import DigestIndex, keep_new_documents, report_duplicates
from urbanmetrics.llm.language_id import fit_languages, identify_languages
from urbanmetrics.llm.ngram_join import keep_one_per_group, near_duplicate_groups
from urbanmetrics.session import new_run_folder

SCHEMA = "doc_id long, text string, source string, class_id string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def near_copies():
    """Made-up word sequences with edited copies, odd rows and repeated ids."""
    rng = random.Random(5)
    rows = []
    for _ in range(30):
        base = [f"w{rng.randrange(60)}" for _ in range(rng.choice([3, 5, 6, 8, 9, 12, 20, 40, 90]))]
        for _ in range(rng.choice([1, 2, 5, 12])):
            own = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                own[rng.randrange(len(own))] = f"w{rng.randrange(60)}"
            rows.append((len(rows) * 7 % 1000, " ".join(own)))
    rows += [(None, None), (5000, ""), (5001, " \n"), (None, rows[3][1]), rows[4], (rows[5][0], "one id and another text")]
    return [(i, text, f"s{k % 3}" if k % 7 else None, "x") for k, (i, text) in enumerate(rows)]


def brute_groups(rows, percent, width=5):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set())
    roots = list(range(len(rows)))

    def find(k):
        while roots[k] != k:
            k = roots[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                roots[find(a)] = find(b)
    low = {}
    for k, row in enumerate(rows):
        if row[0] is not None:
            low[find(k)] = min(low.get(find(k), row[0]), row[0])
    return collections.Counter((row[0], len(sets[k]), low.get(find(k)) if sets[k] else row[0]) for k, row in enumerate(rows))


@pytest.mark.parametrize("percent", [80, 60])
def test_near_duplicate_groups_match_all_pairs(spark, percent):
    rows = near_copies()
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), min_percent=percent)
    assert collections.Counter(tuple(r)[:3] for r in found.collect()) == brute_groups(rows, percent)


@pytest.mark.parametrize("block", [128, 3])
def test_minhash_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash_groups, "BLOCK_CLASSES", block)
    rng = random.Random(9)
    base = [f"w{rng.randrange(900)}" for _ in range(150)]
    rows = near_copies()
    for k in range(120):  # Most of these copies are too far from the original, and some are near each other.
        own = list(base)
        for place in rng.sample(range(0, 150, 2), rng.randrange(9)):
            own[place] = f"x{k // 3 if place % 3 else k}"
        rows.append((2000 + k, " ".join(own), None, "x"))
    found = minhash_groups.minhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert collections.Counter(tuple(r)[:3] for r in found) == brute_groups(rows, 85, 3)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert minhash_groups.minhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f g h i j k l m n o p q r s t u v w x y z", None, "x"), (3, "a b c", None, "x"), (None, "free", None, "x"),
            (2, "a b c d e f g h i j k l m n o p q r s t u v w x y z 1", None, "x"), (None, "A b  C", None, "x")]
    kept = keep_one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "source", "class_id"]
    assert {(r.doc_id, r.text[:5]) for r in kept.collect()} == {(1, "a b c"), (3, "a b c"), (None, "free")}


def test_exact_copies_and_second_batch(spark):
    rows = [(7, "a  b", "s", "x"), (3, "a\nb", "s", "x"), (3, "a b", "s", "x"), (None, "a b", "s", "x"), (None, None, None, None),
            (9, "", "s", "x"), (4, "c", "s", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    path = f"{new_run_folder(spark, 'index')}/digests"
    found = report_duplicates(docs, DigestIndex(spark, path, buckets=4)).collect()
    assert len(found) == 7 and sum(r.kept for r in found) == 3
    assert {(r.keep_id, r.group_size) for r in found} == {(3, 4), (9, 2), (4, 1)}
    assert hashlib.sha256(b"a b").hexdigest() in {r.text_sha256 for r in found}
    more = docs.union(spark.createDataFrame([(1, "c", "s", "x"), (2, "new", "s", "x"), (2, "new", "s", "x")], SCHEMA))
    kept = keep_new_documents(more, DigestIndex(spark, path, buckets=4)).collect()
    assert [tuple(r) for r in kept] == [(2, "new", "s", "x")]
    assert keep_new_documents(docs.limit(0), DigestIndex(spark, path, buckets=4)).count() == 0


def test_a_repeated_batch_keeps_its_own_documents(spark):
    path = f"{new_run_folder(spark, 'index')}/digests"
    first = spark.createDataFrame([(1, "a b", "s", "x"), (2, "a  b", "s", "x"), (3, None, "s", "x")], SCHEMA)
    second = spark.createDataFrame([(4, "a b", "s", "x"), (5, "c", "s", "x")], SCHEMA)

    def kept(docs, batch):
        return sorted(r.doc_id for r in keep_new_documents(docs, DigestIndex(spark, path, buckets=4), batch=batch).collect())

    # The documents of an attempt may be lost after its digests were added.
    assert [kept(first, "one"), kept(first, "one"), kept(second, "two"), kept(second, "two"), kept(first, "three")] == [
        [1, 3], [1, 3], [5], [5], []]
    index = DigestIndex(spark, path, buckets=4)
    assert index.rows().count() == 3
    again = report_duplicates(first, index, batch="one").collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in again) == [(1, 1, True), (2, 1, False), (3, 3, True)]


def test_languages_of_held_out_documents(spark, tables_sf001):
    docs = spark.read.parquet(f"{tables_sf001}/documents.parquet")
    model = fit_languages(docs.where("doc_id % 4 <> 2"))
    rows = identify_languages(docs.where("doc_id % 4 = 2"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    odd = spark.createDataFrame([(1, None, None, None), (2, "12 34!", None, None), (3, "", None, None)], SCHEMA)
    assert {(r.lang_pred, r.lang_score) for r in identify_languages(odd, model).collect()} == {("und", 0.0)}
    assert identify_languages(odd, fit_languages(docs.limit(0))).where("lang_pred = 'und'").count() == 3


def test_languages_with_many_letters(spark):
    """Made-up words of 900 letters in three scripts."""
    rng = random.Random(8)
    first = {"en": (ord("a"), 26), "zh": (0x4E00, 500), "ko": (0xAC00, 374)}
    rows = []
    for lang, (start, size) in first.items():
        words = ["".join(chr(start + rng.randrange(size)) for _ in range(3)) for _ in range(400)]
        rows += [(lang, " ".join(rng.choices(words, k=60))) for _ in range(60)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    model = fit_languages(docs, passages=40)
    assert model.languages == ["en", "ko", "zh"]
    assert identify_languages(docs, model).where("lang_pred <> lang").count() == 0


def test_phrases_run_on_from_block_to_block(spark, tables_sf001, monkeypatch):
    docs = spark.read.parquet(f"{tables_sf001}/documents.parquet")
    model = fit_languages(docs, passages=20)
    texts = pa.array([r.text for r in docs.where("length(text) > 600").limit(40).collect()])
    whole = []
    for block in (1 << 30, 512, 5):
        monkeypatch.setattr(language_id, "BLOCK", block)
        whole.append(language_id.phrase_rates(model, texts)[0])
    assert np.array_equal(whole[0], whole[1]) and np.array_equal(whole[0], whole[2])


def test_copies_of_a_text_teach_a_language_once(spark):
    docs = spark.range(50).selectExpr("'xx' AS lang", "concat_ws(' ', transform(sequence(1, 60), k -> "
                                      "translate(abs(hash(k, id)), '0123456789', 'abcdefghij'))) AS text")
    copied = docs.orderBy(F.xxhash64("text", F.lit(1))).limit(1).crossJoin(spark.range(300)).drop("id")
    once, often = fit_languages(docs), fit_languages(docs.union(copied))
    assert once.weights == often.weights and np.array_equal(once.transitions[0], often.transitions[0])


@pytest.mark.parametrize("weights", [
    {"a": 5.0, "b": 3.0, "c": 1.7, "d": 0.001}, {"big": 0.5, **{f"s{k}": 0.5 / 9 for k in range(9)}}, {f"s{k}": 1.3 ** k for k in range(40)}])
def test_schedule_stays_within_one_block_of_the_weights(weights):
    total = sum(weights.values())
    slots = mixing.schedule_blocks(dict.fromkeys(weights, 10_000), weights)[:10_000]
    for source, weight in weights.items():
        served = np.cumsum([s == source for s in slots])
        assert np.abs(served - np.arange(1, 10_001) * weight / total).max() < 1


def test_sources_that_run_out_leave_their_slots_to_the_others():
    slots = mixing.schedule_blocks({"a": 10, "b": 1000, "c": 1000, "none": 0}, {"a": 8.0, "b": 1.0, "c": 3.0, "none": 1.0})
    assert collections.Counter(slots) == {"a": 10, "b": 1000, "c": 1000}
    rest = slots[slots.index("c", 12):][:800]
    assert abs(rest.count("c") - 600) <= 2


def test_mix_keeps_every_row(spark):
    rows = near_copies()
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, {"s0": 3.0, "s1": 1.0}, block_docs=4).collect()
    assert collections.Counter(tuple(r)[:4] for r in mixed) == collections.Counter(rows)
    owners = collections.defaultdict(set)
    for r in mixed:
        owners[r.mix_slot].add((r.source, r.mix_block))
    assert all(len(own) == 1 for own in owners.values()) and max(owners) == len(owners) - 1
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_boundaries_match_the_split_pattern():
    rng = random.Random(1)
    texts = ["".join(rng.choice("  \n\t'''sstmdrevl lé1２　 !?.xA'ñ字") for _ in range(rng.randrange(30))) for _ in range(3000)]
    data, offsets = arrow_text.text_buffer(pa.array(texts))
    expected = []
    for text, at in zip(texts, offsets.tolist()):
        for match in regex.finditer(PATTERN, text):
            expected.append(at)
            at += len(match[0].encode())
    assert byte_bpe.boundaries(data, offsets, byte_bpe.character_classes()).tolist() == [*expected, len(data)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder with public tokenizers")
def test_tokens_equal_the_public_encoder(spark):
    ranks = byte_bpe.load_ranks(byte_bpe.default_rank_file())
    encoder = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "It's  a test\n\n we'll see ñandú 字 1234", "ab" * 700, "<|endoftext|> " * 3]
    docs = spark.createDataFrame([(k, t, "s", "x") for k, t in enumerate(texts)], SCHEMA)
    for row in byte_bpe.encode_documents(docs, byte_bpe.default_rank_file()).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == encoder.encode_ordinary(text)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.token_starts == encoder_starts(encoder, row.token_ids)


def encoder_starts(encoder, ids):
    starts, at = [], 0
    for i in ids:
        starts.append(at)
        at += len(encoder.decode_single_token_bytes(i))
    return starts
