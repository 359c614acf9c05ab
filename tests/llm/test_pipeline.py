"""The stages from raw documents to token ids."""

import base64
import random

from pyspark.sql import functions as F

import corpus_pipeline
from urbanmetrics.session import new_run_folder


def test_tokens_carry_the_mixed_order(spark):
    """Later files are larger, so that they are read first."""
    docs = spark.range(400).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.col("id") * 5), lambda k: F.hash(k, "id")))
        .alias("text"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    mixed = corpus_pipeline.mix(spark, docs, "")
    order = [r.doc_id for r in mixed.collect()]
    ranks = spark.createDataFrame(list(enumerate(order)), "rank long, doc_id long")
    path = f"{new_run_folder(spark, 'mixed')}/table"
    texts = F.when(F.col("rank") < 200, F.lit("short")).otherwise(F.col("text"))
    (mixed.join(ranks, "doc_id").withColumn("text", texts).repartitionByRange(5, "rank").sortWithinPartitions("rank")
     .drop("rank").write.option("maxRecordsPerFile", 30).parquet(path))
    found = corpus_pipeline.tokenize(spark, spark.read.parquet(path), "")
    assert [r.doc_id for r in found.collect()] != order
    assert [r.doc_id for r in found.orderBy("mix_place").collect()] == order


def test_documents_without_labels_stay(spark):
    rows = [(1, "some words", None), (2, "12 34!", None), (3, None, None), (4, "", None), (5, "1 é", None), (6, "한", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 5, 6}


def test_all_stages_keep_the_right_documents_and_every_column(spark, tmp_path, monkeypatch):
    """Made-up texts: copies go, one document of each near group stays, and columns that look like internal ones survive."""
    monkeypatch.setattr(corpus_pipeline, "default_rank_file", lambda: str(tmp_path / "bytes.tiktoken"))
    (tmp_path / "bytes.tiktoken").write_text("".join(f"{base64.b64encode(bytes([k])).decode()} {k}\n" for k in range(256)))
    rng = random.Random(6)
    rows, kept = [], {}
    for k in range(30):
        words = [rng.choice("the house of a small town near every river".split()) + str(rng.randrange(99)) for _ in range(60)]
        text = " ".join(words)
        kept[10 * k] = text
        rows += [(10 * k, text), (10 * k + 1, text.replace(" ", "\n")), (10 * k + 2, f"{text} again"), (10 * k, text)]
    rows += [(1000, None), (1001, ""), (1002, "12 !")]
    clashing = ["lang_pred", "row_key", "row_hash", "mix_source", "mix_slot", "mix_place", "n_tokens", "digest"]
    docs = spark.createDataFrame([(i, text, "en" if i % 3 else None, f"s{i % 4}", *clashing) for i, text in rows],
                                 "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in clashing))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).orderBy("mix_place_").collect()
    assert {r.doc_id: r.n_tokens_ for r in found} == {i: len(text) for i, text in kept.items()} and len(found) == len(kept)
    assert all(bytes(r.token_ids).decode() == kept[r.doc_id] and all(r[c] == c for c in clashing) for r in found)
    # The mix goes round the sources, which are equally large.
    assert {r.source for r in found} == {"s0", "s2"}
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
