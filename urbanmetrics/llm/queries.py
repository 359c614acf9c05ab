"""Corpus-preparation queries over whole tables: ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmetrics.llm.byte_bpe import default_rank_file, encode_documents
from urbanmetrics.llm.exact_dedup import DigestIndex, report_duplicates
from urbanmetrics.llm.language_id import fit_languages, identify_languages
from urbanmetrics.llm.main_text import extract_main_text, fit_tree_model
from urbanmetrics.llm.minhash_groups import minhash_groups
from urbanmetrics.llm.mixing import mix_sources
from urbanmetrics.llm.ngram_join import near_duplicate_groups
from urbanmetrics.llm.quality import fit_quality, score_quality
from urbanmetrics.llm.storage import read_documents
from urbanmetrics.llm.toxicity import fit_toxicity, score_toxicity
from urbanmetrics.llm.vantage_tree import build_index, nearest_neighbours, usable_vectors
from urbanmetrics.llm.warc import read_archives, write_archives
from urbanmetrics.session import new_run_folder


#: Divides the search radius of nearest-neighbour searches; 1 finds every neighbour.
SEARCH_SLACK = 1.0


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold that teaches nothing; the fold of an id never changes."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")


def read_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """One value of a label for each document; where repeated rows disagree, the larger."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return labels.groupBy("doc_id").agg(F.max(label).alias(label))


def with_sampled_labels(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                        max_labelled: int, max_unlabelled: int = 0) -> DataFrame:
    """Documents outside the held-out fold with their label: a sample of bounded size, chosen by a hash of the id.

    Only the chosen ids, at most ``max_labelled + max_unlabelled``, travel to the documents.
    """
    order = F.xxhash64("doc_id")
    known = labels.where(~held_out(folds, fold) & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    chosen = known.orderBy(order).limit(max_labelled)
    if max_unlabelled:
        others = docs.where(~held_out(folds, fold)).select("doc_id").distinct().join(
            labels.where(F.col(label).isNotNull()).select("doc_id"), "doc_id", "left_anti")
        chosen = chosen.select("doc_id", label).union(
            others.orderBy(order).limit(max_unlabelled).select("doc_id", F.lit(None).cast("int")))
    return docs.join(F.broadcast(chosen), "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of at least 80 % shared five-word shingles."""
    found = near_duplicate_groups(read_documents(spark, folder), width=5, min_percent=80)
    return found.select("doc_id", "n_shingles", "component_id")


def minhash_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of at least 85 % shared three-word shingles, found by MinHash signatures."""
    return minhash_groups(read_documents(spark, folder), width=3, min_percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, folder)
    model = fit_languages(docs.where(~held_out(4, 2)))
    found = identify_languages(docs.select("doc_id", held_out(4, 2).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document of the same text stays; the digests start a new index."""
    return report_duplicates(read_documents(spark, folder), DigestIndex(spark, new_run_folder(spark, "digest-index")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in a mix that lifts small sources."""
    return mix_sources(read_documents(spark, folder).select("doc_id", "source", "n_chars"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document and digests of its ids and of the decoded text."""
    return encode_documents(read_documents(spark, folder).select("doc_id", "text"), default_rank_file(), keep_ids=False)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the text and the metadata of labelled ones outside one of five folds."""
    docs = read_documents(spark, folder)
    labels = read_labels(spark, folder, "quality")
    known = with_sampled_labels(docs, labels, "quality", 5, 0, max_labelled=4000, max_unlabelled=8000)
    found = score_quality(docs, fit_quality(known))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "text_score", "meta_score", "quality_score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = extract_main_text(read_pages(spark, folder).select("page_id", "url", "html"), fit_tree_model())
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    table = usable_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), "vec_id", "embedding")
    return nearest_neighbours(build_index(table), table.where("id % 100 = 0"), k=10, slack=SEARCH_SLACK)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside one of five folds."""
    docs = read_documents(spark, folder)
    labels = read_labels(spark, folder, "toxic")
    model = fit_toxicity(with_sampled_labels(docs, labels, "toxic", 5, 0, max_labelled=6000))
    found = score_toxicity(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives and read back."""
    path = f"{new_run_folder(spark, 'archives')}/warc"
    pages = read_pages(spark, folder)
    write_archives(pages, path)
    kind = dict(pages.dtypes)["page_id"]
    found = read_archives(spark, path)
    return found.select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast(kind))
