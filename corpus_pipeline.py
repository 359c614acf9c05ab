"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, tables_folder)`` and returns a table that must be
written, and read again as the next stage's documents.  A stage therefore begins
by deleting the intermediate tables of the one before:

1. ``language``: documents in no known language go.
2. ``exact copies``: of equal texts, the one with the smallest id stays.
3. ``near copies``: of documents linked by similar texts, one stays.
4. ``mix``: documents are put into an order that follows the sources' weights.
5. ``tokens``: texts become token ids, with their place in the mixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmetrics.llm.byte_bpe import default_rank_file, encode_documents
from urbanmetrics.llm.exact_dedup import DigestIndex, keep_new_documents
from urbanmetrics.llm.language_id import UNKNOWN, fit_languages, identify_languages
from urbanmetrics.llm.mixing import mix_sources
from urbanmetrics.llm.ngram_join import keep_one_per_group
from urbanmetrics.llm.storage import free_names, free_tables, read_documents
from urbanmetrics.session import delete_folder, new_run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, such as missing and empty ones, which no language explains.

    Without labels no language can be learned; all documents with a letter stay then, too.
    """
    free_tables(spark)
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    language = found.columns[len(docs.columns)]
    return found.where(F.col(f"`{language}`") != UNKNOWN).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    free_tables(spark)
    return keep_new_documents(docs, DigestIndex(spark, new_run_folder(spark, "digest-index")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    free_tables(spark)
    return keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    free_tables(spark)
    return mix_sources(docs).select(*[F.col(f"`{c}`") for c in docs.columns])


def with_place(docs: DataFrame) -> DataFrame:
    """Add ``mix_place`` (with an underscore appended where that name is taken), which sorts documents read from files into the order in which they were written.

    Files are read by size, not in written order.  A place is the number of the
    task that wrote the file, the file's number within the task and the row in it.
    """
    name = F.col("_metadata.file_name")
    part, file = (F.regexp_extract(name, r"^part-(\d+)-.*-c(\d+)", k).try_cast("long") for k in (1, 2))
    return docs.select("*", F.struct(part.alias("part"), file.alias("file"), F.col("_metadata.row_index").alias("row"))
                       .alias(free_names(docs.columns, "mix_place")[0]))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    free_tables(spark)
    return encode_documents(with_place(docs), default_rank_file())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; only the last stage's table is left."""
    docs, last = read_documents(spark, sf_dir), None
    for name, stage in STAGES:
        folder = new_run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/documents")
        docs = spark.read.parquet(f"{folder}/documents")
        if last:
            delete_folder(spark, last)
        last = folder
    free_tables(spark)
    return docs
