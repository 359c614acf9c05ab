"""Groups rare spellings of a word with the usual one.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words are found exactly, without comparing words with each
other:

1. Every word is put into a blocked Bloom filter; words of each length have a
   filter of their own.  The filters are broadcast.
2. Each task generates the edits of its words and looks them up.  A deletion is
   an insertion seen from the other word, and a letter is only ever replaced by
   a smaller one, so that each pair is found from one side.
3. The few edits that the filters know meet the vocabulary in a join, which
   removes the false ones.

A broadcast never holds more than ``FILTER_WORDS`` words.  A larger vocabulary is
dealt over several rounds by a hash of the word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanmetrics.llm import arrow_text
from urbanmetrics.llm.storage import materialise
from urbanmetrics.session import ship_package

#: Words in the filters of one round; they take two bytes each.
FILTER_WORDS = 8_000_000
#: Words in each 64-bit block of a filter, on average.
BLOCK_WORDS = 4
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
#: Letters generated at once.
LETTERS = 1 << 20

#: Letters in UTF-8: a-z, and U+00C0 to U+00FF.
_WORD = re.compile(rb"(?:[a-z]|\xC3[\x80-\xBF])+")
_ALPHABET = [*range(0x61, 0x7B), *range(0xC0, 0x100)]
_BASE = 0x9E3779B97F4A7C15


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def passed_on() -> pa.RecordBatch:
        words = pa.array([w.decode() for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            if text.is_valid:
                counts.update(_WORD.findall(text.as_py().encode().lower()))
                if len(counts) > COUNTED_WORDS:
                    yield passed_on()
                    counts = Counter()
    yield passed_on()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of every run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased."""
    ship_package(docs.sparkSession)
    found = docs.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(_count_words, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of equally long words: their places and a matrix of their codepoints."""
    codes, _, bounds = arrow_text.codepoints(*arrow_text.text_buffer(words))
    sizes = np.diff(bounds)
    for size in np.unique(sizes[sizes > 0]).tolist():
        own = np.flatnonzero(sizes == size)
        step = max(LETTERS // size, 1)
        for k in range(0, len(own), step):
            rows = own[k:k + step]
            yield rows, codes[bounds[rows][:, None] + np.arange(size)].astype(np.uint64)


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, _BASE, np.uint64))


class _Filters:
    """Where a word of a given hash and length lies in the filters."""

    def __init__(self, sizes: Mapping[int, int]):
        self.rounds = -(-sum(sizes.values()) // FILTER_WORDS)
        self.blocks = {length: n // (BLOCK_WORDS * self.rounds) + 1 for length, n in sizes.items()}

    def places(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Round, block and bits."""
        code = arrow_text.mix(sums)
        one = np.uint64(1)
        bits = one << (code & np.uint64(63)) | one << (code >> np.uint64(6) & np.uint64(63)) \
            | one << (code >> np.uint64(12) & np.uint64(63))
        return ((code >> np.uint64(48)) % np.uint64(self.rounds),
                (code >> np.uint64(18)) % np.uint64(self.blocks[length]), bits)


def _edits(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, int]]:
    """All edits by kind: their length, the words' rows, the places edited, their hash sums and the new letter."""
    size = letters.shape[1]
    powers = _powers(size)
    terms = letters * powers
    total = terms.sum(axis=1, dtype=np.uint64)
    # Letters after the deleted one move up by one place.
    before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
    shorter = before + (total[:, None] - before - terms) * np.uint64(pow(_BASE, -1, 1 << 64))
    fresh = np.ones(letters.shape, bool)
    fresh[:, 1:] = letters[:, 1:] != letters[:, :-1]
    rows, places = np.nonzero(fresh)
    yield size - 1, rows, places, shorter[rows, places], 0
    for letter in _ALPHABET:
        rows, places = np.nonzero(letters > letter)
        if len(rows):
            change = np.uint64(letter) - letters[rows, places]
            yield size, rows, places, total[rows] + change * powers[places], letter


def _edited(letters: np.ndarray, places: np.ndarray, letter: int) -> list[str]:
    """The words with the letter at each place replaced, or deleted where ``letter`` is 0."""
    size = letters.shape[1]
    if letter:
        letters[np.arange(len(places)), places] = letter
    else:
        size -= 1
        letters = np.take_along_axis(letters, np.arange(size) + (np.arange(size) >= places[:, None]), axis=1)
    return np.ascontiguousarray(letters, "<u4").view(f"<U{size}").ravel().tolist()


def _possible_pairs(words: DataFrame, sizes: Mapping[int, int]) -> list[DataFrame]:
    """For each round a table of ``word``, ``n`` and ``edit``, an edit of the word that may be a word."""
    spark, filters = words.sparkSession, _Filters(sizes)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _letters(batch.column("word")):
                size = letters.shape[1]
                sums = (letters * _powers(size)).sum(axis=1, dtype=np.uint64)
                turn, block, bits = (pa.array(x.view(np.int64)) for x in filters.places(sums, size))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sums), size)), turn, block, bits],
                                                 names=["size", "round", "block", "bits"])

    located = words.select("word").mapInArrow(locate, "size long, round long, block long, bits long")
    located = materialise(located.groupBy("round", "size", "block").agg(F.bit_or("bits").alias("bits")), "word-filters")
    found = []
    for turn in range(filters.rounds):
        table = located.where(F.col("round") == turn).toArrow()
        size, block, bits = (table.column(c).to_numpy() for c in ("size", "block", "bits"))
        known = {}
        for length, blocks in filters.blocks.items():
            own = size == length
            known[length] = np.zeros(blocks, np.uint64)
            known[length][block[own]] = bits[own].view(np.uint64)
        shared = spark.sparkContext.broadcast(known)

        def probe(batches: Iterator[pa.RecordBatch], turn: int = turn, shared=shared) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                for own, letters in _letters(batch.column("word")):
                    for size, rows, places, sums, letter in _edits(letters):
                        if size not in known:
                            continue
                        round_, block, bits = filters.places(sums, size)
                        hits = np.flatnonzero((known[size][block] & bits == bits) & (round_ == turn))
                        if len(hits):
                            part = batch.take(pa.array(own[rows[hits]]))
                            edits = _edited(letters[rows[hits]], places[hits], letter)
                            yield part.append_column("edit", pa.array(edits, pa.string()))

        found.append(materialise(words.select("word", "n").mapInArrow(probe, "word string, n long, edit string"),
                                 "known-edits"))
        shared.unpersist()
    return found


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 7, min_count: int = 2,
                      min_ratio: int = 10) -> DataFrame:
    """The usual form of every word of ``min_letters`` or more letters that occurs ``min_count`` times or more.

    A word's form is its most frequent near word (of equally frequent ones the
    first in codepoint order), if it occurs at least ``min_ratio`` times as often.

    Returns one row per word: ``word``, ``n`` (its occurrences), ``n_near`` (the
    number of near words), ``form`` and ``form_n`` (null where the word itself is
    the usual form) and ``root`` (where following the forms ends).  Missing and
    empty texts have no words, repeated rows count each time, other columns are
    ignored, and an empty table gives an empty result.
    """
    if min_ratio < 2:
        raise ValueError("min_ratio must be at least 2, so that forms never lead back to a word")
    words = word_counts(docs, text_col).where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    words = materialise(words, "words")
    sizes = {r["size"]: r["count"] for r in words.groupBy(F.length("word").alias("size")).count().collect()}
    near = words.select("word", "n", F.lit(None).cast("string").alias("edit")).limit(0)
    for part in _possible_pairs(words, sizes) if sizes else []:
        near = near.union(part)
    near = near.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    both = near.select(F.explode(F.array(
        F.struct("word", F.col("edit").alias("other"), F.col("edit_n").alias("other_n")),
        F.struct(F.col("edit").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))).alias("pair"))
    usual = both.select("pair.*").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    is_form = -F.col("best.rank") >= F.col("n") * min_ratio
    found = materialise(words.join(usual, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")), "forms")

    # Each step follows the forms twice as far.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialise(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
