"""Stretches of a text that repeat the same few words over and over.

A *run* is a stretch of words with a smallest period ``q`` that can't be made
longer on either side.  Runs are found exactly, for all texts of a slice at
once:

1. A run of at least four periods covers three neighbouring multiples of ``q``
   at which the word equals the one ``q`` further on.  Trying these grid points
   for every period takes ``n * (1 + 1/2 + 1/3 + ...)`` comparisons.
2. From each point found, the longest common extension of the text with itself
   shifted by ``q`` gives the run's end and, in the reversed text, its start.
3. Only suffixes at the residues of a difference cover are sorted.  Any two
   places reach such suffixes after a few words; from there the extension is a
   range minimum over the sorted suffixes' common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanmetrics.llm import arrow_text
from urbanmetrics.session import ship_package

#: Every difference modulo 13 occurs between two of these residues.
COVER, MODULUS = (0, 1, 3, 9), 13
#: Fewest periods and words in a run.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Grid points extended at once.
POINTS = 1 << 18

_SHIFT = np.array([[next(s for s in range(MODULUS) if (i + s) % MODULUS in COVER and (j + s) % MODULUS in COVER)
                    for j in range(MODULUS)] for i in range(MODULUS)])


class CommonExtensions:
    """How many words two places of a sequence have in common, for many pairs of places at once.

    The last word must occur only once, so that no two suffixes are equal.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(2 * MODULUS, -1)])
        places = np.flatnonzero(np.isin(np.arange(len(words)) % MODULUS, COVER))
        number = np.full(len(words), -1)
        number[places] = np.arange(len(places))
        # Each suffix is a sequence of 13-word blocks.  Ranks of 1, 2, 4, ... blocks follow from one another.
        powers = np.cumprod(np.full(MODULUS, 0x9E3779B97F4A7C15, np.uint64))
        blocks = sum(self.words[places + k].astype(np.uint64) * powers[k] for k in range(MODULUS))
        ranks = [np.unique(arrow_text.mix(blocks), return_inverse=True)[1]]
        width = MODULUS
        while ranks[-1].max(initial=-1) + 1 < len(places):
            later = places + width
            inside = later < len(words)
            follow = np.zeros(len(places), np.int64)
            follow[inside] = ranks[-1][number[later[inside]]] + 1
            ranks.append(np.unique(ranks[-1] * (len(places) + 1) + follow, return_inverse=True)[1])
            width *= 2
        order = np.argsort(ranks[-1])
        self.rank = np.full(len(words) + 1, -1)
        self.rank[places] = ranks[-1]
        # Blocks that neighbours in the sorted order have in common, longest steps first.
        left, right = places[order[:-1]], places[order[1:]]
        shared = np.zeros(len(left), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            a, b = left + shared * MODULUS, right + shared * MODULUS
            inside = np.flatnonzero(np.maximum(a, b) < len(words))
            equal = ranks[level][number[a[inside]]] == ranks[level][number[b[inside]]]
            shared[inside[equal]] += 1 << level
        self.minima = [shared]
        while 2 << (len(self.minima) - 1) <= len(shared):
            last, step = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``i`` and ``j`` on, ``most`` at most."""
        found, going = np.zeros(len(i), np.int64), np.ones(len(i), bool)
        for k in range(MODULUS):
            going &= (k < most) & (self.words[i + k] == self.words[j + k])
            if not going.any():
                break
            found += going
        return found

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from ``i`` and from ``j`` on; no ``i`` equals its ``j``."""
        shift = _SHIFT[i % MODULUS, j % MODULUS]
        found = self._compare(i, j, shift)
        synced = np.flatnonzero(found == shift)
        a, b = self.rank[i[synced] + shift[synced]], self.rank[j[synced] + shift[synced]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.empty(len(synced), np.int64)
        for k in np.unique(level).tolist():
            own = level == k
            blocks[own] = np.minimum(self.minima[k][low[own]], self.minima[k][high[own] - (1 << k)])
        found[synced] += blocks * MODULUS
        rest = self._compare(i[synced] + found[synced], j[synced] + found[synced], np.full(len(synced), MODULUS))
        found[synced] += rest
        return found


def _grid_points(words: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Periods with the grid points at which a run may lie; the texts are in falling order of size."""
    for q in range(1, int(sizes[0]) // LEAST_PERIODS + 1 if len(sizes) else 0):
        long = np.searchsorted(-sizes, -max(LEAST_PERIODS * q, LEAST_WORDS), side="right")
        if not long:
            break
        grid = words[:ends[long - 1] + 1:q]
        same = grid[1:] == grid[:-1]
        found = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if len(found):
            yield q, found * q


def _chain(words: np.ndarray, bounds: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts one after another with a word of its own before, between and after them; their begins and sizes."""
    sizes = np.diff(bounds)[texts]
    begins = np.cumsum(sizes + 1) - sizes
    chain = np.empty(int(sizes.sum()) + len(sizes) + 1, np.int64)
    top = int(words.max(initial=0)) + 1
    chain[np.r_[begins - 1, len(chain) - 1]] = top + np.arange(len(sizes) + 1)
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    chain[np.repeat(begins, sizes) + inside] = words[np.repeat(bounds[texts], sizes) + inside]
    return chain, begins, sizes


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows ``(text, start, length, period)`` of all runs, in that order.

    Args:
        words: word numbers of all texts, one text after another.
        bounds: place of each text's first word, and the end of the last.
    """
    texts = np.argsort(-np.diff(bounds), kind="stable")
    chain, begins, sizes = _chain(words, bounds, texts)
    hopeful = np.zeros(len(texts), bool)
    for _, points in _grid_points(chain, begins + sizes, sizes):
        hopeful[np.searchsorted(begins, points, side="right") - 1] = True
    if not hopeful.any():
        return np.zeros((0, 4), np.int64)
    texts = texts[hopeful]
    chain, begins, sizes = _chain(words, bounds, texts)
    forward, backward = CommonExtensions(chain), CommonExtensions(chain[::-1])
    found, waiting, count = [np.zeros((0, 3), np.int64)], [], 0

    def extend() -> None:
        at, q = (np.concatenate(part) for part in zip(*waiting))
        right = forward.lengths(at, at + q)
        left = backward.lengths(len(chain) - at, len(chain) - at - q)
        length = left + right + q
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        found.append(np.unique(np.stack([at - left, length, q], axis=1)[long], axis=0))

    for q, points in _grid_points(chain, begins + sizes, sizes):
        waiting.append((points, np.full(len(points), q)))
        count += len(points)
        if count > POINTS:
            extend()
            waiting, count = [], 0
    if waiting:
        extend()
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch also repeats with every multiple of its period; the smallest one comes first.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]]
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    rows = np.column_stack([texts[owner], runs[:, 0] - begins[owner], runs[:, 1:]])
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _kept_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each text its kept words joined by one space."""
    picks = np.flatnonzero(kept)
    sizes = ends[picks] - starts[picks] + 1
    stops = np.cumsum(sizes)
    source = np.repeat(starts[picks] - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)
    joined = data[np.minimum(source, max(len(data) - 1, 0))]
    joined[stops - 1] = 0x20
    cuts = np.concatenate([[0], stops])[np.searchsorted(picks, bounds)]
    joined = joined.tobytes()
    return pa.array([joined[a:max(b - 1, a)].decode() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], pa.string())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All runs of every text, and the text with each run cut down to its first period.

    Words are stretches of anything but ASCII white space, compared as written.
    A run has at least six words and four periods.

    Returns one row per input row: the id, ``n_words``, ``runs`` (an array of
    ``start``, ``length`` and ``period`` in words, by start and period) and
    ``collapsed_text`` (the words that are in no run after its first period,
    joined by one space).  A missing or empty text has no words, no runs and an
    empty collapsed text.  Repeated rows are handled one by one, other columns
    are ignored, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_text.slices(batch, "text"):
                data, offsets = arrow_text.text_buffer(part.column("text"))
                starts, ends, bounds = arrow_text.words(data, offsets)
                words = np.unique(arrow_text.span_hashes(data, starts, ends, fold=False), return_inverse=True)[1]
                text, start, length, period = find_runs(words, bounds).T
                inside = np.zeros(len(words) + 1, np.int64)
                np.add.at(inside, bounds[text] + start + period, 1)
                np.add.at(inside, bounds[text] + start + length, -1)
                kept = np.cumsum(inside[:-1]) == 0
                runs = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)],
                                               ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(bounds)), runs, _kept_text(data, starts, ends, kept, bounds)],
                    names=["id", "n_words", "runs", "collapsed_text"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                                 "collapsed_text string")
    return found.withColumnRenamed("id", id_col)
