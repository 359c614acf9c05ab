"""Byte-level BPE encoding and decoding of whole texts.

Pre-tokenisation works on arrays, without regular expressions.  Each codepoint
has a class, and each class is a transition function on the scanner's state that
either sets the state or leaves it as it is.  Such functions compose
associatively (the last one that sets a state wins), so one running maximum
gives the state at every byte of all texts at once, and the places where states
change are the token boundaries.  The resulting slices go through pair merging,
whose results are cached by slice; the offsets of all tokens are kept, so that
decoding is a gather over the vocabulary's bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from urbanmetrics.llm import arrow_text
from urbanmetrics.llm.storage import free_names
from urbanmetrics.session import ship_package

#: Scanner states; KEEP is the identity function and belongs to bytes inside a character.
KEEP, LETTER, NUMBER, SPACE, OTHER = range(5)
#: Slices whose merged ids are remembered in one worker.
CACHE_SLICES = 400_000
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def character_classes() -> np.ndarray:
    """The class of every codepoint: letter, number, white space or anything else."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)),
                          np.uint8, 0x110000)
    # White space as Unicode's property has it.
    classes[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
             0x3000]] = SPACE
    return classes


def scan_states(functions: np.ndarray) -> np.ndarray:
    """The state after each position, by composing all transition functions before it."""
    sets = np.where(functions != KEEP, np.arange(len(functions)), 0)
    return functions[np.maximum.accumulate(sets)]


def boundaries(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Byte offsets at which tokens begin in the texts that ``offsets`` parts, and the end of the data.

    Tokens are contractions (``'s 't 're 've 'm 'll 'd``); runs of letters, of
    numbers or of other characters, each with one plain space before it; and
    white space, which leaves its last character to a following token.
    """
    size = len(data)
    if not size:
        return np.zeros(1, np.int64)
    codes, at, _ = arrow_text.codepoints(data, offsets)
    functions = np.zeros(size, np.uint8)
    functions[at] = classes[np.minimum(codes, 0x10FFFF)]
    state = scan_states(functions)
    head = np.zeros(size + 1, bool)
    head[offsets] = True
    first = head[:size]
    change = first.copy()
    change[1:] |= state[1:] != state[:-1]
    change &= functions != KEEP
    opens = change.copy()
    # White space before a token: its last character stands alone, or joins the token if it is a plain space.
    after = np.flatnonzero(change[1:] & ~first[1:] & (state[1:] != SPACE) & (state[:-1] == SPACE)) + 1
    if len(after):
        last = at[np.searchsorted(at, after) - 1]
        opens[last] = True
        opens[after[data[last] == 0x20]] = False
    # Contractions: an apostrophe that opens a token and the letters after it.
    marks = np.flatnonzero(opens & (data == 0x27))
    if len(marks):
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        ends = np.concatenate([first, np.ones(3, bool)])
        one, two = padded[marks + 1], padded[marks + 2]
        single = np.isin(one, np.frombuffer(b"stmd", np.uint8)) & ~ends[marks + 1]
        double = np.zeros(len(marks), bool)
        for pair in (c for c in CONTRACTIONS if len(c) == 2):
            double |= (one == pair[0]) & (two == pair[1])
        double &= ~ends[marks + 1] & ~ends[marks + 2]
        opens[marks[single | double] + 1] = False
        stop = np.concatenate([marks[single] + 2, marks[double] + 3])
        stop = stop[stop < size]
        opens[stop] = True
    return np.append(np.flatnonzero(opens), size)


class PairMerger:
    """Merges the bytes of one slice at a time and remembers the ids of recent slices."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.cache: dict[bytes, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Join the neighbouring parts of lowest rank until no pair has one."""
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        if len(piece) > 200:
            return self._merge_long(piece)
        parts = [piece[k:k + 1] for k in range(len(piece))]
        pairs = [ranks.get(piece[k:k + 2], 1 << 30) for k in range(len(piece) - 1)]
        while pairs:
            low = min(pairs)
            if low == 1 << 30:
                break
            k = pairs.index(low)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del pairs[k]
            if k:
                pairs[k - 1] = ranks.get(parts[k - 1] + parts[k], 1 << 30)
            if k < len(pairs):
                pairs[k] = ranks.get(parts[k] + parts[k + 1], 1 << 30)
        return tuple([ranks[part] for part in parts])

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same for long slices, with a heap of pairs and linked parts."""
        from heapq import heapify, heappop, heappush

        ranks, size = self.ranks, len(piece)
        ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, k, k + 2) for k in range(size - 1) if (r := ranks.get(piece[k:k + 2])) is not None]
        heapify(heap)

        def offer(start: int) -> None:
            middle = ends[start]
            if middle < size and (rank := ranks.get(piece[start:ends[middle]])) is not None:
                heappush(heap, (rank, start, ends[middle]))

        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if middle < 0 or middle >= size or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, -1
            if end < size:
                before[end] = start
            offer(start)
            if before[start] >= 0:
                offer(before[start])
        ids, start = [], 0
        while start < size:
            ids.append(ranks[piece[start:ends[start]]])
            start = ends[start]
        return tuple(ids)

    def encode(self, data: bytes, starts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all slices one after another, and where each slice's ids begin (with one more entry)."""
        cache, found = self.cache, []
        if len(cache) > CACHE_SLICES:
            cache.clear()
        for start, end in zip(starts, starts[1:]):
            piece = data[start:end]
            ids = cache.get(piece)
            if ids is None:
                ids = cache[piece] = self.merge(piece)
            found.append(ids)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        total = int(counts.sum())
        ids = np.fromiter((i for piece in found for i in piece), np.uint32, total)
        return ids, np.concatenate([[0], np.cumsum(counts)])


def _gather(flat: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The bytes of the vocabulary entries ``picks``, one after another."""
    sizes = offsets[picks + 1] - offsets[picks]
    ends = np.cumsum(sizes)
    return flat[np.repeat(offsets[picks] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def encode_documents(docs: DataFrame, rank_file: str, text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """``docs`` without the text, with its token ids and the round trip's digests.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers), ``decoded_sha256`` (of the bytes decoded from the ids) and,
    with ``keep_ids``, ``token_ids`` and ``token_starts`` (byte offset of each
    token in the text).  A missing text counts as empty and has no tokens,
    repeated rows are encoded one by one, and an empty table gives an empty
    result.  A new column whose name is taken gets an underscore appended.  The
    rank file is read on the driver; its tokens, some 50,000, go to every worker.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = load_ranks(rank_file)
    shared = spark.sparkContext.broadcast((ranks, character_classes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, classes = shared.value
        merger = PairMerger(ranks)
        tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        flat = np.frombuffer(b"".join(tokens), np.uint8)
        offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))])
        for batch in batches:
            for part in arrow_text.slices(batch, text_col):
                data, bounds = arrow_text.text_buffer(part.column(text_col))
                starts = boundaries(data, bounds, classes)
                ids, begins = merger.encode(data.tobytes(), starts.tolist())
                cuts = begins[np.searchsorted(starts, bounds)]
                places = np.concatenate([[0], np.cumsum((offsets[1:] - offsets[:-1])[ids])])
                decoded = _gather(flat, offsets, ids.astype(np.int64))
                spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
                little = ids.astype("<u4")
                columns = {
                    "n_tokens": pa.array(np.diff(cuts)),
                    "ids_sha256": pa.array([hashlib.sha256(little[a:b]).hexdigest() for a, b in spans]),
                    "decoded_sha256": pa.array([hashlib.sha256(decoded[places[a]:places[b]]).hexdigest()
                                                for a, b in spans]),
                }
                if keep_ids:
                    lists = pa.array(cuts.astype(np.int32))
                    inside = places[:-1] - np.repeat(places[cuts[:-1]], np.diff(cuts))
                    columns["token_ids"] = pa.ListArray.from_arrays(lists, pa.array(ids.astype(np.int32)))
                    columns["token_starts"] = pa.ListArray.from_arrays(lists, pa.array(inside.astype(np.int32)))
                rest = part.drop_columns([text_col])
                yield pa.RecordBatch.from_arrays([*rest.columns, *columns.values()],
                                                 names=[*rest.schema.names, *names])

    fields = [f for f in docs.schema.fields if f.name != text_col]
    added = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    if keep_ids:
        added |= {"token_ids": "array<int>", "token_starts": "array<int>"}
    names = free_names([f.name for f in fields], *added)
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
    return docs.mapInArrow(run, ", ".join([*kinds, *map(" ".join, zip(names, added.values()))]))


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
