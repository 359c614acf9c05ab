"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds labelled reference text.  A document
is parsed greedily into the longest phrases that occur in the reference; text in
the same language needs few, long phrases.  The language with the fewest phrases
per letter, normalised for the length of its reference, wins.

Letters are lower-cased and parsed as their UTF-8 bytes, so that a small set of
symbols covers every script.

All documents of a batch are cut into blocks that run through the automaton side
by side, one array operation for each position.  Each block is then parsed again
from the state in which the one before it ended, until both parses agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanmetrics.llm import arrow_text
from urbanmetrics.llm.storage import free_names
from urbanmetrics.session import ship_package

UNKNOWN = "und"
#: Symbols in a block.
BLOCK = 512


@dataclass
class LanguageModel:
    """Symbols of all codepoints, and per language the transitions of its automaton."""

    languages: list[str]
    symbols: np.ndarray  # [codepoint, k] -> 0 for a non-letter, 1 for a byte no reference has, else the byte's symbol
    widths: np.ndarray  # codepoint -> number of its symbols
    transitions: list[np.ndarray]  # [state * alphabet + symbol] -> next state's row << 1 | whether a phrase ended
    weights: list[float]


def _letter_bytes() -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of every codepoint's lower-case letter, and their number; a non-letter has one zero."""
    table, widths = np.zeros((0x110000, 4), np.uint8), np.ones(0x110000, np.uint8)
    for code in range(0x110000):
        if chr(code).isalpha():
            data = chr(code).lower()[0].encode()
            table[code, :len(data)] = list(data)
            widths[code] = len(data)
    return table, widths


def suffix_automaton(text: np.ndarray, alphabet: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``text``; a missing one starts a new phrase.

    A phrase that can't go on ends, and its next symbol opens a new one from
    the root, so that a parse is one lookup for each symbol.
    """
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = steps[state][symbol]
            if length[state] + 1 != length[target]:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and steps[state].get(symbol) == target:
                    steps[state][symbol] = copy
                    state = link[state]
                link[target] = target = copy
            link[new] = target
        last = new
    table = np.ones((len(steps), alphabet), np.int32)
    for symbol, target in steps[0].items():
        table[:, symbol] = target * alphabet * 2 + 1
    for state, own in enumerate(steps):
        for symbol, target in own.items():
            table[state, symbol] = target * alphabet * 2
    return table.ravel()


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", passages: int = 200,
                  passage_chars: int = 200) -> LanguageModel:
    """Learn every language that ``labelled`` names.

    The reference of a language is a sample of bounded size: one passage of
    ``passage_chars`` characters from each of ``passages`` documents, chosen by
    hash.  Equal passages count once, however many copies a text has.  Rows
    without a text or label teach nothing.
    """
    text = F.col(text_col)
    place = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - passage_chars, F.lit(1))).cast("int") + 1
    part = F.pmod("code", F.lit(64))  # so that no task ranks all passages of a language
    first, rank = (F.row_number().over(Window.partitionBy(*keys).orderBy("code", "passage"))
                   for keys in ((lang_col, part), (lang_col,)))
    rows = (labelled.where(text.isNotNull() & F.col(lang_col).isNotNull())
            .select(F.col(lang_col).alias(lang_col), F.xxhash64(text, F.lit(1)).alias("code"),
                    F.substring(text, place, F.lit(passage_chars)).alias("passage"))
            .groupBy(lang_col, "passage").agg(F.min("code").alias("code"))
            .withColumn("rank", first).where(F.col("rank") <= passages)
            .withColumn("rank", rank).where(F.col("rank") <= passages).collect())
    references: dict[str, list] = {}
    for row in sorted(rows, key=lambda r: (r[lang_col], r["rank"])):
        references.setdefault(row[lang_col], []).append(row["passage"])
    codes = {language: np.array([ord(c) for c in " ".join(parts)], np.int64) for language, parts in references.items()}
    table, widths = _letter_bytes()
    used = np.zeros(256, bool)
    for own in codes.values():
        used[table[own]] = True
    used[0] = False
    numbers = np.where(used, np.cumsum(used) + 1, 1).astype(np.uint8)
    numbers[0] = 0
    model = LanguageModel([], numbers[table], widths, [], [])
    for language, own in codes.items():
        reference, _ = _to_symbols(model, own)
        if reference.any():
            model.languages.append(language)
            model.transitions.append(suffix_automaton(reference, int(used.sum()) + 2))
            model.weights.append(float(np.log2(len(reference) + 1)))
    return model


def _to_symbols(model: LanguageModel, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of codepoints, with one non-letter left of each run, and where each codepoint's begin (with one more entry)."""
    letter = model.symbols[codes, 0] > 0
    keep = np.ones(len(codes), bool)
    keep[1:] = letter[1:] | letter[:-1]
    widths = model.widths[codes]
    places = np.concatenate([[0], np.cumsum(widths * keep, dtype=np.int64)])
    return model.symbols[codes[keep]][np.arange(4) < widths[keep, None]], places


def phrase_rates(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalised phrases per letter, one row for each text and column for each language, and letters per text."""
    codes, _, bounds = arrow_text.codepoints(*arrow_text.text_buffer(texts))
    codes = np.minimum(codes, 0x10FFFF)
    symbols, places = _to_symbols(model, codes)
    places = places[bounds]
    letters = np.diff(np.concatenate([[0], np.cumsum(model.symbols[codes, 0] > 0)])[bounds])
    symbols = symbols.astype(np.int32)
    sizes = np.diff(places)
    blocks = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(sizes)), blocks)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begins = places[:-1][owner] + nth * BLOCK
    lengths = np.minimum(sizes[owner] - nth * BLOCK, BLOCK)
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    columns = [(own := order[:n], symbols[begins[own] + k]) for k, n in enumerate(active.tolist())]
    rates = np.zeros((len(sizes), len(model.languages)))
    for j, (table, weight) in enumerate(zip(model.transitions, model.weights)):
        phrases = _parse(table, symbols, begins, lengths, columns, nth > 0)
        rates[:, j] = (np.bincount(owner, phrases, len(sizes)) + 1) * weight / np.maximum(letters, 1)
    return rates, letters


def _parse(table: np.ndarray, symbols: np.ndarray, begins: np.ndarray, lengths: np.ndarray, columns: list,
           continued: np.ndarray) -> np.ndarray:
    """The phrases that end in each block; a ``continued`` block goes on with the last phrase of the one before."""
    state, states = np.zeros(len(begins), np.int32), np.zeros(len(symbols), np.int32)
    ends = np.zeros(len(symbols), bool)
    for k, (own, column) in enumerate(columns):
        at, step = begins[own] + k, table[state[own] + column]
        state[own] = states[at] = step >> 1
        ends[at] = step & 1
    redo = np.flatnonzero(continued)
    while len(redo):
        rows, now, k, moved = redo, state[redo - 1], 0, [redo[:0]]
        while len(rows):
            at = begins[rows] + k
            step = table[now + symbols[at]]
            now, ends[at] = step >> 1, step & 1
            apart = now != states[at]
            states[at] = now
            last = apart & (lengths[rows] == k + 1)
            state[rows[last]] = now[last]
            moved.append(rows[last])
            going = apart & ~last
            rows, now, k = rows[going], now[going], k + 1
        # A block whose end has moved changes where the next one starts.
        redo = np.sort(np.concatenate(moved)) + 1
        redo = redo[redo < len(begins)]
        redo = redo[continued[redo]]
    return np.diff(np.concatenate([[0], np.cumsum(ends)])[np.append(begins, len(symbols))])


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``lang_score``.

    The score is the winner's lead: 0 if the runner-up needs as few phrases, 1
    if it is the only language and towards 1 as the others need more.  A text
    that is missing or has no letter gets ``und`` and 0.  Ties go to the first
    language by name.  Whole texts are read, whatever their length.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = free_names(docs.columns, "lang_pred", "lang_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in arrow_text.slices(batch, text_col):
                names, scores = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
                if model.languages:
                    rates, letters = phrase_rates(model, part.column(text_col))
                    ranked = np.sort(rates, axis=1)
                    best = rates.argmin(axis=1)
                    lead = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if rates.shape[1] > 1 else np.ones(len(best))
                    names = [model.languages[k] if n else UNKNOWN for k, n in zip(best.tolist(), letters.tolist())]
                    scores = np.where(letters > 0, lead, 0.0)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)],
                                                 names=[*part.schema.names, *added])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{kinds}, `{added[0]}` string, `{added[1]}` double")
