"""Quality rules that reject texts made mostly of repetition.

For each text the words are sorted as suffixes, and the longest common
prefix of neighbouring suffixes gives every maximal run of words that occurs
again in the same text.  The union of those runs tells what share of the text
repeats, and the longest of them how much was pasted at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgewise.llm.text_arrays import IS_SPACE, Texts, chunks, count_in, words_of, map_batches

MIN_WORDS = 50
WINDOW_WORDS = 3
MAX_WINDOW_SHARE = 0.5
PASSAGE_WORDS = 12
MAX_PASSAGE_SHARE = 0.4
MAX_LONGEST_SHARE = 0.2

RULES_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_passage_words long, longest_repeat long, base_failed boolean, kept boolean"
)

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def repeat_lengths(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position, the longest run starting there that starts elsewhere in its text too.

    ``symbols`` holds the symbols of all texts end to end and ``ends`` their
    borders.  Suffixes are ranked by doubling the compared length, only where
    ranks are still shared; the ranks of each length are kept, and read from
    the greatest to the least they give common prefixes.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    stop = ends[1:][text]
    order = np.lexsort((symbols, text))
    fresh = np.ones(n, dtype=bool)
    fresh[1:] = (symbols[order][1:] != symbols[order][:-1]) | (text[order][1:] != text[order][:-1])
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    levels, step = [rank.copy()], 1
    shared = _shared(order, fresh)
    while len(shared):
        after = shared + step
        later = np.where(after < stop[shared], rank[np.minimum(after, n)] + 1, 0)
        key = (rank[shared] << 32) | later
        by = np.argsort(key, kind="stable")
        key, moved = key[by], shared[by]
        old = key >> 32
        at = np.arange(len(by))
        opens = np.ones(len(by), dtype=bool)
        opens[1:] = old[1:] != old[:-1]
        fresh = np.ones(len(by), dtype=bool)
        fresh[1:] = key[1:] != key[:-1]
        rank[moved] = (old + np.maximum.accumulate(np.where(fresh, at, 0))
                       - np.maximum.accumulate(np.where(opens, at, 0)))
        shared = _shared(moved, fresh)
        levels.append(rank.copy())
        step *= 2
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank[:n]] = np.arange(n)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(n - 1, dtype=np.int64)
    for level in range(len(levels) - 2, -1, -1):
        same = levels[level][left] == levels[level][right]
        common += same * (1 << level)
        left += same * (1 << level)
        right += same * (1 << level)
    longest = np.zeros(n, dtype=np.int64)
    longest[suffixes[1:]] = common
    longest[suffixes[:-1]] = np.maximum(longest[suffixes[:-1]], common)
    return longest


def _shared(order: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """The positions whose rank another position has too."""
    alone = fresh & np.append(fresh[1:], True)
    return order[~alone]


def covered(lengths: np.ndarray, at_least: int) -> np.ndarray:
    """Positions inside the union of all runs of ``at_least`` or more."""
    starts = np.flatnonzero(lengths >= at_least)
    reach = np.zeros(len(lengths), dtype=np.int64)
    reach[starts] = starts + lengths[starts]
    return np.maximum.accumulate(reach) > np.arange(len(lengths))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The columns of ``RULES_SCHEMA`` after ``doc_id``, for some texts."""
    words = words_of(texts)
    lengths = repeat_lengths(pd.factorize(words.hashes)[0], words.ends)
    n_words = np.diff(words.ends)
    repeated = count_in(covered(lengths, WINDOW_WORDS), words.ends)
    passages = count_in(covered(lengths, PASSAGE_WORDS), words.ends)
    longest = np.zeros(len(texts), dtype=np.int64)
    filled = np.flatnonzero(n_words)
    if len(filled):
        longest[filled] = np.maximum.reduceat(lengths, words.ends[:-1][filled])
    failed = (n_words < MIN_WORDS) | (repeated > MAX_WINDOW_SHARE * n_words)
    characters = (texts.data & 0xC0) != 0x80
    return {
        "n_words": n_words,
        "word_chars": count_in(characters & ~IS_SPACE[texts.data], texts.ends),
        "n_symbols": count_in(_IS_SYMBOL[texts.data], texts.ends),
        "n_dup_lines": np.array([_repeated_lines(texts.raw(i)) for i in range(len(texts))], np.int64),
        "n_repeat_words": repeated,
        "n_passage_words": passages,
        "longest_repeat": longest,
        "base_failed": failed,
        "kept": ~failed & (passages <= MAX_PASSAGE_SHARE * n_words) & (longest <= MAX_LONGEST_SHARE * n_words),
    }


def quality_report(docs: DataFrame) -> DataFrame:
    """One row for each document with its repetition figures and verdict.

    A null text counts as empty.  Texts under 50 words are rejected, as are
    those where repeated three-word windows hold over half of the words,
    repeated passages of twelve words or more hold over 40 %, or one repeat is
    longer than 20 % of the text.  Repeated rows each get their own row; an
    empty table gives an empty result; columns other than ``doc_id`` and
    ``text`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            found = measure(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, found.values())], names=["doc_id", *found])

    return map_batches(docs.select("doc_id", "text"), run, RULES_SCHEMA)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules of ``quality_report``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            yield batch.filter(pa.array(measure(texts)["kept"]))

    return map_batches(docs, run, docs.schema)
