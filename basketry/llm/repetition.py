"""Quality rules on repeated text, from a suffix array over the words of each text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.texts import bounded, map_texts

FIELDS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, repeat_share double, longest_repeat bigint, "
          "base_failed boolean, kept boolean")
SYMBOLS = b"#*$%&|<>"


def longest_repeats(words: np.ndarray, text_no: np.ndarray, text_end: np.ndarray) -> np.ndarray:
    """Per word, the length of the longest sequence starting there that its text holds again.

    ``words`` are word ids of several texts one after the other, ``text_no``
    and ``text_end`` the text of each word and where that text ends.  The
    suffixes of all texts are sorted together by prefix doubling; the text
    number leads each key, so only suffixes of one text are ever neighbours.
    A suffix shares its longest repeat with a neighbour in that order, which is
    the value of the deepest longest-common-prefix interval that holds it.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    key = text_no * (int(words.max()) + 1) + words
    order = np.argsort(key)
    slots = np.arange(n)
    rank = np.empty(n, np.int64)
    levels = []
    length, key = 0, key[order]
    while len(slots):
        fresh = np.r_[True, key[1:] != key[:-1]]
        rank = rank.copy()
        rank[order[slots]] = slots[fresh][np.cumsum(fresh) - 1] + 1
        levels.append(rank)
        alone = fresh & np.r_[fresh[1:], True]
        slots = slots[~alone]
        length = 1 << (len(levels) - 1)
        here = order[slots]
        after = here + length
        rest = np.where(after < text_end[here], rank[np.minimum(after, n - 1)], 0)
        key = rank[here] * (n + 2) + rest
        within = np.argsort(key)
        order[slots], key = here[within], key[within]

    left, right = order[:-1], order[1:]
    alike = levels[0][left] == levels[0][right]
    left, right = left[alike], right[alike]
    shared = np.zeros(len(left), np.int64)
    for step, ranks in reversed(list(enumerate(levels))):
        a, b = left + shared, right + shared
        inside = (a < text_end[left]) & (b < text_end[right])
        same = inside & (ranks[np.minimum(a, n - 1)] == ranks[np.minimum(b, n - 1)])
        shared += same << step
    longest = np.zeros(n, np.int64)
    longest[left] = shared
    longest[right] = np.maximum(longest[right], shared)
    return longest


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in the union of the spans."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def measure_repetition(texts: list, min_repeat: int, max_share: float, max_repeat: int,
                       min_words: int, max_window_percent: int) -> list:
    """The columns of :func:`repetition_rules` for a list of texts."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    split = [b.split() for b in raw]
    n_words = np.array([len(w) for w in split], np.int64)
    n, rows = int(n_words.sum()), len(texts)
    ids = defaultdict(count().__next__)
    words = np.fromiter((ids[w] for ws in split for w in ws), np.int64, n)
    sizes = np.fromiter((len(w) for ws in split for w in ws), np.int64, n)
    text_no = np.repeat(np.arange(rows), n_words)
    longest = longest_repeats(words, text_no, np.repeat(np.cumsum(n_words), n_words))

    def per_text(values):
        return np.bincount(text_no, weights=values, minlength=rows)

    spaces = np.array([len(b) for b in raw], np.int64) - per_text(sizes).astype(np.int64)
    word_chars = np.array([len(t or "") for t in texts], np.int64) - spaces
    n_symbols = np.array([len(b) - len(b.translate(None, SYMBOLS)) for b in raw], np.int64)
    lines = [[x for x in b.split(b"\n") if x.strip()] for b in raw]
    n_dup_lines = np.array([len(x) - len(set(x)) for x in lines], np.int64)

    in_window = np.flatnonzero(longest >= 3)
    n_repeat_words = per_text(_covered(in_window, np.full(len(in_window), 3), n)).astype(np.int64)
    repeats = np.flatnonzero(longest >= min_repeat)
    covered = _covered(repeats, longest[repeats], n)
    share = per_text(covered * sizes) / np.maximum(per_text(sizes), 1)
    longest_repeat = np.zeros(rows, np.int64)
    filled = np.flatnonzero(n_words)
    if n:
        longest_repeat[filled] = np.maximum.reduceat(longest, (np.cumsum(n_words) - n_words)[filled])

    base_failed = (n_words < min_words) | (100 * n_repeat_words > max_window_percent * n_words)
    kept = ~base_failed & (share <= max_share) & (longest_repeat <= max_repeat)
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, share, longest_repeat,
            base_failed, kept]


def _limits(min_repeat, max_share, max_repeat, min_words, max_window_percent) -> dict:
    return {"min_repeat": min_repeat, "max_share": max_share, "max_repeat": max_repeat,
            "min_words": min_words, "max_window_percent": max_window_percent}


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     min_repeat: int = 6, max_share: float = 0.5, max_repeat: int = 100,
                     min_words: int = 50, max_window_percent: int = 50) -> DataFrame:
    """Measures of each whole text and whether it passes the repetition rules.

    Words are runs of characters other than ASCII white space.  Word sequences
    of ``min_repeat`` or more that a text holds at least twice are its repeats;
    ``repeat_share`` is the share of its word characters under the union of all
    their occurrences and ``longest_repeat`` the length of the longest in words.
    A text is kept if these stay within ``max_share`` and ``max_repeat`` and the
    plain rules hold: ``min_words`` words at least, and no more than
    ``max_window_percent`` percent of them in three-word windows found twice.

    One row per input row, repeated ids included.  A null or empty text has no
    words and is not kept.  Text without white space is a single word.
    """
    limits = _limits(min_repeat, max_share, max_repeat, min_words, max_window_percent)
    return map_texts(docs, id_col, text_col, FIELDS, lambda texts: measure_repetition(texts, **limits))


def keep_unrepetitive(docs: DataFrame, text_col: str = "text", min_repeat: int = 6,
                      max_share: float = 0.5, max_repeat: int = 100, min_words: int = 50,
                      max_window_percent: int = 50) -> DataFrame:
    """The rows of ``docs``, all columns, whose text passes :func:`repetition_rules`."""
    limits = _limits(min_repeat, max_share, max_repeat, min_words, max_window_percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch, text_col):
                kept = measure_repetition(part.column(text_col).to_pylist(), **limits)[-1]
                yield part.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)
