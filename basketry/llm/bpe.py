"""Encoding to byte-pair tokens and back, with long unsplit text encoded in halves."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame

from basketry.llm.texts import map_texts

FIELDS = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"

#: A character that is a token of its own; words that hold it are encoded alone.
MARK = "\x01"

Token = tuple[int, int, int]  # id, start and end in the text


def _tokens(encoding, at: int) -> list[Token]:
    return [(i, a + at, b + at) for i, (a, b) in zip(encoding.ids, encoding.offsets, strict=True)]


def _anchors(tokens: list[Token]) -> dict[Token, int]:
    """Tokens that hold whole characters of their own, with their places in the list."""
    return {t: k for k, t in enumerate(tokens)
            if t[1] < t[2] and (not k or tokens[k - 1][2] <= t[1])
            and (k + 1 == len(tokens) or t[2] <= tokens[k + 1][1])}


def join_halves(tokenizer, text: str, left: list[Token], right: list[Token], cut: int,
                window: int = 32) -> list[Token]:
    """The tokens of a text from those of its parts before and after ``cut``.

    Only tokens near the cut can be wrong.  A window around it is encoded
    again and grown until it holds one of the left part's tokens and, after
    the cut, one of the right part's: same token, same place.  Neighbouring tokens
    that each come from one encoding stay as they are in the encoding of the
    whole, so the three pieces are put together at the agreed tokens.
    """
    first, last = (left[0][1] if left else cut), (right[-1][2] if right else cut)
    left_at, right_at = _anchors(left), _anchors(right)
    while True:
        start, end = max(first, cut - window), min(last, cut + window)
        middle = _tokens(tokenizer.encode(text[start:end], add_special_tokens=False), start)
        if start == first and end == last:
            return middle
        own = _anchors(middle)
        a = [k for t, k in own.items() if t in left_at and t[2] < cut]
        b = [k for t, k in own.items() if t in right_at and t[1] > cut]
        if (a or start == first) and (b or end == last):
            head = left[:left_at[middle[a[0]]]] if start > first else []
            tail = right[right_at[middle[b[-1]]] + 1:] if end < last else []
            return [*head, *middle[a[0] if start > first else 0:b[-1] + 1 if end < last else None], *tail]
        window *= 2


def encode_in_halves(tokenizer, text: str, leaf: int) -> list[Token]:
    """Tokens of a long text without white space, from parallel encodings of its parts.

    The leaves of the tree are encoded as one batch, on as many threads as
    the tokenizer has; the joins then go up the tree.
    """
    cuts = [0, len(text)]
    while cuts[1] - cuts[0] > leaf:
        cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
    spans = list(zip(cuts, cuts[1:]))
    parts = [_tokens(e, a) for e, (a, _) in
             zip(tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False), spans)]
    while len(parts) > 1:
        parts = [join_halves(tokenizer, text, parts[k], parts[k + 1], cuts[k + 1]) if k + 1 < len(parts)
                 else parts[k] for k in range(0, len(parts), 2)]
        cuts = [*cuts[:-1:2], cuts[-1]]
    return parts[0]


class WordEncoder:
    """Ids and decoded pieces of a text, put together from those of its words.

    The tokenizer drops white space and never merges across it, so a word's
    tokens don't depend on its neighbours and are kept for the texts to come.
    Beyond ``keep`` words only those of the latest texts stay.
    """

    def __init__(self, path: str, leaf: int = 4096, keep: int = 150_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pieces = {i: piece for piece, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids[0]
        self.ids = {i: f"{i} " for i in pieces} | {mark: MARK}
        self.pieces = {i: f"{piece} " for i, piece in pieces.items()} | {mark: MARK}
        self.leaf, self.keep = leaf, keep
        self.known: dict[str, tuple[str, str]] = {}

    def _learn(self, words: set[str]) -> None:
        """Encode new words, a thousand at a time with a mark between them."""
        short = [w for w in words if len(w) <= self.leaf and MARK not in w]
        for at in range(0, len(short), 1000):
            part = short[at:at + 1000]
            ids = self.tokenizer.encode_batch_fast([f" {MARK} ".join(part)], add_special_tokens=False)[0].ids
            self.known.update(zip(part, zip(self._joined(self.ids, ids), self._joined(self.pieces, ids),
                                            strict=True), strict=True))
        for word in words.difference(short):
            ids = [t[0] for t in encode_in_halves(self.tokenizer, word, self.leaf)]
            self.known[word] = "".join(f"{i} " for i in ids), "".join(
                f"{self.tokenizer.id_to_token(i)} " for i in ids)

    @staticmethod
    def _joined(names: dict[int, str], ids: list[int]) -> list[str]:
        return "".join(map(names.__getitem__, ids)).split(MARK)

    def encode(self, texts: list) -> Iterator[tuple[str, str, int]]:
        """Per text: ids joined by spaces, decoded text, number of tokens."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        words = set().union(*split)
        if len(self.known) > self.keep:
            self.known = {w: self.known[w] for w in words & self.known.keys()}
        self._learn(words - self.known.keys())
        for ws in split:
            found = list(map(self.known.__getitem__, ws))
            ids = "".join([x[0] for x in found])
            yield ids[:-1], "".join([x[1] for x in found])[:-1], ids.count(" ")


def bpe_round_trip(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", leaf: int = 4096) -> DataFrame:
    """Token count of each whole text and digests of its ids and of the text they decode to.

    The ids are those the tokenizer gives for the whole text without special
    tokens.  ``ids_sha256`` is over the decimal ids joined by single spaces.
    ``tokenizer_path`` names a word-level BPE file that every executor can
    open; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    Words longer than ``leaf`` characters are encoded in halves.

    One row per input row; a null or empty text has no tokens.
    """
    def measure(texts: list) -> list:
        encoder = _encoder(tokenizer_path, leaf)
        rows = [(n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
                for ids, text, n in encoder.encode(texts)]
        return list(zip(*rows, strict=True))

    return map_texts(docs, id_col, text_col, FIELDS, measure)


_ENCODERS: dict[tuple, WordEncoder] = {}


def _encoder(path: str | None, leaf: int) -> WordEncoder:
    """The worker's encoder for a file, read once per process."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if (path, leaf) not in _ENCODERS:
        _ENCODERS[path, leaf] = WordEncoder(path, leaf)
    return _ENCODERS[path, leaf]
