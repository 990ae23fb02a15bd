"""Language identification with a string kernel on letter n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.texts import bounded, id_and_text, map_texts
from basketry.session import checkpointed

LONGEST = 3
CODE_BITS = 22
UNKNOWN = "und"
#: Drawn ids are sent to every task up to this number, so that the texts stay where they are.
MOST_BROADCAST = 100_000
_LETTER = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_codes(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, code) of the n-grams of 1 to 3 letters of all texts, and which texts have a letter.

    Letters are lower-cased and everything else reads as a space.  A code is a
    22-bit hash of the n-gram.
    """
    lowered = [(t or "").lower() for t in texts]
    sizes = np.array([len(t) + LONGEST for t in lowered], np.int64)
    gap = " " * LONGEST
    chars = np.frombuffer((gap.join(lowered) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _LETTER[chars]
    chars = np.where(letter, chars, np.uint32(32))
    row = np.repeat(np.arange(len(texts), dtype=np.int64), sizes)
    lettered = np.bincount(row[letter], minlength=len(texts)) > 0
    inside = np.ones(len(chars), bool)
    for back in range(1, LONGEST + 1):
        inside[np.cumsum(sizes) - back] = False
    rows, codes, mixed = [], [], np.zeros(len(chars), np.uint32)
    for n in range(LONGEST):
        mixed = (mixed[:len(chars) - n] ^ chars[n:]) * np.uint32(0x9E3779B1) + np.uint32(n)
        mixed ^= mixed >> np.uint32(15)
        use = inside[:len(mixed)]
        rows.append(row[:len(mixed)][use])
        codes.append((mixed * np.uint32(0x85EBCA6B) >> np.uint32(32 - CODE_BITS))[use])
    return np.concatenate(rows), np.concatenate(codes), lettered


@dataclass
class LanguageModel:
    """Ridge regression on Nyström features, folded into one weight per n-gram and language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def score(self, texts: list, block: int = 256) -> tuple[list, np.ndarray]:
        """(language, score from 0 to 1) per text; ``und`` and 0 for a text without letters."""
        column = np.full(1 << CODE_BITS, -1, np.int32)
        column[self.codes] = np.arange(len(self.codes))
        names, scores = [], []
        for at in range(0, len(texts), block):
            part = texts[at:at + block]
            row, code, lettered = ngram_codes(part)
            present = presence(row, column[code], len(part), len(self.codes))
            outputs = present @ self.weights / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
            best = outputs.argmax(axis=1)
            names += [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
            scores.append(np.where(lettered, np.clip(outputs.max(axis=1), 0, 1), 0))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def presence(row: np.ndarray, column: np.ndarray, rows: int, columns: int) -> np.ndarray:
    """The 0/1 matrix of which n-grams each text holds; column -1 is none of them."""
    matrix = np.zeros((rows, columns), np.float32)
    known = column >= 0
    matrix[row[known], column[known]] = 1
    return matrix


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "lang", per_language: int = 250, landmarks: int = 50,
                         ridge: float = 1e-3, seed: int = 42) -> LanguageModel | None:
    """Fit on ``labelled``; rows with a null id, text or label are left out.

    ``per_language`` texts of each language, drawn by a hash of the id, are the
    training rows and the first ``landmarks`` of them the landmarks.  The kernel
    of two texts is the number of n-grams both hold over the geometric mean of
    the numbers each holds, counting n-grams found in a landmark.  One ridge
    regression per language separates it from the rest.  Whole texts are read,
    by the executors; the driver gets their distinct n-grams.  None if no row
    is left.
    """
    keys = labelled.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"),
                           F.col(text_col).isNotNull().alias("filled")).where("filled").dropna()
    draw = Window.partitionBy("label").orderBy(F.xxhash64(F.lit(seed), "id"), "id")
    drawn = checkpointed(keys.withColumn("place", F.row_number().over(draw))
                         .where(F.col("place") <= per_language).select("id", "label", "place"))
    if drawn.count() <= MOST_BROADCAST:
        drawn = F.broadcast(drawn)
    texts = id_and_text(labelled, id_col, text_col).dropna().join(drawn, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch):
                row, code, _ = ngram_codes(part.column("text").to_pylist())
                sets = [np.unique(code[row == r]).astype(np.int32) for r in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), part.column("place"), pa.array(sets, pa.list_(pa.int32()))],
                    ["label", "place", "codes"])

    rows = texts.mapInArrow(run, "label string, place int, codes array<int>").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["label", "place"], ignore_index=True)
    base = rows[rows["place"] <= landmarks]
    codes = np.unique(np.concatenate(base["codes"].to_list()))
    column = np.full(1 << CODE_BITS, -1, np.int32)
    column[codes] = np.arange(len(codes))

    def normed(sets) -> np.ndarray:
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        matrix = presence(row, column[np.concatenate(sets)], len(sets), len(codes))
        return matrix / np.sqrt(np.maximum(matrix.sum(axis=1, keepdims=True), 1))

    marks = normed(base["codes"].to_list())
    languages = sorted(rows["label"].unique())
    gram, target = 0.0, 0.0
    for at in range(0, len(rows), 200):
        part = rows.iloc[at:at + 200]
        kernel = (normed(part["codes"].to_list()) @ marks.T).astype(np.float64)
        wanted = (part["label"].to_numpy()[:, None] == np.array(languages)).astype(np.float64)
        gram, target = gram + kernel.T @ kernel, target + kernel.T @ wanted
    between = (marks @ marks.T).astype(np.float64)
    solved = np.linalg.lstsq(gram + ridge * len(rows) * between, target, rcond=1e-10)[0]
    return LanguageModel(languages, codes, (marks.T @ solved).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every whole text.

    One row per input row.  Texts that are null or have no letter are ``und``
    with score 0, and so is every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(texts: list) -> tuple:
        if shared.value is None:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        names, scores = shared.value.score(texts)
        return names, scores.astype(np.float64)

    return map_texts(docs, id_col, text_col, "lang_pred string, score double", measure)
