"""Benchmark items that reappear in documents, found in a latent semantic space."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from basketry.llm.texts import bounded, id_and_text, id_type

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"[.!?。！？\n]+\s*")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def document_frequencies(docs: DataFrame, vocabulary: set[str]) -> tuple[int, dict[str, int]]:
    """Number of documents and, per word of ``vocabulary``, of those that hold it."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for part in bounded(batch):
                for text in part.column("text").to_pylist():
                    seen.update(shared.value.intersection(words_of(text)))
                    seen[""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()),
                                          pa.array(list(seen.values()), pa.int64())], ["word", "docs"])

    rows = docs.mapInArrow(run, "word string, docs bigint").groupBy("word").agg(F.sum("docs")).collect()
    found = dict(map(tuple, rows))
    return found.pop("", 0), found


def randomised_svd(passages: np.ndarray, rank: int, rounds: int = 1, seed: int = 42) -> np.ndarray:
    """Orthonormal directions (terms x rank) of the largest singular values of ``passages`` (rows x terms)."""
    basis = np.random.default_rng(seed).standard_normal((passages.shape[1], rank))
    for _ in range(rounds + 1):
        basis = passages.T @ (passages @ np.linalg.qr(basis)[0])
    return np.linalg.svd(basis, full_matrices=False)[0]


def latent_products(passages: DataFrame) -> DataFrame:
    """What a word of a text adds to its product with each passage of a latent space.

    ``passages`` has one sparse row each: ``space``, ``passage``, ``at`` (term numbers) and
    ``weight``.  Returns ``products`` per space and ``term``, in the order of the passages.
    A space has as many directions as passages, so none of them is lost, and
    is small enough for one task.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("passage")
        lists = [table.column(c).combine_chunks() for c in ("at", "weight")]
        terms, column = np.unique(lists[0].flatten().to_numpy(), return_inverse=True)
        rows = np.zeros((len(table), len(terms)))
        rows[np.repeat(np.arange(len(table)), lists[0].value_lengths().to_numpy()), column] = lists[1].flatten()
        directions = randomised_svd(rows, min(rows.shape))
        latent = rows @ directions
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        products = (directions @ latent.T).astype(np.float32)
        ends = pa.array(np.arange(0, products.size + 1, len(table)), pa.int32())
        return pa.table({"space": pa.array(np.full(len(terms), table.column("space")[0].as_py()), pa.int32()),
                         "term": pa.array(terms, pa.int32()),
                         "products": pa.ListArray.from_arrays(ends, pa.array(products.ravel()))})

    return passages.groupBy("space").applyInArrow(run, "space int, term int, products array<float>")


@dataclass
class Item:
    """A benchmark item: its id, words, and the words of its last sentence."""

    item_id: object
    words: list[str]
    answer: list[str]

    @classmethod
    def of(cls, item_id, text: str | None) -> Item:
        sentences = [s for s in map(words_of, SENTENCE_END.split(text or "")) if s]
        return cls(item_id, [w for s in sentences for w in s], sentences[-1] if len(sentences) > 1 else [])


@dataclass
class Space:
    """Passages that share a latent space, from number ``first`` on.

    ``products`` has a row for each term of theirs and one of zeros; ``row`` tells
    that of any term, and ``reach`` the largest product of it.
    """

    first: int
    row: np.ndarray
    products: np.ndarray
    reach: np.ndarray


def common_subsequence(masks: dict[str, int], size: int, words: list[str]) -> int:
    """Length of the longest common subsequence of ``words`` and the item ``masks`` was made of."""
    full = (1 << size) - 1
    row = full
    for word in words:
        if mask := masks.get(word):
            row = (row + (row & mask) | row & ~mask) & full
    return size - row.bit_count()


class PassageSearch:
    """Finds the passages of a text that lie near a benchmark item and compares them word by word."""

    def __init__(self, items: list[Item], idf: dict[str, float], window: int, near: float,
                 copied: float, rephrased: float):
        self.items, self.window, self.near = items, window, near
        self.copied, self.rephrased = copied, rephrased
        self.term = {word: k for k, word in enumerate(sorted(idf))}
        self.idf = np.array([idf[w] for w in sorted(idf)])
        self.unknown = float(self.idf.mean())
        self.masks = []
        for item in items:
            masks: dict[str, int] = {}
            for k, word in enumerate(item.words):
                masks[word] = masks.get(word, 0) | 1 << k
            self.masks.append(masks)
        self.passages = [(k, at) for k, item in enumerate(items)
                         for at in range(0, max(1, len(item.words) - window // 2), window // 2)]
        self.spaces: list[Space] = []

    def weights(self, words: list[str]) -> tuple[list[int], list[float]]:
        """Sparse TF-IDF row of a passage, of length 1."""
        counts = Counter(self.term[w] for w in words)
        at = sorted(counts)
        weight = np.array([counts[t] for t in at]) * self.idf[at]
        return at, (weight / np.linalg.norm(weight)).tolist()

    def place(self, spark: SparkSession, rank: int) -> None:
        """Put the items' passages into latent spaces of at most ``rank`` passages each."""
        rows = [(n // rank, n, *self.weights(self.items[k].words[at:at + self.window]))
                for n, (k, at) in enumerate(self.passages)]
        found = latent_products(spark.createDataFrame(
            rows, "space int, passage int, at array<int>, weight array<double>")).toArrow().sort_by("space")
        spaces = found.column("space").to_numpy()
        for space in range(rows[-1][0] + 1):
            start, end = np.searchsorted(spaces, [space, space + 1])
            part = found.slice(start, end - start)
            terms = part.column("term").to_numpy()
            products = part.column("products").combine_chunks().flatten().to_numpy().reshape(len(terms), -1)
            products = np.vstack([products * self.idf[terms, None], np.zeros(products.shape[1])]).astype(np.float32)
            row = np.full(len(self.idf) + 1, len(terms), np.int32)
            row[terms] = np.arange(len(terms))
            self.spaces.append(Space(space * rank, row, products, products.max(axis=1).clip(0)[row].astype(float)))

    def candidates(self, words: list[str]) -> dict[tuple[int, int], float]:
        """(item, window start) with its cosine, for windows of the text near an item's passage.

        A window's length counts its words outside the benchmark vocabulary too.  No
        passage can be near if the sum of the words' reach falls short of the
        wanted cosine, so most windows need two differences of running sums only.
        """
        step = self.window // 4
        terms = np.fromiter(map(self.term.get, words, repeat(-1)), np.int64, len(words))
        idf = np.append(self.idf, self.unknown)[terms]
        starts = np.arange(0, max(1, len(words) - self.window + step), step)
        ends = np.minimum(starts + self.window, len(words))
        sums = np.cumsum(np.r_[0.0, idf * idf])
        wanted = self.near * np.sqrt(sums[ends] - sums[starts])
        found: dict[tuple[int, int], float] = {}
        for space in self.spaces:
            sums = np.cumsum(np.r_[0.0, space.reach[terms]])
            for at in np.flatnonzero(sums[ends] - sums[starts] >= wanted * (1 - 1e-6)):
                start, end = int(starts[at]), int(ends[at])
                product = space.products[space.row[terms[start:end]]].sum(axis=0)
                if product.max() < wanted[at]:
                    continue
                counts = Counter(words[start:end])
                length = np.sqrt(sum((n * self.idf[self.term[w]] if w in self.term else n * self.unknown) ** 2
                                     for w, n in counts.items()))
                for passage in np.flatnonzero(product >= self.near * length):
                    key = self.passages[space.first + passage][0], start
                    found[key] = max(found.get(key, 0.0), float(product[passage] / length))
        return found

    def matches(self, text: str | None) -> list[tuple[object, float, float, bool]]:
        """(item id, cosine, share of the item in order, answer found) of the items the text holds."""
        words = words_of(text)
        best: dict[int, tuple[float, float, bool]] = {}
        for (k, start), cosine in self.candidates(words).items() if words else ():
            item = self.items[k]
            reach = len(item.words)
            near = words[max(0, start - reach):start + self.window + reach]
            share = common_subsequence(self.masks[k], len(item.words), near) / len(item.words)
            answer = bool(item.answer) and not Counter(item.answer) - Counter(near)
            if share >= self.copied or share >= self.rephrased and answer:
                best[k] = max(best.get(k, (0.0, 0.0, False)), (share, cosine, answer))
        return [(self.items[k].item_id, cosine, share, answer) for k, (share, cosine, answer) in best.items()]


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", window: int = 32, rank: int = 256,
                 near: float = 0.35, copied: float = 0.75, rephrased: float = 0.5,
                 block_items: int = 2000) -> DataFrame:
    """Pairs of a document and a benchmark item that its text copies or rephrases.

    Passages of ``window`` words get TF-IDF weights with the document frequencies
    of all ``docs``.  Those of the benchmark are placed in latent spaces of at most ``rank``
    passages each, so that every passage keeps its full cosine, whatever the size
    of the benchmark.  Where a document's passage has a cosine
    of ``near`` or more with one of an item, the longest common subsequence of the
    item and the text around it decides: the item counts as found if ``copied``
    of its words stand there in order, or ``rephrased`` of them and all words of its
    last sentence, the answer.

    Returns the two ids, ``cosine``, ``item_share`` and ``answer_found``.  The benchmark is
    compared in blocks of ``block_items``, each in one pass over all documents.  Null or empty
    texts on either side match nothing; a repeated row gives repeated pairs.
    """
    rows = id_and_text(docs, id_col, text_col)
    fields = (f"id {id_type(docs, id_col)}, item {id_type(benchmark, item_col)}, cosine double, "
              "item_share double, answer_found boolean")
    found = docs.sparkSession.createDataFrame([], fields)
    for items in _blocks(benchmark, item_col, item_text_col, block_items):
        found = found.union(_matches(rows, items, fields, window, rank, near, copied, rephrased))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> Iterator[list[Item]]:
    block: list[Item] = []
    for item_id, text in benchmark.select(item_col, text_col).dropDuplicates().toLocalIterator():
        if (item := Item.of(item_id, text)).words:
            block.append(item)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def _matches(rows: DataFrame, items: list[Item], fields: str, window: int, rank: int, near: float,
             copied: float, rephrased: float) -> DataFrame:
    spark = rows.sparkSession
    total, seen = document_frequencies(rows, {w for item in items for w in item.words})
    idf = {w: float(np.log((1 + total) / (1 + seen.get(w, 0))) + 0.1) for item in items for w in item.words}
    search = PassageSearch(items, idf, window, near, copied, rephrased)
    search.place(spark, rank)
    shared = spark.sparkContext.broadcast(search)
    item_type = to_arrow_type(StructType.fromDDL(fields)["item"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch):
                hits = [(row, *match) for row, text in enumerate(part.column("text").to_pylist())
                        for match in shared.value.matches(text)]
                row, item, cosine, share, answer = zip(*hits, strict=True) if hits else [[]] * 5
                kinds = pa.float64(), pa.float64(), pa.bool_()
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row, pa.int64())), pa.array(item, item_type),
                     *(pa.array(c, k) for c, k in zip((cosine, share, answer), kinds, strict=True))],
                    ["id", "item", "cosine", "item_share", "answer_found"])
    return rows.mapInArrow(run, fields)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item; rows without an id stay."""
    found = contaminated(docs, benchmark, id_col, text_col).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)
