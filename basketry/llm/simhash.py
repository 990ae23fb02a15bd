"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.llm.texts import map_texts
from basketry.session import checkpointed

SEED = 42
BITS = 64
SMALL_GROUP = 8


def fingerprint_texts(texts: list, shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text, as signed integers; 0 for a text without words."""
    prints = np.zeros(len(texts), np.uint64)
    weights = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
    for row, text in enumerate(texts):
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.r_[0, ends[:-1]][:max(1, len(words) - shingle + 1)]
        stops = ends[min(shingle, len(words)) - 1:] - 1
        pieces = map(joined.__getitem__, map(slice, starts.tolist(), stops.tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(starts))
        set_bits = np.zeros(BITS, np.int64)
        for at in range(0, len(hashes), 255):  # so many that a byte holds each count
            bits = np.unpackbits(hashes[at:at + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            set_bits += np.add.reduce(bits, axis=0, dtype=np.uint8)
        prints[row] = weights[2 * set_bits > len(hashes)].sum(dtype=np.uint64)
    return prints.view(np.int64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """(id, ``fingerprint`` as a signed long) of each whole text.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    Every shingle of ``shingle`` words counts as often as it occurs; a shorter text
    is one shingle.  Null and empty texts have fingerprint 0.
    """
    return map_texts(docs, id_col, text_col, "fingerprint bigint",
                     lambda texts: [fingerprint_texts(texts, shingle)])


def links_in_tiles(prints: np.ndarray, radius: int, tile: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of ``prints`` within ``radius`` of one another, as few as it takes.

    Every tile of fingerprints, in order of their population counts, is compared
    with those after it by exclusive-or and bit count; tiles whose population
    counts differ by more than ``radius`` can't hold a link and are skipped.
    """
    counts = np.bitwise_count(prints)
    order = np.argsort(counts, kind="stable")
    prints, counts = prints[order], counts[order].astype(np.int64)
    label = np.arange(len(prints))
    for i in range(0, len(prints), tile):
        rows = prints[i:i + tile, None]
        for j in range(i, len(prints), tile):
            if counts[j] - counts[min(i + tile, len(prints)) - 1] > radius:
                break
            near = np.bitwise_count(rows ^ prints[None, j:j + tile]) <= radius
            near &= label[i:i + tile, None] != label[None, j:j + tile]
            for row in np.flatnonzero(near.any(axis=1)):
                met = np.unique(np.append(label[j:j + tile][near[row]], label[i + row]))
                if len(met) > 1:
                    label[np.isin(label, met)] = met[0]
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return prints[label[linked]], prints[linked]


def _links(tiles: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each tile; ``tiles`` is sorted."""
    starts = np.flatnonzero(np.r_[True, tiles[1:] != tiles[:-1]])
    sizes = np.diff(np.append(starts, len(tiles)))
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    left, right = [], []
    key, values = tiles[small], prints[small]
    for step in range(1, SMALL_GROUP):
        near = (key[step:] == key[:-step]) & (np.bitwise_count(values[step:] ^ values[:-step]) <= radius)
        left.append(values[:-step][near])
        right.append(values[step:][near])
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        a, b = links_in_tiles(prints[start:start + size], radius)
        left.append(a)
        right.append(b)
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, radius: int = 2, tile_rows: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Two such values agree in at least one of ``radius`` + 1 parts of their bits, so
    only values that share a part are compared.  A part shared by more than
    ``tile_rows`` values is cut into tiles by population count, and further by
    hash where needed; tile pairs beyond the radius are left out.  Each
    task compares a few tiles and returns at most one link per value and tile pair.
    """
    edges = [BITS * k // (radius + 1) for k in range(radius + 2)]
    parts = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << b - a) - 1))
             for a, b in zip(edges, edges[1:])] if radius else [F.col("fingerprint")]
    split = (prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"),
                           F.posexplode(F.array(*parts)).alias("part", "bits")))
    sizes = (split.groupBy("part", "bits", "ones").count().groupBy("part", "bits")
             .agg(F.sum("count").alias("values"), F.max("count").alias("most")).where("values > 1"))
    cuts = F.ceil(F.col("most") / tile_rows)
    own = F.struct("ones", F.pmod(F.xxhash64("fingerprint"), cuts).alias("cut"))
    others = F.flatten(F.transform(
        F.sequence(F.col("ones") - radius, F.col("ones") + radius),
        lambda ones: F.transform(F.sequence(F.lit(0).cast("long"), cuts - 1),
                                 lambda cut: F.struct(ones.alias("ones"), cut.alias("cut")))))
    pairs = F.when(F.col("values") <= tile_rows, F.array(F.xxhash64("part", "bits"))).otherwise(
        F.transform(others, lambda other: F.xxhash64("part", "bits", F.least(own, other),
                                                     F.greatest(own, other))))
    tiles = (split.join(sizes, ["part", "bits"]).select("fingerprint", F.explode(pairs).alias("tile"))
             .repartition("tile").sortWithinPartitions("tile"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            tile = np.append(held[0], batch.column("tile").to_numpy())
            value = np.append(held[1], batch.column("fingerprint").to_numpy().view(np.uint64))
            last = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            yield as_batch(tile[:last], value[:last])
            held = tile[last:], value[last:]
        yield as_batch(*held)

    def as_batch(tile: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        a, b = _links(tile, value, radius) if len(tile) else (value, value)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return tiles.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 2) -> DataFrame:
    """Per document its ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link when their fingerprints differ in ``radius`` bits at most; a
    component holds all that links connect, and its id is the smallest document
    id in it.  Equal fingerprints are compared once, whatever number of
    documents has them.

    One row per input row, repeated ids included.  Null and empty texts have
    fingerprint zero and link like any other.  Null ids are never a component's
    id unless it has no other.
    """
    prints = checkpointed(fingerprints(docs.withColumnRenamed(id_col, "own id"), "own id", text_col, shingle))
    first = prints.groupBy("fingerprint").agg(F.min("own id").alias("first"))
    roots = connected_components(near_links(first.select("fingerprint"), radius))
    linked = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first").alias("smallest"))
    linked = linked.join(smallest, "root").select("fingerprint", "smallest")
    # written first, so that Spark can split the join where one fingerprint is very common
    component = checkpointed(first.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id")))
    return prints.join(component, "fingerprint").select(
        F.col("own id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     radius: int = 2) -> DataFrame:
    """``docs`` with one row of each component of :func:`near_duplicates`, that of the smallest id.

    All columns stay.  Of rows that repeat an id, one stays at most, told by a hash of its text.  Rows
    without an id stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, radius)
    told = groups.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.bool_or(F.col(id_col) == F.col("component_id")).alias("stays"), F.count("*").alias("rows"))
    settled = checkpointed(told.where("not stays or rows > 1"))
    single = docs.join(settled.select(id_col), id_col, "left_anti").select(docs.columns)
    if settled.where("stays").isEmpty():
        return single
    repeated = docs.join(settled.where("stays").select(id_col), id_col, "left_semi").select(docs.columns)
    place = F.row_number().over(Window.partitionBy(id_col).orderBy(F.xxhash64(text_col), text_col))
    return single.union(repeated.select("*", place.alias("place among equal ids")).where(
        "`place among equal ids` = 1").select(docs.columns))
