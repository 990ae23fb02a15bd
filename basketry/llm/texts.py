"""Helpers shared by the text operators: column selection and bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2_000_000


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, as ``id`` and ``text``.

    Everything else stays out of the scan and of any shuffle, and other
    columns of the input can't clash with the operator's own names.
    """
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def id_type(docs: DataFrame, id_col: str) -> str:
    return docs.schema[id_col].dataType.simpleString()


def bounded(batch: pa.RecordBatch, text_col: str = "text",
            max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``max_bytes`` of text each, or of one row.

    Memory in a task then follows the longest single text, not the number of
    rows Spark happens to put into a batch.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start, before = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        before, start = int(ends[stop - 1]), stop


def map_texts(docs: DataFrame, id_col: str, text_col: str, fields: str,
              measure: Callable[[list], Iterable]) -> DataFrame:
    """One output row per document: its id, then ``fields`` as ``measure(texts)`` gives them.

    ``measure`` gets the texts of a slice (None for a null text) and returns
    one list or array per field, in the order of ``fields``.
    """
    schema = f"id {id_type(docs, id_col)}, {fields}"
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch):
                columns = measure(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array(c) for c in columns)], names=names)

    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)
