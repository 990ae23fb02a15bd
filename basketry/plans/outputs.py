"""Derived tables that are visible only once completely written.

A table ``<base>/<name>`` holds one folder per write, ``run-<id>``, and a
commit marker ``_committed/run-<id>`` holding the row count, written after
Spark's own job commit.  Readers take the newest committed run, so a write
stopped half-way is never seen, and nothing is deleted: an older run stays
until the owner of the folder expires it.

Tables that belong together are written in one run: a folder ``<base>/run-<id>``
of such tables, seen by readers once ``<base>/_committed/run-<id>`` exists.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MOST_PARTS = 16


def new_run_id() -> str:
    """Sortable by time, unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def committed_runs(spark: SparkSession, base: str, name: str) -> list[str]:
    """The committed writes of a table, oldest first."""
    return _names(spark, f"{base}/{name}/_committed")


def latest_committed(spark: SparkSession, base: str, name: str) -> tuple[str, int] | None:
    """(data path, rows) of the newest committed write of a table, if any."""
    runs = committed_runs(spark, base, name)
    if not runs:
        return None
    rows = int(read_text(spark, f"{base}/{name}/_committed/{runs[-1]}").split("\n")[0])
    return f"{base}/{name}/{runs[-1]}", rows


def write_committed(df: DataFrame, base: str, name: str, run_id: str | None = None,
                    sort_by: list[str] | None = None, replaced: list[str] = ()) -> tuple[str, int]:
    """Write ``df`` as a new run of table ``name`` and commit it; returns (path, rows).

    Of a table in parts, the run can take the place of others, from the moment of its commit.
    """
    spark = df.sparkSession
    run = f"run-{run_id or new_run_id()}"
    path = f"{base}/{name}/{run}"
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.parquet(path)
    rows = spark.read.parquet(path).count()
    write_text(spark, f"{base}/{name}/_committed/{run}", "\n".join([str(rows), *replaced]))
    return path, rows


def read_committed(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    found = latest_committed(spark, base, name)
    return spark.read.parquet(found[0]) if found else None


def live_parts(spark: SparkSession, base: str, name: str) -> list[str]:
    """The committed writes of a table in parts that no other has taken the place of."""
    runs = committed_runs(spark, base, name)
    gone = {part for run in runs if _level(run)
            for part in read_text(spark, f"{base}/{name}/_committed/{run}").split("\n")[1:]}
    return [run for run in runs if run not in gone]


def read_all_committed(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The rows of a table that is written in parts."""
    runs = live_parts(spark, base, name)
    return spark.read.parquet(*[f"{base}/{name}/{run}" for run in runs]) if runs else None


def _level(run: str) -> int:
    """How often the rows of a part have been merged."""
    return int(run.split("-")[1].removeprefix("level")) if run.startswith("run-level") else 0


def merge_parts(spark: SparkSession, base: str, name: str, merged: Callable[[DataFrame], DataFrame],
                most: int = MOST_PARTS) -> None:
    """Merge parts of equal level into one of the next, wherever there are ``most`` of them.

    So readers open few parts, and a row is written again only a few times, however many parts come in.
    """
    live = live_parts(spark, base, name)
    for level in range(max(map(_level, live), default=0) + 1):
        parts = [run for run in live if _level(run) == level]
        if len(parts) >= most:
            rows = merged(spark.read.parquet(*[f"{base}/{name}/{run}" for run in parts]))
            run = f"level{level + 1}-{new_run_id()}"
            write_committed(rows, base, name, run, replaced=parts)
            live.append(f"run-{run}")


def open_run(spark: SparkSession, base: str, fresh: bool = False) -> tuple[str, bool]:
    """The folder of the newest run below ``base`` and whether it is committed.

    A new run is started where there is none, or if ``fresh``; a run that was stopped
    is returned as it is, for its missing tables to be added.
    """
    runs = [] if fresh else [name for name in _names(spark, base) if name.startswith("run-")]
    run = runs[-1] if runs else f"run-{new_run_id()}"
    fs, p = _fs(spark, f"{base}/{run}")
    fs.mkdirs(p)
    return f"{base}/{run}", run in _names(spark, f"{base}/_committed")


def commit_run(spark: SparkSession, run: str) -> None:
    """Show the tables of a run to readers, all at once."""
    base, _, name = run.rpartition("/")
    write_text(spark, f"{base}/_committed/{name}", "")


def latest_run(spark: SparkSession, base: str) -> str | None:
    """The folder of the newest committed run, or None before the first."""
    runs = _names(spark, f"{base}/_committed")
    return f"{base}/{runs[-1]}" if runs else None


def read_latest_run(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """A table of the newest committed run, or None before the first."""
    run = latest_run(spark, base)
    return read_committed(spark, run, name) if run else None
