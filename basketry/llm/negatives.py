"""Hard negatives for contrastive training, by bounds along a spanning tree of the anchors.

Scores of one anchor bound those of an anchor close to it: they differ by the
distance between the two times the candidate's length at most.  So only the
candidates whose bounds reach into the wanted window are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.texts import id_type
from basketry.session import checkpointed

#: Vectors of this length give products that doubles hold exactly.
LONGEST = 2.0 ** 26


def _matrix(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; shorter vectors are filled with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(
        scale * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
    if out.size and np.linalg.norm(out, axis=1).max() >= LONGEST:
        raise ValueError(f"vectors longer than {LONGEST / scale:.0f} have no exact scores; lower the scale")
    return out


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent (-1 for the first) and distance to it for every point of a shortest spanning tree."""
    n = len(points)
    parent, edge = np.full(n, -1), np.full(n, np.inf)
    squares, open_ = (points * points).sum(axis=1), np.ones(n, bool)
    now = 0
    for _ in range(n - 1):
        open_[now] = False
        away = np.sqrt(np.maximum(squares + squares[now] - 2 * points @ points[now], 0))
        closer = open_ & (away < edge)
        parent[closer], edge[closer] = now, away[closer]
        now = int(np.where(open_, edge, np.inf).argmin())
    return parent, np.where(parent < 0, 0, edge)


def _walk(parent: np.ndarray) -> Iterator[tuple[int, bool]]:
    """Every point after its parent, with whether it is the last to need the parent's bounds.

    The largest branch of a point comes last, so few bounds are held at a time.
    """
    children: list[list[int]] = [[] for _ in parent]
    for child, above in enumerate(parent):
        if above >= 0:
            children[above].append(child)
    order = [0]
    for point in order:
        order.extend(children[point])
    size = np.ones(len(parent), int)
    for point in order[:0:-1]:
        size[parent[point]] += size[point]
    stack = [(0, True)]
    while stack:
        point, last = stack.pop()
        yield point, last
        branches = sorted(children[point], key=lambda c: -size[c])
        stack += [(c, k == 0) for k, c in enumerate(branches)]


def scores_in_reach(anchors: np.ndarray, others: np.ndarray,
                    wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple]:
    """Per anchor its number, the rows of ``others`` that it needs, and their exact scores.

    ``wanted`` gets an anchor's number with the lowest and highest score that each row
    can have, and names the rows whose scores matter.
    """
    width = min(anchors.shape[1], others.shape[1])
    parent, edge = spanning_tree(anchors)
    others, lengths = others[:, :width], np.linalg.norm(others, axis=1)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor, last in _walk(parent):
        above = parent[anchor]
        if above < 0:
            low = high = others @ anchors[anchor, :width]
        else:
            reach = np.ceil(edge[anchor] * lengths) + 1  # one more for what doubles round off
            low, high = bounds.pop(above) if last else bounds[above]
            low, high = low - reach, high + reach
        rows = wanted(anchor, low, high)
        exact = others[rows] @ anchors[anchor, :width]
        if above >= 0:
            low[rows] = high[rows] = exact
        bounds[anchor] = low, high
        yield anchor, rows, exact


def _best(ids: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Places of ``rows`` by falling score, then by id."""
    return np.lexsort((ids[rows], -scores))


def _near_rows(anchors: pa.Table, others: pa.Table, top: int, scale: int) -> list[tuple]:
    """The ``top`` rows of each anchor's own label that score highest."""
    own, ids = anchors["id"].to_pylist(), others["id"].to_numpy()
    labels, label = others["label"].to_numpy(), anchors["label"].to_pylist()
    same = {one: np.flatnonzero(labels == one) for one in set(label)}

    def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        rows = same[label[anchor]]
        rows = rows[ids[rows] != own[anchor]]
        least = np.partition(low[rows], -top)[-top] if len(rows) > top else -np.inf
        return rows[high[rows] >= least]

    out = []
    for anchor, rows, scores in scores_in_reach(_matrix(anchors["vector"], scale), _matrix(others["vector"], scale),
                                                wanted):
        for k in _best(ids, rows, scores)[:top]:
            out.append((own[anchor], ids[rows[k]], int(scores[k])))
    return out


def _window_rows(anchors: pa.Table, others: pa.Table, top: int, scale: int, percent: tuple[int, int]) -> list[tuple]:
    """For each positive of an anchor the ``top`` rows of other labels within the window of its score."""
    own, ids = anchors["id"].to_pylist(), others["id"].to_numpy()
    labels, label = others["label"].to_numpy(), anchors["label"].to_pylist()
    positives = [[(p["id"], p["score"], -(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100)
                  for p in found if percent[0] * p["score"] <= percent[1] * p["score"]]
                 for found in anchors["positives"].to_pylist()]
    differ = {one: labels != one for one in set(label)}

    def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        least = min((p[2] for p in positives[anchor]), default=np.inf)
        most = max((p[3] for p in positives[anchor]), default=-np.inf)
        return np.flatnonzero(differ[label[anchor]] & (high >= least) & (low <= most))

    out = []
    for anchor, rows, scores in scores_in_reach(_matrix(anchors["vector"], scale), _matrix(others["vector"], scale),
                                                wanted):
        order = _best(ids, rows, scores)
        falling = -scores[order]
        for positive, score, least, most in positives[anchor]:
            start = int(np.searchsorted(falling, -most))
            for k in order[start:start + top]:
                if scores[k] >= least:
                    out.append((own[anchor], positive, score, ids[rows[k]], int(scores[k])))
    return out


def _first(rows: DataFrame, group: list[str], score: str, number: str, top: int) -> DataFrame:
    """The ``top`` rows of each group by falling score, then by id, numbered from 1."""
    best = Window.partitionBy(*group).orderBy(F.desc(score), number)
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 5, scale: int = 256,
                   window_percent: tuple[int, int] = (80, 100), anchor_rows: int = 4096,
                   other_rows: int = 16_384) -> DataFrame:
    """Rows of other labels that score almost as high as an anchor's own positives.

    ``anchors`` tells which rows are anchors.  A score is the inner product of two vectors
    whose components were multiplied by ``scale`` and rounded down.  An anchor's positives
    are the ``positives`` rows of its label that score highest; for each, the result has the
    ``negatives`` highest rows of other labels whose score lies within ``window_percent`` of the
    positive's.  Ties go to the smaller id.

    Anchors and rows are dealt to groups of about ``anchor_rows`` and ``other_rows``; a task
    compares one group of each.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows without an id or a label, and vectors that are null or have a null
    or non-finite component, take no part.  Rows that are equal throughout count once, and an
    anchor id has one anchor; shorter vectors count as filled up with zeros.
    """
    kind = id_type(vectors, id_col)
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = checkpointed(
        vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"),
                       F.coalesce(anchors, F.lit(False)).alias("anchor"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound).distinct())
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    parts, groups = -(-n_rows // other_rows) or 1, -(-n_anchors // anchor_rows) or 1

    def dealt(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id", "vector"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    others = rows.select("id", "label", "vector", dealt(parts, 1).alias("part"), every(groups).alias("group"))
    chosen = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "id", "row.label", "row.vector")

    def compared(anchors: DataFrame, find: Callable[[pa.Table, pa.Table], list[tuple]], schema: str) -> DataFrame:
        names = [f.split()[0] for f in schema.split(", ")]

        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            found = find(left, right) if len(left) and len(right) else []
            columns = list(zip(*found, strict=True)) or [[] for _ in names]
            return pa.table([pa.array(c, left["id"].type if n.endswith("id") else pa.int64())
                             for n, c in zip(names, columns, strict=True)], names)

        left = anchors.select("*", dealt(groups, 2).alias("group"), every(parts).alias("part"))
        return left.groupBy("group", "part").cogroup(others.groupBy("group", "part")).applyInArrow(run, schema)

    near = compared(chosen, lambda a, b: _near_rows(a, b, positives, scale),
                    f"anchor_id {kind}, positive_id {kind}, positive_score bigint")
    best = _first(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score")))
        .alias("positives"))
    ready = checkpointed(chosen.join(best, chosen["id"] == best["anchor_id"]).drop("anchor_id"))
    found = compared(ready, lambda a, b: _window_rows(a, b, negatives, scale, window_percent),
                     f"anchor_id {kind}, positive_id {kind}, positive_score bigint, negative_id {kind}, "
                     "negative_score bigint")
    return _first(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id",
                  negatives).select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                                    "negative_id", "positive_score", "negative_score")
