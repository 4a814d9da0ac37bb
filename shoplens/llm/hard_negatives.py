"""Mining hard negatives: rows of another label that score almost as high.

Each anchor's best rows of its own label are its positives.  Its hard negatives
for a positive are the best rows of other labels whose score lies within a
window below the positive's.

Anchors are linked in a minimum spanning tree.  Along an edge, a row's score
can't change by more than the edge's length times the row's norm.  So the
scores at a parent anchor bound those at its children, and only rows whose
bounds overlap a window are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from shoplens.llm.work import saved

#: Average sizes of the blocks of anchors and of rows that meet in one task.
ANCHORS_AT_ONCE = 8192
ROWS_AT_ONCE = 8192
#: Rows of a block that are scored in one step.
_STEP = 1024
#: Up to this size, doubles hold every integer.
_EXACT = 2.0**53
#: Rows whose squared scaled norm is larger might have scores beyond 64 bits.
_LARGEST = 2.0**56


def _vectors(table: pa.Table, scale: int) -> np.ndarray:
    """The scaled integer vectors of a table as doubles, short ones filled with zeros."""
    column = table.column("embedding").combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    vectors = np.zeros((len(column), int(sizes.max(initial=0))))
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = np.floor(scale * flat)
    return vectors


def spanning_tree(vectors: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Each vector with its parent and their distance, parents first.

    The tree grows by the vector nearest to it; the first is its own parent.
    """
    far = np.full(len(vectors), np.inf)
    parents = np.zeros(len(vectors), np.int64)
    waiting = np.ones(len(vectors), bool)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    node = 0
    for _ in range(len(vectors)):
        yield node, int(parents[node]), float(np.linalg.norm(vectors[node] - vectors[parents[node]]))
        waiting[node] = False
        distances = squares + squares[node] - 2 * (vectors @ vectors[node])
        closer = waiting & (distances < far)
        far[closer], parents[closer] = distances[closer], node
        node = int(np.argmin(np.where(waiting, far, np.inf)))


class Best:
    """An anchor's best rows so far in each window of scores, ties by smaller id."""

    def __init__(self, lows: np.ndarray, caps: np.ndarray, keep: int):
        self.lows, self.caps, self.keep = lows, caps, keep
        #: What a row must score to count in each window.
        self.floors = lows.copy()
        self.ids = self.scores = np.zeros(0, np.int64)

    def picks(self) -> list[slice]:
        """The best rows of each window."""
        starts = np.searchsorted(-self.scores, -self.caps, "left")
        ends = np.searchsorted(-self.scores, -self.lows, "right")
        return [slice(a, max(a, min(b, a + self.keep))) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))
        self.ids, self.scores = ids[order], scores[order]
        kept = np.zeros(len(ids), bool)
        for k, pick in enumerate(self.picks()):
            kept[pick] = True
            if pick.stop - pick.start == self.keep:
                self.floors[k] = self.scores[pick.stop - 1]
        self.ids, self.scores = self.ids[kept], self.scores[kept]


def _score(ids, labels, vectors, anchors: list[tuple], same_label: bool) -> None:
    """Offer a few rows to all anchors of a tree, which come parents first."""
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
    bounds: list[tuple] = []
    for anchor_id, label, point, parent, distance, best in anchors:
        if bounds:
            # A little more than the exact bound, for rounding.
            change = distance * norms * (1 + 1e-9) + 1
            low, high = bounds[parent][0] - change, bounds[parent][1] + change
        else:
            low, high = np.full(len(ids), -np.inf), np.full(len(ids), np.inf)
        floor, cap = best.floors.min(), best.caps.max()
        near = np.flatnonzero((high >= floor) & (low <= cap))
        scores = (vectors[near] @ point).astype(np.int64)
        low[near] = high[near] = scores
        bounds.append((low, high))
        fits = ((labels[near] == label) == same_label) & (ids[near] != anchor_id) & (scores >= floor) & (scores <= cap)
        if fits.any():
            best.add(ids[near][fits], scores[fits])


def _windows(targets: list[int], shares: tuple[int, int] | None) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that count for each target, given in
    percent of it; without shares, every score counts."""
    values = np.array(targets, np.int64)
    if shares is None:
        return np.full(len(values), -(2**62)), np.full(len(values), 2**62)
    return -(-shares[0] * values // 100), shares[1] * values // 100


def _best_rows(rows: DataFrame, anchors: DataFrame, keep: int, scale: int, shares: tuple[int, int] | None) -> DataFrame:
    """The best rows for each of an anchor's ``targets``: those of its own label,
    or with ``shares``, those of other labels within the target's window.

    Blocks of rows meet blocks of anchors, each pair in one task.
    """
    same_label = shares is None

    def tree(block: pa.Table) -> pa.Table:
        nodes, parents, lengths = map(np.array, zip(*spanning_tree(_vectors(block, scale)), strict=True))
        turns = np.argsort(nodes)
        more = {"turn": np.arange(len(nodes)), "parent": turns[parents], "distance": lengths}
        block = block.take(pa.array(nodes))
        for name, values in more.items():
            block = block.append_column(name, pa.array(values))
        return block

    def search(block: pa.Table, points: pa.Table) -> pa.Table:
        points = points.sort_by("turn")
        vectors, centres = _vectors(block, scale), _vectors(points, scale)
        width = max(vectors.shape[1], centres.shape[1])
        vectors, centres = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors, centres))
        if max((np.square(v).sum(axis=1).max(initial=0) for v in (vectors, centres))) >= _EXACT:
            vectors, centres = (np.vectorize(int, otypes=[object])(v) for v in (vectors, centres))
        ids, labels = (block.column(name).to_numpy() for name in ("vec_id", "label"))
        targets = points.column("targets").to_pylist()
        best = [Best(*_windows(values, shares), keep) for values in targets]
        names = ("vec_id", "label", "parent", "distance")
        columns = [points.column(name).to_pylist() for name in names]
        anchors = list(zip(*columns[:2], centres, *columns[2:], best, strict=True))
        for start in range(0, len(ids), _STEP):
            part = slice(start, start + _STEP)
            _score(ids[part], labels[part], vectors[part], anchors, same_label)
        found = [
            (anchor_id, target, vec_id, score)
            for anchor_id, values, kept in zip(columns[0], targets, best, strict=True)
            for target, pick in zip(values, kept.picks(), strict=True)
            for vec_id, score in zip(kept.ids[pick].tolist(), kept.scores[pick].tolist(), strict=True)
        ]
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "target", "vec_id", "score"])

    if same_label:
        slices = rows.groupBy("label").agg(F.ceil(F.count("*") / ROWS_AT_ONCE).alias("slices"))
        blocks = anchors.groupBy("label").agg(F.ceil(F.count("*") / ANCHORS_AT_ONCE).alias("blocks"))
        sizes = saved(slices.join(blocks, "label"), "block-counts")
        rows, anchors = (df.join(sizes, "label").withColumn("part", F.col("label")) for df in (rows, anchors))
    else:
        sizes = {"part": 0, "slices": rows.count() // ROWS_AT_ONCE + 1, "blocks": anchors.count() // ANCHORS_AT_ONCE + 1}
        # Both sides must have keys of one type, or equal ones are dealt to different tasks.
        sizes = {name: F.lit(n).cast("long") for name, n in sizes.items()}
        rows, anchors = (df.withColumns(sizes) for df in (rows, anchors))
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    places = [StructField("turn", LongType()), StructField("parent", LongType()), StructField("distance", DoubleType())]
    schema = StructType([*anchors.schema, *places])
    anchors = saved(anchors.groupBy("part", "block").applyInArrow(tree, schema), "anchor-trees")
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices"))
    key = ("part", "block", "slice")
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).groupBy(*key)
    anchors = anchors.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).groupBy(*key)
    found = rows.cogroup(anchors).applyInArrow(search, "anchor_id long, target long, vec_id long, score long")
    first = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= keep)


def mine(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    shares: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """The hard negatives of every anchor and positive.

    ``rows`` needs ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` tells
    by these which rows are anchors.  Components count as whole numbers,
    ``floor(scale * x)``, and a score is an inner product.  The positives of an
    anchor are its best other rows of the same label; the negatives are the best
    rows of other labels that score between the two ``shares``, in percent of
    the positive's score.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without id, label or vector,
    with a null or non-finite component, or so large that scores might pass 64
    bits take no part.  Of rows that share an id, the one with the smallest label,
    then vector, counts.  Shorter vectors count as filled with zeros.  An empty
    table gives no rows, and so does a positive with a negative score.
    """
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (square * scale**2 < _LARGEST))
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    rows = saved(one.select("vec_id", "row.*"), "labelled-vectors")
    anchors = rows.where(is_anchor)
    pairs = _best_rows(rows, anchors.withColumn("targets", F.array(F.lit(0).cast("long"))), positives, scale, None)
    pairs = pairs.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = saved(pairs, "positives")
    targets = pairs.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
    anchors = anchors.join(targets.agg(F.collect_set("positive_score").alias("targets")), "vec_id")
    found = _best_rows(rows, saved(anchors, "anchors"), negatives, scale, shares)
    found = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score", "target": "positive_score"})
    return pairs.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
