"""Embedding vectors that point the same way, in groups.

Vectors of one label are split into shards, and each shard gets a hierarchical
navigable small-world graph.  Every vector is searched in every shard of its
label with a beam that widens until an audit against exact results passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.work import saved

LEAST_COSINE = 0.98
SHARD_VECTORS, SHARD_BYTES = 8192, 1 << 26
#: Links of a node, and how many times smaller each layer is than the one below.
DEGREE, LAYER_RATIO = 24, 16
BEAM, BUILD_BEAM = 32, 48
#: The share of their nearest neighbours, and of their links, that a search of so
#: many audited vectors must find.
AUDIT_RECALL, AUDITED, AUDIT_NEIGHBOURS = 0.99, 128, 8
_QUERIES = 128
_STEP = 8


def _similarity(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Of each row of ``ids`` with its query; -2 where an id is missing (-1)."""
    result = np.full(ids.shape, -2, np.float32)
    row, column = np.nonzero(ids >= 0)
    result[row, column] = np.einsum("nd,nd->n", vectors[ids[row, column]], queries[row])
    return result


def _top(values: np.ndarray, count: int) -> np.ndarray:
    """Positions of the largest values of each row."""
    if values.shape[1] <= count:
        return np.broadcast_to(np.arange(values.shape[1]), values.shape)
    return np.argpartition(-values, count - 1, axis=1)[:, :count]


def _distinct(ids: np.ndarray) -> np.ndarray:
    """Sort the ids of each row; repeats become -1."""
    ids = np.sort(ids, axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    return ids


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, seeds: np.ndarray, width: int) -> np.ndarray:
    """Beam search in one layer: for each query the ``width`` nearest nodes found."""
    seen = np.zeros((len(queries), len(links) + 1), bool)
    seen[:, -1] = True
    every = np.arange(len(queries))[:, None]
    seen[every, seeds] = True
    scores = _similarity(vectors, seeds, queries)
    best = _top(scores, width)
    fill = (0, 0), (0, width - best.shape[1])
    ids = np.pad(np.take_along_axis(seeds, best, 1), fill, constant_values=-1)
    scores = np.pad(np.take_along_axis(scores, best, 1), fill, constant_values=-2)
    fresh = ids >= 0
    while True:
        active = np.flatnonzero(fresh.any(axis=1))
        if not len(active):
            return ids
        row = active[:, None]
        pick = _top(np.where(fresh[active], scores[active], -3), _STEP)
        chosen = np.where(fresh[row, pick], ids[row, pick], -1)
        fresh[row, pick] = False
        near = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), -1)
        near = _distinct(near)
        near[seen[row, near]] = -1
        seen[row, near] = True
        merged = np.concatenate([ids[active], near], axis=1)
        closeness = np.concatenate([scores[active], _similarity(vectors, near, queries[active])], axis=1)
        unseen = np.concatenate([fresh[active], near >= 0], axis=1)
        keep = _top(closeness, width)
        ids[active] = np.take_along_axis(merged, keep, 1)
        scores[active] = np.take_along_axis(closeness, keep, 1)
        fresh[active] = np.take_along_axis(unseen, keep, 1)


def _choose(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The links of each node: near candidates that no nearer link stands for,
    then the nearest of the others."""
    candidates = _distinct(np.where(candidates == nodes[:, None], -1, candidates))
    closeness = _similarity(vectors, candidates, vectors[nodes])
    order = np.argsort(-closeness, axis=1, kind="stable")[:, : 2 * DEGREE]
    candidates, closeness = np.take_along_axis(candidates, order, 1), np.take_along_axis(closeness, order, 1)
    found = vectors[candidates]
    between = found @ found.transpose(0, 2, 1)
    apart = np.zeros(candidates.shape, bool)
    for k in range(candidates.shape[1]):
        apart[:, k] = ~(apart & (between[:, k] > closeness[:, k, None])).any(axis=1)
    order = np.argsort(-(closeness + 4 * (apart & (candidates >= 0))), axis=1, kind="stable")[:, :DEGREE]
    chosen = np.take_along_axis(candidates, order, 1)
    return np.pad(chosen, ((0, 0), (0, DEGREE - chosen.shape[1])), constant_values=-1)


class Graph(NamedTuple):
    """Unit vectors and each layer's links, the smallest layer first.  A layer has
    the first nodes; the last layer has all."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def find(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Nodes near each query; -1 fills short rows."""
        top = np.arange(min(len(self.layers[0]), 2 * LAYER_RATIO))
        found = np.tile(top, (len(queries), 1))
        for k, links in enumerate(self.layers, 1 - len(self.layers)):
            found = _walk(self.vectors, links, queries, found, max(_STEP, width // LAYER_RATIO**-k))
        return found


def build(vectors: np.ndarray) -> Graph:
    """Insert the vectors layer by layer, in blocks that search what is there."""
    sizes = [len(vectors)]
    while sizes[0] > 2 * LAYER_RATIO:
        sizes.insert(0, -(-sizes[0] // LAYER_RATIO))
    graph = Graph(vectors, [])
    done = 0
    for size in sizes:
        links = np.full((size, DEGREE), -1, np.int32)
        start = max(done, min(size, 2 * LAYER_RATIO))
        first = np.arange(start)
        closeness = vectors[:start] @ vectors[:start].T
        links[:start] = _choose(vectors, first, _top(closeness, 2 * DEGREE).astype(np.int32))
        at = start
        while at < size:
            new = np.arange(at, min(size, at + min(_QUERIES, at)))
            found = Graph(vectors, [*graph.layers, links[:at]]).find(vectors[new], BUILD_BEAM)
            mates = new[_top(vectors[new] @ vectors[new].T, DEGREE)].astype(np.int32)
            links[new] = _choose(vectors, new, np.concatenate([found, mates], axis=1))
            _link_back(vectors, links, new)
            at += len(new)
        graph.layers.append(links)
        done = size
    return graph


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Offer each new node to the nodes that it links to."""
    source, target = np.repeat(new, DEGREE), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((-np.einsum("nd,nd->n", vectors[source], vectors[target]), target))
    source, target = source[order], target[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    offered = np.full((len(nodes), min(2 * DEGREE, counts.max(initial=1))), -1, np.int32)
    near = place < offered.shape[1]
    offered[np.repeat(np.arange(len(nodes)), counts)[near], place[near]] = source[near]
    for at in range(0, len(nodes), _QUERIES):
        some = nodes[at : at + _QUERIES]
        links[some] = _choose(vectors, some, np.concatenate([links[some], offered[at : at + _QUERIES]], axis=1))


def _spread(small: Graph, queries: np.ndarray, found: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Widen the beam to all nodes of at least that similarity that a path of such
    nodes joins to the found ones; positions of queries and nodes."""
    links, size = small.layers[-1], len(small.vectors)
    row, column = np.nonzero(found >= 0)
    node = found[row, column].astype(np.int64)
    reached = np.zeros((len(queries), size), bool)
    rows, nodes = [], []
    while len(node):
        reached[row, node] = True
        linked = np.einsum("nd,nd->n", small.vectors[node], queries[row]) >= least
        row, node = row[linked], node[linked]
        rows.append(row)
        nodes.append(node)
        row, node = np.repeat(row, DEGREE), links[node].ravel()
        new = (node >= 0) & ~reached[row, node]
        row, node = np.divmod(np.unique(row[new] * size + node[new]), size)
    return np.concatenate([row, *rows]), np.concatenate([node, *nodes])


def links_between(queries: np.ndarray, graph: Graph, own: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a query and a node of the graph, block by block, whose cosine is
    high enough.  Both hold unit vectors in double precision; ``own`` says that the
    queries are the graph's vectors."""
    narrow, least = queries.astype(np.float32), np.float32(LEAST_COSINE - 1e-5)
    small = graph._replace(vectors=graph.vectors.astype(np.float32))

    def near(some: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        # The first nodes are those of the upper layers, then a random choice of the rest.
        entries = np.where(narrow[some] @ small.vectors[:width].T >= least, np.arange(min(width, len(small.vectors))), -1)
        found = entries
        if width < len(small.vectors):
            found = _distinct(np.concatenate([small.find(narrow[some], width), entries], axis=1))
        row, node = _spread(small, narrow[some], found, least)
        cosine = np.einsum("nd,nd->n", queries[some[row]], graph.vectors[node])
        return some[row[cosine >= LEAST_COSINE]], node[cosine >= LEAST_COSINE]

    audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    closeness = queries[audited] @ graph.vectors.T
    if own:
        closeness[np.arange(len(audited)), audited] = -2
    exact = np.count_nonzero(closeness >= LEAST_COSINE)
    nearest = _top(closeness, AUDIT_NEIGHBOURS)

    def passes(width: int) -> bool:
        found = small.find(narrow[audited], width)
        if (nearest[:, :, None] == found[:, None, :]).any(axis=2).mean() < AUDIT_RECALL:
            return False
        query, node = near(audited, width)
        return np.count_nonzero((query != node) | (not own)) >= AUDIT_RECALL * exact

    width = BEAM
    while width < len(small.vectors) and not passes(width):
        # Comparing all vectors is faster than a very wide beam.
        width = 2 * width if 16 * width < len(small.vectors) else len(small.vectors)
    for at in range(0, len(queries), _QUERIES):
        yield near(np.arange(at, min(len(queries), at + _QUERIES)), width)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each vector by its direction, in double precision; null where it has none."""
    for batch in batches:
        units = []
        for vector in batch.column("embedding"):
            values = np.array(vector.as_py() or [], np.float64)
            largest = np.abs(values).max(initial=0)
            if largest > 0 and np.isfinite(values).all():
                values /= largest
                units.append((values / np.sqrt(values @ values) + 0.0).tobytes())
            else:
                units.append(None)
        yield batch.drop_columns(["embedding"]).append_column("unit", pa.array(units, pa.binary()))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted classes into shards of one label and one length of vectors, each
    with its graph."""
    names = ["shard", "label", "width", "ids", "copies", "units", "layers"]
    kinds = pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.binary())
    held: list[dict] = []
    count = 0

    def shard() -> pa.RecordBatch:
        first = held[0]
        units = np.frombuffer(b"".join(row["unit"] for row in held)).reshape(len(held), -1)
        ids, copies = (np.array([row[c] for row in held], np.int64) for c in ("class_id", "copies"))
        layers = [links.tobytes() for links in build(units.astype(np.float32)).layers]
        row = (first["part"] << 32) + count, first["label"], first["width"], ids.tobytes(), copies.tobytes(), units.tobytes(), layers
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

    for batch in batches:
        for row in batch.to_pylist():
            full = held and len(held) >= min(SHARD_VECTORS, max(1, SHARD_BYTES // row["width"]))
            if full or (held and (held[0]["label"], held[0]["width"]) != (row["label"], row["width"])):
                yield shard()
                held, count = [], count + 1
            held.append(row)
    if held:
        yield shard()


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search the first shard's vectors in the second one's graph; a single shard in its own."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    rows.sort(key=lambda row: row["shard"])
    ids, copies, units = zip(
        *(
            (np.frombuffer(r["ids"], np.int64), np.frombuffer(r["copies"], np.int64), np.frombuffer(r["units"]).reshape(-1, r["width"] // 8))
            for r in (rows[0], rows[-1])
        ),
        strict=True,
    )
    layers = [np.frombuffer(links, np.int32).reshape(-1, DEGREE) for links in rows[-1]["layers"]]
    for query, node in links_between(units[0], Graph(units[1], layers), own=len(rows) == 1):
        if len(rows) == 1:
            query, node = query[query < node], node[query < node]  # each end finds the other
        values = ids[0][query], ids[1][node], copies[0][query], copies[1][node]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["a", "b", "copies_a", "copies_b"])


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors of one label whose cosine is 0.98 or more, and group them.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept``
    (whether that is the vector itself) for every row.  Rows without id or label,
    and vectors that are null, empty, zero or hold a null or non-finite component,
    link with nothing.  Vectors of different lengths don't link.  Repeated rows
    count as one vector.  An empty table gives no rows.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")
    )
    rows = saved(rows.mapInArrow(_units, "vec_id long, label string, unit binary"), "vector-units")

    # Equal vectors are one class, and its smallest id stands for it.
    key = ["label", "unit"]
    usable = rows.where("vec_id is not null and label is not null and unit is not null")
    classes = usable.groupBy(*key).agg(F.min("vec_id").alias("class_id"), F.count_distinct("vec_id").alias("copies"))
    classes = saved(classes, "vector-classes")

    spread = classes.withColumns({"width": F.length("unit"), "place": F.xxhash64("unit")})
    parts = max(1, -(-classes.count() // SHARD_VECTORS))
    spread = spread.repartitionByRange(parts, "label", "width", "place").sortWithinPartitions("label", "width", "place")
    shards = spread.withColumn("part", F.spark_partition_id()).mapInArrow(
        _shards,
        "shard long, label string, width int, ids binary, copies binary, units binary, layers array<binary>",
    )
    shards = saved(shards, "vector-shards")

    # Every shard meets each shard of its label once.
    own, other = F.struct("part", "shard"), F.struct("other_part", "other_shard")
    others = shards.select("label", "width", F.col("shard").alias("other"))
    pairs = shards.join(others, ["label", "width"])
    pairs = pairs.withColumns({"low": F.least("shard", "other"), "high": F.greatest("shard", "other")})
    found = pairs.groupBy("low", "high").applyInArrow(_links, "a long, b long, copies_a long, copies_b long")
    links = saved(found, "vector-links")

    ends = F.array(
        F.struct(F.col("a").alias("class_id"), F.col("copies_b").alias("n")),
        F.struct(F.col("b").alias("class_id"), F.col("copies_a").alias("n")),
    )
    linked = links.select(F.inline(ends)).groupBy("class_id").agg(F.sum("n").alias("linked"))
    groups = components(links).withColumnRenamed("node", "class_id")
    known = classes.join(linked, "class_id", "left").join(groups, "class_id", "left")
    known = known.select(
        *key,
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class_id").alias("component_id"),
    )
    usable_id = F.when(F.col("vec_id").isNotNull(), F.col("unit")).alias("unit")
    result = rows.select("vec_id", "label", usable_id).join(saved(known, "vector-groups"), key, "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
