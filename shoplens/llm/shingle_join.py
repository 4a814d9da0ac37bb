"""Documents whose sets of word shingles are alike, in groups.

A similarity join by vertical partitioning: all shingles have one global order,
which is cut into fragments; each fragment counts the shingles that two
documents share in it, and the sum over the fragments is their overlap.

Only pairs that can be similar are counted.  In a global order, two similar
documents share one of their first shingles (the prefix).  Frequent shingles
come last in that order, so that common lines don't lead to pairs.  Groups of
copies don't lead to all pairs either: documents that share a shingle are first
compared with one of them, and then only with those of other groups.  Short bit
signatures rule out most pairs, and outlines, which grow with the set, nearly all
others, so that few sets but those of similar documents are fetched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.words import mix, shingle_set, texts
from shoplens.llm.work import id_filter, passes, saved, with_filter_bit

WIDTH = 5
#: Similarity, as a ratio of whole numbers.
LEAST_SHARED, OF_ALL = 80, 100
FRAGMENTS = 8
#: A shingle is frequent if it is in more than one of so many documents, which
#: bounds how many frequent ones there can be, whatever the corpus.
FREQUENT = 10_000
_BLOCK_SHINGLES = 4_000_000
_SIGNATURE_LONGS = 8


def _sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    return [shingle_set(text, width) for text in texts(batch.column("text"))]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def signature(values: np.ndarray, slots: int = 64 * _SIGNATURE_LONGS) -> np.ndarray:
    """The parity of the number of shingles in each slot.  Two sets differ in at
    least as many shingles as their signatures differ in bits."""
    return np.packbits(np.bincount((values % np.uint64(slots)).astype(np.int64), minlength=slots) & 1 == 1).view(np.int64)


def outline(values: np.ndarray) -> np.ndarray:
    """A signature with at least one slot for each shingle."""
    return signature(values, 1 << max(6, (len(values) - 1).bit_length()))


def least_apart(x: np.ndarray, y: np.ndarray) -> int:
    """In how many shingles two sets differ at least, by their outlines."""
    while len(x) != len(y):
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    # Of signed numbers, NumPy would count the bits of their absolute values.
    return int(np.bitwise_count((x ^ y).view(np.uint64)).sum())


def profiles(docs: DataFrame, width: int) -> DataFrame:
    """A row per document with the size, digest, signature and outline of its set, and rows
    with the shingles that are frequent in a block of documents (``shingle``, ``n``).
    """

    def frequent(block: list[np.ndarray], documents: int) -> pa.RecordBatch:
        values = np.concatenate(block)
        block.clear()
        values.sort()
        # A value is frequent if the one so many places on is the same.
        least = max(2, -(-documents // FREQUENT))
        often = np.unique(values[least - 1 :][values[least - 1 :] == values[: len(values) - least + 1]])
        counts = np.searchsorted(values, often, "right") - np.searchsorted(values, often)
        nothing = pa.nulls(len(often), pa.int64())
        columns = [nothing, pa.array(counts), nothing, nothing, pa.nulls(len(often), longs), _signed(often), pa.nulls(len(often), pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=names)

    names, longs = ["doc_id", "n", "digest", "digest2", "bits", "shingle", "outline"], pa.list_(pa.int64())

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, documents = [], 0, 0
        for batch in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
            found = _sets(batch, width)
            digests = np.array([[s.sum(), mix(s).sum()] for s in found], np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in found], pa.int64()),
                    _signed(digests[:, 0].copy()),
                    _signed(digests[:, 1].copy()),
                    pa.array([signature(s) for s in found], longs),
                    pa.nulls(len(found), pa.int64()),
                    pa.array([outline(s).tobytes() for s in found], pa.binary()),
                ],
                names=names,
            )
            block.append(np.concatenate(found))
            size += len(block[-1])
            documents += len(found)
            if size >= _BLOCK_SHINGLES:
                yield frequent(block, documents)
                size = documents = 0
        if size:
            yield frequent(block, documents)
        # The process goes on to other tasks.
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(
        profile, "doc_id long, n long, digest long, digest2 long, bits array<long>, shingle long, outline binary"
    )


def _first_shingles(docs: DataFrame, frequent: np.ndarray, counts: np.ndarray, width: int) -> DataFrame:
    """The prefix of each document's set: any two documents that are similar
    enough share a shingle of it.  The order is by the known count of a frequent
    shingle, then by hash."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for at in range(0, len(ids), 500):
                taken, sizes = [], []
                for values in _sets(batch.slice(at, 500), width):
                    keep = len(values) - -(-LEAST_SHARED * len(values) // OF_ALL) + 1 if len(values) else 0
                    if len(frequent) and keep:
                        where = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
                        often = np.where(frequent[where] == values, counts[where], 0)
                        values = values[np.argsort(often, kind="stable")]
                    taken.append(values[:keep])
                    sizes.append(len(values))
                repeats = [len(x) for x in taken]
                yield pa.RecordBatch.from_arrays(
                    [
                        _signed(np.concatenate(taken)),
                        pa.array(np.repeat(ids[at : at + 500], repeats), pa.int64()),
                        pa.array(np.repeat(sizes, repeats), pa.int32()),
                    ],
                    names=["shingle", "doc_id", "n"],
                )

    return docs.mapInArrow(first, "shingle long, doc_id long, n int")


def _repeated(rows: DataFrame) -> DataFrame:
    """Drop the shingles that only one row has, most of all.

    The rows arrive sorted by shingle and pass in a stream, so a shingle of any
    number of documents needs no memory.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks()
            values = batch.column("shingle").to_numpy()
            same = np.zeros(len(values) + 1, bool)
            same[1:-1] = values[1:] == values[:-1]
            again = same[1:] | same[:-1]
            # The last row waits for the next batch; a repeated one goes out now and leaves its value behind.
            yield from batch.slice(0, len(values) - 1).filter(pa.array(again[:-1])).to_batches()
            held = batch.slice(len(values) - 1).to_batches()[0]
            if again[-1]:
                yield held

    return rows.sortWithinPartitions("shingle").mapInArrow(keep, rows.schema)


def _segments(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The sets of the wanted documents, and of a few others that the filter lets
    pass, cut into fragments of the global order."""
    bitmap = id_filter(wanted, "doc_id")
    bounds = (np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64(2**64 // FRAGMENTS)).astype(np.uint64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
            batch = batch.filter(pa.array(passes(bitmap, batch.column("filter_bit").to_numpy())))
            rows = []
            for doc_id, values in zip(batch.column("doc_id").to_pylist(), _sets(batch, width), strict=True):
                parts = np.split(values, np.searchsorted(values, bounds))
                rows += [(doc_id, k, len(values), part.tobytes()) for k, part in enumerate(parts)]
            if rows:
                kinds = pa.int64(), pa.int32(), pa.int64(), pa.binary()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["doc_id", "fragment", "n", "shingles"],
                )
        # The process goes on to other tasks.
        pa.default_memory_pool().release_unused()

    docs = with_filter_bit(docs.where("doc_id is not null"), "doc_id")
    return docs.mapInArrow(cut, "doc_id long, fragment int, n long, shingles binary")


def _may_be_similar(pairs: DataFrame, outlines: DataFrame) -> DataFrame:
    """Those of the ``pairs`` that their sets' ``outlines`` don't rule out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch.column("outline_a"), batch.column("outline_b"), strict=True)
            apart = [least_apart(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair)) for pair in sides]
            sizes = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            near = (OF_ALL + LEAST_SHARED) * np.array(apart, np.int64) <= (OF_ALL - LEAST_SHARED) * sizes
            yield batch.select(["a", "b"]).filter(pa.array(near))

    def side(name: str) -> DataFrame:
        return outlines.withColumnsRenamed({"doc_id": name, "n": f"n_{name}", "outline": f"outline_{name}"})

    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", "n_a", "n_b", "outline_a", "outline_b").mapInArrow(compare, "a long, b long").distinct()


def similar(docs: DataFrame, pairs: DataFrame, outlines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose sets are similar enough."""
    pairs = saved(_may_be_similar(pairs, outlines), "shingle-likely")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    segments = saved(_segments(docs, wanted, width), "shingle-segments")

    def side(name: str) -> DataFrame:
        return segments.select(
            F.col("doc_id").alias(name), "fragment", F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"of_{name}")
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                apart.append(len(x) + len(y) - 2 * len(np.intersect1d(x, y, True)))
            yield batch.drop_columns(["of_a", "of_b"]).append_column("apart", pa.array(apart, pa.int64()))

    both = pairs.join(side("a"), "a").join(side("b"), ["b", "fragment"])
    partial = both.select("a", "b", "n_a", "n_b", "of_a", "of_b").mapInArrow(count, "a long, b long, n_a long, n_b long, apart long")
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("apart").alias("apart"))
    return total.where((OF_ALL + LEAST_SHARED) * F.col("apart") <= (OF_ALL - LEAST_SHARED) * (F.col("n_a") + F.col("n_b")))


def _sizes_fit() -> Column:
    return OF_ALL * F.least("n_a", "n_b") >= LEAST_SHARED * F.greatest("n_a", "n_b")


def _possible() -> Column:
    """Whether sizes and signatures leave the similarity of ``a`` and ``b`` open.

    The bits are counted by functions of arrays: with a term for each number, the
    joins' generated code is so large that compiling it takes 300 MB of an executor.
    """
    differing = F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differing, F.lit(0), lambda total, n: total + n)
    return _sizes_fit() & ((OF_ALL + LEAST_SHARED) * apart <= (OF_ALL - LEAST_SHARED) * (F.col("n_a") + F.col("n_b")))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()


def linked_documents(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Group documents by links between sets of similarity 0.8 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable by links, for every row.  Null, empty and blank texts have no
    shingles and link with nothing; a row without ``doc_id`` takes the id of the
    rows with its text, if any.  Rows of one id count as one document where
    other texts are compared with them.  An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = saved(profiles(docs, width), "shingle-profiles")
    sizes = found.where("shingle is null").drop("shingle", "outline")
    outlines = found.where("shingle is null and doc_id is not null").select("doc_id", "n", "outline")
    bound = max(2, sizes.count() / FREQUENT)
    often = found.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= bound)
    often = often.toPandas().to_numpy(np.int64).reshape(-1, 2)
    often = often[np.argsort(often[:, 0].astype(np.uint64))]
    frequent, counts = often[:, 0].astype(np.uint64), often[:, 1].copy()

    # Equal sets are one class, and its smallest id stands for it.
    key = ["n", "digest", "digest2"]
    classes = sizes.where("n > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"), F.min("bits").alias("bits"))
    classes = saved(classes, "shingle-classes")
    sets = classes.select(F.col("class_id").alias("doc_id"), "n", "bits")

    def side(name: str, rows: DataFrame = sets) -> DataFrame:
        names = {"doc_id": name, "n": f"n_{name}", "bits": f"bits_{name}", "component": f"group_{name}"}
        return rows.withColumnsRenamed(names | {"members": f"members_{name}"})

    first = _first_shingles(docs.where("doc_id is not null"), frequent, counts, width)
    first = _repeated(first.repartition("shingle"))
    first = saved(first.join(sets, "doc_id", "left_semi"), "shingle-prefixes")

    # First, all documents of a shingle against one of them.
    hub = first.groupBy("shingle").agg(F.min(F.struct("doc_id", "n")).alias("hub"))
    near = first.withColumnsRenamed({"doc_id": "b", "n": "n_b"}).join(hub, "shingle")
    near = _ordered(near.withColumns({"a": F.col("hub.doc_id"), "n_a": F.col("hub.n")}).where(_sizes_fit()))
    near = near.join(side("a"), "a").join(side("b"), "b").where(_possible())
    tried = saved(near.select("a", "b").distinct(), "shingle-pairs")
    links = saved(similar(docs, tried, outlines, width).select("a", "b"), "shingle-links")
    groups = components(links).withColumnRenamed("node", "doc_id")

    # Then the documents of groups that share a shingle but no link yet.  A group
    # of one has its signature at hand.
    own_group = F.coalesce("component", "doc_id").alias("component")
    inside = saved(sets.join(groups, "doc_id", "left").select("doc_id", "n", "bits", own_group), "shingle-groups")
    single = F.when(F.count("*") == 1, F.min("bits"))
    known = inside.groupBy("component").agg(F.min("n").alias("n"), F.count("*").alias("members"), single.alias("bits"))
    meeting = first.join(groups, "doc_id", "left").select("shingle", own_group).distinct()
    several = meeting.groupBy("shingle").agg(F.count("*").alias("groups")).where("groups > 1").select("shingle")
    meeting = saved(meeting.join(several, "shingle", "left_semi").join(known, "component"), "shingle-meetings")
    apart = side("a", meeting).join(side("b", meeting), "shingle").where("group_a < group_b")
    apart = apart.where((F.col("members_a") > 1) | (F.col("members_b") > 1) | _possible())
    # The smaller group comes first, so that the joins make few rows.
    one, two = (F.struct(F.col(f"members_{x}").alias("members"), F.col(f"group_{x}").alias("group")) for x in "ab")
    apart = apart.select(F.least(one, two)["group"].alias("group_a"), F.greatest(one, two)["group"].alias("group_b"))
    rest = apart.distinct().join(side("a", inside), "group_a").join(side("b", inside), "group_b").where(_possible())
    rest = saved(_ordered(rest.select("a", "b")).join(tried, ["a", "b"], "left_anti"), "shingle-pairs")
    more = similar(docs, rest, outlines, width).select("a", "b")

    groups = components(links.unionAll(more)).withColumnRenamed("node", "class_id")
    members = sizes.drop("bits").join(classes.drop("bits"), key, "left")
    return members.join(groups, "class_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "class_id", "doc_id").alias("component_id")
    )
