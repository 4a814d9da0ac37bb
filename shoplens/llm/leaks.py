"""Finding benchmark items in training documents.

The items' rare word n-grams are seeds: those that few items have, so that a phrase
that many items share doesn't lead to all of them.  Where a document has one and
enough of the item's words around it, these words are aligned with the item's by the
Smith-Waterman algorithm, so that edited and paraphrased copies score too.  In scripts
without spaces each letter counts as a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import shingles, texts, word_hashes

SEED_WORDS = 3
#: A seed is in so many items at most; an item of frequent n-grams has its rarest few.
RARE_ITEMS, LEAST_SEEDS = 16, 4
MATCH, MISMATCH, GAP = 2, -1, -1
#: The share of an item's best possible alignment score that makes a leak.
LEAST_SCORE = 0.5
#: Items that one pass over the documents looks for; more take several passes.
ITEMS_A_PASS = 20_000
_SLOTS = 1 << 20


class Seeds(NamedTuple):
    """Sorted hashes of n-grams, with the item and word position of each."""

    hashes: np.ndarray
    item: np.ndarray
    position: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, item: np.ndarray, position: np.ndarray) -> Seeds:
        order = np.argsort(hashes, kind="stable")
        slots = np.zeros(_SLOTS, bool)
        slots[hashes % np.uint64(_SLOTS)] = True
        return cls(hashes[order], item[order], position[order], slots)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``grams`` and in the seeds of all equal hashes."""
        at = np.flatnonzero(self.slots[grams % np.uint64(_SLOTS)])
        low, high = np.searchsorted(self.hashes, grams[at]), np.searchsorted(self.hashes, grams[at], "right")
        counts = high - low
        seeds = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(at, counts), seeds


def grams(words: np.ndarray) -> np.ndarray:
    return shingles(words, min(SEED_WORDS, max(1, len(words))))


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score, and the end of its part of ``words``."""
    steps = np.arange(len(words) + 1) * -GAP
    above, best, end = np.zeros(len(words) + 1, np.int64), 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = above[:-1] + np.where(words == word, MATCH, MISMATCH)
        row = np.maximum(np.maximum(row, above + GAP), 0)
        above = np.maximum.accumulate(row + steps) - steps
        if above.max() > best:
            best, end = int(above.max()), int(above.argmax())
    return best, end


def _passages(item: np.ndarray, words: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int, float]]:
    """Where the item is between two words of a text, and its share of the best score."""
    # A passage has at least that share of the item's words.
    if np.count_nonzero(np.isin(words[low:high], item)) < LEAST_SCORE * len(item):
        return
    score, end = align(item, words[low:high])
    share = score / (MATCH * len(item))
    if share >= LEAST_SCORE:
        start = low + end - align(item[::-1], words[low : low + end][::-1])[1]
        yield start, low + end, share
        yield from _passages(item, words, low, start)
        yield from _passages(item, words, low + end, high)


def leaks_in(text: np.ndarray, items: list[np.ndarray], seeds: Seeds) -> Iterator[tuple[int, float, int, int]]:
    """The items found in a text: item, score, and the passage's byte offsets.  An
    item in several places is found in each."""
    starts, ends, words = word_hashes(text, punctuation=True, letters=True)
    if not len(words):
        return
    at, seed = seeds.find(grams(words))
    begin = at - seeds.position[seed]
    order = np.lexsort((begin, seeds.item[seed]))
    found, begin = seeds.item[seed][order], begin[order]
    passages: set[tuple[int, int, int, float]] = set()
    until = (-1, 0)
    for number, first in zip(found.tolist(), begin.tolist(), strict=True):
        size = len(items[number])
        if until[0] == number and first <= until[1]:
            continue  # the window before has this seed's passage
        margin = size // 2 + 2
        until = number, first + margin // 2
        low, high = max(0, first - margin), max(0, first + size + 2 * margin)
        passages.update((number, start, -end, share) for start, end, share in _passages(items[number], words, low, high))
    last = (-1, 0)
    for number, start, end, share in sorted(passages):
        if last[0] != number or -end > last[1]:  # else a window's edge cut a longer passage
            last = number, -end
            yield number, share, int(starts[start]), int(ends[-end - 1])


def _seeds(items: list[np.ndarray]) -> Seeds:
    """The rare n-grams of the items, wherever the items have them."""
    found = [grams(words) for words in items]
    sizes = np.array([len(hashes) for hashes in found])
    hashes, item = np.concatenate(found), np.repeat(np.arange(len(items)), sizes)
    first = np.cumsum(sizes) - sizes
    position = np.arange(len(hashes)) - first[item]
    _, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    often = counts[place]
    rank = np.empty_like(position)
    rank[np.lexsort((position, often, item))] = position
    rare = (often <= RARE_ITEMS) | (rank < LEAST_SEEDS)
    return Seeds.of(hashes[rare], item[rare], position[rare])


def _pass(docs: DataFrame, ids: list[int], items: list[np.ndarray]) -> DataFrame:
    seeds = _seeds(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")), strict=True):
                for number, score, start, end in leaks_in(text, items, seeds):
                    passage = text[start:end].tobytes().decode()
                    at = len(text[:start].tobytes().decode())
                    rows.append((doc_id, ids[number], score, at, at + len(passage), passage))
            kinds = pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.string()
            names = ["doc_id", "text_id", "score", "start", "end", "passage"]
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, text_id long, score double, start long, end long, passage string"
    )


def _text_id() -> Column:
    """Stands for all items of one text, which are searched for once."""
    return F.xxhash64("text")


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Text ids and words of the items, so many at once that a task can hold them."""
    benchmark = benchmark.where("text is not null").select(_text_id().alias("text_id"), "text").distinct()
    parts = max(1, -(-benchmark.count() // ITEMS_A_PASS))
    for part in range(parts):
        block = benchmark.where(F.pmod("text_id", F.lit(parts)) == part).toArrow().combine_chunks()
        pairs = [
            (item, words)
            for batch in block.to_batches()
            for item, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True)
            if len(words := word_hashes(text, punctuation=True, letters=True)[2])
        ]
        if pairs:
            ids, items = zip(*pairs, strict=True)
            yield list(ids), list(items)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items in documents, a row for each passage that matches an item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  ``score`` is the share of the item's best
    alignment score, 0.5 at least and 1 for a full copy; ``start`` and ``end`` are
    character offsets of the ``passage``.  A passage is found for an item by what few
    items have, so questions of one form aren't all found in a copy of one.  Null, empty and wordless texts match
    nothing, repeated rows are found each for itself, and an empty table gives no
    rows.
    """
    found = [_pass(docs, ids, items) for ids, items in _blocks(benchmark)]
    if not found:
        none = "cast(null as {}) as {}".format
        kinds = {"item_id": "long", "score": "double", "start": "long", "end": "long", "passage": "string"}
        return docs.select(F.col("doc_id").cast("long"), *(F.expr(none(k, c)) for c, k in kinds.items())).limit(0)
    items = benchmark.select(_text_id().alias("text_id"), F.col("item_id").cast("long"))
    columns = "doc_id", "item_id", "score", "start", "end", "passage"
    return reduce(DataFrame.unionAll, found).join(items, "text_id").select(*columns)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut the passages that match benchmark items out of the documents' ``text``.

    All rows and columns stay; a text may become empty, and a null one stays null.
    """
    for _, items in _blocks(benchmark):
        docs = docs.withColumn("text", _cutter(items, _seeds(items))("text"))
    return docs


def _cutter(items: list[np.ndarray], seeds: Seeds) -> Callable[[str], Column]:
    @F.arrow_udf("string")
    def cut(column: pa.Array) -> pa.Array:
        kept = []
        for value, text in zip(column, texts(column), strict=True):
            spans = sorted((start, end) for _, _, start, end in leaks_in(text, items, seeds))
            if spans:
                inside = np.zeros(len(text), bool)
                for start, end in spans:
                    inside[start:end] = True
                kept.append(text[~inside].tobytes().decode())
            else:
                kept.append(value.as_py())
        return pa.array(kept, pa.string())

    return cut
