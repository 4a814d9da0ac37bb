"""Removing text that repeats across documents.

Texts are cut into units, the sentences of each line.  Long sentences, whole
lines and runs of short sentences are normalised and hashed, equal hashes meet in
one global grouping, and all but the earliest occurrence are cut out of their
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import mix, texts, unspaced_letters, word_hashes
from shoplens.llm.work import saved

#: Shorter sentences repeat by chance; they count as whole lines or with their neighbours.
LEAST_WORDS = 5

_LINE_END = np.zeros(256, bool)
_LINE_END[[0x0A, 0x0D]] = True
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(c) for c in ".!?"]] = True
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Sentence ends of other scripts, which no space follows, and ASCII ones of the same length.
_OTHER_ENDS = {"。": b".  ", "！": b"!  ", "？": b"?  ", "।": b".  "}
_ORDER = np.uint64(0x9E3779B97F4A7C15)


class Units(NamedTuple):
    """A text's units: where each begins (byte offset), its number of words, its
    hash and its line.  Units cover the text; each ends where the next one begins."""

    starts: np.ndarray
    words: np.ndarray
    hashes: np.ndarray
    lines: np.ndarray


def _hashed(values: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One hash for the ordered values of each group."""
    place = np.arange(len(values)) - np.repeat(first, counts)
    return mix(np.add.reduceat(mix(values + place.astype(np.uint64) * _ORDER), first))


def units(text: np.ndarray) -> Units:
    """Cut the UTF-8 bytes of a text after line ends and after the white space
    that follows a sentence.  Case, punctuation and white space don't count for
    the hash.  In scripts without spaces each letter counts as a word."""
    other = len(text) > 0 and text.max() >= 0xE0
    if other:
        data = text.tobytes()
        for mark, end in _OTHER_ENDS.items():
            data = data.replace(mark.encode(), end)
        text = np.frombuffer(data, np.uint8)
    starts, _, words = word_hashes(text, punctuation=True)
    if not len(words):
        none = np.zeros(0, np.int64)
        return Units(none, none, np.zeros(0, np.uint64), none)
    ends = np.flatnonzero(_LINE_END[text[:-1]] | (_SENTENCE_END[text[:-1]] & _SPACE[text[1:]])) + 1
    unit = np.searchsorted(ends, starts, "right")
    first = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
    counts = np.diff(np.r_[first, len(words)])
    hashes = _hashed(words, first, counts)
    begins = starts[first].copy()
    lines = np.searchsorted(np.flatnonzero(_LINE_END[text]), begins)
    begins[0] = 0
    if other:
        letters = np.searchsorted(unspaced_letters(text), np.r_[begins, len(text)])
        counts = np.maximum(counts, np.diff(letters))
    return Units(begins, counts, hashes, lines)


def passages(found: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What is compared with other texts: first unit, number of units and hash.

    These are the long units, the lines of short ones, the shortest runs of
    neighbouring short units that begin or end at each and are long together, and
    the shorter runs of a line together with the long units beside them.
    """
    count = len(found.words)
    short, every = found.words < LEAST_WORDS, np.arange(count)
    if not short.any():
        return every, np.ones(count, np.int64), found.hashes
    line = np.flatnonzero(np.r_[True, found.lines[1:] != found.lines[:-1]])
    line_end = np.r_[line[1:], count]
    whole = np.logical_and.reduceat(short, line)
    begin, end = [every[~short], line[whole]], [every[~short] + 1, line_end[whole]]

    alone = np.repeat(line_end - line == 1, line_end - line)
    if not alone[short].all():
        total, parts = np.r_[0, np.cumsum(found.words)], np.r_[0, np.cumsum(~alone)]
        run_begin = np.maximum.accumulate(np.where(short, 0, every + 1))[short]
        run_end = np.minimum.accumulate(np.where(short, count, every)[::-1])[::-1][short]
        at = every[short]
        until = np.searchsorted(total, total[at] + LEAST_WORDS)
        since = np.searchsorted(total, total[at + 1] - LEAST_WORDS, "right") - 1
        for a, b, inside in ((at, until, until <= run_end), (since, at + 1, since >= run_begin)):
            a, b = a[inside], b[inside]
            several = parts[b] > parts[a]  # else all are lines of their own
            begin.append(a[several])
            end.append(b[several])
        same_line = np.r_[False, found.lines[1:] == found.lines[:-1], False]
        joins = same_line[1:-1] & short[1:] & short[:-1]
        a, b = np.flatnonzero(short & ~np.r_[False, joins]), np.flatnonzero(short & ~np.r_[joins, False]) + 1
        before, after = same_line[a], same_line[b]
        few = (total[b] - total[a] < LEAST_WORDS) & (before | after)
        begin.append((a - before)[few])
        end.append((b + after)[few])
    begin, end = np.divmod(np.unique(np.concatenate(begin) * (count + 1) + np.concatenate(end)), count + 1)
    sizes = end - begin
    first = np.cumsum(sizes) - sizes
    members = np.repeat(begin - first, sizes) + np.arange(sizes.sum())
    return begin, sizes, np.where(sizes == 1, found.hashes[begin], _hashed(found.hashes[members], first, sizes))


def _occurrences(docs: DataFrame) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("doc_id"), batch.column("doc_key")
            for at in range(0, len(ids), 1000):
                found = [passages(units(text)) for text in texts(batch.column("text").slice(at, 1000))]
                rows = pa.array(np.repeat(np.arange(at, at + len(found)), [len(first) for first, _, _ in found]))
                first, sizes, hashes = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        ids.take(rows),
                        keys.take(rows),
                        pa.array(first, pa.int32()),
                        pa.array(sizes, pa.int32()),
                    ],
                    names=["hash", "doc_id", "doc_key", "unit", "units"],
                )

    return docs.mapInArrow(each, "hash long, doc_id long, doc_key long, unit int, units int")


def cut(text: str | None, repeated: np.ndarray | None) -> tuple[str | None, list[dict]]:
    """The text without its repeated units, and where they were (in characters
    of the original text)."""
    if text is None or repeated is None or not len(repeated):
        return text, []
    data = text.encode()
    found = units(np.frombuffer(data, np.uint8))
    gone = np.zeros(len(found.starts) + 2, bool)
    gone[np.asarray(repeated) + 1] = True
    edges = np.flatnonzero(np.diff(gone.astype(np.int8)))
    bounds = np.r_[found.starts, len(data)]
    spans, kept, at, chars = [], [], 0, 0
    for start, end in zip(bounds[edges[0::2]], bounds[edges[1::2]], strict=True):
        before, removed = data[at:start].decode(), data[start:end].decode()
        kept.append(before)
        chars += len(before)
        spans.append({"start": chars, "end": chars + len(removed)})
        chars, at = chars + len(removed), end
    return "".join([*kept, data[at:].decode()]), spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated sentences and lines out of all documents but the first.

    A line counts however short it is.  A sentence of fewer than five words that
    shares its line counts together with those beside it, and goes only where all
    of them repeat.  What occurs once always stays.

    ``docs`` needs ``doc_id`` and ``text``.  The result has its rows and columns,
    with the shorter ``text``, and ``removed``: the spans cut out, as character
    offsets into the original text (a column of that name is replaced).  The
    occurrence with the smallest ``doc_id``, then the earliest in its text, stays;
    a null ``doc_id`` comes first.  Rows equal in both columns count as one
    document.  Null and empty texts stay as they are, a text may become empty,
    and an empty table gives no rows.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    rows = rows.withColumn("doc_key", F.xxhash64("row.doc_id", "row.text"))
    texts_only = rows.select(F.col("row.doc_id").cast("long").alias("doc_id"), "doc_key", F.col("row.text").alias("text"))
    found = saved(_occurrences(texts_only), "repeats-units")
    place = F.struct("doc_id", "doc_key", "unit")
    first = found.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = found.join(saved(first, "repeats-first"), "hash").where(~place.eqNullSafe(F.col("first")))
    again = again.select("doc_key", F.explode(F.expr("sequence(unit, unit + units - 1)")).alias("unit"))
    again = again.groupBy("doc_key").agg(F.collect_set("unit").alias("repeated"))

    @F.pandas_udf("text string, removed array<struct<start: long, end: long>>")
    def without(text: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(cut, text, repeated), columns=["text", "removed"])

    joined = rows.join(saved(again, "repeats-again"), "doc_key", "left")
    joined = joined.withColumn("cut", without("row.text", "repeated"))
    columns = [F.col("cut.text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "removed"]
    return joined.select(*columns, "cut.removed")
