"""Mining collocations: words that stand together more often than apart.

Each task counts the phrases of its texts in a HAT-trie: a shallow trie over
word ids whose leaves are hash tables.  A table that grows too large bursts in
two at a word's first phrase.  When the trie is full, whole subtrees leave it as
sorted runs, which Spark merges by the phrases' first words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.work import saved

#: The language of texts without one.
UNKNOWN = "und"
#: A hash table with more phrases than this bursts.
_BURST = 1 << 16
#: Phrases and different words that a task holds at most before it spills.
_FULL = 1_000_000
_FULL_WORDS = 500_000
#: Words that wait before they are counted together.
_TOGETHER = 100_000
#: A phrase is one number: three word ids of 21 bits.
_BITS = 21
_IDS = (1 << _BITS) - 1
#: The id of the end of a piece, which stands in for missing words.
_END = 0
#: Lower-cases A-Z and turns all that ends a piece into full stops.
_LETTERS = bytes(ord(".") if byte in b".,;:!?\n\x0b\x0c\r" else byte for byte in range(256)).lower()

_RUN = pa.schema([("lang", pa.string()), ("head", pa.string()), ("last", pa.string()), ("n", pa.int64())])


def phrase_keys(words: np.ndarray) -> np.ndarray:
    """Each word with the next two of its piece, as one number.

    ``_END`` follows each piece.  Every word starts exactly one such run, so the
    counts of shorter phrases are sums over their subtrees.
    """
    first, second, third = words, np.append(words[1:], _END), np.append(words[2:], [_END, _END])[: len(words)]
    third = np.where(second == _END, _END, third)
    return ((first << 2 * _BITS) | (second << _BITS) | third)[first != _END]


class PhraseTrie:
    """Counts of phrases, in hash tables that each cover a range of the trie."""

    def __init__(self) -> None:
        #: The first phrase of each table, in order.
        self.starts = [0]
        self.tables: list[Counter] = [Counter()]
        self.waiting: list[np.ndarray] = []

    def __len__(self) -> int:
        return sum(map(len, self.tables))

    def add(self, words: np.ndarray) -> bool:
        """Count a text's phrases; tells whether waiting ones were counted too."""
        self.waiting.append(phrase_keys(words))
        if sum(map(len, self.waiting)) < _TOGETHER:
            return False
        self.count()
        return True

    def count(self) -> None:
        keys = np.sort(np.concatenate([np.zeros(0, np.int64), *self.waiting]))
        self.waiting = []
        parts = np.split(keys, np.searchsorted(keys, self.starts[1:]))
        for table, part in zip(self.tables, parts, strict=True):
            table.update(part.tolist())
        for at in reversed(range(len(self.tables))):
            if len(self.tables[at]) > _BURST:
                self._burst(at)

    def _burst(self, at: int) -> None:
        """Split a table where a first word begins, or if it has only one, a second."""
        keys = np.sort(np.fromiter(self.tables[at], np.int64))
        for bits in (2 * _BITS, _BITS, 0):
            start = int(keys[len(keys) // 2]) >> bits << bits
            if start > keys[0]:
                break
        table = self.tables[at]
        upper = Counter({key: n for key, n in table.items() if key >= start})
        self.tables[at : at + 1] = Counter({key: n for key, n in table.items() if key < start}), upper
        self.starts.insert(at + 1, start)

    def spill(self, leave: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Empty tables until few enough phrases are left, those with the fewest
        repeats first; the sorted phrases and counts of each."""
        self.count()
        left = len(self)
        for at in sorted(range(len(self.tables)), key=lambda k: self.tables[k].total() / (len(self.tables[k]) or 1)):
            if left <= leave:
                break
            table, self.tables[at] = self.tables[at], Counter()
            left -= len(table)
            keys, counts = np.fromiter(table, np.int64), np.fromiter(table.values(), np.int64)
            order = np.argsort(keys)
            yield keys[order], counts[order]


def _run(lang: str, keys: np.ndarray, counts: np.ndarray, words: pa.Array) -> Iterator[pa.RecordBatch]:
    """A sorted run with the words spelled out.

    ``head`` holds the first two words and ``last`` the third, or null where the
    piece ends.  Single words follow, and the empty phrase that counts them all.
    """
    first, second, third = (keys >> 2 * _BITS, keys >> _BITS & _IDS, keys & _IDS)
    pairs = second != _END
    heads = pc.binary_join_element_wise(words.take(pa.array(first[pairs])), words.take(pa.array(second[pairs])), " ")
    third = third[pairs]
    starts = np.flatnonzero(np.diff(first, prepend=-1))
    singles = np.add.reduceat(counts, starts) if len(starts) else starts
    for head, last, n in (
        (heads, words.take(pa.array(third, mask=third == _END)), counts[pairs]),
        (words.take(pa.array(first[starts])), pa.nulls(len(starts), pa.string()), singles),
        (pa.array([""]), pa.nulls(1, pa.string()), singles.sum(keepdims=True)),
    ):
        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), head, last, pa.array(n)], schema=_RUN)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrase counts of a task's texts, in sorted runs."""

    def new_ids() -> defaultdict[bytes, int]:
        ids: defaultdict[bytes, int] = defaultdict(lambda: len(ids))
        ids[b"."] = _END
        return ids

    ids, tries = new_ids(), defaultdict(PhraseTrie)

    def spilled(leave: int) -> Iterator[pa.RecordBatch]:
        words = pa.array(ids, pa.binary()).cast(pa.string())
        for lang, trie in tries.items():
            for keys, counts in trie.spill(leave // len(tries)):
                yield from _run(lang, keys, counts, words)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words = (text.as_py() or b"").translate(_LETTERS).replace(b".", b" . ").split()
            counted = tries[lang].add(np.fromiter(map(ids.__getitem__, words), np.int64, len(words)))
            if len(ids) > _FULL_WORDS:
                yield from spilled(0)
                ids, tries = new_ids(), defaultdict(PhraseTrie)
            elif counted and sum(map(len, tries.values())) > _FULL:
                yield from spilled(_FULL // 2)
    yield from spilled(0)


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """How often each phrase of one to three words stands in the texts of each
    language, if ``least`` times or more; the empty phrase counts all words."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
    runs = docs.select(lang, F.col("text").cast("binary")).mapInArrow(_count, "lang string, head string, last string, n long")
    # The phrases of a subtree meet in one partition.
    runs = runs.repartition("lang", "head")
    # Needing all columns here too, the two uses of the runs share one shuffle.
    heads = runs.groupBy("lang", "head").agg(F.sum("n").alias("total"), F.count("last").alias("longer"))
    heads = heads.where((F.col("total") >= least) | ((F.col("head") == "") & (F.col("longer") == 0))).drop("longer")
    # A phrase is at most as frequent as its first two words.
    whole = runs.join(heads.hint("shuffle_hash"), ["lang", "head"]).groupBy("lang", "head", "total", "last")
    whole = whole.agg(F.sum("n").alias("n"))
    both = F.array(
        F.struct(F.col("head").alias("phrase"), F.col("total").alias("n")),
        F.struct(F.concat_ws(" ", "head", "last").alias("phrase"), F.when(F.col("last").isNotNull(), F.col("n")).alias("n")),
    )
    counts = whole.select("lang", F.inline(both)).where((F.col("n") >= least) | (F.col("phrase") == ""))
    return counts.groupBy("lang", "phrase").agg(F.max("n").alias("n"))


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of two or three words that hold together best, per language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  A-Z count
    as a-z.  ``[.,;:!?]`` and line breaks end a piece, spaces and tabs a word.  A
    phrase must occur ``least`` times within pieces.  Cut in two, it scores a
    million times its squared count by the product of both parts' counts; the
    lowest-scoring cut counts, the earliest of equal ones.  Phrases inside a
    longer one that has ``covered`` percent of their count or more are left out.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, those of its parts
    ``l`` and ``r``, the language's words ``n`` and ``score``, for the ``top``
    phrases of each language.  Rows without a language count as language
    ``und``, null texts as empty, repeated rows each for itself; an empty table
    gives no rows.  Counts must stay below 10**15, so that all products fit.
    """
    counts = saved(phrase_counts(docs, least), "phrase-counts")
    phrases = counts.where("phrase like '% %'").withColumn("words", F.split("phrase", " "))
    phrases = phrases.withColumnRenamed("n", "a")
    size = F.size("words")

    # The counts of both parts of every cut.
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    sides = {"l": F.slice("words", 1, F.col("k")), "r": F.slice("words", F.col("k") + 1, size)}
    parts = F.create_map(*(column for side, part in sides.items() for column in (F.lit(side), F.array_join(part, " "))))
    parts = cuts.select("lang", "phrase", "a", "k", F.explode(parts).alias("side", "part"))
    parts = parts.join(counts.select("lang", F.col("phrase").alias("part"), "n"), ["lang", "part"])
    both = (F.max(F.when(F.col("side") == side, F.col("n"))).alias(side) for side in sides)
    score = F.expr("(1000000 * cast(a as decimal(16,0)) * a) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = parts.groupBy("lang", "phrase", "a", "k").agg(*both).withColumn("score", score)
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.array(*(F.array_join(F.slice("words", start, 2), " ") for start in (1, 2))))
    longer = phrases.where(size == 3).select("lang", inner.alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))
    )

    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # First within parts of a language, so that none is sorted in one task.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    kept = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    ranked = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
