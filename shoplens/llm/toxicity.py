"""Scoring texts for toxicity by their most toxic word.

Words are compared by a subsequence string kernel: two words are alike if they
share triples of characters in order, and a triple with gaps counts less.  So an
insult with another ending, or with characters put between its letters, is still
near the insult.  A support vector machine works on the words' similarities to
landmark words (the Nyström method).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import texts, word_hashes

#: At most about so many labelled documents are learned from.
SAMPLE = 4000
#: A triple spans so many characters at most; each gap costs a factor.
SPAN, GAP = 5, 0.8
LANDMARKS, NEGATIVES = 256, 8000
#: An insult is in so many toxic documents at least, and in almost no others.
LEAST_DOCUMENTS = 3
#: A word in so many toxic documents that are no copies of each other is surely one.
UNLIKE_DOCUMENTS = 10
#: Characters that disguise an insult when put between its letters.
_PUT_IN = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789", np.uint8)
_SLOTS = 1 << 16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CHUNK_BYTES = 1 << 18


class Words(NamedTuple):
    """Words between marks for their start and end, in one array of bytes."""

    data: np.ndarray
    owner: np.ndarray
    count: int

    @classmethod
    def cut(cls, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Words:
        sizes = ends - starts + 2
        owner = np.repeat(np.arange(len(starts)), sizes)
        last = np.cumsum(sizes)
        place = np.arange(len(owner)) - np.repeat(last - sizes, sizes)
        found = _LOWER[data[np.clip(np.repeat(starts, sizes) + place - 1, 0, max(0, len(data) - 1))]]
        found[last - sizes], found[last - 1] = 1, 2
        return cls(found, owner, len(starts))

    @classmethod
    def of(cls, words: list[bytes]) -> Words:
        ends = np.cumsum([len(word) for word in words], dtype=np.int64)
        return cls.cut(np.frombuffer(b"".join(words), np.uint8), ends - [len(word) for word in words], ends)

    def triples(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Word, slot and weight of each triple; a word's weights have length one."""
        data = self.data.astype(np.uint32)
        for middle, end in combinations(range(1, SPAN), 2):
            at = np.flatnonzero(self.owner[:-end] == self.owner[end:])
            slot = (data[at] * np.uint32(0x9E3779B1) + data[at + middle]) * np.uint32(0x85EBCA6B) + data[at + end]
            yield self.owner[at], (slot * np.uint32(0xC2B2AE35)) >> np.uint32(16), GAP ** (end - 2)

    def lengths(self) -> np.ndarray:
        sizes = np.bincount(self.owner, minlength=self.count)
        squares = sum(np.maximum(sizes - end, 0) * GAP ** (2 * end - 4) for _, end in combinations(range(1, SPAN), 2))
        return np.sqrt(np.maximum(squares, 1))

    def scores(self, weights: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """The product of each word's triples and the slots' weights.  ``rows`` tells
        which of the weights each slot has, else each has its own."""
        total = np.zeros((self.count, *weights.shape[1:]), np.float64)
        for owner, slot, weight in self.triples():
            slot = slot if rows is None else rows[slot]
            if weights.ndim == 1:
                total += weight * np.bincount(owner, weights[slot], self.count)
            elif len(owner):
                first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                total[owner[first]] += weight * np.add.reduceat(weights[slot], first, axis=0)
        return (total.T / self.lengths()).T


def _scores(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    """The scores of any number of words, a part of them at a time."""
    parts = (Words.of(words[at : at + 20_000]) for at in range(0, len(words), 20_000))
    return np.concatenate([np.zeros(0), *(part.scores(weights) for part in parts)])


class Model(NamedTuple):
    """Weights of triples, the bias of a word, and a document's calibration."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -30, 30)))


def _machine(features: np.ndarray, toxic: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, both classes
    weighing the same.  The last feature is 1, and its weight is the bias."""
    sign, share = np.where(toxic, 1.0, -1.0), np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    weights, inside = np.zeros(features.shape[1]), np.ones(len(features), bool)
    for _ in range(30):
        some = features[inside] * share[inside, None]
        weights = np.linalg.solve(some.T @ features[inside] + penalty * np.eye(len(weights)), some.T @ sign[inside])
        before, inside = inside, sign * (features @ weights) < 1
        if (before == inside).all():
            break
    return weights


def _insults(documents: list[np.ndarray], clean: np.ndarray, often: np.ndarray, every: list[bytes]) -> list[bytes]:
    """Words that tell toxic documents from others: those in many unlike documents,
    then each most frequent one that explains documents without the words before it."""
    telling = (often >= LEAST_DOCUMENTS) & (often > 50 * clean)
    # Near copies mostly have the same first word in a random order, and so count once.
    order = np.random.default_rng(3).permutation(len(every))
    pairs = {(word, order[words].min()) for words in documents for word in words[telling[words]].tolist()}
    unlike = np.bincount(np.array([word for word, _ in pairs], np.int64), minlength=len(every))
    sure = np.flatnonzero(unlike >= UNLIKE_DOCUMENTS)
    chosen = [every[w] for w in sorted(sure.tolist(), key=lambda w: (-unlike[w], every[w]))]
    left = [words[telling[words]] for words in documents if not np.isin(words, sure).any()]
    while left:
        counts = np.bincount(np.concatenate(left), minlength=len(every))
        if counts.max(initial=0) < LEAST_DOCUMENTS:
            break
        word = max(np.flatnonzero(counts == counts.max()).tolist(), key=lambda w: (often[w], every[w]))
        chosen.append(every[word])
        left = [words for words in left if word not in words]
    return chosen


def _disguised(words: list[bytes]) -> list[bytes]:
    """Each word with a character put in at each place between its letters."""
    draw = np.random.default_rng(2)
    return [
        word[:at] + bytes([draw.choice(_PUT_IN)]) + word[at:]
        for word in words
        for at in range(1, len(word))
        if word[at] & 0xC0 != 0x80
    ]


def fit(words: list[bytes], toxic: np.ndarray) -> Model:
    """Learn from documents' distinct words, joined by spaces, and their labels."""
    first = dict(zip(words, toxic.tolist(), strict=True))  # copies count once
    number: dict[bytes, int] = {}
    documents = [np.array([number.setdefault(w, len(number)) for w in text.split()], np.int32) for text in first]
    labels, every = np.array(list(first.values()), bool), list(number)
    del first, number
    marked = [found for found, label in zip(documents, labels, strict=True) if label]
    often = np.bincount(np.concatenate([np.zeros(0, np.int32), *marked]), minlength=len(every))
    clean = np.bincount(np.concatenate([np.zeros(0, np.int32), *documents]), minlength=len(every)) - often
    insults = _insults(marked, clean, often, every)
    never = Model(np.zeros(_SLOTS, np.float32), -1.0, 1.0, -3.0)
    if not insults or not clean.any():
        return never

    others = [every[w] for w in sorted(np.flatnonzero(clean).tolist(), key=lambda w: (-clean[w], every[w]))]
    suspects = [every[w] for w in np.flatnonzero((often >= LEAST_DOCUMENTS) & (clean == 0))]
    random = np.random.default_rng(1).permutation(len(others))[:NEGATIVES]
    negatives = np.unique(np.r_[np.arange(min(len(others), NEGATIVES // 4)), random])
    for _ in range(3):
        few, disguised = insults[: LANDMARKS // 4], _disguised(insults)
        marks = [*few, *disguised[:: max(1, -(-len(disguised) // (LANDMARKS // 4)))]]
        landmarks = Words.of([*marks, *(others[i] for i in negatives[-(LANDMARKS - len(marks)) :])])
        # Few slots have triples of landmarks; the others share an empty row.
        used = np.unique(np.concatenate([slot for _, slot, _ in landmarks.triples()]))
        rows = np.full(_SLOTS, len(used), np.int32)
        rows[used] = np.arange(len(used))
        slots = np.zeros((len(used) + 1, landmarks.count), np.float32)
        lengths = landmarks.lengths()
        for owner, slot, weight in landmarks.triples():
            np.add.at(slots, (rows[slot], owner), weight / lengths[owner])
        values, vectors = np.linalg.eigh(landmarks.scores(slots, rows))
        root = vectors / np.sqrt(np.maximum(values, 1e-3))
        positives = [*insults, *disguised]
        examples = [*positives, *(others[i] for i in negatives)]
        near = np.concatenate([Words.of(examples[at : at + 500]).scores(slots, rows) for at in range(0, len(examples), 500)])
        near = np.c_[near @ root, np.ones(len(near))]
        weights = _machine(near, np.arange(len(examples)) < len(positives))
        shares = (root @ weights[:-1]).astype(np.float32)
        parts = [slots[rows[at : at + 4096]] @ shares for at in range(0, _SLOTS, 4096)]
        model = never._replace(weights=np.concatenate(parts), bias=float(weights[-1]))
        del slots, near  # The largest arrays, before the next round makes its own.
        # Next, the harmless words that look worst, and other words of toxic documents that look toxic.
        hardest = np.argsort(_scores(others, model.weights))[-NEGATIVES // 4 :]
        negatives = np.r_[np.setdiff1d(negatives, hardest), hardest]
        if suspects:
            looks = _scores(suspects, model.weights) + model.bias
            insults = [*few, *(w for w, look in zip(suspects, looks, strict=True) if look > 0 and w not in few)]

    score = _scores(every, model.weights) + model.bias
    worst = np.array([score[found].max(initial=-1.0) for found in documents])
    return model._replace(**_calibrated(worst, labels))


def _calibrated(worst: np.ndarray, toxic: np.ndarray) -> dict[str, float]:
    """Slope and shift of a logistic curve from the worst word to the label.  The
    rarer class weighs more, by the root of how rare it is."""
    share = np.where(toxic, max(1, toxic.sum()), max(1, (~toxic).sum())) ** -0.5
    share *= len(toxic) / share.sum()
    inputs, target = np.c_[worst, np.ones(len(worst))], np.where(toxic, 0.98, 0.02)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slopes = (inputs.T * (share * p * (1 - p))) @ inputs + 1e-6 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(slopes, inputs.T @ (share * (target - p)) - 1e-6 * curve), -2, 2)
    return {"slope": float(curve[0]), "shift": float(curve[1])}


def _spelled_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Runs of three or more single letters in one text, each joined to a word,
    and the texts they are in."""
    single = ends - starts == 1
    first = np.flatnonzero(np.r_[True, ~(single[1:] & single[:-1] & (owner[1:] == owner[:-1]))])
    sizes = np.diff(np.r_[first, len(starts)])
    words = [data[starts[a : a + n]].tobytes() for a, n in zip(first[sizes > 2], sizes[sizes > 2], strict=True)]
    return owner[first[sizes > 2]], words


def worst_words(some: list[np.ndarray], model: Model) -> np.ndarray:
    """The score of each text's most toxic word; -1 without words."""
    worst = np.full(len(some), -1.0)
    data = np.frombuffer(b" ".join(text.tobytes() for text in some), np.uint8)
    starts, ends, hashes = word_hashes(data, punctuation=True)
    if len(starts):
        owner = np.searchsorted(np.cumsum([len(text) + 1 for text in some]), starts, "right")
        _, index, place = np.unique(hashes, return_index=True, return_inverse=True)
        scores = Words.cut(data, starts[index], ends[index]).scores(model.weights) + model.bias
        np.maximum.at(worst, owner, scores[place])
        owner, words = _spelled_out(data, starts, ends, owner)
        if words:
            np.maximum.at(worst, owner, Words.of(words).scores(model.weights) + model.bias)
    return worst


def _chunks(some: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Runs of texts of about a quarter of a megabyte together, or of one longer text."""
    at, size = 0, 0
    for k, text in enumerate(some):
        size += len(text)
        if size >= _CHUNK_BYTES:
            yield some[at : k + 1]
            at, size = k + 1, 0
    if at < len(some):
        yield some[at:]


def learn(labelled: DataFrame) -> Model:
    """Fit a model to texts labelled by ``toxic`` (0 or 1).

    Rows with a null label are left out and copies count once.  Of more than 4,000
    rows, the texts of about so many are learned from, chosen by a hash of the text.  Without words that
    tell toxic texts from others, the model finds nothing toxic.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in texts(batch.column("text")):
                starts, ends, hashes = word_hashes(text, punctuation=True)
                index = np.unique(hashes, return_index=True)[1]
                lower = _LOWER[text]
                found.append(b" ".join(sorted(lower[a:b].tobytes() for a, b in zip(starts[index], ends[index], strict=True))))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("toxic")], names=["words", "toxic"])

    labelled = labelled.select("text", F.col("toxic").cast("int")).where("toxic is not null")
    parts = max(1, -(-labelled.count() // SAMPLE))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == 0).distinct()
    table = sample.mapInArrow(words, "words binary, toxic int").toArrow()
    order = np.argsort(np.array(table["words"].to_pylist(), object), kind="stable")
    return fit([table["words"][k].as_py() for k in order.tolist()], np.array(table["toxic"])[order] == 1)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add each text's ``score``, 0 to 1, and ``predicted``, 1 from 0.5 on.

    ``docs`` needs ``text``; columns named like the new ones are replaced.  Null
    and empty texts get the score of a text without toxic words.  Whole texts
    count, of any length.
    """

    @F.arrow_udf("double")
    def probability(column: pa.Array) -> pa.Array:
        worst = [worst_words(some, model) for some in _chunks(texts(column))]
        return pa.array(model.probability(np.concatenate([np.zeros(0), *worst])))

    scored = docs.withColumn("score", probability(F.col("text").cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
