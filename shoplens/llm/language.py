"""Identifying the language of texts by their nearest centroid.

A text's byte trigrams, weighted by TF-IDF and scaled to length one, are compared
with several clustered centroids per language by cosine.  A text far from all of
them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import texts

#: About so many labelled texts are learned from, shared evenly by the languages,
#: but not fewer than so many of each.
SAMPLE, LEAST_SAMPLE = 1600, 20
CENTROIDS = 4
#: Learned texts of a language that its own rejection distance leaves out.
FAR_SHARE = 0.002
_SLOTS = 1 << 14
#: A-Z count as a-z; whatever ASCII character is no letter counts as a space.
_LETTERS = np.array([c | 32 if chr(c).isalpha() and c < 128 else c if c > 127 else 32 for c in range(256)], np.uint32)


class Model(NamedTuple):
    """Rarity of each trigram slot, centroids, the language of each and the least
    cosine that its texts have."""

    rarity: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    least: np.ndarray
    languages: list[str]


def counts(text: np.ndarray) -> np.ndarray:
    """How often a text has the trigrams of each slot."""
    letters = _LETTERS[text]
    letters = np.concatenate([letters[:0], np.full(1, 32, np.uint32), letters, np.full(1, 32, np.uint32)])
    # Runs of spaces are one.
    letters = letters[np.r_[True, (letters[1:] != 32) | (letters[:-1] != 32)]]
    slot = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1]) * np.uint32(0x85EBCA6B) + letters[2:]
    return np.bincount((slot * np.uint32(0xC2B2AE35)) >> np.uint32(18), minlength=_SLOTS)


def _scaled(frequency: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weighted = np.log1p(frequency) * rarity
    return weighted / np.maximum(np.linalg.norm(weighted, axis=-1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means, begun from the texts farthest from those chosen before."""
    centres = vectors.mean(axis=0, keepdims=True)
    while len(centres) < min(count, len(vectors)):
        centres = np.concatenate([centres, vectors[[np.argmin((vectors @ centres.T).max(axis=1))]]])
    for _ in range(10):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = np.array([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def fit(frequencies: np.ndarray, languages: np.ndarray) -> Model:
    """Learn from a row of trigram counts per text."""
    names = sorted(set(languages.tolist()))
    rarity = np.log((1 + len(frequencies)) / (1 + np.count_nonzero(frequencies, axis=0))).astype(np.float32) + 1
    vectors = _scaled(frequencies.astype(np.float32), rarity)
    centres = [_clusters(vectors[languages == name], CENTROIDS) for name in names]
    least = [np.quantile((vectors[languages == n] @ c.T).max(axis=1), FAR_SHARE) for n, c in zip(names, centres, strict=True)]
    owner = np.repeat(np.arange(len(names)), [len(c) for c in centres])
    return Model(rarity, np.concatenate([*centres, np.zeros((0, _SLOTS))]).astype(np.float32), owner, np.array(least), names)


def learn(labelled: DataFrame) -> Model:
    """Fit a model to texts labelled by ``lang``.

    Null labels and null or empty texts are left out and copies count once.  Each
    language gives about the same number of texts, chosen by a hash of the text, so
    that rare languages are learned too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.minimum(counts(text), 65535).astype(np.uint16).tobytes() for text in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.binary())], names=["lang", "counts"])

    labelled = labelled.select("text", F.col("lang").cast("string")).where("lang is not null and text != ''")
    # A row per language, as the model has them.
    sizes = labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()
    most = max(LEAST_SAMPLE, SAMPLE // max(1, len(sizes)))
    parts = F.create_map(*(F.lit(value) for lang, n in sizes for value in (lang, -(-n // most))))
    chosen = F.pmod(F.xxhash64("text"), parts[F.col("lang")]) == 0 if sizes else F.lit(False)
    sample = labelled.where(chosen).distinct()
    table = sample.mapInArrow(count, "lang string, counts binary").toArrow()
    rows = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint16).reshape(-1, _SLOTS)
    return fit(rows, np.array(table["lang"].to_pylist(), object))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add each text's nearest language.

    ``docs`` needs ``text``; columns named like the new ones are replaced.
    ``lang_pred`` is a learned language, ``score`` its cosine (0 to 1) and
    ``rejected`` says that the text is farther from it than its texts are.  A null
    text or one without a letter gets ``und``, 0 and true, as does every text if
    no language was learned.  Ties go to the first language in alphabetical order.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def nearest(column: pa.Array) -> pa.Array:
        names, cosines, far = [], [], []
        for text in texts(column):
            frequency = counts(text)
            cosine = model.centroids @ _scaled(frequency.astype(np.float32), model.rarity)
            best = int(np.argmax(cosine)) if len(cosine) else 0
            names.append(model.languages[model.owner[best]] if len(cosine) else "und")
            cosines.append(float(np.clip(cosine[best], 0, 1)) if len(cosine) else 0.0)
            far.append(not len(cosine) or bool(cosine[best] < model.least[model.owner[best]]))
        kinds = pa.string(), pa.float64(), pa.bool_()
        columns = [pa.array(c, k) for c, k in zip((names, cosines, far), kinds, strict=True)]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "rejected"])

    text = F.col("text").cast("string")
    nothing = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("nearest language", F.when(lettered, nearest(text)).otherwise(nothing))
    new = {name: F.col(f"nearest language.{name}") for name in ("lang_pred", "score", "rejected")}
    return found.withColumns(new).drop("nearest language")
