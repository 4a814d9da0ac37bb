"""Packing tokenised documents into sequences of one length.

Harmonic packing: the capacity's reciprocals (1/1, 1/2, 1/3 ... of a sequence)
are the classes, and a sequence of class k holds exactly k pieces.  Documents
are cut so that each piece fills its class, which leaves almost no padding.
Every task fills its own sequences, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from array import array
from collections.abc import Iterator
from contextlib import suppress
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
    " sequence_id long, offset long, tokens binary"
)

#: The word pattern that belongs to the byte-level vocabulary.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED_WORDS = 400_000


class _RunOfSpaces(Exception):
    """A text that can't be encoded word by word."""


class ByteTokenizer(dict):
    """Token ids as little-endian 32-bit bytes, remembered for each word.

    A single space always begins a word in this vocabulary, so a text without
    runs of white space can be encoded word by word; other texts are encoded
    whole.  A fixed number of words is remembered.  Texts that hold one of the
    vocabulary's added tokens, such as ``<|endoftext|>``, are left to the
    vocabulary's own tokenizer.
    """

    def __init__(self, vocabulary_file: str, ranks_file: str):
        import tiktoken

        self._vocabulary_file, self._whole = vocabulary_file, None
        with open(vocabulary_file, encoding="utf-8") as vocabulary:
            self._added = [token["content"] for token in json.load(vocabulary)["added_tokens"]]
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def _encode(self, text: str) -> bytes:
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _RunOfSpaces
        ids = self._encode(" " + word)
        if len(self) < _REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def _encode_added(self, text: str) -> bytes:
        from tokenizers import Tokenizer

        self._whole = self._whole or Tokenizer.from_file(self._vocabulary_file)
        return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return self._encode_added(text)
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            with suppress(_RunOfSpaces):
                return self._encode(first) + b"".join(map(self.__getitem__, rest))
        return self._encode(text)


@lru_cache(maxsize=2)
def tokenizer(folder: str) -> ByteTokenizer:
    return ByteTokenizer(*(os.path.join(folder, f"byte_bpe_50k.{kind}") for kind in ("json", "tiktoken")))


def cuts(length: int, capacity: int) -> Iterator[int]:
    """Lengths of the pieces of a document: each the largest reciprocal part of
    the capacity that still fits, so a few pieces reach any length."""
    while length:
        piece = capacity // -(-capacity // length) if length < capacity else capacity
        yield piece
        length -= piece


class Sequences:
    """One task's open sequences, one for each class of pieces."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list] = {}

    def add(self, piece: tuple, length: int) -> list[tuple]:
        """Put a piece with those of its class; the whole sequence once full."""
        waiting = self.open.setdefault(length, [])
        waiting.append(piece)
        if len(waiting) < self.capacity // length:
            return []
        return self._close(self.open.pop(length))

    def _close(self, pieces: list) -> list[tuple]:
        sequence, self.next_id, offset, placed = self.next_id, self.next_id + 1, 0, []
        for piece in pieces:
            placed.append((*piece[:-1], sequence, offset, piece[-1]))
            offset += piece[2]
        return placed

    def rest(self) -> Iterator[list[tuple]]:
        """What no class filled shares sequences, the longest pieces first,
        each in the first sequence that has room."""
        shared: list[list] = []
        room: list[int] = []
        for piece in sorted((p for pieces in self.open.values() for p in pieces), key=lambda p: -p[2]):
            at = next((i for i, free in enumerate(room) if free >= piece[2]), len(shared))
            if at == len(shared):
                shared.append([])
                room.append(self.capacity)
            shared[at].append(piece)
            room[at] -= piece[2]
        self.open = {}
        return map(self._close, shared)


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut and place the token ids of every document.

    ``docs`` needs ``doc_id`` and ``text``; a null or empty text has only the
    closing ``end_id``, repeated rows are packed each for itself, other columns
    are ignored and an empty table gives no pieces.  A row of the result is a
    piece: ``start`` and ``length`` in its document, ``ids_crc32`` of its ids,
    the document's ``doc_tokens``, where it lies (``sequence_id``, ``offset``)
    and the ids themselves as 32-bit little-endian ``tokens``.  ``sequence_id``
    follows from the partition, so a repeated task places pieces alike.
    """
    end = np.array([end_id], "<u4").tobytes()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(tokenizer_dir)
        encode = words.encode
        sequences = Sequences(capacity, TaskContext.get().partitionId() << 33)
        schema = pa.schema(
            [(n, pa.binary() if n == "tokens" else pa.int64()) for n in (f.split()[0] for f in PIECES.split(","))]
        )

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)],
                schema=schema,
            )

        done: list[tuple] = []
        for part in batches:
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                total, start = len(ids) // 4, 0
                for length in cuts(total, capacity):
                    piece = ids[4 * start : 4 * (start + length)]
                    done += sequences.add((doc_id, start, length, zlib.crc32(piece), total, piece), length)
                    start += length
                if len(done) > 2_000:
                    yield batch(done)
                    done = []
        for placed in sequences.rest():
            done += placed
        if done:
            yield batch(done)
        # The process goes on to other tasks.
        words.clear()
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(place, PIECES)
