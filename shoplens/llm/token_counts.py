"""Counting the tokens of texts without building them.

Byte-pair encoding starts from a word's bytes and merges neighbours by rank.
Each merge takes one symbol away, so a word has as many tokens as it has bytes
minus merges, and no token id is ever looked up or kept.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The word pattern of byte-level vocabularies.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_REMEMBERED_WORDS = 300_000
_REMEMBERED_LENGTH = 40


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself where it
    is printable in Latin-1, else the next free one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(byte if byte in printable else next(free)) for byte in range(256)]


class TokenCounter(dict):
    """The number of tokens of each word, remembered for frequent short ones."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as file:
            vocabulary = json.load(file)
        self._letters = _byte_letters()
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(vocabulary["model"]["merges"])}
        added = sorted((token["content"] for token in vocabulary["added_tokens"]), key=len, reverse=True)
        self._added = regex.compile("|".join(map(regex.escape, added)) or r"(?!)")

    def merged(self, word: str) -> int:
        """The number of symbols left once no neighbours can be merged.

        Neighbours wait in a heap by rank, the leftmost of a rank first; symbols
        are a linked list, so a merge changes only the two pairs around it.
        """
        symbols = [self._letters[byte] for byte in word.encode()]
        end, rank = len(symbols), self._ranks.get
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # The rank of each symbol with its next one, None if they don't merge.
        current = [*map(rank, zip(symbols, symbols[1:])), None]
        heap = [(r, at) for at, r in enumerate(current) if r is not None]
        heapify(heap)
        count = end
        while heap:
            popped, left = heappop(heap)
            if current[left] != popped:
                continue  # One of the two has been merged since.
            right = after[left]
            symbols[left] += symbols[right]
            current[left] = current[right] = None
            after[left] = following = after[right]
            count -= 1
            if following < end:
                before[following] = left
                current[left] = new = rank((symbols[left], symbols[following]))
                if new is not None:
                    heappush(heap, (new, left))
            previous = before[left]
            if previous >= 0:
                current[previous] = new = rank((symbols[previous], symbols[left]))
                if new is not None:
                    heappush(heap, (new, previous))
        return count

    def __missing__(self, word: str) -> int:
        count = self.merged(word)
        if len(word) <= _REMEMBERED_LENGTH:
            if len(self) >= _REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """The tokens of a whole text; each added token in it, such as
        ``<|endoftext|>``, is one."""
        start = total = 0
        for added in self._added.finditer(text):
            total += 1 + sum(map(self.__getitem__, WORDS.findall(text, start, added.start())))
            start = added.end()
        return total + sum(map(self.__getitem__, WORDS.findall(text, start)))


@lru_cache(maxsize=1)
def counter(vocabulary_file: str) -> TokenCounter:
    return TokenCounter(vocabulary_file)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``vocabulary_file`` is a byte-level vocabulary with its merges, in JSON, at
    a path that every executor has.  Returns ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and whether they are over the ``limit``, a row per row: a null
    text counts as empty and has no tokens, repeated rows are counted each for
    itself, an empty table gives no rows.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(vocabulary_file).count
        for batch in batches:
            tokens = [count(text.as_py() or "") for text in batch.column("text")]
            columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    rows = docs.select("doc_id", "text", n_bytes)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    counts = rows.mapInArrow(counted, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
