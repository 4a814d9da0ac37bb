"""Hashes of the words and word shingles of whole texts.

Tasks call these functions on one text at a time, so memory follows the
longest text and never the partition.  A word's hash is a polynomial of its
bytes modulo 2**64, taken from one running sum over the text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character but letters and digits also ends a word.
_PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

_BYTES = np.random.default_rng(20120319).integers(1, 2**63, 256, dtype=np.uint64) | _U64(1)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return values ^ (values >> _U64(32))


def unspaced_letters(text: np.ndarray) -> np.ndarray:
    """Where the letters of scripts without spaces between words begin: Chinese,
    Japanese, Thai, Lao, Burmese and Khmer."""
    at = np.flatnonzero(text[:-1] >= 0xE0)
    lead, then = text[at], text[at + 1]
    east = ((lead >= 0xE3) & (lead <= 0xE9) & ((lead > 0xE3) | (then > 0x80))) | ((lead == 0xF0) & (then >= 0xA0))
    thai_lao = (lead == 0xE0) & (then >= 0xB8) & (then <= 0xBB)
    return at[east | thai_lao | ((lead == 0xE1) & ((then <= 0x82) | (then == 0x9E) | (then == 0x9F)))]


def word_hashes(
    text: np.ndarray, punctuation: bool = False, letters: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte offsets where words start and end, and the words' hashes.

    ``text`` holds the UTF-8 bytes.  Words are runs of bytes other than ASCII
    white space; with ``punctuation``, ASCII punctuation separates them too, and
    with ``letters``, each letter of a script without spaces is a word.  A-Z count
    as a-z.
    """
    inside = np.zeros(len(text) + 2, bool)
    np.logical_not((_PUNCTUATION if punctuation else _WHITE)[text], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    if letters and text.max() >= 0xE0:
        first = unspaced_letters(text)
        cuts = np.union1d(first, first + 3 + (text[first] >= 0xF0))
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        starts, ends = np.union1d(starts, cuts), np.union1d(ends, cuts)
    size = 1 << max(17, int(len(text)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTES[text] * up[: len(text)], out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * down[starts])


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` words, in text order."""
    total = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        total = total * _U64(_BASE) + words[k : k + len(total)]
    return mix(total)


def shingle_set(text: np.ndarray, width: int = 5) -> np.ndarray:
    """The distinct shingles of a text, sorted.

    A text of fewer words gives its whole word sequence as one shingle; one
    without words gives none.
    """
    words = word_hashes(text)[2]
    if not len(words):
        return words
    return np.unique(shingles(words, min(width, len(words))))


def texts(column: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column, without copying; a
    null text is empty."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return [np.zeros(0, np.uint8)] * len(column)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)
    return [data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
