"""Hashes of words and word shingles for whole batches of texts.

A word is a run of characters other than space and ASCII controls 9 to 13, with
A-Z lower-cased. All words of a batch are hashed with a handful of numpy passes:
the hash of a word is a polynomial in a fixed odd base modulo 2**64, read off one
running sum over the bytes of the batch. Equal words have equal hashes in any
task; the chance that two given different shingles share one is about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b"\t\n\v\f\r "
BASE = 0x9E3779B97F4A7C15
STEP = 0xD6E8FEB86659FD93
# Texts are taken together until they hold this many bytes.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _byte_codes() -> np.ndarray:
    """Per byte a random 64-bit code, the same for A and a."""
    byte = np.arange(256, dtype=np.uint64)
    upper = (byte >= ord("A")) & (byte <= ord("Z"))
    return mix(np.where(upper, byte + np.uint64(32), byte) + np.uint64(BASE))


@lru_cache(2)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as (index of the first, their UTF-8 bytes, bounds of each); null counts as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
        yield at, data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
        at = end


def word_spans(data: np.ndarray, bounds: np.ndarray, spaces: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends: runs of bytes other than ``spaces`` that don't cross ``bounds``."""
    in_word = np.ones(256, dtype=bool)
    in_word[list(spaces)] = False
    word = np.zeros(len(data) + 1, dtype=bool)
    word[:-1] = in_word[data]
    before = np.zeros_like(word)
    before[1:] = word[:-1]
    before[bounds] = False
    starts = np.flatnonzero(word & ~before)
    after = np.zeros_like(word)
    after[:-1] = word[1:]
    after[bounds[1:] - 1] = False  # for an empty text this is the end of the text before it
    return starts, np.flatnonzero(word & ~after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of the bytes in each span."""
    bits = max(20, int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes()[data] * _powers(BASE, bits)[: len(data)], out=total[1:])
    inverse = _powers(pow(BASE, -1, 1 << 64), bits)
    return mix((total[ends] - total[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each bound the number of words before it."""
    starts, ends = word_spans(data, bounds)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes.

    A text with fewer words than ``width`` has its whole word sequence as one
    shingle; a text without words has none.
    """
    steps = _powers(STEP, 10)[:width]
    for _, data, bounds in text_slices(texts):
        words, first = word_hashes(data, bounds)
        rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            rolled += words[k : k + len(rolled)] * steps[k]
        rolled = mix(rolled)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            elif b > a:
                yield mix(np.sum(words[a:b] * steps[: b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield words[:0]
