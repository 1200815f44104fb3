"""Byte n-grams of whole texts as numbers below a fixed size, for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sightline.llm.shingles import text_slices


def _letters() -> np.ndarray:
    """Per byte: itself, with A-Z lower-cased and all other ASCII as a space."""
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    table[:97] = np.where((table[:97] >= 97), table[:97], 32)
    table[123:128] = 32
    return table


def gram_numbers(texts: pa.Array, width: int, size: int, letters_only: bool) -> Iterator[np.ndarray]:
    """Per text: the number of each of its byte n-grams, in order; none for a text shorter than ``width``.

    With ``letters_only``, case and everything in ASCII but letters are ignored.
    """
    table = _letters() if letters_only else np.arange(256, dtype=np.uint32)
    for _, data, bounds in text_slices(texts):
        codes = table[data]
        if letters_only:  # À to Þ are the bytes C3 80 to C3 9E, their small letters C3 A0 to C3 BE
            second = np.flatnonzero(codes[:-1] == 0xC3) + 1
            codes[second] |= 0x20
        value = np.zeros(max(0, len(codes) - width + 1), dtype=np.uint32)
        for k in range(width):
            value = value * np.uint32(257) + codes[k : k + len(value)]
        value = (value * np.uint32(2654435761)) >> np.uint32(7)
        value %= np.uint32(size)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield value[a : max(a, b - width + 1)]
