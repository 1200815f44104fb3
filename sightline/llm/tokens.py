"""Token ids of whole texts by a byte-pair encoding.

The encoding never joins characters across a space that stands between two other
characters, so a text is the sequence of its words, each with the space before it.
A batch of texts is split into words, each distinct word is encoded once, and the
ids are put together by index. Texts where spaces meet other white space are encoded
whole. The ids are those of the whole text
in either case.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

# How a text is cut before pairs are merged: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern's engine can't look ahead from longer runs of white space.
LONG_SPACE = re.compile(r"\s{10000,}")
MOST_WORD = 10_000


class BatchTokenizer:
    def __init__(self, ranks: str):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        # The narrowest type that holds every id.
        self.dtype = np.dtype("<u2" if max(merges.values()) < 1 << 16 else "<u4")
        self.opens_word = np.zeros(max(merges.values()) + 1, dtype=bool)
        self.opens_word[[i for token, i in merges.items() if token.startswith(b" ")]] = True

    def whole(self, text: str) -> list[int]:
        """The ids of any text."""
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last character of a run belongs to the word after it.
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self.encoding.encode_ordinary(text[at : run.start()])
            ids += self.encoding._encode_single_piece(text[run.start() : end])
            at = end
        return ids + self.encoding.encode_ordinary(text[at:])

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each with a space before it, and the place where each begins."""
        text = "".join(" " + word for word in words.to_pylist())
        ids = np.array(self.encoding.encode_ordinary(text), dtype=self.dtype)
        return ids, np.flatnonzero(self.opens_word[ids])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text followed by ``end_id``, and the number of ids of each."""
        texts = texts.cast(pa.large_string()).fill_null("")
        split = pc.split_pattern(texts, " ")
        sizes = pc.list_value_length(split).to_numpy()
        words = split.flatten().dictionary_encode()
        index, distinct = words.indices.to_numpy().astype(np.int64), words.dictionary
        first = np.cumsum(sizes) - sizes
        # A space next to other white space belongs to a longer run.
        plain = pc.and_(pc.equal(distinct, pc.utf8_trim_whitespace(distinct)), pc.greater(pc.binary_length(distinct), 0))
        plain = pc.and_(plain, pc.less(pc.binary_length(distinct), MOST_WORD)).to_numpy(zero_copy_only=False)
        undivided = np.logical_or.reduceat(~plain[index], first) if len(first) else np.zeros(0, dtype=bool)
        ids, begin = self._words(distinct.filter(pa.array(plain)))
        # Entries to put together: the distinct words, each text's start (or the whole text), the end id, and nothing.
        starts = [
            self.whole(texts[i].as_py()) if alone else self.encoding.encode_ordinary(distinct[index[at]].as_py())
            for i, (alone, at) in enumerate(zip(undivided, first, strict=True))
        ]
        lengths = np.zeros(len(distinct) + len(texts) + 2, dtype=np.int64)
        lengths[: len(distinct)][plain] = np.diff(np.append(begin, len(ids)))
        lengths[len(distinct) : -1] = [*map(len, starts), 1]
        ids = np.concatenate([ids, np.fromiter((x for e in starts for x in e), self.dtype), np.array([end_id], self.dtype)])
        index[np.repeat(undivided, sizes)] = len(lengths) - 1
        index[first] = len(distinct) + np.arange(len(texts))
        index = np.insert(index, first + sizes, len(lengths) - 2)
        taken = lengths[index]
        shift = (np.cumsum(lengths) - lengths)[index] - (np.cumsum(taken) - taken)
        ids = ids[np.repeat(shift, taken) + np.arange(taken.sum())]
        return ids, np.add.reduceat(taken, first + np.arange(len(texts))) if len(texts) else taken


@lru_cache(1)
def batch_tokenizer(ranks: str) -> BatchTokenizer:
    """One tokenizer per worker process, kept between tasks."""
    return BatchTokenizer(ranks)
