"""Vectorised word handling inside Arrow tasks: texts in, codes of distinct words out.

A batch of texts becomes one flat array of word codes plus offsets, so that
work per word (hashing, tokenizing) is done once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20


@dataclass
class Words:
    """Words of a batch: ``codes[offsets[i]:offsets[i + 1]]`` index ``distinct`` for text i."""

    distinct: list[str]
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self, letters: int | None = None) -> np.ndarray:
        """64-bit hash of every word, or of its first ``letters``, in place order."""
        own = np.fromiter(
            (xxhash.xxh3_64_intdigest(w[:letters]) for w in self.distinct),
            np.uint64,
            len(self.distinct),
        )
        return own[self.codes]


def byte_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``most`` bytes, each with its first row; nulls become ''."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def encode_lists(lists: pa.Array, drop_empty: bool) -> Words:
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    distinct = list(coded.dictionary.to_numpy(zero_copy_only=False))
    if drop_empty and "" in distinct:
        real = codes != distinct.index("")
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        codes = codes[real]
    return Words(distinct, codes, offsets.astype(np.int64))


def split_words(texts: pa.Array) -> Words:
    """Words between ASCII white space, A-Z lower-cased, of texts without nulls."""
    return encode_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)), drop_empty=True)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each span of ``offsets``; 0 for an empty one."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the spans [start, start + length), one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def translate(texts: pa.Array, table: bytes) -> pa.Array:
    """Replace single bytes of texts without nulls; ``table`` maps bytes from 128 on to themselves."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    data = b"".join(texts.cast(pa.binary()).to_numpy(zero_copy_only=False)).translate(table)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(data))


#: ASCII letters in lower case and digits stay, other ASCII characters become spaces.
PLAIN_WORDS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
