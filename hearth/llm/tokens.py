"""Token counts and token ids of whole texts, encoded in Arrow batches.

Both tokenizers first split a text by a pattern and then merge inside each
part. Texts are split by that pattern here, so that each distinct part of a
slice is encoded once and a long text never reaches the tokenizer whole. A
worker keeps the parts it met first, which are the frequent ones. Letters that
Unicode added after version 15 may be split otherwise than the tokenizer does.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.ragged import Words, byte_slices, spread, sums

KEPT_PARTS = 250_000
#: Bytes of text that are split at once; what a worker needs for splitting is many times as much.
SPLIT_BYTES = 2 << 20
#: Texts with special tokens, or with the one letter that grows in lower case, are encoded whole.
WHOLE = r"<\||İ"
LETTER, NUMBER, WHITE, OTHER = range(4)
APOSTROPHE = ord("'")
#: What parts from a word after an apostrophe, by its first letter: the second letter, if there is one.
CONTRACTIONS = {"s": "", "t": "", "m": "", "d": "", "r": "e", "v": "e", "l": "l"}


@cache
def _kinds() -> np.ndarray:
    """The kind of every Unicode code point, as the tokenizers' patterns tell them apart."""
    kinds = np.full(0x110000, OTHER, np.int8)
    # All characters at once would take a worker's memory many times over what the kinds take.
    for start in range(0, len(kinds), 0x8000):
        points = np.arange(start, start + 0x8000, dtype="<u4")
        real = points[(points < 0xD800) | (points > 0xDFFF)]
        chars = pa.array(list(real.tobytes().decode("utf-32-le")), pa.string())
        for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"[\s\x0b\x{85}\p{Z}]")):
            kinds[real[pc.match_substring_regex(chars, pattern).to_numpy(zero_copy_only=False)]] = kind
    return kinds


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@cache
def _kept(path: str) -> dict[str, bytes]:
    return {}


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _encode(path: str, parts: list[str]) -> list[bytes]:
    """Ids of each part as little-endian unsigned 32-bit numbers.

    Printable ASCII goes straight to the tokenizer's merge model, where a
    leading space is written as its byte-level letter; the rest goes through
    the whole tokenizer.
    """
    tokenizer, kept = _tokenizer(path), _kept(path)
    merge = tokenizer.model.tokenize
    out = [kept.get(p) for p in parts]
    other = []
    for i, ids in enumerate(out):
        if ids is None:
            part = parts[i]
            if part.isascii() and part.isprintable():
                out[i] = _packed([t.id for t in merge(part.replace(" ", "Ġ"))])
                if len(kept) < KEPT_PARTS:
                    kept[part] = out[i]
            else:
                other.append(i)
    batch = tokenizer.encode_batch_fast([parts[i] for i in other], add_special_tokens=False)
    for i, e in zip(other, batch, strict=True):
        out[i] = _packed(e.ids)
        if len(kept) < KEPT_PARTS:
            kept[parts[i]] = out[i]
    return out


def _parts(texts: pa.Array, lower: bool) -> Words:
    """Split the texts as the tokenizer does.

    A part is a run of letters, of numbers or of other characters; a
    byte-level one takes a space before it along, and the last white space of
    a run stands alone. The lower-casing tokenizer drops white space and takes
    numbers one by one.
    """
    if lower:
        composed = [unicodedata.normalize("NFC", t) for t in texts.to_numpy(zero_copy_only=False)]
        texts = pc.utf8_lower(pa.array(composed, pa.string()))
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    data = b"".join(texts.cast(pa.binary()).to_numpy(zero_copy_only=False))
    chars = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    at = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)  # the byte where each character starts
    kinds = _kinds()[chars]

    first = np.zeros(len(data) + 1, bool)
    first[ends] = True
    first = first[at]  # characters that open a text
    white = kinds == WHITE
    opens = first.copy()
    opens[1:] |= kinds[1:] != kinds[:-1]
    if lower:
        opens |= kinds == NUMBER
    else:
        word = np.flatnonzero(white[:-1] & ~white[1:] & ~first[1:])  # white space before a word
        opens[word] = True
        opens[word[chars[word] == 32] + 1] = False
    quotes = np.flatnonzero(opens & (chars == APOSTROPHE))
    after = np.append(chars, [0, 0, 0])
    inside = np.append(~first, [False, False, False])
    for one, two in CONTRACTIONS.items():
        found = quotes[(after[quotes + 1] == ord(one)) & inside[quotes + 1]]
        if two:
            found = found[(after[found + 2] == ord(two)) & inside[found + 2]]
        opens[found + 1] = False
        end = found + 2 + len(two)
        opens[end[end < len(opens)]] = True

    starts = np.flatnonzero(opens)
    bounds = np.append(at[starts], len(data)).astype(np.int32)
    parts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
    codes = parts.indices.to_numpy(zero_copy_only=False)
    offsets = np.searchsorted(bounds[:-1], ends)
    if lower:
        kept = ~white[starts]
        codes, offsets = codes[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]
    return Words(list(parts.dictionary.to_numpy(zero_copy_only=False)), codes, offsets)


def encode_texts(texts: pa.Array, path: str, lower: bool) -> tuple[Words, list[bytes], np.ndarray]:
    """Parts of the texts, ids of each distinct part, and the number of ids of each.

    ``lower`` says that the tokenizer drops white space and lower-cases, else
    it is byte-level and keeps every character. Texts that can't be cut by
    pattern count as one part each.
    """
    whole = pc.match_substring_regex(texts, WHOLE).to_numpy(zero_copy_only=False)
    words = _parts(pc.if_else(pa.array(whole), "", texts), lower)
    own = _encode(path, words.distinct)
    if whole.any():
        at = np.flatnonzero(whole)
        batch = _tokenizer(path).encode_batch_fast(texts.take(pa.array(at)).to_pylist(), add_special_tokens=False)
        codes = np.insert(words.codes, words.offsets[at], len(own) + np.arange(len(at), dtype=words.codes.dtype))
        words = Words(words.distinct, codes, words.offsets + np.concatenate([[0], np.cumsum(whole)]))
        own = own + [_packed(e.ids) for e in batch]
    return words, own, np.fromiter(map(len, own), np.int64, len(own)) // 4


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokens of each whole text by the byte-level tokenizer file ``tokenizer``.

    Returns ``id_column``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit``), one row per input row, repeated rows and null ids
    included. A null text counts as empty: no bytes, no tokens. Other columns
    are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in byte_slices(batch.column("text"), SPLIT_BYTES):
                words, _, lengths = encode_texts(texts, tokenizer, lower=False)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(start, len(texts)),
                        pc.cast(pc.binary_length(texts), pa.int64()),
                        pa.array(sums(lengths[words.codes], words.offsets), pa.int64()),
                    ],
                    ["id", "n_bytes", "n_tokens"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def text_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts (no nulls) by the word tokenizer, one after the other, and their offsets."""
    words, own, lengths = encode_texts(texts, path, lower=True)
    flat = np.frombuffer(b"".join(own), "<u4")
    starts = np.cumsum(lengths) - lengths
    each = lengths[words.codes]
    return flat[spread(starts[words.codes], each)], np.concatenate([[0], np.cumsum(each)])[words.offsets]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids_crc32`` (of the little-endian unsigned 32-bit ids). Only the last
    piece of a document may be shorter. A null or empty text is its end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in byte_slices(batch.column("text"), SPLIT_BYTES):
                ids, offsets = text_ids(texts, tokenizer)
                rows = []
                for i in range(len(texts)):
                    own = np.append(ids[offsets[i] : offsets[i + 1]], np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(own), capacity):
                        ids_here = own[start : start + capacity]
                        rows.append((first + i, start // capacity, start, len(ids_here), zlib.crc32(ids_here)))
                at, piece, start, length, crc = (np.array(c, np.int64) for c in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(at)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(crc),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )
