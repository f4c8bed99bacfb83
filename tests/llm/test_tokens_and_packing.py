"""Token counts and ids equal the tokenizer's own; packing loses nothing and wastes little."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearth.llm import packing, tokens
from hearth.llm.ragged import sums

SIGNS = ["a", "B", "é", " ", " ", "\n", "\t", "'s", "'re", "1", ".", "<|endoftext|>", " ", "ß", "́", "'", "\x00", "²", "İ", "\x0b"]


@pytest.fixture(scope="module")
def texts():
    """Random strings of signs that tokenizers treat specially."""
    rng = random.Random(1)
    return ["", " ", "it's  DON'T\n\n x"] + ["".join(rng.choices(SIGNS, k=rng.randint(0, 12))) for _ in range(5000)]


def test_lengths_equal_whole_encoding(texts, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    words, _, lengths = tokens.encode_texts(pa.array(texts), path, lower=False)
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert sums(lengths[words.codes], words.offsets).tolist() == [len(e.ids) for e in whole]


def test_ids_equal_whole_encoding(texts, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    ids, offsets = tokens.text_ids(pa.array(texts), path)
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == [e.ids for e in whole]


def test_counts_cover_odd_rows(odd_docs, no_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    rows = tokens.count_tokens(odd_docs, path).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[60].n_bytes, by_id[60].n_tokens) == (0, 0)
    assert by_id[65].over_limit and not by_id[63].over_limit
    assert tokens.count_tokens(no_docs, path).count() == 0


def test_packing_is_a_round_trip(odd_docs, no_docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    packed = packing.pack(tokens.token_pieces(odd_docs, path, capacity=512), capacity=512, group_pieces=32).toPandas()
    encoder = Tokenizer.from_file(path)
    wanted = []
    for r in odd_docs.collect():
        ids = np.array([*encoder.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        wanted += [(r.doc_id, s, len(ids[s : s + 512]), zlib.crc32(ids[s : s + 512].tobytes())) for s in range(0, len(ids), 512)]
    found = packed[["doc_id", "start", "length", "ids_crc32"]].astype(object).where(packed.notna(), None)
    got = [tuple(None if x is None else int(x) for x in r) for r in found.itertuples(index=False)]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    for _, one in packed.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum()[:-1]] and one.length.sum() <= 512
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 512) + 1
    assert packing.pack(tokens.token_pieces(no_docs, path)).count() == 0


def test_pieces_that_do_not_combine_are_packed(spark):
    pieces = spark.range(300).select("id", F.when(F.col("id") < 280, 61).otherwise(30).cast("long").alias("length"))
    packed = packing.pack(pieces, capacity=100, group_pieces=64).toPandas()
    assert sorted(packed.id) == list(range(300))
    assert packed.groupby("sequence_id").length.sum().max() <= 100
    assert packed.sequence_id.nunique() == 280


def test_crossing_keeps_every_piece_once():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 90, 200)
    order = np.argsort(-lengths)
    empty = np.full(200, -1)
    one, other = packing.repair(empty, lengths, 100, order), packing.repair(empty, lengths, 100, rng.permutation(200))
    child = packing.cross(one, other, lengths, 100, rng)
    assert child.min() == 0 and np.bincount(child, lengths).max() <= 100


def test_fewer_sequences_are_fitter():
    """Ten sequences at 70% beat six full ones and five at 20%."""
    even, uneven = np.full(10, 70), np.array([100] * 6 + [20] * 5)
    assert packing.fitness(np.arange(10), even, 100) > packing.fitness(np.arange(11), uneven, 100)


def test_character_kinds_take_little_memory():
    tracemalloc.start()
    try:
        kinds = tokens._kinds.__wrapped__()
        assert tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()
    assert [kinds[ord(c)] for c in "aß5　-\U00020000"] == [0, 0, 1, 2, 3, 0]
