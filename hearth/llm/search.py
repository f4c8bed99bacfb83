"""Nearest-neighbour search by multi-index hashing.

Vectors become binary codes, one bit per axis of learned rotations. A code is
split into bytes, and each byte is indexed. If two codes differ in at most r
bits, then by the pigeonhole principle they nearly agree in one of the bytes,
so looking up the bytes near those of a query finds every code within r. The
codes found are ranked by their original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.sampling import bounded_sample
from hearth.llm.vectors import matrix, unit, usable

SAMPLE = 20_000
TRIALS = 400
ROTATIONS = 2
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4_096
CHUNK = 128


@dataclass
class Coder:
    """Learned axes, and the bits by which a neighbour's code may differ."""

    axes: np.ndarray
    radius: int

    def codes(self, rows: np.ndarray) -> np.ndarray:
        return np.packbits(rows @ self.axes > 0, axis=1)


def learn_rotation(rows: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Rotate the axes so that the vectors lie close to the corners of a cube (iterative quantization)."""
    start = np.random.default_rng(seed).normal(size=(rows.shape[1], rows.shape[1]))
    turn = np.linalg.qr(start)[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(rows.T @ np.sign(rows @ turn))
        turn = left @ right
    return turn


def fit_coder(rows: np.ndarray, neighbours: int, recall: float) -> Coder:
    """Learn axes, and choose the radius that holds the share ``recall`` of true neighbours in the sample."""
    axes = np.hstack([learn_rotation(rows, seed) for seed in range(ROTATIONS)])
    axes = np.hstack([axes, np.zeros((len(axes), -axes.shape[1] % 8))])
    coder = Coder(axes, axes.shape[1])
    codes, trials = coder.codes(rows), np.arange(min(TRIALS, len(rows)))
    cosines = rows[trials] @ rows.T
    cosines[trials, trials] = -2
    best = np.argsort(-cosines, axis=1)[:, :neighbours]
    apart = np.bitwise_count(codes[trials][:, None] ^ codes[best]).sum(axis=2, dtype=int)
    coder.radius = int(np.quantile(apart, recall, method="higher"))
    return coder


def within(codes: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """Which codes (columns) are within ``radius`` bits of which queries (rows)."""
    size = codes.shape[1]
    # The bytes' own radii add up, each with one more, to one more than the whole: one byte must keep its own.
    radii = np.full(size, (radius + 1) // size - 1)
    radii[: (radius + 1) % size] += 1
    found = np.zeros((len(queries), len(codes)), bool)
    for byte in range(size):
        keys, rows = np.unique(codes[:, byte], return_inverse=True)
        found |= (np.bitwise_count(queries[:, byte, None] ^ keys) <= radii[byte])[:, rows] & (radii[byte] >= 0)
    query, row = np.nonzero(found)
    words = -size % 8
    wide = [np.pad(c, ((0, 0), (0, words))).view(np.uint64) for c in (queries, codes)]
    apart = sum(np.bitwise_count(wide[0][query, w] ^ wide[1][row, w]).astype(int) for w in range(wide[0].shape[1]))
    found[query, row] = apart <= radius
    return found


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, recall: float = 0.97) -> DataFrame:
    """The ``neighbours`` rows of ``vectors`` nearest to each query by cosine, the query's own id excepted.

    Both tables have ``vec_id`` and ``embedding``; other columns are not read.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    of the original vectors in double precision; ties go to the smaller id.
    Vectors that are null, zero or not finite, and rows without an id, take no
    part. Vectors only meet those of their own length. The axes and the radius
    are learned from about ``SAMPLE`` vectors per length; every vector is indexed. A query that finds too
    few codes in a block of rows is compared with the whole block.
    """
    rows = vectors.select("vec_id", "embedding").where(usable("embedding") & F.col("vec_id").isNotNull())
    asked = queries.select("vec_id", "embedding").where(usable("embedding") & F.col("vec_id").isNotNull())
    kinds = dict(rows.dtypes)
    result = f"query_id {kinds['vec_id']}, vec_id {kinds['vec_id']}, score double"
    width = F.size("embedding")
    found = [
        _look_up(rows.where(width == r.n), r["count"], asked.where(width == r.n), neighbours, recall, result)
        for r in rows.groupBy(width.alias("n")).count().orderBy("n").collect()
    ]
    none = vectors.sparkSession.createDataFrame([], result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.union, found, none)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def _look_up(
    rows: DataFrame, size: int, asked: DataFrame, neighbours: int, recall: float, result: str
) -> DataFrame:
    """Each query's best rows in every block of ``size`` rows of one length."""
    sample = bounded_sample(rows, "vec_id", SAMPLE).select("embedding").toArrow()
    coder = fit_coder(unit(matrix(sample.column(0).combine_chunks())), neighbours, recall)

    blocks = max(1, -(-size // BLOCK_ROWS))
    chunks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    indexed = rows.select("*", part(blocks).alias("block"), every(chunks).alias("chunk"), F.lit(False).alias("asks"))
    asking = asked.select("*", every(blocks).alias("block"), part(chunks).alias("chunk"), F.lit(True).alias("asks"))
    tiles = (
        indexed.union(asking)
        .groupBy("block", "chunk")
        .agg(F.collect_list(F.struct("vec_id", "embedding", "asks")).alias("members"))
        .select("members")
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in range(len(batch)):
                members = batch.column("members").slice(tile, 1).flatten()
                asks = members.field("asks").to_numpy(zero_copy_only=False)
                ids, own = members.field("vec_id").to_numpy(), unit(matrix(members.field("embedding")))
                yield _ranked(ids[asks], own[asks], ids[~asks], own[~asks], coder, neighbours)

    return tiles.mapInArrow(look_up, result)


def _ranked(query_ids, queries, ids, rows, coder: Coder, neighbours: int) -> pa.RecordBatch:
    """The best rows of one block for each query."""
    codes, out = coder.codes(rows), []
    for start in range(0, len(queries), CHUNK):
        some = queries[start : start + CHUNK]
        near = within(codes, coder.codes(some), coder.radius) & (query_ids[start : start + CHUNK, None] != ids)
        for i, query in enumerate(some, start):
            at = np.flatnonzero(near[i - start])
            if len(at) < neighbours:
                at = np.flatnonzero(ids != query_ids[i])
            score = (rows[at] * query).sum(axis=1)
            best = np.lexsort((ids[at], -score))[:neighbours]
            out.append((np.full(len(best), query_ids[i]), ids[at][best], score[best]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [ids[:0], ids[:0], np.zeros(0)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])
