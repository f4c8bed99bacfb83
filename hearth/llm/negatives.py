"""Hard negatives: rows of another label that score close below an anchor's own positives.

Anchors and candidates are dealt into blocks, and each pair of blocks is one
tile: a product of integer matrices by Strassen's method. Tiles are made where a
group of candidate blocks lies, so what is sent grows with the rows and not with
the tiles. A first pass over the tiles keeps each anchor's best positives, a second one the best negatives in
the score window below each positive. What the tiles of one task keep is merged
as it grows, so that little is left to merge between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ANCHOR_BLOCK = 512
CANDIDATE_BLOCK = 4_096
#: Groups of candidate blocks; each anchor is sent to every group once.
GROUPS = 64
LEAF = 32
HELD = 1_000_000
NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of two int64 matrices (modulo 2^64), by seven half-size products instead of eight."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        # Doubles hold every integer up to 2^53, and their products are much faster.
        if float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * inner < 2**53:
            return (a.astype(float) @ b.astype(float)).astype(np.int64)
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1, m2, m3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    m4, m5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    m6, m7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def first(keys: list[np.ndarray], ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the first ``most`` entries of each key by falling score, then id."""
    order = np.lexsort((ids, ~scores, *keys))
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - start < most]


def largest(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` largest allowed scores of each row, ties by id."""
    scores = np.where(allowed, scores, NONE)
    if scores.shape[1] > most:
        allowed = allowed & (scores >= np.partition(scores, -most, axis=1)[:, [-most]])
    row, column = np.nonzero(allowed)
    kept = first([row], ids[column], scores[row, column], most)
    return row[kept], column[kept]


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows that take part, one per ``vec_id``, with components rounded down after scaling."""
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    # With squared lengths up to 2^62, no inner product leaves the range of a long.
    length = F.aggregate(v, F.lit(0.0), lambda s, x: s + F.pow(F.abs(x.cast("double")) * scale + 1, F.lit(2.0)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (length < 2.0**62))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    one = F.min(F.struct("label", whole.alias("v"))).alias("one")
    return rows.groupBy("vec_id").agg(one).select("vec_id", "one.label", "one.v", F.size("one.v").alias("width"))


def _blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows dealt into blocks of about ``size`` rows, one row per block and vector length; and the number of blocks."""
    blocks = max(1, -(-rows.count() // size))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(f"{name}_block")
    members = F.collect_list(F.struct(*[c for c in rows.columns if c != "width"])).alias(name)
    return rows.groupBy("width", block).agg(members), blocks


def _numbers(members: pa.StructArray, field: str) -> np.ndarray:
    return members.field(field).to_numpy(zero_copy_only=False)


def _whole_matrix(members: pa.StructArray, field: str = "v") -> np.ndarray:
    return members.field(field).flatten().to_numpy(zero_copy_only=False).reshape(len(members), -1)


def _score_tiles(anchors: DataFrame, candidates: DataFrame, pick, names: list[str], most: int) -> DataFrame:
    """Apply ``pick(anchors, candidates, scores)`` to every tile and keep the best ``most`` entries of each key.

    ``pick`` returns one array per name in ``names``; the last two are id and score, those before them the key.
    """
    rows, blocks = _blocks(candidates, CANDIDATE_BLOCK, "candidates")
    asked = _blocks(anchors, ANCHOR_BLOCK, "anchors")[0]
    groups = min(blocks, GROUPS)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    group = F.pmod("candidates_block", F.lit(groups)).cast("long")
    tiles = asked.withColumn("group", every).join(rows.withColumn("group", group), ["width", "group"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * len(names)
        for batch in batches:
            for tile in range(len(batch)):
                a, c = (batch.column(side).slice(tile, 1).flatten() for side in ("anchors", "candidates"))
                found = pick(a, c, strassen(_whole_matrix(a), _whole_matrix(c).T))
                held = [np.concatenate(both) for both in zip(held, found, strict=True)]
                kept = first(held[:-2], held[-2], held[-1], most)
                held = [column[kept] for column in held]
                if len(kept) > HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in held], names)
                    held = [column[:0] for column in held]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in held], names)

    found = tiles.select("anchors", "candidates").mapInArrow(search, ", ".join(f"{n} long" for n in names))
    order = Window.partitionBy(*names[:-2]).orderBy(F.desc(names[-1]), names[-2])
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """The best ``negatives`` of each anchor within a window below each of its best ``positives``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor``
    picks the anchors by these columns, and other columns are not read. A score
    is the inner product of the two vectors after each component was multiplied
    by ``scale`` and rounded down. Higher scores come first, then smaller ids.
    Positives are other rows of the anchor's label. Negatives have another label
    and score between the two percentages ``window`` of the positive's score.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id or label, with a null or non-finite component, or longer
    than 2^31 after scaling take no part. Vectors of different length never
    meet. Of several rows with one id, the smallest label and vector counts.
    """
    rows = whole_vectors(vectors, scale).checkpoint()
    chosen = vectors.where(is_anchor).select("vec_id").distinct()
    anchors = rows.join(chosen, "vec_id", "left_semi")

    def same_label(a: pa.StructArray, c: pa.StructArray, scores: np.ndarray) -> list[np.ndarray]:
        own, ids = _numbers(a, "vec_id"), _numbers(c, "vec_id")
        allowed = (_numbers(a, "label")[:, None] == _numbers(c, "label")) & (own[:, None] != ids)
        row, column = largest(scores, allowed, ids, positives)
        return [own[row], ids[column], scores[row, column]]

    near = _score_tiles(anchors, rows, same_label, ["vec_id", "positive_id", "positive_score"], positives)
    pairs = near.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("near"))

    def padded(field: str) -> Column:
        filled = [F.coalesce(F.get("near", F.lit(i))[field], F.lit(0)) for i in range(positives)]
        return F.array(*filled).alias(field)

    asked = anchors.join(pairs, "vec_id").select(
        *anchors.columns, F.size("near").alias("n_near"), padded("positive_id"), padded("positive_score")
    ).checkpoint()

    def in_window(a: pa.StructArray, c: pa.StructArray, scores: np.ndarray) -> list[np.ndarray]:
        own, ids, known = _numbers(a, "vec_id"), _numbers(c, "vec_id"), _numbers(a, "n_near")
        positive, score = _whole_matrix(a, "positive_id"), _whole_matrix(a, "positive_score")
        other = _numbers(a, "label")[:, None] != _numbers(c, "label")
        found = []
        for turn in range(positives):
            # Whole numbers n with low * p <= 100 * n <= high * p, without leaving the range of a long.
            part, rest = np.divmod(score[:, turn], 100)
            low, high = part * window[0] - (-rest * window[0] // 100), part * window[1] + rest * window[1] // 100
            allowed = other & (scores >= low[:, None]) & (scores <= high[:, None]) & (known > turn)[:, None]
            row, column = largest(scores, allowed, ids, negatives)
            found.append([own[row], positive[row, turn], score[row, turn], ids[column], scores[row, column]])
        return [np.concatenate(part) for part in zip(*found, strict=True)]

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return _score_tiles(asked, rows, in_window, names, negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
