"""Uniform random sharding with exact shard sizes.

A communication matrix says how many rows each input partition sends to each
shard. Its rows are drawn from the multivariate hypergeometric distribution,
which is what a uniform shuffle of all rows would give. Each partition then
deals its rows out in random order by its row of the matrix, and every shard
is permuted once more after the exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 17
#: NumPy draws from urns of fewer balls than this.
NUMPY_BALLS = 1_000_000_000


def draw_count(good: int, bad: int, taken: int, rng: np.random.Generator) -> int:
    """How many of ``taken`` balls are good, when drawn from an urn of any size.

    The probabilities around the mean follow from their ratios; what lies 12
    deviations away is too rare to matter.
    """
    total = good + bad
    mean = taken * good / total
    spread = 12 * np.sqrt(mean * (bad / total) * max(total - taken, 0) / max(total - 1, 1)) + 10
    low, high = max(0, taken - bad, int(mean - spread)), min(taken, good, int(mean + spread))
    k = np.arange(low, high, dtype=float)
    ratio = np.log(good - k) + np.log(taken - k) - np.log(k + 1) - np.log(bad - taken + k + 1)
    weight = np.concatenate([[0.0], np.cumsum(ratio)])
    reached = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(reached, rng.random() * reached[-1], "right"))


def draw_counts(room: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """How ``size`` rows spread over shards with ``room``, when every free place is as likely."""
    if room.sum() < NUMPY_BALLS:
        return rng.multivariate_hypergeometric(room, size, method="marginals")
    out, free = np.zeros(len(room), np.int64), int(room.sum())
    for shard, places in enumerate(room.tolist()):
        free -= places
        out[shard] = draw_count(places, free, size, rng) if places and size else 0
        size -= int(out[shard])
    return out


def communication_matrix(sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(sizes)
    room = np.full(shards, total // shards, np.int64)
    room[: total % shards] += 1
    out = np.zeros((len(sizes), shards), np.int64)
    for i, size in enumerate(sizes):
        out[i] = draw_counts(room, size, rng)
        room -= out[i]
    return out


def shard_rows(rows: DataFrame, shards: int = 40, seed: int = 17, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless random place in its shard.

    Shard sizes differ by one at most, whatever the values, nulls or repeats in
    the rows. The driver holds partitions x shards counts. An input column named
    ``shard`` or ``slot`` is replaced. Rows are written once to the checkpoint
    folder, so that a task run again finds its partition as it was.
    """
    rows = rows.drop("shard", "slot").checkpoint()
    sizes = {r[0]: r[1] for r in rows.groupBy(F.spark_partition_id()).count().collect()}
    parts = sorted(sizes)
    matrix = dict(zip(parts, communication_matrix([sizes[p] for p in parts], shards, seed), strict=True))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt, rng, at = None, None, 0
        for batch in batches:
            if dealt is None:
                part = batch.column("part")[0].as_py()
                rng = np.random.default_rng([seed, part])
                dealt = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), matrix[part]))
            own = dealt[at : at + len(batch)]
            at += len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(own), pa.array(rng.random(len(batch)))], ["row", "shard", "draw"]
            )

    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    packed = rows.select(F.spark_partition_id().alias("part"), row)
    kind = packed.schema["row"].dataType.simpleString()
    blocks = max(1, -(-sum(sizes.values()) // (shards * block_rows)))
    sent = packed.mapInArrow(deal, f"row {kind}, shard int, draw double").withColumn(
        "block", F.floor(F.col("draw") * blocks)
    )
    # A shard may outgrow a task, so it is permuted by blocks of the drawn numbers.
    # Its blocks are counted by dealing the bare places once more, without the rows.
    bare = rows.select(F.spark_partition_id().alias("part"), F.lit(0).alias("row"))
    places = bare.mapInArrow(deal, "row int, shard int, draw double")
    filled = places.groupBy("shard", F.floor(F.col("draw") * blocks).alias("block")).count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = filled.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "block").orderBy("draw")
    numbered = sent.withColumn("rank", F.row_number().over(order).cast("long"))
    return numbered.join(starts, ["shard", "block"]).select(
        "row.*", "shard", (F.col("start") + F.col("rank") - 1).alias("slot")
    )
