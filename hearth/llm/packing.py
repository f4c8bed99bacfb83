"""Packing of token pieces into sequences by a grouping genetic algorithm.

Pieces are dealt at random into groups of bounded size. Each group is packed
on several islands: every island evolves whole packings, the best packing of
each island then migrates to the next one, and the best of all is kept. The
sequences that a group leaves loosely filled are taken apart and packed again
together with those of the other groups. Where pieces don't combine well, the
fuller half of all sequences stays as it is, so that every level leaves at most
half of the tokens to the next.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_PIECES = 4096
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4
WELL_FILLED = 0.98


def repair(bins: np.ndarray, lengths: np.ndarray, capacity: int, order: np.ndarray) -> np.ndarray:
    """Place the pieces marked -1, in the given order: each into the fullest sequence that takes it."""
    placed = bins >= 0
    _, numbers = np.unique(bins[placed], return_inverse=True)
    load = np.bincount(numbers, lengths[placed]).astype(np.int64).tolist()
    out = np.full(len(bins), -1, np.int64)
    out[placed] = numbers
    room = sorted((capacity - x, i) for i, x in enumerate(load))
    for item in order[out[order] < 0].tolist():
        length = int(lengths[item])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, target = room.pop(at)
        else:
            free, target = capacity, len(load)
            load.append(0)
        out[item] = target
        insort(room, (free - length, target))
    return out


def fitness(bins: np.ndarray, lengths: np.ndarray, capacity: int) -> float:
    """Fewer sequences are always better; of as many, those with the higher mean squared fill."""
    load = np.bincount(bins, lengths)
    return float(np.mean((load / capacity) ** 2)) - len(load)


def cross(one: np.ndarray, other: np.ndarray, lengths: np.ndarray, capacity: int, rng) -> np.ndarray:
    """Inject well-filled sequences of ``other`` into ``one``.

    Sequences of ``one`` that hold an injected piece are dissolved, and their
    remaining pieces are placed again by best fit.
    """
    load = np.bincount(other, lengths)
    full = np.flatnonzero(load >= np.quantile(load, 0.5))
    chosen = rng.permutation(full)[: max(1, len(full) // 2)]
    injected = np.isin(other, chosen)
    child = one.copy()
    child[np.isin(one, one[injected])] = -1
    child[injected] = other[injected] + one.max() + 1
    return repair(child, lengths, capacity, np.argsort(-lengths, kind="stable"))


def evolve(lengths: np.ndarray, capacity: int, migrants: list[np.ndarray], seed: int) -> np.ndarray:
    """The best packing found from best-fit starts and the migrants; a sequence number per piece."""
    rng = np.random.default_rng(seed)
    fewest = -(-int(lengths.sum()) // capacity)
    empty = np.full(len(lengths), -1, np.int64)
    people = [np.asarray(m, np.int64) for m in migrants]
    while len(people) < POPULATION:
        blur = rng.uniform(1, 1 + 0.1 * len(people), len(lengths)) if people else 1
        people.append(repair(empty, lengths, capacity, np.argsort(-lengths * blur, kind="stable")))
        if people[-1].max() + 1 == fewest:
            return people[-1]
    for _ in range(GENERATIONS):
        people.sort(key=lambda p: -fitness(p, lengths, capacity))
        if people[0].max() + 1 == fewest:
            break
        a, b = rng.choice(POPULATION - 1, 2, replace=False)
        people[-1] = cross(people[a], people[b], lengths, capacity, rng)
    return max(people, key=lambda p: fitness(p, lengths, capacity))


def _pack_groups(pieces: DataFrame, capacity: int, groups: int, seed: int) -> DataFrame:
    """One row per group: its ``items`` (rows of ``pieces``) and the sequence of each in ``bins``."""

    def island(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bins, scores = [], []
            for row in frame.itertuples():
                lengths = np.asarray(row.lengths, np.int64)
                bins.append(evolve(lengths, capacity, list(row.migrants), seed + 7919 * row.dealt + row.island))
                scores.append(fitness(bins[-1], lengths, capacity))
            yield frame[["dealt", "island"]].assign(bins=bins, score=scores)

    row = F.struct("length", *[c for c in pieces.columns if c != "length"])
    items = (
        pieces.select(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("dealt"), row.alias("item"))
        .groupBy("dealt")
        .agg(F.collect_list("item").alias("items"))
        .checkpoint()
    )
    migrants = F.array().cast("array<array<long>>")
    state = items.select("dealt", F.col("items.length").alias("lengths"), migrants.alias("elites"))
    for epoch in range(EPOCHS):
        islands = state.select(
            "dealt", "lengths", "elites", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
        )
        neighbour = F.get("elites", (F.col("island") + 1) % ISLANDS)
        settled = F.array(F.get("elites", F.col("island")), neighbour) if epoch else F.col("elites")
        packed = (
            islands.select("dealt", "island", "lengths", settled.alias("migrants"))
            .repartition("dealt", "island")
            .mapInPandas(island, "dealt long, island int, bins array<long>, score double")
            .groupBy("dealt")
            .agg(F.sort_array(F.collect_list(F.struct("island", "bins", "score"))).alias("all"))
        )
        state = items.join(packed, "dealt").select(
            "dealt", F.col("items.length").alias("lengths"), F.col("all.bins").alias("elites"), "items", "all"
        )
    best = F.array_max(F.transform("all", lambda x: F.struct(x.score, x.island, x.bins))).bins
    return state.select("dealt", "items", best.alias("bins"))


def pack(pieces: DataFrame, capacity: int = 4096, seed: int = 11, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign each piece to a sequence of at most ``capacity`` tokens.

    ``pieces`` has a ``length`` from 1 to ``capacity`` per row; its other
    columns are carried along, and rows may repeat. Adds ``sequence_id``
    and ``offset``, the piece's gapless place in its sequence. A piece that
    fills a sequence stays alone. Work per group is bounded by ``group_pieces``.
    """
    columns = pieces.columns
    pieces = pieces.checkpoint()
    done = pieces.where(F.col("length") == capacity).select(
        *columns, F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest, level, groups = pieces.where(F.col("length") < capacity), 0, 2
    while groups > 1:
        level += 1
        groups = max(1, -(-rest.count() // group_pieces))
        number = F.lit(level << 57) + F.shiftleft("dealt", 20)
        placed = (
            _pack_groups(rest, capacity, groups, seed + level)
            .select(number.alias("base"), "bins", F.posexplode("items").alias("place", "item"))
            .select((F.col("base") + F.get("bins", F.col("place"))).alias("sequence_id"), "place", "item.*")
        )
        own = Window.partitionBy("sequence_id")
        before = own.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
        placed = placed.select(
            *columns,
            "sequence_id",
            F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
            F.sum("length").over(own).alias("load"),
        ).checkpoint()
        settled = F.lit(True)
        if groups > 1:
            half = placed.where(F.col("offset") == 0).agg(F.percentile_approx("load", 0.5)).first()[0]
            settled = F.col("load") >= min(WELL_FILLED * capacity, half)
        done = done.unionByName(placed.where(settled).drop("load"))
        rest = placed.where(~settled).select(*columns)
    return done
