"""Periodic runs of words: stretches in which the same few words come round again and again.

Long periods are found from window minima. At each scale, blocks of words get a
fingerprint, and every window keeps its smallest ones. Two windows one period
apart hold the same words, so their minima lie one period apart as well: equal
minima at a distance of the scale seed a comparison that grows to both sides.
Periods below the smallest scale are found by comparing the text with itself,
shifted by each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearth.llm.ragged import byte_slices, encode_lists, spread

SHORTEST_RUN = 12
SMALLEST_SCALE = 16
SLICE_BYTES = 2 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Fingerprints of the 1, 2, 4, ... codes from each place on, up to blocks of ``longest``.

    The last code has to be unique, so that blocks that reach beyond it match none.
    """
    levels = [_mix(codes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))]
    while 1 << len(levels) <= longest:
        step, last = 1 << len(levels) - 1, levels[-1]
        block = last * np.uint64(0xD6E8FEB86659FD93)
        block[:-step] += last[step:]
        levels.append(_mix(block))
    return levels


def window_minima(block: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the smallest fingerprint of any ``width`` places in a row (a power of two); ties all count."""
    least = block.copy()
    for step in (1 << k for k in range(width.bit_length() - 1)):
        np.minimum(least[:-step], least[step:], out=least[:-step])
    for step in (1 << k for k in range(width.bit_length() - 1)):
        np.maximum(least[step:], least[:-step], out=least[step:])
    return np.flatnonzero(block == least)


def seeds(block: np.ndarray, places: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances, from ``scale`` to below twice that, at which equal minima lie.

    Equal blocks that overlap by half or more belong to a run of a shorter
    period. They lie evenly spaced and are taken together, and of all pairs
    between two such rows one per distance is enough.
    """
    order = np.argsort(block[places], kind="stable")
    at, value = places[order], block[places][order]
    gap = np.diff(at)
    chained = (value[1:] == value[:-1]) & (gap <= scale // 4)
    first = np.flatnonzero(np.concatenate([[True], ~chained]))
    size = np.diff(np.append(first, len(at)))
    spacing = np.where(size > 1, np.append(gap, 0)[first], 0)
    begin, end, value = at[first], at[first + size - 1], value[first]
    found = [(np.empty(0, np.int64),) * 2]
    for ahead in range(1, len(first)):
        near = np.flatnonzero((value[ahead:] == value[:-ahead]) & (begin[ahead:] - end[:-ahead] < 2 * scale))
        if not len(near):
            break
        far = near + ahead
        least = begin[far] - end[near]
        step = np.maximum(np.maximum(spacing[near], spacing[far]), 1)
        low = np.maximum(-((least - scale) // step), 0)
        high = np.minimum((2 * scale - 1 - least) // step, size[near] + size[far] - 2)
        count = np.maximum(high - low + 1, 0)
        turn = spread(low, count)
        near, far, step, least = (np.repeat(x, count) for x in (near, far, step, least))
        found.append((end[near] - np.maximum(turn - size[far] + 1, 0) * step, least + turn * step))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def extend(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretch around each place whose codes recur after ``period``."""
    end, start = at.copy(), at.copy()
    for k in reversed(range(len(levels))):
        end += (levels[k][end] == levels[k][end + period]).astype(np.int64) << k
    for k in reversed(range(len(levels))):
        back = start - (1 << k)
        inside = np.maximum(back, 0)
        start = np.where((back >= 0) & (levels[k][inside] == levels[k][inside + period]), back, start)
    return start, end + period


def runs_of(codes: np.ndarray, lengths: np.ndarray, shortest: int = SHORTEST_RUN) -> tuple[np.ndarray, ...]:
    """Start, length and period of every run in texts that lie in ``codes`` one after the other, by start and period.

    Each text takes ``lengths`` codes, the last of which occurs nowhere else.
    """
    found = [(np.empty(0, np.int64),) * 3]
    for period in range(1, min(SMALLEST_SCALE, len(codes))):
        same = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
        edge = np.flatnonzero(same[1:] != same[:-1])
        start, end = edge[::2], edge[1::2] + period
        long = end - start >= max(shortest, 2 * period)
        found.append((start[long], end[long], np.full(long.sum(), period)))
    longest, scale = lengths.max(initial=0), SMALLEST_SCALE
    if longest > 2 * scale:
        levels = fingerprints(codes, longest)
        while longest > 2 * scale:
            block = levels[(scale // 2).bit_length() - 1]
            places = window_minima(block, scale // 2)
            places = places[np.repeat(lengths > 2 * scale, lengths)[places]]
            at, period = seeds(block, places, scale)
            equal = block[at] == block[at + period]
            at, period = at[equal], period[equal]
            start, end = extend(levels, at, period)
            long = end - start >= np.maximum(shortest, 2 * period)
            found.append((start[long], end[long], period[long]))
            scale *= 2
    start, end, period = (np.concatenate(part) for part in zip(*found, strict=True))
    # A stretch found under several periods has the smallest of them.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(end) != 0)])[: len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def find_runs(docs: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """Every periodic run of each text of ``docs`` and the text without the repeats.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Words are
    what stands between ASCII white space, numbered from 0. A run is a longest
    stretch of words that recur after its ``period``, the smallest one that it
    has; it holds at least two periods and ``shortest`` words. Returns one row
    per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (``start``,
    ``length`` and ``period``, in this order) and ``collapsed``, the words
    joined by single spaces without those that a run repeats after its first
    period. Null texts count as empty, which have no runs. A task's memory
    grows with its longest text, by some 200 bytes a word.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in byte_slices(batch.column("text"), SLICE_BYTES):
                words = encode_lists(pc.ascii_split_whitespace(texts), drop_empty=True)
                count = np.diff(words.offsets)
                ends = np.cumsum(count + 1)
                codes = np.empty(ends[-1], np.int64)
                real = np.ones(len(codes), bool)
                real[ends - 1] = False
                codes[real] = words.codes
                codes[~real] = len(words.distinct) + np.arange(len(count))
                start, length, period = runs_of(codes, count + 1, shortest)
                edges = np.zeros(len(codes) + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + length, -1)
                kept = np.cumsum(edges[:-1])[real] == 0
                left = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
                word = pa.array(words.distinct, pa.string()).take(pa.array(words.codes[kept]))
                doc = np.searchsorted(ends, start, "right")
                runs = pa.StructArray.from_arrays(
                    [pa.array(x.astype(np.int64)) for x in (start - (ends - count - 1)[doc], length, period)],
                    ["start", "length", "period"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(texts)),
                        pa.array(count.astype(np.int64)),
                        pa.ListArray.from_arrays(np.searchsorted(doc, np.arange(len(count) + 1)).astype(np.int32), runs),
                        pc.binary_join(pa.ListArray.from_arrays(left.astype(np.int32), word), " "),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    run = "struct<start: long, length: long, period: long>"
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, n_words long, runs array<{run}>, collapsed string"
    )
