"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The weights are learned by FTRL-proximal: each coordinate has its own rate,
and the L1 penalty leaves most of them at zero, so that the rest is small
enough to be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.ragged import PLAIN_WORDS, byte_slices, split_words, translate
from hearth.llm.sampling import bounded_sample

BITS = 20
SIZE = 1 << BITS
#: Distances of the second word from the first: none (a single word), the next, the one after it.
GAPS = (0, 1, 2)
#: Single words also count by their first letters, which inflected forms share.
STEMS = (4, 5)
#: Odd multipliers that tell apart the two words of a pair.
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
SAMPLE = 16_384


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features, a row per kind and a column per first word, and the texts' offsets.

    A pair that would reach beyond its text has the number ``SIZE``, which no weight has.
    """
    words = split_words(translate(texts, PLAIN_WORDS))
    own, last = words.hashes(), np.repeat(words.offsets[1:], np.diff(words.offsets))
    out = np.full((len(GAPS) + len(STEMS), len(own)), SIZE, np.int32)
    for row, gap in enumerate(GAPS):
        first = np.flatnonzero(np.arange(len(own)) + gap < last)
        mixed = own[first] * FIRST + (own[first + gap] * SECOND + np.uint64(gap) if gap else np.uint64(0))
        out[row, first] = (mixed >> np.uint64(64 - BITS)).astype(np.int32)
    for row, letters in enumerate(STEMS, len(GAPS)):
        mixed = words.hashes(letters) * SECOND + np.uint64(letters)
        out[row] = (mixed >> np.uint64(64 - BITS)).astype(np.int32)
    return out, words.offsets


def learn(
    examples: list[np.ndarray], labels: np.ndarray, epochs: int = 6, rate: float = 2.0, l1: float = 5.0, l2: float = 0.0
) -> np.ndarray:
    """Weights of ``SIZE`` features and, last, of the constant 1; an example lists its distinct features."""
    z, n = np.zeros(SIZE + 1), np.zeros(SIZE + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == SIZE, 0, l1), 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    rng = np.random.default_rng(5)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            at = examples[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return weights(np.arange(SIZE + 1))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> pd.DataFrame:
    """Learn from about ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; rows without either are left out,
    and of repeated ids the higher label counts. Returns the weights that are
    not zero as ``feature`` and ``weight``.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).dropna()
    chosen = bounded_sample(known, "doc_id", sample)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in byte_slices(batch.column("text")):
                found, offsets = features(part)
                own = [
                    np.append(np.setdiff1d(found[:, a:b], [SIZE]), SIZE).astype(np.int32)
                    for a, b in zip(offsets, offsets[1:], strict=False)
                ]
                kept = {c: batch.column(c).slice(start, len(part)) for c in ("doc_id", "toxic")}
                yield pa.RecordBatch.from_pydict(kept | {"features": pa.array(own, pa.list_(pa.int32()))})

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "toxic": [], "features": []}), *frames])
        rows = rows.sort_values("doc_id")
        found = learn(list(rows["features"]), rows["toxic"].to_numpy(float))
        used = np.flatnonzero(found)
        yield pd.DataFrame({"feature": used, "weight": found[used]})

    kinds = dict(texts.dtypes)
    examples = texts.mapInArrow(hashed, f"doc_id {kinds['doc_id']}, toxic {kinds['toxic']}, features array<int>")
    return examples.repartition(1).mapInPandas(train, "feature int, weight double").toPandas()


def score(docs: DataFrame, weights: pd.DataFrame) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, to every row; a null text counts as empty.

    A column named ``score`` is replaced; others are carried along.
    """
    dense = np.zeros(SIZE + 1)
    dense[weights["feature"].to_numpy(int)] = weights["weight"]
    bias, dense[SIZE] = dense[SIZE], 0.0
    sparse = docs.sparkSession.sparkContext.broadcast((np.flatnonzero(dense), dense[dense != 0]))

    @F.pandas_udf("double")
    def probability(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = np.zeros(SIZE + 1)
        own[sparse.value[0]] = sparse.value[1]
        for part in parts:
            out = []
            for _, texts in byte_slices(pa.array(part, pa.string())):
                found, offsets = features(texts)
                out.append(_distinct_sums(own, found, offsets))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate([*out, []]) + bias, -30, 30))))

    return docs.withColumn("score", probability("text"))


def _distinct_sums(weights: np.ndarray, found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the weights of each text's distinct features."""
    row, place = np.nonzero(weights[found])
    text = np.searchsorted(offsets, place, "right") - 1
    keys = np.unique(text * (SIZE + 1) + found[row, place])
    return np.bincount(keys // (SIZE + 1), weights[keys % (SIZE + 1)], len(offsets) - 1)
