"""One neural network per home that predicts all its actuators from a snapshot's sensor features.

A home's snapshots are one small problem, so a network is trained inside one
task, and those of many homes side by side. It is stored as a row of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearth.operators.common import spread

HIDDEN = (50, 50, 50)
EPOCHS, BATCH, STEP, DROPOUT = 50, 8, 0.003, 0.2

NETWORK_SCHEMA = (
    "home_id long, inputs array<string>, labels array<string>, shift array<double>, scale array<double>, "
    "weights array<array<double>>"
)
SCORE_SCHEMA = "home_id long, id long, actuator string, label int, score double"


def snapshot_vocabulary(dataset: DataFrame) -> DataFrame:
    """Each home's feature names, numbered from 0 in binary order."""
    names = dataset.select("home_id", F.explode(F.map_keys("features")).alias("name")).groupBy("home_id").agg(
        F.sort_array(F.collect_set("name")).alias("names")
    )
    return names.select("home_id", F.posexplode("names").alias("position", "name"))


def home_samples(dataset: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row per home: its feature names ``inputs``, its ``labels`` and all its ``samples``."""
    named = F.sort_array(F.collect_list(F.struct("position", "name")))["name"].alias("inputs")
    names = vocabulary.groupBy("home_id").agg(named)
    labels = dataset.select("home_id", F.explode(F.map_keys("labels")).alias("l")).groupBy("home_id").agg(
        F.sort_array(F.collect_set("l")).alias("labels")
    )
    values = F.transform("inputs", lambda n: F.coalesce(F.element_at("features", n), F.lit(0.0))).alias("x")
    wanted = F.transform("label_names", lambda n: F.element_at("labels", n).cast("double")).alias("y")
    rows = dataset.join(names, "home_id", "left").join(labels.withColumnRenamed("labels", "label_names"), "home_id")
    rows = rows.withColumn("inputs", F.coalesce("inputs", F.array().cast("array<string>")))
    rows = rows.select("home_id", "inputs", "label_names", F.struct("snapshot_time", "id", "split", values, wanted).alias("sample"))
    return rows.groupBy("home_id").agg(
        F.first("inputs").alias("inputs"), F.first("label_names").alias("labels"), F.sort_array(F.collect_list("sample")).alias("samples")
    )


def forward(layers: list[np.ndarray], x: np.ndarray, drop=None) -> list[np.ndarray]:
    """Output of every layer, the input first; hidden layers rectify, the last gives probabilities."""
    outputs = [x]
    for turn in range(0, len(layers), 2):
        x = outputs[-1] @ layers[turn] + layers[turn + 1]
        if turn < len(layers) - 2:
            x = np.maximum(x, 0)
            x = x * drop(x.shape) if drop else x
        else:
            x = 1 / (1 + np.exp(-np.clip(x, -500, 500)))
        outputs.append(x)
    return outputs


def slopes(layers: list[np.ndarray], outputs: list[np.ndarray], y: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean cross-entropy by back-propagation; missing labels (NaN) count for nothing."""
    error = np.where(np.isnan(y), 0, outputs[-1] - np.nan_to_num(y)) / y.size
    found = []
    for turn in reversed(range(0, len(layers), 2)):
        before = outputs[turn // 2]
        found = [before.T @ error, error.sum(axis=0), *found]
        # A unit that gave nothing, by rectifying or by dropout, passes nothing back.
        error = (error @ layers[turn].T) * (before > 0)
    return found


def train_network(x: np.ndarray, y: np.ndarray, seed: int = 7) -> list[np.ndarray]:
    """Weights and offsets of each layer in turn, trained by Adam on random batches with dropout."""
    rng = np.random.default_rng(seed)
    widths = [x.shape[1], *HIDDEN, y.shape[1]]
    layers = []
    for low, high in zip(widths, widths[1:], strict=False):
        layers += [rng.normal(scale=np.sqrt(2 / max(low, 1)), size=(low, high)), np.zeros(high)]
    mean, square, turn = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    kept = 1 - DROPOUT
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for start in range(0, len(x), BATCH):
            at, turn = order[start : start + BATCH], turn + 1
            outputs = forward(layers, x[at], lambda shape: (rng.random(shape) < kept) / kept)
            # The kept units were scaled up, and so are their slopes.
            for i, slope in enumerate(slopes(layers, outputs, y[at])):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                step = mean[i] / (1 - 0.9**turn) / (np.sqrt(square[i] / (1 - 0.999**turn)) + 1e-8)
                layers[i] = layers[i] - STEP * step
    return layers


def _homes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[SimpleNamespace, pa.StructArray]]:
    """Each home on its own; its samples stay arrays, as they are large as Python objects."""
    for batch in batches:
        for i in range(len(batch)):
            about = {c: batch.column(c)[i].as_py() for c in batch.schema.names if c != "samples"}
            yield SimpleNamespace(**about), batch.column("samples").slice(i, 1).flatten()


def _columns(samples: pa.StructArray, split: str, width: int, labels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    chosen = samples.filter(pc.equal(samples.field("split"), split))
    x, y = (chosen.field(c).flatten().to_numpy(zero_copy_only=False).astype(float) for c in ("x", "y"))
    return chosen.field("id").to_numpy(zero_copy_only=False), x.reshape(len(chosen), width), y.reshape(len(chosen), labels)


def fit_networks(homes: DataFrame) -> DataFrame:
    """A network per home of :func:`home_samples`, trained on its 'train' samples; homes without any have none."""

    schema = to_arrow_schema(StructType.fromDDL(NETWORK_SCHEMA))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for home, samples in _homes(batches):
            _, x, y = _columns(samples, "train", len(home.inputs), len(home.labels))
            if len(x):
                shift, scale = x.mean(axis=0), np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
                layers = train_network((x - shift) / scale, y)
                found = {"shift": shift, "scale": scale, "weights": [w.ravel() for w in layers]}
                yield pa.RecordBatch.from_pylist([vars(home) | found], schema)

    return spread(homes, ["home_id"]).mapInArrow(fit, NETWORK_SCHEMA)


def score_networks(networks: DataFrame, homes: DataFrame) -> DataFrame:
    """Probability of every label at every 'test' sample of a home, by its stored network."""

    schema = to_arrow_schema(StructType.fromDDL(SCORE_SCHEMA))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for home, samples in _homes(batches):
            ids, x, y = _columns(samples, "test", len(home.inputs), len(home.labels))
            widths = [len(home.inputs), *HIDDEN, len(home.labels)]
            shapes = [s for low, high in zip(widths, widths[1:], strict=False) for s in ((low, high), (high,))]
            layers = [np.array(w, float).reshape(s) for w, s in zip(home.weights, shapes, strict=True)]
            found = forward(layers, (x - np.array(home.shift, float)) / np.array(home.scale, float))[-1]
            row, label = np.nonzero(~np.isnan(y))
            columns = [np.full(len(row), home.home_id), ids[row], np.array(home.labels, object)[label], y[row, label].astype(int), found[row, label]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return networks.join(homes.select("home_id", "samples"), "home_id").mapInArrow(score, SCORE_SCHEMA)
