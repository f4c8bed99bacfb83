"""From history to training rows, vocabulary, splits and weights.

A training row is one actuator event with every device's as-of state in a
``features`` map: numeric sensors under their id with the reading, every
other device under ``<id>_<state>`` with 1.0. The vocabulary lists each
home's (feature, category) pairs in a stable position order so that
training and serving encode vectors the same way.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.states import binary_label, decimal_value, hour_of, weekday_of
from hearth.operators.common import spread
from hearth.operators.history import normalize_states, with_device_flags

ENTITY = ["home_id", "entity_id"]
MODEL_KEY = ["home_id", "actuator"]


def prepared_history(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """History rows with device flags and the normalised state ``state_norm``."""
    return normalize_states(with_device_flags(history, catalog))


def change_weight(actuator_rows: DataFrame, state_col: str = "state_norm") -> DataFrame:
    """Add ``change_weight``: 1 when the state text repeats the previous row's, else 3.

    Rows are ordered per (home, entity) by ``ts`` (NULLs last), ties by ``state_id``.
    """
    w = Window.partitionBy(*ENTITY).orderBy(F.col("ts").asc_nulls_last(), F.col("state_id"))
    prev = F.lag(state_col).over(w)
    weight = F.when(prev.isNotNull() & (F.col(state_col) == prev), F.lit(1)).otherwise(F.lit(3))
    return actuator_rows.withColumn("change_weight", weight.cast("tinyint"))


def actuator_events(prepared: DataFrame, tz: str = "UTC") -> DataFrame:
    """The timed events of actuators, with label, change weight and calendar fields."""
    acts = change_weight(prepared.where(F.col("is_actuator")))
    return acts.where(F.col("ts").isNotNull()).select(
        "home_id",
        "state_id",
        F.col("entity_id").alias("actuator"),
        "ts",
        binary_label(F.col("state_norm")).alias("label"),
        "change_weight",
        hour_of(F.col("ts"), tz).alias("hour"),
        weekday_of(F.col("ts"), tz).alias("weekday"),
    )


TRAINING_ROW = (
    "home_id long, state_id long, actuator string, ts timestamp, label tinyint, change_weight tinyint, hour int, "
    "weekday int, features map<string,double>, seen array<struct<feature:string,category:string>>"
)


def training_rows(prepared: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row per actuator event with the states of all its home's devices at that moment.

    A device's state is that of its latest report up to the event, or of its
    first one. The history cap bounds a home's reports, so each home is looked up
    in one group, and only reports and events are exchanged. Beside its
    ``features``, the first row of each home holds the device states ``seen`` by
    any of its rows.
    """
    numeric, state = F.col("is_numeric"), F.col("state_norm")
    reports = prepared.select(
        F.col("home_id").alias("home"),
        "entity_id",
        F.col("state_id").alias("at"),
        F.when(~numeric, state).alias("category"),
        F.when(numeric, F.col("entity_id")).otherwise(F.concat("entity_id", F.lit("_"), state)).alias("key"),
        F.when(numeric, F.coalesce(decimal_value(state), F.lit(0.0))).otherwise(F.lit(1.0)).alias("value"),
    )
    events = actuator_events(prepared, tz).distinct()
    found = events.groupBy("home_id").cogroup(reports.groupBy("home")).applyInArrow(_states_at, TRAINING_ROW)
    return found.withColumn("features", F.map_from_entries(F.map_entries("features")))


def _states_at(events: pa.Table, reports: pa.Table) -> pa.Table:
    """A home's events with the latest report of each device as ``features``."""
    # Rows without a place in the order come first.
    first = np.iinfo(np.int64).min
    reports = reports.set_column(reports.schema.get_field_index("at"), "at", pc.fill_null(reports["at"], first))
    reports = reports.sort_by([("entity_id", "ascending"), ("at", "ascending")]).combine_chunks()
    at, when = reports["at"].to_numpy(), pc.fill_null(events["state_id"], first).to_numpy()
    lengths = pc.run_end_encode(reports["entity_id"].combine_chunks()).run_ends.to_numpy() if len(reports) else []
    starts = [0, *lengths[:-1]]
    latest = [
        start + np.maximum(np.searchsorted(at[start:end], when, "right") - 1, 0)
        for start, end in zip(starts, lengths, strict=False)
    ]
    source = np.array(latest, np.int64).reshape(len(latest), len(when)).T
    ends = np.arange(len(when) + 1, dtype=np.int32) * len(latest)
    states = reports.take(pa.array(source.ravel())).combine_chunks()
    features = pa.MapArray.from_arrays(pa.array(ends), _column(states, "key"), _column(states, "value"))
    used = reports.take(pa.array(np.unique(source))).combine_chunks()
    pairs = pa.StructArray.from_arrays([_column(used, "entity_id"), _column(used, "category")], ["feature", "category"])
    seen = pa.ListArray.from_arrays(pa.array(np.minimum(np.arange(len(when) + 1), 1).astype(np.int32) * len(used)), pairs)
    return events.append_column("features", features).append_column("seen", seen)


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks) if table[name].num_chunks else pa.array([], table[name].type)


def build_training_table(history: DataFrame, catalog: DataFrame, tz: str = "UTC") -> DataFrame:
    """One training row per actuator event with every device's as-of state."""
    return training_rows(prepared_history(history, catalog), tz).drop("seen")


def fit_vocabulary(training: DataFrame) -> DataFrame:
    """Each home's vocabulary in binary name order, from its :func:`training_rows`.

    Entries: (numeric sensor, NULL), (device, state) for every other device,
    ('hour', h) and ('weekday', w). ``position`` is the 0-based rank of
    ``name`` within the home, ties by feature.
    """
    devices = training.select("home_id", F.inline("seen"))
    hours = training.select("home_id", F.lit("hour").alias("feature"), F.col("hour").cast("string").alias("category"))
    days = training.select("home_id", F.lit("weekday").alias("feature"), F.col("weekday").cast("string").alias("category"))
    entries = devices.unionByName(hours).unionByName(days).distinct()
    name = F.when(F.col("category").isNull(), F.col("feature")).otherwise(
        F.concat(F.col("feature"), F.lit("_"), F.col("category"))
    )
    entries = entries.withColumn("name", name)
    pos = F.row_number().over(Window.partitionBy("home_id").orderBy("name", "feature")) - 1
    return entries.select("home_id", pos.cast("int").alias("position"), "feature", "category", "name")


def vocabulary_names(vocab: DataFrame) -> DataFrame:
    """Per home, the vocabulary names as an array in position order."""
    return vocab.groupBy("home_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", "name"))), lambda e: e["name"]
        ).alias("names")
    )


def calendar_keys(rows: DataFrame) -> "F.Column":
    """The features map with one-hot hour and weekday keys added."""
    return F.map_concat(
        F.col("features"),
        F.create_map(
            F.concat(F.lit("hour_"), F.col("hour").cast("string")),
            F.lit(1.0),
            F.concat(F.lit("weekday_"), F.col("weekday").cast("string")),
            F.lit(1.0),
        ),
    )


def one_hot(training: DataFrame, vocab: DataFrame) -> DataFrame:
    """Dense vector per training row in its home's vocabulary order.

    A numeric entry holds the reading, a category entry 1.0 when the row's
    state (hour and weekday included) equals it; unseen states give zeros.
    """
    names = vocabulary_names(vocab)
    rows = spread(training, ["home_id"]).join(names, "home_id", "inner")
    rows = rows.withColumn("_fmap", calendar_keys(rows))
    vector = F.transform(F.col("names"), lambda n: F.coalesce(F.element_at(F.col("_fmap"), n), F.lit(0.0)))
    return rows.select("state_id", "home_id", vector.alias("vector"))


def exclude_own_features(vocab: DataFrame, actuators: DataFrame, prefix: bool = False) -> DataFrame:
    """Vocabulary entries each actuator may train on: all but its own device's.

    ``actuators``: distinct ``home_id, actuator``. With ``prefix`` entries whose
    feature merely starts with the actuator id are removed too.
    """
    pairs = actuators.select(*MODEL_KEY).distinct().join(vocab, "home_id", "inner")
    own = F.col("feature") == F.col("actuator")
    if prefix:
        own = own | F.col("feature").startswith(F.col("actuator"))
    calendar = F.col("feature").isin("hour", "weekday")
    return pairs.where(calendar | ~own).select("home_id", "actuator", "position", "feature", "category")


# ---------------------------------------------------------------- gates, splits, weights

def trainable_actuators(catalog: DataFrame, training: DataFrame, min_rows: int = 30) -> DataFrame:
    """Every listed actuator with its row and positive counts, and why it cannot train."""
    listed = catalog.where(F.col("role") == "actuator").select(
        "home_id", F.col("entity_id").alias("actuator")
    ).distinct()
    counts = training.groupBy(*MODEL_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("label").cast("long")).alias("positives")
    )
    out = listed.join(counts, MODEL_KEY, "left").fillna(0, subset=["rows", "positives"])
    reason = (
        F.when(F.col("rows") == 0, F.lit("no_rows"))
        .when(F.col("rows") < min_rows, F.lit("too_few_rows"))
        .when((F.col("positives") == 0) | (F.col("positives") == F.col("rows")), F.lit("one_label"))
    )
    return out.select(
        *MODEL_KEY,
        F.col("rows").cast("long").alias("rows"),
        F.col("positives").cast("long").alias("positives"),
        reason.isNull().alias("trainable"),
        reason.alias("reason"),
    )


def test_count(n: "F.Column", test: float) -> "F.Column":
    """ceil(test * n) in exact integer arithmetic when ``test`` is a decimal fraction."""
    denom = 1_000_000
    num = round(test * denom)
    if math.isclose(num / denom, test):
        return F.floor((n * F.lit(num) + F.lit(denom - 1)) / F.lit(denom)).cast("long")
    return F.ceil(n * F.lit(test)).cast("long")


def random_split(training: DataFrame, trainable: DataFrame, test: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded, partition-independent random split: exactly ceil(test * n) test rows per actuator.

    Rows are ranked by md5 of '<seed>:<state_id>' (ties by state_id); the
    lowest ranks are tested.
    """
    rows = training.join(trainable.where(F.col("trainable")).select(*MODEL_KEY), MODEL_KEY, "left_semi")
    w = Window.partitionBy(*MODEL_KEY)
    draw = F.md5(F.concat(F.lit(f"{seed}:"), F.col("state_id").cast("string")))
    rank = F.row_number().over(w.orderBy(draw, F.col("state_id")))
    n = F.count(F.lit(1)).over(w)
    split = F.when(rank <= test_count(n, test), F.lit("test")).otherwise(F.lit("train"))
    return rows.select("state_id", *MODEL_KEY, split.alias("split"))


def base_rate(training: DataFrame, split: DataFrame) -> DataFrame:
    """Share of positive labels among each actuator's training-split rows."""
    train = split.where(F.col("split") == "train").select("state_id", *MODEL_KEY)
    rows = train.join(training.select("state_id", *MODEL_KEY, "label"), ["state_id", *MODEL_KEY])
    return rows.groupBy(*MODEL_KEY).agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.sum(F.col("label").cast("long")).alias("positives"),
    ).withColumn("base_rate", F.col("positives") / F.col("train_rows"))


def recency_weight(rows: DataFrame) -> DataFrame:
    """Recency ramp 0.4 (oldest) to 0.7 (newest) per actuator, times the change weight."""
    w = Window.partitionBy(*MODEL_KEY)
    i = (F.row_number().over(w.orderBy(F.col("ts").asc_nulls_last(), F.col("state_id"))) - 1).cast("double")
    n = F.count(F.lit(1)).over(w).cast("double")
    ramp = F.lit(0.4) + F.lit(0.3) * (F.pow(F.lit(2.0), F.lit(0.5) * i / (n - 1)) - 1) / F.lit(math.sqrt(2) - 1)
    recency = F.when(n <= 1, F.lit(0.4)).otherwise(ramp)
    out = rows.withColumn("recency", recency)
    return out.withColumn("weight", F.col("recency") * F.col("change_weight"))
