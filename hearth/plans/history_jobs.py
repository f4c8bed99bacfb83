"""Jobs over recorder tables: extraction, cleaning and the training table.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with fixed schemas and returns the result DataFrame lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.states import epoch_to_timestamp, local_hour_of_iso, parse_iso_instant, utc_date
from hearth.operators import history as H
from hearth.operators import matrix as M
from hearth.operators import outages as O
from hearth.operators import suggestions as SG
from hearth.operators import training as TR
from hearth.plans.home_stores import Stores
from hearth.sources.tables import Tables


def _catalog(t: Tables) -> DataFrame:
    return H.device_catalog(t.home_options)


RECORDER = ("states", "states_meta", "home_options")


def extracted(t: Tables) -> DataFrame:
    """The history of all devices, straight from the recorder tables."""
    return H.load_history(t.states, t.states_meta, _catalog(t))


def store_history(t: Tables) -> DataFrame:
    """Extract the history into its store, in place of the earlier one, and read it back."""
    stores = Stores(t.spark, t.data_dir)
    rows = extracted(t).withColumn("event_date", utc_date(F.col("ts")))
    return stores.history.replace(rows, stores.input_version(*RECORDER)).drop("event_date")


def features_of(t: Tables, rebuild: bool = False, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """The stored training table and its vocabulary; they are built if the recorder tables have changed.

    Beside them lie two reports: the checks of each home's inputs, and the listed
    devices that have no history. With ``strict``, a failed check fails the run.
    """
    stores, catalog = Stores(t.spark, t.data_dir), _catalog(t)
    version = stores.input_version(*RECORDER)
    if rebuild or stores.vocabulary.run() != version:
        stored = stores.history.run() == version
        history = stores.history.read().drop("event_date") if stored else store_history(t)
        prepared = TR.prepared_history(history, catalog)
        checks = stores.checks.replace(H.validate_features(prepared), version)
        if strict:
            H.require_valid(checks)
        known = history.select("home_id", "entity_id").distinct()
        stores.silent_devices.replace(catalog.join(known, ["home_id", "entity_id"], "left_anti"), version)
        rows = TR.training_rows(prepared).checkpoint()
        stores.training.replace(rows, version)
        stores.vocabulary.replace(TR.fit_vocabulary(rows), version)
    return stores.training.read(), stores.vocabulary.read()


def prepared_of(t: Tables) -> DataFrame:
    return TR.prepared_history(extracted(t), _catalog(t))


def device_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _catalog(Tables(spark, data_dir))


def read_recorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorder row as it is, with its entity's name if it has one."""
    t = Tables(spark, data_dir)
    return H.name_entities(t.states, t.states_meta)


def select_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return H.select_devices(t.states, t.states_meta, _catalog(t))


def drop_unavailable(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.drop_unavailable(Tables(spark, data_dir).states)


def resolve_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return H.resolve_entities(t.states, t.states_meta)


def active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return H.active_entities(t.states, t.states_meta)


def reconcile_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return H.reconcile_devices(t.states, t.states_meta, _catalog(t))


def cap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    capped = H.cap_history(H.resolve_entities(t.states, t.states_meta), n=150, keep="oldest")
    return capped.select(
        "state_id", "home_id", "entity_id", "state", "last_updated_ts", F.col("rank").cast("int")
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The devices' history, extracted anew and stored by date."""
    return store_history(Tables(spark, data_dir))


def order_history(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    return H.order_history(extracted(Tables(spark, data_dir)), limit=limit)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Tables(spark, data_dir).state_feed
    ts = parse_iso_instant(F.col("last_updated"))
    return feed.select(
        "event_id",
        ts.alias("ts"),
        F.when(ts.isNotNull(), local_hour_of_iso(F.col("last_updated"))).alias("local_hour"),
        ((F.unix_micros("received_ts") - F.unix_micros(ts)) / F.lit(1_000_000.0)).alias("delay_seconds"),
    )


def normalize_states(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = H.normalize_states(H.listed_rows(t.states, t.states_meta, _catalog(t)))
    return rows.select("state_id", "home_id", "entity_id", "is_numeric", "state_norm")


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = H.listed_rows(t.states, t.states_meta, _catalog(t)).where(F.col("is_actuator"))
    return H.binarize_label(rows).select("state_id", "home_id", "entity_id", "label")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.calendar_features(Tables(spark, data_dir).states, tz="UTC")


def compact_types(spark: SparkSession, data_dir: str) -> DataFrame:
    numeric = prepared_of(Tables(spark, data_dir)).where(F.col("is_numeric"))
    return H.compact_types(numeric)


def validate_features(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Checks of each home's training inputs; with ``strict``, a failed one fails the run."""
    checks = H.validate_features(prepared_of(Tables(spark, data_dir)))
    return H.require_valid(checks.checkpoint()) if strict else checks


def pivot_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pivot_states(prepared_of(Tables(spark, data_dir)))


def fill_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.fill_states(prepared_of(Tables(spark, data_dir)), backfill=True)


def states_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.states_as_of(prepared_of(Tables(spark, data_dir)))


def change_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    acts = prepared_of(Tables(spark, data_dir)).where(F.col("is_actuator"))
    return TR.change_weight(acts).select("state_id", "home_id", "entity_id", "change_weight")


def events_of(t: Tables) -> DataFrame:
    """The actuator events that the training table has rows for."""
    return TR.actuator_events(prepared_of(t))


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per actuator event with all devices' states, stored with its vocabulary."""
    return features_of(Tables(spark, data_dir), rebuild=True)[0]


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(Tables(spark, data_dir))[1]


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.one_hot(*features_of(Tables(spark, data_dir)))


def exclude_own_features(spark: SparkSession, data_dir: str) -> DataFrame:
    training, vocabulary = features_of(Tables(spark, data_dir))
    return TR.exclude_own_features(vocabulary, training.select("home_id", "actuator").distinct())


def trainable_actuators(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return TR.trainable_actuators(_catalog(t), events_of(t))


def _split_inputs(t: Tables, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    events = events_of(t)
    return events, TR.random_split(events, TR.trainable_actuators(_catalog(t), events), test=0.3, seed=seed)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_inputs(Tables(spark, data_dir))[1]


def base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.base_rate(*_split_inputs(Tables(spark, data_dir)))


def recency_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    weighted = TR.recency_weight(events_of(Tables(spark, data_dir)))
    return weighted.select("state_id", "home_id", "actuator", "recency", "weight")


def find_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each configured device was out of service, and how many devices of its home were out with it."""
    t = Tables(spark, data_dir)
    rows = H.select_devices(t.states, t.states_meta, _catalog(t)).where("last_updated_ts is not null")
    return O.with_devices_out(O.device_outages(rows.withColumn("ts", epoch_to_timestamp(F.col("last_updated_ts")))))


def suggest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each device of a home, configured or not, separates an actuator's on from its off."""
    t = Tables(spark, data_dir)
    return SG.suggest_sensors(H.resolve_entities(H.drop_unavailable(t.states), t.states_meta), _catalog(t))
