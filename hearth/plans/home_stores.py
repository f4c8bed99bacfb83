"""The lasting stores of the homes whose tables lie in one folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hearth.operators.learning import MODEL_SCHEMA
from hearth.operators.networks import NETWORK_SCHEMA
from hearth.session import work_dir
from hearth.sources.stores import Store
from hearth.sources.tables import table_path

HISTORY = (
    "home_id long, state_id long, entity_id string, state string, ts timestamp, old_state_id long, event_date date"
)
TRAINING = (
    "home_id long, state_id long, actuator string, ts timestamp, label tinyint, change_weight tinyint, "
    "hour int, weekday int, features map<string,double>"
)
VOCABULARY = "home_id long, position int, feature string, category string, name string"
MODEL_KEY = "home_id long, actuator string, classifier_name string, "
METRICS = (
    MODEL_KEY + "accuracy double, precision double, recall double, auc double, best_thresh double, "
    "best_optimizer double, model_enabled boolean"
)
CHECKS = "home_id long, rows long, null_states long, empty_ids long, bad_numeric long, ok boolean"
DEVICES = "home_id long, entity_id string, role string"
RULES = "home_id long, entity_id string, context string, state tinyint, learned_at timestamp, source string"
SNAPSHOT = "id long, home_id long, snapshot_time timestamp"
DATASET = SNAPSHOT + ", split string, features map<string,double>, labels map<string,tinyint>"

class Stores:
    """Each store keeps what its last run wrote; see :class:`hearth.sources.stores.Store`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self.path = work_dir(spark, "stores", hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])
        self.history = self._store("history", HISTORY, by=("event_date",))
        self.checks = self._store("checks", CHECKS)
        self.silent_devices = self._store("silent_devices", DEVICES)
        self.training = self._store("training", TRAINING, by=("actuator",))
        self.vocabulary = self._store("vocabulary", VOCABULARY)
        self.models = self._store("models", MODEL_SCHEMA + ", is_champion boolean")
        self.metrics = self._store("metrics", METRICS)
        self.leaderboard = self._store("leaderboard", METRICS + ", champion string", form="json")
        # The same for hold-out scores that were computed elsewhere.
        self.score_metrics = self._store("score_metrics", METRICS)
        self.score_leaderboard = self._store("score_leaderboard", METRICS + ", champion string", form="json")
        self.rules = self._store("rules", RULES)
        self.broken_snapshots = self._store("broken_snapshots", SNAPSHOT)
        self.snapshot_dataset = self._store("snapshot_dataset", DATASET)
        self.snapshot_vocabulary = self._store("snapshot_vocabulary", "home_id long, position int, name string")
        self.networks = self._store("networks", NETWORK_SCHEMA)

    def _store(self, name: str, schema: str, **how) -> Store:
        return Store(self.spark, os.path.join(self.path, name), schema, **how)

    def input_version(self, *tables: str) -> str:
        """A digest of the names, sizes and times of the tables' files; it changes when they do."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
            [table_path(self.data_dir, t) for t in tables]
        )
        about = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        return str(files.agg(F.count("*"), F.sum(about)).first())
