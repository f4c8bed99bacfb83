"""Fixed schemas of the input tables and a reader that never infers them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()
_TS, _B, _BY, _I = T.TimestampType(), T.BooleanType(), T.ByteType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # recorder state rows: one row per state an entity took
    "states": _schema(
        ("state_id", _L), ("home_id", _L), ("metadata_id", _L), ("state", _S),
        ("last_updated_ts", _D), ("old_state_id", _L),
    ),
    # recorder entity names
    "states_meta": _schema(("metadata_id", _L), ("home_id", _L), ("entity_id", _S)),
    # per-home device configuration
    "home_options": _schema(
        ("home_id", _L), ("actuators", T.ArrayType(_S)), ("sensors", T.ArrayType(_S)),
        ("autotrain", _B), ("autotrain_cadence", _S), ("updated_at", _TS),
    ),
    # live state-change events as delivered
    "state_feed": _schema(
        ("event_id", _L), ("home_id", _L), ("entity_id", _S), ("old_state", _S),
        ("new_state", _S), ("last_updated", _S), ("received_ts", _TS),
    ),
    # on/off commands the controller sent
    "command_log": _schema(
        ("command_id", _L), ("home_id", _L), ("entity_id", _S), ("service", _S), ("issued_ts", _TS),
    ),
    # whole-home JSON state dumps
    "snapshots": _schema(
        ("id", _L), ("home_id", _L), ("snapshot_time", _TS), ("get_state_json", _S),
    ),
    # scored hold-out rows of a training run
    "holdout_scores": _schema(
        ("home_id", _L), ("actuator", _S), ("classifier_name", _S), ("state_id", _L),
        ("label", _BY), ("score", _D),
    ),
    # stored veto rules
    "device_rules": _schema(
        ("home_id", _L), ("entity_id", _S), ("context", _S), ("state", _BY), ("learned_at", _TS),
    ),
    # user on/off toggles of actuator models
    "model_overrides": _schema(
        ("home_id", _L), ("actuator", _S), ("model_enabled", _B), ("toggled_at", _TS),
    ),
    # stored champion models: terms of the logistic ones, nodes of the trees
    "champion_models": _schema(
        ("model_id", _L), ("home_id", _L), ("actuator", _S), ("classifier_name", _S), ("model_enabled", _B),
        ("intercept", _D),
        ("terms", T.ArrayType(_schema(("feature", _S), ("category", _S), ("weight", _D)))),
        ("nodes", T.ArrayType(_schema(
            ("tree", _I), ("node", _I), ("feature", _S), ("category", _S), ("threshold", _D), ("score", _D),
        ))),
    ),
}


def read_database(
    spark: SparkSession, url: str, table: str, key: str, first: int, last: int, parts: int = 64, **options: str
) -> DataFrame:
    """Scan a recorder table over JDBC with its fixed schema, in ranges of ``key`` and batches of 1,000 rows."""
    reader = spark.read.format("jdbc").options(
        url=url, dbtable=table, partitionColumn=key, lowerBound=first, upperBound=last, numPartitions=parts,
        fetchsize=1000, **options,
    )
    return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table]])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).states``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
