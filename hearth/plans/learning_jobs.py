"""Training jobs: per-actuator models from the recorder tables or the feature store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import evaluation as E
from hearth.operators import history as H
from hearth.operators import learning as L
from hearth.operators import training as TR
from hearth.operators.live import encode_states
from hearth.plans.history_jobs import features_of
from hearth.plans.home_stores import Stores
from hearth.sources.tables import Tables
from hearth.streaming import jobs as SJ
from hearth.streaming.runner import table_glob


def prepare(training: DataFrame, vocab: DataFrame, catalog: DataFrame, seed: int = 42) -> DataFrame:
    """Model inputs of trainable actuators; the recency ramp runs over the rows trained on."""
    split = TR.random_split(training, TR.trainable_actuators(catalog, training), test=0.3, seed=seed)
    train = split.where(F.col("split") == "train").select("state_id")
    weights = TR.recency_weight(training.join(train, "state_id", "left_semi"))
    return L.model_inputs(training, vocab, split, weights).checkpoint()


def _inputs(t: Tables, rebuild: bool = False) -> DataFrame:
    """Model inputs from the stored features, for devices with history in homes that can train."""
    training, vocab = features_of(t, rebuild)
    catalog = H.device_catalog(t.home_options)
    silent = Stores(t.spark, t.data_dir).silent_devices.read().select("home_id", "entity_id")
    heard = catalog.join(silent, ["home_id", "entity_id"], "left_anti")
    both = heard.groupBy("home_id").agg(F.count_distinct("role").alias("roles")).where("roles = 2")
    return prepare(training, vocab, heard.join(both, "home_id", "left_semi"))


def _fit_one(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, DataFrame]:
    inputs = _inputs(Tables(spark, data_dir))
    return L.fit_models(inputs, (name,)).checkpoint(), inputs


def _hold_out_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    scored = L.score_rows(*_fit_one(spark, data_dir, name))
    return scored.select("home_id", "actuator", "state_id", "label", "score", "prediction")


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out scores of one weighted decision tree per actuator."""
    return _hold_out_scores(spark, data_dir, "DecisionTreeClassifier")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out scores of one weighted logistic regression per actuator."""
    return _hold_out_scores(spark, data_dir, "LogisticRegression")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out scores of one weighted random forest per actuator."""
    return _hold_out_scores(spark, data_dir, "RandomForestClassifier")


def fit_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out scores of one weighted kernel classifier per actuator."""
    return _hold_out_scores(spark, data_dir, "SVMClassifier")


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nodes of every actuator's decision tree."""
    return L.tree_nodes(_fit_one(spark, data_dir, "DecisionTreeClassifier")[0])


def train_and_publish(inputs: DataFrame, stores: Stores, homes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit and evaluate all classifiers; put models, metrics and leaderboard of ``homes`` in place of the earlier ones.

    What an actuator of these homes had from an earlier run is withdrawn, also if
    it can't train any more. Other homes keep theirs. Returns the metrics and the
    leaderboard of this run.
    """
    run = uuid.uuid4().hex
    fitted = L.fit_models(inputs).checkpoint()
    evaluated = E.evaluate_scores(L.score_rows(fitted, inputs).drop("prediction")).checkpoint()
    metrics = E.metrics_table(evaluated)
    board = E.leaderboard(metrics, flags=evaluated)
    champions = evaluated.where(F.col("is_champion")).select(*E.MODEL, F.lit(True).alias("is_champion"))
    models = fitted.join(champions, E.MODEL, "left").fillna(False, ["is_champion"])
    for store, rows in ((stores.models, models), (stores.metrics, metrics), (stores.leaderboard, board)):
        kept = store.read().join(homes.select("home_id"), "home_id", "left_anti")
        store.replace(kept.unionByName(rows), run)
    return metrics, board


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of four classifiers per trainable actuator, which are stored with their champions."""
    t = Tables(spark, data_dir)
    return train_and_publish(_inputs(t), Stores(spark, data_dir), t.home_options)[0]


def train_from_recorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorder tables to history store, feature store, models and the published leaderboard."""
    t = Tables(spark, data_dir)
    return train_and_publish(_inputs(t, rebuild=True), Stores(spark, data_dir), t.home_options)[1].select(
        "home_id", "actuator", "classifier_name", "precision", "recall", "best_optimizer", "model_enabled", "champion"
    )


def retrain_from_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit from the stored training table, for homes with autotrain on."""
    t = Tables(spark, data_dir)
    auto = t.home_options.where(F.col("autotrain"))
    inputs = _inputs(t).join(auto.select("home_id"), "home_id", "left_semi")
    return train_and_publish(inputs, Stores(spark, data_dir), auto)[0]


def stored_models(t: Tables) -> DataFrame:
    """The models of the last training run; the first call trains them."""
    stores = Stores(t.spark, t.data_dir)
    if stores.models.run() is None:
        train_and_publish(_inputs(t), stores, t.home_options)
    return stores.models.read()


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row of an actuator, scored by each of its stored models."""
    t = Tables(spark, data_dir)
    models = stored_models(t)
    return L.score_rows(models, _inputs(t), only_test=False).join(models.select(*E.MODEL, "is_champion"), E.MODEL).select(
        "home_id", "actuator", "classifier_name", "state_id", "score", "prediction", "is_champion"
    )


def predict_on_change(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """At each live sensor event, the champion's prediction for every enabled actuator of the home.

    The feed is a stream. Every micro-batch looks up the champions and toggles
    of that moment, so a retrained model takes over with the next one.
    """
    t = Tables(spark, data_dir)
    stores, catalog = Stores(spark, data_dir), H.device_catalog(t.home_options)
    stored_models(t)

    def predictions(tracked: DataFrame) -> DataFrame:
        board = stores.leaderboard.read()
        enabled = E.enabled_actuators(E.set_enabled(board, t.model_overrides)).where("has_champion")
        champions = stores.models.read().where("is_champion").join(enabled, L.KEY, "left_semi")
        return L.predict(champions, encode_states(tracked, catalog, stores.vocabulary.read()))

    return SJ.track_states(
        spark, table_glob(data_dir, "state_feed"), out_dir, max_files=max_files, then=predictions, schema=L.PREDICTION_SCHEMA
    )
