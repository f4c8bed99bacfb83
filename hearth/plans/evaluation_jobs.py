"""Jobs over stored hold-out scores and user toggles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import evaluation as E
from hearth.plans.home_stores import Stores
from hearth.sources.tables import Tables


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).holdout_scores


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.pr_curve(_scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.best_threshold(E.pr_curve(_scores(spark, data_dir)))


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scores(spark, data_dir)
    out = E.apply_threshold(scored, E.best_threshold(E.pr_curve(scored)))
    return out.select("home_id", "classifier_name", "state_id", "label", "prediction")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scores(spark, data_dir)
    return E.classification_metrics(E.apply_threshold(scored, E.best_threshold(E.pr_curve(scored))))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.pr_auc(E.pr_curve(_scores(spark, data_dir)))


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = E.evaluate_scores(_scores(spark, data_dir))
    return ev.select(*E.MODEL, "model_enabled", "is_champion")


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics row of every model, stored and read back."""
    return Stores(spark, data_dir).score_metrics.replace(E.metrics_table(E.evaluate_scores(_scores(spark, data_dir))))


def _board(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = E.evaluate_scores(_scores(spark, data_dir))
    return E.leaderboard(E.metrics_table(ev), flags=ev)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard, published as JSON records and read back."""
    return Stores(spark, data_dir).score_leaderboard.replace(_board(spark, data_dir))


def set_enabled(spark: SparkSession, data_dir: str) -> DataFrame:
    board = _board(spark, data_dir)
    out = E.set_enabled(board, Tables(spark, data_dir).model_overrides)
    return out.select("home_id", "actuator", "model_enabled", "enabled", "overridden", "last_toggled_at")


def enabled_actuators(spark: SparkSession, data_dir: str) -> DataFrame:
    board = _board(spark, data_dir)
    return E.enabled_actuators(E.set_enabled(board, Tables(spark, data_dir).model_overrides))


def publish_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics_table(spark, data_dir)
    board = leaderboard(spark, data_dir)
    toggled = E.set_enabled(board, Tables(spark, data_dir).model_overrides).select(
        *E.ACTUATOR, "enabled"
    )
    return board.join(toggled, E.ACTUATOR).select(
        "home_id", "actuator", "classifier_name", "accuracy", "precision", "recall", "auc",
        "best_thresh", "best_optimizer", "model_enabled", "enabled", "champion",
    )


def multilabel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.multilabel_metrics(_scores(spark, data_dir))
