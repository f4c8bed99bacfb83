"""Hold-out evaluation: curves, thresholds, metrics, champions and the leaderboard.

All operators take scored rows ``home_id, actuator, classifier_name,
state_id, label, score`` and group by the model key
``(home_id, actuator, classifier_name)``. Aggregations combine map-side, and
the one per-model window runs over distinct scores only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.common import classifier_rank

MODEL = ["home_id", "actuator", "classifier_name"]
ACTUATOR = ["home_id", "actuator"]

# Weight of precision in the threshold objective 2PR / (P/5 + R + 0.01).
PRECISION_DIVISOR = 5.0
OBJECTIVE_EPSILON = 0.01
# Precision a model must exceed (strictly) to be enabled.
MIN_PRECISION = 0.7


def pr_curve(scored: DataFrame) -> DataFrame:
    """One precision-recall point per distinct score, used as threshold."""
    per_score = scored.groupBy(*MODEL, F.col("score").alias("threshold")).agg(
        F.sum(F.col("label").cast("long")).alias("_pos"),
        F.sum((1 - F.col("label")).cast("long")).alias("_neg"),
    )
    w = Window.partitionBy(*MODEL).orderBy(F.col("threshold").desc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*MODEL)
    tp = F.sum("_pos").over(running)
    fp = F.sum("_neg").over(running)
    p_all = F.sum("_pos").over(total)
    out = per_score.select(*MODEL, "threshold", tp.alias("tp"), fp.alias("fp"), p_all.alias("_p"))
    return out.select(
        *MODEL,
        "threshold",
        "tp",
        "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("_p") == 0, F.lit(0.0)).otherwise(F.col("tp") / F.col("_p")).alias("recall"),
    )


def objective(p: "F.Column", r: "F.Column") -> "F.Column":
    return F.lit(2.0) * p * r / (p / F.lit(PRECISION_DIVISOR) + r + F.lit(OBJECTIVE_EPSILON))


def best_threshold(curve: DataFrame) -> DataFrame:
    """Threshold of the point with the highest objective; ties to the lowest threshold."""
    scored = curve.withColumn("_obj", objective(F.col("precision"), F.col("recall")))
    best = F.max(F.struct(F.col("_obj"), (-F.col("threshold")).alias("_neg_t")))
    return scored.groupBy(*MODEL).agg(best.alias("_b")).select(
        *MODEL,
        (-F.col("_b._neg_t")).alias("best_thresh"),
        F.col("_b._obj").alias("best_optimizer"),
    )


def apply_threshold(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Predict 1 when the score is at or above the model's tuned threshold."""
    rows = scored.join(thresholds.select(*MODEL, "best_thresh"), MODEL, "inner")
    pred = F.when(F.col("score") >= F.col("best_thresh"), F.lit(1)).otherwise(F.lit(0)).cast("tinyint")
    return rows.select(*MODEL, "state_id", "label", pred.alias("prediction"))


def classification_metrics(predicted: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, precision and recall per model (0 when undefined)."""
    p, y = F.col("prediction"), F.col("label")
    out = predicted.groupBy(*MODEL).agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return out.select(
        *MODEL,
        "tp",
        "fp",
        "fn",
        "tn",
        ((tp + tn) / (tp + fp + fn + tn)).alias("accuracy"),
        F.when(tp + fp == 0, F.lit(0.0)).otherwise(tp / (tp + fp)).alias("precision"),
        F.when(tp + fn == 0, F.lit(0.0)).otherwise(tp / (tp + fn)).alias("recall"),
    )


def pr_auc(curve: DataFrame) -> DataFrame:
    """Trapezoid area under the curve, starting from the anchor (recall 0, precision 1)."""
    w = Window.partitionBy(*MODEL).orderBy(F.col("threshold").desc())
    r1 = F.coalesce(F.lag("recall").over(w), F.lit(0.0))
    p1 = F.coalesce(F.lag("precision").over(w), F.lit(1.0))
    piece = (F.col("recall") - r1) * (p1 + F.col("precision")) / 2
    return curve.withColumn("_piece", piece).groupBy(*MODEL).agg(
        F.coalesce(F.sum("_piece"), F.lit(0.0)).alias("auc")
    )


def select_champion(scores: DataFrame) -> DataFrame:
    """Enable models that beat every earlier qualifying model; the last enabled is champion.

    ``scores``: ``home_id, actuator, classifier_name, best_optimizer, precision``.
    The running best over the fixed classifier order equals the maximum
    objective among earlier models with precision above the gate, so one
    window per actuator (at most four rows) decides it.
    """
    rank = classifier_rank(F.col("classifier_name"))
    ranked = scores.withColumn("_rank", rank)
    w = Window.partitionBy(*ACTUATOR).orderBy("_rank", "classifier_name")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    qualifies = F.col("precision") > F.lit(MIN_PRECISION)
    best_before = F.coalesce(
        F.max(F.when(qualifies, F.col("best_optimizer"))).over(earlier), F.lit(0.0)
    )
    enabled = qualifies & (F.col("best_optimizer") > best_before)
    flagged = ranked.withColumn("model_enabled", enabled)
    last_enabled = F.max(F.when(F.col("model_enabled"), F.struct("_rank", "classifier_name"))).over(
        Window.partitionBy(*ACTUATOR)
    )
    return flagged.select(
        *MODEL,
        "model_enabled",
        F.coalesce(last_enabled["classifier_name"] == F.col("classifier_name"), F.lit(False)).alias(
            "is_champion"
        ),
    )


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """All per-model figures: thresholds, metrics, area, enabled and champion flags."""
    curve = pr_curve(scored)
    thresholds = best_threshold(curve)
    metrics = classification_metrics(apply_threshold(scored, thresholds))
    area = pr_auc(curve)
    joined = thresholds.join(metrics, MODEL).join(area, MODEL)
    flags = select_champion(joined.select(*MODEL, "best_optimizer", "precision"))
    return joined.join(flags, MODEL)


def metrics_table(evaluated: DataFrame) -> DataFrame:
    """The nine-field metrics row per model; undefined values are 0."""
    cols = ["accuracy", "precision", "recall", "auc", "best_thresh", "best_optimizer"]
    return evaluated.select(
        *MODEL,
        *[F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)).alias(c) for c in cols],
        "model_enabled",
    )


def leaderboard(metrics: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """Per actuator, the model with the highest tuned score, and the champion's name.

    Ties go to the earlier classifier. ``flags`` (``is_champion`` per model)
    defaults to ``metrics`` itself when it carries the column.
    """
    m = metrics.fillna(0.0, subset=["accuracy", "precision", "recall", "auc", "best_thresh", "best_optimizer"])
    flags = flags if flags is not None else metrics
    champions = flags.where(F.col("is_champion")).groupBy(*ACTUATOR).agg(
        F.min("classifier_name").alias("champion")
    )
    w = Window.partitionBy(*ACTUATOR).orderBy(
        F.col("best_optimizer").desc(), classifier_rank(F.col("classifier_name")), F.col("classifier_name")
    )
    top = m.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return top.join(champions, ACTUATOR, "left").select(
        *MODEL,
        "accuracy",
        "precision",
        "recall",
        "auc",
        "best_thresh",
        "best_optimizer",
        "model_enabled",
        "champion",
    )


def latest_toggles(overrides: DataFrame) -> DataFrame:
    """Each actuator's latest toggle: enabled unless toggles at that time disagree."""
    latest = overrides.groupBy(*ACTUATOR).agg(F.max("toggled_at").alias("last_toggled_at"))
    at_latest = overrides.join(latest, ACTUATOR).where(F.col("toggled_at") == F.col("last_toggled_at"))
    return at_latest.groupBy(*ACTUATOR, "last_toggled_at").agg(
        F.bool_and("model_enabled").alias("toggle_enabled")
    )


def set_enabled(board: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply the users' latest toggles to the leaderboard's enabled flags."""
    rows = board.join(latest_toggles(overrides), ACTUATOR, "left")
    overridden = F.col("last_toggled_at").isNotNull()
    return rows.select(
        *ACTUATOR,
        "model_enabled",
        F.when(overridden, F.col("toggle_enabled")).otherwise(F.col("model_enabled")).alias("enabled"),
        overridden.alias("overridden"),
        "last_toggled_at",
        *[c for c in ("classifier_name", "champion") if c in board.columns],
    )


def enabled_actuators(enabled: DataFrame) -> DataFrame:
    """Actuators the controller may drive, and whether each has a champion model."""
    return enabled.where(F.col("enabled")).select(
        *ACTUATOR, F.col("champion").isNotNull().alias("has_champion")
    ).distinct()


def multilabel_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy at 0.5 and clipped cross-entropy per label and over all labels pooled."""
    p = F.least(F.greatest(F.col("score"), F.lit(1e-7)), F.lit(1 - 1e-7))
    y = F.col("label").cast("double")
    rows = scored.select(
        "home_id",
        "classifier_name",
        "actuator",
        F.when((F.col("score") > 0.5) == (F.col("label") == 1), F.lit(1.0)).otherwise(F.lit(0.0)).alias("_hit"),
        (-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("_loss"),
    )
    out = rows.rollup("home_id", "classifier_name", "actuator").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("_hit").alias("accuracy"),
        F.avg("_loss").alias("log_loss"),
        F.grouping_id().alias("_level"),
    )
    return out.where(F.col("_level") <= 1).select(
        "home_id", "classifier_name", "actuator", "rows", "accuracy", "log_loss"
    )
