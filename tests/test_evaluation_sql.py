"""Hold-out evaluation jobs against their reference SQL, and the worked example."""

import pytest
from pyspark.sql import functions as F

from hearth.operators import evaluation as E
from hearth.plans import evaluation_jobs as J
from hearth.plans import evaluation_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("pr_curve", S.PR_CURVE_SQL),
    ("best_threshold", S.BEST_THRESHOLD_SQL),
    ("apply_threshold", S.APPLY_THRESHOLD_SQL),
    ("classification_metrics", S.CLASSIFICATION_METRICS_SQL),
    ("pr_auc", S.PR_AUC_SQL),
    ("select_champion", S.SELECT_CHAMPION_SQL),
    ("metrics_table", S.METRICS_TABLE_SQL),
    ("leaderboard", S.LEADERBOARD_SQL),
    ("set_enabled", S.SET_ENABLED_SQL),
    ("enabled_actuators", S.ENABLED_ACTUATORS_SQL),
    ("publish_leaderboard", S.PUBLISH_LEADERBOARD_SQL),
    ("multilabel_metrics", S.MULTILABEL_METRICS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(J, name)(spark, data_dir), duck(data_dir), sql)


def _example(spark):
    rows = [(0.9, 1), (0.9, 0), (0.8, 1), (0.6, 1), (0.4, 0), (0.2, 0)]
    return spark.createDataFrame(
        [(1, "light.a", "DecisionTreeClassifier", i, y, s) for i, (s, y) in enumerate(rows)],
        "home_id long, actuator string, classifier_name string, state_id long, label tinyint, score double",
    )


def test_worked_example(spark):
    scored = _example(spark)
    curve = E.pr_curve(scored)
    best = E.best_threshold(curve).first()
    assert best.best_thresh == 0.6
    assert best.best_optimizer == pytest.approx(1.293103, abs=1e-6)
    auc = E.pr_auc(curve).first().auc
    assert auc == pytest.approx(0.680556, abs=1e-6)
    m = E.classification_metrics(E.apply_threshold(scored, E.best_threshold(curve))).first()
    assert m.accuracy == pytest.approx(5 / 6)
    assert (m.precision, m.recall) == (0.75, 1.0)


def test_champion_gate_is_strict_and_ties_do_not_win(spark):
    rows = [
        ("DecisionTreeClassifier", 1.0, 0.8),
        ("LogisticRegression", 1.1, 0.9),
        ("RandomForestClassifier", 1.2, 0.7),
        ("SVMClassifier", 1.1, 0.95),
    ]
    df = spark.createDataFrame(
        [(1, "light.a", c, o, p) for c, o, p in rows],
        "home_id long, actuator string, classifier_name string, best_optimizer double, precision double",
    )
    got = {r.classifier_name: (r.model_enabled, r.is_champion) for r in E.select_champion(df).collect()}
    assert got == {
        "DecisionTreeClassifier": (True, False),
        "LogisticRegression": (True, True),
        "RandomForestClassifier": (False, False),
        "SVMClassifier": (False, False),
    }
    metrics = df.withColumn("accuracy", F.lit(0.5)).withColumn("recall", F.lit(0.5))
    metrics = metrics.withColumn("auc", F.lit(0.5)).withColumn("best_thresh", F.lit(0.5))
    metrics = metrics.join(E.select_champion(df), E.MODEL)
    board = E.leaderboard(metrics).first()
    assert board.classifier_name == "RandomForestClassifier"
    assert board.model_enabled is False and board.champion == "LogisticRegression"
