"""Fits on small problems, and the laws of the stored models on recorded tables."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearth.operators import learning as L
from hearth.plans import learning_jobs

score = L.score_samples


@pytest.fixture(scope="module")
def problem():
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.integers(0, 2, (120, 6)), rng.normal(size=120)]).astype(float)
    y = ((x[:, 0] > 0) ^ (x[:, 6] > 0.8)).astype(float)
    return x, y, rng.uniform(0.4, 2, 120)


def test_tree_respects_depth_and_leaves(problem):
    x, y, w = problem
    nodes = {n[0]: n for n in L.grow_tree(x, y, w, 3, None, np.random.default_rng(0))}
    for node, feature, threshold, _, rows, _ in nodes.values():
        assert node < 15 and (feature < 0) == (threshold is None)
        if feature >= 0:
            assert rows == nodes[2 * node + 1][4] + nodes[2 * node + 2][4]
        else:
            assert rows >= L.MIN_LEAF


def test_logistic_is_at_the_minimum(problem):
    x, y, w = problem
    b = L.fit_logistic(x, y, w, 0.5)
    slope = x.T @ (w * (L.sigmoid(b[0] + x @ b[1:]) - y)) + b[1:] / 0.5
    assert np.abs(slope).max() < 1e-5


@pytest.mark.parametrize("name", L.CLASSIFIERS)
def test_every_classifier_learns(problem, name):
    x, y, w = problem
    fitted = L._fit(name, x[:80], y[:80], w[:80], seed=3)
    model = type("Model", (), {"classifier_name": name} | fitted)
    score, decision = L._score(model, x[80:])
    assert ((score >= 0) & (score <= 1)).all()
    assert (decision == (y[80:] > 0)).mean() > max(y[80:].mean(), 1 - y[80:].mean())


def test_one_label_gives_no_model(spark):
    sample = "array<struct<state_id:long,label:int,split:string,weight:double,features:array<double>>>"
    samples = [(i, 1, "train", 1.0, [float(i)]) for i in range(9)]
    inputs = spark.createDataFrame([(1, "light.a", ["x"], samples)], f"home_id long, actuator string, feature_names array<string>, samples {sample}")
    assert L.fit_models(inputs).count() == 0


def test_stored_models_score_and_describe_themselves(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scored = learning_jobs.score_models(spark, folder)
    champions = scored.where("is_champion").groupBy("home_id", "actuator").agg(F.count_distinct("classifier_name").alias("n"))
    assert scored.where("score < 0 or score > 1").count() == 0 and champions.where("n > 1").count() == 0
    nodes = learning_jobs.tree_nodes(spark, folder).toPandas()
    assert nodes.depth.max() <= L.TREE_DEPTH and (nodes[nodes.is_leaf].rows >= L.MIN_LEAF).all()
    assert nodes[nodes.node_id == 0].parent_id.isna().all()


def test_few_actuators_are_fitted_side_by_side(spark):
    sample = "array<struct<state_id:long,label:int,split:string,weight:double,features:array<double>>>"
    samples = [(i, i % 2, "train", 1.0, [float(i % 3)]) for i in range(12)]
    rows = [(home, "light.a", ["x"], samples) for home in range(40)]
    inputs = spark.createDataFrame(rows, f"home_id long, actuator string, feature_names array<string>, samples {sample}")
    fitted = L.fit_models(inputs, ("DecisionTreeClassifier",))
    assert fitted.select(F.spark_partition_id()).distinct().count() > 4 and fitted.count() == 40


def test_a_model_is_sent_once_a_day(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(L, "score_samples", lambda rows: sent.append(rows.count()) or score(rows))
    node = (0, 0, -1, None, 0.0, 9, 0.75)
    about = (1, "light.a", "DecisionTreeClassifier", ["x"], None, None, None, None, [node], None)
    models = spark.createDataFrame([about], L.MODEL_SCHEMA)
    live = spark.range(24).select(
        F.col("id").alias("event_id"), F.lit(1).cast("long").alias("home_id"),
        F.timestamp_seconds(F.col("id") * 3600).alias("ts"), F.create_map(F.lit("x"), F.lit(1.0)).alias("features"),
    )
    found = L.predict(models, live).collect()
    assert sent == [1] and sorted(r.event_id for r in found) == list(range(24))
    assert {(r.score, r.prediction) for r in found} == {(0.75, 1)}


def test_samples_stay_arrays_in_a_fit(problem):
    x, y, w = problem
    columns = {"features": pa.array(x.tolist()), "label": pa.array(y.astype(int)), "weight": pa.array(w)}
    train = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    found = L._try_fit("LogisticRegression", train, 3)
    assert found == L._fit("LogisticRegression", x, y, w, 3)


def test_the_trees_of_a_forest_grow_together(problem, monkeypatch):
    x, y, w = problem
    passes, search = [], L._best_splits
    monkeypatch.setattr(L, "_best_splits", lambda *a: passes.append(1) or search(*a))
    found = L._fit("RandomForestClassifier", x, y, w, 3)["nodes"]
    assert len(passes) <= L.FOREST_DEPTH + 1 and found == L._fit("RandomForestClassifier", x, y, w, 3)["nodes"]
    nodes = {(n["tree"], n["node"]): n for n in found.to_pylist()}
    assert {tree for tree, _ in nodes} == set(range(L.FOREST_TREES))
    for (tree, node), n in nodes.items():
        assert n["rows"] >= L.MIN_LEAF and (n["feature"] < 0) == (n["threshold"] is None)
        if n["feature"] >= 0:
            assert n["rows"] == sum(nodes[tree, 2 * node + side]["rows"] for side in (1, 2))


def test_a_split_leaves_the_least_impurity(problem):
    x, y, w = problem
    codes, values = L._numbered(x)
    every = np.arange(x.shape[1])[None]
    split, column, _, threshold = L._best_splits(every, codes, values, np.arange(len(y)), np.zeros(len(y), int), w, w * y)
    assert split.tolist() == [0] and (column[0], threshold[0]) == L._best_split(x.T, w * y, w)


def test_actuators_are_fitted_and_scored_one_by_one(spark):
    sample = "array<struct<state_id:long,label:int,split:string,weight:double,features:array<double>>>"
    samples = [(i, i % 2, "test" if i > 11 else "train", 1.0, [float(i % 3)]) for i in range(16)]
    rows = [(home, "light.a", ["x"], samples) for home in range(20)]
    inputs = spark.createDataFrame(rows, f"home_id long, actuator string, feature_names array<string>, samples {sample}")
    fitted = L.fit_models(inputs, ("DecisionTreeClassifier", "LogisticRegression")).checkpoint()
    scored = L.score_rows(fitted, inputs)
    for found in (L.fit_models(inputs), scored):
        assert "InArrow" in (plan := found._jdf.queryExecution().executedPlan().toString()) and "MapInArrow" not in plan
    assert scored.count() == 20 * 2 * 4 and scored.where("state_id < 12").count() == 0
    assert L.score_rows(fitted, inputs, only_test=False).count() == 20 * 2 * 16
