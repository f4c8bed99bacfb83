"""Lasting stores, retraining from them, and predictions that follow them."""

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from hearth.operators import history as H
from hearth.operators import learning as L
from hearth.operators import networks as NN
from hearth.plans import evaluation_jobs, history_jobs, learning_jobs
from hearth.plans.home_stores import Stores
from hearth.sources.stores import Store
from hearth.sources.tables import Tables
from tests.compare import spark_rows


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "k long, v string")


def test_a_store_replaces_adds_and_survives_a_stop(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path / "s"), "k long, v string", by=("v",))
    assert store.read().count() == 0 and store.run() is None
    store.replace(rows(spark, (1, "a"), (2, "b")), "first")
    assert spark_rows(store.add(rows(spark, (2, "b"), (3, "c"), (3, "c")), ["k"]), ["k", "v"]) == [(1, "a"), (2, "b"), (3, "c")]
    reader = store.read()
    store.replace(store.read().where("k > 1"), "second")
    assert reader.count() == 3 and store.read().count() == 2 and store.run() == "second"

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:  # a run ends after its rows were written, before they count
        broken.setattr(store, "commits", stop)
        with pytest.raises(KeyboardInterrupt):
            store.replace(rows(spark, (9, "z")))
    assert store.read().count() == 2
    store.add(rows(spark, (9, "z")), ["k"])
    assert store.read().count() == 3


@pytest.fixture(scope="module")
def homes(data_root, tmp_path_factory):
    """A copy of the small tables that a test may add to."""
    folder = str(tmp_path_factory.mktemp("homes") / "tables")
    shutil.copytree(os.path.join(data_root, "sf0.001"), folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)
    feed = os.path.join(folder, "state_feed.parquet")  # a folder, so that more files can arrive
    os.rename(feed, feed + ".first")
    os.mkdir(feed)
    os.rename(feed + ".first", os.path.join(feed, "first.parquet"))
    return folder


def test_retraining_reads_the_store_and_withdraws_champions(spark, homes, monkeypatch):
    board = learning_jobs.train_from_recorder(spark, homes)
    stores = Stores(spark, homes)
    assert board.count() == stores.leaderboard.read().count() > 0
    assert stores.metrics.run() == stores.models.run() == stores.leaderboard.run()
    auto = Tables(spark, homes).home_options.where("autotrain").select("home_id")
    home, actuator = stores.models.read().join(auto, "home_id", "left_semi").select("home_id", "actuator").first()
    # From now on this actuator has too few rows to train.
    gone = (F.col("home_id") == home) & (F.col("actuator") == actuator)
    stores.training.replace(stores.training.read().where(~gone), stores.training.run())

    def never(*_):
        raise AssertionError("the recorder tables were read again")

    monkeypatch.setattr(H, "load_history", never)
    metrics = learning_jobs.retrain_from_feature_store(spark, homes)
    assert metrics.join(auto, "home_id", "left_anti").count() == 0
    models = stores.models.read()
    assert models.where(gone).count() == stores.leaderboard.read().where(gone).count() == 0
    others = stores.models.read().join(auto, "home_id", "left_anti").select("actuator").distinct().count()
    assert others == board.join(auto, "home_id", "left_anti").select("actuator").distinct().count()


def test_a_new_champion_predicts_from_the_next_batch_on(spark, homes, tmp_path):
    out = str(tmp_path / "out")
    first = learning_jobs.predict_on_change(spark, homes, out)
    count, written = first.count(), spark.read.parquet(out + "/result").count()
    assert count > written > 0
    stores = Stores(spark, homes)
    none = F.array().cast("array<double>")
    certain = stores.models.read().withColumn("classifier_name", F.lit("LogisticRegression")).withColumn("intercept", F.lit(9.0))
    certain = certain.withColumn("feature_names", F.array().cast("array<string>")).withColumn("weights", none)
    stores.models.replace(certain, "certain")
    feed = Tables(spark, homes).state_feed
    later = feed.withColumn("event_id", F.col("event_id") + 10**12).withColumn("last_updated", F.lit(None).cast("string"))
    later = later.withColumn("received_ts", F.col("received_ts") + F.expr("interval 60 days"))
    later.coalesce(1).write.mode("append").parquet(f"{homes}/state_feed.parquet")
    second = learning_jobs.predict_on_change(spark, homes, out)
    new = second.where(F.col("event_id") >= 10**12)
    assert new.count() > 0 and new.where("score < 0.99").count() == 0
    old = spark.read.parquet(out + "/result").where(F.col("event_id") < 10**12)
    assert old.where("score < 0.99").count() > 0  # what the earlier champions said stays
    assert second.count() == second.select("event_id", "actuator").distinct().count()


def test_a_failed_fit_is_noted_and_the_others_go_on(spark):
    sample = "array<struct<state_id:long,label:int,split:string,weight:double,features:array<double>>>"
    samples = [(i, i % 2, "train", 1.0, [float(i % 2)]) for i in range(40)] + [(99, 1, "test", None, [1.0])]
    broken = [(i, i % 2, "train", 1.0, [float("nan")]) for i in range(40)] + [(98, 1, "test", None, [1.0])]
    inputs = spark.createDataFrame(
        [(1, "light.a", ["x"], samples), (1, "light.b", ["x"], broken)],
        f"home_id long, actuator string, feature_names array<string>, samples {sample}",
    )
    models = L.fit_models(inputs, ("DecisionTreeClassifier", "LogisticRegression")).checkpoint()
    failed = models.where("failure is not null").collect()
    assert [r.actuator for r in failed] == ["light.b"] * 2 and all(r.weights is None for r in failed)
    assert {r.actuator for r in L.score_rows(models, inputs).collect()} == {"light.a"}


def test_published_metrics_and_leaderboard(spark, homes):
    published = evaluation_jobs.publish_leaderboard(spark, homes)
    stores = Stores(spark, homes)
    assert stores.score_leaderboard.read().count() == published.count() > 0
    assert stores.score_metrics.read().count() >= published.count()
    assert spark.read.json(f"{stores.score_leaderboard.path}/*/*.json").where("champion is not null").count() > 0


def test_strict_checks(spark):
    checks = spark.createDataFrame([(1, True), (2, False)], "home_id long, ok boolean")
    assert H.require_valid(checks.where("ok")).count() == 1
    with pytest.raises(ValueError, match="'home_id': 2"):
        H.require_valid(checks)


def test_history_is_replaced(spark, homes):
    first = history_jobs.load_history(spark, homes)
    assert spark_rows(history_jobs.load_history(spark, homes), first.columns) == spark_rows(first, first.columns)


def test_slopes_equal_differences():
    rng = np.random.default_rng(1)
    layers = [rng.normal(size=s) for s in ((4, 5), (5,), (5, 3), (3,), (3, 2), (2,))]
    x, y = rng.normal(size=(7, 4)), rng.integers(0, 2, (7, 2)).astype(float)
    y[0, 0] = np.nan

    def loss():
        p = NN.forward(layers, x)[-1]
        return np.nansum(-(y * np.log(p) + (1 - y) * np.log(1 - p))) / y.size

    for layer, slope in zip(layers, NN.slopes(layers, NN.forward(layers, x), y), strict=True):
        for place in np.ndindex(layer.shape):
            kept = layer[place]
            layer[place] = kept + 1e-6
            up = loss()
            layer[place] = kept - 1e-6
            assert abs((up - loss()) / 2e-6 - slope[place]) < 1e-5
            layer[place] = kept


def test_networks_beat_the_majority_on_a_planted_signal(spark):
    rng = np.random.default_rng(2)
    data = []
    for home in (1, 2):
        for i in range(200):
            hall, bed = (int(v) for v in rng.integers(0, 2, 2))
            features = {"hall": float(hall), "bed": float(bed), "lux": float(rng.integers(0, 300))}
            labels = {"light.hall": hall, "light.both": hall & bed} if home == 1 else {"light.bed": 1 - bed}
            data.append((home * 1000 + i, home, "train" if i < 160 else "test", {k: v for k, v in features.items() if v}, labels))
    dataset = spark.createDataFrame(data, "id long, home_id long, split string, features map<string,double>, labels map<string,tinyint>")
    dataset = dataset.withColumn("snapshot_time", F.timestamp_seconds("id"))
    homes = NN.home_samples(dataset, NN.snapshot_vocabulary(dataset))
    scored = NN.score_networks(NN.fit_networks(homes), homes)
    right = scored.groupBy("actuator").agg(F.avg(((F.col("score") > 0.5).cast("int") == F.col("label")).cast("int")).alias("r"))
    assert {r.actuator: r.r > 0.95 for r in right.collect()} == {"light.hall": True, "light.both": True, "light.bed": True}
