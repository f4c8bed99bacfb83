"""Wide rows are dealt over all partitions, however few bytes they have."""

from pyspark.sql import functions as F

from hearth.operators import learning as L
from hearth.operators import training as TR


def _parts(spark):
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _made_up(spark):
    training = spark.range(0, 40, 1, 1).select(
        (F.col("id") % 2 + 1).alias("home_id"), F.col("id").alias("state_id"), F.concat(F.lit("light.a"), F.col("id") % 20).alias("actuator"),
        (F.col("id") % 2).alias("label"), F.lit(3).alias("hour"), F.lit(0).alias("weekday"),
        F.create_map(F.lit("sensor.lux"), F.col("id").cast("double")).alias("features"),
    )
    vocab = spark.createDataFrame(
        [(home, *entry) for home in (1, 2) for entry in ((0, "hour", "3", "hour_3"), (1, "sensor.lux", None, "sensor.lux"))],
        "home_id long, position int, feature string, category string, name string",
    )
    return training, vocab


def test_vectors_are_made_in_all_partitions(spark):
    found = TR.one_hot(*_made_up(spark))
    assert found.rdd.getNumPartitions() == _parts(spark)
    assert {r.state_id: r.vector for r in found.collect()} == {i: [1.0, float(i)] for i in range(40)}


def test_samples_are_gathered_in_all_partitions(spark):
    training, vocab = _made_up(spark)
    split = training.select("state_id", "home_id", "actuator", F.lit("train").alias("split"))
    found = L.model_inputs(training, vocab, split, training.select("state_id", F.lit(0.5).alias("weight")))
    assert found.rdd.getNumPartitions() == _parts(spark)
    samples = {r.actuator: [(s.state_id, s.weight, s.features) for s in r.samples] for r in found.collect()}
    assert len(samples) == 20 and samples["light.a3"] == [(3, 0.5, [1.0, 3.0]), (23, 0.5, [1.0, 23.0])]
