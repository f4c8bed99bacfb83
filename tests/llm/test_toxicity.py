"""The toxicity model finds held-out texts with the words that mark the label."""

import random

from pyspark.sql import functions as F

from hearth.llm import toxicity


def test_held_out_accuracy(spark, odd_docs, no_docs):
    rng = random.Random(6)
    plain = [f"plain{i}" for i in range(500)]

    def text(bad):  # made-up insults stand in for real ones
        words = rng.choices(plain, k=40)
        return " ".join(words[:20] + bad * [rng.choice(["grobnik", "grobnika", "wurstel!"])] + words[20:])

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 2000").select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (3, None)], "a long, b int"))
    weights = toxicity.fit(docs, labels)
    assert len(weights) < 2000
    scored = toxicity.score(docs.where("doc_id >= 2000"), weights)
    right = scored.agg(F.avg(((F.col("score") >= 0.7) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right > 0.98
    odd = toxicity.score(odd_docs, weights).toPandas()
    assert len(odd) == odd_docs.count() and odd.score.between(0, 1).all()
    assert toxicity.score(no_docs, toxicity.fit(no_docs, labels)).count() == 0
