"""Licence phrases are found where a plain search finds them; mixtures meet their shares."""

import random
import re

from pyspark.sql import functions as F

from hearth.llm import licences, mixing

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def test_base_phrases_equal_plain_search(spark, odd_docs, no_docs):
    rng = random.Random(8)
    parts = ["CC", "by", "BY-NC", "General", "public", "license", "all", "rights", "reserved.", "é", "(all rights", "\n"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(
        odd_docs.select((odd_docs.doc_id + 1000).alias("doc_id"), "text")
    )
    source = {r.doc_id: r.text or "" for r in docs.collect()}
    found = licences.scan_licences(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", source[r.doc_id].lower())
        places = [
            (i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
        ]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert licences.scan_licences(no_docs).count() == 0


def test_passages_are_known_by_the_places_of_their_words(spark):
    wording = [p.text for p in licences.PASSAGES]
    mit = " ".join(wording[1:3])  # without its first paragraph
    shuffled = mit.split()
    random.Random(1).shuffle(shuffled)
    changed = mit.replace("AUTHORS OR COPYRIGHT HOLDERS", "University")  # fewer words in between
    lacking = wording[2].replace("WITHOUT WARRANTY", "WITH WARRANTY")
    texts = ["x " * 50 + mit, " ".join(shuffled), "# " + changed.replace("\n", "\n# "), lacking, *wording]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    labels = [set(filter(None, r.labels.split(","))) for r in found.orderBy("doc_id").collect()]
    assert labels[:4] == [{"mit"}, set(), {"mit"}, set()]
    assert all(p.label in own for p, own in zip(licences.PASSAGES, labels[4:], strict=True))


def test_raking_meets_all_targets(spark):
    rows = [("a", "x", 100), ("a", "y", 900), ("b", "x", 300), ("b", "y", 50), (None, "y", 20)]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens long")
    raked = mixing.rake(cells, ["source", "lang"], power=0.5).toPandas()
    for column in ("source", "lang"):
        tokens = raked.groupby(column, dropna=False).tokens.sum() ** 0.5
        weights = raked.groupby(column, dropna=False).weight.sum()
        assert (abs(weights - tokens / tokens.sum()) < 1e-3).all()
    chosen = mixing.probabilities(spark.createDataFrame(raked), kept=0.6).toPandas()
    assert chosen.probability.between(0, 1).all()
    assert abs((chosen.probability * chosen.tokens).sum() - 0.6 * cells.agg({"tokens": "sum"}).first()[0]) < 1e-6


def test_mixture_decides_every_row(odd_docs, no_docs):
    mixed = mixing.mix(odd_docs, ["source", "lang"]).toPandas()
    assert len(mixed) == odd_docs.count() and mixed.sampled.notna().all()
    assert mixed[mixed.doc_id == 5].sampled.nunique() == 1
    assert mixing.mix(no_docs, ["source", "lang"]).count() == 0
    other = mixing.mix(odd_docs.withColumn("cell", F.lit(5)), ["source", "lang"])
    assert other.where("cell = 5 and sampled").count() == mixed.sampled.sum()


def test_mixture_meets_given_shares(spark):
    rows = [(i, "some words", "abbbbbbccd"[i % 10], "xy"[i % 3 == 0]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    mixed = mixing.mix(docs, ["source", "lang"], kept=0.1, targets={"source": {"a": 0.4, "d": 0}, "lang": {"x": 0.5}}).toPandas()
    expected = mixed.n_tokens * mixed.probability
    shares = expected.groupby(mixed.source).sum() / expected.sum()
    assert abs(shares["a"] - 0.4) < 1e-3 and shares["d"] == 0 and shares["b"] > shares["c"] > 0
    assert abs(expected[mixed.lang == "x"].sum() / expected.sum() - 0.5) < 1e-3
    assert abs(expected.sum() / mixed.n_tokens.sum() - 0.1) < 1e-3
