"""Base scores equal their formula; the model beats them on texts it has not seen."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hearth.llm import language_model


def test_scores(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 20_000)
    rng = random.Random(2)
    follow = {f"v{i}": [f"v{rng.randrange(80)}" for _ in range(4)] for i in range(80)}

    def text():
        words = [rng.choice(list(follow))]
        while len(words) < 60:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words) + rng.choice(["", " Rare%d" % rng.randrange(10_000)])

    rows = [(i, text(), i % 10 == 0) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").unionByName(
        odd_docs.select((F.col("doc_id") + 5000).alias("doc_id"), "text", F.lit(True).alias("held_out"))
    )
    counts = Counter(w for _, t, held in rows if not held for w in [*t.lower().split(), None])
    total, types = sum(counts.values()), len(counts)
    texts = {r.doc_id: [*(r.text or "").lower().split(), None] for r in docs.collect()}
    found = language_model.score_texts(docs).toPandas()
    assert len(found) == docs.count()
    for r in found[found.doc_id != 5064].itertuples():  # that text holds white space only Python knows
        words = texts[None if math.isnan(r.doc_id) else r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert abs(r.base_score - base) < 1e-6 * abs(base)
    unseen = found[(found.doc_id < 5000) & found.held_out]
    assert unseen.score.sum() > unseen.base_score.sum() * 0.6
    assert (found.score < 0).all()
    assert language_model.score_texts(no_docs.withColumn("held_out", F.lit(False))).count() == 0
    assert language_model.score_texts(docs.withColumn("held_out", F.lit(True))).count() == docs.count()


def test_every_word_has_a_context_of_its_own(spark):
    """70,000 equally frequent words, each always followed by the same one."""
    rows = [(i, f"a{i} b{i} a{i} b{i}", False) for i in range(35_000)]
    rows += [(-1, "a7 b7", True), (-2, "a7 b8", True)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    score = {r.doc_id: r.score for r in found.where("held_out").collect()}
    assert score[-1] > score[-2] + 2


def test_probabilities_after_a_context_add_up_to_one(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 40}" for _ in range(30)) for _ in range(200)]
    # The held-out text has every word, and one unknown word, after w1; its end follows w1 too.
    after = [*sorted({w for t in texts for w in t.split()}), "unknown"]
    texts.append(" ".join(f"w1 {w}" for w in after) + " w1")
    docs = spark.createDataFrame([(i, t, i == 200) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    [found] = language_model.score_texts(docs, by_token=True).where("held_out").collect()
    words = [*texts[-1].split(), None]
    chance = {w: 10**s for before, w, s in zip(words[:-1], words[1:], found.token_scores[1:], strict=True) if before == "w1"}
    assert len(chance) == len(after) + 1 and abs(sum(chance.values()) - 1) < 1e-9
    assert abs(sum(found.token_scores) - found.score) < 1e-9 * abs(found.score)


def test_tables_follow_the_seating_of_single_customers():
    """The mean number of tables equals that of customers who come one by one."""
    rng = np.random.default_rng(1)
    pairs = rng.integers(0, 1 << 63, 20_000).astype(np.uint64)
    tables = language_model.seat(np.full(20_000, 15), np.full(20_000, 2.0), 0.5, pairs, 3)
    slow = np.ones(20_000)
    for n in range(1, 15):
        slow += rng.random(20_000) < 2.0 / (2.0 + n - 0.5 * slow)
    assert abs(tables.mean() - slow.mean()) < 0.08 and abs(tables.std() - slow.std()) < 0.08
    for chance in (0.02, 0.2):
        drawn = language_model._binomial(np.full(20_000, 400), np.full(20_000, chance), rng.random(20_000), rng.random(20_000))
        assert abs(drawn.mean() - 400 * chance) < 0.3 and abs(drawn.var() / (400 * chance * (1 - chance)) - 1) < 0.06


def test_a_pair_is_seated_alike_in_any_company(monkeypatch):
    """Blocks and order of the pairs seated together change nothing."""
    rng = np.random.default_rng(4)
    customers = np.minimum(rng.pareto(0.7, 3000), 1e5).astype(np.int64)
    pairs = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    opening = rng.random(3000) * 4
    together = language_model.seat(customers, opening, 0.6, pairs, 5)
    monkeypatch.setattr(language_model, "SEATED_AT_ONCE", 7)
    some = rng.permutation(3000)[:500]
    assert (language_model.seat(customers[some], opening[some], 0.6, pairs[some], 5) == together[some]).all()
    assert (together <= customers).all() and ((together > 0) == (customers > 0)).all()


def test_different_values_and_their_places():
    values = np.random.default_rng(5).integers(0, 50, 1000)
    for end in (50, 1 << 62):  # the second leaves no room for positions beside the values
        different, place = language_model._distinct(values, end)
        assert (different == np.unique(values)).all() and (different[place] == values).all()
