"""Periodic runs against a comparison of each text with itself at every distance."""

import random

from hearth.llm import periodic, queries


def runs_by_distance(words, shortest=12):
    """Every run as (start, length, period), the smallest period first found for a stretch."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(shortest, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def without_repeats(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    """Random words, repeated phrases of all lengths, and two alternating words with a break in between."""
    rng = random.Random(6)
    for _ in range(150):
        kinds, words = rng.choice([1, 2, 3, 50]), []
        while len(words) < rng.randint(0, 300):
            phrase = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(1, 80))]
            words += (phrase * rng.randint(1, 6))[: rng.randint(1, 250)]
        yield words
    for half in (7, 40, 81):
        yield ["a", "b"] * half + ["a", "a"] + ["b", "a"] * half


def test_runs_equal_comparison_at_every_distance(spark, odd_docs, no_docs, monkeypatch):
    texts = list(made_up_texts())
    docs = spark.createDataFrame([(i, "  ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for slice_bytes in (periodic.SLICE_BYTES, 1000):
        monkeypatch.setattr(periodic, "SLICE_BYTES", slice_bytes)
        for row in periodic.find_runs(docs).collect():
            words = texts[row.doc_id]
            wanted = runs_by_distance(words)
            assert [tuple(r) for r in row.runs] == wanted
            assert row.n_words == len(words) and row.collapsed == without_repeats(words, wanted)
    odd = {r.doc_id: r for r in periodic.find_runs(odd_docs).collect()}
    assert periodic.find_runs(odd_docs).count() == odd_docs.count()
    assert [(odd[i].n_words, odd[i].runs, odd[i].collapsed) for i in (60, 61, 62)] == [(0, [], "")] * 3
    assert periodic.find_runs(no_docs).count() == 0


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x " + "a b c " * 5 + "a"), (2, None)], "doc_id long, text string")
    one, none = queries.run_digests(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (1, 1, 16, 3, 5333)
    lines, left = spark.sql("select sha2('1,16,3\n', 256), sha2('x a b c', 256)").first()
    assert (one.runs_sha256, one.collapsed_sha256) == (lines, left)
    assert none.n_runs == 0 and none.start is None and none.runs_sha256 == none.collapsed_sha256
