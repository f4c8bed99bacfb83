"""Similar documents and vectors, and the search, against brute force."""

import random

import numpy as np

from hearth.llm import jaccard, search, vectors
from hearth.llm.components import connected_components


def smallest_reachable(nodes, links):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 300)] + [(500, 500), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = [n for n in {x for pair in links for x in pair} if n not in (None, 500)]
    wanted = smallest_reachable(nodes, [p for p in links if None not in p and p[0] != 500])
    assert found == {n: c for n, c in wanted.items() if n != c}


def test_similar_documents_equal_brute_force(spark, odd_docs, no_docs, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(1000)]
    texts = []
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(3, 120))
        for edits in range(5):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = {}
    for i, text in enumerate(texts):
        own = text.split()
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))}
    links = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    wanted = smallest_reachable(sets, links)
    for tile_docs in (1024, 2):  # the small one sends groups through every kind of tile
        monkeypatch.setattr(jaccard, "TILE_DOCS", tile_docs)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
        assert found == {i: (len(sets[i]), wanted[i]) for i in sets}
    odd = jaccard.similar_documents(odd_docs).toPandas()
    assert len(odd) == odd_docs.count()
    assert odd[odd.doc_id.isin([60, 61, 62])].n_shingles.tolist() == [0, 0, 0]
    kept = jaccard.one_of_each_group(odd_docs)
    assert kept.count() == odd_docs.count() - 2 and kept.columns == odd_docs.columns
    assert jaccard.similar_documents(no_docs).count() == 0


def _vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 8))
    rows = [(i, (centres[i % 30] + rng.normal(scale=0.12, size=8)).tolist(), i % 2, 1) for i in range(600)]
    rows += [(600 + i, rows[i][1], rows[i][2], 1) for i in range(0, 40, 2)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 8, [nan] * 8, [inf] * 8, [None] * 8]
    rows += [(700 + i, v, 0, 1) for i, v in enumerate(odd)] + [(800, rows[0][1], None, 1)]
    # A second, rarer length.
    rows += [(900 + i, v.tolist(), i % 2, 1) for i, v in enumerate(rng.normal(size=(60, 3)))]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, cell int")


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 60)
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 16)
    rows, table = _vectors(spark)
    real = [r for r in rows if r[0] < 700 or r[0] >= 900]
    unit = np.array([np.pad(np.float32(r[1]), (0, 8 - len(r[1]))) for r in real], float)
    length = np.array([len(r[1]) for r in real])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in real])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & (length[:, None] == length)
    np.fill_diagonal(near, False)
    ids = [r[0] for r in real]
    groups = smallest_reachable([r[0] for r in rows], [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near), strict=True)])
    links = dict(zip(ids, near.sum(axis=1).tolist(), strict=True))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(table).collect()}
    assert found == {i: (links.get(i, 0), groups[i], groups[i] == i) for i in groups}
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_search_recall_and_order(spark):
    rows, table = _vectors(spark)
    found = search.nearest(table, table.where("vec_id % 10 = 0")).toPandas()
    real = {r[0]: np.array(np.float32(r[1]), float) for r in rows if r[0] < 700 or r[0] >= 800}
    hits = total = 0
    for query in (i for i in real if i % 10 == 0):
        cosine = {i: v @ real[query] / np.linalg.norm(v) / np.linalg.norm(real[query]) for i, v in real.items() if i != query and len(v) == len(real[query])}
        best = sorted(cosine.values(), reverse=True)[:5]
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and query not in set(own.vec_id)
        assert np.allclose(own.score, [cosine[i] for i in own.vec_id]) and own.score.is_monotonic_decreasing
        hits, total = hits + (own.score >= best[-1] - 1e-9).sum(), total + 5
    assert hits / total >= 0.9
    few = table.where("vec_id in (0, 1, 2, 700)")
    assert search.nearest(few, few).count() == 6
    assert search.nearest(table.limit(0), table.limit(0)).count() == 0
