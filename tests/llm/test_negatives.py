"""Strassen products and hard negatives against plain integer arithmetic."""

import numpy as np

from hearth.llm import negatives, queries


def test_product_is_exact():
    rng = np.random.default_rng(1)
    for shape in [(1, 1, 1), (70, 65, 131), (129, 200, 67), (40, 0, 50)]:
        for most in (300, 2**31):
            a, b = rng.integers(-most, most, shape[:2]), rng.integers(-most, most, shape[1:])
            with np.errstate(over="ignore"):
                assert (negatives.strassen(a, b) == a @ b).all()


def by_hand(rows, anchors, scale=256):
    whole = {i: np.floor(np.array(np.float32(v), float) * scale).astype(int) for i, v, _ in rows}
    label = {i: k for i, _, k in rows}
    found = set()
    for anchor in anchors:
        score = {i: int(v @ whole[anchor]) for i, v in whole.items() if len(v) == len(whole[anchor])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if label[i] == label[anchor] and i != anchor][:5]:
            best = score[positive]
            fits = [i for i in order if label[i] != label[anchor] and 50 * best <= 100 * score[i] <= 95 * best]
            found |= {(anchor, positive, k + 1, i, best, score[i]) for k, i in enumerate(fits[:3])}
    return found


def test_negatives_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 70))
    rows = [(i, (centres[i % 12] + rng.normal(size=70)).tolist(), i % 5) for i in range(900)]
    rows += [(900 + i, rows[i][1], rows[i][2] if i % 2 else 4) for i in range(100)]  # equal scores
    rows += [(1000 + i, [0.5 * i, 1.0], i % 2) for i in range(51)]  # a second vector length
    nan, inf = float("nan"), float("inf")
    idle = [(None, rows[0][1], 1), (1100, None, 1), (1150, [nan, 1.0], 1), (1200, [inf, 1.0], 1), (1250, [None, 1.0], 1)]
    idle += [(1300, rows[0][1], None), (1350, [1e30, 1.0], 1)]
    columns = "vec_id long, embedding array<float>, label int, rank int, v string"
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + idle + rows[:60]], columns)
    wanted = by_hand(rows, range(0, 1051, 50))
    for anchor_block, candidate_block, held in ((512, 4096, 10**6), (5, 70, 20)):
        monkeypatch.setattr(negatives, "ANCHOR_BLOCK", anchor_block)
        monkeypatch.setattr(negatives, "CANDIDATE_BLOCK", candidate_block)
        monkeypatch.setattr(negatives, "HELD", held)
        found = [tuple(r) for r in queries.mined_negatives(table).collect()]
        assert len(found) == len(set(found)) and set(found) == wanted
    assert queries.mined_negatives(table.limit(0)).count() == 0


def test_groups_of_candidate_blocks_miss_no_tile(spark, monkeypatch):
    monkeypatch.setattr(negatives, "GROUPS", 3)
    monkeypatch.setattr(negatives, "CANDIDATE_BLOCK", 20)
    rng = np.random.default_rng(6)
    rows = [(i, (1 + rng.random(8)).tolist(), i % 4) for i in range(300)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = [tuple(r) for r in queries.mined_negatives(table).collect()]
    assert len(found) == len(set(found)) and set(found) == by_hand(rows, range(0, 300, 50))
