"""Shards have exact sizes and gapless slots, and the matrix keeps its margins."""

import zlib

import numpy as np

from hearth.llm import queries, sharding


def test_matrix_margins():
    sizes = [5, 0, 17, 3, 8]
    matrix = sharding.communication_matrix(sizes, 4, seed=1)
    assert matrix.sum(axis=1).tolist() == sizes
    assert sorted(matrix.sum(axis=0)) == [8, 8, 8, 9]


def test_every_row_is_placed_once(odd_docs, no_docs):
    for block_rows in (1 << 20, 3):
        placed = sharding.shard_rows(odd_docs.repartition(5), shards=7, block_rows=block_rows).toPandas()
        assert len(placed) == odd_docs.count()
        counts = placed.groupby("shard").size()
        assert counts.max() - counts.min() <= 1 and len(counts) == 7
        for _, one in placed.groupby("shard"):
            assert sorted(one.slot) == list(range(len(one)))
    assert sharding.shard_rows(no_docs).count() == 0


def test_neighbours_are_spread(spark):
    placed = sharding.shard_rows(spark.range(20_000).repartition(4), shards=10).toPandas().sort_values("id")
    both = np.mean(placed.shard.to_numpy()[1:] == placed.shard.to_numpy()[:-1])
    assert abs(both - 0.1) < 0.02


def test_counts_from_very_large_urns():
    rng = np.random.default_rng(1)
    matrix = sharding.communication_matrix([3_000_000_000, 0, 1, 2_000_000_001], 40, 5)
    assert matrix.sum(axis=1).tolist() == [3_000_000_000, 0, 1, 2_000_000_001]
    assert matrix.min() >= 0 and np.ptp(matrix.sum(axis=0)) <= 1
    for good, bad, taken in ((30, 50, 20), (4000, 100, 3000)):
        own = np.array([sharding.draw_count(good, bad, taken, rng) for _ in range(20_000)])
        drawn = rng.hypergeometric(good, bad, taken, 20_000)
        assert abs(own.mean() - drawn.mean()) < 0.1 and abs(own.std() / drawn.std() - 1) < 0.05


def test_whole_documents_travel(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(1, "é x"), (2, None), (3, "made up")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sent, shard_rows = [], sharding.shard_rows
    monkeypatch.setattr(sharding, "shard_rows", lambda rows: sent.append(rows.columns) or shard_rows(rows))
    found = {r.doc_id: (r.size, r.text_crc32) for r in queries.uniform_shards(spark, str(tmp_path)).collect()}
    assert sent == [["doc_id", "text"]]
    assert found == {1: (20, zlib.crc32("é x".encode())), 2: (16, 0), 3: (23, zlib.crc32(b"made up"))}
