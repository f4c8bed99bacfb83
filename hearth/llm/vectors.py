"""Groups of nearly equal embedding vectors.

Spherical k-means cuts the vectors into cells. A vector also visits every
lower-numbered cell whose border is near enough for a partner behind it, so no
pair is missed and none is met twice. Within a cell, cosines are computed as
products of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import connected_components
from hearth.llm.sampling import bounded_sample

SAMPLE = 20_000
CELL_VECTORS = 1_000
MOST_CELLS = 4_096
BLOCK_VECTORS = 1_024


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length and without nulls as rows of doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component goes first, so that squares neither overflow nor vanish."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(column: str) -> Column:
    """Whether a vector is there, is not zero, and has only finite numbers."""
    v = F.col(column)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Unit centres of ``cells`` cells; each row belongs to the centre of largest cosine."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(rounds):
        home = np.argmax(rows @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return np.unique(centres, axis=0)


def cells_of(rows: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and cell numbers: each row's own cell first, then those that it visits.

    Unit vectors of at least this cosine are at most sqrt(2 - 2 cosine) apart.
    If the partner belongs to another cell, the plane between the two centres
    lies between them, so the row is no farther from that plane.
    """
    near = np.sqrt(2 - 2 * cosine) + 1e-9
    dots = rows @ centres.T
    home = np.argmax(dots, axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-30))
    gap = (dots[np.arange(len(rows)), home][:, None] - dots) / apart[home]
    row, cell = np.nonzero((gap <= near) & (np.arange(len(centres)) < home[:, None]))
    return np.concatenate([np.arange(len(rows)), row]), np.concatenate([home, cell])


def link_block(rows: np.ndarray, copies: np.ndarray, allowed, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row, counting copies, and the first row of its connected group."""
    linked = np.zeros((len(rows), len(rows)), bool)
    for start in range(0, len(rows), 256):
        part = slice(start, start + 256)
        linked[part] = (rows[part] @ rows.T >= cosine) & allowed(part)
    np.fill_diagonal(linked, False)
    group = np.full(len(rows), -1)
    for i in range(len(rows)):
        if group[i] < 0:
            edge = np.array([i])
            while len(edge):
                group[edge] = i
                edge = np.flatnonzero(linked[edge].any(axis=0) & (group < 0))
    return linked @ copies, group


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    not read. Returns, per row, ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links) and
    ``kept``, true for one representative of each group. Rows without a label
    or with an unusable vector link with nothing, and vectors only link with
    those of their own length. Equal vectors are compared once and count as
    linked.
    """
    valid = usable("embedding") & F.col("label").isNotNull()
    rows = vectors.select("vec_id", "label", F.when(valid, F.col("embedding")).alias("embedding"))
    lengths = sorted(r.n for r in rows.groupBy(F.size("embedding").alias("n")).count().dropna().collect())
    found = [_near_vectors(rows.where(F.size("embedding") == n), cosine) for n in lengths if n > 0]
    return reduce(DataFrame.union, found, _alone(rows.where("embedding is null")))


def _near_vectors(rows: DataFrame, cosine: float) -> DataFrame:
    """The same for usable vectors of one length."""

    @F.pandas_udf("binary")
    def digest(parts):
        return parts.map(lambda v: None if v is None else xxhash.xxh3_128_digest(np.ascontiguousarray(v) + 0.0))

    rows = rows.withColumn("digest", digest("embedding")).checkpoint()
    distinct = (
        rows.dropna(subset=["digest", "vec_id"])
        .groupBy("label", "digest")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .checkpoint()
    )
    sample = bounded_sample(distinct, "id", SAMPLE).select("embedding").toArrow()
    if not len(sample):
        return _alone(rows)
    cells = min(MOST_CELLS, max(1, distinct.count() // CELL_VECTORS))
    centres = spherical_kmeans(unit(matrix(sample.column(0).combine_chunks())), cells)

    kinds = dict(distinct.dtypes)
    member = f"id {kinds['id']}, copies long, embedding {kinds['embedding']}"

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cell = cells_of(unit(matrix(batch.column("embedding"))), centres, cosine)
            own = np.arange(len(row)) < len(batch)
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell), pa.array(own)], [*batch.schema.names, "cell", "own"])

    placed = distinct.select("label", "id", "copies", "embedding").mapInArrow(
        assign, f"label {kinds['label']}, {member}, cell long, own boolean"
    ).checkpoint()
    # A cell larger than a block is cut into parts, and every two parts meet once.
    parts = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    tiles = (
        placed.join(parts, ["label", "cell"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("label", "cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list(F.struct("id", "copies", "embedding", "own", "part")).alias("members"))
        .select((F.col("low") == F.col("high")).alias("same"), "members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in range(len(batch)):
                members = batch.column("members").slice(tile, 1).flatten()
                own, part = (members.field(c).to_numpy(zero_copy_only=False) for c in ("own", "part"))
                same = batch.column("same")[tile].as_py()

                def allowed(some, own=own, part=part, same=same):
                    # Two visitors meet in another cell; two rows of one part in that part's own tile.
                    return (own[some, None] | own) & (same | (part[some, None] != part))

                rows = unit(matrix(members.field("embedding")))
                links, group = link_block(rows, members.field("copies").to_numpy(), allowed, cosine)
                ids, found = members.field("id"), pa.array(np.flatnonzero(links))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(found), ids.take(pa.array(group)).take(found), pc.cast(pa.array(links), pa.int64()).take(found)],
                    ["id", "first", "links"],
                )

    found = tiles.mapInArrow(compare, f"id {kinds['id']}, first {kinds['id']}, links long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    groups = (
        distinct.select("label", "digest", "id", "copies")
        .join(links, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    real = rows.dropna(subset=["digest", "vec_id"]).join(groups, ["label", "digest"])
    alone = rows.where(F.col("digest").isNull() | F.col("vec_id").isNull())
    return real.select(
        "vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept")
    ).union(_alone(alone))


def _alone(rows: DataFrame) -> DataFrame:
    return rows.select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
