"""Similarity join of documents on their sets of word shingles.

Documents meet in tiles: those that agree in one of several pairs of smallest
hashed shingles. Large tiles are cut by set size, as sets that differ much in
size cannot be similar. Within a tile, hashed bitmaps bound the overlap of two
sets from above, and what they leave is decided by intersecting the sorted
sets. Two documents at the similarity asked for (0.75) share no tile with a
probability of about two in a billion, and less when they are more alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import connected_components
from hearth.llm.ragged import byte_slices, split_words, spread

WORDS = 5
PERCENT = 75
#: A pair at 0.75 agrees in one band with probability 0.75 ** AGREE, and in none of all with 3e-9.
BANDS, AGREE = 36, 3
TILE_DOCS = 1024
_RNG = np.random.default_rng(75)
WORD_FACTORS = _RNG.integers(1, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = _RNG.integers(1, 1 << 63, AGREE * BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = _RNG.integers(0, 1 << 63, AGREE * BANDS, np.uint64)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashed shingles of each text, one after the other, and their offsets.

    A text of fewer words than a shingle has one for the whole sequence; one without words has none.
    """
    words = split_words(texts)
    own, counts = words.hashes(), np.diff(words.offsets)
    windows = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    at, ends = spread(words.offsets[:-1], windows), np.repeat(words.offsets[1:], windows)
    mixed = np.repeat(np.minimum(counts, WORDS).astype(np.uint64), windows)
    padded = np.append(own, np.zeros(WORDS, np.uint64))
    for j, factor in enumerate(WORD_FACTORS):
        mixed += np.where(at + j < ends, padded[at + j], np.uint64(0)) * factor
    mixed ^= mixed >> np.uint64(32)
    mixed *= WORD_FACTORS[0]
    bounds = np.concatenate([[0], np.cumsum(windows)])
    sets = [np.unique(mixed[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def tile_keys(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One key per set and band, from the smallest of its members under two hash functions; no set may be empty."""
    out = np.zeros((len(offsets) - 1, BANDS), np.uint64)
    for i, (mask, factor) in enumerate(zip(MASKS, FACTORS, strict=True)):
        least = np.minimum.reduceat((sets ^ mask) * factor, offsets[:-1])
        out[:, i // AGREE] = (out[:, i // AGREE] ^ least) * FACTORS[i // AGREE]
    return out.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit ``digest`` of the set, and the ``keys`` of its tiles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in byte_slices(batch.column("text")):
                sets, offsets = shingle_sets(texts)
                counts = np.diff(offsets)
                real = np.flatnonzero(counts)
                keys = np.full(len(counts), None, object)
                if len(real):
                    keys[real] = list(tile_keys(sets, offsets[np.append(real, len(counts))]))
                digests = [xxhash.xxh3_128_digest(sets[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, len(texts)),
                        pa.array(counts),
                        pa.array(digests, pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "digest", "keys"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, digest binary, keys array<long>"
    )


def link_tile(sets: list[np.ndarray]) -> np.ndarray:
    """Number the connected groups of a tile's sets; two sets link at ``PERCENT`` of their union.

    Pairs already connected through others are not compared again.
    """
    group, sizes = np.arange(len(sets)), np.array([len(s) for s in sets])
    width = 1 << min(13, max(8, int(sizes.max()).bit_length() + 1))
    bits = np.zeros((len(sets), width), bool)
    bits[np.repeat(np.arange(len(sets)), sizes), (np.concatenate(sets) % np.uint64(width)).astype(np.int64)] = True
    maps = np.packbits(bits, axis=1).view(np.uint64)
    for i in range(len(sets) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        most = sizes[i] - np.bitwise_count(maps[i] & ~maps[others]).sum(axis=1, dtype=np.int64)
        for j in others[_similar(np.minimum(most, sizes[others]), sizes[i], sizes[others])]:
            if group[i] != group[j]:
                small, large = sorted((sets[i], sets[j]), key=len)
                places = np.minimum(np.searchsorted(large, small), len(large) - 1)
                if _similar((large[places] == small).sum(), sizes[i], sizes[j]):
                    group[group == group[j]] = group[i]
    return group


def _similar(overlap, one, other):
    return 100 * overlap >= PERCENT * (one + other - overlap)


def _star_tiles(members: DataFrame) -> DataFrame:
    """Tiles in which every member of a group meets the group's pivot.

    A group of up to ``TILE_DOCS`` is whole in one tile; a larger one is dealt
    over several, and its pivot is in all of them.
    """
    parts = F.ceil(F.col("size") / TILE_DOCS).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), parts)
    placed = members.select(F.xxhash64("pivot", parts, part).alias("tile"), "doc_id", "pivot")
    return placed.select("tile", "doc_id").union(placed.select("tile", "pivot")).distinct()


def _band_tiles(members: DataFrame) -> DataFrame:
    """Tiles in which every two members of a group meet whose set sizes allow a link.

    A group is cut into bands of set size and each band into parts; every two
    parts of the same or of neighbouring bands make a tile.
    """
    parts = F.ceil(F.col("size") / TILE_DOCS).cast("int")
    band = F.floor(F.log("n_shingles") / F.lit(math.log(100 / PERCENT))).cast("int")
    own = F.struct(band.alias("band"), F.pmod(F.xxhash64("doc_id"), parts).cast("int").alias("part"))
    near = members.select("key", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    near = near.withColumn("step", F.explode(F.array(*map(F.lit, (-1, 0, 1)))))
    other = F.struct((F.col("own.band") + F.col("step")).alias("band"), "part")
    return near.select(F.xxhash64("key", F.least("own", other), F.greatest("own", other)).alias("tile"), "doc_id")


def _rest_tiles(members: DataFrame) -> DataFrame:
    """Tiles in which the few members not yet tied to their group's pivot meet all others."""
    parts = F.ceil(F.col("size") / TILE_DOCS).cast("int")
    own = F.array(F.pmod(F.xxhash64("doc_id"), parts).cast("int"))
    part = F.explode(F.when(F.col("tied"), own).otherwise(F.sequence(F.lit(0), parts - 1))).alias("part")
    return members.select("key", "doc_id", part).select(F.xxhash64("key", "part").alias("tile"), "doc_id")


def _links(docs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compare the documents of each tile; ``a`` and ``b`` tie each to the first one of its group."""
    texts = docs.select("doc_id", "text").join(tiles.select("doc_id").distinct(), "doc_id")
    rows = tiles.join(texts, "doc_id").groupBy("tile").agg(F.collect_list(F.struct("doc_id", "text")).alias("docs"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in range(len(batch)):
                members = batch.column("docs").slice(tile, 1).flatten()
                ids = members.field("doc_id")
                found = [shingle_sets(texts) for _, texts in byte_slices(members.field("text"))]
                sets = [s[a:b] for s, o in found for a, b in zip(o, o[1:], strict=False)]
                _, first, group = np.unique(link_tile(sets), return_index=True, return_inverse=True)
                yield pa.RecordBatch.from_arrays([ids, ids.take(pa.array(first[group]))], ["a", "b"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.select("docs").mapInArrow(verify, f"a {kind}, b {kind}").where("a != b")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group the documents whose shingle sets overlap by at least three quarters of their union.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Returns,
    per row, ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links. Documents without words, null texts included, link with
    nothing. Rows that share an id count as one document.
    """
    signed = signatures(docs).checkpoint()
    distinct = signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")
    )
    distinct = distinct.dropna(subset=["doc_id"]).checkpoint()
    places = distinct.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    groups = (
        places.groupBy("key")
        .agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("pivot"),
            F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"),
        )
        .where("size > 1")
        .groupBy("size", "pivot", "who")  # the same documents often meet under several keys
        .agg(F.min("key").alias("key"))
    )
    members = places.join(groups.drop("who"), "key").checkpoint()
    links = _links(docs, _star_tiles(members)).checkpoint()
    found = connected_components(links)

    # Large groups were dealt over several tiles. Members that did not get tied to the pivot must meet all others.
    large = members.where(F.col("size") > TILE_DOCS)
    roots = distinct.select("doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    roots = roots.select("doc_id", F.coalesce("component", "doc_id").alias("root"))
    pivots = roots.select(F.col("doc_id").alias("pivot"), F.col("root").alias("pivot_root"))
    tied = large.join(roots, "doc_id").join(pivots, "pivot").withColumn("tied", F.col("root") == F.col("pivot_root"))
    loose = tied.where(~F.col("tied")).groupBy("key").agg(F.count("*").alias("loose"))
    rest = tied.join(loose, "key").checkpoint()
    if not rest.isEmpty():
        few = F.col("loose") <= TILE_DOCS
        tiles = _rest_tiles(rest.where(few)).union(_band_tiles(rest.where(~few))).distinct()
        found = connected_components(links.union(_links(docs, tiles)))
    named = distinct.select("digest", F.col("doc_id").alias("node")).join(found, "node", "left")
    classes = named.select("digest", F.coalesce("component", "node").alias("component_id"))
    empty = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return signed.where("n_shingles > 0").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).union(empty)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep, with all columns, the document of smallest id in each group of near copies.

    Documents that link with nothing stay, and so do those without an id. Of
    rows that share an id, one stays.
    """
    found = similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    unnamed = docs.where(F.col("doc_id").isNull())
    return docs.join(found, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(unnamed)
