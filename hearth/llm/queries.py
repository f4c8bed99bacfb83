"""Queries over the document and embedding tables: each reads its tables and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import (
    jaccard,
    language_model,
    licences,
    mixing,
    negatives,
    packing,
    periodic,
    search,
    sharding,
    tokens,
    toxicity,
    url_filters,
    vectors,
)

#: Documents from this score on count as toxic.
TOXIC = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level tokens of every document, and whether it exceeds a context of 1,024."""
    return tokens.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into as few sequences of 4,096 tokens as possible."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Token pieces of ``docs`` with the sequence and the offset each was packed to."""
    return packing.pack(tokens.token_pieces(docs, _tokenizer("word_bpe_49k.json")))


def uniform_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt uniformly into 40 shards whose row counts differ by one at most.

    The documents themselves travel to their shards; size and checksum are those of the texts that arrive.
    """
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_rows(_table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _third() -> Column:
    """Thirds of the documents by id; those of the second are never learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` to ``docs``, by a model of two thirds of the labelled ones."""
    return toxicity.score(docs, toxicity.fit(docs, labels.where(_third() != 1)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model of two thirds of the labelled ones; a third is held out."""
    scored = score_toxicity(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels"))
    predicted = (F.col("score") >= TOXIC).cast("int").alias("predicted")
    return scored.select("doc_id", (_third() == 1).alias("held_out"), "score", predicted)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to, by shingles of five words."""
    return jaccard.similar_documents(_table(spark, folder, "documents"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases of every document, and the licences they name."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Sampling decision for ``docs``, to flatter shares of source, language and kind of text."""
    return mixing.mix(docs.withColumn("kind", mixing.text_kind()), ["source", "lang", "kind"])


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling decision for every document, with the cell it belongs to."""
    return mix_documents(_table(spark, folder, "documents")).select(
        "doc_id", "source", "lang", "kind", "n_tokens", "probability", "sampled"
    )


def near_equal_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal vectors of its label that each embedding belongs to."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one, among all others."""
    table = _table(spark, folder, "embeddings")
    return search.nearest(table, table.where(F.col("vec_id") % 50 == 0))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model; a tenth is held out from learning."""
    tenth = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10
    return language_model.score_texts(_table(spark, folder, "documents").withColumn("held_out", tenth == 0))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Up to three hard negatives for each of the five best positives of every fiftieth vector."""
    return negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text: how many, the longest one, and digests of all runs and of the text without repeats."""
    found = periodic.find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


#: Which parts of the crawl may be used, by host and path.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Words in addresses of pages that sell rather than tell.
SPAM_WORDS = ["casino", "cheap pills", "free money", "poker", "viagra"]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used: by the longest site rule that fits, else by words that mark spam."""
    rules = [url_filters.site_rule(site, action) for site, action in SITE_RULES.items()]
    rules += [url_filters.word_rule(words, "block") for words in SPAM_WORDS]
    judged = url_filters.judge_urls(_table(spark, folder, "pages"), url_filters.rule_table(spark, rules))
    return judged.select(
        "page_id",
        "host",
        "path",
        F.when(F.col("rank") == 1, F.col("name")).alias("rule"),
        F.col("action").alias("verdict"),
        F.when(F.col("rank") == 0, F.col("name")).alias("spam_words"),
    )
