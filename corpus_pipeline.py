"""Documents in, packed training sequences out: each stage works on all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import jaccard, queries
from hearth.session import run_dir


READ = ("doc_id", "text", "source", "lang")


def set_apart(docs: DataFrame) -> DataFrame:
    """Rename the columns that no stage reads, so that those which a stage adds replace none."""
    return docs.withColumnsRenamed({c: f"theirs_{c}" for c in docs.columns if c not in READ})


def restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return found.select(*[F.col(c if c in READ else f"theirs_{c}").alias(c) for c in docs.columns])


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    scored = queries.score_toxicity(set_apart(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return restored(scored.where(F.col("score") < queries.TOXIC), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.one_of_each_group(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents to flatter shares of source, language and kind of text."""
    return restored(queries.mix_documents(set_apart(docs)).where("sampled"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4,096."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
