"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode.

``run`` applies the stages to the ``documents`` table of a folder. Every stage
but the last returns documents with their columns, and each works on all that
the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm import decontamination, near_duplicates, personal_data, piece_tokens, toxicity
from dockyard.sources.store import new_location
from dockyard.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, does not reject."""
    return toxicity.drop_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat a considerable share of benchmark text."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    docs = personal_data.redact(docs)
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text."""
    tokenizer = piece_tokens.PieceTokenizer.from_file(piece_tokens.default_model())
    found = piece_tokens.encode_and_decode(docs, tokenizer)
    return found.select(
        "doc_id", "lang", "source", F.col("pieces")["token_ids"].alias("token_ids"),
        (F.col("pieces")["text"] == F.coalesce("text", F.lit(""))).alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's output for the folder's documents; every stage's output is written to the store first."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = new_location(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
