"""From raw documents to a training mix, in five stages.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from the
folder. Every stage takes all documents that its predecessor kept; its result is
written as Parquet to the folder named by ``spark.checkpoint.dir`` and read again.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import decontamination, mixture, near_duplicates, quality, repeated_lines
from repopulse.llm.staging import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one occurrence of every repeated line; drop documents of which nothing is left."""
    cleaned = repeated_lines.remove_repeated_lines(docs)
    changed = F.col("lines_removed") > 0
    cleaned = cleaned.where(~changed | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast("bigint")
        cleaned = cleaned.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark questions."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights, one row per stretch of a document."""
    return mixture.mixed_texts(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line deduplication", keep_first_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the training mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "_"))
    return docs
