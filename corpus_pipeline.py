"""Prepare raw documents for language-model training, stage by stage.

Each stage takes the documents that its predecessor left and returns documents with the same
columns; the last returns the packed pieces.  Stages are written and read back, so a lost
executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.decontaminate import without_benchmark
from rill.llm.near_duplicates import without_near_duplicates
from rill.llm.packing import pack_table
from rill.llm.private_data import without_private_data
from rill.llm.quality import quality_verdicts
from rill.session import scratch_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; the rules learn from the labels table."""
    judged = quality_verdicts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.where("quality.kept").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return without_near_duplicates(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def anonymous(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked and their lengths counted anew."""
    return without_private_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their token ids and places in training sequences."""
    return pack_table(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_of_benchmark),
    ("personal data", anonymous),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
