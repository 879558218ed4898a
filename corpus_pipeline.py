"""Corpus preparation: from raw documents to a clean, mixed training order.

Each stage takes the documents that the one before it kept, as written to
storage, and returns those it keeps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.decontamination import remove_leaks
from shoplake.llm.importance_sampling import resample
from shoplake.llm.jaccard_join import jaccard_components
from shoplake.llm.mixing import mix_sources
from shoplake.llm.personal_data import mask_personal_data
from shoplake.llm.queries import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that importance resampling towards the labelled good ones rejects."""
    return resample(docs, read_table(spark, sf_dir, "labels").where("quality = 1"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, and all without words."""
    others = jaccard_components(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(others, docs["doc_id"] == others["copy_id"], "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring n_chars up to date."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in the training order (mix_position)."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_private),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the session's checkpoint folder and read again.

    Exact and near copies leave one document. Each operator's docstring says what null and
    empty texts give; an empty table gives an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
