"""Ready-to-run corpus jobs: each takes (spark, data_dir) and returns one DataFrame.

`data_dir` holds documents, labels, benchmark, pages and embeddings as <table>.parquet.
Intermediate tables go to the folder in spark.checkpoint.dir.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import decontamination, hard_negatives, html_text, importance_sampling, jaccard_join, language, mixing, personal_data, quality_rules, repeated_passages, sharding, toxicity, whitening
from shoplake.llm.storage import stored


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table; sets the session's checkpoint folder from its configuration if that has not happened yet."""
    context = spark.sparkContext
    if not context.getCheckpointDir() and (shared := spark.conf.get("spark.checkpoint.dir", None)):
        context.setCheckpointDir(shared)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """The fifth of documents that models of the corpus never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return jaccard_join.jaccard_components(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order in which to read the documents so that sources keep their target weights throughout."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a network trained on the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    tagger = language.train_language_tagger(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return language.identify_language(docs, tagger).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.apply_quality_rules(docs, quality_rules.language_references(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of the documents that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    machine = toxicity.train_toxicity(docs, labels.where(~held_out()))
    return toxicity.score_toxicity(docs, machine).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance weight, and whether the resampling towards good texts keeps it."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ratios = importance_sampling.fit_importance(docs, labels.where("quality = 1"))
    weights = importance_sampling.importance_weights(docs, ratios).checkpoint()
    cut = importance_sampling.resampling_threshold(weights)
    return weights.select("doc_id", "log_weight", (F.col("perturbed") >= cut).alias("kept"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, removed bytes and the digest of what is left once repeated passages are gone."""
    left = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight strongest principal components, scaled to variance one."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=8, scale=1024, offset=100_000)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards with equal numbers of documents that keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text, F.octet_length(text)).alias("link")
    ))
    sharded = sharding.balanced_shards(docs.drop("link"), docs.select("doc_id", "link"), shards=8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def hard_negative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for one embedding in a hundred; every seventh has a label changed on purpose, so that near rows differ in label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(read_table(spark, data_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)
