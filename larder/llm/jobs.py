"""The operators applied to whole tables, each as a function of (spark, tables_dir).

Where a model is learned, part of the rows is held out by a checksum of doc_id, so that its accuracy
can be measured on rows it has not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    importance_resampling,
    language_mixture,
    mixing,
    personal_data,
    piece_codec,
    sharding,
    shingle_join,
    toxicity,
    url_rules,
    vector_forest,
)
from larder.sources.tables import read_table


def _held_out(divisor: int, remainder: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor == remainder


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language; a third of the documents is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    model = language_mixture.train_language_model(documents.where(~_held_out(3, 1)))
    return language_mixture.identify_languages(
        documents.select("doc_id", _held_out(3, 1).alias("held_out"), "text"), model).drop("text")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose three-word shingles overlap by 90 percent or more."""
    return shingle_join.shingle_groups(read_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings with a cosine of 0.9 or more and keep one of each group."""
    return vector_forest.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the documents' sources to weights 5, 2, 1, repeating, at one and a half times their size."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity; a fifth of the labelled documents is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~_held_out(5, 0))
    model = toxicity.train_toxicity_model(documents, labels)
    return toxicity.score_toxicity(
        documents.select("doc_id", _held_out(5, 0).alias("held_out"), "text"), model).drop("text")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the personal data in every document."""
    documents = read_table(spark, tables_dir, "documents")
    return personal_data.find_personal_data(documents, personal_data.train_personal_data_tagger(documents))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to SentencePiece ids and check that they decode to its text."""
    return piece_codec.encode_documents(read_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents, those most like the benchmark's texts with the best odds."""
    return importance_resampling.resample_to_target(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the documents into eight shards by their ids, so that a ninth takes documents only into itself."""
    shards = sharding.assign_shards(read_table(spark, tables_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
