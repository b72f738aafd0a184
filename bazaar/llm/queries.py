"""Ready-made corpus jobs: each takes a folder of tables and returns one row per document (or piece)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import (
    decontamination,
    language_model,
    lexical_search,
    packing,
    quality_model,
    quality_rules,
    repeated_bytes,
    repeated_passages,
    shards,
    similar_documents,
    similar_lines,
    toxicity,
)
from bazaar.llm.tables import read


def repeated_lines_query(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or nearly."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return similar_lines.without_lines(docs, similar_lines.repeated_lines(docs), count_col="n_removed")


def near_duplicate_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-copies."""
    return similar_documents.similar_documents(read(spark, root, "documents"))


def packed_sequences_query(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document, or piece of a long one, in training sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, root, "documents"))


def shard_assignment_query(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of nearly equal bytes."""
    placed = shards.assign_shards(read(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_contamination_query(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item."""
    found = decontamination.find_contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxic_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of a held-out quarter of the ids."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = toxicity.train(docs, labels.where(~toxicity.held_out()))
    return toxicity.score(docs, model).select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def quality_scores_query(spark: SparkSession, root: str) -> DataFrame:
    """Probability that every document is of good quality, given its text, its source and its language there."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = quality_model.train(docs, labels.where(~toxicity.held_out()))
    scored = quality_model.score(docs, model, site_col="source", section_col="lang")
    return scored.withColumn("held_out", toxicity.held_out()).withColumn("kept", F.col("score") >= 0.5)


def quality_rules_query(spark: SparkSession, root: str) -> DataFrame:
    """Whether every document passes the length, repetition and language rules, with the counts behind it."""
    return quality_rules.judge(read(spark, root, "documents"))


def repeated_bytes_query(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    return repeated_bytes.remove_repeated_bytes(read(spark, root, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages_query(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return repeated_passages.remove_repeated_passages(read(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def lexical_search_query(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark text best by weighted words."""
    return lexical_search.search(read(spark, root, "documents"), read(spark, root, "benchmark"))


def language_model_query(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model learned without a seventh of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = language_model.score(read(spark, root, "documents"), learn=~held_out)
    return scored.withColumn("held_out", ~F.col("learned")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
