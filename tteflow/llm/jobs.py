"""Corpus jobs: each applies one operator to the tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tteflow.llm import (
    decontamination, filter_audit, identifiers, language_model, mixing, pages, sharding, simhash, substrings,
    topk, toxicity)
from tteflow.session import configure


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicate group it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def fold(name: str, folds: int) -> Column:
    """A fold number from the id in column ``name``, to hold rows out of training."""
    return F.crc32(F.encode(F.coalesce(F.col(name).cast("string"), F.lit("")), "UTF-8")) % folds


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.SentenceModel:
    """The toxicity model, trained without the held-out third of the labels."""
    return toxicity.fit(docs, labels.where(fold("doc_id", 3) != 1))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with its offending sentences."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(docs, _table(spark, folder, "labels"))
    return toxicity.score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("toxic_score").alias("score"),
        F.col("toxic").alias("predicted"), F.col("toxic_spans").alias("offending"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth vector."""
    vectors = topk.quantised(_table(spark, folder, "embeddings"))
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat 50-word passages of earlier documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return substrings.removal_digests(substrings.repeated_spans(docs))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    leaks = decontamination.with_leaks(docs, _table(spark, folder, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in eight shards of equal row counts."""
    return sharding.assign_shards(_table(spark, folder, "documents").select("doc_id", "text"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weights 5, 2, 1 takes from every document."""
    return mixing.plan_mix(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a seventh is held out, another tunes the mixture."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    part = fold("doc_id", 7)
    return language_model.score_texts(docs, part == 2, part == 3)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    table = _table(spark, folder, "pages").select("page_id", "url", "html")
    texts = pages.extract(table, pages.fit(table)).select("page_id", "url", "text")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in every order, by language."""
    ids, tables = filter_audit.failing_ids(_table(spark, folder, "documents"))
    return filter_audit.audit(ids, tables, _table(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers of every document: those found by form are counted, ``spans`` lists all."""
    found = identifiers.find_identifiers(_table(spark, folder, "documents").select("doc_id", "text"))
    by_form = F.filter("identifiers", lambda s: ~s["discovered"])
    return found.select(
        "doc_id", *[n.alias(f"n_{kind}") for kind, n in identifiers.count_kinds(by_form).items()],
        F.sha2(identifiers.listed(by_form), 256).alias("base_sha256"),
        identifiers.listed(F.col("identifiers")).alias("spans"))
