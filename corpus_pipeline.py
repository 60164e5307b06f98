"""Clean, mix and shard a document table in stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps;
``folder`` holds the tables that stages consult beside the documents.  Between
stages the documents are written as Parquet and read again, so a lost executor
never sets the run back by more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tteflow.llm import decontamination, jobs, mixing, sharding, simhash, toxicity
from tteflow.session import configure, write_stage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that score as toxic."""
    labels = configure(spark).read.parquet(f"{folder}/labels.parquet")
    return toxicity.drop_toxic(docs, jobs.fit_toxicity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in three bits at most."""
    configure(spark)
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that contain a benchmark item."""
    items = configure(spark).read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.drop_leaks(docs, items)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by source weight, some of them more than once."""
    configure(spark)
    return mixing.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put every document into one of eight shards of equal row counts."""
    configure(spark)
    return sharding.shard_documents(docs, 8)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = configure(spark).read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, folder), f"corpus_{name}")
    return docs
