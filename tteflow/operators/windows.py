"""Per-key ordering operators: ordinals, transfer filtering, wide layout.

Most run as windows partitioned by the subject key, so each subject's rows
are sorted within one task (Spark's window operator spills a large key to
disk).  ``split_row_number`` numbers rows without that limit: a key holding
a large share of all rows is spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tteflow.session import write_stage


def number_events(df: DataFrame, key: str, order: Sequence[str], name: str = "ordinal") -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (add a row key to break ties)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn(name, F.row_number().over(w))


def drop_transfers(df: DataFrame, key: str, time: str, order: Sequence[str], gap: int = 7,
                   name: str = "kept") -> DataFrame:
    """Mark rows that follow the previous raw row by less than ``gap`` time units.

    The previous row counts even when it was itself dropped, so 10, 15, 20, 27
    with a gap of 7 keeps 10 and 27.  Adds ``name`` = 1 kept, 0 dropped.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    prev = F.lag(F.col(time)).over(w)
    keep = F.when(prev.isNull() | ((F.col(time) - prev) >= gap), 1).otherwise(0)
    return df.withColumn(name, keep)


def ordinal_columns(df: DataFrame, key: str, ordinal: str, value: str, k: int,
                    prefix: str, count_name: str) -> DataFrame:
    """One row per key: the count of rows and ``value`` at ordinals 1..k as columns.

    A conditional aggregate per ordinal rather than a pivot, so the column
    set is fixed and Spark combines map-side.
    """
    aggs = [F.count(F.lit(1)).cast("int").alias(count_name)]
    aggs += [
        F.min(F.when(F.col(ordinal) == i, F.col(value))).alias(f"{prefix}{i}")
        for i in range(1, k + 1)
    ]
    return df.groupBy(key).agg(*aggs)


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Mapping[str, Column],
                 partitions: int | None = None) -> DataFrame:
    """Add up columns over each key's rows in ``order``, splitting large keys over tasks.

    ``sums`` maps new column names to what they add up, the row itself included.  Rows are
    range-partitioned on ``keys + order``: Spark samples the bounds, so a key with very many
    rows spans several partitions.  Sums run within (partition, key), and each is raised by
    the totals of the same key in earlier partitions.  That table has one row per
    (partition, key), so its window per key holds at most one row per partition.  The rows
    are written once before both uses, so partition ids cannot differ between them.
    ``order`` must make rows unique within a key.  Without ``keys`` the whole table runs on.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys, *order).withColumn("_pid", F.spark_partition_id())
    # Null keys stand together; a plain join would lose them.
    key = F.struct(F.col("_pid"), *keys)
    within = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", key.alias("_key"), *[F.sum(c).over(within).alias(name) for name, c in sums.items()])
    local = write_stage(local, "running_sums")
    totals = local.groupBy("_key").agg(*[F.max(F.struct(*order, name))[name].alias(name) for name in sums])
    earlier = Window.partitionBy(*[F.col("_key")[k] for k in keys]).orderBy("_key._pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select("_key", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_off_{name}") for name in sums])
    out = local.join(offsets, "_key")
    return out.select(*df.columns, *[(F.col(name) + F.col(f"_off_{name}")).alias(name) for name in sums])


def split_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str,
                     partitions: int | None = None) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order``, splitting large keys over tasks (see ``running_sums``)."""
    return running_sums(df, keys, order, {name: F.lit(1)}, partitions)
