"""Ranks and exact quantiles of columns with many distinct values.

Values are counted first, and running counts over range partitions (see
``running_sums``) give each value its place.  No task sorts or holds all values of a
column, so continuous columns may grow with the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tteflow.operators.windows import running_sums


def stacked(df: DataFrame, columns: Mapping[str, Column], keys: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column: ``variable`` (its name) and ``value`` as a double."""
    parts = [F.struct(F.lit(name).alias("variable"), c.cast("double").alias("value")) for name, c in columns.items()]
    return df.select(*keys, F.inline(F.array(*parts)))


def ranked_values(values: DataFrame, keys: Sequence[str], value: str = "value", count: str | None = None,
                  sums: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values per key with their rows ``n``, rows ``below`` and ``place`` (1, 2, ...).

    ``count`` names a column of row counts if ``values`` is already reduced; columns in
    ``sums`` are added up per value.
    """
    n = F.sum(count) if count else F.count(F.lit(1))
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        n.alias("n"), *[F.sum(c).alias(c) for c in sums])
    placed = running_sums(counts, keys, [value], {"_upto": F.col("n"), "place": F.lit(1)})
    return placed.withColumn("below", F.col("_upto") - F.col("n")).drop("_upto")


def quantiles(ranked: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str = "value") -> DataFrame:
    """Per key: rows ``n`` and the array ``q`` of exact quantiles, interpolated between neighbours.

    ``ranked`` comes from ``ranked_values``.  Keys stand for columns and groups of a report,
    so their totals are few and are broadcast.
    """
    # Null keys meet inside a struct.
    ranked = ranked.withColumn("_key", F.struct(*keys))
    totals = ranked.groupBy("_key").agg(F.sum("n").alias("_rows"))
    rows = ranked.join(F.broadcast(totals), "_key")

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("below") <= position) & (position < F.col("below") + F.col("n")), F.col(value)))

    places = [(F.col("_rows") - 1) * F.lit(float(p)) for p in probs]
    found = rows.groupBy(*keys).agg(
        F.max("_rows").alias("n"), *[at(F.floor(h)).alias(f"_low{i}") for i, h in enumerate(places)],
        *[at(F.ceil(h)).alias(f"_high{i}") for i, h in enumerate(places)])
    between = []
    for i, p in enumerate(probs):
        h, low, high = (F.col("n") - 1) * F.lit(float(p)), F.col(f"_low{i}"), F.col(f"_high{i}")
        between.append(low + (h - F.floor(h)) * (high - low))
    return found.select(*keys, "n", F.array(*between).alias("q"))
