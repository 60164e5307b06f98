"""Descriptive statistics as Spark aggregations.

Quantiles are exact and follow linear interpolation between order statistics
(position ``(n - 1) p``).  They and all rank-based summaries read ranked value counts
(see ``ranks``), so no task holds a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tteflow.operators.ranks import quantiles, ranked_values, stacked


def _stack(df: DataFrame, names: Sequence[str], keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``<name>__<value>`` columns into one row per name."""
    parts = []
    for n in names:
        parts.append(F.struct(F.lit(n).alias("variable"),
                              *[F.col(f"{n}__{v}").alias(v) for v in value_cols]))
    return df.select(*keys, F.explode(F.array(*parts)).alias("_s")).select(*keys, "_s.*")


def is_missing(c: str, dtype: str) -> Column:
    """Null, or NaN for floating columns."""
    col = F.col(c)
    if dtype in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value (as text), null being one value."""
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def contingency(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts for every pair of non-null levels of ``a`` and ``b``, zero cells included.

    A level counts even when it occurs only beside nulls of the other column.
    Pairs are counted first; the levels of ``b``, gathered in one row, then
    give every level of ``a`` its missing cells.
    """
    rows = df.select(F.col(a).cast("string").alias("a"), F.col(b).cast("string").alias("b"))
    pairs = rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    levels = pairs.agg(F.collect_set("b").alias("_levels"), F.lit(1).alias("_one"))
    cells = pairs.where("a is not null").select("a", F.lit(1).alias("_one")).distinct().join(levels, "_one")
    cells = cells.select("a", F.explode("_levels").alias("b"))
    return cells.join(pairs, ["a", "b"], "left").select(
        "a", "b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: min, quartiles, mean, max, sample sd of non-null values, null count."""
    return grouped_summary(stacked(df, {c: F.col(c) for c in columns}), F.col("value"), "variable").select(
        "variable", "min", "q1", "median", "mean", "q3", "max", "sd", F.col("missing").cast("bigint").alias("nulls"))


def grouped_summary(df: DataFrame, value: Column, group: str) -> DataFrame:
    """Per group: min, q1, median, q3, max, mean, sd, n non-null, missing."""
    rows = df.select(F.col(group).alias("_g"), value.alias("value"))
    plain = rows.groupBy("_g").agg(
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), F.count("value").alias("n"),
        F.sum(F.col("value").isNull().cast("long")).alias("missing"))
    q = quantiles(ranked_values(rows, ["_g"]), ["_g"], [0.25, 0.5, 0.75]).select(F.col("_g").alias("_k"), "q")
    return plain.join(q, F.col("_g").eqNullSafe(F.col("_k")), "left").select(
        F.col("_g").alias(group), "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"), "max", "mean", "sd", "n", "missing",
    )


def date_summary(parts: dict[str, Column], frames: dict[str, DataFrame]) -> DataFrame:
    """Range, quartiles and mean of date columns, as dates rounded down.

    ``parts`` maps an output name to a date column of ``frames[name]``.
    """
    days = reduce(DataFrame.unionByName, [
        stacked(frames[name], {name: F.unix_date(c)}) for name, c in parts.items()])
    out = grouped_summary(days, F.col("value"), "variable")

    def as_date(c: str) -> Column:
        return F.date_from_unix_date(F.floor(c).cast("int")).alias(c)

    return out.select("variable", *[as_date(c) for c in ("min", "q1", "median", "mean", "q3", "max")],
                      F.col("missing").cast("bigint").alias("nulls"))


def missingness(df: DataFrame) -> DataFrame:
    """Per column: null count (NaN counts as null) and percent of rows."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.sum(is_missing(c, types[c]).cast("long")).alias(f"{c}__n_miss") for c in df.columns]
    wide = df.agg(*aggs)
    out = _stack(wide, df.columns, ["_rows"], ["n_miss"])
    return out.select(
        "variable", F.col("n_miss").cast("bigint").alias("n_miss"),
        F.try_divide(F.col("n_miss") * 100.0, F.col("_rows")).alias("pct_miss"),
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows and distinct key values (a null key counting as one value)."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        (F.countDistinct(key) + F.coalesce(F.max(F.col(key).isNull().cast("int")), F.lit(0))).cast("bigint").alias("distinct"),
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile of numeric columns: counts, information index, mean, Gini mean difference,
    percentiles 5-95 and the five smallest and largest distinct values.

    Everything after the first aggregate works on ranked value counts: the Gini mean
    difference is ``sum v c (2R + c - n) / (n (n - 1) / 2)`` with ``R`` the number
    of smaller values, so no pairs are formed.
    """
    rows = stacked(df, {c: F.col(c) for c in columns})
    ranked = ranked_values(rows, ["variable"])
    tot = rows.groupBy("variable").agg(
        F.count("value").alias("n"), F.sum(F.col("value").isNull().cast("long")).alias("missing"),
        F.avg("value").alias("mean"))
    q = quantiles(ranked, ["variable"], [0.05, 0.10, 0.25, 0.5, 0.75, 0.90, 0.95]).drop("n")
    sizes = ranked.groupBy("variable").agg(F.sum("n").alias("_n"), F.count(F.lit(1)).alias("distinct"))
    v, c = F.col("value"), F.col("n")
    per = ranked.join(F.broadcast(sizes), "variable").groupBy("variable").agg(
        F.max("distinct").alias("distinct"), F.sum(F.pow(c / F.col("_n"), 3)).alias("_f3"),
        F.sum(v * c * (2 * F.col("below") + c - F.col("_n"))).alias("_gsum"),
        F.sort_array(F.collect_list(F.when(F.col("place") <= 5, v))).alias("lowest"),
        F.sort_array(F.collect_list(F.when(F.col("place") > F.col("distinct") - 5, v))).alias("highest"),
    )
    out = tot.join(per, "variable", "left").join(q, "variable", "left")
    n, q = F.col("n"), F.col("q")
    info = (1 - F.col("_f3")) / (1 - 1 / (n * n))
    gmd = F.col("_gsum") / (n * (n - 1) / 2)
    return out.select(
        "variable", n.cast("bigint").alias("n"), F.col("missing").cast("bigint").alias("missing"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        F.when(n > 1, info).alias("info"), "mean", F.when(n > 1, gmd).alias("gmd"),
        q[0].alias("p05"), q[1].alias("p10"), q[2].alias("p25"), q[3].alias("p50"),
        q[4].alias("p75"), q[5].alias("p90"), q[6].alias("p95"), "lowest", "highest",
    )
