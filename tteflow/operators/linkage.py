"""Linkage operators: key resolution, window joins, code-table flags.

Joins keep an equality key so Spark plans hash or sort-merge joins; range
conditions ride along as join residuals.  No side is forced into a
broadcast: adaptive execution measures each side at run time and broadcasts
only those below ``spark.sql.autoBroadcastJoinThreshold``, and splits skewed
partitions (a record key holding a large share of rows) otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.

    Written as ``min`` of a struct, so Spark aggregates map-side before the
    shuffle; a key holding many rows never lands whole in one task.  The
    ``order`` columns must identify rows uniquely within a key (add a row key
    as the last tiebreak) and should not be null.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_first")
    out = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in list(order) + rest]).select(
        *df.columns
    )



def within(at: Column, start: Column, end: Column, closed_start: bool = False,
           closed_end: bool = False) -> Column:
    """``start < at < end`` with optional closed ends; nulls fail."""
    lo = at >= start if closed_start else at > start
    hi = at <= end if closed_end else at < end
    return F.coalesce(lo & hi, F.lit(False))


def events_in_window(events: DataFrame, windows: DataFrame, on: str, at: Column,
                     start: Column, end: Column, closed_start: bool = False,
                     closed_end: bool = False) -> DataFrame:
    """Join events to per-key windows and keep events inside them.

    The equality on ``on`` drives the join; the range test is a residual
    condition evaluated inside it.
    """
    joined = events.join(windows, on, "inner")
    return joined.where(within(at, start, end, closed_start, closed_end))


def code_flags(codes: DataFrame, system_col: str = "code_system", set_col: str = "code_set",
               key_col: str = "dxsid", sets: Sequence[str] = ("hf", "mi")) -> DataFrame:
    """Lookup ``(key, system)`` -> one 0/1 column per code set.

    Repeated rows of the code table collapse here, so they change nothing.
    """
    aggs = [F.max((F.col(set_col) == s).cast("int")).alias(f"is_{s}") for s in sets]
    return codes.groupBy(key_col, system_col).agg(*aggs)


def classify_by_codes(df: DataFrame, codes: DataFrame, columns: dict[str, str],
                      sets: Sequence[str] = ("hf", "mi"), key_col: str = "dxsid",
                      system_col: str = "code_system") -> DataFrame:
    """Add ``is_<set>`` flags: 1 when any listed column hits the set.

    ``columns`` maps a code system (``ICD9``) to the column of ``df`` holding
    keys of that system.  Null keys never match.  The lookup is tiny (one
    row per code) and joins by key, so Spark broadcasts it after measuring.
    """
    lookup = code_flags(codes, system_col=system_col, key_col=key_col, sets=sets)
    out = df
    hits = {s: [] for s in sets}
    for i, (system, column) in enumerate(columns.items()):
        side = lookup.where(F.col(system_col) == system).select(
            F.col(key_col).alias(f"_k{i}"), *[F.col(f"is_{s}").alias(f"_{s}{i}") for s in sets]
        )
        out = out.join(side, out[column] == side[f"_k{i}"], "left").drop(f"_k{i}")
        for s in sets:
            hits[s].append(F.coalesce(F.col(f"_{s}{i}"), F.lit(0)))
    for s in sets:
        out = out.withColumn(f"is_{s}", F.greatest(*hits[s]) if len(hits[s]) > 1 else hits[s][0])
    drop = [f"_{s}{i}" for s in sets for i in range(len(columns))]
    return out.drop(*drop)
