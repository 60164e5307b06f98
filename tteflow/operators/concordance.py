"""Harrell's concordance of a risk score with censored times, without forming pairs.

A pair is comparable when the shorter time is an event; an event precedes a
censoring at the same time; two events at one time are not comparable.  It
is concordant when the shorter time has the higher score, discordant when
lower, tied when equal.

Scores are replaced by their ranks.  Two different ranks share their leading
binary digits down to the first one in which they differ, so every pair of
rows meets at exactly one level, in the node of its shared digits, with the
digit telling which score is higher.  Rows reduce to counts per (level, node,
time), running sums over time count each row's partners, and no window holds
more than the distinct times of one node.  The work grows as n log n.

The infinitesimal-jackknife variance is ``sum_k ((A_k - C B_k) / P)^2`` with
``A_k`` the concordant plus half the tied pairs of row ``k``, ``B_k`` its
comparable pairs, ``P`` all comparable pairs and ``C`` the concordance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tteflow.operators.windows import split_row_number
from tteflow.session import write_stage


def _partners(cells: DataFrame) -> DataFrame:
    """Add ``conc``, ``disc`` and ``tied`` pairs of one row to every cell.

    ``cells`` has ``g``, ``rank`` (from 1), ``t``, ``d`` (1 for events) and ``c`` rows.
    """
    top = cells.agg(F.max("rank").alias("top")).collect()[0]["top"] or 1
    # At level 0 rows of equal rank meet; at level k those that first differ in digit k.
    levels = F.explode(F.sequence(F.lit(0), F.lit(int(top).bit_length()))).alias("level")
    spread = cells.select("g", "rank", "t", "d", "c", levels).selectExpr(
        "*", "shiftright(rank, level) AS node",
        "CASE WHEN level = 0 THEN 0 ELSE shiftright(rank, level - 1) & 1 END AS high")
    node = ["g", "level", "node"]
    counts = spread.groupBy(*node, "t").agg(*[
        F.sum(F.when((F.col("high") == side) & wanted, F.col("c")).otherwise(0)).alias(f"{name}{side}")
        for side in (0, 1) for name, wanted in (("n", F.lit(True)), ("e", F.col("d") == 1))])
    whole = Window.partitionBy(*node)
    so_far = whole.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    partners = counts.select(*node, "t", "e0", "e1", *[
        column for side in (0, 1) for column in (
            # Rows that outlast an event at t: later ones and those censored at t.
            (F.sum(f"n{side}").over(whole) - F.sum(f"n{side}").over(so_far)
             + F.col(f"n{side}") - F.col(f"e{side}")).alias(f"later{side}"),
            (F.sum(f"e{side}").over(so_far) - F.col(f"e{side}")).alias(f"before{side}"))])
    # One row per level for each cell, which Spark takes for as few as the cells: merge, never broadcast.
    met = spread.join(partners.hint("merge"), [*node, "t"])

    def beaten(side: int):
        """Partners on ``side`` that outlast this row's event, and events there that this row outlasts."""
        is_event = F.col("d") == 1
        return (F.when(is_event, F.col(f"later{side}")).otherwise(0),
                F.col(f"before{side}") + F.when(is_event, 0).otherwise(F.col(f"e{side}")))

    (low_after, low_before), (high_after, high_before) = beaten(0), beaten(1)
    apart, high = F.col("level") > 0, F.col("high") == 1
    return met.groupBy("g", "rank", "t", "d").agg(
        F.first("c").alias("c"),
        F.sum(F.when(apart, F.when(high, low_after).otherwise(high_before))).alias("conc"),
        F.sum(F.when(apart, F.when(high, low_before).otherwise(high_after))).alias("disc"),
        F.sum(F.when(~apart, low_after + low_before)).alias("tied"),
    )


def concordance_by_group(df: DataFrame, time: str, event: str, score: str, group: str) -> DataFrame:
    """Concordance within every ``group``, whose rows are never paired with those of another.

    Returns ``group``, ``n`` rows, ``events``, the ``concordant``, ``discordant`` and
    ``tied`` pairs, ``concordance`` and its jackknife ``se``, both null without
    comparable pairs.  Rows with a null are left out.
    """
    rows = df.select(
        F.col(group).cast("string").alias("g"), (F.col(score).cast("double") + 0.0).alias("s"),
        F.col(time).cast("double").alias("t"), (F.col(event) != 0).cast("int").alias("d"),
    ).dropna()
    cells = write_stage(rows.groupBy("g", "s", "t", "d").agg(F.count(F.lit(1)).alias("c")), "concordance_cells")
    ranks = split_row_number(cells.select("g", "s").distinct(), ["g"], ["s"], "rank")
    ranked = cells.join(ranks.hint("merge"), ["g", "s"]).select("g", F.col("rank").cast("long").alias("rank"), "t", "d", "c")
    ranked = write_stage(ranked, "concordance_ranks")
    agree = F.col("conc") + F.col("tied") / 2
    pairs = (F.col("conc") + F.col("disc") + F.col("tied")).cast("double")
    # Every pair is seen from both of its rows.
    sums = _partners(ranked).groupBy("g").agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * F.col("d")).alias("events"),
        *[(F.sum(F.col("c") * F.col(name)) / 2).cast("bigint").alias(full)
          for name, full in (("conc", "concordant"), ("disc", "discordant"), ("tied", "tied"))],
        F.sum(F.col("c") * agree * agree).alias("_aa"), F.sum(F.col("c") * agree * pairs).alias("_ab"),
        F.sum(F.col("c") * pairs * pairs).alias("_bb"),
    )
    total = F.col("concordant") + F.col("discordant") + F.col("tied")
    index = F.when(total > 0, (F.col("concordant") + F.col("tied") / 2) / total)
    sums = sums.withColumn("_total", total).withColumn("concordance", index)
    spread = F.col("_aa") - 2 * F.col("concordance") * F.col("_ab") + F.col("concordance") ** 2 * F.col("_bb")
    return sums.select(
        F.col("g").alias(group), "n", "events", "concordant", "discordant", "tied", "concordance",
        F.when(F.col("_total") > 0, F.sqrt(F.greatest(spread, F.lit(0.0))) / F.col("_total")).alias("se"),
    )


def concordance(df: DataFrame, time: str, event: str, score: str) -> DataFrame:
    """One row: concordant, discordant, tied pairs, concordance and its jackknife SE."""
    found = concordance_by_group(df.withColumn("_all", F.lit("all")), time, event, score, "_all")
    return found.select("concordant", "discordant", "tied", "concordance", "se")
