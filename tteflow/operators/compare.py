"""Group-comparison tests computed from Spark aggregates.

Each test reduces rows to cell counts or per-group moments per variable,
then forms the statistic with column arithmetic; only the distribution tail
runs in a vectorised UDF over the one-row-per-variable result.

* ``chi_square``      Pearson statistic of a level-by-group table, zero cells implied
* ``kruskal_wallis``  tie-corrected rank test from mid-ranks of value counts
* ``one_way_anova``   equal-variance F test from group sizes, means and variances
* ``rank_sum``        two-sample Wilcoxon with tie and continuity corrections
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tteflow.functions.stats import p_chisq, p_f, p_normal
from tteflow.operators.ranks import ranked_values


def chi_square(cells: DataFrame, key: str = "variable", row: str = "level", col: str = "group",
               count: str = "n") -> DataFrame:
    """Pearson chi-square per ``key`` from observed cell counts.

    With ``e = r c / N``, the statistic ``sum (o - e)^2 / e`` equals
    ``sum o^2 / e - N`` over the observed cells alone, so zero cells never
    need to be built.  Degrees of freedom count the rows and columns with a
    non-zero margin.
    """
    cells = cells.where(F.col(count) > 0)
    rt = cells.groupBy(key, row).agg(F.sum(count).alias("_r"))
    ct = cells.groupBy(key, col).agg(F.sum(count).alias("_c"))
    tot = cells.groupBy(key).agg(F.sum(count).alias("_tot"))
    j = cells.join(rt, [key, row]).join(ct, [key, col]).join(tot, key)
    e = F.col("_r") * F.col("_c") / F.col("_tot")
    stat = j.groupBy(key).agg(
        (F.sum(F.col(count) * F.col(count) / e) - F.first("_tot")).alias("chisq")
    )
    dims = rt.groupBy(key).agg(F.count(F.lit(1)).alias("_nr")).join(
        ct.groupBy(key).agg(F.count(F.lit(1)).alias("_nc")), key
    )
    out = stat.join(dims, key).withColumn("df", ((F.col("_nr") - 1) * (F.col("_nc") - 1)).cast("int"))
    out = out.withColumn("chisq", F.when(F.col("df") > 0, F.col("chisq")))
    return out.select(key, "chisq", "df", p_chisq(F.col("chisq"), F.col("df")).alias("p"))


def _mid_ranks(ranked: DataFrame) -> DataFrame:
    """Tied rows ``_t`` of every value and their mean rank ``_mid``."""
    return ranked.withColumnRenamed("n", "_t").withColumn("_mid", F.col("below") + (F.col("_t") + 1) / 2.0)


def kruskal_wallis(values: DataFrame, key: str = "variable", value: str = "value",
                   group: str = "group", count: str | None = None) -> DataFrame:
    """Kruskal-Wallis H with tie correction per ``key`` (null values ignored).

    ``count`` names a column of row counts when ``values`` is already reduced
    to value counts; otherwise every row counts once.
    """
    weight = F.sum(count) if count else F.count(F.lit(1))
    vc = values.where(F.col(value).isNotNull()).groupBy(key, value, group).agg(weight.alias("_c"))
    ranks = _mid_ranks(ranked_values(vc, [key], value, count="_c"))
    rg = vc.join(ranks.select(key, value, "_mid"), [key, value]).groupBy(key, group).agg(
        F.sum(F.col("_mid") * F.col("_c")).alias("_R"), F.sum("_c").alias("_n")
    )
    ties = ranks.groupBy(key).agg(
        F.sum(F.pow("_t", 3) - F.col("_t")).alias("_tie"), F.sum("_t").alias("_tot")
    )
    h = rg.groupBy(key).agg(
        F.sum(F.col("_R") * F.col("_R") / F.col("_n")).alias("_s"),
        (F.count(F.lit(1)) - 1).cast("int").alias("df"),
    ).join(ties, key)
    N = F.col("_tot")
    stat = (12.0 / (N * (N + 1)) * F.col("_s") - 3 * (N + 1)) / (1 - F.col("_tie") / (N * N * N - N))
    ok = (F.col("df") > 0) & (F.col("_tot") > 1) & (F.col("_tie") < F.col("_tot") * F.col("_tot") * F.col("_tot") - F.col("_tot"))
    out = h.select(key, F.when(ok, stat).alias("h"), "df")
    return out.select(key, "h", "df", p_chisq(F.col("h"), F.col("df")).alias("p"))


def one_way_anova(values: DataFrame, key: str = "variable", value: str = "value",
                  group: str = "group", summarised: bool = False) -> DataFrame:
    """Equal-variance one-way ANOVA F test per ``key``.

    With ``summarised`` the input already holds one row per (key, group)
    with columns ``n``, ``mean`` and ``sd``.
    """
    if summarised:
        g = values.select(key, group, F.col("n").alias("_n"), F.col("mean").alias("_m"),
                          F.pow(F.col("sd"), 2).alias("_v"))
    else:
        g = values.where(F.col(value).isNotNull()).groupBy(key, group).agg(
            F.count(value).alias("_n"), F.avg(value).alias("_m"), F.var_samp(value).alias("_v")
        )
    tot = g.groupBy(key).agg(
        F.sum("_n").alias("_tot"), (F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).alias("_gm"),
        F.count(F.lit(1)).alias("_k"),
    )
    j = g.join(tot, key)
    red = j.groupBy(key).agg(
        F.sum(F.col("_n") * F.pow(F.col("_m") - F.col("_gm"), 2)).alias("_ssb"),
        F.sum(F.coalesce((F.col("_n") - 1) * F.col("_v"), F.lit(0.0))).alias("_ssw"),
        F.first("_tot").alias("_tot"), F.first("_k").alias("_k"),
    )
    df1 = F.col("_k") - 1
    df2 = F.col("_tot") - F.col("_k")
    fstat = (F.col("_ssb") / df1) / (F.col("_ssw") / df2)
    out = red.select(key, F.when((df1 > 0) & (df2 > 0) & (F.col("_ssw") > 0), fstat).alias("f"),
                     df1.alias("df1"), df2.alias("df2"))
    return out.select(key, "f", "df1", "df2", p_f(F.col("f"), F.col("df1"), F.col("df2")).alias("p"))


def rank_sum(values: DataFrame, key: str, value: str, first: str) -> DataFrame:
    """Wilcoxon rank-sum test per ``key``; ``first`` is 1 for the first sample.

    ``W = R1 - n1 (n1 + 1) / 2`` with mid-ranks over the pooled samples; the
    normal approximation uses the tie-corrected variance and a continuity
    correction of 0.5 toward zero.
    """
    rows = values.select(key, value, F.col(first).cast("long").alias("_c1"))
    ranks = _mid_ranks(ranked_values(rows, [key], value, sums=["_c1"]))
    red = ranks.groupBy(key).agg(
        F.sum(F.col("_mid") * F.col("_c1")).alias("_R1"),
        F.sum("_c1").alias("n1"),
        F.sum("_t").alias("_tot"),
        F.sum(F.pow("_t", 3) - F.col("_t")).alias("_tie"),
    ).withColumn("n2", F.col("_tot") - F.col("n1"))
    n1, n2, N = F.col("n1"), F.col("n2"), F.col("_tot")
    W = F.col("_R1") - n1 * (n1 + 1) / 2.0
    diff = W - n1 * n2 / 2.0
    sigma = F.sqrt(n1 * n2 / 12.0 * ((N + 1) - F.col("_tie") / (N * (N - 1))))
    z = F.when(sigma > 0, (diff - F.signum(diff) * 0.5) / sigma)
    out = red.select(key, n1.cast("bigint").alias("n1"), n2.cast("bigint").alias("n2"),
                     W.alias("w"), z.alias("z"))
    return out.withColumn("p", p_normal(F.col("z")))
