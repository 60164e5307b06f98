"""Fine-Gray expansion of a competing-risks endpoint into weighted intervals.

Subjects with the event of interest or censored keep one row ``(0, T]`` with
weight 1.  A subject with a competing event at ``T`` stays in the risk set
until the largest observed time, with weight ``G(t-) / G(T-)`` where ``G`` is
the Kaplan-Meier curve of censoring; its rows are cut at each censoring time
after ``T``.

The censoring curve has one row per distinct censoring time, so it is
bounded by the time resolution, not by the number of subjects.  Each
competing-event row learns how many censoring times precede it, explodes the
index range of the later ones and equi-joins the indexed curve: no range or
keyless join is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def censoring_curve(df: DataFrame, time: str, status: str) -> DataFrame:
    """Kaplan-Meier of censoring at every distinct time.

    Columns: ``t``, ``g`` (G just after t), ``g_before`` (G just before t),
    ``k`` (number of censoring times <= t), ``cens`` (censored at t).
    """
    rows = df.where(F.col(time).isNotNull() & F.col(status).isNotNull())
    counts = rows.groupBy(F.col(time).alias("t")).agg(
        F.count(F.lit(1)).alias("m"), F.sum((F.col(status) == 0).cast("long")).alias("cens")
    )
    # One row per distinct time: the window below runs over that bounded table.
    desc = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    asc = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    prev = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    c = counts.withColumn("n", F.sum("m").over(desc))
    zero = F.col("cens") >= F.col("n")
    term = F.when(zero | (F.col("cens") == 0), F.lit(0.0)).otherwise(F.log1p(-F.col("cens") / F.col("n")))
    c = c.select(
        "t", "cens",
        F.sum(term).over(asc).alias("_l"), F.max(zero.cast("int")).over(asc).alias("_z"),
        F.coalesce(F.sum(term).over(prev), F.lit(0.0)).alias("_lp"),
        F.coalesce(F.max(zero.cast("int")).over(prev), F.lit(0)).alias("_zp"),
        F.sum((F.col("cens") > 0).cast("int")).over(asc).alias("k"),
    )
    return c.select(
        "t", "cens", "k",
        F.when(F.col("_z") == 1, 0.0).otherwise(F.exp("_l")).alias("g"),
        F.when(F.col("_zp") == 1, 0.0).otherwise(F.exp("_lp")).alias("g_before"),
    )


def finegray_rows(df: DataFrame, id_col: str, time: str, status: str, keep: list[str] | None = None,
                  cause: int = 1, competing: int = 2) -> DataFrame:
    """Weighted ``(fgstart, fgstop]`` rows for a Fine-Gray model of ``cause``.

    Output: ``id, keep..., fgstart, fgstop, fgstatus, fgwt``.  Touching rows
    of equal weight are merged and zero-weight rows dropped.
    """
    keep = keep or []
    base = df.where(F.col(time).isNotNull() & F.col(status).isNotNull()).select(
        id_col, *keep, F.col(time).cast("double").alias("_t"), F.col(status).alias("_s")
    )
    curve = censoring_curve(df, time, status)
    cens_idx = curve.where(F.col("cens") > 0).select(
        F.col("k").alias("_j"), F.col("t").alias("_cj"), F.col("g").alias("_gj")
    )
    nxt = Window.orderBy("_j")
    cens_idx = cens_idx.withColumn("_cnext", F.lead("_cj").over(nxt))
    simple = base.where(F.col("_s") != competing).select(
        id_col, *keep, F.lit(0.0).alias("fgstart"), F.col("_t").alias("fgstop"),
        (F.col("_s") == cause).cast("int").alias("fgstatus"), F.lit(1.0).alias("fgwt"),
    )
    dead = base.where(F.col("_s") == competing).join(
        # A censoring at T itself already lowers the weight right after T.
        curve.select(F.col("t").alias("_t"), (F.col("k") - (F.col("cens") > 0).cast("int")).alias("_k0"),
                     F.col("g_before").alias("_gT")),
        "_t",
    )
    # Two scalars: the number of censoring times and the largest observed time.
    bounds = cens_idx.agg(F.max("_j").alias("_m")).collect()[0]
    top = base.agg(F.max("_t").alias("_tmax")).collect()[0]
    last_k = int(bounds["_m"] or 0)
    dead = dead.withColumns({"_m": F.lit(last_k), "_tmax": F.lit(float(top["_tmax"] or 0.0))})
    # Subjects who fail at one time have the same weights: side by side, these take little room on disk.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dead = dead.repartitionByRange(parts, "_t", id_col).sortWithinPartitions("_t", id_col)
    idx = F.explode(F.sequence(F.col("_k0"), F.greatest(F.col("_k0"), F.coalesce(F.col("_m"), F.col("_k0")))))
    exp = dead.select(id_col, *keep, "_t", "_k0", "_gT", "_tmax", idx.alias("_j"))
    exp = exp.join(F.broadcast(cens_idx), "_j", "left")
    # first piece (0, first censoring from T on]; later pieces start at a censoring time
    first = F.col("_j") == F.col("_k0")
    nxt_idx = cens_idx.select(F.col("_j").alias("_jn"), F.col("_cj").alias("_cfirst"))
    exp = exp.join(F.broadcast(nxt_idx), exp["_k0"] + 1 == nxt_idx["_jn"], "left")
    start = F.when(first, F.lit(0.0)).otherwise(F.col("_cj"))
    stop = F.when(first, F.coalesce(F.col("_cfirst"), F.col("_tmax"))).otherwise(
        F.coalesce(F.col("_cnext"), F.col("_tmax"))
    )
    weight = F.when(first, F.lit(1.0)).otherwise(F.col("_gj") / F.col("_gT"))
    pieces = exp.select(
        id_col, *keep, start.alias("fgstart"), F.least(stop, F.col("_tmax")).alias("fgstop"),
        F.lit(0).alias("fgstatus"), weight.alias("fgwt"),
    ).where((F.col("fgstop") > F.col("fgstart")) & (F.col("fgwt") > 0))
    return simple.unionByName(pieces)


def finegray_subjects(df: DataFrame, id_col: str, time: str, status: str, keep: list[str] | None = None,
                      cause: int = 1, competing: int = 2) -> DataFrame:
    """The rows of ``finegray_rows`` in factors, for fitting: at most two rows per subject.

    After a competing event at ``T`` one ``faded`` row lasts to the largest time with
    weight ``1 / G(T-)``; ``fade`` is ``G(t-)`` at the row's time ``t``, by which a fit
    multiplies faded rows at each event time.  Output: ``id, keep..., fgstart, fgstop,
    fgstatus, fgwt, faded, fade``.
    """
    curve = censoring_curve(df, time, status).select(F.col("t").cast("double").alias("_t"), F.col("g_before").alias("fade"))
    last = float(curve.agg(F.max("_t")).collect()[0][0] or 0.0)
    base = df.where(F.col(status).isNotNull()).select(
        id_col, *(keep or []), F.col(time).cast("double").alias("_t"), F.col(status).alias("_s")).join(curve, "_t")
    rows = base.selectExpr(
        id_col, *(keep or []), "fade",
        f"inline(array(struct(0D AS fgstart, _t AS fgstop, int(_s = {cause}) AS fgstatus, 1D AS fgwt, 0 AS faded), "
        f"struct(_t AS fgstart, CASE WHEN _s = {competing} THEN {last!r}D END AS fgstop, 0 AS fgstatus, "
        "1D / fade AS fgwt, 1 AS faded)))")
    return rows.where(F.col("fgstop") > F.col("fgstart"))
