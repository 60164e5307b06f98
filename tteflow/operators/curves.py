"""Non-parametric event-time curves as Spark aggregations.

Every estimator here first reduces subject rows to counts per
``(group, time)`` with a map-side combined aggregate, and only then runs
running sums over time.  Times are whole days (or day counts scaled to
years), so the reduced table has at most a few thousand rows per group no
matter how many subjects there are; the windows partition by group over that
reduced table, never over subject rows.

* ``kaplan_meier``          product-limit survival, Greenwood variance, log limits
* ``curve_at_times``        a step curve read at fixed horizons
* ``median_times``          median and its limits from a survival curve
* ``risk_table``            subjects at risk and events before grid points
* ``event_rates``           events per 100 years at risk, with limits
* ``aalen_johansen``        cumulative incidence with competing causes
* ``mean_cumulative``       mean cumulative count of recurrent events
* ``mean_cumulative_bootstrap`` subject-resampling standard error of it
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Z95 = 1.959963984540054
# Rounded normal quantile of the limits of rates.
Z_ROUND = 1.96
# Tolerance for treating a survival value as exactly one half.
HALF_TOL = math.sqrt(2.220446049250313e-16)


def _with_pooled(counts: DataFrame, group: str, keys: Sequence[str], sums: Sequence[str],
                 pooled: str | None) -> DataFrame:
    """Add a pooled group by re-aggregating the per-group counts over ``keys``."""
    if pooled is None:
        return counts
    total = counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    total = total.withColumn(group, F.lit(pooled))
    return counts.unionByName(total)


def event_counts(df: DataFrame, time: str, event: str, group: str | None,
                 pooled: str | None = "all", weight: str | None = None) -> DataFrame:
    """Rows per ``(group, time)``: ``m`` subjects leaving, ``d`` events, ``c`` censored."""
    g = F.col(group).cast("string") if group else F.lit(pooled or "all")
    w = F.col(weight) if weight else F.lit(1)
    rows = df.where(F.col(time).isNotNull() & F.col(event).isNotNull()).select(
        g.alias("_g"), F.col(time).alias("time"), (F.col(event) != 0).alias("_e"), w.alias("_w")
    )
    counts = rows.groupBy("_g", "time").agg(
        F.sum("_w").alias("m"),
        F.sum(F.when(F.col("_e"), F.col("_w")).otherwise(0)).alias("d"),
    ).withColumn("c", F.col("m") - F.col("d"))
    if group:
        counts = _with_pooled(counts, "_g", ["time"], ["m", "d", "c"], pooled)
    return counts


def kaplan_meier(df: DataFrame, time: str, event: str, group: str | None = None,
                 pooled: str | None = "all", z: float = 1.96,
                 group_name: str = "cohort") -> DataFrame:
    """Kaplan-Meier curve per group (and pooled), one row per distinct time.

    Censor-only times are kept.  ``std_error`` is Greenwood's, limits are
    ``S exp(-/+ z sqrt(V))`` with the upper one capped at 1.  Once the curve
    reaches 0, the variance and limits are null.
    """
    counts = event_counts(df, time, event, group, pooled)
    by_g = Window.partitionBy("_g")
    desc = by_g.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, 0)
    asc = by_g.orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("m").over(desc)
    steps = counts.withColumn("n_risk", n)
    zero = F.col("d") >= F.col("n_risk")
    log_term = F.when(zero | (F.col("d") == 0), F.lit(0.0)).otherwise(
        F.log1p(-F.col("d") / F.col("n_risk"))
    )
    green = F.when(zero, F.lit(0.0)).otherwise(
        F.col("d") / (F.col("n_risk") * (F.col("n_risk") - F.col("d")))
    )
    steps = steps.select(
        "*",
        F.sum(log_term).over(asc).alias("_logs"),
        F.sum(green).over(asc).alias("_v"),
        F.max(zero.cast("int")).over(asc).alias("_hit0"),
    )
    is0 = F.col("_hit0") == 1
    est = F.when(is0, F.lit(0.0)).otherwise(F.exp("_logs"))
    var = F.when(~is0, F.col("_v"))
    out = steps.select(
        F.col("_g").alias(group_name), F.col("time").cast("double").alias("time"),
        F.col("n_risk").cast("bigint").alias("n_risk"), F.col("d").cast("bigint").alias("n_event"),
        F.col("c").cast("bigint").alias("n_censor"), est.alias("estimate"), var.alias("_var"),
    )
    sd = F.sqrt("_var")
    return out.select(
        group_name, "time", "n_risk", "n_event", "n_censor", "estimate",
        (F.col("estimate") * sd).alias("std_error"),
        (F.col("estimate") * F.exp(-z * sd)).alias("conf_low"),
        F.least(F.lit(1.0), F.col("estimate") * F.exp(z * sd)).alias("conf_high"),
    )


def curve_at_times(curve: DataFrame, horizons: Sequence[float], group: str = "cohort",
                   values: Sequence[str] = ("estimate", "std_error", "conf_low", "conf_high"),
                   before: dict | None = None, count_col: str | None = "n_risk") -> DataFrame:
    """Read a step curve at each horizon: values of the last row at or before it.

    Before the first row the values come from ``before``.  ``n_risk`` at a
    horizon is the number still under observation there, derived from the
    curve's risk-set column.  Horizons past a group's last time give no row.
    Each curve row is paired with the horizons by ``explode`` and reduced per
    ``(group, horizon)``: no join.
    """
    before = before or {"estimate": 1.0, "std_error": 0.0, "conf_low": 1.0, "conf_high": 1.0}
    hz = F.explode(F.array(*[F.lit(float(h)) for h in horizons])).alias("horizon")
    rows = curve.select("*", hz)
    packed = F.struct(F.col("time"), *[F.col(v) for v in values])
    aggs = [
        F.max(F.when(F.col("time") <= F.col("horizon"), packed)).alias("_last"),
        F.max("time").alias("_tmax"),
    ]
    if count_col:
        leaving = F.col("n_event") + F.col("n_censor")
        aggs.append(F.sum(F.when(F.col("time") >= F.col("horizon"), leaving)).alias("_at"))
    red = rows.groupBy(group, "horizon").agg(*aggs).where(F.col("horizon") <= F.col("_tmax"))
    cols = [F.col(group), F.col("horizon")]
    if count_col:
        cols.append(F.coalesce(F.col("_at"), F.lit(0)).cast("bigint").alias(count_col))
    for v in values:
        cols.append(
            F.when(F.col("_last").isNull(), F.lit(before.get(v))).otherwise(F.col(f"_last.{v}")).alias(v)
        )
    return red.select(*cols)


def restricted_mean(curve: DataFrame, tau: float, group: str = "cohort") -> DataFrame:
    """Mean time before ``tau`` spent without the event, per group observed for that long.

    ``years`` is the area under the curve of ``kaplan_meier`` from 0 to ``tau``, and ``se`` its
    standard error from the areas that lie behind each event time.
    """
    later = Window.partitionBy(group).orderBy("time")
    behind = Window.partitionBy(group).orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, 0)

    def inside(time: Column) -> Column:
        return F.least(F.greatest(time, F.lit(0.0)), F.lit(float(tau)))

    until = F.coalesce(F.lead("time").over(later), F.lit(float(tau)))
    steps = curve.withColumn("_piece", F.col("estimate") * (inside(until) - inside(F.col("time"))))
    steps = steps.withColumn("_area", F.sum("_piece").over(behind))
    n, d = F.col("n_risk"), F.col("n_event")
    term = F.when((F.col("time") <= tau) & (n > d), F.pow("_area", 2) * d / (n * (n - d))).otherwise(0.0)
    return steps.groupBy(group).agg(
        (F.sum("_piece") + inside(F.min("time"))).alias("years"), F.sqrt(F.sum(term)).alias("se"), F.max("time").alias("_last"),
    ).where(F.col("_last") >= tau).drop("_last")


def median_times(curve: DataFrame, counts: DataFrame, group: str = "cohort") -> DataFrame:
    """Median survival and its limits per group.

    The median is the first time the estimate falls to one half; where the
    curve sits exactly at one half from ``a`` to the next drop at ``b`` it is
    ``(a + b) / 2``.  The lower and upper limits are the first times the upper
    and lower confidence curves reach one half.  ``counts`` holds ``n`` and
    ``events`` per group.
    """
    low = 0.5 + HALF_TOL
    first = curve.groupBy(group).agg(
        F.min(F.when(F.col("estimate") <= low, F.col("time"))).alias("_a"),
        F.min_by("estimate", F.when(F.col("estimate") <= low, F.col("time"))).alias("_sa"),
        F.min(F.when(F.col("conf_high") <= low, F.col("time"))).alias("lower"),
        F.min(F.when(F.col("conf_low") <= low, F.col("time"))).alias("upper"),
    )
    nxt = curve.join(first, group).groupBy(group).agg(
        F.min(F.when(F.col("estimate") < F.col("_sa") - HALF_TOL, F.col("time"))).alias("_b")
    )
    out = first.join(nxt, group, "left")
    exact_half = F.abs(F.col("_sa") - 0.5) < HALF_TOL
    median = F.when(exact_half & F.col("_b").isNotNull(), (F.col("_a") + F.col("_b")) / 2).otherwise(F.col("_a"))
    return counts.join(out.select(group, median.alias("median"), "lower", "upper"), group, "left").select(
        group, "n", "events", "median", "lower", "upper"
    )


def risk_table(df: DataFrame, time: str, event: str, group: str, grid: Sequence[float],
               group_name: str = "cohort") -> DataFrame:
    """Per group and grid point: subjects with time >= point, events before it."""
    counts = event_counts(df, time, event, group, pooled=None)
    pts = F.explode(F.array(*[F.lit(float(g)) for g in grid])).alias("year")
    rows = counts.select("*", pts)
    return rows.groupBy("_g", "year").agg(
        F.coalesce(F.sum(F.when(F.col("time") >= F.col("year"), F.col("m"))), F.lit(0)).cast("bigint").alias("n_risk"),
        F.coalesce(F.sum(F.when(F.col("time") < F.col("year"), F.col("d"))), F.lit(0)).cast("bigint").alias("events_before"),
    ).withColumnRenamed("_g", group_name)


def aalen_johansen(df: DataFrame, time: str, status: str, group: str,
                   causes: Sequence[int] = (1, 2), z: float = Z95,
                   group_name: str = "cohort") -> DataFrame:
    """Cumulative incidence of each cause with all-cause survival, per group.

    One row per group and distinct time with an event of any cause:
    ``n_risk``, all-cause ``surv`` (just after the time) with its variance, and per cause ``k``
    ``cif_k``, ``var_k`` (delta-method variance written as running sums) and
    95% limits on the complementary log-log scale.
    """
    rows = df.where(F.col(time).isNotNull() & F.col(status).isNotNull()).select(
        F.col(group).cast("string").alias("_g"), F.col(time).alias("time"), F.col(status).alias("_s")
    )
    aggs = [F.count(F.lit(1)).alias("m"), F.sum((F.col("_s") != 0).cast("int")).alias("d")]
    aggs += [F.sum((F.col("_s") == k).cast("int")).alias(f"d{k}") for k in causes]
    counts = rows.groupBy("_g", "time").agg(*aggs)
    by_g = Window.partitionBy("_g")
    desc = by_g.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("n", F.sum("m").over(desc)).where(F.col("d") > 0)
    asc = by_g.orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    prev = by_g.orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    n, d = F.col("n"), F.col("d")
    zero = d >= n
    log_term = F.when(zero, F.lit(0.0)).otherwise(F.log1p(-d / n))
    steps = counts.select(
        "*",
        F.coalesce(F.sum(log_term).over(prev), F.lit(0.0)).alias("_lp"),
        F.coalesce(F.max(zero.cast("int")).over(prev), F.lit(0)).alias("_z0"),
        F.sum(log_term).over(asc).alias("_la"),
        F.max(zero.cast("int")).over(asc).alias("_z1"),
        F.sum(F.when(zero, F.lit(0.0)).otherwise(d / (n * (n - d)))).over(asc).alias("_sa"),
    )
    s_prev = F.when(F.col("_z0") == 1, F.lit(0.0)).otherwise(F.exp("_lp"))
    steps = steps.withColumn("_sp", s_prev).withColumn(
        "surv", F.when(F.col("_z1") == 1, F.lit(0.0)).otherwise(F.exp("_la"))
    )
    # a_u = d/(n(n-d)); for cause k: b_u = S(u-) d_k / n^2, c_u = S(u-)^2 d_k (n-d_k) / n^3.
    # When everyone at risk has an event, a_u only meets a difference of zero and drops out.
    a = F.when(zero, F.lit(0.0)).otherwise(d / (n * (n - d)))
    for k in causes:
        dk = F.col(f"d{k}")
        steps = steps.withColumn(f"cif{k}", F.sum(F.col("_sp") * dk / n).over(asc))
    for k in causes:
        dk = F.col(f"d{k}")
        ck = F.col(f"cif{k}")
        b = F.col("_sp") * dk / (n * n)
        c = F.col("_sp") * F.col("_sp") * dk * (n - dk) / (n * n * n)
        steps = steps.select(
            "*",
            F.sum(ck * a).over(asc).alias(f"_ca{k}"),
            F.sum(ck * ck * a).over(asc).alias(f"_cca{k}"),
            F.sum(b).over(asc).alias(f"_b{k}"),
            F.sum(ck * b).over(asc).alias(f"_cb{k}"),
            F.sum(c).over(asc).alias(f"_c{k}"),
        )
        var = (
            ck * ck * F.col("_sa") - 2 * ck * F.col(f"_ca{k}") + F.col(f"_cca{k}")
            - 2 * ck * F.col(f"_b{k}") + 2 * F.col(f"_cb{k}") + F.col(f"_c{k}")
        )
        var = F.greatest(var, F.lit(0.0))
        steps = steps.withColumn(f"var{k}", var)
        lg = F.log1p(-ck)
        se_g = F.sqrt(F.col(f"var{k}")) / ((1 - ck) * (-lg))
        ok = (ck > 0) & (ck < 1) & F.col(f"var{k}").isNotNull()
        steps = steps.withColumns({
            f"low{k}": F.when(ok, 1 - F.pow(1 - ck, F.exp(-z * se_g))),
            f"high{k}": F.when(ok, 1 - F.pow(1 - ck, F.exp(z * se_g))),
        })
    keep = [F.col("_g").alias(group_name), F.col("time").cast("double").alias("time"),
            F.col("n").cast("bigint").alias("n_risk"), "surv",
            (F.col("surv") * F.col("surv") * F.col("_sa")).alias("var_surv")]
    for k in causes:
        keep += [f"cif{k}", f"var{k}", f"low{k}", f"high{k}"]
    return steps.select(*keep)


def interval_deltas(intervals: DataFrame, group: str, start: str, stop: str, event: str,
                    weight: Column | None = None, extra_keys: Sequence[Column] = ()) -> DataFrame:
    """Per ``(group, extra keys, time)``: weighted interval starts, stops and events."""
    w = weight if weight is not None else F.lit(1)
    keys = [F.col(group).cast("string").alias("_g"), *extra_keys]
    starts = intervals.select(*keys, F.col(start).alias("time"), w.alias("_st"),
                              F.lit(0).alias("_sp"), F.lit(0).alias("_ev"))
    stops = intervals.select(*keys, F.col(stop).alias("time"), F.lit(0).alias("_st"),
                             w.alias("_sp"), F.when(F.col(event) == 1, w).otherwise(0).alias("_ev"))
    return starts.unionByName(stops)


def mean_cumulative(intervals: DataFrame, group: str, start: str = "tstart", stop: str = "tstop",
                    event: str = "chf", pooled: str | None = "all",
                    group_name: str = "cohort") -> DataFrame:
    """Mean cumulative function of recurrent events per group (and pooled).

    At each distinct event time ``t``: ``n_risk`` counts intervals with
    ``start < t <= stop`` (from running sums of +1 at starts and -1 at stops),
    ``n_event`` intervals ending in an event at ``t``; ``mcf`` is the running
    sum of ``n_event / n_risk``.  Death is treated as censoring.
    """
    deltas = interval_deltas(intervals, group, start, stop, event)
    counts = deltas.groupBy("_g", "time").agg(
        F.sum("_st").alias("st"), F.sum("_sp").alias("sp"), F.sum("_ev").alias("ev")
    )
    counts = _with_pooled(counts, "_g", ["time"], ["st", "sp", "ev"], pooled)
    asc = Window.partitionBy("_g").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    out = counts.select(
        "*", F.sum("st").over(asc).alias("_cst"), F.sum("sp").over(asc).alias("_csp")
    ).withColumn("n_risk", (F.col("_cst") - F.col("st")) - (F.col("_csp") - F.col("sp")))
    out = out.where(F.col("ev") > 0)
    out = out.withColumn("mcf", F.sum(F.col("ev") / F.col("n_risk")).over(asc))
    return out.select(
        F.col("_g").alias(group_name), F.col("time"), F.col("n_risk").cast("bigint").alias("n_risk"),
        F.col("ev").cast("bigint").alias("n_event"), "mcf", (F.col("mcf") * 100).alias("mcf_per_100"),
    )


def poisson1_weight(key: Column, replicate: Column, seed: int) -> Column:
    """A Poisson(1) draw per (key, replicate) from a 53-bit hash uniform.

    Inverse-CDF on the cumulative Poisson(1) probabilities; independent draws
    per subject stand in for multinomial resampling of subjects.
    """
    h = F.xxhash64(key, replicate, F.lit(seed))
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    cdf, p, total = [], math.exp(-1.0), 0.0
    for k in range(20):
        total += p
        cdf.append(total)
        p /= k + 1
    draw = F.lit(0)
    for c in cdf:
        draw = draw + (u >= F.lit(c)).cast("int")
    return draw


def mean_cumulative_bootstrap(intervals: DataFrame, group: str, subject: str,
                              start: str = "tstart", stop: str = "tstop", event: str = "chf",
                              replicates: int = 200, level: float = 0.68, seed: int = 20240101,
                              pooled: str | None = "all", group_name: str = "cohort") -> DataFrame:
    """Bootstrap standard error and limits of the mean cumulative function.

    Each subject gets a hashed Poisson(1) weight per replicate.  Interval
    rows are exploded over replicates and reduced at once to weighted counts
    per ``(group, replicate, time)``, so the expansion never reaches a
    shuffle.  The replicate curves are read at the observed event times and
    their sample standard deviation is the standard error; limits are
    ``mcf -/+ z se`` with ``z`` the normal quantile for ``level``.
    """
    base = mean_cumulative(intervals, group, start, stop, event, pooled, group_name)
    rep = F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("_r")
    rows = intervals.select(group, subject, start, stop, event, rep)
    w = poisson1_weight(F.col(subject), F.col("_r"), seed)
    deltas = interval_deltas(rows, group, start, stop, event, weight=w, extra_keys=[F.col("_r")])
    counts = deltas.groupBy("_g", "_r", "time").agg(
        F.sum("_st").alias("st"), F.sum("_sp").alias("sp"), F.sum("_ev").alias("ev")
    )
    counts = _with_pooled(counts, "_g", ["_r", "time"], ["st", "sp", "ev"], pooled)
    asc = Window.partitionBy("_g", "_r").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    cur = counts.select("*", F.sum("st").over(asc).alias("_cst"), F.sum("sp").over(asc).alias("_csp"))
    nr = (F.col("_cst") - F.col("st")) - (F.col("_csp") - F.col("sp"))
    cur = cur.withColumn("_inc", F.when(nr > 0, F.col("ev") / nr).otherwise(F.lit(0.0)))
    cur = cur.withColumn("_mcf", F.sum("_inc").over(asc))
    times = base.select(F.col(group_name).alias("_g"), F.col("time").alias("_t"))
    # Replicate value at an observed event time: its running sum at that time.
    at = times.join(cur, (times["_g"] == cur["_g"]) & (times["_t"] == cur["time"]), "inner")
    se = at.groupBy(times["_g"], "_t").agg(F.stddev_samp("_mcf").alias("se"))
    z = _normal_quantile(0.5 + level / 2)
    out = base.join(se, (base[group_name] == se["_g"]) & (base["time"] == se["_t"]), "left")
    return out.select(
        group_name, "time", "mcf", "se",
        (F.col("mcf") - z * F.col("se")).alias("lower"), (F.col("mcf") + z * F.col("se")).alias("upper"),
    )


def _normal_quantile(p: float) -> float:
    from tteflow.functions.stats import normal_quantile

    return normal_quantile(p)


def event_rates(df: DataFrame, outcome: str, group: str, events: str, years: str, pooled: str = "all") -> DataFrame:
    """Events per 100 years at risk for each outcome and group, and pooled over groups.

    ``df`` has one row per subject and outcome.  Limits come from the spread
    between subjects, so repeated events of one subject are not taken as
    independent; they are null without events.
    """
    e, y = F.col(events), F.col(years)
    sums = {"subjects": F.lit(1), "events": e, "patient_years": y, "_ee": e * e, "_ey": e * y, "_yy": y * y}
    per_group = df.groupBy(outcome, group).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    per_group = per_group.withColumn(group, F.explode(F.array(F.col(group), F.lit(pooled))))
    out = per_group.groupBy(outcome, group).agg(*[F.sum(name).alias(name) for name in sums])
    one = F.col("events") / F.col("patient_years")
    spread = F.greatest(F.col("_ee") - 2 * one * F.col("_ey") + one * one * F.col("_yy"), F.lit(0.0))
    rate, width = 100 * one, Z_ROUND * F.sqrt(spread) / F.col("events")
    some = F.col("events") > 0
    return out.select(
        outcome, group, "subjects", "events", "patient_years", rate.alias("rate"),
        F.when(some, rate * F.exp(-width)).alias("conf_low"), F.when(some, rate * F.exp(width)).alias("conf_high"))
