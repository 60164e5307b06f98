"""Survival, competing-risk and recurrent-event curves of the study.

Each public function takes ``(spark, folder)`` with ``folder`` holding the
extracts and returns a lazy DataFrame.  Jobs whose product is a hand-over
file also write it under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tteflow.functions.stats import p_normal
from tteflow.operators import curves
from tteflow.plans.model_jobs import new_grouping
from tteflow.plans.study import ENDPOINT_YEAR, Study
from tteflow.session import configure, scratch_path, write_stage
from tteflow.sources.csv_io import write_csv

KM_COLUMNS = ["cohort", "time", "n_risk", "n_event", "n_censor", "estimate", "std_error",
              "conf_low", "conf_high"]
# Yearly horizons at which the curves are reported.
MORTALITY_HORIZONS = [1.0, 5.0, 10.0, 15.0]
COMPOSITE_HORIZONS = [1.0, 5.0, 10.0]
CIF_HORIZONS = [1.0, 5.0, 10.0]
RISK_GRID = [float(y) for y in range(0, 16)]


def _study(spark: SparkSession, folder: str) -> Study:
    configure(spark)
    return Study(spark, folder)


def mortality_km(study: Study) -> DataFrame:
    subj = study.subjects_full()
    return curves.kaplan_meier(subj, "fupyears", "died", group="cohort")


def composite_km(study: Study) -> DataFrame:
    comp = study.endpoints_full()
    return curves.kaplan_meier(comp, "comp_years", "event", group="cohort")


def km_mortality_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier all-cause mortality by phenotype and pooled; writes the curve."""
    curve = mortality_km(_study(spark, folder))
    path = scratch_path(spark, "km_mortality_curve")
    curve.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*KM_COLUMNS)


def km_composite_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier curve of heart-failure admission or death, by phenotype and pooled."""
    return composite_km(_study(spark, folder)).select(*KM_COLUMNS)


def km_composite_by_new_grouping(spark: SparkSession, folder: str) -> DataFrame:
    """Composite curves by the finer grouping of heart-failure history and ventricular grade."""
    grouped = new_grouping(_study(spark, folder).endpoints_full()).where(F.col("new_g").isNotNull())
    curve = curves.kaplan_meier(grouped, "comp_years", "event", group="new_g", pooled=None, group_name="new_g")
    return curve.select(F.col("new_g").cast("int").alias("new_g"), *KM_COLUMNS[1:])


def km_mortality_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Mortality curve over eligible operations; repeated subjects count each time."""
    ops = _study(spark, folder).cohort_full()
    return curves.kaplan_meier(ops, "fupyears", "died", group="cohort").select(*KM_COLUMNS)


def survival_at_times(spark: SparkSession, folder: str) -> DataFrame:
    """Mortality and composite curves read at yearly horizons, per phenotype and pooled."""
    study = _study(spark, folder)
    parts = []
    for name, curve, hz in (
        ("mortality", mortality_km(study), MORTALITY_HORIZONS),
        ("composite", composite_km(study), COMPOSITE_HORIZONS),
    ):
        at = curves.curve_at_times(curve, hz)
        parts.append(at.withColumn("endpoint", F.lit(name)))
    out = parts[0].unionByName(parts[1])
    return out.select("endpoint", "cohort", "horizon", "n_risk", "estimate", "std_error",
                      "conf_low", "conf_high")


def median_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Median survival with 95% limits, subjects and deaths per phenotype and pooled."""
    study = _study(spark, folder)
    curve = mortality_km(study)
    counts = curve.groupBy("cohort").agg(
        F.sum(F.col("n_event") + F.col("n_censor")).cast("bigint").alias("n"),
        F.sum("n_event").cast("bigint").alias("events"),
    )
    return curves.median_times(curve, counts)


def failure_curves(study: Study) -> DataFrame:
    parts = []
    for name, curve in (("mortality", mortality_km(study)), ("composite", composite_km(study))):
        parts.append(
            curve.where(F.col("cohort") != "all").select(
                F.lit(name).alias("endpoint"), "cohort", "time",
                ((1 - F.col("estimate")) * 100).alias("pct"),
                ((1 - F.col("conf_high")) * 100).alias("pct_low"),
                ((1 - F.col("conf_low")) * 100).alias("pct_high"),
            )
        )
    return parts[0].unionByName(parts[1])


def failure_curve_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Percent failed with limits per phenotype; writes one CSV folder per phenotype."""
    out = failure_curves(_study(spark, folder))
    path = scratch_path(spark, "failure_curve_percent")
    write_csv(out, path, partition_by=["cohort"])
    return out


def number_at_risk_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects at risk and events so far on a yearly grid, per phenotype and endpoint."""
    study = _study(spark, folder)
    mort = curves.risk_table(study.subjects_full(), "fupyears", "died", "cohort", RISK_GRID)
    comp = curves.risk_table(study.endpoints_full(), "comp_years", "event", "cohort", RISK_GRID)
    out = mort.withColumn("endpoint", F.lit("mortality")).unionByName(
        comp.withColumn("endpoint", F.lit("composite"))
    )
    return out.select("endpoint", "cohort", "year", "n_risk", "events_before")


def competing_curves(study: Study) -> DataFrame:
    comp = study.endpoints_full()
    return curves.aalen_johansen(comp, "compete_years", "compete_event", "cohort", causes=(1, 2))


def cumulative_incidence_mi(spark: SparkSession, folder: str) -> DataFrame:
    """Aalen-Johansen incidence of infarction admission, death competing, per phenotype."""
    aj = competing_curves(_study(spark, folder))
    return aj.select(
        "cohort", "time", "n_risk", F.col("cif1").alias("cif"), F.col("var1").alias("variance"),
        F.col("low1").alias("conf_low"), F.col("high1").alias("conf_high"),
    )


def state_probabilities_mi(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of being event-free, after infarction admission, or dead."""
    aj = competing_curves(_study(spark, folder))
    return aj.select(
        "cohort", "time", F.col("surv").alias("p_free"), F.col("cif1").alias("p_mi"),
        F.col("cif2").alias("p_dead"),
    )


def cif_at_times(spark: SparkSession, folder: str) -> DataFrame:
    """Incidence of infarction admission and death read at yearly horizons."""
    return incidence_at(_study(spark, folder), CIF_HORIZONS)


def incidence_at(study: Study, horizons: list[float]) -> DataFrame:
    """Incidence of infarction admission with limits, and state shares, at each horizon per phenotype."""
    aj = competing_curves(study).select(
        "cohort", "time", F.col("cif1").alias("cif"), F.col("low1").alias("conf_low"),
        F.col("high1").alias("conf_high"), F.col("surv").alias("p_free"),
        F.col("cif1").alias("p_mi"), F.col("cif2").alias("p_dead"),
    )
    values = ["cif", "conf_low", "conf_high", "p_free", "p_mi", "p_dead"]
    before = {"cif": 0.0, "conf_low": None, "conf_high": None, "p_free": 1.0, "p_mi": 0.0,
              "p_dead": 0.0}
    # A horizon is reported while the cohort is still observed, by its largest time.
    last = study.endpoints_full().groupBy("cohort").agg(F.max("compete_years").alias("_tmax"))
    at = readings_until(aj, last, horizons, values, before)
    return at.select("cohort", "horizon", *values)


def readings_until(curve: DataFrame, last: DataFrame, horizons, values, before):
    """Horizons up to each group's largest observed time, even past its last event."""
    grid = last.select("cohort", "_tmax", F.explode(F.array(*[F.lit(float(h)) for h in horizons])).alias("horizon"))
    grid = grid.where(F.col("horizon") <= F.col("_tmax")).drop("_tmax")
    packed = F.struct("time", *values)
    rows = curve.join(grid, "cohort").where(F.col("time") <= F.col("horizon"))
    red = rows.groupBy("cohort", "horizon").agg(F.max(packed).alias("_last"))
    out = grid.join(red, ["cohort", "horizon"], "left")
    cols = [F.col("cohort"), F.col("horizon")]
    for v in values:
        cols.append(F.when(F.col("_last").isNull(), F.lit(before.get(v))).otherwise(F.col(f"_last.{v}")).cast("double").alias(v))
    return out.select(*cols)


STATES = {"free": ("surv", "var_surv", 1.0), "mi": ("cif1", "var1", 0.0), "dead": ("cif2", "var2", 0.0)}


def state_probabilities_at_times(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each state 5 and 10 years after surgery per phenotype, with 95% limits."""
    study = _study(spark, folder)
    return state_readings(study.endpoints_full(), "compete_years", "compete_event", [5.0, 10.0])


def state_readings(subjects: DataFrame, time: str, status: str, horizons: list[float]) -> DataFrame:
    """Shares event-free, after the first cause and after the second at each horizon, per ``cohort``.

    Limits are taken on the log scale; a share of 0 has none.  Horizons beyond a cohort's
    largest time are left out.
    """
    seen = subjects.where(F.col(time).isNotNull() & F.col(status).isNotNull())
    values = [v for name, var, _ in STATES.values() for v in (name, var)]
    before = {name: start for name, _, start in STATES.values()} | {var: 0.0 for _, var, _ in STATES.values()}
    last = seen.groupBy("cohort").agg(F.max(time).alias("_tmax"))
    at = readings_until(curves.aalen_johansen(seen, time, status, "cohort"), last, horizons, values, before)
    counts = seen.select("cohort", time, F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon"))
    counts = counts.where(F.col(time) >= F.col("horizon")).groupBy("cohort", "horizon").agg(F.count(F.lit(1)).alias("n_risk"))
    states = F.array(*[F.struct(F.lit(state).alias("state"), F.col(name).alias("estimate"), F.sqrt(var).alias("_se"))
                       for state, (name, var, _) in STATES.items()])
    rows = at.join(counts, ["cohort", "horizon"]).select("cohort", "horizon", "n_risk", F.inline(states))
    p, se = F.col("estimate"), F.when(F.col("estimate") > 0, F.col("_se"))
    return rows.select(
        "cohort", "horizon", "state", "n_risk", "estimate", se.alias("std_error"),
        (p * F.exp(-1.96 * se / p)).alias("conf_low"), F.when(p > 0, F.least(F.lit(1.0), p * F.exp(1.96 * se / p))).alias("conf_high"))


def restricted_mean_survival(spark: SparkSession, folder: str, tau: float = 10.0) -> DataFrame:
    """Mean years lived, and lived free of heart-failure admission, within ``tau`` years of surgery.

    Per phenotype and pooled, with the difference from the normal phenotype.
    """
    study = _study(spark, folder)
    means = curves.restricted_mean(mortality_km(study), tau).withColumn("endpoint", F.lit("mortality")).unionByName(
        curves.restricted_mean(composite_km(study), tau).withColumn("endpoint", F.lit("composite")))
    means = write_stage(means, "restricted_means")
    normal = means.where(F.col("cohort") == "normal").select("endpoint", F.col("years").alias("_years"), F.col("se").alias("_se"))
    other = F.col("cohort") != "normal"
    rows = means.join(normal, "endpoint", "left").select(
        "endpoint", "cohort", "years", "se", F.when(other, F.col("years") - F.col("_years")).alias("diff"),
        F.when(other, F.sqrt(F.pow("se", 2) + F.pow("_se", 2))).alias("diff_se"))
    margin = 1.96 * F.col("diff_se")
    return rows.select("*", (F.col("diff") - margin).alias("conf_low"), (F.col("diff") + margin).alias("conf_high"),
                       p_normal(F.when(F.col("diff_se") > 0, F.col("diff") / F.col("diff_se"))).alias("p"))


def mean_cumulative_function(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cumulative heart-failure admissions per subject by phenotype and pooled."""
    ivals = _study(spark, folder).recurrent_intervals()
    out = curves.mean_cumulative(ivals, "cohort")
    path = scratch_path(spark, "mean_cumulative_function")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def mcf_bootstrap_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap standard error and 68% limits of the mean cumulative function."""
    ivals = _study(spark, folder).recurrent_intervals()
    return curves.mean_cumulative_bootstrap(ivals, "cohort", "scrssn", replicates=200, level=0.68)


def failure_at_horizons(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of each phenotype dead or admitted for heart failure by 1, 5 and 10 years.

    Composite Kaplan-Meier curve read at the horizons, shown as percent failed
    with 95% limits.
    """
    curve = composite_km(_study(spark, folder))
    at = curves.curve_at_times(curve, COMPOSITE_HORIZONS)
    return at.select(
        "cohort", "horizon", "n_risk",
        ((1 - F.col("estimate")) * 100).alias("pct_failed"),
        ((1 - F.col("conf_high")) * 100).alias("pct_low"),
        ((1 - F.col("conf_low")) * 100).alias("pct_high"),
    )


def event_rates_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Events per 100 patient-years by phenotype and pooled, for five outcomes, with limits."""
    study = _study(spark, folder)
    admissions = study.hf_admission_sequence().groupBy("scrssn").agg(F.sum("kept").alias("_admissions"))
    subjects = study.endpoints_full().where((F.col("fupdays") >= 0) & F.col("died").isNotNull())
    outcomes = {"death": ("died", "fupdays"), "hf_first": ("hf_readmit", "comp_time"),
                "composite": ("event", "comp_time"), "mi_first": ("mi_readmit", "compete_time"),
                "hf_all": ("_admissions", "fupdays")}
    rows = subjects.join(admissions, "scrssn", "left").select("cohort", F.explode(F.array(*[
        F.struct(F.lit(name).alias("outcome"), F.coalesce(F.col(events), F.lit(0)).cast("bigint").alias("events"),
                 ((F.col(days) + 1) / ENDPOINT_YEAR).alias("years"))
        for name, (events, days) in outcomes.items()])).alias("o")).select("cohort", "o.*")
    return curves.event_rates(rows, "outcome", "cohort", "events", "years")
