"""Regression models of the study: design rows and Cox fits.

The adjusted models share one design: subject covariates with a few
constants imputed, categorical terms as 0/1 columns against a reference
level, and incomplete rows dropped.  Fits run through ``fit_cox``; several
related fits (periods, subsets, phenotypes) share each Spark pass as groups
of one fit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tteflow.functions.stats import chisq_sf, normal_two_sided
from tteflow.operators.concordance import concordance, concordance_by_group
from tteflow.operators.cox import CoxFit, fit_cox, scored_subjects, standardised_risks
from tteflow.operators.cox import ph_test as score_tests
from tteflow.operators.finegray import finegray_rows, finegray_subjects
from tteflow.operators.frailty import JointFit, fit_joint_frailty, subject_rows
from tteflow.operators.ranks import quantiles, ranked_values, stacked
from tteflow.plans.study import Study
from tteflow.session import configure, write_stage

# Constants imputed before fitting (column -> value).
IMPUTE = {"ckd": 0, "obese": 0, "pvd": 0, "anemia": 0, "bmi": 29.4}
# Creatinine imputed for the flexible parametric model.
IMPUTE_CR = 1.2
# Categorical terms: (variable, reference level, other levels in model order).
CATEGORICAL = {
    "cohort": ("normal", ["hfpef", "hfmef", "hfref"]),
    "diabetes": ("0", ["1", "2"]),
    "race_mod": ("black", ["others", "white"]),
}
ADJUSTMENT = ["age", "ckd", "bmi", "pvd", "smoking", "diabetes", "priorstroke", "prior_mi",
              "priorpci", "anemia", "race_mod", "afib", "copd"]
COX_COLUMNS = ["term", "coef", "exp_coef", "se", "z", "p", "conf_low", "conf_high", "n", "events",
               "loglik_ratio", "wald", "score"]
DESIGN_NUMERIC = ["age", "ckd", "bmi", "pvd", "smoking", "priorstroke", "prior_mi", "priorpci",
                  "anemia", "afib", "copd"]
DUMMIES = ["cohorthfpef", "cohorthfmef", "cohorthfref", "diabetes1", "diabetes2",
           "race_modothers", "race_modwhite"]


def dummy(variable: str, level: str) -> Column:
    """0/1 indicator of ``variable == level`` (null when the variable is null)."""
    return (F.col(variable).cast("string") == F.lit(level)).cast("double")


def expand_terms(variables: Sequence[str], categorical: dict = CATEGORICAL) -> list[tuple[str, Column]]:
    """Model columns for variables: dummies for categorical ones, doubles otherwise."""
    out = []
    for v in variables:
        if v in categorical:
            _, levels = categorical[v]
            out += [(f"{v}{lvl}", dummy(v, lvl)) for lvl in levels]
        else:
            out.append((v, F.col(v).cast("double")))
    return out


def imputed_subjects(study: Study) -> DataFrame:
    return study.subjects_full().fillna(IMPUTE)


def with_terms(df: DataFrame, variables: Sequence[str], categorical: dict = CATEGORICAL) -> tuple[DataFrame, list[str]]:
    terms = expand_terms(variables, categorical)
    return df.withColumns({name: c for name, c in terms}), [name for name, _ in terms]


def cox_table(fit, spark: SparkSession, group_col: str | None = None, robust: bool = False) -> DataFrame:
    tab = fit.table(spark, robust=robust)
    cols = [F.col(c) for c in COX_COLUMNS]
    cols[COX_COLUMNS.index("events")] = F.col("events").cast("bigint").alias("events")
    if group_col:
        return tab.select(F.col("grp").alias(group_col), *cols)
    return tab.select(*cols)


def composite_subjects(study: Study) -> DataFrame:
    """Subjects with covariates (imputed) and the composite endpoint."""
    return study.endpoints_full().fillna(IMPUTE)


def _study(spark: SparkSession, folder: str) -> Study:
    configure(spark)
    return Study(spark, folder)


def cox_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Model-ready rows of the adjusted mortality model: imputed, complete, dummies."""
    study = _study(spark, folder)
    df, terms = with_terms(imputed_subjects(study), ["cohort"] + ADJUSTMENT)
    df = df.select(
        "scrssn", F.col("fupyears").alias("time"), F.col("died").alias("event"),
        *[F.col(c).cast("double").alias(c) for c in DESIGN_NUMERIC + DUMMIES],
    )
    return df.dropna(subset=["time", "event"] + DESIGN_NUMERIC + DUMMIES)


def fit_mortality(study: Study) -> CoxFit:
    df, terms = with_terms(imputed_subjects(study), ["cohort"] + ADJUSTMENT)
    return fit_cox(df, "fupyears", "died", terms)


def fit_composite(study: Study, event: str = "event") -> CoxFit:
    df, terms = with_terms(composite_subjects(study), ["cohort"] + ADJUSTMENT)
    return fit_cox(df, "comp_years", event, terms)


def cox_mortality_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted hazard ratios of all-cause death by phenotype against normal."""
    return cox_table(fit_mortality(_study(spark, folder)), spark)


def cox_composite_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted hazard ratios of heart-failure admission or death by phenotype."""
    return cox_table(fit_composite(_study(spark, folder)), spark)


def cox_composite_horizon10(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted composite hazard ratios with events after ten years censored."""
    return cox_table(fit_composite(_study(spark, folder), "event10"), spark)


def fit_composite_gdmt(study: Study) -> CoxFit:
    meds = study.medication_flags().select("scrssn", "gdmt")
    df, terms = with_terms(composite_subjects(study).join(meds, "scrssn", "left"), ["cohort", "gdmt"] + ADJUSTMENT)
    return fit_cox(df, "comp_years", "event", terms)


def cox_composite_gdmt(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of guideline therapy at discharge on the composite endpoint, over all phenotypes."""
    return cox_table(fit_composite_gdmt(_study(spark, folder)), spark)


def adjusted_risk_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Percent dead or admitted for heart failure by 1, 5 and 10 years if all had one phenotype.

    Averages the adjusted composite model's risk over all its subjects, whose
    other covariates stay as they are; ``risk_diff`` is the distance to normal.
    """
    reference, others = CATEGORICAL["cohort"]
    levels = {reference: None} | {level: f"cohort{level}" for level in others}
    risks = standardised_risks(fit_composite(_study(spark, folder)), levels, [1.0, 5.0, 10.0])
    risks = write_stage(risks, "adjusted_risks")
    normal = risks.where(F.col("level") == reference).select("horizon", F.col("risk_pct").alias("_normal"))
    return risks.join(normal, "horizon").select(
        F.col("level").alias("cohort"), "horizon", "n", "risk_pct", (F.col("risk_pct") - F.col("_normal")).alias("risk_diff"))


def split_episodes(df: DataFrame, time: str, event: str, cut: float,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Split follow-up at ``cut``: period 1 ``(0, min(t, cut)]``, period 2 ``(cut, t]``.

    The event stays with the period containing ``t``; ``t == cut`` stays in
    period 1.  Rows with a null time are left out.  One ``posexplode`` of the
    period bounds, no join.
    """
    t = F.col(time)
    base = df.where(t.isNotNull())
    bounds = F.array(
        F.struct(F.lit(1).alias("period"), F.lit(0.0).alias("tstart"),
                 F.least(t.cast("double"), F.lit(float(cut))).alias("tstop"),
                 F.when(t <= cut, F.col(event)).otherwise(F.lit(0)).alias("ev")),
        F.struct(F.lit(2).alias("period"), F.lit(float(cut)).alias("tstart"),
                 t.cast("double").alias("tstop"), F.col(event).alias("ev")),
    )
    out = base.select(*keep, F.explode(bounds).alias("_p"))
    out = out.select(*keep, "_p.period", "_p.tstart", "_p.tstop", F.col("_p.ev").cast("int").alias("event"))
    return out.where((F.col("period") == 1) | (F.col("tstop") > F.col("tstart")))


def composite_episode_split(spark: SparkSession, folder: str, cut: float = 5.0) -> DataFrame:
    """Composite follow-up split at ``cut`` years into two periods."""
    comp = _study(spark, folder).endpoints_full()
    return split_episodes(comp, "comp_years", "event", cut, keep=["scrssn"]).select(
        "scrssn", "period", "tstart", "tstop", "event"
    )


def fit_by_period(df: DataFrame, time: str, event: str, terms: Sequence[str], cut: float) -> CoxFit:
    """One Cox fit up to ``cut`` and one of the rows that last longer, which enter at ``cut``.

    Everyone is at risk from the outset in period 1, so it also takes times of 0 and
    negative ones, as of deaths dated before surgery.
    """
    ep = split_episodes(df, time, event, cut, keep=terms)
    ep = ep.withColumn("tstart", F.when(F.col("period") == 1, float("-inf")).otherwise(F.col("tstart")))
    return fit_cox(ep, "tstop", "event", terms, start="tstart", by="period")


def fit_periods(study: Study, cut: float = 5.0) -> CoxFit:
    df, terms = with_terms(composite_subjects(study), ["cohort"] + ADJUSTMENT)
    return fit_by_period(df, "comp_years", "event", terms, cut)


def cox_period_specific(spark: SparkSession, folder: str, cut: float = 5.0) -> DataFrame:
    """Adjusted composite hazard ratios fitted before and after ``cut`` years."""
    return cox_table(fit_periods(_study(spark, folder), cut), spark, group_col="period").withColumn(
        "period", F.col("period").cast("int")
    ).select("period", *COX_COLUMNS)


def cox_time_varying_cohort(spark: SparkSession, folder: str, cut: float = 5.0) -> DataFrame:
    """First-period composite model with phenotype effects changing linearly in time."""
    study = _study(spark, folder)
    df, terms = with_terms(composite_subjects(study), ["cohort"] + ADJUSTMENT)
    ep = split_episodes(df, "comp_years", "event", cut, keep=terms).where(F.col("period") == 1)
    tt = ["cohorthfpef", "cohorthfmef", "cohorthfref"]
    fit = fit_cox(ep, "tstop", "event", terms, tt=tt)
    return cox_table(fit, spark)


def fit_gdmt_by_cohort(study: Study) -> CoxFit:
    meds = study.medication_flags().select("scrssn", "gdmt")
    base = composite_subjects(study).join(meds, "scrssn", "left")
    base = base.where(F.col("cohort").isin("hfpef", "hfmef", "hfref"))
    df, terms = with_terms(base, ["gdmt"] + ADJUSTMENT)
    return fit_cox(df, "comp_years", "event", terms, by="cohort")


def cox_gdmt_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of guideline therapy on the composite endpoint within each HF phenotype."""
    return cox_table(fit_gdmt_by_cohort(_study(spark, folder)), spark, group_col="cohort")


def new_grouping(df: DataFrame) -> DataFrame:
    """Finer grouping by heart-failure history and grade; later rules win."""
    g, h = F.col("lvcgrade"), F.col("hxchf")
    rules = [
        (F.col("cohort") == "normal", 0),
        ((h == 1) & (g == 1), 1),
        ((h == 1) & (g == 2), 2),
        ((h == 1) & g.isin(3, 4), 3),
        (g == 4, 4),
        (g == 5, 5),
    ]
    from tteflow.functions.columns import recode

    return df.withColumn("new_g", recode(rules).cast("int"))


def fit_new_grouping(study: Study) -> CoxFit:
    base = new_grouping(study.endpoints_full())
    cats = {"new_g": ("0", ["1", "2", "3", "4", "5"]), "race_mod": CATEGORICAL["race_mod"]}
    df, terms = with_terms(base, ["new_g"] + ADJUSTMENT, categorical=cats)
    return fit_cox(df, "comp_years", "event", terms)


def cox_new_grouping(spark: SparkSession, folder: str) -> DataFrame:
    """Composite hazard ratios for the finer history-and-grade grouping (no imputation)."""
    return cox_table(fit_new_grouping(_study(spark, folder)), spark)


def sensitivity_subsets(subjects: DataFrame) -> DataFrame:
    """Subjects tagged by sensitivity subset (a subject may be in both)."""
    drop_normal_high = (F.col("cohort") == "normal") & F.coalesce(F.col("lvedp") > 20, F.lit(False))
    lvedp = subjects.where(~drop_normal_high).where(F.col("priorhs") == 0).withColumn("subset", F.lit("lvedp"))
    three = subjects.where(F.col("cohort").isin("normal", "hfmef", "hfref")).withColumn(
        "subset", F.lit("three_groups")
    )
    return lvedp.unionByName(three)


def fit_sensitivity_subsets(study: Study) -> CoxFit:
    subsets = sensitivity_subsets(imputed_subjects(study))
    df, terms = with_terms(subsets, ["cohort"] + ADJUSTMENT)
    return fit_cox(df, "fupyears", "died", terms, by="subset")


def cox_sensitivity_subsets(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted mortality hazard ratios refitted on the sensitivity subsets."""
    return cox_table(fit_sensitivity_subsets(_study(spark, folder)), spark, group_col="subset")


def fit_mortality_spline_age(study: Study) -> CoxFit:
    """Mortality model without the preserved-fraction group, with age as a natural spline."""
    base = study.subjects_full().where(F.col("cohort").isin("normal", "hfmef", "hfref"))
    df, spline = with_splines(base.fillna({c: IMPUTE[c] for c in ("obese", "ckd", "pvd", "anemia")}), ["age"])
    cats = CATEGORICAL | {"cohort": ("normal", ["hfmef", "hfref"])}
    others = ["obese" if v == "bmi" else v for v in ADJUSTMENT if v != "age"]
    df, terms = with_terms(df, ["cohort"] + others, categorical=cats)
    return fit_cox(df, "fupyears", "died", terms + spline)


def cox_mortality_spline_age(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted mortality hazard ratios without the preserved-fraction group; the effect of age bends.

    The spline of age is one row with a joint Wald test.
    """
    fit = fit_mortality_spline_age(_study(spark, folder))
    model = fit.groups["all"]
    bends = [j for j, name in enumerate(model.names) if name.startswith("age_ns") and model.active[j]]
    b = model.coef[bends]
    chisq = float(b @ np.linalg.solve(model.var[np.ix_(bends, bends)], b)) if bends else None
    p = chisq_sf(chisq, len(bends)) if bends else None
    table = cox_table(fit, spark)
    is_age = F.col("term").startswith("age_ns")

    def joint(value, column: str) -> Column:
        return F.when(is_age, F.lit(value)).otherwise(F.col(column))

    return table.where(~is_age | (F.col("term") == "age_ns1")).select(
        F.when(is_age, "age").otherwise(F.col("term")).alias("term"),
        F.when(is_age, len(bends)).otherwise(1).cast("int").alias("df"),
        *[F.when(~is_age, F.col(c)).alias(c) for c in ("coef", "exp_coef", "se")],
        F.when(is_age, F.lit(chisq)).otherwise(F.col("z") * F.col("z")).cast("double").alias("chisq"),
        joint(p, "p").cast("double").alias("p"),
        *[F.when(~is_age, F.col(c)).alias(c) for c in ("conf_low", "conf_high")],
        "n", "events", "loglik_ratio", "wald", "score")


def recurrent_hf_rate_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted rate ratios of all heart-failure admissions by phenotype, repeated ones included.

    Each subject's intervals count as one cluster, so its admissions are not
    taken as independent.
    """
    study = _study(spark, folder)
    covariates = imputed_subjects(study).select("scrssn", *ADJUSTMENT)
    df, terms = with_terms(study.recurrent_intervals().join(covariates, "scrssn"), ["cohort"] + ADJUSTMENT)
    fit = fit_cox(df, "tstop", "chf", terms, start="tstart", cluster="scrssn")
    subjects = fit.design.rows.agg(F.countDistinct("cl")).collect()[0][0]
    return fit.table(spark, robust=True).select(
        "term", "coef", "exp_coef", "se", "se_robust", "z", "p", "conf_low", "conf_high",
        F.lit(subjects).cast("bigint").alias("n"), F.col("events").cast("bigint").alias("events"))


def cause_specific_mi_cox(spark: SparkSession, folder: str) -> DataFrame:
    """Unadjusted cause-specific hazard ratios of infarction admission by phenotype."""
    study = _study(spark, folder)
    base = study.endpoints_full().withColumn("mi_event", (F.col("compete_event") == 1).cast("int"))
    df, terms = with_terms(base, ["cohort"])
    return cox_table(fit_cox(df, "compete_years", "mi_event", terms), spark)


def finegray_table(study: Study) -> DataFrame:
    comp = study.endpoints_full()
    return finegray_rows(comp, "scrssn", "compete_years", "compete_event", keep=["cohort"])


def finegray_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Competing-risks endpoint expanded to weighted intervals; writes the table."""
    rows = finegray_table(_study(spark, folder))
    return write_stage(rows, "finegray_weights").select(
        "scrssn", "cohort", "fgstart", "fgstop", "fgstatus", "fgwt"
    )


def fit_finegray(study: Study) -> CoxFit:
    rows = finegray_subjects(study.endpoints_full(), "scrssn", "compete_years", "compete_event", keep=["cohort"])
    df, terms = with_terms(rows, ["cohort"])
    return fit_cox(df, "fgstop", "fgstatus", terms, start="fgstart", weight="fgwt", cluster="scrssn",
                   faded="faded", fade="fade")


def finegray_subdistribution_hr(spark: SparkSession, folder: str) -> DataFrame:
    """Subdistribution hazard ratios of infarction admission by phenotype (Fine-Gray)."""
    fit = fit_finegray(_study(spark, folder))
    subjects = fit.design.rows.agg(F.countDistinct("cl").alias("n")).collect()[0]["n"]
    tab = fit.table(spark, robust=True)
    return tab.select(
        "term", "coef", "exp_coef", "se", "se_robust", "z", "p", "conf_low", "conf_high",
        F.lit(int(subjects)).cast("bigint").alias("n"), F.col("events").cast("bigint").alias("events"),
    )


def cox_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Harrell's concordance of the adjusted composite model's risk score."""
    return concordance(scored_subjects(fit_composite(_study(spark, folder))), "time", "event", "lp")


def cox_concordance_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Concordance of the composite models before and after five years."""
    scored = scored_subjects(fit_periods(_study(spark, folder)))
    return concordance_by_group(scored, "time", "event", "lp", "g").select(
        F.col("g").cast("int").alias("period"), "n", "events", "concordant", "discordant", "tied", "concordance", "se")


def cox_concordance_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Concordance of each fitted model, to compare how well they rank subjects by risk."""
    study = _study(spark, folder)
    subset = scored_subjects(fit_sensitivity_subsets(study)).where(F.col("g") == "lvedp")
    scored = [
        subset.withColumn("g", F.lit("mortality_lvedp")),
        scored_subjects(fit_gdmt_by_cohort(study)).withColumn("g", F.concat(F.lit("gdmt_"), "g")),
    ] + [scored_subjects(fit).withColumn("g", F.lit(model)) for model, fit in (
        ("mortality", fit_mortality(study)),
        ("mortality_spline_age", fit_mortality_spline_age(study)),
        ("composite_horizon10", fit_composite(study, "event10")),
        ("composite_new_grouping", fit_new_grouping(study)),
        ("composite_gdmt", fit_composite_gdmt(study)),
    )]
    return concordance_by_group(reduce(DataFrame.union, scored), "time", "event", "lp", "g").withColumnRenamed("g", "model")


def _term_sets(terms: list[str], variables: list[str]) -> dict[str, list[str]]:
    sets = {}
    for v in variables:
        if v in CATEGORICAL:
            sets[v] = [f"{v}{lvl}" for lvl in CATEGORICAL[v][1]]
        else:
            sets[v] = [v]
    sets["GLOBAL"] = list(terms)
    return sets


def _ph_rows(fit: CoxFit, transform: str = "km") -> list[tuple]:
    """Score tests per variable of the adjusted models: group, variable, chisq, df, p."""
    variables = ["cohort"] + ADJUSTMENT
    return [(group, name, stat, int(dof), chisq_sf(stat, dof) if stat is not None and dof > 0 else None)
            for group, name, stat, dof in score_tests(fit, _term_sets(fit.terms, variables), transform)]


def ph_test(spark: SparkSession, folder: str) -> DataFrame:
    """Proportional-hazards score tests per variable and globally for the adjusted models."""
    study = _study(spark, folder)
    rows = [(model, *row[1:]) for model, fit in (("mortality", fit_mortality(study)), ("composite", fit_composite(study)))
            for row in _ph_rows(fit)]
    return spark.createDataFrame(rows, "model string, term string, chisq double, df int, p double")


def ph_test_composite_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Proportional-hazards tests of the ten-year and period-specific composite models.

    Effects may drift with the Kaplan-Meier share of events so far or, for the
    first period, with plain time.
    """
    study = _study(spark, folder)
    periods = fit_periods(study)
    rows = [("horizon10", "km", *row[1:]) for row in _ph_rows(fit_composite(study, "event10"))]
    rows += [(f"period{row[0]}", "km", *row[1:]) for row in _ph_rows(periods)]
    rows += [("period1", "identity", *row[1:]) for row in _ph_rows(periods, "identity") if row[0] == "1"]
    return spark.createDataFrame(
        rows, "model string, transform string, term string, chisq double, df int, p double")


SPLINE_VARIABLES = ["age", "bmi", "cr"]
FLEX_OTHER = ["pvd", "smoking", "diabetes", "priorstroke", "prior_mi", "priorpci", "anemia",
              "race_mod", "afib", "copd"]


def spline_subjects(study: Study) -> DataFrame:
    return study.subjects_full().fillna(IMPUTE).fillna({"cr": IMPUTE_CR})


def with_splines(df: DataFrame, variables: Sequence[str] = SPLINE_VARIABLES, dof: int = 3):
    """Add natural-spline columns ``<var>_ns1..`` with tertile inner knots and range boundaries."""
    from tteflow.functions.splines import natural_basis

    probs = [i / dof for i in range(1, dof)]
    ranked = ranked_values(stacked(df, {v: F.col(v) for v in variables}), ["variable"])
    knots_of = {r["variable"]: r["q"] for r in quantiles(ranked, ["variable"], [0.0, *probs, 1.0]).collect()}
    names = []
    cols = {}
    for v in variables:
        for i, c in enumerate(natural_basis(F.col(v).cast("double"), knots_of[v]), start=1):
            cols[f"{v}_ns{i}"] = c
            names.append(f"{v}_ns{i}")
    return df.withColumns(cols), names


def natural_spline_features(spark: SparkSession, folder: str) -> DataFrame:
    """Natural cubic spline columns of age, bmi and creatinine for each subject."""
    study = _study(spark, folder)
    df, names = with_splines(spline_subjects(study))
    return df.select("scrssn", *SPLINE_VARIABLES, *names)


def flexible_parametric_mortality(spark: SparkSession, folder: str) -> DataFrame:
    """Royston-Parmar mortality model: spline baseline, spline effects of age, bmi, cr."""
    from tteflow.operators.parametric import fit_royston_parmar

    study = _study(spark, folder)
    df, spline_names = with_splines(spline_subjects(study))
    df, other = with_terms(df, ["cohort"] + FLEX_OTHER)
    cohort_terms = [t for t in other if t.startswith("cohort")]
    rest = [t for t in other if not t.startswith("cohort")]
    terms = cohort_terms + spline_names + rest
    fit = fit_royston_parmar(df, "fupyears", "died", terms)
    rows = []
    offset = fit["n_baseline"]
    for j, t in enumerate(terms):
        if t in spline_names:
            continue
        k = offset + j
        rows.append((t, float(fit["coef"][k]), float(math.sqrt(max(fit["cov"][k, k], 0.0))), float(fit["loglik"])))
    return spark.createDataFrame(rows, "term string, coef double, se double, loglik double")


def fit_joint_model(study: Study) -> JointFit:
    """Joint model of heart-failure admissions and death, adjusted for phenotype and all covariates."""
    rows = subject_rows(study.recurrent_intervals(), "scrssn", "tstop", "chf", "died", unit=365.25)
    df, terms = with_terms(rows.join(imputed_subjects(study), "scrssn"), ["cohort"] + ADJUSTMENT)
    return fit_joint_frailty(df.drop("died"), terms, terms)


def joint_frailty_model(spark: SparkSession, folder: str) -> DataFrame:
    """Joint gamma-frailty model of recurrent heart-failure admissions and death.

    One row per process and term with its log hazard ratio; terms that the data cannot tell
    apart have nulls.  The process ``frailty`` has the variance of the frailty and the power
    (``alpha``) to which it acts on death.
    """
    fit = fit_joint_model(_study(spark, folder))
    rows = []
    for i, name in enumerate(fit.names):
        process, _, term = name.partition(":")
        coef, se = float(fit.coef[i]), math.sqrt(max(fit.cov[i, i], 0.0))
        if term and math.isnan(fit.cov[i, i]):
            rows.append((process, term) + (None,) * 5 + (fit.loglik,))
        elif term:
            rows.append((process, term, coef, se, *[math.exp(coef + z * se) for z in (0.0, -1.96, 1.96)], fit.loglik))
        elif name == "alpha":
            rows.append(("frailty", name, coef, se, None, None, None, fit.loglik))
        elif name == "log_theta":
            variance = math.exp(coef)
            rows.append(("frailty", "variance", variance, variance * se, None, None, None, fit.loglik))
    return spark.createDataFrame(rows, "process string, term string, coef double, se double, hazard_ratio double, "
                                       "conf_low double, conf_high double, loglik double")


def joint_frailty_baseline_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share free of heart-failure admission, and of death, by every half year, from the joint model.

    For a subject of frailty 1, average age and body mass, and reference levels otherwise; with 95% limits.
    """
    fit = fit_joint_model(_study(spark, folder))
    years = [i / 2 for i in range(int(2 * fit.knots[-1]) + 1)]
    rows = [(process, t, *limits) for i, process in enumerate(("admission", "death"))
            for t, limits in zip(years, fit.survival(i, years))]
    return spark.createDataFrame(rows, "process string, years double, survival double, conf_low double, conf_high double")


def hazard_ratios_over_time(spark: SparkSession, folder: str, horizons: Sequence[float] = (1.0, 5.0, 10.0)) -> DataFrame:
    """Hazard ratios of phenotype and age at several times after surgery.

    The adjusted composite model in which these effects drift with the log of time.
    """
    variables = [f"cohort{level}" for level in CATEGORICAL["cohort"][1]] + ["age"]
    df, terms = with_terms(composite_subjects(_study(spark, folder)), ["cohort"] + ADJUSTMENT)
    fit = fit_cox(df.where("comp_years > 0"), "comp_years", "event", terms, drift=variables)
    return drifting_ratios(fit, variables, horizons)


def drifting_ratios(fit: CoxFit, variables: Sequence[str], horizons: Sequence[float]) -> DataFrame:
    """Hazard ratio of each variable at each horizon, from a fit of one group with drift by log time."""
    model, rows = next(iter(fit.groups.values())), []
    for name in variables:
        i, j = model.names.index(name), model.names.index(f"{name}:log")
        known = model.active[i] and model.active[j]
        for h in horizons:
            values = [None] * 5
            if known:
                at = np.array([1.0, math.log(h)])
                effect = float(at @ model.coef[[i, j]])
                se = math.sqrt(max(at @ model.var[np.ix_([i, j], [i, j])] @ at, 0.0))
                drift, drift_se = float(model.coef[j]), math.sqrt(max(model.var[j, j], 0.0))
                values = [*[float(np.exp(effect + z * se)) for z in (0.0, -1.96, 1.96)], drift,
                          normal_two_sided(drift / drift_se) if drift_se > 0 else None]
            rows.append((name, float(h), *values, model.n, int(model.events)))
    return fit.design.spark.createDataFrame(
        rows, "variable string, horizon double, hazard_ratio double, conf_low double, conf_high double, "
              "trend double, trend_p double, n bigint, events bigint")
