"""Results that span several stages: the table of main results, how well predicted risks
hold for later operations, and therapy followed beyond discharge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tteflow.operators import curves
from tteflow.operators.cox import CoxFit, fit_cox, risk_by
from tteflow.operators.ranks import quantiles, ranked_values, stacked
from tteflow.operators.windows import split_row_number
from tteflow.plans.curve_jobs import composite_km, incidence_at, mortality_km, readings_until
from tteflow.plans.model_jobs import (
    ADJUSTMENT, CATEGORICAL, composite_subjects, cox_table, fit_composite, fit_finegray, fit_mortality, with_terms)
from tteflow.plans.study import Study
from tteflow.session import configure, write_stage

#: Drug classes of guideline therapy; any two of them make it up.
GUIDELINE_CLASSES = ["ace", "spiro", "betablocker"]
#: A day before all others, at which every subject starts without therapy.
LONG_BEFORE = -1_000_000

MEASURES = ["subjects", "followup_years", "dead_pct", "failed_pct", "mi_pct", "hf_per_100",
            "death_hr", "composite_hr", "mi_hr"]
#: Ten years in days, for curves that count days.
TEN_YEARS = 3652.0


def _study(spark: SparkSession, folder: str) -> Study:
    configure(spark)
    return Study(spark, folder)


# ------------------------------------------------------------------ therapy over time
def therapy_changes(dispensed: DataFrame, subjects: DataFrame, lasting: int = 180) -> DataFrame:
    """Days on which a subject starts or stops having at least two classes at hand.

    ``dispensed`` has ``scrssn``, ``drug_class`` and ``day``; a fill counts from the next day
    on, for ``lasting`` days.  Returns ``scrssn``, ``day``, ``until`` (the last day before the
    next change, null for the last one) and ``now``.  Every row of ``subjects`` begins
    without therapy at ``LONG_BEFORE``.  A subject's window holds two rows per day with a fill.
    """
    fills = dispensed.where(F.col("drug_class").isin(GUIDELINE_CLASSES)).distinct()
    edges = F.array(F.struct((F.col("day") + 1).alias("day"), F.lit(1).alias("change")),
                    F.struct((F.col("day") + lasting + 1).alias("day"), F.lit(-1).alias("change")))
    edges = fills.select("scrssn", "drug_class", F.inline(edges)).unionByName(
        subjects.select("scrssn", F.lit("").alias("drug_class"), F.lit(LONG_BEFORE).alias("day"), F.lit(0).alias("change")))
    per_day = edges.groupBy("scrssn", "day").agg(*[
        F.sum(F.when(F.col("drug_class") == c, F.col("change")).otherwise(0)).alias(c) for c in GUIDELINE_CLASSES])
    days = Window.partitionBy("scrssn").orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    at_hand = sum((F.sum(c).over(so_far) > 0).cast("int") for c in GUIDELINE_CLASSES)
    states = per_day.select("scrssn", "day", (at_hand >= 2).cast("int").alias("now"))
    states = states.withColumn("_before", F.lag("now").over(days))
    changes = states.where(F.col("_before").isNull() | (F.col("_before") != F.col("now")))
    return changes.select("scrssn", "day", (F.lead("day").over(days) - 1).alias("until"), "now")


def follow_therapy(subjects: DataFrame, changes: DataFrame, time: str, event: str) -> DataFrame:
    """Split each subject's follow-up where therapy changes.

    ``time`` counts days.  Adds ``tstart``, ``tstop``, ``ended`` (the event, on the last piece
    only) and ``gdmt_now``.
    """
    pieces = subjects.join(changes, "scrssn").where(F.col("day") - 1 < F.col(time))
    stop = F.least(F.coalesce("until", time), F.col(time))
    return pieces.select(
        *subjects.columns, (F.col("day") - 1).alias("tstart"), stop.alias("tstop"),
        F.when(stop == F.col(time), F.col(event)).otherwise(0).alias("ended"), F.col("now").alias("gdmt_now"))


def cox_therapy_during_followup(spark: SparkSession, folder: str, lasting: int = 180) -> DataFrame:
    """Effect on the composite endpoint of being on guideline therapy at the time.

    Therapy is taken from all fills, each good for ``lasting`` days, not only from those at
    discharge.  Other terms are those of the adjusted composite model; ``n`` counts subjects.
    """
    study = _study(spark, folder)
    df, terms = with_terms(composite_subjects(study), ["cohort"] + ADJUSTMENT)
    subjects = df.select("scrssn", "comp_time", "event", *terms).dropna()
    subjects = write_stage(subjects, "composite_model_subjects")
    # Fills of one day count once, so a record key with very many of them is small before the join.
    fills = study.x.medications.where(F.col("drug_class").isin(GUIDELINE_CLASSES)).select(
        "patientsid", "drug_class", F.to_date("actiondatetime").alias("filled")).dropna().distinct()
    dispensed = fills.join(study.subject_keys(["surgdate"]), "patientsid").select(
        "scrssn", "drug_class", F.datediff("filled", "surgdate").alias("day"))
    pieces = follow_therapy(subjects, therapy_changes(dispensed, subjects, lasting), "comp_time", "event")
    fit = fit_cox(pieces, "tstop", "ended", [*terms, "gdmt_now"], start="tstart")
    return cox_table(fit, spark).withColumn("n", F.lit(subjects.count()).cast("bigint"))


# ------------------------------------------------------------------ risks of later operations
def observed_by_risk(scored: DataFrame, time: str, event: str, horizon: float, parts: int = 5) -> DataFrame:
    """Predicted against observed percent failed by ``horizon``, for equal parts of rising ``risk``.

    ``scored`` has ``scrssn``, which breaks ties, and ``risk``.  The observed share is null for a
    part whose largest time is below the horizon.  Returns ``part`` (from 1), ``n``,
    ``predicted_pct``, ``observed_pct``, ``conf_low`` and ``conf_high``.
    """
    ranked = split_row_number(scored, [], ["risk", "scrssn"], "_rank")
    m = F.lit(scored.count())
    ranked = write_stage(ranked.withColumn(
        "part", (1 + F.floor(parts * (F.col("_rank") - 1) / m)).cast("int")), "ranked_risks")
    predicted = ranked.groupBy("part").agg(F.count(F.lit(1)).alias("n"), (100 * F.avg("risk")).alias("predicted_pct"))
    curve = curves.kaplan_meier(ranked, time, event, group="part", pooled=None, group_name="part")
    observed = curves.curve_at_times(curve, [horizon], group="part").select(
        F.col("part").cast("int").alias("part"), *[
            (100 * (1 - F.col(source))).alias(name) for name, source in
            (("observed_pct", "estimate"), ("conf_low", "conf_high"), ("conf_high", "conf_low"))])
    return predicted.join(observed, "part", "left")


def composite_risk_validation(spark: SparkSession, folder: str, cut: str = "2012-01-01") -> DataFrame:
    """Whether risks learned from operations before ``cut`` hold for later ones.

    Five-year composite risk, predicted and observed, by fifth of predicted risk.
    """
    df, terms = with_terms(composite_subjects(_study(spark, folder)), ["cohort"] + ADJUSTMENT)
    rows = df.select("scrssn", "surgdate", "comp_years", "event", *terms).dropna()
    rows = write_stage(rows, "composite_model_rows")
    earlier = F.col("surgdate") < F.lit(cut).cast("date")
    fit = fit_cox(rows.where(earlier), "comp_years", "event", terms)
    later = rows.where(~earlier).select("scrssn", "comp_years", "event", risk_by(fit, 5.0).alias("risk"))
    return observed_by_risk(later, "comp_years", "event", 5.0).withColumnRenamed("part", "fifth")


# ------------------------------------------------------------------ main results
def _ratios(fit: CoxFit, spark: SparkSession, measure: str, robust: bool = False) -> DataFrame:
    """Hazard ratios of the phenotypes; the reference has ratio 1."""
    reference, _ = CATEGORICAL["cohort"]
    table = fit.table(spark, robust=robust).where(F.col("term").startswith("cohort"))
    table = table.select(F.expr("substring(term, 7)").alias("cohort"), F.col("exp_coef").alias("value"), "conf_low", "conf_high")
    one = spark.createDataFrame([(reference, 1.0, None, None)], "cohort string, value double, conf_low double, conf_high double")
    return table.union(one).withColumn("measure", F.lit(measure))


def _failed(curve: DataFrame, measure: str) -> DataFrame:
    at = curves.curve_at_times(curve, [10.0])
    return at.select("cohort", *[(100 * (1 - F.col(source))).alias(name) for name, source in (
        ("value", "estimate"), ("conf_low", "conf_high"), ("conf_high", "conf_low"))], F.lit(measure).alias("measure"))


def study_results_table(spark: SparkSession, folder: str) -> DataFrame:
    """The study from raw extracts to its main results, per phenotype.

    Subjects, median follow-up, percent dead, failed and readmitted for infarction at ten years,
    heart-failure admissions per 100 subjects, and hazard ratios against normal.  The stage
    tables and the results are written on the way.
    """
    study = _study(spark, folder)
    study.write_stages("cohort_full", "linked_admissions", "endpoints_full")
    subjects, intervals = study.subjects_full(), study.recurrent_intervals()
    followup = quantiles(ranked_values(stacked(subjects, {"fupyears": F.col("fupyears")}, ["cohort"]), ["cohort"]), ["cohort"], [0.5])
    last = intervals.groupBy("cohort").agg(F.max("tstop").alias("_tmax"))
    admissions = readings_until(
        curves.mean_cumulative(intervals, "cohort"), last, [TEN_YEARS], ["mcf_per_100"], {"mcf_per_100": 0.0})
    incidence = incidence_at(study, [10.0])
    found = [
        subjects.groupBy("cohort").agg(F.count(F.lit(1)).cast("double").alias("value")).withColumn("measure", F.lit("subjects")),
        followup.select("cohort", F.col("q")[0].alias("value"), F.lit("followup_years").alias("measure")),
        _failed(mortality_km(study), "dead_pct"),
        _failed(composite_km(study), "failed_pct"),
        incidence.select("cohort", *[(100 * F.col(source)).alias(name) for name, source in (
            ("value", "cif"), ("conf_low", "conf_low"), ("conf_high", "conf_high"))], F.lit("mi_pct").alias("measure")),
        admissions.select("cohort", F.col("mcf_per_100").alias("value"), F.lit("hf_per_100").alias("measure")),
        _ratios(fit_mortality(study), spark, "death_hr"),
        _ratios(fit_composite(study), spark, "composite_hr"),
        _ratios(fit_finegray(study), spark, "mi_hr", robust=True),
    ]
    return write_stage(results_grid(spark, found), "study_results")


def results_grid(spark: SparkSession, found: Sequence[DataFrame]) -> DataFrame:
    """One row per measure and phenotype from partial tables; what is missing is null, or 0 subjects."""
    values = found[0]
    for table in found[1:]:
        values = values.unionByName(table, allowMissingColumns=True)
    reference, others = CATEGORICAL["cohort"]
    grid = spark.createDataFrame([(m, c) for m in MEASURES for c in (reference, *others)], "measure string, cohort string")
    none = F.when(F.col("measure") == "subjects", 0.0)
    return grid.join(values, ["measure", "cohort"], "left").select(
        "measure", "cohort", F.coalesce("value", none).alias("value"), "conf_low", "conf_high")
