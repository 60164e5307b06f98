"""Stage tables of the study as jobs: cohort, subjects, linkage, endpoints, intervals.

Each public function takes ``(spark, folder)``.  Jobs that hand a stage
table to later steps write it as Parquet under the session's checkpoint
folder and return the table read back, so downstream work starts from the
written copy rather than recomputing the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tteflow.functions import clinical as C
from tteflow.operators.windows import ordinal_columns
from tteflow.plans.study import Study
from tteflow.session import configure, write_stage
from tteflow.sources.extracts import Extracts, first_stored_rows

# Number of heart-failure admissions spread into columns of the wide table.
WIDE_EVENTS = 17


def _study(spark: SparkSession, folder: str) -> Study:
    configure(spark)
    return Study(spark, folder)


def build_surgical_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible bypass operations with phenotype and follow-up; writes cohort and attrition."""
    study = _study(spark, folder)
    write_stage(study.attrition(), "cohort_attrition")
    return write_stage(study.cohort(), "surgical_cohort")


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Operations and subjects left after each eligibility step, in order."""
    return _study(spark, folder).attrition()


def build_subject_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per subject at the first eligible operation with baseline covariates.

    The study writes its subject table once; this returns its columns.
    """
    return _study(spark, folder).subjects()


def link_admissions(spark: SparkSession, folder: str, closed: bool = False) -> DataFrame:
    """Admissions of cohort subjects strictly inside follow-up (``closed`` keeps the last day)."""
    return write_stage(_study(spark, folder).linked_admissions(closed), "linked_admissions")


def composite_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Heart-failure admission or death per subject, with time in days and years."""
    return write_stage(_study(spark, folder).composite(), "composite_endpoint")


def competing_mi_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Infarction admission first, death competing, else censored."""
    return write_stage(_study(spark, folder).competing(), "competing_mi_endpoint")


def medication_exposure_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Drug classes dispensed between surgery and discharge, plus guideline therapy."""
    return write_stage(_study(spark, folder).medication_flags(), "medication_flags")


def recurrent_hf_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Counting-process intervals of heart-failure admissions after removing transfers.

    The study writes the interval table once; this returns it.
    """
    return _study(spark, folder).recurrent_intervals()


def admission_diagnosis_class(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct stay labelled heart failure or infarction by principal diagnosis."""
    return _study(spark, folder).admission_classes()


def registry_code_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Procedure and diagnosis code-set flags for each registry operation."""
    configure(spark)
    reg = Extracts(spark, folder).registry
    return reg.select(
        "record_id",
        C.cabg_flag().alias("cabg"), C.valve_flag().alias("valve"),
        C.nstemi_flag().alias("nstemi"), C.stemi_flag().alias("stemi"),
        C.history_flag(C.PRIOR_STROKE_ICD).alias("priorstroke"),
        C.history_flag(C.PRIOR_PCI_ICD).alias("priorpci"),
        C.history_flag(C.AFIB_ICD).alias("afib"),
    )


def hf_admissions_without_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's heart-failure admissions in order, transfers marked ``kept = 0``."""
    return _study(spark, folder).hf_admission_sequence()


def hf_history_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Heart-failure history with one row per subject, the one stored first."""
    return first_stored_rows(configure(spark), folder, "hf_history", "scrssn")


def days_alive_out_of_hospital(spark: SparkSession, folder: str, horizon: int = 365) -> DataFrame:
    """Days each subject spends alive and out of hospital in the first year after surgery."""
    study = _study(spark, folder)
    subjects = study.subjects_full().where(F.col("fupdays") >= 0)
    keys = study.subject_keys(["surgdate"])
    stays = study.x.admissions.select("patientsid", "admitdatetime", "dischargedatetime").join(keys, "patientsid")
    stays = stays.select("scrssn", F.datediff(F.to_date("admitdatetime"), "surgdate").alias("first"),
                         F.datediff(F.to_date("dischargedatetime"), "surgdate").alias("last"))
    stays = stays.union(subjects.select("scrssn", F.lit(0), F.datediff("disd", "surgdate")))
    return home_days(subjects, stays, horizon)


def home_days(subjects: DataFrame, stays: DataFrame, horizon: int) -> DataFrame:
    """Days 1 to ``horizon`` of each subject's follow-up, less those on which it is in hospital.

    ``stays`` has ``scrssn`` and the ``first`` and ``last`` day of a stay, both included.  A stay
    without an end, or with one before its start, takes its first day only.  A day in
    several stays counts once.
    """
    rows = subjects.select("scrssn", "cohort", F.least(F.lit(horizon), "fupdays").cast("int").alias("observed_days"),
                           (F.coalesce(F.col("died") == 1, F.lit(False)) | (F.col("fupdays") >= horizon)).cast("int").alias("complete"))
    last = F.greatest(F.coalesce("last", "first"), "first")
    inside = stays.where("first is not null").join(rows.select("scrssn", "observed_days"), "scrssn").select(
        "scrssn", F.greatest("first", F.lit(1)).alias("first"), F.least(last, "observed_days").alias("last"))
    # One stay per first day is left, so a subject has no more rows than days.
    inside = inside.where("last >= first").groupBy("scrssn", "first").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("scrssn").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("last").over(earlier), F.lit(0))
    new_days = F.greatest(F.col("last") - F.greatest(reached, F.col("first") - 1), F.lit(0))
    spent = inside.select("scrssn", new_days.alias("days")).groupBy("scrssn").agg(F.sum("days").cast("int").alias("hospital_days"))
    out = rows.join(spent, "scrssn", "left").fillna(0, ["hospital_days"])
    return out.select("scrssn", "cohort", "observed_days", "hospital_days",
                      (F.col("observed_days") - F.col("hospital_days")).alias("home_days"), "complete")


def hf_events_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per admitted subject: admission count and days of the first 17 admissions."""
    seq = _study(spark, folder).hf_admission_sequence()
    return ordinal_columns(seq, "scrssn", "ordinal", "days", WIDE_EVENTS, "event_", "n_events")


def check_intervals(df: DataFrame, id_col: str = "scrssn", start: str = "tstart", stop: str = "tstop",
                    event: str = "chf") -> DataFrame:
    """Rows of a counting-process table that break its rules, one row per reason.

    Reasons: ``null_time``, ``empty`` (start not before stop), ``overlap`` and
    ``gap`` against the previous row of the subject, ``late_start`` (first row
    not at 0) and ``bad_event`` (event not 0 or 1).
    """
    w = Window.partitionBy(id_col).orderBy(F.col(start).asc_nulls_first(), F.col(stop).asc_nulls_first())
    prev_stop = F.lag(stop).over(w)
    first = F.row_number().over(w) == 1
    rows = df.select(id_col, start, stop, event, prev_stop.alias("_prev"), first.alias("_first"))
    reasons = F.array(
        F.when(F.col(start).isNull() | F.col(stop).isNull(), F.lit("null_time")),
        F.when(F.col(start) >= F.col(stop), F.lit("empty")),
        F.when(~F.col("_first") & (F.col(start) < F.col("_prev")), F.lit("overlap")),
        F.when(~F.col("_first") & (F.col(start) > F.col("_prev")), F.lit("gap")),
        F.when(F.col("_first") & (F.col(start) != 0), F.lit("late_start")),
        F.when(F.col(event).isNull() | ~F.col(event).isin(0, 1), F.lit("bad_event")),
    )
    out = rows.select(id_col, start, stop, F.explode(F.array_compact(reasons)).alias("reason"))
    return out


def interval_table_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the recurrent-event interval table that break counting-process rules."""
    ivals = _study(spark, folder).recurrent_intervals()
    return check_intervals(ivals).select(
        "scrssn", F.col("tstart").cast("int"), F.col("tstop").cast("int"), "reason"
    )
