"""Descriptive reports of the study: baseline table, group tests, profiles.

Each public function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tteflow.functions.columns import clamp_high
from tteflow.operators import compare, describe
from tteflow.operators.ranks import quantiles, ranked_values
from tteflow.plans.study import Study
from tteflow.session import configure, scratch_path, write_stage
from tteflow.sources.csv_io import write_csv
from tteflow.sources.extracts import Extracts

# Baseline table rows: categorical, median [IQR] and mean (SD) variables.
BASELINE_CATEGORICAL = ["cohortname", "diabetes", "mitreg", "priorhs", "priority", "priormi", "sex",
                        "cohort", "grafts", "priorstroke", "prior_mi", "priorpci", "obese", "anemia",
                        "race_mod", "ckd", "smoking", "afib"]
BASELINE_MEDIAN = ["age", "bmi", "cr", "alb", "hgb", "lvedp"]
BASELINE_MEAN = ["hgba1c", "sbil", "gfr_cg", "nyha"]
# Creatinine above this value is lowered to it.
HIGHEST_CREATININE = 5.0
MEDICATION_ROWS = ["spiro", "ace", "betablocker", "antilipid", "antiplatelet", "gdmt"]
PROFILE_COLUMNS = ["age", "bmi", "gfr_cg", "fupyears"]
HF_PHENOTYPES = ["hfpef", "hfmef", "hfref"]
ENDPOINT_YEAR = 365.24

BASELINE_COLUMNS = ["variable", "level", "cohort", "n", "pct", "mean", "sd", "median", "q1", "q3", "p"]


def _study(spark: SparkSession, folder: str) -> Study:
    configure(spark)
    return Study(spark, folder)



def grouped_value_counts(df: DataFrame, text: Sequence[str], numeric: Sequence[str],
                         group: str) -> DataFrame:
    """Rows per ``(variable, group, value)`` for many columns in one scan.

    Each row is unpivoted into one entry per variable (``level`` as text for
    ``text`` columns, ``value`` as a number for ``numeric`` ones) and counted;
    Spark combines map-side, so the shuffle carries at most one row per
    distinct value and group per task.  Nulls are counted as a value.  The
    variable ``n`` counts every row, giving group sizes from the same pass.
    """
    parts = [F.struct(F.lit("n").alias("variable"), F.lit(None).cast("string").alias("level"),
                      F.lit(None).cast("double").alias("value"))]
    parts += [F.struct(F.lit(n).alias("variable"), F.col(n).cast("string").alias("level"),
                       F.lit(None).cast("double").alias("value")) for n in text]
    parts += [F.struct(F.lit(n).alias("variable"), F.lit(None).cast("string").alias("level"),
                       F.col(n).cast("double").alias("value")) for n in numeric]
    rows = df.select(F.col(group).alias("group"), F.explode(F.array(*parts)).alias("_v"))
    return rows.groupBy("_v.variable", "group", "_v.level", "_v.value").agg(
        F.count(F.lit(1)).alias("n")
    )


def _weighted_moments(counts: DataFrame) -> DataFrame:
    """Per (variable, group): n, mean and sample SD of ``value`` weighted by ``n``.

    The SD sums squared deviations from the group mean (two passes over the
    small count table) rather than raw squares, which keeps precision.
    """
    m = counts.groupBy("variable", "group").agg(
        F.sum("n").alias("_n"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean")
    )
    dev = counts.join(m, ["variable", "group"]).groupBy("variable", "group").agg(
        F.first("_n").alias("n"), F.first("mean").alias("mean"),
        F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), 2)).alias("_ss"),
    )
    return dev.select("variable", "group", "n", "mean",
                      F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1))).alias("sd"))


def baseline_table(subjects: DataFrame, strata: str = "cohort") -> DataFrame:
    """Baseline characteristics by stratum with a group-difference p-value per variable.

    The subject table is scanned once and reduced to value counts, which are
    written to the checkpoint folder; percentages, quantiles, means and the
    chi-square, Kruskal-Wallis and ANOVA tests all read that small table.
    """
    subjects = subjects.where(F.col(strata).isNotNull()).withColumn("cr", clamp_high("cr", HIGHEST_CREATININE))
    counts = grouped_value_counts(subjects, BASELINE_CATEGORICAL, BASELINE_MEDIAN + BASELINE_MEAN, strata)
    counts = write_stage(counts, "baseline_value_counts")
    cells = counts.where(F.col("variable").isin(*BASELINE_CATEGORICAL) & F.col("level").isNotNull())
    cells = cells.select("variable", "level", "group", "n")
    # Levels and variables have a row in every stratum, those without subjects too.
    strata_seen = counts.where(F.col("variable") == "n").agg(F.collect_set("group").alias("_groups"), F.lit(1).alias("_one"))

    def in_all_strata(names: DataFrame) -> DataFrame:
        spread = names.distinct().withColumn("_one", F.lit(1)).join(strata_seen, "_one")
        return spread.select(*names.columns, F.explode("_groups").alias("group"))

    shown = in_all_strata(cells.select("variable", "level")).join(cells, ["variable", "level", "group"], "left").fillna(0, ["n"])
    denom = cells.groupBy("variable", "group").agg(F.sum("n").alias("_den"))
    chi = compare.chi_square(cells, row="level", col="group")
    cat_rows = shown.join(denom, ["variable", "group"], "left").join(chi.select("variable", "p"), "variable", "left").select(
        "variable", "level", F.col("group").alias("cohort"), F.col("n").cast("bigint").alias("n"),
        (F.col("n") * 100.0 / F.col("_den")).alias("pct"),
        *[F.lit(None).cast("double").alias(c) for c in ["mean", "sd", "median", "q1", "q3"]], "p",
    )
    med = counts.where(F.col("variable").isin(*BASELINE_MEDIAN) & F.col("value").isNotNull())
    med = med.select("variable", "group", "value", "n")
    med_stats = quantiles(ranked_values(med, ["variable", "group"], count="n"), ["variable", "group"], [0.25, 0.5, 0.75])
    med_stats = in_all_strata(counts.where(F.col("variable").isin(*BASELINE_MEDIAN)).select("variable")).join(
        med_stats.withColumnRenamed("q", "_q"), ["variable", "group"], "left").fillna(0, ["n"])
    kw = compare.kruskal_wallis(med, count="n")
    med_rows = med_stats.join(kw.select("variable", "p"), "variable", "left").select(
        "variable", F.lit(None).cast("string").alias("level"), F.col("group").alias("cohort"),
        F.col("n").cast("bigint").alias("n"), F.lit(None).cast("double").alias("pct"),
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("sd"),
        F.col("_q")[1].alias("median"), F.col("_q")[0].alias("q1"), F.col("_q")[2].alias("q3"), "p",
    )
    mean = counts.where(F.col("variable").isin(*BASELINE_MEAN) & F.col("value").isNotNull())
    mean_stats = _weighted_moments(mean.select("variable", "group", "value", "n"))
    av = compare.one_way_anova(mean_stats, summarised=True)
    mean_stats = in_all_strata(counts.where(F.col("variable").isin(*BASELINE_MEAN)).select("variable")).join(
        mean_stats, ["variable", "group"], "left").fillna(0, ["n"])
    mean_rows = mean_stats.join(av.select("variable", "p"), "variable", "left").select(
        "variable", F.lit(None).cast("string").alias("level"), F.col("group").alias("cohort"),
        F.col("n").cast("bigint").alias("n"), F.lit(None).cast("double").alias("pct"), "mean", "sd",
        *[F.lit(None).cast("double").alias(c) for c in ["median", "q1", "q3"]], "p",
    )
    size_rows = counts.where(F.col("variable") == "n").select(
        F.lit("n").alias("variable"), F.lit(None).cast("string").alias("level"),
        F.col("group").alias("cohort"), F.col("n").cast("bigint").alias("n"),
        *[F.lit(None).cast("double").alias(c) for c in ["pct", "mean", "sd", "median", "q1", "q3", "p"]],
    )
    return cat_rows.unionByName(med_rows).unionByName(mean_rows).unionByName(size_rows).select(*BASELINE_COLUMNS)


def baseline_characteristics_table(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline table by phenotype; also written as a labelled CSV file."""
    subj = _study(spark, folder).subjects_full()
    # Computed once into a stage table; the CSV and the result read it.
    out = write_stage(baseline_table(subj), "baseline_characteristics_table")
    path = scratch_path(spark, "baseline_characteristics_table_csv")
    write_csv(out.orderBy("variable", "level", "cohort"), path)
    return out


def medication_table(flags: DataFrame) -> DataFrame:
    """Use of each drug flag by phenotype with Pearson chi-square over (value x phenotype).

    One scan reduces the flags to counts per (drug, phenotype, value), written
    once; the table and the tests read those counts.
    """
    counts = grouped_value_counts(flags, [], MEDICATION_ROWS, "cohort").where(F.col("variable") != "n")
    counts = write_stage(counts, "medication_value_counts")
    cells = counts.where(F.col("value").isNotNull()).select(
        "variable", F.col("value").alias("level"), "group", "n"
    )
    chi = compare.chi_square(cells, row="level", col="group")
    per = counts.groupBy("variable", "group").agg(
        F.sum("n").cast("bigint").alias("n_total"),
        F.sum(F.when(F.col("value") == 1, F.col("n")).otherwise(0)).cast("bigint").alias("n"),
    )
    return per.join(chi, "variable", "left").select(
        "variable", F.col("group").alias("cohort"), "n_total", "n",
        (F.col("n") * 100.0 / F.col("n_total")).alias("pct"), "chisq", "p",
    )


def medication_table_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Discharge medication use by phenotype with chi-square tests."""
    flags = _study(spark, folder).medication_flags()
    return medication_table(flags)


def _admitted(study: Study) -> DataFrame:
    ep = study.endpoints_full().where(F.col("hf_readmit") == 1)
    return ep.withColumn("y", F.col("readmit_time") / ENDPOINT_YEAR)


def rank_sum_time_to_hf(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-sum test of years to first HF admission: each HF phenotype against normal."""
    adm = _admitted(_study(spark, folder)).select("cohort", "y")
    # each normal subject joins all three comparisons; phenotype subjects join their own
    pair = F.when(F.col("cohort") == "normal", F.array(*[F.lit(c) for c in HF_PHENOTYPES])).when(
        F.col("cohort").isin(*HF_PHENOTYPES), F.array(F.col("cohort"))
    )
    rows = adm.select("y", "cohort", F.explode(pair).alias("pair"))
    rows = rows.withColumn("first", (F.col("cohort") != "normal").cast("int"))
    out = compare.rank_sum(rows, "pair", "y", "first")
    return out.select(F.col("pair").alias("cohort"), "n1", "n2", "w", "z", "p")


def time_to_hf_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of years to first heart-failure admission per phenotype, admitted subjects only."""
    adm = _admitted(_study(spark, folder))
    out = describe.grouped_summary(adm, F.col("y"), "cohort")
    return out.select("cohort", "min", "q1", "median", "q3", "max", "mean", "sd",
                      F.col("n").cast("bigint").alias("n"), F.col("missing").cast("bigint").alias("missing"))


def missingness_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts and percentages for every column of the subject table."""
    out = describe.missingness(_study(spark, folder).subjects())
    return out.orderBy(F.col("n_miss").desc(), "variable")


def column_profile(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Profile of numeric subject-table columns (default age, bmi, gfr_cg, fupyears)."""
    subj = _study(spark, folder).subjects()
    return describe.column_profile(subj, columns or PROFILE_COLUMNS)


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of each int or double registry column except the row key."""
    configure(spark)
    reg = Extracts(spark, folder).registry
    cols = [c for c, t in reg.dtypes if t in ("int", "double") and c != "record_id"]
    return describe.numeric_summary(reg, cols)


def date_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Range, quartiles and mean of the study's date columns."""
    configure(spark)
    x = Extracts(spark, folder)
    parts = {
        "surgery_registry.surgdate": F.col("surgdate"),
        "surgery_registry.disd": F.col("disd"),
        "vital_status.act_last_dt": F.to_date("act_last_dt"),
        "admissions.admitdatetime": F.to_date("admitdatetime"),
    }
    frames = {
        "surgery_registry.surgdate": x.registry,
        "surgery_registry.disd": x.registry,
        "vital_status.act_last_dt": x.vital,
        "admissions.admitdatetime": x.admissions,
    }
    return describe.date_summary(parts, frames)


def value_counts(spark: SparkSession, folder: str, table: str = "surgery_registry",
                 column: str = "race") -> DataFrame:
    """Rows per distinct value of a column (default: registry race codes)."""
    configure(spark)
    return describe.value_counts(Extracts(spark, folder)[table], column)


def contingency_counts(spark: SparkSession, folder: str, a: str = "lvef", b: str = "cohort") -> DataFrame:
    """Cross-tabulated counts of two cohort columns, zero cells shown, nulls excluded."""
    return describe.contingency(_study(spark, folder).cohort(), a, b)


def distinct_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct subjects or record keys in each input and stage table."""
    study = _study(spark, folder)
    x = study.x
    tables = [
        ("surgery_registry", "scrssn", x.registry), ("hf_history", "scrssn", x.history),
        ("vital_status", "scrssn", x.vital), ("id_crosswalk", "scrssn", x.crosswalk),
        ("admissions", "patientsid", x.admissions), ("medication_actions", "patientsid", x.medications),
        ("build_surgical_cohort", "scrssn", study.cohort()),
        ("build_subject_table", "scrssn", study.subjects()),
    ]
    out = None
    for name, key, df in tables:
        part = describe.distinct_keys(df.select(key), key).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "rows", "distinct"
        )
        out = part if out is None else out.unionByName(part)
    return out


def crosswalk_linkage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How record keys of admissions and pharmacy rows resolve to study subjects."""
    study = _study(spark, folder)
    x = study.x
    cw = x.crosswalk.select("patientsid", "scrssn")
    resolved = cw.where(F.col("scrssn").isNotNull())
    cohort = study.subjects().select("scrssn", F.lit(1).alias("_in"))
    keyed = resolved.join(cohort, "scrssn", "left")

    def source(name: str, df: DataFrame) -> DataFrame:
        j = df.select("patientsid").join(keyed, "patientsid", "left")
        return j.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.countDistinct("patientsid").cast("bigint").alias("keys"),
            F.sum(F.col("scrssn").isNull().cast("long")).cast("bigint").alias("unresolved_rows"),
            F.countDistinct("scrssn").cast("bigint").alias("subjects"),
            F.sum(F.coalesce(F.col("_in"), F.lit(0))).cast("bigint").alias("cohort_rows"),
        ).select(F.lit(name).alias("source"), "*", F.lit(None).cast("bigint").alias("multi_key_subjects"))


    multi = resolved.groupBy("scrssn").agg(F.count(F.lit(1)).alias("_k"))
    cw_out = cw.join(cohort, "scrssn", "left").join(multi, "scrssn", "left").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct("patientsid").cast("bigint").alias("keys"),
        F.sum(F.col("scrssn").isNull().cast("long")).cast("bigint").alias("unresolved_rows"),
        F.countDistinct("scrssn").cast("bigint").alias("subjects"),
        F.sum(F.coalesce(F.col("_in"), F.lit(0))).cast("bigint").alias("cohort_rows"),
        F.countDistinct(F.when(F.col("_k") > 1, F.col("scrssn"))).cast("bigint").alias("multi_key_subjects"),
    ).select(F.lit("id_crosswalk").alias("source"), "*")
    out = cw_out.unionByName(source("admissions", x.admissions)).unionByName(
        source("medication_actions", x.medications)
    )
    return out.select("source", "rows", "keys", "unresolved_rows", "subjects", "cohort_rows",
                      "multi_key_subjects")
