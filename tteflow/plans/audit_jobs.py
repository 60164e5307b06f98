"""Checks of the raw extracts for rows that contradict each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tteflow.session import configure, scratch_path
from tteflow.sources.extracts import Extracts

# Rule and the extract whose rows it checks.
RULES = {
    "discharge_before_surgery": "surgery_registry",
    "contact_before_surgery": "vital_status",
    "history_disagrees": "hf_history",
    "stay_ends_before_start": "admissions",
    "stay_after_death": "admissions",
    "fill_after_death": "medication_actions",
}


def _checked(rule: str, rows: DataFrame, key: str, known: Column, failed: Column) -> DataFrame:
    """Rows that ``rule`` can judge: their key, subject and whether they break it."""
    return rows.where(known).select(
        F.lit(rule).alias("rule"), F.col(key).cast("string").alias("row_key"), "scrssn", failed.alias("failed"))


def checked_rows(x: Extracts) -> DataFrame:
    """Every row that a rule can judge, once per rule: ``rule``, ``row_key``, ``scrssn``, ``failed``.

    Stays and fills reach their subject through the crosswalk; repeated copies
    of one count once.
    """
    first = x.registry.groupBy("scrssn").agg(F.min("surgdate").alias("first_surgery"))
    contact = x.vital.join(first, "scrssn")
    known_history = x.history.where(F.col("hxchf").isNotNull())
    answers = known_history.groupBy("scrssn").agg((F.min("hxchf") != F.max("hxchf")).alias("differ"))
    subjects = x.crosswalk.select("patientsid", "scrssn")
    dead = x.vital.where(F.col("living_ind") != 1).select("scrssn", F.to_date("act_last_dt").alias("died_on"))
    dead = subjects.join(dead.where(F.col("died_on").isNotNull()), "scrssn")
    stays = x.admissions.select("inpatientsid", "patientsid", "admitdatetime", "dischargedatetime")
    fills = x.medications.select("action_id", "patientsid", "actiondatetime")

    def both(a: str, b: str) -> Column:
        return F.col(a).isNotNull() & F.col(b).isNotNull()

    parts = [
        _checked("discharge_before_surgery", x.registry, "record_id", both("disd", "surgdate"),
                 F.col("disd") < F.col("surgdate")),
        _checked("contact_before_surgery", contact, "scrssn", both("act_last_dt", "first_surgery"),
                 F.to_date("act_last_dt") < F.col("first_surgery")),
        _checked("history_disagrees", known_history.join(answers, "scrssn"), "history_id", F.lit(True),
                 F.col("differ")),
        _checked("stay_ends_before_start",
                 stays.dropDuplicates(["inpatientsid"]).join(subjects, "patientsid", "left"), "inpatientsid",
                 both("admitdatetime", "dischargedatetime"), F.col("dischargedatetime") < F.col("admitdatetime")),
        _checked("stay_after_death", stays.join(dead, "patientsid").dropDuplicates(["inpatientsid"]),
                 "inpatientsid", F.col("admitdatetime").isNotNull(), F.to_date("admitdatetime") > F.col("died_on")),
        _checked("fill_after_death", fills.join(dead, "patientsid").dropDuplicates(["action_id"]),
                 "action_id", F.col("actiondatetime").isNotNull(), F.to_date("actiondatetime") > F.col("died_on")),
    ]
    return reduce(DataFrame.union, parts)


def quarantine(x: Extracts, failed: DataFrame, path: str) -> None:
    """Write every failing row, as JSON beside its rule, under ``path``, one folder per rule."""
    keys = {"surgery_registry": "record_id", "vital_status": "scrssn", "hf_history": "history_id",
            "admissions": "inpatientsid", "medication_actions": "action_id"}
    parts = []
    for table, key in keys.items():
        rules = [rule for rule, source in RULES.items() if source == table]
        wanted = failed.where(F.col("rule").isin(rules)).withColumnRenamed("scrssn", "subject")
        rows = x[table].withColumn("row_key", F.col(key).cast("string")).join(wanted, "row_key")
        parts.append(rows.dropDuplicates(["rule", "row_key"]).select(
            "rule", "row_key", "subject", F.to_json(F.struct(*x[table].columns)).alias("row")))
    reduce(DataFrame.union, parts).write.partitionBy("rule").parquet(path)


def audit_study_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows checked and failed per rule; writes the failing rows to a quarantine table.

    The table goes to the checkpoint folder; the extracts stay as they are.
    """
    configure(spark)
    x = Extracts(spark, folder)
    work = scratch_path(spark, "audit_study_extracts")
    checked = checked_rows(x)
    checked.where("failed").drop("failed").write.parquet(f"{work}/failed")
    failed = spark.read.parquet(f"{work}/failed")
    quarantine(x, failed, f"{work}/quarantine")
    rules = spark.createDataFrame(list(RULES.items()), "rule string, table_name string")
    totals = checked.groupBy("rule").agg(F.count(F.lit(1)).alias("rows_checked"))
    breaks = failed.groupBy("rule").agg(
        F.count(F.lit(1)).alias("rows_failed"), F.countDistinct("scrssn").alias("subjects_failed"))
    return rules.join(totals, "rule", "left").join(breaks, "rule", "left").fillna(0).select(
        "rule", "table_name", "rows_checked", "rows_failed", "subjects_failed")
