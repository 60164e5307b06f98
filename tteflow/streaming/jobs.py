"""Incremental study jobs on Structured Streaming.

* ``first_hf_admission_stream``: admissions arrive as a stream; each subject's
  earliest heart-failure admission inside follow-up is kept in streaming
  state (``min`` per subject) and upserted into a subject-keyed table.
* ``medication_exposure_stream``: pharmacy actions arrive in load order, late
  ones included; per subject and drug class a dispensing inside the
  discharge window sets a flag.  There is no watermark, so no arrival is too
  late, and repeated deliveries cannot change a flag.
* ``admissions_incremental_merge``: monthly admission batches merged into the
  linked-admissions table by stay key.

Streams join the static stage tables (stream-static joins), keep their state
and progress in a checkpoint folder under ``spark.checkpoint.dir``, and can
be stopped and restarted: the checkpoint resumes the source offsets and the
aggregation state, and each micro-batch's upsert is idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tteflow.functions.clinical import DRUG_CLASSES
from tteflow.operators.linkage import classify_by_codes, within
from tteflow.plans.study import LINKED_COLUMNS, Study
from tteflow.session import configure, scratch_path
from tteflow.sources.extracts import conform, extract_path
from tteflow.sources.schemas import ADMISSIONS, MEDICATION_ACTIONS
from tteflow.streaming.keyed_table import KeyedTable


def _raw_schema(spark: SparkSession, path: str):
    return spark.read.parquet(path).schema


def stream_extract(spark: SparkSession, path: str, schema, files_per_batch: int = 100) -> DataFrame:
    """A file stream of one extract with its declared types.

    ``path`` is a folder of Parquet files arriving over time, or one file;
    a file is watched through its folder with a name filter.
    """
    reader = spark.readStream.schema(_raw_schema(spark, path)).option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and not os.path.isdir(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return conform(reader.parquet(path), schema)


def hf_admission_days(study: Study, admissions: DataFrame) -> DataFrame:
    """Heart-failure stays of cohort subjects inside the open follow-up window, with days."""
    keys = study.subject_keys(["surgdate", "act_last_dt"])
    adm = admissions.select(
        "inpatientsid", "patientsid", "admitdatetime",
        "principaldiagnosisicd9sid", "principaldiagnosisicd10sid",
    ).join(keys, "patientsid")
    adate = F.to_date("admitdatetime")
    adm = adm.where(within(adate, F.col("surgdate"), F.to_date("act_last_dt")))
    adm = adm.withColumn("days", F.datediff(adate, F.col("surgdate")))
    adm = classify_by_codes(
        adm, study.x.dx_codes,
        {"ICD9": "principaldiagnosisicd9sid", "ICD10": "principaldiagnosisicd10sid"},
    )
    return adm.where(F.col("is_hf") == 1).select("scrssn", "days")


def run_first_hf_stream(study: Study, source: DataFrame, table: KeyedTable, checkpoint: str):
    """Run the first-admission stream until the source is drained."""
    firsts = hf_admission_days(study, source).groupBy("scrssn").agg(F.min("days").alias("readmit_time"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    query = (
        firsts.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query


def first_hf_result(study: Study, table: KeyedTable) -> DataFrame:
    subj = study.subjects_full().select("scrssn")
    state = table.read()
    if state is None:
        out = subj.withColumn("readmit_time", F.lit(None).cast("int"))
    else:
        out = subj.join(state, "scrssn", "left")
    return out.select(
        "scrssn", F.col("readmit_time").cast("int").alias("readmit_time"),
        F.col("readmit_time").isNotNull().cast("int").alias("hf_readmit"),
    )


def first_hf_admission_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Each subject's first HF admission after surgery, kept current from an admission stream.

    ``work`` is the shared folder of the table and its progress: a later call with
    the same one reads only new files.  Without it the stream starts afresh.
    """
    configure(spark)
    study = Study(spark, folder)
    work = work or scratch_path(spark, "first_hf_admission_stream")
    table = KeyedTable(spark, os.path.join(work, "table"), ["scrssn"])
    source = stream_extract(spark, extract_path(folder, "admissions"), ADMISSIONS)
    run_first_hf_stream(study, source, table, os.path.join(work, "checkpoint"))
    return first_hf_result(study, table)


def exposure_hits(study: Study, actions: DataFrame) -> DataFrame:
    """(subject, drug class) pairs with a dispensing in (surgery, discharge]."""
    keys = study.subject_keys(["surgdate", "disd"])
    acts = actions.select("patientsid", "drug_class", F.to_date("actiondatetime").alias("_d"))
    hits = acts.join(keys, "patientsid").where(
        within(F.col("_d"), F.col("surgdate"), F.col("disd"), closed_end=True)
    )
    return hits.select("scrssn", "drug_class")


def run_exposure_stream(study: Study, source: DataFrame, table: KeyedTable, checkpoint: str):
    flags = exposure_hits(study, source).groupBy("scrssn", "drug_class").agg(
        F.lit(1).alias("flag"), F.count(F.lit(1)).alias("_n")
    ).drop("_n")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    query = (
        flags.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query


def exposure_result(study: Study, table: KeyedTable) -> DataFrame:
    subj = study.subjects_full().select("scrssn", "cohort")
    state = table.read()
    if state is None:
        per = None
    else:
        per = state.groupBy("scrssn").agg(
            *[F.max((F.col("drug_class") == c).cast("int")).alias(c) for c in DRUG_CLASSES]
        )
    out = subj if per is None else subj.join(per, "scrssn", "left")
    for c in DRUG_CLASSES:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(0))
    out = out.fillna(0, subset=DRUG_CLASSES)
    gdmt = ((F.col("ace") + F.col("spiro") + F.col("betablocker")) >= 2).cast("int")
    return out.withColumn("gdmt", gdmt).select("scrssn", "cohort", *DRUG_CLASSES, "gdmt")


def medication_exposure_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Discharge medication flags maintained from a pharmacy stream, late rows included.

    ``work`` is the shared folder of the table and its progress: a later call with
    the same one reads only new files.  Without it the stream starts afresh.
    """
    configure(spark)
    study = Study(spark, folder)
    work = work or scratch_path(spark, "medication_exposure_stream")
    table = KeyedTable(spark, os.path.join(work, "table"), ["scrssn", "drug_class"])
    source = stream_extract(spark, extract_path(folder, "medication_actions"), MEDICATION_ACTIONS)
    run_exposure_stream(study, source, table, os.path.join(work, "checkpoint"))
    return exposure_result(study, table)


def link_batch(study: Study, batch: DataFrame) -> DataFrame:
    """Link one admission batch to cohort subjects inside the open follow-up window."""
    keys = study.subject_keys(["surgdate", "act_last_dt"])
    adm = batch.select(
        "inpatientsid", "patientsid", "admitdatetime",
        "principaldiagnosisicd9sid", "principaldiagnosisicd10sid",
    ).join(keys, "patientsid")
    adate = F.to_date("admitdatetime")
    adm = adm.where(within(adate, F.col("surgdate"), F.to_date("act_last_dt")))
    return adm.withColumn("days", F.datediff(adate, F.col("surgdate"))).select(*LINKED_COLUMNS)


def merge_months(study: Study, admissions: DataFrame, table: KeyedTable) -> None:
    """Merge admissions into the linked table, one batch per month; undated stays come last."""
    month = F.date_format("admitdatetime", "yyyyMM").cast("int")
    linked = link_batch(study, admissions).withColumn("month", F.coalesce(month, F.lit(999999)))
    table.upsert_all(linked, "month")


def admissions_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge monthly admission batches into the linked table by stay key.

    The latest month is then delivered a second time, which changes nothing.
    """
    configure(spark)
    study = Study(spark, folder)
    adm = study.x.admissions
    table = KeyedTable(spark, f"{scratch_path(spark, 'admissions_merge')}/table", ["scrssn", "inpatientsid"])
    merge_months(study, adm, table)
    latest = adm.agg(F.trunc(F.max("admitdatetime"), "month")).collect()[0][0]
    merge_months(study, adm.where(F.col("admitdatetime") >= F.lit(latest)), table)
    merged = table.read()
    return link_batch(study, adm.limit(0)) if merged is None else merged.select(*LINKED_COLUMNS)
