"""Transfer filtering and counting-process intervals on small hand-built cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from tteflow.operators.windows import drop_transfers, number_events
from tteflow.plans.stage_jobs import check_intervals


def test_transfer_rule_counts_dropped_rows(spark):
    rows = [("s", 1, 10), ("s", 2, 15), ("s", 3, 20), ("s", 4, 27), ("s", 5, 27)]
    df = spark.createDataFrame(rows, "scrssn string, inpatientsid long, days int")
    df = number_events(df, "scrssn", ["days", "inpatientsid"])
    df = drop_transfers(df, "scrssn", "days", ["days", "inpatientsid"])
    got = [(r["ordinal"], r["kept"]) for r in df.orderBy("ordinal").collect()]
    assert got == [(1, 1), (2, 0), (3, 0), (4, 1), (5, 0)]


def test_interval_checks(spark):
    rows = [
        ("a", 0, 10, 1), ("a", 10, 27, 1), ("a", 27, 100, 0),   # valid
        ("b", 5, 20, 0),                                        # late start
        ("c", 0, 10, 2), ("c", 12, 15, 0), ("c", 14, 14, 0),    # bad event, gap, overlap + empty
    ]
    df = spark.createDataFrame(rows, "scrssn string, tstart int, tstop int, chf int")
    got = sorted((r["scrssn"], r["tstart"], r["reason"]) for r in check_intervals(df).collect())
    assert got == [("b", 5, "late_start"), ("c", 0, "bad_event"), ("c", 12, "gap"),
                   ("c", 14, "empty"), ("c", 14, "overlap")]


def test_study_sequence_matches_window_rule(spark, sf001):
    from tteflow.plans.study import Study

    study = Study(spark, sf001)
    seq = study.hf_admission_sequence()
    hf = study.classified_admissions().where(F.col("is_hf") == 1).select("scrssn", "inpatientsid", "days")
    ref = drop_transfers(number_events(hf, "scrssn", ["days", "inpatientsid"]), "scrssn", "days",
                         ["days", "inpatientsid"])
    assert sorted(tuple(r) for r in seq.collect()) == sorted(
        tuple(r) for r in ref.select("scrssn", "inpatientsid", "days", "ordinal", "kept").collect()
    )


def test_split_row_number_matches_window_with_hot_key(spark):
    from pyspark.sql import Window

    from tteflow.operators.windows import split_row_number

    # Made-up rows: one key holds most rows, spread over many range partitions.
    rows = [("hot", 3, i) for i in range(2000)] + [(f"k{j}", j % 4, j) for j in range(300)]
    rows += [("hot", 4, 5), ("k1", 1, 9999)]
    df = spark.createDataFrame(rows, "scrssn string, days int, inpatientsid long")
    got = split_row_number(df, ["scrssn", "days"], ["inpatientsid"], "n", partitions=16)
    w = Window.partitionBy("scrssn", "days").orderBy("inpatientsid")
    ref = df.withColumn("n", F.row_number().over(w))
    assert sorted(tuple(r) for r in got.select("scrssn", "days", "inpatientsid", "n").collect()) == sorted(
        tuple(r) for r in ref.collect()
    )
