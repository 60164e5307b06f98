"""Groupings, subsets, design columns and counts against values worked out by hand.

All subjects here are made up for the tests.
"""

from __future__ import annotations

from tteflow.operators.curves import risk_table
from tteflow.operators.describe import distinct_keys, missingness, value_counts
from tteflow.operators.windows import ordinal_columns
from tteflow.plans.model_jobs import new_grouping, sensitivity_subsets, with_terms
from tteflow.plans.study import Study


def test_finer_grouping_takes_the_last_rule_that_fits(spark):
    rows = [("normal", 0, 1), ("hfpef", 1, 1), ("hfmef", 1, 2), ("hfmef", 1, 3), ("hfref", 1, 4), ("hfref", 0, 5),
            ("normal", None, None), ("hfmef", 0, 2)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, cohort string, hxchf int, lvcgrade int")
    got = {r["id"]: r["new_g"] for r in new_grouping(df).collect()}
    assert [got[i] for i in range(8)] == [0, 1, 2, 3, 4, 5, 0, None]


def test_sensitivity_subsets(spark):
    rows = [(1, "normal", 25.0, 0), (2, "normal", 20.0, 0), (3, "normal", None, 1), (4, "hfpef", 30.0, 0),
            (5, "hfref", None, 0), (6, "hfmef", 12.0, None)]
    df = spark.createDataFrame(rows, "id int, cohort string, lvedp double, priorhs int")
    got = sorted((r["subset"], r["id"]) for r in sensitivity_subsets(df).collect())
    assert [i for s, i in got if s == "lvedp"] == [2, 4, 5]
    assert [i for s, i in got if s == "three_groups"] == [1, 2, 3, 5, 6]


def test_design_columns_have_no_reference_level(spark):
    df = spark.createDataFrame([("normal", 50, 2), ("hfref", None, 0), (None, 61, None)], "cohort string, age int, diabetes int")
    out, terms = with_terms(df, ["cohort", "age", "diabetes"])
    assert terms == ["cohorthfpef", "cohorthfmef", "cohorthfref", "age", "diabetes1", "diabetes2"]
    assert {tuple(r) for r in out.select(*terms).collect()} == {
        (0, 0, 0, 50, 0, 1), (0, 0, 1, None, 0, 0), (None, None, None, 61, None, None)}


def test_numbers_at_risk(spark):
    df = spark.createDataFrame([("a", 0.5, 1), ("a", 1.0, 1), ("a", 2.5, 0), ("b", 1.0, 0)], "g string, t double, e int")
    got = {(r["cohort"], r["year"]): (r["n_risk"], r["events_before"]) for r in risk_table(df, "t", "e", "g", [0.0, 1.0, 2.0]).collect()}
    assert got == {("a", 0.0): (3, 0), ("a", 1.0): (2, 1), ("a", 2.0): (1, 2),
                   ("b", 0.0): (1, 0), ("b", 1.0): (1, 0), ("b", 2.0): (0, 0)}


def test_events_side_by_side(spark):
    df = spark.createDataFrame([("s", 1, 5), ("s", 2, 9), ("s", 3, 12), ("t", 1, 4)], "id string, ordinal int, day int")
    out = ordinal_columns(df, "id", "ordinal", "day", 2, "day_", "events")
    assert sorted(tuple(r) for r in out.collect()) == [("s", 3, 5, 9), ("t", 1, 4, None)]


def test_counts_of_values_and_gaps(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", float("nan")), (None, None), ("y", 2.0)], "k string, v double")
    assert {tuple(r) for r in value_counts(df, "k").collect()} == {("x", 2), ("y", 1), (None, 1)}
    assert {tuple(r) for r in missingness(df).collect()} == {("k", 1, 25.0), ("v", 2, 50.0)}
    assert tuple(distinct_keys(df, "k").first()) == (4, 3)
    assert tuple(distinct_keys(df.limit(0), "k").first()) == (0, 0)


def test_attrition_ends_at_the_cohort(spark, sf001):
    study = Study(spark, sf001)
    steps = study.attrition().collect()
    rows, subjects = [r["rows_left"] for r in steps], [r["subjects_left"] for r in steps]
    assert rows == sorted(rows, reverse=True) and subjects == sorted(subjects, reverse=True)
    registry, cohort = study.x.registry, study.cohort()
    assert (rows[0], rows[1]) == (registry.count(), study.labelled_operations().where("hxchf is not null").count())
    assert (rows[-1], subjects[-1]) == (cohort.count(), cohort.select("scrssn").distinct().count())


def test_competing_endpoint_takes_the_infarction_first(spark, sf001):
    study = Study(spark, sf001)
    first = {}
    for r in study.classified_admissions().where("is_mi = 1").select("scrssn", "days").collect():
        first[r["scrssn"]] = min(r["days"], first.get(r["scrssn"], r["days"]))
    subjects = {r["scrssn"]: r for r in study.subjects_full().select("scrssn", "died", "fupdays").collect()}
    got = study.competing().collect()
    assert len(got) == len(subjects) and first
    for r in got:
        subject, mi = subjects[r["scrssn"]], first.get(r["scrssn"])
        want = (1, mi) if mi is not None else (2 if subject["died"] == 1 else 0, subject["fupdays"])
        assert (r["compete_event"], r["compete_time"]) == want
