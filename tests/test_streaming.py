"""Incremental jobs equal their batch counterparts, across batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from tteflow.plans.study import Study
from tteflow.sources.schemas import ADMISSIONS, MEDICATION_ACTIONS
from tteflow.session import configure
from tteflow.streaming import jobs
from tteflow.streaming.keyed_table import KeyedTable


def _split(src: str, out_dir: str, parts: int, sort_by: str | None = None, repeat_first: bool = True):
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by([(sort_by, "ascending")])
    n = table.num_rows
    names = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        name = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, name)
        names.append(name)
    if repeat_first:
        # the first file delivered again: repeated rows must not change anything
        pq.write_table(table.slice(0, n // parts), os.path.join(out_dir, f"part-{parts:03d}.parquet"))
    return names


def test_first_hf_stream_restarts(spark, sf001):
    configure(spark)
    study = Study(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-test-")
    staged = os.path.join(work, "all")
    os.makedirs(staged)
    _split(os.path.join(sf001, "admissions.parquet"), staged, 4)
    arriving = os.path.join(work, "in")
    os.makedirs(arriving)
    files = sorted(os.listdir(staged))
    table = KeyedTable(spark, os.path.join(work, "table"), ["scrssn"])
    ckpt = os.path.join(work, "ckpt")
    for name in files[:2]:
        os.link(os.path.join(staged, name), os.path.join(arriving, name))
    jobs.run_first_hf_stream(study, jobs.stream_extract(spark, arriving, ADMISSIONS, files_per_batch=1), table, ckpt)
    for name in files[2:]:
        os.link(os.path.join(staged, name), os.path.join(arriving, name))
    # a new query on the same checkpoint resumes after the files already read
    jobs.run_first_hf_stream(study, jobs.stream_extract(spark, arriving, ADMISSIONS, files_per_batch=1), table, ckpt)
    got = {r["scrssn"]: (r["readmit_time"], r["hf_readmit"]) for r in jobs.first_hf_result(study, table).collect()}
    want = {r["scrssn"]: (r["readmit_time"], r["hf_readmit"]) for r in study.composite().collect()}
    assert got == want


def test_exposure_stream_with_late_rows(spark, sf001):
    configure(spark)
    study = Study(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-test-")
    staged = os.path.join(work, "all")
    os.makedirs(staged)
    _split(os.path.join(sf001, "medication_actions.parquet"), staged, 5, sort_by="loaded_at")
    arriving = os.path.join(work, "in")
    os.makedirs(arriving)
    files = sorted(os.listdir(staged))
    table = KeyedTable(spark, os.path.join(work, "table"), ["scrssn", "drug_class"])
    ckpt = os.path.join(work, "ckpt")
    for name in files[:3]:
        os.link(os.path.join(staged, name), os.path.join(arriving, name))
    jobs.run_exposure_stream(study, jobs.stream_extract(spark, arriving, MEDICATION_ACTIONS, files_per_batch=1), table, ckpt)
    for name in files[3:]:
        os.link(os.path.join(staged, name), os.path.join(arriving, name))
    jobs.run_exposure_stream(study, jobs.stream_extract(spark, arriving, MEDICATION_ACTIONS, files_per_batch=1), table, ckpt)
    got = sorted(tuple(r) for r in jobs.exposure_result(study, table).collect())
    want = sorted(tuple(r) for r in study.medication_flags().collect())
    assert got == want


def test_upsert_is_idempotent(spark):
    work = tempfile.mkdtemp(prefix="keyed-test-")
    table = KeyedTable(spark, os.path.join(work, "t"), ["k"])
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    second = spark.createDataFrame([(2, "c"), (3, "d"), (3, "d")], "k int, v string")
    table.upsert(first, 0)
    table.upsert(second, 1)
    once = sorted(tuple(r) for r in table.read().collect())
    table.upsert(second, 2)
    twice = sorted(tuple(r) for r in table.read().collect())
    assert once == twice == [(1, "a"), (2, "c"), (3, "d")]


def test_months_merge_by_key_and_compact(spark):
    work = tempfile.mkdtemp(prefix="keyed-test-")
    table = KeyedTable(spark, os.path.join(work, "t"), ["k"])
    assert table.read() is None
    # Stay 1 is sent again unchanged, stay 2 with another value in the third month.
    months = spark.createDataFrame(
        [(1, "a", 202001), (2, "b", 202001), (1, "a", 202002), (3, None, 202002), (2, "z", 202003), (2, "a", 202002)],
        "k int, v string, month int")
    want = [(1, "a"), (2, "z"), (3, None)]
    for _ in range(2):
        table.upsert_all(months, "month")
        assert sorted(tuple(r) for r in table.read().collect()) == want
    table.compact()
    assert sorted(tuple(r) for r in table.read().collect()) == want
    table.upsert(spark.createDataFrame([(3, "c"), (4, "d")], "k int, v string"), 202004)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "z"), (3, "c"), (4, "d")]


def test_stream_resumes_from_its_work_folder(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    first = sorted(tuple(r) for r in jobs.first_hf_admission_stream(spark, sf0001, work).collect())
    batches = sorted(os.listdir(os.path.join(work, "table", "batches")))
    again = sorted(tuple(r) for r in jobs.first_hf_admission_stream(spark, sf0001, work).collect())
    assert again == first
    assert sorted(os.listdir(os.path.join(work, "table", "batches"))) == batches


def test_incremental_merge_equals_linkage(spark, sf001):
    study = Study(spark, sf001)
    got = sorted(tuple(r) for r in jobs.admissions_incremental_merge(spark, sf001).collect())
    want = sorted(tuple(r) for r in study.linked_admissions().collect())
    assert got == want
