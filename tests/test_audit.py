"""Event rates and extract checks on small made-up rows with known results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tteflow.operators.curves import event_rates
from tteflow.plans.audit_jobs import RULES, checked_rows, quarantine
from tteflow.sources.schemas import EXTRACTS


def test_event_rates_of_three_subjects(spark):
    rows = [("o", "a", 1, 2.0), ("o", "a", 0, 3.0), ("o", "b", 2, 5.0), ("none", "a", 0, 4.0)]
    df = spark.createDataFrame(rows, "outcome string, cohort string, e bigint, y double")
    got = {(r["outcome"], r["cohort"]): r for r in event_rates(df, "outcome", "cohort", "e", "y").collect()}
    pooled = got["o", "all"]
    assert (pooled["subjects"], pooled["events"], pooled["patient_years"]) == (3, 3, 10.0)
    assert pooled["rate"] == pytest.approx(30)
    assert pooled["conf_low"] == pytest.approx(14.5788, abs=1e-4)
    assert pooled["conf_high"] == pytest.approx(61.7336, abs=1e-4)
    assert got["none", "all"]["rate"] == 0 and got["none", "all"]["conf_low"] is None


class MadeUpExtracts:
    """Extracts with the given rows; columns that a row does not name are null."""

    names = {"registry": "surgery_registry", "history": "hf_history", "vital": "vital_status",
             "crosswalk": "id_crosswalk", "admissions": "admissions", "medications": "medication_actions"}

    def __init__(self, spark, **tables):
        self.tables = {}
        for short, name in self.names.items():
            schema = EXTRACTS[name]
            rows = [tuple(row.get(c) for c in schema.names) for row in tables.get(short, [])]
            self.tables[name] = spark.createDataFrame(rows, schema)
            setattr(self, short, self.tables[name])

    def __getitem__(self, name):
        return self.tables[name]


def test_contradicting_rows_are_found_and_set_aside(spark, tmp_path):
    day, noon = date(2010, 5, 2), datetime(2010, 5, 2, 12)
    before, after = datetime(2010, 5, 1, 23), datetime(2010, 5, 3)
    stay = {"inpatientsid": 1, "patientsid": 7, "admitdatetime": after, "dischargedatetime": noon}
    x = MadeUpExtracts(
        spark,
        registry=[{"record_id": 1, "scrssn": "s", "surgdate": day, "disd": date(2010, 5, 1)},
                  {"record_id": 2, "scrssn": "s", "surgdate": date(2011, 1, 1), "disd": None}],
        history=[{"history_id": 1, "scrssn": "s", "hxchf": 1}, {"history_id": 2, "scrssn": "s", "hxchf": 0},
                 {"history_id": 3, "scrssn": "s"}, {"history_id": 4, "scrssn": "t", "hxchf": 1}],
        vital=[{"scrssn": "s", "act_last_dt": noon, "living_ind": 0},
               {"scrssn": "t", "act_last_dt": before, "living_ind": 1}],
        crosswalk=[{"patientsid": 7, "scrssn": "s"}, {"patientsid": 8, "scrssn": None}],
        admissions=[stay, stay, {"inpatientsid": 2, "patientsid": 8, "admitdatetime": after, "dischargedatetime": noon},
                    {"inpatientsid": 3, "patientsid": 7, "admitdatetime": noon}],
        medications=[{"action_id": 5, "patientsid": 7, "actiondatetime": noon}],
    )
    rows = checked_rows(x).collect()
    counts = {rule: (sum(r["rule"] == rule for r in rows), sum(r["rule"] == rule and r["failed"] for r in rows))
              for rule in RULES}
    assert counts == {
        "discharge_before_surgery": (1, 1), "contact_before_surgery": (1, 0), "history_disagrees": (3, 2),
        "stay_ends_before_start": (2, 2), "stay_after_death": (2, 1), "fill_after_death": (1, 0)}
    quarantine(x, checked_rows(x).where("failed").drop("failed"), str(tmp_path / "rows"))
    kept = spark.read.parquet(str(tmp_path / "rows")).collect()
    assert len(kept) == 6
    assert all(r["row"].startswith("{") for r in kept)
