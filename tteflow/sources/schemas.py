"""Declared schemas of the raw extracts.

Every input is read with an explicit type per column so that stages never
depend on what a reader guesses.  Timestamps are zone-less wall-clock values
in the files and are carried as Spark ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_DT, _TS = T.DateType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ICD_SLOTS = [f"icd9{i:02d}" for i in range(1, 11)]
CPT_SLOTS = [f"cpt{i:02d}" for i in range(1, 4)]

SURGERY_REGISTRY = _struct(
    ("record_id", _L), ("scrssn", _S), ("surgdate", _DT), ("disd", _DT),
    *[(c, _S) for c in CPT_SLOTS],
    *[(c, _S) for c in ICD_SLOTS],
    ("lvcgrade", _I), ("curdiur", _I), ("priority", _I), ("fcc", _I),
    ("mitreg", _I), ("lvedp", _D), ("cabgda", _I), ("age", _D), ("wtlbs", _D),
    ("htin", _D), ("sex", _I), ("race", _S), ("hgb", _D), ("cr", _D),
    ("gfr", _D), ("hgba1c", _D), ("alb", _D), ("sbil", _D), ("diabetes", _I),
    ("priormi", _I), ("csmok", _I), ("priorhs", _I), ("pvd", _I), ("copd", _I),
    ("htn", _I), ("prafib", _I), ("cohortname", _S),
)

HF_HISTORY = _struct(
    ("history_id", _L), ("scrssn", _S), ("hxchf", _I), ("entered_on", _DT),
)

VITAL_STATUS = _struct(
    ("scrssn", _S), ("act_last_dt", _TS), ("living_ind", _I),
)

ID_CROSSWALK = _struct(
    ("patientsid", _L), ("scrssn", _S), ("patienticn", _S), ("sta3n", _I),
)

ADMISSIONS = _struct(
    ("inpatientsid", _L), ("patientsid", _L), ("sta3n", _I),
    ("admitdatetime", _TS), ("dischargedatetime", _TS),
    ("principaldiagnosisicd9sid", _L), ("principaldiagnosisicd10sid", _L),
)

MEDICATION_ACTIONS = _struct(
    ("action_id", _L), ("patientsid", _L), ("drug_class", _S),
    ("drug_name", _S), ("actiondatetime", _TS), ("loaded_at", _TS),
)

DX_CODE_SETS = _struct(
    ("dxsid", _L), ("code_system", _S), ("code_set", _S), ("code", _S),
    ("description", _S),
)

EXTRACTS: dict[str, T.StructType] = {
    "surgery_registry": SURGERY_REGISTRY,
    "hf_history": HF_HISTORY,
    "vital_status": VITAL_STATUS,
    "id_crosswalk": ID_CROSSWALK,
    "admissions": ADMISSIONS,
    "medication_actions": MEDICATION_ACTIONS,
    "dx_code_sets": DX_CODE_SETS,
}
