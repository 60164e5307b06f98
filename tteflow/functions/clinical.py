"""Clinical code sets and derived baseline variables.

The code lists are the study's definitions, stated once here.  Derived
variables are column expressions over registry columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tteflow.functions.columns import (
    any_code,
    clamp_high,
    clamp_low,
    clean_code,
    col,
    flag,
    in_set,
    recode,
)
from tteflow.sources.schemas import CPT_SLOTS, ICD_SLOTS

# Coronary bypass procedure codes: 33510-33523 and 33533-33536.
BYPASS_CPT = [str(x) for x in range(33510, 33524)] + [
    str(x) for x in range(33533, 33537)
]
# Valve procedure codes.
VALVE_CPT = ["33364", "33426", "33427"]
# Non-ST-elevation infarction, first diagnosis slot.
NSTEMI_ICD = ["410.71"]
# ST-elevation infarction, first diagnosis slot.
STEMI_ICD = ["410.1", "410.2", "410.5", "410.7", "410.8", "410.9"]
# History of stroke (ICD-9, ICD-10).
PRIOR_STROKE_ICD = ["V12.54", "Z86.73"]
# Prior coronary intervention (ICD-9, ICD-10).
PRIOR_PCI_ICD = ["V45.82", "Z98.61"]
# Atrial fibrillation (ICD-9, ICD-10).
AFIB_ICD = ["427.31", "I48.91"]

# Phenotype levels in model order; the first is the reference level.
COHORT_LEVELS = ["normal", "hfpef", "hfmef", "hfref"]
DRUG_CLASSES = ["antiplatelet", "antilipid", "betablocker", "ace", "spiro"]


def cabg_flag() -> Column:
    return any_code(CPT_SLOTS, BYPASS_CPT)


def valve_flag() -> Column:
    return any_code(CPT_SLOTS, VALVE_CPT)


def nstemi_flag() -> Column:
    return in_set(clean_code("icd901"), NSTEMI_ICD).cast("int")


def stemi_flag() -> Column:
    return in_set(clean_code("icd901"), STEMI_ICD).cast("int")


def history_flag(codes: list[str]) -> Column:
    return any_code(ICD_SLOTS, codes)


def lvef_band(c: str | Column = "lvcgrade") -> Column:
    """Ventricular grade 1 / 2-3 / 4-6 to ejection-fraction band 1 / 2 / 3."""
    g = col(c)
    return recode([(g == 1, 1), (g.isin(2, 3), 2), (g.isin(4, 5, 6), 3)]).cast("int")


def nyha_class(c: str | Column = "fcc") -> Column:
    """Functional class 0, 1 or missing / 2 / 3 / above 3 to 1 / 2 / 3 / 4."""
    f = col(c)
    return recode(
        [(f.isNull() | f.isin(0, 1), 1), (f == 2, 2), (f == 3, 3), (f > 3, 4)]
    ).cast("int")


def phenotype(lvef: Column, hxchf: Column, curdiur: Column, nyha: Column) -> Column:
    """Heart-failure phenotype from ejection band, history and diuretic use."""
    return recode(
        [
            ((lvef == 1) & (hxchf == 1) & (curdiur == 1), "hfpef"),
            ((lvef == 2) & ((hxchf == 1) | (curdiur == 1)), "hfmef"),
            (lvef == 3, "hfref"),
            ((lvef == 1) & (hxchf == 0) & (curdiur == 0) & nyha.isin(1, 2), "normal"),
        ]
    )


def bmi(wtlbs: str = "wtlbs", htin: str = "htin") -> Column:
    """Body-mass index from pounds and inches after floors of 100 lb, 60 in."""
    wt = clamp_low(wtlbs, 100.0)
    ht = clamp_low(htin, 60.0)
    return wt / (ht * ht) * 703.0


def weight_kg(wtlbs: str = "wtlbs") -> Column:
    return clamp_low(wtlbs, 100.0) * 0.45


def cockcroft_gault(age: str, wtkg: Column, cr: str, sex: str) -> Column:
    """Creatinine clearance; creatinine capped at 5, times 0.85 when sex is 1.

    Null when creatinine is 0 or any input is missing.
    """
    crc = clamp_high(cr, 5.0)
    sex_factor = F.when(col(sex) == 1, 0.85).when(col(sex).isNotNull(), 1.0)
    base = (140.0 - col(age)) * wtkg / (72.0 * crc)
    return F.when(crc != 0, base * sex_factor)


def anemia(hgb: str = "hgb", sex: str = "sex") -> Column:
    """Haemoglobin below 13 (sex 0) or 12 (sex 1); 0 for other codes of sex, null if an input is missing."""
    h, s = col(hgb), col(sex)
    low = ((s == 0) & (h < 13)) | ((s == 1) & (h < 12))
    return flag(F.when(h.isNotNull() & s.isNotNull(), low))


def race_group(race: str = "race") -> Column:
    """'9' black, 'B' white, anything else (missing too) others; exact text."""
    r = col(race)
    return F.when(r == "9", "black").when(r == "B", "white").otherwise("others")


def grafts_group(cabgda: str = "cabgda") -> Column:
    g = col(cabgda)
    return recode(
        [(g == 1, "1"), (g == 2, "2"), (g == 3, "3"), (g >= 4, "more than 3")]
    )


def nonzero_flag(c: str) -> Column:
    return flag(col(c) != 0)
