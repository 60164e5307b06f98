"""Clinical expressions against values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tteflow.functions import clinical
from tteflow.functions.columns import clean_code


def values(df, column):
    return [r[0] for r in df.select("i", column.alias("v")).orderBy("i").select("v").collect()]


def test_body_mass_has_floors(spark):
    df = spark.createDataFrame([(1, 200.0, 70.0), (2, 90.0, 50.0), (3, None, 70.0)], "i int, wtlbs double, htin double")
    assert values(df, clinical.bmi()) == [pytest.approx(28.693878), pytest.approx(19.527778), None]


def test_creatinine_clearance(spark):
    df = spark.createDataFrame(
        [(1, 60.0, 200.0, 1.0, 0), (2, 60.0, 200.0, 1.0, 1), (3, 60.0, 200.0, 8.0, 0), (4, 60.0, 200.0, 0.0, 0),
         (5, 60.0, 200.0, 1.0, None)], "i int, age double, wtlbs double, cr double, sex int")
    got = values(df, clinical.cockcroft_gault("age", clinical.weight_kg(), "cr", "sex"))
    assert got == [pytest.approx(100.0), pytest.approx(85.0), pytest.approx(20.0), None, None]


def test_anaemia_by_sex(spark):
    df = spark.createDataFrame(
        [(1, 12.5, 0), (2, 12.5, 1), (3, 11.0, 1), (4, 13.0, 0), (5, 9.0, 2), (6, None, 0), (7, 12.5, None),
         (8, 14.0, None), (9, None, 2)],
        "i int, hgb double, sex int")
    assert values(df, clinical.anemia()) == [1, 0, 1, 0, 0, None, None, None, None]


def test_race_and_grafts_groups(spark):
    df = spark.createDataFrame([(1, "9", 1), (2, "B", 4), (3, " B", 5), (4, None, None)], "i int, race string, cabgda int")
    assert values(df, clinical.race_group()) == ["black", "white", "others", "others"]
    assert values(df, clinical.grafts_group()) == ["1", "more than 3", "more than 3", None]


def test_codes_lose_outer_white_space_and_case(spark):
    df = spark.createDataFrame([(1, "\tv12.54 \n"), (2, "I50 .9"), (3, None)], "i int, code string")
    assert values(df, clean_code("code")) == ["V12.54", "I50 .9", None]


def test_ventricular_and_functional_bands(spark):
    df = spark.range(0, 8).select(F.col("id").cast("int").alias("i"))
    assert values(df, clinical.lvef_band("i")) == [None, 1, 2, 2, 3, 3, 3, None]
    assert values(df, clinical.nyha_class("i")) == [1, 1, 2, 3, 4, 4, 4, 4]
