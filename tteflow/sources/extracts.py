"""Typed reading of the raw extracts.

``read_extract`` loads one table from a folder of Parquet files, lower-cases
column names (failing when two names collide), casts every column to its
declared type and turns floating NaN into null.  Nothing else is changed:
repeated rows stay, so later stages decide how to treat copies.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tteflow.sources.schemas import EXTRACTS


def lower_names(df: DataFrame) -> DataFrame:
    """Lower-case all column names; two names equal after lower-casing fail."""
    seen: dict[str, str] = {}
    for name in df.columns:
        low = name.lower()
        if low in seen:
            raise ValueError(
                f"columns {seen[low]!r} and {name!r} collide after lower-casing"
            )
        seen[low] = name
    return df.toDF(*[c.lower() for c in df.columns])


def nan_to_null(col: Column) -> Column:
    """Floating NaN becomes null; other values pass through."""
    return F.nanvl(col, F.lit(None).cast("double"))


def conform(df: DataFrame, schema: T.StructType, keep_others: bool = False) -> DataFrame:
    """Project ``df`` onto ``schema``: cast each declared column, NaN to null.

    Columns missing from the input are an error.  Other columns are dropped, so
    the scan reads only declared ones, unless ``keep_others`` carries them
    through with the type they have.
    """
    df = lower_names(df)
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}")
    cols = []
    others = [f for f in df.schema.fields if f.name not in schema.names] if keep_others else []
    for field in [*schema.fields, *others]:
        c = F.col(field.name)
        source_type = df.schema[field.name].dataType
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c.cast("double")).cast(field.dataType)
        elif source_type != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def extract_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_extract(spark: SparkSession, folder: str, name: str, keep_others: bool = False) -> DataFrame:
    """Read extract ``name`` from ``folder`` with its declared schema (see ``conform``)."""
    schema = EXTRACTS[name]
    return conform(spark.read.parquet(extract_path(folder, name)), schema, keep_others)


def first_stored_rows(spark: SparkSession, folder: str, name: str, key: str) -> DataFrame:
    """One row of extract ``name`` per ``key``: the one that is stored first.

    Files count in the order of their names, rows by their place in the file, however the
    reading is divided among tasks.
    """
    stored = F.struct("_metadata.file_name", "_metadata.file_path", "_metadata.row_index")
    rows = spark.read.parquet(extract_path(folder, name)).select("*", stored.alias("stored_at"))
    rows = conform(rows, EXTRACTS[name], keep_others=True)
    columns = EXTRACTS[name].names
    first = rows.groupBy(F.col(key).alias("_key")).agg(F.min_by(F.struct(*columns), F.col("stored_at")).alias("row"))
    return first.select("row.*")


class Extracts:
    """Lazy, typed access to the study's input tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_extract(self.spark, self.folder, name)
        return self._cache[name]

    registry = property(lambda self: self["surgery_registry"])
    history = property(lambda self: self["hf_history"])
    vital = property(lambda self: self["vital_status"])
    crosswalk = property(lambda self: self["id_crosswalk"])
    admissions = property(lambda self: self["admissions"])
    medications = property(lambda self: self["medication_actions"])
    dx_codes = property(lambda self: self["dx_code_sets"])
