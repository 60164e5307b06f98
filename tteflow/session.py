"""Session helpers: shared scratch space for checkpoints and staged tables.

Iterative jobs (model fits, streams, batch merges) cut their lineage by
writing to the folder named by ``spark.checkpoint.dir``.  On a cluster that
folder must be shared storage, so it is read from the session and never
invented there.  Only a local session without the setting gets a private
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}
_SHIPPED: set[int] = set()


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local (tests, a laptop), a temporary folder is created once per
    context.  A cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so iterative jobs can survive lost executors"
            )
        key = id(sc._jsc)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="tteflow-ckpt-")
        root = _LOCAL_ROOTS[key]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def write_stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    A stage table that several later steps read (the subject table, linked
    admissions) is computed once: without this, every union or self-join
    downstream repeats the whole chain of scans and joins above it, and
    exchange reuse only catches identical subtrees.  The written table also
    cuts lineage, so a lost executor re-reads the table instead of
    recomputing the chain, and gives adaptive execution exact sizes.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on, where the user has not.

    Adaptive execution re-plans joins from runtime sizes (broadcasting only
    sides measured below the threshold) and splits skewed partitions.  Small
    Arrow batches keep long texts from filling the memory of Python workers.
    """
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local session.

    Operators that run pandas code on executors refer to functions of this
    package.  A local session (tests, a laptop) gets the package zipped and
    added with ``addPyFile`` once per context.  A cluster session ships
    nothing from the driver's disk: pass the package with ``--py-files`` (or
    ``spark.submit.pyFiles``) or install it in the executors' environment.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED or not _is_local(spark):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tteflow-pyfiles-")
    target = os.path.join(out_dir, "tteflow.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    arc = os.path.join("tteflow", os.path.relpath(full, pkg_dir))
                    zf.write(full, arc)
    sc.addPyFile(target)
    _SHIPPED.add(key)
