"""A key-addressed table kept as one folder of Parquet files per batch.

An upsert only adds the rows of its batch; readers take, per key, the row of
the highest batch number.  Writing a batch again adds the same rows under the
same number, so it changes nothing that a reader sees.  ``compact`` writes the
current rows as a snapshot, after which readers open only later batches.
Nothing is ever removed; old batches stay until their owner removes the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_number"


class KeyedTable:
    """Batches of a table keyed by ``keys`` under ``path`` (a shared folder)."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _numbers(self, kind: str) -> list[int]:
        """Numbers of the completely written folders of ``kind``, listed through the Hadoop file system."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}/{BATCH}=*/*.parquet")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        folders = {status.getPath().getParent().getName() for status in fs.globStatus(pattern) or []}
        return sorted(int(name.partition("=")[2]) for name in folders)

    def _rows(self, kind: str, numbers: list[int]) -> DataFrame:
        root = f"{self.path}/{kind}"
        return self.spark.read.option("basePath", root).parquet(*[f"{root}/{BATCH}={n}" for n in numbers])

    def read(self) -> DataFrame | None:
        """The last written row of every key, or None before the first batch."""
        snapshots = self._numbers("snapshots")[-1:]
        later = [n for n in self._numbers("batches") if not snapshots or n > snapshots[0]]
        parts = [self._rows(kind, numbers) for kind, numbers in (("snapshots", snapshots), ("batches", later)) if numbers]
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return last_write_wins(rows, self.keys, BATCH).drop(BATCH)

    def upsert(self, batch: DataFrame, number: int) -> None:
        """Insert new keys and replace existing ones with the rows of ``batch``."""
        batch.write.mode("append").parquet(f"{self.path}/batches/{BATCH}={number}")

    def upsert_all(self, batches: DataFrame, number: str) -> None:
        """Upsert many batches in one job; the column ``number`` tells each row's batch."""
        rows = batches.withColumnRenamed(number, BATCH).hint("rebalance", BATCH)
        rows.write.mode("append").partitionBy(BATCH).parquet(f"{self.path}/batches")

    def compact(self) -> None:
        """Write the current rows as a snapshot numbered like the last batch it holds.

        Later batches must have higher numbers.
        """
        numbers = self._numbers("batches")
        if numbers and numbers[-1:] != self._numbers("snapshots")[-1:]:
            self.read().write.parquet(f"{self.path}/snapshots/{BATCH}={numbers[-1]}")


def last_write_wins(batches: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The result of upserting batches in ``order``: per key, the row of the last batch.

    One aggregation over the keys: the maximum of a struct led by ``order`` (a
    null order counts as latest), which Spark combines map-side, so a key
    with very many copies never lands whole in one task.
    """
    rest = [c for c in batches.columns if c not in keys]
    latest = F.max(F.struct(F.col(order).isNull().alias("_null"), *[F.col(c) for c in [order] + [r for r in rest if r != order]]))
    out = batches.groupBy(*keys).agg(latest.alias("_last"))
    return out.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest]).select(*batches.columns)
