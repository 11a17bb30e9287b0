"""Cumulative statistics tables updated batch by batch, each batch applied once.

A store is a folder of change tables ``changes/v=<k>``, one per applied
batch, and a ledger ``applied`` of the units (batch names or shard ids) in
each.  A batch writes its own sums only; readers add up the changes.  Once the
changes since the last merged table ``merged/v=<k>`` have as many rows as it,
they are merged with it, so all merging together costs a few times what the
batches wrote.

A change counts once its units are recorded, and a merged table once it is
listed in ``merges``.  Whatever a stopped run has written before that is
written again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxlex.operators.partitioning import materialize
from proxlex.sources.sinks import path_exists


class StatsStore:
    """Versioned per-key sums with a ledger of applied units."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str],
                 sums: Sequence[str], unit_col: str, unit_type: str = "string"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.sums = list(sums)
        self.unit_col = unit_col
        self.unit_type = unit_type

    @property
    def _applied_path(self) -> str:
        return f"{self.root}/applied"

    def _change_path(self, version: int) -> str:
        return f"{self.root}/changes/v={version}"

    def applied(self) -> DataFrame:
        """Recorded units with the version of the table that first holds them."""
        if path_exists(self.spark, self._applied_path):
            return self.spark.read.parquet(self._applied_path)
        return self.spark.createDataFrame(
            [], f"{self.unit_col} {self.unit_type}, version long")

    def version(self) -> int:
        """The current version of the table (0 when nothing is applied yet)."""
        v = self.applied().agg(F.max("version")).first()[0]
        return int(v or 0)

    def _merged_version(self) -> int:
        """The version that the last merged table holds (0 without one)."""
        if not path_exists(self.spark, f"{self.root}/merges"):
            return 0
        return int(self.spark.read.parquet(f"{self.root}/merges").agg(F.max("version")).first()[0])

    def _sum(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(*[F.sum(c).alias(c) for c in self.sums])

    def current(self) -> DataFrame | None:
        """The sums of all applied batches, or None before the first one."""
        merged, version = self._merged_version(), self.version()
        paths = [f"{self.root}/merged/v={merged}"] if merged else []
        paths += [self._change_path(v) for v in range(merged + 1, version + 1)]
        return self._sum(self.spark.read.parquet(*paths)) if paths else None

    def apply(self, batch: DataFrame) -> int:
        """Add ``batch`` (key, sums and the unit column) to the table; returns the new version.

        Rows of units already applied are dropped first, so a repeated or
        rerun batch leaves the table as it was.  The sums of what is left are
        stored first, so that the batch is computed once.
        """
        fresh = materialize(
            batch.join(self.applied().select(self.unit_col), self.unit_col, "left_anti")
            .groupBy(self.unit_col, *self.key).agg(*[F.sum(c).alias(c) for c in self.sums]), "batch")
        units = fresh.select(self.unit_col).distinct()
        if units.isEmpty():
            return self.version()
        version = self.version() + 1
        self._sum(fresh).write.mode("overwrite").parquet(self._change_path(version))
        (units.withColumn("version", F.lit(version).cast("long"))
         .write.mode("append").parquet(self._applied_path))
        self._merge_if_due(version)
        return version

    def _merge_if_due(self, version: int) -> None:
        """Merge the changes once they have as many rows as the last merged table."""
        merged = self._merged_version()
        changes = self.spark.read.parquet(*[self._change_path(v) for v in range(merged + 1, version + 1)])
        held = self.spark.read.parquet(f"{self.root}/merged/v={merged}").count() if merged else 0
        if version - merged > 1 and changes.count() >= held:
            self.current().write.mode("overwrite").parquet(f"{self.root}/merged/v={version}")
            self.spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(
                f"{self.root}/merges")
