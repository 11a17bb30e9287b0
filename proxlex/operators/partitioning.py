"""Partitioning helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_key(df: DataFrame, key: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """The rows whose seeded key hash falls into ``fraction`` of its range; equal keys go together."""
    scale = 1_000_000
    return df.where(F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(scale)) < round(fraction * scale))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count is a separate small job; beyond the bound Spark plans a
    shuffle join instead, so the broadcast never grows with the data.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """``df`` in parts of about equal size, more of them the larger it is.

    For costly steps over texts: a scan makes one task of each row group,
    however large it is or how few there are.
    """
    return df.hint("rebalance")


def materialize(df: DataFrame, purpose: str = "tables") -> DataFrame:
    """Write ``df`` as a Parquet table under the session's checkpoint folder and read it back.

    Cuts the lineage (a lost executor does not recompute what came before)
    and stops the optimizer from copying filters of a small side table onto
    the large side of a later join.  Unlike a reliable ``checkpoint()``,
    which runs its input once to count and again to save, the input is
    computed once.
    """
    from proxlex.session import work_dir

    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
