"""Running streaming aggregates to durable outputs.

Aggregates run in ``update`` mode with their state in a checkpoint: each
micro-batch writes only the keys whose values changed to
``<sink>/batch_id=<n>``, overwriting that folder if the batch is replayed
after a failure.  The current result is, per key, the value written by the
latest batch, so a restart from the checkpoint neither loses nor double
counts rows, and no batch rewrites the whole aggregate.  Appending jobs
write each micro-batch's new rows to their own folder the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxlex.sources.sinks import path_exists


def file_stream(spark: SparkSession, folder: str, schema) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``folder``."""
    return spark.readStream.schema(schema).parquet(folder)


def _batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch_id={batch_id}"


def run_updates(agg: DataFrame, checkpoint: str, sink: str) -> None:
    """Process everything available, storing each micro-batch's changed keys, then stop."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(sink, batch_id))

    query = (agg.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_append(stream: DataFrame, transform: Callable[[DataFrame], DataFrame],
               checkpoint: str, sink: str) -> None:
    """Apply a batch ``transform`` to each micro-batch and store its rows, then stop."""
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(_batch_folder(sink, batch_id))

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_values(spark: SparkSession, sink: str, key: list[str]) -> DataFrame:
    """Per key, the values written by the latest micro-batch of :func:`run_updates`."""
    if not path_exists(spark, sink):
        raise FileNotFoundError(f"no stream output under {sink}")
    rows = spark.read.parquet(sink)
    values = [c for c in rows.columns if c not in key and c != "batch_id"]
    latest = rows.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def appended(spark: SparkSession, sink: str, schema) -> DataFrame:
    """All rows stored by :func:`run_append` (empty before the first batch)."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).drop("batch_id")
