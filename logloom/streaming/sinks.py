"""An exactly-once sink: each micro-batch replaces the folder named after its batch id."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EPOCH = "epoch"


def epoch_path(root: str, epoch_id: int) -> str:
    return os.path.join(root, f"{EPOCH}={epoch_id}")


def epoch_writer(root: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (optionally transformed) batch to its epoch folder."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(epoch_path(root, epoch_id))

    return write


def start(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query; ``available_now`` processes what is there and stops."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_epochs(spark: SparkSession, root: str) -> DataFrame:
    """All batches written under ``root`` with their ``epoch`` number."""
    return spark.read.option("basePath", root).parquet(os.path.join(root, f"{EPOCH}=*"))


def latest_per_key(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """For each key, the row written by the latest batch (the current value of an update stream)."""
    rows = read_epochs(spark, root)
    values = [c for c in rows.columns if c not in (*keys, EPOCH)]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the latest batch (the current value of a stream that rewrites its whole result)."""
    rows = read_epochs(spark, root)
    newest = rows.agg(F.max(EPOCH).alias("_e"))
    return rows.join(newest, rows[EPOCH] == newest["_e"]).drop("_e", EPOCH)
