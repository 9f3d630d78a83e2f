"""Running streaming queries to completion and idempotent per-batch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_until_caught_up(stream: DataFrame, checkpoint: str, output: str, mode: str = "append",
                        fmt: str = "parquet") -> StreamingQuery:
    """Process everything available now into ``output`` files, then stop.

    The file sink logs committed batches in ``output/_spark_metadata``, so a
    restarted query never writes a batch twice.
    """
    query = (
        stream.writeStream.outputMode(mode).format(fmt)
        .option("checkpointLocation", checkpoint).option("path", output)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query


def run_batches(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                mode: str = "append") -> StreamingQuery:
    """Hand every micro-batch to ``handler(batch, batch_id)`` until caught up, then stop.

    Handlers must be idempotent per batch id: after a failure the last batch
    is replayed with the same id.
    """
    query = (
        stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
        .foreachBatch(handler).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query


def versioned_snapshot(path: str) -> Callable[[DataFrame, int], None]:
    """A handler writing each batch's full result to ``path/v=<batch_id>``.

    For complete-mode results: every batch leaves a new version, and a
    replayed batch replaces only its own version folder.  Read the newest with
    ``latest_snapshot``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/v={batch_id}")

    return write


def latest_snapshot(spark, path: str) -> DataFrame:
    """The newest version written by ``versioned_snapshot`` under ``path``."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("v")).first()[0]
    return versions.where(F.col("v") == newest).drop("v")


def append_by_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A handler writing each batch under ``path/batch_id=<id>``, replacing a replayed batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def merged_table(spark: SparkSession, stream: DataFrame, checkpoint: str, table: str,
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Keep a table up to date by merging every micro-batch into it; returns its latest version.

    ``merge(current, batch)`` gives the next version; ``current`` is None at first.
    It is written as ``table/v=<batch_id>``.  A replayed batch is merged into the
    version before it again, so nothing counts twice after a stop.  Older versions
    are kept; removing them is left to the table's owner.
    """
    root = table.rstrip("/")

    def version_before(batch_id: int) -> DataFrame | None:
        try:
            versions = spark.read.parquet(root).where(F.col("v") < batch_id)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise
        newest = versions.agg(F.max("v")).first()[0]
        return None if newest is None else versions.where(F.col("v") == newest).drop("v")

    def step(batch: DataFrame, batch_id: int) -> None:
        merge(version_before(batch_id), batch).write.mode("overwrite").parquet(f"{root}/v={batch_id}")

    run_batches(stream, checkpoint, step)
    return latest_snapshot(spark, root)
