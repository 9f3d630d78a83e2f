"""Generated inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_sequence(spark: SparkSession, first: int, last: int, name: str = "value",
                      partitions: int | None = None) -> DataFrame:
    """The integers ``first..last`` (both included) as one column, generated in parallel."""
    return spark.range(first, last + 1, numPartitions=partitions).select(F.col("id").alias(name))
