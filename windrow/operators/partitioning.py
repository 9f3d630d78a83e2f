"""Physical distribution operators: hash partitioning, rebalancing, partition counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_by_hash(df: DataFrame, keys: Sequence[str], n: int, name: str = "partition") -> DataFrame:
    """Hash-partition into ``n`` partitions on ``keys`` and record each row's partition.

    ``pmod(hash(keys), n)`` is the partition function Spark's hash exchange uses,
    so the column equals the physical partition.  With no keys the whole row is hashed.
    """
    cols = [F.col(k) for k in keys] if keys else [F.col(c) for c in df.columns]
    part = F.pmod(F.hash(*cols), F.lit(n)).cast("int")
    return df.repartition(n, *cols).withColumn(name, part)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions regardless of any key (round robin)."""
    return df.repartition(n)


def partition_counts(df: DataFrame, n: int | None = None) -> DataFrame:
    """``(partition, rows)`` for every partition of ``df``, 0 for an empty one.

    Counting runs where the rows are; only one row per partition is shuffled.
    """
    spark = df.sparkSession
    parts = n if n is not None else df.rdd.getNumPartitions()
    counts = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
    all_parts = spark.range(parts).select(F.col("id").cast("int").alias("partition"))
    # all_parts has one row per partition: bounded by the partition count.
    return (
        all_parts.join(F.broadcast(counts), "partition", "left")
        .select("partition", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    )
