"""Table loading by name from a folder of ``<name>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.session import ensure_utc, scratch_path


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` (session time zone set to UTC)."""
    ensure_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_in_order(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its delivery order as columns ``_file`` and ``_row``.

    Row order inside a Parquet file is the order the source delivered the rows;
    ``(_file, _row)`` is that order and survives any shuffle.
    """
    from pyspark.sql import functions as F

    ensure_utc(spark)
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Later steps neither repeat the work before it nor depend on the executors
    that did it.  The files stay until the folder is cleaned.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
