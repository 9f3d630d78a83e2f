"""Delimited text without a header: typed reads and line writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_delimited(
    spark: SparkSession, path: str | Sequence[str], schema: str, sep: str = "|", line_sep: str | None = None
) -> DataFrame:
    """Read header-less delimited files through a declared schema.

    Quoting is off (a quote character is data), an empty field reads as null,
    and a line that does not fit the schema fails the read.  Line separators
    longer than two characters are read as text and split with ``from_csv``.
    """
    opts = {"sep": sep, "header": "false", "quote": "\u0000", "escape": "\u0000", "mode": "FAILFAST"}
    if line_sep and len(line_sep) > 2:
        text = spark.read.option("lineSep", line_sep).text(path)
        return text.select(F.from_csv("value", schema, opts).alias("_r")).select("_r.*")
    reader = spark.read.schema(schema).options(**opts)
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


def delimited_line(df: DataFrame, columns: Sequence[str], sep: str = "|") -> DataFrame:
    """One text line per row: fields in decimal/plain text joined by ``sep``, null as empty."""
    return df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("line"))


def write_delimited(df: DataFrame, path: str, columns: Sequence[str], sep: str = "|", overwrite: bool = False) -> DataFrame:
    """Write header-less delimited lines; refuse an existing target unless ``overwrite``.

    Returns the written lines.
    """
    lines = delimited_line(df, columns, sep)
    lines.select(F.col("line").alias("value")).write.mode("overwrite" if overwrite else "errorifexists").text(path)
    return lines
