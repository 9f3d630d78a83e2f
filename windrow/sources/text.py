"""Text files: one row per line, keeping the file each line came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` (recursively) as ``(file_name, line)`` rows.

    ``file_name`` is the path relative to ``folder``.  A newline, a carriage
    return followed by a newline, or a lone carriage return ends a line.
    """
    base = folder.rstrip("/")
    for scheme in ("file://", "file:"):
        if base.startswith(scheme):
            base = base[len(scheme):]
            break
    df = spark.read.option("recursiveFileLookup", "true").text(folder)
    path = F.col("_metadata.file_path")
    # The scan reports absolute URIs; keep what follows the folder.
    rel = F.regexp_extract(path, r"\Q" + base + r"\E/(.*)$", 1)
    return df.select(F.when(F.instr(rel, "%") > 0, F.url_decode(rel)).otherwise(rel).alias("file_name"), F.col("value").alias("line"))


def write_text(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Write one line per row from ``column``."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def watch_text_files(spark: SparkSession, folder: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``(file_name, line)`` for each new file appearing under ``folder``.

    Files already read are recorded in the query checkpoint and never re-read;
    a file is read once, when it first appears (later edits are not seen).
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
