"""Latency log lines of windowed runs.

A line is ``((key,text:stamp,sent,ingest,lag,count),emit,sent-emit)`` with
times in epoch milliseconds; the stamp follows the last colon of the message.
A row is corrupt when it cannot be read or its ``sent`` differs from its stamp
(digits of the text glued onto ``sent``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_PATTERN = (
    r"^\(\(([^,]*),(.*):(-?[0-9]+),(-?[0-9]+),(-?[0-9]+),(-?[0-9]+),(-?[0-9]+)\),"
    r"(-?[0-9]+),(-?[0-9]+)\)$"
)
FIELDS = ["key", "message", "stamp", "sent_ms", "ingest_ms", "lag_ms", "cnt", "emit_ms", "last"]


def parse_latency_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed fields and ``corrupt`` to each log row.

    One regular-expression test decides whether a line is readable; the fields
    are then taken by splitting at commas from the right (the message in the
    middle may itself hold commas), which costs far less than one pattern match
    per field.  ``run`` is the file name before its last '/', ``window_ms`` the
    number after 'w' in the run name.
    """
    line = F.col(line_col)
    readable = F.coalesce(line.rlike(LINE_PATTERN), F.lit(False))
    parts = F.split(F.regexp_replace(line, r"^\(\(|\)$", ""), ",", -1)
    n = F.size(parts)

    def from_end(k: int) -> Column:
        return F.element_at(parts, -k)

    middle = F.array_join(F.slice(parts, 2, n - 7), ",")
    stamp_text = F.substring_index(middle, ":", -1)
    message = F.expr("substring(_wr_mid, 1, length(_wr_mid) - length(_wr_stamp) - 1)")
    staged = lines.select(
        "*", readable.alias("_wr_ok"), middle.alias("_wr_mid"), stamp_text.alias("_wr_stamp"),
        parts.alias("_wr_parts"),
    )
    parts = F.col("_wr_parts")

    def num(c: Column) -> Column:
        return F.when(F.col("_wr_ok"), F.regexp_replace(c, r"\)$", "").try_cast("long"))

    out = staged.select(
        *lines.columns,
        F.when(F.col("_wr_ok"), F.element_at(parts, 1)).alias("key"),
        F.when(F.col("_wr_ok"), message).alias("message"),
        num(F.col("_wr_stamp")).alias("stamp"),
        num(F.element_at(parts, -6)).alias("sent_ms"),
        num(F.element_at(parts, -5)).alias("ingest_ms"),
        num(F.element_at(parts, -4)).alias("lag_ms"),
        num(F.element_at(parts, -3)).alias("cnt"),
        num(F.element_at(parts, -2)).alias("emit_ms"),
        num(F.element_at(parts, -1)).alias("last"),
        F.col("_wr_ok"),
    )
    run = F.regexp_extract(F.col("file_name"), r"^(.*)/[^/]*$", 1)
    out = out.withColumn("run", run).withColumn(
        "window_ms", F.regexp_extract(F.col("run"), r"w([0-9]+)", 1).try_cast("long")
    )
    corrupt = ~F.col("_wr_ok") | F.col("sent_ms").isNull() | F.col("stamp").isNull() | (
        F.col("sent_ms") != F.col("stamp"))
    return out.withColumn("corrupt", F.coalesce(corrupt, F.lit(True))).drop("_wr_ok")
