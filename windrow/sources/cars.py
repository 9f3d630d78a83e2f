"""Car readings written as text lines ``(car_id,speed,distance,time_ms)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.once import with_value


def render_car_line(df: DataFrame) -> Column:
    """The ``(id,speed,distance,time)`` line of a reading; a null speed is an empty field."""
    return F.concat(
        F.lit("("),
        F.concat_ws(
            ",",
            F.col("car_id").cast("string"),
            F.coalesce(F.col("speed").cast("string"), F.lit("")),
            F.col("distance").cast("string"),
            F.col("time_ms").cast("string"),
        ),
        F.lit(")"),
    )


def parse_car_lines(lines: DataFrame, line_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Parse reading lines: drop the outer characters, split at commas, cast.

    Returns ``(readings, rejected)``; a line with the wrong number of fields or
    a field that does not cast is rejected (an empty speed reads as null).
    """
    line = F.col(line_col)
    inner = F.expr(f"substring(`{line_col}`, 2, length(`{line_col}`) - 2)")
    lines = with_value(lines, F.split(inner, ",", -1), "_parts", keep=[line_col])
    parts = F.col("_parts")
    speed_text = F.get(parts, 1)
    fields = F.struct(
        F.get(parts, 0).try_cast("long").alias("car_id"),
        F.when(speed_text == F.lit(""), F.lit(None).cast("int")).otherwise(speed_text.try_cast("int")).alias("speed"),
        F.get(parts, 2).try_cast("double").alias("distance"),
        F.get(parts, 3).try_cast("long").alias("time_ms"),
        ((F.size(parts) == 4) & (F.length(line) >= 2)
         & ((speed_text == F.lit("")) | speed_text.try_cast("int").isNotNull())).alias("_shape"),
    )
    parsed = with_value(lines, fields, "_c", keep=[line_col]).select(F.col(line_col).alias("line"), "_c.*")
    ok = F.coalesce(
        F.col("_shape") & F.col("car_id").isNotNull() & F.col("distance").isNotNull() & F.col("time_ms").isNotNull(),
        F.lit(False),
    )
    parsed = parsed.withColumn("_ok", ok)
    readings = parsed.where(F.col("_ok")).select("car_id", "speed", "distance", "time_ms")
    rejected = parsed.where(~F.col("_ok")).select("line")
    return readings, rejected
