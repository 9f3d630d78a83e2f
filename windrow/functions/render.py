"""Render rows as text the way a tuple prints: ``(1, (2, a), None)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StructType


def render_value(col: Column, dtype: DataType) -> Column:
    """Text of one value: structs recurse, strings stay unquoted, null is ``None``."""
    if isinstance(dtype, StructType):
        inner = [render_value(col.getField(f.name), f.dataType) for f in dtype.fields]
        text = F.concat(F.lit("("), F.concat_ws(", ", *inner), F.lit(")"))
    elif isinstance(dtype, BooleanType):
        text = F.when(col, F.lit("True")).otherwise(F.lit("False"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit("None"))


def render_tuple_lines(df: DataFrame, name: str = "line") -> DataFrame:
    """One ``(a, b, ...)`` line per row, fields in column order."""
    return df.select(render_value(F.struct(*df.columns), StructType(df.schema.fields)).alias(name))
