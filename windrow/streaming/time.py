"""Event-time and processing-time helpers for streams (also valid on batch frames)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ascending_event_time(df: DataFrame, ms_col: str, name: str = "event_time") -> DataFrame:
    """Event time from epoch milliseconds that arrive in order: a watermark with no delay."""
    return df.withColumn(name, F.timestamp_millis(F.col(ms_col))).withWatermark(name, "0 seconds")


def bounded_out_of_order(df: DataFrame, ts_col: str, delay: str = "60 seconds") -> DataFrame:
    """Watermark ``delay`` behind the largest event time seen so far."""
    return df.withWatermark(ts_col, delay)


def stamp_processing_time(df: DataFrame, name: str = "ingest_time") -> DataFrame:
    """Stamp rows with the wall clock of the micro-batch that processes them."""
    return df.withColumn(name, F.current_timestamp())


def processing_time_counts(df: DataFrame, keys: list[str], size: str, name: str = "ingest_time") -> DataFrame:
    """Rows per key and tumbling window of processing time (append mode, no late rows possible)."""
    stamped = stamp_processing_time(df, name).withWatermark(name, "0 seconds")
    out = stamped.groupBy(*keys, F.window(name, size).alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return out.select(*keys, F.col("w.start").alias("window_start"), "cnt")
