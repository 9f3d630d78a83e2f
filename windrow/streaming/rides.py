"""Streaming popular places: event time with a bounded out-of-order delay.

The stream form of ``windrow.plans.rides.popular_places``: the same grid and
sliding-window aggregate, with a watermark so that state for closed windows is
dropped and each window is emitted once, when it closes (append mode).  Spark
advances the watermark between micro-batches, so a late event is dropped only
once a batch has moved the watermark past its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.plans.ride_feeds import OUT_OF_ORDER_MS, open_topic_windows, places_of_windows, topic_ride_events
from windrow.plans.rides import POPULAR_THRESHOLD, count_places, ride_cleansing, ride_event_points
from windrow.sources.rides import RIDE_EVENT_SCHEMA, wire_to_events
from windrow.streaming.sinks import merged_table


def popular_places_stream(events: DataFrame, delay: str = "60 seconds", threshold: int = POPULAR_THRESHOLD,
                          cleanse: bool = True) -> DataFrame:
    """Popular places over a stream of typed ride events (append mode)."""
    src = ride_cleansing(events) if cleanse else events
    points = ride_event_points(src).withWatermark("event_time", delay)
    return count_places(points, threshold)


def popular_places_from_topic_stream(records: DataFrame, delay: str = "60 seconds",
                                     threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Popular places over a stream of wire-format topic records (no city filter)."""
    events = wire_to_events(records, "value")
    return popular_places_stream(events, delay, threshold, cleanse=False)


def ride_event_stream(spark: SparkSession, folder: str, schema: str = RIDE_EVENT_SCHEMA,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Typed ride events from Parquet files arriving in ``folder``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def topic_record_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Topic records (Kafka's columns) from Parquet files arriving in ``folder``."""
    schema = ("topic string, kafka_partition int, msg_offset long, published_at timestamp, "
              "msg_key string, value string")
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder).where(F.col("topic") == "rides-cleansed"))


def popular_places_from_topic(spark: SparkSession, records: DataFrame, checkpoint: str, table: str,
                              threshold: int = POPULAR_THRESHOLD, delay_ms: int = OUT_OF_ORDER_MS) -> DataFrame:
    """Popular places over a stream of topic records, which miss the windows that the watermark has closed.

    The watermark moves record by record in the order of publication, so the
    result doesn't depend on how records fall into batches.  The table holds the
    counts of all windows and, in a row without a cell, the largest event time
    seen.  Returns the places at the end of the input.
    """
    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        seen = None if current is None else current.agg(F.max("latest_ms")).first()[0]
        latest = topic_ride_events(batch).agg(F.unix_millis(F.max("event_time")).alias("latest_ms"))
        new = open_topic_windows(batch, delay_ms, seen_before=seen).unionByName(latest, allowMissingColumns=True)
        known = new if current is None else current.unionByName(new)
        return known.groupBy("cell", "is_start", "end_ms").agg(F.sum("cnt").alias("cnt"), F.max("latest_ms").alias("latest_ms"))

    return places_of_windows(merged_table(spark, records, checkpoint, table, merge), threshold)
