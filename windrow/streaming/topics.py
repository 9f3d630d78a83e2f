"""Streaming topic jobs: echoed messages, latency per word and the delay with which windows are emitted."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windrow.sources.topic import prefix_messages
from windrow.streaming.sinks import append_by_batch
from windrow.streaming.time import stamp_processing_time


def topic_echo_stream(records: DataFrame, prefix: str = "Broker says: ") -> DataFrame:
    """Each record of the stream as ``(kafka_partition, msg_offset, message)``.

    The source's offsets are committed in the query checkpoint, so a restarted
    query continues after the last processed offset.
    """
    return prefix_messages(records, prefix)


def window_latency_stream(records: DataFrame, window: str = "10 seconds", lateness: str = "0 seconds") -> DataFrame:
    """Per word key and arrival window: count and the first message's text, send time and lag.

    Windows follow the record's publication (arrival) time; a window is emitted
    once the watermark on arrival time passes its end, together with the wall
    clock of the batch that emitted it, so close delay (emit minus window end)
    can be measured.
    """
    parts = records.select(
        F.regexp_extract("value", r"^(.*):([^:]*)$", 1).alias("text"),
        F.regexp_extract("value", r"^(.*):([^:]*)$", 2).alias("sent_text"),
        "published_at", "kafka_partition", "msg_offset",
    ).where(F.col("sent_text").rlike(r"^-?[0-9]+$"))
    msgs = parts.select(
        F.regexp_replace(F.lower("text"), "[^a-z]", "").alias("key"), "text",
        F.col("sent_text").cast("long").alias("sent_ms"), F.unix_millis("published_at").alias("ingest_ms"),
        "published_at", "kafka_partition", "msg_offset",
    ).withWatermark("published_at", lateness)
    first = F.min_by(F.struct("text", "sent_ms", "ingest_ms"), F.struct("ingest_ms", "kafka_partition", "msg_offset"))
    out = msgs.groupBy("key", F.window("published_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"), first.alias("_f"))
    return out.select(
        "key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt",
        F.col("_f.text").alias("first_text"), F.col("_f.sent_ms").alias("first_sent_ms"),
        F.col("_f.ingest_ms").alias("first_ingest_ms"), (F.col("_f.ingest_ms") - F.col("_f.sent_ms")).alias("lag_ms"),
        F.current_timestamp().alias("emitted_at"),
    )


def record_close_delays(records: DataFrame, checkpoint: str, output: str, size: str = "1 second", every: str = "100 milliseconds") -> StreamingQuery:
    """Count records per topic and window of arrival, and keep how long after its end each window was emitted.

    Starts a query that runs until it is stopped.  Each micro-batch writes
    ``topic, window_end, cnt, emitted_at, delay_ms`` to ``output/batch_id=<id>``.
    """
    arrived = stamp_processing_time(records, "arrived_at").withWatermark("arrived_at", "0 seconds")
    counts = arrived.groupBy("topic", F.window("arrived_at", size).alias("w")).agg(F.count("*").alias("cnt"))
    write = append_by_batch(output)

    def keep(batch: DataFrame, batch_id: int) -> None:
        now = F.timestamp_millis(F.lit(int(time.time() * 1000)))
        write(batch.select("topic", F.col("w.end").alias("window_end"), "cnt", now.alias("emitted_at"), (F.unix_millis(now) - F.unix_millis("w.end")).alias("delay_ms")), batch_id)

    return counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(keep).trigger(processingTime=every).start()
