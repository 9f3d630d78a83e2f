"""Streaming car jobs: tumbling windows on ascending event time and the delta trigger.

``top_speed_stream`` keeps per car, in state, the anchor odometer, the firing
count and the readings of the last span; each micro-batch's rows for a car are
sorted before they are scanned, so results do not depend on batch boundaries
as long as each car's readings arrive in time order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from windrow.operators.delta_trigger import TOP_SPEED_SCHEMA
from windrow.plans.cars import STREAM_WINDOW_MS, readings_in_time, window_parts, window_summary
from windrow.streaming.sinks import merged_table

STATE_SCHEMA = "anchor double, fired long, times array<long>, speeds array<int>, dists array<double>"


def car_windows_stream(readings: DataFrame, window_ms: int = STREAM_WINDOW_MS) -> DataFrame:
    """Per car and tumbling window summaries; readings behind the watermark are dropped."""
    timed = readings.withColumn("_ts", F.timestamp_millis("time_ms")).withWatermark("_ts", "0 seconds")
    win = F.window("_ts", f"{window_ms} milliseconds").alias("w")
    out = timed.groupBy("car_id", win).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        (F.max("distance") - F.min("distance")).alias("metres"),
    )
    return out.select("car_id", F.col("w.start").alias("window_start"), "readings", "avg_speed", "max_speed",
                      "metres")


def _top_speed_state(threshold: float, span_ms: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches)).sort_values(["time_ms", "distance", "speed"], kind="stable")
        rows = rows[rows["speed"].notna()]
        if state.exists:
            anchor, fired, times, speeds, dists = state.get
            times, speeds, dists = list(times), list(speeds), list(dists)
        else:
            anchor, fired, times, speeds, dists = None, 0, [], [], []
        out = []
        for t, s, d in zip(rows["time_ms"].tolist(), rows["speed"].astype(int).tolist(), rows["distance"].tolist()):
            times.append(t)
            speeds.append(s)
            dists.append(d)
            while times and times[0] <= t - span_ms:
                times.pop(0)
                speeds.pop(0)
                dists.pop(0)
            if anchor is None:
                anchor = d
                continue
            if d - anchor > threshold:
                fired += 1
                anchor = d
                best = max(range(len(speeds)), key=lambda i: (speeds[i], -i))
                out.append((key[0], fired, t, times[best], speeds[best], dists[best]))
        if anchor is not None:
            state.update((float(anchor), int(fired), times, speeds, dists))
        yield pd.DataFrame(out, columns=["car_id", "firing_no", "fire_time_ms", "time_ms", "speed", "distance"])

    return step


def top_speed_stream(readings: DataFrame, threshold: float = 50.0, span_ms: int = 10_000) -> DataFrame:
    """Delta-trigger firings with the fastest reading of the trailing span, on a stream."""
    return readings.groupBy("car_id").applyInPandasWithState(
        _top_speed_state(threshold, span_ms), TOP_SPEED_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout,
    )


def car_speed_windows(spark: SparkSession, readings: DataFrame, checkpoint: str, table: str, window_ms: int = STREAM_WINDOW_MS) -> DataFrame:
    """Window summaries of a stream of readings whose event time ascends; those whose window had closed are dropped.

    Whether a reading is late is decided row by row in delivery order (``_file``,
    ``_row``), so the result doesn't depend on how rows fall into batches.  The
    table holds a window's sums; the largest time in it is the largest seen, since
    a reading that advances the time is never late.  Returns all windows at the
    end of the input.
    """
    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        seen = None if current is None else current.agg(F.max("latest_ms")).first()[0]
        new = window_parts(readings_in_time(batch, window_ms, seen), window_ms)
        if current is None:
            return new
        return current.unionByName(new).groupBy("car_id", "start_ms").agg(
            *[F.sum(c).alias(c) for c in ("readings", "speeds", "total_speed")], F.max("max_speed").alias("max_speed"),
            F.min("least").alias("least"), F.max("most").alias("most"), F.max("latest_ms").alias("latest_ms"))

    return window_summary(merged_table(spark, readings, checkpoint, table, merge))
