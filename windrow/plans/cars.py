"""Connected-car jobs over ``car_readings`` (car_id, speed km/h, distance m, time_ms).

The delta-trigger jobs (``top_speed``, ``distance_milestones``) are sequential
per car and run as a sorted keyed scan; everything else is native aggregation
or windowing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.operators import delta_trigger
from windrow.operators.ordering import file_slices, running_aggregate
from windrow.operators.relational import max_by_row
from windrow.operators.udfs import reduce_associative
from windrow.operators.windows import epoch_bucket_ms, trailing_range_max
from windrow.tables import load, load_in_order

THRESHOLD_M = 50.0
SPAN_MS = 10_000
STREAM_WINDOW_MS = 10_000
SPEED_LIMIT = 100


def readings(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "car_readings")


def fastest_reading_per_car(df: DataFrame) -> DataFrame:
    """Each car's fastest reading; ties go to the smallest time_ms, then distance."""
    best = max_by_row(df.select("car_id", "speed", "distance", "time_ms"), ["car_id"], "speed",
                      [F.col("time_ms"), F.col("distance")])
    return best.select("car_id", "speed", "distance", "time_ms")


def car_speed_summary(df: DataFrame) -> DataFrame:
    """Per car: readings, min/max/total speed, first/last time and odometer at the first reading."""
    return df.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        F.sum("speed").cast("long").alias("total_speed"),
        F.min("time_ms").alias("first_time_ms"),
        F.max("time_ms").alias("last_time_ms"),
        F.min_by("distance", F.struct("time_ms", "distance")).alias("first_distance"),
    )


def car_trailing_max_speed(df: DataFrame, span_ms: int = SPAN_MS) -> DataFrame:
    """For every reading, the car's highest speed in the span up to and including it."""
    out = trailing_range_max(df.select("car_id", "time_ms", "speed", "distance"), ["car_id"], "time_ms",
                             "speed", span_ms, "max_speed_10s")
    return out.select("car_id", "time_ms", "speed", "distance", "max_speed_10s")


def car_speed_median(df: DataFrame) -> DataFrame:
    """Lower median speed per car (value at position ceil(n/2) of the sorted speeds).

    ``percentile_disc`` keeps a count per distinct value and merges partials,
    so a car with many readings but few distinct speeds stays small.
    """
    return (
        df.where(F.col("speed").isNotNull()).groupBy("car_id").agg(
            F.count("speed").alias("readings"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY speed)").cast("int").alias("median_speed"),
        )
    )


def car_count_windows(df: DataFrame, size: int = 50) -> DataFrame:
    """Per car, one summary for every ``size`` readings in time order; a partial last window is not emitted.

    Readings are ordered by time_ms, distance, then speed with nulls first.
    Positions come from the skew-safe ordinal operator, so a car with a large
    share of all readings is numbered across many tasks.
    """
    from windrow.operators.windows import count_windows

    order = [F.col("time_ms"), F.col("distance"), F.col("speed").asc_nulls_first()]
    out = count_windows(df.select("car_id", "speed", "distance", "time_ms"), ["car_id"], order, size, aggs=[
        F.min("time_ms").alias("first_time_ms"), F.max("time_ms").alias("last_time_ms"),
        F.avg("speed").alias("avg_speed"), (F.max("distance") - F.min("distance")).alias("metres"),
    ])
    return out.select("car_id", "window_no", "first_time_ms", "last_time_ms", F.col("cnt").alias("readings"),
                      "avg_speed", "metres")


def speeding_episodes(df: DataFrame, limit: int = SPEED_LIMIT, pause_ms: int = SPAN_MS) -> DataFrame:
    """Each unbroken stretch of readings above ``limit`` km/h, at most ``pause_ms`` apart, with its length and top speed.

    Readings of a car at one time count as one, with the highest speed; those
    without a speed don't count.  The reading before each one, and then the start
    of the stretch that it belongs to, are running maxima over slices of time, so
    a car is spread over many tasks.
    """
    merged = df.where("speed is not null").groupBy("car_id", "time_ms").agg(F.max("speed").alias("speed"))
    before = running_aggregate(merged, ["time_ms"], ["car_id"], value=F.struct("time_ms", "speed"), op="max", name="before", inclusive=False)
    goes_on = (F.col("before.speed") > limit) & (F.col("time_ms") - F.col("before.time_ms") <= pause_ms)
    fast = before.where(F.col("speed") > limit).select("car_id", "time_ms", "speed", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("time_ms")).alias("start"))
    within = running_aggregate(fast, ["time_ms"], ["car_id"], value="start", op="max", name="started_ms")
    return within.groupBy("car_id", "started_ms").agg(
        F.max("time_ms").alias("ended_ms"), F.count("*").alias("readings"), F.max("speed").alias("top_speed"))


def merge_spreads(parts: pd.DataFrame) -> pd.DataFrame:
    """One row per car from rows of ``readings, mean, squares`` over separate readings.

    ``squares`` is the sum of squared distances from the mean.  Merging it this way
    stays exact to rounding, where sums of squares of large values would not.
    """
    total = parts.assign(weighted=parts["readings"] * parts["mean"]).groupby("car_id", as_index=False).agg(readings=("readings", "sum"), weighted=("weighted", "sum"))
    total["mean"] = total["weighted"] / total["readings"]
    apart = parts.merge(total[["car_id", "mean"]], on="car_id", suffixes=("", "_all"))
    squares = (apart["squares"] + apart["readings"] * (apart["mean"] - apart["mean_all"]) ** 2).groupby(apart["car_id"]).sum()
    return total.assign(squares=total["car_id"].map(squares))[["car_id", "readings", "mean", "squares"]]


def car_speed_spread(df: DataFrame) -> DataFrame:
    """Per car: readings with a speed, their mean and standard deviation, by a user-defined fold."""
    single = df.where("speed is not null").select("car_id", F.lit(1).cast("long").alias("readings"), F.col("speed").cast("double").alias("mean"), F.lit(0.0).alias("squares"))
    merged = reduce_associative(single, ["car_id"], merge_spreads, "car_id long, readings long, mean double, squares double")
    return merged.select("car_id", "readings", F.col("mean").alias("avg_speed"), F.sqrt(F.col("squares") / F.col("readings")).alias("speed_spread"))


def window_parts(rows: DataFrame, window_ms: int = STREAM_WINDOW_MS) -> DataFrame:
    """Per car and tumbling window, sums and bounds that can be merged with those of further rows."""
    return rows.groupBy("car_id", epoch_bucket_ms(F.col("time_ms"), window_ms).alias("start_ms")).agg(
        F.count(F.lit(1)).alias("readings"), F.count("speed").alias("speeds"), F.sum("speed").alias("total_speed"), F.max("speed").alias("max_speed"),
        F.min("distance").alias("least"), F.max("distance").alias("most"), F.max("time_ms").alias("latest_ms"))


def window_summary(parts: DataFrame) -> DataFrame:
    """Per car and window: readings, average and largest speed and metres driven."""
    return parts.select("car_id", F.timestamp_millis("start_ms").alias("window_start"), "readings",
                        F.when(F.col("speeds") > 0, F.col("total_speed") / F.col("speeds")).alias("avg_speed"), "max_speed", (F.col("most") - F.col("least")).alias("metres"))


def readings_in_time(ordered: DataFrame, window_ms: int = STREAM_WINDOW_MS, seen_before: int | None = None) -> DataFrame:
    """The readings whose window was still open when they came, as a stream with ascending event time has them.

    ``ordered`` carries the delivery order in ``_file`` and ``_row``.  The
    watermark before a row is the largest time_ms of all earlier rows, those up
    to ``seen_before`` included; a row is dropped when its window ends at or
    before that watermark.
    """
    wm = running_aggregate(ordered, ["_file", "_row"], value="time_ms", op="max", name="_wm", inclusive=False,
                           slices=file_slices("_file", "_row"))
    wm = wm.withColumn("_wm", F.greatest("_wm", F.lit(seen_before).cast("long")))
    end = epoch_bucket_ms(F.col("time_ms"), window_ms) + F.lit(window_ms)
    return wm.where(F.col("_wm").isNull() | (end > F.col("_wm")))


def car_speed_windows_replay(ordered: DataFrame, window_ms: int = STREAM_WINDOW_MS) -> DataFrame:
    """Window summaries of readings in delivery order, late ones dropped."""
    return window_summary(window_parts(readings_in_time(ordered, window_ms), window_ms))


def car_count_window_job(spark: SparkSession, root: str) -> DataFrame:
    return car_count_windows(readings(spark, root))


def car_speed_spread_job(spark: SparkSession, root: str) -> DataFrame:
    return car_speed_spread(readings(spark, root))


def speeding_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    return speeding_episodes(readings(spark, root))


def top_speed_job(spark: SparkSession, root: str) -> DataFrame:
    return delta_trigger.top_speed(readings(spark, root), THRESHOLD_M, SPAN_MS)


def distance_milestones_job(spark: SparkSession, root: str) -> DataFrame:
    return delta_trigger.distance_milestones(readings(spark, root), THRESHOLD_M)


def fastest_reading_per_car_job(spark: SparkSession, root: str) -> DataFrame:
    return fastest_reading_per_car(readings(spark, root))


def car_speed_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return car_speed_summary(readings(spark, root))


def car_trailing_max_speed_job(spark: SparkSession, root: str) -> DataFrame:
    return car_trailing_max_speed(readings(spark, root))


def car_speed_median_job(spark: SparkSession, root: str) -> DataFrame:
    return car_speed_median(readings(spark, root))


def car_speed_windows_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return car_speed_windows_replay(load_in_order(spark, root, "car_readings"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FASTEST_READING_SQL = """
    SELECT car_id, speed, distance, time_ms FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY car_id ORDER BY speed DESC, time_ms, distance) AS rn
      FROM car_readings WHERE speed IS NOT NULL) WHERE rn = 1
"""

SPEED_SUMMARY_SQL = """
    SELECT car_id, COUNT(*) AS readings, MIN(speed) AS min_speed, MAX(speed) AS max_speed,
           SUM(speed)::BIGINT AS total_speed, MIN(time_ms) AS first_time_ms, MAX(time_ms) AS last_time_ms,
           arg_min(distance, (time_ms, distance)) AS first_distance
    FROM car_readings GROUP BY car_id
"""

TRAILING_MAX_SPEED_SQL = """
    SELECT car_id, time_ms, speed, distance,
           MAX(speed) OVER (PARTITION BY car_id ORDER BY time_ms RANGE BETWEEN 9999 PRECEDING AND CURRENT ROW)
             AS max_speed_10s
    FROM car_readings
"""

SPEED_MEDIAN_SQL = """
    SELECT car_id, COUNT(*) AS readings, list_sort(list(speed))[CAST(CEIL(COUNT(*) / 2.0) AS BIGINT)] AS median_speed
    FROM car_readings WHERE speed IS NOT NULL GROUP BY car_id
"""

CAR_COUNT_WINDOWS_SQL = """
    SELECT car_id, (rn - 1) // 50 + 1 AS window_no, MIN(time_ms) AS first_time_ms, MAX(time_ms) AS last_time_ms,
           COUNT(*) AS readings, AVG(speed) AS avg_speed, MAX(distance) - MIN(distance) AS metres
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY car_id ORDER BY time_ms, distance, speed NULLS FIRST) AS rn
          FROM car_readings)
    GROUP BY car_id, (rn - 1) // 50 HAVING COUNT(*) = 50
"""

SPEED_SPREAD_SQL = """
    SELECT car_id, COUNT(*) AS readings, AVG(speed) AS avg_speed, stddev_pop(speed) AS speed_spread
    FROM car_readings WHERE speed IS NOT NULL GROUP BY car_id
"""

SPEEDING_EPISODES_SQL = """
    WITH merged AS (SELECT car_id, time_ms, MAX(speed) AS speed FROM car_readings WHERE speed IS NOT NULL GROUP BY ALL),
    marked AS (SELECT *, speed > 100 AND NOT COALESCE(LAG(speed) OVER car > 100 AND time_ms - LAG(time_ms) OVER car <= 10000, FALSE) AS starts
               FROM merged WINDOW car AS (PARTITION BY car_id ORDER BY time_ms)),
    numbered AS (SELECT *, SUM(starts::INTEGER) OVER (PARTITION BY car_id ORDER BY time_ms) AS episode FROM marked)
    SELECT car_id, MIN(time_ms) AS started_ms, MAX(time_ms) AS ended_ms, COUNT(*) AS readings, MAX(speed) AS top_speed
    FROM numbered WHERE speed > 100 GROUP BY car_id, episode
"""

CAR_READINGS_SQL = "SELECT car_id, speed, distance, time_ms FROM car_readings"
