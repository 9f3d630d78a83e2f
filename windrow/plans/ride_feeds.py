"""Ride jobs fed by a message topic or raw trip files.

``popular_places_from_topic`` replays the topic in publication order with an
event-time watermark 60 s behind the largest event time seen so far: a record
counts in each of its sliding windows that the watermark has not yet closed.
The watermark before each record is a running maximum over the publication
order, computed with the skew-safe prefix operator, so the batch job gives the
exact result of a record-by-record replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.geo import CITY_GRID, Grid
from windrow.operators.ordering import running_aggregate
from windrow.plans.rides import CLEANSED_WIRE_VALUES_SQL, POPULAR_THRESHOLD, RIDES_TOPIC, cleansed_wire_values, count_places, ride_event_points
from windrow.sources.rides import RIDE_COLUMNS, convert_trips, event_time, wire_to_events
from windrow.sources.topic import read_topic, topic_records, write_topic
from windrow.tables import load

OUT_OF_ORDER_MS = 60_000
SIZE_MS = 15 * 60_000
SLIDE_MS = 5 * 60_000


def topic_ride_events(records: DataFrame, topic: str = RIDES_TOPIC) -> DataFrame:
    """Parsed ride events of ``topic`` with their publication coordinates."""
    recs = topic_records(records, topic)
    return wire_to_events(recs, "value", keep=("published_at", "kafka_partition", "msg_offset"))


def open_topic_windows(records: DataFrame, delay_ms: int = OUT_OF_ORDER_MS, grid: Grid = CITY_GRID, seen_before: int | None = None) -> DataFrame:
    """``cell, is_start, end_ms, cnt``: records per window that was still open when they came.

    The watermark before a record is ``delay_ms`` behind the largest event time of
    the records before it, those up to ``seen_before`` included.
    """
    events = topic_ride_events(records).withColumn("_ms", F.unix_millis("event_time"))
    ordered = running_aggregate(events, ["published_at", "kafka_partition", "msg_offset"], value="_ms", op="max", name="_seen", inclusive=False)
    watermark = F.greatest("_seen", F.lit(seen_before).cast("long")) - F.lit(delay_ms)
    start = F.col("is_start")
    lon = F.when(start, F.col("start_lon")).otherwise(F.col("end_lon"))
    lat = F.when(start, F.col("start_lat")).otherwise(F.col("end_lat"))
    points = ordered.select(grid.cell(lon, lat).alias("cell"), "is_start", "_ms", watermark.alias("_wm")).where(F.col("cell").isNotNull())
    # Window k of a record ends at the first slide boundary after it, plus k slides.
    first_end = (F.floor(F.col("_ms") / F.lit(SLIDE_MS)).cast("long") + 1) * F.lit(SLIDE_MS)
    ends = F.array(*[first_end + F.lit(k * SLIDE_MS) for k in range(SIZE_MS // SLIDE_MS)])
    windows = points.select("cell", "is_start", "_wm", F.explode(ends).alias("end_ms")).where(F.col("_wm").isNull() | (F.col("end_ms") > F.col("_wm")))
    return windows.groupBy("cell", "is_start", "end_ms").agg(F.count(F.lit(1)).alias("cnt"))


def places_of_windows(windows: DataFrame, threshold: int = POPULAR_THRESHOLD, grid: Grid = CITY_GRID) -> DataFrame:
    """Popular places from counts per cell, flag and end of window."""
    return windows.where(F.col("cnt") >= threshold).select(
        grid.centre_lon(F.col("cell")).alias("cell_lon"), grid.centre_lat(F.col("cell")).alias("cell_lat"),
        F.timestamp_millis(F.col("end_ms")).alias("window_end"), "is_start", "cnt")


def popular_places_from_topic(records: DataFrame, threshold: int = POPULAR_THRESHOLD, delay_ms: int = OUT_OF_ORDER_MS,
                              grid: Grid = CITY_GRID) -> DataFrame:
    """Popular places over the topic on event time with a bounded out-of-order delay."""
    return places_of_windows(open_topic_windows(records, delay_ms, grid), threshold, grid)


def publish_cleansed_rides(events: DataFrame, target: str, topic: str = RIDES_TOPIC) -> None:
    """Publish the events inside the city to the ride topic, beside what it holds."""
    write_topic(cleansed_wire_values(events), target, topic)


def popular_places_all_feeds(spark: SparkSession, source: str, topic: str = RIDES_TOPIC, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Popular places over every record of the ride topic from the earliest offset, whoever published it and however late."""
    events = topic_ride_events(read_topic(spark, source, topic))
    return count_places(ride_event_points(events.where("event_time is not null")), threshold)


def merge_ride_feeds(events: DataFrame, records: DataFrame) -> DataFrame:
    """Table events and topic events as one set, tagged by source; duplicates stay."""
    cols = ["ride_id", "is_start", "event_time", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_count"]
    table = events.select(F.lit("table").alias("source"), event_time(F.col("is_start")).alias("event_time"),
                          *[c for c in RIDE_COLUMNS if c in cols and c != "event_time"])
    topic = topic_ride_events(records).select(F.lit("topic").alias("source"), *cols)
    return table.select("source", *cols).unionByName(topic)


def popular_places_from_topic_job(spark: SparkSession, root: str) -> DataFrame:
    return popular_places_from_topic(load(spark, root, "topic_records"))


def merge_ride_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    return merge_ride_feeds(load(spark, root, "ride_events"), load(spark, root, "topic_records"))


def trip_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    events, _ = convert_trips(load(spark, root, "trip_lines"))
    return events


def write_trip_conversion(spark: SparkSession, root: str, events_path: str, quarantine_path: str) -> None:
    """Convert trip lines and write the events and the rejected lines as tables."""
    events, rejected = convert_trips(load(spark, root, "trip_lines"))
    events.write.mode("errorifexists").parquet(events_path)
    rejected.write.mode("errorifexists").parquet(quarantine_path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TOPIC_EVENTS = """
    SELECT published_at, kafka_partition, msg_offset, ride_id, kind = 'START' AS is_start, event_time,
           CASE WHEN kind = 'START' THEN event_time
                WHEN other_time = TIMESTAMP '1970-01-01 00:00:00' THEN NULL ELSE other_time END AS start_time,
           CASE WHEN kind = 'START' THEN NULL ELSE event_time END AS end_time,
           start_lon, start_lat, end_lon, end_lat, passenger_count
    FROM (
      SELECT published_at, kafka_partition, msg_offset, len(f) AS n,
             TRY_CAST(trim(f[1]) AS BIGINT) AS ride_id, trim(f[2]) AS kind,
             try_strptime(trim(f[3]), '%Y-%m-%d %H:%M:%S') AS event_time,
             try_strptime(trim(f[4]), '%Y-%m-%d %H:%M:%S') AS other_time,
             TRY_CAST(trim(f[5]) AS DOUBLE) AS start_lon, TRY_CAST(trim(f[6]) AS DOUBLE) AS start_lat,
             TRY_CAST(trim(f[7]) AS DOUBLE) AS end_lon, TRY_CAST(trim(f[8]) AS DOUBLE) AS end_lat,
             trim(f[9]) AS p_text, TRY_CAST(trim(f[9]) AS INTEGER) AS passenger_count
      FROM (SELECT *, string_split(value, ',') AS f FROM topic_records WHERE topic = 'rides-cleansed'))
    WHERE n = 9 AND ride_id IS NOT NULL AND kind IN ('START', 'END') AND event_time IS NOT NULL
      AND other_time IS NOT NULL AND start_lon IS NOT NULL AND start_lat IS NOT NULL
      AND end_lon IS NOT NULL AND end_lat IS NOT NULL AND (p_text = '' OR passenger_count IS NOT NULL)
"""

POPULAR_PLACES_ALL_FEEDS_SQL = f"""
    WITH feeds AS (SELECT NULL AS published_at, 0 AS kafka_partition, 0 AS msg_offset, value FROM topic_records WHERE topic = 'rides-cleansed'
                   UNION ALL SELECT NULL, 0, 0, value FROM ({CLEANSED_WIRE_VALUES_SQL})),
    ev AS ({_TOPIC_EVENTS.replace("topic_records WHERE topic = 'rides-cleansed'", "feeds")}),
    places AS (
      SELECT is_start, epoch_ms(event_time) AS ms, (LEAST(FLOOR((lat - 40.50::DOUBLE) / 0.005::DOUBLE), 89) * 120
             + LEAST(FLOOR((lon + 74.30::DOUBLE) / 0.005::DOUBLE), 119))::INTEGER AS cell
      FROM (SELECT *, CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon, CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat FROM ev)
      WHERE lon BETWEEN -74.30::DOUBLE AND -73.70::DOUBLE AND lat BETWEEN 40.50::DOUBLE AND 40.95::DOUBLE)
    SELECT -74.30::DOUBLE + (cell % 120 + 0.5::DOUBLE) * 0.005::DOUBLE AS cell_lon,
           40.50::DOUBLE + (cell // 120 + 0.5::DOUBLE) * 0.005::DOUBLE AS cell_lat,
           to_timestamp((ms // 300000 + 1 + k) * 300) AS window_end, is_start, COUNT(*) AS cnt
    FROM places, (SELECT UNNEST([0, 1, 2]) AS k) GROUP BY ALL HAVING COUNT(*) >= 20
"""

POPULAR_PLACES_FROM_TOPIC_SQL = f"""
    WITH ev AS ({_TOPIC_EVENTS}),
    wm AS (
      SELECT *, MAX(epoch_ms(event_time)) OVER (ORDER BY published_at, kafka_partition, msg_offset
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000 AS watermark,
             CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
             CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat
      FROM ev),
    cells AS (
      SELECT is_start, epoch_ms(event_time) AS ms, watermark,
             (LEAST(FLOOR((lat - 40.50::DOUBLE) / 0.005::DOUBLE), 89) * 120
              + LEAST(FLOOR((lon + 74.30::DOUBLE) / 0.005::DOUBLE), 119))::INTEGER AS cell
      FROM wm WHERE lon BETWEEN -74.30::DOUBLE AND -73.70::DOUBLE AND lat BETWEEN 40.50::DOUBLE AND 40.95::DOUBLE),
    win AS (
      SELECT cell, is_start, (ms // 300000 + 1 + k) * 300000 AS end_ms, watermark
      FROM cells, (SELECT UNNEST([0, 1, 2]) AS k))
    SELECT -74.30::DOUBLE + (cell % 120 + 0.5::DOUBLE) * 0.005::DOUBLE AS cell_lon,
           40.50::DOUBLE + (cell // 120 + 0.5::DOUBLE) * 0.005::DOUBLE AS cell_lat,
           to_timestamp(end_ms / 1000) AS window_end, is_start, COUNT(*) AS cnt
    FROM win WHERE watermark IS NULL OR end_ms > watermark
    GROUP BY cell, is_start, end_ms HAVING COUNT(*) >= 20
"""

MERGED_FEEDS_SQL = f"""
    SELECT 'table' AS source, ride_id, is_start, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time,
           start_lon, start_lat, end_lon, end_lat, passenger_count FROM ride_events
    UNION ALL
    SELECT 'topic', ride_id, is_start, event_time, start_lon, start_lat, end_lon, end_lat, passenger_count
    FROM ({_TOPIC_EVENTS})
"""

TRIP_EVENTS_SQL = r"""
    WITH l AS (
      SELECT ROW_NUMBER() OVER (ORDER BY file_name, line_no) AS ride_id,
             string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM trip_lines),
    p AS (
      SELECT ride_id, len(f) AS n,
             try_strptime(trim(f[2]), '%Y-%m-%d %H:%M:%S') AS pickup,
             try_strptime(trim(f[3]), '%Y-%m-%d %H:%M:%S') AS dropoff,
             TRY_CAST(trim(f[4]) AS INTEGER) AS passenger_count,
             TRY_CAST(trim(f[6]) AS DOUBLE) AS start_lon, TRY_CAST(trim(f[7]) AS DOUBLE) AS start_lat,
             TRY_CAST(trim(f[10]) AS DOUBLE) AS end_lon, TRY_CAST(trim(f[11]) AS DOUBLE) AS end_lat
      FROM l),
    ok AS (
      SELECT * FROM p WHERE n >= 11 AND pickup IS NOT NULL AND dropoff IS NOT NULL AND passenger_count IS NOT NULL
        AND start_lon IS NOT NULL AND start_lat IS NOT NULL AND end_lon IS NOT NULL AND end_lat IS NOT NULL)
    SELECT ride_id, TRUE AS is_start, pickup AS event_time, NULL::TIMESTAMP AS other_time,
           start_lon, start_lat, end_lon, end_lat, passenger_count FROM ok
    UNION ALL
    SELECT ride_id, FALSE, dropoff, pickup, start_lon, start_lat, end_lon, end_lat, passenger_count FROM ok
"""
