"""Taxi ride jobs: cleansing, grid cells, popular places, per-taxi reports.

Input: ``ride_events`` with ride_id, is_start, start_time, end_time, the four
coordinates, passenger_count, taxi_id and driver_id.  A START event refers to
the pick-up time and point, an END event to the drop-off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.dates import day_of
from windrow.functions.geo import CITY, CITY_GRID, Box, Grid, haversine_km, is_origin
from windrow.operators.ordering import first_per_group, running_aggregate, sort_events, top_n_ranked
from windrow.operators.partitioning import partition_by_hash, partition_counts, rebalance
from windrow.operators.relational import global_aggregate
from windrow.session import scratch_path
from windrow.sources.index import document_id, read_bulk, write_bulk
from windrow.sources.rides import RIDE_COLUMNS, event_time, to_wire_line
from windrow.sources.topic import FILE_PREFIX, read_topic, write_topic
from windrow.tables import load

POPULAR_THRESHOLD = 20
WINDOW_SIZE = "15 minutes"
WINDOW_SLIDE = "5 minutes"
RIDES_TOPIC = "rides-cleansed"
INDEX_NAME = "nyc-places"
INDEX_TYPE = "popular-locations"


def rides(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "ride_events")


# ---------------------------------------------------------------- cleansing

def ride_cleansing(events: DataFrame, box: Box = CITY) -> DataFrame:
    """Events whose pick-up and drop-off points both lie inside ``box`` (inclusive)."""
    keep = box.contains(F.col("start_lon"), F.col("start_lat")) & box.contains(F.col("end_lon"), F.col("end_lat"))
    return events.where(keep).select(*RIDE_COLUMNS)


def ride_event_points(events: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Each event's time and point (pick-up on START, drop-off on END), cell and cell centre."""
    start = F.col("is_start")
    lon = F.when(start, F.col("start_lon")).otherwise(F.col("end_lon"))
    lat = F.when(start, F.col("start_lat")).otherwise(F.col("end_lat"))
    pts = events.select("ride_id", "is_start", event_time(start).alias("event_time"),
                        lon.alias("lon"), lat.alias("lat"))
    pts = pts.withColumn("cell", grid.cell(F.col("lon"), F.col("lat")))
    return pts.withColumn("cell_lon", grid.centre_lon(F.col("cell"))).withColumn(
        "cell_lat", grid.centre_lat(F.col("cell"))
    )


def count_places(points: DataFrame, threshold: int = POPULAR_THRESHOLD, grid: Grid = CITY_GRID,
                 size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per (cell, is_start, sliding window): event count, kept when >= threshold.

    Works on batch and streaming frames alike (on a stream, set a watermark on
    ``event_time`` first).  The sliding window is an ``Expand`` in front of a
    partial aggregate, so a busy cell is combined before the shuffle.
    """
    counted = (
        points.where(F.col("cell").isNotNull())
        .groupBy("cell", "is_start", F.window("event_time", size, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") >= threshold)
    )
    return counted.select(
        grid.centre_lon(F.col("cell")).alias("cell_lon"),
        grid.centre_lat(F.col("cell")).alias("cell_lat"),
        F.col("w.end").alias("window_end"),
        "is_start",
        "cnt",
    )


def popular_places(events: DataFrame, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Every 5 minutes, cells with at least ``threshold`` departures or arrivals in the last 15."""
    return count_places(ride_event_points(ride_cleansing(events)), threshold)


def top_places_per_window(events: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest (cell, START/END) groups of every 15-minute window sliding by 5 minutes.

    The ranking form of popular places: counts per cell and window as in
    ``popular_places`` without a threshold, then the top ``n`` per window end
    by count, ties to the smaller cell centre (longitude, then latitude), then
    END before START.  The per-window top-k is planned as a group limit, so
    only ``n`` rows per window leave each task before the final ranking.
    """
    counts = count_places(ride_event_points(ride_cleansing(events)), threshold=1)
    order = [F.col("cnt").desc(), F.col("cell_lon"), F.col("cell_lat"), F.col("is_start")]
    top = first_per_group(counts, ["window_end"], order, n, name="rank")
    return top.select("window_end", F.col("rank").cast("int"), "cell_lon", "cell_lat", "is_start", "cnt")


def place_documents(places: DataFrame) -> DataFrame:
    """Search documents of popular places: all fields strings, ``location`` is "lat,lon"."""
    location = F.format_string("%.4f,%.4f", F.col("cell_lat"), F.col("cell_lon"))
    time = F.unix_millis(F.col("window_end")).cast("string")
    flag = F.when(F.col("is_start"), F.lit("true")).otherwise(F.lit("false"))
    docs = places.select(time.alias("time"), location.alias("location"), flag.alias("is_start"),
                         F.col("cnt").cast("string").alias("cnt"))
    return docs.select(document_id(F.col("location"), F.col("time"), F.col("is_start")).alias("doc_id"),
                       "time", "location", "is_start", "cnt")


def cleansed_wire_values(events: DataFrame) -> DataFrame:
    """Cleansed events as wire-format message values."""
    kept = ride_cleansing(events)
    return kept.select(to_wire_line(kept).alias("value"))


# ---------------------------------------------------------------- reports

def busy_taxis(events: DataFrame, threshold: int = 20) -> DataFrame:
    """Taxis that started at least ``threshold`` distinct rides on one UTC day."""
    starts = events.where(F.col("is_start"))
    return (
        starts.groupBy("taxi_id", day_of(F.col("start_time")).alias("day"))
        .agg(F.count_distinct("ride_id").alias("rides"))
        .where(F.col("rides") >= threshold)
    )


def driver_shift_summary(events: DataFrame) -> DataFrame:
    """Per driver and UTC day of pick-up: rides, passengers, first pick-up, last drop-off, first taxi."""
    starts = events.where(F.col("is_start")).select(*RIDE_COLUMNS).distinct()
    last_end = (
        events.where(~F.col("is_start")).groupBy("ride_id").agg(F.max("end_time").alias("ride_end"))
    )
    joined = starts.join(last_end, "ride_id", "left")
    return joined.groupBy("driver_id", day_of(F.col("start_time")).alias("day")).agg(
        F.count_distinct("ride_id").alias("rides"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("long").alias("passengers"),
        F.min("start_time").alias("first_start"),
        F.max("ride_end").alias("last_end"),
        F.min_by("taxi_id", F.struct("start_time", "ride_id")).alias("first_taxi_id"),
    )


def _one_row_per_ride(rows: DataFrame, cols: list[str]) -> DataFrame:
    """One whole row per ride_id (the smallest, so the choice is stable); partial aggregate."""
    picked = rows.groupBy("ride_id").agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("_r"))
    return picked.select("ride_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def trip_durations(events: DataFrame) -> DataFrame:
    """START and END of each ride paired into one trip with its duration in seconds."""
    start_cols = ["taxi_id", "start_time", "passenger_count", "start_lon", "start_lat", "end_lon", "end_lat"]
    starts = _one_row_per_ride(events.where(F.col("is_start")), start_cols)
    ends = events.where(~F.col("is_start")).groupBy("ride_id").agg(F.min("end_time").alias("end_time"))
    trips = starts.join(ends, "ride_id", "inner")
    duration = (F.unix_micros(F.col("end_time")) - F.unix_micros(F.col("start_time")))
    return trips.select(
        "ride_id", "taxi_id", "start_time", "end_time",
        F.floor(duration / F.lit(1_000_000)).cast("long").alias("duration_s"),
        "passenger_count", "start_lon", "start_lat", "end_lon", "end_lat",
    )


def unfinished_rides(events: DataFrame) -> DataFrame:
    """Rides with a START event and no END event."""
    starts = _one_row_per_ride(events.where(F.col("is_start")), ["taxi_id", "start_time", "start_lon", "start_lat"])
    ended = events.where(~F.col("is_start")).select("ride_id")
    return starts.join(ended, "ride_id", "left_anti").select("ride_id", "taxi_id", "start_time", "start_lon", "start_lat")


def taxi_idle_gaps(events: DataFrame) -> DataFrame:
    """Idle seconds between a taxi's trip drop-off and its next trip's pick-up.

    Trips are ordered per taxi by (start_time, ride_id); the trip before a
    trip is the largest (start_time, ride_id, end_time) among the earlier
    ones, a running maximum computed with the skew-safe prefix operator, so
    a busy taxi is spread over many tasks and no self-join is needed.
    """
    trips = trip_durations(events).select("taxi_id", "ride_id", "start_time", "end_time")
    prev = F.struct(F.col("start_time").alias("s"), F.col("ride_id").alias("r"), F.col("end_time").alias("e"))
    with_prev = running_aggregate(trips, ["start_time", "ride_id"], ["taxi_id"], value=prev, op="max",
                                  name="_prev", inclusive=False)
    gap = F.unix_micros(F.col("start_time")) - F.unix_micros(F.col("_prev.e"))
    return with_prev.where(F.col("_prev").isNotNull()).select(
        "taxi_id", "ride_id", F.col("_prev.r").alias("prev_ride_id"),
        F.floor(gap / F.lit(1_000_000)).cast("long").alias("idle_s"))


def taxi_passenger_running_total(events: DataFrame) -> DataFrame:
    """Per taxi, in pick-up order, the passengers carried so far, one row per ride.

    Each ride's START row is taken once (as in ``trip_durations``); rides are
    ordered per taxi by (start_time, ride_id) and summed with the skew-safe
    running aggregate, so a taxi with a large share of all rides is spread
    over many tasks.  A null passenger count adds nothing.
    """
    starts = _one_row_per_ride(events.where(F.col("is_start")), ["taxi_id", "start_time", "passenger_count"])
    counted = starts.withColumn("_p", F.coalesce(F.col("passenger_count").cast("long"), F.lit(0)))
    total = running_aggregate(counted, ["start_time", "ride_id"], ["taxi_id"], value="_p", op="sum",
                              name="running_passengers")
    return total.select("taxi_id", "ride_id", "start_time", "passenger_count",
                        F.col("running_passengers").cast("long"))


def ride_distance_km(events: DataFrame) -> DataFrame:
    """Great-circle km between pick-up and drop-off of each ride with a START row."""
    starts = _one_row_per_ride(events.where(F.col("is_start")), ["start_lon", "start_lat", "end_lon", "end_lat"])
    lost = is_origin(F.col("start_lon"), F.col("start_lat")) | is_origin(F.col("end_lon"), F.col("end_lat"))
    dist = haversine_km(F.col("start_lon"), F.col("start_lat"), F.col("end_lon"), F.col("end_lat"))
    return starts.select("ride_id", F.when(~lost, dist).alias("distance_km"))


def first_rides(events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` earliest START events by (start_time, ride_id), ranked from 1."""
    starts = events.where(F.col("is_start")).select("ride_id", "start_time", "taxi_id", "start_lon", "start_lat")
    ranked = top_n_ranked(starts, n, [F.col("start_time"), F.col("ride_id")], name="rank")
    return ranked.select("rank", "ride_id", "start_time", "taxi_id", "start_lon", "start_lat")


def ride_totals(events: DataFrame) -> DataFrame:
    """One summary row over all events; no row for an empty input."""
    ev = event_time(F.col("is_start"))
    return global_aggregate(events, [
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_start")).alias("starts"),
        F.count_if(~F.col("is_start")).alias("ends"),
        F.sum(F.when(F.col("is_start"), F.col("passenger_count"))).cast("long").alias("passengers"),
        F.min(ev).alias("first_event"),
        F.max(ev).alias("last_event"),
    ])


def dedup_ride_events(events: DataFrame) -> DataFrame:
    """One whole row per (ride_id, is_start)."""
    return events.dropDuplicates(["ride_id", "is_start"]).select(*RIDE_COLUMNS)


def distinct_ride_events(events: DataFrame) -> DataFrame:
    """Exact duplicate rows removed (nulls compare equal)."""
    return events.select(*RIDE_COLUMNS).distinct()


def hash_partition_rides(events: DataFrame, n: int = 16) -> DataFrame:
    """Events spread over ``n`` partitions by taxi, with the partition number."""
    return partition_by_hash(events.select(*RIDE_COLUMNS), ["taxi_id"], n)


def write_hash_partitioned(partitioned: DataFrame, path: str) -> None:
    """Write ``hash_partition_rides`` output with one folder per partition number.

    The rows already sit in their partitions, so each task writes one folder.
    """
    partitioned.write.mode("errorifexists").partitionBy("partition").parquet(path)


def partition_row_counts(events: DataFrame, n: int = 16) -> DataFrame:
    """Rows per partition after an even, key-less spread over ``n`` partitions."""
    return partition_counts(rebalance(events, n), n)


def sorted_ride_events(events: DataFrame) -> DataFrame:
    """Every event numbered 1..n by (event time, ride_id, END before START); null times first."""
    with_time = events.select(event_time(F.col("is_start")).alias("event_time"), *RIDE_COLUMNS)
    # Rows that tie on (event time, ride_id, is_start) but differ elsewhere are ordered by
    # their remaining columns, so the numbering is deterministic.
    rest = [F.col(c) for c in RIDE_COLUMNS if c not in ("ride_id", "is_start")]
    seq = sort_events(with_time, [F.col("event_time"), F.col("ride_id"), F.col("is_start"), *rest], name="seq")
    return seq.select("seq", "event_time", *RIDE_COLUMNS)


def write_sorted_events(sorted_events: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write events so that files, read in name order, list rows in ``seq`` order."""
    n = partitions or int(sorted_events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_events.repartitionByRange(n, "seq").sortWithinPartitions("seq").write.mode("errorifexists").parquet(path)


# ---------------------------------------------------------------- jobs

def ride_cleansing_job(spark: SparkSession, root: str) -> DataFrame:
    return ride_cleansing(rides(spark, root))


def ride_event_points_job(spark: SparkSession, root: str) -> DataFrame:
    return ride_event_points(rides(spark, root))


def popular_places_job(spark: SparkSession, root: str) -> DataFrame:
    return popular_places(rides(spark, root))


def top_places_per_window_job(spark: SparkSession, root: str) -> DataFrame:
    return top_places_per_window(rides(spark, root))


def popular_places_to_index_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the written bulk files."""
    path, fields = scratch_path(spark, "place-documents"), ["time", "location", "is_start", "cnt"]
    write_bulk(place_documents(popular_places(rides(spark, root))), path, INDEX_NAME, INDEX_TYPE, fields)
    return read_bulk(spark, path, fields)


def ride_cleansing_to_topic_job(spark: SparkSession, root: str) -> DataFrame:
    """The values of the topic that the rides were published to."""
    target = FILE_PREFIX + scratch_path(spark, "topics")
    write_topic(cleansed_wire_values(rides(spark, root)), target, RIDES_TOPIC)
    return read_topic(spark, target, RIDES_TOPIC).select("value")


def busy_taxis_job(spark: SparkSession, root: str) -> DataFrame:
    return busy_taxis(rides(spark, root))


def driver_shift_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_shift_summary(rides(spark, root))


def taxi_idle_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return taxi_idle_gaps(rides(spark, root))


def taxi_passenger_running_total_job(spark: SparkSession, root: str) -> DataFrame:
    return taxi_passenger_running_total(rides(spark, root))


def ride_distance_km_job(spark: SparkSession, root: str) -> DataFrame:
    return ride_distance_km(rides(spark, root))


def first_rides_job(spark: SparkSession, root: str) -> DataFrame:
    return first_rides(rides(spark, root))


def ride_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return ride_totals(rides(spark, root))


def dedup_ride_events_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup_ride_events(rides(spark, root))


def distinct_ride_events_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_ride_events(rides(spark, root))


def hash_partition_rides_job(spark: SparkSession, root: str) -> DataFrame:
    return hash_partition_rides(rides(spark, root))


def partition_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return partition_row_counts(rides(spark, root))


def sorted_ride_events_job(spark: SparkSession, root: str) -> DataFrame:
    """The events as written for replay."""
    path = scratch_path(spark, "sorted-events")
    write_sorted_events(sorted_ride_events(rides(spark, root)), path)
    return spark.read.parquet(path)


def trip_durations_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_durations(rides(spark, root))


def unfinished_rides_job(spark: SparkSession, root: str) -> DataFrame:
    return unfinished_rides(rides(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements over tables registered under their own names; tests compare the
# jobs above with them.

_IN_CITY = """
    start_lon BETWEEN -74.30::DOUBLE AND -73.70::DOUBLE AND start_lat BETWEEN 40.50::DOUBLE AND 40.95::DOUBLE
    AND end_lon BETWEEN -74.30::DOUBLE AND -73.70::DOUBLE AND end_lat BETWEEN 40.50::DOUBLE AND 40.95::DOUBLE
"""

CLEANSED_RIDES_SQL = f"SELECT * FROM ride_events WHERE {_IN_CITY}"

_POINTS = """
    SELECT ride_id, is_start, event_time, lon, lat, cell,
           CASE WHEN cell IS NOT NULL THEN -74.30::DOUBLE + (cell % 120 + 0.5::DOUBLE) * 0.005::DOUBLE END AS cell_lon,
           CASE WHEN cell IS NOT NULL THEN 40.50::DOUBLE + (cell // 120 + 0.5::DOUBLE) * 0.005::DOUBLE END AS cell_lat
    FROM (
      SELECT *, CASE WHEN lon BETWEEN -74.30::DOUBLE AND -73.70::DOUBLE AND lat BETWEEN 40.50::DOUBLE AND 40.95::DOUBLE
                THEN (LEAST(FLOOR((lat - 40.50::DOUBLE) / 0.005::DOUBLE), 89) * 120
                      + LEAST(FLOOR((lon + 74.30::DOUBLE) / 0.005::DOUBLE), 119))::INTEGER END AS cell
      FROM (SELECT ride_id, is_start,
                   CASE WHEN is_start THEN start_time ELSE end_time END AS event_time,
                   CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
                   CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat
            FROM {source}) p
    ) q
"""

RIDE_EVENT_POINTS_SQL = _POINTS.format(source="ride_events")

POPULAR_PLACES_SQL = f"""
    WITH pts AS ({_POINTS.format(source="(" + CLEANSED_RIDES_SQL + ")")}),
    win AS (
      SELECT cell_lon, cell_lat, is_start,
             (FLOOR(epoch_ms(event_time) / 300000)::BIGINT + 1 + k) * 300000 AS end_ms
      FROM pts, (SELECT UNNEST([0, 1, 2]) AS k) ks
      WHERE cell IS NOT NULL AND event_time IS NOT NULL
    )
    SELECT cell_lon, cell_lat, to_timestamp(end_ms / 1000) AS window_end, is_start, COUNT(*) AS cnt
    FROM win GROUP BY cell_lon, cell_lat, end_ms, is_start HAVING COUNT(*) >= 20
"""

TOP_PLACES_PER_WINDOW_SQL = f"""
    WITH pts AS ({_POINTS.format(source="(" + CLEANSED_RIDES_SQL + ")")}),
    win AS (
      SELECT cell_lon, cell_lat, is_start, (FLOOR(epoch_ms(event_time) / 300000)::BIGINT + 1 + k) * 300000 AS end_ms
      FROM pts, (SELECT UNNEST([0, 1, 2]) AS k) ks
      WHERE cell IS NOT NULL AND event_time IS NOT NULL),
    counts AS (SELECT cell_lon, cell_lat, is_start, end_ms, COUNT(*) AS cnt FROM win GROUP BY ALL)
    SELECT to_timestamp(end_ms / 1000) AS window_end, rank::INTEGER AS rank, cell_lon, cell_lat, is_start, cnt FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY end_ms ORDER BY cnt DESC, cell_lon, cell_lat, is_start) AS rank
      FROM counts) WHERE rank <= 3
"""

CLEANSED_WIRE_VALUES_SQL = f"""
    SELECT concat_ws(',', ride_id::VARCHAR, CASE WHEN is_start THEN 'START' ELSE 'END' END,
             COALESCE(strftime(CASE WHEN is_start THEN start_time ELSE end_time END AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), ''),
             CASE WHEN is_start THEN '1970-01-01 00:00:00'
                  ELSE strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') END,
             printf('%.6f', start_lon), printf('%.6f', start_lat), printf('%.6f', end_lon), printf('%.6f', end_lat),
             COALESCE(passenger_count::VARCHAR, '')) AS value
    FROM ride_events WHERE {_IN_CITY}
"""

BUSY_TAXIS_SQL = """
    SELECT taxi_id, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(DISTINCT ride_id) AS rides
    FROM ride_events WHERE is_start GROUP BY 1, 2 HAVING COUNT(DISTINCT ride_id) >= 20
"""

DRIVER_SHIFT_SUMMARY_SQL = """
    WITH s AS (SELECT DISTINCT * FROM ride_events WHERE is_start),
         e AS (SELECT ride_id, MAX(end_time) AS ride_end FROM ride_events WHERE NOT is_start GROUP BY ride_id)
    SELECT driver_id, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(DISTINCT s.ride_id) AS rides,
           COALESCE(SUM(passenger_count), 0)::BIGINT AS passengers, MIN(start_time) AS first_start,
           MAX(ride_end) AS last_end, arg_min(taxi_id, (start_time, s.ride_id)) AS first_taxi_id
    FROM s LEFT JOIN e ON s.ride_id = e.ride_id GROUP BY 1, 2
"""

_TRIPS = """
    WITH s AS (
      SELECT ride_id,
             first(taxi_id ORDER BY taxi_id, start_time, passenger_count NULLS FIRST, start_lon, start_lat, end_lon, end_lat) AS taxi_id,
             first(start_time ORDER BY taxi_id, start_time, passenger_count NULLS FIRST, start_lon, start_lat, end_lon, end_lat) AS start_time,
             first(passenger_count ORDER BY taxi_id, start_time, passenger_count NULLS FIRST, start_lon, start_lat, end_lon, end_lat) AS passenger_count,
             first(start_lon ORDER BY taxi_id, start_time, passenger_count NULLS FIRST, start_lon, start_lat, end_lon, end_lat) AS start_lon,
             first(start_lat ORDER BY taxi_id, start_time, passenger_count NULLS FIRST, start_lon, start_lat, end_lon, end_lat) AS start_lat,
             first(end_lon ORDER BY taxi_id, start_time, passenger_count NULLS FIRST, start_lon, start_lat, end_lon, end_lat) AS end_lon,
             first(end_lat ORDER BY taxi_id, start_time, passenger_count NULLS FIRST, start_lon, start_lat, end_lon, end_lat) AS end_lat
      FROM ride_events WHERE is_start GROUP BY ride_id),
    e AS (SELECT ride_id, MIN(end_time) AS end_time FROM ride_events WHERE NOT is_start GROUP BY ride_id),
    trips AS (
      SELECT s.ride_id, taxi_id, start_time, end_time,
             FLOOR((epoch_us(end_time) - epoch_us(start_time)) / 1000000)::BIGINT AS duration_s,
             passenger_count, start_lon, start_lat, end_lon, end_lat
      FROM s JOIN e ON s.ride_id = e.ride_id)
"""

TRIP_DURATIONS_SQL = _TRIPS + " SELECT * FROM trips"

TAXI_IDLE_GAPS_SQL = _TRIPS + """
    SELECT taxi_id, ride_id, prev_ride_id, idle_s FROM (
      SELECT taxi_id, ride_id,
             LAG(ride_id) OVER (PARTITION BY taxi_id ORDER BY start_time, ride_id) AS prev_ride_id,
             FLOOR((epoch_us(start_time) - epoch_us(LAG(end_time) OVER (PARTITION BY taxi_id ORDER BY start_time, ride_id)))
                   / 1000000)::BIGINT AS idle_s
      FROM trips) WHERE prev_ride_id IS NOT NULL
"""

PASSENGER_RUNNING_TOTAL_SQL = """
    WITH s AS (
      SELECT ride_id,
             first(taxi_id ORDER BY taxi_id, start_time, passenger_count NULLS FIRST) AS taxi_id,
             first(start_time ORDER BY taxi_id, start_time, passenger_count NULLS FIRST) AS start_time,
             first(passenger_count ORDER BY taxi_id, start_time, passenger_count NULLS FIRST) AS passenger_count
      FROM ride_events WHERE is_start GROUP BY ride_id)
    SELECT taxi_id, ride_id, start_time, passenger_count,
           SUM(COALESCE(passenger_count, 0)) OVER (PARTITION BY taxi_id ORDER BY start_time, ride_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
             AS running_passengers
    FROM s
"""

UNFINISHED_RIDES_SQL = """
    SELECT ride_id,
           first(taxi_id ORDER BY taxi_id, start_time, start_lon, start_lat) AS taxi_id,
           first(start_time ORDER BY taxi_id, start_time, start_lon, start_lat) AS start_time,
           first(start_lon ORDER BY taxi_id, start_time, start_lon, start_lat) AS start_lon,
           first(start_lat ORDER BY taxi_id, start_time, start_lon, start_lat) AS start_lat
    FROM ride_events WHERE is_start
      AND ride_id NOT IN (SELECT ride_id FROM ride_events WHERE NOT is_start)
    GROUP BY ride_id
"""

RIDE_DISTANCE_KM_SQL = """
    WITH s AS (SELECT ride_id, first(start_lon ORDER BY start_lon, start_lat, end_lon, end_lat) AS lon1,
                      first(start_lat ORDER BY start_lon, start_lat, end_lon, end_lat) AS lat1,
                      first(end_lon ORDER BY start_lon, start_lat, end_lon, end_lat) AS lon2,
                      first(end_lat ORDER BY start_lon, start_lat, end_lon, end_lat) AS lat2
               FROM ride_events WHERE is_start GROUP BY ride_id)
    SELECT ride_id,
           CASE WHEN (lon1 = 0 AND lat1 = 0) OR (lon2 = 0 AND lat2 = 0) THEN NULL ELSE
           2 * 6371.0 * asin(sqrt(pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
             + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon1)) / 2), 2))) END
           AS distance_km
    FROM s
"""

FIRST_RIDES_SQL = """
    SELECT * FROM (
      SELECT (ROW_NUMBER() OVER (ORDER BY start_time, ride_id))::INTEGER AS rank,
             ride_id, start_time, taxi_id, start_lon, start_lat
      FROM ride_events WHERE is_start) WHERE rank <= 100
"""

RIDE_TOTALS_SQL = """
    SELECT COUNT(*) AS events, COUNT(*) FILTER (WHERE is_start) AS starts,
           COUNT(*) FILTER (WHERE NOT is_start) AS ends,
           SUM(passenger_count) FILTER (WHERE is_start)::BIGINT AS passengers,
           MIN(CASE WHEN is_start THEN start_time ELSE end_time END) AS first_event,
           MAX(CASE WHEN is_start THEN start_time ELSE end_time END) AS last_event
    FROM ride_events HAVING COUNT(*) > 0
"""

DISTINCT_RIDE_EVENTS_SQL = "SELECT DISTINCT * FROM ride_events"

SORTED_RIDE_EVENTS_SQL = """
    SELECT ROW_NUMBER() OVER (ORDER BY event_time NULLS FIRST, ride_id, is_start, start_time NULLS FIRST, end_time NULLS FIRST,
                                      start_lon NULLS FIRST, start_lat NULLS FIRST, end_lon NULLS FIRST,
                                      end_lat NULLS FIRST, passenger_count NULLS FIRST, taxi_id NULLS FIRST,
                                      driver_id NULLS FIRST) AS seq, * FROM (
      SELECT CASE WHEN is_start THEN start_time ELSE end_time END AS event_time, * FROM ride_events)
"""

PLACE_DOCUMENTS_SQL = f"""
    SELECT concat_ws('|', location, "time", is_start) AS doc_id, "time", location, is_start, cnt FROM (
      SELECT epoch_ms(window_end)::VARCHAR AS "time", printf('%.4f,%.4f', cell_lat, cell_lon) AS location,
             CASE WHEN is_start THEN 'true' ELSE 'false' END AS is_start, cnt::VARCHAR AS cnt
      FROM ({POPULAR_PLACES_SQL}))
"""
