"""Jobs that look at the whole taxi fleet at once: how busy it is, where cabs are and where they are missing.

A finished trip is an END event whose drop-off lies after its pick-up.  Rows that
are equal in every column count once.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.geo import CITY_GRID, Grid
from windrow.operators.ordering import running_aggregate
from windrow.operators.udfs import reduce_associative
from windrow.plans.rides import CLEANSED_RIDES_SQL, ride_cleansing, ride_event_points, rides
from windrow.sources.rides import RIDE_COLUMNS

MAP_STEP_S = 300


def finished_trips(events: DataFrame) -> DataFrame:
    """END events of trips that took time, copies removed."""
    return events.where(~F.col("is_start") & (F.col("end_time") > F.col("start_time"))).select(*RIDE_COLUMNS).distinct()


def peak_rides_under_way(events: DataFrame) -> DataFrame:
    """For each UTC hour, the largest number of trips under way at once and when it was first reached.

    Pick-ups and drop-offs are changes of that number, summed per moment and then
    over time.  The start of every hour is a moment too, so an hour knows the
    number that it begins with.
    """
    change = F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
                     F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change")))
    span = events.where(~F.col("is_start") & (F.col("end_time") > F.col("start_time"))).agg(
        F.date_trunc("hour", F.min("start_time")).alias("first"), F.max("end_time").alias("last"))
    hours = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("at"), F.lit(0).alias("change"))
    moments = finished_trips(events).select(F.inline(change)).unionByName(hours).groupBy("at").agg(F.sum("change").alias("change"))
    number = running_aggregate(moments, ["at"], value="change", op="sum", name="under_way")
    first_largest = F.max(F.struct("under_way", (-F.unix_micros("at")).alias("before")))
    peaks = number.groupBy(F.date_trunc("hour", "at").alias("hour")).agg(first_largest.alias("top"))
    return peaks.where("top.under_way > 0").select("hour", F.col("top.under_way").alias("peak"), F.timestamp_micros(-F.col("top.before")).alias("peak_at"))


def cab_shortages(events: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Per grid cell and UTC hour, the pick-ups that no cab freed there in time could serve.

    A drop-off frees a cab for one pick-up at the same time or later.  However
    cabs are dealt out, as many pick-ups go without as these are ahead of the
    drop-offs at the worst moment.
    """
    points = ride_event_points(events.select(*RIDE_COLUMNS).distinct(), grid).where("event_time is not null and cell is not null")
    moments = points.groupBy("cell", F.date_trunc("hour", "event_time").alias("hour"), "event_time").agg(
        F.count_if("is_start").alias("pickups"), F.count_if(~F.col("is_start")).alias("dropoffs"))
    ahead = running_aggregate(moments, ["event_time"], ["cell", "hour"], value=F.col("pickups") - F.col("dropoffs"), op="sum", name="ahead")
    totals = ahead.groupBy("cell", "hour").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.greatest(F.max("ahead"), F.lit(0)).alias("brought_in"))
    return totals.where("pickups > 0").select(grid.centre_lon(F.col("cell")).alias("cell_lon"), grid.centre_lat(F.col("cell")).alias("cell_lat"),
                                              "hour", "pickups", "dropoffs", "brought_in")


def occupied_cabs_map(events: DataFrame, step_s: int = MAP_STEP_S, grid: Grid = CITY_GRID) -> DataFrame:
    """Every ``step_s`` seconds, the number of occupied cabs per grid cell.

    A cab is placed on the straight line from pick-up to drop-off, by the share
    of the trip's time that has passed.
    """
    step, start, end = F.lit(step_s * 1_000_000), F.unix_micros("start_time"), F.unix_micros("end_time")
    first = start + F.pmod(-start, step)
    moments = F.when(first < end, F.sequence(first, end - 1, step))
    trips = finished_trips(ride_cleansing(events)).select("*", start.alias("start"), end.alias("end"), F.explode(moments).alias("at"))
    share = (F.col("at") - F.col("start")) / (F.col("end") - F.col("start"))
    between = lambda a, b: F.col(a) + (F.col(b) - F.col(a)) * share
    cabs = trips.select("at", grid.cell(between("start_lon", "end_lon"), between("start_lat", "end_lat")).alias("cell")).groupBy("cell", "at").agg(F.count("*").alias("cabs"))
    return cabs.select(grid.centre_lon(F.col("cell")).alias("cell_lon"), grid.centre_lat(F.col("cell")).alias("cell_lat"), F.timestamp_micros("at").alias("moment"), "cabs")


def outline(points: pd.DataFrame) -> pd.DataFrame:
    """``taxi_id, corner_no, x, y``: corners of the smallest convex polygon around each taxi's points (whole ``x, y``).

    They are numbered anticlockwise from the westernmost one.  The outline of several
    outlines is that of all their points, so parts can be merged in any order.
    """
    def side(ordered: list) -> list:
        turned = []
        for x, y in ordered:
            while len(turned) > 1:
                (ax, ay), (bx, by) = turned[-2:]
                if (bx - ax) * (y - ay) > (by - ay) * (x - ax):
                    break
                turned.pop()  # no left turn
            turned.append((x, y))
        return turned

    across = points[["taxi_id", "x", "y"]].drop_duplicates().sort_values(["taxi_id", "x", "y"])
    corners = []
    for taxi, own in groupby(zip(*(across[c].tolist() for c in across)), itemgetter(0)):
        own = [point for _, *point in own]
        south, north = side(own), side(own[::-1])
        corners += [(taxi, number, *point) for number, point in enumerate(south[:-1] + north[:-1] or south, 1)]
    return pd.DataFrame(corners, columns=["taxi_id", "corner_no", "x", "y"]).astype("int64")


def taxi_service_areas(events: DataFrame) -> DataFrame:
    """The outline of each taxi's pick-up points, one row per corner.

    Degrees are rounded to six decimals and compared as whole numbers, so that
    points on a straight side are told exactly.  Each task keeps the corners of its
    own rows only, however many points a taxi has.
    """
    whole = lambda c: F.round(F.round(c, 6) * 1_000_000).cast("long")
    starts = ride_cleansing(events.where("is_start")).select("taxi_id", F.lit(0).cast("long").alias("corner_no"), whole("start_lon").alias("x"), whole("start_lat").alias("y"))
    corners = reduce_associative(starts, ["taxi_id"], outline, "taxi_id long, corner_no long, x long, y long")
    return corners.select("taxi_id", F.col("corner_no").cast("int"), (F.col("x") / 1_000_000).alias("lon"), (F.col("y") / 1_000_000).alias("lat"))


def peak_rides_under_way_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_rides_under_way(rides(spark, root))


def taxi_service_areas_job(spark: SparkSession, root: str) -> DataFrame:
    return taxi_service_areas(rides(spark, root))


def cab_shortages_job(spark: SparkSession, root: str) -> DataFrame:
    return cab_shortages(rides(spark, root))


def occupied_cabs_map_job(spark: SparkSession, root: str) -> DataFrame:
    return occupied_cabs_map(rides(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PEAK_RIDES_SQL = """
    WITH trips AS (SELECT DISTINCT * FROM ride_events WHERE NOT is_start AND end_time > start_time),
    hours AS (SELECT UNNEST(generate_series(date_trunc('hour', MIN(start_time)), MAX(end_time), INTERVAL 1 HOUR)) AS t FROM trips),
    changes AS (SELECT start_time AS t, 1 AS change FROM trips UNION ALL SELECT end_time, -1 FROM trips UNION ALL SELECT t, 0 FROM hours),
    moments AS (SELECT t, SUM(SUM(change)) OVER (ORDER BY t) AS under_way FROM changes GROUP BY t)
    SELECT date_trunc('hour', t) AS hour, MAX(under_way)::BIGINT AS peak, arg_min(t, (-under_way, t)) AS peak_at
    FROM moments GROUP BY 1 HAVING MAX(under_way) > 0
"""

_CELL_OF = """(LEAST(FLOOR(({lat} - 40.50::DOUBLE) / 0.005::DOUBLE), 89) * 120
               + LEAST(FLOOR(({lon} + 74.30::DOUBLE) / 0.005::DOUBLE), 119))::INTEGER"""
_CENTRE = """-74.30::DOUBLE + (cell % 120 + 0.5::DOUBLE) * 0.005::DOUBLE AS cell_lon,
             40.50::DOUBLE + (cell // 120 + 0.5::DOUBLE) * 0.005::DOUBLE AS cell_lat"""

CAB_SHORTAGES_SQL = f"""
    WITH points AS (
      SELECT is_start, CASE WHEN is_start THEN start_time ELSE end_time END AS t,
             CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon, CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat
      FROM (SELECT DISTINCT * FROM ride_events)),
    placed AS (SELECT is_start, t, date_trunc('hour', t) AS hour, {_CELL_OF.format(lon="lon", lat="lat")} AS cell FROM points
               WHERE t IS NOT NULL AND lon BETWEEN -74.30::DOUBLE AND -73.70::DOUBLE AND lat BETWEEN 40.50::DOUBLE AND 40.95::DOUBLE),
    ahead AS (SELECT *, SUM(CASE WHEN is_start THEN 1 ELSE -1 END) OVER (PARTITION BY cell, hour ORDER BY t) AS surplus FROM placed)
    SELECT {_CENTRE}, hour, COUNT(*) FILTER (WHERE is_start) AS pickups, COUNT(*) FILTER (WHERE NOT is_start) AS dropoffs,
           GREATEST(MAX(surplus), 0)::BIGINT AS brought_in
    FROM ahead GROUP BY cell, hour HAVING COUNT(*) FILTER (WHERE is_start) > 0
"""

OCCUPIED_CABS_SQL = f"""
    WITH trips AS (SELECT DISTINCT * FROM ({CLEANSED_RIDES_SQL}) WHERE NOT is_start AND end_time > start_time),
    met AS (SELECT *, epoch_us(start_time) AS s, epoch_us(end_time) AS e,
                   UNNEST(range(CEIL(epoch_us(start_time) / 3e8)::BIGINT * 300000000, epoch_us(end_time), 300000000)) AS t FROM trips),
    points AS (SELECT t, start_lon + (end_lon - start_lon) * ((t - s)::DOUBLE / (e - s)) AS lon,
                      start_lat + (end_lat - start_lat) * ((t - s)::DOUBLE / (e - s)) AS lat FROM met)
    SELECT {_CENTRE}, make_timestamptz(t) AS moment, COUNT(*) AS cabs
    FROM (SELECT t, {_CELL_OF.format(lon="lon", lat="lat")} AS cell FROM points) GROUP BY cell, t
"""
