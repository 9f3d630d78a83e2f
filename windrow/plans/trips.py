"""Jobs that compare trips with each other: who could have shared a cab, and how long a trip will take."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrow.functions.geo import CITY, CITY_GRID, EARTH_RADIUS_KM, Grid, haversine_km
from windrow.plans.fleet import finished_trips
from windrow.plans.rides import CLEANSED_RIDES_SQL, ride_cleansing, rides

SHARE_WITHIN_S, SHARE_WITHIN_KM = 300, 0.5
RECENT_S = 3600
#: Width of a cell, in multiples of the largest distance that still fits.
CELL_REACHES = 3


def _km(a: str, b: str) -> Column:
    """Distance between the points ``<a>_lon, <a>_lat`` and ``<b>_lon, <b>_lat``."""
    return haversine_km(F.col(f"{a}_lon"), F.col(f"{a}_lat"), F.col(f"{b}_lon"), F.col(f"{b}_lat"))


def ride_sharing_partners(events: DataFrame, within_s: int = SHARE_WITHIN_S, start_km: float = SHARE_WITHIN_KM,
                          end_km: float = SHARE_WITHIN_KM) -> DataFrame:
    """For each ride that could share its cab, the number of such rides and the one with the least detour.

    Two rides can share when they start at nearly the same time and place and end
    at nearly the same place.  Time, start and end are cut into cells.  A ride looks
    for partners in its own cell, to which each ride near the border is copied, so
    every fitting pair meets exactly once in each direction.
    """
    def degrees(km: float) -> float:
        return math.degrees(km / EARTH_RADIUS_KM) * 1.001

    # A degree of longitude is shortest at the northern edge of the city.
    narrow = math.cos(math.radians(CITY.north + degrees(max(start_km, end_km))))
    reach = {"at": within_s * 1_000_000, "start_lon": degrees(start_km) / narrow, "start_lat": degrees(start_km),
             "end_lon": degrees(end_km) / narrow, "end_lat": degrees(end_km)}
    # A limit of 0 asks for equal values, which share a cell of any width.
    width = {name: CELL_REACHES * r or 1 for name, r in reach.items()}
    cell = lambda name, shift=0: F.floor((F.col(name) + shift) / width[name])
    starts = ride_cleansing(events.where("is_start")).select("ride_id", F.unix_micros("start_time").alias("at"), *list(reach)[1:]).distinct()
    own = starts.select("*", *[cell(name).alias(f"{name}_cell") for name in reach])
    near = starts.select(*[F.col(c).alias(c if c == "ride_id" else f"other_{c}") for c in starts.columns]).withColumnRenamed("ride_id", "partner")
    for name, r in reach.items():
        value = F.col(f"other_{name}")
        near = near.withColumn(f"{name}_cell", F.explode(F.sequence(F.floor((value - r) / width[name]), F.floor((value + r) / width[name]))))
    met = own.join(near, [f"{name}_cell" for name in reach]).where(
        (F.col("ride_id") != F.col("partner")) & (F.abs(F.col("at") - F.col("other_at")) <= reach["at"]))
    met = met.select("ride_id", "partner", _km("start", "other_start").alias("from_km"), _km("end", "other_end").alias("to_km"))
    pairs = met.where((F.col("from_km") <= start_km) & (F.col("to_km") <= end_km)).groupBy("ride_id", "partner").agg(
        F.min(F.col("from_km") + F.col("to_km")).alias("detour_km"))
    best = pairs.groupBy("ride_id").agg(F.count("*").alias("partners"), F.min(F.struct("detour_km", "partner")).alias("best"))
    return best.select("ride_id", "partners", F.col("best.partner").alias("best_partner"), "best.detour_km")


def trip_time_forecasts(events: DataFrame, recent_s: int = RECENT_S, grid: Grid = CITY_GRID) -> DataFrame:
    """At every pick-up, the trip's expected seconds at the speed of trips that had just ended and began in the same cell.

    Time is cut into spans of ``recent_s``.  The trips that ended within
    ``recent_s`` before a pick-up are those of its own span up to then and the last
    ones of the span before.  Both are running sums, from the front and from the
    back, and a busy cell is spread over its spans.
    """
    kept = ride_cleansing(events)
    span = recent_s * 1_000_000
    place = grid.cell(F.col("start_lon"), F.col("start_lat")).alias("cell")
    km = _km("start", "end").alias("km")
    number = lambda at: F.floor(at / span)
    end = F.unix_micros("end_time")
    seconds = ((end - F.unix_micros("start_time")) / 1_000_000).alias("seconds")
    # Every trip counts in the span of its end and in the one after.
    known = finished_trips(kept).select(place, F.posexplode(F.array(number(end), number(end) + 1)).alias("later", "span"), F.pmod(end, F.lit(span)).alias("offset"), km, seconds)
    pickups = kept.where("is_start").select(place, number(F.unix_micros("start_time")).alias("span"), F.pmod(F.unix_micros("start_time"), F.lit(span)).alias("offset"), km, "ride_id", "start_time")
    both = known.unionByName(pickups, allowMissingColumns=True)
    cell = Window.partitionBy("cell", "span")
    so_far = cell.orderBy("offset").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_back = cell.orderBy(F.desc("offset")).rangeBetween(Window.unboundedPreceding, -1)

    def recent(value: Column) -> Column:
        return (F.coalesce(F.sum(F.when(F.col("later") == 0, value)).over(so_far), F.lit(0))
                + F.coalesce(F.sum(F.when(F.col("later") == 1, value)).over(from_back), F.lit(0)))

    sums = both.select("*", recent(F.lit(1)).alias("trips"), recent(F.col("seconds")).alias("sum_s"), recent(F.col("km")).alias("sum_km"))
    return sums.where("ride_id is not null").select("ride_id", "start_time", "trips", F.when(F.col("sum_km") > 0, F.col("km") * (F.col("sum_s") / F.col("sum_km"))).alias("forecast_s"))


def ride_sharing_partners_job(spark: SparkSession, root: str) -> DataFrame:
    return ride_sharing_partners(rides(spark, root))


def trip_time_forecasts_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_time_forecasts(rides(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _km_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return f"""2 * 6371.0 * asin(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
               + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))"""


SHARING_PARTNERS_SQL = f"""
    WITH starts AS (SELECT DISTINCT ride_id, start_time, start_lon, start_lat, end_lon, end_lat FROM ({CLEANSED_RIDES_SQL}) WHERE is_start),
    met AS (SELECT a.ride_id, b.ride_id AS partner, {_km_sql('a.start_lon', 'a.start_lat', 'b.start_lon', 'b.start_lat')} AS from_km,
                   {_km_sql('a.end_lon', 'a.end_lat', 'b.end_lon', 'b.end_lat')} AS to_km
            FROM starts a JOIN starts b ON b.start_time BETWEEN a.start_time - INTERVAL 5 MINUTE AND a.start_time + INTERVAL 5 MINUTE
             AND a.ride_id <> b.ride_id AND ABS(a.start_lat - b.start_lat) < 0.01 AND ABS(a.end_lat - b.end_lat) < 0.01),
    pairs AS (SELECT ride_id, partner, MIN(from_km + to_km) AS detour_km FROM met WHERE from_km <= 0.5 AND to_km <= 0.5 GROUP BY ALL)
    SELECT ride_id, COUNT(*) AS partners, arg_min(partner, (detour_km, partner)) AS best_partner, MIN(detour_km) AS detour_km
    FROM pairs GROUP BY ride_id
"""

_START_CELL = """(LEAST(FLOOR((start_lat - 40.50::DOUBLE) / 0.005::DOUBLE), 89) * 120
                  + LEAST(FLOOR((start_lon + 74.30::DOUBLE) / 0.005::DOUBLE), 119))::INTEGER AS cell"""

TRIP_FORECASTS_SQL = f"""
    WITH placed AS (SELECT *, {_START_CELL}, {_km_sql('start_lon', 'start_lat', 'end_lon', 'end_lat')} AS km FROM ({CLEANSED_RIDES_SQL})),
    known AS (SELECT DISTINCT * FROM placed WHERE NOT is_start AND end_time > start_time),
    pickups AS (SELECT *, ROW_NUMBER() OVER () AS row_no FROM placed WHERE is_start)
    SELECT any_value(p.ride_id) AS ride_id, any_value(p.start_time) AS start_time, COUNT(k.ride_id) AS trips,
           CASE WHEN SUM(k.km) > 0 THEN any_value(p.km) * (SUM(epoch_us(k.end_time) - epoch_us(k.start_time)) / 1e6 / SUM(k.km)) END AS forecast_s
    FROM pickups p LEFT JOIN known k ON k.cell = p.cell AND k.end_time <= p.start_time AND k.end_time > p.start_time - INTERVAL 1 HOUR
    GROUP BY row_no
"""
