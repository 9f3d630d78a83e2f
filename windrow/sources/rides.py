"""Ride events: the typed schema, the CSV wire format and raw-trip conversion.

Wire format, one event per line::

    ride_id,START|END,event time,other time,start lon,start lat,end lon,end lat,passengers

Times are ``yyyy-MM-dd HH:mm:ss`` UTC.  The event time is the pick-up on START
and the drop-off on END; the other time is the placeholder
``1970-01-01 00:00:00`` on START and the pick-up on END.  Coordinates carry six
decimals; a missing passenger count is an empty field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.dates import format_utc_seconds, parse_utc_seconds
from windrow.functions.once import with_value
from windrow.operators.ordering import file_slices, ordinals

RIDE_COLUMNS = [
    "ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
    "end_lon", "end_lat", "passenger_count", "taxi_id", "driver_id",
]
# Typed ride events as stored in tables and files (DDL).
RIDE_EVENT_SCHEMA = (
    "ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp, start_lon double, "
    "start_lat double, end_lon double, end_lat double, passenger_count int, taxi_id bigint, driver_id bigint"
)
WIRE_COLUMNS = [
    "ride_id", "kind", "event_time", "other_time", "start_lon", "start_lat",
    "end_lon", "end_lat", "passenger_count",
]
PLACEHOLDER_TIME = "1970-01-01 00:00:00"


def event_time(is_start: Column | str = "is_start", start: str = "start_time", end: str = "end_time") -> Column:
    """The time a ride event refers to: pick-up on START, drop-off on END."""
    flag = F.col(is_start) if isinstance(is_start, str) else is_start
    return F.when(flag, F.col(start)).otherwise(F.col(end))


def to_wire_line(df: DataFrame) -> Column:
    """The wire-format line of each typed ride event row; a missing time is an empty field."""
    start = F.col("is_start")
    ev = format_utc_seconds(event_time(start))
    other = F.when(start, F.lit(PLACEHOLDER_TIME)).otherwise(format_utc_seconds(F.col("start_time")))
    coords = [F.format_string("%.6f", F.col(c)) for c in ("start_lon", "start_lat", "end_lon", "end_lat")]
    return F.concat_ws(
        ",",
        F.col("ride_id").cast("string"),
        F.when(start, F.lit("START")).otherwise(F.lit("END")),
        F.coalesce(ev, F.lit("")),
        F.coalesce(other, F.lit("")),
        *coords,
        F.coalesce(F.col("passenger_count").cast("string"), F.lit("")),
    )


def parse_wire_fields(line: Column) -> Column:
    """Struct of the typed wire fields of ``line``; ``ok`` is false when it does not parse."""
    return parse_wire_parts(F.split(line, ",", -1))


def parse_wire_parts(parts: Column, empty_times: bool = False) -> Column:
    """``parse_wire_fields`` over a line already split at commas; ``empty_times`` accepts empty time fields."""

    def part(i: int) -> Column:
        return F.trim(F.get(parts, i))

    kind = part(1)
    passengers_text = part(8)
    passengers = F.when(passengers_text == F.lit(""), F.lit(None).cast("int")).otherwise(
        passengers_text.try_cast("int")
    )
    fields = {
        "ride_id": part(0).try_cast("long"),
        "kind": kind,
        "event_time": parse_utc_seconds(part(2)),
        "other_time": parse_utc_seconds(part(3)),
        "start_lon": part(4).try_cast("double"),
        "start_lat": part(5).try_cast("double"),
        "end_lon": part(6).try_cast("double"),
        "end_lat": part(7).try_cast("double"),
        "passenger_count": passengers,
    }
    ok = (
        (F.size(parts) == F.lit(9))
        & fields["ride_id"].isNotNull()
        & kind.isin("START", "END")
        & (fields["event_time"].isNotNull() | (F.lit(empty_times) & (part(2) == "")))
        & (fields["other_time"].isNotNull() | (F.lit(empty_times) & (part(3) == "")))
        & fields["start_lon"].isNotNull()
        & fields["start_lat"].isNotNull()
        & fields["end_lon"].isNotNull()
        & fields["end_lat"].isNotNull()
        & ((passengers_text == F.lit("")) | passengers.isNotNull())
    )
    return F.struct(*[c.alias(n) for n, c in fields.items()], F.coalesce(ok, F.lit(False)).alias("ok"))


def wire_to_events(lines: DataFrame, line_col: str = "value", keep: tuple[str, ...] = (), empty_times: bool = False) -> DataFrame:
    """Parsed wire lines as ride events with ``event_time``; unparseable lines are dropped.

    Output: ``keep`` columns, ride_id, is_start, event_time, start_time,
    end_time, the four coordinates and passenger_count.
    """
    split = with_value(lines, F.split(F.col(line_col), ",", -1), "_parts", keep=keep)
    p = with_value(split, parse_wire_parts(F.col("_parts"), empty_times), "_w", keep=keep).where(F.col("_w.ok"))
    is_start = F.col("_w.kind") == F.lit("START")
    placeholder = F.to_timestamp(F.lit(PLACEHOLDER_TIME))
    other = F.when(F.col("_w.other_time") == placeholder, F.lit(None)).otherwise(F.col("_w.other_time"))
    return p.select(
        *keep,
        F.col("_w.ride_id").alias("ride_id"),
        is_start.alias("is_start"),
        F.col("_w.event_time").alias("event_time"),
        F.when(is_start, F.col("_w.event_time")).otherwise(other).alias("start_time"),
        F.when(is_start, F.lit(None).cast("timestamp")).otherwise(F.col("_w.event_time")).alias("end_time"),
        *[F.col(f"_w.{c}").alias(c) for c in ("start_lon", "start_lat", "end_lon", "end_lat", "passenger_count")],
    )


def read_ride_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read (gzip-compressed or plain) wire-format files.

    Returns ``(events, rejected)``: typed events without ``event_time``, and the
    lines that did not parse (count them with ``rejected.count()``).
    """
    lines = spark.read.text(path)
    split = with_value(lines, F.split(F.col("value"), ",", -1), "_parts", keep=["value"])
    parsed = with_value(split, parse_wire_parts(F.col("_parts"), True), "_w", keep=["value"])
    rejected = parsed.where(~F.col("_w.ok")).select(F.col("value").alias("line"))
    events = wire_to_events(lines, empty_times=True).drop("event_time")
    return events, rejected


def write_ride_files(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write typed ride events as gzip-compressed wire-format text files."""
    df.select(to_wire_line(df).alias("value")).write.mode(mode).option("compression", "gzip").text(path)


# Raw trip CSV: 1-based field positions used by the conversion.
TRIP_PICKUP, TRIP_DROPOFF, TRIP_PASSENGERS = 2, 3, 4
TRIP_START_LON, TRIP_START_LAT, TRIP_END_LON, TRIP_END_LAT = 6, 7, 10, 11


def convert_trips(trip_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw trip lines to START and END events, plus the lines that do not convert.

    Lines are numbered 1, 2, ... in ``(file_name, line_no)`` order over all
    lines, headers and blanks included; that number is the ride id.  A trailing
    carriage return is removed and fields are trimmed of spaces.  A line
    converts when it has at least 11 fields, fields 2 and 3 are
    ``yyyy-MM-dd HH:mm:ss`` times, field 4 an integer and fields 6, 7, 10, 11
    numbers.  Returns ``(events, rejected)``.
    """
    numbered = ordinals(trip_lines, ["file_name", "line_no"], name="ride_id", slices=file_slices("file_name", "line_no"))
    text = F.regexp_replace(F.col("line"), "\r$", "")
    numbered = with_value(numbered, F.split(text, ",", -1), "_parts", keep=["file_name", "line_no", "ride_id"])
    parts = F.col("_parts")

    def field(i: int) -> Column:
        return F.trim(F.get(parts, i - 1))

    fields = F.struct(
        F.size(parts).alias("_n"),
        parse_utc_seconds(field(TRIP_PICKUP)).alias("pickup"),
        parse_utc_seconds(field(TRIP_DROPOFF)).alias("dropoff"),
        field(TRIP_PASSENGERS).try_cast("int").alias("passenger_count"),
        field(TRIP_START_LON).try_cast("double").alias("start_lon"),
        field(TRIP_START_LAT).try_cast("double").alias("start_lat"),
        field(TRIP_END_LON).try_cast("double").alias("end_lon"),
        field(TRIP_END_LAT).try_cast("double").alias("end_lat"),
    )
    f = with_value(numbered, fields, "_t", keep=["file_name", "line_no", "ride_id"]).select(
        "file_name", "line_no", "ride_id", "_t.*")
    ok = (
        (F.col("_n") >= 11)
        & F.col("pickup").isNotNull() & F.col("dropoff").isNotNull()
        & F.col("passenger_count").isNotNull()
        & F.col("start_lon").isNotNull() & F.col("start_lat").isNotNull()
        & F.col("end_lon").isNotNull() & F.col("end_lat").isNotNull()
    )
    f = f.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = f.where(F.col("_ok"))
    events = good.select(
        "ride_id",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("is_start"), F.col("pickup").alias("event_time"),
                         F.lit(None).cast("timestamp").alias("other_time")),
                F.struct(F.lit(False).alias("is_start"), F.col("dropoff").alias("event_time"),
                         F.col("pickup").alias("other_time")),
            )
        ).alias("_e"),
        "start_lon", "start_lat", "end_lon", "end_lat", "passenger_count",
    ).select(
        "ride_id", "_e.is_start", "_e.event_time", "_e.other_time",
        "start_lon", "start_lat", "end_lon", "end_lat", "passenger_count",
    )
    rejected = f.where(~F.col("_ok")).select("file_name", "line_no", "ride_id")
    return events, rejected
