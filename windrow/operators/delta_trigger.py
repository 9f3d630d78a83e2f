"""Delta trigger: a row fires when a car's odometer has advanced by more than a threshold since the last firing.

The firing row becomes the next anchor, so firings form a chain.  All that one
stretch of a car's rows needs from the stretch before it is a single number,
the anchor's distance.  Rows are therefore sorted into slices by car and time,
and all slices are followed at once, each from a believed anchor: at first its
own first row, then the one that the slice before it ended with.  Slices whose
anchor has changed are followed again.  Every pass settles at least one more
slice of a car, and when nothing changes the firings are exact.  Chains that
start apart meet again after a few firings, so real odometers take two or three
passes.

The fastest reading of a trailing span comes from Spark's own windows: rows
strictly before the firing time, in chunks so that a task holds a bounded
stretch of a car, and rows at the same time up to the firing one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.session import ensure_checkpoint_dir

MILESTONE_SCHEMA = "car_id long, firing_no long, time_ms long, distance double, anchor_distance double"
TOP_SPEED_SCHEMA = "car_id long, firing_no long, fire_time_ms long, time_ms long, speed int, distance double"
_SLICE = "_wr_slice"
_ROWS = ("car_id long, _wr_pos long, time_ms long, distance double, speed int, firing_no long, anchor_distance double")
_ENDS = f"{_SLICE} int, car_id long, anchor double, firings long"


def _follow(batches: Iterator[pd.DataFrame], threshold: float, entries: dict[int, float],
            fired_before: dict[int, int] | None) -> Iterator[pd.DataFrame]:
    """Follow one slice from its entry anchor.

    Yields its last car with the anchor and number of firings there, or, given
    the firings of each slice's first car in earlier slices, every row with its
    firing number.
    """
    part = car = anchor = None
    fired = seen = 0
    for rows in batches:
        if not len(rows):
            continue
        numbers, anchors = [], []
        for each, distance in zip(rows["car_id"].tolist(), rows["distance"].astype("float64").tolist()):
            if each != car:
                fired, anchor = 0, None
                if part is None:
                    part = int(rows[_SLICE].iloc[0])
                    anchor, fired = entries.get(part), (fired_before or {}).get(part, 0)
                car, anchor = each, distance if anchor is None else anchor
            fires = distance - anchor > threshold
            fired += fires
            numbers.append(fired if fires else None)
            anchors.append(anchor if fires else None)
            anchor = distance if fires else anchor
        if fired_before is not None:
            yield rows.drop(columns=_SLICE).assign(
                _wr_pos=range((part << 40) + seen, (part << 40) + seen + len(rows)), speed=rows["speed"].astype("Int32"),
                firing_no=pd.array(numbers, "Int64"), anchor_distance=pd.array(anchors, "Float64"))
        seen += len(rows)
    if part is not None and fired_before is None:
        yield pd.DataFrame({_SLICE: [part], "car_id": [car], "anchor": [anchor], "firings": [fired]})


def followed(df: DataFrame, order: Sequence[Column], threshold: float, slices: int | None = None) -> DataFrame:
    """Every row with ``firing_no`` and ``anchor_distance``, null where it doesn't fire, and its place ``_wr_pos``."""
    ensure_checkpoint_dir(df.sparkSession)
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, since every pass must see the same slices.
    sliced = (df.repartitionByRange(n, F.col("car_id"), *order).sortWithinPartitions("car_id", *order)
              .select(F.spark_partition_id().alias(_SLICE), "car_id", "time_ms", "distance", "speed").checkpoint())
    cars = sorted(tuple(r) for r in sliced.groupBy(_SLICE).agg(F.min("car_id"), F.max("car_id")).collect())
    continued = [(before, at, first) for (before, _, last), (at, first, _) in pairwise(cars) if first == last]
    entries: dict[int, float] = {}
    ends: dict = {}
    changed = [at for at, _, _ in cars]
    while changed:
        found = sliced.where(F.col(_SLICE).isin(changed)).mapInPandas(
            lambda batches, known=entries: _follow(batches, threshold, known, None), _ENDS)
        ends |= {row[_SLICE]: row for row in found.collect()}  # one row per slice
        believed = {at: ends[before]["anchor"] for before, at, _ in continued}
        # Compared as text, so that a missing distance equals itself.
        changed = [at for at, anchor in believed.items() if repr(anchor) != repr(entries.get(at))]
        entries = believed
    first_cars, fired_before = {at: first for at, first, _ in cars}, {}
    for before, at, car in continued:
        fired_before[at] = ends[before]["firings"] + (fired_before.get(before, 0) if first_cars[before] == car else 0)
    return sliced.mapInPandas(lambda batches: _follow(batches, threshold, entries, fired_before), _ROWS)


def distance_milestones(df: DataFrame, threshold: float = 50.0, slices: int | None = None) -> DataFrame:
    """Rows where a car's odometer advanced more than ``threshold`` past the anchor.

    Input columns: car_id, speed, distance, time_ms.  Per car, rows are taken in
    order of time_ms, distance, then speed with nulls first.  The first row is
    the anchor; a firing row becomes the next anchor.  The difference is signed.
    """
    order = [F.col("time_ms"), F.col("distance"), F.col("speed").asc_nulls_first()]
    rows = followed(df.select("car_id", "speed", "distance", "time_ms"), order, threshold, slices)
    return rows.where("firing_no is not null").select("car_id", "firing_no", "time_ms", "distance", "anchor_distance")


def _with_trailing_best(rows: DataFrame, span_ms: int, spans_per_chunk: int = 6) -> DataFrame:
    """Add ``best``: the fastest row of the car with a time in (t - span, t], up to this row; the earliest of equals."""
    chunk_ms, t = span_ms * spans_per_chunk, F.col("time_ms")
    chunk = F.floor(t / F.lit(chunk_ms)).cast("long")
    # The last span of a chunk is copied into the next one, whose first rows look back at it.
    own, copy = F.struct(chunk.alias("chunk"), F.lit(False).alias("copied")), F.struct((chunk + 1).alias("chunk"), F.lit(True).alias("copied"))
    dealt = rows.select("*", F.struct("speed", (-F.col("_wr_pos")).alias("earliest"), "time_ms", "distance").alias("reading"),
                        F.explode(F.when(t >= (chunk + 1) * chunk_ms - span_ms, F.array(own, copy)).otherwise(F.array(own))).alias("at"))
    in_chunk = Window.partitionBy("car_id", "at.chunk").orderBy("time_ms")
    same_time = Window.partitionBy("car_id", "at.chunk", "time_ms").orderBy("_wr_pos").rowsBetween(Window.unboundedPreceding, 0)
    before, now = F.max("reading").over(in_chunk.rangeBetween(-(span_ms - 1), -1)), F.max("reading").over(same_time)
    return dealt.withColumn("best", F.greatest(before, now)).where("not at.copied")


def top_speed(df: DataFrame, threshold: float = 50.0, span_ms: int = 10_000, slices: int | None = None) -> DataFrame:
    """At each delta-trigger firing, the fastest reading of the trailing span.

    Rows with a null speed are ignored.  Per car, rows are taken in order of
    time_ms, distance, speed.  At a firing at time t the candidates are the rows
    processed so far (the firing row included) with time_ms > t - span; the
    fastest wins, the earliest in processing order on ties.  Firing does not
    clear the candidates.
    """
    order = [F.col("time_ms"), F.col("distance"), F.col("speed")]
    rows = followed(df.select("car_id", "speed", "distance", "time_ms").where("speed is not null"), order, threshold, slices)
    return _with_trailing_best(rows, span_ms).where("firing_no is not null").select(
        "car_id", "firing_no", F.col("time_ms").alias("fire_time_ms"), "best.time_ms", "best.speed", "best.distance")
