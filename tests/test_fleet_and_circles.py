"""Jobs over a whole fleet, car or graph against plain loops and small cases."""

import datetime as dt
import os
import random
import time
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from windrow.plans import cars, fleet, graph, weblog
from windrow.sources.rides import RIDE_EVENT_SCHEMA


def clock(text):
    return dt.datetime.fromisoformat(f"2024-05-01T{text}:00+00:00")


def event(ride_id, start, end=None, at=(-74.0, 40.7), to=(-74.0, 40.7)):
    """A made-up START event, or an END event if it has an end."""
    return (ride_id, end is None, clock(start), end and clock(end), *at, *to, 1, 1, 1)


def naive(row):
    return tuple(v.replace(tzinfo=dt.timezone.utc).strftime("%H:%M") if isinstance(v, dt.datetime) else v for v in row)


def core_numbers(pairs):
    """Core numbers by taking away the vertex with the fewest neighbours left."""
    near = defaultdict(set)
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    found, deepest = {}, 0
    while near:
        vertex = min(near, key=lambda v: len(near[v]))
        deepest = max(deepest, len(near[vertex]))
        found[vertex] = deepest
        for other in near.pop(vertex):
            near[other].discard(vertex)
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_core_numbers_of_friends(spark, folder):
    edges = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "graph_edges.parquet"))
    got = {row["vertex"]: row["core"] for row in graph.vertex_core_numbers(edges).collect()}
    assert got == core_numbers(map(tuple, edges.collect()))


def test_core_numbers_follow_a_long_chain(spark):
    """Every inner vertex of a chain has two neighbours, yet no core."""
    chain = [(k, k + 1) for k in range(60)] + [(100, 101), (101, 102), (102, 100), (5, 5), (101, 100)]
    got = {row["vertex"]: row["core"] for row in graph.vertex_core_numbers(spark.createDataFrame(chain, "src long, dst long")).collect()}
    assert got == {k: 1 for k in range(61)} | {100: 2, 101: 2, 102: 2}
    assert graph.vertex_core_numbers(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_peak_is_carried_into_the_next_hour(spark):
    rows = [event(1, "09:50", "10:10"), event(2, "10:05", "10:20"), event(2, "10:05", "10:20"), event(3, "11:30", "14:00"), event(4, "10:05"), event(5, "13:00", "12:00")]
    got = fleet.peak_rides_under_way(spark.createDataFrame(rows, RIDE_EVENT_SCHEMA)).collect()
    assert sorted(map(naive, got)) == [("09:00", 1, "09:50"), ("10:00", 2, "10:05"), ("11:00", 1, "11:30"), ("12:00", 1, "12:00"), ("13:00", 1, "13:00")]
    assert fleet.peak_rides_under_way(spark.createDataFrame([], RIDE_EVENT_SCHEMA)).count() == 0


def test_a_cab_freed_too_late_serves_nobody(spark):
    rows = [event(1, "10:05"), event(2, "09:00", "10:10"), event(3, "09:00", "10:20"), event(4, "10:20"), event(4, "10:20")]
    got = fleet.cab_shortages(spark.createDataFrame(rows, RIDE_EVENT_SCHEMA)).select("pickups", "dropoffs", "brought_in").collect()
    assert list(map(tuple, got)) == [(2, 2, 1)]


def test_cabs_move_along_their_line(spark):
    rows = [event(1, "10:00", "10:20", (-74.0, 40.6), (-73.8, 40.8)), event(2, "10:01", "10:04")]
    got = fleet.occupied_cabs_map(spark.createDataFrame(rows, RIDE_EVENT_SCHEMA)).orderBy("moment").collect()
    assert [naive(row)[2:] for row in got] == [(t, 1) for t in ("10:00", "10:05", "10:10", "10:15")]
    assert [round(row["cell_lon"], 2) for row in got] == pytest.approx([-74.0, -73.95, -73.9, -73.85], abs=0.011)


def test_episodes_end_at_slow_readings_and_pauses(spark):
    rows = [(1, speed, float(k), t) for k, (t, speed) in enumerate([(0, 120), (5_000, 130), (9_000, None), (15_000, 101), (25_001, 140), (30_000, 100), (31_000, 150), (31_000, 90), (31_000, 150)])]
    rows += [(2, 200, 0.0, -5)]
    got = cars.speeding_episodes(spark.createDataFrame(rows, "car_id long, speed int, distance double, time_ms long")).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 15_000, 3, 130), (1, 25_001, 25_001, 1, 140), (1, 31_000, 31_000, 1, 150), (2, -5, -5, 1, 200)]


def test_a_page_with_two_ranks_counts_a_visit_once(spark):
    visits = spark.createDataFrame([("a", "x", "2007-01-02", 1.0), ("a", "x", "2007-01-02", None), ("a", "y", "2007-05-05", 2.0), ("a", "z", "2007-05-05", 9.0), ("b", "y", "2007-02-30", 1.0),
                                    ("c", "y", "2007-02-03", None)], "source_ip string, url string, visit_date string, ad_revenue double")
    ranks = spark.createDataFrame([(10, "x", 1), (40, "x", 1), (1, "y", 1)], "page_rank long, url string, avg_duration long")
    got = weblog.visitor_revenue_and_rank(visits, ranks).collect()
    assert sorted(map(tuple, got)) == [("a", 3, 3.0, 27.0), ("c", 1, None, 1.0)]


def corner_points(points):
    """Points with a line through them that has all others on its left, or ahead on the line."""
    def sees(p, q, r):
        turn = (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
        return turn > 0 or turn == 0 and (q[0] - p[0]) * (r[0] - p[0]) + (q[1] - p[1]) * (r[1] - p[1]) > 0
    return {p for p in points if len(points) == 1 or any(all(sees(p, q, r) for r in points if r != p) for q in points if q != p)}


def test_areas_have_only_real_corners(spark):
    """Made-up pick-ups on a coarse grid, where many points lie on straight sides."""
    rng = random.Random(4)
    points = {taxi: [(rng.randint(0, 6), rng.randint(0, 6)) for _ in range(taxi * 4 + 1)] for taxi in range(9)}
    points |= {20: [(1, 1)] * 3, 21: [(0, 0), (2, 2), (1, 1), (3, 3)], 22: [(5, 1), (5, 4), (5, 2)]}
    rows = [(k, True, clock("10:00"), None, -74 + x / 1e5, 40.7 + y / 1e5, -74.0, 40.7, 1, taxi, 1) for taxi, own in points.items() for k, (x, y) in enumerate(own)]
    found = defaultdict(list)
    for row in fleet.taxi_service_areas(spark.createDataFrame(rows, RIDE_EVENT_SCHEMA).repartition(5)).orderBy("taxi_id", "corner_no").collect():
        found[row["taxi_id"]].append((round((row["lon"] + 74) * 1e5), round((row["lat"] - 40.7) * 1e5)))
        assert row["corner_no"] == len(found[row["taxi_id"]]) and row["lon"] == round(row["lon"], 6)
    for taxi, own in points.items():
        corners = found[taxi]
        assert set(corners) == corner_points(set(own)) and len(set(corners)) == len(corners) and corners[0] == min(own)
        area = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(corners, corners[1:] + corners[:1]))
        assert area > 0 or len(corners) < 3


def test_outlines_of_many_taxis_cost_little_more_than_their_points():
    taxis = np.repeat(np.arange(40_000), 5)
    square = pd.DataFrame({"taxi_id": taxis, "x": np.tile([0, 2, 1, 2, 0], 40_000), "y": np.tile([0, 0, 1, 2, 2], 40_000)})
    began = time.process_time()
    corners = fleet.outline(square)
    assert time.process_time() - began < 5
    assert len(corners) == 160_000 and corners.head(4)[["x", "y"]].values.tolist() == [[0, 0], [2, 0], [2, 2], [0, 2]]
