"""Small cases for jobs that compare trips, friends, tasks and users with each other."""

import datetime as dt
import os
import re

import numpy as np
import pytest

from windrow.plans import graph, trips
from windrow.sources.rides import RIDE_EVENT_SCHEMA

DAY = dt.datetime(2024, 5, 1, 10, tzinfo=dt.timezone.utc)


def ride(ride_id, start_s, end_s=None, at=(-74.0, 40.7), to=(-73.95, 40.75)):
    """A made-up START event, or an END event if it has an end."""
    return (ride_id, end_s is None, DAY + dt.timedelta(seconds=start_s), None if end_s is None else DAY + dt.timedelta(seconds=end_s), *at, *to, 1, 1, 1)


def test_partners_across_cell_borders(spark):
    """Rides on a line, each 0.4 km from the next; limits are included."""
    line = [ride(k, 300 * (k % 2), at=(-74.0, 40.6 + k * 0.4 / 111.195)) for k in range(40)]
    extra = [line[0], ride(50, 601, at=(-74.0, 40.6)), ride(51, 0, at=(-74.0, 40.6), to=(-73.8, 40.8)), ride(52, 0, at=(-75.0, 40.6)), ride(0, 9000, at=(-74.0, 40.6))]
    got = {row["ride_id"]: row for row in trips.ride_sharing_partners(spark.createDataFrame(line + extra, RIDE_EVENT_SCHEMA)).collect()}
    assert set(got) == set(range(40))
    assert {k: row["partners"] for k, row in got.items()} == {k: 1 if k in (0, 39) else 2 for k in range(40)}
    assert got[0]["best_partner"] == 1 and got[0]["detour_km"] == pytest.approx(0.4, rel=1e-4)


def test_partners_without_any_slack(spark):
    rows = [ride(1, 0), ride(2, 0), ride(3, 1), ride(2, 0)]
    got = trips.ride_sharing_partners(spark.createDataFrame(rows, RIDE_EVENT_SCHEMA), 0, 0, 0).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]


def test_forecasts_rest_on_the_last_hour_only(spark):
    ended = [ride(k, end - 600 - k, end) for k, end in enumerate([0, 1, 1800, 3600, 3601, 5000])]
    pickups = [ride(10, 3600), ride(10, 3600), ride(11, 0), ride(12, -1), ride(13, 3600, at=(-74.1, 40.6))]
    rows = ended + ended[:3] + pickups + [ride(14, 1800, 1800)]
    got = trips.trip_time_forecasts(spark.createDataFrame(rows, RIDE_EVENT_SCHEMA)).collect()
    found = sorted((row["ride_id"], row["trips"], row["forecast_s"] and round(row["forecast_s"], 6)) for row in got)
    assert found == [(10, 3, 602.0), (10, 3, 602.0), (11, 1, 600.0), (12, 0, None), (13, 0, None)]


@pytest.mark.parametrize("least", [1, 2, 3])
def test_suggestions_around_a_hub(spark, least):
    """Everybody knows vertex 0, whose pairs aren't built unless others give them."""
    rng = np.random.default_rng(5)
    edges = [(0, k) for k in range(1, 40)] + [tuple(map(int, pair)) for pair in rng.integers(1, 40, (90, 2))]
    near = {v: {b for a, b in edges + [(b, a) for a, b in edges] if a == v and b != v} for v in range(40)}
    want = []
    for v in near:
        others = sorted((-len(near[v] & near[o]), o) for o in near if o != v and o not in near[v] and len(near[v] & near[o]) >= least)
        want += [(v, k, o, -common) for k, (common, o) in enumerate(others[:10], 1)]
    got = graph.friend_suggestions(spark.createDataFrame(edges, "src long, dst long"), least_common=least).collect()
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("least", [1, 2, 3])
@pytest.mark.parametrize("hubs", [1, 4, 128])
def test_suggestions_among_several_hubs(spark, monkeypatch, hubs, least):
    """Repeated, reversed and self-joined edges around hubs, some of them not looked up as such."""
    monkeypatch.setattr(graph, "HUBS", hubs)
    rng = np.random.default_rng(7)
    edges = [(int(hub), int(v)) for hub in range(6) for v in rng.choice(np.arange(6, 60), 45 - 7 * hub, replace=False)]
    edges += [tuple(map(int, pair)) for pair in rng.integers(0, 60, (60, 2))]
    frame = spark.createDataFrame(edges + [(b, a) for a, b in edges[:50]] + [(7, 7)], "src long, dst long")
    near = {v: {b for a, b in edges + [(b, a) for a, b in edges] if a == v and b != v} for v in range(60)}
    want = []
    for v in near:
        others = sorted((-len(near[v] & near[o]), o) for o in near if o != v and o not in near[v] and len(near[v] & near[o]) >= least)
        want += [(v, k, o, -common) for k, (common, o) in enumerate(others[:10], 1)]
    assert sorted(map(tuple, graph.friend_suggestions(frame, least_common=least).collect())) == sorted(want)


def test_no_pairs_are_built_around_separate_hubs(spark):
    """Two people who know one hub and nobody else share too little, whichever hub it is."""
    edges = spark.range(2, 602).selectExpr("id % 2 AS src", "id AS dst")
    around = graph._without_busiest_hubs(graph.clean_edges(edges), 1)
    assert around.where("middle < 2").isEmpty()
    assert graph.friend_suggestions(edges).isEmpty()


def test_suggestions_of_a_square(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 4), (5, 5)], "src long, dst long")
    assert sorted(map(tuple, graph.friend_suggestions(edges).collect())) == [(1, 1, 4, 2), (2, 1, 3, 2), (3, 1, 2, 2), (4, 1, 1, 2)]
    assert graph.friend_suggestions(edges.limit(0)).count() == 0


def solved(written):
    """``{user: (mentioned_by, influence)}`` from all equations at once, for ``(author, text)`` pairs."""
    links = {(a.lower(), b.lower()) for a, text in written for b in re.findall(r"(?<![\w@])@(\w+)", text)}
    users = sorted({a.lower() for a, _ in written} | {b for _, b in links})
    place = {name: k for k, name in enumerate(users)}
    matrix = np.zeros((len(users), len(users)))
    for a, b in links:
        matrix[place[b], place[a]] = a != b
    by = matrix.sum(axis=1)
    sent = matrix.sum(axis=0)
    shares = np.where(sent > 0, matrix / np.maximum(sent, 1), 1 / len(users))
    found = np.linalg.solve(np.eye(len(users)) - 0.85 * shares, np.full(len(users), 0.15 / len(users)))
    return {name: (by[k], found[k]) for name, k in place.items()}


def same_influence(got, want):
    assert {row["user_name"]: row["mentioned_by"] for row in got} == {name: by for name, (by, _) in want.items()}
    assert sum(row["influence"] for row in got) == pytest.approx(1)
    for row in got:
        assert row["influence"] == pytest.approx(want[row["user_name"]][1], rel=1e-3)
