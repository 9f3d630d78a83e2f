"""Small hand-built cases at the edges of each operator's rules."""

import datetime as dt

from pyspark.sql import functions as F

from windrow.functions import text as T
from windrow.operators import delta_trigger
from windrow.operators.ordering import ordinals, running_aggregate, zip_with_index
from windrow.operators.relational import agg_carrying, global_aggregate, max_by_row
from windrow.plans import graph, rides, words
from windrow.sources.rides import convert_trips

UTC = dt.timezone.utc


def _tokens(spark, fn, line):
    return spark.createDataFrame([(line,)], "line string").select(fn(F.col("line")).alias("t")).first()["t"]


def test_tokenizers_keep_their_own_rules(spark):
    line = " It's a\tCafé "
    assert _tokens(spark, T.ascii_words, line) == ["it", "s", "a", "caf"]
    assert _tokens(spark, T.jvm_whitespace_tokens, line) == ["", "It's", "a", "Café"]
    assert _tokens(spark, T.whitespace_words, line) == ["it's", "a", "café"]
    assert _tokens(spark, T.space_pieces, line) == ["it's", "a\tcafé"]


def test_jvm_split_edge_lines(spark):
    assert _tokens(spark, T.jvm_whitespace_tokens, "") == [""]
    assert _tokens(spark, T.jvm_whitespace_tokens, " \t ") == []
    assert _tokens(spark, T.jvm_whitespace_tokens, "a  b \r") == ["a", "b"]


def test_word_count_small(spark):
    df = spark.createDataFrame([(1, "Plum pear plum"), (2, "fig ΟΔΟΣ"), (3, "İ pLum"), (4, "   ")],
                               "line_id long, line string")
    got = {r["word"]: r["cnt"] for r in words.word_count(df).collect()}
    assert got == {"plum": 3, "pear": 1, "fig": 1, "οδοσ": 1, "i": 1}


def test_hashtags_and_tracking(spark):
    df = spark.createDataFrame([("#MachineLearning rocks ##x #machinelearning2 a#b #ok_1, (#Été)",)], "c string")
    row = df.select(T.hashtags(F.col("c")).alias("h"),
                    T.has_tracked_term(F.col("c"), ["#machinelearning"]).alias("t")).first()
    assert row["h"] == ["machinelearning", "machinelearning2", "ok_1", "été"]
    assert row["t"] is True
    miss = spark.createDataFrame([("#machinelearning2 x#machinelearning",)], "c string")
    assert miss.select(T.has_tracked_term(F.col("c"), ["#machinelearning"])).first()[0] is False


EDGES = [(1, 2), (1, 3), (1, 4), (1, 5), (2, 3), (2, 5), (3, 4), (3, 7), (3, 8), (5, 6), (7, 8)]


def test_triangles_labelled_by_apex(spark):
    # Reversed copies, a repeat and a self-loop must not change anything.
    noisy = EDGES + [(3, 2), (1, 2), (6, 6)]
    df = spark.createDataFrame(noisy, "src long, dst long")
    got = sorted(tuple(r) for r in graph.triangles(df).collect())
    assert got == [(2, 1, 3), (2, 1, 5), (4, 1, 3), (7, 3, 8)]
    deg = {r["v1"]: r["d1"] for r in graph.edge_degrees(df).collect()}
    assert deg[1] == 4 and deg[3] == 5
    lines = sorted(r["line"] for r in graph.triangle_lines(df).collect())
    assert lines[0] == "(2, 1, 3)"
    counts = {r["vertex"]: (r["degree"], r["triangles"]) for r in graph.vertex_triangle_counts(df).collect()}
    assert counts[1] == (4, 3) and counts[8] == (2, 1)


def test_carried_fields_versus_whole_row_max(spark):
    df = spark.createDataFrame([("a", 1, "x", 0), ("a", 5, "y", 1)], "k string, v int, t string, seq int")
    carried = agg_carrying(df, ["k"], {"v": F.max("v")}, ["t"], [F.col("seq")]).first()
    assert (carried["k"], carried["v"], carried["t"]) == ("a", 5, "x")
    whole = max_by_row(df, ["k"], "v", [F.col("seq")]).first()
    assert (whole["v"], whole["t"]) == (5, "y")


def test_global_aggregate_of_empty_input_gives_no_row(spark):
    empty = spark.createDataFrame([], "v int")
    assert global_aggregate(empty, [F.sum("v").alias("s")]).count() == 0
    assert rides.ride_totals(spark.createDataFrame([], rides_schema())).count() == 0


def rides_schema():
    return ("ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon double, "
            "start_lat double, end_lon double, end_lat double, passenger_count int, taxi_id long, driver_id long")


def test_ordinals_spread_a_hot_key_and_stay_dense(spark):
    rows = [("hot", i % 97 * 10_000, i) for i in range(3000)] + [("cold", 1, 1), ("cold", 1, 1), (None, 0, 5)]
    df = spark.createDataFrame(rows, "k string, t int, id int")
    numbered = ordinals(df, ["t", "id"], ["k"], name="rn")
    hot = numbered.where("k = 'hot'").orderBy("t", "id").select("rn").collect()
    assert [r["rn"] for r in hot] == list(range(1, 3001))
    assert sorted(r["rn"] for r in numbered.where("k = 'cold'").collect()) == [1, 2]
    assert numbered.where(F.col("k").isNull()).first()["rn"] == 1
    mx = running_aggregate(df.where("k = 'hot'"), ["id"], value="t", op="max", name="m", inclusive=False)
    got = {r["id"]: r["m"] for r in mx.collect()}
    assert got[0] is None and got[1] == 0 and got[100] == 960_000


def test_zip_with_index_is_dense(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") % 13).alias("v"))
    ids = sorted(r["idx"] for r in zip_with_index(df, ["v"]).collect())
    assert ids == list(range(1000))


TOP_SPEED_CASE = [  # time_ms, speed, distance
    (0, 50, 0.0), (2000, 90, 30.0), (4000, 60, 50.0), (6000, 70, 51.0), (9000, 70, 100.0), (12000, 65, 102.0),
]


def test_top_speed_golden(spark):
    df = spark.createDataFrame([(7, s, d, t) for t, s, d in TOP_SPEED_CASE] + [(8, None, 0.0, 0)],
                               "car_id long, speed int, distance double, time_ms long")
    got = [tuple(r) for r in delta_trigger.top_speed(df).orderBy("car_id", "firing_no").collect()]
    assert got == [(7, 1, 6000, 2000, 90, 30.0), (7, 2, 12000, 6000, 70, 51.0)]
    ms = [tuple(r) for r in delta_trigger.distance_milestones(df).orderBy("car_id", "firing_no").collect()]
    assert ms == [(7, 1, 6000, 51.0, 0.0), (7, 2, 12000, 102.0, 51.0)]


def _brute_top_speed(rows, threshold=50.0, span=10_000):
    out = []
    by_car = {}
    for car, speed, dist, t in rows:
        if speed is not None:
            by_car.setdefault(car, []).append((t, dist, speed))
    for car, rs in by_car.items():
        rs.sort()
        anchor, fired = rs[0][1], 0
        for i in range(1, len(rs)):
            t, d, s = rs[i]
            if d - anchor > threshold:
                fired += 1
                anchor = d
                cands = [r for r in rs[: i + 1] if r[0] > t - span]
                best = max(cands, key=lambda r: r[2])  # max keeps the first of equal speeds
                out.append((car, fired, t, best[0], best[2], best[1]))
    return sorted(out)


def test_top_speed_matches_a_plain_loop(spark, sf0001, odd):
    for root in (sf0001, odd):
        df = spark.read.parquet(f"{root}/car_readings.parquet")
        rows = [tuple(r) for r in df.select("car_id", "speed", "distance", "time_ms").collect()]
        got = sorted(tuple(r) for r in delta_trigger.top_speed(df).collect())
        assert got == _brute_top_speed(rows)


def test_car_stream_replay_matches_a_plain_loop(spark, sf0001):
    from windrow.plans import cars
    from windrow.tables import load_in_order

    ordered = load_in_order(spark, sf0001, "car_readings")
    rows = [tuple(r) for r in ordered.orderBy("_file", "_row").select("car_id", "speed", "distance", "time_ms")
            .collect()]
    seen, kept = None, {}
    for car, speed, dist, t in rows:
        start = (t // 10_000) * 10_000
        if seen is None or start + 10_000 > seen:
            kept.setdefault((car, start), []).append((speed, dist))
        seen = t if seen is None else max(seen, t)
    expect = {}
    for (car, start), vals in kept.items():
        speeds = [s for s, _ in vals if s is not None]
        expect[(car, start)] = (len(vals), max(speeds) if speeds else None,
                                round(max(d for _, d in vals) - min(d for _, d in vals), 6))
    got = {}
    for r in cars.car_speed_windows_replay(ordered).collect():
        start = int(r["window_start"].replace(tzinfo=UTC).timestamp() * 1000) if r["window_start"].tzinfo is None \
            else int(r["window_start"].timestamp() * 1000)
        got[(r["car_id"], start)] = (r["readings"], r["max_speed"], round(r["metres"], 6))
    assert got == expect


def test_popular_places_sliding_thresholds(spark):
    base = dt.datetime(2013, 1, 1, 0, 5, tzinfo=UTC)

    def event(i, is_start):
        return (i, is_start, base, base if not is_start else None, -73.9, 40.75, -73.9, 40.75, 1, 1, 1)

    twenty = spark.createDataFrame([event(i, True) for i in range(20)], rides_schema())
    ends = sorted(r["window_end"].replace(tzinfo=None) for r in rides.popular_places(twenty).collect())
    assert [e.strftime("%H:%M") for e in ends] == ["00:10", "00:15", "00:20"]
    nineteen = spark.createDataFrame([event(i, True) for i in range(19)], rides_schema())
    assert rides.popular_places(nineteen).count() == 0
    mixed = spark.createDataFrame([event(i, i < 10) for i in range(20)], rides_schema())
    assert rides.popular_places(mixed).count() == 0


def test_trip_conversion_line(spark):
    # Made-up trip lines: a header, a good padded line, a blank and a slash date.
    lines = spark.createDataFrame([
        ("f", 1, "medallion,pickup,dropoff,passengers\r"),
        ("f", 2, "x,2013-01-01 00:00:00,2013-01-01 00:10:00, 2 ,x,-73.99,40.75,x,x,-73.97,40.76\r"),
        ("f", 3, ""),
        ("f", 4, "x,2013/01/01 00:00:00,2013-01-01 00:10:00,2,x,-73.99,40.75,x,x,-73.97,40.76"),
    ], "file_name string, line_no long, line string")
    events, rejected = convert_trips(lines)
    got = sorted(tuple(r) for r in events.collect())
    t0, t1 = dt.datetime(2013, 1, 1, 0, 0), dt.datetime(2013, 1, 1, 0, 10)
    assert [(r[0], r[1], r[2].replace(tzinfo=None), r[3] and r[3].replace(tzinfo=None)) + r[4:] for r in got] == [
        (2, False, t1, t0, -73.99, 40.75, -73.97, 40.76, 2),
        (2, True, t0, None, -73.99, 40.75, -73.97, 40.76, 2),
    ]
    assert sorted(r["line_no"] for r in rejected.collect()) == [1, 3, 4]


def _brute_milestones(rows, threshold=50.0):
    by_car = {}
    for car, speed, dist, t in rows:
        by_car.setdefault(car, []).append((t, dist, -1 if speed is None else speed))
    out = []
    for car, rs in by_car.items():
        rs.sort()
        anchor, fired = rs[0][1], 0
        for t, d, _ in rs[1:]:
            if d - anchor > threshold:
                fired += 1
                out.append((car, fired, t, d, anchor))
                anchor = d
    return sorted(out)


def test_distance_milestones_match_a_plain_loop(spark, sf0001, odd):
    for root in (sf0001, odd):
        df = spark.read.parquet(f"{root}/car_readings.parquet")
        rows = [tuple(r) for r in df.select("car_id", "speed", "distance", "time_ms").collect()]
        got = sorted(tuple(r) for r in delta_trigger.distance_milestones(df).collect())
        assert got == _brute_milestones(rows)


def test_a_key_with_a_third_of_the_rows_is_spread_over_slices(spark):
    from windrow.operators.ordering import slices_of

    n = 60_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("k"),
        F.timestamp_seconds((F.col("id") * 7919) % n).alias("t"),
    )
    hot = df.where("k = 'hot'")
    assert hot.groupBy(slices_of(df, F.col("t"))).count().agg(F.max("count")).first()[0] <= 60
    numbered = ordinals(df, ["t"], ["k"], name="rn").where("k = 'hot'").orderBy("t")
    assert [r["rn"] for r in numbered.collect()] == list(range(1, n // 3 + 1))


def test_whole_row_max_breaks_ties_on_time(spark):
    rows = [("a", 5, dt.datetime(2020, 1, 2), "late"), ("a", 5, dt.datetime(2020, 1, 1), "early"),
            ("a", 1, dt.datetime(2019, 1, 1), "slow"), ("b", None, dt.datetime(2020, 1, 1), "none")]
    df = spark.createDataFrame(rows, "k string, v int, t timestamp, tag string")
    got = {r["k"]: r["tag"] for r in max_by_row(df, ["k"], "v", [F.col("t")]).collect()}
    assert got == {"a": "early"}


def test_running_values_equal_a_plain_window(spark, sf0001, odd):
    from pyspark.sql import Window
    from windrow.plans.words import ORDER, tokens

    plain = Window.partitionBy("word").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    for root in (sf0001, odd):
        toks = tokens(spark.read.parquet(f"{root}/text_lines.parquet"), T.ascii_words, keep=("line_id", "sent_at")).distinct()
        got = running_aggregate(ordinals(toks, ORDER, ["word"]), ORDER, ["word"], value="position", op="sum", name="s")
        expected = toks.select("*", F.count(F.lit(1)).over(plain).alias("rn"), F.sum("position").over(plain).alias("s"))
        assert got.select(expected.columns).exceptAll(expected).isEmpty() and got.count() == expected.count()


def _long_single_car(spark, root, copies=6):
    """One real car's readings repeated later in time with its odometer continuing."""
    base = spark.read.parquet(f"{root}/car_readings.parquet")
    top = base.groupBy("car_id").count().orderBy(F.desc("count"), "car_id").first()["car_id"]
    one = base.where(F.col("car_id") == top)
    t_span, d_span = one.agg(F.max("time_ms") - F.min("time_ms") + 1000, F.max("distance") + 10).first()
    parts = [one.select(F.lit(1).cast("long").alias("car_id"), "speed",
                        (F.col("distance") + k * d_span).alias("distance"),
                        (F.col("time_ms") + k * t_span).alias("time_ms")) for k in range(copies)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _brute_milestones(rows, threshold=50.0):
    out, car, anchor, fired = [], None, None, 0
    for each, t, d, _ in sorted((r[0], r[3], r[2], -1 if r[1] is None else r[1]) for r in rows):
        if each != car:
            car, anchor, fired = each, d, 0
        elif d - anchor > threshold:
            fired += 1
            out.append((car, fired, t, d, anchor))
            anchor = d
    return sorted(out)


def test_delta_trigger_is_exact_over_any_slices(spark, sf0001):
    hot = _long_single_car(spark, sf0001)
    # Two odometers under one id, taken in turn, keep chains from meeting again.
    turns = spark.range(1200).selectExpr("3L car_id", "cast(id % 90 as int) speed", "id * 7.0D + (id % 2) * 1000 distance", "id * 1000 time_ms")
    for df in (hot.unionByName(spark.read.parquet(f"{sf0001}/car_readings.parquet")), turns):
        rows = [tuple(r) for r in df.select("car_id", "speed", "distance", "time_ms").collect()]
        for slices in (1, 13):
            assert sorted(tuple(r) for r in delta_trigger.distance_milestones(df, slices=slices).collect()) == _brute_milestones(rows)
        assert sorted(tuple(r) for r in delta_trigger.top_speed(df, slices=13).collect()) == _brute_top_speed(rows)


def test_ride_without_end_time_keeps_its_fields(spark, odd):
    from windrow.sources.rides import read_ride_files, to_wire_line
    from windrow.session import scratch_path
    from windrow.tables import load

    rides, folder = load(spark, odd, "ride_events"), scratch_path(spark, "wire")
    lines = rides.select(to_wire_line(rides).alias("value"))
    assert lines.where("size(split(value, ',', -1)) <> 9").count() == 0
    lines.write.text(folder)
    events, rejected = read_ride_files(spark, folder)
    assert (events.count(), rejected.count()) == (rides.count(), 0)
