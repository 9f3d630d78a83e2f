"""Round trips through files and the laws of jobs whose exact output is open."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, rows_of_spark
from windrow.plans import rides, words
from windrow.sources.cars import parse_car_lines, render_car_line
from windrow.sources.delimited import read_delimited, write_delimited
from windrow.sources.index import bulk_lines, write_bulk
from windrow.sources.rides import read_ride_files, write_ride_files
from windrow.sources.text import read_text_lines
from windrow.tables import load


def test_ride_files_round_trip(spark, sf0001, scratch):
    events = load(spark, sf0001, "ride_events")
    path = os.path.join(scratch, "rides")
    write_ride_files(events, path)
    assert any(name.endswith(".gz") for name in os.listdir(path))
    back, rejected = read_ride_files(spark, path)
    expect = events.drop("taxi_id", "driver_id")
    assert diff(rows_of_spark(back), rows_of_spark(expect)) is None
    assert rejected.count() == 0


def test_ride_files_count_bad_lines(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part.txt"), "w") as fh:
        # Made-up wire lines: one good, one cut short, one with a bad kind.
        fh.write("1,START,2013-01-01 00:00:00,1970-01-01 00:00:00,-73.990000,40.750000,-73.970000,40.760000,\n")
        fh.write("2,END,2013-01-01 00:10:00,2013-01-01 00:00:00,-73.99\n")
        fh.write("3,MIDDLE,2013-01-01 00:10:00,2013-01-01 00:00:00,-73.99,40.75,-73.97,40.76,1\n")
    events, rejected = read_ride_files(spark, path)
    row = events.first()
    assert events.count() == 1 and row["passenger_count"] is None and row["end_time"] is None
    assert rejected.count() == 2


def test_car_lines_round_trip_and_rejects(spark, odd, scratch):
    cars = load(spark, odd, "car_readings")
    path = os.path.join(scratch, "cars")
    cars.select(render_car_line(cars).alias("value")).write.text(path)
    # Made-up broken lines: too few fields, a non-number, an empty line.
    extra = spark.createDataFrame([("(1,2,3)",), ("(x,1,2.0,3)",), ("",)], "value string")
    readings, rejected = parse_car_lines(spark.read.text(path).unionByName(extra))
    assert diff(rows_of_spark(readings), rows_of_spark(cars)) is None
    assert rejected.count() == 3


def test_pipe_files_round_trip(spark, sf0001, scratch):
    visits = load(spark, sf0001, "page_visits")
    path = os.path.join(scratch, "visits")
    lines = write_delimited(visits, path, visits.columns, "|")
    assert lines.count() == visits.count()
    back = read_delimited(spark, path, "source_ip string, url string, visit_date string, ad_revenue double")
    expect = visits.withColumn("visit_date", F.when(F.col("visit_date") != "", F.col("visit_date")))
    assert diff(rows_of_spark(back), rows_of_spark(expect)) is None


def test_delimited_write_refuses_existing_target(spark, scratch):
    df = spark.createDataFrame([(1, "a", 2)], "page_rank long, url string, avg_duration long")
    path = os.path.join(scratch, "report")
    write_delimited(df, path, df.columns)
    with pytest.raises(Exception):
        write_delimited(df, path, df.columns)
    lines = write_delimited(df, path, df.columns, overwrite=True)
    assert [r["line"] for r in lines.collect()] == ["1|a|2"]
    assert spark.read.text(path).first()["value"] == "1|a|2"


def test_text_folder_lines_keep_file_names(spark, scratch):
    folder = os.path.join(scratch, "texts")
    os.makedirs(os.path.join(folder, "a", "b"))
    with open(os.path.join(folder, "a", "b", "one.txt"), "w", newline="") as fh:
        fh.write("first\r\nsecond\rthird\n")
    with open(os.path.join(folder, "two.txt"), "w") as fh:
        fh.write("x\n")
    got = sorted(tuple(r) for r in read_text_lines(spark, folder).collect())
    assert got == [("a/b/one.txt", "first"), ("a/b/one.txt", "second"), ("a/b/one.txt", "third"),
                   ("two.txt", "x")]


def test_bulk_documents_are_idempotent(spark, sf0001, scratch):
    docs = rides.place_documents(rides.popular_places(load(spark, sf0001, "ride_events")))
    n = docs.count()
    assert docs.select("doc_id").distinct().count() == n
    path = os.path.join(scratch, "bulk")
    fields = ["time", "location", "is_start", "cnt"]
    write_bulk(docs, path, "nyc-places", "popular-locations", fields)
    with pytest.raises(Exception):
        write_bulk(docs, path, "nyc-places", "popular-locations", fields)
    write_bulk(docs, path, "nyc-places", "popular-locations", fields, overwrite=True)
    text = spark.read.text(path)
    assert text.count() == 2 * n
    ids = [line for line in (r["value"] for r in text.collect()) if line.startswith('{"index"')]
    assert len(set(ids)) == n
    first = bulk_lines(docs, "nyc-places", "popular-locations", ["time"]).first()["value"]
    assert '"_index":"nyc-places"' in first and '"_type":"popular-locations"' in first


def test_hash_partition_law(spark, sf001):
    events = load(spark, sf001, "ride_events")
    out = rides.hash_partition_rides(events)
    assert out.groupBy("taxi_id").agg(F.count_distinct("partition").alias("p")).where("p > 1").count() == 0
    assert out.agg(F.min("partition"), F.max("partition")).first() == (0, 15) or out.count() < 16
    assert diff(rows_of_spark(out.drop("partition")), rows_of_spark(events)) is None
    phys = out.withColumn("_real", F.spark_partition_id()).where(F.col("_real") != F.col("partition"))
    assert phys.count() == 0


def test_partition_counts_even(spark, sf001):
    events = load(spark, sf001, "ride_events")
    counts = [r["rows"] for r in rides.partition_row_counts(events).orderBy("partition").collect()]
    total = events.count()
    assert len(counts) == 16 and sum(counts) == total
    assert max(counts) - min(counts) <= max(16, 0.01 * total)


def test_number_lines_dense(spark, sf001):
    lines = load(spark, sf001, "text_lines")
    out = words.number_lines(lines)
    n = lines.count()
    assert sorted(r["idx"] for r in out.select("idx").collect()) == list(range(n))
    assert diff(rows_of_spark(out.drop("idx")), rows_of_spark(lines.select("line_id", "file_name", "line_no"))) \
        is None


def test_partition_tags_and_ingest_stamp(spark, sf0001):
    lines = load(spark, sf0001, "text_lines")
    tags = words.partition_function_tags(lines)
    assert tags.count() == lines.count()
    assert tags.where(F.col("partition") < 0).count() == 0
    stamped = words.stamp_ingest_time(lines, job_start_ms=0)
    row = stamped.first()
    assert row["elapsed_ms"] > 0 and row["ingest_time"] is not None


def test_dedup_keeps_one_input_row_per_key(spark, odd):
    events = load(spark, odd, "ride_events")
    out = rides.dedup_ride_events(events)
    assert out.count() == events.select("ride_id", "is_start").distinct().count()
    assert out.groupBy("ride_id", "is_start").count().where("count > 1").count() == 0
    source_rows = set(rows_of_spark(events))
    assert all(row in source_rows for row in rows_of_spark(out))


def test_delimited_read_with_long_line_separator(spark, scratch):
    path = os.path.join(scratch, "records.txt")
    with open(path, "w") as fh:
        fh.write("a;1;2.5<EOL>b;;<EOL>c;3;4.0")
    schema = "name string, n int, x double"
    rows = sorted(tuple(r) for r in read_delimited(spark, path, schema, sep=";", line_sep="<EOL>").collect())
    assert rows == [("a", 1, 2.5), ("b", None, None), ("c", 3, 4.0)]
    two = os.path.join(scratch, "two.txt")
    with open(two, "w") as fh:
        fh.write("a;1;2.5\r\nb;2;3.5\r\n")
    short = read_delimited(spark, two, schema, sep=";", line_sep="\r\n")
    assert sorted(tuple(r) for r in short.collect()) == [("a", 1, 2.5), ("b", 2, 3.5)]
