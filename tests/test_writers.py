"""Writers and side outputs: what lands on disk is what the job returns."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, rows_of_spark
from windrow.plans import graph, ride_feeds, rides
from windrow.operators.udfs import reduce_associative
from windrow.sources.index import read_bulk, write_bulk
from windrow.sources.rides import convert_trips
from windrow.tables import load


def test_hash_partitions_land_in_their_own_folders(spark, sf0001, scratch):
    out = rides.hash_partition_rides(load(spark, sf0001, "ride_events"))
    path = os.path.join(scratch, "by_partition")
    rides.write_hash_partitioned(out, path)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, "partition=*")))
    assert folders and all(f.split("=")[1].isdigit() for f in folders)
    back = spark.read.parquet(path)
    assert diff(rows_of_spark(back.select(*out.columns)), rows_of_spark(out)) is None
    with pytest.raises(Exception):
        rides.write_hash_partitioned(out, path)


def test_trip_conversion_tables(spark, sf0001, scratch):
    events_path, bad_path = os.path.join(scratch, "events"), os.path.join(scratch, "quarantine")
    ride_feeds.write_trip_conversion(spark, sf0001, events_path, bad_path)
    events, rejected = convert_trips(load(spark, sf0001, "trip_lines"))
    assert diff(rows_of_spark(spark.read.parquet(events_path)), rows_of_spark(events)) is None
    bad = spark.read.parquet(bad_path)
    assert bad.count() == rejected.count() > 0
    lines = load(spark, sf0001, "trip_lines").count()
    assert bad.count() + events.count() // 2 == lines


def test_tuple_text_files(spark, sf0001, scratch):
    edges = load(spark, sf0001, "graph_edges")
    path = os.path.join(scratch, "triangles")
    lines = graph.write_triangle_lines(edges, path)
    back = spark.read.text(path).withColumnRenamed("value", "line")
    assert diff(rows_of_spark(back), rows_of_spark(lines)) is None
    assert back.where(~F.col("line").rlike(r"^\([0-9]+, [0-9]+, [0-9]+\)$")).count() == 0


def test_sorted_events_are_written_in_seq_order(spark, sf0001, scratch):
    seq = rides.sorted_ride_events(load(spark, sf0001, "ride_events"))
    path = os.path.join(scratch, "sorted")
    rides.write_sorted_events(seq, path, partitions=4)
    import pyarrow.parquet as pq

    values = []
    for f in sorted(glob.glob(os.path.join(path, "part-*.parquet"))):
        values.extend(pq.read_table(f, columns=["seq"]).column("seq").to_pylist())
    assert values == list(range(1, len(values) + 1)) and len(values) == seq.count()


def test_loading_the_same_documents_twice_leaves_one_of_each(spark, scratch):
    docs = spark.createDataFrame([("a|1", 'quote " and {"index":', "x"), ("b|1", "line\nbreak", None)], "doc_id string, text string, other string")
    path = os.path.join(scratch, "bulk")
    write_bulk(docs.unionAll(docs), path, "i", "t", ["text", "other"])
    assert diff(rows_of_spark(read_bulk(spark, path, ["text", "other"])), rows_of_spark(docs)) is None


def test_a_fold_without_keys_merges_all_partials(spark):
    rows = spark.range(0, 1000, numPartitions=9).selectExpr("id AS total")
    whole = reduce_associative(rows, [], lambda part: part.agg(["sum"]).reset_index(drop=True), "total long")
    assert [row["total"] for row in whole.collect()] == [499_500]
