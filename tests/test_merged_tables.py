"""Tables kept by streams: the same rows for any number of batches, after a restart and after repeats."""

import json
import os
import time

import pytest

from tests.compare import diff
from windrow.streaming import posts as post_streams
from windrow.streaming.topics import record_close_delays
from windrow.streaming.words import merge_word_totals
from windrow.tables import load

BY_FILE = ["_file", "_row"]


def status(number, text="hello", **more):
    """A made-up status message."""
    return json.dumps({"id": number, "created_at": "Wed May 01 10:00:00 +0000 2024", "text": text, "user": {"screen_name": "made_up"}, "lang": "en", "coordinates": None} | more)


def test_deleted_posts_leave_no_content(spark, scratch):
    """A notice before the post, one after it, and a post that comes again after its notice."""
    gone = lambda number: json.dumps({"delete": {"status": {"id": number}}})
    lots = [[status(1, "one"), gone(2), status(3, "three"), status(4, "early")], [gone(1), status(2, "two"), status(4, "late")], [status(1, "one again"), gone(77)]]
    schema, number = "feed_id long, received_at timestamp, payload string", 0
    for lot in lots:
        rows = [(number + k, None, payload) for k, payload in enumerate(lot)]
        number += len(lot)
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/in")
        found = post_streams.surviving_posts(spark, spark.readStream.schema(schema).parquet(f"{scratch}/in"), f"{scratch}/checkpoint", f"{scratch}/table")
    assert sorted((row["tweet_id"], row["content"]) for row in found.collect()) == [(3, "three"), (4, "late")]
    newest = max(os.listdir(f"{scratch}/table"), key=lambda name: int(name[2:]) if name.startswith("v=") else -1)
    assert spark.read.parquet(f"{scratch}/table/{newest}").where("post is not null and tweet_id < 3").count() == 0


def test_each_closed_window_is_recorded_once(spark, scratch):
    """Made-up records arrive while the stream runs."""
    schema = "topic string, value string"
    query = record_close_delays(spark.readStream.schema(schema).json(f"{scratch}/in-*"), f"{scratch}/checkpoint", f"{scratch}/delays")
    try:
        for lot in range(4):
            spark.createDataFrame([("a", "x"), ("b", "y"), ("a", "z")], schema).coalesce(1).write.json(f"{scratch}/in-{lot}")
            query.processAllAvailable()
            time.sleep(1.1)
    finally:
        query.stop()
    rows = spark.read.parquet(f"{scratch}/delays").collect()
    assert len({(row["topic"], row["window_end"]) for row in rows}) == len(rows) >= 4
    assert all(row["delay_ms"] >= 0 and row["cnt"] == (2 if row["topic"] == "a" else 1) for row in rows)
