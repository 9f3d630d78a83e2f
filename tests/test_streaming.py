"""Stream forms equal their batch definitions, across micro-batch boundaries and restarts."""

import datetime as dt
import json
import os

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import diff, rows_of_spark
from windrow.operators import delta_trigger
from windrow.plans import rides, words
from windrow.streaming import cars as scars
from windrow.streaming import rides as srides
from windrow.streaming import topics as stopics
from windrow.streaming import words as swords
from windrow.streaming.sinks import run_until_caught_up
from windrow.tables import load


def write_parts(pdf_parts, folder):
    """Write each frame as one Parquet file, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    base = 1_700_000_000
    for i, part in enumerate(pdf_parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        part.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (base + i, base + i))


def split(pdf, by, n):
    pdf = pdf.sort_values(by, kind="stable").reset_index(drop=True)
    size = -(-len(pdf) // n)
    return [pdf.iloc[i:i + size] for i in range(0, len(pdf), size)]


def stream_of(spark, folder, like):
    return spark.readStream.schema(like.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_late_rows_follow_the_watermark(spark, scratch):
    batches = [[1, 25], [26], [2, 21], [100]]
    parts = [pd.DataFrame({"car_id": [1] * len(b), "speed": [10] * len(b), "distance": [0.0] * len(b),
                           "time_ms": [s * 1000 for s in b]}) for b in batches]
    write_parts(parts, os.path.join(scratch, "in"))
    like = spark.createDataFrame(parts[0])
    out = scars.car_windows_stream(stream_of(spark, os.path.join(scratch, "in"), like))
    run_until_caught_up(out, os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    got = sorted((r["window_start"].replace(tzinfo=None), r["readings"])
                 for r in spark.read.parquet(os.path.join(scratch, "out")).collect())
    epoch = dt.datetime(1970, 1, 1)
    assert got == [(epoch, 1), (epoch + dt.timedelta(seconds=20), 3)]


def _far_future_ride(pdf):
    row = pdf.iloc[[0]].copy()
    far = pd.Timestamp("2030-01-01", tz="UTC")
    row["is_start"], row["start_time"], row["end_time"] = True, far, pd.NaT
    return row


def test_popular_places_stream_equals_batch_with_restart(spark, sf001, scratch):
    events = load(spark, sf001, "ride_events")
    pdf = events.toPandas()
    pdf["_t"] = pdf["start_time"].where(pdf["is_start"], pdf["end_time"])
    pdf = pdf[pdf["_t"].notna()]
    parts = [p.drop(columns="_t") for p in split(pdf, "_t", 6)] + [_far_future_ride(pdf.drop(columns="_t"))]
    folder, ck, out = (os.path.join(scratch, x) for x in ("in", "ck", "out"))
    write_parts(parts[:3], folder)
    stream = stream_of(spark, folder, events)
    run_until_caught_up(srides.popular_places_stream(stream), ck, out)
    write_parts(parts, folder)  # the remaining files arrive; the first three are unchanged
    for i in range(3):
        os.utime(os.path.join(folder, f"part-{i:04d}.parquet"), (1_700_000_000 + i,) * 2)
    run_until_caught_up(srides.popular_places_stream(stream_of(spark, folder, events)), ck, out)
    got = spark.read.parquet(out)
    expect = rides.popular_places(spark.createDataFrame(pdf.drop(columns="_t"), events.schema))
    assert diff(rows_of_spark(got), rows_of_spark(expect)) is None


def test_running_word_count_stream_equals_batch(spark, sf0001, scratch):
    lines = load(spark, sf0001, "text_lines")
    parts = split(lines.toPandas(), ["sent_at", "line_id"], 5)
    folder = os.path.join(scratch, "in")
    write_parts(parts, folder)
    out = swords.running_word_count_stream(stream_of(spark, folder, lines))
    run_until_caught_up(out, os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    got = spark.read.parquet(os.path.join(scratch, "out"))
    assert diff(rows_of_spark(got), rows_of_spark(words.running_word_count(lines))) is None


def test_top_speed_stream_equals_batch(spark, sf0001, scratch):
    readings = load(spark, sf0001, "car_readings")
    pdf = readings.toPandas()
    pdf["speed"] = pdf["speed"].astype("Int32")
    parts = split(pdf, ["time_ms"], 4)
    folder = os.path.join(scratch, "in")
    write_parts(parts, folder)
    out = scars.top_speed_stream(stream_of(spark, folder, readings))
    run_until_caught_up(out, os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    got = spark.read.parquet(os.path.join(scratch, "out"))
    assert diff(rows_of_spark(got), rows_of_spark(delta_trigger.top_speed(readings))) is None


def test_final_counts_upsert_and_per_batch(spark, sf0001, scratch):
    lines = load(spark, sf0001, "text_lines")
    parts = split(lines.toPandas(), ["sent_at", "line_id"], 4)
    folder = os.path.join(scratch, "in")
    write_parts(parts[:2], folder)
    ck = os.path.join(scratch, "ck-final")
    swords.final_word_counts_once(spark, stream_of(spark, folder, lines), ck, os.path.join(scratch, "final"))
    write_parts(parts, folder)
    for i in range(2):
        os.utime(os.path.join(folder, f"part-{i:04d}.parquet"), (1_700_000_000 + i,) * 2)
    final = swords.final_word_counts_once(spark, stream_of(spark, folder, lines), ck,
                                          os.path.join(scratch, "final"))
    assert diff(rows_of_spark(final), rows_of_spark(words.final_word_counts(lines))) is None

    table = swords.merge_word_totals(spark, stream_of(spark, folder, lines), os.path.join(scratch, "ck-merge"),
                                     os.path.join(scratch, "table"))
    assert table.groupBy("word").count().where("count > 1").count() == 0
    assert diff(rows_of_spark(table.select("word", "total", "last_sent_at")),
                rows_of_spark(words.word_totals(lines))) is None

    swords.per_batch_counts(stream_of(spark, folder, lines), os.path.join(scratch, "ck-pb"),
                            os.path.join(scratch, "pb"))
    per_batch = spark.read.parquet(os.path.join(scratch, "pb"))
    assert per_batch.select("batch_id").distinct().count() == 4
    totals = per_batch.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    plain = lines.select(F.explode(F.split("line", " ")).alias("word")).where("word != ''").groupBy("word").count()
    assert diff(rows_of_spark(totals), rows_of_spark(plain)) is None


def test_topic_echo_stream_resumes_after_last_offset(spark, sf0001, scratch):
    records = load(spark, sf0001, "topic_records").where("topic = 'test-messages'")
    parts = split(records.toPandas(), ["kafka_partition", "msg_offset"], 2)
    folder, ck, out = (os.path.join(scratch, x) for x in ("in", "ck", "out"))
    write_parts(parts[:1], folder)
    run_until_caught_up(stopics.topic_echo_stream(stream_of(spark, folder, records)), ck, out)
    write_parts(parts, folder)
    os.utime(os.path.join(folder, "part-0000.parquet"), (1_700_000_000,) * 2)
    run_until_caught_up(stopics.topic_echo_stream(stream_of(spark, folder, records)), ck, out)
    got = spark.read.parquet(out)
    expect = records.select("kafka_partition", "msg_offset", F.concat(F.lit("Broker says: "), "value").alias("message"))
    assert diff(rows_of_spark(got), rows_of_spark(expect)) is None


def _run_twice(spark, scratch, parts, like, build, split_at):
    """Stream ``parts`` in one run, and again with a stop after ``split_at`` files; return both outputs."""
    results = []
    for name, cut in (("once", len(parts)), ("twice", split_at)):
        folder, ck, out = (os.path.join(scratch, name, x) for x in ("in", "ck", "out"))
        write_parts(parts[:cut], folder)
        run_until_caught_up(build(stream_of(spark, folder, like)), ck, out)
        if cut < len(parts):
            write_parts(parts, folder)
            for i in range(cut):
                os.utime(os.path.join(folder, f"part-{i:04d}.parquet"), (1_700_000_000 + i,) * 2)
            run_until_caught_up(build(stream_of(spark, folder, like)), ck, out)
        results.append(spark.read.parquet(out))
    return results


def test_topic_places_and_car_windows_survive_a_restart(spark, sf001, scratch):
    records = load(spark, sf001, "topic_records").where("topic = 'rides-cleansed'")
    parts = split(records.toPandas(), ["published_at", "kafka_partition", "msg_offset"], 6)
    once, twice = _run_twice(spark, os.path.join(scratch, "topic"), parts, records,
                             srides.popular_places_from_topic_stream, 3)
    assert once.count() > 0
    assert diff(rows_of_spark(once), rows_of_spark(twice)) is None

    readings = load(spark, sf001, "car_readings")
    pdf = readings.toPandas()
    pdf["speed"] = pdf["speed"].astype("Int32")
    parts = [pdf.iloc[i:i + len(pdf) // 5 + 1] for i in range(0, len(pdf), len(pdf) // 5 + 1)]
    once, twice = _run_twice(spark, os.path.join(scratch, "cars"), parts, readings, scars.car_windows_stream, 2)
    assert once.count() > 0
    assert diff(rows_of_spark(once), rows_of_spark(twice)) is None


def test_running_totals_survive_a_restart(spark, sf0001, scratch):
    lines = load(spark, sf0001, "text_lines")
    parts = split(lines.toPandas(), ["sent_at", "line_id"], 4)
    once, twice = _run_twice(spark, scratch, parts, lines, swords.running_word_count_stream, 2)
    assert diff(rows_of_spark(twice), rows_of_spark(words.running_word_count(lines))) is None
    assert diff(rows_of_spark(once), rows_of_spark(twice)) is None


def test_upsert_table_survives_a_restart(spark, sf0001, scratch):
    lines = load(spark, sf0001, "text_lines")
    parts = split(lines.toPandas(), ["sent_at", "line_id"], 4)
    folder = os.path.join(scratch, "in")
    write_parts(parts[:2], folder)
    ck, table = os.path.join(scratch, "ck"), os.path.join(scratch, "table")
    swords.merge_word_totals(spark, stream_of(spark, folder, lines), ck, table)
    write_parts(parts, folder)
    for i in range(2):
        os.utime(os.path.join(folder, f"part-{i:04d}.parquet"), (1_700_000_000 + i,) * 2)
    final = swords.merge_word_totals(spark, stream_of(spark, folder, lines), ck, table)
    assert diff(rows_of_spark(final.select("word", "total", "last_sent_at")),
                rows_of_spark(words.word_totals(lines))) is None


def test_time_helpers_and_watched_text_folder(spark, scratch):
    from windrow.sources.text import watch_text_files
    from windrow.streaming.time import ascending_event_time, bounded_out_of_order, processing_time_counts

    folder = os.path.join(scratch, "texts")
    os.makedirs(folder)
    for i, body in enumerate(["a b\nc\n", "d\n"]):
        with open(os.path.join(folder, f"f{i}.txt"), "w") as fh:
            fh.write(body)
    with open(os.path.join(folder, "skip.log"), "w") as fh:
        fh.write("ignored\n")
    lines = watch_text_files(spark, folder, glob="*.txt", max_files_per_trigger=1)
    run_until_caught_up(lines, os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    got = sorted(r["line"] for r in spark.read.parquet(os.path.join(scratch, "out")).collect())
    assert got == ["a b", "c", "d"]

    counts = processing_time_counts(watch_text_files(spark, folder, glob="*.txt"), [], "1 hour")
    assert counts.isStreaming
    batch = spark.createDataFrame([(1, 5_000)], "k int, ms long")
    assert "event_time" in ascending_event_time(batch, "ms").columns
    assert bounded_out_of_order(ascending_event_time(batch, "ms"), "event_time", "1 minute").count() == 1


def test_upsert_restart_without_new_input_returns_the_newest_table(spark, sf0001, scratch):
    lines = load(spark, sf0001, "text_lines")
    parts = split(lines.toPandas(), ["sent_at", "line_id"], 3)
    folder = os.path.join(scratch, "in")
    write_parts(parts, folder)
    ck, table = os.path.join(scratch, "ck"), os.path.join(scratch, "table")
    first = swords.merge_word_totals(spark, stream_of(spark, folder, lines), ck, table)
    again = swords.merge_word_totals(spark, stream_of(spark, folder, lines), ck, table)
    expect = rows_of_spark(words.word_totals(lines))
    assert diff(rows_of_spark(first.select("word", "total", "last_sent_at")), expect) is None
    assert diff(rows_of_spark(again.select("word", "total", "last_sent_at")), expect) is None


def test_windowed_word_count_stream_keeps_out_of_order_lines(spark, sf0001, scratch):
    lines = load(spark, sf0001, "text_lines")
    pdf = lines.toPandas()
    # A made-up closing line far in the future, only to close the last windows.
    closer = pdf.iloc[[0]].copy()
    closer["sent_at"] = pd.Timestamp("2031-01-01")
    closer["line"] = "zzzclosing"
    parts = [p for p in split(pdf, ["line_id"], 5)] + [closer]  # delivery order, not send order
    folder = os.path.join(scratch, "in")
    write_parts(parts, folder)
    out = swords.windowed_word_count_stream(stream_of(spark, folder, lines))
    run_until_caught_up(out, os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    got = spark.read.parquet(os.path.join(scratch, "out")).where("word != 'zzzclosing'")
    assert diff(rows_of_spark(got), rows_of_spark(words.windowed_word_count(lines))) is None


def test_count_window_word_count_stream_equals_batch(spark, sf0001, scratch):
    lines = load(spark, sf0001, "text_lines")
    folder = os.path.join(scratch, "in")
    write_parts(split(lines.toPandas(), ["sent_at", "line_id"], 4), folder)
    out = swords.count_window_word_count_stream(stream_of(spark, folder, lines))
    run_until_caught_up(out, os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    got = spark.read.parquet(os.path.join(scratch, "out"))
    expect = words.count_window_word_count(lines)
    assert diff(rows_of_spark(got.select(*expect.columns)), rows_of_spark(expect)) is None
