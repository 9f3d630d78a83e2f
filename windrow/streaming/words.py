"""Streaming word counts over a folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions import text as T
from windrow.streaming.sinks import latest_snapshot, merged_table, versioned_snapshot


def folder_word_totals(spark: SparkSession, folder: str, tokenizer=T.whitespace_words,
                       max_files_per_trigger: int = 1000) -> DataFrame:
    """A streaming frame of word totals over new files arriving in ``folder``."""
    lines = (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .text(folder)
    )
    words = lines.select(F.explode(tokenizer(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def watched_folder_word_count(spark: SparkSession, folder: str, checkpoint: str, output: str,
                              tokenizer=T.whitespace_words) -> DataFrame:
    """Count words over every file in ``folder`` that is not counted yet, then stop.

    The file source records which files it has read in the checkpoint, so a
    restart neither misses nor re-reads a file; the complete totals are
    written to ``output`` as a new version after each batch.  Returns the final totals.
    """
    totals = folder_word_totals(spark, folder, tokenizer)
    query = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(versioned_snapshot(output))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_snapshot(spark, output)


# ---------------------------------------------------------------- keyed running totals

RUNNING_SCHEMA = "word string, running_total long, sent_at timestamp, line_id long"


def _running_totals(key: tuple, batches, state):
    import pandas as pd

    rows = pd.concat(list(batches)).sort_values(["sent_at", "line_id", "position"], kind="stable")
    start = state.get[0] if state.exists else 0
    totals = range(start + 1, start + len(rows) + 1)
    state.update((start + len(rows),))
    yield pd.DataFrame({"word": key[0], "running_total": list(totals),
                        "sent_at": rows["sent_at"].to_numpy(), "line_id": rows["line_id"].to_numpy()})


def running_word_count_stream(lines: DataFrame) -> DataFrame:
    """After every occurrence of a word, its count so far (one output row per occurrence).

    The count per word is kept in state; each micro-batch's occurrences of a
    word are ordered by (sent_at, line_id, position) before numbering, so lines
    must arrive in send order across batches.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    toks = lines.select("line_id", "sent_at", F.posexplode(T.ascii_words(F.col("line"))).alias("position", "word"))
    return toks.groupBy("word").applyInPandasWithState(
        _running_totals, RUNNING_SCHEMA, "count long", "append", GroupStateTimeout.NoTimeout)


def word_totals_stream(lines: DataFrame, tokenizer=T.space_pieces) -> DataFrame:
    """Word totals over a stream (complete mode reports all totals each batch)."""
    return lines.select(F.explode(tokenizer(F.col("line"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt"))


def final_word_counts_once(spark: SparkSession, lines: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Totals reported once, after all available input is read (restartable)."""
    from windrow.streaming.sinks import run_batches

    run_batches(word_totals_stream(lines), checkpoint, versioned_snapshot(output), mode="complete")
    return latest_snapshot(spark, output)


def per_batch_counts(lines: DataFrame, checkpoint: str, output: str) -> None:
    """Count case-kept single-space words within each micro-batch, with no state between batches.

    Each batch's counts are written under ``output/batch_id=<id>``; a replayed
    batch replaces its own folder, so nothing is counted twice.
    """
    from windrow.streaming.sinks import append_by_batch, run_batches

    handler = append_by_batch(output)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(F.explode(T.plain_space_pieces(F.col("line"))).alias("word"))
        handler(words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")), batch_id)

    run_batches(lines, checkpoint, count_batch)


# ---------------------------------------------------------------- keyed upsert table

def merge_word_totals(spark: SparkSession, lines: DataFrame, checkpoint: str, table: str) -> DataFrame:
    """Keep a table of word totals (``word, total, last_sent_at``), merging each micro-batch of lines into it.

    A word never has two rows, and a batch replayed after a stop counts once.
    Returns the latest version.
    """
    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        words = batch.select(F.explode(T.ascii_words(F.col("line"))).alias("word"), F.lit(1).cast("long").alias("total"), F.col("sent_at").alias("last_sent_at"))
        known = words if current is None else current.unionByName(words)
        return known.groupBy("word").agg(F.sum("total").alias("total"), F.max("last_sent_at").alias("last_sent_at"))

    return merged_table(spark, lines, checkpoint, table, merge)


def windowed_word_count_stream(lines: DataFrame, size: str = "800 milliseconds",
                               lateness: str = "5 minutes") -> DataFrame:
    """Occurrences per word and tumbling window of send time, with the first send time, on a stream.

    The watermark trails the newest send time by ``lateness`` (lines can arrive
    minutes out of order), so no occurrence is dropped while its window may
    still change; each window is emitted once, when it closes (append mode).
    """
    words = lines.select("sent_at", F.explode(T.ascii_words(F.col("line"))).alias("word")).withWatermark(
        "sent_at", lateness)
    out = words.groupBy("word", F.window("sent_at", size).alias("w")).agg(
        F.min("sent_at").alias("first_sent_at"), F.count(F.lit(1)).alias("cnt"))
    return out.select("word", F.col("w.start").alias("window_start"), "first_sent_at", "cnt")


def count_window_word_count_stream(lines: DataFrame, size: int = 50) -> DataFrame:
    """One row per ``size`` occurrences of a word in send order, on a stream of lines in send order."""
    from windrow.streaming.totals import count_window_stream

    toks = lines.select("line_id", "sent_at", F.posexplode(T.ascii_words(F.col("line"))).alias("position", "word"))
    out = count_window_stream(toks, "word", ["sent_at", "line_id", "position"], "sent_at", size)
    return out.withColumn("elapsed_ms", F.floor(
        (F.unix_micros("last_sent_at") - F.unix_micros("first_sent_at")) / F.lit(1000)).cast("long"))
