"""Word jobs over ``text_lines`` (line_id, file_name, line_no, sent_at, line).

Tokenizers (see ``windrow.functions.text``):

- ``word_count``, ``top_words_per_file``, ``stopword_share_per_file``:
  lower-cased, Unicode white-space runs;
- ``final_word_counts``, ``tokenize_spaces``: single spaces, trimmed, lower-cased;
- ``per_batch_word_count``: single spaces, case kept;
- ``running_word_count``, ``windowed_word_count``, ``count_window_word_count``,
  ``word_totals_upsert``, ``tokenize_words``: lower-cased ASCII words.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions import text as T
from windrow.operators.ordering import file_slices, first_per_group, ordinals, zip_with_index
from windrow.operators.udfs import map_partitions
from windrow.operators.windows import count_windows
from windrow.tables import load

# A short list of very common English words, the default list for stop-word shares.
STOP_WORDS = ["the", "of", "and", "to", "a", "in", "is", "it", "that", "was"]
ORDER = ["sent_at", "line_id", "position"]


def lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "text_lines")


def tokens(df: DataFrame, tokenizer, keep: Sequence[str] = ("line_id",), name: str = "word") -> DataFrame:
    """One row per token with its 0-based position among the line's tokens."""
    return df.select(*keep, F.posexplode(tokenizer(F.col("line"))).alias("position", name))


def _counts(words: DataFrame, keys: Sequence[str] = ("word",)) -> DataFrame:
    return words.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def word_count(df: DataFrame) -> DataFrame:
    """Frequency of each lower-cased white-space word."""
    return _counts(tokens(df, T.whitespace_words, keep=()))


def final_word_counts(df: DataFrame) -> DataFrame:
    """Totals of single-space, trimmed, lower-cased words."""
    return _counts(tokens(df, T.space_pieces, keep=()))


def per_batch_word_count(df: DataFrame, batch: str = "10 seconds") -> DataFrame:
    """Case-kept single-space words counted within each ``batch`` slice of sent_at."""
    words = tokens(df, T.plain_space_pieces, keep=("sent_at",))
    out = words.groupBy(F.window("sent_at", batch).start.alias("batch_start"), "word").agg(
        F.count(F.lit(1)).alias("cnt"))
    return out


def running_word_count(df: DataFrame) -> DataFrame:
    """After every occurrence of a word, its count so far in (sent_at, line_id, position) order.

    Positions come from the skew-safe ordinal operator, so a very frequent word
    is numbered across many tasks.
    """
    words = tokens(df, T.ascii_words, keep=("line_id", "sent_at"))
    numbered = ordinals(words, ORDER, ["word"], name="running_total")
    return numbered.select("word", "running_total", "sent_at", "line_id")


def word_totals(df: DataFrame) -> DataFrame:
    """Word totals with the latest send time, the table kept by the upsert stream."""
    words = tokens(df, T.ascii_words, keep=("sent_at",))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("total"), F.max("sent_at").alias("last_sent_at"))


def windowed_word_count(df: DataFrame, size: str = "800 milliseconds") -> DataFrame:
    """Occurrences per word and tumbling window of send time, with the first send time."""
    words = tokens(df, T.ascii_words, keep=("sent_at",))
    return words.groupBy("word", F.window("sent_at", size).start.alias("window_start")).agg(
        F.min("sent_at").alias("first_sent_at"), F.count(F.lit(1)).alias("cnt"))


def count_window_word_count(df: DataFrame, size: int = 50) -> DataFrame:
    """One row per ``size`` occurrences of a word, in send order; partial windows are not emitted."""
    words = tokens(df, T.ascii_words, keep=("line_id", "sent_at"))
    out = count_windows(words, ["word"], ORDER, size,
                        aggs=[F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at")])
    return out.select(
        "word", "window_no", "first_sent_at", "last_sent_at", "cnt",
        F.floor((F.unix_micros("last_sent_at") - F.unix_micros("first_sent_at")) / F.lit(1000))
        .cast("long").alias("elapsed_ms"),
    )


def tokenize_words(df: DataFrame) -> DataFrame:
    return tokens(df, T.ascii_words).select("line_id", "position", "word")


def tokenize_whitespace(df: DataFrame) -> DataFrame:
    return tokens(df, T.jvm_whitespace_tokens, name="token").select("line_id", "position", "token")


def tokenize_spaces(df: DataFrame) -> DataFrame:
    return tokens(df, T.space_pieces).select("line_id", "position", "word")


def top_words_per_file(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words of each file; ties to the smaller word."""
    counts = _counts(tokens(df, T.whitespace_words, keep=("file_name",)), ("file_name", "word"))
    top = first_per_group(counts, ["file_name"], [F.col("cnt").desc(), F.col("word")], n, name="rank")
    return top.select("file_name", F.col("rank").cast("int"), "word", "cnt")


def stopword_share_per_file(df: DataFrame, words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Share of each file's words that are in ``words``.

    The list travels with the plan to every task as a hash-set predicate.
    """
    toks = tokens(df, T.whitespace_words, keep=("file_name",))
    listed = F.col("word").isin(list(words))
    out = toks.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("words"), F.count_if(listed).alias("listed"))
    return out.withColumn("share", F.col("listed") / F.col("words"))


def number_lines(df: DataFrame) -> DataFrame:
    """Dense indexes 0..n-1 over all rows, in the order of files and their lines."""
    lines = df.select("line_id", "file_name", "line_no")
    return zip_with_index(lines, ["file_name", "line_no", "line_id"], slices=file_slices("file_name", "line_no")).select(
        "idx", "line_id", "file_name", "line_no")


PARTITION_TAG_SCHEMA = "partition int, line_id long, n_chars int, n_words int"


def _tag_partition(index: int, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        text = pdf["line"].fillna("")
        yield pd.DataFrame({
            "partition": index,
            "line_id": pdf["line_id"].astype("int64"),
            "n_chars": text.str.len().astype("int32"),
            "n_words": text.str.split().str.len().fillna(0).astype("int32"),
        })


def partition_function_tags(df: DataFrame) -> DataFrame:
    """A user function over each whole partition of lines, told the partition index.

    The function here tags every line with its partition and its character and
    word counts.
    """
    return map_partitions(df.select("line_id", "line"), _tag_partition, PARTITION_TAG_SCHEMA)


def stamp_ingest_time(df: DataFrame, job_start_ms: int | None = None) -> DataFrame:
    """Each row with the processing wall clock and milliseconds since the job started.

    On a stream ``current_timestamp`` is fixed per micro-batch.
    """
    start = job_start_ms if job_start_ms is not None else int(time.time() * 1000)
    now: Column = F.current_timestamp()
    return df.select("line_id", "line", now.alias("ingest_time"),
                     (F.unix_millis(now) - F.lit(start)).alias("elapsed_ms"))


def word_count_job(spark, root):
    return word_count(lines(spark, root))


def final_word_counts_job(spark, root):
    return final_word_counts(lines(spark, root))


def per_batch_word_count_job(spark, root):
    return per_batch_word_count(lines(spark, root))


def running_word_count_job(spark, root):
    return running_word_count(lines(spark, root))


def word_totals_upsert_job(spark, root):
    return word_totals(lines(spark, root))


def windowed_word_count_job(spark, root):
    return windowed_word_count(lines(spark, root))


def count_window_word_count_job(spark, root):
    return count_window_word_count(lines(spark, root))


def tokenize_words_job(spark, root):
    return tokenize_words(lines(spark, root))


def tokenize_whitespace_job(spark, root):
    return tokenize_whitespace(lines(spark, root))


def tokenize_spaces_job(spark, root):
    return tokenize_spaces(lines(spark, root))


def top_words_per_file_job(spark, root):
    return top_words_per_file(lines(spark, root))


def stopword_share_per_file_job(spark, root):
    return stopword_share_per_file(lines(spark, root))


def number_lines_job(spark, root):
    return number_lines(lines(spark, root))


def partition_function_tags_job(spark, root):
    return partition_function_tags(lines(spark, root))


def stamp_ingest_time_job(spark, root):
    return stamp_ingest_time(lines(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_UNICODE_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_ASCII_WS = r"[ \t\n\x0B\f\r]"
_WS_WORDS = f"list_filter(regexp_split_to_array(lower(line), '{_UNICODE_WS}'), lambda x: x <> '')"
_ASCII_WORDS = "list_filter(regexp_split_to_array(lower(line), '[^a-z0-9_]+'), lambda x: x <> '')"
_SPACE_WORDS = (r"list_filter(list_transform(string_split(line, ' '), "
                r"lambda x: lower(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))), lambda x: x <> '')")


def _token_rows(tokens: str, keep: str = "line_id") -> str:
    return (f"SELECT {keep}, generate_subscripts(t, 1) - 1 AS position, unnest(t) AS word "
            f"FROM (SELECT {keep}, {tokens} AS t FROM text_lines)")


WORD_COUNT_SQL = f"SELECT word, COUNT(*) AS cnt FROM ({_token_rows(_WS_WORDS)}) GROUP BY word"

FINAL_WORD_COUNTS_SQL = f"SELECT word, COUNT(*) AS cnt FROM ({_token_rows(_SPACE_WORDS)}) GROUP BY word"

PER_BATCH_WORD_COUNT_SQL = f"""
    SELECT make_timestamp((epoch_us(sent_at) // 10000000) * 10000000) AS batch_start, word, COUNT(*) AS cnt
    FROM ({_token_rows("list_filter(string_split(line, ' '), lambda x: x <> '')", "sent_at")})
    GROUP BY 1, 2
"""

RUNNING_WORD_COUNT_SQL = f"""
    SELECT word, ROW_NUMBER() OVER (PARTITION BY word ORDER BY sent_at, line_id, position) AS running_total,
           sent_at, line_id
    FROM ({_token_rows(_ASCII_WORDS, "line_id, sent_at")})
"""

WORD_TOTALS_SQL = f"""
    SELECT word, COUNT(*) AS total, MAX(sent_at) AS last_sent_at
    FROM ({_token_rows(_ASCII_WORDS, "sent_at")}) GROUP BY word
"""

WINDOWED_WORD_COUNT_SQL = f"""
    SELECT word, make_timestamp((epoch_us(sent_at) // 800000) * 800000) AS window_start,
           MIN(sent_at) AS first_sent_at, COUNT(*) AS cnt
    FROM ({_token_rows(_ASCII_WORDS, "sent_at")}) GROUP BY 1, 2
"""

COUNT_WINDOW_WORD_COUNT_SQL = f"""
    SELECT word, (rn - 1) // 50 + 1 AS window_no, MIN(sent_at) AS first_sent_at, MAX(sent_at) AS last_sent_at,
           COUNT(*) AS cnt, (epoch_us(MAX(sent_at)) - epoch_us(MIN(sent_at))) // 1000 AS elapsed_ms
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY word ORDER BY sent_at, line_id, position) AS rn
          FROM ({_token_rows(_ASCII_WORDS, "line_id, sent_at")}))
    GROUP BY word, (rn - 1) // 50 HAVING COUNT(*) = 50
"""

TOKENIZE_WORDS_SQL = _token_rows(_ASCII_WORDS)

TOKENIZE_SPACES_SQL = _token_rows(_SPACE_WORDS)

TOKENIZE_WHITESPACE_SQL = f"""
    SELECT line_id, generate_subscripts(t, 1) - 1 AS position, unnest(t) AS token FROM (
      SELECT line_id, CASE WHEN line = '' THEN ['']
                           WHEN regexp_replace(line, '{_ASCII_WS}+$', '') = '' THEN []::VARCHAR[]
                           ELSE regexp_split_to_array(regexp_replace(line, '{_ASCII_WS}+$', ''), '{_ASCII_WS}+')
                      END AS t
      FROM text_lines)
"""

TOP_WORDS_PER_FILE_SQL = f"""
    SELECT file_name, rank::INTEGER AS rank, word, cnt FROM (
      SELECT file_name, word, cnt, ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY cnt DESC, word) AS rank
      FROM (SELECT file_name, word, COUNT(*) AS cnt FROM ({_token_rows(_WS_WORDS, "file_name")}) GROUP BY 1, 2))
    WHERE rank <= 10
"""

STOPWORD_SHARE_SQL = f"""
    SELECT file_name, COUNT(*) AS words,
           COUNT(*) FILTER (WHERE word IN ('the', 'of', 'and', 'to', 'a', 'in', 'is', 'it', 'that', 'was')) AS listed,
           COUNT(*) FILTER (WHERE word IN ('the', 'of', 'and', 'to', 'a', 'in', 'is', 'it', 'that', 'was'))
             / COUNT(*) AS share
    FROM ({_token_rows(_WS_WORDS, "file_name")}) GROUP BY file_name
"""
