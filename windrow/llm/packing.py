"""Pack tokenised documents into training sequences of one length with little padding.

A document is cut only where it is longer than a sequence: into full pieces and
a rest.  Piece lengths are rounded up to a small unit, which leaves a histogram
of a few hundred lengths.  Cutting-stock patterns are found for the histogram;
the pieces of each length are then ranked, and a piece's rank tells which
sequence of which pattern takes it.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrow.llm.common import byte_texts, stored
from windrow.llm.cutting_stock import whole_patterns
from windrow.llm.tokens import encoder, shared_vocabulary
from windrow.tables import load

SEQUENCE, UNIT, SLOTS = 4096, 16, 1024
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, end_id: int = 2, sequence: int = SEQUENCE, tokenizer_dir: str | None = None) -> DataFrame:
    """Cut each document's ids, with ``end_id`` behind them, into pieces of at most ``sequence`` ids."""
    vocabulary, end = shared_vocabulary(docs.sparkSession, tokenizer_dir), end_id.to_bytes(4, "little")

    def cut(batches):
        import pyarrow as pa

        encode = encoder(vocabulary)
        for batch in batches:
            ids, at, rows = batch.column(0).to_pylist(), 0, []
            for texts in byte_texts(batch.column(1)):
                for text in texts:
                    run = encode(text) + end
                    rows += [(ids[at], k // 4, min(sequence, (len(run) - k) // 4), zlib.crc32(run[k:k + 4 * sequence]), len(run) // 4)
                             for k in range(0, len(run), 4 * sequence)]
                    at += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def ranked(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Number the rows of each key from 0, in column ``rank``.

    Rows are spread over slots by hash and numbered inside each; the counts of
    the slots before it then move a slot's numbers up.  No task needs all rows
    of a key.
    """
    spread = df.withColumn("slot", F.pmod(F.xxhash64(*order), F.lit(SLOTS)))
    before = Window.partitionBy(key).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    bases = (spread.groupBy(key, "slot").count()
             .select(key, "slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")))
    inside = F.row_number().over(Window.partitionBy(key, "slot").orderBy(*order)) - 1
    return (spread.withColumn("inside", inside).join(bases, [key, "slot"])
            .withColumn("rank", F.col("base") + F.col("inside")).drop("slot", "inside", "base"))


def place_pieces(pieces: DataFrame, sequence: int = SEQUENCE, unit: int = UNIT) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, given as a stored table with ``length``.

    Sequences are numbered from 0 without gaps, and a sequence's pieces follow
    one another from offset 0.  An empty table gives an empty result.
    """
    import numpy as np

    spark, capacity = pieces.sparkSession, sequence // unit
    sized = pieces.withColumn("units", F.ceil(F.col("length") / unit).cast("int"))
    demand = np.zeros(capacity, np.int64)
    for row in sized.groupBy("units").count().collect():  # one row per length class, at most the capacity
        demand[row["units"] - 1] = row["count"]
    shelves, first = [], 0
    filled = np.zeros(capacity, np.int64)
    for pattern, bins in whole_patterns(demand, capacity):
        for k in np.flatnonzero(pattern):
            each = int(pattern[k])
            shelves.append((int(k) + 1, int(filled[k]), int(filled[k]) + each * bins, each, first))
            filled[k] += each * bins
        first += bins
    places = spark.createDataFrame(shelves, "units int, from_rank long, to_rank long, each long, first long")
    placed = (ranked(sized, "units", ["doc_id", "start", "ids_crc32"]).join(F.broadcast(places), "units")
              .where("rank >= from_rank and rank < to_rank")
              .withColumn("sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("each"))))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, end_id: int = 2, sequence: int = SEQUENCE, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    A null or empty text is one piece of the end id.  Repeated documents are
    packed as often as they occur.  Null ids are kept.
    """
    return place_pieces(stored(token_pieces(docs, end_id, sequence, tokenizer_dir), "pieces"), sequence)


def packed_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole corpus into sequences of 4096 tokens."""
    return pack_documents(load(spark, root, "documents"))
