"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.session import scratch_path

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
MARK_BITS = 20


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def hash_fraction(*cols: Column | str) -> Column:
    """A repeatable number in [0, 1) drawn from the columns' values."""
    bits = F.shiftrightunsigned(F.xxhash64(*cols), 11)
    return bits / F.lit(float(1 << 53))


def held_out(doc_id: Column | str, folds: int = 4, fold: int = 2) -> Column:
    """True for documents kept out of training: the CRC-32 of the id's text falls in ``fold``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"))
                      % folds == fold, F.lit(False))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The written table cuts the lineage: whatever reads it again neither
    recomputes it nor depends on the executors that made it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def perhaps_among(rows: DataFrame, nodes: DataFrame, among: bool = True) -> DataFrame:
    """The rows whose ``node`` (a hash) is in ``nodes``, and few others; if not ``among``, all other rows.

    The nodes are marked in a bit table of at most ``2 ** MARK_BITS`` rows of 16
    bytes, which every task gets.  So most texts that a join with ``nodes`` would
    turn down are never shuffled.  A full table lets more rows pass, but loses none.
    """
    slot = F.pmod("node", F.lit(1 << MARK_BITS)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("node", 58).cast("int"))
    marks = nodes.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("marks"))
    marked = F.col("marks").bitwiseAND(bit) != 0
    found = rows.join(F.broadcast(marks), slot == F.col("slot"), "inner" if among else "left")
    return found.where(marked if among else ~F.coalesce(marked, F.lit(False))).drop("slot", "marks")


def with_running_start(df: DataFrame, order: list[str], size: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over all rows before each row, in the order of ``order``.

    The caller passes a table with few, small rows per unit of work (segments,
    sources); only one sum per key range meets in one task.
    """
    from pyspark.sql import Window

    marked = stored(df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")), "ordered")
    sums = marked.groupBy("_range").agg(F.sum(size).alias("_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return (marked.join(offsets, "_range")
            .withColumn(name, F.col("_before") + F.coalesce(F.sum(size).over(within), F.lit(0)))
            .drop("_range", "_at", "_total", "_before"))


def per_process(name: str, build: Callable[[], object]) -> object:
    """One object per Python worker process, kept between tasks (word tables, models)."""
    store = sys.modules.setdefault("_windrow_worker_store", types.ModuleType("_windrow_worker_store")).__dict__
    if name not in store:
        store[name] = build()
    return store[name]


def byte_texts(column, step: int = 512) -> Iterator[list[bytes | None]]:
    """The texts of an Arrow column as UTF-8 bytes, a bounded number at a time."""
    import pyarrow as pa

    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    raw = column.cast(kind)
    for at in range(0, len(raw), step):
        yield raw.slice(at, step).to_pylist()


def bounded_slices(batch, column: str, most_bytes: int = 1 << 24) -> Iterator:
    """An Arrow batch in slices whose texts in ``column`` take about ``most_bytes``, or hold one longer text."""
    import numpy as np
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // most_bytes, prepend=-1))
    for at, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(at, end - at)


def smallest_by_hash(df: DataFrame, rows: int, key: str) -> DataFrame:
    """A repeatable sample of at most ``rows`` rows."""
    return df.orderBy(F.xxhash64(key, F.lit(11)), key).limit(rows)


def session_of(df: DataFrame) -> SparkSession:
    return df.sparkSession
