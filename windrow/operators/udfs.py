"""User-code escape hatches, all Arrow-batched.

Use these only where Column expressions cannot state the logic:

- ``map_rows``: a scalar pandas function (Series in, Series out).
- ``flat_map_rows``: a Python table function giving any number of rows per input row.
- ``map_partitions``: a function over each whole partition, told its index.
- ``reduce_groups``: a function over each whole group (``applyInPandas``);
  the group must fit in one task's memory, so call it only on bounded groups.
- ``reduce_associative``: an associative, commutative reduction run as
  partials inside each partition and a final merge per key.
- ``co_group_apply``: a function over the two groups of each key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


#: Lots in which the partial results of a key are merged first.
STEPS = 64
#: Rows that a reduction gathers before it folds them.
FOLD_ROWS = 1 << 17


def map_rows(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a vectorized pandas function as a Column function."""
    return pandas_udf(fn, return_type)


def flat_map_rows(df: DataFrame, fn: Callable[..., Iterator[tuple]], schema: str, args: Sequence[str],
                  keep: Sequence[str] = ()) -> DataFrame:
    """Apply a user generator ``fn(*values)`` to each row, joining its rows laterally.

    ``fn`` yields tuples matching ``schema``; the output has the ``keep``
    columns of the input row followed by the generated columns.  Runs as an
    Arrow-batched Python table function.
    """
    from pyspark.sql.functions import udtf

    class _Rows:
        def eval(self, *values):
            yield from fn(*values)

    table_fn = udtf(_Rows, returnType=schema, useArrow=True)
    spark = df.sparkSession
    view = f"_wr_rows_{abs(hash((id(df), schema))) % 10**9}"
    df.createOrReplaceTempView(view)
    spark.udtf.register(view + "_fn", table_fn)
    kept = ", ".join(f"t.`{c}`" for c in keep)
    gen_cols = ", ".join(f"g.`{f.strip().split()[0]}`" for f in schema.split(","))
    cols = f"{kept}, {gen_cols}" if kept else gen_cols
    call = ", ".join(f"t.`{a}`" for a in args)
    return spark.sql(f"SELECT {cols} FROM {view} t, LATERAL {view}_fn({call}) g")


def map_partitions(
    df: DataFrame, fn: Callable[[int, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str
) -> DataFrame:
    """Call ``fn(partition_index, batches)`` once per partition, with its rows as a stream of frames."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fn(TaskContext.get().partitionId(), batches)

    return df.mapInPandas(run, schema)


def reduce_groups(
    df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``fn`` to each group as one pandas frame (groups must be bounded)."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def reduce_associative(
    df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Associative reduction: ``fn`` folds any frame of rows (or partials) per key.

    ``fn`` takes a frame with the key columns and the value columns of
    ``schema`` and returns one row per key, or few, with the same columns.  It
    always folds many keys at once, so its cost depends on the rows and not on
    the number of keys.  It runs first through each partition, so a key gives few
    partials however many rows it has.  These are merged in ``STEPS`` lots per key
    and the lots at the end, so that no task meets all partials; without ``keys``
    the whole input is one group.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, count = [], 0
        for pdf in batches:
            waiting.append(pdf)
            count += len(pdf)
            if count >= FOLD_ROWS:
                held = fn(pd.concat(waiting, ignore_index=True))
                waiting, count = [held], len(held)
                if count > FOLD_ROWS // 2:  # keys that hardly repeat here meet in the next step
                    yield held
                    waiting, count = [], 0
        if count:
            yield fn(pd.concat(waiting, ignore_index=True))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by key; those of the last key wait for the next frames."""
        waiting, count, enough = [], 0, FOLD_ROWS
        for pdf in batches:
            waiting.append(pdf)
            count += len(pdf)
            if count >= enough:
                rows = pd.concat(waiting, ignore_index=True)
                last = pd.Series(True, rows.index)
                for key in keys:
                    value = rows[key].iloc[-1]
                    last &= rows[key].isna() if pd.isna(value) else rows[key] == value
                if not last.all():
                    yield fn(rows[~last].reset_index(drop=True))
                held = fn(rows[last].reset_index(drop=True))
                waiting, count, enough = [held], len(held), max(FOLD_ROWS, 2 * len(held))
        if count:
            yield fn(pd.concat(waiting, ignore_index=True))

    partials = df.mapInPandas(partial, schema)
    lots = partials.withColumn("_lot", F.pmod(F.spark_partition_id(), F.lit(STEPS))).repartition(*keys, "_lot")
    merged = lots.mapInPandas(lambda batches: partial(pdf.drop(columns="_lot") for pdf in batches), schema)
    together = merged.repartition(*keys).sortWithinPartitions(*keys) if keys else merged.repartition(1)
    return together.mapInPandas(whole, schema)


def co_group_apply(
    left: DataFrame, right: DataFrame, keys: Sequence[str],
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
) -> DataFrame:
    """Apply ``fn(left_group, right_group)`` for each key found on either side."""
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(fn, schema)
