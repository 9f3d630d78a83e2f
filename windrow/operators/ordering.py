"""Order-dependent operators: positions, running aggregates, dense ids, top-k.

Running values over an order are computed without putting a large key (or the
whole table) into one task:

1. the leading order column is cut into fixed slices, such as minutes, so a hot
   key is spread over as many tasks as it has slices;
2. each slice of a key is totalled with a partial aggregate, and the totals of
   the slices before it are summed up (one row per key and slice);
3. rows are numbered inside their slice, and the total before it is added.

Slices come from the data alone, so the plan is the same at every size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

_SLOT = "_wr_slot"
_LOCAL = "_wr_local"
_PRIOR = "_wr_prior"
#: Numbers are cut into slices of 2 ** 16: about a minute of milliseconds, or 65,536 lines.
SLICE_BITS = 16


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def slices_of(df: DataFrame, column: Column) -> Column:
    """``column`` cut into minutes or runs of whole numbers; each value of another type is a slice."""
    kind = df.select(column).schema[0].dataType
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return F.date_trunc("minute", column)
    if isinstance(kind, IntegralType):
        return F.shiftright(column.cast("long"), SLICE_BITS)
    return column


def file_slices(file: str, row: str) -> Column:
    """Slices for rows in the order of their file and place in it."""
    return F.struct(F.col(file).alias("file"), F.shiftright(F.col(row).cast("long"), SLICE_BITS).alias("part"))


def running_aggregate(
    df: DataFrame,
    order: Sequence[str | Column],
    keys: Sequence[str] = (),
    value: str | Column | None = None,
    op: str = "count",
    name: str = "running",
    inclusive: bool = True,
    slices: Column | None = None,
) -> DataFrame:
    """Add ``name``: the running ``op`` (count, sum, max, min) of ``value`` per key in ``order``.

    ``inclusive`` decides whether the current row is part of its own value.
    With ``op="count"`` and ``inclusive=True`` this is the 1-based position of
    the row inside its key.  Rows that tie on ``keys + order`` in every column
    are numbered in an arbitrary order among themselves.

    ``slices`` never falls while rows follow ``order``; by default it is cut
    from the first order column, which must then ascend with nulls first.
    """
    order_cols = _as_cols(order)
    val = F.lit(1) if op == "count" else (F.col(value) if isinstance(value, str) else value)
    agg = {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}[op]
    merge = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}[op]
    cut = slices_of(df, order_cols[0]) if slices is None else slices
    # A struct is never null itself, so rows with null keys or times meet their totals in a plain join.
    placed = df.withColumn(_SLOT, F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], cut.alias("slice")))
    slot = F.col(_SLOT)
    earlier = Window.partitionBy(*[slot[f"k{i}"] for i in range(len(keys))]).orderBy(slot["slice"]).rowsBetween(
        Window.unboundedPreceding, -1)
    totals = placed.groupBy(_SLOT).agg(agg(val).alias("_wr_total"))
    prior = totals.select(slot.alias("_wr_of"), merge("_wr_total").over(earlier).alias(_PRIOR))
    inside = Window.partitionBy(_SLOT).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    joined = placed.withColumn(_LOCAL, agg(val).over(inside)).join(prior, slot == F.col("_wr_of"))
    own, before = F.col(_LOCAL), F.col(_PRIOR)
    combined = {
        "count": F.coalesce(own, F.lit(0)) + F.coalesce(before, F.lit(0)),
        "sum": F.coalesce(own + before, own, before),
        "max": F.greatest(own, before),
        "min": F.least(own, before),
    }
    return joined.withColumn(name, combined[op]).drop(_SLOT, "_wr_of", _LOCAL, _PRIOR)


def ordinals(df: DataFrame, order: Sequence[str | Column], keys: Sequence[str] = (), name: str = "rn",
             slices: Column | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key under ``order``."""
    return running_aggregate(df, order, keys, name=name, slices=slices).withColumn(name, F.col(name).cast("long"))


def zip_with_index(df: DataFrame, order: Sequence[str | Column], name: str = "idx", slices: Column | None = None) -> DataFrame:
    """Add dense ids ``0..n-1`` that follow ``order``."""
    return ordinals(df, order, name=name, slices=slices).withColumn(name, F.col(name) - 1)


def sort_events(df: DataFrame, order: Sequence[str | Column], name: str = "seq") -> DataFrame:
    """Number every row 1..n in ``order`` (a global sort key) without a single-task window."""
    return ordinals(df, order, (), name=name)


def first_n(df: DataFrame, n: int, order: Sequence[str | Column] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` under ``order`` (a distributed top-k)."""
    if order:
        return df.orderBy(*_as_cols(order)).limit(n)
    return df.limit(n)


def top_n_ranked(df: DataFrame, n: int, order: Sequence[str | Column], name: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with their rank 1..n.

    The top-k runs distributed (per-partition top-k then a merge); the rank is
    assigned over at most ``n`` rows.
    """
    order_cols = _as_cols(order)
    top = df.orderBy(*order_cols).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int, name: str | None = None
) -> DataFrame:
    """The first ``n`` rows of every group under ``order`` (planned as a group limit)."""
    w = Window.partitionBy(*keys).orderBy(*_as_cols(order))
    col = name or "_wr_rn"
    out = df.withColumn(col, F.row_number().over(w)).where(F.col(col) <= n)
    return out if name else out.drop(col)


def sort_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Co-locate each group and sort rows inside it (input to a group-wise scan)."""
    return df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(
        *[F.col(k) for k in keys], *_as_cols(order)
    )
