"""Relational operators: joins, co-groups, grouped reductions, distinct.

Joins take the key columns of each side by name.  None forces a broadcast: Spark
picks one where it has measured a side's bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cond(left: DataFrame, right: DataFrame, lkeys: Sequence[str], rkeys: Sequence[str]) -> Column:
    cond = None
    for lk, rk in zip(lkeys, rkeys, strict=True):
        c = left[lk] == right[rk]
        cond = c if cond is None else cond & c
    return cond


def join_inner(left: DataFrame, right: DataFrame, lkeys: Sequence[str], rkeys: Sequence[str]) -> DataFrame:
    """Inner equi-join; Catalyst and AQE pick the strategy."""
    return left.join(right, _cond(left, right, lkeys, rkeys), "inner")


def join_using(
    left: DataFrame, right: DataFrame, lkeys: Sequence[str], rkeys: Sequence[str],
    fn: Callable[[DataFrame, DataFrame], list[Column]], how: str = "inner",
) -> DataFrame:
    """Join, then compute exactly one output row per matched pair with ``fn(left, right)``."""
    l, r = left.alias("l"), right.alias("r")
    return l.join(r, _cond(l, r, lkeys, rkeys), how).select(*fn(l, r))


def join_project(
    left: DataFrame, right: DataFrame, lkeys: Sequence[str], rkeys: Sequence[str],
    first: Sequence[str] = (), second: Sequence[str] = (),
) -> DataFrame:
    """Join and keep the listed fields of the first, then the second side."""
    l, r = left.alias("l"), right.alias("r")
    cols = [F.col(f"l.{c}") for c in first] + [F.col(f"r.{c}") for c in second]
    return l.join(r, _cond(l, r, lkeys, rkeys), "inner").select(*cols)


def anti_join(left: DataFrame, right: DataFrame, lkeys: Sequence[str], rkeys: Sequence[str]) -> DataFrame:
    """Left rows with no match on the right; repeated left rows stay repeated."""
    return left.join(right, _cond(left, right, lkeys, rkeys), "left_anti")


def semi_join(left: DataFrame, right: DataFrame, lkeys: Sequence[str], rkeys: Sequence[str]) -> DataFrame:
    """Left rows with at least one match on the right, each once."""
    return left.join(right, _cond(left, right, lkeys, rkeys), "left_semi")


def co_group(
    left: DataFrame, right: DataFrame, keys: Sequence[str],
    left_aggs: Sequence[Column], right_aggs: Sequence[Column],
    left_defaults: dict[str, Column] | None = None, right_defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """For every key on either side, aggregates of both groups side by side.

    Each side is reduced to one row per key (partial aggregation runs before
    the shuffle), then the two are full-outer joined; a missing group takes the
    given defaults (for example 0 for a count).
    """
    la = left.groupBy(*keys).agg(*left_aggs)
    ra = right.groupBy(*keys).agg(*right_aggs)
    out = la.join(ra, on=list(keys), how="full_outer")
    for name, default in {**(left_defaults or {}), **(right_defaults or {})}.items():
        out = out.withColumn(name, F.coalesce(F.col(name), default))
    return out


def agg_carrying(
    df: DataFrame, keys: Sequence[str], aggs: dict[str, Column], carry: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Grouped aggregates whose other fields come from the group's first row under ``order``.

    ``aggs`` maps output names to aggregate Columns; ``carry`` lists the fields
    taken from the first row (``min_by`` over a struct, merged partially).
    """
    first = F.min_by(F.struct(*[F.col(c) for c in carry]), F.struct(*order)).alias("_wr_first")
    out = df.groupBy(*keys).agg(*[a.alias(n) for n, a in aggs.items()], first)
    return out.select(*keys, *[F.col(f"_wr_first.{c}").alias(c) for c in carry], *aggs.keys())


def max_by_row(df: DataFrame, keys: Sequence[str], value: str, tie_break: Sequence[Column]) -> DataFrame:
    """The whole row with the largest ``value`` per key; ``tie_break`` ascending decides ties.

    Rows with a null ``value`` are ignored.  Runs as a partial aggregate, so a
    hot key is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    # The largest value wins, then the smallest tie-break: the ordering struct
    # holds the value followed by the tie-break columns inverted.
    best = F.max_by(
        F.struct(*[F.col(c) for c in others]),
        F.struct(F.col(value), *[_descending_key(df, t) for t in tie_break]),
    ).alias("_wr_best")
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_wr_best.{c}").alias(c) for c in others])


def _descending_key(df: DataFrame, col: Column) -> Column:
    """A Column whose ascending order is the descending order of ``col`` (numbers, dates, timestamps)."""
    from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

    dtype = df.select(col).schema.fields[0].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return -F.unix_micros(col.cast("timestamp"))
    if isinstance(dtype, DateType):
        return -F.unix_date(col)
    return -col


def global_aggregate(df: DataFrame, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate all rows to one row; an empty input gives no row at all."""
    return df.agg(F.count(F.lit(1)).alias("_wr_n"), *aggs).where(F.col("_wr_n") > 0).drop("_wr_n")


def count_having(df: DataFrame, keys: Sequence[str | Column], threshold: int, name: str = "cnt") -> DataFrame:
    """Rows per group, keeping groups with at least ``threshold`` rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) >= threshold)


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row per key; which row is kept is unspecified."""
    return df.dropDuplicates(list(keys))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate frames by column name; duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
