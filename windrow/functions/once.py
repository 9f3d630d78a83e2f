"""Evaluate an expensive expression once per row, even when later filters use it.

The optimizer pushes a filter below the projection that computes its inputs
and inlines the expressions, so a parse that feeds both a filter and the
output would run several times per row.  Producing the value from a generator
(``inline`` of a one-element array) stops that: a filter on generated columns
stays above the generator, and the parse runs exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_value(df: DataFrame, expr: Column, name: str, keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` (or its ``keep`` columns) plus column ``name`` = ``expr``, computed once per row."""
    cols = list(keep) if keep is not None else df.columns
    return df.select(*cols, F.inline(F.array(F.struct(expr.alias(name)))))
