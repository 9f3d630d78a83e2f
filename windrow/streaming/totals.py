"""Keyed running totals on a stream: one output row per input row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType


def running_sum_stream(df: DataFrame, key: str, order: Sequence[str], value: str, name: str = "running_sum",
                       keep: Sequence[str] = ()) -> DataFrame:
    """After every row, the sum of ``value`` so far for its ``key`` (nulls add nothing).

    The total per key is the only state.  Each micro-batch's rows of a key are
    sorted by ``order`` before they are added, so rows must arrive in that order
    across batches.  Output: key, ``keep`` columns, ``value`` and ``name``.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    fields = {f.name: f for f in df.schema.fields}
    total_type = DoubleType() if isinstance(fields[value].dataType, DoubleType) else LongType()
    out_fields = [fields[key]] + [fields[c] for c in keep if c != value] + [fields[value],
                                                                           StructField(name, total_type)]
    out_schema = StructType(out_fields)
    cols = [f.name for f in out_fields[:-1]]

    def step(group_key, batches, state):
        import pandas as pd

        rows = pd.concat(list(batches)).sort_values(list(order), kind="stable")
        start = state.get[0] if state.exists and state.get[0] is not None else 0
        running = rows[value].fillna(0).astype("float64" if total_type == DoubleType() else "int64").cumsum() + start
        last = running.iloc[-1] if len(rows) else start
        state.update((float(last) if total_type == DoubleType() else int(last),))
        out = rows[cols].reset_index(drop=True)
        out[name] = running.reset_index(drop=True).astype("float64" if total_type == DoubleType() else "int64")
        yield out

    state_schema = StructType([StructField("total", total_type)])
    return df.groupBy(key).applyInPandasWithState(step, out_schema, state_schema, "append",
                                                  GroupStateTimeout.NoTimeout)


def count_window_stream(df: DataFrame, key: str, order: Sequence[str], time_col: str, size: int) -> DataFrame:
    """One row per ``size`` rows of a key in ``order``: key, window_no, first and last time, cnt.

    State per key is the number of windows emitted, the rows of the open
    window and its first time, so it stays constant in size; a partial window
    is never emitted.  Rows must arrive in ``order`` across micro-batches.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout
    from pyspark.sql.types import TimestampType

    key_field = df.schema[key]
    out_schema = StructType([key_field, StructField("window_no", LongType()),
                             StructField(f"first_{time_col}", TimestampType()),
                             StructField(f"last_{time_col}", TimestampType()), StructField("cnt", LongType())])
    state_schema = StructType([StructField("done", LongType()), StructField("pending", LongType()),
                               StructField("first_at", TimestampType())])

    def step(group_key, batches, state):
        import pandas as pd

        rows = pd.concat(list(batches)).sort_values(list(order), kind="stable")
        done, pending, first_at = state.get if state.exists else (0, 0, None)
        out = []
        for t in rows[time_col].tolist():
            if pending == 0:
                first_at = t
            pending += 1
            if pending == size:
                done += 1
                out.append((group_key[0], done, first_at, t, size))
                pending, first_at = 0, None
        state.update((int(done), int(pending), first_at))
        yield pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

    return df.groupBy(key).applyInPandasWithState(step, out_schema, state_schema, "append",
                                                  GroupStateTimeout.NoTimeout)
