"""Relational and user-code operators on small built rows."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from windrow.operators import relational as R
from windrow.operators import udfs as U
from windrow.operators.ordering import first_n, first_per_group, sort_group, top_n_ranked
from windrow.sources.sequence import generate_sequence


@pytest.fixture()
def left(spark):
    return spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (None, "n")], "k int, v string")


@pytest.fixture()
def right(spark):
    return spark.createDataFrame([(2, 20), (3, 30), (2, 21)], "k int, w int")


def test_sequence_includes_both_ends(spark):
    assert [r["value"] for r in generate_sequence(spark, 3, 7).collect()] == [3, 4, 5, 6, 7]


def test_joins(spark, left, right):
    assert R.join_inner(left, right, ["k"], ["k"]).count() == 4
    pairs = R.join_using(left, right, ["k"], ["k"], lambda l, r: [l["v"], (r["w"] * 2).alias("w2")])
    assert sorted(tuple(x) for x in pairs.collect()) == [("b", 40), ("b", 42), ("b2", 40), ("b2", 42)]
    proj = R.join_project(left, right, ["k"], ["k"], first=["v"], second=["w"])
    assert proj.columns == ["v", "w"] and proj.count() == 4
    assert sorted(r["v"] for r in R.anti_join(left, right, ["k"], ["k"]).collect()) == ["a", "n"]
    assert sorted(r["v"] for r in R.semi_join(left, right, ["k"], ["k"]).collect()) == ["b", "b2"]


def test_co_group_and_its_pandas_form(spark, left, right):
    grouped = R.co_group(left, right, ["k"], [F.count(F.lit(1)).alias("n_left")], [F.sum("w").alias("sum_w")],
                         left_defaults={"n_left": F.lit(0)})
    got = sorted((r["k"] if r["k"] is not None else -1, r["n_left"], r["sum_w"]) for r in grouped.collect())
    assert got == [(-1, 1, None), (1, 1, None), (2, 2, 41), (3, 0, 30)]

    def sizes(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        key = a["k"].iloc[0] if len(a) else b["k"].iloc[0]
        return pd.DataFrame({"k": [key], "n_left": [len(a)], "n_right": [len(b)]})

    applied = U.co_group_apply(left.where("k is not null"), right, ["k"], sizes, "k int, n_left long, n_right long")
    assert sorted(tuple(r) for r in applied.collect()) == [(1, 1, 0), (2, 2, 2), (3, 0, 1)]


def test_reductions(spark):
    df = spark.createDataFrame([("x", 1), ("x", 4), ("y", 2)] * 50, "k string, v long")

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.groupby("k", as_index=False)["v"].sum()

    got = {r["k"]: r["v"] for r in U.reduce_associative(df, ["k"], fold, "k string, v long").collect()}
    assert got == {"x": 250, "y": 100}

    def whole(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": ["all"], "v": [int(pdf["v"].sum())]})

    everything = U.reduce_associative(df.withColumn("k", F.lit("all")), [], whole, "k string, v long")
    assert [tuple(r) for r in everything.collect()] == [("all", 350)]
    groups = U.reduce_groups(df, ["k"], lambda pdf: pdf.head(1), "k string, v long")
    assert groups.count() == 2
    assert [r["k"] for r in R.count_having(df, ["k"], 100).collect()] == ["x"]
    assert R.distinct_by(df, ["k"]).count() == 2
    assert R.union_all(df, df).count() == 300


def test_row_functions(spark, left):
    plus_one = U.map_rows(lambda s: s + 1, "long")
    assert sorted(r[0] for r in left.where("k is not null").select(plus_one("k")).collect()) == [2, 3, 3]

    def letters(text):
        for i, ch in enumerate(text):
            yield (i, ch)

    rows = U.flat_map_rows(left, letters, "pos int, ch string", ["v"], keep=["k"])
    assert sorted(tuple(r) for r in rows.where("k = 2").collect()) == [(2, 0, "b"), (2, 0, "b"), (2, 1, "2")]


def test_partition_function(spark, left):
    tagged = U.map_partitions(left.repartition(2), lambda i, frames: (pdf.assign(p=i) for pdf in frames), "k int, v string, p int")
    assert tagged.count() == 4 and set(r["p"] for r in tagged.collect()) <= {0, 1}


def test_ordering_helpers(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("b", 5)], "k string, v int")
    assert [r["v"] for r in first_n(df, 2, ["v"]).collect()] == [1, 2]
    assert first_n(df, 3).count() == 3
    top = first_per_group(df, ["k"], [F.col("v").desc()], 2, name="rank")
    assert sorted((r["k"], r["rank"], r["v"]) for r in top.collect()) == [("a", 1, 3), ("a", 2, 2), ("b", 1, 5)]
    assert [r["rank"] for r in top_n_ranked(df, 3, ["v"]).orderBy("rank").collect()] == [1, 2, 3]
    assert sort_group(df, ["k"], ["v"]).count() == 4


def test_partition_function_is_called_once_per_partition(spark):
    def count_calls(index, frames):
        yield pd.DataFrame({"index": [index], "n": [sum(len(frame) for frame in frames)]})

    found = U.map_partitions(spark.range(50_000).repartition(2), count_calls, "index int, n long").collect()
    assert sorted(row["index"] for row in found) == [0, 1] and sum(row["n"] for row in found) == 50_000


def test_a_reduction_folds_many_keys_at_once(spark, scratch):
    rows = spark.range(0, 12_000, numPartitions=4).selectExpr("nullif(id % 3000, 7) AS k", "1L AS v")
    calls = os.path.join(scratch, "calls")

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        with open(calls, "a") as log:
            log.write("x")
        return pdf.groupby("k", as_index=False, dropna=False)["v"].sum()

    found = U.reduce_associative(rows, ["k"], fold, "k long, v long").collect()
    assert len(found) == 3000 and {row["v"] for row in found} == {4} and sum(row["k"] is None for row in found) == 1
    assert os.path.getsize(calls) < 100


def test_a_reduction_gives_one_row_per_key_however_its_rows_are_cut(spark, monkeypatch):
    monkeypatch.setattr(U, "FOLD_ROWS", 10)
    rows = spark.range(0, 50_000, numPartitions=5).selectExpr("if(id % 2 = 0, -1, id % 1000) AS k", "1L AS v")
    found = {row["k"]: row["v"] for row in U.reduce_associative(rows, ["k"], lambda pdf: pdf.groupby("k", as_index=False)["v"].sum(), "k long, v long").collect()}
    assert found == {-1: 25_000} | {k: 50 for k in range(1, 1000, 2)}
