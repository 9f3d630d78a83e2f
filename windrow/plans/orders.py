"""Order-revenue reports over customer, orders, lineitem and nation.

Revenue of a line item is ``l_extendedprice * (1 - l_discount)``.  Filters are
plain Column predicates so they reach the Parquet scan; fact-side aggregation
runs before the dimension joins where the result allows it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.tables import load

SEGMENT = "AUTOMOBILE"
PRIORITY_DATE = dt.date(1995, 3, 12)
RETURNS_AFTER = dt.date(1990, 12, 31)


def discounted_revenue(price: str = "l_extendedprice", discount: str = "l_discount") -> Column:
    """Revenue of a line item: price times one minus discount (null if either is null)."""
    return F.col(price) * (F.lit(1.0) - F.col(discount))


def shipping_priority(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                      segment: str = SEGMENT, date: dt.date = PRIORITY_DATE) -> DataFrame:
    """Revenue per (order, order date, priority) of a segment's orders placed before and shipped after ``date``."""
    d = F.lit(date)
    cust = customer.where(F.col("c_mktsegment") == segment).select("c_custkey")
    ords = orders.where(F.to_date("o_orderdate") < d).select(
        "o_orderkey", "o_custkey", F.to_date("o_orderdate").alias("o_orderdate"), "o_orderpriority")
    # Date and priority depend on the order key alone (orders has one row per
    # key), so line items are summed per order before they meet the orders.
    per_order = lineitem.where(F.to_date("l_shipdate") > d).groupBy("l_orderkey").agg(
        F.sum(discounted_revenue()).alias("revenue"))
    joined = per_order.join(ords, per_order["l_orderkey"] == ords["o_orderkey"]).join(
        cust, F.col("o_custkey") == F.col("c_custkey"), "left_semi")
    return joined.select("l_orderkey", "revenue", "o_orderdate", "o_orderpriority")


def returned_items(customer: DataFrame, orders: DataFrame, lineitem: DataFrame, nation: DataFrame,
                   after: dt.date = RETURNS_AFTER) -> DataFrame:
    """Revenue of returned items per customer for orders placed after ``after``.

    Revenue is summed per customer key before the customer and nation joins.
    """
    items = lineitem.where(F.col("l_returnflag") == "R").select("l_orderkey", discounted_revenue().alias("rev"))
    ords = orders.where(F.to_date("o_orderdate") > F.lit(after)).select("o_orderkey", "o_custkey")
    per_cust = items.join(ords, items["l_orderkey"] == ords["o_orderkey"]).groupBy("o_custkey").agg(
        F.sum("rev").alias("revenue"))
    cust = customer.select("c_custkey", "c_name", "c_nationkey", "c_acctbal")
    out = per_cust.join(cust, per_cust["o_custkey"] == cust["c_custkey"]).join(
        nation.select("n_nationkey", "n_name"), F.col("c_nationkey") == F.col("n_nationkey"))
    return out.select("c_custkey", "c_name", "n_name", "c_acctbal", "revenue")


def discounted_revenue_rows(lineitem: DataFrame) -> DataFrame:
    """Every line item with its discounted revenue."""
    return lineitem.select("l_orderkey", "l_linenumber", discounted_revenue().alias("revenue"))


def nation_segment_revenue(nation: DataFrame, customer: DataFrame, orders: DataFrame,
                           lineitem: DataFrame) -> DataFrame:
    """Revenue for every (nation, market segment) pair, 0.0 where a pair has none.

    The pair list is each nation row with the segment list exploded into it;
    the list comes from a scalar subquery (one small array), so no cross join
    is planned.  Revenue is aggregated per (nation key, segment) before it
    meets the pair list.
    """
    segments = customer.where(F.col("c_mktsegment").isNotNull()).select(
        F.array_sort(F.collect_set("c_mktsegment"))).scalar()
    pairs = nation.select("n_nationkey", "n_name", F.explode(segments).alias("c_mktsegment"))
    per_order = lineitem.groupBy("l_orderkey").agg(F.sum(discounted_revenue()).alias("rev"))
    per_cust = per_order.join(orders.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"))
    per_pair = per_cust.join(customer.select("c_custkey", "c_nationkey", "c_mktsegment"),
                             F.col("o_custkey") == F.col("c_custkey")).groupBy("c_nationkey", "c_mktsegment").agg(
        F.sum("rev").alias("revenue"))
    out = pairs.join(per_pair, (pairs["n_nationkey"] == per_pair["c_nationkey"])
                     & (pairs["c_mktsegment"] == per_pair["c_mktsegment"]), "left")
    return out.select("n_name", pairs["c_mktsegment"], F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"))


def shipping_priority_job(spark: SparkSession, root: str) -> DataFrame:
    return shipping_priority(load(spark, root, "customer"), load(spark, root, "orders"), load(spark, root, "lineitem"))


def returned_items_job(spark: SparkSession, root: str) -> DataFrame:
    return returned_items(load(spark, root, "customer"), load(spark, root, "orders"),
                          load(spark, root, "lineitem"), load(spark, root, "nation"))


def discounted_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return discounted_revenue_rows(load(spark, root, "lineitem"))


def nation_segment_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return nation_segment_revenue(load(spark, root, "nation"), load(spark, root, "customer"),
                                  load(spark, root, "orders"), load(spark, root, "lineitem"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SHIPPING_PRIORITY_SQL = """
    SELECT l_orderkey, SUM(l_extendedprice * (1 - l_discount)) AS revenue,
           CAST(o_orderdate AS DATE) AS o_orderdate, o_orderpriority
    FROM customer JOIN orders ON o_custkey = c_custkey JOIN lineitem ON l_orderkey = o_orderkey
    WHERE c_mktsegment = 'AUTOMOBILE' AND CAST(o_orderdate AS DATE) < DATE '1995-03-12'
      AND CAST(l_shipdate AS DATE) > DATE '1995-03-12'
    GROUP BY l_orderkey, CAST(o_orderdate AS DATE), o_orderpriority
"""

RETURNED_ITEMS_SQL = """
    SELECT c_custkey, c_name, n_name, c_acctbal, SUM(l_extendedprice * (1 - l_discount)) AS revenue
    FROM customer JOIN orders ON o_custkey = c_custkey JOIN lineitem ON l_orderkey = o_orderkey
         JOIN nation ON n_nationkey = c_nationkey
    WHERE CAST(o_orderdate AS DATE) > DATE '1990-12-31' AND l_returnflag = 'R'
    GROUP BY c_custkey, c_name, n_name, c_acctbal
"""

DISCOUNTED_REVENUE_SQL = "SELECT l_orderkey, l_linenumber, l_extendedprice * (1 - l_discount) AS revenue FROM lineitem"

NATION_SEGMENT_REVENUE_SQL = """
    WITH seg AS (SELECT DISTINCT c_mktsegment FROM customer WHERE c_mktsegment IS NOT NULL),
    rev AS (
      SELECT c_nationkey, c_mktsegment, SUM(l_extendedprice * (1 - l_discount)) AS revenue
      FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
      GROUP BY c_nationkey, c_mktsegment)
    SELECT n_name, seg.c_mktsegment, COALESCE(rev.revenue, 0.0) AS revenue
    FROM nation CROSS JOIN seg
    LEFT JOIN rev ON rev.c_nationkey = nation.n_nationkey AND rev.c_mktsegment = seg.c_mktsegment
"""
