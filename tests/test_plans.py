"""Physical-plan checks: native operators stay in the JVM, filters reach scans, no products."""

import contextlib
import io

from pyspark.sql import functions as F

from windrow.operators import relational as R
from windrow.operators.ordering import first_per_group, top_n_ranked
from windrow.plans import graph, orders, rides, weblog, words

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PRODUCTS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_native_jobs_run_without_python(spark, sf001):
    for job in (rides.popular_places_job, rides.driver_shift_summary_job, words.running_word_count_job,
                words.word_count_job, graph.triangles_job, orders.returned_items_job, weblog.url_activity_job):
        plan = plan_of(job(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_box_and_keyword_filters_reach_the_scan(spark, sf001):
    plan = plan_of(rides.popular_places_job(spark, sf001))
    assert "GreaterThanOrEqual(start_lon,-74.3)" in plan and "LessThanOrEqual(end_lat,40.95)" in plan
    assert "ReadSchema: struct<is_start:boolean,start_time:timestamp,end_time:timestamp,start_lon" in plan
    assert "StringContains(contents, editors )" in plan_of(weblog.keyword_pages_job(spark, sf001))
    assert "EqualTo(c_mktsegment,AUTOMOBILE)" in plan_of(orders.shipping_priority_job(spark, sf001))


def test_no_cartesian_products(spark, sf001):
    for job in (graph.triangles_job, graph.vertex_triangle_counts_job, orders.nation_segment_revenue_job):
        plan = plan_of(job(spark, sf001))
        assert not any(p in plan for p in PRODUCTS), job.__name__


def test_top_k_and_group_limit(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(rides.first_rides_job(spark, sf001))
    df = spark.range(100).select((F.col("id") % 7).alias("k"), "id")
    assert "WindowGroupLimit" in plan_of(first_per_group(df, ["k"], [F.col("id").desc()], 3))
    assert "TakeOrderedAndProject" in plan_of(top_n_ranked(df, 5, ["id"]))


def test_sliding_windows_aggregate_partially(spark, sf001):
    plan = plan_of(rides.popular_places_job(spark, sf001))
    assert "Expand" in plan and plan.count("HashAggregate") >= 2
