"""Web-log jobs over ``web_docs``, ``page_ranks`` and ``page_visits``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.dates import strict_iso_date
from windrow.functions.text import contains_all
from windrow.operators.relational import anti_join, co_group, semi_join
from windrow.session import scratch_path
from windrow.sources.delimited import write_delimited
from windrow.tables import load

# Keywords searched for by default, spaces included so that only whole words match.
KEYWORDS = [" editors ", " oscillations "]
RANK_THRESHOLD = 40
YEAR = 2007
RANK_COLUMNS = ["page_rank", "url", "avg_duration"]


def keyword_pages(docs: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Pages whose contents contain every keyword (case-sensitive substrings)."""
    return docs.where(contains_all(F.col("contents"), list(keywords))).select("url", "contents")


def visits_in_year(visits: DataFrame, year: int = YEAR) -> DataFrame:
    """Visits whose strict ``yyyy-MM-dd`` date is a real day in ``year``."""
    dated = visits.select("source_ip", "url", strict_iso_date(F.col("visit_date")).alias("visit_date"), "ad_revenue")
    return dated.where(F.year("visit_date") == year)


def weblog_analysis(docs: DataFrame, ranks: DataFrame, visits: DataFrame,
                    keywords: Sequence[str] = KEYWORDS, threshold: int = RANK_THRESHOLD,
                    year: int = YEAR) -> DataFrame:
    """Rank rows of keyword pages with rank above ``threshold`` and no visit in ``year``.

    A rank row appears once per matching document row; the visit check is an
    anti-join on url against the (small) set of urls visited that year.
    """
    pages = keyword_pages(docs, keywords).select("url")
    good = ranks.where(F.col("page_rank") > threshold).join(pages, "url", "inner").select(*RANK_COLUMNS)
    visited = visits_in_year(visits, year).select("url").distinct()
    return anti_join(good, visited, ["url"], ["url"]).select(*RANK_COLUMNS)


def unvisited_ranked_pages(ranks: DataFrame, visits: DataFrame) -> DataFrame:
    """Rank rows whose url never appears in the visit log."""
    return anti_join(ranks, visits.select("url"), ["url"], ["url"]).select(*RANK_COLUMNS)


def visited_ranked_pages(ranks: DataFrame, visits: DataFrame) -> DataFrame:
    """Rank rows whose url appears in the visit log, once per rank row."""
    return semi_join(ranks, visits.select("url"), ["url"], ["url"]).select(*RANK_COLUMNS)


def url_activity(ranks: DataFrame, visits: DataFrame) -> DataFrame:
    """For every url of either table, rank facts and visit facts side by side (a co-group)."""
    out = co_group(
        ranks, visits, ["url"],
        [F.count(F.lit(1)).alias("rank_rows"), F.max("page_rank").alias("max_rank")],
        [F.count(F.lit(1)).alias("visits"), F.sum("ad_revenue").alias("revenue"),
         F.count_distinct("source_ip").alias("distinct_ips")],
        left_defaults={"rank_rows": F.lit(0)},
        right_defaults={"visits": F.lit(0), "distinct_ips": F.lit(0)},
    )
    return out.select("url", F.col("rank_rows").cast("long"), "max_rank", F.col("visits").cast("long"),
                      "revenue", F.col("distinct_ips").cast("long"))


def visitor_revenue_and_rank(visits: DataFrame, ranks: DataFrame, year: int = YEAR) -> DataFrame:
    """Per visitor address: visits in ``year`` to ranked pages, their ad revenue and the pages' average rank.

    A page with several rank rows has the largest of its ranks, so it doesn't
    multiply visits.  Visits are summed per address and page before they meet the
    ranks, which keeps a much visited page small.
    """
    rank = ranks.groupBy("url").agg(F.max("page_rank").alias("page_rank"))
    seen = visits_in_year(visits, year).groupBy("source_ip", "url").agg(F.count("*").alias("visits"), F.sum("ad_revenue").alias("revenue"))
    return seen.join(rank, "url").groupBy("source_ip").agg(
        F.sum("visits").alias("visits"), F.sum("revenue").alias("revenue"), (F.sum(F.col("page_rank") * F.col("visits")) / F.sum("visits")).alias("avg_rank"))


def write_weblog_report(result: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write ``page_rank|url|avg_duration`` lines without a header; returns the lines."""
    return write_delimited(result, path, RANK_COLUMNS, "|", overwrite)


def _tables(spark: SparkSession, root: str):
    return load(spark, root, "web_docs"), load(spark, root, "page_ranks"), load(spark, root, "page_visits")


def weblog_analysis_job(spark, root):
    return weblog_analysis(*_tables(spark, root))


def visitor_revenue_and_rank_job(spark, root):
    return visitor_revenue_and_rank(load(spark, root, "page_visits"), load(spark, root, "page_ranks"))


def keyword_pages_job(spark, root):
    return keyword_pages(load(spark, root, "web_docs"))


def visits_in_year_job(spark, root):
    return visits_in_year(load(spark, root, "page_visits"))


def unvisited_ranked_pages_job(spark, root):
    return unvisited_ranked_pages(load(spark, root, "page_ranks"), load(spark, root, "page_visits"))


def visited_ranked_pages_job(spark, root):
    return visited_ranked_pages(load(spark, root, "page_ranks"), load(spark, root, "page_visits"))


def url_activity_job(spark, root):
    return url_activity(load(spark, root, "page_ranks"), load(spark, root, "page_visits"))


def write_csv_report_job(spark, root):
    """The lines of the written report files."""
    path = scratch_path(spark, "weblog-report")
    write_weblog_report(weblog_analysis(*_tables(spark, root)), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- reference SQL (DuckDB)

KEYWORD_PAGES_SQL = """
    SELECT url, contents FROM web_docs
    WHERE contents IS NOT NULL AND contains(contents, ' editors ') AND contains(contents, ' oscillations ')
"""

_YEAR_VISITS = """
    SELECT source_ip, url, CAST(try_strptime(visit_date, '%Y-%m-%d') AS DATE) AS visit_date, ad_revenue
    FROM page_visits WHERE regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
"""

VISITS_IN_YEAR_SQL = f"SELECT * FROM ({_YEAR_VISITS}) WHERE year(visit_date) = 2007"

WEBLOG_ANALYSIS_SQL = f"""
    SELECT r.page_rank, r.url, r.avg_duration
    FROM page_ranks r JOIN ({KEYWORD_PAGES_SQL}) d ON d.url = r.url
    WHERE r.page_rank > 40 AND r.url NOT IN (SELECT url FROM ({VISITS_IN_YEAR_SQL}))
"""

UNVISITED_RANKED_PAGES_SQL = """
    SELECT page_rank, url, avg_duration FROM page_ranks r
    WHERE NOT EXISTS (SELECT 1 FROM page_visits v WHERE v.url = r.url)
"""

VISITED_RANKED_PAGES_SQL = """
    SELECT page_rank, url, avg_duration FROM page_ranks r
    WHERE EXISTS (SELECT 1 FROM page_visits v WHERE v.url = r.url)
"""

URL_ACTIVITY_SQL = """
    WITH r AS (SELECT url, COUNT(*) AS rank_rows, MAX(page_rank) AS max_rank FROM page_ranks GROUP BY url),
         v AS (SELECT url, COUNT(*) AS visits, SUM(ad_revenue) AS revenue, COUNT(DISTINCT source_ip) AS distinct_ips
               FROM page_visits GROUP BY url)
    SELECT COALESCE(r.url, v.url) AS url, COALESCE(rank_rows, 0) AS rank_rows, max_rank,
           COALESCE(visits, 0) AS visits, revenue, COALESCE(distinct_ips, 0) AS distinct_ips
    FROM r FULL OUTER JOIN v ON r.url = v.url
"""

REPORT_LINES_SQL = f"SELECT page_rank || '|' || url || '|' || avg_duration AS line FROM ({WEBLOG_ANALYSIS_SQL})"

VISITOR_REVENUE_SQL = f"""
    WITH ranked AS (SELECT url, MAX(page_rank) AS page_rank FROM page_ranks GROUP BY url)
    SELECT source_ip, COUNT(*) AS visits, SUM(ad_revenue) AS revenue, AVG(page_rank) AS avg_rank
    FROM ({VISITS_IN_YEAR_SQL}) JOIN ranked USING (url) GROUP BY source_ip
"""
