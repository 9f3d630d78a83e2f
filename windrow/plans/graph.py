"""Graph jobs over an undirected edge list ``graph_edges`` (src, dst).

Triangles are listed with degree ordering: every edge points from its end of
lower (degree, id) to the higher one.  A vertex then has at most about
sqrt(2m) out-neighbours, so the wedges formed by pairing a vertex's
out-neighbours stay bounded even around a hub (the hub has few out-edges), and
each triangle is found exactly once, from its apex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from windrow.functions.render import render_tuple_lines
from windrow.session import scratch_path
from windrow.tables import load, written

#: Rounds between two written results of the core numbers.
ROUNDS_AT_ONCE = 4
SUGGESTIONS, LEAST_COMMON = 10, 2
#: Vertices with the most neighbours that friend suggestions look up instead of pairing all around them.
HUBS = 128


def clean_edges(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges as (v1 < v2), self-loops dropped."""
    return edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("v1"), F.greatest("src", "dst").alias("v2")).distinct()


def degrees(clean: DataFrame) -> DataFrame:
    """Distinct-neighbour count of every vertex."""
    ends = clean.select(F.col("v1").alias("v")).unionAll(clean.select(F.col("v2").alias("v")))
    return ends.groupBy("v").agg(F.count(F.lit(1)).alias("d"))


def _with_degrees(clean: DataFrame) -> DataFrame:
    deg = degrees(clean)
    d1 = deg.select(F.col("v").alias("v1"), F.col("d").alias("d1"))
    d2 = deg.select(F.col("v").alias("v2"), F.col("d").alias("d2"))
    return clean.join(d1, "v1").join(d2, "v2").select("v1", "d1", "v2", "d2")


def edge_degrees(edges: DataFrame) -> DataFrame:
    """Each distinct edge with the degree of both ends."""
    return _with_degrees(clean_edges(edges))


def _triangles_of(clean: DataFrame) -> DataFrame:
    ed = _with_degrees(clean)
    first_is_apex = (F.col("d1") < F.col("d2")) | ((F.col("d1") == F.col("d2")) & (F.col("v1") < F.col("v2")))
    oriented = ed.select(
        F.when(first_is_apex, F.col("v1")).otherwise(F.col("v2")).alias("u"),
        F.when(first_is_apex, F.col("v2")).otherwise(F.col("v1")).alias("w"),
    )
    a = oriented.alias("a")
    b = oriented.alias("b")
    wedges = a.join(b, (F.col("a.u") == F.col("b.u")) & (F.col("a.w") < F.col("b.w"))).select(
        F.col("a.u").alias("apex"), F.col("a.w").alias("low"), F.col("b.w").alias("high"))
    closed = wedges.join(clean, (F.col("low") == F.col("v1")) & (F.col("high") == F.col("v2")), "left_semi")
    return closed.select("apex", "low", "high")


def triangles(edges: DataFrame) -> DataFrame:
    """Each triangle once as (apex, low, high); apex has the smallest (degree, id)."""
    return _triangles_of(clean_edges(edges))


def vertex_triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles per vertex, with its degree, for vertices in at least one triangle."""
    clean = clean_edges(edges)
    tri = _triangles_of(clean)
    members = tri.select(F.explode(F.array("apex", "low", "high")).alias("vertex"))
    counts = members.groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles"))
    deg = degrees(clean).select(F.col("v").alias("vertex"), F.col("d").alias("degree"))
    return counts.join(deg, "vertex").select("vertex", "degree", "triangles")


def _supported(ends: DataFrame, bounds: DataFrame) -> DataFrame:
    """For each vertex, the largest k such that k neighbours have a bound of at least k."""
    theirs = ends.join(bounds.withColumnRenamed("vertex", "neighbour"), "neighbour").groupBy("vertex", "core").agg(F.count("*").alias("n"))
    at_least = F.sum("n").over(Window.partitionBy("vertex").orderBy(F.desc("core")))
    return theirs.select("vertex", F.least("core", at_least).alias("core")).groupBy("vertex").agg(F.max("core").alias("core"))


def vertex_core_numbers(edges: DataFrame) -> DataFrame:
    """The core number of every vertex: the largest k with a set around it in which all have k neighbours.

    A vertex's degree is an upper bound.  Each round lowers a bound to what the
    neighbours' bounds support; once none changes, all are exact.  Neighbours are
    counted per bound before they meet, so a hub costs as many rows as its
    neighbours have different bounds.
    """
    clean = clean_edges(edges)
    both = [F.struct(F.col(a).alias("vertex"), F.col(b).alias("neighbour")) for a, b in (("v1", "v2"), ("v2", "v1"))]
    ends = written(clean.select(F.inline(F.array(*both))), "edge_ends")
    bounds, total = ends.groupBy("vertex").agg(F.count("*").alias("core")), None
    while True:
        for _ in range(ROUNDS_AT_ONCE):
            bounds = _supported(ends, bounds)
        bounds = written(bounds, "core_bounds")
        before, total = total, bounds.agg(F.sum("core")).first()[0]
        if total == before:
            return bounds


def _without_busiest_hubs(clean: DataFrame, most: int) -> DataFrame:
    """``middle, vertex`` both ways, but for each vertex's ``most`` busiest hubs; ``hubs`` and ``left_out`` list a vertex's hubs by rank."""
    ends = clean.select(F.inline(F.array(F.struct(F.col("v1").alias("middle"), F.col("v2").alias("vertex")),
                                         F.struct(F.col("v2").alias("middle"), F.col("v1").alias("vertex")))))
    hubs = [row["v"] for row in degrees(clean).orderBy(F.desc("d"), "v").limit(max(HUBS, most)).collect()]
    place = F.array_position(F.array(*map(F.lit, hubs)).cast(ArrayType(clean.schema["v1"].dataType)), F.col("middle")).cast("int")
    ends = ends.withColumn("hub", place)  # 1 for the busiest, 0 for all that are no hubs
    of_hubs = ends.where("hub > 0").groupBy("vertex").agg(F.sort_array(F.collect_list("hub")).alias("hubs"))
    of_hubs = of_hubs.withColumn("left_out", F.slice("hubs", 1, most))
    return ends.join(of_hubs, "vertex", "left").where(~F.coalesce(F.array_contains("left_out", F.col("hub")), F.lit(False))).drop("hub")


def friend_suggestions(edges: DataFrame, most: int = SUGGESTIONS, least_common: int = LEAST_COMMON) -> DataFrame:
    """For each vertex, up to ``most`` others that it isn't joined to and shares at least ``least_common`` neighbours with.

    Pairs are found through their common neighbours, and most pairs around a hub
    share nothing else.  So each vertex leaves out its ``least_common - 1`` busiest
    hubs: a pair that shares enough neighbours still meets at the least busy of
    them.  Hubs that either vertex left out are then added from short lists.
    """
    clean = clean_edges(edges)
    around = _without_busiest_hubs(clean, least_common - 1)
    a, b = around.alias("a"), around.alias("b")
    shared = F.greatest(F.lit(0), *[F.size(F.array_intersect(*pair)) for pair in (("a.left_out", "b.hubs"), ("b.left_out", "a.hubs"))])
    pairs = a.join(b, (F.col("a.middle") == F.col("b.middle")) & (F.col("a.vertex") < F.col("b.vertex"))).groupBy(
        F.col("a.vertex").alias("v1"), F.col("b.vertex").alias("v2")).agg((F.count("*") + F.max(shared)).alias("common"))
    strangers = pairs.where(F.col("common") >= least_common).join(clean, ["v1", "v2"], "left_anti")
    both = strangers.select(F.inline(F.array(F.struct(F.col("v1").alias("vertex"), F.col("v2").alias("suggested"), "common"),
                                             F.struct(F.col("v2").alias("vertex"), F.col("v1").alias("suggested"), "common"))))
    best_first = Window.partitionBy("vertex").orderBy(F.desc("common"), "suggested")
    ranked = both.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= most)
    return ranked.select("vertex", "position", "suggested", "common")


def triangle_lines(edges: DataFrame) -> DataFrame:
    """Triangles rendered as ``(apex, low, high)`` text lines."""
    return render_tuple_lines(triangles(edges), "line")


def write_triangle_lines(edges: DataFrame, path: str) -> DataFrame:
    lines = triangle_lines(edges)
    lines.select(F.col("line").alias("value")).write.mode("errorifexists").text(path)
    return lines


def edge_degrees_job(spark: SparkSession, root: str) -> DataFrame:
    return edge_degrees(load(spark, root, "graph_edges"))


def triangles_job(spark: SparkSession, root: str) -> DataFrame:
    return triangles(load(spark, root, "graph_edges"))


def vertex_triangle_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return vertex_triangle_counts(load(spark, root, "graph_edges"))


def vertex_core_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    return vertex_core_numbers(load(spark, root, "graph_edges"))


def friend_suggestions_job(spark: SparkSession, root: str) -> DataFrame:
    return friend_suggestions(load(spark, root, "graph_edges"))


def write_text_tuples_job(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the written text files."""
    path = scratch_path(spark, "triangle-lines")
    write_triangle_lines(load(spark, root, "graph_edges"), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CLEAN = """
    clean AS (SELECT DISTINCT LEAST(src, dst) AS v1, GREATEST(src, dst) AS v2 FROM graph_edges WHERE src <> dst),
    deg AS (SELECT v, COUNT(*) AS d FROM (SELECT v1 AS v FROM clean UNION ALL SELECT v2 FROM clean) GROUP BY v),
    ed AS (SELECT c.v1, a.d AS d1, c.v2, b.d AS d2 FROM clean c JOIN deg a ON a.v = c.v1 JOIN deg b ON b.v = c.v2)
"""

EDGE_DEGREES_SQL = f"WITH {_CLEAN} SELECT v1, d1, v2, d2 FROM ed"

TRIANGLES_SQL = f"""
    WITH {_CLEAN},
    o AS (SELECT CASE WHEN d1 < d2 OR (d1 = d2 AND v1 < v2) THEN v1 ELSE v2 END AS u,
                 CASE WHEN d1 < d2 OR (d1 = d2 AND v1 < v2) THEN v2 ELSE v1 END AS w FROM ed)
    SELECT a.u AS apex, a.w AS low, b.w AS high
    FROM o a JOIN o b ON a.u = b.u AND a.w < b.w
    WHERE EXISTS (SELECT 1 FROM clean c WHERE c.v1 = a.w AND c.v2 = b.w)
"""

_TRIANGLES_BODY = """
    SELECT a.u AS apex, a.w AS low, b.w AS high
    FROM (SELECT CASE WHEN d1 < d2 OR (d1 = d2 AND v1 < v2) THEN v1 ELSE v2 END AS u,
                 CASE WHEN d1 < d2 OR (d1 = d2 AND v1 < v2) THEN v2 ELSE v1 END AS w FROM ed) a
    JOIN (SELECT CASE WHEN d1 < d2 OR (d1 = d2 AND v1 < v2) THEN v1 ELSE v2 END AS u,
                 CASE WHEN d1 < d2 OR (d1 = d2 AND v1 < v2) THEN v2 ELSE v1 END AS w FROM ed) b
      ON a.u = b.u AND a.w < b.w
    WHERE EXISTS (SELECT 1 FROM clean c WHERE c.v1 = a.w AND c.v2 = b.w)
"""

VERTEX_TRIANGLE_COUNTS_SQL = f"""
    WITH {_CLEAN}, t AS ({_TRIANGLES_BODY})
    SELECT vertex, d AS degree, COUNT(*) AS triangles
    FROM (SELECT apex AS vertex FROM t UNION ALL SELECT low FROM t UNION ALL SELECT high FROM t) m
    JOIN deg ON deg.v = m.vertex GROUP BY vertex, d
"""

TRIANGLE_LINES_SQL = f"SELECT '(' || apex || ', ' || low || ', ' || high || ')' AS line FROM ({TRIANGLES_SQL})"

FRIEND_SUGGESTIONS_SQL = f"""
    WITH {_CLEAN},
    ends AS (SELECT v1 AS a, v2 AS b FROM clean UNION ALL SELECT v2, v1 FROM clean),
    pairs AS (SELECT x.b AS vertex, y.b AS suggested, COUNT(*) AS common FROM ends x JOIN ends y ON x.a = y.a AND x.b <> y.b
              GROUP BY ALL HAVING COUNT(*) >= 2)
    SELECT vertex, ROW_NUMBER() OVER (PARTITION BY vertex ORDER BY common DESC, suggested)::INTEGER AS position, suggested, common
    FROM pairs WHERE (vertex, suggested) NOT IN (SELECT (a, b) FROM ends) QUALIFY position <= 10
"""
