"""Groups of linked rows: candidates by shared keys, a caller's comparison, and connected components.

All pairs that share a key would be too many where thousands of copies do.  So
each key's members are first checked against one of them.  Whatever is linked
by then needs no further check, and only members of a key that are still in
different groups are compared with each other.  No link between groups is
missed, since every pair that the caller wants checked shares a key.  Where a key
still has many members then, the caller can name the pairs worth comparing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.llm.common import stored

#: Members of a key that are compared with each other without a narrower choice of pairs.
MOST_PAIRED = 256


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``); the root is the component's smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, onto
    the smallest of them, until each hangs on one node only and that node on none.
    The number of rounds grows with the logarithm of the component's size.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).where("a <> b").distinct())
        large = stored(large, "large_star")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        edges = stored(small.select("x.*").where("a <> b").distinct(), "small_star")
        hung = edges.groupBy(F.col("a").alias("b")).agg(F.count("*").alias("parents"))
        if hung.where("parents > 1").isEmpty() and edges.join(hung, "b", "left_semi").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def linked_groups(members: DataFrame, traits: Callable[[DataFrame], DataFrame], near: Callable[[Column, Column], Column],
                  details: Callable[[DataFrame], DataFrame] | None = None, linked: Callable[[Column, Column], Column] | None = None,
                  finer: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``node, root`` for the nodes that have a link.

    ``members`` has rows ``key, node``.  ``traits`` takes the nodes that share a
    key with others and returns them with a column ``traits``, which ``near``
    compares inside the joins.  It decides about links alone, or turns down pairs
    that can't be links; then ``details`` returns the nodes with a column
    ``detail``, from which ``linked`` decides about the rest.

    A key's members are checked against the one that shares the most keys with
    others, as the original of many edited copies does.  That is repeated for the
    groups still apart while it joins any of them.  The rest is compared pair by
    pair, under keys of more than ``MOST_PAIRED`` members only if ``finer`` is not
    given.  It takes the members, ``node, root, traits``, and returns pairs ``node,
    other`` of different roots, among them each that ``near`` would accept.

    Between the rounds a node is one row with all its keys.  Traits meet only the
    pairs to be checked, and details are fetched only for pairs that traits allow.
    """
    dealt = members.repartition("key")
    shared = dealt.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").select("key")
    crowd = dealt.join(shared, "key").groupBy("node").agg(F.collect_set("key").alias("keys"))
    nodes = stored(crowd.select("node", "keys", F.size("keys").alias("weight"), F.col("node").alias("root")), "crowded_nodes")
    known = stored(traits(nodes.select("node")), "traits")
    pair = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    def both(pairs: DataFrame, of_node: DataFrame, test: Callable[[Column, Column], Column]) -> DataFrame:
        return pairs.join(of_node.toDF("a", "of_a"), "a").join(of_node.toDF("b", "of_b"), "b").where(test(F.col("of_a"), F.col("of_b"))).select("a", "b")

    def check(pairs: DataFrame) -> DataFrame:
        if details is None:
            return pairs
        pairs = stored(pairs, "likely_pairs")
        wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "likely_nodes")
        return both(pairs, stored(details(wanted), "details"), linked)

    by_key = Window.partitionBy("key")
    tried = links = roots = None
    while True:
        placed = nodes.select("node", "root", "weight", F.explode("keys").alias("key"))
        hubs = placed.withColumn("hub", F.max(F.struct("weight", "node", "root")).over(by_key)).where("root <> hub.root")
        found = hubs.select(*pair("node", "hub.node")).distinct()
        found = stored(found if tried is None else found.join(tried, ["a", "b"], "left_anti"), "star_pairs")
        tried = found if tried is None else tried.unionAll(found)
        more = None if found.isEmpty() else stored(check(both(found, known, near)), "star_links")
        if more is None or more.isEmpty():
            break
        links = more if links is None else links.unionAll(more)
        roots = components(links)
        nodes = apart(nodes.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    placed = nodes.join(known, "node").select("node", "root", "traits", F.explode("keys").alias("key"))
    finer_pairs = None
    if finer:
        many = stored(placed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > MOST_PAIRED).select("key"), "large_keys")
        crowded = stored(placed.join(many, "key", "left_semi").dropDuplicates(["node"]), "large_key_members")
        placed = placed.join(many, "key", "left_anti")
        met = stored(finer(crowded.select("node", "root", "traits")), "met_in_crowd")
        with_traits = met.join(crowded.select("node", "traits"), "node").join(crowded.select(F.col("node").alias("other"), F.col("traits").alias("other_traits")), "other")
        finer_pairs = with_traits.where(near(F.col("traits"), F.col("other_traits"))).select(*pair("node", "other"))
    others = placed.select(F.col("key").alias("other_key"), F.col("node").alias("other"), F.col("root").alias("other_root"), F.col("traits").alias("other_traits"))
    rest = placed.join(others, (F.col("key") == F.col("other_key")) & (F.col("node") < F.col("other")) & (F.col("root") != F.col("other_root"))
                       & near(F.col("traits"), F.col("other_traits")))
    rest = rest.select(*pair("node", "other"))
    rest = rest.unionAll(finer_pairs) if finer else rest
    more = stored(check(stored(rest.distinct().join(tried, ["a", "b"], "left_anti"), "further_pairs")), "further_links")
    if links is None or not more.isEmpty():
        roots = components(more if links is None else links.unionAll(more))
    return roots


def apart(nodes: DataFrame) -> DataFrame:
    """The nodes with those of their keys that still hold more than one group; of two members each has met the other."""
    by_key = Window.partitionBy("key")
    placed = nodes.select("node", "weight", "root", F.explode("keys").alias("key"))
    split = placed.select("*", F.min("root").over(by_key).alias("low"), F.max("root").over(by_key).alias("high"), F.count("*").over(by_key).alias("n"))
    left = split.where("low < high and n > 2").groupBy("node", "weight", "root").agg(F.collect_list("key").alias("keys"))
    return stored(left.select("node", "keys", "weight", "root"), "nodes_apart")
