"""Nearest neighbours by largest inner product, through a forest of hash prefixes.

A tree gives each vector a string of bits, one per random plane, and keeps the
strings in a sorted array.  Vectors that share a long prefix with a query lie
side by side there.  A search starts at the longest prefixes in all trees and
shortens them together until enough vectors share one; these are then scored
exactly.  Lengths are evened out beforehand by one extra dimension, so that the
largest inner product is the smallest angle.

Vectors are dealt to shards of bounded size, each with its own forest, and
every block of queries visits every shard.  Each visit copies the shard and
grows its forest anew, so blocks are large, and searched in small slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrow.llm.common import stored
from windrow.tables import load

TREES, BITS = 96, 24
#: Vectors in a shard, queries in a block, and queries searched for at once.
SHARD_ROWS, BLOCK_QUERIES, SLICE_QUERIES = 16_384, 4096, 128
#: A search goes on until its prefixes hold this many entries per tree for every 1000 vectors (at least the result's size).
ENTRIES_PER_THOUSAND = 6.5
FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """True for vectors with finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted hash strings of one shard's vectors."""

    def __init__(self, vectors, seed: int = 0):
        import numpy as np

        self.vectors = vectors
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        longest = norms.max()
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, TREES * BITS)).astype(np.float32)
        strings = self.strings(vectors / longest, np.sqrt(np.maximum(1 - (norms / longest) ** 2, 0)))
        self.order = np.argsort(strings, axis=0, kind="stable").astype(np.int32).T
        self.sorted = np.take_along_axis(strings, self.order.T, axis=0).T

    def strings(self, vectors, extra):
        """A bit string per vector and tree, as integers; ``extra`` is the dimension that evens out lengths."""
        import numpy as np

        worth = (1 << np.arange(BITS - 1, -1, -1)).astype(np.float64)
        pieces, strings = len(vectors) // 1024 + 1, []
        for part, last in zip(np.array_split(vectors, pieces), np.array_split(extra, pieces)):
            bits = np.column_stack([part, last]).astype(np.float32) @ self.planes > 0
            strings.append((bits.reshape(len(part), TREES, BITS) @ worth).astype(np.int32))
        return np.concatenate(strings)

    def spans(self, strings, cut):
        """In each tree, where the entries begin and end that share all but the last ``cut`` bits of each string."""
        import numpy as np

        head = strings >> cut << cut
        return [np.stack([np.searchsorted(own, h) for own, h in zip(self.sorted, heads)]) for heads in (head, head + (1 << cut))]

    def candidates(self, queries, entries: int):
        """For each query, which vectors share prefixes with it, the longest that hold ``entries`` entries in all trees.

        Copies of a query, or nearly so, have an entry in every tree.  So prefixes
        are shortened further until they also hold half as many different vectors,
        or all there are; other queries have these by then.
        """
        import numpy as np

        strings = self.strings(queries, np.zeros(len(queries))).T
        low, cuts = np.zeros(len(queries), np.int32), np.full(len(queries), BITS, np.int32)
        while (low < cuts).any():  # shorter prefixes hold more entries, so the first cut with enough is found by halving
            cut = (low + cuts) // 2
            first, last = self.spans(strings, cut)
            enough = (last - first).sum(axis=0) >= entries
            low, cuts = np.where(enough, low, cut + 1), np.where(enough, cut, cuts)
        trees, different = list(self.order), min(entries // 2, len(self.vectors))
        shared, open_ = np.zeros((len(queries), len(self.vectors)), bool), np.arange(len(queries))
        while len(open_):
            spans = self.spans(strings[:, open_], cuts[open_])
            for query, first, last in zip(open_, *(span.T.tolist() for span in spans)):
                shared[query, np.concatenate([own[a:b] for own, a, b in zip(trees, first, last)])] = True
            open_ = open_[shared[open_].sum(axis=1) < different]
            cuts[open_] += 1
        return shared

    def nearest(self, queries, k: int, entries: int):
        """Per query, rows and exact scores of at least the ``k`` best candidates (all that tie with the last).

        Candidates are a large share of all vectors, so one matrix product that
        scores every vector roughly is cheaper than gathering each query's own.
        """
        import numpy as np

        for part in np.array_split(queries, -(-len(queries) // SLICE_QUERIES)):
            for query, shared, rough in zip(part, self.candidates(part, entries), part @ self.vectors.T):
                rows = np.flatnonzero(shared)
                if len(rows) > k:
                    rough = rough[rows]
                    rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-9 * (1 + np.abs(rough).max())]
                yield rows, (self.vectors[rows] * query).sum(axis=1)


def few_copies(vectors: DataFrame, most: int) -> DataFrame:
    """Of equal vectors, the ``most`` rows with the smallest ids."""
    # Sorting compares hashes first, which is far cheaper than comparing arrays.
    place = F.row_number().over(Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id"))
    return vectors.withColumn("place", place).where(F.col("place") <= most).drop("place")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, entries_per_thousand: float = ENTRIES_PER_THOUSAND) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, both with ``vec_id`` and ``embedding``.

    Returns ``query_id, rank, vec_id, score``; a row with the query's own id is
    no neighbour of it, and ties go to the smaller id.  Null vectors and those
    with null, non-finite or only zero components take no part, nor do vectors
    of another length than the query's.  Of equal vectors only the k + 1 with
    the smallest ids can be among the nearest, so only these are indexed.  Rows
    that are equal in both columns count once.
    """
    parts = ["vec_id", "embedding"]
    fit = lambda rows: rows.select(*parts).where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).distinct()
    base, asked = stored(few_copies(fit(vectors), k + 1), "vectors"), stored(fit(queries), "queries")
    shards, blocks = -(-base.count() // SHARD_ROWS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["size", "shard", "block"]
    indexed = base.select(F.size("embedding").alias("size"), deal(shards).alias("shard"), every(blocks).alias("block"), *parts)
    asking = asked.select(F.size("embedding").alias("size"), every(shards).alias("shard"), deal(blocks).alias("block"), *parts)

    def search(own, wanted):
        import numpy as np
        import pyarrow as pa

        matrix = lambda table: table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)
        ids, asks, out = own.column("vec_id").to_numpy(), wanted.column("vec_id").to_numpy(), []
        if len(ids) and len(asks):
            entries = int(max(4 * k * TREES / 10, len(ids) * TREES * entries_per_thousand / 1000))
            for ask, (rows, scores) in zip(asks, Forest(matrix(own)).nearest(matrix(wanted), k + 1, entries)):
                kept = ids[rows] != ask
                rows, scores = rows[kept], scores[kept]
                best = np.lexsort([ids[rows], -scores])[:k]
                out.append((np.full(len(best), ask), ids[rows[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})

    found = indexed.groupBy(*key).cogroup(asking.groupBy(*key)).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = load(spark, root, "embeddings").withColumn("vec_id", F.col("vec_id").cast("long"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
