"""Mix sources to target weights by repeating documents.

Words are counted per source; a source's repetition rate is its target over its
size.  Each document is taken floor(rate) times, and once more when a number
drawn from its hash falls below the rate's fraction.  The draw depends on the
document and the seed alone, so a rerun takes the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.common import WORD, hash_fraction, stored, with_running_start
from windrow.tables import load

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3.0


def word_total(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(totals: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn."""
    placed = with_running_start(totals.withColumn("_one", F.lit(1)), ["source"], "_one", "_place")
    choices = F.array(*[F.lit(float(w)) for w in weights])
    return placed.withColumn("weight", F.get(choices, (F.col("_place") % len(weights)).cast("int"))).drop("_one", "_place")


def fill_targets(totals: DataFrame, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Share the words of all sources out by weight, no source above ``most_repeats`` times its size.

    What a full source can't take goes to the others by weight, until none is
    above its limit.  Then every open source has the same words per weight
    (the level).  The level only rises from step to step, so sources fill up
    one after the other and the search ends; each step reads one small sum.
    ``totals`` has one row per source with ``source_size`` and ``weight``.
    """
    limit = F.col("source_size") * most_repeats
    level, full = 0.0, -1
    while True:
        over = limit <= F.col("weight") * level
        row = totals.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("words"),
            F.coalesce(F.sum(F.when(over, limit)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)).alias("open"),
            F.count(F.when(over, 1)).alias("full")).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (row["words"] - row["taken"]) / row["open"]
    return totals.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(float(level))))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS,
                seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` and
    ``row``, the document's own columns: one row per document row.  Null and
    empty texts have size 0 and are taken as often as their source's rate says,
    adding no words.  A null source is a source of its own.  Equal rows get
    equal draws.  An empty table gives an empty result.
    """
    sized = docs.select("doc_id", "source", word_total(F.col("text")).alias("size"),
                        hash_fraction("doc_id", "text", F.lit(seed)).alias("draw"),
                        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    targets = stored(fill_targets(stored(cyclic_weights(totals, weights), "weighted"), most_repeats), "targets")
    named = targets.select(F.col("source").alias("of_source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    return (sized.join(named, F.col("source").eqNullSafe(F.col("of_source")))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                    (F.col("size") * copies).alias("taken"), "row"))


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``."""
    mixed = mix_sources(docs, **options)
    return mixed.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each document."""
    mixed = mix_sources(load(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
