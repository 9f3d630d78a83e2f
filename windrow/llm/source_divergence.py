"""How far the wording of each source of documents lies from that of the others in its language.

Every source gets a share for each term of its language, and two sources differ
by the sum of a distance over all terms.  That is a cube of source by source by
term.  It is cut into cells: a task gets the terms of one block for the sources
of two blocks, lays them out as dense tables and adds up its part of every pair's
sum.  The parts are then added along the terms.  A cell never grows with the
data.  Only terms that occur are sent; what the others add follows from their number.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrow.llm.common import byte_texts, stored
from windrow.tables import load

#: Sources and, on average, terms in a block.
GROUPS_EACH, TERMS_EACH = 32, 8192
#: A task passes its counts on once it holds this many.
MOST_COUNTS = 500_000
SCALE = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term, and documents with it.  A null term stands for the source itself.

    Terms are runs of letters and of characters outside ASCII, with A to Z in lower case.
    """
    def count(batches):
        letters = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
        found = defaultdict(lambda: (Counter(), Counter()))

        def rows():
            for (lang, source), (n, docs) in found.items():
                terms = list(n)
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * (len(terms) + 1), "source": [source] * (len(terms) + 1), "term": pa.array([None, *terms], pa.binary()).cast(pa.string()),
                    "n": pa.array([0, *n.values()], pa.int64()), "docs": pa.array([0, *map(docs.__getitem__, terms)], pa.int64())})
            found.clear()

        for batch in batches:
            groups, at = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())), 0
            for texts in byte_texts(batch.column(2)):
                for group, text in zip(groups[at:], texts):
                    terms = text.translate(letters).split(b" ")
                    n, docs = found[group]
                    n.update(terms)
                    docs.update(set(terms))
                    for own in (n, docs):
                        del own[b""]
                at += len(texts)
                if sum(len(n) for n, _ in found.values()) > MOST_COUNTS:
                    yield from rows()
        yield from rows()

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return (texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(n: Column, total: Column, kept: Column) -> Column:
    """The smoothed share of a term in billionths, rounded down and at least 1.  Decimals keep large counts exact."""
    scaled = (n + F.lit(2)).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", scaled, F.greatest(total + 2 * kept, F.lit(1)).cast("decimal(19,0)"))


def pair_sums(rows, one: int, other: int):
    """``member, members, sums``: the distances of each source of block ``one`` to those of block ``other``, over one block of terms.

    ``rows`` has the columns ``block, member, term, p, terms``.  A row without a
    term gives a source's share of each term that it lacks.  ``terms`` is the
    number of all terms in one block of them and 0 in the others, so terms that
    none of these sources has are counted once, where their number is known.
    """
    block, member, p = (rows.column(c).to_numpy() for c in ("block", "member", "p"))
    bare = rows.column("term").is_null().to_numpy()
    names, column = np.unique(rows.column("term").fill_null(0).to_numpy()[~bare], return_inverse=True)

    def table(own: int):
        lacking, having = (block == own) & bare, (block == own)[~bare]
        order = np.argsort(member[lacking])
        members = member[lacking][order]
        shares = np.repeat(p[lacking][order][:, None], len(names) + 1, axis=1)  # the last column stands for the terms that none has
        shares[np.searchsorted(members, member[~bare][having]), column[having]] = p[~bare][having]
        return members, shares

    times = np.ones(len(names) + 1, np.int64)
    times[-1] = rows.column("terms").to_numpy().max() - len(names)
    (left, ours), (right, theirs) = table(one), table(other)
    for name, shares in zip(left, ours):
        yield name, right, ((shares - theirs) ** 2 // (shares + theirs) * times).sum(axis=1)


def compared_pairs(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """``lang, one, other, value`` for every two sources of a language, ``one`` the smaller number."""
    block = lambda number: F.call_function("div", number, F.lit(GROUPS_EACH)).cast("int")
    own = ["lang", block(F.col("number")).alias("block"), block(F.col("last")).alias("last_block"), F.col("number").alias("member")]
    slots = F.call_function("div", "kept", F.lit(TERMS_EACH)).cast("int") + 1
    lacking = sources.withColumn("slot", F.explode(F.sequence(F.lit(0), slots - 1))).select(
        *own, "slot", F.lit(None).cast("long").alias("term"), share(F.lit(0), F.col("total"), F.col("kept")).alias("p"),
        F.when(F.col("slot") == 0, F.col("kept")).otherwise(0).alias("terms"))
    term = F.xxhash64("term")
    having = shares.select(*own, F.pmod(term, slots).cast("int").alias("slot"), term.alias("term"), "p", F.lit(0).cast("long").alias("terms"))
    met = lacking.unionByName(having).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("last_block"))))
    cells = met.select("lang", "slot", F.least("block", "with").alias("left"), F.greatest("block", "with").alias("right"), "block", "member", "term", "p", "terms")

    def compare(key, rows):
        lang, _, left, right = (k.as_py() for k in key)
        found = [(np.full(len(others), name), others, sums) for name, others, sums in pair_sums(rows.combine_chunks(), left, right)]
        one, other, part = map(np.concatenate, zip(*found))
        once = one < other
        return pa.table({"lang": pa.array([lang] * once.sum(), pa.string()), "one": one[once], "other": other[once], "part": part[once]})

    parts = cells.groupBy("lang", "slot", "left", "right").applyInArrow(compare, "lang string, one long, other long, part long")
    return parts.groupBy("lang", "one", "other").agg(F.sum("part").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for the sources of ``docs`` (``text, lang, source``).

    - ``part`` is ``pair``: ``item`` is another source of the language and
      ``value`` their divergence, the largest first.
    - ``part`` is ``term``: ``item`` is one of the ``top`` terms that the source
      uses more than its language does, and ``value`` what it adds.

    Only terms in at least ``least_docs`` documents of a language count; without
    any, its sources differ by 0.  Null texts, languages and sources count as empty
    strings.  Ties go to the smaller item.  Repeated rows are documents of their
    own, and other columns play no part.
    """
    counts = stored(term_counts(docs), "term_counts")
    common = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= least_docs)
    kept = stored(counts.join(common.select("lang", "term", "lang_n"), ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "kept_terms")
    sizes = common.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_name = Window.partitionBy("lang").orderBy("source")
    sources = stored(
        counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .fillna(0, ["total", "kept", "lang_total"]).withColumn("number", F.row_number().over(by_name).cast("long") - 1)
        .withColumn("last", F.count("*").over(Window.partitionBy("lang")) - 1), "sources")
    shares = kept.join(sources, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("kept")))

    ends = [F.struct(F.col(a).alias("one"), F.col(b).alias("other")) for a, b in (("one", "other"), ("other", "one"))]
    both = compared_pairs(sources, shares).select("lang", F.inline(F.array(*ends)), "value")
    named = lambda number, name: sources.select("lang", F.col("number").alias(number), F.col("source").alias(name))
    differing = both.join(named("one", "source"), ["lang", "one"]).join(named("other", "item"), ["lang", "other"]).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    p, q = F.col("p"), share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    typical = shares.withColumn("q", q).where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                              F.call_function("div", (p - F.col("q")) * (p - F.col("q")), p + F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return differing.select("*", rank).unionByName(typical.select("*", rank).where(F.col("rank") <= top))


def source_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of all documents differ, and the terms that mark each."""
    return source_divergence(load(spark, root, "documents"))
