"""Lines that repeat across a corpus, exactly or within a few edits.

A line within ``edits`` edits of another shares one of edits + 1 segments with
it.  Lines are therefore joined on hashed segments: each line looks for the
segments that a line of its own or a slightly smaller length would have, at the
few places where they can have moved to.  Pairs are checked inside the join by an
edit distance that follows a band around the diagonal.  In short lines a few edits
make another phrase, so these are grouped only if they are equal.

Everything runs inside Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.common import let, perhaps_among, stored, words_of
from windrow.llm.linking import linked_groups
from windrow.tables import load

EDITS = 2
#: Lines with two common segments that are compared with each other without looking at where they differ from one of them.
MOST_MET = 32
#: Shorter lines are compared as a whole.
LEAST_CHARS = 24
#: Single words repeat by nature, as list items do.  Scripts without spaces need more letters than a word has.
SEVERAL_WORDS = (r"[\p{L}\p{N}].*\s.*[\p{L}\p{N}]|(?:[\p{IsHan}\p{IsHiragana}].*?){5}"
                 r"|(?:[\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}].*?){12}")
LETTERS = "abcdefghijklmnopqrstuvwxyzETAOINSéèäöüñ0123456789"


def segment_keys(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """``key, node`` of ``lines`` (``line, length, node``): hashed pieces where lines of nearly its length would have their segments.

    The places are rows before they are looked up, since one expression for all
    of them grows past what Java compiles.
    """
    places = [F.struct(F.lit(shorter).alias("shorter"), F.lit(k).alias("k"), F.lit(moved).alias("moved"))
              for shorter in range(edits + 1) for k in range(edits + 1)
              for moved in range(max(-k, shorter - (edits - k)), min(k, shorter + edits - k) + 1)]
    tried = lines.select("line", "node", "length", F.inline(F.array(*places))).withColumn("size", F.col("length") - F.col("shorter"))
    return tried.select(F.xxhash64("size", "k", segment(edits + 1, F.col("k"), F.col("moved"))).alias("key"), "node")


def segment(parts: int, k: Column, moved: Column) -> Column:
    """Where a line of ``size`` letters in ``parts`` pieces has its piece ``k``, the part of ``line`` that lies ``moved`` letters further on."""
    base, long_from = F.call_function("div", "size", F.lit(parts)).cast("int"), parts - F.col("size") % parts
    start = base * k + F.greatest(k - long_from, F.lit(0)) + moved
    return F.substring("line", start + 1, base + (long_from <= k).cast("int"))


def segment_pair_keys(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """``node, key`` of ``lines`` as in ``segment_keys``, but for two segments at once.

    Of ``edits + 2`` segments two stay whole.  Lines that only begin alike rarely
    share two, so these keys serve where one segment is common to many lines.
    Letters before, between and after the two can only move them by as many places
    as there are edits, and only forwards where nothing lies that could go.
    """
    parts = edits + 2
    moves = range(-edits, edits + 1)
    places = [F.struct(F.lit(shorter).alias("shorter"), F.lit(k).alias("k"), F.lit(moved).alias("moved"), F.lit(k2).alias("k2"), F.lit(moved2).alias("moved2"))
              for shorter in range(edits + 1) for k in range(parts) for k2 in range(k + 1, parts) for moved in moves for moved2 in moves
              if abs(moved) + abs(moved2 - moved) + abs(shorter - moved2) <= edits
              and (k > 0 or moved >= 0) and (k2 > k + 1 or moved2 >= moved) and (k2 < parts - 1 or shorter >= moved2)]
    tried = lines.select("line", "node", "length", F.inline(F.array(*places))).withColumn("size", F.col("length") - F.col("shorter"))
    both = [segment(parts, F.col("k"), F.col("moved")), segment(parts, F.col("k2"), F.col("moved2"))]
    return tried.select("node", F.xxhash64("size", "k", "k2", *both).alias("key")).distinct()


def common_start(a: Column, b: Column) -> Column:
    """How many letters two texts have in common before they first differ."""
    texts = F.struct(a.alias("a"), b.alias("b"), F.least(F.length(a), F.length(b)).alias("longest"))
    return let(texts, lambda x: F.aggregate(F.array(*[F.lit(1 << k) for k in range(20, -1, -1)]), F.lit(0), lambda n, more: F.when(
        (n + more <= x["longest"]) & (F.substring(x["a"], n + 1, more) == F.substring(x["b"], n + 1, more)), n + more).otherwise(n)))


def beside_model(rows: DataFrame) -> DataFrame:
    """Add how many letters ``line`` shares with the start (``before``) and the end (``after``) of ``model``, and what lies ``between``."""
    ends = rows.withColumn("before", common_start(F.col("line"), F.col("model"))).withColumn("after", common_start(F.reverse("line"), F.reverse("model")))
    return ends.withColumn("between", F.substring("line", F.col("before") + 1, F.greatest(F.length("line") - F.col("before") - F.col("after"), F.lit(0))))


def steps_to_model(rows: DataFrame) -> DataFrame:
    """``rows`` of ``beside_model`` after each edit that brings a line's first or last difference from its model nearer to the model."""
    part = lambda start, letters=None: F.substring("line", start, F.length("line") if letters is None else letters)
    first, last = F.col("before") + 1, F.length("line") - F.col("after")
    wanted_first, wanted_last = F.substring("model", first, F.lit(1)), F.substring("model", F.length("model") - F.col("after"), F.lit(1))
    edited = [F.concat(part(F.lit(1), first - 1), part(first + 1)), F.concat(part(F.lit(1), first - 1), wanted_first, part(first)),
              F.concat(part(F.lit(1), first - 1), wanted_first, part(first + 1)), F.concat(part(F.lit(1), last - 1), part(last + 1)),
              F.concat(part(F.lit(1), last), wanted_last, part(last + 1)), F.concat(part(F.lit(1), last - 1), wanted_last, part(last + 1))]
    return rows.select("node", "root", "model_node", "model", F.explode(F.array_distinct(F.array(*edited))).alias("line"))


def pairs_by_model(rows: DataFrame, edits: int = EDITS) -> DataFrame:
    """``node, other``: lines (``node, root, line``) that may be within ``edits`` edits, of those with one ``model`` (``model_node, model``).

    Where one of two lines leaves the model earlier than the other, they differ at
    that letter, and one of the edits between them puts the model's letter right
    there.  The same holds from the end.  So after a few such steps both lines are
    equal, or they leave and rejoin the model at the same letters and what lies
    between is within the edits that are left.  Thousands of copies of one line,
    each changed elsewhere, thus meet only those that are changed alike.
    """
    steps = [stored(beside_model(rows), "beside_model")]
    for _ in range(edits - 1):
        steps.append(stored(beside_model(steps_to_model(steps[-1])), "beside_model"))
    steps.append(steps_to_model(steps[-1]))

    def equal(taken: int, role: Column) -> DataFrame:
        return steps[taken].select("node", "root", F.xxhash64("model_node", role, "line").alias("key"))

    def changed_alike(taken: int, left: int, role: Column) -> DataFrame:
        place = F.struct("node", "root", F.xxhash64("model_node", role, "before", "after").alias("place"))
        keys = segment_keys(steps[taken].select(place.alias("node"), F.col("between").alias("line"), F.length("between").alias("length")), left)
        return keys.select("node.node", "node.root", F.xxhash64("node.place", "key").alias("key"))

    ones, others = [], []
    for more in range(edits + 1):
        for fewer in range(min(more, edits - more) + 1):
            left, role = edits - more - fewer, F.lit(f"{more} {fewer}")
            for side, taken in ((ones, more), (others, fewer)):
                side.append(changed_alike(taken, left, role) if left else equal(taken, role))
    ones, others = [reduce(DataFrame.unionAll, side).distinct() for side in (ones, others)]
    return ones.join(others.toDF("other", "other_root", "key"), "key").where("root <> other_root").select(
        F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct()


def pairs_in_crowd(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """``node, other``: lines (``node, root, line, length``) of different roots that may be within ``edits`` edits, for lines with a common segment.

    They meet if they share two segments.  Where many do, as changed copies of one
    line, the one that shares the most such keys, thus the least changed, serves
    as the model by which the others are compared.
    """
    keyed = stored(segment_pair_keys(lines, edits).join(lines.select("node", "root"), "node"), "segment_pairs")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    few = keyed.join(sizes.where(F.col("n") <= MOST_MET).select("key"), "key").select("node", "root", "key")
    met = few.join(few.toDF("other", "other_root", "key"), "key").where("node < other and root <> other_root").select("node", "other")
    many = stored(keyed.join(sizes.where(F.col("n") > MOST_MET).select("key"), "key").select("key", "node"), "crowded_pairs")
    shared = many.join(many.groupBy("node").agg(F.count("*").alias("keys")), "node")
    model = shared.groupBy("key").agg(F.max(F.struct("keys", "node"))["node"].alias("model_node"))
    models = stored(many.join(model, "key").select("node", "model_node").distinct(), "line_models")
    texts = lines.select("node", "root", "line")
    by_model = models.join(texts, "node").join(lines.select(F.col("node").alias("model_node"), F.col("line").alias("model")), "model_node")
    return met.unionAll(pairs_by_model(by_model, edits)).distinct()


def letter_parity(line: Column) -> Column:
    """One bit per letter: whether a line holds it an odd number of times.  An edit flips two of the bits at most."""
    odd = [(F.length(line) - F.length(F.replace(line, F.lit(letter), F.lit("")))) % 2 for letter in LETTERS]
    return reduce(lambda x, y: x + y, [F.shiftleft(bit.cast("long"), k) for k, bit in enumerate(odd)])


def document_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """``doc_id, doc, line_no, line, length, node`` of each line with several words or ``least_chars``; ``doc`` and ``node`` are hashes."""
    cut = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.split("text", "\n").alias("lines"))  # hashes a text once, not for each line
    lines = cut.select("doc_id", "doc", F.posexplode("lines").alias("line_no", "line"))
    return lines.where((F.length("line") >= least_chars) | F.col("line").rlike(SEVERAL_WORDS)).select("*", F.length("line").alias("length"), F.xxhash64("line").alias("node"))


def repeated_lines(docs: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc, line_no, source`` for every line that repeats a line before it; ``source`` is the document with the first one.

    Lines count in the order of ``doc_id`` and place.  Lines are one group if a
    chain of lines, each within ``edits`` edits of the next, joins them; the
    first line of a group stays.  Lines under ``least_chars`` are one group if
    they are equal, and single words among them always stay.
    """
    lines = document_lines(docs.select("doc_id", "text"), least_chars)
    places = stored(lines.select("doc_id", "doc", "line_no", "node"), "line_places")
    long = lines.where(F.col("length") >= least_chars)
    members = segment_keys(long, edits)

    def texts(nodes: DataFrame) -> DataFrame:
        # An inner join, since Spark moves a semi join ahead of the bit table.
        return perhaps_among(long, nodes).join(nodes, "node").groupBy("node").agg(F.first("line").alias("line")).select(
            "node", F.struct(F.length("line").alias("length"), letter_parity(F.col("line")).alias("odd_letters"), "line").alias("traits"))

    def within_edits(a: Column, b: Column) -> Column:
        flipped = F.bit_count(a["odd_letters"].bitwiseXOR(b["odd_letters"]))
        return (F.abs(a["length"] - b["length"]) <= edits) & (flipped <= 2 * edits) & (F.levenshtein(a["line"], b["line"], edits) >= 0)

    roots = linked_groups(members, texts, within_edits, finer=lambda nodes: pairs_in_crowd(nodes.select("node", "root", "traits.*"), edits))
    grouped = places.join(roots, "node", "left").withColumn("group", F.coalesce("root", "node"))
    place = F.struct("doc_id", "doc", "line_no")
    first = grouped.groupBy("group").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("group", "first")
    return grouped.join(first, "group").where(~F.struct("doc_id", "doc", "line_no").eqNullSafe(F.col("first"))).select("doc", "line_no", F.col("first.doc").alias("source"))


def shingles(text: Column, words_each: int) -> Column:
    """Hashes of a text's different runs of ``words_each`` words, in lower case."""
    hashes = F.transform(words_of(F.lower(text)), lambda word: F.xxhash64(word))
    return let(hashes, lambda own: F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(own) - words_each, F.lit(0))), lambda k: F.xxhash64(*[F.get(own, k + place) for place in range(words_each)]))))


def copies_with_changes(docs: DataFrame, repeats: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``doc, source`` of documents that share ``percent`` of their shingles with the one whose lines they repeat most.

    Only documents that repeat at least a tenth of their lines from it are
    compared, and none that would lose all of them.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("node"), "text")
    shared = repeats.where("doc <> source").groupBy("doc", "source").agg(F.count_distinct("line_no").alias("lines"))
    most = shared.groupBy("doc").agg(F.max_by("source", F.struct("lines", "source")).alias("source"), F.max("lines").alias("lines"))
    lengths = texts.select(F.col("node").alias("doc"), F.size(F.split("text", "\n")).alias("of")).distinct()
    pairs = stored(most.join(lengths, "doc").where("lines * 10 >= of and lines < of").select("doc", "source"), "line_sharers")

    def with_text(pairs: DataFrame, key: str) -> DataFrame:
        wanted = pairs.select(F.col(key).alias("node")).distinct()
        return pairs.join(perhaps_among(texts, wanted).dropDuplicates(["node"]).select(F.col("node").alias(key), F.col("text").alias(f"{key}_text")), key)

    sets = [shingles(F.col(c), words_each) for c in ("doc_text", "source_text")]
    alike = let(F.struct(*[own.alias(c) for own, c in zip(sets, "ab")]), lambda x: let(
        F.size(F.array_intersect(x["a"], x["b"])), lambda common: 100 * common >= percent * (F.size(x["a"]) + F.size(x["b"]) - common)))
    length = [F.length(c) for c in ("doc_text", "source_text")]
    return with_text(with_text(pairs, "doc"), "source").where((2 * F.least(*length) >= F.greatest(*length)) & alike).select("doc", "source")


def without_repeated_lines(docs: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS, leave_copies: bool = False) -> DataFrame:
    """``row`` (the document's columns), ``kept_text``, ``n_lines`` and ``n_removed`` for each document row.

    Null texts stay null and empty ones empty.  Rows that repeat a document
    with the same id and text count as that document and keep the same lines.

    A changed copy of a document would be left with its changed lines only, and
    nothing would tell that it is a copy.  With ``leave_copies`` it keeps the lines
    that it shares with that document, for a later search for near copies.
    """
    repeats = repeated_lines(docs, edits, least_chars)
    if leave_copies:
        repeats = stored(repeats, "repeated_lines")
        repeats = repeats.join(stored(copies_with_changes(docs, repeats), "changed_copies"), ["doc", "source"], "left_anti")
    drops = repeats.groupBy(F.col("doc").alias("of_doc")).agg(F.collect_set("line_no").alias("line_nos"))
    rows = docs.select("text", F.xxhash64("doc_id", "text").alias("doc"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    lines = F.split("text", "\n")
    kept = F.when(F.col("line_nos").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("line_nos", i)), "\n"))
    return rows.join(drops, F.col("doc") == F.col("of_doc"), "left").select(
        "row", kept.alias("kept_text"), F.coalesce(F.when(F.col("text").isNotNull(), F.size(lines)), F.lit(0)).alias("n_lines"), F.coalesce(F.size("line_nos"), F.lit(0)).alias("n_removed"))


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS, leave_copies: bool = False) -> DataFrame:
    """The documents without repeated lines, with the columns of ``docs``; those that lose all their text go."""
    found = without_repeated_lines(docs, edits, least_chars, leave_copies)
    left = found.where((F.col("n_removed") == 0) | (F.length(F.trim("kept_text")) > 0))
    return left.select(*[(F.col("kept_text") if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that repeat earlier ones."""
    found = without_repeated_lines(load(spark, root, "documents"))
    return found.select("row.doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text"))
