"""Quality of documents by counted rules and by how their text is distributed.

The rules count words, repeated lines and repeated five-word windows.  The
distribution check compares two histograms of a document with those of its
language: character classes, and the language's most common short words.  Both
distances are Jensen-Shannon distances, between 0 (alike) and 1.  A text that
should hold common words of its language but has next to none is gibberish or in
another language.  Texts too short for a histogram are left to the rules.

Everything runs inside Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrow.llm.common import let, stored, words_of
from windrow.tables import load

WINDOW_WORDS = 5
SYMBOLS = r"[#*$%&|<>]"
#: Character classes beside lower-case letters, and what counts them.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "stop": r"[.,;:!?'\"()-]", "symbol": SYMBOLS}
COMMON_WORDS, COMMON_LENGTH = 24, 4
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
#: Documents under this many words have no usable histogram; languages under so many are compared with all documents.
GUARD_WORDS, GUARD_LANGUAGE_WORDS = 40, 5000
MOST_CLASS_DISTANCE, MOST_WORD_DISTANCE = 0.30, 0.45
#: Texts that should hold so many common words need this share of them.  Fewer can be missing by chance, or where words aren't spaced.
GUARD_COMMON, LEAST_COMMON_SHARE = 8, 0.1


def repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that the text holds at least twice.

    Windows are compared by hash.  If all differ the count is 0; otherwise each
    hash is joined with its position in one integer, so that sorting puts equal
    windows side by side.
    """
    size = F.size(words) - (WINDOW_WORDS - 1)

    def covered(windows: Column) -> Column:
        bits = F.length(F.bin(F.size(windows))).cast("int")
        placed = F.sort_array(F.transform(windows, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long"))))
        head = lambda x: F.call_function("shiftright", x, bits)
        twice = lambda all_: F.filter(all_, lambda x, i: F.coalesce(head(x) == head(F.get(all_, i - 1)), F.lit(False))
                                      | F.coalesce(head(x) == head(F.get(all_, i + 1)), F.lit(False)))
        place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
        spans = lambda at: F.aggregate(F.transform(at, lambda p, i: F.least(F.lit(WINDOW_WORDS).cast("long"), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW_WORDS).cast("long")))),
                                       F.lit(0).cast("long"), lambda a, b: a + b)
        return let(placed, lambda all_: let(F.sort_array(F.transform(twice(all_), place)), spans))

    def counted(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS),
                              lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)]))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)))

    return F.when(size > 1, let(F.transform(words, lambda w: F.xxhash64(w)), counted)).otherwise(F.lit(0).cast("long"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def class_counts(text: Column, word_chars: Column) -> Column:
    """Characters of a text's words in each class; the last entry holds all other letters."""
    counts = [F.regexp_count(text, F.lit(pattern)).cast("long") for pattern in CLASSES.values()]
    return let(F.array(*counts), lambda c: F.concat(c, F.array(F.greatest(word_chars - reduce(lambda a, b: a + b, [F.get(c, F.lit(k)) for k in range(len(counts))]), F.lit(0).cast("long")))))


def short_words(words: Column) -> Column:
    """The words that can be function words: a few letters, lower-cased."""
    return F.filter(words, lambda w: F.length(w) <= COMMON_LENGTH)


def js_distance(seen: Column, shares: Column) -> Column:
    """Jensen-Shannon distance between counts and a reference's shares, 0 if either is empty."""
    total = F.aggregate(seen, F.lit(0.0), lambda a, b: a + b)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    pairs = lambda n: F.zip_with(seen, shares, lambda s, q: let(s / n, lambda p: part(p, (p + q) / 2) + part(q, (p + q) / 2)))
    return let(total, lambda n: F.when(n > 0, F.sqrt(F.greatest(F.aggregate(pairs(n), F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))).otherwise(0.0))


def features(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``found``: the word array and all counts of the rules."""
    text = F.coalesce(F.col("text"), F.lit(""))
    worded = docs.withColumn("found", F.struct(text.alias("text"), words_of(F.col("text")).alias("words")))
    words = F.col("found.words")
    chars = F.length(F.array_join(words, ""))
    return worded.withColumn("found", F.struct(words.alias("words"), F.size(words).cast("long").alias("n_words"), chars.cast("long").alias("word_chars"),
                                               class_counts(F.col("found.text"), chars.cast("long")).alias("classes"), F.col("found.text").alias("text")))


def language_references(docs: DataFrame, common_words: int = COMMON_WORDS) -> DataFrame:
    """Per language, and for all documents under a null ``lang``: common words, their shares and the classes' shares.

    Counts cover all documents.  The last word share is that of all other words.
    """
    found = features(docs.select("lang", "text"))
    marks = [f"\n{k}" for k in range(len(CLASSES) + 2)]  # no word holds a line end, so these can't clash with words
    sums = F.concat(F.col("found.classes"), F.array(F.col("found.n_words")))
    entries = F.concat(F.transform(short_words(F.col("found.words")), lambda w: F.struct(F.lower(w).alias("word"), F.lit(1).cast("long").alias("n"))),
                       F.transform(sums, lambda n, k: F.struct(F.get(F.array(*map(F.lit, marks)), k).alias("word"), n.alias("n"))))
    counts = stored(found.select("lang", F.inline(entries)).groupBy("lang", "word").agg(F.sum("n").alias("n")), "word_counts")
    both = counts.where("lang is not null").unionByName(counts.groupBy("word").agg(F.sum("n").alias("n")).withColumn("lang", F.lit(None).cast("string")))
    is_mark = F.col("word").startswith("\n")
    top = (both.where(~is_mark).withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
           .where(F.col("place") <= common_words).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("top")))
    marked = both.where(is_mark).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("marks"))
    joined = marked.join(top.withColumnRenamed("lang", "top_lang"), F.col("lang").eqNullSafe(F.col("top_lang")), "left")
    n_words = F.get("marks", F.lit(len(marks) - 1))["n"]
    numbers = F.transform(F.slice("marks", 1, len(marks) - 1), lambda m: m["n"].cast("double"))
    of_words = F.transform(F.coalesce("top", F.expr("array()")), lambda t: t["n"] / n_words)
    return joined.select(
        "lang", n_words.alias("language_words"), F.coalesce(F.col("top.word"), F.expr("array()").cast("array<string>")).alias("common"),
        F.concat(of_words, F.array(F.greatest(1 - F.aggregate(of_words, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))).alias("word_shares"),
        let(F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b), lambda n: F.transform(numbers, lambda x: F.when(n > 0, x / n).otherwise(0.0))).alias("class_shares"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of each document, and ``row``, its own columns.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, class_distance, word_distance, kept, row``.
    A null or empty text has no words and fails.  A document whose language is
    null or rare is compared with all documents, and may lack common words.  An
    empty table gives an empty result.
    """
    references = stored(language_references(docs), "language_references")
    none_common = js_distance(F.transform("word_shares", lambda _, k: (k == F.size("common")).cast("double")), F.col("word_shares"))
    own = references.where(F.col("lang").isNotNull() & (F.col("language_words") >= GUARD_LANGUAGE_WORDS)).select(
        F.col("lang").alias("of_lang"), F.struct("common", "word_shares", "class_shares", none_common.alias("none_common")).alias("own"))
    pooled = references.where("lang is null").select("common", "word_shares", "class_shares").first()
    if pooled is None:
        fallback = F.lit(None).cast(own.schema["own"].dataType)
    else:
        fallback = F.struct(F.array(*map(F.lit, pooled["common"])).cast("array<string>").alias("common"),
                            F.array(*map(F.lit, pooled["word_shares"])).alias("word_shares"), F.array(*map(F.lit, pooled["class_shares"])).alias("class_shares"),
                            F.lit(None).cast("double").alias("none_common"))
    rows = docs.select("doc_id", "lang", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    found = features(rows.join(own, F.col("lang") == F.col("of_lang"), "left").withColumn("language", F.coalesce("own", fallback)))
    words, reference = F.col("found.words"), F.col("language")
    hits = let(F.transform(short_words(words), lambda w: F.lower(w)),
               lambda short: F.transform(reference["common"], lambda c: F.size(short) - F.size(F.array_remove(short, c))))
    bins = let(hits, lambda h: F.concat(F.transform(h, lambda n: n.cast("double")),
                                        F.array(F.col("found.n_words") - F.aggregate(h, F.lit(0), lambda a, b: a + b).cast("double"))))
    counted = found.select(
        "doc_id", "row", F.col("found.n_words").alias("n_words"), F.col("found.word_chars").alias("word_chars"),
        F.get("found.classes", F.lit(len(CLASSES) - 1)).alias("n_symbols"), repeated_lines(F.col("found.text")).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        js_distance(F.transform("found.classes", lambda n: n.cast("double")), reference["class_shares"]).alias("class_distance"),
        let(bins, lambda b: F.struct(js_distance(b, reference["word_shares"]).alias("distance"), (F.col("found.n_words") - F.element_at(b, -1)).alias("n"))).alias("common"),
        (F.col("found.n_words") * (1 - F.element_at(reference["word_shares"], -1))).alias("usual_common"), reference["none_common"].alias("none_common"))
    counted = counted.withColumn("word_distance", F.col("common.distance"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    foreign = (F.col("none_common").isNotNull() & (F.col("usual_common") >= GUARD_COMMON)
               & ((F.col("word_distance") >= F.col("none_common")) | (F.col("common.n") < LEAST_COMMON_SHARE * F.col("usual_common"))))
    alike = ((F.col("n_words") < GUARD_WORDS) | F.col("class_distance").isNull() | F.col("word_distance").isNull()
             | ((F.col("class_distance") <= MOST_CLASS_DISTANCE) & (F.col("word_distance") <= MOST_WORD_DISTANCE) & ~foreign))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                          "class_distance", "word_distance", (~failed & alike).alias("kept"), "row")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of ``docs``."""
    return judge_quality(docs).where("kept").select("row.*")


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(load(spark, root, "documents")).drop("row")
