"""Language of a text by prediction with partial matching over bytes.

For each language a tree of byte contexts holds how often each symbol followed
the last three, two, one or no symbols in training texts.  A symbol unseen in a
context costs that context's escape and is then looked for in the next shorter
one, leaving out the symbols already ruled out.  Once training ends the counts
are frozen, so every (context, symbol) pair has a fixed cost in bits; these are
laid out in a table.  A text's language is the one that codes it in the fewest
bits.

Letters fold to lower case, all other ASCII bytes to one symbol, and the bytes
of other letters to a few classes, which keeps the table at 10 MB a language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.common import byte_texts, hash_fraction, held_out
from windrow.tables import load

ORDER, HIGH_CLASSES = 3, 13
SYMBOLS = 27 + HIGH_CLASSES
UNKNOWN = "und"
#: Training takes about this many documents of each language.
DOCS_PER_LANGUAGE = 1500
CHUNK = 1 << 20


def fold_table():
    """The symbol of each byte: 0 for ASCII non-letters, 1 to 26 for letters, then classes of other bytes."""
    import numpy as np

    fold = np.zeros(256, np.int32)
    fold[65:91] = fold[97:123] = np.arange(1, 27)
    fold[128:] = 27 + np.arange(128) % HIGH_CLASSES
    return fold


def grams(text: bytes, fold):
    """Codes of each symbol with the ``ORDER`` symbols before it, a bounded stretch at a time."""
    import numpy as np

    for at in range(0, len(text), CHUNK):
        lead = min(at, ORDER)
        symbols = np.concatenate([np.zeros(ORDER - lead, np.int32), fold[np.frombuffer(text, np.uint8, min(len(text) - at, CHUNK) + lead, at - lead)]])
        codes = symbols[:-ORDER]
        for k in range(1, ORDER + 1):
            codes = codes * SYMBOLS + symbols[k:len(symbols) - ORDER + k]
        yield codes


def gram_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each gram per language, counted per task before the shuffle."""
    def count(batches):
        import numpy as np
        import pyarrow as pa

        fold, totals = fold_table(), {}
        for batch in batches:
            langs, at = batch.column(0).to_pylist(), 0
            for texts in byte_texts(batch.column(1)):
                for text in texts:
                    own = totals.setdefault(langs[at], np.zeros(SYMBOLS ** (ORDER + 1), np.int32))
                    for codes in grams(text, fold):
                        np.add.at(own, codes, 1)
                    at += 1
        for lang, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(own[seen], pa.int64())],
                                             ["lang", "gram", "n"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def code_lengths(counts):
    """Cost in bits of every (context, symbol) pair, from the counts of the longest contexts."""
    import numpy as np

    by_order = [counts.reshape(-1, SYMBOLS).astype(np.float64)]
    for _ in range(ORDER):
        by_order.append(by_order[-1].reshape(SYMBOLS, -1, SYMBOLS).sum(axis=0))
    chance = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for seen in by_order[::-1]:
        shorter = np.broadcast_to(chance, (len(seen) // len(chance), *chance.shape)).reshape(seen.shape)
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        escape = np.where(kinds < SYMBOLS, kinds, 0)
        open_share = np.where(seen > 0, 0, shorter).sum(axis=1, keepdims=True)
        chance = np.where(total == 0, shorter,
                          np.where(seen > 0, seen, escape * shorter / np.maximum(open_share, 1e-12)) / np.maximum(total + escape, 1))
    return -np.log2(np.maximum(chance, 1e-12)).ravel().astype(np.float32)


def train_languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE):
    """``(languages, costs)`` learned from ``lang`` and ``text``; costs has a column per language.

    About ``docs_per_language`` whole documents of each language are drawn by
    hash.  Every task gets the number of documents per language, so no text is
    shuffled, and only summed counts reach the driver.
    """
    import numpy as np

    labelled = docs.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().select(F.col("lang").alias("of_lang"), "count")
    drawn = labelled.join(F.broadcast(sizes), F.col("lang") == F.col("of_lang")).where(hash_fraction("doc_id") * F.col("count") < docs_per_language)
    found = gram_counts(drawn).toArrow()
    names = np.array(found.column("lang").to_pylist(), dtype=object)
    codes, n = found.column("gram").to_numpy(), found.column("n").to_numpy()
    languages = sorted(set(names))
    costs = np.zeros((SYMBOLS ** (ORDER + 1), len(languages)), np.float32)
    for k, lang in enumerate(languages):
        own = names == lang
        counts = np.zeros(len(costs), np.int64)
        counts[codes[own]] = n[own]
        costs[:, k] = code_lengths(counts)
    return languages, costs


def predict_language(docs: DataFrame, model) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its whole text alone.

    ``score`` is the language's probability if each is as likely beforehand.
    Null texts and texts without a letter, and all texts if no language was
    learned, get ``und`` and 0.  Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        import numpy as np
        import pyarrow as pa

        (languages, costs), fold = shared.value, fold_table()

        def best(text: bytes | None) -> tuple[str, float]:
            if not text or not languages:
                return UNKNOWN, 0.0
            if not any(map(str.isalpha, text[:64].decode("utf-8", "ignore"))) and not any(map(str.isalpha, text.decode("utf-8", "ignore"))):
                return UNKNOWN, 0.0
            bits = np.zeros(len(languages))
            for codes in grams(text, fold):
                bits += costs.take(codes, axis=0).sum(axis=0, dtype=np.float64)
            first = int(np.argmin(bits))
            return languages[first], float(1 / np.exp2(np.maximum(bits[first] - bits, -1000)).sum())

        for batch in batches:
            found = [best(text) for texts in byte_texts(batch.column(1)) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the documents."""
    docs = load(spark, root, "documents")
    model = train_languages(docs.where(~held_out("doc_id")))
    return predict_language(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
