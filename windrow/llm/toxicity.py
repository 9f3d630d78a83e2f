"""Toxic documents by a convolutional text classifier, trained side by side in Spark's tasks.

A word's embedding is the sum of two hashed ones, for the word and for its stem
(the first letters), so that unseen forms of a known word count.  Filters over one, two and three words slide
along the text, the strongest response of each filter is kept (max pooling),
and a logistic layer turns these into a score.  Training starts from how much
more often a word occurs in toxic texts than in others, so that the pooling
looks at telling words from the first step.

Training takes every labelled document.  In each round all tasks train on their own
documents from the same weights, and Spark averages what they changed.

After training, an embedding's response to each filter position is a table, and
scoring a text is looking up, adding and taking maxima, over all of its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.common import byte_texts, held_out, per_process, perhaps_among, stored
from windrow.tables import load

BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 15, 8, 8, (1, 2, 3)
#: Rounds of training; documents in a step; steps that few documents are repeated for.
ROUNDS, BATCH, LEAST_STEPS = 3, 64, 400
RATE = 0.03
DECISION = 0.3
EDGES, STEM = ".,;:!?\"'()[]{}<>*#%&$|-_", 4
CHUNK = 1 << 18


class WordBuckets(dict):
    """Maps a word (UTF-8 bytes) to the embedding rows of the word and its stem, in one integer; row 0 is padding."""

    def __missing__(self, word: bytes) -> int:
        if word.isascii():
            plain = word.lower().strip(EDGES.encode())
            stem = plain[:STEM]
        else:
            letters = word.decode("utf-8", "replace").lower().strip(EDGES)
            plain, stem = letters.encode(), letters[:STEM].encode()
        if len(self) >= 500_000:
            self.clear()
        self[word] = both = zlib.crc32(plain) % (BUCKETS - 1) + 1 | (zlib.crc32(stem + b"*") % (BUCKETS - 1) + 1) << 32
        return both

    def rows(self, text: bytes | None):
        """Two embedding rows for each word of a text."""
        import numpy as np

        words = (text or b"").split()
        return np.fromiter(map(self.__getitem__, words), "<i8", len(words)).view("<i4").reshape(-1, 2)


def padded(rows):
    import numpy as np

    return np.concatenate([rows, np.zeros((max(WIDTHS), 2), np.int32)])


def word_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, words, lang``: each document's words as embedding rows (little-endian unsigned 16-bit integers)."""
    def convert(batches):
        import pyarrow as pa

        buckets = per_process("word buckets", WordBuckets)
        for batch in batches:
            rows = [buckets.rows(text).astype("<u2").tobytes() for texts in byte_texts(batch.column(1)) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary()), batch.column(2)], ["doc_id", "words", "lang"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string")).mapInArrow(convert, "doc_id long, words binary, lang string")


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``words, toxic, lang, fold`` of every labelled document; a quarter of them has ``fold`` 0."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    known = stored(known.where("toxic in (0, 1)"), "labels")
    node = F.xxhash64(F.col("doc_id").cast("long"))
    labelled = perhaps_among(docs.withColumn("node", node), known.select(node.alias("node")))
    place = F.xxhash64("doc_id", F.lit(5))
    return word_rows(labelled).join(known, "doc_id").sortWithinPartitions(place, "words").select("words", "toxic", "lang", F.pmod(place, F.lit(4)).cast("int").alias("fold"))


def word_pairs(column) -> list:
    import numpy as np

    return [np.frombuffer(words, "<u2").reshape(-1, 2).astype(np.int32) for words in column.to_pylist()]


class Classifier:
    """Embeddings, filters and logistic layer."""

    def __init__(self, seed: int = 0):
        import numpy as np

        rng = np.random.default_rng(seed)
        self.embed = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS))
        self.embed[0] = 0
        self.filters = [rng.normal(0, 0.2, (width, DIMENSIONS, FILTERS)) for width in WIDTHS]
        for kernel in self.filters:
            kernel[:, 0, :FILTERS // 2] = 1.0 / len(kernel)
        self.out, self.bias = np.full(len(WIDTHS) * FILTERS, 0.1), 0.0
        self.thresholds: dict[str, float] = {}

    def start_from_odds(self, seen, sizes) -> None:
        """First embedding dimension: log odds of a word's documents being toxic, shrunk for rare words.

        ``seen`` has the documents of either class that hold a word, ``sizes`` all of them.
        """
        import numpy as np

        common = seen.sum(axis=0)
        share = (seen + 2 * sizes / sizes.sum()) / sizes
        prior = np.log(share[1] / share[0])
        self.embed[:, 0] = np.where(common > 0, prior * common / (common + 5), 0)
        self.embed[0] = 0

    def numbers(self):
        """All weights in one row."""
        import numpy as np

        return np.concatenate([self.embed.ravel(), *[kernel.ravel() for kernel in self.filters], self.out, [self.bias]])

    def set_numbers(self, numbers) -> None:
        at = 0
        for part in (self.embed, *self.filters, self.out):
            part[:] = numbers[at:at + part.size].reshape(part.shape)
            at += part.size
        self.bias = float(numbers[at])

    def step(self, docs: list, toxic, weight, rate: float, memory: dict) -> None:
        """One gradient step on a few documents."""
        import numpy as np

        pooled, places = [], [[] for _ in self.filters]
        for rows in docs:
            cells = padded(rows)
            x = self.embed.take(cells[:, 0], axis=0)
            x += self.embed.take(cells[:, 1], axis=0)
            own = []
            for kernel, hits in zip(self.filters, places):
                n = len(x) - len(kernel) + 1
                z = sum(x[k:k + n] @ kernel[k] for k in range(len(kernel)))
                at = z.argmax(axis=0)
                own.append(z[at, np.arange(FILTERS)])
                hits.append(cells[at + np.arange(len(kernel))[:, None]])
            pooled.append(np.concatenate(own))
        pooled = np.array(pooled)
        active = np.maximum(pooled, 0)
        error = (1 / (1 + np.exp(-(active @ self.out + self.bias))) - toxic) * weight / len(docs)
        back = error[:, None] * self.out * (pooled > 0)
        grads = {"out": active.T @ error + 1e-4 * self.out}
        self.bias -= rate * error.sum()
        moves = np.zeros_like(self.embed) if "embed" not in memory else memory["move"]
        moves[:] = 0
        for w, kernel in enumerate(self.filters):
            hits = np.array(places[w])  # document, position in the filter, filter, word or stem
            g = back[:, None, w * FILTERS:(w + 1) * FILTERS, None]
            grads[w] = (self.embed[hits].sum(axis=3) * g).sum(axis=0).swapaxes(1, 2) + 1e-4 * kernel
            np.add.at(moves, hits, (g * kernel.swapaxes(1, 2))[:, :, :, None])
        moves[0] = 0
        grads["embed"], memory["move"] = moves, moves
        for name, grad in grads.items():
            value = self.out if name == "out" else self.embed if name == "embed" else self.filters[name]
            past = memory.setdefault(name, np.full_like(value, 1e-6))
            past += grad * grad
            value -= rate * grad / np.sqrt(past)

    def weights(self) -> tuple:
        """What scoring needs: each embedding's response at every filter position, and the logistic layer."""
        import numpy as np

        return [[(self.embed @ kernel[k]).astype(np.float32) for k in range(len(kernel))] for kernel in self.filters], self.out, self.bias


def logit(rows, weights: tuple) -> float:
    """The logistic layer's input for a whole text, given as embedding rows."""
    import numpy as np

    tables, out, bias = weights
    best = np.full(len(out), -np.inf)
    cells = padded(rows)
    for at in range(0, len(rows) + 1, CHUNK):
        part = cells[at:at + CHUNK + max(WIDTHS)]
        for w, table in enumerate(tables):
            n = len(part) - len(table) + 1
            z = table[0].take(part[:n, 0], axis=0)
            z += table[0].take(part[:n, 1], axis=0)
            for k in range(1, len(table)):
                z += table[k].take(part[k:k + n, 0], axis=0)
                z += table[k].take(part[k:k + n, 1], axis=0)
            own = best[w * FILTERS:(w + 1) * FILTERS]
            np.maximum(own, np.ascontiguousarray(z.T).max(axis=1), out=own)  # long rows: NumPy is slow at narrow ones
    return float(np.maximum(best, 0) @ out + bias)


def best_cut(logits, toxic, clean) -> float:
    """The logit that parts the classes with the best F1, midway between its neighbours; the classes are counts at each logit."""
    import numpy as np

    order = np.argsort(-logits, kind="stable")
    hits, passed = np.cumsum(toxic[order]), np.cumsum((toxic + clean)[order])
    k = int(np.argmax(2 * hits / (passed + max(toxic.sum(), 1))))
    below = logits[order[k + 1]] if k + 1 < len(order) else logits[order[k]] - 2
    return float((logits[order[k]] + below) / 2)


def word_odds(rows: DataFrame):
    """How many documents of either class hold each embedding row."""
    import numpy as np

    def count(batches):
        import pyarrow as pa

        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for words, toxic in zip(word_pairs(batch.column(0)), batch.column(1).to_pylist()):
                seen[toxic, np.unique(words)] += 1
        cells = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(seen.ravel()[cells])], ["cell", "n"])

    found = rows.select("words", "toxic").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(2 * BUCKETS)
    seen[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return seen.reshape(2, BUCKETS)


def train_round(rows: DataFrame, model: Classifier, past, class_weights, passes: int, turn: int):
    """Train every task's documents from the same weights and take over the mean of each weight's changes.

    ``past`` has the sums of squared slopes that set each weight's pace; the new ones are returned.
    """
    import numpy as np

    shared = rows.sparkSession.sparkContext.broadcast((model.numbers(), past))

    def train(batches):
        import pyarrow as pa

        start, past = shared.value
        own, paces, rng = Classifier(), Classifier(), np.random.default_rng(turn)
        own.set_numbers(start)
        paces.set_numbers(past)
        memory = {"embed": paces.embed, "out": paces.out, "move": np.zeros_like(own.embed), **dict(enumerate(paces.filters))}
        for batch in batches:
            docs, toxic = word_pairs(batch.column(0)), batch.column(1).to_numpy().astype(float)
            weight = np.where(toxic == 1, class_weights[1], class_weights[0])
            for _ in range(passes):
                order = rng.permutation(len(docs))
                for at in range(0, len(order), BATCH):
                    part = order[at:at + BATCH]
                    own.step([docs[i] for i in part], toxic[part], weight[part], RATE, memory)
        change, pace = own.numbers() - start, paces.numbers() - past
        cells = np.flatnonzero(change)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(change[cells]), pa.array(pace[cells])], ["cell", "change", "pace"])

    moved = rows.select("words", "toxic").mapInArrow(train, "cell long, change double, pace double")
    mean = moved.groupBy("cell").agg(F.avg("change").alias("change"), F.avg("pace").alias("pace")).toArrow()
    numbers, past, cells = model.numbers(), past.copy(), mean.column("cell").to_numpy()
    numbers[cells] += mean.column("change").to_numpy()
    past[cells] += mean.column("pace").to_numpy()
    model.set_numbers(numbers)
    return past


def logit_counts(rows: DataFrame, model: Classifier):
    """``lang, logit, toxic, clean``: documents of either class at each logit, to a hundredth."""
    shared = rows.sparkSession.sparkContext.broadcast(model.weights())

    def rate(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            logits = np.clip([logit(words, shared.value) for words in word_pairs(batch.column(0))], -50, 50)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(logits * 100).astype(np.int64)), batch.column(1), batch.column(2)], ["logit", "toxic", "lang"])

    rated = rows.select("words", "toxic", "lang").mapInArrow(rate, "logit long, toxic int, lang string")
    return rated.groupBy("lang", "logit").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toPandas().assign(logit=lambda t: t["logit"] / 100)


def train_classifier(rows: DataFrame, decision: float = DECISION) -> Classifier:
    """Fit on three quarters of the labelled documents and calibrate on the rest.

    The scores are shifted so that ``decision`` parts the classes best over all
    languages; ``thresholds`` holds the best cut of each language with at least
    20 calibration documents of either class.  With one class or no rows, all
    scores are below ``decision``.
    """
    import numpy as np

    rows, model = stored(rows, "labelled_words"), Classifier()
    sizes = np.zeros((2, 2))  # calibration or not, by class
    for found in rows.groupBy((F.col("fold") > 0).cast("int").alias("learn"), "toxic").count().collect():
        sizes[found["learn"], found["toxic"]] = found["count"]
    ask = np.log(decision / (1 - decision))
    if not sizes.sum(axis=0).all():
        model.out[:], model.bias = 0, ask - 3
        return model
    learn = check = rows
    if sizes.all():
        learn, check, sizes = rows.where("fold > 0"), rows.where("fold = 0"), sizes[1]
    else:
        sizes = sizes.sum(axis=0)
    passes = int(-(-LEAST_STEPS * BATCH // (ROUNDS * sizes.sum())))
    if passes > 1:  # few documents
        learn = learn.coalesce(1)
    model.start_from_odds(word_odds(learn), sizes[:, None])
    past = np.full(len(model.numbers()), 1e-6)
    for turn in range(ROUNDS):
        past = train_round(learn, model, past, sizes.sum() / sizes / 2, passes, turn)
    counts = logit_counts(check, model)
    total = counts.groupby("logit", as_index=False)[["toxic", "clean"]].sum()
    cut = lambda table: best_cut(*(table[c].to_numpy() for c in ("logit", "toxic", "clean")))
    shift = ask - cut(total)
    model.bias += shift
    for lang, own in counts.dropna(subset=["lang"]).groupby("lang"):
        if min(own["toxic"].sum(), own["clean"].sum()) >= 20:
            model.thresholds[lang] = float(1 / (1 + np.exp(-(cut(own) + shift))))
    return model


def score_toxicity(docs: DataFrame, model: Classifier, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, score`` and the ``keep`` columns for every row, scored from its whole text alone; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model.weights())

    def score(batches):
        import numpy as np
        import pyarrow as pa

        weights, buckets = shared.value, per_process("word buckets", WordBuckets)
        for batch in batches:
            logits = np.array([logit(buckets.rows(text), weights) for texts in byte_texts(batch.column(1)) for text in texts])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(logits, -50, 50))), pa.float64()), *batch.columns[2:]], ["doc_id", "score", *keep])

    given = docs.select(F.col("doc_id").cast("long"), "text", *keep)
    return given.mapInArrow(score, given.withColumnRenamed("text", "score").withColumn("score", F.lit(0.0)).schema)


def judge_toxicity(docs: DataFrame, model: Classifier, decision: float = DECISION) -> DataFrame:
    """``doc_id, lang, score, threshold, toxic`` for every row: its score against the threshold of its language.

    Languages without a threshold of their own, and null ones, have ``decision``.
    """
    own = F.create_map(*[F.lit(x) for pair in model.thresholds.items() for x in pair])[F.col("lang")] if model.thresholds else F.lit(None)
    scored = score_toxicity(docs, model, ["lang"]).withColumn("threshold", F.coalesce(own, F.lit(decision)))
    return scored.select("doc_id", "lang", "score", "threshold", (F.col("score") >= F.col("threshold")).alias("toxic"))


def document_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from the labels of three quarters of the documents."""
    docs = load(spark, root, "documents")
    model = train_classifier(training_rows(docs, load(spark, root, "labels").where(~held_out("doc_id"))))
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                              (F.col("score") >= DECISION).cast("int").alias("predicted"))
