"""Documents with nearly equal sets of word shingles, joined by parity sketches.

Two sets that are similar enough differ in few shingles.  Each shingle flips one
bit of a long sketch, so two sketches differ in at most as many bits as the sets
do in shingles.  Cut into more blocks than there may be differences, similar
sketches agree in at least one whole block, and documents are joined on these.
How many blocks that takes depends on the sets' sizes, so it is fixed per band
of sizes; a set near the lower end of its band joins the band below as well.
Pairs found this way are compared by a short sketch of one length for all, which
turns most false ones down, and then on the full sets.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import reduce
from math import ceil, exp

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.common import byte_texts, per_process, perhaps_among, stored
from windrow.llm.linking import linked_groups
from windrow.tables import load

BAND_RATIO = 1.4
SKETCH_BITS = 512
SETS = "doc_id long, row_key long, n_shingles long, node long, sketch array<long>, keys array<long>"


class WordHashes(dict):
    """Maps a word (UTF-8 bytes) to a 64-bit hash."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def scrambled(values):
    """Spread 64-bit numbers evenly, one to one."""
    import numpy as np

    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes | None, words_each: int):
    """Sorted hashes of a text's distinct shingles; with fewer words, of the whole sequence."""
    import numpy as np

    words = (text or b"").lower().split()
    hashes = np.fromiter(map(per_process("word hashes", WordHashes).__getitem__, words), np.uint64, len(words))
    width = min(words_each, len(words))
    if not width:
        return hashes
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x100000001B3) + hashes[k:len(words) - width + 1 + k]
    return np.unique(scrambled(runs))


def band_ends() -> list[int]:
    """The largest set size of each band."""
    ends = [1]
    while ends[-1] < 1 << 40:
        ends.append(max(ends[-1] + 1, int(ends[-1] * BAND_RATIO)))
    return ends


BANDS = band_ends()


def band_plan(band: int, percent: int) -> tuple[int, int]:
    """Most differences of a similar pair whose smaller set is in the band, and the blocks that sketches are cut into.

    A few blocks more than needed make up for those that stay empty.
    """
    small = BANDS[band]
    most = (100 - percent) * (small + small * 100 // percent) // (100 + percent)
    least = BANDS[band - 1] + 1 if band else 1
    return most, most + 1 if not most else ceil((most + 1) / (1 - 1.5 * min(exp(-least / (most + 1)), 0.4)))


def block_keys(shingles, percent: int):
    """The join keys of a set: a hash of each sketch block, with its band and place.

    Blocks without a shingle say nothing and give no key.  Similar sets still
    share a key as long as one of them fills more blocks than may differ; a set
    that doesn't is dealt anew, under further hashes, until it does.
    """
    import numpy as np

    size, keys = len(shingles), []
    band = bisect_left(BANDS, size)
    for own in (band, band - 1):
        if own < 0 or own < band and size > BANDS[own] * 100 // percent:
            continue
        most, blocks = band_plan(own, percent)
        dealt, turn = shingles, 0
        while True:
            places = ((dealt >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
            bits = scrambled(dealt >> np.uint64(16))  # a number for each sketch bit; their XOR stands for the bits that are set
            mark = places[starts] + (np.uint64(own) << np.uint64(40)) + (np.uint64(turn) << np.uint64(52))
            keys.append(scrambled(np.bitwise_xor.reduceat(bits, starts) ^ scrambled(mark + np.uint64(1))))
            if len(starts) > min(most, size - 1):
                break
            turn += 1
            dealt = np.sort(scrambled(shingles + np.uint64(turn)))
    return np.concatenate(keys)


def short_sketch(shingles):
    """One bit per shingle flipped in ``SKETCH_BITS`` bits, as 64-bit integers."""
    import numpy as np

    flips = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view("<i8")


def may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """False only for sets whose sizes or sketches rule out a similarity of ``percent``."""
    flipped = reduce(lambda x, y: x + y, [F.bit_count(F.get(a["sketch"], F.lit(k)).bitwiseXOR(F.get(b["sketch"], F.lit(k)))) for k in range(SKETCH_BITS // 64)])
    return ((100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"]))
            & ((100 + percent) * flipped <= (100 - percent) * (a["n"] + b["n"])))


def row_key(docs: DataFrame) -> Column:
    """A hash of a document's id and text."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def shingle_sets(docs: DataFrame, words_each: int, percent: int | None) -> DataFrame:
    """Each document's set size and hash, and its join keys, or the set itself if ``percent`` is None."""
    def describe(batches):
        import numpy as np
        import pyarrow as pa
        import xxhash

        for batch in batches:
            ids, row_keys, at = batch.column(0), batch.column(1), 0
            for texts in byte_texts(batch.column(2)):
                sets = [shingle_set(text, words_each) for text in texts]
                lists = [s if percent is None or not len(s) else block_keys(s, percent) for s in sets]
                offsets = np.concatenate([[0], np.cumsum([len(own) for own in lists])]).astype(np.int32)
                nodes = [int.from_bytes(xxhash.xxh3_64_digest(s.tobytes()), "big", signed=True) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([ids.slice(at, len(texts)), row_keys.slice(at, len(texts)), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()),
                                                  pa.array([short_sketch(s) for s in sets], pa.list_(pa.int64())),
                                                  pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.uint64), *lists]).view(np.int64)))],
                                                 ["doc_id", "row_key", "n_shingles", "node", "sketch", "keys"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), row_key(docs).alias("row_key"), "text").mapInArrow(describe, SETS)


def document_groups(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``doc_id, row_key, n_shingles, root`` for every row; linked documents have one ``root``, those without words none."""
    described = stored(shingle_sets(docs, words_each, percent), "shingle_sets")
    nodes = stored(described.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.struct(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")).alias("traits")), "nodes")

    def full_sets(wanted: DataFrame) -> DataFrame:
        holders = stored(nodes.join(wanted, "node").select(F.xxhash64("doc_id").alias("node")).distinct(), "holders")
        full = shingle_sets(perhaps_among(docs.withColumn("node", F.xxhash64("doc_id")), holders), words_each, None).join(wanted, "node", "left_semi")
        return full.where("node is not null").select("node", F.col("keys").alias("detail")).dropDuplicates(["node"])

    def similar(a: Column, b: Column) -> Column:
        common = F.size(F.array_intersect(a, b))
        return 100 * common >= percent * (F.size(a) + F.size(b) - common)

    members = described.select(F.explode("keys").alias("key"), "node")
    roots = linked_groups(members, lambda wanted: nodes.join(wanted, "node").select("node", "traits"), lambda a, b: may_be_similar(a, b, percent), full_sets, similar)
    return described.select("doc_id", "row_key", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).drop("node")


def similar_documents(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns ``doc_id, n_shingles, component_id`` for every row: the smallest
    ``doc_id`` reachable over links.  Letters A to Z count as lower case.  Null
    and empty texts have no shingles and are linked with nothing.  Equal sets are
    one node of the join, so thousands of copies cost one comparison.  Documents
    without an id join the groups of equal documents only.
    """
    grouped = document_groups(docs, words_each, percent)
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id of each group, with the columns of ``docs``.

    Rows are told apart by id and text, so ids may repeat or be null.  Of rows
    equal in both one stays; only these few are shuffled with their texts.
    """
    groups = stored(document_groups(docs, words_each, percent).where("root is not null").select("doc_id", "row_key", "root"), "document_groups")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first = groups.groupBy("root").agg(F.min(place)["row_key"].alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = groups.join(first, "root").where("row_key <> first").select("row_key", F.lit(0).alias("stay"))
    again = groups.groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1").select("row_key", F.lit(1).alias("stay"))
    fewer = stored(dropped.unionAll(again).groupBy(F.col("row_key").alias("node")).agg(F.min("stay").alias("stay")), "dropped_rows")
    rows = docs.select(row_key(docs).alias("node"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    looked_up = perhaps_among(rows, fewer).join(fewer, "node", "left")
    kept = [perhaps_among(rows, fewer, among=False), looked_up.where("stay is null"), looked_up.where("stay = 1").dropDuplicates(["node"])]
    return reduce(DataFrame.unionAll, [part.select("row.*") for part in kept])


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similar_documents(load(spark, root, "documents"), words_each=3, percent=90)
