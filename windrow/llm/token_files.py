"""Tokenise documents into compressed binary files, and read them back.

Documents are dealt to tasks by ranges of ``doc_id``.  A task tokenises its
documents in order and closes a file every few million ids.  A file holds

- a header: magic, range and file number, counts of documents, ids and blocks;
- each document's id and length, and the frequency table that all blocks share;
- a checkpoint per block: first id, count, place in the file and checksum;
- the blocks, each coded on its own, so that readers can start at any of them.

Files end in a fixed mark.  Spark's own writer puts them in place, so a task
that is run again leaves one copy, and any store that Spark can write to works.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrow.llm import ans_coding
from windrow.llm.common import byte_texts
from windrow.llm.tokens import encoder, shared_vocabulary
from windrow.session import scratch_path
from windrow.tables import load

MAGIC, END = b"TOKFILE1", "TEND"
HEADER = "<8sIIQQIII"  # magic, range, file, documents, ids, blocks, table rows, table bits
CHECKPOINT = "<QIQII"  # first id, ids, place, bytes, CRC-32 of the coded bytes
HEADER_SIZE, CHECKPOINT_SIZE = struct.calcsize(HEADER), struct.calcsize(CHECKPOINT)
FILE_IDS, BLOCK_IDS = 1 << 22, 1 << 19
NO_ID = -(1 << 63)
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary, range int, file int"


def token_file(part: int, number: int, doc_ids: list[int | None], runs: list[bytes]) -> bytes:
    """One file's bytes, without the end mark."""
    import numpy as np

    ids = np.frombuffer(b"".join(runs), "<u4")
    table = ans_coding.FrequencyTable.of(ids)
    rows = table.positions(ids)
    index = zlib.compress(np.array([NO_ID if i is None else i for i in doc_ids], "<i8").tobytes()
                          + np.array([len(r) // 4 for r in runs], "<u8").tobytes()
                          + table.symbols.astype("<u4").tobytes() + table.freqs.astype("<u4").tobytes(), 3)
    blocks = [ans_coding.encode(rows[at:at + BLOCK_IDS], table) for at in range(0, len(rows), BLOCK_IDS)]
    place = HEADER_SIZE + 4 + len(index) + CHECKPOINT_SIZE * len(blocks)
    marks = []
    for k, block in enumerate(blocks):
        first = k * BLOCK_IDS
        marks.append(struct.pack(CHECKPOINT, first, min(BLOCK_IDS, len(rows) - first), place, len(block), zlib.crc32(block)))
        place += len(block)
    header = struct.pack(HEADER, MAGIC, part, number, len(runs), len(ids), len(blocks), len(table.symbols), table.bits)
    return b"".join([header, len(index).to_bytes(4, "little"), index, *marks, *blocks])


def read_token_file(data: bytes) -> tuple[tuple, list[int | None], object, Iterator]:
    """Header, document ids, their lengths, and an iterator over the blocks' ids."""
    import numpy as np

    magic, *header = struct.unpack_from(HEADER, data)
    part, number, docs, _, blocks, symbols, bits = header
    if magic != MAGIC:
        raise ValueError("not a token file")
    at = HEADER_SIZE + 4
    size = int.from_bytes(data[at - 4:at], "little")
    index = zlib.decompress(data[at:at + size])
    doc_ids = [None if i == NO_ID else i for i in np.frombuffer(index, "<i8", docs).tolist()]
    lengths = np.frombuffer(index, "<u8", docs, 8 * docs).astype(np.int64)
    table = ans_coding.FrequencyTable(np.frombuffer(index, "<u4", symbols, 16 * docs),
                                      np.frombuffer(index, "<u4", symbols, 16 * docs + 4 * symbols), bits)
    slots = ans_coding.slot_rows(table)

    def decoded() -> Iterator:
        for k in range(blocks):
            _, count, place, length, crc = struct.unpack_from(CHECKPOINT, data, at + size + k * CHECKPOINT_SIZE)
            block = data[place:place + length]
            if zlib.crc32(block) != crc:
                raise ValueError(f"block {k} of token file {part}/{number} is damaged")
            yield ans_coding.decode(block, count, table, slots)

    return (part, number), doc_ids, lengths, decoded()


def write_token_files(docs: DataFrame, path: str, end_id: int = 1, tokenizer_dir: str | None = None) -> None:
    """Tokenise every whole text, append ``end_id`` to each document and write files in ``doc_id`` order.

    A null or empty text gives the end id alone.  Documents without an id come
    first; rows with equal ids keep the order of their texts.  An empty table
    writes no file.  A task holds one file's ids, or the longest document's.
    """
    vocabulary = shared_vocabulary(docs.sparkSession, tokenizer_dir)
    end = end_id.to_bytes(4, "little")

    def files(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encode, part, number = encoder(vocabulary), TaskContext.get().partitionId(), 0
        doc_ids, runs, held = [], [], 0

        def closed():
            return pa.RecordBatch.from_arrays([pa.array([token_file(part, number, doc_ids, runs)], pa.binary())], ["file"])

        for batch in batches:
            ids, at = batch.column(0).to_pylist(), 0
            for texts in byte_texts(batch.column(1)):
                for text in texts:
                    run = encode(text) + end
                    doc_ids.append(ids[at])
                    runs.append(run)
                    at, held = at + 1, held + len(run) // 4
                    if held >= FILE_IDS:
                        yield closed()
                        doc_ids, runs, held, number = [], [], 0, number + 1
        if runs:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(files, "file binary").select(F.col("file").cast("string").alias("value"))
     .write.option("lineSep", END).option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents in the files under ``path``.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens,
    ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and,
    if asked for, ``ids`` in that form.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")

    def documents(batches):
        import numpy as np
        import pyarrow as pa

        def rows(doc_ids, starts, runs, where):
            n = len(runs)
            return pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array([len(r) // 4 for r in runs], pa.int64()),
                pa.array([zlib.crc32(r) for r in runs], pa.int64()), pa.array(runs if with_ids else [None] * n, pa.binary()),
                pa.array([where[0]] * n, pa.int32()), pa.array([where[1]] * n, pa.int32())],
                ["doc_id", "start", "n_tokens", "ids_crc32", "ids", "range", "file"])

        for batch in batches:
            for data in batch.column(0):
                where, doc_ids, lengths, blocks = read_token_file(data.as_py())
                ends = np.cumsum(lengths)
                at, base, left = 0, 0, np.empty(0, np.uint32)
                for block in blocks:
                    left = np.concatenate([left, block])
                    done = int(np.searchsorted(ends, base + len(left), "right"))
                    runs = [left[e - n - base:e - base].astype("<u4").tobytes()
                            for e, n in zip(ends[at:done].tolist(), lengths[at:done].tolist())]
                    yield rows(doc_ids[at:done], (ends - lengths)[at:done].tolist(), runs, where)
                    if done > at:
                        left, base, at = left[int(ends[done - 1]) - base:], int(ends[done - 1]), done

    def headers(batches):
        import pyarrow as pa

        for batch in batches:
            found = [struct.unpack(HEADER, head) for head in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([h[1] for h in found], pa.int32()), pa.array([h[2] for h in found], pa.int32()),
                                              pa.array([h[4] for h in found], pa.int64())], ["range", "file", "ids_here"])

    sizes = files.select(F.substring("content", 1, HEADER_SIZE)).mapInArrow(headers, "range int, file int, ids_here long")
    before = Window.orderBy("range", "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("range", "file", F.coalesce(F.sum("ids_here").over(before), F.lit(0)).alias("base"))
    kept = ["doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    return files.mapInArrow(documents, DOCUMENTS).join(bases, ["range", "file"]).select(*kept)


def token_files_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and list the documents read back from them."""
    path = scratch_path(spark, "token_files")
    write_token_files(load(spark, root, "documents"), path, tokenizer_dir=tokenizer_dir)
    return read_token_files(spark, path, with_ids=False)
