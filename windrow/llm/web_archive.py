"""Write web pages as WARC records in seekable Zstandard bundles, and read them back.

Pages with equal payloads are stored once: the page with the largest id keeps
the payload (a ``response`` record), the others refer to it (``revisit``).

A bundle is one file of independent Zstandard frames, each holding many
records.  Two skippable frames close it: an index from record id to frame,
offset and length inside the frame, and the seek table of the seekable format.
Any Zstandard tool can unpack a bundle; a reader with the index unpacks one
frame per record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.session import scratch_path
from windrow.tables import load

#: Numbers of the seekable Zstandard format: skippable frames, and the mark that ends a seek table.
SEEK_TABLE_FRAME, INDEX_FRAME, SEEKABLE_MARK = 0x184D2A5E, 0x184D2A50, b"\xb1\xea\x92\x8f"
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 25
PLACE = "<qIQQ"  # page id, frame, offset in the frame, length
NO_ID = -(1 << 63)
PAGE_URN = "urn:page:"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit carries the HTTP header of its page but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORDS``; a response's size and digest come from the payload itself."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][len(PAGE_URN) + 1:-1] or NO_ID) if name in fields else None
    page_id = number("WARC-Record-ID")
    kind, size, digest = fields["WARC-Type"], len(payload), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "revisit":
        size, payload = int(http.rpartition(b"Content-Length: ")[2]), None
    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of page {page_id} is damaged")
    return (None if page_id == NO_ID else page_id, fields.get("WARC-Target-URI"), kind, number("WARC-Refers-To"), size, digest, payload)


class Bundle:
    """Collects records into frames and closes into a file's bytes."""

    def __init__(self):
        self.frames: list[tuple[bytes, int]] = []
        self.places: list[bytes] = []
        self.open: list[bytes] = []
        self.held = self.size = 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.places.append(struct.pack(PLACE, NO_ID if page_id is None else page_id, len(self.frames), self.held, len(record)))
        self.open.append(record)
        self.held += len(record)
        if self.held >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        import zstandard

        if self.open:
            frame = zstandard.ZstdCompressor(level=3, write_checksum=True).compress(b"".join(self.open))
            self.frames.append((frame, self.held))
            self.size += len(frame)
            self.open, self.held = [], 0

    def closed(self) -> bytes:
        """The file's bytes, but for the mark that ends the seek table."""
        self.close_frame()
        index = b"".join(self.places)
        index = struct.pack("<II", INDEX_FRAME, len(index)) + index
        sizes = [(len(frame), size) for frame, size in self.frames] + [(len(index), 0)]
        table = b"".join(struct.pack("<II", *pair) for pair in sizes) + struct.pack("<IB", len(sizes), 0)
        return b"".join([*(frame for frame, _ in self.frames), index, struct.pack("<II", SEEK_TABLE_FRAME, len(table) + 4), table])


def bundle_records(data: bytes, wanted: int | None = None) -> Iterator[bytes]:
    """All records of a bundle, or those of one page, unpacking only the frames that hold them."""
    import zstandard

    if data[-4:] != SEEKABLE_MARK:
        raise ValueError("not a seekable bundle")
    count, = struct.unpack_from("<I", data, len(data) - 9)
    sizes = list(struct.iter_unpack("<II", data[len(data) - 9 - 8 * count:len(data) - 9]))
    starts, at = [], 0
    for packed, _ in sizes:
        starts.append(at)
        at += packed
    index = data[starts[-1] + 8:starts[-1] + sizes[-1][0]]
    number, frame = -1, b""
    for page_id, k, offset, length in struct.iter_unpack(PLACE, index):
        if wanted is None or page_id == wanted:
            if k != number:
                frame = zstandard.ZstdDecompressor().decompress(data[starts[k]:starts[k] + sizes[k][0]], max_output_size=sizes[k][1])
                number = k
            yield frame[offset:offset + length]


def write_archives(pages: DataFrame, path: str, least_shared_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every page's record into bundles under ``path``.

    A null payload counts as empty.  Payloads shorter than ``least_shared_bytes``
    are stored with every page.  Rows that repeat the largest id of their
    payload are all responses; pages without an id refer to the largest id, or
    are responses if no page of their payload has one.  An empty table writes
    no bundle.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    keepers = (hashed.where(F.length("payload") >= least_shared_bytes).groupBy("digest")
               .agg(F.max("page_id").alias("keeper"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    linked = hashed.join(keepers, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))

    def bundles(batches):
        import pyarrow as pa

        bundle = Bundle()
        for batch in batches:
            for k in range(batch.num_rows):
                page_id, url, body, digest, refers_to = (column[k].as_py() for column in batch.columns)
                bundle.add(page_id, warc_record(page_id, url, body, base64.b32encode(bytes.fromhex(digest)).decode(), refers_to, date))
                if bundle.size >= BUNDLE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([bundle.closed()], pa.binary())], ["file"])
                    bundle = Bundle()
        if bundle.places:
            yield pa.RecordBatch.from_arrays([pa.array([bundle.closed()], pa.binary())], ["file"])

    # Each row is one file, and the writer's line end is the mark that ends the seek table.
    (linked.mapInArrow(bundles, "file binary").select(F.col("file").cast("string").alias("value"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", SEEKABLE_MARK.decode("latin-1"))
     .option("maxRecordsPerFile", 1).text(path))


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all bundles under ``path``; revisits have a null payload."""
    def records(batches):
        import pyarrow as pa

        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = [part.split()[0] for part in RECORDS.split(", ")]
        for batch in batches:
            for data in batch.column(0):
                rows, held = [], 0
                for record in bundle_records(data.as_py()):
                    row = parse_record(record)
                    rows.append(row if with_payload else row[:-1] + (None,))
                    held += len(record) if with_payload else 200
                    if held >= 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(path).where("length > 4").select("content").mapInArrow(records, RECORDS)


def page_archives_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list the records read back from the bundles."""
    path = scratch_path(spark, "warc")
    write_archives(load(spark, root, "pages"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
