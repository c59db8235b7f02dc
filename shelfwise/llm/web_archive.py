"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A bundle ends
with a seek table of its frames' sizes in a skippable frame, so ordinary
Zstandard tools read the file too.  The index maps each record to its frame and
the offset within it, and reading one record decompresses one frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrays import slices
from shelfwise.llm.components import runs
from shelfwise.llm.files import open_folder
from shelfwise.session import new_run_folder
from shelfwise.sources.tables import read_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
INDEX = "page_id long, record_id string, bundle string, frame long, offset long, length long"
# The seekable format: magic numbers of the skippable frame and of its footer.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None,
                date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One record; a revisit leaves the payload out and names the record that has it."""
    revisit = refers_to is not None
    # Control characters in an address would break the header's lines.
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             .encode() + (b"" if revisit else payload))
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page_id)),
            ("WARC-Date", date), ("WARC-Target-URI", target),
            ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
            *([("WARC-Profile", _PROFILE), ("WARC-Refers-To", record_id(refers_to))] if revisit else []),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers of the record, those of the page's response, and the payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


class Bundle:
    """A bundle being written."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, inner = open_folder(self.path)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(inner, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.size = 0
        self.pending = bytearray()

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Frame, offset within it, and length of the record."""
        if self.pending and len(self.pending) + len(record) > FRAME_BYTES:
            self.end_frame()
        at = len(self.frames), len(self.pending), len(record)
        self.pending += record
        return at

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.pending))
        self.out.write(packed)
        self.frames.append((len(packed), len(self.pending)))
        self.size += len(packed)
        self.pending = bytearray()

    def close(self) -> None:
        if self.pending:
            self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()


class SeekableBundle:
    """A bundle opened for reading single frames."""

    def __init__(self, path: str):
        system, inner = open_folder(path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = np.frombuffer(self.file.read_at(8 * count, size - 9 - 8 * count), dtype="<u4").reshape(-1, 2)
        self.stops = np.cumsum(sizes[:, 0], dtype=np.int64)
        self.sizes = sizes

    def frame(self, number: int) -> bytes:
        packed = int(self.sizes[number, 0])
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, int(self.stops[number]) - packed))


def write_archive(pages: DataFrame, folder: str, least_revisit: int = 0) -> DataFrame:
    """Write every page to bundles under ``folder``; returns the index (see ``INDEX``).

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with
    the smallest id is stored and the others refer to it.  Every task writes
    bundles of its own, and the index, written last, names only those of tasks
    that succeeded, so a lost executor leaves at most unused files.

    * A null html counts as an empty payload, a null url as an empty address.
    * A page with a null id is always stored in full.
    * Rows that repeat the smallest id of their payload are all stored in full.
    * Other columns are ignored; an empty input gives an empty index.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
            .withColumn("same", F.concat(F.sha2("payload", 256), F.octet_length("payload").cast("string"))))
    first = (rows.where(F.octet_length("payload") >= least_revisit).groupBy("same")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1"))
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    ready = rows.join(first, "same", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for part in slices(batch, 2, 8 << 20):
                places = []
                for page, url, content, refers_to in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    if bundle is None:
                        bundle = Bundle(f"{folder}/bundles")
                    at = bundle.add(warc_record(page, url, content, refers_to))
                    places.append((page, record_id(page), bundle.path, *at))
                    if bundle.size > BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(schema.names, p, strict=True)) for p in places], schema=schema)
        if bundle is not None:
            bundle.close()

    schema = pa.schema([("page_id", pa.int64()), ("record_id", pa.string()), ("bundle", pa.string()),
                        ("frame", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())])
    ready.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_archive(index: DataFrame) -> DataFrame:
    """The records an index names: ``page_id, record_type, refers_to, url, payload_bytes, payload_digest, payload``.

    Each frame is read and decompressed once.  A revisit's payload is null; its
    size and digest are those its headers give.
    """
    schema = ("page_id long, record_type string, refers_to long, url string, payload_bytes long, "
              "payload_digest string, payload binary")
    fields = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, bundle = None, None
        for group in runs(batches, 2):
            if group.column(2)[0].as_py() != path:
                path = group.column(2)[0].as_py()
                bundle = SeekableBundle(path)
            frame = bundle.frame(group.column(1)[0].as_py())
            out = []
            for offset, length in zip(group.column(3).to_pylist(), group.column(4).to_pylist(), strict=True):
                head, http, payload = parse_record(frame[offset:offset + length])
                stored = head["WARC-Type"] == "response"
                page, refers = (re.sub(r"\D*(-?\d*)>$", r"\1", head.get(k, ">"))
                                for k in ("WARC-Record-ID", "WARC-Refers-To"))
                digest = payload_digest(payload) if stored else head["WARC-Payload-Digest"].removeprefix("sha1:")
                out.append((int(page) if page else None, head["WARC-Type"], int(refers) if refers else None,
                            head["WARC-Target-URI"], len(payload) if stored else int(http["Content-Length"]), digest,
                            payload if stored else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in
                                              zip(zip(*out, strict=True), fields, strict=True)], schema=fields)

    # The index is small but what it points to is not, so the number of tasks is fixed.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.select(F.xxhash64("bundle").alias("key"), "frame", "bundle", "offset", "length")
            .repartition(tasks, "key", "frame").sortWithinPartitions("key", "frame", "offset").mapInArrow(read, schema))


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and read all records back: their payloads' sizes, digests and revisits."""
    index = write_archive(read_table(spark, folder, "pages"), new_run_folder(spark, "archive"))
    return read_archive(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
