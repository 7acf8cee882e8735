"""Web archives as seekable Zstandard bundles of WARC records.

A bundle is a ``.warc.zst`` file of independent Zstandard frames, each with a few
records, followed by a seek table in a skippable frame. The table lists the compressed
and uncompressed size of each frame, so a reader fetches only the frames it needs. An
index maps each record to its bundle, frame and offset in the frame.

Bundles are written by Spark tasks. Every attempt writes files of its own, and only
files that the saved index names count, so a repeated task leaves no false records.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_dir, materialize

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 64 << 20
_SEEK_MAGIC, _SKIPPABLE = 0x8F92EAB1, 0x184D2A5E
_INDEX = "page_id long, bundle string, frame int, offset long, size long"


def warc_record(page_id: int, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload when ``refers_to`` is given."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    block = http + (html if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """The headers of a record, the payload length that its HTTP headers state, and its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    stated = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return headers, int(stated["Content-Length"]), payload


class BundleWriter:
    """Collects records into frames; ``close`` adds the seek table."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES) -> None:
        self.out, self.frame_bytes, self.buffer, self.frames = out, frame_bytes, io.BytesIO(), []
        self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame and the offset in it where the record lies."""
        if self.buffer.tell() and self.buffer.tell() + len(record) > self.frame_bytes:
            self._flush()
        place = len(self.frames), self.buffer.tell()
        self.buffer.write(record)
        return place

    def _flush(self) -> None:
        data = self.buffer.getvalue()
        packed = zstandard.ZstdCompressor(level=3).compress(data)
        self.out.write(packed)
        self.written += len(packed)
        self.frames.append((len(packed), len(data)))
        self.buffer = io.BytesIO()

    def close(self) -> None:
        if self.buffer.tell():
            self._flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEK_MAGIC)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle, found through its seek table."""

    def __init__(self, file) -> None:
        self.file, size = file, file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != _SEEK_MAGIC:
            raise ValueError("the file does not end in a seek table")
        self.sizes = list(struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)))
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)

    def frame(self, i: int) -> bytes:
        packed, size = self.sizes[i]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, self.starts[i]), max_output_size=size)


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``digest`` (SHA-1 of the page's UTF-8 bytes) and ``refers_to``.

    Of pages with equal content of at least ``least_bytes`` bytes, the others refer to the one
    with the largest ``page_id``. It is null for that page and for smaller ones.
    """
    pages = pages.withColumns({"html": F.coalesce("html", F.lit(""))}).withColumn("digest", F.sha1("html"))
    large = F.octet_length("html") >= least_bytes
    latest = materialize(pages.where(large).groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
                         .where("n > 1").select("digest", "latest"), "repeated-pages")
    return (pages.join(latest, "digest", "left")
            .withColumn("refers_to", F.when(F.col("latest") != F.col("page_id"), F.col("latest"))).drop("latest"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 1000,
                   frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as bundles under ``folder`` and return their index.

    ``folder`` is a local path shared by all machines or a URI that Arrow can write to. A
    null ``html`` is an empty page and a null ``url`` an empty one. ``date`` is the capture
    time that the records state. An empty table writes no bundle. Rows without a
    ``page_id`` are left out, and other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        writer, rows = None, []
        for batch in batches:
            for page in batch.itertuples(index=False):
                if writer is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(files.open_output_stream(f"{root}/{name}", compression=None), frame_bytes)
                record = warc_record(page.page_id, page.url, page.html.encode(), page.digest, None if pd.isna(page.refers_to) else int(page.refers_to), date)
                rows.append((page.page_id, name, *writer.add(record), len(record)))
                if writer.written >= bundle_bytes:
                    writer.close()
                    writer = None
            yield pd.DataFrame(rows, columns=["page_id", "bundle", "frame", "offset", "size"])
            rows = []
        if writer is not None:
            writer.close()

    marked = mark_revisits(pages.select("page_id", "url", "html").where("page_id is not null"), least_bytes)
    return materialize(marked.select("page_id", "url", "html", "digest", "refers_to").mapInPandas(run, _INDEX), "warc-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, read from their frames.

    Columns: ``page_id``, ``record_type``, ``url``, ``payload`` (null for revisits), ``payload_bytes``
    and ``payload_digest`` of the full payload, and ``refers_to``. For responses, both are
    taken from the payload read; a payload that differs from its stated digest raises.
    """
    schema = ("page_id long, record_type string, url string, payload binary, payload_bytes long, payload_digest string, refers_to long")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        bundle = frame = None
        for batch in batches:
            rows = []
            for place in batch.itertuples(index=False):
                if bundle != place.bundle:
                    bundle, frame = place.bundle, None
                    reader = BundleReader(files.open_input_file(f"{root}/{bundle}"))
                if frame != place.frame:
                    frame, data = place.frame, reader.frame(place.frame)
                headers, size, payload = parse_record(data[place.offset:place.offset + place.size])
                digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "revisit"
                if not revisit and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != size):
                    raise ValueError(f"the payload of {headers['WARC-Record-ID']} differs from its digest")
                number = lambda name: int(headers[name].removeprefix("<urn:page:").removesuffix(">"))
                rows.append((number("WARC-Record-ID"), headers["WARC-Type"], headers["WARC-Target-URI"], None if revisit else payload,
                             size, digest, number("WARC-Refers-To") if revisit else None))
                if len(rows) == 500:
                    yield _frame(rows)
                    rows = []
            yield _frame(rows)

    return index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset").mapInPandas(run, schema)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["page_id", "record_type", "url", "payload", "payload_bytes", "payload_digest", "refers_to"])
    return out.astype({"refers_to": "Int64"})


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives under the session's shared folder."""
    return fresh_dir(pages.sparkSession, "warc")
