"""Web archives (WARC): writing pages to them and reading any back.

An archive is a row of gzip members, one per record. The reader inflates them as a
stream, takes each block by its content length and checks its digests, so its
memory is bounded by one record and not by the archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.tables import boxed, settled, unboxed

#: Smaller payloads are written again rather than referred to.
LEAST_REVISIT_BYTES = 1000
#: Payload bytes after which a new archive is begun.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
ROWS_AT_ONCE = 256

PAGE_ID = "urn:page:"
RECORDS = "archive string, record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, intact boolean"


def with_revisits(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``pages`` with ``payload`` (UTF-8, empty for null), ``digest`` (SHA-1) and ``refers_to``, which replace any columns of these names.

    Of equal payloads of at least LEAST_REVISIT_BYTES, the page with the largest
    key holds the payload; the others refer to it. It is null for every other page.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    hashed = pages.select(boxed(pages), F.col(key).alias("key"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = hashed.where(F.length("payload") >= LEAST_REVISIT_BYTES)
    holders = settled(large.groupBy("digest").agg(F.max("key").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"), "payload-holders")
    refers_to = F.when(F.col("key") != F.col("holder"), F.col("holder")).alias("refers_to")
    return hashed.join(holders, "digest", "left").select(*unboxed(pages.columns, "payload", "digest", "refers_to"), "payload", "digest", refers_to)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record per page to archives in ``folder`` and return their paths and record counts.

    Tasks write archives of their own and report them when they are complete.
    What a lost or repeated task left behind is in no report; read only the
    archives that are. ``folder`` is a URI that every executor can write to.
    """
    needed = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    rows = with_revisits(needed, "id", "html").select(F.col("id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _file_system(folder)
        files.create_dir(base, recursive=True)
        done, out, size = [], None, 0
        for batch in batches:
            for page in (row for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
                if out is None:
                    done.append([f"{folder}/{uuid.uuid4().hex}.warc.gz", 0])
                    out, size = files.open_output_stream(f"{base}/{done[-1][0].rpartition('/')[2]}", compression=None), 0
                out.write(_member(page_record(**page)))
                done[-1][1] += 1
                size += len(page["payload"])
                if size >= ARCHIVE_BYTES:
                    out = out.close()
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], ["path", "records"])

    return settled(rows.mapInArrow(write, "path string, records long"), "archives")


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; Hadoop writes local ones with one slash."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def page_record(id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A response record of a page, or a revisit record, which keeps the HTTP header only."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = header if refers_to is not None else header + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{id or ''}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or f"{PAGE_ID}{id or ''}"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{PAGE_ID}{refers_to}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    pack = zlib.compressobj(wbits=31)
    return pack.compress(record) + pack.flush()


class _Inflated:
    """The bytes of all gzip members of a stream, inflated as they are asked for."""

    def __init__(self, source: BinaryIO):
        self.source, self.packed, self.ready = source, b"", bytearray()
        self.member = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        if self.member.eof:
            self.packed, self.member = self.member.unused_data, zlib.decompressobj(wbits=31)
        self.packed = self.packed or self.source.read(READ_BYTES)
        if not self.packed:
            return False
        self.ready += self.member.decompress(self.packed, READ_BYTES)
        self.packed = self.member.unconsumed_tail
        return True

    def line(self) -> bytes:
        """Up to and with the next line end; less at the end of the stream."""
        while (end := self.ready.find(b"\n")) < 0 and self._more():
            pass
        return self.take(end + 1 if end >= 0 else len(self.ready))

    def take(self, size: int) -> bytes:
        while len(self.ready) < size and self._more():
            pass
        taken = bytes(self.ready[:size])
        del self.ready[:size]
        return taken


def _fields(source: _Inflated) -> dict[str, str]:
    fields, last = {}, ""
    while line := source.line().strip(b"\r\n"):
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and last:
            fields[last] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            last = name.strip().lower()
            fields[last] = value.strip()
    return fields


def _matches(digest: str | None, content: bytes) -> bool:
    """Whether a labelled digest, in base 32 or hex, is that of the content; so if there is none or it is unknown."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower().replace("-", "") not in ("sha1", "sha256", "md5"):
        return True
    found = hashlib.new(kind.lower().replace("-", ""), content)
    return value.lower() in (found.hexdigest(), base64.b32encode(found.digest()).decode().lower())


def _hex(digest: str | None) -> str | None:
    value = (digest or "").partition(":")[2]
    return base64.b32decode(value.upper()).hex() if len(value) == 32 and value.isalnum() else value.lower() or None


def read_records(source: BinaryIO) -> Iterator[dict]:
    """The records of one archive in order.

    ``intact`` is false if a block is cut short or a digest differs. A revisit has no payload;
    its digest and size are those of the payload it refers to. Bytes that are no
    record end the archive with an error.
    """
    stream = _Inflated(source)
    while version := stream.line():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record was expected, not {version[:40]!r}")
        fields = _fields(stream)
        size = int(fields.get("content-length", 0))
        block = stream.take(size)
        kind = fields.get("warc-type")
        payload, length = block, len(block)
        if fields.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            said = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            length = int(said[1]) if kind == "revisit" and said else len(payload)
        revisit = kind == "revisit"
        intact = len(block) == size and _matches(fields.get("warc-block-digest"), block)
        yield {
            "record_id": fields.get("warc-record-id", "").strip("<>"),
            "record_type": kind,
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": _hex(fields.get("warc-payload-digest")) if revisit else hashlib.sha1(payload).hexdigest(),
            "payload_bytes": length,
            "payload": None if revisit else payload,
            "intact": intact and (revisit or _matches(fields.get("warc-payload-digest"), payload)),
        }


def read_archives(archives: DataFrame, path: str = "path", with_payload: bool = True) -> DataFrame:
    """All records of the archives whose URIs stand in column ``path``, each archive read by one task.

    Columns as in RECORDS; the payload is left null on request, which spares moving it.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]
    schema = pa.schema([(n, {"payload_bytes": pa.int64(), "payload": pa.binary(), "intact": pa.bool_()}.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                files, at = _file_system(uri)
                rows = []
                with files.open_input_stream(at, compression=None) as source:
                    for record in read_records(source):
                        rows.append(record | {"archive": uri} | ({} if with_payload else {"payload": None}))
                        if len(rows) == ROWS_AT_ONCE:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    # A number of partitions of one's own keeps Spark from merging these tiny rows into one task.
    return archives.select(path).repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The URIs of all archives in a folder, without reading them."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path")
