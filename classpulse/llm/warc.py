"""Write web pages as WARC archives and read archives back, damaged ones included.

Every record is a gzip member of its own. Archives are written and read through
Spark's file sources, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads under this many bytes are stored again rather than referred to.
LEAST_SHARED = 100
#: An empty gzip member. Each record is followed by one; its last byte, a zero, is the text writer's line separator.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_ID = "urn:x-page:"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = (
    "path string, offset long, length long, record_type string, page_id long, refers_to long, "
    "payload_digest string, payload_bytes long, payload binary, problem string"
)
#: Rows of records that go into one archive.
_ROWS = 64
#: Bytes of payload handed on at once.
_BATCH = 8 << 20


def _member(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    revisit = refers_to is not None
    block = b"" if revisit else _HTTP + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {size}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{_ID}{refers_to}>")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0)


def _joined(members: Iterator[bytes], limit: int) -> Iterator[bytes]:
    """Join records into rows of at most ``limit`` bytes; a larger record is a row of its own."""
    row, size = [], 0
    for member in members:
        if row and size + len(member) > limit:
            yield b"".join(row)[:-1]
            row, size = [], 0
        row.append(member)
        size += len(member)
    if row:
        yield b"".join(row)[:-1]


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one record per page into archives in ``folder``, which must not exist yet.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with
    the smallest id is a response and the others are revisits that refer to it.
    A NULL html is an empty payload; pages with a NULL id never are the one
    referred to, unless all are; rows that repeat the smallest id are responses.
    An archive has at most ``archive_bytes``, unless single records take over a
    64th of that: Spark reads no binary file of 2 GB or more.
    """
    html = F.coalesce(F.col(f"`{html_column}`"), F.lit("")).cast("binary")
    page = pages.select(
        F.col(f"`{id_column}`").alias("page_id"), F.col(f"`{url_column}`").alias("url"), html.alias("payload"),
        F.sha2(html, 256).alias("digest"), F.octet_length(html).cast("long").alias("size"),
    )
    keys = page.where(F.col("size") >= LEAST_SHARED).select("page_id", "digest")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    revisits = keys.distinct().join(first, "digest").where("refers_to is not null and not (page_id <=> refers_to)")
    revisits = revisits.select(F.col("page_id").alias("own_id"), F.col("digest").alias("own_digest"), "refers_to")
    same = F.col("page_id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own_digest"))
    records = page.join(revisits, same, "left")
    records = records.withColumn("payload", F.when(F.isnull("refers_to"), F.col("payload")))
    records = records.select("page_id", "url", "payload", "digest", "size", "refers_to")

    def members(batches):
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        made = (_member(i, url, payload, digest, size, to) + _EMPTY_MEMBER for i, url, payload, digest, size, to in rows)
        for row in _joined(made, archive_bytes // _ROWS):
            yield pa.record_batch([pa.array([row], pa.binary())], names=["members"])

    written = records.mapInArrow(members, "members binary").select(F.col("members").cast("string"))
    written.write.option("lineSep", "\0").option("maxRecordsPerFile", _ROWS).text(folder)


def _inflated(data: memoryview, at: int) -> tuple[bytes, int]:
    """The gzip member at ``at``, checked against its checksum, and where it ends."""
    inflate, parts = zlib.decompressobj(31), []
    while not inflate.eof:
        if at >= len(data):
            raise ValueError("cut off")
        piece = data[at : at + 65536]
        parts.append(inflate.decompress(piece))
        at += len(piece)
    return b"".join(parts), at - len(inflate.unused_data)


def _parsed(data: bytes | memoryview, at: int = 0) -> tuple[dict, bytes, int]:
    """Headers (names in lower case), block and end of the record at ``at``."""
    head, window = -1, 4096
    while head < 0:
        start = bytes(data[at : at + window])
        head = start.find(b"\r\n\r\n")
        if head < 0 and at + window >= len(data):
            raise ValueError("no end of headers")
        window *= 4
    version, *lines = start[:head].decode("utf-8").split("\r\n")
    if not re.fullmatch(r"WARC/\d\.\d+", version):
        raise ValueError("no version line")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    begin = at + head + 4
    end = begin + int(fields["content-length"])
    if bytes(data[end : end + 4]) != b"\r\n\r\n":
        raise ValueError("wrong length")
    return fields, bytes(data[begin:end]), end + 4


def _record(fields: dict, block: bytes) -> dict:
    """Columns of a record; a response must match its digest."""
    number = lambda name: int(m[1]) if (m := re.search(_ID + r"(-?\d+)", fields.get(name, ""))) else None
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    payload, size = None, int(fields["x-payload-length"]) if "x-payload-length" in fields else None
    if fields.get("warc-type") == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        found = hashlib.sha256(payload).hexdigest()
        if digest and len(digest) == 64 and digest != found:
            raise ValueError("wrong digest")
        digest, size = found, len(payload)
    return {
        "record_type": fields.get("warc-type"), "page_id": number("warc-record-id"), "refers_to": number("warc-refers-to"),
        "payload_digest": digest, "payload_bytes": size, "payload": payload,
    }


def salvage(content: bytes, packed: bool = True) -> Iterator[dict]:
    """All sound records of an archive, and a row of type ``gap`` for every stretch of bytes between them.

    Where a record fails a check, reading goes on at the next gzip member or
    version line from which a sound record can be read. A gzip member may hold
    any number of records; they and the gaps between them have the member's
    offset and length. Unless ``packed``, the content holds no gzip members.
    """
    data, at, lost, problem = memoryview(content), 0, None, None
    begins = re.compile(rb"\x1f\x8b\x08|WARC/\d\." if packed else rb"WARC/\d\.")
    while at < len(content):
        try:
            if packed and content.startswith(b"\x1f\x8b", at):
                body, end = _inflated(data, at)
                rows = salvage(body, packed=False)
                first = next(rows, None)
                if first and first["record_type"] == "gap" and first["length"] == len(body):
                    raise ValueError(first["problem"])
                rows = chain([first] if first else [], rows)
            else:
                fields, block, end = _parsed(data, at)
                rows = [_record(fields, block)]
        except (ValueError, KeyError, zlib.error) as error:
            if lost is None:
                lost, problem = at, str(error)
            found = begins.search(content, at + 1)
            at = found.start() if found else len(content)
            continue
        if lost is not None:
            yield {"offset": lost, "length": at - lost, "record_type": "gap", "problem": problem}
            lost = None
        for row in rows:
            yield row | {"offset": at, "length": end - at}
        at = end
    if lost is not None:
        yield {"offset": lost, "length": len(content) - lost, "record_type": "gap", "problem": problem}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in a folder, compressed or not, as ``salvage`` finds them.

    Each archive (up to 2 GB) is read by one task. Empty archives hold no records.
    """
    schema = pa.schema(
        [(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in map(str.split, RECORDS.split(", "))]
    )

    def read(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"path": path.as_py()} | row)
                    size += len(row.get("payload") or b"") + 200
                    if size > _BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, RECORDS)
