"""WARC archives: a deduplicating writer and a reader that survives damage.

Every record is a gzip member of its own. Pages with equal payloads are stored
once: the one with the smallest id as a response, the others as revisits that
refer to it. The reader checks each record's gzip checksum, lengths and payload
digest. After a failure it searches for the next gzip member or version line
that starts a good record, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevpanel.llm.files import read_file, write_file

#: An archive is closed after the record that takes it past this many bytes.
ARCHIVE_BYTES = 64_000_000
#: Compressed bytes unpacked at once.
CHUNK = 16_384
NAME = "urn:x-page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Digest algorithms that the reader checks, as headers name them without hyphens.
HASHES = ("md5", "sha1", "sha256", "sha512")
_VERSION = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
_START = re.compile(rb"\x1f\x8b\x08|" + _VERSION.pattern)
_NUMBER = re.compile(r"[0-9]{1,15}(?![0-9])")

RECORDS = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("id", pa.string()), ("url", pa.string()),
    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("gap_bytes", pa.int64())])


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(id_: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One response, or a revisit without its payload, as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{NAME}{quote(id_)}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%')}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{NAME}{quote(refers_to)}>", f"WARC-Profile: {REVISIT}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _agrees(said: str | None, content: bytes) -> bool:
    """Whether content has the digest that a header states, in base32 or hex; digests in other forms are taken as right."""
    name, _, value = (said or "").partition(":")
    name = name.lower().replace("-", "")
    if name not in HASHES:
        return True
    found = hashlib.new(name, content, usedforsecurity=False).digest()
    forms = (base64.b32encode(found).decode().rstrip("="), found.hex().upper())
    value = value.rstrip("=").upper()
    return value in forms or len(value) not in map(len, forms)


def _unpack(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member that starts at a place, and its end; None if it is damaged."""
    unpack = zlib.decompressobj(31)
    parts = []
    try:
        while not unpack.eof and at < len(data):
            parts.append(unpack.decompress(data[at : at + CHUNK]))
            at = min(at + CHUNK, len(data))
    except zlib.error:
        return None
    return (b"".join(parts), at - len(unpack.unused_data)) if unpack.eof else None


def _parse(data: bytes, at: int) -> tuple[dict, int] | None:
    """The good unpacked record that starts at a place, and its end; None if there is none."""
    if not _VERSION.match(data, at):
        return None
    body = data.find(b"\r\n\r\n", at) + 4
    fields = _fields(data[at : body - 4]) if body > 3 else {}
    length = _NUMBER.fullmatch(fields.get("content-length", ""))
    end = body + int(length[0]) if length else 0
    cut_short = _VERSION.search(data, at + 1, max(body, at + 1))  # the header runs on into that of the next record
    if not length or cut_short or data[end : end + 4] != b"\r\n\r\n":
        return None
    block, kind = data[body:end], fields.get("warc-type")
    head, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    http, said = _fields(head), fields.get("warc-payload-digest", "")
    # Writers differ on whether the payload of a message sent in chunks includes the chunk marks.
    whole = kind != "revisit" and "transfer-encoding" not in http
    if not _agrees(fields.get("warc-block-digest"), block) or whole and not _agrees(said, payload):
        return None
    stated = _NUMBER.match(http.get("content-length", ""))
    size = (int(stated[0]) if stated else None) if kind == "revisit" else len(payload)
    name = lambda field: unquote(fields[field].strip("<>").removeprefix(NAME)) if field in fields else None
    return {"offset": at, "record_type": kind, "id": name("warc-record-id"), "url": fields.get("warc-target-uri"),
            "refers_to": name("warc-refers-to"), "payload_bytes": size,
            "payload_digest": (said.removeprefix("sha1:") or None) if kind == "revisit" else digest(payload),
            "payload": None if kind == "revisit" else payload}, end + 4


def _good(data: bytes, at: int, members: bool) -> tuple[Iterator[dict], int] | None:
    """Rows of the record or gzip member that starts at a place, and its end; None if it has no good record."""
    if not members or data[at : at + 2] != b"\x1f\x8b":
        found = _parse(data, at)
        return found and (iter([found[0]]), found[1])
    content, end = _unpack(data, at) or (b"", at)
    rows = salvage(content, members=False)
    first = next(rows, None)
    if first is None or first.get("gap_bytes") == len(content):
        return None
    return (row | {"offset": at} for row in chain([first], rows)), end


def salvage(data: bytes, members: bool = True) -> Iterator[dict]:
    """All good records of an archive, and a ``gap`` row for each stretch of bytes that belongs to none.

    What lies in a gzip member has the member's offset; gaps between its records
    are counted in unpacked bytes. Without ``members``, only unpacked records are read.
    """
    at = lost = 0
    while at < len(data):
        found = _good(data, at, members)
        if found:
            if lost < at:
                yield {"offset": lost, "record_type": "gap", "gap_bytes": at - lost}
            yield from found[0]
            at = lost = found[1]
        else:
            later = (_START if members else _VERSION).search(data, at + 1)
            at = later.start() if later else len(data)
    if lost < at:
        yield {"offset": lost, "record_type": "gap", "gap_bytes": at - lost}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html") -> DataFrame:
    """Write a record for each page and return the archives' ``path``.

    Null payloads and URLs count as empty. Payloads under ``least_bytes`` are
    never shared. Rows with a null id are responses that nothing refers to, and
    rows that repeat the response's id are responses too. Other columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_column).alias("id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"),
                        F.coalesce(F.col(payload_column).cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("sum", F.sha1("payload"))
    sums = rows.where(F.col("id").isNotNull() & (F.octet_length("payload") >= least_bytes)).select("id", "sum")
    first = sums.groupBy("sum").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").select("sum", "refers_to")
    copies = sums.join(first, "sum").where("id > refers_to").select("id", "sum", "refers_to").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, parts, held, written = TaskContext.get().partitionId(), [], 0, 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/pages-{part:06d}-{written:06d}.warc.gz"
            write_file(path, parts)
            return pa.RecordBatch.from_pydict({"path": [path]})

        for batch in batches:
            for row in batch.to_pylist():
                parts.append(record(row["id"] or "", row["url"], row["payload"].encode(), row["refers_to"], date))
                held += len(parts[-1])
                if held >= ARCHIVE_BYTES:
                    yield close()
                    parts, held, written = [], 0, written + 1
        if parts:
            yield close()

    joined = rows.join(copies, ["id", "sum"], "left").select(F.col("id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
    paths = joined.mapInArrow(run, "path string").collect()  # one short row for each archive
    return pages.sparkSession.createDataFrame([tuple(p) for p in paths], "path string").repartition(max(1, len(paths)))


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """Records and gaps of archives: one row each, with the columns of ``RECORDS``.

    Rows of type ``gap`` log quarantined bytes: their ``offset`` and ``gap_bytes``.
    Digests of payloads are SHA-1 in base32. Revisits have the digest and length
    that their headers state, null without any.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows: list[dict] = []
                for row in salvage(read_file(path)):
                    rows.append(row | {"path": path} if payloads else row | {"path": path, "payload": None})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return paths.select("path").mapInArrow(
        run, "path string, offset long, record_type string, id string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary, gap_bytes long")
