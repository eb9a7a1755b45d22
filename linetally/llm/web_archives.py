"""WARC records in ZIP packages: writing, and range reads without extraction.

A package is a ZIP archive with two stored (uncompressed) members: the WARC
file, in which every record is a gzip member of its own, and an index with one
JSON line per record.  As stored members lie in the package byte for byte, a
record's place in the package follows from the ZIP directory and the index.  A
reader fetches the directory at the package's end, then the index, then only
the byte ranges of the records it wants.

Packages are read and written through Arrow's file systems, so they may lie in
any store that Arrow reaches.  A path without a scheme means the store that it
means to Spark.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.storage import joinable, stored
from linetally.session import fresh_path, qualified
from linetally.sources.tables import read_table

ARCHIVE_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.jsonl"
# Bytes of neighbouring records that are fetched at once.
RANGE_BYTES = 4 << 20
# Bytes that one task reads where there are more than enough for all cores.
TASK_BYTES = 64 << 20
GZIP_LEVEL = 4

_RECORD = "<urn:page:{}>"
# A field of our own for URLs that are not valid URIs, so that they come back as written.
_WRITTEN_URL = "Page-URL-Written"
_URI_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))
_PACKAGES = "path string, records long"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def arrow_uri(uri: str) -> str:
    """A file's URI as Arrow names its store, which knows S3 by one scheme only."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store a path or URI names, and the path inside it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    return fs.FileSystem.from_uri(arrow_uri(path))


def store_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the store it means to Spark; none if that is local."""
    return re.sub(r"^file:(//)?", "", qualified(spark, path))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that holds only the HTTP header.
    The header's Content-Length is that of the full payload in both."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _RECORD.format("" if page_id is None else page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe=_URI_CHARACTERS)
        if fields["WARC-Target-URI"] != url:
            fields[_WRITTEN_URL] = json.dumps(url)
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _RECORD.format(refers_to)
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _packed(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Writes a task's rows as one package.  Each attempt has a name of its
    own, so a repeated task cannot spoil a package that is already listed."""
    batches = (b for b in batches if b.num_rows)
    first = next(batches, None)
    if first is None:
        return
    store, root = file_system(folder)
    store.create_dir(root, recursive=True)
    name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
    with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
        with package.open(ARCHIVE_MEMBER, "w", force_zip64=True) as archive:
            for batch in (b for part in ([first], batches) for b in part):
                for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in range(4))):
                    payload = (html or "").encode()
                    record = warc_record(page_id, url, payload, payload_digest(payload), refers_to)
                    packer = zlib.compressobj(GZIP_LEVEL, wbits=31)
                    record = packer.compress(record) + packer.flush()
                    archive.write(record)
                    index.append(json.dumps({"id": page_id, "offset": at, "length": len(record)}))
                    at += len(record)
        package.writestr(INDEX_MEMBER, "\n".join(index))
    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (``page_id, url, html``) as packages under ``folder``
    and returns those that were completed: ``path, records``.

    Of pages with equal payloads the one with the largest id is a response,
    which the others revisit.  A null page is an empty payload, a null url has
    no target field."""
    folder = store_path(pages.sparkSession, folder)
    html = F.coalesce("html", F.lit(""))
    copied = (
        pages.select(F.sha1(html).alias("__digest"), "page_id")
        .groupBy("__digest").agg(F.max("page_id").alias("__first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n")
    )
    rows = (
        pages.select("page_id", "url", "html", F.sha1(html).alias("__digest"))
        .join(joinable(copied, 40), "__digest", "left")
        .select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("__first")), F.col("__first")))
    )
    return stored(rows.mapInArrow(partial(_packed, folder=folder), _PACKAGES))


class Member(NamedTuple):
    """A stored member of a ZIP archive: where its bytes lie."""

    name: str
    offset: int
    size: int


def stored_members(file: pa.NativeFile) -> dict[str, Member]:
    """The stored members of a ZIP archive, from its central directory.

    The end record may be followed by a comment of up to 64 KB; where a count,
    size or offset does not fit its field, the ZIP64 records have it."""
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)
    if end < 0:
        raise ValueError("not a ZIP archive: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[max(end - 20, 0) : end].startswith(b"PK\x06\x07"):
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack_from("<QQQ", file.read_at(56, at), 32)
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, packed, full, name_n, extra_n, comment_n = struct.unpack_from("<10xH8xIIHHH", directory, at)
        (local,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra, k = directory[at + 46 + name_n : at + 46 + name_n + extra_n], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            k += 4 + n
        if method == zipfile.ZIP_STORED:
            name_n, extra_n = struct.unpack("<HH", file.read_at(4, local + 26))
            found[name] = Member(name, local + 30 + name_n + extra_n, packed)
        at += 46 + struct.unpack_from("<H", directory, at + 28)[0] + len(extra) + comment_n
    return found


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``path, start, length`` of neighbouring records, from each index."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, name = file_system(path)
            with store.open_input_file(name) as file:
                members = stored_members(file)
                archive, index = members[ARCHIVE_MEMBER], members[INDEX_MEMBER]
                entries = [json.loads(x) for x in file.read_at(index.size, index.offset).splitlines()]
            starts, lengths = [], []
            for entry in entries:
                if not lengths or lengths[-1] >= RANGE_BYTES:
                    starts.append(archive.offset + entry["offset"])
                    lengths.append(0)
                lengths[-1] += entry["length"]
            yield pa.RecordBatch.from_pydict({"path": [path] * len(starts), "start": starts, "length": lengths})


def gzip_members(data: bytes) -> Iterator[bytes]:
    """Each gzip member of ``data``, unpacked."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            piece = view[at : at + (1 << 16)]
            parts.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        yield b"".join(parts)


def parsed_record(record: bytes) -> dict:
    """Fields of one WARC record as a row."""
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    number = lambda field: int(m[1]) if (m := re.search(r":(-?\d+)>$", fields.get(field, ""))) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"),
        "url": json.loads(fields[_WRITTEN_URL]) if _WRITTEN_URL in fields else fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": None if revisit else payload,
    }


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])
    for batch in batches:
        for path, start, length in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "length"))):
            store, name = file_system(path)
            with store.open_input_file(name) as file:
                data = file.read_at(length, start)
            rows = []
            for record in gzip_members(data):
                row = parsed_record(record)
                if row["payload"] is not None and payload_digest(row["payload"]) != row["payload_digest"]:
                    raise ValueError(f"{path}: the payload of page {row['page_id']} does not have its digest")
                rows.append(row if payloads else row | {"payload": None})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the packages whose ``path`` is given.  A revisit has no
    payload; ``refers_to`` names the page that has it.  Payloads are checked
    against their digests.

    The ranges to read are listed first and dealt to tasks by their size.  Adaptive
    execution would put them all into one, as it sees only how short the list is."""
    ranges = stored(packages.select("path").mapInArrow(_ranges, "path string, start long, length long"))
    count, size = ranges.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    cores = packages.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(count, max(cores, -(-size // TASK_BYTES))))
    return ranges.repartition(tasks).mapInArrow(partial(_read, payloads=payloads), _RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archive packages and read back from them."""
    packages = write_packages(read_table(spark, tables_dir, "pages"), fresh_path(spark, "web-archives"))
    return read_packages(packages, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
