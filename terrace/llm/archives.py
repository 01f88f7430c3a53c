"""WARC records in ZIP packages: written per task, read by byte range.

A package is a ZIP file whose members are stored, not compressed: the records
(``archive/data.warc.gz``, one gzip member per record) and their index
(``indexes/index.jsonl``, offset and length of each record). The reader takes a
package's central directory, with its ZIP64 parts, from the end of the file,
finds the members there, and then reads ranges of records straight out of the
package, in parallel; nothing is extracted.

Packages lie in a folder that all executors reach, opened through Arrow's file
systems. Their paths travel in a DataFrame, so a package left by a task that was
lost and ran again is never read.
"""

from __future__ import annotations

import json
import struct
import urllib.parse
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.common import saved

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
RANGE_BYTES = 4 << 20  # of records read together
RECORD_COLUMNS = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


# Writing


def with_revisits(records: DataFrame, least: int = 100) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to`` to records of id, url and payload.

    Of records with equal payloads of at least ``least`` bytes, all but the one with
    the smallest id refer to it. A null payload counts as empty.
    """
    full = records.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("payload_digest", F.sha2("payload", 256))
    same = full.where(F.length("payload") >= least).groupBy(F.col("payload_digest").alias("digest"))
    first = same.agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    joined = full.join(first, F.col("payload_digest") == F.col("digest"), "left")
    return joined.select("id", "url", "payload", "payload_digest", F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to"))


def _record(id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record; a revisit keeps the HTTP headers, payload length included, only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{id}>",
        "WARC-Target-URI": None if url is None else urllib.parse.quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Refers-To": None if refers_to is None else f"<urn:record:{refers_to}>",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Write records (as from ``with_revisits``), one package per task, below
    ``folder``; returns their ``path``. Without rows there is no package."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("id", "url", "payload", "payload_digest", "refers_to"))))
        first = next(rows, None)
        if first is None:
            return
        system, place = fs.FileSystem.from_uri(folder)
        system.create_dir(place, recursive=True)
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with system.open_output_stream(f"{place}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                while first is not None:
                    packed = zlib.compress(_record(*first), 1, wbits=31)
                    member.write(packed)
                    index.append(json.dumps({"offset": at, "length": len(packed)}))
                    at += len(packed)
                    first = next(rows, None)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return saved(records.mapInArrow(run, "path string"))


# Reading


def _read(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """(start, size) of each stored member's data within a ZIP file.

    Sizes and offsets that do not fit 32 bits are taken from the ZIP64 records.
    Raises ValueError if there is no central directory.
    """
    length = file.size()
    tail_at = max(0, length - 65_557)  # the end record and its longest comment
    tail = _read(file, tail_at, length - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    entries, size, start = struct.unpack_from("<HII", tail, end + 10)
    locator = tail_at + end - 20
    if locator >= 0 and (found := _read(file, locator, 20))[:4] == b"PK\6\7":
        (at,) = struct.unpack_from("<Q", found, 8)
        entries, size, start = struct.unpack_from("<QQQ", _read(file, at, 56), 32)
    directory, at, out = _read(file, start, size), 0, {}
    for _ in range(entries):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra, stop = at + 46 + name_size, at + 46 + name_size + extra_size
        while extra + 4 <= stop:
            kind, extent = struct.unpack_from("<HH", directory, extra)
            if kind == 1:  # in this order, and only those that did not fit
                wide = iter(struct.unpack_from(f"<{extent // 8}Q", directory, extra + 4))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra += 4 + extent
        if method == 0:
            name_length, extra_length = struct.unpack("<HH", _read(file, header + 26, 4))
            out[name] = header + 30 + name_length + extra_length, packed
        at = stop + comment_size
    return out


def _ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring records of each package, grouped into ranges to read at once."""
    for batch in batches:
        out = []
        for path in batch["path"].to_pylist():
            system, place = fs.FileSystem.from_uri(path)
            with system.open_input_file(place) as file:
                members = stored_members(file)
                begin = end = members[RECORDS][0]
                lengths: list[int] = []
                for line in _read(file, *members[INDEX]).splitlines():
                    lengths.append(json.loads(line)["length"])
                    end += lengths[-1]
                    if end - begin >= RANGE_BYTES:
                        out.append({"path": path, "start": begin, "lengths": lengths})
                        begin, lengths = end, []
                out.append({"path": path, "start": begin, "lengths": lengths})
        yield pa.RecordBatch.from_pylist(out, pa.schema([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))]))


def parse_record(data: bytes) -> dict:
    """The fields of one record; the payload is null for a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    number = lambda name: int(fields[name].strip("<>").rsplit(":", 1)[1]) if name in fields else None
    url, revisit = fields.get("WARC-Target-URI"), fields["WARC-Type"] == "revisit"
    return {
        "id": number("WARC-Record-ID"), "url": url and urllib.parse.unquote(url), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(sizes[0]), "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2], "payload": None if revisit else payload,
    }


def read_packages(paths: DataFrame) -> DataFrame:
    """The records of the packages in column ``path``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        schema = pa.schema(list(zip((c.split()[0] for c in RECORD_COLUMNS.split(", ")), kinds)))
        for batch in batches:
            for path, start, lengths in zip(*(batch[c].to_pylist() for c in ("path", "start", "lengths"))):
                system, place = fs.FileSystem.from_uri(path)
                with system.open_input_file(place) as file:
                    data, at, out = _read(file, start, sum(lengths)), 0, []
                for length in lengths:
                    out.append(parse_record(zlib.decompress(data[at : at + length], wbits=31)))
                    at += length
                yield pa.RecordBatch.from_pylist(out, schema)

    ranges = saved(paths.mapInArrow(_ranges, "path string, start long, lengths array<long>"))
    return ranges.repartition(max(1, ranges.count())).mapInArrow(run, RECORD_COLUMNS)
