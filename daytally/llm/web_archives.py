"""Read the records of web archives that are packaged as ZIP files, without unpacking them.

Such a package holds WARC files as stored (not compressed) members, under
``archive/``, and indexes of their records under ``indexes/``.  The ZIP directory,
with its 64-bit form for large packages, tells where each member lies, and the
index where each record lies in it.  A record is then read straight from its place.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.files import store_and_path
from daytally.session import materialize

READ_BYTES = 8 << 20
TASK_BYTES = 64 << 20

# ZIP structures, little-endian: end of the central directory, the pointer to its
# 64-bit form, that form, one directory entry, and what precedes a member's data.
END, END_MARK = struct.Struct("<4s4H2LH"), b"PK\x05\x06"
LOCATOR, LOCATOR_MARK = struct.Struct("<4sLQL"), b"PK\x06\x07"
END_64, END_64_MARK = struct.Struct("<4sQ2H2L4Q"), b"PK\x06\x06"
ENTRY, ENTRY_MARK = struct.Struct("<4s6H3L5H2L"), b"PK\x01\x02"
LOCAL, LOCAL_MARK = struct.Struct("<4s5H3L2H"), b"PK\x03\x04"
LONGEST_COMMENT = 0xFFFF
ELSEWHERE = 0xFFFFFFFF  # the value is in the 64-bit extra field
GZIP_MARK = b"\x1f\x8b"

RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, target_uri string, date string, "
    "refers_to string, payload binary, payload_bytes long, payload_digest string, intact boolean"
)

PAYLOAD = 5


def open_file(path: str) -> pa.NativeFile:
    """A file, by its path or URI, for reads at any place."""
    store, name = store_and_path(path)
    return store.open_input_file(name)


@dataclass(frozen=True)
class Member:
    name: str
    start: int
    size: int
    stored: bool


def _unpack(layout: struct.Struct, mark: bytes, data: bytes, at: int = 0) -> tuple:
    if len(data) < at + layout.size or data[at : at + 4] != mark:
        raise ValueError("not a ZIP file, or a damaged one")
    return layout.unpack_from(data, at)


def read_directory(file: pa.NativeFile) -> list[Member]:
    """The members of a ZIP file, from its central directory."""
    size = file.size()
    tail_at = max(0, size - END.size - LONGEST_COMMENT - LOCATOR.size)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(END_MARK)
    while end >= 0 and end + END.size + int.from_bytes(tail[end + END.size - 2 : end + END.size], "little") != len(tail):
        end = tail.rfind(END_MARK, 0, end)  # those four bytes stand in the comment
    _, _, _, _, count, length, start, _ = _unpack(END, END_MARK, tail, max(end, 0))
    if tail[max(0, end - LOCATOR.size) :].startswith(LOCATOR_MARK):
        large = _unpack(LOCATOR, LOCATOR_MARK, tail, end - LOCATOR.size)[2]
        count, length, start = _unpack(END_64, END_64_MARK, file.read_at(END_64.size, large))[-3:]
    directory, at, members = file.read_at(length, start), 0, []
    for _ in range(count):
        entry = _unpack(ENTRY, ENTRY_MARK, directory, at)
        method, packed, whole, name_bytes, extra_bytes, comment_bytes, offset = (entry[i] for i in (4, 8, 9, 10, 11, 12, 16))
        at += ENTRY.size
        name, extra = directory[at : at + name_bytes], directory[at + name_bytes : at + name_bytes + extra_bytes]
        at += name_bytes + extra_bytes + comment_bytes
        _, packed, offset = _sizes_64(extra, whole, packed, offset)
        local = _unpack(LOCAL, LOCAL_MARK, file.read_at(LOCAL.size, offset))
        members.append(Member(name.decode("utf-8", "replace"), offset + LOCAL.size + local[-2] + local[-1], packed, method == 0))
    return members


def _sizes_64(extra: bytes, *values: int) -> list[int]:
    """The values, those that do not fit 32 bits taken from the extra field that lists them in order."""
    while len(extra) >= 4:
        kind, length = struct.unpack_from("<2H", extra)
        if kind == 1:
            listed = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
            return [next(listed) if value == ELSEWHERE else value for value in values]
        extra = extra[4 + length :]
    return list(values)


class _Part(io.RawIOBase):
    """One member of a package as a file of its own."""

    def __init__(self, file: pa.NativeFile, member: Member):
        self._file, self._at, self._end = file, member.start, member.start + member.size

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self._file.read_at(min(len(buffer), self._end - self._at), self._at)
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)


def _indexed(file: pa.NativeFile, index: Member) -> Iterator[tuple[str, int, int]]:
    """WARC file name, offset and length of each record in an index, whose lines end in a JSON object with them."""
    lines = io.BufferedReader(_Part(file, index))
    if file.read_at(2, index.start) == GZIP_MARK:
        lines = gzip.GzipFile(fileobj=lines)
    for line in lines:
        if b"{" in line:
            entry = json.loads(line[line.index(b"{") :])
            if "filename" in entry:
                yield entry["filename"].rsplit("/", 1)[-1], int(entry["offset"]), int(entry["length"])


def _walked(file: pa.NativeFile, warc: Member) -> Iterator[tuple[int, int]]:
    """Offset and length of each record of a WARC file that no index covers."""
    at, end, data = warc.start, warc.start + warc.size, b""
    packed = file.read_at(2, at) == GZIP_MARK
    while at < end:
        begin = at
        if packed:  # each record is a gzip member of its own
            member = zlib.decompressobj(31)
            while not member.eof:
                data = data or file.read_at(min(1 << 16, end - at), at)
                if not data:
                    raise ValueError(f"{warc.name} ends inside a record")
                member.decompress(data)
                at, data = at + len(data) - len(member.unused_data), member.unused_data
        else:
            head = file.read_at(min(1 << 16, end - at), at).partition(b"\r\n\r\n")[0]
            at += len(head) + 4 + int(_fields(head)["content-length"]) + 4
        yield begin - warc.start, at - begin


def _fields(head: bytes) -> dict[str, str]:
    """The named fields below the first line of a header, names in lower case."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def locate_records(file: pa.NativeFile) -> np.ndarray:
    """Place in the package and length of every record, by place."""
    members = read_directory(file)
    warcs = {m.name.rsplit("/", 1)[-1]: m for m in members if m.name.endswith((".warc", ".warc.gz"))}
    indexes = [m for m in members if m.name.startswith("indexes/") and m.name.endswith((".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz"))]
    for member in [*warcs.values(), *indexes]:
        if not member.stored:
            raise ValueError(f"{member.name} is compressed by the package, so its records cannot be read in place")
    found: dict[str, list[tuple[int, int]]] = {}
    for index in indexes:
        for name, offset, length in _indexed(file, index):
            found.setdefault(name, []).append((offset, length))
    places = [
        np.array(found.get(name) or list(_walked(file, warc)), dtype=np.int64).reshape(-1, 2) + (warc.start, 0)
        for name, warc in warcs.items()
    ]
    return np.unique(np.concatenate([np.empty((0, 2), dtype=np.int64), *places]), axis=0)


def _digest(field: str | None) -> str | None:
    """The SHA-1 of a digest field in hexadecimal digits; such fields mostly have it in base 32."""
    kind, _, value = (field or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def parse_record(data: bytes) -> tuple:
    """A record's columns from record_type on; the payload is at PAYLOAD."""
    if data.startswith(GZIP_MARK):
        data = zlib.decompress(data, 31)
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload, http = block[: int(fields["content-length"])], {}
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(http_head)
    stated, digest = _digest(fields.get("warc-payload-digest")), None
    if fields["warc-type"] == "revisit":
        payload, size = None, int(http["content-length"]) if "content-length" in http else None
    else:
        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
    names = ("warc-type", "warc-record-id", "warc-target-uri", "warc-date", "warc-refers-to")
    return (*map(fields.get, names), payload, size, digest or stated, digest == stated if digest and stated else None)


def list_archives(spark: SparkSession, folder: str, pattern: str = "*.wacz") -> DataFrame:
    """The paths of all packages in a folder and the folders below it; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    return files.load(folder).select("path")


def read_web_archives(archives: DataFrame, path_col: str = "path") -> DataFrame:
    """All records of the packages whose paths or URIs are given.

    First every package's directory and indexes are read; a WARC file without an
    index is read through once to find its records.  Then tasks read records of
    about ``TASK_BYTES`` each, wherever they lie, so one large package is shared
    by many tasks.  Neighbouring records come in one read of up to ``READ_BYTES``.

    A revisit says that a page was the same as at an earlier capture: it has no
    payload, but the size and digest of the earlier one.  Null paths are left out,
    a path given twice is read twice.  A file that is no ZIP file, is cut off or has its WARC
    files compressed by the ZIP fails the job with its path.  Other columns of ``archives`` are not read.

    Returns path, offset (in the package), record_type, record_id, target_uri, date,
    refers_to, payload (of HTTP responses without their header), payload_bytes,
    payload_digest (SHA-1 in hexadecimal digits) and intact (whether the payload has
    the digest that its record states; null without one).
    """
    spark = archives.sparkSession

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            try:
                with open_file(path) as file:
                    places = locate_records(file)
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error
            read = (places.sum(axis=1) - places[:1, 0].sum()) // READ_BYTES
            for part in np.split(places, np.flatnonzero(np.diff(read)) + 1):
                if len(part):
                    columns = [[path], [part[:, 0]], [part[:, 1]], [part[:, 1].sum()]]
                    yield pa.record_batch([pa.array(c) for c in columns], ["path", "offsets", "lengths", "bytes"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        for row in (row for batch in batches for row in batch.to_pylist()):
            first = row["offsets"][0]
            with open_file(row["path"]) as file:
                data = file.read_at(row["offsets"][-1] + row["lengths"][-1] - first, first)
            records, size = [], 0
            for offset, length in zip(row["offsets"], row["lengths"]):
                record = parse_record(data[offset - first : offset - first + length])
                records.append((row["path"], offset, *record))
                size += len(record[PAYLOAD] or b"")
                if size > READ_BYTES:
                    yield _batch(records, names)
                    records, size = [], 0
            if records:
                yield _batch(records, names)

    paths = archives.select(F.col(path_col).alias("path")).where("path IS NOT NULL")
    schema = "path string, offsets array<long>, lengths array<long>, bytes long"
    located = materialize(spark, paths.mapInArrow(locate, schema), "record-places")
    total = located.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    spread = located.repartition(tasks, "path", F.element_at("offsets", 1))
    return spread.select("path", "offsets", "lengths").mapInArrow(read, RECORD_SCHEMA)


def _batch(records: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = {"offset": pa.int64(), "payload": pa.binary(), "payload_bytes": pa.int64(), "intact": pa.bool_()}
    return pa.record_batch([pa.array(c, types.get(n, pa.string())) for n, c in zip(names, zip(*records))], names)
