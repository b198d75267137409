"""Web archives: writing pages as WARC records and reading damaged archives.

Every record is a gzip member of its own, so a reader can start at any of
them. The reader checks each record (gzip checksum, WARC header, declared
length, payload digest). When a check fails it searches for the next member or
version line that yields a valid record, goes on from there, and reports the
bytes in between as a gap instead of losing the rest of the file. Archives of
other writers may hold many records in one member: there the search goes on in
the unpacked bytes, and a member that breaks off gives the records before.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deposit_analytics.sources.working import stored

FILE_BYTES = 128 << 20
MIN_REVISIT_BYTES = 100
MAX_HEADER_BYTES = 1 << 20
BLOCK = 1 << 18
#: Unpacked bytes up to which a gzip member is unpacked once instead of twice.
SMALL_MEMBER = 4 << 20
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
_PLAIN_START = re.compile(rb"WARC/1\.")
_VERSION = re.compile(rb"WARC/1\.[01]\r?\n")

MANIFEST = "path string, records long, bytes long"
RECORDS = ("archive string, offset long, length long, gap string, record_type string, "
           "record_id string, refers_to string, uri string, payload_digest string, "
           "payload_bytes long, payload binary")


class DamagedRecord(ValueError):
    """A record failed one of the reader's checks."""


def record_bytes(record_id: str, uri: str | None, payload: bytes, digest: str, size: int,
                 date: str, refers_to: str | None) -> bytes:
    """One WARC record; with ``refers_to`` a revisit that stores no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" + \
        b"Content-Length: %d\r\n\r\n" % size
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
            f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if uri:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", uri))
    if refers_to:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", id_prefix: str = "urn:page:",
                   date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES,
                   level: int = 3) -> DataFrame:
    """Write one record per row into ``folder`` and return the manifest
    ``path, records, bytes`` of complete archives.

    Of rows with equal payloads of at least 100 bytes, those with the
    smallest id hold the payload and the others refer to it. Null payloads are
    empty; null URLs leave their header out. A task that is run again writes
    new files, and only files of finished tasks are in the manifest. An empty
    table gives an empty manifest.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("_order"),
                        F.col(url_col).alias("uri"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    repeated = (rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
                .agg(F.min("_order").alias("_first"), F.count(F.lit(1)).alias("_rows"))
                .where("_rows > 1").select("digest", "_first"))
    refers_to = F.when(~F.col("_order").eqNullSafe(F.col("_first")), F.col("_first").cast("string"))
    planned = rows.join(repeated, "digest", "left").select(
        "id", "uri", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, records, done = None, "", 0, []
        for batch in batches:
            for id_, uri, text, digest, first in zip(*(batch.column(i) for i in range(5))):
                if out is None:
                    path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                body = text.as_buffer().to_pybytes()
                packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                first = first.as_py()
                out.write(packer.compress(record_bytes(
                    f"{id_prefix}{id_.as_py() or ''}", uri.as_py(), body, digest.as_py(), len(body),
                    date, first and f"{id_prefix}{first}")) + packer.flush())
                records += 1
                if out.tell() >= file_bytes:
                    done.append((path, records, out.tell()))
                    out.close()
                    out = None
        if out is not None:
            done.append((path, records, out.tell()))
            out.close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)],
                                             ["path", "records", "bytes"])

    return stored(planned.mapInArrow(write, MANIFEST), "archive-manifest")


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").splitlines()[1:]
             if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _check_digest(declared: str, payload: bytes) -> None:
    kind, _, value = declared.partition(":")
    if kind.lower() == "sha256" and len(value) == 64:
        good = hashlib.sha256(payload).hexdigest() == value.lower()
    elif kind.lower() == "sha1" and len(value) == 32:
        good = b32encode(hashlib.sha1(payload).digest()).decode() == value.upper()
    else:
        return
    if not good:
        raise DamagedRecord("payload digest")


class _Source:
    """Random access to a file, or to bytes in memory, by offset."""

    def __init__(self, handle=None, data: bytes = b""):
        self.handle, self.held, self.start = handle, data, 0
        self.size = handle.size() if handle else len(data)

    def read(self, offset: int, count: int) -> bytes:
        count = min(count, self.size - offset)
        if count <= 0:
            return b""
        if not self.start <= offset <= offset + count <= self.start + len(self.held):
            # Small records follow each other, so what comes next is read along.
            ahead = min(max(count, 4 * BLOCK), self.size - offset)
            self.held, self.start = self.handle.read_at(ahead, offset), offset
        return self.held[offset - self.start:offset - self.start + count]

    def forget(self, offset: int) -> None:
        """Nothing before ``offset`` will be read again."""


class _Member(_Source):
    """The first ``size`` unpacked bytes of a large gzip member, unpacked as far
    as they are read and held from the current record on."""

    def __init__(self, source: _Source, offset: int, size: int):
        self.pieces, self.size = _unpacked(source, offset), size
        self.held, self.start = bytearray(), 0

    def read(self, offset: int, count: int) -> bytes:
        stop = min(offset + count, self.size)
        while self.start + len(self.held) < stop:
            self.held += next(self.pieces)[0]
        return bytes(self.held[offset - self.start:max(offset, stop) - self.start])

    def forget(self, offset: int) -> None:
        dropped = min(offset - self.start, len(self.held))
        del self.held[:dropped]
        self.start += dropped


def _plain_record(source: _Source, offset: int) -> tuple[int, dict]:
    """The record whose version line is at ``offset``, and where it ends."""
    head = b""
    while (end := head.find(b"\r\n\r\n")) < 0:
        if len(head) >= MAX_HEADER_BYTES or offset + len(head) >= source.size:
            raise DamagedRecord("header")
        head += source.read(offset + len(head), 4096)
    fields = _headers(head[:end])
    length = fields.get("content-length", "")
    if not _VERSION.match(head) or not length.isdigit() or "warc-type" not in fields:
        raise DamagedRecord("header")
    start = offset + end + 4
    stop = start + int(length)
    if source.read(stop, 4) != b"\r\n\r\n":
        raise DamagedRecord("length")
    block, http = source.read(start, int(length)), {}
    if fields.get("content-type", "").startswith("application/http"):
        lines, _, block = block.partition(b"\r\n\r\n")
        http = _headers(lines)
    declared, revisit = fields.get("warc-payload-digest", ""), fields["warc-type"] == "revisit"
    if not revisit:
        _check_digest(declared, block)
    stated = http.get("content-length", "")
    return stop + 4, {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "uri": fields.get("warc-target-uri"),
        "payload_digest": declared.partition(":")[2] or hashlib.sha256(block).hexdigest(),
        "payload_bytes": int(stated) if revisit and stated.isdigit() else len(block),
        "payload": None if revisit else block,
    }


def _output_before_error(unpack, piece: bytes) -> bytes:
    """All that ``unpack`` gives for a ``piece`` on which it fails."""
    parts = []
    while len(piece) > 1:
        half, trial = piece[:len(piece) // 2], unpack.copy()
        try:
            parts.append(trial.decompress(half))
        except zlib.error:
            piece = half
        else:
            unpack, piece = trial, piece[len(half):]
    try:
        while out := unpack.decompress(piece, 1):
            parts.append(out)
            piece = unpack.unconsumed_tail
    except zlib.error:
        pass
    return b"".join(parts)


def _unpacked(source: _Source, offset: int) -> Iterator[tuple[bytes, int, bool]]:
    """The content of the gzip member at ``offset`` in pieces of at most ``BLOCK``
    bytes, each with where its packed form ends and whether the member ends there."""
    unpack, at, piece, out = zlib.decompressobj(31), offset, b"", b""
    while not unpack.eof:
        if not piece and len(out) < BLOCK:
            piece = source.read(at, BLOCK)
            if not piece:
                return
            at += len(piece)
        before = unpack.copy()
        try:
            out = unpack.decompress(piece, BLOCK)
        except zlib.error:
            yield _output_before_error(before, piece), at, False
            return
        # At the end of a member, what follows it may stand in unconsumed_tail as well.
        piece = unpack.unused_data if unpack.eof else unpack.unconsumed_tail
        yield out, at - len(piece), unpack.eof


def _packed_end(source: _Source, offset: int, count: int) -> int:
    """Where the packed form of the first ``count`` bytes of a member ends."""
    unpack, at = zlib.decompressobj(31), offset
    count -= 1  # the unpacker looks one symbol ahead, which may be damaged
    while count:
        piece = unpack.unconsumed_tail or source.read(at, BLOCK)
        at += 0 if unpack.unconsumed_tail else len(piece)
        count -= len(unpack.decompress(piece, count))
    return at - len(unpack.unconsumed_tail)


def _without_echoes(rows: Iterable[dict]) -> Iterator[dict]:
    """``rows`` of a broken member without repeated records: damaged bytes may
    unpack to copies of what came before them."""
    seen = set()
    for row in rows:
        key = (row.get("record_id"), row.get("record_type"), row.get("payload_digest"))
        if "gap" in row or key not in seen:
            yield row
        seen.add(key)


def _records_at(source: _Source, offset: int) -> tuple[int, Iterable[dict], bool]:
    """The records of the gzip member or the plain record at ``offset``, where
    they end, and whether the member is whole.

    Gaps between the records of a member are among them. A broken member with a
    single record is damaged as a whole, since its checksum was that record's.
    A first pass over a member finds its end; only a small one is kept from it,
    a larger one is unpacked again record by record.
    """
    if source.read(offset, 2) != b"\x1f\x8b":
        end, record = _plain_record(source, offset)
        return end, [record], True
    end, size, whole, small = offset, 0, False, bytearray()
    for piece, end, whole in _unpacked(source, offset):
        size += len(piece)
        if size <= SMALL_MEMBER:
            small += piece

    def rows(count: int) -> Iterator[dict]:
        return salvage(_Source(data=bytes(small[:count])) if size <= SMALL_MEMBER
                       else _Member(source, offset, count), packed=False)

    if whole:
        found = rows(size)
        first = list(islice(found, 2))  # a gap is followed by a record, if by anything
        if len(first) == 1 and "gap" in first[0]:
            raise DamagedRecord(first[0]["gap"])
        return end, chain(first, found), True
    reach = records = 0
    for row in _without_echoes(rows(size)):
        if "gap" not in row:
            records, reach, length = records + 1, row["offset"] + row["length"], row["length"]
    if not records or length == size:
        raise DamagedRecord("gzip")
    return _packed_end(source, offset, reach), _without_echoes(rows(reach)), False


def _next_start(source: _Source, offset: int, start: re.Pattern = _RECORD_START) -> int:
    """Where the next gzip member or version line may begin, else the file's end."""
    while offset < source.size:
        block = source.read(offset, BLOCK)
        if found := start.search(block):
            return offset + found.start()
        if len(block) < BLOCK:
            break
        offset += len(block) - 6  # a start may lie across two blocks
    return source.size


def salvage(source: _Source, packed: bool = True) -> Iterator[dict]:
    """Every valid record of one archive, in order, and every gap between them.

    Records and gaps within one gzip member have the offset and length of the
    member, or of its readable part. ``packed`` is false for a member's content,
    where only plain records are looked for.
    """
    offset, gap, reason = 0, None, ""
    while offset < source.size:
        source.forget(offset)
        try:
            if packed:
                end, rows, whole = _records_at(source, offset)
            else:
                end, record = _plain_record(source, offset)
                rows, whole = [record], True
        except DamagedRecord as error:
            if gap is None:
                gap, reason = offset, str(error)
            offset = _next_start(source, offset + 1, _RECORD_START if packed else _PLAIN_START)
            continue
        if gap is not None:
            yield {"offset": gap, "length": offset - gap, "gap": reason}
            gap = None
        for row in rows:
            yield row | {"offset": offset, "length": end - offset}
        offset = end
        if not whole:
            gap, reason = end, "gzip"
            offset = _next_start(source, end)
    if gap is not None:
        yield {"offset": gap, "length": source.size - gap, "gap": reason}


def read_archives(archives: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """Records and gaps of the archives named in column ``path``.

    A row with ``gap`` set tells which check failed and the ``length`` bytes
    quarantined from ``offset``; all its other fields are null. ``folder``
    names the file system (any URI on it). Each archive is read by one task, which
    holds one record at a time, also of archives packed as a single gzip member (a
    record whose damaged length claims more is held as far as it claims); payloads are only returned on request. Missing files fail
    the job, empty ones have no records.
    """
    names = [part.split()[0] for part in RECORDS.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(n, kinds[part.split()[1]]) for n, part in zip(names, RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(folder)
        rows, held = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_file(path) as handle:
                    for row in salvage(_Source(handle)):
                        if not with_payload:
                            row.pop("payload", None)
                        rows.append(row | {"archive": path})
                        held += len(row.get("payload") or b"") + 500
                        if held >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.select("path").repartition(
        archives.sparkSession.sparkContext.defaultParallelism * 4)
    return spread.mapInArrow(read, RECORDS)
