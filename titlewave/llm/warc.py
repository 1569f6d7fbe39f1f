"""Web archives: write pages as WARC records, normalise whole-file gzip, read records back.

Some archives are compressed as one gzip stream, so no record can be read without all
before it. The normaliser inflates such a stream once, rewrites each record as a gzip
member of its own and writes a sidecar index of offsets; it holds one record at a time.

Archives lie below a shared folder that every executor can reach (any address that
Arrow's file systems open). A task writes files under new names and returns their
names, and only returned names are read, so files of a lost attempt are never seen.

A page whose payload repeats is a ``revisit``: it keeps its headers, which tell the
payload's size and digest, and refers to the page that holds the payload. Null pages
have an empty payload. Rows that repeat the largest id of equal payloads are all stored.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlewave.session import materialize, run_folder

#: Payloads of at least so many bytes are stored once.
SHARED_BYTES = 1000
CHUNK = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Pages in one archive.
ARCHIVE_PAGES = 20_000

INDEX = "archive string, offset long, length long, record_id string"


class Record(NamedTuple):
    """A record's headers by their names in lower case, and its block."""

    headers: dict[str, str]
    block: bytes


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One uncompressed record; a revisit holds the response's headers only. ``date`` is when the page was fetched."""
    digest = hashlib.sha1(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class Inflated:
    """Reads the plain bytes of a gzip file of one or many members, as far as asked."""

    def __init__(self, file: BinaryIO) -> None:
        self.file, self.held, self.rest = file, bytearray(), b""
        self.member = None

    def more(self) -> bool:
        """Inflate a bounded piece; false at the end of the file."""
        data = self.rest or self.file.read(CHUNK)
        if data and (self.member is None or self.member.eof):
            self.member = zlib.decompressobj(wbits=31)
        if self.member is None or (not data and self.member.eof):
            return False
        plain = self.member.decompress(data, CHUNK)
        if not data and not plain:
            raise EOFError("the archive ends inside a gzip member")
        self.held += plain
        self.rest = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        """Bytes up to and with ``mark``; empty at the end of the file."""
        start = 0
        while (found := self.held.find(mark, start)) < 0:
            start = max(0, len(self.held) - len(mark))
            if not self.more():
                if self.held:
                    raise EOFError("the archive ends inside a record")
                return b""
        return self.take(found + len(mark))

    def take(self, n: int) -> bytes:
        while len(self.held) < n:
            if not self.more():
                raise EOFError("the archive ends inside a record")
        data = bytes(self.held[:n])
        del self.held[:n]
        return data


def read_records(file: BinaryIO) -> Iterator[tuple[Record, bytes]]:
    """Every record of a compressed archive, parsed and as plain bytes."""
    source = Inflated(file)
    while head := source.until(b"\r\n\r\n"):
        lines = head.decode("utf-8", "replace").split("\r\n")
        pairs = (line.partition(":") for line in lines[1:])
        headers = {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}
        block = source.take(int(headers["content-length"]))
        yield Record(headers, block), head + block + source.take(4)


def _write_whole(folder: str, date: str):
    """Write each task's pages as archives of a single gzip stream; returns their names."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        names: list[str] = []
        out, packer, pages = None, None, 0
        for batch in batches:
            columns = [batch.column(name) for name in ("page_id", "url", "html", "refers_to")]
            for row in zip(*columns):
                if out is None or pages == ARCHIVE_PAGES:
                    if out is not None:
                        out.write(packer.flush())
                        out.close()
                    names.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                    out, packer, pages = store.open_output_stream(f"{root}/{names[-1]}", compression=None), zlib.compressobj(6, wbits=31), 0
                page_id, url, html, refers_to = (value.as_py() for value in row)
                out.write(packer.compress(page_record(page_id, url, (html or "").encode(), refers_to, date)))
                pages += 1
        if out is not None:
            out.write(packer.flush())
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["archive"])

    return write


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write ``page_id, url, html, refers_to`` below ``folder``; returns the names of the archives written.

    ``date`` is when the pages were fetched, such as ``2026-03-05T06:00:00Z``; by default now.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    written = pages.select("page_id", "url", "html", "refers_to").mapInArrow(_write_whole(folder, date), "archive string")
    return materialize(written, f"{folder}/written")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives record by record, each with a sidecar index; returns the index of all.

    The index holds ``archive, offset, length, record_id``; each archive's own part
    also lies beside it as a ``.idx`` file of tab-separated lines.
    """

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                new = f"records-{uuid.uuid4().hex}.warc.gz"
                offset, rows = 0, []
                with (
                    store.open_input_stream(f"{root}/{name}", compression=None) as source,
                    store.open_output_stream(f"{root}/{new}", compression=None) as out,
                    store.open_output_stream(f"{root}/{new}.idx", compression=None) as index,
                ):
                    for record, plain in read_records(source):
                        packer = zlib.compressobj(6, wbits=31)
                        member = packer.compress(plain) + packer.flush()
                        out.write(member)
                        rows.append((new, offset, len(member), record.headers["warc-record-id"]))
                        index.write("\t".join(map(str, rows[-1][1:])).encode() + b"\n")
                        offset += len(member)
                for first in range(0, len(rows), 10_000):
                    columns = list(zip(*rows[first : first + 10_000]))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["archive", "offset", "length", "record_id"])

    spread = archives.repartition(max(1, archives.count()), "archive")
    return materialize(spread.mapInArrow(rewrite, INDEX), f"{folder}/index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Headers of every indexed record: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Reads each record at its offset and checks a stored payload against its digest.
    """

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        opened, file = None, None
        for batch in batches:
            rows = []
            for name, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if name != opened:
                    opened, file = name, store.open_input_file(f"{root}/{name}")
                file.seek(offset)
                (record, _), = read_records(pa.BufferReader(file.read(length)))
                http, _, payload = record.block.partition(b"\r\n\r\n")
                size = int(http.rpartition(b"Content-Length: ")[2])
                kind, digest = record.headers["warc-type"], record.headers["warc-payload-digest"].removeprefix("sha1:")
                if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                    raise ValueError(f"{record.headers['warc-record-id']} in {name} does not match its digest")
                rows.append((number(record.headers["warc-record-id"]), size, digest, kind, number(record.headers.get("warc-refers-to"))))
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
            )

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return index.mapInArrow(read, schema)


def link_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, refers_to``: of equal payloads worth sharing, all but the largest id refer to it.

    Which page refers to which is worked out on ids and digests alone, and joined to the
    pages by id, so neither short pages nor the copies of a common one gather in a task.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    large = F.octet_length(payload) >= SHARED_BYTES
    keyed = pages.select("page_id", "url", "html", F.when(large, F.sha1(payload)).alias("digest"))
    narrow = keyed.where("digest is not null").select("page_id", "digest")
    groups = narrow.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    groups = groups.where("n > 1 and refers_to is not null").drop("n")
    revisits = narrow.join(groups, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()
    revisits = revisits.select(F.col("page_id").alias("other_id"), F.col("digest").alias("other_digest"), "refers_to")
    same = F.col("page_id").eqNullSafe(F.col("other_id")) & F.col("digest").eqNullSafe(F.col("other_digest"))
    return keyed.join(revisits, same, "left").select("page_id", "url", "html", "refers_to")


def _full_path(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme of the file system that Spark would use for it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return full.replace("file:/", "file:///", 1) if full.startswith("file:/") and not full.startswith("file://") else full


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``page_id, url, html`` below ``folder`` (by default a new shared one) and read everything back."""
    folder = _full_path(pages.sparkSession, folder or run_folder(pages.sparkSession, "archives"))
    return read_archives(normalise_archives(write_archives(link_revisits(pages), folder), folder), folder)
