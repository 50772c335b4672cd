"""WARC archives of crawled pages, written in parallel with the same bytes each time.

Pages are sorted by id into ranges of about equal size.  A range is written record by record, each
its own gzip member, and a new file starts when the last has reached its compressed size.  Headers
and digests are made anew from the page.  Files are written under temporary names and renamed when
complete; the manifest lists those that belong to the archive, so what a lost task leaves behind is
never read.

Of pages with equal payloads the one with the largest id is a response and the others are revisits
of it.  A null payload counts as empty; a null id is written as an empty one, always a response."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as filesystems
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.shared import kept
from lakeforge.session import fresh_dir

FILE_BYTES = 256_000_000  # compressed size after which a file ends
# Payload in one sorted range: a table is cut into the usual number of ranges while they lie between
# these sizes.  Large tables get ranges of several files each, so that few files end early.
LEAST_RANGE_BYTES, MOST_RANGE_BYTES, USUAL_RANGES = 64_000_000, 4_000_000_000, 200
SAMPLE = 100  # ids looked at for each range
DATE = "2000-01-01T00:00:00Z"  # the same in every run, unless the caller gives the crawl's date
ID = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long, sha1 string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers, and so the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = "" if page_id is None else page_id
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID}{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"{ID}{name}", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{ID}{refers_to}>"}
    block = http + payload if refers_to is None else http
    headers |= {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": len(block)}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), "", ""]).encode() + block + b"\r\n\r\n"


class ArchiveFile:
    """A file that gets its name when it is complete."""

    def __init__(self, folder: str, name: str):
        self.files, self.folder = filesystems.FileSystem.from_uri(folder)
        self.name, self.temporary = name, f"{self.folder}/.{name}.{uuid.uuid4().hex}"
        self.stream = self.files.open_output_stream(self.temporary, compression=None)
        self.records = self.bytes = 0
        self.sha1 = hashlib.sha1()

    def write(self, data: bytes) -> None:
        member = zlib.compressobj(6, zlib.DEFLATED, 31)  # a gzip member without a time stamp
        packed = member.compress(data) + member.flush()
        self.stream.write(packed)
        self.sha1.update(packed)
        self.records, self.bytes = self.records + 1, self.bytes + len(packed)

    def close(self) -> tuple[str, int, int, str]:
        self.stream.close()
        final = f"{self.folder}/{self.name}"
        if self.files.get_file_info(final).type == filesystems.FileType.NotFound:
            self.files.move(self.temporary, final)
        else:  # another attempt at this task has written the same bytes
            self.files.delete_file(self.temporary)
        return self.name, self.records, self.bytes, self.sha1.hexdigest()


def range_ends(pages: DataFrame, range_bytes: int | None) -> np.ndarray:
    """The first id of each range but the first, so that ranges hold about equally many bytes.

    They come from pages chosen by a hash of their id, so the same pages always give the same ranges,
    and ids far away from all others change nothing."""
    size = F.coalesce(F.octet_length("payload"), F.lit(0)) + 500
    sums = pages.agg(F.count("id").alias("rows"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()
    range_bytes = range_bytes or min(MOST_RANGE_BYTES, max(LEAST_RANGE_BYTES, sums.bytes // USUAL_RANGES))
    ranges = -(-sums.bytes // range_bytes)
    if ranges < 2 or not sums.rows:
        return np.zeros(0, np.int64)
    share = int(1_000_000_000 * min(1.0, SAMPLE * ranges / sums.rows)) + 1
    chosen = pages.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000_000)) < share).groupBy("id").agg(F.sum(size).cast("long").alias("bytes"))
    sample = chosen.where("id IS NOT NULL").toArrow().sort_by("id")
    upto = np.cumsum(sample["bytes"].to_numpy())
    if not len(upto):
        return np.zeros(0, np.int64)
    cuts = np.searchsorted(upto, upto[-1] * np.arange(1, ranges) / ranges, "right")
    return np.unique(sample["id"].to_numpy()[np.minimum(cuts, len(upto) - 1)])


def range_of(pages: DataFrame, range_bytes: int | None) -> tuple[Column, int]:
    """The number of each page's range, and how many there are.  Pages without an id are in the first."""
    ends = range_ends(pages, range_bytes)
    shared = pages.sparkSession.sparkContext.broadcast(ends)

    @F.arrow_udf("int")
    def number(ids: pa.Array) -> pa.Array:
        found = np.searchsorted(shared.value, pc.fill_null(ids, np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), "right")
        return pa.array(found, pa.int32())

    return (number(F.col("id")) if len(ends) else F.lit(0)), len(ends) + 1


def revisits(pages: DataFrame) -> DataFrame:
    """(id, sha1, refers_to) of the pages whose payload a page with a larger id has too."""
    digests = pages.select("id", F.sha1(F.coalesce("payload", F.lit("")).cast("binary")).alias("sha1"))
    shared = digests.groupBy("sha1").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return digests.join(shared, "sha1").where("id <> refers_to").select("id", "sha1", "refers_to").distinct()


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  file_bytes: int = FILE_BYTES, range_bytes: int | None = None, date: str = DATE) -> DataFrame:
    """Write all pages to the new ``folder`` and return the manifest: file, records, bytes, sha1."""
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload"))
    number, ranges = range_of(rows, range_bytes)
    # What a page refers to sorts right before it, so the pages themselves are shuffled just once.
    notes = kept(revisits(rows), "revisits").select("id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("payload"), "sha1", "refers_to")
    both = rows.select("id", "url", "payload", F.lit(None).cast("string").alias("sha1"), F.lit(None).cast("long").alias("refers_to")).union(notes)
    ordered = both.withColumn("range", number).repartitionByRange(ranges, "range").sortWithinPartitions("range", "id", F.col("sha1").isNull(), "payload", "url")
    files, path = filesystems.FileSystem.from_uri(folder)
    files.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, file, at, part, noted, of = [], None, None, 0, {}, None
        for batch in batches:
            for row in zip(*(batch[c] for c in ("range", "id", "url", "payload", "sha1", "refers_to"))):
                number, page_id, url, payload, sha1, refers_to = (x.as_py() for x in row)
                if page_id != of:
                    noted, of = {}, page_id
                if sha1 is not None:
                    noted[sha1] = refers_to
                    continue
                if file and (number != at or file.bytes >= file_bytes):
                    done.append(file.close())
                    file, part = None, part + 1 if number == at else 0
                if not file:
                    file, at = ArchiveFile(folder, f"pages-{number:06}-{part:04}.warc.gz"), number
                raw = (payload or "").encode()
                file.write(record(page_id, url, raw, noted.get(hashlib.sha1(raw).hexdigest()) if noted else None, date))
        if file:
            done.append(file.close())
        if done:
            yield pa.record_batch([pa.array(x) for x in zip(*done)], ["file", "records", "bytes", "sha1"])

    return kept(ordered.mapInArrow(write, MANIFEST), "manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open archive file, one at a time."""
    plain = gzip.GzipFile(fileobj=stream)
    while line := plain.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        headers = {}
        while (line := plain.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = plain.read(int(headers["content-length"]))
        if f"sha1:{digest(block)}" != headers["warc-block-digest"] or plain.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers['warc-record-id']} is damaged")
        yield headers, block


def read_archive(manifest: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """One row for each record of the files in the manifest, and its payload if asked for."""

    def row(headers: dict[str, str], block: bytes) -> tuple:
        number = lambda name: int(x) if (x := headers.get(name, "").strip("<>").removeprefix(ID)) else None
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(http.lower().partition(b"content-length:")[2].split()[0])
        found = headers["warc-payload-digest"].removeprefix("sha1:")
        if headers["warc-type"] == "response" and (len(payload), digest(payload)) != (length, found):
            raise ValueError(f"the payload of {headers['warc-record-id']} is damaged")
        return number("warc-record-id"), headers["warc-target-uri"], headers["warc-type"], number("warc-refers-to"), length, found, payload

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), *([("payload", pa.binary())] if payloads else [])])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = filesystems.FileSystem.from_uri(folder)
        for name in (x.as_py() for batch in batches for x in batch["file"]):
            rows = []
            with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for found in read_records(stream):
                    rows.append(row(*found)[: len(schema)])
                    if len(rows) == 1000:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    each = manifest.select("file").repartition(max(1, manifest.count()))
    return each.mapInArrow(read, RECORDS + (", payload binary" if payloads else ""))


def archive_and_read(pages: DataFrame, **options) -> DataFrame:
    """A new archive of the pages in the shared folder, read back record by record."""
    folder = fresh_dir(pages.sparkSession, "warc")
    return read_archive(write_archive(pages, folder, **options), folder)
