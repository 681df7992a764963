"""WARC archives written from and read back into a table of payload chunks.

A chunk row carries its record's identifier, a chunk number and at most
``CHUNK_BYTES`` of payload, so neither the writer nor the reader ever holds a
whole oversized record. The reader adds the running length and SHA-256 digest of
the payload up to each chunk; those of a record's last chunk describe it whole.
Records are gzip members of their own, as the format recommends. A payload that
another page already delivered is stored once, as a response; the other records
are revisits that refer to it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.batches import use_small_batches
from subledger.llm.streams import open_reader, open_writer
from subledger.session import new_work_dir
from subledger.storage import materialize

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
SHORTEST_SHARED = 100
RECORD_ID = "urn:x-page:"
CHUNKS = ("page_id long, record_type string, refers_to long, chunk_no long, chunk binary, bytes_so_far long, "
          "digest_so_far string, is_last boolean")


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of ``pages`` (page_id, url, html), one row for each chunk, in order within a record.

    NULL html is an empty payload. Of records with equal payloads of at least
    100 bytes, the one with the smallest page_id is the response and the others
    are revisits, which have a single chunk without data. Pages without an id
    are never referred to.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    records = (pages.select("page_id", "url", payload.alias("payload"))
               .withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload").cast("long")))
    first = (records.where(F.col("size") >= SHORTEST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first_id"))
             .where("first_id is not null"))
    revisit = (F.col("size") >= SHORTEST_SHARED) & F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    last = F.when(revisit | (F.col("size") == 0), 0).otherwise(F.floor((F.col("size") - 1) / chunk_bytes)).cast("int")
    return (records.join(first, "digest", "left").withColumn("is_revisit", revisit)
            .select("*", F.explode(F.sequence(F.lit(0), last)).alias("chunk_no"), last.alias("last_no"))
            .select("page_id", "url", "digest", "size", F.when(F.col("is_revisit"), F.col("first_id")).alias("refers_to"),
                    "chunk_no", (F.col("chunk_no") == F.col("last_no")).alias("is_last"),
                    F.when(F.col("is_revisit"), F.lit(b"")).otherwise(
                        F.substr("payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes))).alias("chunk")))


def _header(row: dict, date: str) -> bytes:
    """The WARC and HTTP headers of a record; the HTTP length is that of the full payload, also for a revisit."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['size']}\r\n\r\n").encode()
    stored = row["size"] if row["refers_to"] is None else 0
    uri = re.sub(r"\s", "%20", row["url"] or "")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if row['refers_to'] is None else 'revisit'}",
             f"WARC-Record-ID: <{RECORD_ID}{'' if row['page_id'] is None else row['page_id']}>",
             f"WARC-Target-URI: {uri}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{row['digest']}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + stored}"]
    if row["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{row['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + http


def write_archives(chunks: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write a chunk table as ``.warc.gz`` files below ``folder``; return ``path``, ``records`` of the finished files.

    Each task writes files of its own under fresh names, so a repeated or lost
    task leaves nothing that is read later: only returned paths count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, out, packer, records, written = [], None, None, 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                for row in batch.slice(start, 64).to_pylist():
                    if row["chunk_no"] == 0:
                        if out is None:
                            path, records, written = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                            out = open_writer(path)
                        packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                        written += out.write(packer.compress(_header(row, date)))
                    written += out.write(packer.compress(row["chunk"]))
                    if row["is_last"]:
                        written += out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                        records += 1
                        if written >= ARCHIVE_BYTES:
                            out.close()
                            done.append((path, records))
                            out = None
        if out is not None:
            out.close()
            done.append((path, records))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()),
                                          pa.array([n for _, n in done], pa.int64())], names=["path", "records"])

    use_small_batches(chunks.sparkSession)
    return materialize(chunks.mapInArrow(write, "path string, records long"), f"{folder}/_files")


class _Members:
    """Sequential reader over the concatenated gzip members of an archive."""

    def __init__(self, source: pa.NativeFile):
        self._source, self._inflate, self._raw, self._data = source, zlib.decompressobj(31), b"", b""

    def _more(self) -> bool:
        while True:
            if self._inflate.eof:
                self._raw, self._inflate = self._inflate.unused_data, zlib.decompressobj(31)
            if not self._raw:
                self._raw = self._source.read(1 << 18)
                if not self._raw:
                    return False
            data = self._inflate.decompress(self._raw, 1 << 20)
            self._raw = self._inflate.unconsumed_tail
            if data:
                self._data += data
                return True

    def until(self, mark: bytes) -> bytes:
        """Everything before ``mark``, which is skipped; empty at the end of the archive."""
        while (at := self._data.find(mark)) < 0:
            if not self._more():
                if self._data:
                    raise ValueError("the archive ends within a record")
                return b""
        found, self._data = self._data[:at], self._data[at + len(mark):]
        return found

    def take(self, size: int) -> bytes:
        """Exactly ``size`` bytes."""
        while len(self._data) < size:
            if not self._more():
                raise ValueError("the archive ends within a record")
        found, self._data = self._data[:size], self._data[size:]
        return found


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _page_id(value: str | None) -> int | None:
    digits = (value or "").strip("<>").removeprefix(RECORD_ID)
    return int(digits) if digits else None


def record_chunks(source: pa.NativeFile, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The chunk rows of one archive. A stored payload that does not match its digest raises an error."""
    stream = _Members(source)
    while head := stream.until(b"\r\n\r\n"):
        warc = _fields(head)
        http_head = stream.until(b"\r\n\r\n")
        left = int(warc["content-length"]) - len(http_head) - 4
        kind, refers_to, page_id = warc["warc-type"], _page_id(warc.get("warc-refers-to")), _page_id(warc["warc-record-id"])
        digest = warc["warc-payload-digest"].removeprefix("sha256:")
        if kind == "revisit":
            yield page_id, kind, refers_to, 0, b"", int(_fields(http_head)["content-length"]), digest, True
        else:
            running, number, size = hashlib.sha256(), 0, 0
            while True:
                chunk = stream.take(min(left, chunk_bytes))
                running.update(chunk)
                left, size = left - len(chunk), size + len(chunk)
                if not left and running.hexdigest() != digest:
                    raise ValueError(f"the payload of record {page_id} does not match its digest")
                yield page_id, kind, None, number, chunk, size, running.hexdigest(), not left
                number += 1
                if not left:
                    break
        stream.take(4)


def read_archives(files: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunk table stored in archives; ``files`` has a column ``path``. Without data, only each last chunk's figures.

    Archives are spread over the tasks; one archive is read by one task, in chunks.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        names = [part.split()[0] for part in CHUNKS.split(", ")]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with open_reader(path) as source:
                    for row in record_chunks(source):
                        if not with_data:
                            if not row[-1]:
                                continue
                            row = (*row[:4], None, *row[5:])
                        rows.append(row)
                        held += len(row[4] or b"")
                        if held >= 16 * CHUNK_BYTES or len(rows) >= 10_000:
                            yield table(rows)
                            rows, held = [], 0
                if rows:
                    yield table(rows)

    tasks = max(1, files.count())
    return files.select("path").repartition(tasks).mapInArrow(read, CHUNKS)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, read the archives back and describe each record from what they hold."""
    files = write_archives(payload_chunks(spark.read.parquet(f"{tables}/pages.parquet")), new_work_dir(spark, "warc"))
    return (read_archives(files, with_data=False).where("is_last")
            .select("page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
                    "record_type", "refers_to"))
