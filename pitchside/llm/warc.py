"""Write pages as WARC archives, make them seekable, and read them back.

An archive compressed as one gzip stream can only be read from its start. The
normaliser inflates such a file once, writes every record as a gzip member of its own,
and lists where each begins; readers then fetch single records.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.batches import file_system, small_batches, written
from pitchside.session import scratch_dir

# Shorter payloads are stored again each time, longer ones once.
REVISITED_FROM = 1000
# A task begins a new archive after so many bytes of payload.
ARCHIVE_BYTES = 256 << 20
LEVEL = 5
_CHUNK = 1 << 20
# A field of revisits: the size of the payload that they don't repeat.
_FULL_LENGTH = "X-Payload-Length"
_INDEX = "archive string, offset long, length long, page_id long, record_type string, refers_to long"


def mark_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(`page_id`, `url`, `payload`, `digest`, `refers_to`): what each page's record holds.

    Of equal payloads from REVISITED_FROM bytes on, the largest page id is stored and
    the others refer to it. A null html is an empty payload. Pages without an id are always
    stored, and so are repeated rows of the page that others refer to.
    """
    payload = F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Only ids and digests meet by digest; payloads then find their page's answer, however many are equal.
    large = rows.filter(F.octet_length("payload") >= REVISITED_FROM).select("page_id", "digest").distinct()
    stored = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = large.join(stored, "digest").filter("page_id != refers_to").select("page_id", "digest", "refers_to")
    return rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    kept = b"" if refers_to is not None else payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>", f"{_FULL_LENGTH}: {len(payload)}"]),
        f"Content-Length: {len(kept)}",
    ]
    return "\r\n".join([*head, "", ""]).encode() + kept + b"\r\n\r\n"


class _Whole:
    """A file that gets its name only when it is complete, so that a repeated task replaces it."""

    def __init__(self, path: str):
        self.system, self.path = file_system(path)
        self.draft = f"{self.path}.{TaskContext.get().taskAttemptId()}"
        self.file = self.system.open_output_stream(self.draft, compression=None)

    def close(self) -> None:
        self.file.close()
        self.system.move(self.draft, self.path)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of `mark_revisits` to archives of one gzip stream each; returns their paths."""
    system, path = file_system(folder)
    system.create_dir(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, archive, held = [], None, 0
        for batch in small_batches(batches, 64):
            for row in batch.to_pylist():
                if archive is None:
                    name = f"{folder}/pages-{TaskContext.get().partitionId():05d}-{len(done):04d}.warc.gz"
                    archive, held = _Whole(name), 0
                    stream = gzip.GzipFile(fileobj=archive.file, mode="wb", compresslevel=LEVEL, mtime=0, filename="")
                    done.append(name)
                stream.write(_record(**row))
                held += len(row["payload"])
                if held >= ARCHIVE_BYTES:
                    stream.close()
                    archive.close()
                    archive = None
        if archive is not None:
            stream.close()
            archive.close()
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], names=["archive"])

    return written(records.mapInArrow(run, "archive string"), "archives")


def _inflate(file: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one or several members, chunk by chunk."""
    inflater = zlib.decompressobj(31)
    while data := file.read(_CHUNK):
        while data:
            yield inflater.decompress(data, _CHUNK)
            data = inflater.unconsumed_tail
            if inflater.eof:
                data, inflater = inflater.unused_data, zlib.decompressobj(31)


def _records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Each record's header fields, its bytes, and where its payload begins in them."""
    held = bytearray()
    size = begin = None
    head: dict[str, str] = {}
    for chunk in chunks:
        held += chunk
        while True:
            if size is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                lines = held[:end].decode().split("\r\n")[1:]
                head = dict(line.split(": ", 1) for line in lines)
                begin, size = end + 4, end + 8 + int(head["Content-Length"])
            if len(held) < size:
                break
            yield head, bytes(held[:size]), begin
            del held[:size]
            size = None


def _page(field: str | None) -> int | None:
    number = (field or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives record by record into `folder`; returns the index of all records.

    Beside each archive lies its index as a text file: offset, length and record id.
    """
    system, path = file_system(folder)
    system.create_dir(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                source, name = file_system(archive)
                target = f"{folder}/{archive.rsplit('/', 1)[1]}"
                out, sidecar, offset, rows = _Whole(target), _Whole(f"{target}.idx"), 0, []
                with source.open_input_stream(name, compression=None) as file:
                    for head, record, _ in _records(_inflate(file)):
                        member = gzip.compress(record, LEVEL, mtime=0)
                        out.file.write(member)
                        sidecar.file.write(f"{offset}\t{len(member)}\t{head['WARC-Record-ID']}\n".encode())
                        page, refers = _page(head["WARC-Record-ID"]), _page(head.get("WARC-Refers-To"))
                        rows.append((target, offset, len(member), page, head["WARC-Type"], refers))
                        offset += len(member)
                out.close()
                sidecar.close()
                for at in range(0, len(rows), 10_000):
                    yield _batch(rows[at : at + 10_000], _INDEX)

    # An archive is a task of its own.
    spread = archives.repartition(max(1, archives.count()), "archive")
    return written(spread.mapInArrow(run, _INDEX), "archive-index")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = [pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows, strict=True), fields, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=[n for n, _ in fields])


def read_records(index: DataFrame) -> DataFrame:
    """The indexed records' size and SHA-1 of the payload, each fetched by its offset.

    Those of a revisit are of the payload that it refers to, as its header states them.
    """
    schema = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = file = None
        for batch in small_batches(batches):
            rows = []
            for row in batch.to_pylist():
                if row["archive"] != name:
                    name = row["archive"]
                    system, path = file_system(name)
                    file = system.open_input_file(path)
                file.seek(row["offset"])
                head, record, begin = next(_records(iter([gzip.decompress(file.read(row["length"]))])))
                if row["record_type"] == "revisit":
                    size, digest = int(head[_FULL_LENGTH]), head["WARC-Payload-Digest"].removeprefix("sha1:")
                else:
                    size, digest = len(record) - begin - 4, hashlib.sha1(record[begin:-4]).hexdigest()
                rows.append((row["page_id"], row["record_type"], row["refers_to"], size, digest))
            if rows:
                yield _batch(rows, schema)

    return index.mapInArrow(run, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, normalise the archives, and read every record back."""
    records = mark_revisits(spark.read.parquet(f"{folder}/pages.parquet"))
    archives = write_archives(records, scratch_dir(spark, "warc-streams"))
    found = read_records(normalise(archives, scratch_dir(spark, "warc")))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
