"""Web archives: a deterministic writer of WARC files, and their reader.

Pages are cut into ranges of their id, sorted, and written as one gzip member a
record; a file is closed when its compressed size reaches a limit. Headers and
digests are made anew from the pages, so equal pages give equal files. Tasks
write under temporary names and report them; only the reports of successful
tasks reach the manifest, and only the files it lists get their final names. A
task that runs twice leaves at most a temporary file that no reader looks at.

Pages with equal payloads are stored once: all but the first are ``revisit``
records that refer to it.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.common import broadcast_if_small, materialise, range_of, ship_package, split_points

#: Payloads of fewer bytes are always stored, as a reference would save nothing.
LEAST_SHARED = 100
FILE_BYTES = 1_000_000_000
RECORD_URN = "urn:page:"
MANIFEST = "range int, file string, temporary string, records long, bytes long, sha256 string"


def _record(page_id: int, url: str, date: str, digest: str, size: int, payload: bytes | None, refers_to: int | None) -> bytes:
    """One WARC 1.1 record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"") if refers_to is None else http
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{RECORD_URN}{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", "".join(url.split())),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
    ]
    if refers_to is not None:
        fields.append(("WARC-Refers-To", f"<{RECORD_URN}{refers_to}>"))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n") + member.flush()


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there. Spark's names for S3 are taken too."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


class _File:
    """A WARC file being written under a temporary name."""

    def __init__(self, folder: str, part: int, number: int):
        self.system, base = _storage(folder)
        self.part, self.name = part, f"pages-{part:06d}-{number:06d}.warc.gz"
        self.temporary = f"_{self.name}.{uuid.uuid4().hex}"
        self.out = self.system.open_output_stream(f"{base}/{self.temporary}", compression=None)
        self.records = self.bytes = 0
        self.digest = hashlib.sha256()

    def add(self, member: bytes) -> None:
        self.out.write(member)
        self.digest.update(member)
        self.records += 1
        self.bytes += len(member)

    def close(self) -> tuple:
        self.out.close()
        return self.part, self.name, self.temporary, self.records, self.bytes, self.digest.hexdigest()


def _batch(rows: list[tuple], like: pa.Schema) -> pa.RecordBatch:
    """The first values of each row, as many as ``like`` has columns."""
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows, strict=True), like, strict=False)], schema=like)


def write_warc(
    df: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
    date: str = "2000-01-01T00:00:00Z", file_bytes: int = FILE_BYTES,
) -> str:
    """Writes one record for every page into ``folder`` (new, on storage that
    all executors share) and returns the path of its manifest table.

    The payload is the HTML in UTF-8; null is empty. Of pages with equal
    payloads of at least LEAST_SHARED bytes, the one with the smallest id is a
    ``response`` and the others are ``revisit`` records. ``date`` stands in
    every record. Pages without an id are left out, since nothing could refer to them; a
    null URL is empty; rows that repeat an id each get a record. An empty table
    gives a manifest without files. Other columns are ignored."""
    spark = df.sparkSession
    ship_package(spark)
    pages = df.filter(F.col(page_id).isNotNull()).select(
        F.col(page_id).cast("long").alias("id"),
        F.coalesce(url, F.lit("")).alias("url"),
        F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"),
    )
    pages = pages.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload").cast("long"))
    long = materialise(pages.filter(F.col("size") >= LEAST_SHARED).select("id", "digest"))
    groups = long.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").drop("last")
    revisits = materialise(long.join(groups, "digest").filter("id != first").distinct())

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = split_points(pages, F.col("id"), parts)
    marked = pages.join(broadcast_if_small(revisits), ["id", "digest"], "left")
    placed = marked.withColumn("payload", F.when(F.col("first").isNull(), F.col("payload"))).withColumn("range", range_of(points, F.col("id")))
    columns = ["range", "id", "url", "digest", "size", "payload", "first"]
    schema = pa.schema([("range", pa.int32()), *[(n, pa.string()) for n in ("file", "temporary")], ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, numbers = None, {}
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                for part, *record, payload, first in zip(*(batch.slice(start, 64).column(c).to_pylist() for c in columns), strict=True):
                    if file and (file.part != part or file.bytes >= file_bytes):
                        yield _batch([file.close()], schema)
                        file = None
                    if not file:
                        numbers[part] = numbers.get(part, -1) + 1
                        file = _File(folder, part, numbers[part])
                    row_id, address, digest, size = record
                    file.add(_record(row_id, address, date, digest, size, payload, first))
        if file:
            yield _batch([file.close()], schema)

    files = placed.select(columns).repartitionById(parts, "range").sortWithinPartitions("range", "id", "digest", "url").mapInArrow(write, MANIFEST)
    fs_of, base = _storage(folder)
    fs_of.create_dir(base, recursive=True)
    manifest = f"{folder.rstrip('/')}/manifest"
    files.write.parquet(manifest)
    commit_files(spark, folder)
    return manifest


def commit_files(spark: SparkSession, folder: str) -> None:
    """Gives every file in the manifest its final name. Safe to repeat after a
    stop: a file that has its final name already is left alone."""

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _storage(folder)
        for batch in batches:
            for row in batch.to_pylist():
                temporary, final = f"{base}/{row['temporary']}", f"{base}/{row['file']}"
                if system.get_file_info(temporary).type == fs.FileType.File:
                    system.move(temporary, final)
                elif system.get_file_info(final).type != fs.FileType.File:
                    raise FileNotFoundError(final)
            yield batch.select(["file"])

    spark.read.parquet(f"{folder.rstrip('/')}/manifest").mapInArrow(rename, "file string").write.format("noop").mode("append").save()


def _members(stream) -> Iterator[bytes]:
    """The uncompressed content of each gzip member of a stream."""
    data = b""
    while True:
        unpack, out = zlib.decompressobj(31), io.BytesIO()
        while not unpack.eof:
            data = data or stream.read(1 << 20)
            if not data:
                if out.tell():
                    raise EOFError("a record ends early")
                return
            out.write(unpack.decompress(data))
            data = unpack.unused_data
        yield out.getvalue()


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.decode().rsplit("Content-Length: ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(fields[name].strip("<>").removeprefix(RECORD_URN)) if name in fields else None
    return (
        number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], size, digest, number("WARC-Refers-To"),
        None if is_revisit else payload,
    )


def read_warc(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of the archives that :func:`write_warc` left in ``folder``:
    ``page_id, url, record_type, payload_bytes, payload_digest, refers_to,
    payload`` (null for revisits). A stored payload that does not match its
    digest stops the job. With ``payload`` false, payloads are checked but not
    returned."""
    ship_package(spark)
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("refers_to", pa.int64()), *[("payload", pa.binary())] * payload,
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _storage(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with system.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    rows = map(_parsed, _members(stream))
                    while part := [row for _, row in zip(range(64), rows, strict=False)]:
                        yield _batch(part, schema)

    files = spark.read.parquet(f"{folder.rstrip('/')}/manifest").select("file", "range")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartitionById(parts, "range").select("file").mapInArrow(
        read,
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
        + ", payload binary" * payload,
    )
