"""Write web pages as WARC archives from many tasks, and read them back.

Records are range-sorted by page id and written by the tasks that hold them. A
task starts a new file when the compressed size reaches the limit. Headers,
record ids and digests are made anew from the payload, and nothing depends on
the clock, so the same pages give the same bytes. Files first get a temporary
name of their attempt; the manifest, a table that Spark commits once, names
those that count, and only they are renamed. An attempt that was lost or
repeated leaves files that no manifest names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.frames import broadcast_if_small, read, saved
from martlet.session import new_work_dir

#: Compressed bytes after which a file is closed.
MAX_FILE_BYTES = 128 << 20
#: Names that Spark and the tasks' file systems give the same store.
SCHEMES = {"s3a": "s3", "s3n": "s3", "abfss": "abfs", "wasb": "abfs", "wasbs": "abfs"}
DATE = "2000-01-01T00:00:00Z"
_MANIFEST = "temporary string, name string, records long, bytes long"
_GZIP_LEVEL = 3


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One WARC record; a revisit of page ``original`` unless that is null or the page itself."""
    digest = payload_digest(payload)
    revisit = original is not None and original != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "X-Page-Id": "" if page_id is None else str(page_id),
    }
    if revisit:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "WARC-Refers-To": _record_id(original, digest), "X-Refers-To-Page-Id": str(original)}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _address(spark: SparkSession, folder: str) -> str:
    """``folder`` as every task can find it: in the store that Spark takes it to be in, under the scheme tasks know it by."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.toUri().getScheme() is None:
        path = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    scheme, _, rest = path.toString().partition(":")
    return f"{SCHEMES.get(scheme, scheme)}://{rest.removeprefix('//')}"


def _place(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address)


def _originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``(digest, original)``: the largest page id of every payload of ``min_bytes`` that several pages share."""
    return (pages.where(F.octet_length("payload") >= min_bytes).select("page_id", F.sha1("payload").alias("digest"))
            .groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
            .where("pages > 1 and original is not null").select("digest", "original"))


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, max_file_bytes: int = MAX_FILE_BYTES,
               date: str = DATE, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one gzipped WARC record per row of ``pages`` under the new folder ``folder``.

    Of pages with equal payloads (UTF-8) of at least ``min_revisit_bytes``, the
    one with the largest id holds the payload and the others are revisit records
    that refer to it. A null ``html`` is an empty payload, a null ``url`` an empty
    header. Repeated rows with the largest id each keep their payload. Returns
    the manifest: ``name``, ``records`` and ``bytes`` of every file.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary").alias("payload"))
    shared = broadcast_if_small(saved(_originals(rows, min_revisit_bytes)))
    marked = (rows.withColumn("digest", F.sha1("payload")).join(shared, "digest", "left")
              .withColumn("original", F.when(F.octet_length("payload") >= min_revisit_bytes, F.col("original")))
              .select("page_id", "url", "payload", "original")
              # The last key lets repeated rows spread over files.
              .withColumn("nth", F.monotonically_increasing_id())
              .repartitionByRange("page_id", "nth").sortWithinPartitions("page_id", "nth"))

    address = _address(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _place(address)
        task, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        system.create_dir(f"{base}/_temporary", recursive=True)
        out, done, records, size = None, 0, 0, 0

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{
                "temporary": f"_temporary/{attempt}-{done}", "name": f"part-{task:05d}-{done:04d}.warc.gz",
                "records": records, "bytes": size}])

        for batch in batches:
            for key, target, payload, original in zip(*(c.to_pylist() for c in batch.columns[:4]), strict=True):
                if out is None:
                    out, records, size = system.open_output_stream(f"{base}/_temporary/{attempt}-{done}"), 0, 0
                member = gzip.compress(_record(key, target, payload, original, date), _GZIP_LEVEL, mtime=0)
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= max_file_bytes:
                    yield close()
                    out, done = None, done + 1
        if out is not None:
            yield close()

    manifest = f"{folder}/_manifest"
    marked.mapInArrow(write, _MANIFEST).write.parquet(manifest)

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _place(address)
        for batch in batches:
            for row in batch.to_pylist():
                # A repeated attempt finds some files already renamed.
                if system.get_file_info(f"{base}/{row['name']}").type == fs.FileType.NotFound:
                    system.move(f"{base}/{row['temporary']}", f"{base}/{row['name']}")
            yield batch

    return saved(pages.sparkSession.read.parquet(manifest).mapInArrow(commit, _MANIFEST)).drop("temporary")


def _members(file: io.RawIOBase) -> Iterator[bytes]:
    """The decompressed gzip members of ``file``, one at a time."""
    data = b""
    while True:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            data = data or file.read(1 << 20)
            if not data:
                return
            parts.append(member.decompress(data))
            data = member.unused_data
        yield b"".join(parts)


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of all archives that ``manifest`` names.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (page id),
    ``payload_digest``, ``payload_bytes`` (of the full payload, also for a
    revisit) and ``payload`` (null for a revisit). A payload that doesn't fit its
    digest raises an error.
    """
    schema = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary")
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def parse(record: bytes) -> tuple:
        head, _, rest = record.partition(b"\r\n\r\n")
        header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[:int(header["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
        response = header["WARC-Type"] == "response"
        if response and payload_digest(payload) != digest:
            raise ValueError(f"record {header['WARC-Record-ID']} doesn't fit its digest")
        number = lambda name: int(header[name]) if header.get(name) else None
        return (number("X-Page-Id"), header["WARC-Target-URI"], header["WARC-Type"], number("X-Refers-To-Page-Id"),
                digest, int(http.rpartition(b"Content-Length: ")[2]), payload if response else None)

    address = _address(manifest.sparkSession, folder)

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _place(address)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{base}/{name}", compression=None) as file:
                    for member in _members(file):
                        rows.append(parse(member))
                        held += len(member)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    # One task for each file.
    return manifest.select("name").repartition(max(1, manifest.count()), "name").mapInArrow(load, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``pages`` as WARC archives to the shared folder, and describe the records read back."""
    folder = new_work_dir(spark, "warc")
    manifest = write_warc(read(spark, data_dir, "pages"), folder)
    return read_warc(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
