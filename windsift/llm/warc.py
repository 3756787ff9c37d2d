"""WARC archives: write pages, make monolithic gzip files seekable, and read records by offset.

An archive stored as a single gzip stream can only be read sequentially. `normalise` decompresses it once, rewrites each
record as a separate gzip member, and writes a sidecar index of the members, which allows random access to records.

Tasks open files with PyArrow, so folders must be on a file system that PyArrow can access from every executor.
Files are written to a temporary path and then renamed, so failed or retried tasks leave no partial or duplicate archive.
"""

import gzip
import io
import json
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from windsift.llm import batches, warc_format
from windsift.llm.expressions import text_or_empty
from windsift.llm.runtime import join_skewed_lookup, ship_package, store
from windsift.llm.warc_format import WarcError
from windsift.storage.folder import Folder

INDEX_SUFFIX = ".idx"
GZIP_LEVEL = 1

_BUFFER_BYTES = 1 << 20
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INDEX_SCHEMA = (
    "offset long, length long, record_type string, record_id string, target_uri string"
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> int:
    """Write pages (`page_id`, `url`, `html`) to a new folder of monolithic archives and return the record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id is written as a
    response record and the rest as revisit records. Null ids sort lowest, and rows that tie for the highest id, such
    as duplicate rows, are all responses. Null html becomes an empty payload, and a null or empty url is written as
    `about:blank`. Payloads are never truncated. Other columns are never read. Empty input produces a folder with no
    archives.
    """
    spark = pages.sparkSession
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} isn't empty")
    df = pages.select(
        F.col("page_id").cast("long"),
        *[text_or_empty(name).alias(name) for name in ("url", "html")],
    )
    df = df.select(
        "page_id",
        "url",
        F.col("html").cast("binary"),
        F.unhex(F.sha1("html")).alias("digest"),
    )
    duplicates = (
        df.where(F.length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    ship_package(spark)
    write_fn = partial(
        _write_archive,
        target.uri,
        f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    joined = join_skewed_lookup(
        df, duplicates, "digest", "left", spread="page_id", counted="copies"
    )
    return _finalize_output(joined.mapInArrow(write_fn, "records long"), target)


def normalise(
    spark: SparkSession, source: str, folder: str, level: int = GZIP_LEVEL
) -> int:
    """Rewrite each `*.warc.gz` in `source` with one gzip member per record, and write its sidecar index.

    Returns the number of records rewritten. Records of every type are preserved byte for byte, regardless of the
    source's member boundaries. Each archive is streamed by a single task. Archives that already have an index in
    `folder` are skipped, so an interrupted run can be resumed. A corrupt archive produces no output and fails the
    job with an error naming the file.
    """
    target = Folder(spark, folder)
    paths = (
        spark.read.format("binaryFile")
        .load(source, pathGlobFilter="*.warc.gz")
        .select("_metadata.file_path")
    )
    ship_package(spark)
    partitioned = paths.repartition(max(1, len(paths.inputFiles())))
    return _finalize_output(
        partitioned.mapInArrow(
            partial(_normalise_partition, target.uri, level), "records long"
        ),
        target,
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: `archive`, `offset`, `length`, `record_type`, `record_id`, `target_uri`."""
    entries = spark.read.json(
        folder, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return entries.select(
        F.regexp_replace("_metadata.file_path", f"{INDEX_SUFFIX}$", "").alias(
            "archive"
        ),
        "*",
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records for any subset of `read_index` rows, with one seek per record.

    The columns are `page_id`, `target_uri`, `record_type`, `refers_to` (a page id), `payload_bytes`, `payload_digest`
    and `payload`. A revisit record has no payload; its size and digest describe the payload it refers to.
    """
    ship_package(index.sparkSession)
    return index.select("archive", "offset", "length").mapInArrow(
        _read_members, from_arrow_schema(_RECORD_SCHEMA)
    )


def _finalize_output(counts: DataFrame, target: Folder) -> int:
    total = store(counts, "counts").agg(F.sum("records")).first()[0]
    if not target.has("_SUCCESS"):
        target.publish_text("_SUCCESS", "")
    return total or 0


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@contextmanager
def _atomic_write(system: fs.FileSystem, folder: str, name: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success. If another task attempt committed first, keep its file."""
    system.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    final_path = f"{folder}/{name}"
    try:
        with system.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
            yield stream
        if not system.get_file_info(final_path).is_file:
            system.move(temp_path, final_path)
    finally:
        if system.get_file_info(temp_path).is_file:
            system.delete_file(temp_path)


def _write_archive(
    folder: str, date: str, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = batches.iter_rows(stream)
    if first_page := next(pages, None):
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        with (
            _atomic_write(*_resolve_filesystem(folder), name) as file,
            gzip.GzipFile("", "wb", GZIP_LEVEL, file, 0) as archive,
        ):
            for count, page in enumerate(chain([first_page], pages), 1):
                archive.write(_format_page_record(page, date))
        yield pa.record_batch({"records": [count]})


def _format_page_record(page: dict, date: str) -> bytes:
    digest = b32encode(page["digest"]).decode()

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{digest}/{page_id}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe="%!#$&'()*+,/:;=?@[]")
        or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["html"])
    if page["original"] in (None, page["page_id"]):
        return warc_format.format_record(fields, http_header + page["html"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": warc_format.REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["original"]),
        "Refers-To-Page-ID": page["original"],
    }
    return warc_format.format_record(fields | revisit_fields, http_header)


def _normalise_partition(
    folder: str, level: int, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in batches.iter_rows(stream):
        try:
            yield pa.record_batch(
                {"records": [_normalise_archive(row["file_path"], folder, level)]}
            )
        except (WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise WarcError(f"{row['file_path']} is damaged: {error}") from error


def _normalise_archive(source: str, folder: str, level: int) -> int:
    (source_fs, path), (target_fs, folder) = _resolve_filesystem(
        source
    ), _resolve_filesystem(folder)
    name = path.rpartition("/")[2]
    offset = 0
    count = 0
    if target_fs.get_file_info(f"{folder}/{name}{INDEX_SUFFIX}").is_file:
        return 0
    # The index is committed last, so its presence guarantees that the archive is complete.
    with (
        _atomic_write(target_fs, folder, name + INDEX_SUFFIX) as index,
        _atomic_write(target_fs, folder, name) as archive,
        source_fs.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as compressed,
    ):
        decompressed = gzip.GzipFile("", "rb", fileobj=compressed)
        for header, length in warc_format.rewrite_as_members(
            decompressed, archive, level
        ):
            entry = {
                "offset": offset,
                "length": length,
                "record_type": header.fields.get("warc-type"),
                "record_id": header.fields.get("warc-record-id"),
                "target_uri": header.fields.get("warc-target-uri"),
            }
            index.write(f"{json.dumps(entry)}\n".encode())
            offset, count = offset + length, count + 1
    return count


def _read_members(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[dict]:
        for archive, entries in groupby(
            batches.iter_rows(stream), lambda entry: entry["archive"]
        ):
            filesystem, path = _resolve_filesystem(archive)
            with filesystem.open_input_file(path) as file:
                for entry in entries:
                    yield _parse_record(
                        gzip.decompress(file.read_at(entry["length"], entry["offset"]))
                    )

    return batches.rows_to_batches(
        iter_records(), _RECORD_SCHEMA, lambda record: len(record["payload"] or b"")
    )


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    header = warc_format.read_header(stream)
    fields = header.fields
    payload = stream.read(header.block_bytes)
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    metadata = {
        "page_id": _parse_int(fields.get("page-id")),
        "target_uri": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
    }
    if metadata["record_type"] == "revisit":
        size = _parse_int(
            warc_format.parse_fields(http_header.splitlines()).get("content-length")
        )
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
        return metadata | {
            "payload": None,
            "payload_bytes": size,
            "payload_digest": digest or None,
        }
    digest = warc_format.payload_digest(payload)
    return metadata | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if re.fullmatch(r"-?[0-9]+", text or "") else None
