"""Read and write web archives in the WARC 1.1 format, with one gzip member per record.

Tasks stream files through Arrow filesystems, so archives must be on storage shared by all
executors. Each task holds one record at a time.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.llm import batches
from tonelake.sources.listing import FILE, list_tree
from tonelake.storage.filesystem import FileSystem
from tonelake.storage.scratch import stage

SUFFIX = ".warc.gz"
MAX_READ_TASKS = 100_000
# WARC-Target-URI placeholder for pages without a URL.
DEFAULT_TARGET_URI = "about:blank"

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 8 << 10
_BUFFER_BYTES = 4 << 20
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A byte range in a WARC file, with the SHA-256 of its stored bytes.

    Represents either an intact record, with its header `fields` (names lowercased) and content
    `block`, or a corrupt range extending to the next intact record.
    """

    offset: int
    length: int
    digest: bytes
    is_intact: bool = False
    fields: dict[str, str] = {}
    block: bytes | None = None

    @property
    def page_id(self) -> int | None:
        """The page id written by `write_archive`, or None if missing or invalid."""
        raw_id = self.fields.get("page-id", "")
        is_int64 = (
            re.fullmatch(r"-?[0-9]{1,19}", raw_id) and -(2**63) <= int(raw_id) < 2**63
        )
        return int(raw_id) if is_int64 else None

    @property
    def url(self) -> str | None:
        """The record's target URI, or None if missing or equal to `DEFAULT_TARGET_URI`."""
        target_uri = self.fields.get("warc-target-uri")
        return None if target_uri == DEFAULT_TARGET_URI else target_uri


def write_archive(
    pages: DataFrame, archive_dir: str, captured_at: datetime, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write each row's `page_id`, `url` and `html` as a resource record in a new directory.

    Returns each `file` with `n_records` and `n_bytes`. Files roll over on reaching `file_bytes`.
    File names and contents are deterministic for a given partition and files are committed
    atomically, so tasks are safe to retry. Null HTML is written as empty, and a null or empty URL
    as `DEFAULT_TARGET_URI`. Whitespace and control characters in URLs are percent-encoded.
    Duplicate rows are each written in full. Null ids are omitted from the header, other columns
    are ignored, and empty input produces an empty archive.
    """
    filesystem = FileSystem(pages.sparkSession)
    if filesystem.exists(archive_dir):
        raise FileExistsError(f"{archive_dir} exists already")
    filesystem.create_text(f"{archive_dir}/_STARTED", "")
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("text")
    records = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), html
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(_write_files, filesystem.arrow_uri(archive_dir), date, file_bytes)
    schema = "file string, n_records bigint, n_bytes bigint"
    file_stats = stage(
        batches.map_batches(
            records.sortWithinPartitions(*records.columns), write, schema
        )
    )
    filesystem.create_text(f"{archive_dir}/_SUCCESS", "")
    return file_stats


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read every `Record` under a directory. Corrupt records do not affect the others."""
    schema = (
        "file string, offset bigint, length bigint, is_intact boolean, page_id bigint, url string,"
        " fields map<string, string>, block binary"
    )
    read = partial(_read_files, FileSystem(spark).arrow_uri(archive_dir))
    return batches.map_batches(archive_files(spark, archive_dir), read, schema)


def archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the relative path of each WARC `file` under a directory, with about one per task."""
    is_archive = (F.col("kind") == FILE) & F.col("path").endswith(SUFFIX)
    files = (
        list_tree(spark, archive_dir)
        .filter(is_archive)
        .select(F.col("path").alias("file"))
    )
    return files.repartition(max(1, min(MAX_READ_TASKS, files.count())))


def scan_files(
    uri: str, rows: Iterable[pa.RecordBatch]
) -> Iterator[tuple[str, Iterator[Record]]]:
    """Yield the name and records of each file in a partition of `archive_files`."""
    filesystem, base_path = fs.FileSystem.from_uri(uri)
    for name in chain.from_iterable(batch["file"].to_pylist() for batch in rows):
        with io.BufferedReader(
            filesystem.open_input_file(f"{base_path}/{name}"), _BUFFER_BYTES
        ) as stream:
            yield name, scan_records(stream)


def scan_records(stream: BinaryIO) -> Iterator[Record]:
    """Split a seekable file into contiguous `Record` ranges that cover every byte."""
    offset, size = 0, stream.seek(0, io.SEEK_END)
    while offset < size:
        record = _read_record_at(stream, offset) or _read_corrupt_range(stream, offset)
        yield record
        offset += record.length


def _read_record_at(stream: BinaryIO, offset: int) -> Record | None:
    """Read the record whose gzip member starts at `offset`, or return None if it is invalid.

    Decompression stops as soon as the content exceeds its declared length, so a file compressed as
    a single gzip member is not loaded into memory.
    """
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    digest = hashlib.sha256()
    content = bytearray()
    start = end = None
    try:
        while not decompressor.eof and (chunk := stream.read(_READ_BYTES)):
            content += decompressor.decompress(chunk)
            digest.update(chunk[: len(chunk) - len(decompressor.unused_data)])
            if end is None and (start := content.find(_BLANK_LINE)) >= 0:
                fields, start = _parse_header_fields(content[:start]), start + len(
                    _BLANK_LINE
                )
                end = start + int(fields.get("content-length", "")) + len(_BLANK_LINE)
            if (
                not b"WARC/".startswith(content[:5])
                or end is not None
                and len(content) > end
            ):
                return None
    except (zlib.error, ValueError):
        return None
    if not decompressor.eof or len(content) != end:
        return None
    length = stream.tell() - len(decompressor.unused_data) - offset
    block = bytes(content[start : -len(_BLANK_LINE)])
    return Record(offset, length, digest.digest(), True, fields, block)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _read_corrupt_range(stream: BinaryIO, offset: int) -> Record:
    """Return the corrupt byte range from `offset` to the next intact record or end of file."""
    digest, end = hashlib.sha256(), offset
    while True:
        stream.seek(end)
        chunk = stream.read(_READ_BYTES + len(_GZIP_MAGIC))
        magic_index = chunk.find(_GZIP_MAGIC, 1)
        skipped = chunk[: magic_index if magic_index > 0 else _READ_BYTES]
        digest.update(skipped)
        end += len(skipped)
        if not chunk or magic_index > 0 and _read_record_at(stream, end):
            return Record(offset, end - offset, digest.digest())


def _read_files(uri: str, rows: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for name, records in scan_files(uri, rows):
        while batch := list(islice(records, 64)):
            output_rows = [
                (name, *r[:2], r.is_intact, r.page_id, r.url, r.fields, r.block)
                for r in batch
            ]
            yield list(map(list, zip(*output_rows)))


def _write_files(
    uri: str, date: str, file_bytes: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[list]:
    filesystem, base_path = fs.FileSystem.from_uri(uri)
    column_batches = (
        [column.to_pylist() for column in batch.columns]
        for batch in batches.slice_text_batches(rows)
    )
    pages = chain.from_iterable(zip(*columns) for columns in column_batches)
    for file_index, first_page in enumerate(pages):
        name = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}{SUFFIX}"
        temp_path = f"{base_path}/.{uuid4().hex}.draft"
        n_records = 0
        n_bytes = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for page in chain([first_page], pages):
                record = _build_resource_record(f"{name}#{n_bytes}", date, *page)
                n_bytes += stream.write(zlib.compress(record, wbits=_GZIP_WBITS))
                n_records += 1
                if n_bytes >= file_bytes:
                    break
        filesystem.move(temp_path, f"{base_path}/{name}")
        yield [[name], [n_records], [n_bytes]]


def _build_resource_record(
    location: str, date: str, page_id: int | None, url: str | None, html: bytes
) -> bytes:
    digest = base64.b32encode(hashlib.sha256(html).digest()).decode()
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or DEFAULT_TARGET_URI
    )
    record_id = uuid5(NAMESPACE_URL, f"{location} {date} {target_uri} {digest}")
    lines = [
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{record_id.urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target_uri}",
        f"WARC-Block-Digest: sha256:{digest}",
        *([] if page_id is None else [f"Page-ID: {page_id}"]),
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(html)}",
    ]
    return _BLANK_LINE.join(["\r\n".join(lines).encode(), html, b""])
