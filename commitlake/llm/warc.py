"""Reader and writer for WARC 1.1 archives (ISO 28500), with one gzip member per record.

Tasks stream files directly through Arrow filesystems, so archives can be any size. The directory
must be accessible to all executors: a shared mount, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import io
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_schema

from commitlake.llm.workers import SLICE_BYTES, Batches, map_batches
from commitlake.schemas import BINARY, LONG, STRING, record

TARGET_ARCHIVE_BYTES = 1 << 30
COMPRESSION_LEVEL = 3

RECORD_SCHEMA = record(
    record_id=STRING,
    record_type=STRING,
    target_uri=STRING,
    date=STRING,
    concurrent_to=ArrayType(STRING),
    refers_to=STRING,
    http_head=STRING,
    payload=BINARY,
    payload_bytes=LONG,
    payload_digest=STRING,
    archive=STRING,
)

CONTENT_RECORD_TYPES = ("response", "revisit", "resource")
"""Record types that represent a capture's content."""


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize and gzip a single WARC record."""
    lines = (f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(
        header.encode() + block + b"\r\n\r\n", COMPRESSION_LEVEL, mtime=0
    )


def write_partition(
    output_dir: str, captures: Iterator[bytes], target_bytes: int = TARGET_ARCHIVE_BYTES
) -> Iterator[tuple[str, int]]:
    """Write a partition to archives of roughly `target_bytes`, yielding each path and size.

    Each archive is written to a temporary file and renamed when complete. Names are deterministic
    per partition, so a task retry on the same rows overwrites its files without duplicating records.
    """
    filesystem, root = _resolve_path(output_dir)
    for file_index, first_capture in zip(count(), captures):
        name = f"part-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
        bytes_written = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for capture in chain([first_capture], captures):
                bytes_written += archive.write(capture)
                if bytes_written >= target_bytes:
                    break
        filesystem.move(temp_path, f"{root}/{name}")
        yield f"{output_dir}/{name}", bytes_written


def read_records(
    spark: SparkSession, input_dir: str, with_content: bool = True
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under a directory, one `RECORD_SCHEMA` row per record.

    The payload excludes any HTTP headers. Its size and hex SHA-1 are computed from the bytes read.
    If `with_content` is false, the payloads of content records are then dropped. A corrupt or
    truncated archive fails the job instead of silently losing records.
    """
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = to_arrow_schema(RECORD_SCHEMA)

    def read_archives(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for row in _read_archive(path):
                if not with_content and row["record_type"] in CONTENT_RECORD_TYPES:
                    row["payload"] = None
                rows.append(row)
                buffered_bytes += 256 + len(row["payload"] or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(
        reader.format("binaryFile").load(input_dir).select("path"),
        read_archives,
        RECORD_SCHEMA,
    )


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for version_line in archive:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {version_line[:40]!r}")
        fields, values = defaultdict(list), [""]
        while line := archive.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                values[-1] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                values = fields[name.lower()]
                values.append(value.strip())
        length = int(fields.get("content-length", ["-1"])[0])
        block = archive.read(max(length, 0))
        if len(block) != length:
            raise ValueError("a record is cut off or has no length")
        yield fields, block


def _read_archive(path: str) -> Iterator[dict]:
    filesystem, resolved_path = _resolve_path(path)
    try:
        with io.BufferedReader(
            filesystem.open_input_stream(resolved_path), 1 << 20
        ) as archive:
            for fields, block in parse_records(archive):
                yield _record_to_row(fields, block) | {"archive": path}
    except (OSError, ValueError) as error:
        raise ValueError(f"cannot read {path}: {error}") from error


def _record_to_row(fields: Mapping[str, list[str]], block: bytes) -> dict:
    warc_headers = {name: values[0] for name, values in fields.items()}
    http_head, payload = None, block
    if warc_headers.get("content-type", "").startswith("application/http"):
        http_head, payload = [*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""][:2]
    return {
        "record_id": warc_headers.get("warc-record-id"),
        "record_type": warc_headers.get("warc-type"),
        "target_uri": warc_headers.get("warc-target-uri"),
        "date": warc_headers.get("warc-date"),
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "refers_to": warc_headers.get("warc-refers-to"),
        "http_head": None if http_head is None else http_head.decode(errors="replace"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
    }


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow filesystem and path."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
