"""Write web pages as WARC captures, storing duplicate payloads as revisit records."""

import base64
import datetime as dt
import hashlib
import re
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm import warc
from commitlake.llm.corpus import text_or_empty
from commitlake.llm.workers import stream
from commitlake.operators.joins import skew_aware_lookup
from commitlake.sources.filesystem import has_data_files, make_folder
from commitlake.sources.scratch import materialize

# Below this size, replacing a payload with a revisit reference saves little space.
MIN_REVISIT_BYTES = 1000

PAGE_ID_FIELD = "page-id"

# The standard WARC profile URI for revisits of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PATTERN = re.compile(r"(?:[^:/]+://)?([^/?#]*)/?([^#]*)")


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: dt.datetime | None = None,
    archive_bytes: int = warc.TARGET_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one capture per (`page_id`, `url`, `html`) row to a new directory and list the archives.

    A capture consists of a response plus concurrent request and metadata records. The metadata
    stores the page id. Payloads of at least 1,000 bytes are deduplicated: the page with the largest
    id gets the response record, and the others get revisit records that refer to it.

    Null html becomes an empty payload, a null URL becomes `about:blank`, and null ids sort first.
    Duplicate rows are written with the same record ids, so they are read back as one capture.
    Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    if has_data_files(spark, output_dir):
        raise FileExistsError(output_dir)
    make_folder(spark, output_dir)
    date = f"{(captured_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"

    page = F.struct(
        F.col("page_id").cast("long").alias("id"), text_or_empty("url").alias("url")
    )
    payloads = pages.select(
        page.alias("page"), text_or_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    is_large = F.length("payload") >= MIN_REVISIT_BYTES
    duplicates = (
        payloads.select("content", F.when(is_large, F.col("page")).alias("page"))
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("uses"))
    )
    duplicates = materialize(duplicates.filter(F.col("uses") > 1), "repeated-payloads")
    ordered = skew_aware_lookup(
        payloads, duplicates, ["content"], "uses", "left"
    ).sortWithinPartitions("page.id", "page.url", "content")
    archives = stream(
        ordered,
        lambda rows: warc.write_partition(
            output_dir, (_serialize_capture(r, date) for r in rows), archive_bytes
        ),
        "archive string, bytes long",
    )
    return materialize(archives, "archives")


def _serialize_capture(row: dict, date: str) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    content_hash = row["content"]
    uri = _escape_uri(page)

    def build_record(
        record_type: str, content_type: str, block: bytes, fields: dict[str, str]
    ) -> bytes:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _generate_record_id(page, content_hash, record_type),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return warc.format_record(common_fields | fields, block)

    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record_type, block, fields = (
        "response",
        http_headers + payload,
        {"WARC-Payload-Digest": f"sha1:{digest}"},
    )
    if original not in (None, page):
        record_type, block = "revisit", http_headers
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _generate_record_id(original, content_hash, "response"),
            "WARC-Refers-To-Target-URI": _escape_uri(original),
            "WARC-Refers-To-Date": date,
        }

    host, path = _URL_PATTERN.match(uri).groups()
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    metadata = "" if page["id"] is None else f"{PAGE_ID_FIELD}: {page['id']}\r\n"
    concurrent_to = {
        "WARC-Concurrent-To": _generate_record_id(page, content_hash, record_type)
    }
    return (
        build_record(
            "request",
            "application/http;msgtype=request",
            request.encode(),
            concurrent_to,
        )
        + build_record(record_type, "application/http;msgtype=response", block, fields)
        + build_record(
            "metadata", "application/warc-fields", metadata.encode(), concurrent_to
        )
    )


def _generate_record_id(page: dict, content_hash: bytes, record_type: str) -> str:
    name = f"{record_type} {page['id']} {content_hash.hex()} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_uri(page: dict) -> str:
    """Percent-encode any characters in the page URL that could break a header line."""
    return quote(page["url"], safe="!#$%&'()*+,/:;=?@[]") or "about:blank"
