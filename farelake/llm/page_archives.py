"""Write a DataFrame of pages to WARC archives and convert their records back to pages."""

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, unhex

from farelake.llm.identity import deduplicate_by_id
from farelake.llm.tasks import (
    Columns,
    iter_blocks,
    records_to_columns,
    map_blocks,
    map_partitions,
)
from farelake.llm.warc import new_file
from farelake.llm.warc_records import (
    RECORD_END,
    format_record,
    parse_fields,
    payload_digest,
)
from farelake.runtime import storage
from farelake.runtime.frames import broadcast_if_small
from farelake.runtime.scratch import materialize

ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID_TEMPLATE = "<urn:page:{}>"
# Characters that need no percent-encoding in a URI, in addition to letters and digits.
URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="

PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary, "
    "payload_bytes long, payload_digest string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per page to single-stream gzip files and return each file's `path`.

    The payload is the UTF-8 encoded `html`, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest ID stores the payload and the
    others become revisit records. Only digests are shuffled to find duplicates. Use the returned
    paths instead of listing the folder, since a retried task may have left duplicate files.
    See `identity.deduplicate_by_id` for null and duplicate IDs.
    """
    spark = pages.sparkSession
    unique_pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    payload = coalesce("html", lit("")).cast("binary")
    digests = unique_pages.filter(length(payload) >= min_revisit_bytes)
    digests = digests.select("page_id", unhex(sha2(payload, 256)).alias("digest"))
    digests = materialize(digests, "digests")
    digest_groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), count("*").alias("pages")
    )
    revisits = digests.join(
        materialize(digest_groups.filter("pages > 1"), "responses"), "digest"
    )
    revisits = revisits.filter("page_id != refers_to").select("page_id", "refers_to")
    records = unique_pages.join(
        broadcast_if_small(materialize(revisits, "revisits")), "page_id", "left"
    )

    storage.make_folder(spark, folder)
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_partition, storage.qualify_path(spark, folder), warc_date, archive_bytes
    )
    records = records.select("page_id", "url", "refers_to", payload.alias("payload"))
    return materialize(
        map_partitions(records, write_partition, "path string"), "written"
    )


def records_to_pages(records: DataFrame) -> DataFrame:
    """Convert records written by `write_archives` and read by `warc.read_records` to pages.

    Response records contain a `payload`, from which `payload_bytes` and `payload_digest` are
    computed; a mismatch with the declared digest raises an error. Revisit records take the size and
    digest from their headers, and `refers_to` identifies the page that stores the payload.
    """
    page_records = records.filter(
        col("fields")["warc-type"].isin("response", "revisit")
    )
    header_names = ("record-id", "target-uri", "type", "refers-to", "payload-digest")
    header_columns = (
        col("fields")[f"warc-{name}"].alias(name) for name in header_names
    )
    return map_blocks(
        page_records.select(*header_columns, "block"), _parse_page_records, PAGE_SCHEMA
    )


def _write_partition(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    chunks = (
        b"".join(_format_page_record(date, **row) for row in block.to_pylist())
        for block in iter_blocks(batches)
    )
    for first_chunk in chunks:
        path = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
        with new_file(path) as file, gzip.GzipFile("", "wb", 1, file) as stream:
            stream.write(first_chunk)
            while file.tell() < archive_bytes and (chunk := next(chunks, None)):
                stream.write(chunk)
        yield {"path": [path]}


def _format_page_record(
    date: str, page_id: int, url: str | None, refers_to: int | None, payload: bytes
) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID_TEMPLATE.format(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(payload)
    if refers_to is None:
        return format_record(fields, http_headers + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": RECORD_ID_TEMPLATE.format(refers_to),
    }
    return format_record(fields, http_headers)


def _parse_page_records(records: pa.RecordBatch) -> Columns:
    pages = []
    for record in records.to_pylist():
        http_headers, _, payload = record["block"].partition(RECORD_END)
        digest = record["payload-digest"].removeprefix("sha1:")
        payload_size = len(payload)
        if record["type"] == "revisit":
            payload = None
            payload_size = int(parse_fields(http_headers)["content-length"])
        elif payload_digest(payload) != digest:
            raise ValueError(
                f"the payload of {record['record-id']} does not have its digest"
            )
        page_id = _parse_page_id(record["record-id"])
        refers_to = _parse_page_id(record["refers-to"])
        url = record["target-uri"]
        record_type = record["type"]
        pages.append(
            (page_id, url, record_type, refers_to, payload, payload_size, digest)
        )
    return records_to_columns(
        pages, (column.split()[0] for column in PAGE_SCHEMA.split(","))
    )


def _parse_page_id(record_id: str | None) -> int | None:
    return None if record_id is None else int(record_id.strip("<>").rpartition(":")[2])
