"""Convert single-stream gzip WARC archives into a splittable form for parallel reads.

A single gzip stream can only be read sequentially by one task. `normalize_archives` does that once:
it decompresses the stream, writes each record as a separate gzip member, and lists the members in
a sidecar index. `read_records` then gives any task random access to any record.

Tasks write to hidden temporary files and rename them on completion, the archive before its index.
Retries write identical bytes, so executor loss never exposes partially written output.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, floor, lit

from farelake.llm.tasks import Columns, records_to_columns, map_partitions
from farelake.llm.warc_records import (
    CHUNK_BYTES,
    RECORD_END,
    MalformedRecord,
    read_block,
    read_header,
)
from farelake.runtime import storage
from farelake.runtime.scratch import materialize
from farelake.sources.transfer import resolve_filesystem

INDEX_SUFFIX = ".index.jsonl"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 3
# Records that start in the same span of an archive are read together.
SPAN_BYTES = 128 << 10

OUTCOME_SCHEMA = "source string, archive string, records long, bytes long, error string"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
RECORD_SCHEMA = "archive string, offset long, fields map<string, string>, block binary"


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every non-empty `.warc` and `.warc.gz` file in `folder`."""
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.format("binaryFile").load(folder).select("path")


def normalize_archives(sources: DataFrame, folder: str) -> DataFrame:
    """Rewrite the archive at each `path` into `folder`, in bounded memory for any record size.

    Returns one row per `source` with the new `archive`, its `records` and `bytes`, and an `error`
    if the source is corrupt. Records before the corruption are kept and indexed; part of a very
    large truncated record may follow them, past offset `bytes`. Sources may also be multi-member
    gzip or uncompressed. Null paths are dropped and the rest are deduplicated.
    """
    spark = sources.sparkSession
    storage.make_folder(spark, folder)
    paths = materialize(sources.select("path").dropna().distinct(), "archives")
    partitioned_paths = paths.repartition(max(paths.count(), 1))
    normalize = partial(_normalize_partition, storage.qualify_path(spark, folder))
    return materialize(
        map_partitions(partitioned_paths, normalize, OUTCOME_SCHEMA), "normalized"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `archive`, `offset`, `length` and metadata from the sidecar indexes."""
    entries = spark.read.json(
        folder, INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    path_prefix = lit(f"{storage.qualify_path(spark, folder)}/")
    return entries.withColumn("archive", concat(path_prefix, "archive"))


def read_records(index: DataFrame) -> DataFrame:
    """Read the header `fields` and content `block` of each record listed in `index`."""
    # Set the partition count explicitly, since the index is much smaller than its records.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = index.select("archive", "offset", "length")
    spans = entries.repartition(
        num_partitions, "archive", floor(col("offset") / SPAN_BYTES)
    )
    return map_partitions(
        spans.sortWithinPartitions("archive", "offset"), _fetch_records, RECORD_SCHEMA
    )


@contextmanager
def new_file(url: str) -> Iterator[BinaryIO]:
    """Open a temporary file for writing and rename it to `url` when the `with` block succeeds.

    On failure, the temporary file is deleted and any existing file at `url` is left unchanged.
    """
    filesystem, path = resolve_filesystem(url)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(
            temp_path, buffer_size=CHUNK_BYTES
        ) as stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _open(url: str) -> BinaryIO:
    filesystem, path = resolve_filesystem(url)
    return filesystem.open_input_file(path)


def _normalize_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        outcomes = [
            _normalize_archive(source, folder) for source in batch["path"].to_pylist()
        ]
        yield records_to_columns(
            outcomes, ("source", "archive", "records", "bytes", "error")
        )


def _normalize_archive(
    source: str, folder: str
) -> tuple[str, str, int, int, str | None]:
    stem = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    # Append a hash of the path, since sources in different folders may share a file name.
    name = f"{stem}-{xxhash.xxh3_64_hexdigest(source.encode())}.warc.gz"
    n_records, size, error = 0, 0, None
    with (
        _open(source) as source_file,
        new_file(f"{folder}/{name}{INDEX_SUFFIX}") as index,
        new_file(f"{folder}/{name}") as archive,
    ):
        is_gzip = source_file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
        source_file.seek(0)
        stream = (
            gzip.GzipFile(fileobj=source_file)
            if is_gzip
            else io.BufferedReader(source_file)
        )
        try:
            for fields in _copy_records(stream, archive):
                entry = {
                    "archive": name,
                    "offset": size,
                    "length": archive.tell() - size,
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records, size = n_records + 1, archive.tell()
        except (MalformedRecord, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = f"{type(exc).__name__}: {exc}"
    return source, f"{folder}/{name}", n_records, size, error


def _copy_records(stream: BinaryIO, archive: BinaryIO) -> Iterator[dict[str, str]]:
    """Write each record as a separate gzip member, then yield its header fields."""
    while header := read_header(stream):
        compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=GZIP_WINDOW_BITS)
        # Buffer the output so a truncated record of typical size is never partially written.
        pending = compressor.compress(header.raw)
        for chunk in read_block(stream, header):
            if len(pending) > CHUNK_BYTES:
                archive.write(pending)
                pending = b""
            pending += compressor.compress(chunk)
        archive.write(pending + compressor.compress(RECORD_END) + compressor.flush())
        yield header.fields


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    column_names = ("archive", "offset", "fields", "block")
    records = []
    buffered_bytes = 0
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for url, archive_entries in groupby(entries, itemgetter("archive")):
        with io.BufferedReader(_open(url), SPAN_BYTES) as archive:
            for entry in archive_entries:
                archive.seek(entry["offset"])
                member = archive.read(entry["length"])
                record = io.BytesIO(zlib.decompress(member, GZIP_WINDOW_BITS))
                header = read_header(record)
                block = record.read(header.block_bytes)
                records.append((url, entry["offset"], header.fields, block))
                if (buffered_bytes := buffered_bytes + record.tell()) > CHUNK_BYTES:
                    yield records_to_columns(records, column_names)
                    records, buffered_bytes = [], 0
    yield records_to_columns(records, column_names)
