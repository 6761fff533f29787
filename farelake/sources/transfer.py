"""File transfer steps that run inside Spark tasks.

This module imports nothing from the package, so that it can be shipped to executors on its own.
"""

import re
import shutil
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, BinaryIO
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyarrow import fs, parquet

WEB_SCHEMES = ("http://", "https://")
WEB_TIMEOUT_SECONDS = 60
BUFFER_BYTES = 8 << 20

# Transfer record for one part of a monthly file. `part` is the part's name, or "" for a plain file.
PART_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "part": pa.string(),
        "attempts": pa.int32(),
        "row_count": pa.int64(),
        "error": pa.string(),
    }
)


def resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URL to an Arrow file system and path, mapping Hadoop's s3a scheme to Arrow's s3."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", url), safe="/:@"))


def open_url(url: str) -> BinaryIO:
    if url.startswith(WEB_SCHEMES):
        return urlopen(url, timeout=WEB_TIMEOUT_SECONDS)
    filesystem, path = resolve_filesystem(url)
    return filesystem.open_input_file(path)


def _count_rows(filesystem: fs.FileSystem, path: str, name: str) -> int:
    """Return the row count from a Parquet footer, or the line count of plain or gzipped text."""
    if name.endswith(".parquet"):
        return parquet.read_metadata(path, filesystem=filesystem).num_rows
    with filesystem.open_input_stream(
        path, "gzip" if name.endswith(".gz") else None
    ) as stream:
        return sum(
            chunk.count(b"\n") for chunk in iter(lambda: stream.read(BUFFER_BYTES), b"")
        )


@dataclass(frozen=True)
class Transfer:
    """Copies part files from the `publisher` folder to the `incoming` folder, both URLs."""

    publisher: str
    incoming: str
    max_attempts: int
    wait_seconds: float
    opener: Callable[[str], BinaryIO] = open_url

    def list_pieces(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Expand each file name into one record per part, or one error record if listing fails."""
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                parts, attempts, error = self.retry(self._list_parts, name)
                base_record = {"file_name": name, "attempts": attempts, "error": error}
                records = [base_record | {"part": part} for part in parts or [""]]
                yield pa.RecordBatch.from_pylist(records, PART_SCHEMA)

    def copy_pieces(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Copy each part that has not already failed, recording attempts, row count and error."""
        for batch in batches:
            records = batch.to_pylist()
            for record in records:
                if record["error"] is not None:
                    continue
                row_count, attempts, error = self.retry(
                    self._copy, record["file_name"], record["part"]
                )
                record.update(
                    attempts=max(attempts, record["attempts"]),
                    row_count=row_count,
                    error=error,
                )
            yield pa.RecordBatch.from_pylist(records, PART_SCHEMA)

    def retry(self, operation: Callable, *args: str) -> tuple[Any, int, str | None]:
        """Try `operation` up to `max_attempts` times; return (result, attempts, final error)."""
        for attempt in range(1, self.max_attempts + 1):
            if attempt > 1:
                time.sleep(self.wait_seconds)
            try:
                return operation(*args), attempt, None
            except Exception as error:
                last_error = f"{type(error).__name__}: {error}"
        return None, self.max_attempts, last_error

    def _list_parts(self, name: str) -> list[str]:
        if self.publisher.startswith(WEB_SCHEMES):
            return [""]
        filesystem, path = resolve_filesystem(f"{self.publisher}/{name}")
        file_type = filesystem.get_file_info(path).type
        if file_type == fs.FileType.NotFound:
            raise FileNotFoundError(path)
        if file_type == fs.FileType.File:
            return [""]
        names = (
            entry.base_name for entry in filesystem.get_file_info(fs.FileSelector(path))
        )
        return [part for part in names if not part.startswith(("_", "."))]

    def _copy(self, name: str, part: str) -> int:
        """Copy one part and count its rows. A truncated copy fails the count and is retried."""
        relative_path = f"{name}/{part}" if part else name
        filesystem, incoming_dir = resolve_filesystem(self.incoming)
        temp_path = f"{incoming_dir}/.{uuid.uuid4().hex}"
        with self.opener(f"{self.publisher}/{relative_path}") as reader:
            with filesystem.open_output_stream(temp_path) as writer:
                shutil.copyfileobj(reader, writer, BUFFER_BYTES)
        row_count = _count_rows(
            filesystem, temp_path, part if part.endswith(".gz") else name
        )
        if part:
            filesystem.create_dir(f"{incoming_dir}/{name}")
        filesystem.move(temp_path, f"{incoming_dir}/{relative_path}")
        return row_count
