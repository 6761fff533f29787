"""File and folder operations on any Spark-supported storage, via the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names in `folder`, skipping those Spark treats as hidden. Empty if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if `target` already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the full contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def version(spark: SparkSession, path: str) -> str:
    """Return a token of size and modification time, to detect a replaced file or folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return f"{size}@{fs.getFileStatus(hadoop_path).getModificationTime()}"


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder, and delete it when the `with` block exits."""
    folder = qualify_path(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
    make_temp_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
