"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from farelake.runtime import storage
from farelake.runtime.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory.

    Falls back to a temporary directory only when none is configured and Spark runs in local mode.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_fallback_folder()


@cache
def _get_local_fallback_folder() -> str:
    return tempfile.mkdtemp(prefix="farelake-")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = (
        f"{get_shared_folder(spark).rstrip('/')}/farelake-{label}-{uuid.uuid4().hex}"
    )
    storage.make_temp_folder(spark, folder)
    return storage.qualify_path(spark, folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once by writing it to a scratch table, and return that table.

    This truncates the lineage, survives executor loss and gives the planner accurate size stats.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def stored(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the `with` block exits. Use for large data."""
    spark = rows.sparkSession
    with storage.temporary_folder(
        spark, get_shared_folder(spark), f"farelake-{label}"
    ) as folder:
        yield _write_and_read(rows, folder)


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
