"""Helpers for running NumPy code in Spark tasks on row blocks of bounded byte size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import farelake
from farelake.runtime import storage
from farelake.runtime.scratch import create_scratch_folder

type Columns = Mapping[str, Any]

# Intermediate arrays are tens of times larger than a block. At this size they fit in the CPU cache.
BLOCK_BYTES = 512 << 10
ROW_OVERHEAD_BYTES = 128
# Each task buffers several batches off-heap, in both the JVM and the Python worker.
BATCH_BYTES = 6 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make farelake importable on all current and future executors, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    root = Path(farelake.__file__).parent
    archive = io.BytesIO()
    if root.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in sorted(root.rglob("*.py")):
                zip_file.writestr(
                    module.relative_to(root.parent).as_posix(), module.read_bytes()
                )
        path = f"{create_scratch_folder(spark, 'code')}/farelake-{uuid.uuid4().hex}.zip"
        storage.write_bytes(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield the columns of `schema` by name."""
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [pa.array(columns[f.name], f.type) for f in arrow_schema], arrow_schema
            )

    return df.mapInArrow(process_partition, spark_schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block of rows, without a shuffle."""
    return map_partitions(
        df, lambda batches: map(func, iter_blocks(batches, block_bytes)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to blocks of complete groups, sorted by `key`, a non-null integer column.

    Unlike `applyInArrow`, this incurs Python overhead once per block instead of once per group.
    The caller must ensure that each group fits in memory.
    """
    partitioned_df = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        partitioned_df,
        lambda batches: map(func, _align_batches_to_groups(batches, key)),
        schema,
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty blocks that exceed `block_bytes` by at most one row."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, ROW_OVERHEAD_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        _, block_starts = np.unique(
            (np.cumsum(row_sizes) - row_sizes) // block_bytes, return_index=True
        )
        for start, stop in pairwise([*block_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for block in iter_blocks(batches):
        keys = block[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, block.slice(0, last_group_start)])
            buffered = []
        buffered.append(block.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def records_to_columns(records: Iterable[tuple], names: Iterable[str]) -> Columns:
    """Transpose records into named columns. Empty input produces empty columns."""
    rows = list(records)
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array whose row `i` holds the bytes of `values[bounds[i]:bounds[i + 1]]`."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: pa.Array, row_indices: np.ndarray, row_count: int) -> pa.Array:
    """Group `values` into a list array by `row_indices`, which must be in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
