"""Expand rows with a count column into individual copies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

# Maximum number of copies of a row generated per chunk.
CHUNK_ROWS = 250_000


def repeat_rows(
    df: DataFrame, count_col: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Repeat each row `count_col` times, replacing that column with a 1-based `copy` index.

    Large counts are split into chunks that are distributed across tasks.
    """
    columns = [name for name in df.columns if name != count_col]
    copy_indices = f"sequence(done + 1, least(done + {chunk_rows:d}, {count_col}))"
    return (
        df.withColumn(
            "done", explode(expr(f"sequence(0, {count_col} - 1, {chunk_rows:d})"))
        )
        .repartition(*columns, "done")
        .select(*columns, explode(expr(copy_indices)).alias("copy"))
    )
