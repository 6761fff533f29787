"""Null-safe joins, which treat null keys as equal just as GROUP BY does."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def replace_rows(
    target_df: DataFrame,
    stale_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Drop rows of `target_df` whose keys appear in `stale_df`, then append `updates_df`."""
    return join_null_safe(
        target_df, stale_df.select(*keys), keys, "left_anti"
    ).unionByName(updates_df)
