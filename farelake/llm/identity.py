"""ID-based deduplication and filtering for operators that compare or link rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from farelake.runtime.frames import broadcast_if_small


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null value of `id_col`.

    For duplicate IDs, the row with the greatest `content_col` value is kept. Rows with a null ID
    cannot be referenced and are dropped. The check for duplicates reads only the ID column.
    """
    non_null_df = df.filter(col(id_col).isNotNull())
    duplicate_ids = (
        non_null_df.groupBy(id_col).count().filter("count > 1").select(id_col)
    )
    if duplicate_ids.isEmpty():
        return non_null_df
    sort_key = struct(content_col, struct("*").cast("string"))
    duplicate_groups = non_null_df.join(duplicate_ids, id_col, "left_semi").groupBy(
        id_col
    )
    deduplicated_df = duplicate_groups.agg(
        max_by(struct("*"), sort_key).alias("winner")
    ).select("winner.*")
    return (
        non_null_df.join(duplicate_ids, id_col, "left_anti")
        .unionByName(deduplicated_df)
        .select(*quote_column_names(df))
    )


def semi_join_ids(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` appears in the materialized `lookup_df`."""
    return _filter_by_ids(df, lookup_df, "left_semi")


def anti_join_ids(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` does not appear in the materialized `lookup_df`."""
    return _filter_by_ids(df, lookup_df, "left_anti")


def quote_column_names(df: DataFrame) -> list[str]:
    """Return the column names quoted with backticks so that `select` treats them literally."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def _filter_by_ids(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    ids = broadcast_if_small(lookup_df.select("doc_id"))
    return df.join(ids, "doc_id", how).select(*quote_column_names(df))
