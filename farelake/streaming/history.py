"""Table-backed state for streams whose matching rows may arrive arbitrarily late.

Without a watermark, the state store would have to retain every row, which a table does cheaply.
The table is partitioned by pickup month and batch ID, so a replayed batch overwrites its own
output. It also stores a hash of each row's key, so a batch finds matches by reading that column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from farelake.functions.hashing import row_hash
from farelake.functions.wallclock import month_key
from farelake.months import MAX_MONTHS
from farelake.runtime.frames import MAX_BROADCAST_ROWS, collect_bounded

PARTITIONS = ("pickup_month", "batch_id")
LOOKUP_COLUMNS = ["pickup_month", "key_hash"]


def add_lookup_columns(
    df: DataFrame, pickup_column: str, key_columns: Sequence[str], batch_id: int
) -> DataFrame:
    """Add the key hash and partition columns used by a history table."""
    return df.withColumns(
        {
            "key_hash": row_hash(key_columns),
            "pickup_month": month_key(pickup_column),
            "batch_id": lit(batch_id).cast("bigint"),
        }
    )


def lookup_history(history_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Semi-join `history_df` with a materialized `lookup_df` on pickup month and key hash.

    Hashes can collide, so the full keys may still differ. Months absent from `lookup_df` are
    pruned, and months with few lookup rows use a broadcast join to avoid a shuffle.
    """
    month_counts = collect_bounded(
        lookup_df.groupBy("pickup_month").count(), MAX_MONTHS
    )
    broadcast_months = []
    shuffle_months = []
    cumulative_rows = 0
    for month, count in sorted(month_counts, key=lambda row: row["count"]):
        cumulative_rows += count
        (
            broadcast_months
            if cumulative_rows <= MAX_BROADCAST_ROWS
            else shuffle_months
        ).append(month)
    broadcast_filter = col("pickup_month").isin(broadcast_months)
    shuffle_filter = col("pickup_month").isin(shuffle_months)
    keys_df = lookup_df.select(*LOOKUP_COLUMNS)
    broadcast_matches_df = history_df.filter(broadcast_filter).join(
        broadcast(keys_df.filter(broadcast_filter)), LOOKUP_COLUMNS, "semi"
    )
    return broadcast_matches_df.union(
        history_df.filter(shuffle_filter).join(
            keys_df.filter(shuffle_filter), LOOKUP_COLUMNS, "semi"
        )
    )
