"""Match refunds to trips in a stream, regardless of arrival order or delay.

Any past trip can still be refunded, so all charges are stored in a narrow `history` table. Each
batch recomputes counts only for the charges it refunds and for previously refunded charges that
match one of its trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from farelake.analytics.refunds import CHARGE_KEY, normalize_charges, match_refunds
from farelake.operators.layout import repartition_out_of_month_rows
from farelake.runtime.scratch import stored
from farelake.streaming.history import (
    LOOKUP_COLUMNS,
    PARTITIONS,
    add_lookup_columns,
    lookup_history,
)
from farelake.streaming.runner import start
from farelake.streaming.sinks import read_output, select_staging_columns
from farelake.warehouse.catalog import Warehouse
from farelake.warehouse.partitions import overwrite_partitions

CHARGES_TABLE = "charges_seen"
MATCHES_TABLE = "refund_matches"


def _build_charges(fact: DataFrame, batch_id: int = 0) -> DataFrame:
    return add_lookup_columns(
        normalize_charges(fact), "pickup_datetime", CHARGE_KEY, batch_id
    )


def _build_refund_matches(charges_df: DataFrame, batch_id: int = 0) -> DataFrame:
    refunded_df = match_refunds(charges_df).filter("refunds > 0")
    return add_lookup_columns(refunded_df, "pickup_datetime", CHARGE_KEY, batch_id)


def _read_stored_matches(warehouse: Warehouse) -> DataFrame:
    return read_output(
        warehouse,
        MATCHES_TABLE,
        lambda fact: _build_refund_matches(_build_charges(fact)),
    )


def match_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Write the batch's charges and updated counts for the affected keys. Idempotent on replay."""
    charges_df = _build_charges(repartition_out_of_month_rows(batch), batch_id)
    overwrite_partitions(charges_df, warehouse.path(CHARGES_TABLE), PARTITIONS)

    history_df = read_output(warehouse, CHARGES_TABLE, _build_charges)
    batch_charges_df = history_df.filter(col("batch_id") == batch_id)
    prior_refunds_df = _read_stored_matches(warehouse).filter(
        col("batch_id") < batch_id
    )
    rematch_keys_df = lookup_history(
        prior_refunds_df.select(*LOOKUP_COLUMNS), batch_charges_df
    )
    new_refund_keys_df = batch_charges_df.filter("is_refund").select(*LOOKUP_COLUMNS)
    with stored(
        rematch_keys_df.union(new_refund_keys_df), "addresses"
    ) as affected_keys_df:
        matches_df = _build_refund_matches(
            lookup_history(history_df, affected_keys_df), batch_id
        )
        overwrite_partitions(matches_df, warehouse.path(MATCHES_TABLE), PARTITIONS)


def start_matching_refunds(
    warehouse: Warehouse, stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains refund, trip and match counts for each refunded charge."""
    projected_df = select_staging_columns(stream)
    writer = projected_df.writeStream.foreachBatch(
        lambda *args: match_batch(warehouse, *args)
    )
    return start(writer, warehouse, MATCHES_TABLE, every)


def read_refund_matches(warehouse: Warehouse) -> DataFrame:
    """Return one row per refunded charge, whether or not its trip has arrived."""
    # Counts never decrease, so the maximum comes from the latest batch that affected the charge.
    latest_counts = (
        F.max(name).alias(name) for name in ("refunds", "trips", "matched")
    )
    return _read_stored_matches(warehouse).groupBy(*CHARGE_KEY).agg(*latest_counts)
