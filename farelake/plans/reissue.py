"""Detect changes in reissued monthly files and reload the affected months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from farelake.months import MAX_MONTHS, Month, stored_month_filter
from farelake.operators.conform import conform_trips
from farelake.operators.layout import (
    Layout,
    cluster_trips,
    repartition_for_write,
    estimate_task_count,
)
from farelake.operators.staging import STAGED_COLUMNS
from farelake.plans.load import Status, write_months
from farelake.runtime.frames import collect_bounded, create_small_df, union_all
from farelake.schemas import FACT, RIDE_KEY, STORED_MONTH, TRIP_COLUMNS
from farelake.sources.monthly_files import MonthlyFiles, read_as_fact_rows
from farelake.warehouse.catalog import Warehouse
from farelake.warehouse.fact import (
    compute_month_totals,
    filter_months_with_rows,
    scan_trips,
)

CHANGE_TABLE = "reissue_changes"

_RIDE_KEY = [STAGED_COLUMNS[name] for name in RIDE_KEY]


def diff_fact_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the fact rows that differ, marked as added or removed, with their number of `copies`.

    Trips have no primary key, so the inputs are compared as multisets: an update is one removal
    and one addition. Weighting existing rows -1 and incoming rows +1 finds both in one shuffle.

    Rows within each input are nearly all distinct, so map-side aggregation would only buffer the
    whole input split in memory. They are repartitioned first, with partitions sized by row count.
    """
    signed = (
        conform_trips(existing, FACT)
        .withColumn("surplus", lit(-1))
        .unionByName(incoming.withColumn("surplus", lit(1)))
    )
    return (
        signed.withColumn("row_hash", F.hash(*FACT.names))
        .repartition(estimate_task_count(signed.count()), "row_hash")
        .groupBy("row_hash", *FACT.names)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
        .selectExpr(
            *FACT.names,
            "if(surplus > 0, 'added', 'removed') AS change",
            "abs(surplus) AS copies",
        )
    )


def summarize_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Count unchanged, added and removed rows per stored month, and sum the changed amounts."""
    totals = changes.groupBy(*STORED_MONTH).agg(
        expr("sum(copies) FILTER (WHERE change = 'added') AS added_rows"),
        expr("sum(copies) FILTER (WHERE change = 'removed') AS removed_rows"),
        expr(
            "sum(copies * total_amount) FILTER (WHERE change = 'added') AS added_amount"
        ),
        expr(
            "sum(copies * total_amount) FILTER (WHERE change = 'removed') AS removed_amount"
        ),
    )
    unchanged = "rows_stored - removed_rows AS unchanged_rows"
    return (
        compute_month_totals(existing)
        .join(totals, list(STORED_MONTH), "left")
        .fillna(0)
        .selectExpr(*STORED_MONTH, unchanged, *totals.drop(*STORED_MONTH).columns)
    )


def explain_changes(changes: DataFrame) -> DataFrame:
    """Summarize added, withdrawn and corrected rides by month and changed columns.

    A ride that has both removed and added rows counts as corrected.

    Grouping by ride uses a sort-based aggregation, so the input is repartitioned first, with
    partitions sized by row count. Rows with a null pickup time may all share one ride key, so they
    are partitioned by all columns to avoid skew.
    """
    num_partitions = estimate_task_count(changes.count())
    has_pickup = col("tpep_pickup_datetime").isNotNull()
    with_pickup = changes.filter(has_pickup).repartition(
        num_partitions, *STORED_MONTH, *_RIDE_KEY
    )
    without_pickup = changes.filter(~has_pickup).repartition(
        num_partitions, *FACT.names
    )
    return (
        union_all(map(_classify_ride_changes, (with_pickup, without_pickup)))
        .groupBy(*STORED_MONTH, "kind", "changed_columns")
        .agg(
            expr("count(*) AS rides"), expr("coalesce(sum(amount), 0) AS amount_change")
        )
    )


def _classify_ride_changes(changes: DataFrame) -> DataFrame:
    changed_cols = ", ".join(
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in TRIP_COLUMNS
        if name not in _RIDE_KEY
    )
    change_type = "CASE WHEN min(copies) > 0 THEN 'added' WHEN max(copies) < 0 THEN 'withdrawn' END"
    return (
        changes.withColumn("copies", expr("if(change = 'added', copies, -copies)"))
        .groupBy(*STORED_MONTH, *_RIDE_KEY)
        .agg(
            expr(f"coalesce({change_type}, 'corrected') AS kind"),
            expr(
                f"nvl2({change_type}, NULL, concat_ws(',', {changed_cols})) AS changed_columns"
            ),
            expr("sum(copies * total_amount) AS amount"),
        )
    )


def diff_reissued_months(
    warehouse: Warehouse, source: MonthlyFiles, fact: DataFrame
) -> DataFrame:
    """Diff each stored month against its file, valid or not, and publish the changes for review."""
    months = filter_months_with_rows(fact, source.months())
    existing = fact.filter(stored_month_filter(months))
    incoming = read_as_fact_rows(warehouse.spark, source.read_months(months))
    changes = repartition_for_write(diff_fact_rows(existing, incoming), STORED_MONTH)
    return summarize_changes(
        existing, warehouse.publish_table(CHANGE_TABLE, changes, STORED_MONTH)
    )


def explain_reissued_months(
    warehouse: Warehouse, source: MonthlyFiles, fact: DataFrame
) -> DataFrame:
    """Diff the stored months against their source files and summarize the ride-level changes."""
    diff_reissued_months(warehouse, source, fact)
    return explain_changes(warehouse.table(CHANGE_TABLE))


def refresh_reissued_months(
    warehouse: Warehouse, source: MonthlyFiles, layout: Layout = cluster_trips
) -> DataFrame:
    """Overwrite each stored month whose file passes validation, and report on all stored months.

    `action` is replaced, kept (no source file), rejected (failed validation) or failed (write
    error). Existing rows are removed only for replaced months.
    """
    counts = collect_bounded(
        scan_trips(warehouse).groupBy(*STORED_MONTH).count(), MAX_MONTHS
    )
    counts_before = {Month(year, month): count for year, month, count in counts}
    reissued = [month for month in source.months() if month in counts_before]
    actions = {
        outcome.month: (
            "replaced" if outcome.status is Status.LOADED else outcome.status.value
        )
        for outcome in write_months(warehouse, source, reissued, layout)
    }
    report = create_small_df(
        warehouse.spark,
        [
            (*month, actions.get(month, "kept"), count)
            for month, count in counts_before.items()
        ],
        "data_year int, data_month int, action string, rows_before bigint",
    )
    totals_after = compute_month_totals(scan_trips(warehouse)).toDF(
        *STORED_MONTH, "rows_after", "amount_after"
    )
    return report.join(totals_after, list(STORED_MONTH))
