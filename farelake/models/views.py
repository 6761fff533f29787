"""Non-materialized views of staged and enriched trips, scoped to a warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from farelake.operators.staging import build_enrichment_query, build_staging_query
from farelake.runtime.frames import union_all
from farelake.schemas import FACT, FACT_TABLE, STORED_MONTH
from farelake.sources.tables import table_path
from farelake.warehouse.catalog import DATABASE_PLACEHOLDER, Warehouse
from farelake.warehouse.fact import ensure_trips_table

STAGED_VIEW = "staged"
ENRICHED_VIEW = "enriched"
LINKED_FACT_TABLE = "linked_trips"


def resolve_fact_table(warehouse: Warehouse, data_dir: str | None) -> str:
    """Return the fact table's name in `warehouse`, linking it first if `data_dir` is external."""
    if data_dir in (None, warehouse.root):
        ensure_trips_table(warehouse)
        return FACT_TABLE
    warehouse.link_table(
        LINKED_FACT_TABLE, table_path(data_dir, FACT_TABLE), FACT, STORED_MONTH
    )
    return LINKED_FACT_TABLE


def publish_views(warehouse: Warehouse, fact_table: str = FACT_TABLE) -> None:
    """Publish the staged and enriched views, which reflect the fact table at query time."""
    warehouse.publish_view(
        STAGED_VIEW, build_staging_query(f"{DATABASE_PLACEHOLDER}.{fact_table}")
    )
    warehouse.publish_view(
        ENRICHED_VIEW, build_enrichment_query(f"{DATABASE_PLACEHOLDER}.{STAGED_VIEW}")
    )


def summarize_views(warehouses: Mapping[str, Warehouse]) -> DataFrame:
    """Return the current row count, revenue and average duration per warehouse and view."""
    duration_sql_by_view = {
        STAGED_VIEW: "double(NULL)",
        ENRICHED_VIEW: "avg(trip_duration_minutes)",
    }
    return union_all(
        warehouse.table(view).agg(
            lit(name).alias("warehouse"),
            lit(view).alias("model"),
            count("*").alias("row_count"),
            F.sum("total_amount").alias("total_revenue"),
            expr(duration_sql).alias("avg_trip_duration_minutes"),
        )
        for name, warehouse in warehouses.items()
        for view, duration_sql in duration_sql_by_view.items()
    )


def stage_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return trips with a positive fare and distance, projected to twelve standardized columns."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_views(warehouse, resolve_fact_table(warehouse, data_dir))
    return warehouse.table(STAGED_VIEW)


def enrich_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return staged trips with duration, revenue per mile, tipped flag, pickup hour and weekday."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_views(warehouse, resolve_fact_table(warehouse, data_dir))
    return warehouse.table(ENRICHED_VIEW)
