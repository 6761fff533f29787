"""Full refresh of the daily revenue and location summary mart tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from farelake.models.incremental import LOCATION_MART, DAILY_MART, rebuild_marts
from farelake.models.views import (
    ENRICHED_VIEW,
    STAGED_VIEW,
    resolve_fact_table,
    publish_views,
)
from farelake.operators.measures import (
    daily_revenue,
    location_summary,
    order_by_date,
    order_by_trips,
)
from farelake.runtime import storage
from farelake.runtime.frames import union_all
from farelake.schemas import FACT_TABLE, LEDGER_TABLE
from farelake.sources.tables import read_trips
from farelake.warehouse.catalog import Warehouse
from farelake.warehouse.fact import scan_current_trips


def publish_models(warehouse: Warehouse, data_dir: str | None = None) -> None:
    """Publish the views and rebuild the marts from the fact table in `data_dir` or `warehouse`."""
    fact_table = resolve_fact_table(warehouse, data_dir)
    publish_views(warehouse, fact_table)
    rebuild_marts(warehouse, warehouse.table(fact_table))


def open_warehouse(
    spark: SparkSession, root: str, database: str | None = None
) -> Warehouse:
    """Open an existing warehouse and register its fact table, ledger and models in the catalog."""
    if not storage.exists(spark, root):
        raise FileNotFoundError(root)
    warehouse = Warehouse(spark, root, database)
    if storage.exists(spark, warehouse.path(FACT_TABLE)):
        scan_current_trips(warehouse)
    for name in filter(
        warehouse.has_files, (LEDGER_TABLE, DAILY_MART.name, LOCATION_MART.name)
    ):
        warehouse.table(name)
        warehouse.refresh(name)
    warehouse.restore_definitions()
    return warehouse


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Summarize the four published models. Their trip and revenue totals should reconcile."""
    view_summaries = [
        _describe_model(name, "view", warehouse.table(name), count("*"), "total_amount")
        for name in (STAGED_VIEW, ENRICHED_VIEW)
    ]
    mart_summaries = [
        _describe_model(
            name, "table", warehouse.table(name), F.sum("total_trips"), "total_revenue"
        )
        for name in (DAILY_MART.name, LOCATION_MART.name)
    ]
    return union_all(view_summaries + mart_summaries)


def _describe_model(
    name: str, kind: str, df: DataFrame, total_trips: Column, revenue_col: str
) -> DataFrame:
    return df.agg(
        lit(name).alias("model"),
        lit(kind).alias("materialized"),
        count("*").alias("row_count"),
        coalesce(total_trips, lit(0)).alias("total_trips"),
        F.sum(revenue_col).alias("total_revenue"),
    )


def build_marts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish both views, rebuild both marts and return a summary of all four models."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_models(warehouse, data_dir)
    return describe_models(warehouse)


def daily_revenue_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish trip counts, revenue, averages and tips per pickup date; return in date order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    mart_df = daily_revenue(read_trips(spark, data_dir))
    return order_by_date(warehouse.publish_table(DAILY_MART.name, mart_df))


def location_summary_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish trip counts, revenue and averages per pickup location; return the busiest first."""
    warehouse = warehouse or Warehouse.scratch(spark)
    mart_df = location_summary(read_trips(spark, data_dir))
    return order_by_trips(warehouse.publish_table(LOCATION_MART.name, mart_df))
