"""Registry of jobs that only need a data directory, keyed by name. Each takes (spark, data_dir)."""

from farelake.analytics import demand, fleet, refunds, revenue, routes
from farelake.graph import communities, flow_rank, paths
from farelake.ml import anomalies, duration, fare, forecast, profiles, tipping
from farelake.models import marts, star, views
from farelake.plans import csv_load
from farelake.quality import (
    cleaning,
    completeness,
    data_tests,
    drift,
    outliers,
    profile,
    vendors,
)
from farelake.sketches import amounts, route_counts, sample
from farelake.warehouse import fact, ledger, lookups

REPORTS = {
    report.__name__: report
    for report in (
        views.stage_trips,
        views.enrich_trips,
        marts.build_marts,
        marts.daily_revenue_mart,
        marts.location_summary_mart,
        star.build_star_schema,
        fact.month_partition_catalog,
        lookups.clustered_trip_lookups,
        lookups.preview_trips,
        ledger.reconcile_ledger,
        ledger.repair_ledger,
        data_tests.staging_not_null_tests,
        data_tests.staging_rule_tests,
        cleaning.dedupe_trips,
        cleaning.refile_stray_trips,
        cleaning.quarantine_rejected_trips,
        csv_load.quarantine_csv_lines,
        completeness.revenue_completeness,
        completeness.month_fingerprints,
        profile.profile_trip_columns,
        vendors.fare_component_audit,
        vendors.vendor_quality_scorecard,
        vendors.vendor_reporting_gaps,
        outliers.route_fare_outliers,
        outliers.daily_volume_anomalies,
        drift.monthly_distribution_drift,
        refunds.cancel_refunded_trips,
        revenue.borough_revenue_rollup,
        revenue.daily_revenue_trend,
        revenue.revenue_per_mile_deciles,
        revenue.tipping_by_payment_type,
        demand.hour_weekday_demand,
        demand.location_monthly_growth,
        routes.route_summary,
        routes.top_destinations,
        routes.route_duration_percentiles,
        routes.congestion_fee_impact,
        fleet.location_hourly_net_flow,
        fleet.peak_concurrent_trips,
        fleet.next_pickup_wait,
        fleet.shareable_trips,
        flow_rank.location_flow_rank,
        paths.fastest_location_paths,
        communities.location_communities,
        amounts.approx_fare_quantiles,
        route_counts.approx_distinct_routes,
        route_counts.approx_heavy_routes,
        sample.stratified_trip_sample,
        duration.predict_trip_duration,
        fare.predict_fare,
        tipping.predict_tipping,
        forecast.forecast_location_demand,
        profiles.cluster_location_profiles,
        anomalies.trip_anomaly_scores,
    )
}
