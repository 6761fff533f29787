"""Fleet utilization reports: net flow, peak concurrency, wait times and ride-sharing potential.

These reports relate trips that are close in time. Each partitions the data into short time buckets
and carries only what is needed across bucket boundaries. This limits skew by spreading a busy
location, route or day over many tasks, and avoids a self-join of the trips.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    hour,
    when,
)

from farelake.functions.trips import has_pickup, has_route, has_positive_duration
from farelake.functions.wallclock import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    from_micros,
    to_micros,
)
from farelake.schemas import RIDE_KEY, ROUTE_KEY
from farelake.sources.tables import read_trips


def _explode_trip_events(trips: DataFrame) -> DataFrame:
    """Explode each trip into departure and arrival events, each with a location and timestamp."""
    return trips.withColumns(
        {"start": to_micros("pickup_datetime"), "end": to_micros("dropoff_datetime")}
    ).selectExpr(
        "stack(2, pickup_location_id, start, 1, 0, dropoff_location_id, end, 0, 1) "
        "AS (location_id, instant, departures, arrivals)"
    )


def _event_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("departures", "arrivals")]


def _has_valid_route_and_times() -> Column:
    return has_route() & (col("dropoff_datetime") >= col("pickup_datetime"))


def compute_net_flows(trips: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per location and hour, with a running total per day."""
    hourly_counts = (
        _explode_trip_events(trips.filter(_has_valid_route_and_times()))
        .groupBy("location_id", floor_to("instant", HOUR).alias("hour"))
        .agg(*_event_counts())
    )
    running_day_window = Window.partitionBy(
        "location_id", floor_to("hour", DAY)
    ).orderBy("hour")
    net_flow = col("arrivals") - col("departures")
    return hourly_counts.select(
        "location_id",
        from_micros("hour").alias("hour_start"),
        "departures",
        "arrivals",
        net_flow.alias("net_flow"),
        F.sum(net_flow).over(running_day_window).alias("net_flow_day"),
    )


def find_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Find peak trip concurrency, and when it was first reached, for each day with a pickup.

    Concurrency is a running total over all start and end events. It is computed hierarchically:
    within minutes, then within days, and finally across days, with only one row per day.
    """
    deltas = (
        _explode_trip_events(trips.filter(has_positive_duration()))
        .groupBy(col("instant").alias("start"))
        .agg(
            F.sum("departures").alias("started"),
            expr("sum(departures - arrivals) AS change"),
        )
        .selectExpr("*", "change AS rise", "start AS peak_at", "start AS first_event")
    )
    daily_spans = _roll_up_spans(_roll_up_spans(deltas, MINUTE), DAY)
    opening_count = F.sum("change").over(Window.orderBy("start")) - col("change")

    # The count carried over from the previous day applies unless an event falls exactly on midnight.
    peaks_at_midnight = (col("first_event") > col("start")) & (col("rise") <= 0)
    peak_increase = when(peaks_at_midnight, 0).otherwise(col("rise"))
    peak_at = when(peaks_at_midnight, col("start")).otherwise(col("peak_at"))
    return daily_spans.select(
        from_micros("start").cast("date").alias("pickup_date"),
        col("started").alias("trips_started"),
        (opening_count + peak_increase).alias("peak_trips"),
        from_micros(peak_at).alias("peak_at"),
    ).filter("trips_started > 0")


def _roll_up_spans(spans: DataFrame, bucket_micros: int) -> DataFrame:
    """Aggregate time spans into buckets of `bucket_micros` microseconds.

    For each span, `change` is the net change in concurrent trips. `rise` is the maximum increase
    over the opening count after any of its events, first reached at `peak_at`.
    """
    bucket_window = Window.partitionBy("slot")
    prior_change = F.sum("change").over(bucket_window.orderBy("start")) - col("change")
    return (
        spans.withColumn("slot", floor_to("start", bucket_micros))
        .withColumn("rise", prior_change + col("rise"))
        .withColumn("is_peak", col("rise") == F.max("rise").over(bucket_window))
        .groupBy(col("slot").alias("start"))
        .agg(
            expr("sum(started) AS started"),
            expr("sum(change) AS change"),
            expr("max(rise) AS rise"),
            expr("min(peak_at) FILTER (WHERE is_peak) AS peak_at"),
            expr("min(first_event) AS first_event"),
        )
    )


def compute_wait_times(trips: DataFrame, max_wait_minutes: int = 60) -> DataFrame:
    """Summarize the wait from a dropoff to that location's next pickup, by location and hour.

    The bucket width equals the maximum wait, so a matching pickup is in either the dropoff's
    bucket or the next one. Each pickup is therefore replicated to the preceding bucket.
    Events are not pre-aggregated: few share both location and timestamp, so doing so would
    save little and hold a whole input split's events in memory.
    """
    max_wait_micros = max_wait_minutes * MINUTE
    bucket_offset = explode(expr("sequence(0L, departures)"))
    events = (
        _explode_trip_events(trips.filter(_has_valid_route_and_times()))
        .withColumn("back", bucket_offset)
        .withColumn(
            "slot", floor_to("instant", max_wait_micros) - col("back") * max_wait_micros
        )
    )
    # Dropoffs sort first on timestamp ties, so their frame only includes strictly later pickups.
    lookahead_window = (
        Window.partitionBy("location_id", "slot")
        .orderBy(desc("instant"), "departures")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_pickup = F.min(expr("if(departures > 0, instant, NULL)")).over(
        lookahead_window
    )
    wait_minutes = when(col("wait") <= max_wait_micros, col("wait") / MINUTE)
    return (
        events.withColumn("wait", next_pickup - col("instant"))
        .filter("departures = 0")
        .groupBy(
            col("location_id").alias("dropoff_location_id"),
            hour(from_micros("instant")).alias("dropoff_hour"),
        )
        .agg(
            count("*").alias("dropoffs"),
            count(wait_minutes).alias("matched_dropoffs"),
            avg(wait_minutes).alias("avg_wait_minutes"),
            F.max(wait_minutes).alias("max_wait_minutes"),
        )
    )


def count_shareable_rides(trips: DataFrame, max_gap_minutes: int = 5) -> DataFrame:
    """Count rides and ride pairs with the same route and close pickup times, by pickup location.

    A ride's matches are counted as the difference of two running counts. Pickups near a bucket
    boundary are replicated to the adjacent bucket; the copies count as matches, then are dropped.
    """
    max_gap = max_gap_minutes * MINUTE
    width = max(HOUR, 12 * max_gap)
    pickups = (
        trips.filter(has_pickup() & has_route())
        .select(*RIDE_KEY)
        .distinct()
        .select(*ROUTE_KEY, to_micros("pickup_datetime").alias("instant"))
    )
    buckets = array(
        *(floor_to(col("instant") + offset, width) for offset in (-max_gap, max_gap))
    )
    bucket_window = Window.partitionBy(*ROUTE_KEY, "slot").orderBy("instant")

    def running_count(offset: int) -> Column:
        return count("*").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    return (
        pickups.withColumn("slot", explode(array_distinct(buckets)))
        .withColumn(
            "partners", running_count(max_gap) - running_count(-max_gap - 1) - 1
        )
        .filter(col("slot") == floor_to("instant", width))
        .groupBy("pickup_location_id")
        .agg(
            expr("count(*) AS rides"),
            expr("count_if(partners > 0) AS shareable_rides"),
            expr("sum(partners) div 2 AS ride_pairs"),
        )
        .withColumn("shareable_share", expr("shareable_rides / rides"))
    )


def location_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly net flow by location, showing surpluses and shortages of empty cabs."""
    return compute_net_flows(read_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily peak of concurrent trips, a lower bound on the required fleet size."""
    return find_daily_peak_concurrency(read_trips(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the wait between a dropoff and the next pickup at the same location."""
    return compute_wait_times(read_trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ride-sharing potential for each pickup location."""
    return count_shareable_rides(read_trips(spark, data_dir))
