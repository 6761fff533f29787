"""Validate trip locations against the zone lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from farelake.runtime.frames import broadcast_if_small


def mark_listed_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `pickup_location_listed` and `dropoff_location_listed` flags, false for null IDs."""
    lookup = broadcast_if_small(zones.select("locationid", lit(True)))
    for prefix in ("pickup_location", "dropoff_location"):
        join_key = f"{prefix}_id"
        flag_col = f"{prefix}_listed"
        joined = trips.join(lookup.toDF(join_key, flag_col), join_key, "left")
        trips = joined.select(*trips.columns, isnotnull(flag_col).alias(flag_col))
    return trips
