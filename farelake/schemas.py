"""Names and schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def names_by_type(schema: StructType) -> dict[str, list[str]]:
    """Group the column names of `schema` by SQL type name."""
    groups: dict[str, list[str]] = {}
    for field in schema:
        groups.setdefault(field.dataType.simpleString(), []).append(field.name)
    return groups


# A raw trip record as reported by the meter. Timestamps are wall-clock times with no time zone.
TRIP = _struct(
    vendorid=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=DoubleType(),
    trip_distance=DoubleType(),
    ratecodeid=DoubleType(),
    store_and_fwd_flag=StringType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
    airport_fee=DoubleType(),
    cbd_congestion_fee=DoubleType(),
)
TRIP_COLUMNS = tuple(TRIP.names)

# The stored month comes from a row's source file and may differ from its pickup month.
STORED_MONTH = ("data_year", "data_month")
FACT = StructType(
    TRIP.fields + [StructField(name, IntegerType()) for name in STORED_MONTH]
)

# These keys use the staging column names. A route is an ordered pair of locations, and a ride is
# identified by its vendor, timestamps and route.
ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")
RIDE_KEY = ("vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE_KEY)

# Legacy CSV files predate the last two fees and store passenger counts and rate codes as integers.
CSV_TRIP = _struct(
    **{field.name: field.dataType for field in TRIP.fields[:-2]}
    | {"passenger_count": LongType(), "ratecodeid": LongType()}
)

CSV_LINE = _struct(file_name=StringType(), line_no=LongType(), line_text=StringType())

LEDGER = _struct(
    id=LongType(),
    table_name=StringType(),
    load_year=IntegerType(),
    load_month=IntegerType(),
    rows_loaded=LongType(),
    loaded_at=TimestampNTZType(),
    status=StringType(),
)

LOAD_REQUEST = _struct(
    request_id=LongType(),
    load_year=IntegerType(),
    load_month=IntegerType(),
    requested_at=TimestampNTZType(),
    origin=StringType(),
)

ZONE = _struct(
    locationid=LongType(),
    borough=StringType(),
    zone_name=StringType(),
    service_zone=StringType(),
)

FACT_TABLE = "yellow_taxi"
LEDGER_TABLE = "ingestion_log"
