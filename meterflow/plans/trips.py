"""Configuration of the generic operators for green-taxi trip records."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from meterflow.operators.quality import Rule, below, is_null, not_before

TRIP_DATASET = "green_taxi_trips"
ZONE_DATASET = "taxi_zone_lookup"
ZONE_FILE = "taxi_zone_lookup.csv"

# Bronze month: YYYY-MM of a regular monthly file; a re-delivery such as
# green_tripdata_2026-03_rev1.parquet does not match and gets NULL.
BRONZE_MONTH_PATTERN = r"^green_tripdata_(\d{4}-\d{2})\.parquet$"
# File month for reports: YYYY-MM at the start of the name, so a
# re-delivery keeps the month of the file it corrects.
FILE_MONTH_PATTERN = r"^green_tripdata_(\d{4}-\d{2})"

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"

# The nine silver rules, in reporting order.
TRIP_RULES = [
    Rule("NULL_PICKUP_DATETIME", is_null(PICKUP)),
    Rule("NULL_DROPOFF_DATETIME", is_null(DROPOFF)),
    Rule("INVALID_TRIP_DURATION", not_before(PICKUP, DROPOFF)),
    Rule("NULL_TRIP_DISTANCE", is_null("trip_distance")),
    Rule("NEGATIVE_TRIP_DISTANCE", below("trip_distance", 0)),
    Rule("NULL_TOTAL_AMOUNT", is_null("total_amount")),
    Rule("INVALID_TOTAL_AMOUNT", below("total_amount", 0, inclusive=True)),
    Rule("NULL_PICKUP_LOCATION_ID", is_null("PULocationID")),
    Rule("NULL_DROPOFF_LOCATION_ID", is_null("DOLocationID")),
]
ERROR_CODES = [r.code for r in TRIP_RULES]

# A trip has no id; these attributes identify it across deliveries.
BUSINESS_KEY = [
    "VendorID",
    PICKUP,
    DROPOFF,
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "total_amount",
    "payment_type",
]

# Payment codes and their report labels; other codes and NULL are "Unknown".
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
UNKNOWN_PAYMENT = "Unknown"
CARD = 1
CASH = 2

TRIP_SCHEMA = StructType(
    [
        StructField("VendorID", IntegerType()),
        StructField(PICKUP, TimestampNTZType()),
        StructField(DROPOFF, TimestampNTZType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("RatecodeID", LongType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("ehail_fee", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("payment_type", LongType()),
        StructField("trip_type", LongType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("cbd_congestion_fee", DoubleType()),
    ]
)

# Columns a trip delivery must have: rule inputs, the dedup key and the file name.
REQUIRED_TRIP_COLUMNS = StructType(
    [f for f in TRIP_SCHEMA.fields if f.name in set(BUSINESS_KEY)]
    + [StructField("_source_file", StringType())]
)

ZONE_SCHEMA = StructType(
    [
        StructField("LocationID", IntegerType()),
        StructField("Borough", StringType()),
        StructField("Zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)

LINEAGE_FIELDS = [
    StructField("_source_file", StringType()),
    StructField("_dataset", StringType()),
    StructField("_ingestion_run_id", StringType()),
    StructField("_ingested_at_utc", TimestampType()),
]
BRONZE_TRIP_SCHEMA = StructType(
    TRIP_SCHEMA.fields + LINEAGE_FIELDS + [StructField("_source_year_month", StringType())]
)
BRONZE_ZONE_SCHEMA = StructType(ZONE_SCHEMA.fields + LINEAGE_FIELDS)


def dedup_order():
    """Survivor of a key: the row of the smallest file name, then the smallest fingerprint."""
    return [F.col("_source_file").asc_nulls_last(), F.col("_record_hash").asc_nulls_last()]
