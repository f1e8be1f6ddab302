"""Declared schemas of the landed files and the star schema's base tables."""

from pyspark.sql import types as T

# Raw monthly trip file, in the column names and types the meters send,
# plus the name of the landed file each row came in.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)
RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]

# Raw column -> stored column, in stored order; total_amount and
# source_file are not stored.
RAW_TO_FACT = [
    ("VendorID", "vendor_id"),
    ("tpep_pickup_datetime", "tpep_pickup_datetime"),
    ("tpep_dropoff_datetime", "tpep_dropoff_datetime"),
    ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"),
    ("RatecodeID", "ratecode_id"),
    ("store_and_fwd_flag", "store_and_fwd_flag"),
    ("PULocationID", "pu_location_id"),
    ("DOLocationID", "do_location_id"),
    ("payment_type", "payment_type"),
    ("fare_amount", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("congestion_surcharge", "congestion_surcharge"),
    ("Airport_fee", "airport_fee"),
]

# The eight itemised charges, in the order they are added.
CHARGES = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]

# Normalized trip columns with the stored fact table's types.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecode_id", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in CHARGES]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# Stored fact table: surrogate key, the normalized columns, load month.
FACT_TRIP_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.LongType())]
    + TRIP_SCHEMA.fields
    + [T.StructField("source_month", T.StringType())]
)
FACT_TRIP_COLUMNS = [f.name for f in FACT_TRIP_SCHEMA.fields]

DIM_VENDOR_SCHEMA = T.StructType(
    [T.StructField("vendor_id", T.IntegerType()), T.StructField("vendor_name", T.StringType())]
)
DIM_RATECODE_SCHEMA = T.StructType(
    [T.StructField("ratecode_id", T.IntegerType()), T.StructField("ratecode_desc", T.StringType())]
)
DIM_PAYMENT_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("payment_type_id", T.IntegerType()),
        T.StructField("payment_desc", T.StringType()),
    ]
)
DIM_LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Base tables of the star schema, in creation order.
BASE_TABLES = {
    "dim_vendor": DIM_VENDOR_SCHEMA,
    "dim_ratecode": DIM_RATECODE_SCHEMA,
    "dim_payment_type": DIM_PAYMENT_TYPE_SCHEMA,
    "dim_location": DIM_LOCATION_SCHEMA,
    "fact_trip": FACT_TRIP_SCHEMA,
}

# Primary key of each base table.
BASE_TABLE_KEYS = {
    "dim_vendor": "vendor_id",
    "dim_ratecode": "ratecode_id",
    "dim_payment_type": "payment_type_id",
    "dim_location": "location_id",
    "fact_trip": "trip_id",
}

# Longest text the base tables accept per column.
TEXT_LIMITS = {"store_and_fwd_flag": 1, "vendor_name": 100, "ratecode_desc": 100,
               "payment_desc": 100, "borough": 100, "zone": 100, "service_zone": 100}
