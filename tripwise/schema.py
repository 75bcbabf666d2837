"""Table schemas and the fixed value lists the jobs rely on."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 canonical trip columns, in delivery order.
TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

# The 18 columns of the CSV text delivery: the canonical list without airport_fee.
TEXT_COLUMNS = TRIP_COLUMNS[:-1]
TEXT_HEADER = ",".join(TEXT_COLUMNS)

_TIMESTAMPS = {"tpep_pickup_datetime", "tpep_dropoff_datetime"}
_FLAG = {"store_and_fwd_flag"}
_LONGS = {"VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "payment_type"}


def canonical_type(column: str) -> T.DataType:
    """Spark type of a canonical (conformed) trip column."""
    if column in _TIMESTAMPS:
        return T.TimestampNTZType()
    if column in _FLAG:
        return T.StringType()
    if column in _LONGS:
        return T.LongType()
    return T.DoubleType()


# Conformed trips: 19 typed columns plus the delivery month.
CONFORMED_SCHEMA = T.StructType(
    [T.StructField(c, canonical_type(c)) for c in TRIP_COLUMNS]
    + [T.StructField("file_month", T.DateType())]
)

# Typed deliveries as stored: passenger_count and RatecodeID arrive as DOUBLE.
TRIP_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(
            c, T.DoubleType() if c in ("passenger_count", "RatecodeID") else canonical_type(c)
        )
        for c in TRIP_COLUMNS
    ]
    + [T.StructField("file_month", T.DateType())]
)

TEXT_MONTH_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField("file_month", T.DateType())]
)

TYPED_TEXT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(CONFORMED_SCHEMA.fields)
)

# Payment codes and their labels.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# The six building floor-area kinds, in tie-breaking order.
AREA_COLUMNS = ["ComArea", "ResArea", "OfficeArea", "RetailArea", "FactryArea", "OtherArea"]

# Zone ids whose final label is fixed regardless of their buildings.
ZONE_ID_OVERRIDES = {1: "Airport", 132: "Airport", 138: "Airport", 199: "Jail"}

# Area kinds renamed to a land-use label in the final lookup.
AREA_LABELS = {"ComArea": "Commercial", "ResArea": "Residential"}
