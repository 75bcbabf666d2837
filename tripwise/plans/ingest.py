"""Ingest jobs: text delivery conversion, schema conformance and the whole trip preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.text import timestamp_or_null
from tripwise.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from tripwise.operators.conform import cast_canonical, conform_frames, project_rename
from tripwise.plans.common import trips
from tripwise.schema import CONFORMED_SCHEMA, TEXT_MONTH_SCHEMA, TRIP_COLUMNS
from tripwise.sources import text_delivery as text
from tripwise.sources.sinks import read_monthly, write_monthly
from tripwise.sources.tables import LEGACY_TRIPS, TRIP_LINES, TRIP_RECORDS, read_table
from tripwise.sources.workspace import new_folder

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ]
)


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """The CSV text delivery, one row per physical line."""
    return read_table(spark, root, TRIP_LINES)


def convert_text_months(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores the CSV text delivery as one all-text columnar folder per delivery month."""
    out = out or new_folder(spark, "convert_text_months", root)
    write_monthly(text.raw_fields(text.data_lines(text_lines(spark, root))), out)
    return read_monthly(spark, out, TEXT_MONTH_SCHEMA)


def cast_text_trips(spark: SparkSession, root: str) -> DataFrame:
    """Types the CSV text lines into the canonical trip columns (airport_fee null)."""
    return text.typed_fields(text.data_lines(text_lines(spark, root)))


def corrupt_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Data lines and malformed data lines per text file; a file with only a header has none."""
    lines = text.marked_lines(text_lines(spark, root))
    return lines.groupBy("file_name").agg(
        F.count_if("is_data").alias("data_lines"), F.count_if(F.col("is_data") & text.corrupt_flag()).alias("corrupt_lines")
    )


def _stored_columns(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    rows = [(source, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def schema_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Columns and types of each raw trip source, to expose schema drift.

    Typed sources list their stored schema (read from file footers only); the text
    delivery lists the names of its header line, all typed as text.
    """
    typed = _stored_columns(spark, TRIP_RECORDS, read_table(spark, root, TRIP_RECORDS).schema)
    legacy = _stored_columns(spark, LEGACY_TRIPS, read_table(spark, root, LEGACY_TRIPS).schema)
    header = text.header_columns(text_lines(spark, root)).select(
        F.lit(TRIP_LINES).alias("source"), "position", "column_name", F.lit("string").alias("data_type")
    )
    return typed.unionByName(legacy).unionByName(header)


def legacy_tip_alias(spark: SparkSession, root: str) -> DataFrame:
    """The 2009-2010 records with their tip column under the canonical name."""
    return read_table(spark, root, LEGACY_TRIPS).withColumnRenamed("Tip_Amt", "tip_amount")


LEGACY_COLUMNS = {
    "Trip_Pickup_DateTime": "tpep_pickup_datetime",
    "Trip_Dropoff_DateTime": "tpep_dropoff_datetime",
    "Passenger_Count": "passenger_count",
    "Trip_Distance": "trip_distance",
    "Payment_Type": "payment_type",
    "Fare_Amt": "fare_amount",
    "surcharge": "extra",
    "mta_tax": "mta_tax",
    "Tip_Amt": "tip_amount",
    "Tolls_Amt": "tolls_amount",
    "Total_Amt": "total_amount",
    "file_month": "file_month",
}
# Payment names of the 2009-2010 deliveries and the codes used since.
LEGACY_PAYMENTS = {"credit": 1, "cash": 2, "no charge": 3, "dispute": 4}


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """The 2009-2010 rides in the conformed schema, repeats kept.

    Timestamps must read ``YYYY-MM-DD HH:MM:SS`` and payment names one of the four known
    ones, in any case; anything else is null, as are columns that did not exist then.
    """
    present = {c.lower(): c for c in legacy.columns}
    renamed = project_rename(legacy, {present[old.lower()]: new for old, new in LEGACY_COLUMNS.items() if old.lower() in present})
    code = F.lit(None).cast("bigint")
    name = F.lower(F.trim("payment_type"))
    for payment, number in LEGACY_PAYMENTS.items():
        code = F.when(name == payment, number).otherwise(code)
    times = {c: timestamp_or_null(F.trim(c)) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")}
    return cast_canonical(renamed.withColumns({**times, "payment_type": code}))


def legacy_trip_conform(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 2009-2010 rides typed like the later ones and stored by delivery month."""
    out = out or new_folder(spark, "legacy_trip_conform", root)
    write_monthly(conform_legacy(read_table(spark, root, LEGACY_TRIPS)), out)
    return read_monthly(spark, out, CONFORMED_SCHEMA)


def all_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Typed and text deliveries from 2011 on in one schema, not stored."""
    return conformed_union(trips(spark, root), text.typed_fields(text.data_lines(text_lines(spark, root))))


def delivery_range_check(spark: SparkSession, root: str, first: str = "2011-01", last: str = "2023-09") -> DataFrame:
    """Rides delivered for every month of a range, and how many were picked up in that month.

    ``first`` and ``last`` are included. Months without a delivery have counts of 0. Only
    the months of the range are read where the trips are stored by month.
    """
    start, end = (F.lit(f"{m}-01").cast("date") for m in (first, last))
    months = spark.range(1).select(F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("file_month"))
    inside = all_deliveries(spark, root).where(F.col("file_month").between(start, end))
    own = F.trunc(F.to_date("tpep_pickup_datetime"), "month") == F.col("file_month")
    counts = inside.groupBy("file_month").agg(F.count(F.lit(1)).alias("total"), F.count_if(own).alias("own_month"))
    return months.join(counts, "file_month", "left").na.fill(0, ["total", "own_month"])


def card_tip_trend(spark: SparkSession, root: str) -> DataFrame:
    """Card share and card tips of cleaned rides per delivery year, 2009 to 2023.

    Cash tips are rarely recorded, so only tips on card rides tell whether riders tip more.
    """
    rides = conform_legacy(read_table(spark, root, LEGACY_TRIPS)).unionByName(all_deliveries(spark, root))
    card, tip, fare = F.col("payment_type") == 1, F.col("tip_amount"), F.col("fare_amount")
    paid = card & (fare > 0)
    return clean_trips(rides).groupBy(F.year("file_month").alias("year")).agg(
        F.count(F.lit(1)).alias("trips"),
        (F.count_if(card) / F.count(F.lit(1))).alias("card_share"),
        F.avg(F.when(card, tip)).alias("card_tip_avg"),
        F.try_divide(F.sum(F.when(paid, tip)), F.sum(F.when(paid, fare))).alias("card_tip_rate"),
    )


def conformed_union(records: DataFrame, typed_text: DataFrame) -> DataFrame:
    """Typed records and typed text lines in one conformed schema, repeats kept."""
    return conform_frames([records, typed_text])


def conform_trip_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both 2011-2023 deliveries in one 20-column schema, stored by delivery month."""
    out = out or new_folder(spark, "conform_trip_schema", root)
    typed_text = text.typed_fields(text.data_lines(text_lines(spark, root)))
    write_monthly(conformed_union(trips(spark, root), typed_text), out)
    return read_monthly(spark, out, CONFORMED_SCHEMA)


def prepare_trips(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    months: list[str] | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Whole ingest: convert the text months, conform both deliveries, clean and store.

    Stages are stored under ``out``: ``text_months`` (the columnar copy of the text
    delivery) and ``trips`` (cleaned rows by delivery month). Every write replaces
    only the months it holds, and each is committed atomically, so a rerun (after a
    stop, or for the listed ``months`` only) leaves each month's rows exactly once.
    """
    out = out or new_folder(spark, "prepare_trips", root)
    raw_text = text.raw_fields(text.data_lines(text_lines(spark, root)))
    records = trips(spark, root)
    if months is not None:
        wanted = [F.lit(m).cast("date") for m in months]
        raw_text = raw_text.where(F.col("file_month").isin(wanted))
        records = records.where(F.col("file_month").isin(wanted))
    write_monthly(raw_text, f"{out}/text_months", months)
    stored_text = read_monthly(spark, f"{out}/text_months", TEXT_MONTH_SCHEMA)
    if months is not None:
        stored_text = stored_text.where(F.col("file_month").isin([F.lit(m).cast("date") for m in months]))
    conformed = conformed_union(records, text.type_text_columns(stored_text))
    write_monthly(clean_trips(conformed, rules), f"{out}/trips", months)
    return read_monthly(spark, f"{out}/trips", CONFORMED_SCHEMA)


# Oracle SQL (DuckDB dialect) stating what each job returns; the tests compare.

_DECIMAL_RE = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"
_TS_RE = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"

TEXT_DATA_LINES_SQL = """
lines AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM trip_lines),
headers AS (SELECT file_name, t AS header FROM lines WHERE line_no = 1),
data AS (
  SELECT l.file_name, l.line_no, l.t, string_split(l.t, ',') AS parts,
         CAST(regexp_extract(l.file_name, 'yellow_tripdata_([0-9]{4}-[0-9]{2})', 1) || '-01' AS DATE) AS file_month
  FROM lines l LEFT JOIN headers h USING (file_name)
  WHERE l.line_no <> 1 AND l.t <> '' AND l.t IS DISTINCT FROM h.header)
"""


def _text_field(i: int) -> str:
    return f"NULLIF(parts[{i + 1}], '')"


def typed_field_sql(position: int | str, column: str) -> str:
    """SQL for the field at a 1-based position of ``parts``, typed like ``column``."""
    s = f"NULLIF(trim(parts[{position}]), '')"
    if column in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        return f"CASE WHEN regexp_full_match({s}, {_TS_RE}) THEN TRY_CAST({s} AS TIMESTAMP) END"
    if column == "store_and_fwd_flag":
        return s
    if column in ("VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "payment_type"):
        whole = f"regexp_extract({s}, '^[+-]?[0-9]*', 0)"
        return (
            f"CASE WHEN NOT regexp_full_match({s}, {_DECIMAL_RE}) THEN NULL "
            f"WHEN {whole} IN ('', '+', '-') THEN CAST(0 AS BIGINT) ELSE TRY_CAST({whole} AS BIGINT) END"
        )
    return f"CASE WHEN regexp_full_match({s}, {_DECIMAL_RE}) THEN TRY_CAST({s} AS DOUBLE) END"


_TEXT_COLS = ",\n  ".join(f"{_text_field(i)} AS {c}" for i, c in enumerate(TRIP_COLUMNS[:-1]))
_TYPED_COLS = ",\n  ".join(f"{typed_field_sql(i + 1, c)} AS {c}" for i, c in enumerate(TRIP_COLUMNS[:-1]))

CONVERT_TEXT_MONTHS_SQL = f"""
WITH {TEXT_DATA_LINES_SQL}
SELECT file_name, line_no,
  {_TEXT_COLS},
  file_month
FROM data"""

CAST_TEXT_TRIPS_SQL = f"""
WITH {TEXT_DATA_LINES_SQL}
SELECT file_name, line_no,
  {_TYPED_COLS},
  CAST(NULL AS DOUBLE) AS airport_fee, file_month
FROM data"""


def _field_bad(i: int, column: str) -> str:
    s = f"trim(parts[{i + 1}])"
    if column in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        ok = f"(regexp_full_match({s}, {_TS_RE}) AND TRY_CAST({s} AS TIMESTAMP) IS NOT NULL)"
    elif column == "store_and_fwd_flag":
        return "false"
    else:
        ok = f"regexp_full_match({s}, {_DECIMAL_RE})"
    return f"({s} <> '' AND NOT {ok})"


CORRUPT_LINE_AUDIT_SQL = f"""
WITH {TEXT_DATA_LINES_SQL}
SELECT file_name, count(line_no) AS data_lines,
  count_if(len(parts) <> 18 OR {" OR ".join(_field_bad(i, c) for i, c in enumerate(TRIP_COLUMNS[:-1]))}) AS corrupt_lines
FROM (SELECT DISTINCT file_name FROM lines) LEFT JOIN data USING (file_name) GROUP BY file_name"""

LEGACY_TIP_ALIAS_SQL = """
SELECT vendor_name, Trip_Pickup_DateTime, Trip_Dropoff_DateTime, Passenger_Count, Trip_Distance, Payment_Type,
       Fare_Amt, surcharge, mta_tax, Tip_Amt AS tip_amount, Tolls_Amt, Total_Amt, file_month
FROM legacy_trips"""

_RECORD_COLS = ", ".join(
    f"CAST(trunc({c}) AS BIGINT) AS {c}" if c in ("passenger_count", "RatecodeID") else c for c in TRIP_COLUMNS
)

CONFORM_TRIP_SCHEMA_SQL = f"""
SELECT {_RECORD_COLS}, file_month FROM trip_records
UNION ALL
SELECT {", ".join(TRIP_COLUMNS)}, file_month FROM ({CAST_TEXT_TRIPS_SQL})"""

PREPARE_TRIPS_SQL = f"""
SELECT * FROM ({CONFORM_TRIP_SCHEMA_SQL})
WHERE tip_amount BETWEEN 0 AND 100 AND trip_distance BETWEEN 0 AND 85
  AND tpep_pickup_datetime >= file_month - INTERVAL 1 MONTH AND tpep_pickup_datetime < file_month + INTERVAL 2 MONTH
  AND tpep_dropoff_datetime >= file_month - INTERVAL 1 MONTH AND tpep_dropoff_datetime < file_month + INTERVAL 2 MONTH"""
