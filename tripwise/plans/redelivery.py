"""Corrected monthly files: checked, typed by their own headers and put into the stores that hold their months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.text import file_month_from_name
from tripwise.operators import flows
from tripwise.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from tripwise.plans.ingest import PREPARE_TRIPS_SQL, prepare_trips, typed_field_sql
from tripwise.schema import CONFORMED_SCHEMA, TRIP_COLUMNS
from tripwise.sources.sinks import read_monthly, write_monthly
from tripwise.sources.tables import REDELIVERED_LINES, read_table
from tripwise.sources.text_delivery import column_drift, typed_by_own_header
from tripwise.sources.workspace import new_folder

FLOW_STORE_SCHEMA = T.StructType(
    [
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("tip_total", T.DoubleType()),
        T.StructField("file_month", T.DateType()),
    ]
)


def conform_drifting_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the redelivered CSV files in the canonical trip columns, each file read by its own header."""
    return typed_by_own_header(read_table(spark, root, REDELIVERED_LINES))


def column_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Columns that each month of the redelivered files adds, drops or renames against the month before.

    Only the header lines are split, so a changed layout shows before any data is loaded.
    """
    return column_drift(read_table(spark, root, REDELIVERED_LINES))


def replace_months(store: str, lines: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> list[str]:
    """Replaces in the trip store every month that ``lines`` redeliver, and no other; returns these months.

    A redelivered month takes the cleaned rows of all its files, so one without such rows
    ends up empty. Applying the same files again, also after a stop, leaves the same store.
    """
    # One value per redelivered month; it decides which folders of the store are rewritten.
    found = lines.select(file_month_from_name("file_name").cast("string")).distinct().collect()
    months = sorted(row[0] for row in found if row[0])
    corrected = clean_trips(typed_by_own_header(lines), rules).select(*CONFORMED_SCHEMA.fieldNames())
    write_monthly(corrected, store, months)
    return months


def update_flows(trips: DataFrame, flow_store: str, months: list[str] | None = None) -> None:
    """Counts the flows of the given delivery months, or of all, anew and puts them into the flow store.

    Where ``trips`` are stored by month, only the folders of these months are read.
    """
    if months is not None:
        trips = trips.where(F.col("file_month").isin([F.lit(m).cast("date") for m in months]))
    write_monthly(flows.monthly_od_sums(trips), flow_store, months)


def refresh_hourly_flows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole update job: stores the hourly flows per delivery month, then recounts only the redelivered months.

    To bring stores up to date that exist already, call ``replace_months`` and ``update_flows``
    with their folders.
    """
    out = out or new_folder(spark, "refresh_hourly_flows", root)
    trips = prepare_trips(spark, root, out)
    update_flows(trips, f"{out}/flows")
    months = replace_months(f"{out}/trips", read_table(spark, root, REDELIVERED_LINES))
    update_flows(read_monthly(spark, f"{out}/trips", CONFORMED_SCHEMA), f"{out}/flows", months)
    return flows.od_cells_of_months(read_monthly(spark, f"{out}/flows", FLOW_STORE_SCHEMA))


def replace_redelivered_months(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole correction job: prepares the trip store and replaces each redelivered month completely.

    To correct a store that exists already, call ``replace_months`` with its folder.
    """
    out = out or new_folder(spark, "replace_redelivered_months", root)
    prepare_trips(spark, root, out)
    replace_months(f"{out}/trips", read_table(spark, root, REDELIVERED_LINES))
    return read_monthly(spark, f"{out}/trips", CONFORMED_SCHEMA)


# Oracle SQL (DuckDB dialect) stating what each job returns; the tests compare.


def _position(column: str) -> str:
    return f"list_position(names, '{column.lower()}')"


CONFORM_DRIFTING_FILES_SQL = f"""
WITH redelivered AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM redelivered_lines),
own_headers AS (
  SELECT file_name, t AS header,
         list_transform(string_split(lower(t), ','), lambda n: CASE WHEN trim(n) = 'tip_amt' THEN 'tip_amount' ELSE trim(n) END) AS names
  FROM redelivered WHERE line_no = 1),
rows_by_header AS (
  SELECT file_name, line_no, names, string_split(t, ',') AS parts
  FROM redelivered JOIN own_headers USING (file_name) WHERE line_no <> 1 AND t <> '' AND t <> header)
SELECT file_name, line_no,
  {", ".join(f"{typed_field_sql(_position(c), c)} AS {c}" for c in TRIP_COLUMNS)},
  CAST(regexp_extract(file_name, 'yellow_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1) || '-01' AS DATE) AS file_month
FROM rows_by_header"""

REPLACE_REDELIVERED_MONTHS_SQL = f"""
WITH corrected AS ({CONFORM_DRIFTING_FILES_SQL}),
redelivered_months AS (
  SELECT DISTINCT CAST(regexp_extract(file_name, 'yellow_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1) || '-01' AS DATE) AS m FROM redelivered_lines)
SELECT * FROM ({PREPARE_TRIPS_SQL}) WHERE file_month NOT IN (SELECT m FROM redelivered_months)
UNION ALL
SELECT {", ".join(TRIP_COLUMNS)}, file_month FROM corrected
WHERE tip_amount BETWEEN 0 AND 100 AND trip_distance BETWEEN 0 AND 85
  AND tpep_pickup_datetime >= file_month - INTERVAL 1 MONTH AND tpep_pickup_datetime < file_month + INTERVAL 2 MONTH
  AND tpep_dropoff_datetime >= file_month - INTERVAL 1 MONTH AND tpep_dropoff_datetime < file_month + INTERVAL 2 MONTH"""

REFRESH_HOURLY_FLOWS_SQL = f"""
SELECT hour(tpep_pickup_datetime) AS pickup_hour, PULocationID, DOLocationID, count(*) AS count, avg(tip_amount) AS avg_tip
FROM ({REPLACE_REDELIVERED_MONTHS_SQL}) GROUP BY 1, 2, 3"""

COLUMN_DRIFT_BY_MONTH_SQL = """
WITH headers AS (
  SELECT CAST(regexp_extract(file_name, 'yellow_tripdata_([0-9]{4}-[0-9]{2})', 1) || '-01' AS DATE) AS file_month,
         unnest(string_split(regexp_replace(line, '\r$', ''), ',')) AS name
  FROM redelivered_lines WHERE line_no = 1),
columns AS (
  SELECT file_month, CASE WHEN lower(trim(name)) = 'tip_amt' THEN 'tip_amount' ELSE lower(trim(name)) END AS column_name, min(name) AS written
  FROM headers GROUP BY ALL),
months AS (SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS earlier FROM (SELECT DISTINCT file_month FROM headers)),
keys AS (
  SELECT m.file_month, m.earlier, c.column_name FROM months m JOIN columns c ON c.file_month IN (m.file_month, m.earlier)
  GROUP BY ALL)
SELECT k.file_month, k.column_name, now.written,
       CASE WHEN k.earlier IS NULL THEN NULL WHEN now.written IS NULL THEN 'dropped' WHEN past.written IS NULL THEN 'added'
            WHEN now.written <> past.written THEN 'renamed' ELSE 'same' END AS change
FROM keys k LEFT JOIN columns now ON now.file_month = k.file_month AND now.column_name = k.column_name
LEFT JOIN columns past ON past.file_month = k.earlier AND past.column_name = k.column_name"""
