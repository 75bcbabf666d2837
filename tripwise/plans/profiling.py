"""Profiling jobs over the typed trips (before cleaning) and the yearly tip profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.text import file_month_from_name
from tripwise.operators import profile
from tripwise.operators.trips import trip_features as _trip_features
from tripwise.plans.common import CLEANED_TRIPS_SQL, PAYMENT_LABEL_SQL, RIDE_MINUTES_SQL, SPEED_SQL, cleaned_trips, trips
from tripwise.sources.sinks import read_report, write_report
from tripwise.sources.tables import LEGACY_TRIPS, TRIP_LINES, read_table
from tripwise.sources.text_delivery import data_lines, tip_field
from tripwise.sources.workspace import new_folder


def trip_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of typed trip rows, repeats included."""
    return profile.row_count(trips(spark, root))


def payment_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per payment code with the code's label."""
    return profile.payment_counts(trips(spark, root))


def tipped_payment_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a non-zero tip per payment code."""
    return profile.tipped_payment_counts(trips(spark, root))


def large_tip_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of tips above ten dollars."""
    return profile.large_tip_quartiles(trips(spark, root), 10.0)


def _report(spark: SparkSession, df: DataFrame, out: str, sep: str = ",") -> DataFrame:
    write_report(df, out, sep=sep)
    return read_report(spark, out, df.schema, sep=sep)


def distance_histogram(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows per whole mile, saved as a CSV report with a header."""
    out = out or new_folder(spark, "distance_histogram", root)
    return _report(spark, profile.distance_histogram(trips(spark, root)), out)


def duration_histogram(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows per whole minute of duration (negatives included), saved as a CSV report."""
    out = out or new_folder(spark, "duration_histogram", root)
    return _report(spark, profile.duration_histogram(trips(spark, root)), out)


def tip_histogram(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows per whole dollar of tip, saved as a CSV report."""
    out = out or new_folder(spark, "tip_histogram", root)
    return _report(spark, profile.tip_histogram(trips(spark, root)), out)


def pickup_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Typed trip rows per pickup zone id (null its own group)."""
    return trips(spark, root).groupBy("PULocationID").count()


def dropoff_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Typed trip rows per drop-off zone id (null its own group)."""
    return trips(spark, root).groupBy("DOLocationID").count()


def all_trip_histograms(spark: SparkSession, root: str) -> DataFrame:
    """The three histograms from one scan, as (measure, bucket, count)."""
    return profile.all_histograms(trips(spark, root))


def repeated_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated records per delivery month."""
    return profile.repeated_rows(trips(spark, root))


def file_month_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows per pickup year and month inside each delivery month, to reveal misdated rows."""
    return profile.file_month_audit(trips(spark, root))


def first_months_per_file(spark: SparkSession, root: str, n: int = 35) -> DataFrame:
    """The earliest pickup months found in each delivery month."""
    return profile.first_months_per_file(profile.file_month_audit(trips(spark, root)), n)


def trips_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned trips per pickup year, the check after cleaning."""
    return profile.trips_per_year(cleaned_trips(spark, root))


def cleaned_year_check(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first pickup years of the cleaned trips with their counts and the row total."""
    return profile.first_years_with_total(cleaned_trips(spark, root), n)


def tip_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of negative and missing tips before cleaning."""
    return profile.tip_quality(trips(spark, root))


DURATION_THRESHOLDS = list(range(120, 181, 10))
TIP_THRESHOLDS = list(range(50, 121, 10))
DISTANCE_THRESHOLDS = list(range(50, 91, 5))


def duration_tail_shares(spark: SparkSession, root: str) -> DataFrame:
    """Percent of rows whose rounded duration exceeds each threshold, 120-180 minutes."""
    return profile.tail_shares(profile.duration_histogram(trips(spark, root)), "delta_min", DURATION_THRESHOLDS)


def tip_tail_shares(spark: SparkSession, root: str) -> DataFrame:
    """Percent of rows whose rounded tip exceeds each threshold, 50-120 dollars."""
    return profile.tail_shares(profile.tip_histogram(trips(spark, root)), "tip_amount", TIP_THRESHOLDS)


def distance_tail_shares(spark: SparkSession, root: str) -> DataFrame:
    """Percent of rows whose rounded distance exceeds each threshold, 50-90 miles."""
    return profile.tail_shares(profile.distance_histogram(trips(spark, root)), "trip_distance", DISTANCE_THRESHOLDS)


def duration_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of all rows in each whole-minute duration bucket from 0 to 180."""
    return profile.distribution(profile.duration_histogram(trips(spark, root)), "delta_min", 0, 180)


def tip_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of all rows in each whole-dollar tip bucket from 0 to 100."""
    return profile.distribution(profile.tip_histogram(trips(spark, root)), "tip_amount", 0, 100)


def distance_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of all rows in each whole-mile distance bucket from 0 to 85."""
    return profile.distribution(profile.distance_histogram(trips(spark, root)), "trip_distance", 0, 85)


def approx_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate high percentiles of ride minutes, to choose a duration cut-off."""
    return profile.duration_percentiles(trips(spark, root))


def trip_features(spark: SparkSession, root: str) -> DataFrame:
    """Every typed trip with duration, speed, tip per mile, hour, date and payment label."""
    return _trip_features(trips(spark, root))


def raw_tips_by_year(spark: SparkSession, root: str) -> DataFrame:
    """(year, tip) for every raw record of all three deliveries, by delivery year."""
    legacy = read_table(spark, root, LEGACY_TRIPS).select(
        F.year("file_month").alias("year"), F.col("Tip_Amt").alias("tip")
    )
    typed = trips(spark, root).select(F.year("file_month").alias("year"), F.col("tip_amount").alias("tip"))
    text = data_lines(read_table(spark, root, TRIP_LINES)).select(
        F.year(file_month_from_name("file_name")).alias("year"), tip_field().alias("tip")
    )
    return legacy.unionByName(typed).unionByName(text)


def yearly_tip_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tip profile per delivery year, 2009-2023, saved as a space-separated report."""
    out = out or new_folder(spark, "yearly_tip_profile", root)
    return _report(spark, profile.yearly_tip_profile(raw_tips_by_year(spark, root)), out, sep=" ")


def tipped_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Percent of raw records per delivery year with a non-zero tip, 2009-2023."""
    return profile.tipped_share_by_year(profile.yearly_tip_profile(raw_tips_by_year(spark, root)))


# Oracle SQL (DuckDB dialect) stating what each job returns; the tests compare.

TRIP_ROW_COUNT_SQL = "SELECT count(*) AS total FROM trip_records"

PAYMENT_TYPE_COUNTS_SQL = f"""
SELECT payment_type, {PAYMENT_LABEL_SQL} AS payment_label, count(*) AS count
FROM trip_records GROUP BY payment_type"""

TIPPED_PAYMENT_TYPE_COUNTS_SQL = f"""
SELECT payment_type, {PAYMENT_LABEL_SQL} AS payment_label, count(*) AS count
FROM trip_records WHERE tip_amount <> 0 GROUP BY payment_type"""

DISTANCE_HISTOGRAM_SQL = """
SELECT round(trip_distance) + 0.0 AS trip_distance, count(*) AS count FROM trip_records GROUP BY 1"""

DURATION_HISTOGRAM_SQL = f"""
SELECT round({RIDE_MINUTES_SQL}) + 0.0 AS delta_min, count(*) AS count FROM trip_records GROUP BY 1"""

TIP_HISTOGRAM_SQL = """
SELECT round(tip_amount) + 0.0 AS tip_amount, count(*) AS count FROM trip_records GROUP BY 1"""

PICKUP_ZONE_COUNTS_SQL = "SELECT PULocationID, count(*) AS count FROM trip_records GROUP BY 1"
DROPOFF_ZONE_COUNTS_SQL = "SELECT DOLocationID, count(*) AS count FROM trip_records GROUP BY 1"

ALL_TRIP_HISTOGRAMS_SQL = f"""
SELECT 'trip_distance' AS measure, round(trip_distance) + 0.0 AS bucket, count(*) AS count FROM trip_records GROUP BY 2
UNION ALL
SELECT 'delta_min', round({RIDE_MINUTES_SQL}) + 0.0, count(*) FROM trip_records GROUP BY 2
UNION ALL
SELECT 'tip_amount', round(tip_amount) + 0.0, count(*) FROM trip_records GROUP BY 2"""

REPEATED_TRIP_ROWS_SQL = """
WITH t AS (SELECT file_month, count(*) AS total_rows FROM trip_records GROUP BY 1),
d AS (SELECT file_month, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM trip_records) GROUP BY 1)
SELECT file_month, total_rows, distinct_rows, total_rows - distinct_rows AS repeated_rows
FROM t JOIN d USING (file_month)"""

FILE_MONTH_AUDIT_SQL = """
SELECT file_month, year(tpep_pickup_datetime) AS pickup_year, month(tpep_pickup_datetime) AS pickup_month,
       count(*) AS count
FROM trip_records GROUP BY 1, 2, 3"""

FIRST_MONTHS_PER_FILE_SQL = f"""
SELECT file_month, pickup_year, pickup_month, count FROM (
  SELECT *, row_number() OVER (PARTITION BY file_month
                               ORDER BY pickup_year NULLS FIRST, pickup_month NULLS FIRST) AS rn
  FROM ({FILE_MONTH_AUDIT_SQL}))
WHERE rn <= 35"""

TRIPS_PER_YEAR_SQL = f"""
SELECT year(tpep_pickup_datetime) AS pickup_year, count(*) AS count FROM ({CLEANED_TRIPS_SQL}) GROUP BY 1"""

CLEANED_YEAR_CHECK_SQL = f"""
SELECT pickup_year, count, sum(count) OVER () AS total_rows FROM ({TRIPS_PER_YEAR_SQL})
ORDER BY pickup_year NULLS FIRST LIMIT 20"""

TIP_QUALITY_COUNTS_SQL = """
SELECT count(*) AS total, count_if(tip_amount >= 0) AS non_negative, count_if(tip_amount < 0) AS negative,
       count_if(tip_amount IS NULL) AS null_count, count(*) - count_if(tip_amount >= 0) AS negative_or_null
FROM trip_records"""


def _tail_sql(bucket: str, lo: int, hi: int, step: int) -> str:
    return f"""
SELECT t AS threshold,
       round_even(100.0 * sum(CASE WHEN b > t THEN 1 ELSE 0 END) / count(*), 3) AS pct
FROM (SELECT round({bucket}) AS b FROM trip_records), (SELECT UNNEST(range({lo}, {hi} + 1, {step})) AS t)
GROUP BY t"""


DURATION_TAIL_SHARES_SQL = _tail_sql(RIDE_MINUTES_SQL, 120, 180, 10)
TIP_TAIL_SHARES_SQL = _tail_sql("tip_amount", 50, 120, 10)
DISTANCE_TAIL_SHARES_SQL = _tail_sql("trip_distance", 50, 90, 5)


def _distribution_sql(bucket: str, name: str, lo: int, hi: int) -> str:
    return f"""
SELECT b + 0.0 AS {name}, 100.0 * count(*) / (SELECT count(*) FROM trip_records) AS pct
FROM (SELECT round({bucket}) AS b FROM trip_records) GROUP BY b HAVING b BETWEEN {lo} AND {hi}"""


DURATION_DISTRIBUTION_SQL = _distribution_sql(RIDE_MINUTES_SQL, "delta_min", 0, 180)
TIP_DISTRIBUTION_SQL = _distribution_sql("tip_amount", "tip_amount", 0, 100)
DISTANCE_DISTRIBUTION_SQL = _distribution_sql("trip_distance", "trip_distance", 0, 85)

TRIP_FEATURES_SQL = f"""
SELECT *, hour(tpep_pickup_datetime) AS pickup_hour, strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date,
       {RIDE_MINUTES_SQL} AS ride_duration, {SPEED_SQL} AS traffic, {SPEED_SQL} * 60 AS mph,
       coalesce(tip_amount / NULLIF(trip_distance, 0), 0.0) AS tip_per_mile,
       {PAYMENT_LABEL_SQL} AS payment_label
FROM trip_records"""

# Data lines of the text delivery with their file's tip and delivery year.
TEXT_TIPS_SQL = """
WITH lines AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM trip_lines),
headers AS (SELECT file_name, t AS header FROM lines WHERE line_no = 1),
data AS (
  SELECT l.file_name, l.t FROM lines l LEFT JOIN headers h USING (file_name)
  WHERE l.line_no <> 1 AND l.t <> '' AND l.t IS DISTINCT FROM h.header)
SELECT CAST(regexp_extract(file_name, 'yellow_tripdata_([0-9]{4})-[0-9]{2}', 1) AS INTEGER) AS year,
       CASE WHEN regexp_full_match(trim(split_part(t, ',', 14)), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN TRY_CAST(trim(split_part(t, ',', 14)) AS DOUBLE) END AS tip
FROM data"""

RAW_TIPS_SQL = f"""
SELECT year(file_month) AS year, Tip_Amt AS tip FROM legacy_trips
UNION ALL SELECT year(file_month), tip_amount FROM trip_records
UNION ALL SELECT year, tip FROM ({TEXT_TIPS_SQL})"""

YEARLY_TIP_PROFILE_SQL = f"""
SELECT year, count(*) AS total, count_if(tip IS NULL) AS null_count, count_if(tip <> 0) AS non_zero_count,
       avg(CASE WHEN tip <> 0 THEN tip END) AS non_zero_tip_avg, avg(tip) AS tip_avg
FROM ({RAW_TIPS_SQL}) GROUP BY year"""

TIPPED_SHARE_BY_YEAR_SQL = f"""
SELECT year, 100.0 * count_if(tip <> 0) / count(*) AS tipped_pct FROM ({RAW_TIPS_SQL}) GROUP BY year"""
