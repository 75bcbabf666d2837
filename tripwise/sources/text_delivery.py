"""The CSV text delivery: one row per physical line of each delivered file.

A file's line 1 is its header; later copies of the header and empty lines are not
data. A data line splits on commas into the 18 header columns, left to right;
missing trailing fields are null and extra ones are dropped. No quoting is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.text import (
    DECIMAL_PATTERN,
    decimal_or_null,
    file_month_from_name,
    integer_part_or_null,
    is_valid_timestamp,
    strip_one_cr,
    timestamp_or_null,
)
from tripwise.operators.conform import COLUMN_ALIASES
from tripwise.operators.joins import broadcast_if_small
from tripwise.schema import TEXT_COLUMNS, TEXT_HEADER, TRIP_COLUMNS, canonical_type


def marked_lines(lines: DataFrame, header: str = TEXT_HEADER) -> DataFrame:
    """Every line without its carriage return as ``text``, and whether it ``is_data``.

    All files of the delivery have the same header, so no line needs a look at another.
    """
    text = strip_one_cr("line")
    is_data = (F.col("line_no") != 1) & ~text.isin("", header)
    return lines.select("file_name", "line_no", text.alias("text"), is_data.alias("is_data"))


def data_lines(lines: DataFrame, header: str = TEXT_HEADER) -> DataFrame:
    """Data lines of a text delivery, with the carriage return removed as ``text``."""
    return marked_lines(lines, header).where("is_data").drop("is_data")


def _fields(text: str | Column = "text") -> Column:
    return F.split(F.col(text) if isinstance(text, str) else text, ",", -1)


def raw_fields(data: DataFrame) -> DataFrame:
    """Data lines as 18 untrimmed text columns (empty is null) plus ``file_month``.

    Each line is split once, in its own projection, and the fields are read from it.
    """
    split = data.select("file_name", "line_no", _fields().alias("_parts"))
    cols = [F.nullif(F.get("_parts", i), F.lit("")).alias(c) for i, c in enumerate(TEXT_COLUMNS)]
    return split.select("file_name", "line_no", *cols, file_month_from_name("file_name").alias("file_month"))


def _typed(text: Column, column: str) -> Column:
    t = canonical_type(column)
    if isinstance(t, T.TimestampNTZType):
        return timestamp_or_null(text)
    if isinstance(t, T.LongType):
        return integer_part_or_null(text)
    if isinstance(t, T.DoubleType):
        return decimal_or_null(text)
    return text


def type_text_columns(text_months: DataFrame) -> DataFrame:
    """Types all-text trip columns (as made by ``raw_fields``) into the canonical columns.

    Fields are trimmed of blanks and empty is null; ids and counts take the integer
    part of a decimal number, money and distance become DOUBLE, timestamps need
    exactly ``YYYY-MM-DD HH:MM:SS``; anything else is null. ``airport_fee`` is null.
    """
    trimmed = text_months.select(
        "file_name", "line_no", *[F.nullif(F.trim(c), F.lit("")).alias(c) for c in TEXT_COLUMNS], "file_month"
    )
    cols = []
    for c in TRIP_COLUMNS:
        if c in TEXT_COLUMNS:
            cols.append(_typed(F.col(c), c).alias(c))
        else:
            cols.append(F.lit(None).cast(canonical_type(c)).alias(c))
    return trimmed.select("file_name", "line_no", *cols, "file_month")


def typed_fields(data: DataFrame) -> DataFrame:
    """Data lines typed into the 19 canonical columns plus ``file_month``."""
    return type_text_columns(raw_fields(data))


def canonical_name(name: Column) -> Column:
    """A header's column name in lower case without blanks around it, old names replaced by their present ones."""
    name = F.lower(F.trim(name))
    known = [F.when(name == old.lower(), new.lower()) for old, new in COLUMN_ALIASES.items()]
    return F.coalesce(*known, name)


def _column_positions(header: Column) -> Column:
    """1-based position of every canonical column in a header line, 0 where it is absent.

    Names are matched without their blanks and case; the first name of a column counts.
    """
    names = F.transform(F.split(header, ",", -1), canonical_name)
    return F.array(*[F.array_position(names, c.lower()) for c in TRIP_COLUMNS])


def fields_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines ``(file_name, line_no, text)`` as canonical columns of trimmed text, plus ``file_month``.

    Fields follow the ``header`` of their file in ``headers(file_name, header)``, whatever the
    order, case or number of its names. Columns that the header lacks are null and unknown ones
    are dropped; so are blank lines and copies of the header. Files without a header have only
    nulls. There is one header per file, so headers are broadcast up to a checked number of them.
    """
    headers = headers.select(F.col("file_name").alias("_file"), "header", _column_positions(F.col("header")).alias("_at"))
    data = lines.where(F.col("text") != "").join(broadcast_if_small(headers, 100_000), F.col("file_name") == F.col("_file"), "left")
    data = data.where(~F.col("text").eqNullSafe(F.col("header"))).select("file_name", "line_no", "_at", _fields().alias("_parts"))
    fields = [F.nullif(F.trim(F.get("_parts", F.get("_at", i).cast("int") - 1)), F.lit("")).alias(c) for i, c in enumerate(TRIP_COLUMNS)]
    return data.select("file_name", "line_no", *fields, file_month_from_name("file_name").alias("file_month"))


def type_fields(fields: DataFrame) -> DataFrame:
    """Types the text columns that ``fields_by_header`` makes."""
    return fields.select("file_name", "line_no", *[_typed(F.col(c), c).alias(c) for c in TRIP_COLUMNS], "file_month")


def typed_by_own_header(lines: DataFrame) -> DataFrame:
    """Data lines of files that each have a header of their own in line 1, typed into the canonical columns."""
    lines = lines.select("file_name", "line_no", strip_one_cr("line").alias("text"))
    headers = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(F.min("text").alias("header"))
    return type_fields(fields_by_header(lines.where(F.col("line_no") != 1), headers))


def read_csv_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Lines ``(file_name, line_no, text)`` of the CSV files at ``path``, and their headers ``(file_name, header)``.

    ``line_no`` only rises within a file, since large files are read in several pieces. A header
    is the first line of a file's first piece.
    """
    read = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.monotonically_increasing_id().alias("line_no"),
        strip_one_cr("value").alias("text"), (F.col("_metadata.file_block_start") == 0).alias("first_piece"),
    )
    headers = read.where("first_piece").groupBy("file_name").agg(F.min_by("text", "line_no").alias("header"))
    return read.drop("first_piece"), headers


def column_drift(lines: DataFrame) -> DataFrame:
    """Rows ``(file_month, column_name, written, change)`` for each month and the columns that it or the one before has.

    ``written`` is the name as the month's headers have it, null if they lack the column. Against
    the latest earlier month a column is ``added``, ``dropped``, ``renamed`` or the ``same``; in
    the first month ``change`` is null.
    """
    headers = lines.select(file_month_from_name("file_name").alias("file_month"), "line_no", strip_one_cr("line").alias("header"))
    headers = headers.where("file_month IS NOT NULL")
    names = headers.where("line_no = 1").select("file_month", F.explode(F.split("header", ",", -1)).alias("name"))
    columns = names.groupBy("file_month", canonical_name(F.col("name")).alias("column_name")).agg(F.min("name").alias("written"))
    # One row per delivered month, so the window over all of them is small.
    months = headers.select("file_month").distinct()
    months = months.withColumn("next_month", F.lead("file_month").over(Window.orderBy("file_month")))
    first = months.agg(F.min("file_month").alias("first_month"))
    earlier = columns.join(months, "file_month").where("next_month IS NOT NULL").select(
        F.col("next_month").alias("file_month"), "column_name", F.col("written").alias("before")
    )
    change = (
        F.when(F.col("file_month") == F.col("first_month"), None).when(F.col("written").isNull(), "dropped")
        .when(F.col("before").isNull(), "added").when(F.col("written") != F.col("before"), "renamed").otherwise("same")
    )
    both = columns.join(earlier, ["file_month", "column_name"], "full").join(F.broadcast(first))
    return both.select("file_month", "column_name", "written", change.alias("change"))


def corrupt_flag(text: str | Column = "text") -> Column:
    """True when a data line does not have exactly 18 fields or a field fails its type."""
    parts = _fields(text)
    bad = F.size(parts) != len(TEXT_COLUMNS)
    for i, c in enumerate(TEXT_COLUMNS):
        field = F.trim(F.get(parts, i))
        t = canonical_type(c)
        if isinstance(t, T.TimestampNTZType):
            ok = is_valid_timestamp(field)
        elif isinstance(t, (T.LongType, T.DoubleType)):
            ok = field.rlike(DECIMAL_PATTERN)
        else:
            continue
        bad = bad | ((field != "") & ~ok)
    return bad


def tip_field(text: str | Column = "text") -> Column:
    """The tip (14th field) of a data line as DOUBLE; null when empty, missing or not a number."""
    return decimal_or_null(F.trim(F.get(_fields(text), TEXT_COLUMNS.index("tip_amount"))))


def header_columns(lines: DataFrame) -> DataFrame:
    """Column names of the delivery header (line 1), with their 1-based position."""
    headers = lines.where(F.col("line_no") == 1).select(strip_one_cr("line").alias("h")).distinct()
    return headers.select(F.posexplode(F.split("h", ",", -1)).alias("pos", "column_name")).select(
        (F.col("pos") + 1).cast("int").alias("position"), "column_name"
    )


__all__ = [
    "TEXT_HEADER",
    "canonical_name",
    "column_drift",
    "corrupt_flag",
    "data_lines",
    "fields_by_header",
    "header_columns",
    "marked_lines",
    "raw_fields",
    "read_csv_lines",
    "tip_field",
    "type_fields",
    "type_text_columns",
    "typed_by_own_header",
    "typed_fields",
]
