"""Bulk load of the supply statistics from chunked CSV exports.

The export arrives as many chunk files. Each file's first line is a header; fields are separated by
commas and optionally enclosed in double quotes, with doubled quotes inside; an empty field is
NULL. A data line is accepted only if it has exactly 14 fields, its whole-number columns are empty
or whole numbers and its value is empty or a decimal number. Every other line is rejected and kept
apart with its file name and line number, so bad rows are quarantined rather than lost.

Lines are parsed with Spark's CSV parser (``from_csv``) as 14 text fields plus a corrupt-record
column that flags a wrong field count or broken quoting; numbers are validated and cast
afterwards. Acceptance therefore never depends on which columns a later query reads, unlike a
CSV scan whose malformed-row handling follows the pruned columns.

Input is a relation of lines ``(file_name, line_no, line)``: either a staged line table, or landed
files read with ``read_landed_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burnline import params
from burnline.operators.relational import with_column_once
from burnline.schemas import AREA_EXCLUSIONS, FOOD_BALANCE
from burnline.sources.standing import replace_table, working_copy
from burnline.sources.tables import staged

# Columns that must be empty or a whole number, and the one that must be empty or a decimal.
WHOLE_NUMBER_COLUMNS = ["area_code", "item_code", "element_code", "year_code", "year"]
DECIMAL_COLUMNS = ["value"]
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

TEXT_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in FOOD_BALANCE.fields]
    + [T.StructField("_corrupt_record", T.StringType())]
)
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def file_matches(file_name: Column, pattern: str = params.SUPPLY_CSV_PATTERN) -> Column:
    """True when the whole file name matches the (case-sensitive) regular expression."""
    return file_name.rlike(f"^(?:{pattern})$")


def data_lines(lines: DataFrame, pattern: str = params.SUPPLY_CSV_PATTERN) -> DataFrame:
    """Data lines of matching files: every line but the first (the header)."""
    return lines.where(file_matches(F.col("file_name"), pattern) & (F.col("line_no") > 1))


def _parsed(lines: DataFrame, pattern: str) -> DataFrame:
    fields = F.from_csv(F.col("line"), TEXT_SCHEMA.simpleString(), CSV_OPTIONS)
    return with_column_once(data_lines(lines, pattern), "_f", fields)


def _field(name: str) -> Column:
    """A parsed text field, with an empty quoted field read as NULL as well."""
    return F.nullif(F.col(f"_f.{name}"), F.lit(""))


def accepted() -> Column:
    """The acceptance rule over the parsed fields of a line."""
    ok = (F.trim("line") != "") & F.col("_f").isNotNull() & F.col("_f._corrupt_record").isNull()
    for c in WHOLE_NUMBER_COLUMNS:
        fits = _field(c).rlike(WHOLE_NUMBER) & _field(c).try_cast("bigint").isNotNull()
        ok = ok & (_field(c).isNull() | fits)
    for c in DECIMAL_COLUMNS:
        ok = ok & (_field(c).isNull() | _field(c).rlike(DECIMAL_NUMBER))
    return F.coalesce(ok, F.lit(False))


def _typed_fields() -> list[Column]:
    return [_field(f.name).try_cast(f.dataType).alias(f.name) for f in FOOD_BALANCE.fields]


def supply_csv_rows(lines: DataFrame, pattern: str = params.SUPPLY_CSV_PATTERN) -> DataFrame:
    """Accepted lines as typed rows with the 14 columns of the raw supply table, in order."""
    return _parsed(lines, pattern).where(accepted()).select(*_typed_fields())


def supply_csv_rejects(lines: DataFrame, pattern: str = params.SUPPLY_CSV_PATTERN) -> DataFrame:
    """Data lines of matching files that the load rejects, copied unchanged."""
    return _parsed(lines, pattern).where(~accepted()).select("file_name", "line_no", "line")


def load_supply_csv(
    lines: DataFrame,
    table_path: str,
    rejects_path: str,
    pattern: str = params.SUPPLY_CSV_PATTERN,
) -> None:
    """Replace the standing raw supply table with the accepted lines, and that of rejects with the others.

    Every line is parsed once. Neither table changes before all lines are parsed.
    """
    line = F.when(~accepted(), F.struct("file_name", "line_no", "line"))
    with working_copy(_parsed(lines, pattern).select(line.alias("rejected"), *_typed_fields()), "supply-csv") as parsed:
        replace_table(parsed.where(F.col("rejected").isNotNull()).select("rejected.*"), rejects_path)
        replace_table(parsed.where(F.col("rejected").isNull()).drop("rejected"), table_path)


def _landed_text(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Lines of matching files, with the part of the file they lie in and a number that grows within it."""
    return (
        spark.read.option("lineSep", "\n")
        .text(folder)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("at"),
            F.regexp_replace("value", r"\r$", "").alias("line"),
        )
        .where(file_matches(F.col("file_name"), pattern))
    )


def _numbered(text: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` from stored text: a line's number counts the parts before its own."""
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = text.groupBy("file_name", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    parts = parts.select("file_name", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    number = F.col("earlier") + F.col("at") - F.col("first") + 1
    return text.join(parts, ["file_name", "part"]).select("file_name", number.alias("line_no"), "line")


def read_landed_lines(spark: SparkSession, folder: str, pattern: str = params.SUPPLY_CSV_PATTERN) -> DataFrame:
    """Lines of landed chunk files in ``folder`` as ``(file_name, line_no, line)``.

    Only files whose name matches ``pattern`` are read. A large file is read by many tasks, each of which
    knows only its own part, so the lines are stored first and numbered across the parts afterwards.
    """
    return _numbered(staged(_landed_text(spark, folder, pattern), "landed-text"))


def load_landed_supply(
    spark: SparkSession,
    folder: str,
    table_path: str,
    rejects_path: str,
    pattern: str = params.SUPPLY_CSV_PATTERN,
) -> None:
    """``load_supply_csv`` for the chunk files in ``folder``."""
    with working_copy(_landed_text(spark, folder, pattern), "landed-text") as text:
        load_supply_csv(_numbered(text), table_path, rejects_path, pattern)


def read_exclusions(spark: SparkSession, file: str) -> DataFrame:
    """The list of areas that are aggregates, from its CSV file with a header.

    A line that does not fit fails the job: a list that is cut short would count aggregates as countries.
    """
    options = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "mode": "FAILFAST"}
    return spark.read.schema(AREA_EXCLUSIONS).options(**options).csv(file)
