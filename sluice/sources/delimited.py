"""Delimited text readers (comma, semicolon, tab) with inferred or declared schemas.

Reads keep blanks and case as written.  A declared schema binds columns by
position, whatever the header says, and every declared field is nullable.
Null and empty text stay apart, as in common CSV practice: null is an empty
unquoted field and an empty string is a quoted ``""``.  Spark's reader would
turn both into null, so quoted empty fields are read as ``EMPTY_MARK`` and
mapped back to the empty string.

With ``multi_line`` values may hold line breaks, but each file is read by one
task; leave it off for large files whose values hold none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

# What a quoted empty field reads as before it becomes the empty string again.
# NUL never occurs in the text columns handled here.
EMPTY_MARK = "\u0000"


def _reader(spark: SparkSession, sep: str, header: bool, multi_line: bool):
    return (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("nullValue", "")
        .option("emptyValue", EMPTY_MARK)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_delimited(
    spark: SparkSession, path: str, sep: str = ",", header: bool = True, multi_line: bool = False
) -> DataFrame:
    """Read delimited text with types inferred from the values (an extra pass over the data).

    Timestamps are written without a zone, so inferred timestamp columns are
    read as ``timestamp_ntz``: the inferred schema is applied to a second,
    lazy read that parses the text directly, free of any session time zone.
    """
    inferred = _reader(spark, sep, header, multi_line).option("inferSchema", True).option("preferDate", False).csv(path)
    fields = [
        StructField(f.name, TimestampNTZType() if isinstance(f.dataType, TimestampType) else f.dataType, True)
        for f in inferred.schema.fields
    ]
    return _restore_empty(_reader(spark, sep, header, multi_line).schema(StructType(fields)).csv(path))


def _restore_empty(df: DataFrame) -> DataFrame:
    cols = [
        F.when(F.col(f"`{f.name}`") == EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_delimited_schema(
    spark: SparkSession, path: str, schema: StructType, sep: str = ",", header: bool = True,
    date_format: str | None = None, multi_line: bool = False,
) -> DataFrame:
    """Read delimited text with a declared schema bound by position, all fields nullable."""
    nullable = StructType([StructField(f.name, f.dataType, True) for f in schema.fields])
    reader = _reader(spark, sep, header, multi_line).schema(nullable)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return _restore_empty(reader.csv(path))


def read_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Comma-separated text with a header, types inferred."""
    return read_delimited(spark, path, ",", multi_line=multi_line)


def read_semicolon(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Semicolon-separated text with a header, types inferred."""
    return read_delimited(spark, path, ";", multi_line=multi_line)


def read_tsv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Tab-separated text with a header, types inferred."""
    return read_delimited(spark, path, "\t", multi_line=multi_line)
