"""Exploration and cleaning operators: profiles, summaries, filters, distinct values and null handling.

All of them are single declarative plans: one aggregate (partial then final),
one filter pushed to the scan, or one null-safe anti or outer join.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

_INTEGER_LITERAL = re.compile(r"^[+-]?[0-9]+$")


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type, non-null count and total rows.

    All counts come from a single aggregate over the table.
    """
    fields = df.schema.fields
    aggs = [F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)]
    counts = df.agg(F.count(F.lit(1)).alias("total"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows), "total")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of numeric columns, one aggregate pass.

    Statistics cover non-null values; the sample deviation is null below two values.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"{c}|count"),
            F.avg(x).alias(f"{c}|mean"),
            F.stddev_samp(x).alias(f"{c}|stddev"),
            F.min(x).alias(f"{c}|min"),
            F.max(x).alias(f"{c}|max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(name.split("|")[0]).alias("column_name"), F.lit(name.split("|")[1]).alias("statistic"),
                     F.col(f"`{name}`").alias("value"))
            for name in wide.columns
        ]
    )
    return wide.select(F.inline(rows))


def count_per_group(df: DataFrame, *keys: str, name: str = "rows") -> DataFrame:
    """Rows per group; null forms a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct combinations of ``cols``; null is one value."""
    return df.select(*cols).distinct()


def distinct_count_with_null(df: DataFrame, column: str) -> Column:
    """Aggregate: distinct values of ``column``, counting null as one value when present."""
    c = F.col(column)
    return F.count_distinct(c) + F.coalesce(F.max(c.isNull()).cast("long"), F.lit(0))


def values_missing_from(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``left.column`` absent from ``right.column``; null equals null.

    This is ``EXCEPT DISTINCT``, which Spark plans as a null-safe anti join
    after a partial distinct on both sides.
    """
    return left.select(column).subtract(right.select(column))


def integer_literals(values: Iterable[str]) -> list[int]:
    """The values of the text literals that are decimal integers of up to 64 bits; the rest match nothing."""
    numbers = (int(v) for v in values if v is not None and _INTEGER_LITERAL.match(v))
    return [number for number in numbers if -(2**63) <= number < 2**63]


def filter_in_text_list(df: DataFrame, column: str, literals: Iterable[str]) -> DataFrame:
    """Rows whose numeric ``column`` equals one of the integer text literals."""
    values = integer_literals(literals)
    if not values:
        return df.limit(0)
    return df.filter(F.col(column).isin(values))


def not_equal_dropping_nulls(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` is not null and differs from ``value``."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) != F.lit(value)))


def complete_row(df: DataFrame) -> Column:
    """True when no column is null and no floating column is NaN."""
    checks = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        ok = c.isNotNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            ok = ok & ~F.isnan(c)
        checks.append(ok)
    out = F.lit(True)
    for ok in checks:
        out = out & ok
    return out


def completeness(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table name, total rows and rows holding no null or NaN."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(complete_row(df)).alias("complete"),
    )


def fill_numeric(df: DataFrame, value: int = -1) -> DataFrame:
    """Replace nulls of numeric columns with ``value``; text columns stay as they are."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return df.fillna(value, subset=numeric)


def remap_unseen(
    requests: DataFrame,
    known: DataFrame,
    column: str,
    out: str,
    sentinel: str = "-1",
    seen_flag: str | None = None,
) -> DataFrame:
    """Add ``out``: the value of ``column``, or ``sentinel`` when ``known`` never holds it.

    A left join on a null-safe key against the distinct known values; null is
    known only if ``known`` holds a null.  Catalyst broadcasts the distinct
    side when its estimated size allows and shuffles otherwise, and adaptive
    execution splits skewed request keys.  ``seen_flag`` names an optional
    boolean output column telling whether the value was known.
    """
    seen = known.select(F.col(column).alias("_seen_value")).distinct().withColumn("_seen", F.lit(True))
    joined = requests.join(seen, requests[column].eqNullSafe(seen["_seen_value"]), "left")
    extra = [F.coalesce(F.col("_seen"), F.lit(False)).alias(seen_flag)] if seen_flag else []
    return joined.select(
        *[requests[c] for c in requests.columns],
        F.when(F.col("_seen"), requests[column]).otherwise(F.lit(sentinel)).alias(out),
        *extra,
    )
