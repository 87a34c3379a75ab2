"""Unusual values that the small column functions must handle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.functions.descriptors import descriptor_fields
from sluice.operators import exploration as ex
from sluice.plans import inventory, retail
from tests.conftest import tables_dir


@pytest.mark.parametrize(
    ("value", "text"),
    [
        (1.5e-14, "0.000000000000015"),
        (3e30, "3" + "0" * 30 + ".0"),
        (-1.2345678e7, "-12345678.0"),
        (1.23456789012e9, "1234567890.12"),
        (11.54, "11.54"),
        (-1e-5, "-0.00001"),
        (0.0, "0.0"),
    ],
)
def test_doubles_are_written_out(spark, value, text):
    row = spark.createDataFrame([(value,)], "x double").select(inventory.double_text(F.col("x"))).first()
    assert row[0] == text
    assert float(row[0]) == value


def test_only_json_arrays_are_descriptors(spark):
    texts = [('{"N": "A", "T": "C"}',), (' [{"N": "A", "T": "C"}]}]',), ("text",), (None,)]
    fields = spark.createDataFrame(texts, "d string").select(descriptor_fields(F.col("d")).alias("f")).collect()
    assert [row.f and len(row.f) for row in fields] == [None, 1, None, None]


def test_distinct_count_of_an_empty_table_is_zero(spark):
    empty = spark.createDataFrame([], "a string")
    assert empty.agg(ex.distinct_count_with_null(empty, "a")).first()[0] == 0


def test_integer_literals_beyond_64_bits_match_nothing(spark):
    assert ex.integer_literals(["12", "99999999999999999999", "x"]) == [12]


def test_a_backslash_in_a_pattern_matches_itself(spark):
    assert retail.products_like(spark, tables_dir("sf0.001"), "P\\").count() == 0
