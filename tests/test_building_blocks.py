"""Column functions, readers, writers and copy strategies on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sluice.functions.batch_names import parse_batch_name
from sluice.functions.descriptors import descriptor_fields, profile_type
from sluice.functions.values import parse_fails, parse_value
from sluice.operators import copy_strategies as cs
from sluice.operators.exploration import filter_in_text_list, remap_unseen, values_missing_from
from sluice.plans.inventory import as_text
from sluice.sinks.delimited import write_delimited
from sluice.sinks.parquet import rows_per_file, write_capped, write_compact
from sluice.sources.delimited import read_delimited, read_delimited_schema


def test_batch_names(spark):
    names = [
        "20240105-080000-IL-orders-a",
        "20240105-080000-DL-orders-a-b",
        "20240105-080000-DL-orders-a-b-c",
        "20240105-080000-DL-orders-a-b--",
        "20240105-080000-DL",
        "20240105-080000-DL-ORD-_PARAM",
        "D-T-DL-X--b-c",
    ]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r["n"]: r["p"] for r in df.select("n", parse_batch_name(F.col("n")).alias("p")).collect()}
    assert got[names[0]]["description"] == "a"
    assert got[names[1]]["description"] == "a"
    assert got[names[2]]["description"] == "a-b"
    assert got[names[3]]["description"] == "a" and got[names[3]]["token_count"] == 6
    assert got[names[4]]["valid"] is False and got[names[4]]["table_name"] is None
    assert got[names[5]]["description"] == "_PARAM" and got[names[5]]["load_type"] == "DL"
    assert got[names[6]]["description"] == "-b" and got[names[6]]["token_count"] == 7


def test_descriptor_text(spark):
    rows = [
        ("ok", '[{"T":"N","N":"DOCNO","L":"Docno"},\n {"N":"AMT","L":"Betrag Ü","T":"P"}]}]'),
        ("not_array", '{"N":"A"}'),
        ("junk", "not json"),
        ("missing", '[{"N":"A"},{"N":"B","T":null}]'),
    ]
    df = spark.createDataFrame(rows, "t string, d string")
    got = {r["t"]: r["f"] for r in df.select("t", descriptor_fields(F.col("d")).alias("f")).collect()}
    assert [(f["N"], f["T"], f["L"]) for f in got["ok"]] == [("DOCNO", "N", "Docno"), ("AMT", "P", "Betrag Ü")]
    assert got["junk"] is None
    assert [(f["N"], f["T"]) for f in got["missing"]] == [("A", None), ("B", None)]
    codes = spark.createDataFrame([(c,) for c in ["C", "N", "D", "T", "X", "I", "P", "F", "n", "g", None]], "c string")
    types = {
        r["c"]: (r["text"], r["typed"])
        for r in codes.select(
            "c", profile_type(F.col("c"), "text").alias("text"), profile_type(F.col("c"), "typed").alias("typed")
        ).collect()
    }
    assert types["N"] == ("string", "int") and types["D"] == ("string", "date") and types["F"] == ("double", "string")
    assert types["I"] == ("int", "int") and types["P"] == ("double", "double") and types["n"] == ("string", "string")
    assert types[None] == ("string", "string")


@pytest.mark.parametrize(
    "text,type_name,value,fails",
    [
        ("0000012345", "int", 12345, False),
        ("99999999999", "int", None, True),
        ("99999999999", "bigint", 99999999999, False),
        ("-17", "int", -17, False),
        (" 12", "int", None, True),
        ("12.50-", "double", None, True),
        ("9.194E-01", "double", 0.9194, False),
        (".5", "double", 0.5, False),
        ("20240105", "date", dt.date(2024, 1, 5), False),
        ("00000000", "date", None, True),
        ("20240231", "date", None, True),
        ("", "int", None, False),
        ("anything", "string", "anything", False),
    ],
)
def test_value_parsing(spark, text, type_name, value, fails):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(
        parse_value(F.col("v"), type_name).alias("x"), parse_fails(F.col("v"), type_name).alias("f")
    ).first()
    assert row["x"] == value
    assert row["f"] is fails


def test_delimited_round_trip_keeps_text(spark, tmp_path):
    # Made-up rows with the awkward cases: separators, quotes, line breaks, blanks, empty and null.
    rows = [
        (1, "a;b", "", " x ", None, dt.datetime(2023, 7, 21, 1, 42, 46, 297120)),
        (2, 'q"u', "e", "y\nz", "Ærø", dt.datetime(2023, 1, 1, 0, 0, 0)),
        (3000000000000, None, None, "11", "", None),
    ]
    schema = "id long, s string, e string, w string, n string, ts timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "semi")
    write_delimited(df, path, ";")
    back = read_delimited(spark, path, ";", multi_line=True)
    assert [f.dataType.simpleString() for f in back.schema.fields] == [
        "bigint", "string", "string", "string", "string", "timestamp_ntz"
    ]
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_declared_schema_binds_by_position(spark, tmp_path):
    path = tmp_path / "csv"
    os.makedirs(path)
    (path / "part.csv").write_text('second,first\n7,"x "\n,""\n')
    back = read_delimited_schema(spark, str(path), spark.createDataFrame([], "a int, b string").schema)
    assert back.columns == ["a", "b"]
    assert sorted(back.collect(), key=repr) == sorted([(7, "x "), (None, "")], key=repr)


def test_capped_and_compact_writers(spark, tmp_path):
    df = spark.range(0, 2503).withColumn("g", F.col("id") % 7).repartition(3)
    capped = str(tmp_path / "capped")
    write_capped(df, capped, 400)
    counts = rows_per_file(spark, capped).collect()
    assert all(1 <= r["rows"] <= 400 for r in counts)
    assert sum(r["rows"] for r in counts) == 2503
    assert sorted(spark.read.parquet(capped).collect()) == sorted(df.collect())
    write_capped(df, capped, 400)
    assert spark.read.parquet(capped).count() == 2503
    compact = str(tmp_path / "compact")
    write_compact(df, compact, 4)
    counts = rows_per_file(spark, compact).collect()
    assert len(counts) == 4 and sum(r["rows"] for r in counts) == 2503
    data_files = [f for f in os.listdir(compact) if f.endswith(".parquet")]
    assert len(data_files) == 4


def test_text_rendering(spark):
    df = spark.createDataFrame(
        [(12345678.9, -317.0, [1, None, 3], dt.datetime(2024, 1, 1, 6, 13, 13, 46000), 5),
         (0.0001, 11.54, [], dt.datetime(2024, 1, 1, 0, 0, 0), None)],
        "a double, b double, s array<int>, t timestamp_ntz, q int",
    )
    rows = as_text(df).collect()
    assert rows[0]["a"] == "12345678.9" and rows[0]["b"] == "-317.0" and rows[0]["t"] == "2024-01-01 06:13:13.046"
    assert rows[1]["a"] == "0.0001" and rows[1]["b"] == "11.54" and rows[1]["s"] == "[]"
    assert rows[1]["t"] == "2024-01-01 00:00:00" and rows[1]["q"] is None


LAKE = (
    "table_path string, batch string, subfolder string, col1 string, col2 string, col3 string, col4 string, "
    "value string, col5 string, id_y bigint"
)


@pytest.fixture
def lake(spark):
    rows = [
        ("s/t", "IL", "run_01", "ABC", "0010", "D1", "TYPE_A", "M1", "G1", 1),
        ("s/t", "IL", "run_02", "ABC", "0010", "D1", "TYPE_A", "M1", "G1", 1),
        ("s/t", "IL", "run_01", "abc", "10", "D2", "TYPE_B", "M2", "G1", 2),
        ("s/t", "IL", "run_01", "ABC ", "0012", None, "type_a", "M1", "G2", None),
        ("s/t", "IL", "run_01", None, None, "D3", "TYPE_A", "M9", None, 3),
        ("s/u", "IL", "run_01", "ABC", "0011", "D1", "TYPE_C", "M2", "G1", 1),
        ("s/t", "20240115_DL", "run_01", "ABC", "0010", "D1", "TYPE_A", "M1", "G1", 1),
    ]
    return spark.createDataFrame(rows, LAKE)


@pytest.fixture
def master(spark):
    rows = [("D1", "M1"), ("D1", "M1"), ("D2", None), (None, "M2"), ("D9", "M9 ")]
    return spark.createDataFrame(rows, "col3 string, col4 string")


def _ids(df):
    return sorted((r["table_path"], r["col3"], r["col5"], r["subfolder"]) for r in df.collect())


def test_copy_filters(lake):
    source = lake.filter("batch = 'IL'")
    assert len(cs.company_filter(source).collect()) == 3
    assert len(cs.plant_filter(source).collect()) == 4


def test_join_master_multiplies_by_master_rows(lake, master):
    out = cs.join_master_documents(lake.filter("batch = 'IL'"), master)
    # D1 has two master rows: three D1 source rows appear twice each; D2 once; null and D3 never.
    assert sorted(r["col3"] for r in out.collect()) == ["D1"] * 6 + ["D2"]


def test_semi_master_never_multiplies(lake, master):
    out = cs.semi_master_values(lake.filter("batch = 'IL'"), master)
    assert sorted(r["value"] for r in out.collect()) == ["M1", "M1", "M1", "M2", "M2"]


def test_qualified_groups(lake, master):
    out = cs.qualified_groups(lake.filter("batch = 'IL'"), master)
    # Table s/t group G1 holds two qualifying TYPE_A rows (M1), so its three rows appear twice each.
    # 'type_a' does not qualify; s/u has no qualifying row of its own; null groups never match.
    assert _ids(out) == sorted(
        [("s/t", "D1", "G1", "run_01"), ("s/t", "D1", "G1", "run_02"), ("s/t", "D2", "G1", "run_01")] * 2
    )


def test_sibling_partners_same_folder_only(spark, lake):
    partners = spark.createDataFrame(
        [(1, "IL"), (1, "IL"), (2, "20240115_DL"), (None, "IL"), (3, "IL")], "id bigint, batch string"
    )
    out = cs.sibling_partners(lake.filter("batch = 'IL'"), partners, "IL")
    assert sorted(r["id_y"] for r in out.collect()) == [1, 1, 1, 1, 1, 1, 3]


def test_remap_and_missing_values_treat_null_as_value(spark):
    known = spark.createDataFrame([("P1",), ("P2",)], "p string")
    requests = spark.createDataFrame([("P1",), ("P3",), (None,), ("P1 ",), ("P3",)], "p string")
    out = remap_unseen(requests, known, "p", "new")
    assert sorted((r["p"] or "", r["new"]) for r in out.collect()) == sorted(
        [("P1", "P1"), ("P3", "-1"), ("", "-1"), ("P1 ", "-1"), ("P3", "-1")]
    )
    missing = values_missing_from(requests, known, "p")
    assert sorted(r["p"] or "" for r in missing.collect()) == ["", "P1 ", "P3"]
    known_null = spark.createDataFrame([("P1",), (None,)], "p string")
    assert sorted(r["p"] or "" for r in values_missing_from(requests, known_null, "p").collect()) == ["P1 ", "P3"]


def test_text_literals_compare_by_value(spark):
    df = spark.createDataFrame([(10000,), (2000,), (10,), (None,)], "Purchase bigint")
    assert sorted(r[0] for r in filter_in_text_list(df, "Purchase", ["010000", "+2000", "abc", "1e4"]).collect()) == [
        2000, 10000
    ]
    assert filter_in_text_list(df, "Purchase", ["abc"]).count() == 0


def test_lake_rows_as_text_matches_plain_formatting(spark):
    from decimal import Decimal

    from sluice.plans.inventory import lake_rows_as_text
    from tests.conftest import tables_dir

    folder = tables_dir("odd")
    raw = spark.read.parquet(f"{folder}/lake_rows.parquet").collect()

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return str(v).lower()
        if isinstance(v, float):
            r = repr(v)
            if "e" in r:
                r = format(Decimal(r), "f")
            return r if "." in r else r + ".0"
        if isinstance(v, list):
            return "[" + ", ".join("null" if x is None else str(x) for x in v) + "]"
        if isinstance(v, dt.datetime):
            base = v.strftime("%Y-%m-%d %H:%M:%S")
            return base + ("." + f"{v.microsecond:06d}".rstrip("0") if v.microsecond else "")
        return str(v)

    expected = sorted((tuple(text(v) for v in row) for row in raw), key=repr)
    got = sorted((tuple(row) for row in lake_rows_as_text(spark, folder).collect()), key=repr)
    assert got == expected


def test_repeat_rows_in_chunks(spark):
    df = spark.createDataFrame([("a", 1), ("b", 5), ("c", 10)], "k string, n long")
    out = cs.repeat_rows(df, "n", chunk=3)
    assert out.columns == ["k"]
    assert sorted(r["k"] for r in out.collect()) == ["a"] + ["b"] * 5 + ["c"] * 10
