"""Readers over files built here: landing files and declared schemas."""

from __future__ import annotations

import os

from sluice.functions.descriptors import descriptor_struct
from sluice.plans import landing
from sluice.sources.delimited import read_delimited_schema
from sluice.sources.landing import read_landing_files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_landing_files_become_numbered_lines(spark, tmp_path):
    root = tmp_path / "landing"
    # Made-up landing files: CR line ends, a blank last line, a hidden file and a missing field.
    _write(str(root / "QVA_100" / "20240105-080436-DL-GLLINE-p1" / "data_000.tsv"),
           "DOCNO\tPRICE\r\n0001\t12.50-\r\n0002\t3.5\r\n\r\n")
    _write(str(root / "QVA_100" / "20240105-080436-DL-GLLINE-p1" / "data_001.tsv"), "DOCNO\tPRICE\n0003\n")
    _write(str(root / "QVA_100" / "20240105-080436-DL-GLLINE-p1" / "_data_002.tsv"), "DOCNO\tPRICE\n9\t9\n")
    lines = read_landing_files(spark, str(root))
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [
        ("data_000.tsv", 1, "DOCNO\tPRICE\r"),
        ("data_000.tsv", 2, "0001\t12.50-\r"),
        ("data_000.tsv", 3, "0002\t3.5\r"),
        ("data_000.tsv", 4, "\r"),
        ("data_001.tsv", 1, "DOCNO\tPRICE"),
        ("data_001.tsv", 2, "0003"),
    ]
    assert {r["server"] for r in lines.collect()} == {"QVA_100"}
    descriptors = spark.createDataFrame(
        [("GLLINE", '[{"N":"DOCNO","T":"N"},{"N":"PRICE","T":"P"}]', None)],
        "table_name string, descriptor string, updated_at timestamp",
    )
    inputs = landing.LandingInputs.build(lines, descriptors)
    report = landing.file_report(inputs.prepared, inputs.batches, inputs.descriptors)
    assert sorted((r["file_name"], r["data_lines"], r["bad_width"], r["status"]) for r in report.collect()) == [
        ("data_000.tsv", 2, 0, "ok"),
        ("data_001.tsv", 1, 1, "ok"),
    ]
    rejected = landing.quarantine_rows(
        landing.checked_lines(inputs.prepared, inputs.files, inputs.descriptors, "text", True)
    )
    assert sorted((r["line_no"], r["reason"], r["bad_field"]) for r in rejected.collect()) == [
        (2, "value", "PRICE"), (2, "width", None)
    ]


def test_descriptor_schema_reads_tsv_by_position(spark, tmp_path):
    _write(str(tmp_path / "tsv" / "part.tsv"), "X\tY\tZ\n0010\t20240105\t2.5\n0011\t00000000\t\n")
    fields = [("PLANT", "N"), ("POST_DATE", "D"), ("PRICE", "P")]
    text = read_delimited_schema(spark, str(tmp_path / "tsv"), descriptor_struct(fields, "text"), sep="\t")
    assert sorted(text.collect()) == sorted([("0010", "20240105", 2.5), ("0011", "00000000", None)])
    typed = read_delimited_schema(
        spark, str(tmp_path / "tsv"), descriptor_struct(fields, "typed"), sep="\t", date_format="yyyyMMdd"
    )
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["int", "date", "double"]
    assert sorted(r["PLANT"] for r in typed.collect()) == [10, 11]


def test_listing_counts_hidden_files(spark, tmp_path):
    from sluice.sources.landing import list_landing_files

    root = tmp_path / "landing"
    # Made-up landing files: one batch with a visible and a hidden file, one with a hidden file only.
    _write(str(root / "QVA_100" / "20240105-080436-DL-GLLINE-p1" / "data_000.tsv"), "DOCNO\tPRICE\n0001\t1.5\n")
    _write(str(root / "QVA_100" / "20240105-080436-DL-GLLINE-p1" / "_data_001.tsv"), "DOCNO\tPRICE\n9\t9\n")
    _write(str(root / "QVA_100" / "20240106-080436-DL-GLLINE-p2" / ".data_000.tsv"), "DOCNO\tPRICE\n9\t9\n")
    listed = list_landing_files(spark, str(root))
    assert sorted(r["file_name"] for r in listed.collect()) == [".data_000.tsv", "_data_001.tsv", "data_000.tsv"]
    lines = read_landing_files(spark, str(root))
    descriptors = spark.createDataFrame(
        [("GLLINE", '[{"N":"DOCNO","T":"N"},{"N":"PRICE","T":"P"}]', None)],
        "table_name string, descriptor string, updated_at timestamp",
    )
    envs = spark.createDataFrame([("QVA_100", "qual", "landing")], "server string, env string, zone string")
    inputs = landing.LandingInputs.build(lines, descriptors, listed)
    report = landing.ingest_by_policy(inputs, envs, str(tmp_path / "staging"), str(tmp_path / "quarantine"))
    got = sorted((r["batch_name"], r["files_loaded"], r["hidden_files"], r["rows"], r["status"]) for r in report.collect())
    assert got == [
        ("20240105-080436-DL-GLLINE-p1", 1, 1, 1, "ok"),
        ("20240106-080436-DL-GLLINE-p2", 0, 1, 0, "failed"),
    ]
    staged = spark.read.parquet(
        landing.batch_folder(str(tmp_path / "staging"), "QVA_100", "GLLINE", "DL", "20240105-080436-DL-GLLINE-p1")
    )
    assert [(r["DOCNO"], r["PRICE"]) for r in staged.collect()] == [("0001", 1.5)]
