"""JSON records against Python's own parser: soundness, leaves, merged types and the stored tables."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from sluice.plans.json_records import merged_type, shred_event_props, shred_records
from tests.conftest import normalised, tables_dir

# Made up for this test, deliberately broken texts included.
SOUND = [
    '{"k": 1}', ' {"k":2.5}\n', '{"k":null,"n":null}', '{}', '{"a":{"b":[1,"x",null,true,{"c":1e3}]},"e":{},"f":[]}', '{"big":9223372036854775808,"one":1}',
    '{"big":-0,"one":1.0}', '{"t":"\\u00e9\\n","x y.z":"`"}', '{"T":1,"deep":[[["a"],[]],[]]}', '{"flag":true}', '{"flag":false,"t":"é"}', '{"a":7}',
]
BROKEN = ['{"k":1} x', '{"k":1}] x', '{"k":1}} x', '{"k":1},{"k":2}', '{"k":1},"j":2', '{"a":1,"a":2}', '{"b":{"a":1,"\\u0061":2}}', "[1]", "1", "null", "", "{'a':1}", '{"a":01}', '{"a":NaN}', '{"a":1,}', '{"a":"\t"}']


def plain_leaves(value, path=""):
    if isinstance(value, dict):
        for name, held in value.items():
            yield from plain_leaves(held, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for held in value:
            yield from plain_leaves(held, f"{path}[]")
    else:
        yield path, value


def plain_rows(records: list[tuple]) -> list[tuple]:
    leaves = [(key, *leaf) for key, text in records if text in SOUND for leaf in plain_leaves(json.loads(text))]
    kinds = defaultdict(set)
    for _, path, value in leaves:
        whole = isinstance(value, int) and abs(value) < 2**63
        kinds[path] |= {"string" if isinstance(value, str) else "boolean" if isinstance(value, bool) else "bigint" if whole else "double"} if value is not None else set()
    types = {path: "null" if not held else held.copy().pop() if len(held) == 1 else "double" if held == {"bigint", "double"} else "mixed" for path, held in kinds.items()}
    rows = [(key, None, "broken", None, text, None) for key, text in records if text in BROKEN]
    for key, path, value in leaves:
        flag, text = isinstance(value, bool), isinstance(value, str)
        rows.append((key, path, types[path], None if flag or text or value is None else float(value), value if text else None, value if flag else None))
    return rows


def test_leaves_types_and_broken_records(spark, tmp_path):
    records = [*enumerate([*SOUND, *BROKEN, None, SOUND[0]]), (0, SOUND[0]), (None, SOUND[0])]
    events = spark.createDataFrame(records, "event_id long, props string").repartition(3)
    rows = shred_records(events, "event_id", "props", str(tmp_path))
    assert normalised(rows.collect()) == normalised(plain_rows(records))
    assert sorted(row.text for row in spark.read.parquet(f"{tmp_path}/broken").collect()) == sorted(BROKEN)
    assert spark.read.parquet(f"{tmp_path}/typed").count() == len(SOUND) + 3


def test_objects_are_stored_under_the_merged_schema(spark, tmp_path):
    texts = ['{"id":1,"tags":["a"],"at":{"x":1}}', '{"id":2.5,"at":{"y":true},"odd":1}', '{"odd":"text","none":null}', "broken"]
    events = spark.createDataFrame(list(enumerate(texts)), "event_id long, props string")
    shred_records(events, "event_id", "props", str(tmp_path))
    typed = spark.read.parquet(f"{tmp_path}/typed").orderBy("event_id")
    assert typed.schema["props"].dataType.simpleString() == "struct<at:struct<x:bigint,y:boolean>,id:double,none:string,odd:variant,tags:array<string>>"
    assert [row.id for row in typed.select("props.id").collect()] == [1.0, 2.5, None]
    assert [row.tags for row in typed.select("props.tags").collect()] == [["a"], None, None]


def test_types_that_no_struct_can_hold():
    assert merged_type([]) == "variant"
    assert merged_type([(["a"], "bigint"), (["A"], "bigint")]) == "variant"
    assert merged_type([(["a"], "null"), (["a", "b"], "bigint")]) == "struct<`a`: struct<`b`: bigint>>"
    assert merged_type([(["a"], "string"), (["a", "[]"], "bigint")]) == "struct<`a`: variant>"


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_event_properties(spark, table_set):
    folder = tables_dir(table_set)
    events = spark.read.parquet(f"{folder}/events.parquet").select("event_id", "props").collect()
    expected = [(row.event_id, "k", "bigint", float(json.loads(row.props)["k"]), None, None) for row in events if row.props is not None]
    rows = shred_event_props(spark, folder)
    assert rows.columns == ["event_id", "path", "type", "number", "text", "flag"]
    assert normalised(rows.collect()) == normalised(expected)


def test_no_events(spark, tmp_path):
    assert shred_records(spark.createDataFrame([], "event_id long, props string"), "event_id", "props", str(tmp_path)).collect() == []
