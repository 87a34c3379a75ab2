"""Grouped copies replace exactly their targets, and one group's failure leaves the others alone."""

from __future__ import annotations

import pytest

from sluice.plans.grouped_copies import provision, replicate_groups
from sluice.sinks import parquet
from sluice.sinks.parquet import publish_folders

CONTROL = (
    "ctl_id long, schema_name string, table_name string, load_type string, strategy string, bk string, stype string"
)
LAKE = (
    "table_path string, batch string, subfolder string, col1 string, col2 string, col3 string, col4 string, "
    "value string, col5 string, id_y long"
)


def tables(spark, company="ABC"):
    control = spark.createDataFrame(
        [(1, "s", "a", "IL", "F1", "X", "DL"), (2, "s", "b", "IL", "F3_JOIN", "X", "DL"), (3, "s", "c", "IL", "F2", "X", "DL")],
        CONTROL,
    )
    lake = spark.createDataFrame(
        [(f"s/{t}", "IL", "run_01", company, "0010", "d1", "TYPE_A", "m1", "g", 1) for t in "abc"], LAKE
    )
    master = spark.createDataFrame([("d1", "m1"), ("d1", "m2")], "col3 string, col4 string")
    partners = spark.createDataFrame([], "id long, batch string")
    return control, lake, master, partners


def outcome(audit):
    return {r["ctl_id"]: (r["result"], r["rows_written"]) for r in audit.collect()}


def test_a_rerun_that_keeps_no_rows_empties_the_target(spark, tmp_path):
    root = str(tmp_path / "out")
    first = replicate_groups(*tables(spark), "DL", "20240115", root)
    assert outcome(first) == {1: ("ok", 1), 2: ("ok", 2), 3: ("ok", 1)}
    again = replicate_groups(*tables(spark, company="XYZ"), "DL", "20240115", root)
    assert outcome(again) == {1: ("ok", 0), 2: ("ok", 2), 3: ("ok", 1)}
    assert spark.read.parquet(f"{root}/s/a/IL").count() == 0


def test_a_failing_group_keeps_its_target_and_stops_no_other(spark, tmp_path):
    root = str(tmp_path / "out")
    replicate_groups(*tables(spark), "DL", "20240115", root)
    control, lake, master, partners = tables(spark)
    audit = replicate_groups(control, lake, master.drop("col3"), partners, "DL", "20240115", root)
    assert outcome(audit) == {1: ("ok", 1), 2: ("failed", None), 3: ("ok", 1)}
    assert spark.read.parquet(f"{root}/s/b/IL").count() == 2


def test_provisioning_never_multiplies_rows_and_fails_unknown_regions_before_writing(spark, tmp_path):
    root = str(tmp_path / "env")
    rows = {r["table"]: (r["result"], r["written_rows"]) for r in provision(*tables(spark), "qual", "nowhere", root).collect()}
    assert rows == {"s/a": ("failed", None), "s/b": ("ok", 1), "s/c": ("failed", None)}
    assert not (tmp_path / "env/to/QUAL/s/a/IL").exists()


def test_reported_paths_hold_the_rows(spark, tmp_path):
    root = str(tmp_path / "out")
    for row in replicate_groups(*tables(spark), "DL", "20240115", root).collect():
        assert spark.read.parquet(f"{root}/{row.target_folder}").count() == row.rows_written
    for row in provision(*tables(spark), "qual", "XXX", root).collect():
        assert spark.read.parquet(f"{root}/{row.target_path}").count() == row.written_rows


def test_published_folders_replace_their_targets_and_keep_what_was_there(spark, tmp_path):
    root = str(tmp_path)

    def publish(values, *targets):
        return publish_folders(spark.createDataFrame(values, "target string, value long"), "target", targets, root)

    assert publish([("a/x y/", 1), ("a/x y/", 2), ("b", 3)], "a/x y/", "b", "é/c") == {"a/x y/": 2, "b": 1, "é/c": 0}
    assert publish([("b", 4)], "a/x y/", "b") == {"a/x y/": 0, "b": 1}
    held = {path: sorted(row.value for row in spark.read.parquet(f"{root}/{path}").collect()) for path in ("a/x y", "b", "é/c")}
    assert held == {"a/x y": [], "b": [4], "é/c": []}
    (run,) = (tmp_path / "_replaced").iterdir()
    assert sorted(row.value for row in spark.read.parquet(str(run / "a/x y")).collect()) == [1, 2]
    assert list((tmp_path / "_staging").iterdir()) == []
    for outside in ("../b", "a//b", "/"):
        with pytest.raises(ValueError, match="below its root"):
            publish([("b", 5)], outside)


def test_publishing_looks_the_file_system_up_once_for_all_targets(spark, tmp_path, monkeypatch):
    looked_up = []
    located = parquet._located
    monkeypatch.setattr(parquet, "_located", lambda *place: looked_up.append(place) or located(*place))
    counts = []
    for number in (2, 12):
        looked_up.clear()
        rows = spark.range(number - 1).selectExpr("concat('t', id, '/IL/') as target", "id as value")
        targets = [f"t{i}/IL/" for i in range(number)]
        assert publish_folders(rows, "target", targets, str(tmp_path)) == {t: int(t != targets[-1]) for t in targets}
        counts.append(len(looked_up))
    assert counts[0] == counts[1]


def test_many_folders_are_read_and_the_setting_for_listing_them_is_restored(spark, tmp_path):
    before = spark.conf.get(parquet.LISTING_TASKS_CONF)
    spark.range(40).selectExpr("id", "id as folder").write.partitionBy("folder").parquet(f"{tmp_path}/many")
    rows = parquet.read_folders(spark, "id long", [f"{tmp_path}/many/folder={i}" for i in range(40)])
    assert sorted(r.id for r in rows.collect()) == list(range(40))
    assert spark.conf.get(parquet.LISTING_TASKS_CONF) == before


def test_many_small_folders_are_written_by_several_tasks_and_large_ones_kept_whole(spark, tmp_path, monkeypatch):
    rows = spark.range(60).selectExpr("concat('t', id % 20) as target", "id as value")
    names = [f"t{i}" for i in range(20)]

    def tasks(folder):
        return {file.name.split("-")[1] for file in folder.rglob("part-*.parquet")}

    for large in (parquet.FOLDER_ROWS, 2):
        monkeypatch.setattr(parquet, "FOLDER_ROWS", large)
        place = tmp_path / str(large)
        assert publish_folders(rows, "target", names, f"{place}/published") == dict.fromkeys(names, 3)
        parquet.replace_folders(rows, "target", names, f"{place}/replaced")
        for folder in ("published/*", "replaced"):
            assert sorted(r.value for r in spark.read.parquet(f"{place}/{folder}").collect()) == list(range(60))
        if large > 2:
            assert len(tasks(place / "published")) > 1 and len(tasks(place / "replaced")) > 1


def test_replaced_folders_without_rows_end_empty_if_they_were_there(spark, tmp_path):
    root = str(tmp_path / "out")
    parquet.replace_folders(spark.createDataFrame([("a", 1), ("b", 2)], "name string, value long"), "name", ["a", "b"], root)
    parquet.replace_folders(spark.createDataFrame([("b", 3)], "name string, value long"), "name", ["a", "b", "c"], root)
    assert [(r.value, r.folder) for r in spark.read.parquet(root).collect()] == [(3, int(parquet.folder_key("b")))]
    assert not (tmp_path / "out" / f"folder={parquet.folder_key('c')}").exists()
