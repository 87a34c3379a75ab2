"""Landing jobs against a plain-Python reading of the same rules, on small and odd tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import duckdb
import pytest

from sluice.plans import landing
from sluice.session import job_folder
from tests.conftest import normalised, tables_dir

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TEXT = {"I": "int", "P": "double", "F": "double"}
TYPED = {"N": "int", "I": "int", "P": "double", "D": "date"}


def parses(v: str, t: str) -> bool:
    if t in ("int", "bigint"):
        bits = 31 if t == "int" else 63
        return bool(INT.fullmatch(v)) and -(2**bits) <= int(v) < 2**bits
    if t == "double":
        return bool(DEC.fullmatch(v))
    if t == "date":
        if not re.fullmatch(r"[0-9]{8}", v):
            return False
        try:
            dt.datetime.strptime(v, "%Y%m%d")
            return True
        except ValueError:
            return False
    return True


def load(folder):
    con = duckdb.connect()
    lines = con.execute(
        f"SELECT server, batch_name, file_name, line_no, line FROM read_parquet('{folder}/landing_lines.parquet')"
    ).fetchall()
    descs = con.execute(
        f"SELECT table_name, descriptor, updated_at FROM read_parquet('{folder}/descriptors.parquet')"
    ).fetchall()
    return lines, descs


def parse_name(name: str):
    t = re.sub("-+$", "", name).split("-")
    return (len(t) >= 5), (t[3] if len(t) >= 5 else None)


def descriptors(descs):
    latest = {}
    for table, text, when in descs:
        if table not in latest or when > latest[table][1]:
            latest[table] = (text, when)
    out = {}
    for table, (text, _) in latest.items():
        try:
            value, _ = json.JSONDecoder().raw_decode(text.lstrip())
        except ValueError:
            continue
        if isinstance(value, list):
            out[table] = [(f.get("N"), f.get("T")) for f in value]
    return out


def files_of(lines):
    files = defaultdict(dict)
    for server, batch, name, no, line in lines:
        files[(server, batch, name)][no] = line[:-1] if line.endswith("\r") else line
    return files


def header_report(lines, descs):
    desc = descriptors(descs)
    out = {}
    for (server, batch, name), content in files_of(lines).items():
        header = content.get(1)
        width = len(header.split("\t")) if header is not None else None
        data = [t for no, t in content.items() if no > 1 and t != ""]
        bad = sum(1 for t in data if len(t.split("\t")) != width)
        valid, table = parse_name(batch)
        if name.startswith(("_", ".")):
            status = "hidden"
        elif not valid:
            status = "invalid_name"
        elif table not in desc:
            status = "no_descriptor"
        elif header is not None and header.split("\t") == [n for n, _ in desc[table]]:
            status = "ok"
        else:
            status = "mismatch"
        out[(batch, name)] = (server, batch, name, table if valid else None, width, len(data), bad, status)
    return out


def checked(lines, descs, profile, skip_mismatched):
    desc = descriptors(descs)
    report = header_report(lines, descs)
    mapping = TEXT if profile == "text" else TYPED
    out = []
    for (server, batch, name), content in files_of(lines).items():
        status = report[(batch, name)][7]
        table = report[(batch, name)][3]
        if status in ("hidden", "invalid_name", "no_descriptor") or (skip_mismatched and status == "mismatch"):
            continue
        types = [mapping.get(code, "string") for _, code in desc[table]]
        names = [n for n, _ in desc[table]]
        for no, text in content.items():
            if no == 1 or text == "":
                continue
            fields = text.split("\t")
            if len(fields) != len(types):
                out.append((server, batch, name, no, "width", None, text))
                continue
            bad = [names[i] for i, v in enumerate(fields) if v != "" and not parses(v, types[i])]
            if bad:
                out.append((server, batch, name, no, "value", bad[0], text))
            else:
                out.append((server, batch, name, no, None, None, text))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landing_case(request):
    folder = tables_dir(request.param)
    return folder, *load(folder)


def test_header_check(spark, landing_case):
    folder, lines, descs = landing_case
    expected = header_report(lines, descs).values()
    actual = landing.landing_header_check(spark, folder).collect()
    assert normalised(actual) == normalised(expected)


def test_quarantine(spark, landing_case):
    folder, lines, descs = landing_case
    expected = [(b, f, no, r, bf, t) for _, b, f, no, r, bf, t in checked(lines, descs, "text", True) if r]
    actual = landing.quarantine_landing_rows(spark, folder).collect()
    assert normalised(actual) == normalised(expected)


@pytest.mark.parametrize("profile", ["text", "typed"])
def test_described_loads(spark, landing_case, profile):
    folder, lines, descs = landing_case
    report = header_report(lines, descs)
    rows = defaultdict(lambda: [0, 0])
    batches = {}
    for (batch, name), (server, _, _, table, _, _, _, status) in report.items():
        if status in ("ok", "mismatch"):
            batches[batch] = (server, table)
    for server, batch, name, no, reason, _, _ in checked(lines, descs, profile, False):
        rows[batch][0] += 1
        rows[batch][1] += 1 if reason else 0
    expected = [(s, b, t, rows[b][0], rows[b][1]) for b, (s, t) in batches.items()]
    query = landing.ingest_landing_text_profile if profile == "text" else landing.ingest_landing_typed_profile
    actual = query(spark, folder).drop("schema_ddl").collect()
    assert normalised(actual) == normalised(expected)


def test_inferred_load(spark, landing_case):
    folder, lines, descs = landing_case
    files = files_of(lines)
    per_batch = defaultdict(list)
    for (server, batch, name), content in files.items():
        if parse_name(batch)[0] and not name.startswith(("_", ".")):
            per_batch[(server, batch)].append((name, content))
    expected = []
    for (server, batch), items in per_batch.items():
        items.sort()
        names = items[0][1][1].split("\t")
        data = [t.split("\t") for _, c in items for no, t in c.items() if no > 1 and t != ""]
        types = []
        for i in range(len(names)):
            values = [f[i] for f in data if i < len(f) and f[i] != ""]
            if not values:
                types.append("string")
            elif all(parses(v, "int") for v in values):
                types.append("int")
            elif all(parses(v, "bigint") for v in values):
                types.append("bigint")
            elif all(parses(v, "double") for v in values):
                types.append("double")
            else:
                types.append("string")
        ddl = ", ".join(f"{n} {t}" for n, t in zip(names, types))
        expected.append((server, batch, len(data), len(names), ddl))
    actual = landing.ingest_landing_inferred(spark, folder).collect()
    assert normalised(actual) == normalised(expected)


def test_policy_report_counts(spark, landing_case):
    folder, lines, descs = landing_case
    report = header_report(lines, descs)
    desc = descriptors(descs)
    per_batch = defaultdict(lambda: {"hidden": 0, "mismatch": 0, "loaded": 0, "rows": 0})
    for (batch, name), (server, _, _, table, _, data, _, status) in report.items():
        if status == "invalid_name":
            continue
        b = per_batch[(server, batch, table)]
        if status in ("hidden", "mismatch"):
            b[status] += 1
        else:
            b["loaded"] += 1
            b["rows"] += data
    rejected = defaultdict(int)
    for _, batch, _, _, reason, _, _ in checked(lines, descs, "text", True):
        rejected[batch] += 1 if reason else 0
    expected = [
        (s, b, t, "descriptor" if t in desc else "inferred", v["loaded"], v["hidden"], v["mismatch"], v["rows"],
         rejected[b] if t in desc else 0, "failed" if v["loaded"] == 0 else "ok")
        for (s, b, t), v in per_batch.items()
    ]
    actual = landing.ingest_by_descriptor_policy(spark, folder).drop("env").collect()
    assert normalised(actual) == normalised(expected)


def test_policy_rerun_overwrites(spark):
    folder = tables_dir("sf0.001")
    first = landing.ingest_by_descriptor_policy(spark, folder).collect()
    second = landing.ingest_by_descriptor_policy(spark, folder).collect()
    assert normalised(first) == normalised(second)
    root = job_folder(spark, "landing_policy", "staging")
    ours = [r for r in first if r["table_name"] == "MATDOC" and r["status"] == "ok"]
    assert ours
    for r in ours:
        assert spark.read.parquet(staged_folder(root, r["server"], r["batch_name"])).count() == r["rows"]


def staged_folder(root, server, batch_name):
    _, _, load_type, table = batch_name.split("-")[:4]
    return landing.batch_folder(str(root), server, table, load_type, batch_name)


def _text_value(v, t):
    if v is None or v == "":
        return None
    if not parses(v, t):
        return None
    if t == "int":
        return int(v)
    if t == "double":
        return float(v)
    return v


def test_policy_staged_values(spark, landing_case, tmp_path):
    folder, lines, descs = landing_case
    desc = descriptors(descs)
    report = header_report(lines, descs)
    inputs = landing.LandingInputs.build(
        spark.read.parquet(f"{folder}/landing_lines.parquet"), spark.read.parquet(f"{folder}/descriptors.parquet")
    )
    out = landing.ingest_by_policy(
        inputs, spark.read.parquet(f"{folder}/server_envs.parquet"), str(tmp_path / "st"), str(tmp_path / "q")
    ).filter("status = 'ok' AND policy = 'descriptor'").collect()
    expected = defaultdict(list)
    for (server, batch, name), content in files_of(lines).items():
        status = report[(batch, name)][7]
        if status != "ok":
            continue
        table = report[(batch, name)][3]
        types = [TEXT.get(code, "string") for _, code in desc[table]]
        for no, text in content.items():
            if no == 1 or text == "":
                continue
            fields = text.split("\t")
            fields = (fields + [None] * len(types))[: len(types)]
            expected[batch].append(tuple(_text_value(v, t) for v, t in zip(fields, types)))
    assert out
    for r in out:
        staged = spark.read.parquet(staged_folder(tmp_path / "st", r["server"], r["batch_name"]))
        assert normalised(staged.collect()) == normalised(expected[r["batch_name"]])


def test_inferred_staged_values(spark, landing_case, tmp_path):
    folder, lines, descs = landing_case
    inputs = landing.LandingInputs.build(
        spark.read.parquet(f"{folder}/landing_lines.parquet"), spark.read.parquet(f"{folder}/descriptors.parquet")
    )
    report = landing.load_inferred(inputs, str(tmp_path / "st")).collect()
    per_batch = defaultdict(list)
    for (server, batch, name), content in files_of(lines).items():
        if parse_name(batch)[0] and not name.startswith(("_", ".")):
            per_batch[batch].append((name, content))
    checked = 0
    for r in report:
        types = [pair.rsplit(" ", 1)[1] for pair in r["schema_ddl"].split(", ")]
        files = sorted(per_batch[r["batch_name"]])
        data = [t.split("\t") for _, c in files for no, t in c.items() if no > 1 and t != ""]
        expected = []
        for fields in data:
            fields = (fields + [None] * len(types))[: len(types)]
            expected.append(tuple(
                None if v in (None, "") else (int(v) if t in ("int", "bigint") else float(v) if t == "double" else v)
                for v, t in zip(fields, types)
            ))
        staged = spark.read.parquet(staged_folder(tmp_path / "st", r["server"], r["batch_name"]))
        assert [f.dataType.simpleString() for f in staged.schema.fields] == types
        assert normalised(staged.collect()) == normalised(expected)
        checked += 1
    assert checked > 0


def test_names_that_clash_load_beside_each_other(spark, tmp_path):
    # Made-up landing lines: one header names a column of the lines, and repeats a name in other case.
    headers = {"CLASH": "SERVER\tAmount\tAMOUNT", "PLAIN": "A\tB\tC"}
    lines = [
        ("srv", f"20240101-000000-IL-{table}-x", "f", number, line)
        for table, header in headers.items()
        for number, line in enumerate((header, "a\t1\t2"), 1)
    ]
    frame = spark.createDataFrame(lines, "server string, batch_name string, file_name string, line_no long, line string")
    none = spark.createDataFrame([], "table_name string, descriptor string, updated_at timestamp")
    report = landing.load_inferred(landing.LandingInputs.build(frame, none), str(tmp_path)).collect()
    assert sorted((row.batch_name.split("-")[3], row.rows) for row in report) == [("CLASH", 1), ("PLAIN", 1)]
    written = spark.read.parquet(staged_folder(tmp_path, "srv", "20240101-000000-IL-CLASH-x")).first().asDict()
    assert written == {"SERVER": "a", "Amount": 1, "AMOUNT_2": 2}


def test_profile_loads_keep_rejected_lines(spark, tmp_path):
    # Made-up landing lines with a value that is no integer.
    lines = [("srv", "20240101-000000-IL-T-x", "f", number, line) for number, line in enumerate(("A\tB", "1\tx", "no\ty"), 1)]
    frame = spark.createDataFrame(lines, "server string, batch_name string, file_name string, line_no long, line string")
    fields = json.dumps([{"N": "A", "L": "a", "T": "I"}, {"N": "B", "L": "b", "T": "C"}])
    described = spark.createDataFrame([("T", fields, dt.datetime(2024, 1, 1))], "table_name string, descriptor string, updated_at timestamp")
    report = landing.load_described(landing.LandingInputs.build(frame, described), "text", str(tmp_path / "staged")).collect()
    assert [row.rejected for row in report] == [1]
    assert [row.line_no for row in spark.read.parquet(str(tmp_path / "staged_rejected")).collect()] == [3]


def test_a_redelivery_replaces_the_batch_and_its_rejected_lines(spark, tmp_path):
    # Made-up deliveries of one batch: with a bad value, corrected, and with no data lines.
    batch, fields = "20240101-000000-IL-T-x", json.dumps([{"N": "A", "L": "a", "T": "I"}])
    described = spark.createDataFrame([("T", fields, dt.datetime(2024, 1, 1))], "table_name string, descriptor string, updated_at timestamp")
    envs = spark.createDataFrame([("srv", "dev", "z")], "server string, env string, zone string")
    held = []
    for lines in (["A", "1", "no"], ["A", "1", "2"], ["A"]):
        frame = spark.createDataFrame(
            [("srv", batch, "f", number, line) for number, line in enumerate(lines, 1)],
            "server string, batch_name string, file_name string, line_no long, line string",
        )
        inputs = landing.LandingInputs.build(frame, described)
        report = landing.ingest_by_policy(inputs, envs, str(tmp_path / "st"), str(tmp_path / "q")).first()
        staged = spark.read.parquet(staged_folder(tmp_path / "st", "srv", batch))
        held.append((report["rows"], staged.count(), spark.read.parquet(str(tmp_path / "q")).count()))
        assert not inputs.files.storageLevel.useMemory
    assert held == [(2, 2, 1), (2, 2, 0), (0, 0, 0)]


def test_staged_folders_do_not_grow_with_the_batches_of_a_described_table(spark, tmp_path):
    names = [f"2024010{day}-1200-DL-{table}-x" for day in range(1, 8) for table in ("ONE", "TWO", "FREE")]
    described = {name: None if "FREE" in name else name.split("-")[3] for name in names}
    lines = spark.createDataFrame(
        [("srv", name, described[name], [str(i)]) for i, name in enumerate(names)],
        "server string, batch_name string, table_name string, fields array<string>",
    )
    staged = landing.StagedLines(lines, f"{tmp_path}/lines")
    assert len(list((tmp_path / "lines").glob("group_key=*"))) == 2 + 7
    schemas = [{"server": "srv", "batch_name": name, "names": ["N"], "types": ["int"]} for name in names]
    for job in staged.write_jobs(schemas, f"{tmp_path}/tables"):
        job()
    for i, name in enumerate(names):
        place = landing.batch_folder(f"{tmp_path}/tables", "srv", name.split("-")[3], "DL", name)
        assert [row.N for row in spark.read.parquet(place).collect()] == [i]
