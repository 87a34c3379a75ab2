"""Landing ingestion: tab-separated landing files to staged Parquet.

The landing zone delivers text files per batch.  A batch is named
``yyyyMMdd-HHmmss-<IL|DL>-<TABLE>-<description>`` and holds one to three files;
line 1 of each file is a header of field names.  The jobs here take the
landing text as a DataFrame of lines (``server, batch_name, file_name,
line_no, line``), as :func:`sluice.sources.landing.read_landing_files` produces
from a folder of files, and

* parse and route batch names,
* turn descriptors (JSON field lists) into column types under two profiles,
* check headers and line widths against the descriptor,
* load each batch typed by its descriptor, or by inference when it has none,
  writing Parquet per batch and quarantining rejected lines.

Everything is one distributed pass per step: line checks run for all tables at
once as column expressions (the table's descriptor arrives as an array column
through a join), so report and quarantine need one job each.  The lines to load
are written once to a folder per batch; the typed tables of all batches with one
schema are then written together and replace the batches' tables under their
staging paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sluice.functions.batch_names import parse_batch_name
from sluice.functions.descriptors import descriptor_fields, profile_type
from sluice.functions.values import DATE_PATTERN, DECIMAL_PATTERN, INTEGER_PATTERN
from sluice.session import job_folder, read_table, run_concurrently
from sluice.sinks.parquet import folder_key, publish_folders, read_folders, replace_folders, run_folder, unused_name

BATCH_KEYS = ["server", "batch_name"]
FILE_KEYS = ["server", "batch_name", "file_name"]
STAGING_FOLDER = "TT"


# ---------------------------------------------------------------- batch names


def parse_batches(lines: DataFrame) -> DataFrame:
    """One row per distinct (server, batch_name) with the parsed name fields."""
    pairs = lines.select(*BATCH_KEYS).distinct()
    return pairs.select(*BATCH_KEYS, parse_batch_name(F.col("batch_name")).alias("p")).select(
        *BATCH_KEYS, "p.*"
    )


def route(batches: DataFrame, server_envs: DataFrame) -> DataFrame:
    """Environment, staging and landing path of every valid batch.

    A server maps to an environment only when ``server_envs`` lists exactly the
    same text; unknown servers and null environments keep a null ``env``.
    """
    envs = server_envs.select(F.col("server").alias("_srv"), F.col("env").alias("_env")).dropDuplicates(["_srv"])
    valid = batches.filter("valid")
    joined = valid.join(envs, valid["server"] == envs["_srv"], "left")
    staging = F.concat_ws("/", "server", F.lit(STAGING_FOLDER), "table_name", "load_type")
    staging = F.when(
        F.col("table_name").isNotNull() & F.col("load_type").isNotNull(), F.concat(staging, F.lit("/"))
    )
    return joined.select(
        *BATCH_KEYS,
        F.col("_srv").isNotNull().alias("known"),
        F.col("_env").alias("env"),
        staging.alias("staging_path"),
        F.concat(staging, F.col("description")).alias("landing_path"),
    )


# ---------------------------------------------------------------- descriptors


def descriptor_field_rows(descriptors: DataFrame) -> DataFrame:
    """One row per (table_name, position) of every distinct descriptor text."""
    distinct = descriptors.select("table_name", "descriptor").distinct()
    return distinct.select(
        "table_name", F.posexplode(descriptor_fields(F.col("descriptor"))).alias("pos", "f")
    ).select(
        "table_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.N").alias("field_name"),
        F.col("f.L").alias("label"),
        F.col("f.T").alias("type_code"),
    )


def descriptor_profile_rows(fields: DataFrame) -> DataFrame:
    """Each descriptor field with its column type under the text and the typed profile."""
    return fields.select(
        "table_name",
        "position",
        "field_name",
        "type_code",
        profile_type(F.col("type_code"), "text").alias("text_type"),
        profile_type(F.col("type_code"), "typed").alias("typed_type"),
    )


def table_descriptors(descriptors: DataFrame) -> DataFrame:
    """The current descriptor of each table as arrays of names, codes and profile types.

    When a table has several different descriptor texts the latest
    ``updated_at`` wins (then the greatest text, so the choice is
    deterministic); verbatim repeats collapse.
    """
    latest = descriptors.groupBy("table_name").agg(
        F.max(F.struct("updated_at", "descriptor"))["descriptor"].alias("descriptor")
    )
    fields = latest.select("table_name", descriptor_fields(F.col("descriptor")).alias("f")).filter(
        F.col("f").isNotNull()
    )
    return fields.select(
        F.col("table_name").alias("d_table"),
        F.transform("f", lambda r: r["N"]).alias("d_names"),
        F.transform("f", lambda r: profile_type(r["T"], "text")).alias("d_text_types"),
        F.transform("f", lambda r: profile_type(r["T"], "typed")).alias("d_typed_types"),
        F.size("f").alias("d_width"),
    )


# ---------------------------------------------------------------- lines and files


def is_hidden(file_name: Column) -> Column:
    """Files whose names start with '_' or '.' are hidden from loads."""
    return file_name.startswith("_") | file_name.startswith(".")


def prepare_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing CR removed, split on tabs, flagged as header or data."""
    text = F.regexp_replace("line", "\r\\z", "")
    prepared = lines.select(*FILE_KEYS, "line_no", text.alias("text"))
    return prepared.select(
        "*",
        is_hidden(F.col("file_name")).alias("hidden"),
        ((F.col("line_no") > 1) & (F.col("text") != "")).alias("is_data"),
        F.split("text", "\t", -1).alias("fields"),
    ).withColumn("width", F.size("fields"))


def file_report(
    prepared: DataFrame, batches: DataFrame, descriptors: DataFrame, listed: DataFrame | None = None
) -> DataFrame:
    """Header and width check of every landing file against its table's descriptor.

    Widths are first counted per (file, width), which pre-aggregates the lines
    before the shuffle with fixed-width buffers (hash aggregation, no sort); the
    second aggregate sees only a handful of rows per file.  Headers come from a
    plain filter on line 1 rather than a string aggregate.  ``listed`` (a
    listing of the landing files) adds files that have no lines, such as
    hidden files a file scan never reads, with no header and no data lines.
    """
    per_width = prepared.groupBy(*FILE_KEYS, "width").agg(F.count_if("is_data").alias("n"))
    widths = per_width.groupBy(*FILE_KEYS).agg(
        F.sum("n").alias("data_lines"),
        F.collect_list(F.struct("width", "n")).alias("widths"),
    )
    headers = prepared.filter(F.col("line_no") == 1).select(*FILE_KEYS, F.col("text").alias("header"))
    files = widths.join(headers, FILE_KEYS, "left")
    header_fields = F.size(F.split("header", "\t", -1))
    files = files.select(
        *FILE_KEYS,
        "header",
        F.when(F.col("header").isNotNull(), header_fields).cast("int").alias("header_fields"),
        F.col("data_lines").cast("long").alias("data_lines"),
        "widths",
    )
    same_width = F.aggregate(
        F.filter("widths", lambda w: w["width"] == F.col("header_fields")),
        F.lit(0).cast("long"),
        lambda acc, w: acc + w["n"],
    )
    files = files.withColumn("bad_width", (F.col("data_lines") - same_width).cast("long")).drop("widths")
    if listed is not None:
        unread = listed.select(*FILE_KEYS).distinct().join(files.select(*FILE_KEYS), FILE_KEYS, "left_anti")
        files = files.unionByName(
            unread.select(
                *FILE_KEYS,
                F.lit(None).cast("string").alias("header"),
                F.lit(None).cast("int").alias("header_fields"),
                F.lit(0).cast("long").alias("data_lines"),
                F.lit(0).cast("long").alias("bad_width"),
            )
        )
    named = files.join(batches.select(*BATCH_KEYS, "valid", "table_name"), BATCH_KEYS, "left")
    with_desc = named.join(
        descriptors.select("d_table", "d_names"), F.col("table_name") == F.col("d_table"), "left"
    )
    header_names = F.split("header", "\t", -1)
    status = (
        F.when(is_hidden(F.col("file_name")), "hidden")
        .when(~F.col("valid"), "invalid_name")
        .when(F.col("d_table").isNull(), "no_descriptor")
        .when(F.coalesce(header_names == F.col("d_names"), F.lit(False)), "ok")
        .otherwise("mismatch")
    )
    return with_desc.select(
        *FILE_KEYS,
        F.when(F.col("valid"), F.col("table_name")).alias("table_name"),
        "header",
        "header_fields",
        "data_lines",
        "bad_width",
        status.alias("status"),
    )


# ---------------------------------------------------------------- value checks


def _fails(value: Column, type_name: Column) -> Column:
    """True when a non-empty value does not parse as its profile type."""
    parses = (
        F.when(type_name == "int", value.rlike(INTEGER_PATTERN) & value.try_cast("int").isNotNull())
        .when(type_name == "bigint", value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull())
        .when(type_name == "double", value.rlike(DECIMAL_PATTERN) & value.try_cast("double").isNotNull())
        .when(
            type_name == "date",
            value.rlike(DATE_PATTERN) & F.try_to_timestamp(value, F.lit("yyyyMMdd")).isNotNull(),
        )
        .otherwise(F.lit(True))
    )
    return F.coalesce(value.isNotNull() & (value != "") & type_name.isNotNull() & ~parses, F.lit(False))


def checked_lines(
    prepared: DataFrame,
    files: DataFrame,
    descriptors: DataFrame,
    profile: str,
    skip_mismatched: bool,
) -> DataFrame:
    """Data lines of visible files in described batches, each checked against its descriptor.

    Adds ``rejected``, ``reason`` ('width' or 'value') and ``bad_field``.
    """
    types_col = "d_text_types" if profile == "text" else "d_typed_types"
    keep = files.filter(F.col("table_name").isNotNull() & ~is_hidden(F.col("file_name")))
    if skip_mismatched:
        keep = keep.filter(F.col("status") != "mismatch")
    keep = keep.select(*FILE_KEYS, "table_name")
    data = prepared.filter("is_data").join(keep, FILE_KEYS, "inner")
    data = data.join(
        descriptors.select("d_table", "d_names", F.col(types_col).alias("d_types"), "d_width"),
        F.col("table_name") == F.col("d_table"),
        "inner",
    )
    fails = F.zip_with("fields", "d_types", lambda v, t: _fails(v, t))
    first_bad = F.array_position(fails, True)
    bad_width = F.col("width") != F.col("d_width")
    return data.select(
        *FILE_KEYS,
        "line_no",
        "text",
        "fields",
        "table_name",
        "d_names",
        "d_types",
        (bad_width | (first_bad > 0)).alias("rejected"),
        F.when(bad_width, "width").when(first_bad > 0, "value").alias("reason"),
        F.when(~bad_width & (first_bad > 0), F.try_element_at("d_names", first_bad.cast("int"))).alias(
            "bad_field"
        ),
    )


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """The rejected lines with their reason, as the quarantine table holds them."""
    return checked.filter("rejected").select(
        "batch_name",
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        "reason",
        "bad_field",
        F.col("text").alias("line"),
    )


def _typed_value(fields: Column, index: int, type_name: str) -> Column:
    value = F.try_element_at(fields, F.lit(index + 1))
    value = F.when(value != "", value)
    if type_name == "string":
        return value
    if type_name in ("int", "bigint"):
        return F.when(value.rlike(INTEGER_PATTERN), value.try_cast(type_name))
    if type_name == "double":
        return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))
    if type_name == "date":
        return F.when(value.rlike(DATE_PATTERN), F.try_to_timestamp(value, F.lit("yyyyMMdd")).cast("date"))
    raise ValueError(f"unknown column type {type_name!r}")


def _unique_names(names: Sequence[str | None]) -> list[str]:
    """Column names for a table: repeats, without regard to case, get a number."""
    taken, out = set(), []
    for i, name in enumerate(names):
        base = unique = name if name else f"_c{i}"
        k = 1
        while unique.lower() in taken:
            k += 1
            unique = f"{base}_{k}"
        taken.add(unique.lower())
        out.append(unique)
    return out


def _typed_columns(names: tuple, types: tuple) -> list[Column]:
    """The table's columns, read by position from a line's ``fields``."""
    return [_typed_value(F.col("fields"), i, t).alias(n) for i, (n, t) in enumerate(zip(_unique_names(names), types))]


def schema_ddl(names: Column, types: Column) -> Column:
    """'NAME type' pairs joined by ', ' in column order."""
    return F.array_join(F.zip_with(names, types, lambda n, t: F.concat(n, F.lit(" "), t)), ", ")


def batch_path(server: str, table_name: str, load_type: str, batch_name: str) -> str:
    """Place of a batch's table below the staging root: its staging path, then its name; characters unsafe in paths are escaped."""
    return "/".join(quote(part, safe="") for part in (server, STAGING_FOLDER, table_name, load_type, batch_name))


def batch_folder(staging_root: str, server: str, table_name: str, load_type: str, batch_name: str) -> str:
    """Folder that holds a batch's table."""
    return f"{staging_root}/{batch_path(server, table_name, load_type, batch_name)}"


#: Files that a table's staged lines are dealt to by batch, so that several tasks read them; large ones are split further.
FILES_PER_GROUP = 16


class StagedLines:
    """The lines of a load, written once to shared storage in folders of lines that share a schema.

    Lines checked against a descriptor name their ``table_name`` and lie together
    per table, so that the number of folders doesn't grow with the batches; others
    lie in a folder per batch.  ``lines`` reads them all; :meth:`write_jobs` makes
    the tables of all batches with one schema from these batches' folders alone.
    """

    def __init__(self, lines: DataFrame, folder: str):
        batch = F.hex(F.concat_ws("/", *BATCH_KEYS))
        group = F.coalesce(F.hex("table_name"), batch) if "table_name" in lines.columns else batch
        part = F.pmod(F.hash(*BATCH_KEYS), F.lit(FILES_PER_GROUP))
        keyed = lines.withColumns({"batch_key": batch, "group_key": group, "part": part})
        keyed.hint("rebalance", "group_key", "part").drop("part").write.partitionBy("group_key").parquet(folder)
        self.lines = read_folders(lines.sparkSession, f"{lines.schema.toDDL()}, batch_key string, group_key string", [folder])

    def write_jobs(self, schemas: list[Row], staging_root: str) -> list:
        """One write per distinct schema in ``schemas`` (server, batch_name, names, types); each batch's table is replaced, even by no rows."""
        alike: dict[tuple, dict[str, str]] = defaultdict(dict)
        groups: dict[tuple, set[str]] = defaultdict(set)
        for batch in schemas:
            key = folder_key(f"{batch['server']}/{batch['batch_name']}")
            _, _, load_type, table_name = batch["batch_name"].split("-")[:4]
            path = batch_path(batch["server"], table_name, load_type, batch["batch_name"])
            layout = tuple(batch["names"]), tuple(batch["types"])
            alike[layout][key] = path
            groups[layout] |= {key, folder_key(table_name)}

        def write(layout: tuple, paths: dict[str, str]) -> None:
            columns = _typed_columns(*layout)
            held = self.lines.filter(F.col("group_key").isin(list(groups[layout])))
            target = unused_name(held.select(columns), "target")
            places = self.lines.sparkSession.createDataFrame(list(paths.items()), f"batch_key string, {target} string")
            publish_folders(held.join(places, "batch_key").select(*columns, target), target, paths.values(), staging_root)

        return [partial(write, layout, paths) for layout, paths in alike.items()]


# ---------------------------------------------------------------- inference


INFERRED_TYPES = ("int", "bigint", "double", "string")


def infer_batch_schemas(data: DataFrame, files: DataFrame) -> DataFrame:
    """Column names and inferred types of every batch with a file in ``files``, from its lines in ``data``.

    Names come from the header of the batch's first file (lowest file_name).  A
    column takes the narrowest type that holds every non-empty value: 32-bit
    integer, 64-bit integer, decimal number, else text; a column without values
    is text.
    """
    first = files.groupBy(*BATCH_KEYS).agg(F.min_by("header", "file_name").alias("header"))
    first = first.select(*BATCH_KEYS, F.split("header", "\t", -1).alias("names"))
    value = F.col("v")
    # The place in INFERRED_TYPES of the narrowest type that holds the value.
    rank = (
        F.when(value.rlike(INTEGER_PATTERN) & value.try_cast("int").isNotNull(), 0)
        .when(value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull(), 1)
        .when(value.rlike(DECIMAL_PATTERN) & value.try_cast("double").isNotNull(), 2)
        .otherwise(3)
    )
    cells = data.select(*BATCH_KEYS, F.posexplode("fields").alias("pos", "v")).filter(value != "")
    typed = cells.groupBy(*BATCH_KEYS, "pos").agg(F.max(rank).alias("rank"))
    columns = first.select(*BATCH_KEYS, F.posexplode("names").alias("pos", "name"))
    types = F.array(*[F.lit(t) for t in INFERRED_TYPES])
    per_col = columns.join(typed, [*BATCH_KEYS, "pos"], "left").select(
        *BATCH_KEYS, "pos", "name", F.get(types, F.coalesce("rank", F.lit(3))).alias("type")
    )
    return per_col.groupBy(*BATCH_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("pos", "name", "type"))).alias("cols")
    ).select(
        *BATCH_KEYS,
        F.transform("cols", lambda c: c["name"]).alias("names"),
        F.transform("cols", lambda c: c["type"]).alias("types"),
    )


# ---------------------------------------------------------------- whole loads


@dataclass
class LandingInputs:
    """The landing lines prepared, with batches, descriptors and the file report.

    Batches, descriptors and the file report hold one row per batch, table or file.
    """

    prepared: DataFrame
    batches: DataFrame
    descriptors: DataFrame
    files: DataFrame

    @classmethod
    def build(cls, lines: DataFrame, descriptors: DataFrame, listed: DataFrame | None = None) -> "LandingInputs":
        """Prepare ``lines``; ``listed`` optionally lists the landing files, hidden ones included."""
        prepared = prepare_lines(lines)
        names = lines.select(*BATCH_KEYS)
        if listed is not None:
            names = names.unionByName(listed.select(*BATCH_KEYS))
        batches = parse_batches(names)
        table_desc = table_descriptors(descriptors)
        return cls(prepared, batches, table_desc, file_report(prepared, batches, table_desc, listed))

    @contextmanager
    def kept(self) -> Iterator[None]:
        """Keep the small tables in memory during a load, whose every step reads them."""
        small = (self.batches, self.descriptors, self.files)
        for table in small:
            table.persist()
        try:
            yield
        finally:
            for table in small:
                table.unpersist()


def _visible_files(inputs: LandingInputs) -> DataFrame:
    return inputs.files.filter(F.col("table_name").isNotNull() & (F.col("status") != "hidden"))


def _described_schemas(files: DataFrame, descriptors: DataFrame, types: str) -> DataFrame:
    """Names and types, from the table's descriptor, of every batch with a file in ``files``."""
    batches = files.select(*BATCH_KEYS, "table_name").distinct()
    return batches.join(descriptors, F.col("table_name") == F.col("d_table")).select(
        *BATCH_KEYS, "table_name", F.col("d_names").alias("names"), F.col(types).alias("types")
    )


def _report(rows: DataFrame) -> DataFrame:
    """A load's report, one row per batch, computed now: later runs may change what it was read from."""
    return rows.sparkSession.createDataFrame(rows.collect(), rows.schema)


def load_described(inputs: LandingInputs, profile: str, staging_root: str) -> DataFrame:
    """Load every described batch under ``profile`` and report rows and rejected lines per batch.

    Rejected lines also go, with their reasons, to ``<staging_root>_rejected``.
    """
    with inputs.kept(), run_folder(inputs.prepared.sparkSession, f"{staging_root}_lines") as folder:
        checked = checked_lines(inputs.prepared, inputs.files, inputs.descriptors, profile, skip_mismatched=False)
        staged = StagedLines(checked.drop("d_names", "d_types"), folder)
        schemas = _described_schemas(_visible_files(inputs), inputs.descriptors, f"d_{profile}_types")
        batches = schemas.collect()
        run_concurrently(
            [lambda: _replace_quarantine(staged.lines, batches, f"{staging_root}_rejected")]
            + staged.write_jobs(batches, staging_root)
        )
        counts = staged.lines.groupBy(*BATCH_KEYS).agg(
            F.count("*").alias("rows"), F.count_if("rejected").alias("rejected")
        )
        return _report(schemas.join(counts, BATCH_KEYS, "left").select(
            *BATCH_KEYS,
            "table_name",
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
            schema_ddl(F.col("names"), F.col("types")).alias("schema_ddl"),
        ))


def _replace_quarantine(lines: DataFrame, batches: list[Row], quarantine_root: str) -> None:
    """Replace the rejected lines kept of every batch loaded, also where none is rejected any more."""
    replace_folders(quarantine_rows(lines), "batch_name", {b["batch_name"] for b in batches}, quarantine_root)


def load_inferred(inputs: LandingInputs, staging_root: str) -> DataFrame:
    """Load every valid batch with inferred types and report rows and schema per batch."""
    with inputs.kept(), run_folder(inputs.prepared.sparkSession, f"{staging_root}_lines") as folder:
        files = _visible_files(inputs)
        data = inputs.prepared.filter("is_data").join(files.select(*FILE_KEYS), FILE_KEYS, "left_semi")
        staged = StagedLines(data.select(*BATCH_KEYS, "fields"), folder)
        spark = inputs.prepared.sparkSession
        inferred = infer_batch_schemas(staged.lines, files)
        batches = inferred.collect()
        run_concurrently(staged.write_jobs(batches, staging_root))
        counts = files.groupBy(*BATCH_KEYS).agg(F.sum("data_lines").alias("rows"))
        schemas = spark.createDataFrame(batches, inferred.schema)
        return _report(counts.join(schemas, BATCH_KEYS, "left").select(
            *BATCH_KEYS,
            F.col("rows").cast("long").alias("rows"),
            F.size("names").cast("int").alias("columns"),
            schema_ddl(F.col("names"), F.col("types")).alias("schema_ddl"),
        ))


def ingest_by_policy(
    inputs: LandingInputs, server_envs: DataFrame, staging_root: str, quarantine_root: str
) -> DataFrame:
    """Land every valid batch: descriptor-typed (text profile) when described, inferred otherwise.

    Hidden and mismatched files are skipped, rejected lines go to the
    quarantine table, and each batch gets one report row.  A batch with no
    loadable file is 'failed' and writes nothing, so its target is untouched.
    """
    with inputs.kept(), run_folder(inputs.prepared.sparkSession, f"{staging_root}_lines") as folder:
        files = inputs.files.filter(F.col("table_name").isNotNull())
        undescribed = files.filter(F.col("status") == "no_descriptor")
        checked = checked_lines(inputs.prepared, inputs.files, inputs.descriptors, "text", skip_mismatched=True)
        others = inputs.prepared.filter("is_data").join(undescribed.select(*FILE_KEYS), FILE_KEYS, "left_semi")
        staged = StagedLines(
            checked.drop("d_names", "d_types").unionByName(
                others.select(*FILE_KEYS, "line_no", "text", "fields", F.lit(False).alias("rejected")),
                allowMissingColumns=True,
            ),
            folder,
        )
        without_descriptor = staged.lines.join(undescribed.select(*BATCH_KEYS).distinct(), BATCH_KEYS, "left_semi")
        described = _described_schemas(files.filter(F.col("status") == "ok"), inputs.descriptors, "d_text_types")
        batches = described.drop("table_name").collect() + infer_batch_schemas(without_descriptor, undescribed).collect()
        run_concurrently(
            [lambda: _replace_quarantine(staged.lines, batches, quarantine_root)]
            + staged.write_jobs(batches, staging_root)
        )
        rejected = staged.lines.groupBy(*BATCH_KEYS).agg(F.count_if("rejected").alias("rejected"))
        return _report(_policy_report(inputs, files, rejected, server_envs))


def _policy_report(inputs: LandingInputs, files: DataFrame, rejected: DataFrame, server_envs: DataFrame) -> DataFrame:
    skipped = F.col("status").isin("hidden", "mismatch")
    per_batch = files.groupBy(*BATCH_KEYS, "table_name").agg(
        F.count_if(F.col("status") == "hidden").cast("int").alias("hidden_files"),
        F.count_if(F.col("status") == "mismatch").cast("int").alias("mismatched_files"),
        F.count_if(~skipped).cast("int").alias("files_loaded"),
        F.sum(F.when(~skipped, F.col("data_lines"))).alias("rows"),
    )
    routes = route(inputs.batches, server_envs).select(*BATCH_KEYS, "env")
    described = inputs.descriptors.select(F.col("d_table").alias("table_name"), F.lit(True).alias("described"))
    report = per_batch.join(routes, BATCH_KEYS, "left").join(rejected, BATCH_KEYS, "left")
    return report.join(described, "table_name", "left").select(
        *BATCH_KEYS,
        "table_name",
        "env",
        F.when(F.col("described"), "descriptor").otherwise("inferred").alias("policy"),
        "files_loaded",
        "hidden_files",
        "mismatched_files",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        F.when(F.col("files_loaded") == 0, "failed").otherwise("ok").alias("status"),
    )


# ---------------------------------------------------------------- jobs over a tables folder


def _inputs(spark: SparkSession, tables_dir: str) -> LandingInputs:
    return LandingInputs.build(
        read_table(spark, tables_dir, "landing_lines"), read_table(spark, tables_dir, "descriptors")
    )


def parse_batch_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed fields of every distinct landing batch name."""
    return parse_batches(read_table(spark, tables_dir, "landing_lines"))


def route_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Environment, landing and staging path of every valid landing batch."""
    batches = parse_batches(read_table(spark, tables_dir, "landing_lines"))
    return route(batches, read_table(spark, tables_dir, "server_envs"))


def parse_descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per declared field of every descriptor."""
    return descriptor_field_rows(read_table(spark, tables_dir, "descriptors"))


def descriptor_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column type of every descriptor field under the text and the typed profile."""
    return descriptor_profile_rows(descriptor_field_rows(read_table(spark, tables_dir, "descriptors")))


def landing_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and line-width check of every landing file against its descriptor."""
    files = _inputs(spark, tables_dir).files
    return files.select(
        "server", "batch_name", "file_name", "table_name", "header_fields", "data_lines", "bad_width", "status"
    )


def quarantine_landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing data line a text-profile load rejects, with the reason."""
    inputs = _inputs(spark, tables_dir)
    checked = checked_lines(inputs.prepared, inputs.files, inputs.descriptors, "text", skip_mismatched=True)
    return quarantine_rows(checked)


def ingest_landing_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every valid batch with inferred types into Parquet; report rows and schema."""
    return load_inferred(_inputs(spark, tables_dir), job_folder(spark, "landing_inferred", "staging"))


def ingest_landing_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every described batch typed by the text profile into Parquet; report rows."""
    return load_described(_inputs(spark, tables_dir), "text", job_folder(spark, "landing_text", "staging"))


def ingest_landing_typed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every described batch typed by the typed profile into Parquet; report rows."""
    return load_described(_inputs(spark, tables_dir), "typed", job_folder(spark, "landing_typed", "staging"))


def ingest_by_descriptor_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every valid batch by descriptor or inference, quarantine bad lines, report per batch."""
    return ingest_by_policy(
        _inputs(spark, tables_dir),
        read_table(spark, tables_dir, "server_envs"),
        job_folder(spark, "landing_policy", "staging"),
        job_folder(spark, "landing_policy", "quarantine"),
    )


# ---------------------------------------------------------------- result SQL (DuckDB, views named as tables)

PARSE_BATCH_NAMES_SQL = """
WITH pairs AS (
    SELECT DISTINCT server, batch_name, string_split(regexp_replace(batch_name, '-+$', ''), '-') AS t
    FROM landing_lines
)
SELECT server, batch_name, len(t) >= 5 AS valid, CAST(len(t) AS INTEGER) AS token_count,
       CASE WHEN len(t) >= 5 THEN t[1] END AS batch_date,
       CASE WHEN len(t) >= 5 THEN t[2] END AS batch_time,
       CASE WHEN len(t) >= 5 THEN t[3] END AS load_type,
       CASE WHEN len(t) >= 5 THEN t[4] END AS table_name,
       CASE WHEN len(t) IN (5, 6) THEN t[5]
            WHEN len(t) > 6 THEN array_to_string(t[5:len(t) - 1], '-') END AS description
FROM pairs
"""

ROUTE_BATCHES_SQL = """
WITH pairs AS (
    SELECT DISTINCT server, batch_name, string_split(regexp_replace(batch_name, '-+$', ''), '-') AS t
    FROM landing_lines
), valid AS (
    SELECT server, batch_name, t[3] AS load_type, t[4] AS table_name,
           CASE WHEN len(t) IN (5, 6) THEN t[5] ELSE array_to_string(t[5:len(t) - 1], '-') END AS description
    FROM pairs WHERE len(t) >= 5
)
SELECT v.server, v.batch_name, e.server IS NOT NULL AS known, e.env,
       v.server || '/TT/' || v.table_name || '/' || v.load_type || '/' AS staging_path,
       v.server || '/TT/' || v.table_name || '/' || v.load_type || '/' || v.description AS landing_path
FROM valid v LEFT JOIN server_envs e ON v.server = e.server
"""
