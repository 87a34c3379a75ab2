"""JSON records with unknown fields: typed under one schema merged over all records, with broken ones set aside.

Records become VARIANT values, which keep each value's own type.  Their leaves
are listed level by level, so a record may nest as it likes and differ from
every other.  The types found per path, merged over the whole table, give the
schema under which the records are stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.checkpoints import broadcast_if_small, cut_lineage
from sluice.session import job_folder, read_table

#: Step of a path from an array to its elements.
ELEMENT = "[]"


def parse_object(text: Column) -> Column:
    """The JSON object that a text consists of, as a VARIANT; null if it is anything else.

    The parser stops after the first value and ignores what follows.  A text
    that is sound both as an array's only element and as an object's only
    member can have nothing after its value.  An object that repeats a name is
    not sound, nor is one that nests over about 1,000 levels.
    """
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    value = F.variant_get(member, "$.value", "variant")
    return F.when(element.isNotNull() & F.schema_of_variant(value).startswith("OBJECT<"), value)


def json_leaves(records: DataFrame, key: str, value: str) -> DataFrame:
    """One row per string, number, boolean and null in the VARIANT column ``value``.

    Returns ``key``, ``steps`` (the names that lead to the leaf, ``[]`` for an
    array's element), ``path`` (the same as text), ``kind`` (string, boolean,
    bigint, double or null) and the leaf's ``value``.  One pass per level of nesting.
    """
    level = records.filter(F.col(value).isNotNull()).select(F.col(key), F.array().cast("array<string>").alias("steps"), F.lit("").alias("path"), F.col(value).alias("value"))
    found = []
    while True:
        level = cut_lineage(level.withColumn("kind", _kind(F.col("value"))))
        found.append(level.filter(~F.col("kind").isin("object", "array")).select(key, "steps", "path", "kind", "value"))
        nested = level.filter(F.col("kind").isin("object", "array"))
        if nested.isEmpty():
            return reduce(DataFrame.union, found)
        members = F.when(F.col("kind") == "object", F.map_entries(F.try_variant_get("value", "$", "map<string, variant>")))
        elements = F.transform(F.try_variant_get("value", "$", "array<variant>"), lambda item: F.struct(F.lit(ELEMENT).alias("key"), item.alias("value")))
        each = nested.select(key, "steps", "path", "kind", F.explode(F.coalesce(members, elements)).alias("child"))
        dot = F.when((F.col("kind") == "object") & (F.size("steps") > 0), ".").otherwise("")
        level = each.select(key, F.concat("steps", F.array("child.key")).alias("steps"), F.concat("path", dot, F.col("child.key")).alias("path"), F.col("child.value").alias("value"))


def _kind(value: Column) -> Column:
    """object, array, string, boolean, bigint (no fraction or exponent, within 64 bits), double (other numbers) or null."""
    schema = F.schema_of_variant(value)
    kind = F.when(schema.startswith("OBJECT<"), "object").when(schema.startswith("ARRAY<"), "array").when(schema == "VOID", "null")
    return kind.when(schema.isin("STRING", "BOOLEAN", "BIGINT"), F.lower(schema)).otherwise("double")


def path_types(leaves: DataFrame, *by: str) -> DataFrame:
    """The type of all leaves with equal ``by`` columns: their one kind, double for numbers of both kinds, else mixed; nulls don't count."""
    kinds = F.array_remove(F.array_sort(F.collect_set("kind")), "null")
    numbers = F.forall(kinds, lambda kind: kind.isin("bigint", "double"))
    merged = F.when(F.size(kinds) == 0, "null").when(F.size(kinds) == 1, F.element_at(kinds, 1)).when(numbers, "double").otherwise("mixed")
    return leaves.groupBy(*by).agg(merged.alias("type"))


def merged_type(leaves: list[tuple[list[str], str]]) -> str:
    """The column type, as SQL, that holds values with these (steps, type) leaves.

    Objects become structs and arrays arrays.  What no such type can hold stays
    a VARIANT: mixed values, no leaf at all, and objects with an empty name or
    with names that differ in case only.  Leaves that are always null are strings.
    """
    own = {kind for steps, kind in leaves if not steps} - {"null"}
    below: dict[str, list[tuple[list[str], str]]] = {}
    for steps, kind in leaves:
        if steps:
            below.setdefault(steps[0], []).append((steps[1:], kind))
    if not below and leaves:
        return "string" if not own else "variant" if own == {"mixed"} else own.pop()
    if own or not leaves or "" in below or len({name.lower() for name in below}) < len(below):
        return "variant"
    if ELEMENT in below:
        return f"array<{merged_type(below[ELEMENT])}>" if len(below) == 1 else "variant"
    return "struct<{}>".format(", ".join(f"`{name.replace('`', '``')}`: {merged_type(held)}" for name, held in sorted(below.items())))


def shred_records(records: DataFrame, key: str, text: str, root: str) -> DataFrame:
    """Store the JSON objects in ``text`` as typed values under ``root`` and list their leaves.

    ``<root>/typed`` holds ``key`` and the object under the merged schema, and
    ``<root>/broken`` the texts that aren't one sound object; both are replaced.
    Returns ``key``, ``path``, the path's ``type`` over all records, and the leaf
    as ``number``, ``text`` or ``flag``.  A broken text gives one row of type broken
    with the text as it is; a null text gives none.  Repeated rows all count.
    """
    parsed = cut_lineage(records.filter(F.col(text).isNotNull()).select(key, F.col(text).alias("text"), parse_object(F.col(text)).alias("value")))
    leaves = json_leaves(parsed, key, "value")
    schema = merged_type([(row.steps, row.type) for row in path_types(leaves, "steps").collect()])  # one row a field
    typed = parsed.filter("value is not null").select(key, F.try_variant_get("value", "$", schema).alias(text))
    typed.write.mode("overwrite").parquet(f"{root}/typed")
    parsed.filter("value is null").select(key, "text").write.mode("overwrite").parquet(f"{root}/broken")

    def of_kind(as_type: str, *kinds: str) -> Column:
        return F.when(F.col("kind").isin(*kinds), F.try_variant_get("value", "$", as_type))

    types = cut_lineage(path_types(leaves, "path"))
    sound = leaves.join(broadcast_if_small(types), "path").select(
        key, "path", "type", of_kind("double", "bigint", "double").alias("number"), of_kind("string", "string").alias("text"), of_kind("boolean", "boolean").alias("flag")
    )
    broken = records.sparkSession.read.schema(parsed.select(key, "text").schema).parquet(f"{root}/broken")
    nothing = F.lit(None)
    return sound.union(broken.select(key, nothing.cast("string"), F.lit("broken"), nothing.cast("double"), "text", nothing.cast("boolean")))


def shred_event_props(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The properties of all events as typed values, one row per value, with broken records listed."""
    return shred_records(read_table(spark, tables_dir, "events"), "event_id", "props", job_folder(spark, "event_props"))
