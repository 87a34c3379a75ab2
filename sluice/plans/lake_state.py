"""The lake as it stands: every table's current rows, and records with their partner's details at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sluice.plans.replication import INITIAL_LOAD
from sluice.session import job_folder, read_table

DELTA_BATCH = r"^[0-9]{8}_DL\z"
DOCUMENT_KEYS = ["table_path", "col3"]
RECORD_COLUMNS = ["table_path", "batch", "subfolder", "col3", "id_y", "amount", "changed_at"]


def current_rows(lake: DataFrame) -> DataFrame:
    """The rows left when every table's deltas are applied to its initial load.

    A delta delivers a changed document (``col3``) whole, so only the rows of a
    document's newest folder stay.  Rows without a document number all stay.
    The newest folder is an aggregate joined back, not a window, so a document
    with very many rows is never gathered in one task.
    """
    # The initial load is older than any delta, and delta names sort by date.
    age = F.when(F.col("batch") == INITIAL_LOAD, "").otherwise(F.col("batch"))
    rows = lake.filter((F.col("batch") == INITIAL_LOAD) | F.col("batch").rlike(DELTA_BATCH)).withColumn("_age", age)
    documents = rows.filter(F.col("col3").isNotNull())
    newest = documents.groupBy(*DOCUMENT_KEYS).agg(F.max("_age").alias("_age"))
    kept = documents.join(newest, [*DOCUMENT_KEYS, "_age"], "left_semi")
    data = [c for c in lake.columns if c not in ("table_path", "batch")]
    return kept.unionByName(rows.filter(F.col("col3").isNull())).select(
        "table_path", F.col("batch").alias("source_batch"), *data
    )


def write_current_state(lake: DataFrame, target: str) -> DataFrame:
    """Replace ``target`` by the current rows of all tables, one folder per table, and return what was written."""
    rows = current_rows(lake)
    keyed = rows.withColumn("table_key", F.hex("table_path"))
    keyed.hint("rebalance", "table_key").write.mode("overwrite").partitionBy("table_key").parquet(target)
    schema = StructType(rows.schema.fields).add("table_key", StringType())
    return lake.sparkSession.read.schema(schema).parquet(target).drop("table_key")


def with_partner_at_change(lake: DataFrame, partners: DataFrame) -> DataFrame:
    """Each record with its partner's latest version that is not after the record's own change.

    Versions of one moment are settled by the greatest name, then country.  The
    search runs per partner and day: a record takes the last version earlier on
    its day, else the last one of the days before, so a partner that most
    records name is spread over its days.  Records without a partner id
    skip the search.
    """
    day = F.to_date("changed_at").alias("day")
    version = F.struct(F.col("changed_at").alias("since"), "partner_name", "country")
    versions = (
        partners.filter(F.col("id").isNotNull() & F.col("changed_at").isNotNull())
        .groupBy(F.col("id").alias("id_y"), "changed_at")
        .agg(F.max(version).alias("version"))
        .select("id_y", "changed_at", day, "version")
    )
    records = lake.select(*RECORD_COLUMNS)
    named = records.filter(F.col("id_y").isNotNull()).select("*", day, F.lit(True).alias("is_record"))

    until_now = Window.partitionBy("id_y", "day").orderBy("changed_at", F.col("is_record").asc_nulls_first())
    same_day = (
        named.unionByName(versions, allowMissingColumns=True)
        .withColumn("today", F.last("version", ignorenulls=True).over(until_now.rowsBetween(Window.unboundedPreceding, 0)))
        .filter("is_record")
    )
    days = named.select("id_y", "day").unionByName(versions.select("id_y", "day", "version"), allowMissingColumns=True)
    before = Window.partitionBy("id_y").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        days.groupBy("id_y", "day").agg(F.max("version").alias("version"))
        .select("id_y", "day", F.last("version", ignorenulls=True).over(before).alias("earlier"))
    )
    found = same_day.join(earlier, ["id_y", "day"], "left").withColumn("found", F.coalesce("today", "earlier"))
    partner = ["found.partner_name", "found.country", F.col("found.since").alias("partner_since")]
    return found.select(*RECORD_COLUMNS, *partner).unionByName(
        records.filter(F.col("id_y").isNull()), allowMissingColumns=True
    )


# ---------------------------------------------------------------- jobs over a tables folder


def merge_lake_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every table's daily deltas to its initial load and write the current state."""
    return write_current_state(read_table(spark, tables_dir, "lake_rows"), job_folder(spark, "lake_state", "current"))


def enrich_records_with_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lake record with its partner's name and country as they stood when the record last changed."""
    return with_partner_at_change(read_table(spark, tables_dir, "lake_rows"), read_table(spark, tables_dir, "partners"))


# ---------------------------------------------------------------- result SQL (DuckDB, views named as tables)

MERGE_LAKE_DELTAS_SQL = """
WITH counted AS (
    SELECT *, CASE WHEN batch = 'IL' THEN '' ELSE batch END AS age
    FROM lake_rows WHERE batch = 'IL' OR regexp_full_match(batch, '[0-9]{8}_DL')
), ranked AS (
    SELECT *, max(age) OVER (PARTITION BY table_path, col3) AS newest FROM counted
)
SELECT table_path, batch AS source_batch, subfolder, col1, col2, col3, col4, value, col5, id_y, amount, qty, serials,
       item_text, changed_at
FROM ranked WHERE col3 IS NULL OR age = newest
"""

ENRICH_RECORDS_WITH_PARTNER_SQL = """
WITH versions AS (
    SELECT id, changed_at, partner_name, country FROM partners WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, changed_at ORDER BY partner_name DESC NULLS LAST, country DESC NULLS LAST) = 1
)
SELECT l.table_path, l.batch, l.subfolder, l.col3, l.id_y, l.amount, l.changed_at,
       v.partner_name, v.country, v.changed_at AS partner_since
FROM lake_rows l ASOF LEFT JOIN versions v ON l.id_y = v.id AND l.changed_at >= v.changed_at
"""
