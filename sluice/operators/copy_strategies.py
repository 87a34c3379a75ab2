"""Copy strategies: which rows of a table's batch are copied to the target zone.

Each strategy maps the source rows of one or many tables (``table_path`` tells
them apart) to the rows to write, keeping all source columns:

* ``FL``: every row, written to the initial-load folder ``IL``;
* ``F1``: rows whose company code (``col1``) is on the region's allow-list;
* ``F2``: rows whose zero-padded plant code (``col2``) is on the allow-list;
* ``F3_JOIN``: rows whose document number (``col3``) is in the master table,
  once per matching master row;
* ``F4_MX``: all rows of every document group (``col5``) holding a ``TYPE_A``
  row whose material (``value``) is in the master table, once per such row;
* ``TABLE_X``: rows whose partner id (``id_y``) is in the partner table's
  same batch folder, once per matching partner row.

Joins that multiply rows never join many-to-many: the matching side is first
counted per key (a map-side partial aggregate), each source row then joins one
small row and is repeated by the count.  The aggregated side is usually small
enough for Catalyst to broadcast; otherwise both sides shuffle on the key and
adaptive execution splits skewed keys.  Null keys never match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRATEGIES = ("FL", "F1", "F2", "F3_JOIN", "F4_MX", "TABLE_X")
QUALIFYING_TYPE = "TYPE_A"


@dataclass(frozen=True)
class Region:
    """A region's allow-lists of company codes and zero-padded plant codes, compared as exact text."""

    company_codes: tuple[str, ...] = ("ABC",)
    plant_codes: tuple[str, ...] = ("0010", "0011", "0012")


DEFAULT_REGION = Region()
# Regions that an environment can be filled for.
REGIONS = {"XXX": DEFAULT_REGION}


REPEAT_CHUNK = 4096


def repeat_rows(df: DataFrame, count_col: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Each row repeated ``count_col`` times (a count of at least 1), then that column dropped.

    Copies are generated in two levels, chunks of at most ``chunk`` copies, so
    a key matched millions of times never builds an array of that length.
    """
    n = F.col(count_col).cast("long")
    last_chunk = F.greatest(F.ceil(n / chunk).cast("long") - 1, F.lit(0).cast("long"))
    chunked = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk).cast("int")
    return chunked.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), size))).drop(
        "_chunk", "_copy", count_col
    )


def _matching(source: DataFrame, counts: DataFrame, condition, multiply: bool) -> DataFrame:
    """Source rows that meet ``condition``: once per match counted in ``_n``, or just once."""
    if not multiply:
        return source.join(counts, condition, "left_semi")
    return repeat_rows(source.join(counts, condition, "inner"), "_n").select(*source.columns)


def full(source: DataFrame) -> DataFrame:
    """Strategy FL: every source row."""
    return source


def company_filter(source: DataFrame, region: Region = DEFAULT_REGION) -> DataFrame:
    """Strategy F1: rows whose ``col1`` equals a listed company code exactly."""
    return source.filter(F.col("col1").isin(list(region.company_codes)))


def plant_filter(source: DataFrame, region: Region = DEFAULT_REGION) -> DataFrame:
    """Strategy F2: rows whose ``col2`` equals a listed plant code exactly (leading zeros matter)."""
    return source.filter(F.col("col2").isin(list(region.plant_codes)))


def join_master_documents(source: DataFrame, master: DataFrame, multiply: bool = True) -> DataFrame:
    """Strategy F3_JOIN: each row once per master row with the same ``col3``, or at most once."""
    counts = master.filter(F.col("col3").isNotNull()).groupBy(F.col("col3").alias("_doc")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return _matching(source, counts, source["col3"] == counts["_doc"], multiply)


def master_materials(master: DataFrame) -> DataFrame:
    """Distinct non-null materials (``col4``) of the master table."""
    return master.select(F.col("col4").alias("_material")).filter(F.col("_material").isNotNull()).distinct()


def semi_master_values(source: DataFrame, master: DataFrame) -> DataFrame:
    """Rows whose ``value`` is among the master's non-null materials; never multiplies rows."""
    materials = master_materials(master)
    return source.join(materials, source["value"] == materials["_material"], "left_semi")


def qualified_groups(source: DataFrame, master: DataFrame, multiply: bool = True) -> DataFrame:
    """Strategy F4_MX: every row of a group once per qualifying ``TYPE_A`` row of that group and table, or at most once.

    Qualifying rows are counted per (table, group) before the join, so a
    group's rows meet one count instead of every qualifying row.
    """
    materials = master_materials(master)
    typed = source.filter((F.col("col4") == QUALIFYING_TYPE) & F.col("col5").isNotNull())
    qualifying = typed.join(materials, typed["value"] == materials["_material"], "left_semi")
    counts = qualifying.groupBy(F.col("table_path").alias("_tp"), F.col("col5").alias("_grp")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    same_group = (source["table_path"] == counts["_tp"]) & (source["col5"] == counts["_grp"])
    return _matching(source, counts, same_group, multiply)


def sibling_partners(source: DataFrame, partners: DataFrame, folder: str, multiply: bool = True) -> DataFrame:
    """Strategy TABLE_X: each row once per partner row of batch ``folder`` with ``id == id_y``, or at most once."""
    counts = (
        partners.filter((F.col("batch") == folder) & F.col("id").isNotNull())
        .groupBy(F.col("id").alias("_pid"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return _matching(source, counts, source["id_y"] == counts["_pid"], multiply)


def target_folder(strategy: str, folder: str) -> str:
    """Where a strategy writes: FL always into 'IL', the others into the source folder."""
    return "IL" if strategy == "FL" else folder


def copy_rows(
    strategy: str, source: DataFrame, master: DataFrame, partners: DataFrame, folder: str,
    region: Region = DEFAULT_REGION, multiply: bool = True,
) -> DataFrame:
    """The rows strategy ``strategy`` writes for the ``source`` rows of batch folder ``folder``.

    Without ``multiply`` the joins only filter: a source row is written at most once.
    """
    if strategy == "FL":
        return full(source)
    if strategy == "F1":
        return company_filter(source, region)
    if strategy == "F2":
        return plant_filter(source, region)
    if strategy == "F3_JOIN":
        return join_master_documents(source, master, multiply)
    if strategy == "F4_MX":
        return qualified_groups(source, master, multiply)
    if strategy == "TABLE_X":
        return sibling_partners(source, partners, folder, multiply)
    raise ValueError(f"unknown copy strategy {strategy!r}")
