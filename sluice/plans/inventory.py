"""Lake inventory and audit over file listings and records, plus record-level exports.

``lake_files`` is a recursive listing of the lake:
``staging/<ENV>/<schema>/<table>/<batch>/<subfolder>/<file>`` with size and
modification time.  All folder questions (which batches a table has, which
deltas are recent, which folders could be purged, how big each folder is) are
aggregates over that listing rather than loops over folders on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import job_folder, read_table
from sluice.sinks.parquet import DEFAULT_MAX_ROWS, rows_per_file, write_capped, write_compact

PATH_PATTERN = r"^staging/([^/]+)/([^/]+)/([^/]+)/([^/]+)/(.+)$"
DEFAULT_ENV = "QUAL"
DEFAULT_SINCE = "20200101"
DEFAULT_PURGE_TEXT = "_IL"


def split_lake_path(path: Column) -> list[Column]:
    """env, schema, table and batch folder of a lake path; null for paths of other shapes."""
    parts = []
    for i, name in enumerate(["env", "schema_name", "table_name", "batch"], start=1):
        part = F.regexp_extract(path, PATH_PATTERN, i)
        parts.append(F.when(part != "", part).alias(name))
    return parts


def batch_folders(control: DataFrame, files: DataFrame, env: str) -> DataFrame:
    """Batch folders of every control table in ``env``, with file counts; tables without any flagged missing."""
    located = files.select(*split_lake_path(F.col("path"))).filter(F.col("env") == env)
    per_folder = located.groupBy("schema_name", "table_name", "batch").agg(F.count(F.lit(1)).alias("file_count"))
    tables = control.select("schema_name", "table_name").distinct()
    joined = tables.join(per_folder, ["schema_name", "table_name"], "left")
    return joined.select(
        "schema_name",
        "table_name",
        "batch",
        F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"),
        F.col("batch").isNull().alias("missing"),
    )


def hidden_and_visible_files(listing: DataFrame) -> DataFrame:
    """Hidden and visible files of every folder in a listing, with their bytes and the folder's last change.

    A file is hidden when its name starts with '_' or '.', which Spark's file
    scans skip.  A path ending in '/' lists the folder itself and counts as no file.
    """
    name = F.substring_index("path", "/", -1)
    files = listing.select(
        F.expr("left(path, length(path) - length(substring_index(path, '/', -1)))").alias("folder"),
        (name.startswith("_") | name.startswith(".")).alias("hidden"),
        ((name != "") & ~name.startswith("_") & ~name.startswith(".")).alias("visible"),
        "size",
        "modified",
    )
    return files.groupBy("folder").agg(
        F.count_if("hidden").alias("hidden_files"),
        F.count_if("visible").alias("visible_files"),
        F.sum(F.when(F.col("hidden"), F.col("size")).otherwise(0)).alias("hidden_bytes"),
        F.sum(F.when(F.col("visible"), F.col("size")).otherwise(0)).alias("visible_bytes"),
        F.max("modified").alias("last_modified"),
    )


def deltas_since(batches: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Delta dates per table whose folder starts with eight digits on or after ``since``."""
    day = F.substring("batch", 1, 8)
    recent = batches.filter(
        (F.col("batch") != "IL") & day.rlike("^[0-9]{8}$") & (day >= F.lit(since))
    )
    return recent.select("schema_name", "table_name", day.alias("delta_date")).distinct()


def missing_delta_days(deltas: DataFrame) -> DataFrame:
    """Unbroken runs of days without a delta, per table, up to the latest delta of any table.

    ``deltas`` holds ``delta_date`` (yyyyMMdd) per table; texts that are no calendar
    date are left out.  A table's days are compared with the next one only, so its
    calendar is never spelled out.
    """
    day = F.try_to_timestamp("delta_date", F.lit("yyyyMMdd")).cast("date")
    days = deltas.select("schema_name", "table_name", day.alias("day")).filter("day is not null").distinct()
    latest = days.agg(F.max("day")).first()[0]
    following = F.lead("day").over(Window.partitionBy("schema_name", "table_name").orderBy("day"))
    until = F.coalesce(following, F.date_add(F.lit(latest).cast("date"), 1))
    gaps = days.withColumn("until", until).withColumn("days", F.datediff("until", "day") - 1).filter("days > 0")
    return gaps.select(
        "schema_name", "table_name", F.date_add("day", 1).alias("first_missing"), F.date_sub("until", 1).alias("last_missing"), "days"
    )


def purge_candidates(batches: DataFrame, text: str = DEFAULT_PURGE_TEXT) -> DataFrame:
    """Batch folders whose name contains ``text`` (case-sensitive).  Only reports; deletes nothing."""
    return batches.filter(F.instr(F.col("batch"), text) > 0).select("schema_name", "table_name", "batch").distinct()


def folder_sizes(files: DataFrame) -> DataFrame:
    """Data files, data bytes, other files and last change per (env, table, batch folder)."""
    located = files.select(
        *split_lake_path(F.col("path")), F.col("path"), F.col("size"), F.col("modified")
    ).filter(F.col("env").isNotNull())
    is_data = F.col("path").endswith(".parquet")
    return located.groupBy(
        "env", F.concat(F.col("schema_name"), F.lit("/"), F.col("table_name")).alias("table_path"), "batch"
    ).agg(
        F.count_if(is_data).alias("data_files"),
        F.coalesce(F.sum(F.when(is_data, F.col("size"))), F.lit(0)).cast("long").alias("data_bytes"),
        F.count_if(~is_data).alias("other_files"),
        F.max("modified").alias("last_modified"),
    )


def rows_per_batch(lake: DataFrame) -> DataFrame:
    """Records and distinct run subfolders per (table, batch folder)."""
    return lake.groupBy("table_path", "batch").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("subfolder").alias("subfolders")
    )


def double_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, in plain notation with at least one fractional digit.

    Spark's text form is already the shortest round-trip one; only its
    exponent form ('1.2E7') is written out, by moving the decimal point.
    """
    text = x.cast("string")
    sign, first, rest, exponent = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", group) for group in (1, 2, 3, 4))
    digits, shift = F.concat(first, F.regexp_replace(rest, "^0$", "")), exponent.try_cast("int")
    whole, fraction = F.rpad(digits, shift + 1, "0"), digits.substr(shift + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
    return F.when(shift >= 0, large).when(shift < 0, small).otherwise(text)


def as_text(lake: DataFrame) -> DataFrame:
    """Every column cast to text: numbers in plain decimal, arrays as '[a, b]', timestamps without trailing zeros."""
    cols = []
    for f in lake.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.simpleString() == "double":
            cols.append(double_text(c).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return lake.select(*cols)


def serial_rows(lake: DataFrame) -> DataFrame:
    """One row per serial number of every record, with its position from 0."""
    return lake.select("table_path", "batch", "col3", F.posexplode("serials").alias("pos", "serial")).select(
        "table_path", "batch", "col3", F.col("pos").cast("int").alias("pos"), "serial"
    )


def serial_text(lake: DataFrame) -> DataFrame:
    """Each record's serial numbers joined by ',' (nulls left out); records without a list are skipped."""
    return lake.filter(F.col("serials").isNotNull()).select(
        "table_path", "batch", "col3", F.array_join(F.col("serials").cast("array<string>"), ",").alias("serials_text")
    )


def word_pairs(lake: DataFrame, text_col: str = "item_text") -> DataFrame:
    """A (word, 1) pair per word occurrence; words are maximal runs of non-white-space characters."""
    words = F.explode(F.split(F.col(text_col), r"\s+"))
    return lake.select(words.alias("word")).filter(F.col("word") != "").select("word", F.lit(1).alias("one"))


def word_counts(pairs: DataFrame) -> DataFrame:
    """Occurrences per distinct word (exact text); partial counts combine map-side before the shuffle."""
    return pairs.groupBy("word").agg(F.sum("one").cast("long").alias("occurrences"))


def late_deltas(lake: DataFrame) -> DataFrame:
    """Per delta folder (``yyyyMMdd_DL``): records, records changed before the batch day, and the worst lag.

    A delta load picks records by their change time; records changed before
    the batch day arrived late and show how far back a delta must look.
    """
    day = F.try_to_timestamp(F.substring("batch", 1, 8), F.lit("yyyyMMdd")).cast("date")
    deltas = lake.filter(F.col("batch").rlike(r"^[0-9]{8}_DL\z")).select(
        "table_path", "batch", day.alias("batch_day"), F.to_date("changed_at").alias("changed_day")
    )
    late = F.col("changed_day") < F.col("batch_day")
    return deltas.groupBy("table_path", "batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff("batch_day", "changed_day"))).alias("max_lag_days"),
    )


def repeated_records(lake: DataFrame) -> DataFrame:
    """Per (table, batch folder): records, distinct records and how many are exact repeats.

    Distinct records are counted per folder after a shuffle on all columns;
    the counts are then summed per folder, so no folder is gathered whole.
    """
    per_record = lake.groupBy(*lake.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_record.groupBy("table_path", "batch").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("_copies") - 1).cast("long").alias("repeated_rows"),
    )


# ---------------------------------------------------------------- jobs over a tables folder


def _batches(spark: SparkSession, tables_dir: str, env: str) -> DataFrame:
    return batch_folders(read_table(spark, tables_dir, "control"), read_table(spark, tables_dir, "lake_files"), env)


def landing_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hidden and visible files of every landing folder, since loads never see the hidden ones."""
    return hidden_and_visible_files(read_table(spark, tables_dir, "landing_files"))


def list_batches(spark: SparkSession, tables_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Batch folders of each control table in ``env``; tables without any are flagged."""
    return _batches(spark, tables_dir, env)


def list_deltas_since(
    spark: SparkSession, tables_dir: str, env: str = DEFAULT_ENV, since: str = DEFAULT_SINCE
) -> DataFrame:
    """Delta dates per table on or after ``since``."""
    return deltas_since(_batches(spark, tables_dir, env), since)


def find_missing_delta_days(spark: SparkSession, tables_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Gaps in the daily deltas of each table in ``env``, to know what to load again."""
    return missing_delta_days(list_deltas_since(spark, tables_dir, env))


def list_purge_candidates(
    spark: SparkSession, tables_dir: str, env: str = DEFAULT_ENV, text: str = DEFAULT_PURGE_TEXT
) -> DataFrame:
    """Batch folders whose names contain ``text``; nothing is deleted."""
    return purge_candidates(_batches(spark, tables_dir, env), text)


def lake_folder_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and last change per environment, table and batch folder."""
    return folder_sizes(read_table(spark, tables_dir, "lake_files"))


def count_rows_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per table and batch folder."""
    return rows_per_batch(read_table(spark, tables_dir, "lake_rows"))


def write_capped_parquet(spark: SparkSession, tables_dir: str, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Write the lake records as Parquet files of at most ``max_rows`` rows; rows per file."""
    target = job_folder(spark, "exports", "lake_capped")
    write_capped(read_table(spark, tables_dir, "lake_rows"), target, max_rows)
    return rows_per_file(spark, target)


def write_compact_parquet(spark: SparkSession, tables_dir: str, files: int = 1) -> DataFrame:
    """Write the lake records as exactly ``files`` Parquet files; rows per file."""
    target = job_folder(spark, "exports", "lake_compact")
    write_compact(read_table(spark, tables_dir, "lake_rows"), target, files)
    return rows_per_file(spark, target)


def lake_rows_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake records with every column as text."""
    return as_text(read_table(spark, tables_dir, "lake_rows"))


def unpack_serials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per serial number of every lake record."""
    return serial_rows(read_table(spark, tables_dir, "lake_rows"))


def serials_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lake record's serial numbers as one comma-separated text."""
    return serial_text(read_table(spark, tables_dir, "lake_rows"))


def item_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A (word, 1) pair per word of the lake records' item texts."""
    return word_pairs(read_table(spark, tables_dir, "lake_rows"))


def item_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word across all item texts of the lake."""
    return word_counts(word_pairs(read_table(spark, tables_dir, "lake_rows")))


def late_delta_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per delta folder that changed before their batch day, and the worst lag in days."""
    return late_deltas(read_table(spark, tables_dir, "lake_rows"))


def repeated_lake_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly repeated records per table and batch folder."""
    return repeated_records(read_table(spark, tables_dir, "lake_rows"))


def approx_distinct_documents_per_table(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct document numbers per lake table (HyperLogLog++, relative error ``rsd``)."""
    lake = read_table(spark, tables_dir, "lake_rows")
    return lake.groupBy("table_path").agg(F.approx_count_distinct("col3", rsd).cast("double").alias("documents_est"))


# ---------------------------------------------------------------- result SQL (DuckDB, views named as tables)

_LAKE_PATH = r"'^staging/([^/]+)/([^/]+)/([^/]+)/([^/]+)/(.+)$'"

_BATCHES = f"""
WITH located AS (
    SELECT regexp_extract(path, {_LAKE_PATH}, 1) AS env,
           regexp_extract(path, {_LAKE_PATH}, 2) AS schema_name,
           regexp_extract(path, {_LAKE_PATH}, 3) AS table_name,
           regexp_extract(path, {_LAKE_PATH}, 4) AS batch
    FROM lake_files
), per_folder AS (
    SELECT schema_name, table_name, batch, COUNT(*) AS file_count
    FROM located WHERE env = 'QUAL' GROUP BY ALL
), batches AS (
    SELECT t.schema_name, t.table_name, f.batch, COALESCE(f.file_count, 0) AS file_count,
           f.batch IS NULL AS missing
    FROM (SELECT DISTINCT schema_name, table_name FROM control) t
    LEFT JOIN per_folder f ON t.schema_name = f.schema_name AND t.table_name = f.table_name
)
"""

LANDING_FILE_INVENTORY_SQL = """
WITH files AS (
    SELECT regexp_extract(path, '^((?s:.*)/)?', 0) AS folder, size, modified, string_split(path, '/')[-1] AS name
    FROM landing_files
)
SELECT folder, count(*) FILTER (name[1] IN ('_', '.')) AS hidden_files,
       count(*) FILTER (name <> '' AND name[1] NOT IN ('_', '.')) AS visible_files,
       CAST(coalesce(sum(size) FILTER (name[1] IN ('_', '.')), 0) AS BIGINT) AS hidden_bytes,
       CAST(coalesce(sum(size) FILTER (name <> '' AND name[1] NOT IN ('_', '.')), 0) AS BIGINT) AS visible_bytes,
       max(modified) AS last_modified
FROM files GROUP BY folder
"""

LIST_BATCHES_SQL = _BATCHES + "SELECT * FROM batches"

LIST_DELTAS_SINCE_SQL = _BATCHES + """
SELECT DISTINCT schema_name, table_name, substr(batch, 1, 8) AS delta_date FROM batches
WHERE batch <> 'IL' AND regexp_matches(substr(batch, 1, 8), '^[0-9]{8}$') AND substr(batch, 1, 8) >= '20200101'
"""

FIND_MISSING_DELTA_DAYS_SQL = _BATCHES + """, days AS (
    SELECT DISTINCT schema_name, table_name, CAST(try_strptime(substr(batch, 1, 8), '%Y%m%d') AS DATE) AS day
    FROM batches
    WHERE batch <> 'IL' AND regexp_matches(substr(batch, 1, 8), '^[0-9]{8}$') AND substr(batch, 1, 8) >= '20200101'
), missing AS (
    SELECT schema_name, table_name, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM days), INTERVAL 1 DAY)) AS DATE) AS day
    FROM days WHERE day IS NOT NULL GROUP BY schema_name, table_name
    EXCEPT SELECT * FROM days
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY schema_name, table_name ORDER BY day) AS INTEGER) AS run FROM missing
)
SELECT schema_name, table_name, min(day) AS first_missing, max(day) AS last_missing, CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY schema_name, table_name, run
"""

LIST_PURGE_CANDIDATES_SQL = _BATCHES + """
SELECT DISTINCT schema_name, table_name, batch FROM batches WHERE strpos(batch, '_IL') > 0
"""

LAKE_FOLDER_SIZES_SQL = f"""
WITH located AS (
    SELECT regexp_extract(path, {_LAKE_PATH}, 1) AS env,
           regexp_extract(path, {_LAKE_PATH}, 2) || '/' || regexp_extract(path, {_LAKE_PATH}, 3) AS table_path,
           regexp_extract(path, {_LAKE_PATH}, 4) AS batch,
           path, size, modified
    FROM lake_files WHERE regexp_matches(path, {_LAKE_PATH})
)
SELECT env, table_path, batch,
       COUNT(*) FILTER (WHERE path LIKE '%.parquet') AS data_files,
       CAST(COALESCE(SUM(size) FILTER (WHERE path LIKE '%.parquet'), 0) AS BIGINT) AS data_bytes,
       COUNT(*) FILTER (WHERE path NOT LIKE '%.parquet') AS other_files,
       MAX(modified) AS last_modified
FROM located GROUP BY ALL
"""

COUNT_ROWS_PER_BATCH_SQL = """
SELECT table_path, batch, COUNT(*) AS rows, COUNT(DISTINCT subfolder) AS subfolders FROM lake_rows GROUP BY ALL
"""

UNPACK_SERIALS_SQL = """
SELECT table_path, batch, col3, CAST(p AS INTEGER) AS pos, serials[p + 1] AS serial
FROM (SELECT table_path, batch, col3, serials, unnest(range(len(serials))) AS p FROM lake_rows
      WHERE len(serials) > 0)
"""

SERIALS_AS_TEXT_SQL = """
SELECT table_path, batch, col3,
       array_to_string(list_filter(serials, lambda x: x IS NOT NULL), ',') AS serials_text
FROM lake_rows WHERE serials IS NOT NULL
"""

ITEM_WORD_PAIRS_SQL = """
SELECT word, 1 AS one FROM (SELECT unnest(regexp_split_to_array(item_text, '\\s+')) AS word FROM lake_rows)
WHERE word <> ''
"""

ITEM_WORD_COUNTS_SQL = """
SELECT word, COUNT(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(item_text, '\\s+')) AS word FROM lake_rows)
WHERE word <> '' GROUP BY word
"""

LATE_DELTA_RECORDS_SQL = """
SELECT table_path, batch, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CAST(changed_at AS DATE) < strptime(substr(batch, 1, 8), '%Y%m%d')::DATE) AS late_rows,
       CAST(MAX(CASE WHEN CAST(changed_at AS DATE) < strptime(substr(batch, 1, 8), '%Y%m%d')::DATE
                THEN date_diff('day', CAST(changed_at AS DATE), strptime(substr(batch, 1, 8), '%Y%m%d')::DATE) END)
            AS INTEGER) AS max_lag_days
FROM lake_rows WHERE regexp_matches(batch, '^[0-9]{8}_DL$')
GROUP BY ALL
"""

REPEATED_LAKE_RECORDS_SQL = """
SELECT table_path, batch, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
       CAST(SUM(copies - 1) AS BIGINT) AS repeated_rows
FROM (
    SELECT table_path, batch, COUNT(*) AS copies FROM lake_rows
    GROUP BY table_path, batch, subfolder, col1, col2, col3, col4, value, col5, id_y, amount, qty, serials,
             item_text, changed_at
)
GROUP BY table_path, batch
"""
