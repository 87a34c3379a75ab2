"""Exploration and cleaning jobs over the retail purchase lines and the requests to score.

``purchases`` holds labelled purchase lines; ``purchase_requests`` the same
columns without ``Purchase``.  Each job reads the tables from a folder and
returns a DataFrame; file round trips write under the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.checkpoints import cut_lineage
from sluice.operators import exploration as ex
from sluice.operators.similar_texts import one_error_apart
from sluice.session import job_folder, read_table
from sluice.sinks.delimited import holds_line_breaks, write_delimited
from sluice.sources.delimited import read_csv, read_delimited_schema

NUMERIC_COLUMNS = [
    "User_ID",
    "Occupation",
    "Marital_Status",
    "Product_Category_1",
    "Product_Category_2",
    "Product_Category_3",
    "Purchase",
]

# Replaces product identifiers never seen among the purchases.
SENTINEL = "-1"

# The SQL of the grouped maximum, run against a temporary view.
MAX_PURCHASE_PER_AGE_SQL = """
SELECT Age, MAX(Purchase) AS max_purchase
FROM {view}
GROUP BY Age
"""


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchase_requests")


def profile_schema_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchases column with its type and count of non-null values."""
    return ex.profile_schema(_purchases(spark, tables_dir))


def describe_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the numeric purchase columns."""
    return ex.describe_numeric(_purchases(spark, tables_dir), NUMERIC_COLUMNS)


def purchases_per_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines per age band."""
    return ex.count_per_group(_purchases(spark, tables_dir), "Age")


def max_purchase_per_age(spark: SparkSession, tables_dir: str, view: str = "purchases") -> DataFrame:
    """The largest purchase per age band, as SQL over a temporary view."""
    _purchases(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(MAX_PURCHASE_PER_AGE_SQL.format(view=view))


def distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct product identifiers bought."""
    return ex.distinct_values(_purchases(spark, tables_dir), "Product_ID")


DISTINCT_COUNT_COLUMNS = {
    "purchases": ["Product_ID", "Product_Category_2", "Product_Category_3"],
    "purchase_requests": ["Product_ID", "Product_Category_2"],
}


def distinct_count_with_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of chosen columns, null counted as a value; one aggregate per table."""
    parts = []
    for table, columns in DISTINCT_COUNT_COLUMNS.items():
        df = read_table(spark, tables_dir, table)
        wide = df.agg(*[ex.distinct_count_with_null(df, c).alias(c) for c in columns])
        rows = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("distinct_values")) for c in columns]
        )
        parts.append(wide.select(F.lit(table).alias("table_name"), F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def products_only_in_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested product identifiers never bought (exact text, null equal to null)."""
    return ex.values_missing_from(_requests(spark, tables_dir), _purchases(spark, tables_dir), "Product_ID")


def large_purchases(spark: SparkSession, tables_dir: str, threshold: int = 10_000) -> DataFrame:
    """Purchase lines of ``threshold`` or more."""
    return _purchases(spark, tables_dir).filter(F.col("Purchase") >= threshold)


def purchases_equal_amount(spark: SparkSession, tables_dir: str, amount: int = 10_000) -> DataFrame:
    """Purchase lines of exactly ``amount``."""
    return _purchases(spark, tables_dir).filter(F.col("Purchase") == amount)


def purchases_in_text_list(
    spark: SparkSession, tables_dir: str, literals: Sequence[str] = ("10000", "2000")
) -> DataFrame:
    """Purchase lines whose amount equals one of the integer text literals."""
    return ex.filter_in_text_list(_purchases(spark, tables_dir), "Purchase", literals)


def purchases_category_not_equal(spark: SparkSession, tables_dir: str, value: int = 8) -> DataFrame:
    """Purchase lines whose second category is present and differs from ``value``."""
    return ex.not_equal_dropping_nulls(_purchases(spark, tables_dir), "Product_Category_2", value)


def products_like(spark: SparkSession, tables_dir: str, pattern: str = "%00") -> DataFrame:
    """Purchase lines whose product identifier matches a SQL LIKE pattern, in which only % and _ are special."""
    unused = next(sign for sign in map(chr, range(1, len(pattern) + 2)) if sign not in pattern)
    return _purchases(spark, tables_dir).filter(F.like("Product_ID", F.lit(pattern), F.lit(unused)))


def drop_incomplete_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and complete (null-free) lines of purchases and requests."""
    return ex.completeness(_purchases(spark, tables_dir), "purchases").unionByName(
        ex.completeness(_requests(spark, tables_dir), "purchase_requests")
    )


def fill_numeric_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines with numeric nulls replaced by -1."""
    return ex.fill_numeric(_purchases(spark, tables_dir), -1)


def export_purchases_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export purchases as header CSV (no index column) and read them back with inferred types."""
    target = job_folder(spark, "exports", "purchases_csv")
    purchases = _purchases(spark, tables_dir)
    write_delimited(purchases, target, ",")
    return read_csv(spark, target, multi_line=holds_line_breaks(purchases))


def read_requests_declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write requests as header CSV, then read them back with the declared, all-nullable schema."""
    requests = _requests(spark, tables_dir)
    target = job_folder(spark, "exports", "requests_csv")
    write_delimited(requests, target, ",")
    return read_delimited_schema(spark, target, requests.schema, ",", multi_line=holds_line_breaks(requests))


def remap_unseen_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with NEW_Product_ID: the product, or '-1' when never bought."""
    return ex.remap_unseen(_requests(spark, tables_dir), _purchases(spark, tables_dir), "Product_ID", "NEW_Product_ID")


def unseen_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product coverage between purchases and requests, before and after remapping unseen ones.

    Two one-row aggregates, one per table, joined on a constant key.  A
    request value is unseen when the remapping join found no purchase for it.
    """
    purchases = _purchases(spark, tables_dir)
    requests = _requests(spark, tables_dir)
    flagged = ex.remap_unseen(
        requests, purchases, "Product_ID", "NEW_Product_ID", sentinel=SENTINEL, seen_flag="_seen"
    )
    unseen = ~F.col("_seen")
    train = purchases.agg(
        ex.distinct_count_with_null(purchases, "Product_ID").alias("train_products"),
        F.max(F.col("Product_ID") == SENTINEL).alias("sentinel_bought"),
    )
    req = flagged.agg(
        ex.distinct_count_with_null(flagged, "Product_ID").alias("request_products"),
        (
            F.count_distinct(F.when(unseen, F.col("Product_ID")))
            + F.max(unseen & F.col("Product_ID").isNull()).cast("long")
        ).alias("unseen_before"),
        F.count_if(unseen).alias("unseen_lines"),
    )
    one = F.lit(1).alias("_one")
    joined = train.select(one, "*").join(req.select(one, "*"), "_one")
    unseen_after = F.when((F.col("unseen_lines") > 0) & ~F.coalesce("sentinel_bought", F.lit(False)), 1).otherwise(0)
    return joined.select(
        "train_products",
        "request_products",
        F.coalesce("unseen_before", F.lit(0)).cast("long").alias("unseen_before"),
        F.col("unseen_lines").cast("long").alias("unseen_lines"),
        unseen_after.cast("long").alias("unseen_after"),
    )


def approx_distinct_products_per_age(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per age band (HyperLogLog++, relative error ``rsd``)."""
    return _purchases(spark, tables_dir).groupBy("Age").agg(
        F.approx_count_distinct("Product_ID", rsd).cast("double").alias("products_est")
    )


def shared_products(purchases: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated products that every two age bands have in common, and that either buys.

    One pass gives each band a theta sketch, which can be intersected with any
    other; with up to 2^``log_size`` products the numbers are exact, beyond that
    they are off by about 1% of those bought in either band.  Only the sketches, one per band,
    are paired.
    """
    bands = cut_lineage(purchases.filter("Age is not null").groupBy("Age").agg(F.theta_sketch_agg("Product_ID", log_size).alias("products")))
    first, second = bands.toDF("age_a", "a"), bands.toDF("age_b", "b")
    return first.join(second, F.col("age_a") < F.col("age_b")).select(
        "age_a", "age_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("shared_est"),
        F.theta_sketch_estimate(F.theta_union("a", "b", log_size)).cast("double").alias("either_est"),
    )


def product_overlap_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated products in common of every two age bands, to see which can share an assortment."""
    return shared_products(_purchases(spark, tables_dir))


def monthly_trend(history: DataFrame) -> DataFrame:
    """Lines, buyers and mean purchase of each product per month, from its first month to the latest of any product.

    Lines without a product or date are left out.  Months without a line are
    filled in from the gap between two months that have some, so only one row
    per product and month is ever ordered.
    """
    dated = history.filter("Product_ID is not null and purchased_at is not null").withColumn("month", F.trunc("purchased_at", "month"))
    latest = dated.agg(F.max("month")).first()[0]
    sold = dated.groupBy("Product_ID", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("User_ID").alias("buyers"), F.avg("Purchase").alias("mean_purchase")
    )
    by_month = Window.partitionBy("Product_ID").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(latest).cast("date"))
    filled = sold.withColumn("until", until).withColumn("each", F.explode(F.expr("sequence(month, until, interval 1 month)")))
    has_lines = F.col("month") == F.col("each")
    months = filled.select(
        "Product_ID", F.col("each").alias("month"),
        F.when(has_lines, F.col("lines")).otherwise(0).alias("lines"),
        F.when(has_lines, F.col("buyers")).otherwise(0).alias("buyers"),
        F.when(has_lines, F.col("mean_purchase")).alias("mean_purchase"),
    )
    return months.withColumn("buyers_change", F.col("buyers") - F.lag("buyers").over(by_month))


def product_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product month by month, to see which gain or lose buyers."""
    return monthly_trend(read_table(spark, tables_dir, "purchase_history"))


SHARED_BUYERS_PERCENT = 5


def products_bought_together(purchases: DataFrame, percent: int = SHARED_BUYERS_PERCENT) -> DataFrame:
    """Pairs of products that at least ``percent`` % of all buyers bought both of, with their lift over chance.

    A pair cannot have more buyers than either product, so only products that
    reach the share themselves are paired.  Their number is at most the
    mean basket size times 100 / ``percent``, which bounds every buyer's
    pairs however much they bought; pairs are counted before the shuffle.
    """
    baskets = purchases.select("User_ID", "Product_ID").filter("User_ID is not null").distinct()
    total = purchases.select(F.count_distinct("User_ID")).first()[0]
    buyers = baskets.groupBy("Product_ID").agg(F.count(F.lit(1)).alias("buyers"))
    frequent = buyers.filter(F.col("buyers") * 100 >= total * percent)
    bought = baskets.join(frequent.select("Product_ID"), "Product_ID", "left_semi")
    first = bought.select("User_ID", F.col("Product_ID").alias("product_a"))
    second = bought.select("User_ID", F.col("Product_ID").alias("product_b"))
    pairs = (
        first.join(second, "User_ID").filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("buyers_both"))
        .filter(F.col("buyers_both") * 100 >= total * percent)
    )
    named = pairs.join(frequent.toDF("product_a", "buyers_a"), "product_a").join(
        frequent.toDF("product_b", "buyers_b"), "product_b"
    )
    expected = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return named.select(
        "product_a", "product_b", "buyers_a", "buyers_b", "buyers_both",
        (F.col("buyers_both").cast("double") * total / expected).alias("lift"),
    )


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that many of the same customers buy, and how much more often than chance."""
    return products_bought_together(_purchases(spark, tables_dir))


def closest_products(unseen: DataFrame, purchases: DataFrame) -> DataFrame:
    """For each ``Product_ID`` in ``unseen``, the purchased products one typing error away.

    Returns ``Product_ID``, ``candidates`` (how many there are) and ``match``, the one
    with the most purchase lines, the first by code point among equals; 0 and
    null where there is none.
    """
    known = purchases.filter("Product_ID is not null").groupBy("Product_ID").agg(F.count(F.lit(1)).alias("lines"))
    pairs = one_error_apart(unseen, known, "Product_ID").join(known.withColumnRenamed("Product_ID", "right"), "right")
    best = pairs.groupBy(F.col("left").alias("Product_ID")).agg(
        F.count(F.lit(1)).alias("candidates"), F.min_by("right", F.struct(-F.col("lines"), "right")).alias("match")
    )
    return unseen.join(best, "Product_ID", "left").select("Product_ID", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "match")


def match_similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likely meant product for every requested product that was never purchased."""
    purchases = _purchases(spark, tables_dir)
    requested = _requests(spark, tables_dir).select("Product_ID").filter("Product_ID is not null").distinct()
    return closest_products(requested.join(purchases, "Product_ID", "left_anti"), purchases)


SEGMENT_KEYS = ("Age", "Gender", "City_Category")


def purchase_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per age band, gender and city category: lines, distinct buyers, mean, min and max purchase.

    One aggregate with map-side partial results; a segment holding a large
    share of the lines only makes its partial aggregates bigger, never a
    single task's input.
    """
    return _purchases(spark, tables_dir).groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("User_ID").alias("buyers"),
        F.avg("Purchase").alias("mean_purchase"),
        F.min("Purchase").alias("min_purchase"),
        F.max("Purchase").alias("max_purchase"),
    )


QUARTILES = (0.25, 0.5, 0.75)


def approx_purchase_quantiles_by_age(
    spark: SparkSession, tables_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimated quartiles of purchase amount per age band (rank error about 1/accuracy)."""
    qs = F.percentile_approx("Purchase", list(QUARTILES), accuracy)
    per_age = _purchases(spark, tables_dir).groupBy("Age").agg(qs.alias("qv"))
    return per_age.select(
        "Age",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QUARTILES]).alias("q"), F.col("qv").alias("value"))),
    ).select("Age", F.col("q").cast("double").alias("q"), F.col("value").cast("long").alias("value"))


# ---------------------------------------------------------------- result SQL (DuckDB, views named as tables)

PURCHASE_COLUMNS = (
    "User_ID, Product_ID, Gender, Age, Occupation, City_Category, Stay_In_Current_City_Years, "
    "Marital_Status, Product_Category_1, Product_Category_2, Product_Category_3, Purchase"
)

PURCHASES_PER_AGE_SQL = "SELECT Age, COUNT(*) AS rows FROM purchases GROUP BY Age"

DISTINCT_PRODUCTS_SQL = "SELECT DISTINCT Product_ID FROM purchases"

DISTINCT_COUNT_WITH_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
    f"CAST(COUNT(DISTINCT {column}) + MAX(CASE WHEN {column} IS NULL THEN 1 ELSE 0 END) AS BIGINT) "
    f"AS distinct_values FROM {table}"
    for table, columns in DISTINCT_COUNT_COLUMNS.items()
    for column in columns
)

PRODUCTS_ONLY_IN_REQUESTS_SQL = "SELECT Product_ID FROM purchase_requests EXCEPT SELECT Product_ID FROM purchases"

LARGE_PURCHASES_SQL = "SELECT * FROM purchases WHERE Purchase >= 10000"

PURCHASES_EQUAL_AMOUNT_SQL = "SELECT * FROM purchases WHERE Purchase = 10000"

PURCHASES_IN_TEXT_LIST_SQL = "SELECT * FROM purchases WHERE Purchase IN (10000, 2000)"

PURCHASES_CATEGORY_NOT_EQUAL_SQL = (
    "SELECT * FROM purchases WHERE Product_Category_2 IS NOT NULL AND Product_Category_2 <> 8"
)

PRODUCTS_LIKE_SQL = "SELECT * FROM purchases WHERE Product_ID LIKE '%00'"

_REQUEST_COLUMNS = PURCHASE_COLUMNS.replace(", Purchase", "").split(", ")
_ALL_PURCHASE_COLUMNS = PURCHASE_COLUMNS.split(", ")

DROP_INCOMPLETE_PURCHASES_SQL = f"""
SELECT 'purchases' AS table_name, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE {' AND '.join(c + ' IS NOT NULL' for c in _ALL_PURCHASE_COLUMNS)}) AS complete
FROM purchases
UNION ALL
SELECT 'purchase_requests' AS table_name, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE {' AND '.join(c + ' IS NOT NULL' for c in _REQUEST_COLUMNS)}) AS complete
FROM purchase_requests
"""

FILL_NUMERIC_NULLS_SQL = """
SELECT COALESCE(User_ID, -1) AS User_ID, Product_ID, Gender, Age,
       COALESCE(Occupation, -1) AS Occupation, City_Category, Stay_In_Current_City_Years,
       COALESCE(Marital_Status, -1) AS Marital_Status,
       COALESCE(Product_Category_1, -1) AS Product_Category_1,
       COALESCE(Product_Category_2, -1) AS Product_Category_2,
       COALESCE(Product_Category_3, -1) AS Product_Category_3,
       COALESCE(Purchase, -1) AS Purchase
FROM purchases
"""

READ_REQUESTS_DECLARED_SCHEMA_SQL = "SELECT * FROM purchase_requests"

REMAP_UNSEEN_PRODUCTS_SQL = """
SELECT r.*,
       CASE WHEN EXISTS (SELECT 1 FROM purchases p WHERE p.Product_ID IS NOT DISTINCT FROM r.Product_ID)
            THEN r.Product_ID ELSE '-1' END AS NEW_Product_ID
FROM purchase_requests r
"""

UNSEEN_PRODUCT_REPORT_SQL = """
WITH unseen AS (
    SELECT Product_ID FROM purchase_requests
    EXCEPT
    SELECT Product_ID FROM purchases
)
SELECT
    (SELECT COUNT(*) FROM (SELECT DISTINCT Product_ID FROM purchases)) AS train_products,
    (SELECT COUNT(*) FROM (SELECT DISTINCT Product_ID FROM purchase_requests)) AS request_products,
    (SELECT COUNT(*) FROM unseen) AS unseen_before,
    (SELECT COUNT(*) FROM purchase_requests r
      WHERE EXISTS (SELECT 1 FROM unseen u WHERE u.Product_ID IS NOT DISTINCT FROM r.Product_ID)) AS unseen_lines,
    CAST(CASE WHEN (SELECT COUNT(*) FROM unseen) > 0
               AND NOT EXISTS (SELECT 1 FROM purchases WHERE Product_ID = '-1') THEN 1 ELSE 0 END AS BIGINT)
        AS unseen_after
"""

DESCRIBE_PURCHASES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{stat}' AS statistic, CAST({expr.format(c=c)} AS DOUBLE) AS value FROM purchases"
    for c in NUMERIC_COLUMNS
    for stat, expr in (
        ("count", "COUNT({c})"),
        ("mean", "AVG({c})"),
        ("stddev", "STDDEV_SAMP({c})"),
        ("min", "MIN({c})"),
        ("max", "MAX({c})"),
    )
)

EXPORT_PURCHASES_CSV_SQL = """
SELECT CAST(User_ID AS INTEGER) AS User_ID, Product_ID, Gender, Age, Occupation, City_Category,
       Stay_In_Current_City_Years, Marital_Status, Product_Category_1, Product_Category_2,
       Product_Category_3, CAST(Purchase AS INTEGER) AS Purchase
FROM purchases
"""

PURCHASE_SEGMENT_SUMMARY_SQL = """
SELECT Age, Gender, City_Category, COUNT(*) AS lines, COUNT(DISTINCT User_ID) AS buyers,
       AVG(Purchase) AS mean_purchase, MIN(Purchase) AS min_purchase, MAX(Purchase) AS max_purchase
FROM purchases GROUP BY Age, Gender, City_Category
"""

PRODUCT_AFFINITY_SQL = """
WITH baskets AS (SELECT DISTINCT User_ID, Product_ID FROM purchases),
     total AS (SELECT count(DISTINCT User_ID) AS n FROM purchases),
     buyers AS (SELECT Product_ID, count(*) AS b FROM baskets GROUP BY Product_ID),
     frequent AS (SELECT baskets.* FROM baskets JOIN buyers USING (Product_ID), total WHERE 20 * b >= n),
     pairs AS (
         SELECT x.Product_ID AS product_a, y.Product_ID AS product_b, count(*) AS buyers_both
         FROM frequent x JOIN frequent y ON x.User_ID = y.User_ID AND x.Product_ID < y.Product_ID GROUP BY ALL
     )
SELECT product_a, product_b, a.b AS buyers_a, b.b AS buyers_b, buyers_both,
       CAST(buyers_both AS DOUBLE) * n / (CAST(a.b AS DOUBLE) * b.b) AS lift
FROM pairs JOIN buyers a ON a.Product_ID = product_a JOIN buyers b ON b.Product_ID = product_b, total
WHERE 20 * buyers_both >= n
"""

MATCH_SIMILAR_PRODUCTS_SQL = """
WITH known AS (SELECT Product_ID AS match, COUNT(*) AS lines FROM purchases WHERE Product_ID IS NOT NULL GROUP BY 1),
unseen AS (
    SELECT DISTINCT Product_ID FROM purchase_requests
    WHERE Product_ID IS NOT NULL AND Product_ID NOT IN (SELECT match FROM known)
)
SELECT Product_ID, COUNT(match) AS candidates, FIRST(match ORDER BY lines DESC, match) AS match
FROM unseen LEFT JOIN known ON levenshtein(Product_ID, match) = 1
GROUP BY Product_ID
"""

PRODUCT_TREND_SQL = """
WITH dated AS (
    SELECT *, CAST(date_trunc('month', purchased_at) AS DATE) AS month FROM purchase_history
    WHERE Product_ID IS NOT NULL AND purchased_at IS NOT NULL
), calendar AS (
    SELECT Product_ID, CAST(unnest(generate_series(min(month), (SELECT max(month) FROM dated), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM dated GROUP BY Product_ID
), months AS (
    SELECT c.Product_ID, c.month, count(User_ID) AS lines, count(DISTINCT User_ID) AS buyers, avg(Purchase) AS mean_purchase
    FROM calendar c LEFT JOIN dated d ON d.Product_ID = c.Product_ID AND d.month = c.month GROUP BY ALL
)
SELECT *, buyers - lag(buyers) OVER (PARTITION BY Product_ID ORDER BY month) AS buyers_change FROM months
"""
