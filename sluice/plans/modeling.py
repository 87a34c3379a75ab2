"""Regression jobs on the purchase lines: index, encode, split, fit, evaluate, score and export."""

from __future__ import annotations

import json
import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.checkpoints import cut_lineage
from sluice.operators import regression as rg
from sluice.operators.exploration import fill_numeric
from sluice.session import job_folder, read_table
from sluice.sinks.delimited import write_delimited

log = logging.getLogger(__name__)


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchase_requests")


def index_by_frequency(values: DataFrame, requests: DataFrame, column: str, index: str, target: str) -> DataFrame:
    """``requests`` with the place of ``column``'s value by frequency in ``values``, from 0, ties by text.

    Null values and those never seen get the number of distinct values.  The
    sorted values are written to ``target``, numbered within each partition; a
    value's place adds the sizes of the earlier partitions, so no task or
    driver ever holds all values.
    """
    spark = values.sparkSession
    counts = values.filter(F.col(column).isNotNull()).groupBy(column).count()
    # The upper bits of the generated id number the partition, the lower 33 the row in it.
    row_id = F.monotonically_increasing_id()
    counts.orderBy(F.desc("count"), column).select(
        column, F.shiftright(row_id, 33).alias("part"), row_id.bitwiseAND(F.lit((1 << 33) - 1)).alias("row")
    ).write.mode("overwrite").parquet(target)
    ordered = spark.read.parquet(target)
    starts, total = [], 0
    for part in ordered.groupBy("part").count().orderBy("part").collect():
        starts.append((part["part"], total))
        total += part["count"]
    places = ordered.join(spark.createDataFrame(starts, "part long, start long"), "part").select(
        column, (F.col("start") + F.col("row")).cast("double").alias(index)
    )
    return requests.join(places, column, "left").withColumn(index, F.coalesce(index, F.lit(float(total))))


def index_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index products by purchase frequency (ties by text) and apply it to the requests."""
    indexed = index_by_frequency(
        _purchases(spark, tables_dir), _requests(spark, tables_dir), "Product_ID", "product_index",
        job_folder(spark, "models", "product_index"),
    )
    return indexed.select("User_ID", "Product_ID", "product_index")


def formula_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vector and label of every purchase line from the model formula (numeric nulls as -1)."""
    purchases = fill_numeric(_purchases(spark, tables_dir), -1)
    encoded = rg.formula_features(purchases, purchases)
    return encoded.select("User_ID", "Product_ID", "features", F.col("label").cast("double").alias("label"))


def keyed_split_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 70/30 train and test parts keyed on user and product."""
    split = rg.keyed_split(_purchases(spark, tables_dir), rg.purchase_key())
    return split.select("User_ID", "Product_ID", "Purchase", "bucket", "part")


def _linear(spark: SparkSession, tables_dir: str) -> rg.LinearFit:
    return rg.fit_linear(_purchases(spark, tables_dir))


def fit_linear_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net coefficients and intercept of purchase amount on user, occupation and marital status."""
    coefficients = _linear(spark, tables_dir).coefficients()
    return spark.createDataFrame(list(coefficients.items()), "term string, value double")


def linear_training_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction and residual of every training line under the fitted linear model."""
    fit = _linear(spark, tables_dir)
    scored = rg.predict_linear(fit, _purchases(spark, tables_dir))
    return scored.select(
        "User_ID",
        "Product_ID",
        "Purchase",
        "prediction",
        (F.col("Purchase").cast("double") - F.col("prediction")).alias("residual"),
    )


def predict_linear_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear-model predictions for every request line."""
    fit = _linear(spark, tables_dir)
    return rg.predict_linear(fit, _requests(spark, tables_dir)).select("User_ID", "Product_ID", "prediction")


def evaluate_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE and RMSE of predicting each line by its first category's mean, and the overall-mean baseline.

    A category's squared errors around its own mean are its count times its
    population variance, so one aggregate with a total row holds all that is needed.
    """
    amount = F.col("Purchase").cast("double")
    groups = _purchases(spark, tables_dir).rollup("Product_Category_1").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("lines"), F.count(amount).alias("amounts"),
        F.var_pop(amount).alias("variance"),
    )
    category, total = F.col("level") == 0, F.col("level") == 1
    squares = F.sum(F.when(category, F.col("amounts") * F.col("variance")))
    return groups.agg(
        F.coalesce(F.sum(F.when(total, F.col("lines"))), F.lit(0)).alias("n"),
        F.try_divide(squares, F.sum(F.when(total, F.col("amounts")))).alias("mse"),
        F.sqrt(F.max(F.when(total, F.col("variance")))).alias("baseline_rmse"),
    ).select("n", "mse", F.sqrt("mse").alias("rmse"), "baseline_rmse")


FOLDS = 5


def compare_models(purchases: DataFrame, fitters: dict, folds: int = FOLDS) -> DataFrame:
    """Cross-validate each model on keyed folds; one row per model and fold that has lines.

    ``fitters`` maps a model's name to a function from training lines to a
    fitted pipeline.  Repeated lines share a fold.  ``best`` marks the model with the lower error over
    all lines together.  A fold whose other folds hold no line cannot be
    predicted and has null errors.
    """
    split = purchases.withColumn("fold", rg.key_bucket(rg.purchase_key()) % folds).persist()
    try:
        sizes = {r["fold"]: (r["n"], r["total"]) for r in split.groupBy("fold").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("Purchase").cast("double")).alias("total")).collect()}
        results = []
        for fold, (n, total) in sorted(sizes.items()):
            others = sum(size for size, _ in sizes.values()) - n
            if not others:
                results += [(name, fold, n, None, None) for name in fitters]
                continue
            mean = (sum(amount for _, amount in sizes.values()) - total) / others
            train, test = (split.filter(part).drop("fold") for part in (F.col("fold") != fold, F.col("fold") == fold))
            for name, fit in fitters.items():
                errors = rg.score(fit(train), test).agg(
                    F.avg((F.col("Purchase") - F.col("prediction")) ** 2).alias("model"),
                    F.avg((F.col("Purchase") - F.lit(mean)) ** 2).alias("baseline"),
                ).first()
                results.append((name, fold, n, errors["model"] ** 0.5, errors["baseline"] ** 0.5))
    finally:
        split.unpersist()
    squares = {name: sum(r[2] * r[3] ** 2 for r in results if r[0] == name and r[3] is not None) for name in fitters}
    best = min(squares, key=squares.get)
    return purchases.sparkSession.createDataFrame(
        [(*r, r[0] == best) for r in results],
        "model string, fold int, n bigint, rmse double, baseline_rmse double, best boolean",
    )


def compare_purchase_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated errors of the linear and the forest model of purchase amount, to choose between them."""
    return compare_models(_purchases(spark, tables_dir), {"linear": rg.fit_formula_linear, "forest": rg.fit_forest})


def holdout(purchases: DataFrame, seed: int = 42) -> tuple[DataFrame, dict]:
    """Fit the forest on the keyed train part and score the test part.

    Returns the scored test lines and the holdout metrics (test RMSE and the
    RMSE of predicting the train mean).
    """
    split = rg.keyed_split(purchases, rg.purchase_key()).persist()
    train = split.filter(F.col("part") == "train").drop("bucket", "part")
    test = split.filter(F.col("part") == "test").drop("bucket", "part")
    model = rg.fit_forest(train, seed=seed)
    scored = rg.score(model, test)
    train_mean = train.agg(F.avg("Purchase")).first()[0]
    metrics_row = scored.agg(
        F.sqrt(F.avg((F.col("Purchase") - F.col("prediction")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("Purchase") - F.lit(train_mean)) ** 2)).alias("mean_rmse"),
    ).first()
    metrics = {"rmse": metrics_row["rmse"], "train_mean_rmse": metrics_row["mean_rmse"]}
    log.info("holdout metrics: %s", metrics)
    split.unpersist()
    return scored, metrics


def holdout_forest_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest predictions for the keyed test part, fitted on the train part."""
    scored, _ = holdout(_purchases(spark, tables_dir))
    return scored.select("User_ID", "Product_ID", "Purchase", "prediction")


def train_and_export(purchases: DataFrame, requests: DataFrame, target: str) -> DataFrame:
    """Validate the forest on a holdout, refit on all purchases, score every request and export CSV.

    The export holds User_ID, the original Product_ID and the predicted
    Purchase, with a header and no index column; the holdout metrics are
    written beside it as JSON lines.
    """
    spark = purchases.sparkSession
    _, metrics = holdout(purchases)
    model = rg.fit_forest(purchases)
    predictions = rg.score(model, requests).select(
        "User_ID", "Product_ID", F.col("prediction").alias("Purchase")
    )
    write_delimited(predictions, f"{target}/predictions", ",")
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{target}/holdout_metrics"
    )
    return predictions


def train_and_export_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest predictions of purchase amount for every request line, also exported as CSV."""
    target = job_folder(spark, "exports", "purchase_predictions")
    return train_and_export(_purchases(spark, tables_dir), _requests(spark, tables_dir), target)


def prediction_ranges(purchases: DataFrame, requests: DataFrame, share: float = 0.9) -> DataFrame:
    """``requests`` with the forest's ``prediction`` and bounds that hold about ``share`` of all unseen amounts.

    The forest learns from three quarters of the purchases.  Its errors on the
    others, which it never saw, give the bounds: as many of them lie outside on
    either side as may of the requests.  The quarter is chosen by a key of its
    own, so it is also one of any part that the usual keyed split returns.
    """
    key = F.concat(rg.purchase_key(), F.lit(":range"))
    split = rg.keyed_split(purchases, key, 75).persist()
    try:
        model = rg.fit_forest(split.filter("part = 'train'").drop("bucket", "part"))
        errors = cut_lineage(rg.score(model, split.filter("part = 'test'")).select((F.col("Purchase") - F.col("prediction")).alias("error")))
    finally:
        split.unpersist()
    unseen = errors.count()
    if not unseen:
        raise ValueError("too few purchases to measure the errors of predictions")
    # A request is one more line, whose error may rank anywhere among these.
    below = max(math.floor((unseen + 1) * (1 - share) / 2), 1)
    lowest, highest = errors.select(F.percentile_approx("error", [below / unseen, (unseen + 1 - below) / unseen], 100_000)).first()[0]
    scored = rg.score(model, requests)
    return scored.withColumn("lower", F.col("prediction") + min(lowest, 0.0)).withColumn("upper", F.col("prediction") + max(highest, 0.0))


def purchase_prediction_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected amount of every request line, and a range that holds the true one in nine of ten cases."""
    ranges = prediction_ranges(_purchases(spark, tables_dir), _requests(spark, tables_dir))
    return ranges.select("User_ID", "Product_ID", "prediction", "lower", "upper")


# ---------------------------------------------------------------- result SQL (DuckDB, views named as tables)

KEYED_SPLIT_PURCHASES_SQL = """
SELECT User_ID, Product_ID, Purchase, bucket, CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS part
FROM (
    SELECT User_ID, Product_ID, Purchase,
           CAST(CAST('0x' || substr(md5(CAST(User_ID AS VARCHAR) || ':' || COALESCE(Product_ID, '')), 1, 8)
                AS BIGINT) % 100 AS INTEGER) AS bucket
    FROM purchases
)
"""

INDEX_PRODUCT_IDS_SQL = """
WITH freq AS (
    SELECT Product_ID, COUNT(*) AS n FROM purchases WHERE Product_ID IS NOT NULL GROUP BY Product_ID
), idx AS (
    SELECT Product_ID, ROW_NUMBER() OVER (ORDER BY n DESC, Product_ID) - 1 AS i FROM freq
)
SELECT r.User_ID, r.Product_ID, CAST(COALESCE(idx.i, (SELECT COUNT(*) FROM freq)) AS DOUBLE) AS product_index
FROM purchase_requests r LEFT JOIN idx ON r.Product_ID = idx.Product_ID
"""

EVALUATE_REGRESSION_SQL = """
WITH scored AS (
    SELECT Purchase, AVG(Purchase) OVER (PARTITION BY Product_Category_1) AS prediction FROM purchases
)
SELECT COUNT(*) AS n,
       AVG((Purchase - prediction) * (Purchase - prediction)) AS mse,
       SQRT(AVG((Purchase - prediction) * (Purchase - prediction))) AS rmse,
       STDDEV_POP(Purchase) AS baseline_rmse
FROM scored
"""
