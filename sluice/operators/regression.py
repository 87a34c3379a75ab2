"""Regression building blocks on Spark MLlib: keyed splits, formula features, linear and forest models.

Models train distributed; only their parameters (a few coefficients, or 20
shallow trees) live on the driver.  Encoders collect only the distinct levels
of categorical columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RFormula, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.exploration import fill_numeric

# The additive model formula of purchase amount.
PURCHASE_FORMULA = (
    "Purchase ~ Age + Occupation + City_Category + Stay_In_Current_City_Years"
    " + Product_Category_1 + Product_Category_2 + Gender"
)
LINEAR_FEATURES = ["User_ID", "Occupation", "Marital_Status"]
TRAIN_SHARE = 70


# ---------------------------------------------------------------- keyed split


def purchase_key(user: str = "User_ID", product: str = "Product_ID") -> Column:
    """Split key of a purchase line: user id as decimal text, ':', product id (null as '')."""
    return F.concat(F.col(user).cast("string"), F.lit(":"), F.coalesce(F.col(product), F.lit("")))


def key_bucket(key: Column, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 of a key: first eight hex digits of its MD5 as an unsigned number, modulo."""
    return (F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") % buckets).cast("int")


def keyed_split(df: DataFrame, key: Column, train_share: int = TRAIN_SHARE) -> DataFrame:
    """Add ``bucket`` and ``part`` ('train' below ``train_share``, else 'test').

    Unlike ``randomSplit`` the result depends only on the key, never on
    partitioning or row order, so repeated lines share a part.
    """
    bucket = key_bucket(key)
    return df.withColumn("bucket", bucket).withColumn(
        "part", F.when(F.col("bucket") < train_share, "train").otherwise("test")
    )


def split_train_test(
    df: DataFrame, weights: tuple[float, float] = (0.7, 0.3), seed: int = 42, key: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test parts covering every row.

    With ``key`` the split is the keyed one (stable under repartitioning, the
    train share rounded to whole percent buckets); without it, a seeded
    ``randomSplit``, which is only reproducible for the same partitioning.
    """
    if key is not None:
        share = round(100 * weights[0] / (weights[0] + weights[1]))
        split = keyed_split(df, key, share)
        return (
            split.filter(F.col("part") == "train").drop("bucket", "part"),
            split.filter(F.col("part") == "test").drop("bucket", "part"),
        )
    train, test = df.randomSplit(list(weights), seed)
    return train, test


# ---------------------------------------------------------------- formula features


def formula(formula_text: str = PURCHASE_FORMULA, handle_invalid: str = "error") -> RFormula:
    """RFormula encoder: text terms one-hot with the least frequent level dropped, numbers as they are.

    Levels order by frequency, then text.  ``handle_invalid='keep'`` reserves
    a slot for levels unseen in training instead of failing on them.
    """
    return RFormula(
        formula=formula_text,
        featuresCol="features",
        labelCol="label",
        handleInvalid=handle_invalid,
        stringIndexerOrderType="frequencyDesc",
    )


def formula_features(train: DataFrame, df: DataFrame, formula_text: str = PURCHASE_FORMULA) -> DataFrame:
    """``df`` with ``features`` (array<double>) and ``label`` from the formula fitted on ``train``."""
    model = formula(formula_text).fit(train)
    encoded = model.transform(df)
    return encoded.withColumn("features", vector_to_array("features").cast("array<double>"))


# ---------------------------------------------------------------- linear model


@dataclass
class LinearFit:
    """A fitted elastic-net model: intercept and one coefficient per feature."""

    intercept: float
    weights: dict[str, float]

    def coefficients(self) -> dict[str, float]:
        return {"intercept": self.intercept, **self.weights}

    def prediction(self) -> Column:
        """The model as a column expression, b + Σ wj·xj, evaluated inside whole-stage codegen."""
        expr = F.lit(self.intercept)
        for name, w in self.weights.items():
            expr = expr + F.lit(w) * F.col(name).cast("double")
        return expr


def fit_linear(
    train: DataFrame,
    features: Sequence[str] = LINEAR_FEATURES,
    label: str = "Purchase",
    reg: float = 0.3,
    l1_ratio: float = 0.8,
    max_iter: int = 1000,
) -> LinearFit:
    """Fit elastic-net regression minimising, with population deviations σ,

    (1/2n)·Σ(y − b − Σ wj·xj)² + reg·σy·Σj[l1_ratio·|wj·σj/σy| + (1−l1_ratio)/2·(wj·σj/σy)²].

    Spark's LinearRegression standardises features and scales the penalty by
    the label's *sample* deviation, the population one times sqrt(n/(n−1)); the
    regularisation is scaled by sqrt((n−1)/n) so the minimiser is exactly the
    one above.  Features are centred first (their means come from one
    aggregate), which keeps the problem well conditioned when a feature's mean
    dwarfs its spread, as identifiers do; the intercept is shifted back after.
    The solver runs to convergence rather than stopping after a fixed few steps.
    """
    means = train.agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in features]
    ).first()
    n = means["_n"]
    centred = train.select(
        *[(F.col(c).cast("double") - F.lit(means[c])).alias(f"_x_{c}") for c in features],
        F.col(label).cast("double").alias("label"),
    )
    data = VectorAssembler(inputCols=[f"_x_{c}" for c in features], outputCol="features").transform(centred)
    data = data.select("features", "label").persist()
    scale = math.sqrt((n - 1) / n) if n > 1 else 1.0
    lr = LinearRegression(
        featuresCol="features",
        labelCol="label",
        regParam=reg * scale,
        elasticNetParam=l1_ratio,
        maxIter=max_iter,
        tol=1e-15,
        standardization=True,
        fitIntercept=True,
    )
    model = lr.fit(data)
    data.unpersist()
    weights = {c: float(w) for c, w in zip(features, model.coefficients.toArray())}
    intercept = float(model.intercept) - sum(weights[c] * means[c] for c in features)
    return LinearFit(intercept, weights)


def predict_linear(fit: LinearFit, df: DataFrame) -> DataFrame:
    """``df`` with the linear model's ``prediction``."""
    return df.withColumn("prediction", fit.prediction())


# ---------------------------------------------------------------- forest


def forest_pipeline(
    formula_text: str = PURCHASE_FORMULA, trees: int = 20, depth: int = 5, bins: int = 32, seed: int = 42
) -> Pipeline:
    """Formula encoding (unseen levels kept) followed by a seeded random forest."""
    return Pipeline(
        stages=[
            formula(formula_text, handle_invalid="keep"),
            RandomForestRegressor(
                featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, maxBins=bins, seed=seed
            ),
        ]
    )


def fit_forest(train: DataFrame, formula_text: str = PURCHASE_FORMULA, seed: int = 42) -> PipelineModel:
    """Fit the forest pipeline on ``train`` after numeric nulls become -1."""
    return forest_pipeline(formula_text, seed=seed).fit(fill_numeric(train, -1))


def fit_formula_linear(
    train: DataFrame, formula_text: str = PURCHASE_FORMULA, reg: float = 0.3, l1_ratio: float = 0.8, max_iter: int = 10
) -> PipelineModel:
    """Fit an elastic-net regression on the formula's features after numeric nulls become -1; unseen levels are kept."""
    linear = LinearRegression(
        featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=l1_ratio, maxIter=max_iter
    )
    return Pipeline(stages=[formula(formula_text, handle_invalid="keep"), linear]).fit(fill_numeric(train, -1))


def score(model: PipelineModel, df: DataFrame, label_name: str = "Purchase") -> DataFrame:
    """``df`` (numeric nulls as -1) with the model's ``prediction``; lines are never dropped.

    Lines to score have no label, so a placeholder label column is added for
    the formula stage and removed again.
    """
    filled = fill_numeric(df, -1)
    added_label = label_name not in filled.columns
    if added_label:
        filled = filled.withColumn(label_name, F.lit(0.0))
    scored = model.transform(filled).drop("features", "label")
    return scored.drop(label_name) if added_label else scored
