"""Shared products of age bands and ranges of predicted amounts, held against exact numbers and unseen lines."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from sluice.operators import regression as rg
from sluice.plans.modeling import prediction_ranges
from sluice.plans.retail import shared_products
from sluice.session import read_table
from tests.conftest import tables_dir


def test_shared_products_within_their_error(spark):
    wide = spark.range(120_000).selectExpr("case when id < 70000 then '0-17' else '55+' end as Age", "concat('P', id % 60000) as Product_ID")
    odd = spark.createDataFrame([("18-25", None), ("18-25", None), ("26-35", "P1"), ("26-35", "P1"), (None, "P1")], "Age string, Product_ID string")
    purchases = wide.union(odd)
    products: dict[str, set] = {}
    for row in purchases.distinct().collect():
        if row.Age is not None:
            products.setdefault(row.Age, set()).update({row.Product_ID} - {None})
    found = {(r.age_a, r.age_b): (r.shared_est, r.either_est) for r in shared_products(purchases).collect()}
    assert set(found) == set(combinations(sorted(products), 2))
    for (a, b), (shared, either) in found.items():
        exact = len(products[a] | products[b])
        assert abs(shared - len(products[a] & products[b])) <= 0.05 * exact
        assert abs(either - exact) <= 0.05 * exact


def test_nine_of_ten_unseen_amounts_lie_in_their_range(spark):
    purchases = read_table(spark, tables_dir("sf0.01"), "purchases")
    train, test = rg.split_train_test(purchases, key=rg.purchase_key())
    scored = prediction_ranges(train, test.withColumnRenamed("Purchase", "paid")).cache()
    row = scored.agg(
        F.count(F.lit(1)).alias("lines"), F.avg(F.col("paid").between(F.col("lower"), F.col("upper")).cast("int")).alias("inside"),
        F.avg(F.col("upper") - F.col("lower")).alias("width"), F.expr("bool_and(lower <= prediction and prediction <= upper)").alias("ordered"),
    ).first()
    low, high = train.select(F.percentile("Purchase", [0.05, 0.95])).first()[0]
    assert row.lines == test.count() and row.ordered
    assert row.inside >= 0.87
    assert row.width < high - low
