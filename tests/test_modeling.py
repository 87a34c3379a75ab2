"""Regression jobs against exact numerical solutions and their stated laws."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.operators import regression as rg
from sluice.plans import modeling
from tests.conftest import tables_dir


def purchases_matrix(folder):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT User_ID, Occupation, Marital_Status, Purchase FROM read_parquet('{folder}/purchases.parquet')"
    ).fetchall()
    data = np.array(rows, dtype=float)
    return data[:, :3], data[:, 3]


def elastic_net_minimiser(x, y, reg=0.3, alpha=0.8, iterations=20000):
    """Exact coordinate descent on standardized features, population deviations."""
    n = len(y)
    mx, sx = x.mean(axis=0), x.std(axis=0)
    my, sy = y.mean(), y.std()
    z = (x - mx) / sx
    yc = y - my
    v = np.zeros(x.shape[1])
    for _ in range(iterations):
        previous = v.copy()
        for j in range(x.shape[1]):
            r = yc - z @ v + z[:, j] * v[j]
            rho = z[:, j] @ r / n
            v[j] = np.sign(rho) * max(abs(rho) - reg * alpha, 0.0) / (1.0 + reg * (1 - alpha) / sy)
        if np.max(np.abs(v - previous)) < 1e-13:
            break
    w = v / sx
    return my - w @ mx, w


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01"])
def test_linear_fit_is_the_minimiser(spark, table_set):
    folder = tables_dir(table_set)
    x, y = purchases_matrix(folder)
    intercept, w = elastic_net_minimiser(x, y)
    got = {r["term"]: r["value"] for r in modeling.fit_linear_purchase(spark, folder).collect()}
    expected = {"intercept": intercept, "User_ID": w[0], "Occupation": w[1], "Marital_Status": w[2]}
    for term, value in expected.items():
        if abs(value) < 1e-9:
            assert abs(got[term]) <= 1e-6, term
        else:
            assert got[term] == pytest.approx(value, rel=1e-4, abs=1e-6), term


def test_residuals_give_training_rmse(spark):
    folder = tables_dir("sf0.001")
    coefficients = {r["term"]: r["value"] for r in modeling.fit_linear_purchase(spark, folder).collect()}
    residuals = modeling.linear_training_residuals(spark, folder)
    row = residuals.agg(
        F.sqrt(F.avg(F.col("residual") ** 2)).alias("rmse"),
        F.max(F.abs(F.col("Purchase") - F.col("prediction") - F.col("residual"))).alias("gap"),
    ).first()
    x, y = purchases_matrix(folder)
    pred = coefficients["intercept"] + x @ np.array(
        [coefficients["User_ID"], coefficients["Occupation"], coefficients["Marital_Status"]]
    )
    assert row["gap"] < 1e-6
    assert row["rmse"] == pytest.approx(math.sqrt(np.mean((y - pred) ** 2)), rel=1e-9)
    assert residuals.count() == len(y)


def test_request_predictions_follow_coefficients(spark):
    folder = tables_dir("sf0.001")
    c = {r["term"]: r["value"] for r in modeling.fit_linear_purchase(spark, folder).collect()}
    scored = modeling.predict_linear_requests(spark, folder)
    requests = spark.read.parquet(f"{folder}/purchase_requests.parquet")
    assert scored.count() == requests.count()
    expected = requests.select(
        (F.lit(c["intercept"]) + F.lit(c["User_ID"]) * F.col("User_ID") + F.lit(c["Occupation"]) * F.col("Occupation")
         + F.lit(c["Marital_Status"]) * F.col("Marital_Status")).alias("p")
    )
    got = sorted(r[0] for r in scored.select("prediction").collect())
    want = sorted(r[0] for r in expected.collect())
    assert got == pytest.approx(want, rel=1e-9)


def test_formula_features_encoding(spark):
    folder = tables_dir("sf0.001")
    con = duckdb.connect()
    rows = con.execute(f"SELECT * FROM read_parquet('{folder}/purchases.parquet')").fetchall()
    cols = [d[0] for d in con.description]
    terms = ["Age", "Occupation", "City_Category", "Stay_In_Current_City_Years", "Product_Category_1",
             "Product_Category_2", "Gender"]
    text_terms = {"Age", "City_Category", "Stay_In_Current_City_Years", "Gender"}
    recs = [dict(zip(cols, r)) for r in rows]
    levels = {}
    for t in text_terms:
        counts = Counter(r[t] for r in recs)
        levels[t] = sorted(counts, key=lambda v: (-counts[v], v))[:-1]
    expected = []
    for r in recs:
        vec = []
        for t in terms:
            if t in text_terms:
                vec += [1.0 if r[t] == level else 0.0 for level in levels[t]]
            else:
                vec.append(float(r[t] if r[t] is not None else -1))
        expected.append((r["User_ID"], r["Product_ID"], tuple(vec), float(r["Purchase"])))
    got = [(r[0], r[1], tuple(r[2]), r[3]) for r in modeling.formula_features(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_keyed_split_laws(spark):
    folder = tables_dir("odd")
    split = modeling.keyed_split_purchases(spark, folder)
    total = spark.read.parquet(f"{folder}/purchases.parquet").count()
    assert split.count() == total
    per_line = split.groupBy("User_ID", "Product_ID", "Purchase").agg(F.count_distinct("part").alias("parts"))
    assert per_line.filter("parts > 1").count() == 0
    share = split.filter("part = 'train'").count() / total
    assert 0.6 < share < 0.8
    again = modeling.keyed_split_purchases(spark, folder).repartition(7)
    assert sorted(split.collect()) == sorted(again.collect())


def test_forest_holdout_quality(spark):
    folder = tables_dir("sf0.01")
    purchases = spark.read.parquet(f"{folder}/purchases.parquet")
    scored, metrics = modeling.holdout(purchases)
    assert metrics["rmse"] <= 0.75 * metrics["train_mean_rmse"]
    split = rg.keyed_split(purchases, rg.purchase_key())
    train = split.filter("part = 'train'")
    lo, hi = train.agg(F.min("Purchase"), F.max("Purchase")).first()
    p_lo, p_hi = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p_lo and p_hi <= hi
    assert scored.count() == split.filter("part = 'test'").count()


def test_train_and_export_scores_every_request(spark, tmp_path):
    folder = tables_dir("odd")
    purchases = spark.read.parquet(f"{folder}/purchases.parquet")
    requests = spark.read.parquet(f"{folder}/purchase_requests.parquet")
    out = modeling.train_and_export(purchases, requests, str(tmp_path / "export"))
    assert out.columns == ["User_ID", "Product_ID", "Purchase"]
    assert out.count() == requests.count()
    exported = spark.read.option("header", True).csv(str(tmp_path / "export" / "predictions"))
    assert exported.columns == ["User_ID", "Product_ID", "Purchase"]
    assert exported.count() == requests.count()
    assert sorted(r[0] for r in exported.select("Product_ID").distinct().collect() if r[0] is not None) == sorted(
        r[0] for r in requests.select("Product_ID").distinct().collect() if r[0] is not None
    )


@pytest.mark.parametrize("keyed", [True, False])
def test_split_parts_are_disjoint_and_complete(spark, keyed):
    df = spark.range(0, 5000).withColumn("k", F.col("id").cast("string"))
    train, test = rg.split_train_test(df, (0.7, 0.3), 7, F.col("k") if keyed else None)
    ids_train = {r["id"] for r in train.collect()}
    ids_test = {r["id"] for r in test.collect()}
    assert not ids_train & ids_test
    assert len(ids_train) + len(ids_test) == 5000
    assert 0.65 < len(ids_train) / 5000 < 0.75


def test_model_comparison_covers_every_line_once_per_model(spark):
    purchases = spark.read.parquet(f"{tables_dir('sf0.01')}/purchases.parquet")
    rows = modeling.compare_purchase_models(spark, tables_dir("sf0.01")).collect()
    total = purchases.count()
    squares = {}
    for model in ("linear", "forest"):
        mine = [r for r in rows if r["model"] == model]
        assert sum(r["n"] for r in mine) == total
        squares[model] = sum(r["n"] * r["rmse"] ** 2 for r in mine)
    baseline = sum(r["n"] * r["baseline_rmse"] ** 2 for r in rows if r["model"] == "forest")
    assert (squares["forest"] / baseline) ** 0.5 <= 0.75
    assert {r["model"] for r in rows if r["best"]} == {min(squares, key=squares.get)}


def test_lines_of_one_fold_cannot_be_predicted(spark):
    one = spark.read.parquet(f"{tables_dir('sf0.001')}/purchases.parquet").limit(1)
    rows = modeling.compare_models(one, {"forest": rg.fit_forest}).collect()
    assert [(r["n"], r["rmse"], r["baseline_rmse"]) for r in rows] == [(1, None, None)]
