"""Texts one typing error apart, against a comparison of all pairs."""

from __future__ import annotations

import random

from sluice.operators.similar_texts import one_error_apart
from sluice.plans.retail import closest_products


def one_error(left: str, right: str) -> bool:
    """Whether two texts differ by one inserted, deleted or replaced character."""
    if len(left) > len(right):
        left, right = right, left
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    return any(right[:place] + right[place + 1 :] == left for place in range(len(right)))


def test_pairs_equal_comparing_all(spark):
    signs = random.Random(2)
    texts = ["", "a", "é", "e", "P1", "P1 ", "p1", "1P", "x" * 300, "x" * 301, *("".join(signs.choices("abé漢", k=signs.randint(1, 5))) for _ in range(300))]
    left, right = sorted(set(texts[::2])), sorted(set(texts[1::2]))
    frames = [spark.createDataFrame([*((text,) for text in held), (None,)], "name string") for held in (left, right)]
    expected = sorted((a, b) for a in left for b in right if one_error(a, b))
    assert sorted(map(tuple, one_error_apart(*frames, "name").collect())) == expected


def test_the_most_bought_of_similar_products(spark):
    purchases = spark.createDataFrame([("P10",), ("P11",), ("P11",), ("P12",), ("P12",), ("Q9",), (None,)], "Product_ID string")
    unseen = spark.createDataFrame([("P1",), ("P1x",), ("Q99",), ("Z",)], "Product_ID string")
    rows = sorted(map(tuple, closest_products(unseen, purchases).collect()))
    assert rows == [("P1", 3, "P11"), ("P1x", 3, "P11"), ("Q99", 1, "Q9"), ("Z", 0, None)]
    assert closest_products(unseen.limit(0), purchases).collect() == []
    assert {row.candidates for row in closest_products(unseen, purchases.limit(0)).collect()} == {0}
