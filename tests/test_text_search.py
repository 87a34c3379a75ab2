"""Ranked text search: scores by hand, odd queries, ties and repeated texts."""

from __future__ import annotations

import math
import uuid

import pytest

from sluice.plans.text_search import index_texts, search_texts
from sluice.session import job_folder


@pytest.fixture
def root(spark):
    return job_folder(spark, "text_search", uuid.uuid4().hex)


def test_scores_records_and_ties(spark, root):
    texts = ["red valve", "red valve", "blue valve", "RED red pump case", "", "  ", None]
    index_texts(spark.createDataFrame([(t, 1) for t in texts], "note string, score int"), "note", root)
    found = search_texts(spark, root, ["Valve", "valve  VALVE", "pump red", "unknown", "", "Valve"]).collect()
    mean_length, rarity = 8 / 5, math.log(1 + (5 - 2 + 0.5) / (2 + 0.5))
    score = round(rarity * 2.2 / (1 + 0.3 + 0.9 * 2 / mean_length), 6)
    by_query = {q: [(r.rank, r.text, r.records) for r in sorted(found, key=lambda r: r.rank) if r.query == q] for q in {r.query for r in found}}
    assert by_query["Valve"] == by_query["valve  VALVE"] == [(1, "blue valve", 1), (2, "red valve", 2)]
    assert {r.score for r in found if r.query == "Valve"} == {score}
    assert by_query["pump red"] == [(1, "RED red pump case", 1), (2, "red valve", 2)]
    assert set(by_query) == {"Valve", "valve  VALVE", "pump red"}


def test_equal_scores_beyond_the_last_rank_are_ordered_by_text(spark, root):
    index_texts(spark.range(500).selectExpr("concat('part ', lpad(999 - id, 3, '0')) as note"), "note", root)
    found = search_texts(spark, root, ["part"], best=3).orderBy("rank").collect()
    assert [r.text for r in found] == ["part 500", "part 501", "part 502"]


def test_no_texts(spark, root):
    index_texts(spark.createDataFrame([(None,)], "note string"), "note", root)
    assert search_texts(spark, root, ["part"]).collect() == []
