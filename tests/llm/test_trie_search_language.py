"""Prefix tries, ranked search and language identification against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sluice.llm import language_id, lexical_search, prefix_trie
from sluice.llm.queries import identify_document_languages
from sluice.llm.radix_tree import RadixTree
from tests.conftest import tables_dir

CHATS = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def made_up_chats() -> list[tuple]:
    """Invented chats: shared openings, exact copies, none and null turns, and one long chat that grows turn by turn."""
    choice = random.Random(5)
    said = [("user", "hi"), ("assistant", "hi"), ("user", "why?"), ("user", "é"), ("", ""), (None, None), ("userh", "i")]
    chats = [(number, [choice.choice(said) for _ in range(choice.randint(0, 5))], 1) for number in range(200)]
    chats += [(number, [said[0], said[1]], 1) for number in range(300, 400)]
    chats += [(500 + length, [("user", "on"), ("user", "and on")] * length, 1) for length in range(40)]
    return [*chats, (600, None, 1), (None, [said[0]], 1)]


def plain_trie(chats: list[tuple]) -> set[tuple]:
    members, children = defaultdict(list), Counter()
    for number, turns, _ in chats:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1) if number is not None else ():
            members[path[:depth]].append((number, len(path)))
    children.update(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, held in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(held) - 1) * len(path[-1][1]) if path else 0
    rows = set()
    for path, held in members.items():
        ends = ",".join(str(number) for number, depth in sorted(held) if depth == len(path))
        parent = min(members[path[:-1]])[0] if path else None
        rows.add((min(held)[0], len(path), parent, len(held), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("tree_turns", [60, 200_000])
def test_trie_equals_a_plain_one(spark, monkeypatch, tree_turns):
    monkeypatch.setattr(prefix_trie, "TREE_TURNS", tree_turns)
    chats = made_up_chats()
    rows = prefix_trie.prefix_trie(spark.createDataFrame(chats, CHATS).repartition(3)).collect()
    assert len(rows) == len(set(rows))
    assert set(map(tuple, rows)) == plain_trie(chats)


def test_trie_of_nothing_and_of_one_silent_chat(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], CHATS)).collect() == []
    (root,) = prefix_trie.prefix_trie(spark.createDataFrame([(7, [], 1)], CHATS)).collect()
    assert tuple(root) == (7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())


def test_turns_are_gathered_in_order(spark):
    turns = [(1, 2, "b", "z"), (1, None, "a", "first"), (1, 2, "b", None), (1, 0, None, "x"), (None, 0, "a", "lost")]
    (chat,) = prefix_trie.gather_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert list(map(tuple, chat.turns)) == [("a", "first"), ("", "x"), ("b", ""), ("b", "z")]


def test_radix_tree_holds_every_key_in_every_layout():
    keys = {bytes([first, second]) * 3 for first in range(0, 256, 5) for second in range(first + 1)} | {b"", b"\x05"}
    tree = RadixTree()
    for key in keys:
        tree.insert(key, key)
    walked = list(tree.walk())
    assert {node.value for node, _, _ in walked if node.value is not None} == keys
    assert all(len(node.value) == length for node, _, length in walked if node.value is not None)


WORDS = [f"w{number}" for number in range(60)] + ["É", "漢字", "a1"]
TEXTS = "doc_id long, text string, score string, rank int"


def made_up_texts() -> list[tuple]:
    """Invented texts with frequent and rare words, copies, repeated and null ids, signs alone and one long text."""
    choice = random.Random(8)
    weights = [1 / (place + 1) for place in range(len(WORDS))]
    rows = [(number, " ".join(choice.choices(WORDS, weights, k=choice.randint(1, 60))), "x", 1) for number in range(500)]
    rows += [(1000 + number, rows[3][1], "x", 1) for number in range(40)]
    return [*rows, (7, "W5, w5!", "x", 1), (None, "w7 w7 w9", "x", 1), (2000, None, "x", 1), (2001, "...", "x", 1), (2002, "w1 W40-" * 30_000, "x", 1)]


def plain_search(documents: list[tuple], queries: dict[int, str], k: int) -> dict[int, list[tuple]]:
    def terms(text):
        lowered = "".join(sign.lower() if "A" <= sign <= "Z" else sign for sign in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counted = [(number, Counter(terms(text))) for number, text, *_ in documents if terms(text)]
    total = sum(count.total() for _, count in counted)
    holders, best = Counter(term for _, count in counted for term in count), {}
    for item, text in queries.items():
        scores = []
        for number, count in counted:
            damping = 25 + 75 * count.total() * len(counted) // total
            weights = {term: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holders[term] + 1))) for term in count}
            score = sum(weights[term] * (10**9 * count[term] // (1000 * count[term] + 8 * damping)) for term in terms(text) if term in count)
            scores.append((-score, number is None, number or 0))
        best[item] = [(None if missing else number, -score) for score, missing, number in sorted(scores)[:k] if score]
    return best


@pytest.mark.parametrize(("postings", "broadcast"), [(300, 32_000_000), (700_000, 0)])
def test_search_equals_scoring_every_document(spark, monkeypatch, postings, broadcast):
    for name, value in {"SHARD_POSTINGS": postings, "BROADCAST_BYTES": broadcast, "BLOCK": 8, "GROUP_QUERIES": 5, "QUERY_TASKS": 8}.items():
        monkeypatch.setattr(lexical_search, name, value)
    documents = made_up_texts()
    queries = {number: " ".join(WORDS[number % 60 :: 7]) for number in range(20)} | {50: "w5 w5 w5 É", 51: "unheard", 52: None, 53: documents[3][1]}
    asked = spark.createDataFrame([*queries.items(), (50, queries[50])], "item_id long, text string")
    found = defaultdict(list)
    for row in lexical_search.search_documents(spark.createDataFrame(documents, TEXTS).repartition(3), asked, 6).orderBy("item_id", "rank").collect():
        found[row.item_id].append((row.doc_id, row.score))
        assert row.rank == len(found[row.item_id])
    assert dict(found) == {item: best for item, best in plain_search(documents, queries, 6).items() if best}


def test_search_in_nothing(spark):
    nothing, something = spark.createDataFrame([], TEXTS), spark.createDataFrame([(1, "a", "x", 1)], TEXTS)
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search_documents(nothing, asked).collect() == []
    assert lexical_search.search_documents(something, asked.limit(0)).collect() == []


def test_blocks_without_hope_stay_compressed(monkeypatch):
    rows = [(number, Counter({b"common": 1, b"rare": 3} if number == 900 else {b"common": 1, b"%d" % number: 9})) for number in range(2000)]
    corpus = lexical_search.Corpus(len(rows), sum(count.total() for _, count in rows))
    shard = lexical_search.Shard(*zip(*rows, strict=True), corpus)
    opened, unpack = [], lexical_search.Shard.postings
    monkeypatch.setattr(lexical_search.Shard, "postings", lambda self, blocks: opened.append(len(blocks)) or unpack(self, blocks))
    ((_, best),) = shard.search({b"common": 1, b"rare": 5000}, 1)
    assert best == 900 and sum(opened) == 2  # of 17 blocks


def test_packed_numbers_return():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2**31, 5])
    assert lexical_search.unpack_numbers(lexical_search.pack_numbers(numbers)[0]).tolist() == numbers.tolist()


def test_languages_of_held_out_documents(spark):
    folder = tables_dir("sf0.1")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = identify_document_languages(spark, folder).filter("held_out").join(documents, "doc_id").collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.98
    assert np.mean([row.lang == row.lang_pred for row in rows if row.accepted]) >= 0.98


def test_languages_of_odd_texts(spark):
    # Two made-up languages, beside texts without letters.
    texts = [(number, "zuk zak zok " * 5 if number % 2 else "lima mila lami " * 5, "zz" if number % 2 else "ll", 0.5) for number in range(400)]
    odd = [(1000, None, "zz", 0.5), (1001, "", "ll", 0.5), (1002, "12 !?", "zz", 0.5), (1003, "zak", None, 0.5), (None, "lami mila", "ll", 0.5), (1004, "zok " * 400_000, None, 0.5)]
    documents = spark.createDataFrame([*texts, *odd, texts[1]], "doc_id long, text string, lang string, score double").repartition(3)
    rows = identify = {row.doc_id: row for row in language_id.identify_languages(documents).collect()}
    assert [(rows[number].lang_pred, rows[number].score) for number in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert [identify[number].lang_pred for number in (1003, None, 1004, 0, 1)] == ["zz", "ll", "zz", "ll", "zz"]
    assert all(0 <= row.score <= 1 for row in rows.values())
    unlabelled = documents.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert {row.lang_pred for row in language_id.identify_languages(unlabelled).collect()} == {"und"}
    assert language_id.identify_languages(documents.limit(0)).collect() == []
