"""Corpus jobs over small made-up documents and pages: tokenising, packing, fingerprints, shared lines and extraction."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm import byte_pairs, html_text, line_dedup, packing, simhash, url_rules
from sluice.llm.queries import URL_RULES, tokenizer_file

# Made up for these tests: invented words, unusual white space, signs and scripts.
ODD_TEXTS = [
    None, "", " ", "\n", "one", "one two", "Two  spaces and\ttabs \n\n done ", "don't we've IT'S 's", "x" * 5000, "ab " * 3000,
    "é ́ ñ 𝒳😀😀 漢字 Ω İI ı ΑΣ.", "\x1c\x1d a\x1fb \x85 q\xa0z", "12 ٣٤ ²³ 1,000.50", "<|endoftext|> is text", "!!??.. 'a,' (b)", "one", "one",
]
SCHEMA = "doc_id long, text string, source string, score string, fingerprint int"


@pytest.fixture(scope="module")
def documents(spark):
    signs = random.Random(3)
    words = ["ba", "co", "di", "fu", "Ge", "é", "no,", "ra.", "1"]
    texts = ODD_TEXTS + [" ".join(signs.choices(words, k=signs.randint(1, 900))) for _ in range(60)]
    return spark.createDataFrame([(k, text, f"s{k % 4}", "x", k) for k, text in enumerate(texts)], SCHEMA).repartition(3)


def texts_of(frame):
    return {row.doc_id: row.text or "" for row in frame.select("doc_id", "text").collect()}


def test_byte_pairs_equal_the_library_and_decode_to_the_text(spark, documents):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = texts_of(documents)
    rows = byte_pairs.encode_documents(documents, byte_pairs.read_ranks(path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(row.ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(row.ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


@pytest.mark.parametrize("capacity", [64, 4096])
def test_packing_places_every_token_once(spark, documents, capacity):
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    library = Tokenizer.from_str(tokenizer_json)
    library.encode_special_tokens = True
    rows = packing.pack_documents(documents, tokenizer_json, capacity, keep_ids=True).collect()
    pieces, sequences = {}, {}
    for row in rows:
        assert row.length == len(row.ids) and row.start == row.piece * capacity
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        pieces.setdefault(row.doc_id, []).append((row.piece, row.ids))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc_id, text in texts_of(documents).items():
        ids = [number for _, part in sorted(pieces.pop(doc_id)) for number in part]
        assert ids == [*library.encode(text, add_special_tokens=False).ids, packing.END_ID]
    assert not pieces
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    total = sum(row.length for row in rows)
    assert len(sequences) <= -(-total // capacity) + 1


def test_fullest_combination_is_the_best_subset_sum():
    counts = np.zeros(31, np.int64)
    counts[[4, 7, 11, 20]] = [2, 1, 3, 1]
    chosen = packing.fullest_combination(counts, 30)
    assert chosen[0] == 20 and sum(chosen) == 28
    assert all(chosen.count(length) <= counts[length] for length in chosen)


def test_empty_tables_give_no_rows(spark, documents):
    empty = documents.limit(0)
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        assert packing.pack_documents(empty, file.read()).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert line_dedup.remove_boilerplate(empty).count() == 0


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def test_near_duplicates_follow_links_of_two_bits(spark, documents):
    texts = texts_of(documents)
    rows = {row.doc_id: row for row in simhash.near_duplicates(documents).collect()}
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    component = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        component = {a: min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
    assert {k: (row.fingerprint, row.component_id) for k, row in rows.items()} == {k: (f"{prints[k]:016x}", component[k]) for k in prints}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    copy, other, third, fourth = ("the same few words again", "quite another text than that", "only rows without an id", "one more text of its own")
    rows = [(None, copy, "a"), (3, copy, "b"), (2, copy, "c"), (2, copy, "c"), (2, other, "d"), (2, other, "e"), (None, third, "f"), (None, third, "f"), (None, fourth, None), (7, None, "g")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = sorted((tuple(row) for row in simhash.keep_first(documents).collect()), key=str)
    assert [row[:2] for row in kept] == sorted([(2, copy), (2, other), (None, third), (None, fourth), (7, None)], key=str)
    groups = {(row.doc_id, row.component_id) for row in simhash.near_duplicates(documents).collect()}
    assert groups == {(None, 2), (3, 2), (2, 2), (None, None), (7, 7)}


def test_a_text_held_only_by_a_row_without_id_links_like_any_other(spark, monkeypatch):
    monkeypatch.setattr(simhash, "simhash", lambda text, words: int(text))
    documents = spark.createDataFrame([(None, "1"), (5, "0"), (4, "7"), (9, str(255 << 20))], "doc_id long, text string")
    assert {tuple(row) for row in simhash.keep_first(documents).collect()} == {(4, "7"), (9, str(255 << 20))}
    assert {(row.doc_id, row.component_id) for row in simhash.near_duplicates(documents).collect()} == {(None, 4), (5, 4), (4, 4), (9, 9)}


def test_tree_search_over_many_slices_finds_the_plain_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 16)
    signs = np.random.default_rng(5)
    base = signs.integers(0, 2**63, 3)
    prints = sorted({int(base[k % 3]) ^ (1 << int(a)) ^ (1 << int(b)) for k, (a, b) in enumerate(signs.integers(0, 12, (300, 2)))} | {7, 7 << 40})
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    found = {row.node: row.component for row in simhash.connected_components(simhash._shard_links(nodes, 2)).collect()}
    component = dict(enumerate(range(len(prints))))
    for _ in range(12):
        component = {a: min(component[b] for b in component if (prints[a] ^ prints[b]).bit_count() <= 2) for a in component}
    assert {k: found.get(k, k) for k in component} == component


def test_lines_on_many_sites_stay_once(spark):
    shared, rare = "this line is everywhere", "this line is on three sites"
    rows = [(k, f"own text of number {k}\n {shared} \nok" + f"\n{rare}" * (k < 3), f"s{k}", 0) for k in range(12)]
    rows += [(20, None, "s1", 0), (21, "", None, 0), (22, shared, None, 0), (22, shared, None, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    cleaned = line_dedup.remove_boilerplate(documents, min_sites=10).orderBy("doc_id").collect()
    assert [row.text for row in cleaned] == [rows[0][1], *(row[1].replace(f"\n {shared} \nok", "") for row in rows[1:12]), None, "", "", ""]
    assert all(row.n_chars == (None if row.text is None else len(row.text)) for row in cleaned if row.doc_id not in (0,))


def test_shared_lines_of_any_length_and_script_are_removed(spark):
    shared = ["Menu", "版权所有保留一切权利", "สงวนลิขสิทธิ์"]
    blank = ["", " ", "\u00a0"]
    rows = [(k, "\n".join([f"{k}", *blank, *shared]), f"s{k}") for k in range(12)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = line_dedup.remove_boilerplate(documents, min_sites=10).orderBy("doc_id").collect()
    assert [row.text for row in cleaned] == [rows[0][1], *("\n".join([f"{k}", *blank]) for k in range(1, 12))]


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
        "<div class='ad'>Buy this thing now for less</div><article><h1>A&amp;B</h1><p>First  line\nof text &eacute;.<p>Short.<br>"
        "<form>Your name</form></article><div id=comments><p>I disagree with all of this text</p></div><footer>&copy; x</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (3, "u", "")], "page_id long, url string, html string")
    rows = [tuple(row) for row in html_text.extract_pages(pages).orderBy("page_id").collect()]
    text = "A&B\nFirst line of text é.\nShort."
    assert rows == [(1, "u", text, len(text)), (2, None, "", 0), (3, "u", "", 0), (3, "u", "", 0)]


ARTICLE = "<h1>What this whole article is mainly about</h1><p>" + "The article's own words. " * 12 + "</p>"
COMMENTS = "<div id='comments'><article><p>" + "A reader's reply to it. " * 9 + "</p></article></div>"
MENU = "<nav><a href=/>Home</a></nav>"


@pytest.mark.parametrize(
    "page",
    [
        f"<body class='single has-sidebar comments-open'>{MENU}<article class='post tag-social'>{ARTICLE}</article>{COMMENTS}</body>",
        f"<body><a href=#a>Skip</a><form id=page>{MENU}<article>{ARTICLE}</article>{COMMENTS}<footer>Imprint</footer></form></body>",
        f"<body><div class='has-sidebar'><main class='with-banner'>{ARTICLE}</main>{COMMENTS}</div><footer>{'Imprint ' * 90}</footer></body>",
    ],
)
def test_names_and_forms_around_the_whole_page_do_not_hide_its_article(page):
    assert html_text.main_text(page, html_text.block_tree()) == "What this whole article is mainly about\n" + " ".join(["The article's own words."] * 12)


def test_a_form_around_a_page_without_an_article_element_changes_nothing():
    page = f"{MENU}<div>{ARTICLE}</div>{COMMENTS}"
    bare, wrapped = (html_text.main_text(text, html_text.block_tree()) for text in (page, f"<form id=page>{page}</form>"))
    assert bare == wrapped and "own words" in bare and "reply" not in bare


def test_text_after_a_self_closed_drawing_or_formula_is_kept():
    page = "<article><p>One <svg class='icon' /> two <math/> three <svg><text>hidden</text></svg> four</p><p>Five</p></article>"
    assert html_text.main_text(page, html_text.block_tree()) == "One two three four\nFive"


def test_the_longest_rule_decides(spark):
    urls = {
        "http://Blog.Example.ORG/es/1?x": ("blog.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/2#a": ("example.org", "/en/2", "org/", "allow"),
        "https://example.org/en/15": ("example.org", "/en/15", "example.org/en/1", "block"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://a.com?/de/": ("a.com", "", None, "allow"),
        "x://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, url, "r") for k, url in enumerate(urls)], "page_id long, url string, rule string")
    rows = url_rules.judge_urls(pages, URL_RULES).orderBy("page_id").collect()
    assert [tuple(row)[1:] for row in rows] == list(urls.values())


def test_nested_rules_agree_with_trying_every_rule():
    signs = random.Random(1)
    host = lambda: ".".join(signs.choices("abc", k=signs.randint(1, 4)))
    path = lambda: "/" + "".join(signs.choices("xy/", k=signs.randint(0, 4)))
    rules = [url_rules.UrlRule(*pair, "allow") for pair in {(host(), path()) for _ in range(80)}]
    hosts, paths = zip(*((host(), path()) for _ in range(400)), strict=True)
    found = url_rules.sweep(hosts, paths, url_rules._sorted_hosts(rules))
    for own_host, own_path, fit in zip(hosts, paths, found, strict=True):
        fits = [len(r.host + r.path) for r in rules if f".{own_host}".endswith(f".{r.host}") and own_path.startswith(r.path)]
        assert (fit[0] if fit else None) == max(fits, default=None)


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_file("a", "/x") == "/x/a"
    assert tokenizer_file("a") == os.path.join(os.environ["TOKENIZER_DIR"], "a")


def test_components_of_a_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(40)]
    star = [(100, 100 + k) for k in range(1, 50)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (1, 0)], "a long, b long")
    rows = simhash.connected_components(links).groupBy("component").agg(F.count("*").alias("n")).collect()
    assert {(row.component, row.n) for row in rows} == {(0, 41), (100, 50)}


PARAGRAPH = "Made up for this test, " + "plain words " * 30 + "end."


@pytest.mark.parametrize(("page", "text"), [
    (f'<article><h1>Title</h1><div class="entry-content share-enabled"><p>{PARAGRAPH}</p></div></article>', f"Title\n{PARAGRAPH}"),
    (f'<article><h1>Title</h1><div class="post-body no-sidebar"><p>{PARAGRAPH}</p></div></article>', f"Title\n{PARAGRAPH}"),
    (f"<article><p title=it's>{PARAGRAPH}</p><p>It's here.</p></article>", f"{PARAGRAPH}\nIt's here."),
    ("<article><p title=it's>Some text.</p></article>", "Some text."),
    (f'<article><p>{PARAGRAPH}</p></article><div class="discussion"><p>{PARAGRAPH}</p></div>', PARAGRAPH),
    ('<p data-class="ad" title="a > b">a < b and c > d</p>', "a < b and c > d"),
])
def test_articles_are_kept_whole(page, text):
    assert html_text.main_text(page, html_text.block_tree()) == text


def test_links_listed_in_an_article_are_told_by_their_density():
    links = "".join(f'<li><a href="/{number}">More to read {number}</a></li>' for number in range(9))
    text = html_text.main_text(f"<article><p>{PARAGRAPH}</p><ul>{links}</ul></article>", html_text.block_tree())
    assert PARAGRAPH in text and "read 5" not in text


@pytest.mark.parametrize("part", ['<b "', '<b a="', "<b a='x\" ", "<!", "<a b=c ", "<!--", "</b", "<", "<p>"])
def test_broken_tags_take_time_in_proportion(part):
    started = time.perf_counter()
    html_text.main_text(part * (1_000_000 // len(part)), html_text.block_tree())
    assert time.perf_counter() - started < 20  # seconds; quadratic reading takes hours


def test_word_ids_equal_the_library_in_many_scripts():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    encoder, library = packing.WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    signs, scripts = random.Random(6), [(0x20, 0x7F), (0xC0, 0x24F), (0x590, 0x5F4), (0x900, 0xDFF), (0xFB00, 0xFB4F), (0x300, 0x36F), (0x1100, 0x11FF)]
    texts = ["\u0915\u095e,", *("".join(chr(signs.randint(*signs.choice(scripts))) if signs.random() < 0.8 else signs.choice(" ,.!") for _ in range(20)) for _ in range(2000))]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [tokens.ids for tokens in library.encode_batch(texts, add_special_tokens=False)]


def test_fullest_combination_equals_trying_all():
    choice = random.Random(9)
    for _ in range(200):
        capacity = choice.randint(5, 40)
        lengths = [choice.randint(1, capacity) for _ in range(choice.randint(1, 7))]
        longest, *others = sorted(lengths, reverse=True)
        best = max(total for size in range(len(lengths)) for part in combinations(others, size) if (total := longest + sum(part)) <= capacity)
        chosen = packing.fullest_combination(np.bincount(lengths, minlength=capacity + 1), capacity)
        assert sum(chosen) == best and longest in chosen
        assert not Counter(chosen) - Counter(lengths)
