"""Allow and block lists for web addresses, matched by a sorted sweep over reversed host names.

A host written backwards by label (``org.example.blog.``) starts with the
reversed name of every domain above it, so the hosts a rule covers form one
interval in sorted order, and these intervals only nest.  Sorted rules and
sorted hosts are merged in one pass that keeps the stack of rules whose
interval is still open; the longest open rule whose path fits decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class UrlRule(NamedTuple):
    """One rule: hosts at or below ``host`` whose path starts with ``path`` get ``verdict`` (allow or block)."""

    host: str
    path: str
    verdict: str


#: Rules sent to the tasks at once; longer lists are merged slice by slice over the same rows.
RULES_PER_SLICE = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty for null or an address without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    raw_host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(raw_host) + 1, F.length(rest) + 1), r"^[^?#]*", 0)
    return F.translate(raw_host, _UPPER, _LOWER), path


def reversed_host(host: str) -> str:
    """``blog.example.org`` as ``org.example.blog.``; a domain's key starts the key of every host below it."""
    return ".".join(reversed(host.split("."))) + "."


class _HostRules:
    """The rules of one host: a lookup by path, tried from the longest path down."""

    def __init__(self, key: str):
        self.key = key
        self.by_path: dict[str, tuple[str, str]] = {}
        self.lengths: list[int] = []

    def fit(self, path: str) -> tuple[int, str, str] | None:
        for length in self.lengths:
            if length <= len(path) and (found := self.by_path.get(path[:length])):
                return len(self.key) - 1 + length, *found
        return None


def _sorted_hosts(rules: Iterable[UrlRule]) -> list[_HostRules]:
    hosts: dict[str, _HostRules] = {}
    for rule in rules:
        key = reversed_host(rule.host.translate(str.maketrans(_UPPER, _LOWER)))
        at = hosts.setdefault(key, _HostRules(key))
        if at.by_path.get(rule.path, ("", ""))[1] != "block":  # of contradicting rules, block holds
            at.by_path[rule.path] = (f"{rule.host}{rule.path}", rule.verdict)
    for at in hosts.values():
        at.lengths = sorted({len(path) for path in at.by_path}, reverse=True)
    return [hosts[key] for key in sorted(hosts)]


def sweep(hosts: Sequence[str], paths: Sequence[str], rules: list[_HostRules]) -> list[tuple[int, str, str] | None]:
    """The longest fitting rule of each (host, path), as (length, rule, verdict), by one merge of two sorted lists."""
    keys = [reversed_host(host) for host in hosts]
    found: list[tuple[int, str, str] | None] = [None] * len(keys)
    open_rules: list[_HostRules] = []
    following = 0
    for row in sorted(range(len(keys)), key=keys.__getitem__):
        key = keys[row]
        while following < len(rules) and rules[following].key <= key:
            while open_rules and not rules[following].key.startswith(open_rules[-1].key):
                open_rules.pop()
            open_rules.append(rules[following])
            following += 1
        while open_rules and not key.startswith(open_rules[-1].key):
            open_rules.pop()
        fits = [fit for at in reversed(open_rules) if (fit := at.fit(paths[row]))]
        found[row] = max(fits, key=lambda fit: fit[0], default=None)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every row's ``url``, with its ``page_id``.

    A rule fits its host and all subdomains when the path starts with the
    rule's path.  The longest fitting rule wins (of equally long ones, that of
    the deeper host); without one the verdict is ``default`` and ``rule`` is
    null.  A null or malformed address has an empty host and path and fits no
    rule.  Repeated rows are each judged; other columns are not read.

    Rules travel with the tasks and each batch of rows is sorted where it is,
    so nothing is shuffled and a frequent host costs nothing extra.
    """
    host, path = url_host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), F.lit(0).alias("fit"), F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    for first in range(0, len(rules), RULES_PER_SLICE):
        judged = judged.mapInArrow(_sweep_batches(rules[first : first + RULES_PER_SLICE]), judged.schema)
    return judged.drop("fit")


def _sweep_batches(rules: Sequence[UrlRule]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts = _sorted_hosts(rules)
        for batch in batches:
            page_id, host, path, *best = batch.columns
            before = zip(*(column.to_pylist() for column in best), strict=True)
            found = sweep(host.to_pylist(), path.to_pylist(), hosts)
            kept = [new if new and new[0] > old[0] else old for new, old in zip(found, before, strict=True)]
            fit, rule, verdict = zip(*kept, strict=True) if kept else ((), (), ())
            yield pa.RecordBatch.from_arrays([page_id, host, path, pa.array(fit, pa.int32()), pa.array(rule, pa.string()), pa.array(verdict, pa.string())], batch.schema.names)

    return run
