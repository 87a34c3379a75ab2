"""Texts that differ by one typing error, found through an index instead of comparing all pairs.

Two different texts are one inserted, deleted or replaced character apart if
and only if they share a key: the text without the character at one place
(replaced), or one text as a whole beside the other without one character.
Each text has a few keys per character, and few texts share one, so an equality
join finds all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places of whole texts in the index, beside those of characters from 1 on.
SHORTER, LONGER = -1, -2


def _keys(text: Column, whole: int, shortened: int) -> Column:
    """Hashes of (place, rest) for a text as a whole and without each of its characters."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    cut = F.transform(places, lambda place: F.struct(place.alias("place"), F.concat(F.substring(text, 1, place - 1), F.substring(text, place + 1, F.length(text))).alias("rest")))
    replaced = F.transform(cut, lambda part: F.xxhash64(part["place"], part["rest"]))
    deleted = F.transform(cut, lambda part: F.xxhash64(F.lit(shortened), part["rest"]))
    return F.array_distinct(F.concat(F.array(F.xxhash64(F.lit(whole), text)), replaced, deleted))


def one_error_apart(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """All pairs (``left``, ``right``) of texts in ``column`` that one inserted, deleted or replaced character turns into each other.

    Characters are code points; case and white space count, and swapped
    characters are two errors.  Each side's texts should be distinct; null has
    no partner.
    """
    each_left = left.filter(F.col(column).isNotNull()).select(F.col(column).alias("left"), F.explode(_keys(F.col(column), SHORTER, LONGER)).alias("key"))
    each_right = right.filter(F.col(column).isNotNull()).select(F.col(column).alias("right"), F.explode(_keys(F.col(column), LONGER, SHORTER)).alias("key"))
    # Hashes may collide, so the texts themselves decide; a pair may share several keys.
    return each_left.join(each_right, "key").filter(F.levenshtein("left", "right", 1) == 1).select("left", "right").distinct()
