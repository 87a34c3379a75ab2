r"""Checks and conversions of raw text values, as the landing loads apply them.

A value parses as:

* ``int``: an optionally signed digit string within 32 bits (leading zeros allowed);
* ``bigint``: the same within 64 bits;
* ``double``: a decimal number, optionally with an exponent (no trailing sign such as ``2.5-``);
* ``date``: an existing calendar date written ``yyyyMMdd``;
* ``string``: anything.

Empty text is a missing value, never a parse failure.  Patterns end in ``\z``
(end of input): Java's ``$`` would also accept a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{8}\z"


def parse_value(text: Column, type_name: str) -> Column:
    """``text`` converted to ``type_name``; null when empty, null or unparsable."""
    if type_name == "string":
        return F.when(text != "", text)
    if type_name in ("int", "bigint"):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))
    if type_name == "double":
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    if type_name == "date":
        return F.when(text.rlike(DATE_PATTERN), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))
    raise ValueError(f"unknown type {type_name!r}")


def parse_fails(text: Column, type_name: str) -> Column:
    """True when ``text`` is non-empty and does not parse as ``type_name``."""
    if type_name == "string":
        return F.lit(False)
    return F.coalesce((text != "") & parse_value(text, type_name).isNull(), F.lit(False))
