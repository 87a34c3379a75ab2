"""Landing batch names: ``yyyyMMdd-HHmmss-<IL|DL>-<TABLE>-<description>``.

The description may itself hold hyphens.  Trailing hyphens are dropped first;
then the name splits on ``-`` keeping empty tokens.  Fewer than five tokens
make the name invalid.  With five or six tokens the description is token 5;
with more it runs from token 5 to the last but one, the last being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TOKENS = 5


def batch_name_tokens(name: Column) -> Column:
    """Tokens of a batch name, after removing trailing hyphens."""
    return F.split(F.regexp_replace(name, r"-+\z", ""), "-", -1)


def parse_batch_name(name: Column) -> Column:
    """A struct of ``valid, token_count, batch_date, batch_time, load_type, table_name, description``."""
    tokens = batch_name_tokens(name)
    n = F.size(tokens)
    valid = n >= MIN_TOKENS

    def token(i: int) -> Column:
        return F.when(valid, F.try_element_at(tokens, F.lit(i)))

    description = F.when(valid & (n <= 6), F.try_element_at(tokens, F.lit(5))).when(
        valid, F.array_join(F.slice(tokens, F.lit(5), n - 5), "-")
    )
    return F.struct(
        valid.alias("valid"),
        n.cast("int").alias("token_count"),
        token(1).alias("batch_date"),
        token(2).alias("batch_time"),
        token(3).alias("load_type"),
        token(4).alias("table_name"),
        description.alias("description"),
    )
