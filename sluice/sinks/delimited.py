"""Delimited text writers.  Outer blanks, quotes, separators and line breaks inside values survive a round trip;
null is an empty field and the empty string a quoted ``""``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite ``path`` with header-first delimited text files, one per partition, with no index column."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def holds_line_breaks(df: DataFrame) -> bool:
    """Whether any text value holds a line break, so that its delimited files cannot be split when read."""
    texts = [F.col(f"`{f.name}`").rlike("[\\r\\n]") for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return bool(texts) and not df.filter(F.coalesce(F.array_contains(F.array(*texts), True), F.lit(False))).isEmpty()
