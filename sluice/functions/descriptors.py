"""Field descriptors: JSON arrays of ``{"N": name, "L": label, "T": type code}``.

Two profiles turn a type code into a column type.  The ``text`` profile keeps
everything that is not a plain number as text, so digit strings keep their
leading zeros.  The ``typed`` profile makes real integers and dates.  Codes are
case-sensitive; unknown codes and null give text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DESCRIPTOR_SCHEMA = "array<struct<N:string,L:string,T:string>>"

# Type code -> column type under the text profile (others: string).
TEXT_PROFILE = {"I": "int", "P": "double", "F": "double"}
# Type code -> column type under the typed profile (others: string).
TYPED_PROFILE = {"N": "int", "I": "int", "P": "double", "D": "date"}

PROFILES = {"text": TEXT_PROFILE, "typed": TYPED_PROFILE}

DATE_FORMAT = "yyyyMMdd"


def descriptor_fields(descriptor: Column) -> Column:
    """The descriptor's records as an array of structs; null when the text is not a JSON array.

    Spark's JSON reader stops after the first complete value, so a stray
    suffix such as ``}]`` after the array is ignored.
    """
    return F.when(descriptor.rlike(r"^\s*\["), F.from_json(descriptor, DESCRIPTOR_SCHEMA))


def profile_type(type_code: Column, profile: str) -> Column:
    """Column type name of a type code under ``profile`` ('text' or 'typed')."""
    mapping = PROFILES[profile]
    expr = F.lit("string")
    for code, spark_type in mapping.items():
        expr = F.when(type_code == F.lit(code), F.lit(spark_type)).otherwise(expr)
    return expr


def descriptor_struct(fields: list[tuple[str, str | None]], profile: str) -> "StructType":
    """A nullable StructType from a descriptor's (name, type code) pairs under ``profile``.

    Used to read landing files with a declared schema bound by position; the
    field list is a table's descriptor, a few dozen entries at most.
    """
    from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

    types = {"int": IntegerType(), "double": DoubleType(), "date": DateType(), "string": StringType()}
    mapping = PROFILES[profile]
    return StructType([StructField(name, types[mapping.get(code, "string")], True) for name, code in fields])
