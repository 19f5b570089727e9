"""Column expressions for parsing ids, normalizing sex values and validating strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, length, octet_length, rtrim, upper, when

# ASCII digits with an optional minus sign. Spark's cast alone would also accept padding and a plus sign.
ID_PATTERN = r"\A-?[0-9]+\z"
# Any character outside the ``Char`` production of XML 1.0.
XML_FORBIDDEN_PATTERN = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def to_id(text: Column) -> Column:
    """Parse a string as a 64-bit integer, returning null if it is invalid."""
    return when(text.rlike(ID_PATTERN), text.try_cast("bigint"))


def exceeds_length(text: Column, width: int) -> Column:
    """Check whether the text exceeds ``width`` characters, short-circuiting on byte length."""
    return (octet_length(text) > width) & (length(text) > width)


def normalize_sex(sex: Column | str) -> Column:
    """Normalize a sex value for comparison by uppercasing it and trimming trailing spaces."""
    return upper(rtrim(sex))


def is_xml_safe(*cols: Column | str) -> Column:
    """Check whether all columns contain only valid XML 1.0 characters. Never returns null."""
    return ~concat_ws("", *cols).rlike(XML_FORBIDDEN_PATTERN)
