"""Text helpers that follow Python's notion of white space, on JVM expressions.

Java's ``trim`` removes only ASCII control characters and spaces, so white
space is spelled out as a character class: the characters for which Python's
``str.isspace`` is true (ASCII white space, the separators U+001C to U+001F,
NEL, no-break space, the Unicode space separators and line/paragraph
separators, and the ideographic space).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
BLANK_PATTERN = rf"^{WHITE_SPACE_CLASS}*$"


def is_blank(c: Column) -> Column:
    """True for the empty string and strings made only of white space."""
    return c.rlike(BLANK_PATTERN)


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space, as Python's ``str.strip()`` does."""
    return F.regexp_replace(c, rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def last_identifier(ids: Column, type_name: str) -> Column:
    """Value of the last entry of a typed identifier list with exactly this type."""
    return F.try_element_at(F.filter(ids, lambda e: e["@type"] == F.lit(type_name)), F.lit(-1))["value"]
