"""Column expressions for delimited text: Java-style trimming and strict number parsing.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
Patterns are anchored with ``\\A`` and ``\\z``: Spark's ``rlike`` searches, and ``$``
would also match before a final line break.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters up to U+0020 (what Java's String.trim removes).
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
LONG_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A[-+]?[0-9]+(?:\.[0-9]+)?\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, CR, LF, ...)."""
    return F.regexp_replace(col_of(c), _EDGE_CONTROL, "")


def is_blank(c: Column | str) -> Column:
    """Null, or empty after Java-style trimming."""
    c = col_of(c)
    return c.isNull() | (java_trim(c) == "")


def strip_trailing(c: Column | str, delimiter: str) -> Column:
    """Drop every trailing occurrence of ``delimiter`` (as Java's split drops trailing empty fields)."""
    return F.regexp_replace(col_of(c), "(?:" + re.escape(delimiter) + r")+\z", "")


def split_fields(c: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty fields (trailing ones included)."""
    return F.split(col_of(c), re.escape(delimiter), -1)


def field(parts: Column, position: int) -> Column:
    """1-based field of a split array, null when absent."""
    return F.get(parts, position - 1)


def parse_long(c: Column | str) -> Column:
    """Strict 64-bit integer: optional minus then digits, nothing else; null otherwise."""
    c = col_of(c)
    return F.when(c.rlike(LONG_TEXT), c.try_cast("bigint"))


def parse_decimal(c: Column | str) -> Column:
    """Strict decimal number: optional sign, digits, optional fraction; null otherwise."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def matches(c: Column | str, pattern: str) -> Column:
    """Whole-string regular-expression match (null input gives false)."""
    return F.coalesce(col_of(c).rlike(r"\A(?:" + pattern + r")\z"), F.lit(False))


def json_object(text: Column, kind: str) -> Column:
    """``text`` as a ``map<string,string>`` or ``variant`` if it is one JSON object, else null.

    The text is read both as a member of an object and as an element of an array, each with a
    last part that must be reached. Only a single value fits both: text that closes the object
    early and goes on breaks one of them. Single quotes and NaN are not accepted.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"whole":1}')), f"v {kind}, whole int", strict)
    element = F.from_json(F.concat(F.lit("["), text, F.lit(',{"whole":"1"}]')), "array<map<string,string>>", strict)
    alone = (member["whole"] == 1) & (F.size(element) == 2) & (F.get(element, 1)["whole"] == "1")
    return F.when(text.rlike(r"\A[ \t\r\n]*\{") & alone, member["v"])
