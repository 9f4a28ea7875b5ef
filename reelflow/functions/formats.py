"""Named value formats used by the intake's field rules and format audits.

Each format is a whole-string pattern; null and blank values never match. The
values below are the accepted shapes, written as Java regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelflow.functions.text import col_of, is_blank, java_trim, matches

_DIGITS_RANGE_1_120 = r"(?:[1-9][0-9]?|1[01][0-9]|120)"

# Format name -> whole-string pattern.
FORMATS: dict[str, str] = {
    # mainland mobile, after every "+86" is removed: 13x, 145-147, 15 plus any char but 4,
    # 170-178, 180-189, then eight digits
    "mobile": r"(?:13[0-9]|14[5-7]|15[^4]|17[0-8]|18[0-9])[0-9]{8}",
    # six hex pairs joined by hyphens, either case
    "mac": r"[0-9A-Fa-f]{2}(?:-[0-9A-Fa-f]{2}){5}",
    # optional minus, whole part 1-180 without leading zeros, up to six decimals
    "longitude": r"-?(?:[1-9][0-9]?|1[0-7][0-9]|180)(?:\.[0-9]{1,6})?",
    # optional minus, whole part 1-8 or 10-90, up to six decimals
    "latitude": r"-?(?:[1-8]|[1-8][0-9]|90)(?:\.[0-9]{1,6})?",
    # dot-joined ASCII words, "@", two or more dot-joined words
    "email": r"[A-Za-z0-9_]+(?:\.[A-Za-z0-9_]+)*@[A-Za-z0-9_]+(?:\.[A-Za-z0-9_]+)+",
    # landline with optional area code and extension, or a 13x/15x mobile with optional leading 0;
    # groups may be parted by a hyphen, an underscore or a full-width dash
    "phone": r"(?:(?:[0-9]{2,4}[-_－—]?)?[0-9]{3,8}(?:[-_－—]?[0-9]{3,8})?(?:[-_－—]?[0-9]{1,7})?)|(?:0?1[35][0-9]{9})",
    # optional scheme or www, a host of dot-joined labels, optional port, path and query
    "url": r"(?:(?:https?|ftp)://)?(?:www\.)?[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?(?:\.[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?)+(?::[0-9]{1,5})?(?:/[^\s?#]*)?(?:\?[^\s#]*)?",
    "integer": r"-?(?:0|[1-9][0-9]*)",
    "non_negative_integer": r"(?:0|[1-9][0-9]*)",
    "non_positive_integer": r"(?:0|-[1-9][0-9]*)",
    "decimal": r"-?(?:0|[1-9][0-9]*)\.[0-9]+|0",
    "non_negative_decimal": r"(?:0|[1-9][0-9]*)\.[0-9]+|0",
    "non_positive_decimal": r"-(?:0|[1-9][0-9]*)\.[0-9]+|0",
    "age": _DIGITS_RANGE_1_120,
    "postcode": r"[0-9]{6}",
    "word": r"[A-Za-z0-9_]+",
    "alphanumeric": r"[A-Za-z0-9]+",
    "letters": r"[A-Za-z]+",
    "digits": r"[0-9]+",
    "iso_date": r"[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])",
    # region 11-15, 21-23, 31-37, 41-46, 50-54 or 61-65, then 15 or 18 characters with a date inside
    "national_id": r"(?:1[1-5]|2[1-3]|3[1-7]|4[1-6]|5[0-4]|6[1-5])[0-9]{4}(?:[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])[0-9]{3}|(?:18|19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])[0-9]{3}[0-9Xx])",
    "org_code": r"[A-Z0-9]{8}-[A-Z0-9]",
    "compact_datetime": r"[0-9]{14}",
    "epoch_seconds": r"[0-9]{10}",
    # ten digits, or fourteen digits starting with 20
    "capture_time": r"[0-9]{10}|20[0-9]{12}",
    "type_code": r"[0-9]{7}",
    "auth_type": r"[0-9]{7}",
    "firm_code": r"[0-9]{9}",
    "qq": r"[0-9]{5,15}",
    # 46000-46007, 46009, 46011 or 46020, then ten digits
    "imsi": r"460(?:0[0-7]|09|11|20)[0-9]{10}",
    # 8 digits, 14 hex characters or 15 digits
    "imei": r"[0-9]{8}|[0-9A-Fa-f]{14}|[0-9]{15}",
}

# Formats checked with a date-validity test on top of the pattern.
_DATE_SHAPE = r"([0-9]{4})[-/._]?([0-9]{1,2})[-/._]?([0-9]{1,2})"


def is_format(c: Column | str, name: str) -> Column:
    """True when the value has format ``name``; null or blank values are never valid."""
    c = col_of(c)
    if name == "mobile":
        return ~is_blank(c) & matches(F.replace(c, F.lit("+86"), F.lit("")), FORMATS["mobile"])
    if name == "date":
        y = F.regexp_extract(c, r"\A" + _DATE_SHAPE + r"\z", 1)
        m = F.regexp_extract(c, r"\A" + _DATE_SHAPE + r"\z", 2)
        d = F.regexp_extract(c, r"\A" + _DATE_SHAPE + r"\z", 3)
        made = F.try_make_timestamp(y.try_cast("int"), m.try_cast("int"), d.try_cast("int"),
                                    F.lit(0), F.lit(0), F.lit(0))
        return (matches(c, _DATE_SHAPE) & (y.try_cast("int") >= 1800) & made.isNotNull())
    if name == "iso_date":
        return matches(c, FORMATS["iso_date"]) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).isNotNull()
    if name == "not_blank":
        return ~is_blank(c)
    return ~is_blank(c) & matches(c, FORMATS[name])


def within_length(c: Column | str, n: int) -> Column:
    """Trimmed length at most ``n``; blank values pass."""
    c = col_of(c)
    return is_blank(c) | (F.length(java_trim(c)) <= n)


def format_names() -> list[str]:
    return sorted(list(FORMATS) + ["date", "not_blank"])
