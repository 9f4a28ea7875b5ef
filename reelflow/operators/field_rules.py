"""Field rules for device-log lines, as column expressions.

A rule looks at the text fields of a parsed line (see :func:`reelflow.operators.intake.prepare_lines`)
and yields an error entry ``struct(field, code, value)`` when the line fails, else null.
Rules are plain built-in expressions, so any number of them runs in one pass inside
whole-stage codegen. Values are checked untrimmed unless a rule says otherwise.

Error codes:
  10001 field count      10003 phone MAC       10004 e-mail        10007 mobile
  10010 no type in name  10011 unknown type    10012 longitude     10013 latitude
  10014 required field   10015 start time      10016 end time      10019 capture time
  10002 QQ number        10005 IMSI            10006 IMEI          10020 auth type
  10017 log-on time      10018 log-off time    10023 user name too short
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelflow.functions.formats import is_format
from reelflow.functions.text import is_blank, java_trim
from reelflow.operators.registry import Registry

ERROR_ENTRY = "struct<field:string,code:int,value:string>"


def entry(failed: Column, field: str, code: int, value: Column | None) -> Column:
    """An error entry when ``failed`` is true, else null."""
    v = value.cast("string") if value is not None else F.lit(None).cast("string")
    return F.when(failed, F.struct(F.lit(field).alias("field"), F.lit(code).alias("code"), v.alias("value")))


@dataclass
class LineView:
    """How rules see a line: its table column and a way to fetch a field's text by name."""

    registry: Registry
    table: Column
    parts: Column

    def value(self, name: str, tables: Sequence[str] | None = None) -> Column:
        return self.registry.value_of(self.parts, self.table, name, list(tables) if tables else None)

    def has(self, name: str, tables: Sequence[str] | None = None) -> Column:
        ts = [t for t in self.registry.tables_with(name) if not tables or t in tables]
        return self.table.isin(ts) if ts else F.lit(False)


Rule = Callable[[LineView], list[Column]]


def mobile_rule(column: str = "phone") -> Rule:
    """The field must be a mainland mobile number once every '+86' is removed; 10007."""
    def rule(v: LineView) -> list[Column]:
        x = v.value(column)
        return [entry(v.has(column) & ~is_format(x, "mobile"), column, 10007, x)]
    return rule


def mac_rule(column: str = "phone_mac") -> Rule:
    """Six hyphen-joined hex pairs; 10003."""
    def rule(v: LineView) -> list[Column]:
        x = v.value(column)
        return [entry(v.has(column) & ~is_format(x, "mac"), column, 10003, x)]
    return rule


def coordinates_rule(longitude: str = "longitude", latitude: str = "latitude", mode: str = "pattern") -> Rule:
    """Longitude (10012) and latitude (10013) fail separately.

    ``mode="pattern"`` checks the text shape (whole parts 1-180 and 1-8 or 10-90, up to
    six decimals); ``mode="numeric"`` checks the true ranges of the parsed numbers.
    """
    def rule(v: LineView) -> list[Column]:
        lo, la = v.value(longitude), v.value(latitude)
        both = v.has(longitude) & v.has(latitude)
        if mode == "numeric":
            lo_ok = F.coalesce(java_trim(lo).try_cast("double").between(-180, 180), F.lit(False))
            la_ok = F.coalesce(java_trim(la).try_cast("double").between(-90, 90), F.lit(False))
        else:
            lo_ok, la_ok = is_format(lo, "longitude"), is_format(la, "latitude")
        return [entry(both & ~lo_ok, longitude, 10012, lo), entry(both & ~la_ok, latitude, 10013, la)]
    return rule


def required_rule(column: str = "device_number", code: int = 10014) -> Rule:
    """The field must not be blank."""
    def rule(v: LineView) -> list[Column]:
        x = v.value(column)
        return [entry(v.has(column) & is_blank(x), column, code, x)]
    return rule


def capture_time_rule(column: str = "collect_time") -> Rule:
    """Ten digits, or fourteen digits starting with 20; 10019."""
    def rule(v: LineView) -> list[Column]:
        x = v.value(column)
        return [entry(v.has(column) & ~is_format(x, "capture_time"), column, 10019, x)]
    return rule


def email_rule(column: str = "send_mail", tables: Sequence[str] = ("mail",)) -> Rule:
    """On rows of the given tables the field must be a plain e-mail address; 10004."""
    def rule(v: LineView) -> list[Column]:
        x = v.value(column, tables)
        return [entry(v.has(column, tables) & ~is_format(x, "email"), column, 10004, x)]
    return rule


def time_range_check(start: Column, end: Column) -> tuple[Column, Column]:
    """(start fails, end fails) for a start/end pair of capture times.

    Both blank: both fail. Exactly one blank: valid. Otherwise a malformed side fails;
    two well-formed sides of different length, or an end before the start as text, fail
    together. Equal times are valid.
    """
    sb, eb = is_blank(start), is_blank(end)
    s_ok, e_ok = is_format(start, "capture_time"), is_format(end, "capture_time")
    both_ok = s_ok & e_ok
    disorder = both_ok & ((F.length(start) != F.length(end)) | (end < start))
    none = sb & eb
    one = sb != eb
    start_bad = F.when(none, True).when(one, False).otherwise(~s_ok | disorder)
    end_bad = F.when(none, True).when(one, False).otherwise(~e_ok | disorder)
    return start_bad, end_bad


def time_range_rule(start: str = "send_time", end: str = "accept_time",
                    tables: Sequence[str] = ("mail",)) -> Rule:
    """Start (10015) and end (10016) times must be well formed and ordered."""
    def rule(v: LineView) -> list[Column]:
        s, e = v.value(start, tables), v.value(end, tables)
        applies = v.has(start, tables) & v.has(end, tables)
        sbad, ebad = time_range_check(s, e)
        return [entry(applies & sbad, start, 10015, s), entry(applies & ebad, end, 10016, e)]
    return rule


def user_name_too_short(name: Column) -> Column:
    """A user name that isn't blank needs two characters."""
    return ~is_blank(name) & (F.length(name) < 2)


# Account formats by data-type code: QQ accounts, IMSI and IMEI identifiers.
ACCOUNT_TYPE_FORMATS = {"1030001": ("qq", 10002), "1429997": ("imsi", 10005), "1429998": ("imei", 10006)}


def account_ids_check(type_code: Column, account: Column, username: Column | None) -> list[tuple[Column, str, int, Column]]:
    """(failed, field, code, value) checks of an account by its data-type code, plus the user-name length."""
    checks = []
    if username is not None:
        checks.append((user_name_too_short(username), "username", 10023, username))
    for code_value, (fmt, err) in ACCOUNT_TYPE_FORMATS.items():
        checks.append(((type_code == code_value) & ~is_format(account, fmt), "account", err, account))
    return checks


# Authentication types and the account format each one needs.
AUTH_ACCOUNT_FORMATS = {"1020004": ("mobile", 10007), "1020002": ("mac", 10003)}
AUTH_EXEMPT_SOURCES = ("bh", "wy", "yc")


def auth_check(filename: Column, auth_type: Column, account: Column,
               allowed: Sequence[str]) -> list[tuple[Column, str, int, Column]]:
    """Checks of an authentication type against an allow-list and of its account's format.

    Skipped for files named with fewer than three '_' parts, or whose third part is
    one of the exempt sources.
    """
    parts = F.split(filename, "_", -1)
    third = F.regexp_replace(F.get(parts, 2), r"\..*\z", "")
    applies = (F.size(parts) >= 3) & ~F.coalesce(third.isin(list(AUTH_EXEMPT_SOURCES)), F.lit(False))
    type_ok = ~is_blank(auth_type) & F.coalesce(auth_type.isin(list(allowed)), F.lit(False))
    checks = [(applies & ~type_ok, "auth_type", 10020, auth_type)]
    for t, (fmt, err) in AUTH_ACCOUNT_FORMATS.items():
        checks.append((applies & type_ok & (auth_type == t) & ~is_format(account, fmt), "account", err, account))
    return checks


LIVE_RULES: list[Rule] = [mobile_rule(), mac_rule(), coordinates_rule()]
