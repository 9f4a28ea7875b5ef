"""Rules for parsed log-on records: account identifiers, authentication and log-on times.

A null field means that the record lacks it; rules about it don't apply then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.formats import is_format
from reelflow.functions.text import is_blank
from reelflow.operators.field_rules import auth_check, time_range_check, user_name_too_short

#: What a record's data-type code says its account is: column, format and error code.
ACCOUNT_COLUMNS = {
    "1030001": ("username", "qq", 10002),
    "1429997": ("imsi", "imsi", 10005),
    "1429998": ("imei", "imei", 10006),
}
#: Ways to log on that an intake accepts unless told otherwise.
AUTH_TYPES = ("1020001", "1020002", "1020003", "1020004")
LOGIN, LOGOUT = 10017, 10018


def _time_codes(login: Column, logout: Column) -> list[Column]:
    """A time that is neither blank nor well formed fails even beside a blank one."""
    pair = time_range_check(login, logout)
    return [
        F.when(login.isNotNull() & logout.isNotNull() & (bad | (~is_blank(time) & ~is_format(time, "capture_time"))), code)
        for time, bad, code in zip((login, logout), pair, (LOGIN, LOGOUT))
    ]


def screen(records: DataFrame, allowed: Sequence[str] = AUTH_TYPES) -> DataFrame:
    """``records`` with ``errors``: the ascending, different codes of the rules each one fails.

    ``allowed`` lists the accepted authentication types.
    """
    codes = [F.when(user_name_too_short(F.col("username")), 10023)]
    for data_type, (column, form, code) in ACCOUNT_COLUMNS.items():
        failed = (F.col("data_type") == data_type) & F.col(column).isNotNull() & ~is_format(column, form)
        codes.append(F.when(failed, code))
    present = F.col("auth_type").isNotNull()
    for failed, _, code, _ in auth_check(F.col("filename"), F.col("auth_type"), F.col("auth_account"), allowed):
        codes.append(F.when(present & failed, code))
    codes += _time_codes(F.col("login_time"), F.col("logout_time"))
    return records.withColumn("errors", F.array_sort(F.array_distinct(F.array_compact(F.array(*codes)))))
