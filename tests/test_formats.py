"""Every named value format: at least one accepted and one rejected value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelflow.functions.formats import FORMATS, format_names, is_format, within_length
from reelflow.operators import field_rules

# Made-up values for the test: phone numbers, addresses, device and identity numbers are invented.
CASES = {
    "mobile": (["13800000000", "+8613800000000", "15a12345678", "17812345678"],
               ["15400000000", "19900000000", "16600000000", "1380000000", "", None]),
    "mac": (["aa-BB-cc-00-11-22"], ["aa:bb:cc:00:11:22", "aa-bb-cc-00-11", " aa-bb-cc-00-11-22", ""]),
    "longitude": (["180.5", "23.000000", "-1", "99.123456"], ["0.5", "181", "23.1234567", "01.5", ""]),
    "latitude": (["90.5", "25.546685", "-8.1", "10"], ["9.5", "91", "0", "1.1234567"]),
    "email": (["a.b@c.d", "x_1@mail.box.test"], ["a-b@c.d", "a+b@c.d", "a@b", "é@b.c", ""]),
    "phone": (["010-12345678", "010－12345678", "010—12345678", "12345678", "013812345678"], ["12", "phone", ""]),
    "url": (["http://www.example.com:8080/a/b?x=1", "example.com", "ftp://files.example.org/x"],
            ["http://", "not a url", ""]),
    "integer": (["0", "-12", "7"], ["007", "+1", "1.0", ""]),
    "non_negative_integer": (["0", "12"], ["-1", "01"]),
    "non_positive_integer": (["0", "-3"], ["3", "-03"]),
    "decimal": (["0", "-1.5", "2.25"], ["2", "1.", ".5"]),
    "non_negative_decimal": (["0", "1.5"], ["-1.5", "3"]),
    "non_positive_decimal": (["0", "-1.5"], ["1.5"]),
    "age": (["1", "120", "45"], ["0", "121", "a"]),
    "postcode": (["100000"], ["10000", "1000000"]),
    "word": (["a_b1"], ["a-b", "é"]),
    "alphanumeric": (["ab12"], ["a_b"]),
    "letters": (["abc"], ["ab1"]),
    "digits": (["0123"], ["12a"]),
    "date": (["2019-05-08", "2019/5/8", "20190508", "1800.01.01"], ["2019-02-30", "1799-01-01", "2019-13-01"]),
    "iso_date": (["2019-05-08"], ["2019-5-8", "2019-02-30"]),
    "national_id": (["110101199003074514", "11010119900307451X", "110101900307451"], ["1101011990030745", "010101199003074514", "160101199003074514", "710101199003074514"]),
    "org_code": (["ABCD1234-5"], ["abcd1234-5", "ABCD12345"]),
    "compact_datetime": (["20190508085948"], ["2019050808594"]),
    "epoch_seconds": (["1557305988"], ["155730598"]),
    "capture_time": (["1557305988", "20190508085948"], ["19190508085948", "155730598", ""]),
    "type_code": (["1030001"], ["103000"]),
    "auth_type": (["1020004"], ["10200041"]),
    "firm_code": (["123456789"], ["12345678"]),
    "qq": (["12345", "123456789012345"], ["1234", "1234567890123456"]),
    "imsi": (["460001234567890", "460201234567890"], ["460081234567890", "46000123456789", "460,01234567890"]),
    "imei": (["12345678", "ABCDEF12345678", "123456789012345"], ["1234567", "12345678901234G"]),
    "not_blank": (["x", " x "], ["", "   ", None]),
}


def test_every_format_has_cases():
    assert set(CASES) == set(format_names())
    assert set(FORMATS) <= set(CASES)


@pytest.mark.parametrize("name", sorted(CASES))
def test_accept_and_reject(spark, name):
    good, bad = CASES[name]
    df = spark.createDataFrame([(v, True) for v in good] + [(v, False) for v in bad], "v string, want boolean")
    got = df.select("v", "want", is_format(F.col("v"), name).alias("ok")).collect()
    wrong = [(r.v, r.want) for r in got if bool(r.ok) != r.want]
    assert not wrong, wrong


def test_max_length(spark):
    df = spark.createDataFrame([("abc",), ("  ab  ",), ("abcd",), ("",)], "v string")
    assert [r[0] for r in df.select(within_length(F.col("v"), 3)).collect()] == [True, True, False, True]


def test_coordinates_numeric_mode(spark):
    from reelflow.operators.registry import Registry
    reg = Registry({"wechat": {"longitude": 1, "latitude": 2}})
    df = spark.createDataFrame([("0.5", "9.5", "wechat"), ("181", "91", "wechat")], "a string, b string, table string")
    view = field_rules.LineView(reg, F.col("table"), F.array("a", "b"))
    codes = F.array_compact(F.array(*[e["code"] for e in field_rules.coordinates_rule(mode="numeric")(view)]))
    assert [r[0] for r in df.select(codes).collect()] == [[], [10012, 10013]]


def test_account_ids(spark):
    # Made-up accounts for the test.
    df = spark.createDataFrame([
        ("1030001", "12345", "ab"), ("1030001", "12a45", "ab"), ("1429997", "460001234567890", "a"),
        ("1429998", "1234567", None), ("9999999", "anything", "abc"),
    ], "t string, account string, username string")
    checks = field_rules.account_ids_check(F.col("t"), F.col("account"), F.col("username"))
    codes = F.array_compact(F.array(*[F.when(f, F.lit(c)) for f, _, c, _ in checks]))
    assert [sorted(r[0]) for r in df.select(codes).collect()] == [[], [10002], [10023], [10006], []]


def test_auth(spark):
    # Made-up file names and accounts for the test.
    df = spark.createDataFrame([
        ("wechat_s1_1.txt", "1020004", "13800000000"), ("wechat_s1_1.txt", "1020004", "19900000000"),
        ("wechat_s1_1.txt", "1020002", "aa:bb"), ("wechat_s1_1.txt", "1029999", "x"),
        ("wechat_s1_bh.txt", "1029999", "x"), ("wechat_s1.txt", "1029999", "x"), ("wechat_s1_1.txt", "", "x"),
    ], "f string, t string, account string")
    checks = field_rules.auth_check(F.col("f"), F.col("t"), F.col("account"), ["1020002", "1020004"])
    codes = F.array_compact(F.array(*[F.when(c, F.lit(k)) for c, _, k, _ in checks]))
    assert [sorted(r[0]) for r in df.select(codes).collect()] == [[], [10007], [10003], [10020], [], [], [10020]]
