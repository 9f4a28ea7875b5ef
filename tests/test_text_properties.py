"""Text expressions against plain-Python definitions over many generated strings (one Spark job each)."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

ALPHABET = [" ", "\t", "\r", "\n", "\x00", "\x1f", "-", "+", ".", "0", "1", "9", "a", "Z", "é", "中", "|", ","]


def _strings(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    out = ["", " ", "007", "-0", "9223372036854775807", "9223372036854775808", "-9223372036854775808", "1.5", "+2",
           "1.", ".5", "a b  ", "   "]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 12))))
    return out


def _py_trim(s: str) -> str:
    return re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", s)


def _py_long(s: str):
    if re.fullmatch(r"-?[0-9]+", s):
        v = int(s)
        return v if -(2**63) <= v < 2**63 else None
    return None


def _py_decimal(s: str):
    return float(s) if re.fullmatch(r"[-+]?[0-9]+(?:\.[0-9]+)?", s) else None


def _py_words(s: str):
    if s == "":
        return [""]
    stripped = re.sub(r" +\Z", "", s)
    return [] if stripped == "" else stripped.split(" ")


def test_formats_match_python_patterns(spark):
    from reelflow.functions.formats import FORMATS, is_format

    rnd = random.Random(5)
    pieces = ["1", "3", "8", "0", "4", "5", "9", "a", "F", "-", ":", ".", "@", "_", "+86", " ", "20", "460", "13"]
    values = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 18))) for _ in range(3000)]
    values += ["aa-bb-cc-dd-ee-ff", "180.5", "90.000001", "13800000000", "+8613800000000", "a.b@c.d",
               "20190508085948", "460001234567890", "12345678"]
    names = ["mac", "longitude", "latitude", "capture_time", "imei", "imsi", "email", "mobile", "qq", "postcode"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", *[is_format(F.col("v"), n).alias(n) for n in names]).collect()
    for r in rows:
        for n in names:
            text = r.v.replace("+86", "") if n == "mobile" else r.v
            want = _py_trim(r.v) != "" and re.fullmatch(FORMATS[n], text) is not None
            assert r[n] == want, (n, r.v)
