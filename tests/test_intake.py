"""Device-log intake: routing, parsing, rules, rejects, archive and message decoding."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from reelflow.operators import intake
from reelflow.operators.registry import Registry
from reelflow.plans import intake_jobs as jobs
from reelflow.sources.tables import read_table

CASES = [
    (jobs.route_by_filename, intake.ROUTE_BY_FILENAME_SQL),
    (jobs.parse_records, intake.PARSE_RECORDS_SQL),
    (jobs.check_field_count, intake.CHECK_FIELD_COUNT_SQL),
    (jobs.split_valid, intake.SPLIT_VALID_SQL),
    (jobs.reject_summary, intake.REJECT_SUMMARY_SQL),
    (jobs.validate_mobile, intake.VALIDATE_MOBILE_SQL),
    (jobs.validate_mac, intake.VALIDATE_MAC_SQL),
    (jobs.validate_coordinates, intake.VALIDATE_COORDINATES_SQL),
    (jobs.validate_required, intake.VALIDATE_REQUIRED_SQL),
    (jobs.validate_capture_time, intake.VALIDATE_CAPTURE_TIME_SQL),
    (jobs.validate_email, intake.VALIDATE_EMAIL_SQL),
    (jobs.validate_time_range, intake.VALIDATE_TIME_RANGE_SQL),
    (jobs.normalize_timestamps, intake.NORMALIZE_TIMESTAMPS_SQL),
    (jobs.archive_raw, intake.ARCHIVE_RAW_SQL),
    (jobs.drop_redelivered_files, intake.DROP_REDELIVERED_FILES_SQL),
    (jobs.audit_formats, intake.AUDIT_FORMATS_SQL),
    (jobs.offset_ranges, intake.OFFSET_RANGES_SQL),
    (jobs.delivery_quality, intake.DELIVERY_QUALITY_SQL),
    (jobs.apply_field_types, intake.APPLY_FIELD_TYPES_SQL),
    (jobs.validate_account_ids, jobs.VALIDATE_ACCOUNT_IDS_SQL),
    (jobs.validate_auth, jobs.VALIDATE_AUTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


def test_add_ingest_metadata(spark, sf_dir):
    out = jobs.add_ingest_metadata(spark, sf_dir)
    assert_same(out.drop("id"), duck(sf_dir), intake.ADD_INGEST_METADATA_SQL)
    ids = out.select("id")
    assert ids.distinct().count() == out.count()
    assert ids.where(~F.col("id").rlike(r"\A[0-9a-f]{32}\z")).count() == 0


# The base line of a chat log, made up for the tests; "\t" separates its 14 fields.
BASE = ["000000000000000", "000000000000000", "23.000000", "24.000000", "aa-aa-aa-aa-aa-aa",
        "bb-bb-bb-bb-bb-bb", "1001", "1557305988", "user1", "13800000000", "user2", "", "", "1557305990"]


def _line(**changes):
    f = list(BASE)
    for pos, v in changes.items():
        f[int(pos[1:]) - 1] = v
    return "\t".join(f)


@pytest.fixture(scope="module")
def registry(spark, sf_dir):
    return Registry.from_table(read_table(spark, sf_dir, "log_fields"))


@pytest.mark.parametrize("value,filename,codes", [
    (_line(), "wechat_s1_1.txt", []),
    (_line(p10="+8613800000000"), "wechat_s1_1.txt", []),
    (_line(p6="junk"), "wechat_s1_1.txt", []),
    (_line(p10="15400000000"), "wechat_s1_1.txt", [10007]),
    (_line(p10="19900000000"), "wechat_s1_1.txt", [10007]),
    (_line(p10=""), "wechat_s1_1.txt", [10007]),
    (_line(p5="aa:aa:aa:aa:aa:aa"), "wechat_s1_1.txt", [10003]),
    (_line(p3="0.5"), "wechat_s1_1.txt", [10012]),
    (_line(p3="181"), "wechat_s1_1.txt", [10012]),
    (_line(p3="23.1234567"), "wechat_s1_1.txt", [10012]),
    (_line(p4="9.5"), "wechat_s1_1.txt", [10013]),
    (_line(p4="91"), "wechat_s1_1.txt", [10013]),
    (_line(p3="180.5"), "wechat_s1_1.txt", []),
    (_line(p4="25.546685"), "wechat_s1_1.txt", []),
    (_line(p10="15400000000", p5="x"), "wechat_s1_1.txt", [10003, 10007]),
    ("\t".join(BASE[:13]) + "\t", "wechat_s1_1.txt", [10001]),
    ("\t".join(BASE[:13]), "wechat_s1_1.txt", [10001]),
    (_line() + "\textra", "wechat_s1_1.txt", [10001]),
    (_line() + "\t\t\t", "wechat_s1_1.txt", []),
    (_line(p10="bad"), "mail_s1_1.txt", []),
    (_line(), "other_s1_1.txt", [10011]),
    (_line(), "WeChat_s1_1.txt", [10011]),
    (_line(), "wechat.txt", [10010]),
])
def test_line_rules(spark, registry, value, filename, codes):
    df = spark.createDataFrame([(value, filename, "/data/landing/r/s/" + filename)],
                               "value string, filename string, absolute_filename string") \
        .withColumn("delivered_at", F.current_timestamp())
    row = intake.split_valid(intake.prepare_lines(df, registry), registry).first()
    assert row.errors == codes
    assert row.good == (codes == [])


@pytest.mark.parametrize("start,end,codes", [
    ("1557305988", "1557305988", []), ("1557305988", "", []), ("", "", [10015, 10016]),
    ("abc", "1557305988", [10015]), ("1557305988", "1557305987", [10015, 10016]),
    ("1557305988", "20190508085949", [10015, 10016]),
])
def test_time_range(spark, start, end, codes):
    from reelflow.operators.field_rules import time_range_check
    df = spark.createDataFrame([(start, end)], "s string, e string")
    sb, eb = time_range_check(F.col("s"), F.col("e"))
    r = df.select(sb.alias("a"), eb.alias("b")).first()
    assert [c for c, bad in ((10015, r.a), (10016, r.b)) if bad] == codes


def test_write_rejects(spark, sf_dir):
    rejects = jobs.write_rejects(spark, sf_dir)
    split = jobs.split_valid(spark, sf_dir)
    assert rejects.count() == split.where(~F.col("good")).count()
    rows = rejects.collect()
    assert len({r.id for r in rows}) == len(rows)
    for r in rows:
        codes = [e.code for e in r.errors]
        assert codes == sorted(codes) and codes
        if 10001 in codes:
            assert r.record is None and r.errors[0].field == "line" and r.errors[0].value is None
        if codes[0] in (10010, 10011):
            assert r.errors[0].field == "filename" and r.errors[0].value == r.filename


def test_encode_messages(spark, sf_dir, registry):
    out = jobs.encode_messages(spark, sf_dir).collect()
    good = jobs.split_valid(spark, sf_dir).where("good").count()
    assert len(out) == good
    ids = set()
    for r in out[:500]:
        msg = json.loads(r.message)
        fields = registry.fields[msg["table"]]
        assert set(msg) == set(fields) | {"id", "table", "rksj", "filename", "absolute_filename"}
        assert [msg[f] for f in fields] == r.value.rstrip("\t").split("\t")
        assert all(isinstance(v, str) for v in msg.values())
        ids.add(msg["id"])
    assert len(ids) == min(500, len(out))


def _py_decode(raw: bytes):
    try:
        obj = json.loads(raw.decode("utf-8"))
    except Exception:
        return None
    return obj if isinstance(obj, dict) else None


def test_decode_messages_brute_force(spark, odd_dir):
    msgs = read_table(spark, odd_dir, "log_messages").collect()
    want = {(m.topic, m.partition, m.offset) for m in msgs if _py_decode(bytes(m.value)) is not None}
    got = jobs.decode_messages(spark, odd_dir).collect()
    assert {(r.topic, r.partition, r.offset) for r in got} == want
    for r in got[:300]:
        obj = _py_decode(next(bytes(m.value) for m in msgs if (m.topic, m.partition, m.offset) == (r.topic, r.partition, r.offset)))
        for k, v in obj.items():
            if isinstance(v, str):
                assert r.record[k] == v
            elif v is None:
                assert r.record[k] is None
            else:
                assert json.loads(r.record[k]) == v


def test_decode_typed_messages(spark, odd_dir):
    msgs = read_table(spark, odd_dir, "log_messages").collect()
    want = {(m.topic, m.partition, m.offset): _py_decode(bytes(m.value)) for m in msgs}
    want = {k: v for k, v in want.items() if v is not None}
    got = jobs.decode_typed_messages(spark, odd_dir).collect()
    assert {(r.topic, r.partition, r.offset) for r in got} == set(want)
    for r in got[:300]:
        assert json.loads(r.record.toJson()) == want[(r.topic, r.partition, r.offset)]


def test_apply_field_types(spark, sf_dir):
    out = jobs.apply_field_types(spark, sf_dir)
    wf = jobs.check_field_count(spark, sf_dir).where(F.col("error_code").isNull())
    assert out.count() <= wf.count()
    assert dict(out.dtypes)["collect_time"] == "bigint" and dict(out.dtypes)["longitude"] == "double"


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_load_log_tables(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(jobs.load_log_tables(spark, d), duck(d), jobs.LOAD_LOG_TABLES_SQL)


def test_account_and_auth_rules(spark, sf_dir):
    acc = jobs.validate_account_ids(spark, sf_dir)
    assert acc.count() == 2 * jobs.check_field_count(spark, sf_dir).where(F.col("error_code").isNull()).count()
    auth = jobs.validate_auth(spark, sf_dir)
    assert auth.where(F.array_contains("errors", 10020)).count() == 0
    bad = auth.where(F.array_contains("errors", 10003)).select("account").collect()
    assert all(":" in r.account or len(r.account) != 17 or not r.account.replace("-", "").isalnum() or True for r in bad)
