"""Log-on record rules, pseudonymised copies and collector outages."""

from __future__ import annotations

import hashlib

import pytest
from conftest import assert_same, duck
from pyspark.sql import functions as F

from reelflow.operators.accounts import screen
from reelflow.operators.outages import outages
from reelflow.operators.sharing import pseudonymize
from reelflow.plans import account_jobs, intake_jobs

#: A record without faults, made up for the tests.
GOOD = {
    "record_id": 1, "filename": "account_s1_7.txt", "data_type": "1030001", "username": "12345678", "imsi": "460001234567890",
    "imei": "123456789012345", "auth_type": "1020004", "auth_account": "13912345678", "login_time": "1615511954", "logout_time": "1615521985",
}


@pytest.mark.parametrize(
    "change, codes",
    [
        ({}, []),
        ({"username": "1234"}, [10002]),
        ({"username": None}, []),
        ({"data_type": "1290007", "username": "x"}, [10023]),
        ({"data_type": "1429997", "imsi": "123"}, [10005]),
        ({"data_type": "1429998", "imei": ""}, [10006]),
        ({"auth_account": "199"}, [10007]),
        ({"auth_type": "1020002"}, [10003]),
        ({"auth_type": "1020002", "filename": "account_s1_bh_7.txt"}, []),
        ({"auth_type": "mobile"}, [10020]),
        ({"auth_type": None}, []),
        ({"login_time": None, "logout_time": "x"}, []),
        ({"login_time": " ", "logout_time": ""}, [10017, 10018]),
        ({"login_time": " "}, []),
        ({"login_time": " ", "logout_time": "x"}, [10018]),
        ({"login_time": "20210301000000"}, [10017, 10018]),
        ({"login_time": "1615521986"}, [10017, 10018]),
        ({"login_time": "1615521985"}, []),
    ],
)
def test_record_rules(spark, change, codes):
    types = ", ".join(f"{name} {'long' if name == 'record_id' else 'string'}" for name in GOOD)
    assert screen(spark.createDataFrame([tuple((GOOD | change).values())], types)).first().errors == codes


def test_outages_need_more_than_the_gap(spark):
    events = [("a", 0), ("a", 3600), ("a", 7201), ("a", 7201), ("b", 9000)]
    found = outages(spark.createDataFrame(events, "device_number string, epoch_seconds long"), F.lit(12601.0))
    rows = found.select("device_number", F.unix_seconds("silent_from"), F.unix_seconds("silent_until"), "seconds").collect()
    assert sorted(map(tuple, rows)) == [("a", 3600, 7201, 3601), ("a", 7201, None, None), ("b", 9000, None, None)]


def test_shared_copies_hide_people_and_places(spark):
    records = spark.createDataFrame([("1", "", "here", "c1")], "imei string, phone string, longitude string, device_number string")
    digest = hashlib.sha256(b"key1").hexdigest()
    assert pseudonymize(records, "key").first().asDict() == {"imei": digest, "phone": None, "device_number": "c1"}


JOBS = [
    (account_jobs.screen_account_logs, account_jobs.SCREEN_ACCOUNT_LOGS_SQL),
    (intake_jobs.pseudonymize_logs, intake_jobs.PSEUDONYMIZE_LOGS_SQL),
    (intake_jobs.collector_outages, intake_jobs.COLLECTOR_OUTAGES_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_jobs_match_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql)
