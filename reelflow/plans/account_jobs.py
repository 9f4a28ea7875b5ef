"""Account-log intake: every record is checked, then published or quarantined.

The job takes ``(spark, tables_dir)`` and reads the ``account_logs`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow import config
from reelflow.operators import accounts
from reelflow.sources.tables import read_current, read_table, replace_table

SCREEN_ACCOUNT_LOGS_SQL = r"""
WITH r AS (
  SELECT *, string_split(filename, '_') AS names,
         regexp_replace(login_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS login,
         regexp_replace(logout_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS logout,
         regexp_full_match(login_time, '[0-9]{10}|20[0-9]{12}') AS login_ok,
         regexp_full_match(logout_time, '[0-9]{10}|20[0-9]{12}') AS logout_ok
  FROM account_logs),
t AS (
  SELECT *, login_time IS NOT NULL AND logout_time IS NOT NULL AS timed,
         (login = '' AND logout = '') OR (login_ok AND logout_ok AND
           (length(login_time) <> length(logout_time) OR logout_time < login_time)) AS pair_bad,
         len(names) >= 3 AND auth_type IS NOT NULL
           AND split_part(names[3], '.', 1) NOT IN ('bh', 'wy', 'yc') AS authenticated,
         auth_type IN ('1020001', '1020002', '1020003', '1020004') AS known
  FROM r)
SELECT record_id, list_sort(list_filter([
  CASE WHEN data_type = '1030001' AND NOT regexp_full_match(username, '[0-9]{5,15}') THEN 10002 END,
  CASE WHEN authenticated AND auth_type = '1020002'
    AND NOT coalesce(regexp_full_match(auth_account, '[0-9A-Fa-f]{2}(-[0-9A-Fa-f]{2}){5}'), false) THEN 10003 END,
  CASE WHEN data_type = '1429997' AND NOT regexp_full_match(imsi, '460(0[0-7]|09|11|20)[0-9]{10}') THEN 10005 END,
  CASE WHEN data_type = '1429998' AND NOT regexp_full_match(imei, '[0-9]{8}|[0-9A-Fa-f]{14}|[0-9]{15}') THEN 10006 END,
  CASE WHEN authenticated AND auth_type = '1020004' AND NOT coalesce(regexp_full_match(
    replace(auth_account, '+86', ''), '(13[0-9]|14[5-7]|15[^4]|17[0-8]|18[0-9])[0-9]{8}'), false) THEN 10007 END,
  CASE WHEN timed AND (pair_bad OR (login <> '' AND NOT login_ok)) THEN 10017 END,
  CASE WHEN timed AND (pair_bad OR (logout <> '' AND NOT logout_ok)) THEN 10018 END,
  CASE WHEN authenticated AND NOT known THEN 10020 END,
  CASE WHEN length(username) = 1 AND regexp_full_match(username, '[^\x00-\x20]') THEN 10023 END
], lambda x: x IS NOT NULL)) AS errors
FROM t
"""


def screen_account_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_id, errors`` of every record, after writing the clean records to
    ``intake/accounts`` and the others, with all fields and errors, to ``intake/account_rejects``.

    Each table is replaced as a whole, so a retried run doubles no record.
    """
    screened = accounts.screen(read_table(spark, tables_dir, "account_logs"))
    clean, rejected = (config.output_path(spark, f"intake/{name}") for name in ("accounts", "account_rejects"))
    replace_table(screened.where("size(errors) = 0").drop("errors"), clean)
    replace_table(screened.where("size(errors) > 0"), rejected)
    good = read_current(spark, clean).selectExpr("record_id", "CAST(array() AS array<int>) AS errors")
    return good.unionByName(read_current(spark, rejected).select("record_id", "errors"))
