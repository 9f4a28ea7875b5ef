"""Device-log intake jobs over the stored tables (``device_logs``, ``log_fields``, ``log_messages``).

Each function takes ``(spark, tables_dir)``. Jobs that publish (rejects, archive,
typed log tables) write under :func:`reelflow.config.output_path` and return what they
wrote, read back.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions import timekeys
from reelflow.functions.text import is_blank
from reelflow.operators import field_rules, intake, sharing
from reelflow.operators.outages import outages
from reelflow.operators.registry import Registry
from reelflow.sources.tables import read_current, read_table, replace_table
from reelflow.streaming.sinks import read_batch, write_batch_once

log = logging.getLogger(__name__)

COMMON_FIELDS = ["imei", "imsi", "longitude", "latitude", "phone_mac", "device_mac",
                 "device_number", "collect_time"]


def _sql_member(name: str, kind: str | None) -> str:
    text = f"json_extract_string(js, '$.{name}')"
    trimmed = f"regexp_replace({text}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    if kind == "long":
        return (f"CASE WHEN {text} IS NULL THEN NULL WHEN {trimmed} = '' THEN 0 "
                f"WHEN regexp_full_match({trimmed}, '-?[0-9]+') THEN TRY_CAST({trimmed} AS BIGINT) END AS {name}")
    if kind == "double":
        return (f"CASE WHEN {text} IS NULL THEN NULL WHEN {trimmed} = '' THEN 0.0 "
                f"WHEN regexp_full_match({trimmed}, '[-+]?[0-9]+(\\.[0-9]+)?') "
                f"THEN TRY_CAST({trimmed} AS DOUBLE) END AS {name}")
    return f"{text} AS {name}"


_COMMON_KINDS = {"longitude": "double", "latitude": "double", "collect_time": "long"}

LOAD_LOG_TABLES_SQL = f"""
WITH m AS (SELECT topic, "partition", "offset", decode(value) AS v FROM log_messages
           WHERE topic IN (SELECT table_name FROM log_fields)),
j AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS js FROM m)
SELECT topic, "partition", "offset", {_sql_member("id", None)},
       {", ".join(_sql_member(f, _COMMON_KINDS.get(f)) for f in COMMON_FIELDS)}
FROM j WHERE js IS NOT NULL
"""


def _registry(spark: SparkSession, tables_dir: str) -> Registry:
    return Registry.from_table(read_table(spark, tables_dir, "log_fields"))


def _prepared(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Registry]:
    reg = _registry(spark, tables_dir)
    lines = read_table(spark, tables_dir, "device_logs")
    return intake.prepare_lines(lines, reg), reg


def by_day(df: DataFrame, day_col: str) -> DataFrame:
    """Lay rows out for a write partitioned by day: each task gets a contiguous slice of
    days (a busy day may span several tasks), so every task writes few day folders.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, F.col(day_col), F.xxhash64(*df.columns))


def route_by_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.route_by_filename(read_table(spark, tables_dir, "device_logs"), _registry(spark, tables_dir))


def parse_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, reg = _prepared(spark, tables_dir)
    return intake.parse_records(prepared, reg)


def check_field_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, _ = _prepared(spark, tables_dir)
    return intake.check_field_count(prepared)


def add_ingest_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp routed lines; the ingest clock here is the delivery time floored to seconds."""
    prepared, _ = _prepared(spark, tables_dir)
    return intake.add_ingest_metadata(prepared, clock=F.col("delivered_at"))


def split_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, reg = _prepared(spark, tables_dir)
    return intake.split_valid(prepared, reg)


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, reg = _prepared(spark, tables_dir)
    return intake.encode_messages(intake.with_errors(prepared, reg), reg, clock=F.col("delivered_at"))


def write_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the rejected lines with all their errors to the reject table and return those added.

    The lines of a run are a batch, told by their content. A run over other lines adds a batch;
    a retry over the same lines finds its batch there and adds nothing.
    """
    lines = read_table(spark, tables_dir, "device_logs")
    found = lines.select(F.xxhash64("absolute_filename", "delivered_at", "value").alias("h")).agg(F.count("*").alias("n"), F.bit_xor("h").alias("h"))
    batch_id = found.select(F.shiftrightunsigned(F.xxhash64("n", "h"), 1)).first()[0]
    reg = _registry(spark, tables_dir)
    rejects = intake.reject_rows(intake.with_errors(intake.prepare_lines(lines, reg), reg), reg)
    root = config.output_path(spark, "intake/reject_batches")
    write_batch_once(rejects, root, batch_id)
    return read_batch(spark, root, rejects.schema, batch_id)


def delivery_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, good and rejected lines, reject rate, same-day redelivery flag."""
    prepared, reg = _prepared(spark, tables_dir)
    return intake.delivery_quality(intake.with_errors(prepared, reg))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, reg = _prepared(spark, tables_dir)
    return intake.reject_summary(intake.with_errors(prepared, reg))


def archive_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every raw line, partitioned by UTC ingest date, and read the archive back."""
    rows = intake.archive_rows(read_table(spark, tables_dir, "device_logs"))
    path = config.run_path(spark, "intake/archive")
    by_day(rows, "ingest_date").write.partitionBy("ingest_date").parquet(path)
    return spark.read.parquet(path).select("ingest_date", "sub_path", "filename", "value")


def drop_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = intake.drop_redelivered_files(read_table(spark, tables_dir, "device_logs"))
    return kept.select("absolute_filename", "delivered_at", "filename", "value")


def _view_rows(spark: SparkSession, tables_dir: str, rule: field_rules.Rule, tables: list[str] | None = None):
    prepared, reg = _prepared(spark, tables_dir)
    wf = intake.well_formed(prepared)
    if tables:
        wf = wf.where(F.col("table").isin(tables))
    view = field_rules.LineView(reg, F.col("table"), F.col("_parts"))
    return wf, view, rule(view)


def _single_code(spark, tables_dir, rule, column, tables=None) -> DataFrame:
    wf, view, entries = _view_rows(spark, tables_dir, rule, tables)
    return wf.select("absolute_filename", "delivered_at", "value", view.value(column).alias(column),
                     entries[0]["code"].alias("error_code"))


def _codes(entries) -> "F.Column":
    return F.array_compact(F.array(*[e["code"] for e in entries]))


def validate_mobile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_code(spark, tables_dir, field_rules.mobile_rule(), "phone", ["wechat"])


def validate_mac(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_code(spark, tables_dir, field_rules.mac_rule(), "phone_mac")


def validate_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    wf, view, entries = _view_rows(spark, tables_dir, field_rules.coordinates_rule())
    return wf.select("absolute_filename", "delivered_at", "value", view.value("longitude").alias("longitude"),
                     view.value("latitude").alias("latitude"), _codes(entries).alias("errors"))


def validate_required(spark: SparkSession, tables_dir: str, column: str = "device_number") -> DataFrame:
    return _single_code(spark, tables_dir, field_rules.required_rule(column), column)


def validate_capture_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_code(spark, tables_dir, field_rules.capture_time_rule(), "collect_time")


def validate_email(spark: SparkSession, tables_dir: str, column: str = "send_mail") -> DataFrame:
    return _single_code(spark, tables_dir, field_rules.email_rule(column), column, ["mail"])


def validate_time_range(spark: SparkSession, tables_dir: str, start: str = "send_time",
                        end: str = "accept_time") -> DataFrame:
    wf, view, entries = _view_rows(spark, tables_dir, field_rules.time_range_rule(start, end), ["mail"])
    return wf.select("absolute_filename", "delivered_at", "value", view.value(start).alias("start"),
                     view.value(end).alias("end"), _codes(entries).alias("errors"))


def validate_account_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account checks by data-type code over every well-formed line.

    Each line carries two device accounts -- its IMSI (type 1429997) and its IMEI
    (type 1429998) -- and, on chat lines, a user name that must have two characters
    when present. One row per (line, account) with the codes it fails.
    """
    prepared, reg = _prepared(spark, tables_dir)
    wf = intake.well_formed(prepared)
    view = field_rules.LineView(reg, F.col("table"), F.col("_parts"))
    accounts = F.array(
        F.struct(F.lit("1429997").alias("type_code"), view.value("imsi").alias("account")),
        F.struct(F.lit("1429998").alias("type_code"), view.value("imei").alias("account")),
    )
    rows = wf.select("absolute_filename", "delivered_at", "value",
                     view.value("username").alias("username"), F.inline(accounts))
    checks = field_rules.account_ids_check(F.col("type_code"), F.col("account"), F.col("username"))
    codes = F.array_compact(F.array(*[F.when(f, F.lit(code)) for f, _, code, _ in checks]))
    return rows.select("absolute_filename", "delivered_at", "value", "type_code", "account", "username",
                       F.array_sort(codes).alias("errors"))


def validate_auth(spark: SparkSession, tables_dir: str,
                  allowed: tuple[str, ...] = ("1020002", "1020004")) -> DataFrame:
    """Authentication checks over every well-formed line.

    A line authenticates by mobile number (type 1020004, chat lines' phone) and by MAC
    address (type 1020002, the phone MAC); each type must be on the allow-list and its
    account must have the type's format. Files from exempt sources are skipped.
    """
    prepared, reg = _prepared(spark, tables_dir)
    wf = intake.well_formed(prepared)
    view = field_rules.LineView(reg, F.col("table"), F.col("_parts"))
    auths = F.array(
        F.struct(F.lit("1020004").alias("auth_type"), view.value("phone").alias("account")),
        F.struct(F.lit("1020002").alias("auth_type"), view.value("phone_mac").alias("account")),
    )
    rows = wf.select("absolute_filename", "filename", "delivered_at", "value", F.inline(auths)) \
        .where(F.col("account").isNotNull())
    checks = field_rules.auth_check(F.col("filename"), F.col("auth_type"), F.col("account"), allowed)
    codes = F.array_compact(F.array(*[F.when(f, F.lit(code)) for f, _, code, _ in checks]))
    return rows.select("absolute_filename", "delivered_at", "value", "auth_type", "account",
                       F.array_sort(codes).alias("errors"))


def audit_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, reg = _prepared(spark, tables_dir)
    return intake.audit_formats(prepared, reg)


def apply_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, reg = _prepared(spark, tables_dir)
    obs = Observation("field_type_rejects")
    return intake.apply_field_types(prepared, reg, ["imei", "longitude", "latitude", "collect_time"], obs)


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, reg = _prepared(spark, tables_dir)
    return intake.normalize_timestamps(prepared, reg)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.decode_messages(read_table(spark, tables_dir, "log_messages"), Observation("decode"))


def decode_typed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.decode_typed_messages(read_table(spark, tables_dir, "log_messages"))


def offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.offset_ranges(read_table(spark, tables_dir, "log_messages"))


def load_log_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one typed table per log type (every registered field, partitioned by ingest day).

    Returns the common fields plus id of every decodable message, read back from the
    written tables; a field a type does not register is null there.
    """
    reg = _registry(spark, tables_dir)
    messages = read_table(spark, tables_dir, "log_messages")
    root = config.run_path(spark, "intake/log_tables")
    for table in reg.tables:
        registered = reg.types.get(table, {})
        ordered = reg.fields[table] + sorted(f for f in registered if f not in reg.fields[table])
        cols = ordered + [c for c in ("id", "rksj") if c not in ordered]
        typed = intake.message_fields(messages.where(F.col("topic") == table), reg, cols)
        day = timekeys.utc_date(F.timestamp_seconds(F.coalesce(F.col("rksj").cast("bigint"), F.lit(0))))
        by_day(typed.withColumn("ingest_day", day), "ingest_day").write.partitionBy("ingest_day") \
            .parquet(f"{root}/{table}")
    types = reg.typed_fields(("long", "double"))
    kinds = {"long": "bigint", "double": "double"}
    parts = []
    for table in reg.tables:
        written = spark.read.parquet(f"{root}/{table}")
        wanted = ["id"] + COMMON_FIELDS
        cols = [F.col(c) if c in written.columns else F.lit(None).cast(kinds.get(types.get(c), "string")).alias(c)
                for c in wanted]
        parts.append(written.select("topic", "partition", "offset", *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pseudonymize_logs(spark: SparkSession, tables_dir: str, key: str = "test-key") -> DataFrame:
    """Write one table per log type that can be shared and return the columns they have in common.

    Identifiers become pseudonyms under the secret ``key``, which is never written; message
    texts, coordinates and file names are left out (see :mod:`reelflow.operators.sharing`).
    """
    reg = _registry(spark, tables_dir)
    messages = read_table(spark, tables_dir, "log_messages").withColumn("day", timekeys.utc_date("timestamp"))
    parts = []
    for table in reg.tables:
        own = messages.where(F.col("topic") == table)
        shared = sharing.pseudonymize(intake.message_fields(own, reg, sorted(reg.types[table]), ["day"]), key)
        path = config.output_path(spark, f"shared_logs/{table}")
        replace_table(shared, path)
        parts.append(read_current(spark, path, shared.schema).select(
            "topic", "partition", "offset", "imei", "imsi", "phone_mac", "device_number", "day"))
    return reduce(DataFrame.unionByName, parts)


def collector_outages(spark: SparkSession, tables_dir: str, max_gap_seconds: int = 3600) -> DataFrame:
    """When each log collector sent no good line for over ``max_gap_seconds``; an outage that lasts
    until the newest delivery has no end."""
    prepared, reg = _prepared(spark, tables_dir)
    view = field_rules.LineView(reg, F.col("table"), F.col("_parts"))
    epoch, instant = timekeys.compact_to_epoch(view.value("collect_time"))
    events = intake.with_errors(prepared, reg).where("good").select(
        view.value("device_number").alias("device_number"), F.when(instant.isNotNull(), epoch).alias("epoch_seconds"))
    newest = prepared.agg(F.unix_micros(F.max("delivered_at")) / 1_000_000).first()[0]
    return outages(events.where(~is_blank("device_number") & F.col("epoch_seconds").isNotNull()),
                   F.lit(newest).cast("double"), max_gap_seconds)


COLLECTOR_OUTAGES_SQL = intake.PREPARED_LINES_SQL + f"""
, good AS (
  SELECT parts[fp['device_number']] AS device_number, parts[fp['collect_time']] AS t FROM wf
  WHERE len({intake._ERRORS}) = 0),
timed AS (
  SELECT DISTINCT device_number, CASE WHEN regexp_full_match(t, '[0-9]{{10}}') THEN to_timestamp(CAST(t AS BIGINT))
    WHEN regexp_full_match(t, '[0-9]{{14}}') THEN CAST(try_strptime(t, '%Y%m%d%H%M%S') AS TIMESTAMPTZ) END AS ts
  FROM good WHERE regexp_matches(device_number, '[^\\x00-\\x20]')),
gaps AS (
  SELECT *, lead(ts) OVER (PARTITION BY device_number ORDER BY ts) AS following FROM timed WHERE ts IS NOT NULL)
SELECT device_number, ts AS silent_from, following AS silent_until, CAST(epoch(following) - epoch(ts) AS BIGINT) AS seconds
FROM gaps WHERE epoch(coalesce(following, (SELECT max(delivered_at) FROM device_logs))) - epoch(ts) > 3600
"""

PSEUDONYMIZE_LOGS_SQL = """
WITH m AS (SELECT *, decode(value) AS v FROM log_messages WHERE topic IN (SELECT table_name FROM log_fields)),
j AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS js FROM m),
f AS (SELECT *, nullif(json_extract_string(js, '$.imei'), '') AS a, nullif(json_extract_string(js, '$.imsi'), '') AS b,
             nullif(json_extract_string(js, '$.phone_mac'), '') AS c FROM j WHERE js IS NOT NULL)
SELECT topic, "partition", "offset", sha256('test-key' || a) AS imei, sha256('test-key' || b) AS imsi,
       sha256('test-key' || c) AS phone_mac, json_extract_string(js, '$.device_number') AS device_number,
       CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day
FROM f
"""


def _sql_fails(value: str, pattern: str) -> str:
    return f"NOT coalesce(regexp_full_match({value}, '{pattern}'), false)"


VALIDATE_ACCOUNT_IDS_SQL = intake.PREPARED_LINES_SQL + f"""
, a AS (
  SELECT absolute_filename, delivered_at, value, parts[fp['username']] AS username,
         '1429997' AS type_code, parts[fp['imsi']] AS account FROM wf
  UNION ALL
  SELECT absolute_filename, delivered_at, value, parts[fp['username']] AS username,
         '1429998' AS type_code, parts[fp['imei']] AS account FROM wf)
SELECT absolute_filename, delivered_at, value, type_code, account, username,
  list_sort(list_filter([
    CASE WHEN username IS NOT NULL AND regexp_replace(username, '^[\\\\x00-\\\\x20]+|[\\\\x00-\\\\x20]+$', '', 'g') <> ''
              AND length(username) < 2 THEN 10023 END,
    CASE WHEN type_code = '1429997' AND {_sql_fails('account', '460(0[0-7]|09|11|20)[0-9]{10}')} THEN 10005 END,
    CASE WHEN type_code = '1429998' AND {_sql_fails('account', '[0-9]{8}|[0-9A-Fa-f]{14}|[0-9]{15}')} THEN 10006 END
  ], lambda x: x IS NOT NULL)) AS errors
FROM a
"""

VALIDATE_AUTH_SQL = intake.PREPARED_LINES_SQL + f"""
, a AS (
  SELECT absolute_filename, delivered_at, value, filename, '1020004' AS auth_type, parts[fp['phone']] AS account FROM wf
  UNION ALL
  SELECT absolute_filename, delivered_at, value, filename, '1020002' AS auth_type, parts[fp['phone_mac']] AS account FROM wf),
b AS (
  SELECT *, len(string_split(filename, '_')) >= 3
              AND regexp_replace(string_split(filename, '_')[3], '\\\\..*$', '') NOT IN ('bh', 'wy', 'yc') AS applies
  FROM a WHERE account IS NOT NULL)
SELECT absolute_filename, delivered_at, value, auth_type, account,
  list_sort(list_filter([
    CASE WHEN applies AND auth_type = '1020004'
              AND {_sql_fails("replace(account, '+86', '')", '(13[0-9]|14[5-7]|15[^4]|17[0-8]|18[0-9])[0-9]{8}')} THEN 10007 END,
    CASE WHEN applies AND auth_type = '1020002' AND {_sql_fails('account', '[0-9A-Fa-f]{2}(-[0-9A-Fa-f]{2}){5}')} THEN 10003 END
  ], lambda x: x IS NOT NULL)) AS errors
FROM b
"""
