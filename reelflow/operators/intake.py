"""Device-log intake: route lines by file name, parse them against the registry, validate, encode.

Every step is a narrow transformation (no shuffle) except the explicitly aggregating
reports, so a whole intake batch -- route, parse, validate, encode -- runs as one
pipelined stage. Lines are described by :func:`prepare_lines`, which adds:

``type``       text of the file name before the first '_' (null without one)
``table``      ``type`` lower-cased when it is a registered table name (case-sensitive match)
``_parts``     the line split on tabs after trailing tabs are removed
``n_fields``   the number of values after that split (an empty line has one)
``expected``   the table's number of positional fields
``stage_error`` 10010 / 10011 / 10001 -- the first structural failure, if any
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelflow.functions import timekeys
from reelflow.functions.formats import is_format
from reelflow.functions.text import is_blank, java_trim, json_object, parse_decimal, parse_long, strip_trailing
from reelflow.operators.field_rules import ERROR_ENTRY, LIVE_RULES, LineView, Rule, entry
from reelflow.operators.registry import METADATA_FIELDS, Registry

NO_TYPE, UNKNOWN_TYPE, FIELD_COUNT = 10010, 10011, 10001


def file_type(filename: Column) -> Column:
    return F.when(F.instr(filename, "_") > 0, F.substring_index(filename, "_", 1))


def route(filename: Column, registry: Registry) -> tuple[Column, Column, Column]:
    """(type, table, error code) of a file name ``type_source_serial``."""
    t = file_type(filename)
    table = F.when(t.isin(registry.tables), F.lower(t))
    err = F.when(t.isNull(), F.lit(NO_TYPE)).when(table.isNull(), F.lit(UNKNOWN_TYPE))
    return t, table, err


def prepare_lines(lines: DataFrame, registry: Registry, value_col: str = "value",
                  filename_col: str = "filename") -> DataFrame:
    t, table, route_err = route(F.col(filename_col), registry)
    out = lines.withColumns({"type": t, "table": table})
    out = out.withColumn("_parts", F.split(strip_trailing(value_col, "\t"), "\t", -1))
    out = out.withColumns({"n_fields": F.size("_parts"),
                           "expected": registry.expected_count(F.col("table"))})
    count_err = F.when(F.col("n_fields") != F.col("expected"), F.lit(FIELD_COUNT))
    return out.withColumn("stage_error", F.coalesce(route_err, count_err))


def routed(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("table").isNotNull())


def well_formed(prepared: DataFrame) -> DataFrame:
    """Routed lines with the registered field count."""
    return prepared.where(F.col("table").isNotNull() & F.col("stage_error").isNull())


def route_by_filename(lines: DataFrame, registry: Registry, filename_col: str = "filename") -> DataFrame:
    """One row per distinct file name: its type, table and routing error code."""
    names = lines.select(filename_col).distinct()
    t, table, err = route(F.col(filename_col), registry)
    return names.select(F.col(filename_col).alias("filename"), t.alias("type"),
                        table.alias("table"), err.cast("int").alias("error_code"))


def record_map(prepared: DataFrame, registry: Registry) -> Column:
    """Field name -> text for the positions present both in the line and in the registry."""
    names = registry.names_array(F.col("table"))
    pairs = F.transform(names, lambda n, i: F.struct(n.alias("key"), F.get(F.col("_parts"), i).alias("value")))
    present = F.filter(pairs, lambda e, i: e["key"].isNotNull() & (i < F.col("n_fields")))
    return F.map_from_entries(present)


def parse_records(prepared: DataFrame, registry: Registry) -> DataFrame:
    r = routed(prepared)
    return r.select("absolute_filename", "delivered_at", "value", "table",
                    F.col("n_fields").cast("int"), record_map(r, registry).alias("record"))


def check_field_count(prepared: DataFrame) -> DataFrame:
    r = routed(prepared)
    return r.select("absolute_filename", "delivered_at", "value", F.col("n_fields").cast("int"),
                    F.when(F.col("n_fields") != F.col("expected"), F.lit(FIELD_COUNT)).cast("int")
                    .alias("error_code"))


def ingest_metadata(table: Column, clock: Column, id_col: Column | None = None) -> dict[str, Column]:
    """id (32 lower-case hex characters), lower-case table and ingest time in epoch seconds.

    ``id_col`` and ``clock`` are injectable so replays can be made reproducible.
    """
    return {"id": id_col if id_col is not None else new_line_id(), "table": F.lower(table),
            "rksj": F.unix_seconds(clock)}


def add_ingest_metadata(prepared: DataFrame, clock: Column | None = None,
                        id_col: Column | None = None) -> DataFrame:
    r = routed(prepared)
    meta = ingest_metadata(F.col("table"), clock if clock is not None else F.current_timestamp(), id_col)
    return r.select("value", meta["id"].alias("id"), meta["table"].alias("table"),
                    meta["rksj"].alias("rksj"), "filename", "absolute_filename")


def error_entries(prepared: DataFrame, registry: Registry, rules: Sequence[Rule] = LIVE_RULES,
                  filename_col: str = "filename") -> Column:
    """All failures of a line as an array of (field, code, value), ordered by code.

    A routing failure or a wrong field count is the only error of its line; otherwise
    every rule runs and all failures are kept.
    """
    view = LineView(registry, F.col("table"), F.col("_parts"))
    stage = F.col("stage_error")
    stage_entry = F.array(
        F.when(stage == FIELD_COUNT, entry(F.lit(True), "line", FIELD_COUNT, None))
        .otherwise(entry(F.lit(True), "filename", 0, F.col(filename_col)).withField("code", stage))
    )
    rule_entries = [e for rule in rules for e in rule(view)]
    if not rule_entries:
        return F.when(stage.isNotNull(), stage_entry).otherwise(F.array()).cast(f"array<{ERROR_ENTRY}>")
    # Sort by (code, field, value): the code leads, so natural struct order is code order.
    keyed = F.array_compact(F.array(*[
        F.when(e.isNotNull(), F.struct(e["code"].alias("code"), e["field"].alias("field"), e["value"].alias("value")))
        for e in rule_entries]))
    ordered = F.transform(F.array_sort(F.array_distinct(keyed)), lambda k: F.struct(
        k["field"].alias("field"), k["code"].alias("code"), k["value"].alias("value")))
    return F.when(stage.isNotNull(), stage_entry).otherwise(ordered).cast(f"array<{ERROR_ENTRY}>")


def new_line_id() -> Column:
    """A fresh 32-character lower-case hex id."""
    return F.replace(F.expr("uuid()"), F.lit("-"), F.lit(""))


def with_errors(prepared: DataFrame, registry: Registry, rules: Sequence[Rule] = LIVE_RULES,
                id_col: Column | None = None) -> DataFrame:
    """Add ``id`` (one per line: the message id of a good line, the reject id of a bad one),
    ``error_entries``, ``errors`` (codes) and ``good``.

    The id and the errors are computed in one projection. With the default (random) id
    that projection is nondeterministic, so Catalyst keeps later good/bad filters above
    it instead of copying every rule into the filter and evaluating it twice.
    """
    e = error_entries(prepared, registry, rules)
    checked = prepared.select("*", (id_col if id_col is not None else new_line_id()).alias("id"),
                              e.alias("error_entries"))
    return checked.withColumns({
        "errors": F.transform("error_entries", lambda x: x["code"]),
        "good": F.size("error_entries") == 0,
    })


def split_valid(prepared: DataFrame, registry: Registry, rules: Sequence[Rule] = LIVE_RULES) -> DataFrame:
    return with_errors(prepared, registry, rules).select(
        "absolute_filename", "delivered_at", "value", "table", "errors", "good")


def encode_message(registry: Registry, meta: dict[str, Column]) -> Column:
    """A flat JSON object of the type's fields (raw text) plus the intake metadata, all strings."""
    branches = {}
    for t, names in registry.fields.items():
        members = [F.get(F.col("_parts"), registry.position(t, n) - 1).alias(n) for n in names]
        extra = {
            "id": meta["id"], "table": meta["table"], "rksj": meta["rksj"],
            "filename": F.col("filename"), "absolute_filename": F.col("absolute_filename"),
        }
        members += [extra[m].cast("string").alias(m) for m in METADATA_FIELDS]
        branches[t] = F.to_json(F.struct(*members))
    expr = None
    for t, js in branches.items():
        expr = F.when(F.col("table") == t, js) if expr is None else expr.when(F.col("table") == t, js)
    return expr


def encode_messages(checked: DataFrame, registry: Registry, clock: Column | None = None) -> DataFrame:
    """Good lines of :func:`with_errors` as JSON messages (``message`` column), keyed by their line id."""
    good = checked.where("good")
    meta = ingest_metadata(F.col("table"), clock if clock is not None else F.current_timestamp(), F.col("id"))
    return good.select("absolute_filename", "delivered_at", "value",
                       encode_message(registry, meta).alias("message"))


def reject_rows(checked: DataFrame, registry: Registry, rejected_at: Column | None = None) -> DataFrame:
    """Every line of :func:`with_errors` with at least one error: id, type, file, raw text, parsed record, errors."""
    bad = checked.where(~F.col("good"))
    exact = F.col("table").isNotNull() & (F.col("n_fields") == F.col("expected"))
    return bad.select(
        "id", "table", "filename", "absolute_filename",
        (rejected_at if rejected_at is not None else F.current_timestamp()).alias("rejected_at"),
        F.col("value").alias("raw_line"),
        F.when(exact, record_map(bad, registry)).alias("record"),
        F.col("error_entries").alias("errors"),
    )


def line_outputs(checked: DataFrame, registry: Registry, clock: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Every line of :func:`with_errors` with what becomes of it: a JSON ``message`` if it is good,
    else a ``reject`` with its record and errors. ``keep`` names further columns to return."""
    now = clock if clock is not None else F.current_timestamp()
    message = encode_message(registry, ingest_metadata(F.col("table"), now, F.col("id")))
    exact = F.col("table").isNotNull() & (F.col("n_fields") == F.col("expected"))
    reject = F.struct("id", F.when(exact, record_map(checked, registry)).alias("record"), F.col("error_entries").alias("errors"))
    return checked.select("absolute_filename", "delivered_at", "filename", "value", "table", "errors",
                          F.when(F.col("good"), message).alias("message"), F.when(~F.col("good"), reject).alias("reject"), *keep)


def reject_summary(checked: DataFrame) -> DataFrame:
    """Rejected lines per (UTC day of delivery, table, error code); a line counts under each of its codes."""
    # A good line has no errors, so exploding drops it without a separate filter.
    bad = checked.select(
        timekeys.utc_date("delivered_at").alias("day"), "table", F.explode(F.array_distinct("errors")).alias("code"))
    return bad.groupBy("day", "table", "code").agg(F.count(F.lit(1)).alias("lines"))


def delivery_quality(checked: DataFrame) -> DataFrame:
    """Per delivery (path and delivery time): line counts, good and rejected lines, the reject
    rate, and whether the delivery is a same-day redelivery that the intake drops.
    """
    per = checked.groupBy("absolute_filename", "delivered_at").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("good").alias("good_lines"),
        F.count_if(~F.col("good")).alias("rejected_lines"))
    kept = first_deliveries(checked).select("absolute_filename", "delivered_at", F.lit(False).alias("_kept"))
    out = per.join(kept, ["absolute_filename", "delivered_at"], "left")
    return out.select("absolute_filename", "delivered_at", "lines", "good_lines", "rejected_lines",
                      (F.col("rejected_lines") / F.col("lines")).alias("reject_rate"),
                      F.col("_kept").isNull().alias("redelivered"))


def sub_path(absolute_filename: Column, drop: int = 2) -> Column:
    """Folder part of a path without its first ``drop`` folder names, joined by '/'."""
    parts = F.split(absolute_filename, "/", -1)
    dirs = F.filter(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), lambda x: x != "")
    return F.array_join(F.slice(dirs, drop + 1, F.greatest(F.size(dirs), F.lit(1))), "/")


def archive_rows(lines: DataFrame) -> DataFrame:
    """Raw lines keyed for archiving by UTC ingest date and the file's sub-path."""
    return lines.select(timekeys.utc_date("delivered_at").alias("ingest_date"),
                        sub_path(F.col("absolute_filename")).alias("sub_path"), "filename", "value")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """(absolute_filename, delivered_at) of the earliest delivery of each path per UTC day.

    Computed over the de-duplicated delivery list (one row per delivery, not per line).
    """
    deliveries = lines.select("absolute_filename", "delivered_at").distinct()
    day = timekeys.utc_date("delivered_at")
    return (deliveries.groupBy(day.alias("day"), "absolute_filename")
            .agg(F.min("delivered_at").alias("delivered_at")))


def drop_redelivered_files(lines: DataFrame) -> DataFrame:
    """Keep every line of the first delivery of each path per day; later same-day deliveries go.

    The kept-delivery list is joined back with a left-semi join on the delivery key;
    AQE splits a very large delivery across tasks if its key is skewed.
    """
    kept = first_deliveries(lines).select("absolute_filename", "delivered_at")
    return lines.join(kept, ["absolute_filename", "delivered_at"], "left_semi")


def decode_messages(messages: DataFrame, observation: Observation | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """JSON object messages to string maps; other messages are dropped (and counted).

    ``keep`` names further columns of ``messages`` to return.
    """
    text = F.col("value").cast("string")
    decoded = messages.withColumn("record", json_object(text, "map<string,string>"))
    ok = F.col("record").isNotNull()
    if observation is not None:
        decoded = decoded.observe(observation, F.count_if(~ok).alias("dropped"))
    return decoded.where(ok).select("topic", "partition", "offset", "record", *keep)


def decode_typed_messages(messages: DataFrame) -> DataFrame:
    """JSON object messages as variants, keeping value types and nesting."""
    parsed = messages.withColumn("record", json_object(F.col("value").cast("string"), "variant"))
    return parsed.where(F.col("record").isNotNull()).select("topic", "partition", "offset", "record")


def typed_value(text: Column, kind: str, blank_value: float | int | None = 0) -> Column:
    """Text to long or double: blank becomes ``blank_value``; unparsable text is null."""
    t = java_trim(text)
    if kind == "long":
        parsed = parse_long(t)
        blank = F.lit(blank_value).cast("bigint")
    elif kind == "double":
        parsed = parse_decimal(t)
        blank = F.lit(blank_value).cast("double")
    else:
        return text
    return F.when(is_blank(text), blank).otherwise(parsed)


def apply_field_types(prepared: DataFrame, registry: Registry, columns: Sequence[str],
                      observation: Observation | None = None) -> DataFrame:
    """Cast well-formed lines' fields to their registered types; a line with an unparsable number is dropped.

    ``observation`` (optional) receives, per numeric field, the number of lines rejected
    because of it.
    """
    wf = well_formed(prepared)
    typed = {}
    failures = []
    for name, kind in registry.typed_fields(("long", "double")).items():
        raw = registry.value_of(F.col("_parts"), F.col("table"), name)
        typed[name] = typed_value(raw, kind)
        failures.append((name, raw.isNotNull() & typed[name].isNull()))
    out = wf.withColumns({f"_typed_{n}": c for n, c in typed.items()})
    bad = F.lit(False)
    for _name, f in failures:
        bad = bad | f
    out = out.withColumn("_bad", bad)
    if observation is not None:
        out = out.observe(observation, *[F.count_if(f).alias(n) for n, f in failures])
    result = out.where(~F.col("_bad"))
    cols = []
    for name in columns:
        if name in typed:
            cols.append(F.col(f"_typed_{name}").alias(name))
        else:
            cols.append(registry.value_of(F.col("_parts"), F.col("table"), name).alias(name))
    return result.select("absolute_filename", "delivered_at", "value", "table", *cols)


def normalize_timestamps(prepared: DataFrame, registry: Registry, column: str = "collect_time",
                         tz: str = "UTC") -> DataFrame:
    wf = well_formed(prepared)
    text = registry.value_of(F.col("_parts"), F.col("table"), column)
    epoch, instant = timekeys.compact_to_epoch(text, tz)
    return wf.select("absolute_filename", "delivered_at", "value", text.alias(column),
                     epoch.alias("epoch_seconds"), instant.alias("ts"))


# (table or None for every table, column, format) pairs audited by default.
AUDIT_PAIRS = [
    (None, "phone_mac", "mac"), (None, "device_mac", "mac"), (None, "longitude", "longitude"),
    (None, "latitude", "latitude"), (None, "collect_time", "capture_time"), (None, "imei", "imei"),
    (None, "imsi", "imsi"), ("wechat", "phone", "mobile"), ("mail", "send_mail", "email"),
]


def audit_formats(prepared: DataFrame, registry: Registry, pairs=AUDIT_PAIRS) -> DataFrame:
    """Valid, invalid and blank counts per (table, column, format), in one aggregation pass.

    Every count is a ``count_if`` inside a single aggregate (each partition sends one row);
    the wide result is then unpivoted to one row per pair, also for a table without lines.
    """
    wf = well_formed(prepared)
    statuses = {}
    specs = []
    for i, (table, column, fmt) in enumerate(pairs):
        tables = [table] if table else registry.tables_with(column)
        for t in tables:
            if column not in registry.fields.get(t, []):
                continue
            x = registry.value_of(F.col("_parts"), F.col("table"), column, [t])
            # 0 valid, 1 invalid, 2 blank; null on rows of other tables. Each format is checked once.
            statuses[f"s{i}_{t}"] = F.when(F.col("table") == t, F.when(is_blank(x), 2)
                                          .when(is_format(x, fmt), 0).otherwise(1))
            specs.append((i, t, column, fmt))
    aggs = []
    for i, t, _c, _f in specs:
        s = F.col(f"s{i}_{t}")
        aggs += [F.count_if(s == 0).alias(f"v{i}_{t}"), F.count_if(s == 1).alias(f"i{i}_{t}"),
                 F.count_if(s == 2).alias(f"b{i}_{t}")]
    wide = wf.select([c.alias(n) for n, c in statuses.items()]).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(t).alias("table"), F.lit(c).alias("column"), F.lit(f).alias("format"),
                 F.col(f"v{i}_{t}").alias("valid"), F.col(f"i{i}_{t}").alias("invalid"),
                 F.col(f"b{i}_{t}").alias("blank"))
        for i, t, c, f in specs
    ])
    return wide.select(F.inline(rows))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: first offset, exclusive end offset and message count."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("messages"))


def message_fields(messages: DataFrame, registry: Registry, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Decoded log messages as typed columns: strings as text, numbers cast, blank numbers 0."""
    decoded = decode_messages(messages, keep=keep)
    types = registry.typed_fields(("long", "double"))
    cols = []
    for c in columns:
        text = F.col("record")[c]
        cols.append(typed_value(text, types[c]).alias(c) if c in types else text.alias(c))
    return decoded.select("topic", "partition", "offset", *keep, *cols)


# ---------------------------------------------------------------------------
# Independent SQL statements (DuckDB) over device_logs, log_fields and log_messages.
# Field positions are read from log_fields (fp maps a table's field names to positions).

_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _sql_blank(x: str) -> str:
    return f"({x} IS NULL OR {_TRIM.format(x=x)} = '')"


def _sql_ok(x: str, pattern: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{pattern}'), false)"


_MOBILE = "(13[0-9]|14[5-7]|15[^4]|17[0-8]|18[0-9])[0-9]{8}"
_MAC = "[0-9A-Fa-f]{2}(-[0-9A-Fa-f]{2}){5}"
_LON = "-?(180|1[0-7][0-9]|[1-9][0-9]?)(\\.[0-9]{1,6})?"
_LAT = "-?(90|[1-8][0-9]|[1-8])(\\.[0-9]{1,6})?"
_CAPTURE = "[0-9]{10}|20[0-9]{12}"
_EMAIL = "[A-Za-z0-9_]+(\\.[A-Za-z0-9_]+)*@[A-Za-z0-9_]+(\\.[A-Za-z0-9_]+)+"
_IMEI = "[0-9]{8}|[0-9A-Fa-f]{14}|[0-9]{15}"
_IMSI = "460(0[0-7]|09|11|20)[0-9]{10}"

PREPARED_LINES_SQL = """
WITH reg AS (SELECT table_name, count(position) AS k FROM log_fields GROUP BY table_name),
lines AS (
  SELECT d.*, CASE WHEN strpos(filename, '_') > 0 THEN split_part(filename, '_', 1) END AS type,
         string_split(regexp_replace(value, chr(9) || '+$', ''), chr(9)) AS parts
  FROM device_logs d),
pos AS (SELECT table_name, map_from_entries(list((field, position))) AS fp
        FROM log_fields WHERE position IS NOT NULL GROUP BY table_name),
prep AS (
  SELECT l.*, CASE WHEN reg.table_name IS NOT NULL THEN lower(l.type) END AS "table",
         len(l.parts) AS n_fields, reg.k AS expected, pos.fp
  FROM lines l LEFT JOIN reg ON reg.table_name = l.type LEFT JOIN pos ON pos.table_name = l.type),
wf AS (SELECT * FROM prep WHERE "table" IS NOT NULL AND n_fields = expected)
"""

_PHONE_SQL = "replace(parts[fp['phone']], '+86', '')"
_MOBILE_FAIL = f"NOT {_sql_ok(_PHONE_SQL, _MOBILE)}"
_MAC_FAIL = f"NOT {_sql_ok("parts[fp['phone_mac']]", _MAC)}"
_LON_FAIL = f"NOT {_sql_ok("parts[fp['longitude']]", _LON)}"
_LAT_FAIL = f"NOT {_sql_ok("parts[fp['latitude']]", _LAT)}"

_ERRORS = f"""CASE WHEN type IS NULL THEN [10010] WHEN "table" IS NULL THEN [10011]
  WHEN n_fields <> expected THEN [10001]
  ELSE list_sort(list_filter([
    CASE WHEN "table" = 'wechat' AND {_MOBILE_FAIL} THEN 10007 END,
    CASE WHEN {_MAC_FAIL} THEN 10003 END,
    CASE WHEN {_LON_FAIL} THEN 10012 END,
    CASE WHEN {_LAT_FAIL} THEN 10013 END], lambda x: x IS NOT NULL)) END"""

ROUTE_BY_FILENAME_SQL = """
WITH names AS (SELECT DISTINCT filename FROM device_logs),
r AS (SELECT filename, CASE WHEN strpos(filename, '_') > 0 THEN split_part(filename, '_', 1) END AS type FROM names)
SELECT filename, type,
       CASE WHEN type IN (SELECT table_name FROM log_fields) THEN lower(type) END AS "table",
       CAST(CASE WHEN type IS NULL THEN 10010 WHEN type NOT IN (SELECT table_name FROM log_fields) THEN 10011 END AS INTEGER) AS error_code
FROM r
"""

PARSE_RECORDS_SQL = PREPARED_LINES_SQL + """
SELECT absolute_filename, delivered_at, value, "table", CAST(n_fields AS INTEGER) AS n_fields,
       map_from_entries(list_transform(list_filter(map_entries(fp), lambda e: e.value <= n_fields),
                                       lambda e: {'k': e.key, 'v': parts[e.value]})) AS record
FROM prep WHERE "table" IS NOT NULL
"""

CHECK_FIELD_COUNT_SQL = PREPARED_LINES_SQL + """
SELECT absolute_filename, delivered_at, value, CAST(n_fields AS INTEGER) AS n_fields,
       CAST(CASE WHEN n_fields <> expected THEN 10001 END AS INTEGER) AS error_code
FROM prep WHERE "table" IS NOT NULL
"""

ADD_INGEST_METADATA_SQL = PREPARED_LINES_SQL + """
SELECT value, "table", CAST(floor(epoch(delivered_at)) AS BIGINT) AS rksj, filename, absolute_filename
FROM prep WHERE "table" IS NOT NULL
"""

SPLIT_VALID_SQL = PREPARED_LINES_SQL + f"""
SELECT absolute_filename, delivered_at, value, "table", errors, len(errors) = 0 AS good
FROM (SELECT *, {_ERRORS} AS errors FROM prep)
"""

REJECT_SUMMARY_SQL = PREPARED_LINES_SQL + f"""
SELECT CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) AS day, "table", code, count(*) AS lines
FROM (SELECT delivered_at, "table", unnest(list_distinct(errors)) AS code
      FROM (SELECT *, {_ERRORS} AS errors FROM prep))
GROUP BY ALL
"""

VALIDATE_MOBILE_SQL = PREPARED_LINES_SQL + f"""
SELECT absolute_filename, delivered_at, value, parts[fp['phone']] AS phone,
       CAST(CASE WHEN {_MOBILE_FAIL} THEN 10007 END AS INTEGER) AS error_code
FROM wf WHERE "table" = 'wechat'
"""

VALIDATE_MAC_SQL = PREPARED_LINES_SQL + f"""
SELECT absolute_filename, delivered_at, value, parts[fp['phone_mac']] AS phone_mac,
       CAST(CASE WHEN {_MAC_FAIL} THEN 10003 END AS INTEGER) AS error_code
FROM wf
"""

VALIDATE_COORDINATES_SQL = PREPARED_LINES_SQL + f"""
SELECT absolute_filename, delivered_at, value, parts[fp['longitude']] AS longitude, parts[fp['latitude']] AS latitude,
       list_filter([CASE WHEN {_LON_FAIL} THEN 10012 END, CASE WHEN {_LAT_FAIL} THEN 10013 END],
                   lambda x: x IS NOT NULL) AS errors
FROM wf
"""

VALIDATE_REQUIRED_SQL = PREPARED_LINES_SQL + f"""
SELECT absolute_filename, delivered_at, value, parts[fp['device_number']] AS device_number,
       CAST(CASE WHEN {_sql_blank("parts[fp['device_number']]")} THEN 10014 END AS INTEGER) AS error_code
FROM wf
"""

VALIDATE_CAPTURE_TIME_SQL = PREPARED_LINES_SQL + f"""
SELECT absolute_filename, delivered_at, value, parts[fp['collect_time']] AS collect_time,
       CAST(CASE WHEN NOT {_sql_ok("parts[fp['collect_time']]", _CAPTURE)} THEN 10019 END AS INTEGER) AS error_code
FROM wf
"""

VALIDATE_EMAIL_SQL = PREPARED_LINES_SQL + f"""
SELECT absolute_filename, delivered_at, value, parts[fp['send_mail']] AS send_mail,
       CAST(CASE WHEN NOT {_sql_ok("parts[fp['send_mail']]", _EMAIL)} THEN 10004 END AS INTEGER) AS error_code
FROM wf WHERE "table" = 'mail'
"""

VALIDATE_TIME_RANGE_SQL = PREPARED_LINES_SQL + f"""
, t AS (
  SELECT absolute_filename, delivered_at, value, parts[fp['send_time']] AS "start", parts[fp['accept_time']] AS "end",
         {_sql_blank("parts[fp['send_time']]")} AS sb, {_sql_blank("parts[fp['accept_time']]")} AS eb,
         {_sql_ok("parts[fp['send_time']]", _CAPTURE)} AS s_ok, {_sql_ok("parts[fp['accept_time']]", _CAPTURE)} AS e_ok
  FROM wf WHERE "table" = 'mail'),
u AS (
  SELECT *, s_ok AND e_ok AND (length("start") <> length("end") OR "end" < "start") AS disorder FROM t)
SELECT absolute_filename, delivered_at, value, "start", "end",
  CASE WHEN sb AND eb THEN [10015, 10016]
       WHEN sb <> eb THEN []::INTEGER[]
       ELSE list_filter([CASE WHEN NOT s_ok OR disorder THEN 10015 END,
                         CASE WHEN NOT e_ok OR disorder THEN 10016 END], lambda x: x IS NOT NULL) END AS errors
FROM u
"""

NORMALIZE_TIMESTAMPS_SQL = PREPARED_LINES_SQL + """
, t AS (
  SELECT absolute_filename, delivered_at, value, parts[fp['collect_time']] AS collect_time,
         CASE WHEN regexp_full_match(parts[fp['collect_time']], '[0-9]{10}') THEN CAST(parts[fp['collect_time']] AS BIGINT)
              WHEN regexp_full_match(parts[fp['collect_time']], '[0-9]{14}')
                   AND strftime(try_strptime(parts[fp['collect_time']], '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S') = parts[fp['collect_time']]
              THEN CAST(epoch(try_strptime(parts[fp['collect_time']], '%Y%m%d%H%M%S')) AS BIGINT) END AS secs
  FROM wf)
SELECT absolute_filename, delivered_at, value, collect_time, coalesce(secs, 0) AS epoch_seconds,
       CASE WHEN secs IS NOT NULL THEN to_timestamp(secs) END AS ts
FROM t
"""

ARCHIVE_RAW_SQL = """
SELECT CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date,
       array_to_string(list_filter(string_split(absolute_filename, '/')[1:-2], lambda x: x <> '')[3:], '/') AS sub_path,
       filename, value
FROM device_logs
"""

DROP_REDELIVERED_FILES_SQL = """
WITH first AS (
  SELECT absolute_filename, min(delivered_at) AS delivered_at
  FROM (SELECT DISTINCT absolute_filename, delivered_at FROM device_logs)
  GROUP BY absolute_filename, CAST(delivered_at AT TIME ZONE 'UTC' AS DATE))
SELECT d.absolute_filename, d.delivered_at, d.filename, d.value
FROM device_logs d SEMI JOIN first f
  ON f.absolute_filename = d.absolute_filename AND f.delivered_at = d.delivered_at
"""

AUDIT_FORMATS_SQL = PREPARED_LINES_SQL + f"""
, pairs(tbl, col, fmt, pos, pat) AS (VALUES
  ('wechat', 'phone_mac', 'mac', 5, '{_MAC}'), ('mail', 'phone_mac', 'mac', 5, '{_MAC}'),
  ('wechat', 'device_mac', 'mac', 6, '{_MAC}'), ('mail', 'device_mac', 'mac', 6, '{_MAC}'),
  ('wechat', 'longitude', 'longitude', 3, '{_LON}'), ('mail', 'longitude', 'longitude', 3, '{_LON}'),
  ('wechat', 'latitude', 'latitude', 4, '{_LAT}'), ('mail', 'latitude', 'latitude', 4, '{_LAT}'),
  ('wechat', 'collect_time', 'capture_time', 8, '{_CAPTURE}'), ('mail', 'collect_time', 'capture_time', 8, '{_CAPTURE}'),
  ('wechat', 'imei', 'imei', 1, '{_IMEI}'), ('mail', 'imei', 'imei', 1, '{_IMEI}'),
  ('wechat', 'imsi', 'imsi', 2, '{_IMSI}'), ('mail', 'imsi', 'imsi', 2, '{_IMSI}'),
  ('wechat', 'phone', 'mobile', 10, '{_MOBILE}'), ('mail', 'send_mail', 'email', 9, '{_EMAIL}')),
v AS (
  SELECT p.tbl, p.col, p.fmt, {_sql_blank('w.parts[w.fp[p.col]]')} AS blank,
         coalesce(regexp_full_match(CASE WHEN p.fmt = 'mobile' THEN replace(w.parts[w.fp[p.col]], '+86', '')
                                         ELSE w.parts[w.fp[p.col]] END, p.pat), false) AS ok
  FROM wf w JOIN pairs p ON p.tbl = w."table" AND w.fp[p.col] IS NOT NULL)
SELECT tbl AS "table", col AS "column", fmt AS "format",
       count(*) FILTER (WHERE NOT blank AND ok) AS valid,
       count(*) FILTER (WHERE NOT blank AND NOT ok) AS invalid,
       count(*) FILTER (WHERE blank) AS blank
FROM v GROUP BY ALL
"""

OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS messages
FROM log_messages GROUP BY topic, "partition"
"""

DELIVERY_QUALITY_SQL = PREPARED_LINES_SQL + f"""
, checked AS (SELECT absolute_filename, delivered_at, len({_ERRORS}) = 0 AS good FROM prep),
first AS (
  SELECT absolute_filename, min(delivered_at) AS delivered_at
  FROM (SELECT DISTINCT absolute_filename, delivered_at FROM device_logs)
  GROUP BY absolute_filename, CAST(delivered_at AT TIME ZONE 'UTC' AS DATE))
SELECT c.absolute_filename, c.delivered_at, count(*) AS lines,
       count(*) FILTER (WHERE good) AS good_lines, count(*) FILTER (WHERE NOT good) AS rejected_lines,
       (count(*) FILTER (WHERE NOT good)) / count(*) AS reject_rate,
       bool_and(f.absolute_filename IS NULL) AS redelivered
FROM checked c LEFT JOIN first f ON f.absolute_filename = c.absolute_filename AND f.delivered_at = c.delivered_at
GROUP BY c.absolute_filename, c.delivered_at
"""

def _sql_typed(expr: str, kind: str) -> str:
    t = _TRIM.format(x=expr)
    if kind == "long":
        return (f"CASE WHEN {t} = '' THEN 0 WHEN regexp_full_match({t}, '-?[0-9]+') "
                f"THEN TRY_CAST({t} AS BIGINT) END")
    return (f"CASE WHEN {t} = '' THEN 0.0 WHEN regexp_full_match({t}, '[-+]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


APPLY_FIELD_TYPES_SQL = PREPARED_LINES_SQL + f"""
, numeric AS (
  SELECT table_name, list({{'p': position, 't': field_type}}) AS fs
  FROM log_fields WHERE position IS NOT NULL AND field_type IN ('long', 'double') GROUP BY table_name),
checked AS (
  SELECT w.*, list_bool_and(list_transform(n.fs, lambda x:
           CASE WHEN x.t = 'long' THEN ({_sql_typed('w.parts[x.p]', 'long')}) IS NOT NULL
                ELSE ({_sql_typed('w.parts[x.p]', 'double')}) IS NOT NULL END)) AS ok
  FROM wf w LEFT JOIN numeric n ON n.table_name = w.type)
SELECT absolute_filename, delivered_at, value, "table", parts[fp['imei']] AS imei,
       {_sql_typed("parts[fp['longitude']]", 'double')} AS longitude,
       {_sql_typed("parts[fp['latitude']]", 'double')} AS latitude,
       {_sql_typed("parts[fp['collect_time']]", 'long')} AS collect_time
FROM checked WHERE coalesce(ok, true)
"""
