"""Parse delimited catalog, rating and tag lines into typed tables.

Each loader returns a :class:`Loaded`: the accepted rows, the rejected lines with a
reason, and an :class:`~pyspark.sql.Observation` whose ``rejected`` metric is filled
in by the first action on ``rows`` -- so counting rejects costs no extra pass over
the data. With ``on_error="fail"`` the first malformed line raises inside the job.

Rules (shared by all three kinds):
* fields are split on a literal delimiter; trailing empty fields count, fields past
  the expected count are ignored, fewer fields reject the line;
* trimming removes leading and trailing characters up to U+0020;
* integers are an optional minus and digits within 64 bits; decimals add an optional
  sign and fraction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelflow import schemas
from reelflow.functions.text import field, java_trim, parse_decimal, parse_long, split_fields

MOVIE_COLUMNS = ["mid"] + schemas.MOVIE_TEXT_COLUMNS


@dataclass
class Loaded:
    rows: DataFrame
    rejects: DataFrame
    observation: Observation

    def rejected_count(self) -> int:
        """Rejected lines, known once an action has run on ``rows``."""
        return int(self.observation.get.get("rejected", 0))


def _finish(parsed: DataFrame, reason: Column, out_cols: list[Column], kind: str,
            on_error: str, source_cols: list[str]) -> Loaded:
    parsed = parsed.withColumn("_reason", reason)
    if on_error == "fail":
        parsed = parsed.withColumn(
            "_reason",
            F.when(F.col("_reason").isNotNull(),
                   F.raise_error(F.concat(F.lit(f"malformed {kind} line: "), F.col("_reason"))))
            .otherwise(F.col("_reason")),
        )
    elif on_error != "reject":
        raise ValueError("on_error must be 'reject' or 'fail'")
    obs = Observation(f"{kind}_load")
    observed = parsed.observe(obs, F.count_if(F.col("_reason").isNotNull()).alias("rejected"),
                              F.count(F.lit(1)).alias("lines"))
    rows = observed.where(F.col("_reason").isNull()).select(*out_cols)
    rejects = parsed.where(F.col("_reason").isNotNull()).select(*source_cols, F.col("_reason").alias("reason"))
    return Loaded(rows, rejects, obs)


def _source_cols(lines: DataFrame, value_col: str) -> list[str]:
    return [value_col] + (["filename"] if "filename" in lines.columns else [])


def load_catalog(lines: DataFrame, value_col: str = "value", delimiter: str = "^",
                 on_error: str = "reject") -> Loaded:
    """Caret-separated catalog lines to movie rows: ten trimmed fields, an integer id."""
    p = lines.withColumn("_p", split_fields(value_col, delimiter))
    p = p.withColumn("_mid", parse_long(java_trim(field(F.col("_p"), 1))))
    reason = (F.when(F.size("_p") < 10, F.lit("fewer than 10 fields"))
              .when(F.col("_mid").isNull(), F.lit("mid is not an integer")))
    out = [F.col("_mid").alias("mid")] + [
        java_trim(field(F.col("_p"), i + 2)).alias(c) for i, c in enumerate(schemas.MOVIE_TEXT_COLUMNS)
    ]
    return _finish(p, reason, out, "catalog", on_error, _source_cols(lines, value_col))


def load_ratings(lines: DataFrame, value_col: str = "value", delimiter: str = ",",
                 on_error: str = "reject") -> Loaded:
    """``uid,mid,score,timestamp`` lines; the first three are trimmed, the timestamp is not."""
    p = lines.withColumn("_p", split_fields(value_col, delimiter))
    p = p.withColumns({
        "_uid": parse_long(java_trim(field(F.col("_p"), 1))),
        "_mid": parse_long(java_trim(field(F.col("_p"), 2))),
        "_score": parse_decimal(java_trim(field(F.col("_p"), 3))),
        "_ts": parse_long(field(F.col("_p"), 4)),
    })
    reason = (F.when(F.size("_p") < 4, F.lit("fewer than 4 fields"))
              .when(F.col("_uid").isNull(), F.lit("uid is not an integer"))
              .when(F.col("_mid").isNull(), F.lit("mid is not an integer"))
              .when(F.col("_score").isNull(), F.lit("score is not a number"))
              .when(F.col("_ts").isNull(), F.lit("timestamp is not an integer")))
    out = [F.col("_uid").alias("uid"), F.col("_mid").alias("mid"),
           F.col("_score").alias("score"), F.col("_ts").alias("timestamp")]
    return _finish(p, reason, out, "ratings", on_error, _source_cols(lines, value_col))


def load_tags(lines: DataFrame, value_col: str = "value", delimiter: str = ",",
              on_error: str = "reject") -> Loaded:
    """``uid,mid,tag,timestamp`` lines; the tag is kept exactly, the timestamp is untrimmed.

    A tag containing the delimiter shifts its tail into the timestamp field, so such a
    line is rejected unless that tail happens to be an integer.
    """
    p = lines.withColumn("_p", split_fields(value_col, delimiter))
    p = p.withColumns({
        "_uid": parse_long(java_trim(field(F.col("_p"), 1))),
        "_mid": parse_long(java_trim(field(F.col("_p"), 2))),
        "_ts": parse_long(field(F.col("_p"), 4)),
    })
    reason = (F.when(F.size("_p") < 4, F.lit("fewer than 4 fields"))
              .when(F.col("_uid").isNull(), F.lit("uid is not an integer"))
              .when(F.col("_mid").isNull(), F.lit("mid is not an integer"))
              .when(F.col("_ts").isNull(), F.lit("timestamp is not an integer")))
    out = [F.col("_uid").alias("uid"), F.col("_mid").alias("mid"),
           field(F.col("_p"), 3).alias("tag"), F.col("_ts").alias("timestamp")]
    return _finish(p, reason, out, "tags", on_error, _source_cols(lines, value_col))


def lines_of_kind(lines: DataFrame, kind: str, filename_col: str = "filename") -> DataFrame:
    """Lines of files whose name starts with ``kind`` (movies, ratings or tags)."""
    return lines.where(F.col(filename_col).startswith(kind))


LOADERS = {"movies": load_catalog, "ratings": load_ratings, "tags": load_tags}


def _sql_trim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _sql_long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def _sql_decimal(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[-+]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({x} AS DOUBLE) END"


LOAD_CATALOG_SQL = f"""
WITH l AS (SELECT string_split(value, '^') AS p FROM upload_lines WHERE starts_with(filename, 'movies')),
     t AS (SELECT p, {_sql_long(_sql_trim('p[1]'))} AS mid FROM l WHERE len(p) >= 10)
SELECT mid, {', '.join(f"{_sql_trim(f'p[{i + 2}]')} AS {c}" for i, c in enumerate(schemas.MOVIE_TEXT_COLUMNS))}
FROM t WHERE mid IS NOT NULL
"""

LOAD_RATINGS_SQL = f"""
WITH l AS (SELECT string_split(value, ',') AS p FROM upload_lines WHERE starts_with(filename, 'ratings')),
     t AS (SELECT {_sql_long(_sql_trim('p[1]'))} AS uid, {_sql_long(_sql_trim('p[2]'))} AS mid,
                  {_sql_decimal(_sql_trim('p[3]'))} AS score, {_sql_long('p[4]')} AS "timestamp"
           FROM l WHERE len(p) >= 4)
SELECT * FROM t
WHERE uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND "timestamp" IS NOT NULL
"""

LOAD_TAGS_SQL = f"""
WITH l AS (SELECT string_split(value, ',') AS p FROM upload_lines WHERE starts_with(filename, 'tags')),
     t AS (SELECT {_sql_long(_sql_trim('p[1]'))} AS uid, {_sql_long(_sql_trim('p[2]'))} AS mid,
                  p[3] AS tag, {_sql_long('p[4]')} AS "timestamp"
           FROM l WHERE len(p) >= 4)
SELECT * FROM t WHERE uid IS NOT NULL AND mid IS NOT NULL AND "timestamp" IS NOT NULL
"""
