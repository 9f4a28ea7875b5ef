"""Rating and tag statistics: averages, counts, monthly counts, tag lists, co-grouping.

Every aggregation here is a hash aggregate with a map-side partial step, so a hot
item (one item may hold a large share of all ratings) is pre-combined inside each
input partition before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions import timekeys

AVERAGE_SCORES_SQL = """
SELECT mid, avg(score) AS avg
FROM ratings
GROUP BY mid
"""

RATING_COUNTS_SQL = """
SELECT mid, count(*) AS count
FROM ratings
GROUP BY mid
ORDER BY count DESC, mid
"""

MONTHLY_RATING_COUNTS_SQL = """
SELECT CAST(strftime(to_timestamp("timestamp") AT TIME ZONE 'UTC', '%Y%m') AS BIGINT) AS yearmonth,
       mid, count(*) AS count
FROM ratings
GROUP BY 1, 2
ORDER BY yearmonth DESC, count DESC, mid
"""

COLLECT_TAGS_SQL = """
SELECT mid, string_agg(tag, '|' ORDER BY tag COLLATE "C") AS tags
FROM (SELECT DISTINCT mid, tag FROM tags) t
GROUP BY mid
"""

COGROUP_BY_KEY_SQL = """
WITH r AS (SELECT mid, list(score ORDER BY score) AS scores FROM ratings GROUP BY mid),
     t AS (SELECT mid, list(tag ORDER BY tag COLLATE "C") AS tags FROM tags GROUP BY mid)
SELECT coalesce(r.mid, t.mid) AS mid,
       coalesce(r.scores, []::DOUBLE[]) AS scores,
       coalesce(t.tags, []::VARCHAR[]) AS tags
FROM r FULL OUTER JOIN t ON r.mid = t.mid
"""

ADD_TIME_BUCKETS_SQL = """
SELECT uid, mid, "timestamp",
       strftime(to_timestamp("timestamp") AT TIME ZONE 'UTC', '%Y%m') AS yyyymm,
       strftime(to_timestamp("timestamp") AT TIME ZONE 'UTC', '%Y%m%d') AS yyyymmdd,
       strftime(to_timestamp("timestamp") AT TIME ZONE 'UTC', '%Y%m%d%H') AS yyyymmddhh,
       strftime(to_timestamp("timestamp") AT TIME ZONE 'UTC', '%Y-%m-%d') AS day
FROM ratings
"""


def average_scores(ratings: DataFrame) -> DataFrame:
    """Plain mean score per item; every row counts, no minimum number of ratings."""
    return ratings.groupBy("mid").agg(F.avg("score").alias("avg"))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per item, most-rated first (ties by item id)."""
    return (ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("mid")))


def monthly_rating_counts(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rating rows per calendar month (``yyyyMM`` as a number, in ``tz``) and item, over all months."""
    return (ratings.select(timekeys.year_month("timestamp", tz).alias("yearmonth"), "mid")
            .groupBy("yearmonth", "mid").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("yearmonth"), F.desc("count"), F.asc("mid")))


def add_time_buckets(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Month, day, hour and date keys of each rating's epoch-second timestamp."""
    keys = timekeys.bucket_keys("timestamp", tz)
    return ratings.select("uid", "mid", "timestamp", *[c.alias(n) for n, c in keys.items()])


def collect_tags(tags: DataFrame) -> DataFrame:
    """Distinct tags per item (exact comparison), sorted by code point and joined with '|'.

    ``collect_set`` de-duplicates inside the partial aggregate, so repeated rows are
    dropped before the shuffle. Spark compares strings by UTF-8 bytes, which orders
    them by code point.
    """
    return (tags.groupBy("mid")
            .agg(F.concat_ws("|", F.array_sort(F.collect_set("tag"))).alias("tags")))


def cogroup_by_key(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per item, all scores and all tag texts side by side, duplicates kept; a missing side is []."""
    scores = ratings.groupBy("mid").agg(F.array_sort(F.collect_list("score")).alias("scores"))
    texts = tags.groupBy("mid").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    joined = scores.join(texts, "mid", "full_outer")
    return joined.select(
        "mid",
        F.coalesce("scores", F.array().cast("array<double>")).alias("scores"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
    )
