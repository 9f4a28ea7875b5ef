"""A live list of each day's most-rated items.

Two pieces of keyed streaming state stand behind the list: every rating seen so far, so that one
delivered again counts once however much later it comes, and the running totals of each day and
item. Totals only grow, so an item can enter a day's list only in a batch that changed its
totals. A batch therefore ranks its changed items against the stored list of the same days and
needs nothing else of the past; late ratings repair the lists of earlier days in the same way.

The state holds a row for each different rating. For a stream that runs for long, set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider, which keeps it on
disk. Each batch commits every partition of the state, so ``spark.sql.shuffle.partitions`` at the
first start should fit the expected number of ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelflow.operators import rescoring
from reelflow.streaming.jobs import start
from reelflow.streaming.sinks import latest_batch, read_batch, write_batch_once

DAY_SECONDS = 86_400
LIST_ROW = "day_start bigint, rank int, mid bigint, ratings bigint, mean_score double"


def daily_totals(messages: DataFrame) -> DataFrame:
    """``day_start, mid, ratings, mean_score`` over a stream of rating messages.

    Malformed messages don't count, and ratings equal in user, item, score and time count once.
    A rating belongs to the UTC day of its own time. Scores are summed as decimals, so the mean
    doesn't depend on the order of arrival.
    """
    ratings = rescoring.parse_rating_events(messages).select("uid", "mid", "score", "timestamp").dropDuplicates()
    day = F.col("timestamp") - F.pmod("timestamp", F.lit(DAY_SECONDS))
    total = F.sum(F.col("score").try_cast("decimal(28,10)"))
    return ratings.groupBy(day.alias("day_start"), "mid").agg(
        F.count("*").alias("ratings"), (total.cast("double") / F.count("*")).alias("mean_score"))


def repaired_lists(stored: DataFrame, changed: DataFrame, n: int = 10) -> DataFrame:
    """The stored lists after the totals of some items changed; ``changed`` replaces old totals.

    ``changed`` is read once, as each reading of a stream's batch would update its state again.
    """
    both = stored.drop("rank").withColumn("new", F.lit(False)).unionByName(changed.withColumn("new", F.lit(True)))
    totals = both.groupBy("day_start", "mid").agg(F.max_by(F.struct("ratings", "mean_score"), "new").alias("t")) \
        .select("day_start", "mid", "t.*")
    best = Window.partitionBy("day_start").orderBy(F.desc("ratings"), F.asc("mid"))
    ranked = totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("day_start", F.col("rank").cast("int"), "mid", "ratings", "mean_score")


def keep_daily_top_items(messages: DataFrame, root: str, checkpoint: str, n: int = 10,
                         trigger: str | None = "availableNow") -> StreamingQuery:
    """Keep the ``n`` most-rated items of every day under ``root``, updated after each batch.

    Each batch writes the whole list, which has at most ``n`` rows a day whatever the number of
    ratings, once for its batch id. A restart continues from the checkpoint.
    """
    spark = messages.sparkSession

    def write(changed: DataFrame, batch_id: int) -> None:
        stored = read_batch(spark, root, LIST_ROW, latest_batch(spark, root, before=batch_id))
        write_batch_once(repaired_lists(stored, changed, n), root, batch_id)

    writer = daily_totals(messages).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return start(writer.foreachBatch(write), trigger)


def read_daily_top_items(spark: SparkSession, root: str) -> DataFrame:
    """The lists as the newest batch left them."""
    return read_batch(spark, root, LIST_ROW, latest_batch(spark, root))
