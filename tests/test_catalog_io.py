"""Delivery loaders, stored-table writers and topic publishing."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, rows_of_spark
from reelflow.plans import catalog_io
from reelflow.sources import deliveries, tables


@pytest.mark.parametrize("job,sql", [
    (catalog_io.load_catalog, deliveries.LOAD_CATALOG_SQL),
    (catalog_io.load_ratings, deliveries.LOAD_RATINGS_SQL),
    (catalog_io.load_tags, deliveries.LOAD_TAGS_SQL),
], ids=["catalog", "ratings", "tags"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_loaders_match_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


def test_small_delivery_cases(spark):
    # Made-up delivery lines for the test, including malformed ones.
    lines = spark.createDataFrame([
        ("7^Paper Boats (1999)^ ^92 minutes^May 4, 2001^1999^English ^Adventure|Musical ^A One|B Two ^C Three", "movies_a.csv"),
        ("x7^short", "movies_a.csv"),
        ("8^a^b^c^d^e^f^g^h^i^extra", "movies_a.csv"),
        ("1,31,2.5,1260759144", "ratings_a.csv"),
        ("1, 31 ,2.5,1260759144 ", "ratings_a.csv"),
        ("15,7,slow 'but' fun,1138537770", "tags_a.csv"),
        ("15,7,slow, but fun,1138537770", "tags_a.csv"),
    ], "value string, filename string")
    cat = deliveries.load_catalog(deliveries.lines_of_kind(lines, "movies"))
    got = {r.mid: r for r in cat.rows.collect()}
    assert set(got) == {7, 8}
    assert got[7].descri == "" and got[7].language == "English" and got[7].genres == "Adventure|Musical"
    assert cat.rejected_count() == 1
    rat = deliveries.load_ratings(deliveries.lines_of_kind(lines, "ratings")).rows.collect()
    assert [(r.uid, r.mid, r.score, r.timestamp) for r in rat] == [(1, 31, 2.5, 1260759144)]
    tags = deliveries.load_tags(deliveries.lines_of_kind(lines, "tags")).rows.collect()
    assert [r.tag for r in tags] == ["slow 'but' fun"]
    with pytest.raises(Exception, match="malformed"):
        deliveries.load_ratings(deliveries.lines_of_kind(lines, "ratings"), on_error="fail").rows.collect()


def test_read_collection_rejects_other_types(spark, tmp_out):
    spark.createDataFrame([(1, 2, 3.0, 4)], "uid int, mid bigint, score double, timestamp bigint") \
        .write.parquet(tmp_out + "/r")
    from reelflow import schemas
    with pytest.raises(TypeError):
        tables.read_collection(spark, tmp_out + "/r", schemas.RATINGS, ["uid"])


def test_write_collection_replaces(spark, sf_dir):
    first = catalog_io.write_collection(spark, sf_dir)
    second = catalog_io.write_collection(spark, sf_dir)
    ratings = tables.read_table(spark, sf_dir, "ratings")
    assert rows_of_spark(second) == rows_of_spark(ratings)
    assert first.count() == second.count()


def test_failed_write_keeps_old_version(spark, tmp_out):
    path = tmp_out + "/t"
    tables.write_collection(spark.range(3), path)
    bad = spark.range(5).withColumn("x", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        tables.replace_table(bad, path)
    assert tables.read_current(spark, path).count() == 3


def test_write_clustered_layout(spark, sf_dir):
    back = catalog_io.write_clustered(spark, sf_dir, rows_per_file=1000)
    ratings = tables.read_table(spark, sf_dir, "ratings")
    assert rows_of_spark(back) == rows_of_spark(ratings)
    per_file = (back.withColumn("f", F.input_file_name())
                .groupBy("f").agg(F.min("mid").alias("lo"), F.max("mid").alias("hi"),
                                  F.count(F.lit(1)).alias("n")).orderBy("lo", "hi").collect())
    counts = {r.mid: r.c for r in ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("c")).collect()}
    for a, b in zip(per_file, per_file[1:]):
        assert a.hi <= b.lo
        if a.hi == b.lo:
            assert counts[a.hi] > 1000
    hot = max(counts, key=counts.get)
    assert back.where(F.col("mid") == hot).count() == counts[hot]
    # rows inside each file are sorted by mid
    files = back.withColumn("f", F.input_file_name()).select("f").distinct().collect()
    for f in files[:5]:
        mids = [r.mid for r in spark.read.parquet(f.f).select("mid").collect()]
        assert mids == sorted(mids)


def test_search_documents(spark, sf_dir):
    docs = catalog_io.write_search_documents(spark, sf_dir)
    con = duck(sf_dir)
    assert docs.count() == con.execute("select count(distinct mid) from movies").fetchone()[0]
    assert docs.select("mid").distinct().count() == docs.count()
    want = dict(con.execute("""select mid, string_agg(tag, '|' order by tag collate "C")
        from (select distinct t.mid, t.tag from tags t join movies m on m.mid=t.mid) group by mid""").fetchall())
    got = {r.mid: r.tags for r in docs.collect()}
    assert {k: v for k, v in got.items() if v is not None} == want


def test_load_uploads(spark, sf_dir):
    docs = catalog_io.load_uploads(spark, sf_dir)
    con = duck(sf_dir)
    mids = {r[0] for r in con.execute(f"select distinct mid from ({deliveries.LOAD_CATALOG_SQL})").fetchall()}
    assert {r.mid for r in docs.collect()} == mids


def test_publish_table_round_trip(spark, sf_dir):
    msgs = catalog_io.publish_table(spark, sf_dir)
    movies = tables.read_table(spark, sf_dir, "movies")
    assert msgs.count() == movies.count()
    parsed = sorted(tuple(sorted(json.loads(r.value).items())) for r in msgs.collect())
    want = sorted(tuple(sorted((k, str(v)) for k, v in r.asDict().items() if v is not None))
                  for r in movies.collect())
    assert parsed == want


def test_write_topic_values(spark, sf_dir):
    back = catalog_io.write_topic(spark, sf_dir)
    logs = tables.read_table(spark, sf_dir, "device_logs")
    assert sorted(r.v for r in back.select(F.col("value").cast("string").alias("v")).collect()) == \
        sorted(r.value for r in logs.collect())
    assert back.select("partition", "offset").distinct().count() == back.count()
    assert back.where(F.col("key").isNotNull()).count() == 0



@pytest.mark.parametrize("which", ["sf", "odd"])
def test_documents_match_sql(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(catalog_io.write_search_documents(spark, d), duck(d), catalog_io.WRITE_SEARCH_DOCUMENTS_SQL)
    assert_same(catalog_io.load_uploads(spark, d), duck(d), catalog_io.LOAD_UPLOADS_SQL)


def test_clustered_writer_spreads_a_hot_key(spark, tmp_out):
    rows = [(i, 1, 1.0, i) for i in range(2000)] + [(i, m, 2.0, i) for m in range(2, 50) for i in range(10)]
    df = spark.createDataFrame(rows, "uid bigint, mid bigint, score double, timestamp bigint")
    back = tables.write_clustered(df, tmp_out + "/c", "mid", rows_per_file=200)
    files = (back.withColumn("f", F.input_file_name()).groupBy("f")
             .agg(F.min("mid").alias("lo"), F.max("mid").alias("hi")).collect())
    hot_files = [r for r in files if r.lo <= 1 <= r.hi]
    assert len(hot_files) >= 2
    for m in range(2, 50):
        assert sum(1 for r in files if r.lo <= m <= r.hi) == 1
    assert back.count() == len(rows)
