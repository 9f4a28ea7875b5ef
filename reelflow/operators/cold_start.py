"""Known items that resemble items the model has no vector for."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.functions.text import java_trim
from reelflow.operators.factors import DEFAULT_BLOCK_ROWS, block_pairs

FEATURE_COLUMNS = ("genres", "actors", "directors")
_CANDIDATES = T.StructType(
    [T.StructField("mid", T.LongType()), T.StructField("other_mid", T.LongType()), T.StructField("sim", T.DoubleType())]
)

COLD_START_NEIGHBOURS_SQL = r"""
WITH l AS (
  SELECT mid, 'g' AS kind, unnest(string_split(genres, '|')) AS label FROM movies
  UNION ALL SELECT mid, 'a', unnest(string_split(actors, '|')) FROM movies
  UNION ALL SELECT mid, 'd', unnest(string_split(directors, '|')) FROM movies),
f AS (SELECT DISTINCT mid, kind, lower(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS label FROM l),
s AS (SELECT * FROM f WHERE label <> ''),
n AS (SELECT mid, count(*) AS n FROM s GROUP BY mid),
known AS (SELECT id FROM item_factors WHERE list_max(list_transform(features, lambda x: abs(x))) > 0),
p AS (
  SELECT a.mid, b.mid AS other_mid, count(*) AS shared FROM s a JOIN s b ON a.kind = b.kind AND a.label = b.label
  WHERE a.mid NOT IN (SELECT id FROM known) AND b.mid IN (SELECT id FROM known) GROUP BY a.mid, b.mid),
r AS (
  SELECT p.mid, other_mid, shared / (x.n + y.n - shared) AS sim FROM p JOIN n x ON x.mid = p.mid JOIN n y ON y.mid = other_mid),
k AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY sim DESC, other_mid) AS rank FROM r)
SELECT mid, CAST(rank AS INTEGER) AS rank, other_mid, sim FROM k WHERE rank <= 10
"""


def item_features(movies: DataFrame) -> DataFrame:
    """``id, v``: each item's different labels over all its rows, as hashes.

    A label counts in lower case without surrounding white space, separately for each column.
    """
    texts = F.explode(F.create_map(*(part for name in FEATURE_COLUMNS for part in (F.lit(name), F.col(name)))))
    labels = movies.select(F.col("mid").alias("id"), texts.alias("kind", "text")).select(
        "id", "kind", F.explode(F.split("text", r"\|")).alias("label")
    )
    labels = labels.withColumn("label", F.lower(java_trim("label"))).where("label <> ''")
    return labels.groupBy("id").agg(F.collect_set(F.xxhash64("kind", "label")).alias("v"))


def _best_kernel(k: int):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        new, known = pdf[pdf["side"] == 0], pdf[pdf["side"] == 1].sort_values("id")
        if len(new) == 0 or len(known) == 0:
            return pd.DataFrame({"mid": [], "other_mid": [], "sim": []})
        sizes = known["v"].map(len).to_numpy()
        labels, owners = np.concatenate(known["v"].to_numpy()), np.repeat(np.arange(len(known)), sizes)
        order = np.argsort(labels, kind="stable")
        labels, owners, ids = labels[order], owners[order], known["id"].to_numpy(np.int64)
        found = []
        for mid, own in zip(new["id"], new["v"]):
            low, high = np.searchsorted(labels, own, "left"), np.searchsorted(labels, own, "right")
            shared = np.bincount(np.concatenate([owners[a:b] for a, b in zip(low, high)]), minlength=len(known))
            sims = shared / (sizes + len(own) - shared)
            best = np.argsort(-sims, kind="stable")[:k]  # known items are in order of id
            best = best[sims[best] > 0]
            found.append((np.full(len(best), mid), ids[best], sims[best]))
        return pd.DataFrame(dict(zip(_CANDIDATES.names, map(np.concatenate, zip(*found)))))

    return kernel


def cold_start_neighbours(movies: DataFrame, item_factors: DataFrame, k: int = 10, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``mid, rank, other_mid, sim``: for each item of ``movies`` without a vector (or with one of
    zeros), the ``k`` known items that share the largest part of their genres, actors and
    directors with it, equal ones by id. Items that share nothing are left out.

    Blocks of new and known items are compared, each keeping its best ``k``, so a genre that
    half the catalog has costs no join.
    """
    features = item_features(movies).checkpoint()
    vectors = item_factors.where(F.exists("features", lambda x: x != 0)).select("id")
    new, known = features.join(vectors, "id", "left_anti"), features.join(vectors, "id", "left_semi")
    local = block_pairs(new, known, _best_kernel(k), _CANDIDATES, block_rows)
    order = Window.partitionBy("mid").orderBy(F.desc("sim"), F.asc("other_mid"))
    ranked = local.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("mid", "rank", "other_mid", "sim")
