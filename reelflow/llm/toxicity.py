"""Toxicity scores from class-conditional Kneser-Ney models.

Toxic and ordinary labelled texts each get their own n-gram counts on top of backoff counts
shared by the whole corpus. Where neither class knows an expression, both fall back to the
same shared probability and the rare expression says nothing. A text is judged by its
log-likelihood per byte under the toxic model minus that under the ordinary one, over the
whole text and over its most toxic short stretch, so a few words in a long text still show.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.kneser_ney import (
    HashArray,
    collect_counts,
    context_weights,
    count_grams,
    discounts,
    fit,
    grams,
    group_seed,
    own_share,
)
from reelflow.llm.textbytes import LOWER, mix, slices, utf8

#: Bytes of the longest n-grams that the classes share; their own have one more.
ORDER = 5
#: Most labelled texts that the class counts and the calibration use.
MAX_LABELLED = 100_000
STRETCHES = (8, 24, 80)


@dataclass
class Contrast:
    """How much likelier n-grams are in toxic than in ordinary text, as differences of
    log-probabilities. Where neither class has an n-gram, both continue with the same shared
    probability, and only the weights that they give to it differ."""

    grams: HashArray
    contexts: HashArray

    @classmethod
    def fit(cls, corpus: DataFrame, classes: DataFrame) -> Contrast:
        """From the n-grams of ``classes`` (``grp``: 1 if toxic, else 0; ``text``), a bounded
        sample, and the shared lower orders of the whole ``corpus`` (``grp``: empty)."""
        counted = collect_counts(count_grams(classes, ORDER + 1))
        keys = np.unique(np.concatenate([np.zeros(0, np.uint64), *(own for own, _ in counted.values())]))
        below, shorter = np.zeros(len(keys), np.float32), keys & np.uint64((1 << 8 * ORDER) - 1)
        for part in fit(corpus, ORDER):
            own = np.flatnonzero(part.covers(shorter))
            below[own] = part.log_prob(np.full(len(own), group_seed("")), shorter[own])
        contexts = np.unique(keys >> np.uint64(8))
        place = np.searchsorted(contexts, keys >> np.uint64(8))
        gram_difference, context_difference = np.zeros(len(keys)), np.zeros(len(contexts))
        for name, sign in (("1", 1), ("0", -1)):
            weight, likely = np.zeros(len(contexts)), below.astype(float)
            if name in counted:
                own, counts = counted[name]
                taken_off = discounts([int((counts == n).sum()) for n in (1, 2, 3, 4)])
                known, inside, freed = context_weights(own, counts, taken_off)
                weight[np.searchsorted(contexts, known)] = np.log(freed)
                likely += weight[place]
                at = np.searchsorted(keys, own)
                likely[at] = np.log(own_share(own, counts, taken_off) + freed[inside] * np.exp(below[at]))
            gram_difference += sign * likely
            context_difference += sign * weight
        return cls(HashArray(mix(keys), gram_difference), HashArray(mix(contexts), context_difference))

    def of(self, keys: np.ndarray) -> np.ndarray:
        found, known = self.grams.find(mix(keys))
        missing = np.flatnonzero(~known)
        weight, seen = self.contexts.find(mix(keys[missing] >> np.uint64(8)))
        found[missing] = np.where(seen, weight, 0)
        return found


def _features(model: Contrast, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: the mean difference of log-likelihoods over all its bytes, and over the
    stretches of several lengths where it is largest."""
    keys, bounds = grams(LOWER[data], offsets, ORDER + 1)
    total = np.concatenate([[0], np.cumsum(model.of(keys), dtype=np.float64)])
    sizes = np.diff(bounds)
    columns = [(total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(sizes, 1)]
    for length in STRETCHES:
        best = columns[0] * np.minimum(sizes / length, 1)  # a shorter text is one stretch
        long = np.flatnonzero(sizes >= length)
        if len(long):
            sums = np.append(total[length:] - total[:-length], -np.inf)
            edges = np.stack([bounds[long], bounds[long + 1] - length + 1], 1).ravel()
            best[long] = np.maximum.reduceat(sums, edges)[::2] / length
        columns.append(best)
    return np.stack([*columns, np.log1p(sizes)], 1)


def _evidence(model: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf("array<double>")
    def of_batch(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        parts = [
            _features(model.value, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets)
        ]
        return pa.array([row for part in parts for row in part.tolist()], pa.list_(pa.float64()))

    return of_batch


@dataclass
class Calibration:
    """Logistic regression on standardised evidence."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, evidence: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> Calibration:
        mean, scale = evidence.mean(0), evidence.std(0) + 1e-9
        inputs = np.column_stack([np.ones(len(labels)), (evidence - mean) / scale])
        weights = np.zeros(inputs.shape[1])
        for _ in range(30):  # Newton's method
            guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            slope = inputs.T @ (labels - guess) - penalty * weights
            curve = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + penalty * np.eye(len(weights))
            weights = weights + np.linalg.solve(curve, slope)
        return cls(mean, scale, weights)

    def column(self, evidence: Column) -> Column:
        total = F.lit(float(self.weights[0]))
        for i, (mean, scale, weight) in enumerate(zip(self.mean, self.scale, self.weights[1:])):
            total = total + (evidence[i] - float(mean)) / float(scale) * float(weight)
        return 1 / (1 + F.exp(-total))


def score(docs: DataFrame, labelled: DataFrame, most_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    ``labelled`` holds ``doc_id, toxic`` (0 or 1) of documents to learn from; of more than
    ``most_labelled``, those of the least id hash are used. A quarter of them calibrates the
    score and takes no part in the class counts. ``score`` is the probability of toxicity,
    ``predicted`` is 1 from 0.5 on. An empty or null text has no evidence and scores as such.
    Without labels of both classes all texts score 0.
    """
    spark = docs.sparkSession
    known = labelled.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit("labelled"))
    known = known.orderBy(order, "doc_id").limit(most_labelled).select(F.col("doc_id").alias("known_id"), "toxic")
    texts = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("known_id"))
    texts = texts.withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)

    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("text")
    classes = texts.where("NOT calibrates").select(F.col("toxic").cast("string").alias("grp"), lowered)
    model = spark.sparkContext.broadcast(Contrast.fit(docs.select(F.lit("").alias("grp"), lowered), classes))
    evidence = _evidence(model)
    sample = texts.where("calibrates").select("toxic", evidence(F.col("text")).alias("evidence")).toPandas()
    if sample["toxic"].nunique() < 2:
        chance = F.lit(0.0)
    else:
        calibration = Calibration.fit(np.stack(sample["evidence"]), sample["toxic"].to_numpy(float))
        chance = calibration.column(F.col("evidence"))
    scored = docs.select("doc_id", evidence(docs["text"]).alias("evidence")).select("doc_id", chance.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
