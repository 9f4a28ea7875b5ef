"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of hashed three-byte n-grams. Each language has
several centroids, found by clustering, so that different registers or scripts of one
language don't blur into one average. The centroid of highest cosine decides, and a text
farther from it than any text it was made from is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm.kneser_ney import grams
from reelflow.llm.textbytes import LOWER, slices, utf8

BITS = 15
CENTROIDS = 3
#: About how many different texts of one language the centroids are fitted on.
TEXTS_PER_LANGUAGE = 300
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
#: ASCII letters in lower case, bytes of other characters as they are, anything else a space.
_LETTERS = np.array([LOWER[b] if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def _counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature and dampened count of each different n-gram of each text."""
    keys, bounds = grams(_LETTERS[data], offsets, 3)
    features = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
    owned = np.sort(np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(bounds)) << np.uint64(BITS) | features)
    first = np.flatnonzero(np.concatenate([[True], owned[1:] != owned[:-1]])) if len(owned) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(owned)))
    owned = owned[first].astype(np.int64)
    return owned >> BITS, owned & ((1 << BITS) - 1), 1 + np.log(counts)


@dataclass
class Centroids:
    """Unit vectors by column, the language of each, its reach as a cosine, and feature weights."""

    languages: np.ndarray
    vectors: np.ndarray
    reach: np.ndarray
    idf: np.ndarray

    @classmethod
    def fit(cls, features: list[np.ndarray], weights: list[np.ndarray], languages: list[str]) -> Centroids:
        """From the different features of each text, their dampened counts and the text's language."""
        owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
        feature, weight = np.concatenate(features).astype(np.int64), np.concatenate(weights)
        idf = np.log((1 + len(features)) / (1 + np.bincount(feature, minlength=1 << BITS))) + 1
        names, vectors, reach = [], [], []
        for language in sorted(set(languages)):
            rows = np.flatnonzero(np.array(languages) == language)
            place = np.full(len(features), -1)
            place[rows] = np.arange(len(rows))
            own = place[owner] >= 0
            matrix = np.zeros((len(rows), 1 << BITS), np.float32)
            matrix[place[owner[own]], feature[own]] = weight[own] * idf[feature[own]]
            matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
            centres = matrix[np.linspace(0, len(rows) - 1, min(CENTROIDS, len(rows))).astype(int)]
            for _ in range(10):  # spherical k-means
                nearest = (matrix @ centres.T).argmax(1)
                sums = np.stack([matrix[nearest == k].sum(0) for k in range(len(centres))])
                norms = np.linalg.norm(sums, axis=1, keepdims=True)
                centres = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centres)
            cosines = matrix @ centres.T
            for k in np.unique(cosines.argmax(1)):
                names.append(language)
                vectors.append(centres[k])
                reach.append(cosines[cosines.argmax(1) == k, k].min())
        return cls(np.array(names, object), np.stack(vectors, 1).astype(np.float32), np.array(reach), idf)

    def nearest(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best centroid of each text and the cosine to it."""
        owner, feature, weight = _counts(data, offsets)
        weight = (weight * self.idf[feature]).astype(np.float32)
        cosines = np.zeros((len(offsets) - 1, self.vectors.shape[1]))
        if len(owner):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            dots = np.add.reduceat(self.vectors[feature] * weight[:, None], first, axis=0)
            cosines[owner[first]] = dots / np.sqrt(np.add.reduceat(weight**2, first))[:, None]
        return cosines.argmax(1), cosines.max(1)


@F.arrow_udf(T.StructType().add("features", T.ArrayType(T.IntegerType())).add("weights", T.ArrayType(T.FloatType())))
def _vector(texts: pa.Array) -> pa.Array:
    data, offsets = utf8(texts)
    parts = [(np.zeros(0, int),) * 3]
    for a, b in slices(offsets):
        owner, feature, weight = _counts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        parts.append((a + owner, feature, weight))
    owner, feature, weight = (np.concatenate(column) for column in zip(*parts))
    ends = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(v, kind)) for v, kind in ((feature, pa.int32()), (weight, pa.float32()))]
    return pa.StructArray.from_arrays(lists, ["features", "weights"])


def fit(labelled: DataFrame) -> Centroids | None:
    """Centroids from ``text, lang``; rows without a text or language are passed over.

    Of a language with more than ``TEXTS_PER_LANGUAGE`` different texts, those are used whose
    hash lies in a share of the range that holds about that many. The driver gets a vector of
    each, whose size is bounded however long the text.
    """
    place = F.xxhash64("text")
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct(place).alias("texts")).collect()
    if not sizes:
        return None
    last = {r.lang: min(2**63 - 1, int(2**64 * TEXTS_PER_LANGUAGE / max(r.texts, 1)) - 2**63) for r in sizes}
    limit = F.create_map(*[F.lit(x).cast("string" if isinstance(x, str) else "bigint") for pair in last.items() for x in pair])
    sample = known.where(place <= limit[F.col("lang")]).distinct()
    rows = sample.select("lang", place.alias("place"), _vector("text").alias("vector")).collect()
    rows.sort(key=lambda r: (r.lang, r.place))
    return Centroids.fit([np.array(r.vector.features, np.int32) for r in rows],
                         [np.array(r.vector.weights, np.float32) for r in rows], [r.lang for r in rows])


def predict(text: Column, centroids: Centroids | None, docs: DataFrame) -> Column:
    """A struct of ``lang_pred, score, rejected`` for a whole text.

    ``score`` is the cosine to the nearest centroid, from 0 to 1. A null text, or one without
    a letter, is ``und`` with score 0, and so is every text if there was nothing to learn from.
    A text of one or two letters has no n-gram and gets the first language with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def of_batch(texts: pa.Array) -> pa.Array:
        model, (data, offsets) = sent.value, utf8(texts)
        lettered = np.array([bool(_LETTER.search(t.as_py() or "")) for t in texts], bool) & (model is not None)
        names, scores, rejected = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), ~lettered
        for a, b in slices(offsets) if model is not None else ():
            best, cosine = model.nearest(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            names[a:b] = np.where(lettered[a:b], model.languages[best], UNDETERMINED)
            scores[a:b] = np.where(lettered[a:b], np.clip(cosine, 0, 1), 0)
            rejected[a:b] |= cosine < model.reach[best]
        columns = [pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    return of_batch(text)
