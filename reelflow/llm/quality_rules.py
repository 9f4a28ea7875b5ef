"""Document quality: word and repetition counts, then bands of n-gram perplexity per language.

A Kneser-Ney model per language, counted over the whole corpus, gives every text its
perplexity per byte. Text far above its language's usual range is noise or another language;
text far below repeats itself or a template.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm import kneser_ney
from reelflow.llm.storage import stored, without_ids
from reelflow.llm.textbytes import WHITE_SPACE, byte_set, shingles, slices, span_hashes, utf8, words

ORDER = 5
#: Interquartile ranges that a text's log-perplexity may lie beyond its language's quartiles.
BAND_WIDTH = 3.0
MIN_WORDS = 50
_SYMBOLS = byte_set(b"#*$%&|<>")
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])


def _repeated(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether a hash occurs twice or more with the same owner."""
    keys = hashes ^ (owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    found = words(data, offsets, ~WHITE_SPACE)
    in_word = ~WHITE_SPACE[data] & ((data & 0xC0) != 0x80)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[filled], ends[filled]
    texts = np.searchsorted(offsets, starts, "right") - 1
    order = np.lexsort((lines := span_hashes(data, starts, ends), texts))
    again = (lines[order][1:] == lines[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    triples, first = shingles(found, 3)
    covered = np.zeros(len(found.hashes), bool)
    twice = first[_repeated(triples, found.texts()[first])]
    for step in range(3):
        covered[twice + step] = True
    return [
        np.diff(found.bounds),
        _per_text(in_word, offsets),
        _per_text(_SYMBOLS[data], offsets),
        np.bincount(texts[order][1:][again], minlength=len(offsets) - 1),
        _per_text(covered, found.bounds),
    ]


def text_counts(text: Column) -> Column:
    """A struct of counts over a whole text; a null text counts as empty.

    Words are separated by ASCII white space. ``word_chars`` is their code points,
    ``n_symbols`` the characters of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that
    equal an earlier line, ``n_repeat_words`` the words inside three-word sequences that the
    text has at least twice.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNTS))
    def of_batch(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        parts = [_measure(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets)]
        columns = [np.concatenate(column) for column in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(_COUNTS)
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], _COUNTS)

    return of_batch(text)


def _language(docs: DataFrame) -> Column:
    return F.coalesce(docs["lang"], F.lit("")).alias("grp")


def _log_likelihood(model: Broadcast) -> Callable[[Column, Column], Column]:
    """The sum over a text's n-grams that the model part covers, and the number of all."""

    @F.arrow_udf("total double, n_grams long")
    def of_batch(texts: pa.Array, languages: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        names = languages.to_pylist()
        seed = {name: kneser_ney.group_seed(name) for name in set(names)}
        seeds = np.array([seed[name] for name in names], np.uint64)
        totals, sizes = np.zeros(len(names)), np.zeros(len(names), np.int64)
        for a, b in slices(offsets):
            keys, bounds = kneser_ney.grams(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], ORDER)
            sizes[a:b] = np.diff(bounds)
            scores, own = np.zeros(len(keys)), np.flatnonzero(model.value.covers(keys))
            scores[own] = model.value.log_prob(np.repeat(seeds[a:b], sizes[a:b])[own], keys[own])
            totals[a:b] = np.diff(np.concatenate([[0], np.cumsum(scores)])[bounds])
        return pa.StructArray.from_arrays([pa.array(totals), pa.array(sizes)], ["total", "n_grams"])

    return of_batch


def judge(docs: DataFrame, band_width: float = BAND_WIDTH, min_words: int = MIN_WORDS, part_grams: int = kneser_ney.PART_GRAMS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text, lang``): the counts of ``text_counts``,
    ``log_perplexity``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or over half of them in repeated
    three-word sequences. ``kept``: not so, and the log-perplexity per byte lies within
    ``band_width`` interquartile ranges of the quartiles of the language's texts that pass the
    base rules. A null language counts as one more language. A text too short for a
    perplexity is kept or not by the base rules alone. No rows give no rows.

    The models grow with the corpus; every ``part_grams`` of their n-grams take one more pass
    over the texts, and equal texts of a language share the result.
    """
    texts = docs.select("doc_id", "text", _language(docs), F.xxhash64("text").alias("text_key"))
    scored, more = None, []
    for part in kneser_ney.fit(texts, ORDER, part_grams):
        sent = docs.sparkSession.sparkContext.broadcast(part)
        likelihood = _log_likelihood(sent)(F.col("text"), F.col("grp")).alias("likelihood")
        if scored is None:  # the first part's pass also counts words
            columns = "doc_id", "grp", "text_key", text_counts(F.col("text")).alias("counts"), likelihood
            scored = stored(texts.select(*columns).select("doc_id", "grp", "text_key", "counts.*", "likelihood.*"), "quality-scores")
        else:
            found = texts.select("grp", "text_key", likelihood).groupBy("grp", "text_key").agg(F.max("likelihood.total").alias("more"))
            more.append(stored(found, "quality-scores"))
        sent.unpersist()
    if more:
        rest = reduce(DataFrame.union, more).groupBy("grp", "text_key").agg(F.sum("more").alias("more"))
        scored = scored.join(rest, ["grp", "text_key"]).withColumn("total", F.col("total") + F.col("more"))
    scored = scored.withColumn("log_perplexity", F.when(F.col("n_grams") > 0, -F.col("total") / F.col("n_grams")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed)
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    bands = scored.where("NOT base_failed").groupBy("grp").agg(quartiles.alias("q"))
    slack = band_width * (F.col("q")[1] - F.col("q")[0])
    bands = bands.select("grp", (F.col("q")[0] - slack).alias("lower"), (F.col("q")[1] + slack).alias("upper"))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("lower"), F.col("upper")), F.lit(True))
    return scored.join(stored(bands, "perplexity-bands"), "grp", "left").select(
        "doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & inside).alias("kept"), "log_perplexity", "lower", "upper"
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, whole. Rows without an id stay; rows that
    share an id go together if one is rejected."""
    return without_ids(docs, judge(docs).where("NOT kept AND doc_id IS NOT NULL").select("doc_id"))
