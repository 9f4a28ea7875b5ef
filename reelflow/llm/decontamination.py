"""Benchmark items that training documents contain.

An item is short and a document may be long, so the items are partitioned by size, and each
size class is sought in document windows of its own scale: blocks of as many five-word
shingles as the class's largest item, each taken with the next block. A contained item then
makes up a good part of some window, and their MinHash signatures share a value. Each
document that shares one is checked exactly: which part of the item's shingles does the
whole document contain?
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import stored
from reelflow.llm.textbytes import ALPHANUMERIC, LOWER, mix, shingles, slices, utf8, words

WIDTH = 5
CONTAINMENT = 0.8
#: Items that one pass over the documents looks for; it bounds what each task receives.
ITEMS_PER_PASS = 20_000
_FUNCTIONS = 64
_FACTORS = mix(np.arange(1, _FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)
_SALTS = mix(np.arange(1001, 1001 + _FUNCTIONS, dtype=np.uint64))
_FILTER_SHIFT = np.uint64(64 - 24)


def _text_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of lower-cased words of letters and digits, and the bounds of each text."""
    found = words(LOWER[data], offsets, ALPHANUMERIC)
    hashes, first = shingles(found, WIDTH)
    return hashes, np.searchsorted(first, found.bounds)


def _cut(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each block of up to ``size`` entries begins, and the bounds of each text's blocks."""
    blocks = -(-np.diff(bounds) // size)
    ends = np.concatenate([[0], np.cumsum(blocks)])
    inside = np.arange(ends[-1]) - np.repeat(ends[:-1], blocks)
    return np.repeat(bounds[:-1], blocks) + inside * size, ends


@dataclass
class SizeClass:
    """Signature values of the items of one size class, and the item each belongs to."""

    size: int
    values: np.ndarray
    items: np.ndarray
    filter: np.ndarray

    @classmethod
    def of(cls, size: int, numbers: list[int], sets: list[np.ndarray]) -> SizeClass:
        values = np.concatenate([(sets[n][None, :] * _FACTORS[:, None]).min(1) ^ _SALTS for n in numbers])
        order = np.argsort(values)
        table = np.zeros(1 << 24, bool)
        table[values >> _FILTER_SHIFT] = True
        return cls(size, values[order], np.repeat(numbers, _FUNCTIONS)[order], table)

    def collisions(self, signatures: np.ndarray, texts: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs with a common signature value."""
        keys = signatures ^ _SALTS[:, None]
        function, window = np.nonzero(self.filter[keys >> _FILTER_SHIFT])
        keys = keys[function, window]
        low, high = np.searchsorted(self.values, keys), np.searchsorted(self.values, keys, "right")
        hit = np.flatnonzero(high > low)
        return {(int(texts[window[h]]), int(i)) for h in hit for i in self.items[low[h] : high[h]]}


@dataclass
class ItemIndex:
    """The items of one pass: ids, exact shingle sets and signatures by size class."""

    ids: list
    sets: list[np.ndarray]
    classes: list[SizeClass]

    @classmethod
    def build(cls, ids: list, texts: list[str | None]) -> ItemIndex:
        hashes, bounds = _text_shingles(*utf8(pa.array(texts, pa.string())))
        sizes = np.diff(bounds)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        by_size: dict[int, list[int]] = {}
        for number in np.flatnonzero(sizes).tolist():
            by_size.setdefault(max(8, 1 << int(sizes[number] - 1).bit_length()), []).append(number)
        return cls(ids, sets, [SizeClass.of(size, by_size[size], sets) for size in sorted(by_size)])

    def search(self, data: np.ndarray, offsets: np.ndarray, least: float) -> list[list[tuple]]:
        """For each text, the items it contains to at least the part ``least``."""
        found: list[list[tuple]] = [[] for _ in offsets[1:]]
        hashes, bounds = _text_shingles(data, offsets)
        if not len(hashes) or not self.classes:
            return found
        unit = self.classes[0].size
        starts, blocks = _cut(bounds, unit)
        minima = np.stack([np.minimum.reduceat(hashes * factor, starts) for factor in _FACTORS])
        pairs: set[tuple[int, int]] = set()
        for items in self.classes:
            starts, ends = _cut(blocks, items.size // unit)
            signatures = np.minimum.reduceat(minima, starts, axis=1)
            texts = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            same = np.flatnonzero(texts[1:] == texts[:-1])
            windows = signatures.copy()
            windows[:, same] = np.minimum(signatures[:, same], signatures[:, same + 1])
            pairs |= items.collisions(windows, texts)
        for text, item in sorted(pairs):
            part = float(np.isin(self.sets[item], hashes[bounds[text] : bounds[text + 1]]).mean())
            if part >= least:
                found[text].append((self.ids[item], part))
        return found


def _passes(items: DataFrame) -> Iterator[ItemIndex]:
    """The items in parts of bounded size."""
    items = items.select("item_id", "text")
    parts = items.count() // ITEMS_PER_PASS + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield ItemIndex.build([r.item_id for r in rows], [r.text for r in rows])


def _contained(text: Column, docs: DataFrame, index: ItemIndex, least: float) -> Column:
    sent = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("array<struct<item_id: long, containment: double>>")
    def of_batch(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        found = []
        for a, b in slices(offsets):
            found += sent.value.search(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], least)
        rows = [[{"item_id": i, "containment": c} for i, c in row] for row in found]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

    return of_batch(text)


def find_items(docs: DataFrame, items: DataFrame, least: float = CONTAINMENT) -> DataFrame:
    """``doc_id, item_id, containment`` of each document (``doc_id, text``) and item
    (``item_id, text``) where the document has at least the part ``least`` of the item's
    five-word shingles.

    Words are runs of letters and digits, A-Z lower-cased. An item of fewer than five words
    has no shingle and is never found; a null text is empty. Repeated rows give repeated
    results. Without items or documents there are no rows.
    """
    found = None
    for index in _passes(items):
        part = docs.select("doc_id", F.explode(_contained(docs["text"], docs, index, least)).alias("hit"))
        part = stored(part.select("doc_id", "hit.item_id", "hit.containment"), "benchmark-hits")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, least: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` that contain no item in the sense of ``find_items``, whole."""
    for number, index in enumerate(_passes(items)):
        docs = stored(docs, "partly-decontaminated") if number else docs
        docs = docs.where(F.size(_contained(docs["text"], docs, index, least)) == 0)
    return docs
