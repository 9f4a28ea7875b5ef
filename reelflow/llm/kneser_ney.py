"""Modified Kneser-Ney language models over the bytes of UTF-8 text.

Spark counts the n-grams of whole texts; byte n-grams need no tokeniser and treat all
languages alike. The finished model is a set of sorted hash arrays with one entry per n-gram
that holds its full interpolated probability.

A model grows with its corpus, so it comes in parts of bounded size. A part has all n-grams
whose last byte follows certain byte pairs, with their contexts and lower orders: whatever the
probability of such an n-gram depends on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import stored
from reelflow.llm.textbytes import mix, slices, utf8

#: N-grams of the highest order in one part of a model, which takes about 30 bytes for each.
PART_GRAMS = 4_000_000
_FLUSH = 2_000_000
#: Sorted n-grams and their counts by group.
Groups = dict[str, tuple[np.ndarray, np.ndarray]]


def grams(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's n-grams of ``order`` (at most 7) bytes, packed into integers, and the
    bounds of each text's share. A text shorter than ``order`` bytes has none."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    packed = np.lib.stride_tricks.as_strided(padded[:8].view(">u8"), (len(data),), (1,)).astype(np.uint64)
    lengths = np.maximum(np.diff(offsets) - order + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    whole = np.ones(len(data), bool)
    for back in range(1, order):  # windows that reach into the next text
        at = offsets[1:] - back
        whole[at[at >= offsets[:-1]]] = False
    return packed[whole] >> np.uint64(64 - 8 * order), bounds


def _tally(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if weights is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if weights is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights


def count_grams(texts: DataFrame, order: int) -> DataFrame:
    """``grp, gram, n`` over all rows of ``texts`` (``grp, text``); a null text has no n-grams."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def rows(group: str) -> pa.RecordBatch:
            keys, counts = found.pop(group)
            return pa.RecordBatch.from_arrays(
                [pa.array([group] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)], ["grp", "gram", "n"]
            )

        for batch in batches:
            groups, (data, offsets) = np.array(batch.column(0).to_pylist(), object), utf8(batch.column(1))
            for low, high in slices(offsets):
                keys, bounds = grams(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], order)
                owner = np.repeat(groups[low:high], np.diff(bounds)) if len(set(groups[low:high])) > 1 else None
                for group in dict.fromkeys(groups[low:high]):
                    new = _tally(keys if owner is None else keys[owner == group])
                    old = found.get(group)
                    found[group] = new if old is None else _tally(*map(np.concatenate, zip(old, new)))
                    if len(found[group][0]) > _FLUSH:
                        yield rows(group)
        for group in list(found):
            yield rows(group)

    counted = texts.select("grp", "text").mapInArrow(tally, "grp string, gram long, n long")
    return counted.groupBy("grp", "gram").agg(F.sum("n").alias("n"))


class HashArray:
    """Values by 64-bit hash: sorted hashes, with an index over their leading bits."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64((1 << 64) - 1))
        self.values = np.append(values[order], 0).astype(np.float32)
        bits = max(1, len(hashes).bit_length())
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.hashes[:-1] >> self.shift, np.arange(1 << bits, dtype=np.uint64)).astype(np.int32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each hash and whether it is there."""
        at = self.first[hashes >> self.shift]
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        return self.values[at], self.hashes[at] == hashes


def group_seed(group: str) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(group))


def discounts(rarest: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many n-grams have the counts
    1, 2, 3 and 4."""
    one, two, three, four = (max(1, n) for n in rarest)
    share = one / (one + 2 * two)
    found = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return np.array([0, *(min(max(d, 0.2 * k), 0.95 * k) for k, d in enumerate(found, 1))])


@dataclass
class Model:
    """Log-probabilities by order, and the log-weight each context gives to the next lower
    order, for n-grams whose byte pair before the last byte is in the range ``pairs``."""

    pairs: tuple[int, int]
    probability: list[HashArray] = field(default_factory=list)
    backoff: list[HashArray] = field(default_factory=list)

    def covers(self, keys: np.ndarray) -> np.ndarray:
        pair = keys >> np.uint64(8) & np.uint64(0xFFFF)
        return (pair >= self.pairs[0]) & (pair <= self.pairs[1])

    def log_prob(self, seeds: np.ndarray, keys: np.ndarray, level: int | None = None) -> np.ndarray:
        """Log-probability of each n-gram's last byte after the bytes before it."""
        level = len(self.probability) if level is None else level
        if level == 0:
            return np.full(len(keys), -np.log(256), np.float32)
        found, known = self.probability[level - 1].find(mix(keys ^ seeds))
        missing = np.flatnonzero(~known)
        if len(missing):
            rest, owner = keys[missing], seeds[missing]
            weight, seen = self.backoff[level - 1].find(mix((rest >> np.uint64(8)) ^ owner))
            lower = self.log_prob(owner, rest & np.uint64((1 << 8 * (level - 1)) - 1), level - 1)
            found[missing] = np.where(seen, weight, 0) + lower
        return found

    def add_level(self, groups: Groups, taken_off: dict[str, np.ndarray]) -> None:
        """Adds the next higher order from each group's n-grams, their counts and discounts."""
        level = len(self.probability) + 1
        hashes, values, contexts, weights = ([np.zeros(0, t)] for t in (np.uint64, float, np.uint64, float))
        for group, (keys, counts) in groups.items():
            seed = group_seed(group)
            context, place, freed = context_weights(keys, counts, taken_off[group])
            lower = np.exp(self.log_prob(np.full(len(keys), seed), keys & np.uint64((1 << 8 * (level - 1)) - 1), level - 1))
            values.append(np.log(own_share(keys, counts, taken_off[group]) + freed[place] * lower))
            hashes.append(mix(keys ^ seed))
            contexts.append(mix(context ^ seed))
            weights.append(np.log(freed))
        self.probability.append(HashArray(np.concatenate(hashes), np.concatenate(values)))
        self.backoff.append(HashArray(np.concatenate(contexts), np.concatenate(weights)))


def _contexts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different contexts of sorted n-grams, where each begins, and the sum of its counts."""
    context = keys >> np.uint64(8)
    first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))[: len(keys)]
    return context[first], first, np.add.reduceat(counts, first) if len(keys) else counts


def context_weights(keys: np.ndarray, counts: np.ndarray, taken_off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The contexts of sorted n-grams, the place of each n-gram's context among them, and the
    probability that each context leaves to the lower order."""
    contexts, first, totals = _contexts(keys, counts)
    freed = np.add.reduceat(taken_off[np.minimum(counts, 3)], first) if len(keys) else np.zeros(0)
    return contexts, np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys)))), freed / totals


def own_share(keys: np.ndarray, counts: np.ndarray, taken_off: np.ndarray) -> np.ndarray:
    """The part of each sorted n-gram's probability that comes from its own discounted count."""
    _, first, totals = _contexts(keys, counts)
    return (counts - taken_off[np.minimum(counts, 3)]) / np.repeat(totals, np.diff(np.append(first, len(keys))))


def collect_counts(counted: DataFrame) -> Groups:
    """Each group's n-grams in order, with counts; only for counts of bounded size."""
    table = counted.toArrow()
    names = table["grp"].combine_chunks().dictionary_encode()
    owner, keys, counts = names.indices.to_numpy(), table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy()
    groups = {}
    for number, name in enumerate(names.dictionary.to_pylist()):
        own = np.flatnonzero(owner == number)
        own = own[np.argsort(keys[own])]
        groups[name] = keys[own], counts[own]
    return groups


def _shorter(counted: DataFrame, level: int) -> DataFrame:
    """Of each n-gram of ``level`` bytes, how many different bytes precede it."""
    return counted.groupBy("grp", F.col("gram").bitwiseAND((1 << 8 * level) - 1).alias("gram")).agg(F.count("*").alias("n"))


def _pair_ranges(counted: DataFrame, most: int) -> list[tuple[int, int]]:
    """Ranges of byte pairs whose n-grams number about ``most``, together all pairs."""
    sizes = np.zeros(1 << 16, np.int64)
    for pair, n in counted.groupBy(F.shiftright("gram", 8).bitwiseAND(0xFFFF).alias("pair")).count().collect():
        sizes[pair] = n
    part = (np.cumsum(sizes) - sizes) // most
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])).tolist()
    return list(zip(starts, [s - 1 for s in starts[1:]] + [(1 << 16) - 1]))


def fit(texts: DataFrame, order: int, most: int = PART_GRAMS) -> Iterator[Model]:
    """The parts of a model with a group for each ``grp`` of ``texts`` (``grp, text``), counted
    over all rows. Only one part at a time is held here. ``order`` is 4 or more."""
    levels = [stored(count_grams(texts, order), "gram-counts")]
    for level in range(order - 1, 0, -1):
        levels.insert(0, _shorter(levels[0], level))
    rare = [t.where("n <= 4").groupBy("grp", "n").count().withColumn("level", F.lit(i)) for i, t in enumerate(levels)]
    rarest: list[dict[str, list[int]]] = [{} for _ in levels]
    for row in reduce(DataFrame.union, rare).collect():
        rarest[row.level].setdefault(row.grp, [0] * 4)[row.n - 1] = row["count"]
    pairs = collect_counts(levels[1])
    short = [{name: _tally(keys & np.uint64(0xFF)) for name, (keys, _) in pairs.items()}, pairs]
    for low, high in _pair_ranges(levels[-1], most):
        pair = F.shiftright("gram", 8).bitwiseAND(0xFFFF)
        long = [collect_counts(levels[-1].where(pair.between(low, high)))]
        for level in range(order - 1, 2, -1):
            mask = np.uint64((1 << 8 * level) - 1)
            long.insert(0, {name: _tally(keys & mask) for name, (keys, _) in long[0].items()})
        model = Model((low, high))
        for groups, rare in zip(short + long, rarest):
            model.add_level(groups, {name: discounts(rare.get(name, [0] * 4)) for name in groups})
        yield model
