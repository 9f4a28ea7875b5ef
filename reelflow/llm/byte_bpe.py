"""Byte-level BPE encoding and decoding with a public rank file.

A task gathers the different words of its texts and replays the vocabulary's merges over all
of them at once, in rank order. An index from merge rank to word positions finds the pairs
of each step, and a merge changes only the entries of the neighbours it touches. Texts are
then put together from their words' tokens. Each word gets the tokens it would get alone.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.kneser_ney import HashArray
from reelflow.llm.textbytes import mix, slices, utf8

#: How a text is split into words before any merge.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Different words a task keeps with their tokens before it starts afresh.
CACHED_WORDS = 1_000_000
#: Words of more bytes are merged one by one, in time that hardly grows faster than their length.
LONG_WORD = 2_000
_NONE = np.int32(2**31 - 1)
_BLOCK = 1024


@dataclass
class Vocabulary:
    """Token bytes by id, and the rank of each mergeable pair of tokens."""

    tokens: list[bytes]
    ids: dict[bytes, int]
    ranks: HashArray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a file of lines ``<base64 token> <rank>`` on the driver's machine."""
        with open(path, "rb") as file:
            return cls.of({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    @classmethod
    def of(cls, ids: dict[bytes, int]) -> Vocabulary:
        tokens = [b""] * (max(ids.values()) + 1)
        pairs, ranks = [], []
        for token, rank in ids.items():
            tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    ranks.append(rank)
        return cls(tokens, ids, HashArray(mix(np.array(pairs, np.uint64)), np.array(ranks, np.float32)))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks, known = self.ranks.find(mix(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)))
        return np.where(known, ranks, _NONE).astype(np.int32)


def merge_long_word(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """The token ids of one word, with a queue of its pairs by rank and place."""
    tokens, ids = vocabulary.tokens, vocabulary.ids
    if word in ids:
        return [ids[word]]
    token = [ids[bytes([b])] for b in word]
    after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))

    def entry(left: int) -> tuple[int, int] | None:
        right = after[left]
        rank = ids.get(tokens[token[left]] + tokens[token[right]]) if right < len(word) else None
        return None if rank is None else (rank, left)

    waiting = [e for e in map(entry, range(len(word))) if e]
    heapify(waiting)
    while waiting:
        found = heappop(waiting)
        left = found[1]
        if token[left] < 0 or entry(left) != found:  # one of the pair has been merged since
            continue
        right = after[left]
        token[left], after[left], token[right] = found[0], after[right], -1
        if after[left] < len(word):
            before[after[left]] = left
        for touched in (before[left], left):
            if touched >= 0 and (new := entry(touched)):
                heappush(waiting, new)
    return [t for t in token if t >= 0]


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words, one after the other, and the bounds of each word's share."""
    data = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    single = np.array([vocabulary.ids[bytes([b])] for b in range(256)], np.int32)
    whole = np.fromiter((vocabulary.ids.get(w, -1) for w in words), np.int32, len(words))
    token, owner = single[data], np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    places = np.arange(len(data), dtype=np.int32)
    after, before = places + 1, places - 1
    joined = np.zeros(len(data), bool)  # has a neighbour to its right in the same word
    joined[:-1] = owner[1:] == owner[:-1]
    live = np.ones(len(data), bool)
    rank = np.full(len(data), _NONE, np.int32)
    open_ = np.flatnonzero(joined & (whole[owner] < 0))
    rank[open_] = vocabulary.pair_ranks(token[open_], token[open_ + 1])

    index: dict[int, list[np.ndarray]] = defaultdict(list)

    def enter(positions: np.ndarray) -> None:
        blocks = rank[positions] // _BLOCK
        order = np.argsort(blocks, kind="stable")
        found, first = np.unique(blocks[order], return_index=True)
        for block, part in zip(found.tolist(), np.split(positions[order], first[1:])):
            index[block].append(part)

    enter(open_[rank[open_] != _NONE])
    for block in range(len(vocabulary.tokens) // _BLOCK + 1):
        end = (block + 1) * _BLOCK
        waiting = np.concatenate(index.pop(block, [np.zeros(0, np.int64)]))
        while len(waiting):
            waiting = np.unique(waiting[live[waiting] & (rank[waiting] < end)])
            order = np.lexsort((waiting, rank[waiting], owner[waiting]))
            ordered = waiting[order]
            least = np.ones(len(ordered), bool)  # each word's next merge: lowest rank, leftmost
            least[1:] = owner[ordered[1:]] != owner[ordered[:-1]]
            left = ordered[least]
            right = after[left]
            token[left], joined[left], after[left] = rank[left], joined[right], after[right]
            live[right] = False
            follower = after[left[joined[left]]]
            before[follower] = left[joined[left]]
            previous = before[left]
            previous = previous[(previous >= 0) & (owner[previous] == owner[left])]
            rank[left] = _NONE
            touched = np.concatenate([left[joined[left]], previous])
            rank[touched] = vocabulary.pair_ranks(token[touched], token[after[touched]])
            soon = rank[touched] < end
            enter(touched[~soon & (rank[touched] != _NONE)])
            waiting = np.concatenate([ordered[~least], touched[soon]])
    known = np.flatnonzero(whole >= 0)  # a word that is a token as it stands is that token
    starts = np.cumsum(sizes) - sizes
    live[(whole >= 0)[owner]] = False
    live[starts[known]], token[starts[known]] = True, whole[known]
    return token[live], np.concatenate([[0], np.cumsum(np.bincount(owner[live], minlength=len(words)))])


def _pick(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen shares of ``values`` in order, and how long each is."""
    sizes = bounds[chosen + 1] - bounds[chosen]
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[chosen] - ends + sizes, sizes)], sizes


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.pattern = vocabulary, regex.compile(WORD_PATTERN)
        self.forget()

    def forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        long = [n for n, word in enumerate(words) if len(word) > LONG_WORD]
        ids, bounds = merge_words([w if len(w) <= LONG_WORD else b"" for w in words], self.vocabulary)
        for n in reversed(long):
            own = np.array(merge_long_word(words[n], self.vocabulary), np.int32)
            ids = np.concatenate([ids[: bounds[n]], own, ids[bounds[n] :]])
            bounds[n + 1 :] += len(own)
        return ids, bounds

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts and the number of ids of each."""
        if len(self.numbers) > CACHED_WORDS:
            self.forget()
        seen, chosen, sizes = len(self.numbers), [], []
        for text in texts:
            found = self.pattern.findall(text)
            chosen.append(np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found)))
        new = [word.encode() for word in list(self.numbers)[seen:]]
        if new:
            ids, bounds = self._merge(new)
            self.bounds = np.concatenate([self.bounds, bounds[1:] + self.bounds[-1]])
            self.ids = np.concatenate([self.ids, ids])
        ids, per_word = _pick(self.ids, self.bounds, np.concatenate(chosen))
        ends = np.concatenate([[0], np.cumsum(per_word)])
        sizes = np.diff(ends[np.cumsum([0, *map(len, chosen)])])
        return ids, sizes


def _list_array(values: pa.Array, sizes: np.ndarray, kind: type) -> pa.Array:
    return kind.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """The token ids of a whole text, without special tokens; none for an empty or null text."""
    sent = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(sent.value)
        for texts in batches:
            offsets = utf8(texts)[1]
            parts = [encoder.encode([t or "" for t in texts[a : b].to_pylist()]) for a, b in slices(offsets)]
            ids = np.concatenate([p[0] for p in parts] or [np.zeros(0, np.int32)])
            sizes = np.concatenate([p[1] for p in parts] or [np.zeros(0, np.int64)])
            yield _list_array(pa.array(ids), sizes, pa.ListArray)

    return of_batches(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that token ids stand for; null ids give no bytes."""
    sent = SparkSession.active().sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("binary")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = np.frombuffer(b"".join(sent.value), np.uint8)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in sent.value])])
        for lists in batches:
            yield pa.array((_pick(tokens, bounds, row.values.to_numpy())[0].tobytes() if row.is_valid else b"" for row in lists), pa.binary())

    return of_batches(ids)


def tokenize(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` for every row of ``docs`` (``doc_id, text``)."""
    vocabulary = Vocabulary.read(rank_file)
    encoded = docs.select("doc_id", encode(docs["text"], vocabulary).alias("token_ids"))
    return encoded.select("doc_id", "token_ids", decode(F.col("token_ids"), vocabulary).alias("decoded"))
