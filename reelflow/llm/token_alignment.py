"""Alignment of two tokenizers over a corpus: which tokens of one cover which of the other.

Tokens of both are laid over the same bytes. Two tokens are linked where their ranges overlap,
and places where tokens of both end cut a text into groups. How often the corpus links a pair
of ids tells which counterpart of an id is its usual one, for instance to start the embeddings
of a new vocabulary from those of an old one.

Neither tokenizer merges over a space between two words, so each different word of a block of
documents is encoded and aligned once. Arrow does the work on whole columns: running sums of
token lengths give the ends, a hash join on the ends gives groups and links, and grouped sums
give a block's counts, which Spark adds up. Spark then brings each block the corpus counts of
the pairs that it holds, so no task or broadcast has the counts of all pairs.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.byte_bpe import WORD_PATTERN
from reelflow.llm.storage import stored

#: Bytes of text in a block of documents; a longer text is alone in its block.
BLOCK_BYTES = 4_000_000
#: Between two words; both tokenizers start a new token at such a space.
_GAP = re.compile(r"(?<=\S)(?= \S)")
_PIECE_SPACE = "▁"
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself if
    printable in Latin-1, else the next one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class Tokenizers:
    """A byte-level BPE vocabulary (A) and a piece model with byte fallback (B), ready to be sent
    to tasks."""

    ranks: dict[bytes, int]
    pieces: bytes

    @classmethod
    def read(cls, byte_level_json: str, piece_model: str) -> Tokenizers:
        """From files on the driver's machine. Special tokens of A are left out."""
        with open(byte_level_json, encoding="utf-8") as file:
            saved = json.load(file)
        special = {token["id"] for token in saved["added_tokens"]}
        values = _byte_characters()
        ranks = {bytes(values[c] for c in t): i for t, i in saved["model"]["vocab"].items() if i not in special}
        with open(piece_model, "rb") as file:
            return cls(ranks, file.read())

    def __getstate__(self) -> tuple[dict[bytes, int], bytes]:
        return self.ranks, self.pieces

    def __setstate__(self, state: tuple[dict[bytes, int], bytes]) -> None:
        self.ranks, self.pieces = state

    @cached_property
    def a(self) -> tuple[tiktoken.Encoding, pa.Array]:
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=self.ranks, special_tokens={}), pa.array(tokens, pa.large_binary())

    @cached_property
    def b(self) -> tuple[sentencepiece.SentencePieceProcessor, pa.Array]:
        model = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        tokens = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace(_PIECE_SPACE, " ").encode() for i, n in enumerate(names)]
        return model, pa.array(tokens, pa.large_binary())

    def encode(self, words: list[str]) -> tuple[tuple[pa.Array, pa.Array], tuple[pa.Array, pa.Array]]:
        """For A and for B, each word's ids and the bytes of its tokens. Words begin with a space."""
        encoding, tokens_a = self.a
        model, tokens_b = self.b
        a = [encoding.encode_ordinary(word) for word in words]
        b = model.encode([word[1:] for word in words], num_threads=1)  # it puts the space back
        return tuple((ids, _nest(tokens.take(ids.flatten()), ids)) for ids, tokens in
                     ((pa.array(a, pa.list_(pa.int32())), tokens_a), (pa.array(b, pa.list_(pa.int32())), tokens_b)))


def _nest(values: pa.Array, like: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(like.offsets, values)


def _bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _join(values: pa.Array, bounds: np.ndarray, by: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values), pa.scalar(by, values.type))


class AlignedWords:
    """Different words with their tokens' groups and links.

    ``sizes`` has each word's numbers of A tokens, B tokens, groups and links; ``links`` a row
    for each link (``word, a, b``). Words whose tokens don't give back their bytes are not
    ``whole`` and have neither.
    """

    def __init__(self, words: list[str], tokenizers: Tokenizers):
        raw = pa.array([w.encode() for w in words], pa.large_binary())
        (a, bytes_a), (b, bytes_b) = tokenizers.encode(words)
        whole = pc.and_(*(pc.equal(pc.binary_join(t, pa.scalar(b"", pa.large_binary())), raw) for t in (bytes_a, bytes_b)))
        self.whole = whole.to_numpy(zero_copy_only=False).astype(bool)
        sides = [self._tokens(ids.filter(whole), tokens.filter(whole), np.flatnonzero(self.whole)) for ids, tokens in ((a, bytes_a), (b, bytes_b))]
        met = sides[0].rename_columns(["end", "word", "a"]).join(
            sides[1].rename_columns(["end", "word", "b"]), ["end", "word"], join_type="full outer", use_threads=False
        ).sort_by("end").combine_chunks()
        both = pc.and_(pc.is_valid(met["a"]), pc.is_valid(met["b"]))
        self.links = pa.table({"word": met["word"], "a": pc.fill_null_backward(met["a"]), "b": pc.fill_null_backward(met["b"])})
        cuts = met.filter(both)
        ends = cuts["end"].to_numpy()
        texts = [
            _join(pc.cast(side[2].combine_chunks(), pa.large_string()), _bounds(np.diff(np.searchsorted(side["end"].to_numpy(), ends, "right"), prepend=0)), ",")
            for side in sides
        ]
        owners = [side["word"] for side in sides] + [cuts["word"], met["word"]]
        self.sizes = np.stack([np.bincount(o.to_numpy(), minlength=len(words)) for o in owners], axis=1)
        groups = pc.binary_join_element_wise(*texts, pa.scalar("|", pa.large_string()))
        self.groups = _join(groups, _bounds(self.sizes[:, 2]), ";").to_pylist()

    @staticmethod
    def _tokens(ids: pa.Array, tokens: pa.Array, words: np.ndarray) -> pa.Table:
        """``end, word, id`` of all tokens; ends count the bytes from the first word on."""
        owner = pa.array(words).take(pc.list_parent_indices(ids))
        ends = pc.cumulative_sum(pc.cast(pc.binary_length(tokens.flatten()), pa.int64()))
        return pa.table([ends, owner, ids.flatten()], ["end", "word", "id"])


class _Block:
    """Texts whose different words are aligned together."""

    def __init__(self, texts: list[str | None], tokenizers: Tokenizers):
        numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.texts = [np.fromiter(map(numbers.__getitem__, _GAP.split(" " + t) if t else ()), np.int64) for t in texts]
        self.words = AlignedWords(list(numbers), tokenizers)
        self.texts = [t if self.words.whole[t].all() else t[:0] for t in self.texts]

    def figures(self) -> np.ndarray:
        """Numbers of A tokens, B tokens, groups and links of each text."""
        return np.array([self.words.sizes[t].sum(0) for t in self.texts], np.int64).reshape(-1, 4)

    def groups(self) -> list[str]:
        return [";".join(map(self.words.groups.__getitem__, t.tolist())) for t in self.texts]

    def pairs(self) -> tuple[pa.Array, pa.Array]:
        """Each text's different linked pairs of ids, packed into one number, and how often it has each."""
        links, bounds = self.words.links, _bounds(self.words.sizes[:, 3])
        packed = links["a"].to_numpy().astype(np.int64) << 32 | links["b"].to_numpy()
        found = []
        for text in self.texts:
            words, often = np.unique(text, return_counts=True)
            sizes = bounds[words + 1] - bounds[words]
            at = np.arange(sizes.sum()) + np.repeat(bounds[words] - np.cumsum(sizes) + sizes, sizes)
            keys, place = np.unique(packed[at], return_inverse=True)
            found.append((keys, np.bincount(place, np.repeat(often, sizes), len(keys)).astype(np.int64)))
        ends = pa.array(_bounds(np.array([len(keys) for keys, _ in found], np.int64)), pa.int32())
        return tuple(pa.ListArray.from_arrays(ends, pa.array(np.concatenate([f[side] for f in found]))) for side in (0, 1))


def _lay(docs: DataFrame, tokenizers: Tokenizers, digest: bool) -> DataFrame:
    """Every document with the figures that it has by itself, its groups and its linked pairs.
    Neighbouring rows of up to ``BLOCK_BYTES`` bytes share a ``block``."""
    sent, limit = docs.sparkSession.sparkContext.broadcast(tokenizers), BLOCK_BYTES
    names = ["block", "doc_id", *COLUMNS[:4], "groups", "pairs", "times"]

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()
            low = 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(np.cumsum(sizes[low:]), limit, "right")) + low)
                part = batch.slice(low, high - low)
                block = _Block(part.column(1).to_pylist(), sent.value)
                groups = block.groups()
                if digest:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                columns = [pa.array(np.full(len(part), number)), part.column(0), *(pa.array(c) for c in block.figures().T), pa.array(groups, pa.string()), *block.pairs()]
                yield pa.RecordBatch.from_arrays(columns, names)
                low, number = high, number + 1

    rows = docs.select("doc_id", "text")
    figures = ", ".join(f"{c} long" for c in COLUMNS[:4])
    schema = f"block long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, {figures}, groups string, pairs array<long>, times array<long>"
    return stored(rows.mapInArrow(lay, schema), "laid-tokens")


def align(docs: DataFrame, tokenizers: Tokenizers, digest: bool = False) -> tuple[DataFrame, DataFrame]:
    """How the tokens of both tokenizers lie in every row of ``docs`` (``doc_id, text``), and
    ``a, b, total, best`` of each pair of ids that the corpus links.

    A document has its numbers of A tokens, B tokens, groups and links (``n_a, n_b, n_groups,
    n_links``), ``n_best`` (links whose pair is the most frequent of its B id, ties included),
    ``count_sum`` (over its links, how often the corpus has the pair) and ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``). Groups take several times the room of their text; with ``digest``
    only their SHA-256 is kept. A space is put before each text. Null and empty texts, and
    those that one of the tokenizers doesn't give back byte for byte, have no tokens: zeros and
    an empty text. Repeated rows count as often as they occur.
    """
    laid = _lay(docs, tokenizers, digest)
    met = laid.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = stored(met.groupBy("block", F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n")), "alignment-counts")
    totals = counts.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    pairs = stored(totals.join(highest, "b").select("pair", "b", "total", (F.col("total") == F.col("highest")).alias("best")), "alignment-pairs")
    answers = counts.select("block", "pair").join(pairs, "pair").select("block", "pair", "total", "best")

    def complete(texts: pa.Table, corpus: pa.Table) -> pa.Table:
        corpus, lists = corpus.sort_by("pair"), texts["pairs"].combine_chunks()
        at = np.searchsorted(corpus["pair"].to_numpy(), lists.flatten().to_numpy())
        times, owner = texts["times"].combine_chunks().flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()
        sums = []
        for name in ("best", "total"):
            found = np.zeros(len(texts), np.int64)
            np.add.at(found, owner, times * corpus[name].to_numpy().astype(np.int64)[at])
            sums.append(pa.array(found))
        return pa.table([texts["doc_id"], *(texts[c] for c in COLUMNS[:4]), *sums, texts["groups"]], ["doc_id", *COLUMNS, "groups"])

    schema = f"doc_id {laid.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in COLUMNS)}, groups string"
    aligned = laid.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(complete, schema)
    return aligned, pairs.select(F.shiftright("pair", 32).alias("a"), "b", "total", "best")
