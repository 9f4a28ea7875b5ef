"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most four of 64 bits are linked, and linked fingerprints
form groups. Two such fingerprints agree on at least four of their eight bytes, so pairs are
sought only among fingerprints that agree on four bytes. Within such a block, a table of
distances to fixed reference fingerprints (pivots) discards pairs: by the triangle
inequality two fingerprints can't be closer than the difference of their distances to any
pivot. The exact distance decides about the rest.

A block with more than ``max_block`` different fingerprints isn't compared pair by pair. Its
members meet instead at the fingerprints up to two bits away from them: two members at most
four bits apart share such a midpoint, and all members at a midpoint are linked. That work
grows with the number of members, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.components import components
from reelflow.llm.storage import stored, without_ids
from reelflow.llm.textbytes import LOWER

MAX_DISTANCE = 4
_LOWER = LOWER.tobytes()


def _fingerprint(text: str, width: int) -> int:
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][min(width, len(words)) - 1 :]
    spans = (joined[a:b] for a, b in zip(starts, ends))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, spans, repeat(42)), np.uint64, len(ends))
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(ends)).view(np.int64)[0])


def fingerprint(text: Column, width: int = 4) -> Column:
    """The 64-bit SimHash of a text's word shingles as a signed long.

    A-Z are lower-cased, white space separates words, repeats count, and a bit is set if it
    is set in over half of the shingles' XXH64 hashes (seed 42). A text of fewer than
    ``width`` words is one shingle; without any word, or null, the fingerprint is zero.
    """

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array((_fingerprint(t.as_py() or "", width) for t in texts), pa.int64())

    return of_batch(text)


def hex_digits(fingerprints: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprints)), 16, "0")


def _pivots(count: int = 16) -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 64, count, np.uint64, endpoint=False)


def _forest(members: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Edges that connect what chains of links connect, at most one for each member."""
    table = np.bitwise_count(members[:, None] ^ _pivots()[None, :]).astype(np.int8)
    waiting = np.arange(len(members))
    while len(waiting):
        reached, waiting = waiting[:1], waiting[1:]
        while len(reached) and len(waiting):
            node, reached = reached[0], reached[1:]
            close = np.abs(table[waiting] - table[node]).max(axis=1) <= max_distance
            close[close] = np.bitwise_count(members[waiting[close]] ^ members[node]) <= max_distance
            for other in waiting[close]:
                yield int(members[node].view(np.int64)), int(members[other].view(np.int64))
            reached, waiting = np.append(reached, waiting[close]), waiting[~close]


def _block_links(blocks: DataFrame, max_distance: int) -> DataFrame:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [e for m in batch.column(0) for e in _forest(m.values.to_numpy().view(np.uint64), max_distance)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([e[side] for e in edges], pa.int64()) for side in (0, 1)], ["a", "b"]
            )

    return blocks.mapInArrow(link, "a long, b long")


def _midpoint_links(members: DataFrame, max_distance: int) -> DataFrame:
    """Links between all ``members`` at most ``max_distance`` (an even number) bits apart."""
    bits = [1 << i for i in range(63)] + [-(1 << 63)]
    flips = [0] + [sum(c) for n in range(1, max_distance // 2 + 1) for c in combinations(bits, n)]
    met = members.select("fp", F.explode(F.lit(flips)).alias("flip")).select("fp", F.expr("fp ^ flip AS midpoint"))
    least = met.groupBy("midpoint").agg(F.min("fp").alias("least"), F.count("*").alias("n")).where("n > 1")
    return met.join(least, "midpoint").where("fp <> least").select(F.col("least").alias("a"), F.col("fp").alias("b")).distinct()


def link_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, max_block: int = 512) -> DataFrame:
    """``(node, root)`` for each distinct fingerprint (column ``fp``) that chains of links
    connect to a smaller one; ``root`` is the smallest in its group."""
    distinct = stored(fingerprints.select("fp").distinct(), "fingerprints")
    shared = 8 - max_distance
    masks = [sum(0xFF << 8 * b for b in chosen) for chosen in combinations(range(8), shared)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = (
        distinct.repartition(tasks, "fp")  # a small table that the masks multiply
        .select("fp", F.explode(F.lit(masks)).alias("mask"))
        .select("fp", F.expr("fp & mask AS part"))  # equal parts of two masks only add candidates
    )
    sizes = stored(keyed.groupBy("part").agg(F.count("*").alias("n")).where("n > 1"), "fingerprint-blocks")
    in_block = keyed.join(sizes.hint("merge"), "part")  # it grows with the corpus: never broadcast
    small = (
        in_block.where(F.col("n") <= max_block)
        .groupBy("part")
        .agg(F.sort_array(F.collect_list("fp")).alias("members"))
        .select("members")
        .distinct()
    )
    edges = _block_links(small, max_distance)
    if sizes.where(F.col("n") > max_block).head(1):
        crowded = stored(in_block.where(F.col("n") > max_block).select("fp").distinct(), "crowded-fingerprints")
        edges = edges.union(_midpoint_links(crowded, max_distance))
    return components(edges)


def group_documents(docs: DataFrame, width: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs`` (which has ``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches, the row's own
    included. Null ids are passed over, so it is null if a group has no id at all. Rows that
    repeat are rows of the same group; an empty table gives an empty result.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), width).alias("fp")), "document-fingerprints")
    roots = link_fingerprints(prints, max_distance)
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    first = first.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    first = stored(first, "fingerprint-roots")
    least = first.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(first.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, width: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` without those that have a near copy of smaller ``doc_id``.

    One document of each group stays, whole and with all its columns. Rows without an id
    stay; rows that share an id stay or go together.
    """
    groups = group_documents(docs, width, max_distance)
    return without_ids(docs, groups.where("component_id < doc_id").select("doc_id"))
