"""Groups of documents whose word shingles overlap: an exact Jaccard join over prefix trees.

Sets are compared in a global order of shingles, rarest first. Two sets that are similar enough
share a shingle among the first few of either, so only such sets meet. Sets that met, directly
or through others, are put into one block, where a tree over the ordered sets finds the links:
sets with the same beginning share a path and the overlap counted along it, and a branch is left
as soon as the shingles that remain can't make up for those already missed.

Frequencies are needed only for sets that can have a partner. A sample of each set's shingles
tells which: at least ``SIMILARITY`` of them must occur in another set, less six standard errors
of the sample. Sets of up to ``SAMPLE`` shingles are looked at whole.

A block holds at most about ``BLOCK_SHINGLES``. A larger group is dealt over several blocks
which all get the sets of the first one too. In a group of near copies this links all but a few;
those that are left are then compared with every set of their group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.components import components
from reelflow.llm.storage import stored
from reelflow.llm.textbytes import LOWER, WHITE_SPACE, mix, shingles, slices, utf8, words

WIDTH = 5
#: Two sets are linked if 100 times their intersection is at least this times their union.
SIMILARITY = 80
SAMPLE = 64
BLOCK_SHINGLES = 1_000_000
#: Shingles on one edge of a tree.
EDGE = 16


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For successive rows, their sets of shingle hashes in ascending order, one after the
    other, and the bounds of each.

    A-Z are lower-cased and white space separates words. A text of fewer than ``width`` words
    is one shingle; without words, or null, its set is empty.
    """
    data, offsets = utf8(texts)
    for low, high in slices(offsets):
        part, bounds = LOWER[data[offsets[low] : offsets[high]]], offsets[low : high + 1] - offsets[low]
        found = words(part, bounds, ~WHITE_SPACE)
        hashes, first = shingles(found, width)
        owner = found.texts()[first]
        sizes = np.diff(found.bounds)
        for size in range(1, width):
            short = np.flatnonzero(sizes == size)
            value = np.full(len(short), size, np.uint64)
            for step in range(size):
                value = mix(value ^ found.hashes[found.bounds[short] + step]) + np.uint64(step)
            hashes, owner = np.concatenate([hashes, value]), np.concatenate([owner, short])
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield hashes[new], np.searchsorted(owner[new], np.arange(high - low + 1))


def _set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set that depends on its members alone."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0x5E7)), dtype=np.uint64)])
    other = np.concatenate([[np.uint64(0)], np.cumsum(hashes * hashes, dtype=np.uint64)])
    return mix(mix(total[bounds[1:]] - total[bounds[:-1]]) ^ (other[bounds[1:]] - other[bounds[:-1]]))


def _rate(size: np.ndarray) -> np.ndarray:
    """One shingle in this many, a power of two, is in the sample of a set of this size."""
    return np.uint64(1) << np.log2(np.maximum(size / SAMPLE, 1)).astype(np.uint64)


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, sample, looked_at``.

    A set's sample must hold what partners of any size that it can have look at, so it is denser
    than the part that the set itself looks at, which are the first ``looked_at`` entries.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for hashes, bounds in shingle_sets(batch.column(1), width):
                sizes = np.diff(bounds)
                every = [np.repeat(_rate(sizes * factor) - np.uint64(1), sizes) for factor in (0.8, 1.25)]
                sent, looked_at = ((hashes & e) == 0 for e in every)
                order = np.flatnonzero(sent)
                order = order[np.lexsort((~looked_at[order], np.repeat(np.arange(len(sizes)), sizes)[order]))]
                ends = [np.concatenate([[0], np.cumsum(flags)])[bounds] for flags in (sent, looked_at)]
                columns = [
                    batch.column(0).slice(low, len(sizes)), pa.array(sizes), pa.array(_set_ids(hashes, bounds).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends[0], pa.int32()), pa.array(hashes[order].view(np.int64))), pa.array(np.diff(ends[1])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "sample", "looked_at"])
                low += len(sizes)

    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"doc_id {id_type}, n_shingles long, set_id long, sample array<long>, looked_at long")


def _possible_partners(sets: DataFrame) -> DataFrame:
    """The ids of sets most of whose shingles may occur in other sets."""
    entries = sets.where("n_shingles > 0").select("set_id", "n_shingles", "looked_at", F.posexplode("sample").alias("at", "shingle"))
    shared = entries.groupBy("shingle").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high")
    hits = entries.where("at < looked_at").join(stored(shared.select("shingle"), "shared-samples").hint("shuffle_hash"), "shingle")
    # Copies of a set have the same sample, so hits are compared with what all of them look at.
    hits = hits.groupBy("set_id").agg(F.count("*").alias("hits"))
    seen = sets.where("n_shingles > 0").groupBy("set_id").agg(F.count("*").alias("copies"), F.max("looked_at").alias("looked_at"), F.max("n_shingles").alias("n"))
    share = SIMILARITY / 100
    error = F.when(F.col("n") * 1.25 >= 2 * SAMPLE, 6 * F.sqrt(share * (1 - share) * F.col("looked_at"))).otherwise(0)
    possible = seen.join(hits, "set_id", "left").where(F.coalesce("hits", F.lit(0)) / F.col("copies") >= share * F.col("looked_at") - error)
    return possible.select("set_id")


def _texts_of(docs: DataFrame, set_ids: DataFrame, width: int) -> DataFrame:
    """``set_id, text`` with one text for each of the given sets."""

    @F.arrow_udf("long")
    def set_id(texts: pa.Array) -> pa.Array:
        parts = [_set_ids(*found) for found in shingle_sets(texts, width)]
        return pa.array(np.concatenate([*parts, np.zeros(0, np.uint64)]).view(np.int64))

    return docs.select(set_id(F.col("text")).alias("set_id"), "text").join(set_ids, "set_id").dropDuplicates(["set_id"])


def _meetings(texts: DataFrame, width: int) -> DataFrame:
    """Pairs of set ids that connect all sets sharing one of their rarest shingles."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for hashes, bounds in shingle_sets(batch.column(1), width):
                sizes = np.diff(bounds)
                ids = np.repeat(batch.column(0).to_numpy()[low : low + len(sizes)], sizes)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.repeat(sizes, sizes)), pa.array(hashes.view(np.int64))], ["set_id", "n", "shingle"])
                low += len(sizes)

    entries = texts.select("set_id", "text").mapInArrow(explode, "set_id long, n long, shingle long")
    often = entries.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    shared = entries.join(often.hint("shuffle_hash"), "shingle")
    # A partner has at least ``least`` of a set's shingles, so one of them is among the first n - least + 1.
    least = F.ceil(F.col("n") * SIMILARITY / 100)
    ordered = F.expr("row_number() OVER (PARTITION BY set_id ORDER BY df, shingle)")
    known = F.expr("count(*) OVER (PARTITION BY set_id)")
    first = shared.select("set_id", "shingle", "n", ordered.alias("place"), known.alias("known"))
    first = stored(first.where((F.col("known") >= least) & (F.col("place") <= F.col("known") - least + 1)).select("set_id", "shingle"), "rarest-shingles")
    hubs = first.groupBy("shingle").agg(F.min("set_id").alias("hub"))
    return first.join(hubs, "shingle").where("hub <> set_id").select("hub", "set_id").distinct()


class PrefixTree:
    """Different sets of numbers, each in ascending order, as paths of a tree.

    An edge holds ``EDGE`` numbers. For each level there are the numbers of its nodes, the first
    child of each, the set that ends there, the shortest and longest set below, the sets that
    pass, and how many of them are still looked for.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.sizes = sets, np.array([len(s) for s in sets])
        self.universe = max(int(s[-1]) for s in sets) + 2
        self.levels: list[dict[str, np.ndarray]] = []
        node, active = np.zeros(len(sets), np.int64), np.arange(len(sets))
        width = 1
        for start in range(0, int(self.sizes.max()), EDGE):
            active = active[self.sizes[active] > start]
            edge = np.full((len(active), EDGE), self.universe - 1)
            for row, s in enumerate(active):
                part = sets[s][start : start + EDGE]
                edge[row, : len(part)] = part
            keys, first, place = np.unique(np.column_stack([node[active], edge]), axis=0, return_index=True, return_inverse=True)
            place, sizes = place.ravel(), self.sizes[active]
            ends = np.full(len(keys), -1)
            last = sizes <= start + EDGE
            ends[place[last]] = active[last]
            shortest, longest = np.full(len(keys), sizes.max()), np.zeros(len(keys), np.int64)
            np.minimum.at(shortest, place, sizes)
            np.maximum.at(longest, place, sizes)
            if self.levels:
                self.levels[-1]["children"] = np.searchsorted(keys[:, 0], np.arange(width + 1))
            at = np.full(len(sets), -1)
            at[active] = place
            self.levels.append({"edge": keys[:, 1:], "ends": ends, "shortest": shortest, "longest": longest, "at": at, "live": np.bincount(place, minlength=len(keys))})
            node[active], width = place, len(keys)
        self.levels[-1]["children"] = np.zeros(width + 1, np.int64)

    def forget(self, found: np.ndarray) -> None:
        """Takes sets out of later searches."""
        for level in self.levels:
            at = level["at"][found]
            np.subtract.at(level["live"], at[at >= 0], 1)

    def similar(self, which: int) -> np.ndarray:
        """The sets still looked for that are similar enough to the given one."""
        own, size = self.sets[which], self.sizes[which]
        member = np.zeros(self.universe, bool)
        member[own] = True
        nodes, overlap, found = np.arange(len(self.levels[0]["ends"])), 0, []
        for depth, level in enumerate(self.levels, 1):
            overlap = overlap + member[level["edge"][nodes]].sum(axis=1)
            ends = level["ends"][nodes]
            union = size + self.sizes[ends] - overlap
            found.append(ends[(ends >= 0) & (100 * overlap >= SIMILARITY * union)])
            # What both the rest of this set and the longest set below can still add.
            rest = np.minimum(size - np.searchsorted(own, level["edge"][nodes, -1], "right"), level["longest"][nodes] - depth * EDGE)
            best = overlap + np.maximum(rest, 0)
            going = (100 * best >= SIMILARITY * (size + np.maximum(level["shortest"][nodes], best) - best)) & (level["live"][nodes] > 0)
            first, last = level["children"][nodes[going]], level["children"][nodes[going] + 1]
            counts = last - first
            if not counts.sum():
                break
            overlap = np.repeat(overlap[going], counts)
            nodes = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        return np.concatenate(found)


def link_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever chains of similar sets connect, fewer than there are sets."""
    values, places, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-often, kind="stable")] = np.arange(len(values))  # common ones first share paths
    tree = PrefixTree([np.sort(s) for s in np.split(rank[places], np.cumsum([len(s) for s in sets])[:-1])])
    links, waiting = [], np.ones(len(sets), bool)
    for start in range(len(sets)):
        if not waiting[start]:
            continue
        reached, waiting[start] = [start], False
        tree.forget(np.array([start]))
        while reached:
            one = reached.pop()
            found = tree.similar(one)
            found = found[waiting[found]]
            waiting[found] = False
            tree.forget(found)
            links += [(one, int(other)) for other in found]
            reached += found.tolist()
    return links


def _link_blocks(members: DataFrame, width: int) -> DataFrame:
    """Links within each block of ``members`` (``root, part, set_id, text``)."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            found = link_sets(sets) if sets else []
            ends = ([ids[pair[side]] for pair in found] for side in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], ["a", "b"])

        block, ids, sets, held = None, [], [], 0
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            found = [hashes[a:b] for hashes, bounds in shingle_sets(batch.column(3), width) for a, b in zip(bounds[:-1], bounds[1:])]
            for (root, part, set_id), own in zip(keys, found):
                if (root, part) != block and held > BLOCK_SHINGLES // 4:  # small blocks share a tree
                    yield links()
                    ids, sets, held = [], [], 0
                block, held = (root, part), held + len(own)
                ids.append(set_id)
                sets.append(own)
        yield links()

    ordered = members.repartition("root", "part").sortWithinPartitions("root", "part")
    return ordered.select("root", "part", "set_id", "text").mapInArrow(link, "a long, b long")


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with ``linked``, the smallest set id that links lead to."""
    roots = components(links).toDF("set_id", "linked_to")
    return members.join(roots, "set_id", "left").withColumn("linked", F.coalesce("linked_to", "set_id")).drop("linked_to")


def link_similar(docs: DataFrame, sets: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(node, root)`` for each set id that chains of links connect to a smaller one."""
    texts = stored(_texts_of(docs, _possible_partners(sets), width), "possible-partners")
    met = components(_meetings(texts, width)).toDF("set_id", "root")
    roots = met.union(met.select("root", "root").distinct())
    sizes = sets.select("set_id", "n_shingles").distinct()
    grouped = stored(roots.join(sizes, "set_id"), "groups-that-met")
    parts = grouped.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    members = grouped.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
    members = stored(members.select("root", "parts", "part", "set_id"), "block-members")
    # The first part of a large group goes to every block of that group.
    everywhere = F.when(F.col("part") == 0, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array("part"))
    links = stored(_link_blocks(members.withColumn("part", F.explode(everywhere)).join(texts, "set_id"), width), "set-links")
    large = members.where("parts > 1")
    if not large.head(1):
        return components(links)

    state = stored(_grouped(large, links), "large-groups")
    counts = state.groupBy("root", "linked").agg(F.count("*").alias("n"))
    main = counts.groupBy("root").agg(F.max(F.struct("n", "linked")).alias("most")).select("root", F.col("most.linked").alias("main"))
    state = state.join(main, "root")
    apart = state.where("linked <> main").select("root", "parts", F.col("part").alias("other"), "set_id")
    others = apart.select("root", "other").distinct()
    # Every part that holds such sets meets every part of the group; the key names both.
    left = apart.select("root", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("with"), "other", "set_id")
    right = state.select("root", F.col("part").alias("with"), "set_id").join(others, "root").select("root", "with", "other", "set_id")
    pairs = left.union(right).distinct().select("root", F.struct("with", "other").alias("part"), "set_id")
    pairs = pairs.withColumn("part", F.xxhash64("part"))
    return components(links.union(_link_blocks(pairs.join(texts, "set_id"), width)))


def group_documents(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``SIMILARITY`` percent. ``component_id`` is the smallest ``doc_id`` that a chain
    of links reaches, the row's own included. Null ids are passed over, so it is null if a
    group has no id at all. An empty set is linked with nothing. Repeated rows are copies like
    any other; an empty table gives an empty result.
    """
    sets = stored(_describe(docs, width), "shingle-sets")
    roots = link_similar(docs, sets, width).toDF("set_id", "root")
    first = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    first = stored(first.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")), "set-roots")
    least = first.groupBy("root").agg(F.min("first").alias("least"))
    known = first.join(least, "root").select("set_id", "least")
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return sets.select("doc_id", "n_shingles", "set_id").join(known, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"))
