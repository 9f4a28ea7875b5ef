"""A prefix trie over conversations: what they share from their first turns on.

A node stands for a distinct sequence of first turns, and its members are the conversations
that start with it. Serving systems can keep the state of such a prefix once for all members.

Nodes are told apart by two 64-bit hashes of their turns and places. Totals over subtrees come
from a rollup in bands of ``BAND`` levels: a node's own figures go only to its ancestors within
its band, the tops of the bands form a trie of a ``BAND``-th of the height that is rolled up in
the same way, and their completed totals then go to the ancestors in the band above. A chain of
``n`` turns takes about log(n) rounds, and no node meets more than ``BAND`` ancestors in one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.storage import stored
from reelflow.operators.timeline import running_count

BAND = 16
#: Turns of a conversation that one task chains together; longer ones are put together from such runs.
_RUN = 4096
_NODE = ["depth", "hash_a", "hash_b"]


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, turn_a, turn_b, chars`` for each row of ``conversations``
    (``conv_id, turn, role, text``): its place from 1 on, two hashes of role and text, and the
    code points of the text.

    Turns come in order of ``turn``, null first; those of equal number in order of role and
    text hash, so repeated rows follow each other. A null role or text is empty. Rows without
    ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("turn_a"),
        F.xxhash64(F.lit(1), text, role).alias("turn_b"), F.length(text).alias("chars"), F.lit(1).alias("one"),
    )
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("turn_a")]
    return running_count(turns, "conv_id", order, "one", "position").select("conv_id", "position", "turn_a", "turn_b", "chars")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The node that each conversation reaches at each depth from 0 on, and where it ends."""
    placed = turns.select(
        "conv_id", F.col("position").alias("depth"), "chars", F.floor(F.col("position") / _RUN).alias("run"),
        F.xxhash64("turn_a", "position").alias("own_a"), F.xxhash64("turn_b", "position").alias("own_b"),
    )
    runs = stored(placed.groupBy("conv_id", "run").agg(F.count("*").alias("n"), F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b")), "trie-runs")
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    carried = runs.select("conv_id", "run", F.bit_xor("a").over(earlier).alias("from_a"), F.bit_xor("b").over(earlier).alias("from_b"))
    so_far = Window.partitionBy("conv_id", "run").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)

    def chained(side: str) -> Column:
        before = F.coalesce(F.col(f"from_{side}"), F.lit(0))
        return F.bit_xor(f"own_{side}").over(so_far).bitwiseXOR(before).alias(f"hash_{side}")

    deep = placed.join(carried.where("run > 0"), ["conv_id", "run"], "left").select(
        "conv_id", "depth", chained("a"), chained("b"), "chars", "own_a", "own_b"
    )
    zero = F.lit(0).cast("long")
    top = conversations.select("conv_id", zero.alias("depth"), *(zero.alias(c) for c in ("hash_a", "hash_b")), F.lit(0).alias("chars"), *(zero.alias(c) for c in ("own_a", "own_b")))
    last = runs.groupBy("conv_id").agg(F.sum("n").alias("depth"), F.bit_xor("a").alias("hash_a"), F.bit_xor("b").alias("hash_b"))
    ends = conversations.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(c, zero).alias(c) for c in _NODE))
    return stored(deep.union(top), "trie-prefixes"), ends


def _ancestors(prefixes: DataFrame, nodes: DataFrame, step: int) -> DataFrame:
    """Each node whose depth is a multiple of ``step``, with those of its ancestors at such
    depths that lie in its band (itself included), and, for the top of a band, ``above``: those
    in the band above."""
    height = step * BAND
    chain = prefixes.where(F.col("depth") % step == 0).select("conv_id", *_NODE)
    inside = chain.withColumn("band", F.floor(F.col("depth") / height)).withColumn("above", F.lit(False))
    tops = chain.where((F.col("depth") % height == 0) & (F.col("depth") > 0))
    tops = tops.withColumn("band", F.floor(F.col("depth") / height) - 1).withColumn("above", F.lit(True))
    up = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    listed = inside.union(tops).withColumn("line", F.collect_list(F.struct(*_NODE)).over(up))
    return listed.join(nodes.select("conv_id", "depth"), ["conv_id", "depth"], "left_semi").select(*_NODE, "above", "line")


def _spread(figures: DataFrame, lines: DataFrame) -> DataFrame:
    """The sums of ``figures`` over the nodes below each ancestor in ``lines``."""
    met = figures.join(lines, _NODE).select(F.explode("line").alias("node"), "leaves", "saved")
    return met.groupBy(*(F.col(f"node.{c}").alias(c) for c in _NODE)).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _subtree_totals(prefixes: DataFrame, nodes: DataFrame, figures: DataFrame, deepest: int, step: int = 1) -> DataFrame:
    """``leaves`` and ``saved`` of each node in ``figures``, summed over its whole subtree."""
    lines = stored(_ancestors(prefixes, nodes, step), "trie-lines")
    totals = _spread(figures, lines.where("NOT above"))
    height = step * BAND
    if deepest < height:
        return totals
    totals = stored(totals, "trie-bands")
    tops = _subtree_totals(prefixes, nodes, totals.where(F.col("depth") % height == 0), deepest, height)
    inherited = lines.where("above").withColumn("line", F.slice("line", 1, F.size("line") - 1))
    tops = stored(tops, "trie-tops")
    parts = totals.where(F.col("depth") % height != 0).union(_spread(tops, inherited))
    # The top of a band has its whole total already, and what lies below it is part of that.
    rest = parts.where(F.col("depth") % height != 0).groupBy(*_NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    return rest.union(tops)


def build(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of ``conversations`` (``conv_id``, one row each, turnless ones too) with the
    turns that ``number_turns`` returns, numbered from 1 without gaps.

    The first result has a row per node: ``conv_id`` (its smallest member) and ``depth``, which
    together name it, ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included) and
    ``saved_tokens`` (over its subtree, the code points of a node's last text for each member
    but one). The second has ``conv_id``, ``depth`` and ``node_conv_id``: the node where each
    conversation ends. Without conversations both are empty.
    """
    prefixes, ends = _prefixes(turns, conversations)
    parent = [F.min(F.col(f"hash_{s}").bitwiseXOR(F.col(f"own_{s}"))).alias(f"parent_{s}") for s in ("a", "b")]
    nodes = prefixes.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"), *parent)
    nodes = stored(nodes, "trie-nodes")
    family = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("hash_a"), F.col("parent_b").alias("hash_b"))
    nodes = stored(nodes.join(family.agg(F.count("*").alias("n_children")), _NODE, "left").fillna(0, ["n_children"]), "trie-families")
    figures = nodes.select(*_NODE, (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(prefixes, nodes, figures, deepest)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("hash_a").alias("parent_a"), F.col("hash_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, _NODE).join(parents, ["depth", "parent_a", "parent_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")
    )
    names = nodes.select(*_NODE, F.col("conv_id").alias("node_conv_id"))
    return found, ends.join(names, _NODE).select("conv_id", "depth", "node_conv_id")


def digest_members(ends: DataFrame) -> DataFrame:
    """``node_conv_id, depth, ends_sha256``: the SHA-256 of the decimal ids of the conversations
    that end at a node, in numerical order and joined by commas.

    Ids are joined in runs of neighbouring numbers first, so a node where very many
    conversations end is digested as a stream of a few long texts.
    """
    block = F.shiftright("conv_id", 12).alias("block")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    joined = ends.groupBy("node_conv_id", "depth", block).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if node == (conv_id, depth):
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (conv_id, depth), hashlib.sha256()
                state.update(ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, state.hexdigest())])

    ordered = joined.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "block")
    return ordered.mapInArrow(digest, "node_conv_id long, depth long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))]
    return pa.RecordBatch.from_arrays(arrays, ["node_conv_id", "depth", "ends_sha256"])


def describe(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the trie that ``build`` makes, each with the digest of the ids that end there."""
    nodes, ends = build(turns, conversations)
    digests = digest_members(ends).withColumnRenamed("node_conv_id", "conv_id")
    none = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
