"""SimHash groups and line deduplication against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
import xxhash

from reelflow.llm import line_dedup, simhash_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string, grp int"


def plain_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    if not words:
        return 0
    spans = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(values):
    """Smallest value reachable over differences of at most four bits (signed order)."""
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    root = {}
    for start in sorted(signed, key=signed.get):
        waiting = [start] if start not in root else []
        while waiting:
            node = waiting.pop()
            if node not in root:
                root[node] = start
                waiting += [v for v in signed if v not in root and (v ^ node).bit_count() <= 4]
    return {signed[v]: signed[r] for v, r in root.items()}


@pytest.mark.parametrize("max_block", [512, 3])
def test_links_equal_brute_force_in_small_and_crowded_blocks(spark, max_block):
    random.seed(5)
    centres = [random.getrandbits(64) for _ in range(12)]
    near = [c ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 6))) for c in centres for _ in range(12)]
    want = plain_roots({*near, 0, 1 << 63, (1 << 64) - 1})
    rows = spark.createDataFrame([(v,) for v in want], "fp long")
    got = {r.node: r.root for r in simhash_dedup.link_fingerprints(rows, max_block=max_block).collect()}
    assert got == {v: r for v, r in want.items() if v != r}


def test_groups_and_removal(spark):
    text = "one two three four five six seven eight nine ten eleven twelve " * 3
    rows = [(7, text), (3, text.upper()), (9, "Something else entirely is written here today"), (5, None), (6, ""), (8, " \n"), (2, "Hi")]
    docs = spark.createDataFrame([(i, t, None, None, None, "x", 1) for i, t in rows], SCHEMA)
    groups = {r.doc_id: r for r in simhash_dedup.group_documents(docs).collect()}
    for i, t in rows:
        assert groups[i].fp % (1 << 64) == plain_fingerprint(t)
    assert {i: g.component_id for i, g in groups.items()} == {7: 3, 3: 3, 9: 9, 5: 5, 6: 5, 8: 5, 2: 2}
    left = simhash_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {3, 9, 5, 2}
    assert simhash_dedup.drop_near_copies(docs.limit(0)).count() == 0


def test_lines_equal_a_plain_version(spark):
    random.seed(3)
    common = [f"shared boilerplate line number {i}" for i in range(6)]
    rows = []
    for i in range(200):
        lines = [random.choice(common[: 1 + i % 6]), f"own line of document {i} here", "short", "", random.choice(common)]
        rows.append((i, "\n".join(lines), None, f"site{i % 9}" if i % 7 else None, 0, "x", 1))
    rows += [(200, None, None, "site1", None, "x", 1), (201, "", None, None, 0, "x", 1), rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    sites, first = defaultdict(set), {}
    for i, text, _, site, *_ in rows:
        for line in (text or "").split("\n"):
            sites[line].add(site)
            first[line] = min(first.get(line, i), i)
    for least in (3, 8):
        goes = lambda line, i, least=least: len(line) >= 15 and len(sites[line] - {None}) >= least and first[line] != i
        want = sorted((r[0], r[1] and "\n".join(x for x in r[1].split("\n") if not goes(x, r[0]))) for r in rows)
        got = line_dedup.drop_widespread_lines(docs, min_sites=least)
        assert got.columns == docs.columns
        assert sorted((r.doc_id, r.text) for r in got.collect()) == want
    assert line_dedup.drop_widespread_lines(docs.limit(0)).count() == 0
