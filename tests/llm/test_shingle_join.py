"""The prefix tree join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelflow.llm import shingle_join


def plain_groups(rows: list[tuple[int | None, str | None]], width: int = 5) -> list[tuple]:
    lowered = [(t or "").translate({c: c + 32 for c in range(65, 91)}) for _, t in rows]
    for mark in "\t\n\v\f\r":
        lowered = [t.replace(mark, " ") for t in lowered]
    words = [[w for w in t.split(" ") if w] for t in lowered]
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in words]
    root = list(range(len(rows)))

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[top(i)] = top(j)
    groups: dict[int, list] = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(top(i), []).append(doc_id)
    least = {g: min((d for d in ids if d is not None), default=None) for g, ids in groups.items()}
    return sorted(((d, len(s), least[top(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=repr)


def changed_copies(pick: random.Random, count: int, longest: int) -> list[str]:
    """Made-up texts: originals, copies with a few changes, and passages that many share."""
    vocabulary = [f"w{n}" for n in range(400)]
    passage, texts = pick.choices(vocabulary, k=60), [pick.choices(vocabulary, k=3)]
    while len(texts) < count:
        text = list(pick.choice(texts)) if pick.random() < 0.7 else pick.choices(vocabulary, k=pick.randrange(longest))
        for _ in range(pick.randrange(1 + len(text) // 40)):
            text[pick.randrange(len(text))] = pick.choice(vocabulary)
        if pick.random() < 0.2:
            text += passage
        texts.append(text)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("block", [1_000_000, 700])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
    texts = changed_copies(random.Random(block), 300, 400)
    texts += ["", None, " \n", "One two", "one  TWO", "one two three", "É a b c d", "é a b c d", texts[5], texts[5]]
    rows = [(None if n % 50 == 7 else n * 3 % 1009, text) for n, text in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_shingles int, root string")
    found = shingle_join.group_documents(docs)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_groups(rows)


def test_all_documents_of_a_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    assert sorted((tuple(r) for r in shingle_join.group_documents(docs).collect()), key=repr) == plain_groups(rows)


def test_no_documents(spark):
    assert shingle_join.group_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tree_skips_branches_that_cannot_match():
    """Searching for one of two unlike families must not read the other's edges to their ends."""
    families = [np.arange(start, start + 800) for start in (0, 5000)]
    sets = [np.delete(f, slice(i, i + 3)) for f in families for i in range(0, 60, 3)]
    tree = shingle_join.PrefixTree(sets)
    read = []
    for level in tree.levels:
        level["children"] = type("Counted", (), {"__getitem__": lambda _, at, c=level["children"]: (read.append(len(at)), c[at])[1]})()
    assert sorted(tree.similar(0)) == list(range(20))
    assert max(read[30:]) <= 20
