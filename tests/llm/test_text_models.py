"""Quality counts, toxicity, language and decontamination on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelflow.llm import decontamination, language_id, quality_rules, toxicity

DOCS = "doc_id long, text string, lang string, grp int, log_perplexity string"
ODD = [None, "", " \n\t ", "word", "a b c a b c a b c", "x\nx\n\nx \nx", "é# $%&|<>\r\n€ é#", "\x0bto\x0cto\x0b" * 9, "same same " * 3000]


def sentences(seed, words, count):
    random.seed(seed)
    return [" ".join(random.choices(words, k=random.randint(60, 120))) for _ in range(count)]


def docs_of(spark, texts, langs=None):
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, g, 0, "x") for i, (t, g) in enumerate(zip(texts, langs))], DOCS)


def plain_counts(text):
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words, lines = word.findall(text), [x for x in text.split("\n") if word.search(x)]
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for j in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_bands(spark):
    usual = sentences(1, "the river runs slowly past an old stone mill and its garden".split(), 300)
    noise = "".join(random.choices("qxzjkvwyq#%&", k=600))
    texts = ODD + usual + [" ".join(noise[i : i + 5] for i in range(0, 600, 5))]
    docs = docs_of(spark, texts, ["en"] * len(texts))
    rows = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert not rows[len(texts) - 1].kept and not rows[len(texts) - 1].base_failed
    assert sum(rows[i].kept for i in range(len(ODD), len(texts) - 1)) >= 0.97 * len(usual) * (1 - sum(rows[i].base_failed for i in range(len(ODD), len(texts) - 1)) / len(usual))
    left = quality_rules.drop_low_quality(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i, r in rows.items() if r.kept}
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_a_model_in_many_parts_gives_the_same_perplexities(spark):
    texts = ODD + sentences(3, "many small parts together hold what one large model holds".split(), 60)
    docs = docs_of(spark, texts + texts[-9:], [["en", "de", None][i % 3] for i in range(len(texts) + 9)])
    whole = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    parts = {r.doc_id: r for r in quality_rules.judge(docs, part_grams=60).collect()}
    assert whole.keys() == parts.keys() and len(whole) == len(texts) + 9
    for i, r in whole.items():
        assert (r.kept, r.n_words) == (parts[i].kept, parts[i].n_words)
        assert (r.log_perplexity or 0) == pytest.approx(parts[i].log_perplexity or 0, rel=1e-4)


def test_toxic_words_are_found_in_held_out_texts(spark):
    # The insult is a made-up word, so that only the labels can teach it.
    texts = sentences(2, "we met friends near that quiet lake during early summer days".split(), 400)
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [t.replace(" lake ", " zurblik ", 3) + " you zurbliks" if bad else t for t, bad in zip(texts, toxic)]
    docs = docs_of(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(300)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score(docs, labels).collect()}
    assert len(rows) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in rows.values())
    assert all(rows[i].predicted == toxic[i] for i in range(300, 400))
    assert toxicity.score(docs, labels.limit(0)).where("score <> 0").count() == 0
    assert toxicity.score(docs.limit(0), labels).count() == 0


def test_languages(spark):
    words = {"en": "the house with green windows stands there", "de": "das alte haus steht noch immer dort drüben", "el": "το παλιό σπίτι είναι ακόμα εκεί"}
    texts = [(t, g) for n, (g, w) in enumerate(words.items()) for t in sentences(n, w.split(), 60)]
    docs = docs_of(spark, [t for t, _ in texts] + [None, "", "123 !?", "the"], [g for _, g in texts] + [None, "en", None, None])
    centroids = language_id.fit(docs.where("doc_id % 5 <> 0"))
    rows = {r.doc_id: r.p for r in docs.select("doc_id", language_id.predict(docs["text"], centroids, docs).alias("p")).collect()}
    assert all(rows[i].lang_pred == g for i, (_, g) in enumerate(texts))
    assert [rows[len(texts) + i].lang_pred for i in range(4)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert language_id.fit(docs.limit(0)) is None
    none = docs.select(language_id.predict(docs["text"], None, docs)["lang_pred"].alias("p")).distinct().collect()
    assert [r.p for r in none] == ["und"]


def test_languages_of_many_and_very_long_texts(spark, monkeypatch):
    """A language of many texts is learnt from a share of them, whatever their length or copies."""
    monkeypatch.setattr(language_id, "TEXTS_PER_LANGUAGE", 20)
    rows = [("en", f"the house and the garden of number {i} " * (1 + i % 3)) for i in range(400)]
    rows += [("de", f"das Haus und der Garten von Nummer {i}") for i in range(5)] + [("en", "the same text again")] * 300
    rows += [("de", "der Hund und die Katze " * 100_000), ("en", None), (None, "und"), ("en", "")]
    centroids = language_id.fit(spark.createDataFrame(rows, "lang string, text string"))
    docs = spark.createDataFrame([("the dog and the garden",), ("der Hund und das Haus",), ("die Katze " * 200_000,)], "text string")
    got = docs.select("text", language_id.predict(docs["text"], centroids, docs)["lang_pred"].alias("p")).collect()
    assert [r.p for r in got] == ["en", "de", "de"]


def test_contained_items_equal_exact_containment(spark):
    random.seed(4)
    vocabulary = [f"w{i}" for i in range(5000)]
    items = [random.choices(vocabulary, k=k) for k in (3, 5, 9, 17, 40, 70, 130, 300)]
    texts = [random.choices(vocabulary, k=random.randint(0, 9000)) for _ in range(40)]
    for n, text in enumerate(texts[:32]):
        item = list(items[n % 8])
        if n >= 16:
            item = item[: int(len(item) * 0.9)]  # some of these contain too little
        text[(at := random.randint(0, len(text))) : at] = item
    sets = [{tuple(x[i : i + 5]) for i in range(len(x) - 4)} for x in items]
    want = set()
    for n, text in enumerate(texts):
        own = {tuple(text[i : i + 5]) for i in range(len(text) - 4)}
        want |= {(n, m) for m, s in enumerate(sets) if s and len(s & own) >= 0.8 * len(s)}
    docs = docs_of(spark, [" ".join(t).upper() for t in texts] + ODD)
    bench = spark.createDataFrame([(m, ", ".join(x)) for m, x in enumerate(items)] + [(99, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, bench).collect()} == want
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts) + len(ODD))) - {n for n, _ in want}
    assert decontamination.find_items(docs, bench.limit(0)).count() == 0
    assert decontamination.find_items(docs.limit(0), bench).count() == 0
