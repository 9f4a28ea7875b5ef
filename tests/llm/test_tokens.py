"""Byte-level BPE against the tiktoken library, and the whole pipeline."""

from __future__ import annotations

import os
import random
import time

import pytest
import tiktoken

import corpus_pipeline
from reelflow.llm import byte_bpe


@pytest.fixture(scope="module")
def rank_file():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, rank_file):
    random.seed(1)
    letters = "abcdefghij ABCé漢字🎉ñ'st0123456789\n\t  aaaaabbbbb.,!?  "
    texts = ["".join(random.choices(letters, k=random.randint(0, 200))) for _ in range(500)]
    texts += ["a" * 5000, " " * 300, "ab" * 3000, "", None, "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ranks = byte_bpe.Vocabulary.read(rank_file).ids
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.tokenize(docs, rank_file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == plain.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded).decode() == (texts[row.doc_id] or "")
    assert byte_bpe.tokenize(docs.limit(0), rank_file).count() == 0


def test_long_words_equal_tiktoken(rank_file):
    pick = random.Random(2)
    vocabulary = byte_bpe.Vocabulary.read(rank_file)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.WORD_PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={})
    texts = ["".join(chr(pick.randrange(0x4E00, 0x9FA5)) for _ in range(100_000)), "", "short " + "".join(pick.choices("aeb", k=30_000)) + " x", " " * 9_000]
    began = time.process_time()
    ids, sizes = byte_bpe._Encoder(vocabulary).encode(texts)
    assert time.process_time() - began < 10
    want = [plain.encode_ordinary(t) for t in texts]
    assert ids.tolist() == sum(want, []) and sizes.tolist() == list(map(len, want))


def test_pipeline_keeps_clean_documents_once(spark, small_dir, rank_file):
    docs = {r.doc_id: r.text for r in spark.read.parquet(small_dir + "/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, small_dir).collect()
    ids = [r.doc_id for r in rows]
    assert len(ids) == len(set(ids)) and 0.6 * len(docs) < len(ids) < len(docs)
    texts = [bytes(r.decoded).decode() for r in rows]
    assert len(texts) == len(set(texts))
    assert all(set(t.split("\n")) <= set(docs[i].split("\n")) for i, t in zip(ids, texts))
