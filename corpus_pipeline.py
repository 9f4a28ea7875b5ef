"""The corpus pipeline: raw documents in, token ids of clean and distinct documents out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelflow.llm import byte_bpe, decontamination, line_dedup, quality_rules, simhash_dedup
from reelflow.llm.jobs import RANK_FILE
from reelflow.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality_rules.drop_low_quality(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return line_dedup.drop_widespread_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash_dedup.drop_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` of each document that is left."""
    return byte_bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


#: Each stage works on all rows that the one before it returned.
STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", drop_shared_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result of each is written and read back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
