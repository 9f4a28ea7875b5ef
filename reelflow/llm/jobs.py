"""Table-level jobs over a folder of Parquet tables: ``documents``, ``pages``, ``benchmark``
and ``labels``. Each reads whole tables, applies one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.config import run_path
from reelflow.llm import (
    byte_bpe,
    decontamination,
    html_text,
    language_id,
    line_dedup,
    quality_rules,
    shingle_join,
    simhash_dedup,
    token_alignment,
    toxicity,
    url_filter,
    warc,
)

#: The public vocabulary that documents are encoded with, in the folder TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The two public vocabularies that are aligned with each other.
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
#: What is known about hosts and sections; the longest rule that fits a URL decides.
URL_RULES = """\
allow com/
block example.com/en/
allow www.example.com/en/
block net/es/
block net/fr/
"""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out() -> Column:
    """A fifth of the documents, by id, that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of toxicity, learned from the labelled documents that are
    not held out."""
    labels = _table(spark, tables_dir, "labels").where(~_held_out())
    scored = toxicity.score(_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's word, line and repetition counts, its perplexity and whether to keep it."""
    return quality_rules.judge(_table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of each document, and digests of its ids and of the decoded bytes."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = byte_bpe.tokenize(_table(spark, tables_dir, "documents"), rank_file)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers lie over each other in each document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_FILES)
    aligned, _ = token_alignment.align(_table(spark, tables_dir, "documents"), token_alignment.Tokenizers.read(*files), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document and benchmark item where the document contains the item."""
    return decontamination.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, each boilerplate line shared by many sites left in one document only."""
    return line_dedup.drop_widespread_lines(_table(spark, tables_dir, "documents"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id in its group of near copies."""
    groups = simhash_dedup.group_documents(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", simhash_dedup.hex_digits(F.col("fp")).alias("fingerprint"), "component_id")


def group_overlapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of different shingles and the smallest id in its group of
    documents that share most of theirs."""
    return shingle_join.group_documents(_table(spark, tables_dir, "documents"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each page and its length in characters."""
    texts = html_text.extract(_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from the documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    centroids = language_id.fit(docs.where(~_held_out()))
    found = docs.select("doc_id", language_id.predict(docs["text"], centroids, docs).alias("found"))
    return found.select("doc_id", _held_out().alias("held_out"), "found.*")


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page's URL, by rule or by its path template."""
    rules = [url_filter.Rule.parse(line) for line in URL_RULES.splitlines()]
    return url_filter.judge(_table(spark, tables_dir, "pages"), rules)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to new WARC archives and returns what they hold of each page."""
    records = warc.archive(_table(spark, tables_dir, "pages"), run_path(spark, "warc"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file", "offset", "length")
