"""Removal of boilerplate lines that many sites share, with DataFrame functions only.

The spread of a line is the number of different sites it appears on. One HyperLogLog sketch
per line hash estimates it, and partial sketches merge in the aggregation, so a line on a
billion pages is never more than one small sketch per task. Where the estimate is too close
to the threshold to decide, an exact distinct count does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import stored

MIN_SITES = 10
MIN_CHARS = 15
SKETCH_BITS = 12
#: Three standard errors of a sketch with 2**12 registers.
MARGIN = 0.05


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    line = F.explode(F.split("text", "\n")).alias("line")
    return (
        docs.select("doc_id", "source", line)
        .where(F.length(F.trim("line")) >= min_chars)
        .select("doc_id", "source", _line_key(F.col("line")).alias("line_key"))
    )


def widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES, min_chars: int = MIN_CHARS) -> DataFrame:
    """``line_key, first_id`` of the lines on at least ``min_sites`` different sites.

    Lines are compared trimmed and in lower case, by hash; those under ``min_chars``
    characters are too often alike by chance and don't count. ``first_id`` is the smallest
    ``doc_id`` with the line. A row without a source adds no site.
    """
    lines = _lines(docs, min_chars)
    spread = lines.groupBy("line_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", SKETCH_BITS)).alias("sites"),
        F.min("doc_id").alias("first_id"),
    )
    slack = 1 + MARGIN * min_sites
    likely = stored(spread.where(F.col("sites") >= min_sites - slack), "line-spread")
    unsure = likely.where(F.col("sites") <= min_sites + slack).select("line_key")
    exact = (
        lines.join(unsure, "line_key", "left_semi")
        .where("source IS NOT NULL")
        .groupBy("line_key", "source")
        .count()
        .groupBy("line_key")
        .agg(F.count("*").alias("exact_sites"))
    )
    known = likely.join(exact, "line_key", "left")
    return known.where(F.coalesce("exact_sites", "sites") >= min_sites).select("line_key", "first_id")


def drop_widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` (with ``doc_id, text, source``) with each widespread line left in one document.

    That is the document of the smallest ``doc_id`` that has it, so no content is lost from
    the corpus even where whole documents were copied. All rows and columns stay, other lines
    keep their order, and ``n_chars``, if present, is counted anew for changed texts. A null
    text stays null; a text can become empty. Rows that share an id are treated as one document.
    """
    spread = stored(widespread_lines(docs, min_sites, min_chars), "widespread-lines")
    losses = (
        _lines(docs, min_chars)
        .join(spread, "line_key")
        .where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy(F.col("doc_id").alias("losing_id"))
        .agg(F.collect_set("line_key").alias("lost_lines"))
    )
    losses = stored(losses, "lost-lines")
    kept = F.filter(
        F.split(docs["text"], "\n"),
        lambda line: (F.length(F.trim(line)) < min_chars) | ~F.array_contains(losses["lost_lines"], _line_key(line)),
    )
    text = F.when(losses["lost_lines"].isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    # Both grow with the corpus, so the lists are never broadcast, and the texts need no sort.
    joined = docs.join(losses.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(losses["losing_id"]), "left")
    columns = {name: docs[name] for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(losses["lost_lines"].isNull(), docs["n_chars"]).otherwise(
            F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    return joined.select([column.alias(name) for name, column in columns.items()])
