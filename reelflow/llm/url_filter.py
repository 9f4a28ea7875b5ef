"""URL verdicts from explicit rules and from path templates learned per host.

Rules decide the URLs they fit. Those decisions are the labels for the rest: each host's
paths form a tree whose variable segments (numbers, ids, or too many different values in one
place) become wildcards. Branches are merged unless the share of blocked URLs among their
labelled ones differs clearly from that of the level above; a branch without labels says nothing
about the others and stays apart. A template is rejected if nearly all its labelled URLs,
smoothed by their host's share, are blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import stored

#: Path segments that have a level of their own in the tree; the last holds all the rest.
DEPTH = 6
MAX_BRANCHES = 50
#: A template needs this smoothed share of blocked URLs to be rejected.
PURITY = 0.8
#: URLs that the host's share counts for in a template's own share.
PRIOR = 10
#: Standard errors by which a branch must differ from its parent to stay separate.
SEPARATION = 3


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, line: str) -> Rule:
        """From ``allow|block host/path``."""
        verdict, target = line.split()
        host, slash, path = target.partition("/")
        return cls(verdict, host, slash + path)

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z) and the path up to ``?`` or ``#``; both empty for a null
    URL or one without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


def _segments(path: Column) -> Column:
    """``DEPTH`` segments of a path, those with a digit as ``*``; the last holds all that follow."""
    parts = F.filter(F.split(F.regexp_replace(path, r"[^/]*[0-9][^/]*", "*"), "/"), lambda s: s != "")
    rest = F.array_join(F.slice(parts, DEPTH, F.greatest(F.size(parts), F.lit(1))), "/")
    return F.when(F.size(parts) < DEPTH, parts).otherwise(F.concat(F.slice(parts, 1, DEPTH - 1), F.array(rest)))


def _templates(urls: DataFrame) -> DataFrame:
    """``host, segments, template`` with the numbers of labelled and blocked URLs (``n``, ``bad``)
    of each path shape."""
    tree = urls.groupBy("host", "segments").agg(F.count("ruling").alias("n"), F.count_if(F.col("ruling") == "block").alias("bad"))
    tree = tree.withColumn("template", F.lit(""))
    for level in range(DEPTH):
        tree = tree.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
        branches = tree.groupBy("host", "template", "segment").agg(F.sum("n").alias("size"), F.sum("bad").alias("blocked"))
        parents = branches.groupBy("host", "template").agg(
            F.count("*").alias("branches"), F.try_divide(F.sum("blocked"), F.sum("size")).alias("share")
        )
        own_share = F.try_divide("blocked", "size")
        error = F.sqrt(F.greatest(F.col("share") * (1 - F.col("share")), F.lit(0.01)) / F.greatest("size", F.lit(1)))
        alike = F.coalesce(F.abs(own_share - F.col("share")) < SEPARATION * error, F.lit(False))
        merged = (F.col("segment") != "") & ((F.col("branches") > MAX_BRANCHES) | alike)
        named = branches.join(parents, ["host", "template"]).select(
            "host", "template", "segment", F.when(merged, "*").otherwise(F.col("segment")).alias("branch")
        )
        tree = tree.join(named, ["host", "template", "segment"]).withColumn("template", F.concat("template", F.lit("/"), "branch"))
        tree = stored(tree.select("host", "segments", "n", "bad", "template"), "url-templates")
    return tree


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, template`` for every row of ``pages`` (``page_id, url``).

    Of the rules that fit a URL the longest wins. ``rule`` is its host and path, and null
    where none fits; then the verdict is that of the URL's template, and ``allow`` if no URL of
    that template has a label. Repeated rows count as often as they occur.
    """
    host, path = host_and_path(pages["url"])
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    fitting = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("ruling"))) for r in ranked]
    none = F.lit(None).cast("struct<rule: string, ruling: string>")
    urls = urls.withColumn("decided", F.coalesce(*fitting, none)).select("page_id", "host", "path", "decided.*")
    urls = urls.withColumn("segments", _segments(F.col("path")))

    tree = _templates(urls)
    hosts = tree.groupBy("host").agg(F.try_divide(F.sum("bad"), F.sum("n")).alias("host_share"))
    purity = (F.sum("bad") + PRIOR * F.col("host_share")) / (F.sum("n") + PRIOR)
    judged = tree.join(hosts, "host").groupBy("host", "template", "host_share").agg(purity.alias("purity"), F.sum("n").alias("labelled"))
    shapes = tree.join(judged, ["host", "template"]).select("host", "segments", "template", "purity", "labelled")
    learned = F.when((F.col("labelled") > 0) & (F.col("purity") >= PURITY), "block").otherwise("allow")
    return urls.join(stored(shapes, "url-shapes"), ["host", "segments"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", learned).alias("verdict"), F.expr("rtrim('/', template) AS template")
    )
