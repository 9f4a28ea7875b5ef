"""Main text of web pages, without the parts a site repeats around it.

Pages are read into element trees, and Spark counts the subtrees of whole pages per host. Each
container has two hashes. One covers its tags, names and text: boxes repeated word for word. The
other covers only its place, that is its tag and names and those of the elements around it, and
is taken only outside the part that holds most of a page's text: menus, adverts and footers
whose words change from page to page. Subtrees that recur across many pages of a host are
deleted, and only then is the article looked for in what is left.

Sites with few pages have no such counts. There, tags such as ``nav`` and class names made up of
words such as ``cookie`` or ``comments`` tell what surrounds an article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from reelflow.llm.storage import stored
from reelflow.llm.url_filter import host_and_path

#: A subtree is template from this share of its host's pages on, and this many pages.
PAGE_SHARE = 0.1
MIN_PAGES = 5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"(?i)(?<![\w-])(class|id|role|hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe template svg".split())
_CONTAINERS = frozenset("div section ul ol dl table header details figure center nav footer aside form".split())
_BLOCKS = _CONTAINERS | frozenset(
    "address article blockquote body caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr html li main p pre summary tr".split()
)
#: Elements that are no part of an article.
_DROPPED = _RAW | frozenset(
    "nav footer aside button select dialog menu head object canvas audio video datalist fieldset".split()
)
_DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu".split())
#: Words in class names and ids that mark what surrounds an article, if a name has no others
#: than these and those that say nothing.
_DROPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "popup modal overlay newsletter subscribe subscription signup login sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer masthead comment comments reply replies disqus respond share sharing social related recommended "
    "toolbar pagination pager widget".split()
)
_NEUTRAL_NAMES = frozenset("area bar block bottom box buttons container form inner left links list outer right section top wrap wrapper".split())
#: An opening tag ends an open element of these kinds.
_ENDS = {t: ("p",) for t in _BLOCKS | {"nav", "aside", "footer", "form", "menu", "fieldset"}} | {
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"),
    "th": ("td", "th", "p"), "option": ("option",),
}
_BARRIERS = frozenset("ul ol dl table article section div main body html nav aside form blockquote footer header".split())


@dataclass
class Element:
    tag: str
    name: str = ""
    dropped: bool = False
    #: What the element is called suggests that it is no part of an article.
    doubtful: bool = False
    parts: list[Element | str] = field(default_factory=list)
    digest: int = 0
    place: int = 0
    size: int = 0


def _marks_surroundings(name: str) -> bool:
    found = {w.lower() for w in _NAME.findall(name)}
    return bool(found & _DROPPED_NAMES) and found <= _DROPPED_NAMES | _NEUTRAL_NAMES


def _open(tag: str, attributes: str) -> Element:
    element = Element(tag, dropped=tag in _DROPPED, doubtful=tag == "form")
    for key, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), value.strip("\"'")
        if key == "role":
            element.doubtful |= value.lower() in _DROPPED_ROLES
        elif key == "hidden":
            element.dropped = True
        else:
            element.name += f" {value}"
            element.doubtful |= tag not in ("html", "body", "main") and any(map(_marks_surroundings, value.split()))
    return element


def parse(page: str) -> Element:
    """The element tree of a page, however its tags are closed."""
    root = Element("html")
    stack, at, last = [root], 0, page.rfind(">")
    opened: Counter[str] = Counter()

    def close(depth: int) -> None:
        opened.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    while at <= last and (match := _TOKEN.search(page, at)):  # a tag that never ends is text
        if match.start() > at:
            stack[-1].parts.append(page[at : match.start()])
        at = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if match["close"]:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth].tag == tag:
                    close(depth)
                    break
            continue
        if tag in _RAW:
            end = re.compile(rf"(?i)</{re.escape(tag)}\s*>").search(page, at)
            at = end.end() if end else len(page)
            continue
        ended = _ENDS.get(tag, ())
        for depth in range(len(stack) - 1, 0, -1) if ended else ():
            if stack[depth].tag in ended:
                close(depth)
                break
            if stack[depth].tag in _BARRIERS:
                break
        element = _open(tag, match["attributes"])
        stack[-1].parts.append(element)
        if tag not in _VOID and not (match["attributes"] or "").endswith("/"):
            stack.append(element)
            opened[tag] += 1
    stack[-1].parts.append(page[at:])
    _digest(root)
    return root


def _walk(element: Element) -> Iterator[Element]:
    """All elements below ``element``, parents first, without recursion."""
    waiting = [element]
    while waiting:
        current = waiting.pop()
        yield current
        waiting.extend(p for p in reversed(current.parts) if isinstance(p, Element))


def _signed(seen: xxhash.xxh64) -> int:
    return int.from_bytes(seen.digest(), "big", signed=True)


def _digest(root: Element) -> None:
    """Sets each element's text length and its hashes: over its tag, names, text and subtrees,
    and over its tag and names and those around it."""
    elements = list(_walk(root))
    for element in reversed(elements):
        seen = xxhash.xxh64(f"{element.tag}{element.name}")
        for part in element.parts:
            text = " ".join(part.split()) if isinstance(part, str) else ""
            seen.update(text if isinstance(part, str) else part.digest.to_bytes(8, "big", signed=True))
            element.size += len(text) if isinstance(part, str) else part.size
        element.digest = _signed(seen)
    for element in elements:
        for part in element.parts:
            if isinstance(part, Element):
                part.place = _signed(xxhash.xxh64(f"{element.place} {part.tag}{part.name}"))
        # A page wrapped in a form, or in an element with an unlucky name, is still a page.
        element.dropped |= element.doubtful and element.size <= root.size / 2


def _main(root: Element, template: frozenset[int]) -> list[Element]:
    """The page's article: its ``main`` element, else its outermost articles, else all of it."""
    for tag in ("main", "article"):
        found, waiting = [], [root]
        while waiting:
            current = waiting.pop()
            if current.dropped or _recurs(current, root, template):
                continue
            if current.tag == tag:
                found.append(current)
            else:
                waiting.extend(p for p in reversed(current.parts) if isinstance(p, Element))
        if found:
            return found
    return [root]


def _recurs(element: Element, root: Element, template: frozenset[int]) -> bool:
    """Whether a container is part of the site's template. A box that is most of this page's
    text is not, even if other pages have it too; a place is, whatever is in it."""
    if element.tag not in _CONTAINERS:
        return False
    return element.place in template or (element.digest in template and element.size <= root.size / 2)


def subtree_hashes(page: str) -> tuple[set[int], set[int]]:
    """The hashes of a page's containers that could be template, and those of the places that
    hold most of its text.

    From the top, the way leads to the element with over half of the text as long as there is
    one. Places are taken beside that way only, so lists or tables in an article have none.
    """
    root = parse(page)
    beside, inside, current = set(), set(), root
    while current:
        children = [p for p in current.parts if isinstance(p, Element) and p.size]
        following = next((c for c in children if c.size > root.size / 2 and c.tag not in ("p", "h1")), None)
        if following:
            inside.add(following.place)
            beside |= {c.place for c in children if c is not following and c.tag in _CONTAINERS}
        current = following if following and following.tag not in ("main", "article") else None
    return beside | {e.digest for e in _walk(root) if e.tag in _CONTAINERS and 0 < e.size <= root.size / 2}, inside


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The text blocks of a page's main part, in order, one per line, without the subtrees
    whose hash is in ``template``."""
    blocks, line = [], []

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(line)).split()):
            blocks.append(text)
        line.clear()

    root = parse(page)
    for top in _main(root, template):
        waiting: list[Element | str | None] = [top]
        while waiting:
            current = waiting.pop()
            if current is None:
                end_block()
            elif isinstance(current, str):
                line.append(current)
            elif current.dropped or _recurs(current, root, template):
                continue
            elif current.tag == "header" and top is root:  # of the page, not of a marked article
                continue
            else:
                if current.tag in _BLOCKS:
                    end_block()
                    waiting.append(None)
                elif current.tag in ("br", "td", "th"):
                    line.append(" ")
                waiting.extend(reversed(current.parts))
        end_block()
    return "\n".join(blocks)


@F.arrow_udf(StructType().add("beside", ArrayType(LongType())).add("inside", ArrayType(LongType())))
def _hashes(pages: pa.Array) -> pa.Array:
    found = [subtree_hashes(p.as_py() or "") for p in pages]
    return pa.StructArray.from_arrays([pa.array([sorted(f[side]) for f in found], pa.list_(pa.int64())) for side in (0, 1)], ["beside", "inside"])


@F.arrow_udf(StringType())
def _texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py() or "", frozenset(t.as_py() or ())) for p, t in zip(pages, templates)], pa.string())


def _host(pages: DataFrame) -> Column:
    return host_and_path(pages["url"])[0].alias("host")


def site_templates(pages: DataFrame, page_share: float = PAGE_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host, template``: the hashes of subtrees that recur across a host's pages.

    A list has at most the number of subtrees of an average page, over ``page_share``.
    """
    found = stored(pages.select(_host(pages), _hashes(pages["html"]).alias("hashes")), "page-subtrees").select("host", "hashes.*")
    sizes = found.groupBy("host").agg(F.count("*").alias("pages"))
    seen = found.select("host", F.explode("beside").alias("hash"), F.lit(1).alias("n")).union(
        found.select("host", F.explode("inside").alias("hash"), F.lit(-1).alias("n"))
    )
    # A place that now and then holds most of a short page is template all the same.
    counts = seen.groupBy("host", "hash").agg(F.count_if(F.col("n") > 0).alias("n"), F.count_if(F.col("n") < 0).alias("full"))
    recurring = counts.join(sizes, "host").where((F.col("n") >= min_pages) & (F.col("n") >= page_share * F.col("pages")) & (F.col("n") > 4 * F.col("full")))
    return recurring.groupBy("host").agg(F.collect_list("hash").alias("template"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    ``text`` has one line per block, white space inside a block as single spaces, and is empty
    for null or empty html. Pages without a host form one site, and repeated rows count as pages.
    """
    templates = stored(site_templates(pages), "site-templates")
    joined = pages.select("page_id", "url", "html", _host(pages)).join(templates, "host", "left")
    return joined.select("page_id", "url", _texts(F.col("html"), F.col("template")).alias("text"))
