"""Main text, URL verdicts and WARC archives of small made-up pages."""

from __future__ import annotations

import gzip
import hashlib
import pathlib
import random
import time
from collections import defaultdict

import pytest

from reelflow.llm import html_text, url_filter, warc

PAGES = "page_id long, url string, html string, host string, digest int"


def pages_of(spark, rows):
    return spark.createDataFrame([(*r, "x", 0) for r in rows], PAGES)


def test_main_text_of_one_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header class="top">Logo</header>
    <div class="cookie-notice">We use cookies</div><nav><ul><li>Home</ul></nav>
    <main><h1>Fish &amp; chips</h1><p>One <b>two<br>three<p>a < b &eacute;
    and   more</p><ul><li>x<li>y</ul><aside>see also</aside><form>mail</form></main>
    <section id="comments"><article class="comment">first!</article></section><footer>(c)</footer>
    <script>var t = "</p><p>no</p>";</script>"""
    assert html_text.main_text(page) == "Fish & chips\nOne two three\na < b é and more\nx\ny"
    assert html_text.main_text("") == "" and html_text.main_text("<<<p") == "<<<p"
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_recurring_subtrees_of_a_host_are_deleted(spark):
    story = "<p>Story {0} is long enough to be the page's own text, told at some length.</p>"
    box = "<div><p>Our offices</p></div>"
    rows = [(i, f"http://a.com/{i}", f"<body>{box}{story.format(i)}<div><p>Note {i}</p></div></body>") for i in range(9)]
    rows += [(20, "http://b.com/", f"<body>{box}{story.format(20)}</body>"), (21, None, None), (22, "http://a.com/x", "")]
    texts = {r.page_id: r.text for r in html_text.extract(pages_of(spark, rows)).collect()}
    own = "Story {0} is long enough to be the page's own text, told at some length."
    assert all(texts[i] == own.format(i) + f"\nNote {i}" for i in range(9))
    assert texts[20] == "Our offices\n" + own.format(20) and texts[21] == texts[22] == ""
    assert html_text.extract(pages_of(spark, rows).limit(0)).count() == 0


def test_names_are_hints_only():
    story = "<p>A story that is most of the page and has nothing to do with what surrounds it.</p>"
    own = story[3:-4]
    for page in (
        f'<body><div class="content has-sidebar"><article>{story}</article></div></body>',
        f'<body><form action="/x"><article>{story}</article></form></body>',
        f'<body><div id="menu"><div class="ad">Buy</div><article>{story}</article></div></body>',
    ):
        assert html_text.main_text(page) == own
    inside = f'<main>{story}<div class="market-share">A</div><section id="tasting-menu">B</section><div class="cookie-notice box">C</div></main>'
    assert html_text.main_text(inside) == own + "\nA\nB"


def test_places_with_changing_words_are_deleted(spark):
    """A made-up site without a single telling name: only counting can find its frame."""
    words = lambda n, k: " ".join(f"w{(n * 31 + i * i) % 977}" for i in range(k))
    rows, want = [], {}
    for n in range(40):
        length = 4 if n % 10 == 0 else 60  # some articles are shorter than what surrounds them
        lists = f"<ul><li>{words(n + 5, 3)}</li></ul>"
        frame = [f'<div class="{c}"><span>{words(n + k, 6)}</span></div>' for k, c in enumerate(("q1", "q2", "q3"))]
        rows.append((n, f"http://s.org/{n}", f'<body>{frame[0]}{frame[1]}<div class="q4"><p>{words(n, length)}</p>{lists}</div>{frame[2]}</body>'))
        want[n] = f"{words(n, length)}\n{words(n + 5, 3)}"
    assert {r.page_id: r.text for r in html_text.extract(pages_of(spark, rows)).collect()} == want


def test_broken_pages_take_linear_time():
    began = time.process_time()
    for page in ("<a b" * 30_000, "<![CDATA[x>" * 30_000, "<div>" * 20_000 + "</x>" * 20_000):
        html_text.main_text(page)
    assert time.process_time() - began < 10


def plain_verdicts(urls: list[tuple[str, str, str | None]]) -> list[str]:
    """Verdicts for (host, path, label), with the tree held in memory."""
    def shape(path: str) -> tuple[str, ...]:
        parts = ["*" if any(c.isdigit() for c in p) else p for p in path.split("/") if p]
        return tuple(parts[: url_filter.DEPTH - 1]) + (("/".join(parts[url_filter.DEPTH - 1 :]),) if len(parts) >= url_filter.DEPTH else ())

    labels = defaultdict(list)
    for host, path, label in urls:
        labels[host, shape(path)] += [label] if label else []
    share = lambda found: found.count("block") / len(found) if found else None
    template = {key: (key[0],) for key in labels}
    for level in range(url_filter.DEPTH):
        below = defaultdict(lambda: defaultdict(list))
        segment = {key: (key[1] + ("",) * 9)[level] for key in labels}
        for key, found in labels.items():
            below[template[key]][segment[key]] += found
        for key in labels:
            branches, own = below[template[key]], below[template[key]][segment[key]]
            whole = share([x for b in branches.values() for x in b])
            alike = bool(own) and abs(share(own) - whole) < url_filter.SEPARATION * (max(whole * (1 - whole), 0.01) / len(own)) ** 0.5
            merged = segment[key] and (len(branches) > url_filter.MAX_BRANCHES or alike)
            template[key] += ("*" if merged else segment[key],)
    by_template, by_host = defaultdict(list), defaultdict(list)
    for key, found in labels.items():
        by_template[template[key]] += found
        by_host[key[0]] += found
    verdicts = []
    for host, path, label in urls:
        found, prior = by_template[template[host, shape(path)]], url_filter.PRIOR
        bad = bool(found) and (found.count("block") + prior * share(by_host[host])) / (len(found) + prior) >= url_filter.PURITY
        verdicts.append(label or ("block" if bad else "allow"))
    return verdicts


def test_templates_equal_a_plain_tree(spark):
    pick = random.Random(4)
    rules = [url_filter.Rule.parse(x) for x in ("block a.org/shop/x", "allow a.org/shop/ok", "block b.org/p/q/r/s/t/u/v1", "block c.org/k")]
    urls = [("a.org", f"/shop/{pick.choice(['x1', 'x2', 'ok', 'y7', 'z'])}/{pick.choice('mn')}") for _ in range(400)]
    urls += [("b.org", f"/p/q/r/s/t/u/v{pick.randrange(20)}/{pick.choice(['', 'w'])}") for _ in range(300)]
    urls += [("c.org", f"/k{i}") for i in range(300)] + [("c.org", f"/n{i}") for i in range(200)] + [("c.org", "/about")] * 3
    labelled = [(h, p, next((r.verdict for r in sorted(rules, key=lambda r: -len(r.host + r.path)) if h == r.host and p.startswith(r.path)), None)) for h, p in urls]
    rows = [(i, f"http://{h}{p}", None) for i, (h, p) in enumerate(urls)]
    found = {r.page_id: r.verdict for r in url_filter.judge(pages_of(spark, rows), rules).collect()}
    want = plain_verdicts(labelled)
    assert [found[i] for i in range(len(urls))] == want
    assert want[-203:-3] == ["block"] * 200 and want[-1] == "allow"  # of unlabelled URLs, those like blocked ones go


def test_url_rules_and_templates(spark):
    rules = [url_filter.Rule.parse(x) for x in ("allow com/", "block example.com/en/", "allow www.example.com/en/", "block bad.org/x/a")]
    urls = {
        "HTTP://WWW.Example.com/en/1?q=/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/1#x": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://com?x": ("com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, None) for i, u in enumerate(urls)]
    rows += [(1000 + i, f"http://bad.org/x/a{i}", None) for i in range(500)] + [(2000, "http://bad.org/x/b7", None), (2001, "http://bad.org/fine", None)]
    found = {r.page_id: r for r in url_filter.judge(pages_of(spark, rows), rules).collect()}
    assert len(found) == len(rows)
    for i, want in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == want
    assert (found[2000].rule, found[2000].verdict) == (None, "block")  # its siblings are blocked
    assert url_filter.judge(pages_of(spark, rows).limit(0), rules).count() == 0


def test_archives_give_back_every_payload(spark, tmp_out):
    long = "é" * 60
    rows = [(5, "http://a.com/x", long), (3, "http://a.com/x", long), (9, "http://b.com/y\r\nz", long), (None, None, long)]
    rows += [(1, "http://c.com", "short"), (2, "http://c.com", "short"), (4, None, None), (3, "http://a.com/x", long)]
    rows.append((6, "http://d.com/", "WARC/1.1\r\nWARC-Type: revisit\r\n\r\n" + "x" * 200 + "\r\n\r\n"))
    found = warc.archive(pages_of(spark, rows), tmp_out + "/warc").collect()
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.page_id, r.payload_digest, r.payload_bytes) for r in found), key=key) == sorted(
        ((i, digest(t), len((t or "").encode())) for i, _, t in rows), key=key
    )
    assert {(r.page_id, r.record_type, r.refers_to) for r in found if r.payload_digest == digest(long)} == {
        (3, "response", None), (5, "revisit", 3), (9, "revisit", 3), (None, "revisit", 3)
    }
    for r in found:
        record = warc.read_range(spark, tmp_out + "/warc", r.file, r.offset, r.length).decode()
        assert record.startswith("WARC/1.1\r\n") and f"sha256:{r.payload_digest}" in record
        body = record.split("\r\n\r\n", 2)[2]
        assert r.record_type == "revisit" and not body or digest(body) == r.payload_digest
    assert warc.archive(pages_of(spark, rows).limit(0), tmp_out + "/none").count() == 0


def test_records_are_read_from_the_places_that_the_index_gives(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 3_000)  # several files
    path, rows = tmp_out + "/warc", [(i, f"http://a.com/{i}", f"made-up page {i}\r\n\r\n" * 9) for i in range(20)]
    warc.write_archives(pages_of(spark, rows), path)
    captures = warc.list_captures(spark, path)
    assert captures.select("file").distinct().count() > 3
    two = captures.where("page_id IN (4, 17)")
    assert {(r.page_id, r.payload) for r in warc.read_archives(spark, path, two).collect()} == {(i, rows[i][2]) for i in (4, 17)}
    with pytest.raises(Exception, match="(?i)gzip"):
        warc.read_archives(spark, path, two.withColumn("offset", two["offset"] + 1)).collect()
    for file in pathlib.Path(path).glob("part-*"):  # as any other program unpacks them
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_look_up_over_many_index_blocks(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 7)
    captures = spark.range(500).selectExpr("concat('http://h', id % 13, '.com/', id % 50) url", "id page_id", "'f' file", "id * 10 offset", "10L length")
    captures = captures.union(captures.where("page_id = 77")).union(captures.where("page_id = 77"))
    warc.build_index(captures).write.parquet(tmp_out + "/index")
    index = spark.read.parquet(tmp_out + "/index")
    assert index.count() > 60
    found = warc.find_captures(index, captures.union(captures.selectExpr("url", "-1L", "file", "offset", "length")))
    assert sorted(found.collect()) == sorted(captures.select("url", "page_id", "file", "offset", "length").collect())
