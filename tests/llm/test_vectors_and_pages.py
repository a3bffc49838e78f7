"""Operators on vectors and web pages, on small made-up rows."""

from __future__ import annotations

import gzip
import os
import random
import time
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pytest

from martlet.llm.components import connected_components
from martlet.llm.embedding_dedup import link_vectors
from martlet.llm.html_text import common_lines, main_text, page_lines
from martlet.llm.url_filter import judge_urls
from martlet.llm.warc import _address, payload_digest, read_warc, write_warc


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 1), (7, 6)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


def test_vector_links_match_all_pairs(spark, monkeypatch):
    from martlet.llm import embedding_dedup
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)  # large filters are cut into blocks
    rng = np.random.default_rng(2)
    centers = rng.standard_normal((12, 32))
    x = np.concatenate([np.repeat(centers, 8, axis=0) + 0.12 * rng.standard_normal((96, 32)),
                        centers[:1] + 0.1 * rng.standard_normal((40, 32)), centers[:2], centers[:2] * 3])
    rows = [(i, [float(v) for v in x[i]], i % 2, "extra") for i in range(len(x))]
    odd = [(900, None, 1, ""), (901, [0.0] * 32, 1, ""), (902, [float("nan")] * 32, 1, ""), (903, [], 0, ""),
           (904, [None] * 32, 0, ""), (905, rows[0][1], None, ""), (906, [1.0, 2.0], 0, ""), (None, rows[0][1], 0, "")]
    frame = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>, label int, node string")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    np.fill_diagonal(near, False)
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.minimum(root, np.where(near, root, len(x)).min(axis=1))
    got = {r["vec_id"]: tuple(r)[1:] for r in link_vectors(frame).collect()}
    for i in range(len(x)):
        assert got[i] == (near[i].sum(), root[i], root[i] == i)
    assert all(got[i] == (0, i, True) for i in range(900, 907)) and got[None] == (0, None, None)
    assert near.sum() > 500 and link_vectors(frame.limit(0)).count() == 0


def test_warc_round_trip(spark, tmp_path):
    # Made-up pages: equal payloads, null and empty ones, a line break in a URL.
    pages = [(1, "http://a/x", "<p>one</p>"), (2, "http://a/y", "<p>one</p>"), (3, None, None), (4, "http://a/\r\nz", ""),
             (5, "http://b", "é" * 5000), (6, "http://b", "é"), (None, "http://c", "no id")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folders = [str(tmp_path / name) for name in "ab"]
    manifests = [write_warc(frame, folder, max_file_bytes=200) for folder in folders]
    payload = {i: (h or "").encode() for i, _, h in pages}
    got = {r["page_id"]: r for r in read_warc(manifests[0], folders[0]).collect()}
    assert got.keys() == payload.keys()
    for i, body in payload.items():
        first = max((j for j in payload if j and payload[j] == body), default=i)
        assert (got[i]["payload_digest"], got[i]["payload_bytes"]) == (payload_digest(body), len(body))
        assert got[i]["record_type"] == ("response" if first == i else "revisit")
        assert got[i]["refers_to"] == (None if first == i else first)
        assert got[i]["payload"] == (body if first == i else None)
    names = sorted(r["name"] for r in manifests[0].collect())
    assert len(names) > 1 and not os.listdir(f"{folders[0]}/_temporary")
    for name in names:  # the same pages give the same bytes
        a, b = (open(f"{f}/{name}", "rb").read() for f in folders)
        assert a == b and gzip.decompress(a).startswith(b"WARC/1.1\r\n")


def test_archive_folders_are_found_in_their_store(spark):
    assert _address(spark, "/tmp/archives") == _address(spark, "file:/tmp/archives") == "file:///tmp/archives"
    assert _address(spark, "s3a://bucket/archives") == "s3://bucket/archives"
    assert _address(spark, "hdfs://host:8020/archives") == "hdfs://host:8020/archives"


def test_url_rules_and_trees(spark):
    urls = ["https://www.example.com/en/1", "http://Shop.EXAMPLE.com/en/2", "http://example.com/de/3", "http://x.net/es/4",
            "http://x.net/en/5", "http://notcom", "http://com", None, "no scheme", "http://u?a=b://c", "http://a.com#/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages).collect()}
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1] == ("shop.example.com", "/en/2", "example.com/en/", "block")
    assert got[2][2:] == ("com/", "allow") and got[3][2:] == ("net/es/", "block")
    assert got[4][:3] == ("x.net", "/en/5", None) and got[6][:3] == ("com", "", None)
    assert got[7][:3] == got[8][:3] == ("", "", None) and got[9][:2] == ("u", "") and got[10][:2] == ("a.com", "")
    assert {v[3] for v in got.values()} <= {"allow", "block"} and len(got) == len(urls)
    assert {r["verdict"] for r in judge_urls(pages.where("page_id >= 6")).collect()} == {"allow"}


def test_copies_of_a_url_do_not_sway_the_trees(spark):
    # Made-up URLs: two kinds that rules judge, one of them repeated many times, and a third kind like the allowed one.
    rows = [f"http://shop{i}.com/a/{i}" for i in range(60)] + [f"http://x{i}.net/es/{i}?q={i}&r=1&s=22222222" for i in range(60)]
    rows += [f"http://shop{i}.org/a/{i}" for i in range(30)]
    verdicts = []
    for copies in (0, 300):
        urls = [(i, u) for i, u in enumerate([*rows, *[rows[60]] * copies])]
        judged = judge_urls(spark.createDataFrame(urls, "page_id long, url string"), max_rows=100).collect()
        verdicts.append({r["page_id"]: r["verdict"] for r in judged if 120 <= r["page_id"] < 150})
    assert verdicts[0] == verdicts[1] and set(verdicts[0].values()) == {"allow"}


def test_article_markup():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><li>Menu</nav><div class="ad">Buy</div>
      <article><header><h1>A &amp; B</h1></header><p>One<br>two&nbsp;<b>th</b>ree<p>Four<!-- no --><form>Mail</form>
      <div class="comments"><div>Nice</div>Really</div><script>if (a < b) "</p>"</script><p>x < y</article>
      <footer>&copy; me</footer></body></html>"""
    assert page_lines(page) == (["A & B", "One two three", "Four", "x < y"], True)
    assert page_lines("") == ([], False)


def test_names_are_taken_whole():
    # Made-up pages; each keeps its text.
    for page in ('<div class="content no-sidebar">Text</div>', '<div class="post has-comments"><p>Text</div>',
                 '<article><h2 id="related-work">Text</h2></article>', "<main><section id=notice-period>Text</section></main>",
                 '<p title="a > b" class=x>Text', '<p class=a">Text', "<a <b>Text"):
        assert page_lines(page)[0] == ["Text"], page
    for page in ("<div class='x Sidebar'>No</div>Text", '<ul role="navigation"><li>No</ul>Text', "<div id=comments>No</div>Text"):
        assert page_lines(page)[0] == ["Text"], page


@pytest.mark.parametrize("piece", ["<p ", "<", '<a href="', "<!", "<div class='a' ", "&lt;<b"])
def test_broken_markup_takes_time_in_proportion(piece):
    began = time.process_time()
    page_lines(piece * (1_000_000 // len(piece)))
    assert time.process_time() - began < 20


def test_pages_agree_with_an_independent_parser():
    class Plain(HTMLParser):
        """The text of an article's paragraphs and headings."""

        def __init__(self) -> None:
            super().__init__()
            self.inside, self.blocks = 0, []

        def handle_starttag(self, tag: str, attrs: list) -> None:
            self.inside += tag == "article"
            if tag in ("p", "h1", "li", "div"):
                self.blocks.append("")

        def handle_endtag(self, tag: str) -> None:
            self.inside -= tag == "article"

        def handle_data(self, data: str) -> None:
            if self.inside:
                self.blocks[-1] += data

    rng = random.Random(6)
    for _ in range(50):  # made-up pages
        parts = [f"<{t}>{' '.join(rng.choices(['a', 'b&amp;c', '<b>d</b>', '&eacute;', ' ', 'x &lt; y'], k=9))}</{t}>"
                 for t in rng.choices(["p", "h1", "li", "div"], k=6)]
        page = f"<body><nav><a>Menu</a></nav><article>{''.join(parts)}</article><footer>End</footer></body>"
        plain = Plain()
        plain.feed(page)
        assert page_lines(page)[0] == [t for b in plain.blocks if (t := " ".join(b.split()))]


@pytest.mark.parametrize("partitions", [1, 4, 12])
def test_neighbouring_pages_show_the_template(spark, partitions):
    page = "<div>Home</div><div>Top news</div><p>{}</p><p>About {}</p><div>All rights</div>"
    rows = [(i, f"http://h/en/{i // copies}", page.format(f"Text {i // copies}", i // copies), 1)
            for copies in (1, 3) for i in range(12 * (copies - 1), 12 * copies)]
    rows += [(90, "http://other/1", page.format("Alone", 9), 1), (91, None, None, None), (91, None, None, None),
             (92, "http://h/en/3", "<article>Home</article>", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int").repartition(partitions)
    got = main_text(pages).collect()
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in got)
    texts = {r["page_id"]: r["text"] for r in got}
    for i, _, html, _ in rows[:24]:
        name = html.partition("Text ")[2].partition("<")[0]
        assert texts[i] == f"Text {name}\nAbout {name}"
    assert texts[90] == "Home\nTop news\nAlone\nAbout 9\nAll rights" and texts[91] == "" and texts[92] == "Home"
    assert main_text(pages.limit(0)).count() == 0


def test_neighbouring_pages_show_which_marked_element_is_the_article(spark):
    # Made-up pages: the teaser is marked like an article, and one passage is quoted everywhere.
    page = "<div>Home</div><article><p>Subscribe today</p></article><article><h1>Title {0}</h1><p>Quoted</p><p>Text {0}</p></article>"
    rows = [(i, f"http://h/en/{i}", page.format(i)) for i in range(8)] + [(8, "http://h/en/8", "<article>Quoted</article>")]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nQuoted\nText {i}" for i in range(8)} | {8: "Quoted"}


def test_longest_common_subsequence():
    rng = np.random.default_rng(4)
    for _ in range(60):
        a, b = ([str(v) for v in rng.integers(0, 5, rng.integers(0, 14))] for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        places, rest = common_lines(a, b), iter(b)
        assert len(places) == best[-1, -1] and all(a[p] in rest for p in places)
