"""Main text of web pages by comparing each with the page of the nearest URL.

Pages of a host share their template: what two neighbouring pages have in
common is menu, notice or footer, what differs is the article. Pages are sorted
by host and path, each is aligned with its nearer neighbour by the longest
common subsequence of their text lines, and the shared lines go.

Markup helps on both sides. Elements that hold no article (navigation, forms,
adverts, comments...) are left out before. Afterwards, where a page marks its
article, the marked element with lines of its own stays whole, also a passage that
the neighbour quotes; a marked element that the neighbour has too is template.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from hashlib import blake2b
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.frames import broadcast_if_small, read, stored

# Every part begins where the last one ended, also in broken markup: nothing is read twice.
_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][a-z0-9-]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>])*+)>?|[^<]++|<""", re.I | re.S)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav footer aside form button select dialog menu".split())
#: Names of classes, ids and roles whose elements hold no part of an article.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "footer menu nav navbar navigation newsletter notice popup promo related share sidebar sponsor sponsored".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Share of two pages' lines from which on they are copies, which tell nothing about the template.
COPY = 0.8
#: Pages looked at on either side, in the order of their URLs, for one that isn't a copy.
NEAR = 3


def _is_aside(attributes: str) -> bool:
    """Whether one of the element's names, taken whole, is that of a menu, an advert or the like."""
    return any(not _ASIDE_NAMES.isdisjoint("".join(found.groups("")).lower().split()) for found in _NAMES.finditer(attributes))


def page_blocks(html: str) -> list[tuple[str, int]]:
    """The text blocks of a page outside menus and the like, each with the number of its marked article or 0."""
    blocks: list[tuple[str, int]] = []
    text: list[str] = []
    skipped, depth, article, number = "", 0, 0, 0

    def close() -> None:
        if line := " ".join(unescape("".join(text)).split()):
            blocks.append((line, number if article else 0))
        text.clear()

    for part in _PART.finditer(html):
        name = (part[3] or "").lower()
        if not name:
            if not skipped and not part[0].startswith("<") or part[0] == "<" and not skipped:
                text.append(part[0])
            continue
        closing = bool(part[2])
        if name in ("article", "main"):  # also ends an element that was never closed
            close()
            number += not closing and not article
            skipped, article = "", max(0, article + (-1 if closing else 1))
        elif skipped:
            if name == skipped:
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
        elif not closing and name not in _VOID and (
                name in _ASIDE or name == "header" and not article
                or name not in ("html", "body") and _is_aside(part[4])):
            close()
            skipped, depth = name, 1
        elif name == "br":
            text.append(" ")
        elif name not in _INLINE:
            close()
    close()
    return blocks


def _candidates(blocks: list[tuple[str, int]]) -> list[str]:
    return [line for line, number in blocks if number] or [line for line, _ in blocks]


def page_lines(html: str) -> tuple[list[str], bool]:
    """The text blocks of a page outside menus and the like, and whether they are its marked article."""
    blocks = page_blocks(html)
    return _candidates(blocks), any(number for _, number in blocks)


def _common_lengths(a: Sequence, b: Sequence) -> list[int]:
    """Length of the longest common subsequence of ``a`` with every prefix of ``b``, on bits of one integer."""
    places: dict = {}
    for i, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(b)) - 1
    free = full
    for line in a:
        hit = free & places.get(line, 0)
        free = (free + hit | free - hit) & full
    return [0, *accumulate(c == "0" for c in reversed(f"{free:0{len(b)}b}"))] if b else [0]


def common_lines(a: Sequence, b: Sequence, at: int = 0) -> list[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``, in memory linear in both."""
    if not a or not b:
        return []
    if len(a) == 1:
        return [at] if a[0] in b else []
    half = len(a) // 2
    head, tail = _common_lengths(a[:half], b), _common_lengths(a[half:][::-1], b[::-1])[::-1]
    cut = max(range(len(b) + 1), key=lambda i: head[i] + tail[i])
    return common_lines(a[:half], b[:cut], at) + common_lines(a[half:], b[cut:], at + half)


def _own_lines(lines: Sequence, others: list[Sequence]) -> set[int]:
    """Positions of the ``lines`` not shared with the first of ``others`` that isn't a copy."""
    for other in others:
        shared = common_lines(lines, other)
        if len(shared) < COPY * max(len(lines), len(other)):
            return set(range(len(lines))) - set(shared)
    return set(range(len(lines)))


def _article_lines(own: set[int], articles: Sequence[int]) -> list[int] | None:
    """Which lines of a page's candidates to keep, or None for all.

    Candidates are the lines in marked articles, if there are any, else all lines. Of
    several marked articles, those without a line of the page's ``own`` go.
    """
    if not any(articles):
        return sorted(own) if len(own) < len(articles) else None
    real = {articles[i] for i in own} - {0}
    marked = [number for number in articles if number]
    return [i for i, number in enumerate(marked) if number in real] if real and real != set(marked) else None


def _alike(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _key(line: str) -> int:
    return int.from_bytes(blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _parsed(html: pa.Array) -> pa.Array:
    texts, keys, articles = [], [], []
    for page in html:
        blocks = page_blocks(page.as_py() or "")
        texts.append("\n".join(_candidates(blocks)))
        keys.append([_key(line) for line, _ in blocks])
        articles.append([number for _, number in blocks])
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(keys, pa.list_(pa.int64())),
                                       pa.array(articles, pa.list_(pa.int32()))], ["text", "lines", "articles"])


def _differences(near: pa.Array) -> pa.Array:
    kept = []
    for pages in near.to_pylist():
        pages.sort(key=lambda o: (abs(o["away"]), o["away"]))
        own, *others = pages
        if own["away"]:  # the page at this place is of another site
            kept.append(None)
            continue
        others.sort(key=lambda o: -_alike(o["path"], own["path"]))
        kept.append(_article_lines(_own_lines(own["lines"], [o["lines"] for o in others]), own["articles"]))
    return pa.array(kept, pa.list_(pa.int32()))


def _kept_lines(text: pa.Array, kept: pa.Array) -> pa.Array:
    out = []
    for page, places in zip(text.to_pylist(), kept.to_pylist(), strict=True):
        if places is not None:
            lines = page.split("\n")
            page = "\n".join(lines[i] for i in places)
        out.append(page)
    return pa.array(out, pa.string())


def _without_template(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` less the template, found by comparing each page with that of the nearest URL on its host.

    Only numbers that stand for the lines are compared and shuffled. The texts stay
    where they are, unless so many pages lose lines that the list of these can't be
    sent to every task.
    """
    place = F.coalesce("url", F.lit(""))
    # Pages that mark their article seldom share the template of those that don't.
    site = F.struct(F.lower(F.regexp_extract(place, "://([^/?#]*)", 1)).alias("host"),
                    F.exists("articles", lambda number: number > 0).alias("marked"))
    placed = pages.withColumns({"site": site,
                                "path": F.regexp_extract(place, "://[^/?#]*([^#]*)", 1),
                                "_k1": F.xxhash64("lines", "articles"), "_k2": F.hash("lines", "articles")})
    # Copies are compared as one page. The pages get numbers in the order of their URLs, without gaps between tasks.
    key = ["site", "_k1", "_k2"]
    order = ["site", "path", "_k1", "_k2"]
    single = (placed.where(F.size("lines") > 0).groupBy(*key).agg(F.min(F.struct("path", "lines", "articles")).alias("p"))
              .select(*key, "p.*"))
    sorted_pages = stored(single.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("_id", F.monotonically_increasing_id()), "pages-by-url")
    task = F.shiftright("_id", 33)
    sizes = sorted(sorted_pages.groupBy(task.alias("task")).count().collect())
    if not sizes:
        return pages.select("page_id", "url", "text")
    before = dict(zip((task for task, _ in sizes), accumulate((n for _, n in sizes), initial=0), strict=False))
    first = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), task)
    numbered = sorted_pages.withColumn("n", first + F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_id")

    # Every page goes to its own place and to those around it.
    own = F.col("away") == 0
    around = numbered.withColumn("away", F.explode(F.array(*[F.lit(d) for d in range(-NEAR, NEAR + 1)]))).select(
        "site", (F.col("n") - F.col("away")).alias("n"),
        F.struct("away", "path", "lines", *[F.when(own, F.col(c)).alias(c) for c in ("articles", "_k1", "_k2")]).alias("page"))
    kept = F.arrow_udf(_differences, "array<int>")("near")
    places = around.groupBy("site", "n").agg(F.collect_list("page").alias("near"))
    changed = stored(places.select("site", F.get(F.filter("near", lambda o: o["away"] == 0), F.lit(0)).alias("page"), kept.alias("kept"))
                     .where("kept IS NOT NULL").select("site", "page._k1", "page._k2", "kept"), "page-changes")
    if changed.isEmpty():
        return pages.select("page_id", "url", "text")
    return placed.join(broadcast_if_small(changed), key, "left").select(
        "page_id", "url", F.arrow_udf(_kept_lines, "string")("text", "kept").alias("text"))


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` (blocks joined by newlines) and ``n_chars`` for every row of ``pages``.

    Character references are decoded and white space inside a block becomes one
    space. A null ``html`` gives an empty text. A page that marks no article and has
    no other of its host near it, or copies only, keeps all its lines. Repeated rows
    each come back, with equal texts. Other columns are ignored.
    """
    article = F.arrow_udf(_parsed, "text string, lines array<bigint>, articles array<int>")
    parsed = stored(pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"),
                                 article(F.col(html).cast("string")).alias("a")).select("page_id", "url", "a.*"), "page-texts")
    return _without_template(parsed).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return main_text(read(spark, data_dir, "pages"))
