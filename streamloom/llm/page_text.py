"""Main text of web pages by markup and by differencing pages of one site.

Pages are sorted by host and URL path, so a page's neighbours are the site's
pages with the nearest URLs, which are built from the same template.  The text
lines of neighbours are aligned by their longest common subsequence, and lines
that both pages have are taken for the site's own and deleted.  Markup decides
where it can: menus, footers, adverts and the like go on every page, and the
prose of a marked article stays even if another page quotes or copies it, while
its shared lines of nothing but links go.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, md5

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.llm.common import read_table, stored

#: Elements that are never part of an article.
DROPPED = frozenset("""head nav footer aside form script style noscript template iframe object svg canvas button select
option textarea menu dialog""".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not end a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
samp small span strike strong sub sup td th time tt u var wbr""".split())
#: Words in a class or id that mark what is not the article.
MARKS = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie
cookies consent gdpr notice notices alert sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments
disqus replies footer masthead share sharing social related recommended newsletter subscribe subscription signup popup
modal overlay widget pagination toolbar""".split())
#: First words of a class such as ``has-sidebar``, which tells of the page around it and not of the element.
ABOUT_PAGE = frozenset("has no with without hide show".split())
#: Marks of elements that often hold articles of their own, none of which is the page's.
OTHERS = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion comment comments
disqus replies related recommended""".split())
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset("""address article aside blockquote center details dialog dir div dl fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split())
#: Elements that an unclosed list item or paragraph reaches through.
LOOSE = INLINE | frozenset("address div p".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
_NAME = re.compile(r"/?([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
_WORD = re.compile(r"[a-z0-9]+")
_TAG = re.compile(r"""(?:[^"'>]|"[^"]*"|'[^']*')*+>""")
#: Cells of the alignment table above which it is split instead of kept whole.
TABLE_CELLS = 1 << 26


@dataclass
class Line:
    text: str
    in_article: bool
    only_links: bool
    wrapped: bool = False


@dataclass
class Element:
    """An open element, with what it adds to the counts of open elements of each kind."""
    tag: str
    dropped: int
    marked: int
    articles: int
    wrapped: int


def _marks(value: str) -> set[str]:
    """Words of a class or id that mark the element itself as no part of the article."""
    found = MARKS.intersection(_WORD.findall(value))
    if not found:
        return found
    names = [_WORD.findall(name) for name in value.split()]
    return MARKS.intersection(w for words in names if words and not (len(words) > 1 and words[0] in ABOUT_PAGE) for w in words)


def _tag_end(page: str, start: int) -> int:
    """Where the tag at ``start`` ends; a > inside quotes does not end it, unless the quotes never close."""
    tag = _TAG.match(page, start)
    return tag.end() - 1 if tag else page.find(">", start)


def page_lines(page: str) -> list[Line]:
    """Text lines of a page in order, without those that markup rules out.

    A marked class on an element around the page's only article, as on a layout with a
    sidebar, says nothing about the article.  Such an article counts if no other one
    has text and it is longer than all text outside.
    """
    lines: list[Line] = []
    stack: list[Element] = []
    dropped = marked = articles = wrapped = links = 0
    parts: list[str] = []
    linked = True

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            lines.append(Line(text, articles > 0, linked, wrapped > 0))
        parts.clear()
        linked = True

    def text(raw: str) -> None:
        nonlocal linked
        if raw and not dropped and not marked:
            parts.append(html.unescape(raw) if "&" in raw else raw)
            linked = linked and (links > 0 or not raw.strip())

    def close(tag: str) -> None:
        """Close the innermost element of this name and all inside it."""
        nonlocal dropped, marked, articles, wrapped, links
        while True:
            top = stack.pop()
            dropped -= top.dropped
            marked -= top.marked
            articles -= top.articles
            wrapped -= top.wrapped
            links -= top.tag == "a"
            if top.tag == tag:
                break

    def close_unclosed(tag: str, through: frozenset[str]) -> None:
        """Close an element that the page left open, if only elements of ``through`` are open inside it."""
        for top in reversed(stack):
            if top.tag == tag:
                close(tag)
                return
            if top.tag not in through:
                return

    at, n = 0, len(page)
    while at < n:
        start = page.find("<", at)
        if start < 0:
            text(page[at:])
            break
        text(page[at:start])
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = n if end < 0 else end + 3
            continue
        name = _NAME.match(page, start + 1)
        if not name:
            if page[start + 1:start + 2] in ("!", "?", "/"):
                end = page.find(">", start)
                at = n if end < 0 else end + 1
            else:
                text("<")
                at = start + 1
            continue
        end = _tag_end(page, start)
        if end < 0:
            break
        tag = name[1].lower()
        at = end + 1
        if tag not in INLINE:
            flush()
        elif tag in ("br", "td", "th") and not dropped and not marked:
            parts.append(" ")
        if page[start + 1] == "/":
            if any(x.tag == tag for x in stack):
                close(tag)
            continue
        if tag in RAW:
            closing = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else n
            continue
        if tag in ENDS_PARAGRAPH:
            close_unclosed("p", INLINE)
        elif tag == "li":
            close_unclosed("li", LOOSE)
        if tag in VOID:
            continue
        marks: set[str] = set()
        drop, article = tag in DROPPED or tag == "header" and not articles, tag in ("article", "main")
        if "=" in page[name.end():end]:
            for key, value in _ATTRIBUTE.findall(page, name.end(), end):
                key, value = key.lower(), value.strip("\"'").lower()
                if key in ("class", "id"):
                    if tag not in ("html", "body", "article", "main"):
                        marks |= _marks(value)
                elif key == "role":
                    drop, article = drop or value in ROLES, article or value in ("main", "article")
                elif key == "itemprop":
                    article = article or value == "articlebody"
        drop = drop or not marks.isdisjoint(OTHERS)
        # Inside an article the marks around it are lifted until it closes.
        lifted = article and marked > 0 and not marks
        element = Element(tag, int(drop), -marked if lifted else int(bool(marks)), int(article), int(lifted))
        stack.append(element)
        dropped += element.dropped
        marked += element.marked
        articles += element.articles
        wrapped += element.wrapped
        links += tag == "a"
    flush()
    inside, outside = [x for x in lines if x.wrapped], [x for x in lines if not x.wrapped]
    if inside and not any(x.in_article for x in outside) and sum(len(x.text) for x in inside) > sum(len(x.text) for x in outside):
        return lines
    return outside


def _lengths(a: list[int], where: dict[int, int], width: int, rows: list[int] | None = None) -> int:
    """Bit-parallel longest common subsequence; a cleared bit is a step up. Keeps all rows if asked."""
    full = (1 << width) - 1
    row = full
    for x in a:
        hit = row & where.get(x, 0)
        row = ((row + hit) | (row - hit)) & full
        if rows is not None:
            rows.append(row)
    return row


def _places(b: list[int]) -> dict[int, int]:
    where: dict[int, int] = {}
    for j, y in enumerate(b):
        where[y] = where.get(y, 0) | 1 << j
    return where


def common_lines(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Positions of a longest common subsequence of two lists."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    pairs = [(i, i) for i in range(head)] + [(len(a) - i, len(b) - i) for i in range(tail, 0, -1)]
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    if not a or not b or set(a).isdisjoint(b):
        return pairs
    if len(a) * len(b) > TABLE_CELLS and len(a) > 1:
        half = len(a) // 2
        upper = _steps(_lengths(a[:half], _places(b), len(b)), len(b))
        lower = _steps(_lengths(a[half:][::-1], _places(b[::-1]), len(b)), len(b))[::-1]
        cut = int(np.argmax(upper + lower))
        inner = common_lines(a[:half], b[:cut]) + [(i + half, j + cut) for i, j in common_lines(a[half:], b[cut:])]
    else:
        rows: list[int] = []
        _lengths(a, _places(b), len(b), rows)
        inner, i, j = [], len(a) - 1, len(b) - 1
        while i >= 0 and j >= 0:
            if rows[i] >> j & 1:
                j -= 1
            elif i and not rows[i - 1] >> j & 1:
                i -= 1
            else:
                inner.append((i, j))
                i, j = i - 1, j - 1
    return sorted(pairs + [(i + head, j + head) for i, j in inner])


def _steps(row: int, width: int) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(row.to_bytes(width // 8 + 1, "little"), np.uint8), bitorder="little")[:width]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def _line_keys(lines: list[Line]) -> bytes:
    """Eight bytes for each line, the same in every process."""
    return b"".join(blake2b(f"{x.only_links:d}{x.text}".encode("utf-8", "surrogatepass"), digest_size=8).digest() for x in lines)


def _with_neighbours(pages: DataFrame, across: bool) -> DataFrame:
    """Places of the lines that each page shares with the page before or after it in its site.

    Without ``across``, pages of one partition are compared; the first and last of it keep their
    keys.  With it, such pages are compared where one partition follows another.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        own_part = TaskContext.get().partitionId()

        def table(page: tuple, edge: bool) -> pa.RecordBatch:
            site, path, digest, keys, part, shared = page
            return pa.RecordBatch.from_pylist(
                [{"site": site, "path": path, "page": digest, "keys": keys if edge else None, "part": part,
                  "shared": np.array(sorted(shared), np.int32).tobytes()}], schema)

        schema = pa.schema([("site", pa.string()), ("path", pa.string()), ("page", pa.binary()), ("keys", pa.binary()),
                            ("part", pa.int32()), ("shared", pa.binary())])
        first = True
        for batch in batches:
            for site, path, digest, keys, part in zip(*(c.to_pylist() for c in batch.columns)):
                page = site, path, digest, keys, part if across else own_part, set()
                if before is not None:
                    if before[0] == site and (not across or before[4] != part):
                        for i, j in common_lines(*(np.frombuffer(x[3], np.int64).tolist() for x in (before, page))):
                            before[5].add(i)
                            page[5].add(j)
                    yield table(before, first)
                    first = False
                before = page
        if before is not None:
            yield table(before, True)

    return pages.select("site", "path", "page", "keys", "part").mapInArrow(
        rows, "site string, path string, page binary, keys binary, part int, shared binary")


def _shared_lines(parsed: DataFrame) -> DataFrame:
    """Places of the lines that each different page of a site shares with its neighbours: (site, page, shared)."""
    different = (parsed.groupBy("site", "page").agg(F.min("path").alias("path"), F.first("keys").alias("keys"))
                 .withColumn("part", F.lit(0)))
    order = ["site", "path", "page"]
    inside = stored(_with_neighbours(different.repartitionByRange(*order).sortWithinPartitions(*order), False), "page_lines")
    # Two pages of each partition at most, so they fit one task.
    edges = inside.where("keys is not null").repartition(1).sortWithinPartitions(*order)
    return (inside.select("site", "page", "shared").unionByName(_with_neighbours(edges, True).select("site", "page", "shared"))
            .groupBy("site", "page").agg(F.collect_list("shared").alias("shared")))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Main text of every page; one row per row of ``pages``.

    Pages of a site with the same lines are copies, which say nothing about its template:
    they count as one page, at the first of their URLs, which is compared with the pages
    before and after it in URL order.  Lines are joined by a line feed; a null or empty
    page, or one of template lines only, gives an empty text.  Pages with a null URL count
    as one site.  Other columns are not read; an empty table gives no rows.
    """
    address = F.coalesce(pages[url].cast("string"), F.lit(""))
    narrow = pages.select(
        pages[key].alias("page_id"), pages[url].alias("url"), pages[source].cast("string").alias("html"),
        F.lower(F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)).alias("site"),
        F.regexp_replace(address, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "").alias("path"))
    kinds = [narrow.schema[c].dataType.simpleString() for c in ("page_id", "url")]

    def line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_line_keys(page_lines(body.as_py() or "")) for body in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([md5(k).digest() for k in keys], pa.binary()), pa.array(keys, pa.binary())],
                names=["site", "path", "page", "keys"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lines that can be main text, and the place of each that goes if it is shared, else -1."""
        for batch in batches:
            digests, texts, places = [], [], []
            for body in batch.column(2):
                lines = page_lines(body.as_py() or "")
                marked = any(x.in_article for x in lines)
                own = [(i, x) for i, x in enumerate(lines) if x.in_article or not marked]
                digests.append(md5(_line_keys(lines)).digest())
                texts.append("\n".join(x.text for _, x in own))
                places.append(np.array([i if x.only_links or not marked else -1 for i, x in own], np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], batch.column(3), pa.array(digests, pa.binary()), pa.array(texts, pa.string()),
                 pa.array(places, pa.binary())], names=["page_id", "url", "site", "page", "text", "places"])

    def without_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, places, shared in zip(*(c.to_pylist() for c in batch.columns[2:])):
                gone = set(np.frombuffer(b"".join(shared), np.int32).tolist())
                own = np.frombuffer(places, np.int32).tolist()
                texts.append(text if gone.isdisjoint(own) else
                             "\n".join(x for i, x in zip(own, text.split("\n")) if i not in gone))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    shared = _shared_lines(narrow.select("site", "path", "html").mapInArrow(
        line_keys, "site string, path string, page binary, keys binary"))
    texts = narrow.select("page_id", "url", "html", "site").mapInArrow(
        candidates, f"page_id {kinds[0]}, url {kinds[1]}, site string, page binary, text string, places binary")
    return texts.join(shared, ["site", "page"]).select("page_id", "url", "text", "places", "shared").mapInArrow(
        without_shared, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all stored pages."""
    return extract_main_text(read_table(spark, base_dir, "pages"))
