"""Main text of web pages by wrapper induction.

Pages of one host are built from one template. Their element trees are aligned by simple tree matching and
merged into a wrapper that knows which nodes say the same on every page (template) and which vary (slots).
A page's main text is then read from the slots of its content region.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekpi.llm.texts import id_type, slices, staged, with_columns

#: Elements that run on inside a block of text; every other element starts a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never main text.
UNREAD = frozenset("script style noscript template iframe object svg math canvas audio video select button textarea title head".split())
ASIDE = frozenset("nav footer aside form menu dialog".split())
#: Words of a class, id or role that mark a part of the page around the article.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus footer header menu nav navbar navigation newsletter notice promo promoted related reply replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside those in a name without changing what it marks: site-footer, related-posts.
ASIDE_QUALIFIERS = frozenset("site main box bar block buttons form icons item items links list posts section signup slot unit".split())
#: Elements that a page's head can hold; any other one ends it.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: A text must stand in a node on so many different pages, and on all that have the node, to count as template.
TEMPLATE_PAGES = 5
#: Wrappers of all hosts are broadcast up to this size.
BROADCAST_BYTES = 64 << 20
#: Tasks over which a host's pages are spread otherwise.
HOST_PARTS = 64

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|([^<]+|<)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: An opening tag ends the listed open elements above the nearest of the second group.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}


class Node:
    """An element that starts a block: tag, words of class, id and role, which of its names mark an aside, and
    its texts and elements in order."""

    __slots__ = ("tag", "names", "marks", "parts", "shape")

    def __init__(self, tag: str, names: str = "", marks: frozenset[str] = frozenset()):
        self.tag, self.names, self.marks, self.parts = tag, names, marks, []

    @property
    def label(self) -> str:
        return f"{self.tag} {self.names}" if self.names else self.tag


@lru_cache(maxsize=4096)
def _named(attributes: str) -> tuple[str, frozenset[str]]:
    """The words of class, id and role, and the whole names among them that mark an aside: cookie-notice is
    one, has-sidebar and entry-header are not."""
    words, marks = set(), set()
    for name in " ".join("".join(found) for found in _NAMES.findall(attributes)).lower().split():
        parts = re.findall(r"[a-z]+", name)
        words.update(parts)
        if not ASIDE_NAMES.isdisjoint(parts) and all(part in ASIDE_NAMES or part in ASIDE_QUALIFIERS for part in parts):
            marks.add(name)
    return " ".join(sorted(words)), frozenset(marks)


def parse(page: str) -> Node:
    """A tree of any markup, however broken: unclosed elements end with their parent, stray ends are ignored."""
    root = Node("page")
    stack, at, end = [root], 0, len(page)
    while at < end:
        token = _TOKEN.match(page, at)
        at = token.end()
        closing, tag, attributes, text = token.groups()
        if text is not None:
            if stack[-1].tag == "head" and not text.isspace():
                stack.pop()
            stack[-1].parts.append(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            if tag == "br" or (tag in INLINE and stack[-1].tag not in INLINE):
                continue
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if tag in INLINE and stack[depth].tag not in INLINE:
                    break
            continue
        names, marks = _named(attributes) if attributes else ("", frozenset())
        if tag in INLINE and not marks and (tag in VOID or stack[-1].tag not in INLINE):
            if tag == "br":
                stack[-1].parts.append(" ")
            continue
        if tag in ("script", "style", "textarea", "title"):
            stop = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = stop.end() if stop else end
            continue
        if tag == "body" or (stack[-1].tag == "head" and tag not in HEAD):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "head":
                    del stack[depth:]
                    break
        if tag not in INLINE and stack[-1].tag == "p":
            stack.pop()
        if tag in _ENDS:
            ended, limits = _ENDS[tag]
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in limits:
                    break
                if stack[depth].tag in ended:
                    del stack[depth:]
                    break
        node = Node(tag, names, marks)
        stack[-1].parts.append(node)
        if tag not in VOID and not attributes.endswith("/"):
            stack.append(node)
    return root


def is_aside(node: Node, inside_content: bool) -> bool:
    if node.tag in UNREAD or node.tag in ASIDE or (node.tag == "header" and not inside_content):
        return True
    return bool(node.marks) and node.tag not in ("body", "html", *CONTENT) and not (inside_content and node.marks == {"header"})


# A wrapper node is [label, pages, texts, children]. Pages are checksums of the different pages that have the node, or
# None once there are TEMPLATE_PAGES of them; texts are checksums of the texts that stand in it on each of these pages.
# Neighbours with one label are one node with the texts of all.


def outline(page: Node) -> list:
    """The page as a wrapper of its own; each element's shape is the wrapper node that stands for it."""
    pages: list[int] = []
    checksum = 0

    def visit(node: Node) -> list:
        nonlocal checksum
        texts, children = set(), []
        node.shape = [node.label, pages, texts, children]
        for part in _runs(node):
            if isinstance(part, str):
                code = crc32(part.encode())
                texts.add(code)
                checksum = crc32(part.encode(), checksum)
            elif part.tag not in UNREAD:
                child = visit(part)
                if children and children[-1][0] == child[0]:
                    fold(children[-1], child)
                else:
                    children.append(child)
        return node.shape

    visit(page)
    pages.append(checksum)
    return page.shape


def _runs(node: Node) -> Iterator[str | Node]:
    """The node's own texts, each joined as far as no block interrupts it, and its blocks."""
    run: list[str] = []
    for part in node.parts:
        if isinstance(part, str):
            run.append(part)
        elif part.tag not in INLINE:
            if text := " ".join("".join(run).split()):
                yield text
            run.clear()
            yield part
    if text := " ".join("".join(run).split()):
        yield text


def fold(a: list, b: list) -> None:
    """Add to a what its neighbour b on the same page has; b then refers to a."""
    children, i, j = [], 0, 0
    for x, y in [*match(a, b)[1], (len(a[3]), len(b[3]))]:
        children += a[3][i:x] + b[3][j:y]
        if x < len(a[3]):
            fold(a[3][x], b[3][y])
            children.append(a[3][x])
        i, j = x + 1, y + 1
    a[2].update(b[2])
    a[3][:] = children
    b.append(a)


def shape_of(node: Node) -> list:
    shape = node.shape
    while len(shape) > 4:
        shape = shape[4]
    return shape


def match(a: list, b: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: size of the largest order-keeping match of two trees, and the matched children.
    Nodes that share a text count double."""
    if a[0] != b[0]:
        return 0, []
    left, right, size = a[3], b[3], 1 if a[2].isdisjoint(b[2]) else 2
    if [x[0] for x in left] == [x[0] for x in right]:
        return size + len(left), [(i, i) for i in range(len(left))]
    weight = [[match(x, y)[0] for y in right] for x in left]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left)):
        for j in range(len(right)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + weight[i][j])
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if weight[i - 1][j - 1] and best[i][j] == best[i - 1][j - 1] + weight[i - 1][j - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return size + best[-1][-1], pairs[::-1]


def merge(a: list, b: list) -> list:
    """One wrapper for the pages of both; nodes that only one of them has stay, in their place."""
    children, i, j = [], 0, 0
    for x, y in [*match(a, b)[1], (len(a[3]), len(b[3]))]:
        children += a[3][i:x] + b[3][j:y]
        if x < len(a[3]):
            children.append(merge(a[3][x], b[3][y]))
        i, j = x + 1, y + 1
    pages = None if a[1] is None or b[1] is None else list({*a[1], *b[1]})
    return [a[0], pages if pages and len(pages) < TEMPLATE_PAGES else None, a[2] & b[2], children]


def template_texts(shape: list, wrapper: list, found: dict[int, set[int]]) -> None:
    """Align a page with its host's wrapper: the template's texts by identity of the page's wrapper nodes."""
    if wrapper[1] is None and wrapper[2]:
        found[id(shape)] = wrapper[2]
    for i, j in match(shape, wrapper)[1]:
        template_texts(shape[3][i], wrapper[3][j], found)


def extract(page: Node, wrapper: list | None) -> str:
    """The page's main text without the template's texts: blocks joined by an empty line. Articles inside asides,
    such as readers' comments, count only where the page has no other text in an article or main element."""
    blocks: list[str] = []
    template: dict[int, set[int]] = {}
    if wrapper is not None:
        template_texts(outline(page), wrapper, template)
    found = False
    for anywhere in (False, True):
        for region, article in _regions(page, anywhere):
            found = True
            _read(region, template, True, blocks, article)
        if blocks:
            break
    if not found:
        _read(page, template, False, blocks)
    return "\n\n".join(blocks)


def _regions(node: Node, anywhere: bool) -> Iterator[tuple[Node, Node | None]]:
    """The page's articles. What stands before the only article of a main element, such as its headline, belongs to
    it: the region is then the main element, up to that article."""
    for part in node.parts:
        if isinstance(part, Node) and part.tag not in UNREAD and (anywhere or not is_aside(part, False)):
            if part.tag == "article":
                yield part, None
                continue
            inner = list(_regions(part, anywhere))
            yield from [(part, inner[0][0] if inner else None)] if part.tag == "main" and len(inner) < 2 else inner


def _read(node: Node, template: dict[int, set[int]], inside_content: bool, blocks: list[str], last: Node | None = None) -> bool:
    """Add the node's blocks without the template's texts, and tell whether the last node to read was among them.

    In an article, template is only what stands in an element with a class, id or role of its own, and no heading:
    authors may repeat a paragraph, and recipes all have their ingredients. Before the article it is any such text.
    """
    own = last is not None or (bool(node.names) and node.tag not in HEADINGS and node.tag not in CONTENT)
    constant = template.get(id(shape_of(node)), ()) if template and (own or not inside_content) else ()
    for part in _runs(node):
        if not isinstance(part, str):
            if part is last:
                _read(part, template, inside_content, blocks)
                return True
            if not is_aside(part, inside_content) and _read(part, template, inside_content, blocks, last):
                return True
        elif not constant or crc32(part.encode()) not in constant:
            if text := " ".join(entities.unescape(part).split()):
                blocks.append(text)
    return False


def _dumped(wrapper: list) -> str:
    return json.dumps(wrapper, default=sorted)


def _load(wrapper: str) -> list:
    def with_sets(node: list) -> list:
        return [node[0], node[1], set(node[2]), [with_sets(child) for child in node[3]]]

    return with_sets(json.loads(wrapper))


def _partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrappers of this task's pages by host; merged with other tasks' later."""
    held: dict[str, list] = {}
    pack = lambda: pa.RecordBatch.from_pydict({"host": list(held), "wrapper": [_dumped(x) for x in held.values()]}, schema=pa.schema([("host", pa.string()), ("wrapper", pa.string())]))
    for batch, pages in slices(batches, "html"):
        for host, page in zip(batch.column("host").to_pylist(), pages):
            if page:
                shape = outline(parse(page.decode()))
                held[host] = merge(held[host], shape) if host in held else shape
        if len(held) > 20_000:
            yield pack()
            held.clear()
    yield pack()


def _merge_wrappers(group: pd.DataFrame) -> pd.DataFrame:
    merged = None
    for text in group["wrapper"]:
        merged = _load(text) if merged is None else merge(merged, _load(text))
    return pd.DataFrame({"host": group["host"].iloc[:1], "part": group["part"].iloc[:1], "wrapper": [_dumped(merged)]})


@lru_cache(maxsize=4096)
def _loaded(wrapper: str) -> list:
    return _load(wrapper)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, pages in slices(batches, "html"):
        texts = [extract(parse(page.decode()), _loaded(wrapper) if wrapper else None) if page else "" for page, wrapper in zip(pages, batch.column("wrapper").to_pylist())]
        yield with_columns(batch, ("html", "wrapper", "host"), {"text": pa.array(texts, pa.string())})


def main_texts(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page its id, url and text. Null, empty and textless pages give an empty text; pages without a
    readable host share one wrapper.

    Wrappers cover all pages of a host. Each task merges its own pages first, so a host with many pages
    reaches the merging tasks as one wrapper per task, in two rounds. Pages are not moved to meet their wrappers
    unless the wrappers are too many to broadcast; then a host's pages are spread over several tasks.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))
    partial = rows.select("host", "html").mapInArrow(_partial_wrappers, "host string, wrapper string")
    for parts in (64, 1):
        dealt = partial.select("host", "wrapper", F.pmod(F.xxhash64("wrapper"), F.lit(parts)).alias("part"))
        partial = dealt.groupBy("host", "part").applyInPandas(_merge_wrappers, "host string, part long, wrapper string")
    wrappers = staged(partial.select("host", "wrapper"), "page-wrappers")
    if (wrappers.agg(F.sum(F.octet_length("wrapper"))).first()[0] or 0) <= BROADCAST_BYTES:
        found = rows.join(F.broadcast(wrappers), "host", "left")
    else:
        spread = wrappers.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        found = rows.withColumn("salt", F.pmod(F.xxhash64("page", "html"), F.lit(HOST_PARTS)).cast("int")).join(spread, ["host", "salt"], "left")
    found = found.select("page", "url", "host", "html", "wrapper")
    texts = found.mapInArrow(_extract, f"page {id_type(pages, id_col)}, url string, text string")
    return texts.select(F.col("page").alias(id_col), F.col("url").alias(url_col), "text")
