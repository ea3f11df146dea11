"""Main text of web pages by a site style tree.

The pages of one host share a template. Their element trees are merged into one style tree, whose nodes are paths of
tags with their classes. A node matters if what it holds differs from page to page: its importance is the
entropy over the host's pages of its presentation (the elements below it) and of its content (its text),
each as a share of the most that so many pages could have. Branches of low importance, such as
menus and notices repeated on every page, are removed from each page. So are branches whose tag or class
says what they are: navigation, headers, footers, sidebars, adverts, forms, comments. Inside an article only a whole class name says so,
since ids and parts of names there often come from its subject.

Layout classes such as ``has-sidebar`` and forms around a whole page look like such branches too. An article inside one is therefore read, and
counts if it is longer than the text outside.

Where a page has an article or main element, its text comes from there. Inside it, a branch or paragraph is a node of its own for every
text that it holds. Its importance is the information of finding it in an article of the host: none for a text that all of them have. It
goes if four of five have it, whatever its length; other texts in the same place stay. Pages with the same text
count as one page, so copies of a page keep their text.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import map_arrow, materialize

LEAST_PAGES = 10
LEAST_IMPORTANCE = 0.2
#: A text inside articles is part of the template if at least this share of a host's articles has it.
REPEATED_SHARE = 0.8

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript head title iframe object svg canvas audio video select button textarea dialog nav footer aside menu".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = frozenset("aside div nav section ul ol dl table header figure details center".split())
#: Elements that end when one of the named elements opens beside or below them.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
SCOPES = frozenset("ul ol dl table article main section div body".split())
ROLES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related reply respond share sharing sidebar signup social sponsored subscribe toolbar widget".split()
)
NAMES = re.compile(r"[A-Za-z]+")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Codes are sums of powers of this, cut to 64 bits.
STEP = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def text_code(text: str) -> int:
    value = text.encode("utf-8", "surrogatepass")
    return zlib.crc32(value) << 32 | zlib.adler32(value)


class Element(NamedTuple):
    """An open element, with what it has from those around it."""

    tag: str = ""
    #: A code of the tags and class names from the outermost element to this one.
    path: int = 0
    #: Never text of the page, by a tag.
    hidden: bool = False
    #: Inside a form or a box whose class names a role, and in no article within it.
    boxed: bool = False
    article: bool = False
    #: How many times an article was opened inside such a box.
    depth: int = 0
    #: Of low importance.
    removed: bool = False
    #: Number of the innermost container outside articles, and of the innermost branch inside one.
    container: int = -1
    branch: int = -1
    #: The place of the nearest open element, itself included, that a tag may end or that keeps tags from ending others.
    edge: int = 0


class Page(HTMLParser):
    """Reads a page into text blocks, the containers outside its article and the branches inside it with what they hold.

    Without ``roles``, only tags hide text, not class names and forms.
    """

    def __init__(self, noise: frozenset[str] = frozenset(), roles: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.noise = noise
        self.roles = roles
        self.open = [Element()]
        self.texts: list[str] = []
        self.place = self.open[0]
        self.blocks: list[tuple[str, Element]] = []
        #: Path and outer container of each container outside the article, and the codes of its tags and texts.
        self.containers: list[tuple[int, int]] = []
        self.looks: list[list[int]] = []
        #: Tag and outer branch of each branch inside the article, and the code of its text.
        self.branches: list[tuple[str, int]] = []
        self.codes: list[int] = []
        self.counts: dict[str, int] = {}

    def flush(self) -> None:
        if text := " ".join("".join(self.texts).split()):
            self.blocks.append((text, self.place))
        self.texts = []

    def note(self, kind: int, value: str) -> None:
        """Add a tag (kind 0) or a text (1) to the innermost container."""
        container = self.open[-1].container
        if container >= 0:
            self.looks[container][kind] = self.looks[container][kind] * STEP + text_code(value) & MASK

    def container_nodes(self) -> dict[str, tuple[int, int]]:
        """For each path the codes of all that its containers hold. Inner ones come later in the list, so they are complete before they are added."""
        looks, nodes = [list(codes) for codes in self.looks], {}
        for number in range(len(looks) - 1, -1, -1):
            path, outer = self.containers[number]
            for kind in (0, 1):
                if outer >= 0 and looks[number][kind]:
                    looks[outer][kind] = looks[outer][kind] * STEP + looks[number][kind] & MASK
            tags, texts = nodes.get(path, (0, 0))
            nodes[path] = (tags * STEP + looks[number][0] & MASK, texts * STEP + looks[number][1] & MASK)
        return {f">{path:x}": (tags >> 1, texts >> 1) for path, (tags, texts) in nodes.items()}

    def branch_names(self) -> list[str]:
        """Tag and text code of each branch inside the article; class names there often differ from page to page."""
        codes = list(self.codes)
        for number in range(len(codes) - 1, -1, -1):
            outer = self.branches[number][1]
            if outer >= 0 and codes[number]:
                codes[outer] = codes[outer] * STEP + codes[number] & MASK
        return [f"{tag}:{code:x}" for (tag, _), code in zip(self.branches, codes, strict=True)]

    def close_from(self, place: int) -> None:
        for element in self.open[place:]:
            self.counts[element.tag] -= 1
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
        elif tag == "br":
            self.texts.append(" ")
        k = self.open[-1].edge
        while k > 0:
            name = self.open[k].tag
            if tag in ENDED_BY.get(name, ()):
                self.close_from(k)
                break
            if name in SCOPES:
                break
            k = self.open[k - 1].edge
        if tag in VOID:
            return
        outer = self.open[-1]
        opens = tag in ("article", "main")
        article = outer.article or opens
        names = {name: value.lower() for name, value in attrs if name in ("class", "id", "role") and value}
        words = [w for value in names.values() for w in NAMES.findall(value)]
        path = outer.path * STEP + text_code(".".join([tag, *words])) & MASK if tag in BLOCKS else outer.path
        if outer.article:
            named = set(names.get("class", "").split()) | {names.get("role", "")}
        else:
            named = set(NAMES.findall(names.get("class", "") + " " + names.get("role", ""))) | set(() if tag in HEADINGS else NAMES.findall(names.get("id", "")))
        hidden = outer.hidden or tag in HIDDEN or tag == "header" and not article
        boxed, depth = outer.boxed, outer.depth
        if opens and boxed and "comment" not in words:
            boxed, depth = False, depth + 1
        elif self.roles and not opens and tag not in ("body", "html"):
            boxed = boxed or tag == "form" or not ROLES.isdisjoint(named)
        container, branch = outer.container, outer.branch
        self.note(0, tag)
        if article and not opens and (tag == "p" or tag in CONTAINERS):
            self.branches.append((tag, branch))
            self.codes.append(0)
            branch = len(self.codes) - 1
        elif not article and tag in CONTAINERS:
            self.containers.append((path, container))
            self.looks.append([0, 0])
            container = len(self.looks) - 1
        edge = len(self.open) if tag in ENDED_BY or tag in SCOPES else outer.edge
        self.counts[tag] = self.counts.get(tag, 0) + 1
        self.open.append(Element(tag, path, hidden, boxed, article, depth, outer.removed or f">{path:x}" in self.noise, container, branch, edge))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if self.counts.get(tag):
            place = len(self.open) - 1
            while self.open[place].tag != tag:
                place -= 1
            self.close_from(place)

    def handle_data(self, data: str) -> None:
        inner = self.open[-1]
        if not inner.hidden and not inner.boxed:
            self.texts.append(data)
            if not data.isspace():
                self.place = inner
                if inner.branch >= 0:
                    self.codes[inner.branch] = self.codes[inner.branch] * STEP + text_code(" ".join(data.split())) & MASK
        if len(self.open) > 1 and not inner.article and not data.isspace():
            self.note(1, data.strip())

    def article_blocks(self) -> list[tuple[str, Element]]:
        """The blocks of the page's articles. Those inside boxes count if they are longer than all text outside."""
        sizes: dict[int, int] = {}
        for text, place in self.blocks:
            if place.article:
                sizes[place.depth] = sizes.get(place.depth, 0) + len(text)
        chosen: set[int] = set()
        for depth in sorted(sizes):
            if sizes[depth] > sum(sizes[d] for d in chosen):
                chosen.add(depth)
        return [b for b in self.blocks if b[1].article and b[1].depth in chosen]

    def main_text(self) -> str:
        """The article's blocks, or all blocks of a page without one, less those removed by importance."""
        article = self.article_blocks()
        if not article:
            return "\n".join(text for text, _ in [b for b in self.blocks if not b[1].removed] or self.blocks)
        if self.noise and self.branches:
            gone: list[bool] = []
            for name, (_, outer) in zip(self.branch_names(), self.branches, strict=True):
                gone.append(name in self.noise or outer >= 0 and gone[outer])
            kept = [b for b in article if b[1].branch < 0 or not gone[b[1].branch]]
            article = kept or article
        return "\n".join(text for text, _ in article)


def read_page(html: str | None, noise: frozenset[str] = frozenset()) -> Page:
    """Read a page; if class names and forms hide all of its text, read it without them."""
    for roles in (True, False):
        page = Page(noise, roles)
        page.feed(html or "")
        page.close()
        page.flush()
        if page.blocks:
            break
    return page


def host_of(url: str) -> F.Column:
    """The host that a URL names, without a leading ``www.``; empty if there is none."""
    return F.coalesce(F.regexp_replace(F.lower(F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), "^www\\.", ""), F.lit(""))


def style_nodes(pages: DataFrame, least_articles: int) -> DataFrame:
    """host, path, kind (0: presentation, 1: content, 2: branch inside articles), code and n_pages: the merged trees, counted.

    Pages of a host with the same text count once. The path of a branch is its name, and an empty path counts the articles; branches
    in fewer than ``least_articles`` articles are left out. All counts are added up in parts first, so a host with
    very many pages is spread over all tasks.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, edges, nodes = [], [0], []
            for html in batch["html"]:
                page = read_page(html.as_py())
                text = page.main_text().encode("utf-8", "surrogatepass")
                texts.append(int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big", signed=True))
                nodes += [(path, kind, codes[kind]) for path, codes in page.container_nodes().items() for kind in (0, 1)]
                if page.article_blocks():
                    nodes += [(name, 2, 0) for name in sorted({"", *page.branch_names()})]
                edges.append(len(nodes))
            columns = zip(*nodes, strict=True) if nodes else ((), (), ())
            fields = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(fields, ["path", "kind", "code"]))
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(texts, pa.int64()), lists], ["host", "text", "nodes"])

    rows = map_arrow(pages.select(host_of("url").alias("host"), "html"), read, "host string, text long, nodes array<struct<path: string, kind: long, code: long>>")
    once = rows.groupBy("host", "text").agg(F.min("nodes").alias("nodes"))
    counts = once.select("host", F.inline("nodes")).groupBy("host", "path", "kind", "code").agg(F.count("*").alias("n_pages"))
    return counts.where((F.col("kind") < 2) | (F.col("n_pages") >= least_articles))


def node_importance(nodes: DataFrame) -> DataFrame:
    """host, path, pages and importance from 0 (the same on all pages) to 1 (different on each)."""
    n = F.col("n_pages")
    kinds = nodes.groupBy("host", "path", "kind").agg(F.sum(n).alias("pages"), F.sum(n * F.log(n)).alias("terms"))
    entropy = F.when(F.col("pages") > 1, 1 - F.col("terms") / (F.col("pages") * F.log("pages"))).otherwise(1.0)
    return kinds.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.avg(entropy).alias("importance"))


def extract_main_text(pages: DataFrame, least_pages: int = LEAST_PAGES, least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    Blocks are joined by line feeds; white space inside a block becomes one space. A null html has an empty text. Hosts with fewer than
    ``least_pages`` pages are judged by tags and classes alone.
    """
    least_articles = math.ceil(REPEATED_SHARE * least_pages)
    importance = node_importance(style_nodes(pages, least_articles))
    low = materialize(importance.where((F.col("pages") >= least_articles) & (F.col("importance") < least_importance)), "style-nodes")
    articles = low.where("path = ''").select("host", F.col("pages").alias("articles"))
    repeated = (F.col("articles") >= least_pages) & (F.col("pages") >= REPEATED_SHARE * F.col("articles"))
    low = low.where("path <> ''").join(articles, "host", "left").where(F.when(F.col("path").startswith(">"), F.col("pages") >= least_pages).otherwise(repeated))
    noise = materialize(low.groupBy("host").agg(F.collect_set("path").alias("noise")), "style-trees")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths: dict[tuple, frozenset[str]] = {}
            texts = []
            for html, noise in zip(batch["html"], batch["noise"].to_pylist(), strict=True):
                key = tuple(noise or ())
                texts.append(read_page(html.as_py(), paths.setdefault(key, frozenset(key))).main_text())
            lengths = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html", host_of("url").alias("host")).join(noise, "host", "left")
    return map_arrow(rows.select("page_id", "url", "html", "noise"), extract, "page_id long, url string, text string, n_chars long")
