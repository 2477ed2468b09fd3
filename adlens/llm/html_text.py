"""Main text of web pages by tag-path ratios.

Blocks of text that play the same part on a page share the path of tags from
the root to them.  Per path, the text length and the punctuation of all its
blocks are summed and divided by their number.  Both ratios are smoothed along
the page, so that a short paragraph among long ones gains from its neighbours,
then multiplied; paths whose fused value reaches the threshold hold content.

The article is the element that most of this content is in, together with what
stands on the same paths elsewhere.  Headings, lists and short lines beside the
content belong to it as well.  Tags, roles, classes and ids only help: a region
that states another purpose by them is left out beforehand, unless it holds the
page's sentences, and an ``article`` or ``main`` element with most of the content
is taken whole.  A page without any such hint gives its article all the same.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|template|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|<[!?/][^>]*+>"
    r"|(?P<text>[^<]++|<)",
    re.DOTALL | re.IGNORECASE,
)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)

# An opening tag that ends an open element of these kinds, unless a container lies between.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("article aside blockquote body div dl form main nav ol section table ul".split())

# Containers that lay out a page; the others structure its text.
LAYOUT_TAGS = frozenset("article aside body div form main nav section".split())

OTHER_TAGS = frozenset("nav footer aside form head button select dialog menu".split())
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar footer contentinfo complementary comment comments disqus replies cookie cookies consent notice alert popup modal newsletter "
    "subscribe signup share sharing social related recommended search login".split()
)
# These hold sentences of their own, maybe more than the article has.
DISCUSSION_WORDS = frozenset("comment comments disqus replies".split())
# Names such as "has-sidebar", "comments-open" or "category-social" tell an element's state or topic, not its purpose.
STATE_NAME = re.compile(r"(?:has|no|with|without|hide|show|category|tag)[-_].*|.*[-_](?:open|closed|enabled|disabled)")
# A header is the page's own outside of the article, and part of the text inside.
HEADER_WORDS = frozenset(("header", "masthead"))

# Paths with at least this share of the best path's value hold content.
CONTENT_FROM = 0.5

PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")


@dataclass(eq=False)
class Element:
    tag: str
    path: str
    parent: Element | None
    other: bool = False  # has another purpose than the article
    named_other: float | None = None  # said so by name: holds unless the element has more than this share of the page's sentences
    sentences: int = 0  # characters in blocks with punctuation
    chars: int = 0  # characters in all blocks
    article: Element | None = None

    def around(self) -> list[Element]:
        """The element and all it lies in, outermost first."""
        chain, at = [], self
        while at is not None:
            chain.append(at)
            at = at.parent
        return chain[::-1]


@dataclass(eq=False)
class Block:
    inside: Element
    pieces: list[str] = field(default_factory=list)
    holders: list[Element] = field(default_factory=list)  # the innermost elements around its pieces of text
    text: str = ""

    @property
    def other(self) -> bool:
        """True if all of its text has another purpose; a single link or button does not decide."""
        return all(e.other for e in self.holders)


def named_purpose(tag: str, attributes: str, in_article: bool) -> float | None:
    """The share of the page's sentences up to which an element's role, class
    and id mark it as no part of the article; None if they do not."""
    if tag in ("html", "body", "main"):
        return None
    names = {n for m in _LABELS.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split() if not STATE_NAME.fullmatch(n)}
    purposes = OTHER_WORDS if in_article else OTHER_WORDS | HEADER_WORDS
    parts = names if tag == "article" else {w for n in names for w in re.split(r"[^a-z]+", n)}
    if not parts & purposes:
        return None
    # Outside of a discussion or a region named for its purpose alone, most sentences are the article's.
    return 0.99 if names & purposes or parts & DISCUSSION_WORDS else 0.5


def mark_others(elements: list[Element], blocks: list[Block]) -> None:
    """Settle which elements have another purpose; ``elements`` lists parents before children."""
    for element in elements:
        element.other |= element.parent is not None and element.parent.other
    for block in blocks:
        if not block.other:
            block.inside.chars += len(block.text)
            block.inside.sentences += len(block.text) if PUNCTUATION.search(block.text) else 0
    for element in reversed(elements):
        if element.parent is not None:
            element.parent.sentences += element.sentences
            element.parent.chars += element.chars
    page = elements[0]
    for element in elements[1:]:
        if element.named_other is not None:
            # An advert may hold the only sentence of a page, but not most of its text.
            element.other |= element.sentences <= element.named_other * page.sentences or 2 * element.chars <= page.chars
        element.other |= element.parent.other


def read_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with character references decoded and white space made single."""
    root = Element("", "", None)
    open_now, blocks, elements = root, [Block(root)], [root]

    def end_at(element: Element) -> None:
        nonlocal open_now
        open_now = element.parent or root

    for token in _TOKEN.finditer(page):
        text, tag = token["text"], token["tag"]
        if text is not None:
            blocks[-1].pieces.append(text)
            if not text.isspace():
                blocks[-1].holders.append(open_now)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            blocks[-1].pieces.append(" ")
            continue
        if token["close"]:
            at = open_now
            while at is not root and at.tag != tag:
                at = at.parent
            if at is not root:
                end_at(at)
        else:
            ended = ENDED_BY.get(tag, set()) | ({"p"} if tag in BLOCK_TAGS else set())
            at = open_now
            while at is not root and at.tag not in CONTAINERS:
                if at.tag in ended:
                    end_at(at)
                at = at.parent
            if tag not in VOID_TAGS:
                new = Element(tag, f"{open_now.path}/{tag}", open_now, article=open_now.article)
                new.other = tag in OTHER_TAGS or (tag == "header" and new.article is None)
                new.named_other = named_purpose(tag, token["attributes"], new.article is not None)
                elements.append(new)
                if tag in ("article", "main"):
                    new.article = new
                open_now = new
        if tag in BLOCK_TAGS:
            blocks.append(Block(open_now))
        elif not blocks[-1].pieces:
            blocks[-1].inside = open_now
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.pieces)).split())
    blocks = [b for b in blocks if b.text]
    mark_others(elements, blocks)
    return blocks


def content_blocks(blocks: list[Block]) -> list[Block]:
    """Blocks on paths whose smoothed, fused ratio of text and punctuation reaches the threshold."""
    sums: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        total = sums[block.inside.path]
        total[0] += len(block.text)
        total[1] += len(PUNCTUATION.findall(block.text))
        total[2] += 1
    ratios = np.array([[s[0] / s[2], s[1] / s[2]] for s in (sums[b.inside.path] for b in blocks)])
    weights = np.exp(-2 * np.arange(-2, 3) ** 2)
    weights /= weights.sum()
    padded = np.pad(ratios, ((2, 2), (0, 0)), mode="edge")
    smooth = sum(w * padded[i : i + len(blocks)] for i, w in enumerate(weights))
    fused = smooth[:, 0] * (smooth[:, 1] + 1)
    by_path: dict[str, list[float]] = defaultdict(list)
    for block, value in zip(blocks, fused, strict=True):
        by_path[block.inside.path].append(value)
    value = {path: np.mean(values) for path, values in by_path.items()}
    return [b for b in blocks if value[b.inside.path] >= CONTENT_FROM * max(value.values())]


def main_element(content: list[Block]) -> Element:
    """The page's own ``article`` or ``main`` if most of the content is in one,
    else the innermost container that most of it is in."""
    total = sum(len(b.text) for b in content)
    size: dict[int, int] = defaultdict(int)
    best = marked = content[0].inside.around()[0]
    for block in content:
        for depth, element in enumerate(block.inside.around()):
            size[id(element)] += len(block.text)
            if 2 * size[id(element)] > total and element.tag in CONTAINERS:
                if element.article is element:
                    marked = max(marked, element, key=lambda e: len(e.around()))
                elif depth >= len(best.around()):
                    best = element
    return marked if marked.article is marked else best


def main_text(page: str | None) -> str:
    """The article of one page: its blocks in order, one per line."""
    blocks = [b for b in read_blocks(page or "") if not b.other]
    if not blocks:
        return ""
    content = content_blocks(blocks)
    article = main_element(content)
    marked = article.article is article
    # Content elsewhere belongs to the article too if it plays the same part, as in the next section of a page.
    paths = {b.inside.path for b in content if article in b.inside.around()}
    content = [b for b in content if b.inside.path in paths]
    chosen = set(map(id, content))
    part_of = lambda block: next((e for e in reversed(block.inside.around()) if e.tag in LAYOUT_TAGS), None)
    holders = {id(part_of(b)) for b in content}

    def belongs(block: Block) -> bool:
        """Headings, lists and short lines stand in a part of the page that holds content directly, and are more than links."""
        around = block.inside.around()
        if marked:
            return article in around
        only_links = all(any(e.tag == "a" for e in h.around()) for h in block.holders)
        return id(block) in chosen or (not only_links and id(part_of(block)) in holders)

    return "\n".join(b.text for b in blocks if belongs(b))


def extract_text(page: Column) -> Column:
    """Main text of each page; empty for null and for pages without text."""

    @F.arrow_udf(StringType())
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return texts(page)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``
    (``page_id``, ``url``, ``html``), repeated rows included."""
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def extracted_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
