"""Main text of web pages by scoring the containers of their element tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
PARAGRAPH_ENDS = BLOCK_TAGS - {"body", "html"}
"""Opening one of these ends an open paragraph."""
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
DROPPED_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu "
    "modal nav navbar navigation newsletter notice notices overlay popup promo promoted related share sharing sidebar signup "
    "skyscraper social sponsor sponsored subscribe toolbar widget".split()
)
"""Words that mark what surrounds an article, if a class or an id consists of nothing else."""
_NAME_WORDS = re.compile(r"[a-z]+")


def _marks(name: str, words: frozenset[str]) -> bool:
    """Whether a class or id says only these words: ``cookie-notice`` does, ``has-sidebar`` doesn't."""
    found = _NAME_WORDS.findall(name)
    return bool(found) and words.issuperset(found)


class _Node:
    __slots__ = ("tag", "parent", "dropped", "marked", "in_marked", "has_article", "in_article", "score", "plain", "chars", "link_chars")

    def __init__(self, tag: str, parent: _Node | None, dropped: bool, marked: bool = False):
        self.tag, self.parent = tag, parent
        self.dropped = dropped or bool(parent and parent.dropped)
        self.marked, self.in_marked = marked, marked or bool(parent and parent.in_marked)
        self.has_article, self.plain = False, 0
        self.in_article = tag in ("article", "main") or bool(parent and parent.in_article)
        self.score, self.chars, self.link_chars = 0.0, 0, 0

    def ancestors(self) -> Iterator[_Node]:
        node: _Node | None = self
        while node:
            yield node
            node = node.parent


class _Page(HTMLParser):
    """Collects a page's text blocks, each with the element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.here = _Node("", None, False)
        self.links = 0
        self.pieces: list[str] = []
        self.link_chars = 0
        self.blocks: list[tuple[_Node, str, int]] = []

    def end_block(self) -> None:
        # A dropped element within a sentence doesn't end the block around it.
        if self.pieces and not self.here.dropped:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append((self.here, text, min(self.link_chars, len(text))))
            self.pieces, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.pieces.append(" ")
        if tag not in BLOCK_TAGS and tag not in DROPPED_TAGS and not any(k in ("class", "id", "hidden", "style") for k, _ in attrs):
            return
        named = {k: v or "" for k, v in attrs}
        names = f"{named.get('class', '')} {named.get('id', '')}".lower().split()
        hidden = "hidden" in named or "display:none" in named.get("style", "").replace(" ", "").lower()
        named_out = tag not in ("html", "body", "article", "main") and any(_marks(name, DROPPED_NAMES) for name in names)
        dropped = tag in DROPPED_TAGS or hidden or (named_out and any(_marks(name, COMMENT_NAMES) for name in names))
        dropped = dropped or (not self.here.in_article and tag == "header")
        marked = named_out or (not self.here.in_article and tag == "div" and "header" in names)
        if tag not in BLOCK_TAGS and not dropped and not marked:
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag in PARAGRAPH_ENDS and not self.here.dropped:
                for node in self.here.ancestors():
                    if node.tag == "p":
                        self.here = node.parent
                    if node.tag in BLOCK_TAGS:
                        break
        if tag not in VOID_TAGS:
            if marked and tag not in BLOCK_TAGS:
                if any(map(str.strip, self.pieces)):
                    dropped = True
                else:
                    self.end_block()
            self.here = _Node(tag, self.here, dropped, marked)
            if tag in ("article", "main") and not self.here.dropped:
                for node in self.here.ancestors():
                    node.has_article = True

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCK_TAGS:
            self.end_block()
        for node in self.here.ancestors():
            if node.tag == tag and node.parent:
                self.end_block()
                self.here, self.links = node.parent, 0 if tag in BLOCK_TAGS else self.links
                break
            if tag not in BLOCK_TAGS and node.tag in BLOCK_TAGS and not node.dropped:
                break

    def handle_data(self, data: str) -> None:
        if not self.here.dropped:
            self.pieces.append(data)
            if self.links:
                self.link_chars += len(data.strip())


def _unmarked(blocks: list[tuple[_Node, str, int]]) -> list[tuple[_Node, str, int]]:
    """The blocks outside marked elements; a mark doesn't count on what holds an article or most of the plain text."""
    if not any(node.in_marked for node, _, _ in blocks):
        return blocks
    inside = any(node.in_article for node, _, _ in blocks)
    total = 0
    for node, text, link_chars in blocks:
        if node.in_article == inside:
            total += len(text) - link_chars
            for up in node.ancestors():
                up.plain += len(text) - link_chars
    return [
        block for block in blocks
        if not block[0].in_marked or not any(up.marked and not up.has_article and 2 * up.plain <= total for up in block[0].ancestors())
    ]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one line each; empty if there is none.

    Every block gives points for its commas and length, less its share of link text, to its container, half of them to
    the next one up, a third to the one above and so on. The container with most points wins; if it lies in an
    ``article`` or ``main``, that whole element is the text. Otherwise what stands around the winner is kept too, short
    or long, unless it is mostly links. Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments
    never count. A class or id alone drops no element that holds an article or most of the plain text, except comments.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = _unmarked(page.blocks)
    for node, text, link_chars in blocks:
        plain = 1 - link_chars / len(text)
        points = (1 + text.count(",") + len(text) / 100) * plain
        box = node.parent if node.parent and node.tag not in ("", "article", "body", "div", "main", "section", "td") else node
        for steps, up in enumerate(box.ancestors(), 1):
            if box.in_article and not up.in_article:
                break
            up.score += points / steps
        for up in node.ancestors():
            up.chars += len(text)
            up.link_chars += link_chars
    boxes = list(dict.fromkeys(up for node, _, _ in blocks for up in node.ancestors()))
    if not boxes:
        return ""
    worth = {box: box.score * (1 - box.link_chars / max(1, box.chars)) for box in boxes}
    # A whole page wins only if nothing in it can: it would bring its menus along.
    best = max(boxes, key=lambda box: (box.tag not in ("", "html", "body"), worth[box]))
    best = next((up for up in reversed([*best.ancestors()]) if up.tag in ("article", "main")), best)
    around = set() if best.tag in ("article", "main") else set(best.ancestors())

    def kept(node: _Node, text: str, link_chars: int) -> bool:
        below = None
        for up in node.ancestors():
            if up is best:
                return True
            if up in around:
                chars, linked = (below.chars, below.link_chars) if below else (len(text), link_chars)
                return 2 * linked <= chars
            below = up
        return False

    return "\n".join(block[1] for block in blocks if kept(*block))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the column ``html`` by ``text`` (see ``main_text``) and ``n_chars``, its length in code points.

    Every row stays. A NULL or empty page, or one without an article, has an empty text. Other columns of these
    names are replaced.
    """
    kept = pages.drop(*({"text", "n_chars"} - {html}))
    at = kept.columns.index(html)
    rest = [f for f in kept.schema if f.name != html]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(at)]
            arrays = [c for i, c in enumerate(batch.columns) if i != at]
            arrays += [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*(f.name for f in rest), "text", "n_chars"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest)
    return kept.mapInArrow(run, f"{fields}text string, n_chars long")
