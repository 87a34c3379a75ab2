"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into blocks of text at its block-level tags.  Each block is
described by shallow figures: its words and link density, those of the blocks
before and after it, and whether the page itself names the part around the
block (an article; or a menu, advert, footer, form or comment).  A decision
tree trained on a small labelled table of such blocks tells main text from
the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Block-level elements: their tags end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never text of the page.
HIDDEN_TAGS = frozenset("script style template noscript iframe object svg canvas math textarea title select".split())
#: Hidden elements that may be closed in their own tag, as in "<svg/>".
SELF_CLOSING_TAGS = frozenset(("svg", "math"))
#: Elements that by themselves are no part of an article.
FRAME_TAGS = frozenset("nav aside footer form dialog menu button".split())
#: Elements that hold the article.
ARTICLE_TAGS = frozenset(("article", "main"))
#: Elements whose names describe the whole page or article, such as "has-sidebar", not a part around it.
UNNAMED_TAGS = ARTICLE_TAGS | {"html", "body"}
#: Words in a class, id or role that name menus, adverts, notices, forms and comments.
FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies copyright discussion discussions disqus footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related replies respond share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Words that turn a name into a statement about the page, as in "no-sidebar" or "comments-open".
STATE_WORDS = frozenset("has have no not without with is are hide hides show shows enabled disabled open opened closed on off visible hidden".split())

# Quotes count only around an attribute's value.  Nothing matched is given up again, and a tag that is
# never closed ends with the page, so reading takes time in proportion to the page.
_TOKEN = re.compile(
    r"""<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*+)((?>[\s/]++|=?[^\s/>=]++(?>\s*+=\s*+(?>"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?|=)*+)(?:>|\Z)|<[!?][^>]*+>?""",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?<![^\s/"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text between block-level tags, with the words inside links and the kind of part it lies in."""

    text: str
    words: int
    linked: int
    frame: bool
    article: bool


@dataclass
class Frame:
    """An element that is, or is named as, no part of an article: its blocks, and whether it may be a wrapper of the whole page."""

    first: int
    may_wrap: bool
    end: int | None = None
    holds_main: bool = False


def text_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order; character references are decoded and white space is single spaces."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked_parts: list[str] = []
    around: list[tuple[str, Frame | None, bool]] = [("", None, False)]
    frames: list[Frame] = []
    in_link, at, end = False, 0, len(page)

    def close() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            words = len(text.split(" "))
            blocks.append(Block(text, words, min(words, len(html.unescape(" ".join(linked_parts)).split())), False, around[-1][2]))
        parts.clear()
        linked_parts.clear()

    while at < end:
        found = _TOKEN.search(page, at)
        if text := page[at : found.start() if found else end]:
            parts.append(text)
            if in_link:
                linked_parts.append(text)
        if not found:
            break
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if tag in SELF_CLOSING_TAGS and found[3].endswith("/"):
            continue
        if tag in HIDDEN_TAGS and not closing:
            hidden_end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = hidden_end.end() if hidden_end else end
            continue
        if tag == "a":
            in_link = not closing
        if tag not in BLOCK_TAGS:
            continue
        close()
        if tag in VOID_TAGS or tag == "p":
            continue
        if closing:
            depth = next((k for k in range(len(around) - 1, 0, -1) if around[k][0] == tag), None)
            if depth:
                for _, frame, _ in around[depth:]:
                    if frame:
                        frame.end = len(blocks)
                del around[depth:]
            in_link = False
        else:
            part = tag in FRAME_TAGS and tag != "form" or tag == "header" and not around[-1][2]
            frame = None
            if part or tag == "form" or tag not in UNNAMED_TAGS and _names_frame(found[3]):
                frame = Frame(len(blocks), not part)
                frames.append(frame)
            if tag == "main":
                for _, outer, _ in around:
                    if outer:
                        outer.holds_main = True
            around.append((tag, frame, tag in ARTICLE_TAGS or around[-1][2]))
    close()
    return [block._replace(frame=framed) for block, framed in zip(blocks, _framed(blocks, frames), strict=True)]


def _framed(blocks: list[Block], frames: list[Frame]) -> list[bool]:
    """Which blocks lie in a frame, other than one around the whole page.

    A frame around the page holds its main element; or it is a form or a named
    element with most of the page's words, and next to nothing, no article
    above all, is left outside the frames.
    """
    words, articles = np.array([block.words for block in blocks], int), np.array([block.article for block in blocks], bool)
    layers = np.zeros(len(blocks), int)
    for frame in frames:
        layers[frame.first : frame.end] += not frame.holds_main
    for frame in frames:  # outer frames come before those within them
        held = words[frame.first : frame.end].sum()
        if frame.holds_main or not frame.may_wrap or 2 * held <= words.sum():
            continue
        free = layers == 0
        if articles[free].any() or 10 * words[free].sum() >= held:
            break
        layers[frame.first : frame.end] -= 1
    return (layers > 0).tolist()


def _names_frame(attributes: str) -> bool:
    """Whether a class, id or role names a part around the article; statements such as "has-sidebar" name nothing."""
    for groups in _NAMES.findall(attributes):
        for name in "".join(groups).lower().split():
            words = re.split(r"[^a-z]+", name)
            if not FRAME_NAMES.isdisjoint(words) and STATE_WORDS.isdisjoint(words):
                return True
    return False


#: Labelled blocks the tree learns from, made up from common page layouts:
#: (words, link density) of the block, of the one before and of the one after; in a named frame; in an article; main text.
LABELLED_BLOCKS = (
    # articles with named parts
    (9, 0.0, 6, 1.0, 60, 0.0, 0, 1, 1), (60, 0.0, 9, 0.0, 80, 0.1, 0, 1, 1), (1, 0.0, 60, 0.0, 45, 0.0, 0, 1, 1),
    (2, 0.0, 3, 0.0, 8, 0.0, 0, 1, 1), (120, 0.05, 40, 0.0, 12, 0.0, 0, 1, 1), (3, 1.0, 80, 0.0, 70, 0.0, 0, 1, 1),
    (7, 0.3, 30, 0.0, 5, 0.0, 0, 1, 1), (1, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1), (15, 0.0, 8, 0.0, 12, 1.0, 0, 1, 1),
    (2, 0.0, 40, 0.0, 1, 0.0, 0, 1, 1), (3, 0.0, 70, 0.0, 2, 0.0, 0, 1, 1), (1, 1.0, 5, 0.0, 1, 1.0, 0, 1, 1),
    (6, 0.0, 2, 0.0, 0, 0.0, 0, 1, 1), (4, 0.0, 1, 1.0, 2, 0.0, 0, 1, 1), (2, 0.5, 1, 0.0, 3, 1.0, 0, 1, 1),
    (8, 0.9, 12, 0.0, 9, 0.8, 0, 1, 1), (5, 0.0, 25, 0.0, 1, 1.0, 0, 1, 1), (1, 0.0, 3, 0.0, 2, 0.5, 0, 1, 1),
    (5, 0.0, 5, 0.0, 104, 0.0, 0, 1, 1), (24, 0.0, 4, 0.0, 3, 0.0, 0, 1, 1), (3, 0.0, 5, 0.0, 12, 0.0, 0, 1, 1),
    (12, 0.0, 3, 0.0, 9, 0.0, 0, 1, 1), (41, 0.1, 5, 0.0, 2, 0.0, 0, 1, 1), (4, 0.0, 4, 0.0, 4, 0.0, 0, 1, 1),
    (6, 0.5, 5, 0.0, 7, 0.0, 0, 1, 1), (5, 1.0, 5, 0.0, 30, 0.0, 0, 1, 1), (2, 1.0, 4, 0.0, 5, 0.0, 0, 1, 1),
    (7, 0.0, 5, 1.0, 4, 1.0, 0, 1, 1), (3, 0.0, 4, 1.0, 6, 1.0, 0, 1, 1), (90, 0.0, 4, 1.0, 5, 0.6, 0, 1, 1),
    (5, 1.0, 6, 0.0, 4, 1.0, 0, 1, 1), (4, 0.0, 9, 0.0, 5, 1.0, 0, 1, 1), (1, 1.0, 5, 0.0, 3, 0.0, 0, 1, 1),
    # lists of links in articles that don't name them
    (4, 1.0, 5, 1.0, 3, 1.0, 0, 1, 0), (6, 1.0, 4, 1.0, 7, 1.0, 0, 1, 0), (3, 1.0, 6, 1.0, 5, 1.0, 0, 1, 0),
    (9, 1.0, 8, 1.0, 10, 1.0, 0, 1, 0), (2, 1.0, 2, 1.0, 2, 1.0, 0, 1, 0), (5, 1.0, 3, 1.0, 4, 1.0, 0, 1, 0),
    # menus, adverts, notices, forms and footers that the page names
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0), (9, 0.0, 1, 1.0, 10, 0.0, 1, 0, 0),
    (40, 0.0, 2, 1.0, 12, 0.0, 1, 0, 0), (14, 0.1, 90, 0.0, 0, 0.0, 1, 0, 0), (30, 0.0, 50, 0.0, 30, 0.0, 1, 1, 0),
    (4, 0.0, 60, 0.0, 6, 0.0, 1, 1, 0), (70, 0.0, 12, 0.0, 80, 0.0, 1, 1, 0), (3, 1.0, 20, 0.0, 3, 1.0, 1, 1, 0),
    (100, 0.0, 5, 0.0, 60, 0.0, 1, 0, 0), (6, 0.0, 0, 0.0, 0, 0.0, 1, 0, 0),
    # pages of a single short block
    (2, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (6, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (4, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    # pages that name no parts: long, unlinked text and what stands next to it
    (60, 0.0, 8, 0.0, 70, 0.0, 0, 0, 1), (80, 0.1, 60, 0.0, 50, 0.0, 0, 0, 1), (35, 0.0, 3, 1.0, 40, 0.05, 0, 0, 1),
    (8, 0.0, 4, 1.0, 55, 0.0, 0, 0, 1), (5, 0.0, 45, 0.0, 60, 0.0, 0, 0, 1), (12, 0.0, 30, 0.0, 3, 1.0, 0, 0, 1),
    (25, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (18, 0.15, 70, 0.0, 25, 0.0, 0, 0, 1), (40, 0.2, 2, 1.0, 2, 1.0, 0, 0, 1),
    (2, 1.0, 0, 0.0, 3, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 40, 0.0, 0, 0, 0), (12, 0.9, 3, 1.0, 10, 0.8, 0, 0, 0),
    (4, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0), (6, 0.5, 2, 1.0, 5, 0.6, 0, 0, 0), (3, 0.0, 4, 0.0, 2, 0.0, 0, 0, 0),
    (25, 0.7, 60, 0.0, 20, 0.8, 0, 0, 0), (5, 0.8, 50, 0.0, 45, 0.0, 0, 0, 0), (7, 0.0, 5, 1.0, 0, 0.0, 0, 0, 0),
)


class DecisionTree:
    """A binary classification tree grown by Gini impurity until its leaves are pure or cannot be split."""

    def __init__(self, figures: np.ndarray, labels: np.ndarray):
        self.share = float(labels.mean())
        self.column = None
        best = self.share * (1 - self.share) * len(labels) - 1e-9
        for column in range(figures.shape[1]):
            values = np.unique(figures[:, column])
            for threshold in (values[1:] + values[:-1]) / 2:
                left = figures[:, column] < threshold
                impurity = sum(side.mean() * (1 - side.mean()) * len(side) for side in (labels[left], labels[~left]))
                if impurity < best:
                    best, self.column, self.threshold = impurity, column, threshold
        if self.column is not None:
            left = figures[:, self.column] < self.threshold
            self.below, self.above = DecisionTree(figures[left], labels[left]), DecisionTree(figures[~left], labels[~left])

    def accepts(self, figures: tuple[float, ...]) -> bool:
        node = self
        while node.column is not None:
            node = node.below if figures[node.column] < node.threshold else node.above
        return node.share >= 0.5


def block_tree() -> DecisionTree:
    """The tree trained on the labelled blocks."""
    table = np.array(LABELLED_BLOCKS)
    return DecisionTree(table[:, :-1], table[:, -1])


def main_text(page: str | None, tree: DecisionTree) -> str:
    """Blocks that the tree takes for main text, in page order, one a line; empty for a null page."""
    blocks = text_blocks(page or "")
    sizes = [(0, 0.0), *((block.words, block.linked / block.words) for block in blocks), (0, 0.0)]
    return "\n".join(
        block.text
        for block, before, own, after in zip(blocks, sizes, sizes[1:], sizes[2:], strict=False)
        if tree.accepts((*own, *before, *after, block.frame, block.article))
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` (empty if none) and ``n_chars`` (its code points).

    A null or empty page gives an empty text.  Repeated rows are each
    extracted; other columns are not read.  Rows are handled where they are.
    """
    tree = block_tree()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
