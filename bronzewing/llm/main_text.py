"""The main text of web pages, found block by block.

A page is cut into flat blocks of text. A decision tree tells main text from the rest by
each block's number of words and link density, those of the blocks before and after,
and whether the page's markup places it in an article, or in a menu, notice or the like.
The tree is grown from a small table of labelled blocks, which callers can replace.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzewing.llm.tables import table
from bronzewing.llm.words import slices

#: Elements whose content isn't text of the page.
HIDDEN = {"head", "script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "select", "textarea", "button", "title"}
#: Elements that don't end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SIDE_ELEMENTS = {"nav", "footer", "aside", "dialog", "menu"}
#: Words in a class or id that mark menus, notices, adverts, comments and the like.
SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|footer|header|login|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|alert|pagination|popup|promo|related|replies|reply|respond|share|sharing|sidebar|signup|social|sponsored|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: A comment, a declaration, a tag or text. Quotes count only after an equals sign, as in browsers.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|([^<]+|<)", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Classes and ids of readers' comments, which may be longer than the article.
COMMENT_NAMES = re.compile(r"(?:^|\s)(?:comments?|replies|reply|respond)(?:[_-](?:area|body|form|list|section|thread|wrap|wrapper))*(?:$|\s)", re.IGNORECASE)

#: Labelled blocks: place (1 in an article, -1 in a menu, notice or the like, 0 neither), then
#: words and link density of the block, of the one before and of the one after, and whether it is main text.
LABELLED_BLOCKS = (
    (1, 60, 0.0, 8, 0.0, 45, 0.0, 1), (1, 8, 0.0, 1, 1.0, 60, 0.0, 1), (1, 2, 0.0, 40, 0.0, 50, 0.0, 1), (1, 1, 0.0, 1, 0.0, 30, 0.0, 1),
    (1, 120, 0.1, 80, 0.0, 3, 0.0, 1), (1, 30, 0.0, 2, 1.0, 12, 0.1, 1), (1, 15, 0.3, 20, 0.0, 25, 0.0, 1), (1, 5, 0.4, 30, 0.0, 5, 0.0, 1),
    (1, 1, 0.0, 0, 0.0, 0, 0.0, 1), (1, 3, 0.0, 12, 0.0, 2, 1.0, 1), (1, 200, 0.0, 0, 0.0, 9, 0.0, 1), (1, 12, 0.0, 90, 0.0, 14, 0.5, 1),
    (1, 4, 1.0, 60, 0.0, 5, 1.0, 0), (1, 6, 1.0, 4, 1.0, 5, 1.0, 0), (1, 2, 1.0, 3, 1.0, 9, 0.0, 0), (1, 12, 0.9, 40, 0.0, 8, 1.0, 0),
    (-1, 1, 1.0, 0, 0.0, 1, 1.0, 0), (-1, 2, 1.0, 2, 1.0, 3, 1.0, 0), (-1, 9, 0.0, 1, 1.0, 12, 0.0, 0), (-1, 60, 0.0, 50, 0.0, 4, 0.0, 0),
    (-1, 25, 0.2, 80, 0.0, 0, 0.0, 0), (-1, 120, 0.0, 100, 0.0, 90, 0.0, 0), (-1, 4, 0.0, 5, 0.0, 30, 0.0, 0), (-1, 14, 0.0, 2, 1.0, 7, 0.0, 0),
    (-1, 35, 0.5, 30, 0.0, 2, 0.0, 0), (-1, 1, 0.0, 60, 0.0, 0, 0.0, 0), (-1, 18, 0.0, 9, 0.0, 60, 0.0, 0), (-1, 200, 0.0, 3, 1.0, 40, 0.0, 0),
    (0, 45, 0.0, 60, 0.0, 50, 0.0, 1), (0, 30, 0.1, 9, 0.0, 70, 0.0, 1), (0, 80, 0.2, 40, 0.0, 3, 1.0, 1), (0, 22, 0.0, 35, 0.0, 20, 0.0, 1),
    (0, 9, 0.0, 3, 1.0, 60, 0.0, 1), (0, 6, 0.0, 40, 0.0, 55, 0.0, 1), (0, 11, 0.0, 50, 0.0, 28, 0.1, 1), (0, 150, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 15, 0.0, 0, 0.0, 16, 0.0, 1), (0, 16, 0.0, 14, 0.0, 15, 0.0, 1), (0, 14, 0.0, 18, 0.0, 0, 0.0, 1), (0, 13, 0.0, 3, 1.0, 19, 0.0, 1),
    (0, 2, 1.0, 1, 1.0, 2, 1.0, 0), (0, 5, 0.9, 3, 1.0, 4, 1.0, 0), (0, 3, 0.0, 2, 1.0, 2, 1.0, 0), (0, 7, 0.0, 4, 1.0, 6, 0.5, 0),
    (0, 12, 0.8, 60, 0.0, 10, 0.9, 0), (0, 25, 0.7, 12, 0.8, 14, 0.9, 0), (0, 4, 0.0, 5, 0.0, 3, 0.0, 0), (0, 8, 0.0, 6, 0.0, 4, 0.0, 0),
)


class Inside(NamedTuple):
    """Where a block stands: in an article, in comments, a menu or the like, and in which forms or elements whose name
    suggests side matter."""

    article: bool = False
    apart: bool = False
    beside: tuple[int, ...] = ()


class Block:
    """A stretch of text without a block element's border in it."""

    __slots__ = ("inside", "linked", "parts")

    def __init__(self, inside: Inside):
        self.parts: list[str] = []
        self.linked, self.inside = 0, inside


def blocks_of(page: str) -> list[tuple[int, int, float, str]]:
    """(place, words, link density, text) of each block that has text.

    place is 1 in an article, -1 beside it and 0 if neither is known. An element that is a menu or the like by its name, but has the page's article and most of its words, is the page's layout, so its blocks are
    judged as all others.
    """
    stack: list[tuple[str, Inside]] = []  # open elements and what they mean for their content
    done, block, links, at = [], Block(Inside()), 0, 0
    while at < len(page):
        token = TOKEN.match(page, at)
        if token is None:
            break
        at = token.end()
        closing, name, attributes, text = token.groups()
        if text is not None:
            block.parts.append(text)
            block.linked += len(text.split()) if links else 0
            continue
        if name is None:
            continue
        name = name.lower()
        if name in HIDDEN and not closing and not attributes.endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page) if name in ("script", "style", "textarea", "title") else at
            continue
        if name == "a":
            links = 0 if closing else 1
        if name == "br":
            block.parts.append(" ")
        if name in INLINE:
            continue
        if closing:
            if any(x == name for x, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in VOID and not attributes.endswith("/"):
            stack.append((name, _within(name, attributes, stack[-1][1] if stack else Inside(), at)))
        done.append(block)
        block, links = Block(stack[-1][1] if stack else Inside()), 0 if name != "a" else links
    found = [(b, words) for b in [*done, block] if (words := html.unescape("".join(b.parts)).split())]
    sizes, with_article = Counter(), set()
    for b, words in found:
        for element in b.inside.beside:
            sizes[element] += len(words)
        if b.inside.article:
            with_article.update(b.inside.beside or [None])
    half = sum(len(words) for _, words in found) / 2 if sizes else 0
    layout = {element for element, n in sizes.items() if n > half and (element in with_article or not with_article)}
    return [(_place(b.inside, layout), len(words), min(1.0, b.linked / len(words)), " ".join(words)) for b, words in found]


def _within(name: str, attributes: str, outer: Inside, at: int) -> Inside:
    """What an element, which begins at a place in the page, means for its content."""
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if "=" in attributes else ""
    if name in ("html", "body", "article", "main"):
        names = ""
    if name in ("article", "main"):
        return outer._replace(article=True)
    if name in SIDE_ELEMENTS or (name == "header" and not outer.article) or (names and COMMENT_NAMES.search(names)):
        return outer._replace(apart=True)
    if name == "form" or (names and SIDE_NAMES.search(names)):
        # one marker is enough below an element that has many levels of them
        return outer._replace(beside=(*outer.beside[-7:], at))
    return outer


def _place(inside: Inside, layout: set[int]) -> int:
    if inside.apart or any(element not in layout for element in inside.beside):
        return -1
    return int(inside.article)


def features(blocks: Sequence[tuple[int, int, float, str]]) -> np.ndarray:
    """A row for each block: its place, then words and link density of itself and its neighbours."""
    own = np.array([b[1:3] for b in blocks], dtype=np.float64).reshape(-1, 2)
    around = np.concatenate([np.zeros((1, 2)), own, np.zeros((1, 2))])
    return np.column_stack([[b[0] for b in blocks], own, around[:-2], around[2:]])


class Tree:
    """A binary decision tree, each split chosen by the least Gini impurity."""

    def __init__(self, x: np.ndarray, y: np.ndarray, depth: int = 6):
        self.value = int(2 * y.sum() >= len(y))
        self.column = -1
        if depth == 0 or len(np.unique(y)) < 2:
            return
        best = len(y) * y.mean() * (1 - y.mean())
        for column in range(x.shape[1]):
            levels = np.unique(x[:, column])
            for cut in (levels[1:] + levels[:-1]) / 2:
                left = x[:, column] <= cut
                impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[left], y[~left]))
                if impurity < best - 1e-9:
                    best, self.column, self.cut = impurity, column, cut
        if self.column >= 0:
            left = x[:, self.column] <= self.cut
            self.branches = Tree(x[left], y[left], depth - 1), Tree(x[~left], y[~left], depth - 1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The class of each row."""
        if self.column < 0:
            return np.full(len(x), self.value)
        left = x[:, self.column] <= self.cut
        out = np.empty(len(x), dtype=np.int64)
        out[left], out[~left] = self.branches[0].predict(x[left]), self.branches[1].predict(x[~left])
        return out


def grown_tree(labelled: Sequence[tuple] = LABELLED_BLOCKS) -> Tree:
    """The tree learnt from labelled blocks."""
    rows = np.array(labelled, dtype=np.float64)
    return Tree(rows[:, :-1], rows[:, -1])


def extract_text(pages: DataFrame, tree: Tree, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(page_id, text) for every row: the main text's blocks in page order, one a line.

    Character references are decoded and white space within a block is one space.
    A page that is null or empty, or has no main text, gets an empty text. Unclosed and
    stray tags are allowed. Repeated rows are read each; other columns aren't read.
    """
    shared = pages.sparkSession.sparkContext.broadcast(tree)
    kind = pages.schema[id_col].dataType.simpleString()

    def main_text(page: str | None) -> str:
        blocks = blocks_of(page or "")
        if not blocks:
            return ""
        return "\n".join(b[3] for b, main in zip(blocks, shared.value.predict(features(blocks)), strict=True) if main)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = pa.array([main_text(x) for x in part["html"].to_pylist()], pa.string())
                yield pa.record_batch({"page_id": part["page_id"], "text": texts})

    source = pages.select(F.col(id_col).alias("page_id"), F.col(html_col).cast("string").alias("html"))
    return source.mapInArrow(read, f"page_id {kind}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its address."""
    pages = table(spark, data_dir, "pages")
    # the address rides along as part of the id, so the pages needn't be joined again
    keyed = pages.select(F.to_json(F.struct("page_id", "url"), {"ignoreNullFields": "false"}).alias("page_id"), "html")
    found = extract_text(keyed, grown_tree()).withColumn("key", F.from_json("page_id", "page_id long, url string"))
    return found.select("key.page_id", "key.url", "text", F.length("text").cast("long").alias("n_chars"))
