"""Main text of web pages: flat text blocks, judged by a decision tree.

A page is cut into blocks of text at its block-level tags. Each block is described by its number of words and
link density, those of the blocks before and after it, and what encloses it. A decision tree learned from a
small labelled table tells article text from menus, notices and other surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.steps import read
from tessera.session import ship_package

#: Elements whose content is no text of the page.
SILENT = "script|style|template|noscript|textarea|select|button|svg|iframe|object|canvas|audio|video|math"
#: Elements that don't end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that enclose surroundings, and words that say so in an element's class, id or role.
ASIDE_TAGS = set("nav header footer aside form dialog menu head".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary contentinfo cookie cookies footer"
    " masthead menu modal nav navbar navigation newsletter popup promo sidebar sponsor sponsored toolbar widget".split()
)
#: Words that say so alone or beside words for parts of a page, but not in names such as "share-price" or "social-history".
MAYBE_WORDS = set("alert comment comments disclaimer notice notification related replies search share sharing social subscribe".split())
PART_WORDS = set(
    "area articles bar block body bottom box button buttons card container content feed form group header icons inner item items left"
    " link links list main media message news outer page panel posts right row section site stories text thread title top wrap wrapper".split()
)
INSIDE_TAGS = {"article", "main"}
VOID = set("area base col embed hr img input link meta param source track wbr br".split())

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*>""",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Labelled blocks: words, link density, the same of the block before and of the one after, whether an article
#: or main element encloses it, whether surroundings do, and whether it is main text. Made up from the usual
#: layouts of news pages, blogs and pages without any such elements.
LABELLED_BLOCKS = [
    (9, 0.0, 0, 0.0, 60, 0.0, 1, 0, 1), (1, 0.0, 45, 0.0, 38, 0.0, 1, 0, 1), (120, 0.02, 9, 0.0, 80, 0.1, 1, 0, 1),
    (3, 1.0, 50, 0.0, 44, 0.0, 1, 0, 1), (2, 0.0, 1, 0.0, 0, 0.0, 1, 0, 1), (35, 0.4, 22, 0.0, 6, 0.0, 1, 0, 1),
    (14, 0.0, 3, 1.0, 9, 0.0, 0, 1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (55, 0.0, 80, 0.0, 4, 1.0, 0, 1, 0),
    (25, 0.0, 70, 0.0, 31, 0.0, 1, 1, 0), (12, 0.3, 90, 0.0, 75, 0.0, 1, 1, 0), (2, 1.0, 64, 0.0, 2, 1.0, 1, 1, 0),
    (8, 0.0, 1, 1.0, 95, 0.0, 0, 0, 1), (70, 0.0, 8, 0.0, 52, 0.05, 0, 0, 1), (40, 0.1, 66, 0.0, 3, 1.0, 0, 0, 1),
    (5, 0.0, 48, 0.0, 57, 0.0, 0, 0, 1), (28, 0.0, 5, 0.0, 2, 1.0, 0, 0, 1), (33, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (2, 1.0, 2, 1.0, 3, 1.0, 0, 0, 0), (4, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0), (16, 0.9, 3, 1.0, 5, 1.0, 0, 0, 0),
    (3, 1.0, 40, 0.0, 2, 1.0, 0, 0, 0), (4, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), (3, 0.0, 4, 1.0, 0, 0.0, 0, 0, 0),
    (2, 1.0, 2, 1.0, 3, 1.0, 1, 0, 1), (4, 1.0, 0, 0.0, 2, 1.0, 1, 0, 1), (16, 0.9, 3, 1.0, 5, 1.0, 1, 0, 1),
    (4, 0.0, 2, 1.0, 3, 1.0, 1, 0, 1), (3, 0.0, 4, 1.0, 0, 0.0, 1, 0, 1), (5, 0.6, 61, 0.0, 70, 0.0, 1, 0, 1),
    (6, 0.0, 1, 1.0, 2, 1.0, 1, 0, 1), (30, 0.8, 2, 1.0, 60, 0.0, 1, 0, 1),
    (30, 0.8, 2, 1.0, 60, 0.0, 0, 0, 0), (5, 0.6, 61, 0.0, 70, 0.0, 0, 0, 0), (6, 0.0, 1, 1.0, 2, 1.0, 0, 0, 0),
]


def learn_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | float:
    """A decision tree by Gini impurity: (feature, threshold, tree up to it, tree above it), or a share."""
    share = float(labels.mean())
    best = (share * (1 - share) * len(labels) - 1e-9, None, None)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            cost = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if cost < best[0]:
                best = (cost, feature, threshold)
    _, feature, threshold = best
    if feature is None:
        return share
    low = rows[:, feature] <= threshold
    return feature, threshold, learn_tree(rows[low], labels[low]), learn_tree(rows[~low], labels[~low])


def judge(tree: tuple | float, rows: np.ndarray) -> np.ndarray:
    """Share of main text among the labelled blocks that the tree holds alike, for each row."""
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree)
    feature, threshold, low, high = tree
    return np.where(rows[:, feature] <= threshold, judge(low, rows), judge(high, rows))


def text_blocks(html: str) -> list[tuple[str, int, float, int, int]]:
    """Blocks in page order: text, words, link density, and whether an article or surroundings enclose it."""
    blocks, parts, linked = [], [], []
    stack: list[tuple[str, bool, bool]] = []
    link = False

    def close() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                n, inside, aside = text.count(" ") + 1, any(s[1] for s in stack), any(s[2] for s in stack)
                blocks.append((text, n, min(1.0, len(unescape(" ".join(linked)).split()) / n), int(inside), int(aside)))
            parts.clear()
            linked.clear()

    at = 0
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            if link:
                linked.append(parts[-1])
        at = m.end()
        name = m[3]
        if name is None:
            continue
        name = name.lower()
        if name == "a":
            link = not m[2]
        if name == "br":
            parts.append(" ")
        if name in INLINE and not (m[4] and _hinted(m[4])) and not (m[2] and any(s[0] == name for s in stack)):
            continue
        close()
        if m[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
        elif name not in VOID and not m[4].endswith("/"):
            if name == "p" and stack and stack[-1][0] == "p":
                stack.pop()
            if name == "body":
                stack.clear()  # an unclosed head ends here
            inside = name in INSIDE_TAGS
            aside = name in ASIDE_TAGS and not (name == "header" and any(s[1] for s in stack))
            stack.append((name, inside, not inside and name not in ("body", "html") and (aside or _hinted(m[4]))))
    parts.append(html[at:])
    close()
    return blocks


def _hinted(attributes: str) -> bool:
    """Whether a class, id or role names surroundings."""
    if "=" not in attributes:
        return False
    for _, value in _NAMED.findall(attributes):
        for name in value.lower().strip("\"'").split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            if words & ASIDE_WORDS or (words & MAYBE_WORDS and words <= MAYBE_WORDS | PART_WORDS):
                return True
    return False


def main_text(pages: pd.Series, tree: tuple | float) -> pd.Series:
    """The main text of each page; all blocks of a batch are judged together."""
    found = [text_blocks(html) if html else [] for html in pages]
    rows = []
    for blocks in found:
        edge = ("", 0, 0.0, None, None)
        for before, own, after in zip([edge, *blocks], blocks, [*blocks[1:], edge], strict=False):
            # a menu before an article is no neighbour of its heading
            near = [b[1:3] if b[3:] == own[3:] else edge[1:3] for b in (before, after)]
            rows.append((*own[1:3], *near[0], *near[1], *own[3:]))
    kept = iter((judge(tree, np.array(rows, dtype=float)) >= 0.5).tolist() if rows else [])
    return pd.Series(["\n".join([b[0] for b in blocks if next(kept)]) for blocks in found], dtype=object)


def extract_main_text(pages: DataFrame, html_col: str = "html", labelled: list[tuple] = LABELLED_BLOCKS) -> DataFrame:
    """Add ``text`` to ``pages``, which replaces a column of that name.

    White space inside a block becomes one space, character references are decoded, and the kept blocks are
    joined by line feeds in page order. A null or empty page, and one without main text, has an empty text. Rows that
    repeat a page are judged alike, and long pages are read as a whole.
    ``labelled`` are the blocks that the decision tree learns from.
    """
    ship_package(pages.sparkSession)
    table = np.array(labelled, dtype=float)
    tree = learn_tree(table[:, :-1], table[:, -1])

    def extract(html: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in html:
            yield main_text(part, tree)

    return pages.withColumn("text", F.pandas_udf(extract, "string")(F.col(html_col)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(read(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
