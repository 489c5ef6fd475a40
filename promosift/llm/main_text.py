"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is cut into flat text blocks at its block-level tags.  Each block is
described by its word count, its link density, the same two figures of the
blocks before and after it, and where it stands: inside the page's article,
and inside a region whose tag, role or class names it a menu, advert, form,
notice, comment list and the like.  A decision tree learned from the labelled
blocks below says which blocks are main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promosift.session import ship_package, table

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "article", "aside")
# Labelled blocks: the features above, then 1 for main text.  ``links`` is the
# share of words inside links; ``article`` is 1 inside the page's article
# element, 0 outside it and 0.5 on pages that have none; ``aside`` is 1 in a
# region marked as a menu, header, footer, advert, notice, form or comments.
LABELLED_BLOCKS = (
    # pages with an article element
    (9, 0.0, 12, 0.0, 80, 0.0, 1, 0, 1), (80, 0.0, 9, 0.0, 60, 0.0, 1, 0, 1), (1, 0.0, 60, 0.0, 45, 0.0, 1, 0, 1),
    (2, 0.0, 1, 0.0, 12, 0.1, 1, 0, 1), (30, 0.2, 70, 0.0, 1, 0.0, 1, 0, 1), (4, 1.0, 30, 0.0, 55, 0.0, 1, 0, 1),
    (3, 0.0, 40, 0.0, 10, 0.0, 1, 0, 1), (7, 0.0, 1, 1.0, 9, 0.0, 1, 0, 1), (150, 0.05, 1, 1.0, 0, 0.0, 1, 0, 1),
    (6, 0.0, 1, 0.0, 1, 0.0, 1, 0, 1), (2, 0.0, 1, 0.0, 0, 0.0, 1, 0, 1), (12, 0.0, 9, 0.0, 2, 0.0, 1, 0, 1),
    (1, 0.0, 1, 1.0, 80, 0.0, 1, 0, 1), (3, 0.0, 2, 1.0, 60, 0.0, 1, 0, 1), (4, 0.0, 3, 1.0, 12, 0.0, 1, 0, 1),
    (2, 0.0, 6, 1.0, 0, 0.0, 1, 0, 1), (1, 0.0, 4, 0.8, 2, 1.0, 1, 0, 1), (5, 0.0, 2, 1.0, 1, 1.0, 1, 0, 1),
    (3, 1.0, 2, 1.0, 4, 1.0, 1, 0, 1), (2, 1.0, 3, 1.0, 1, 0.0, 1, 0, 1), (5, 0.6, 14, 0.0, 2, 1.0, 1, 0, 1),
    (12, 0.0, 1, 1.0, 9, 0.0, 1, 1, 0), (25, 0.0, 80, 0.0, 30, 0.0, 1, 1, 0), (60, 0.0, 25, 0.0, 7, 0.0, 1, 1, 0),
    (3, 1.0, 60, 0.0, 3, 1.0, 1, 1, 0), (90, 0.0, 60, 0.0, 0, 0.0, 1, 1, 0), (1, 0.0, 80, 0.0, 80, 0.0, 1, 1, 0),
    (12, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (14, 0.0, 50, 0.0, 0, 0.0, 0, 1, 0),
    (12, 0.0, 1, 1.0, 9, 0.0, 0, 0, 0), (45, 0.0, 60, 0.0, 12, 0.0, 0, 0, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0),
    (8, 0.0, 70, 0.0, 0, 0.0, 0, 0, 0), (110, 0.0, 70, 0.0, 8, 0.0, 0, 0, 0), (3, 0.7, 0, 0.0, 12, 0.0, 0, 0, 0),
    # pages without one
    (80, 0.0, 9, 0.0, 60, 0.0, 0.5, 0, 1), (60, 0.1, 80, 0.0, 45, 0.0, 0.5, 0, 1), (25, 0.0, 60, 0.0, 30, 0.0, 0.5, 0, 1),
    (9, 0.0, 1, 1.0, 80, 0.0, 0.5, 0, 1), (6, 0.0, 45, 0.0, 50, 0.0, 0.5, 0, 1), (12, 0.0, 40, 0.0, 35, 0.1, 0.5, 0, 1),
    (18, 0.1, 70, 0.0, 3, 1.0, 0.5, 0, 1), (35, 0.0, 2, 1.0, 3, 1.0, 0.5, 0, 1), (2, 0.0, 60, 0.0, 70, 0.0, 0.5, 0, 1),
    (1, 0.0, 1, 1.0, 80, 0.0, 0.5, 0, 1), (3, 0.0, 2, 1.0, 60, 0.0, 0.5, 0, 1), (2, 0.0, 6, 1.0, 45, 0.0, 0.5, 0, 1),
    (4, 0.0, 1, 1.0, 20, 0.1, 0.5, 0, 1), (5, 0.0, 3, 1.0, 30, 0.0, 0.5, 0, 1), (1, 0.0, 30, 0.9, 25, 0.0, 0.5, 0, 1),
    (15, 0.0, 0, 0.0, 0, 0.0, 0.5, 0, 1), (3, 0.0, 0, 0.0, 0, 0.0, 0.5, 0, 1), (70, 0.0, 0, 0.0, 0, 0.0, 0.5, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0.5, 0, 0), (4, 1.0, 3, 1.0, 5, 0.8, 0.5, 0, 0), (20, 0.9, 4, 1.0, 3, 1.0, 0.5, 0, 0),
    (3, 1.0, 60, 0.0, 40, 0.0, 0.5, 0, 0), (12, 0.6, 80, 0.0, 2, 1.0, 0.5, 0, 0), (5, 0.0, 3, 1.0, 0, 0.0, 0.5, 0, 0),
    (4, 0.0, 1, 1.0, 2, 1.0, 0.5, 0, 0), (80, 0.0, 9, 0.0, 60, 0.0, 0.5, 1, 0), (25, 0.0, 60, 0.0, 30, 0.0, 0.5, 1, 0),
    (9, 0.0, 1, 1.0, 80, 0.0, 0.5, 1, 0), (35, 0.0, 2, 1.0, 3, 1.0, 0.5, 1, 0),
)

# Elements whose content is never shown as text.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|math|object|select|textarea|button|title)\b[^>]*>"
    r".*?(?:</\1\s*>|\Z)", re.I | re.S)
# A quoted value may hold ">".
_TAG = re.compile(
    r"""<(/?)([a-z][a-z0-9:-]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')|=)*+)>|<[a-z/!?][^>]*(?:>|\Z)""", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE_TAGS = frozenset("nav footer aside menu dialog head".split())
_MAIN = re.compile(r"<main\b", re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# A name makes an element an aside when all its parts are known and one says so: cookie-notice
# or sidebar-left do, but has-sidebar, side-effects and share-price say something else.
_ASIDE_WORDS = (
    r"ads?|adverts?|advertisements?|advertising|banners?|sponsor|sponsored|promos?|promotions?|cookies?|consent|gdpr|notices?"
    r"|alerts?|newsletters?|subscribe|subscription|share|sharing|social|comments?|disqus|reply|replies|respond|side|sidebar|menus?|nav|navbar"
    r"|navigation|breadcrumbs?|footer|related|recommended|recommendations|widgets?|popup|modal|overlay|dialog|login|signin|signup|search"
    r"|contentinfo|complementary|masthead|topbar")
_PLACE_WORDS = (
    r"site|page|global|main|primary|secondary|left|right|top|bottom|sticky|mobile|inner|outer|list|item|items|links?|box|bar|block"
    r"|area|section|wrap|wrapper|container|content|form|buttons?|icons?|thread|unit|slot|media|posts|articles|stories|\d+")
_ASIDE_NAME = re.compile(
    rf"(?:(?:{_PLACE_WORDS})[-_]+)*(?:{_ASIDE_WORDS})(?:[-_]*\d+|[-_]+(?:{_ASIDE_WORDS}|{_PLACE_WORDS}))*"
    r"|(?:site|page|global)[-_]?header", re.I)


def _named_aside(attributes: str) -> bool:
    """Whether a class, id or role names an element as a menu, advert, comment list and the like."""
    return "=" in attributes and any(
        _ASIDE_NAME.fullmatch(name) for value in _NAMES.findall(attributes) for name in "".join(value).split())


def learn_tree(rows, depth: int = 6):
    """A binary decision tree over ``rows`` (features, then a 0/1 label), split by
    Gini impurity: nested ``(feature, threshold, below, above)`` with labels as leaves."""
    data = np.asarray(rows, float)
    y = data[:, -1]
    if depth == 0 or y.min() == y.max():
        return int(y.mean() >= 0.5)
    best = None
    for f in range(data.shape[1] - 1):
        values = np.unique(data[:, f])
        for t in (values[1:] + values[:-1]) / 2:
            low = data[:, f] < t
            impurity = sum(2 * part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, f, float(t), low)
    if best is None:
        return int(y.mean() >= 0.5)
    _, f, t, low = best
    return f, t, learn_tree(data[low], depth - 1), learn_tree(data[~low], depth - 1)


def _decide(tree, features) -> int:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] < tree[1] else tree[3]
    return tree


def text_blocks(html: str) -> list[tuple[str, float, float, int]]:
    """Flat blocks in page order: text, link density, article flag, aside flag.

    A wrapper that only its name, or a form element, makes an aside is none if
    it holds the page's main element or first article; later articles in such
    wrappers are comments or teasers.
    """
    html = _HIDDEN.sub(" ", html)
    found: list[tuple[str, float, float, int]] = []
    open_tags: list[tuple[str, int, int]] = []  # element, and around it: inside an article, inside an aside
    has_main = _MAIN.search(html) is not None
    parts: list[str] = []
    linked: list[str] = []
    in_link = has_article = False
    first_article = True
    at, inside, aside = 0, 0, 0  # aside: 1 by name or form, 2 by another element

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            n = len(unescape(" ".join(linked)).split())
            found.append((text, min(1.0, n / len(text.split())), inside, min(aside, 1)))
        parts.clear()
        linked.clear()

    for tag in _TAG.finditer(html):
        parts.append(html[at:tag.start()])
        if in_link:
            linked.append(parts[-1])
        at, name = tag.end(), (tag[2] or "").lower()
        if name in _INLINE or not name:
            if name == "a":
                in_link = not tag[1]
            elif name == "br":
                parts.append(" ")
            if not (name == "span" and _named_aside(tag[3] or "")):
                continue
        close()
        if tag[1]:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == name:
                    inside, aside = open_tags[k][1:]
                    del open_tags[k:]
                    break
        elif name not in _VOID and name not in ("p", "li", "html", "body", "span") and not tag[3].endswith("/"):
            open_tags.append((name, inside, aside))
            if name in ("article", "main"):
                if aside == 1 and (name == "main" or first_article and (inside or not has_main)):
                    aside = 0
                    open_tags = [(n, i, 0 if a == 1 else a) for n, i, a in open_tags]
                if name == "article" and not aside:
                    first_article = False
                inside, has_article = 1, True
            elif name in _ASIDE_TAGS or name == "header" and not inside:
                aside = 2
            elif name == "form" or _named_aside(tag[3] or ""):
                aside = max(aside, 1)
    parts.append(html[at:])
    if in_link:
        linked.append(parts[-1])
    close()
    return found if has_article else [(t, d, 0.5, a) for t, d, _, a in found]


def main_text(html: str | None, tree) -> str:
    """The main text's blocks, white space collapsed, joined by blank lines."""
    blocks = text_blocks(html or "")
    sizes = [(0, 0.0), *((len(t.split()), d) for t, d, _, _ in blocks), (0, 0.0)]
    kept = (
        text for k, (text, _, inside, aside) in enumerate(blocks)
        if _decide(tree, (*sizes[k + 1], *sizes[k], *sizes[k + 2], inside, aside))
    )
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, html: str = "html", labelled=LABELLED_BLOCKS) -> DataFrame:
    """``page_id`` and ``url`` of every page with its main ``text`` and ``n_chars``.

    Null, empty and text-free pages give an empty text; very long pages are
    read whole, and an empty table gives an empty one.  Character references
    are decoded, white space inside a block becomes one space, and blocks keep
    page order.  Repeated rows give repeated results; other columns are dropped.
    """
    ship_package(pages.sparkSession)
    tree = learn_tree(labelled)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), tree) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col(html).cast("string").alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def pages_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of ``root``."""
    return extract_main_text(table(spark, root, "pages"))
