"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of style nodes: element paths
with their classes.  Each page shows, from the leaves upwards, what every
branch holds: its layout (the elements inside, in order) and its content (their
text).  The importance of a node is the entropy of what it shows across pages:
of the text for a leaf, of layout and text, half each, for a branch.  A branch
that looks alike everywhere carries the site's furniture, not its articles.
Such branches are removed from each page, together with elements whose markup
already names them as furniture.  Copies of a page count once, so that an
article does not look like furniture because it was copied often.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltext.llm.tables import batches_of, rows_of
from voltext.session import stored

#: The rest of a tag up to its end.  Quotes enclose a value only right after an equals sign.
ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
#: Elements without readable text, dropped with all they hold.
SILENT = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|title|select|textarea|button)(?=[\s/>])"
    + ATTRIBUTES
    + r"(?:(?<=/)>|>.*?(?:</\1\s*>|$)|$)",
    re.S | re.I,
)
TAG = re.compile(rf"<(/?)([a-zA-Z][\w:-]*)({ATTRIBUTES})(?:>|$)|<[!?][^>]*(?:>|$)")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CONTAINERS = frozenset("article main section div nav header footer aside form ul ol dl table blockquote figure body html head".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr figcaption caption address details summary".split())
FURNITURE = frozenset("nav footer aside head menu dialog".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|comments?|replies|sidebar|menu|nav\w*|footer|header"
    r"|breadcrumbs?|related|share|social|subscribe|newsletter|popup|modal|login|search|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
#: A class or id that begins so names reader comments, not a layout that has some.
COMMENT_NAMES = re.compile(r"(?:^|\s)(?:comments?|replies|disqus)(?!-open|-closed)(?:$|[\s_-])", re.I)
#: Numbers in a class or id belong to one page or item, not to the style.
NUMBER = re.compile(r"\d+")
#: Elements nested deeper, as after many unclosed tags, belong to the branch at this depth.
DEEPEST = 200


class Block(NamedTuple):
    """A stretch of text with its style path, whether its markup says furniture,
    whether it lies in an article, and the branches around it: number on the
    page and style path, outermost first."""

    path: str
    furniture: bool
    article: bool
    branches: tuple[tuple[int, str], ...]
    text: str


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order.

    Layout wrappers have names like sidebars, and forms can hold whole pages.  So
    a name or a form does not make a branch furniture if the branch holds an
    article, a main element or most of the text.  Reader comments can be longer
    than the article: branches named so, and articles inside an article, stay
    only if the page has no other text.
    """
    page = SILENT.sub(" ", page)
    # The branches that a name or a form marks are numbered; each block knows those around it.
    stack: list[tuple[str, str, bool, bool, tuple[int, ...], tuple[tuple[int, str], ...]]] = [("", "", False, False, (), ())]
    blocks: list[tuple[Block, tuple[int, ...]]] = []
    marked, unmarked, comments = 0, set(), set()
    opened = 0
    pieces: list[str] = []
    leaf, at = "", 0

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            _, path, furniture, article, marks, branches = stack[-1]
            blocks.append((Block(f"{path}/{leaf}", furniture, article, branches, text), marks))

    for match in TAG.finditer(page):
        pieces.append(page[at : match.start()])
        at = match.end()
        ending, tag, rest = match[1], (match[2] or "").lower(), match[3] or ""
        if tag == "br":
            pieces.append(" ")
        if tag not in BLOCKS:
            continue
        close()
        leaf = "" if ending else tag
        if tag not in CONTAINERS:
            continue
        if ending:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if depth:
                del stack[depth:]
        elif not rest.endswith("/"):
            _, path, furniture, article, marks, branches = stack[-1]
            names = " ".join("".join(found) for found in NAMES.findall(rest))
            inner = tag == "article" and any(above[0] == "article" for above in stack)
            if not furniture and tag in ("main", "article") and not inner:
                unmarked.update(marks)
            article = article or tag in ("article", "main")
            furniture = furniture or tag in FURNITURE or (tag == "header" and not article)
            named = tag not in ("body", "html", "article", "main") and FURNITURE_NAMES.search(names)
            if inner or named and COMMENT_NAMES.search(names):
                comments.add(marked)
            if inner or tag == "form" or named:
                marks = (*marks, marked)
                marked += 1
            if len(branches) < DEEPEST:
                path = f"{path}/{tag}.{NUMBER.sub('0', names)}" if names else f"{path}/{tag}"
                opened += 1
                branches = (*branches, (opened, path))
            stack.append((tag, path, furniture, article, marks, branches))
        leaf = ""
    pieces.append(page[at:])
    close()
    sizes: Counter[int] = Counter()
    for block, marks in blocks:
        if not block.furniture:
            sizes.update(dict.fromkeys((*marks, -1), len(block.text)))
    unmarked.update(mark for mark, size in sizes.items() if 2 * size > sizes[-1])
    unmarked.difference_update(mark for mark in comments if sizes[mark] < sizes[-1])
    return [block._replace(furniture=block.furniture or not unmarked.issuperset(marks)) for block, marks in blocks]


def main_text(page: str | None, dull: set[str]) -> str:
    """The blocks that are neither furniture nor in a dull branch.  If most of
    that text lies in articles, only their blocks count; a few teasers marked up
    as articles do not replace the text around them."""
    blocks = [block for block in page_blocks(page or "") if not block.furniture and block.path not in dull]
    if dull:
        blocks = [block for block in blocks if not any(path in dull for _, path in block.branches)]
    if 2 * sum(len(block.text) for block in blocks if block.article) > sum(len(block.text) for block in blocks):
        blocks = [block for block in blocks if block.article]
    return "\n\n".join(block.text for block in blocks)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - 2**63


def style_nodes(page: str) -> Counter[tuple[str, str, int]]:
    """What each style node of a page shows: path, kind (``text`` or ``layout``)
    and hash, with how often it does.

    A branch shows the texts and the elements of all blocks in it.  Branches
    that lie in an article or hold one are left to their leaves: articles are
    what a site may well show on several pages.
    """
    nodes: Counter[tuple[str, str, int]] = Counter()
    texts: dict[tuple[int, str], list[int]] = {}
    layouts: dict[tuple[int, str], list[str]] = {}
    storied: set[tuple[int, str]] = set()
    for block in page_blocks(page):
        if block.furniture:
            continue
        content = _hash(block.text)
        nodes[block.path, "text", content] += 1
        if block.article:
            storied.update(block.branches)
            continue
        for branch in block.branches:
            texts.setdefault(branch, []).append(content)
            layouts.setdefault(branch, []).append(block.path)
    for branch in texts.keys() - storied:
        nodes[branch[1], "text", _hash(repr(texts[branch]))] += 1
        nodes[branch[1], "layout", _hash(repr(layouts[branch]))] += 1
    return nodes


def _style_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [(name, pa.string()) for name in ("host", "path", "kind")]
    schema = pa.schema([*names, *((name, pa.int64()) for name in ("content", "body", "times"))])

    def rows() -> Iterator[tuple]:
        for host, page in rows_of(batches, "host", "html"):
            nodes = style_nodes(page or "")
            body = _hash(repr(sorted(nodes.items())))
            for (path, kind, content), times in nodes.items():
                yield host, path, kind, content, body, times

    return batches_of(rows(), schema)


def node_importance(pages: DataFrame, doubt: int = 2) -> DataFrame:
    """The importance of every style node, from 0 to 1: host, path, importance.

    It is the entropy of what the node shows, relative to the largest possible:
    sum(n_c * ln(n / n_c)) / (n * ln(n)), where n_c of its n showings are the
    same.  ``doubt`` showings unlike all others are added to each node, so that
    a few equal ones on a small site prove nothing yet.  Branches take the mean
    of layout and text.  Pages that show the same count once.
    """
    contents = pages.mapInArrow(
        _style_contents, "host string, path string, kind string, content long, body long, times long"
    )
    once = contents.groupBy("host", "path", "kind", "content", "body").agg(F.first("times").alias("times"))
    counts = once.groupBy("host", "path", "kind", "content").agg(F.sum("times").alias("same"))
    kinds = counts.groupBy("host", "path", "kind").agg(
        (F.sum("same") + doubt).alias("n"), F.sum(F.col("same") * F.ln("same")).alias("repeats")
    )
    return kinds.groupBy("host", "path").agg(F.avg(1 - F.col("repeats") / (F.col("n") * F.ln("n"))).alias("importance"))


def dull_branches(pages: DataFrame, importance: float) -> DataFrame:
    """Per host the style paths of less than this importance: host, dull."""
    dull = node_importance(pages).where(F.col("importance") < importance)
    return dull.groupBy("host").agg(F.collect_list("path").alias("dull"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def rows() -> Iterator[tuple]:
        for page_id, url, page, dull in rows_of(batches, "page_id", "url", "html", "dull"):
            text = main_text(page, set(dull or ()))
            yield page_id, url, text, len(text)

    return batches_of(rows(), schema, 2000)


def extract_main_text(pages: DataFrame, importance: float = 0.3) -> DataFrame:
    """Per page: page_id, url, text (blocks joined by a blank line, empty if
    there are none) and n_chars.  Null html gives an empty text; pages without
    a url form a site of their own."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host")
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host)
    # Stored, so that the join can split the pages of a very large site.
    dull = stored(dull_branches(own, importance), "dull-branches")
    return own.join(dull, "host", "left").select("page_id", "url", "html", "dull").mapInArrow(
        _texts, "page_id long, url string, text string, n_chars long"
    )
