"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree whose nodes are chains of elements with their
classes.  Entropy over those pages says how much a node matters: that of its presentation (the
elements it is built from) and that of its content (the texts it holds), whichever is higher.
Both are low for what hardly differs from page to page.  A node is removed where it matters far
less than the host's text does on average, so pages that are copies of each other keep their text.

Marks in a page are further evidence.  Menus, adverts, forms, comments and the like differ from
page to page as much as articles do, so unmistakable ones are left out whatever their entropy.
A name that may mean something else, such as ``share-price``, only raises what a node needs.
Text in a marked article is taken for the main text unless more text that matters lies outside:
such an article is a teaser.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import stored

#: Texts that a node is assumed to have had before, all different: a few equal ones prove little.
EARLIER_TEXTS = 2
#: Importance that a node needs, as a share of the average on its host.
LEAST_IMPORTANCE = 0.3
#: The same for a node whose name hints at something other than main text.
LEAST_DOUBTFUL = 0.8

_RAW = "script|style|noscript|template|textarea|title|iframe|svg|select|button"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<more>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>|<[a-zA-Z/!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements that hold running text; without a name they belong to the node around them.
_TEXTS = frozenset("address blockquote center dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary tbody tfoot thead tr".split())
#: Elements that start and end a block of text.
_BLOCKS = _TEXTS | frozenset(
    "article aside body details dialog div dl fieldset figure footer form header hr html main menu nav ol section table ul".split()
)
_GAPS = frozenset(["br", "td", "th"])
#: Elements that never hold main text.
_ASIDE_TAGS = frozenset(["nav", "footer", "aside", "menu", "dialog", "head"])
#: Words that make any class name, id or role one of a branch without main text.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comments consent cookies footer nav navbar navigation newsletter"
    " pagination sidebar sponsored toolbar".split()
)
#: Words that do so alone, or beside words of these lists only.
_DOUBTFUL_WORDS = frozenset(
    "alert banner comment cookie disclaimer form login menu notice notices pager popup promo reactions related respond search"
    " share sharing social sponsor subscribe widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box btn button buttons card col column container content entry footer group header icons"
    " inner item items left links list main outer page panel post posts reader right row section site text top user wrap wrapper".split()
)
_TOPS = frozenset(["header", "masthead", "topbar", "contentinfo"])
_ARTICLES = frozenset(["article", "main"])


@dataclass(slots=True)
class _Element:
    """An open element: its node in the tree and what the marks around it say."""

    tag: str = ""
    node: int = 0
    aside: bool = False
    in_form: bool = False
    doubtful: bool = False
    article: bool = False
    owns_node: bool = True
    has_text: bool = False
    children: list[str] = field(default_factory=list)


def _node(parent: int, label: str) -> int:
    return int.from_bytes(hashlib.blake2b(b"%d " % parent + label.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _meaning(names: list[str]) -> tuple[bool, bool]:
    """Whether names mark a branch without main text, and whether they only hint at one."""
    doubtful = False
    for name in names:
        words = {w for w in re.split(r"[_-]+", name) if w and not any(c.isdigit() for c in w)}
        if words & _ASIDE_WORDS:
            return True, False
        if words & _DOUBTFUL_WORDS:
            if words <= _DOUBTFUL_WORDS | _LAYOUT_WORDS:
                return True, False
            doubtful = True
    return False, doubtful


def _enter(tag: str, more: str, around: _Element) -> _Element:
    """The element that a start tag opens inside another one."""
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(more)).lower().split() if more else []
    if not names and tag in _TEXTS:
        return _Element(tag, around.node, around.aside, around.in_form, around.doubtful, around.article, owns_node=False)
    named_aside, doubtful = _meaning(names)
    words = {word for name in names for word in re.split(r"[_-]+", name)}
    top = not around.article and (tag in _TOPS or bool(words & _TOPS))
    aside = around.aside or tag in _ASIDE_TAGS or named_aside or top
    starts = not aside and (tag in _ARTICLES or "main" in names)
    label = re.sub(r"\d+", "", " ".join([tag, *names]))
    in_form = (around.in_form or tag == "form") and not starts
    return _Element(tag, _node(around.node, label), aside, in_form, around.doubtful or doubtful, around.article or starts)


def text_blocks(page: str) -> tuple[list[tuple[int, str, bool, bool]], list[tuple[int, int, bool]]]:
    """The texts of a page and how their nodes are built.

    Texts are (tree node, text, in a marked article, name is doubtful), in page order; presentations
    are (tree node, checksum of the elements in it, in a marked article).
    """
    texts: list[tuple[int, str, bool, bool]] = []
    presentations: list[tuple[int, int, bool]] = []
    parts: list[str] = []
    stack = [_Element()]

    def end_block() -> None:
        here = stack[-1]
        if parts and not here.aside and not here.in_form:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                texts.append((here.node, text, here.article, here.doubtful))
                here.has_text = True
        parts.clear()

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            if not element.has_text:
                continue
            if element.owns_node:
                presentations.append((element.node, zlib.crc32(" ".join(element.children).encode("utf-8", "replace")), element.article))
            elif stack:
                stack[-1].has_text = True

    def leave(tag: str) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag == tag:
                close(depth)
                return
            if tag in ("p", "li") and stack[depth].tag not in ("p", "li"):
                return

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in _GAPS:
            parts.append(" ")
        if tag not in _BLOCKS:
            continue
        end_block()
        if token["end"]:
            leave(tag)
            continue
        if tag in ("p", "li"):
            leave(tag)
        stack[-1].children.append(tag)
        if tag != "hr":
            stack.append(_enter(tag, token["more"], stack[-1]))
    if at < len(page):
        parts.append(page[at:])
    end_block()
    close(0)
    return texts, presentations


_TEXT_TYPE = pa.list_(pa.struct([("node", pa.int64()), ("text", pa.string()), ("marked", pa.bool_()), ("doubtful", pa.bool_())]))
_PRESENTATION_TYPE = pa.list_(pa.struct([("node", pa.int64()), ("built", pa.int64()), ("marked", pa.bool_())]))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parsed = [text_blocks(page or "") for page in batch.column(batch.num_columns - 1).to_pylist()]
        texts = [[dict(zip(("node", "text", "marked", "doubtful"), t)) for t in page] for page, _ in parsed]
        built = [[dict(zip(("node", "built", "marked"), p)) for p in page] for _, page in parsed]
        columns = [*batch.columns[:-1], pa.array(texts, _TEXT_TYPE), pa.array(built, _PRESENTATION_TYPE)]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "blocks", "presentations"])


def _unimportant(features: DataFrame) -> DataFrame:
    """Nodes (host, node, doubtful) that matter far less than their host's text does on average.

    ``features`` has a row per text and per presentation of a node: host, node, marked, doubtful,
    is_text and a checksum.  Text in marked articles is compared with such text only.
    """
    node = ["host", "node", "marked"]
    counts = features.groupBy(*node, "is_text", "feature").agg(F.count("*").alias("n"), F.max("doubtful").alias("doubtful"))
    # Entropy as a share of its maximum, with the earlier texts counted as different ones.
    total = F.col("total") + EARLIER_TEXTS
    entropies = (
        counts.groupBy(*node, "is_text")
        .agg(F.sum("n").alias("total"), F.sum(F.col("n") * F.log("n")).alias("repeats"), F.max("doubtful").alias("doubtful"))
        .withColumn("entropy", 1 - F.col("repeats") / (total * F.log(total)))
    )
    importance = entropies.groupBy(*node).agg(
        F.max("entropy").alias("importance"), F.max("doubtful").alias("doubtful"), F.sum(F.when(F.col("is_text"), F.col("total"))).alias("texts")
    )
    average = importance.groupBy("host", "marked").agg((F.sum(F.col("importance") * F.col("texts")) / F.sum("texts")).alias("average"))
    least = F.when(F.col("doubtful"), LEAST_DOUBTFUL).otherwise(LEAST_IMPORTANCE)
    return importance.join(average, ["host", "marked"]).filter(F.col("importance") < least * F.col("average")).select("host", "node")


def main_text(pages: DataFrame, id_column: str, url_column: str, html_column: str) -> DataFrame:
    """The main text of every page: its blocks in page order, one per line.

    Returns the id and url columns, ``text`` and ``n_chars``.  White space inside a block becomes
    one space and character references are decoded.  Null and empty pages have an empty text.
    Pages without a url are trees of their own host "".  Other columns are ignored; repeated rows
    are pages of their own.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).cast("string").alias("html"))
    blocks = "blocks array<struct<node:bigint,text:string,marked:boolean,doubtful:boolean>>"
    built = "presentations array<struct<node:bigint,built:bigint,marked:boolean>>"
    schema = f"row bigint, id {rows.schema['id'].dataType.simpleString()}, url {rows.schema['url'].dataType.simpleString()}, {blocks}, {built}"
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "id", "url", "html")
    parsed = stored(numbered.mapInArrow(_parse, schema), "page-blocks")

    host = F.lower(F.coalesce(F.regexp_extract(F.col("url").cast("string"), "^[a-zA-Z]+://([^/?#]*)", 1), F.lit("")))
    texts = parsed.select("row", host.alias("host"), F.inline("blocks"))
    features = texts.select("host", "node", "marked", "doubtful", F.lit(True).alias("is_text"), F.xxhash64("text").alias("feature")).unionByName(
        parsed.select(host.alias("host"), F.inline("presentations")).select(
            "host", "node", "marked", F.lit(False).alias("doubtful"), F.lit(False).alias("is_text"), F.col("built").alias("feature")
        )
    )
    dull = stored(_unimportant(features), "page-dull-nodes")
    dropped = stored(
        texts.select("row", "host", "node").join(dull, ["host", "node"]).groupBy("row").agg(F.collect_set("node").alias("dull")), "page-dropped"
    )

    def kept(marked: bool):
        wanted = F.filter(
            "blocks", lambda b: (b["marked"] == marked) & (F.col("dull").isNull() | ~F.array_contains("dull", b["node"]))
        )
        return F.array_join(F.transform(wanted, lambda b: b["text"]), "\n")

    both = parsed.join(dropped, "row", "left").select("id", "url", kept(True).alias("article"), kept(False).alias("rest"))
    text = F.when(F.length("article") >= F.length("rest"), F.col("article")).otherwise(F.col("rest"))
    return both.select(F.col("id").alias(id_column), F.col("url").alias(url_column), text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
