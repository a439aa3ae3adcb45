"""The main text of web pages by wrapper induction.

A page is read as a tree of its block elements, in which sibling elements with one
label (the tag and what a class, id or role calls it) are one node. The trees of a
host's pages are aligned by simple tree matching and merged into one wrapper, whose
nodes are slots. Text that a slot repeats on nearly all pages belongs to the
template. What varies is content, except in slots that are marked as menus, adverts,
comments and the like, or that hold little but links. If the wrapper has an article,
only its slots count.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_bayes.llm.tables import in_small_batches, small, stored
from corpus_bayes.llm.url_filters import split_url

#: Elements that begin and end blocks of text; all others stand within one.
BLOCKS = frozenset("""html head title body main article section nav menu header footer aside div p h1 h2 h3 h4 h5 h6
    ul ol li dl dt dd table caption thead tbody tfoot tr th td blockquote pre figure figcaption address hr
    form fieldset legend button details summary dialog center""".split())
#: Elements that end an open one when they begin.
_ITEMS, _CELLS = frozenset(["li", "p"]), frozenset(["td", "th", "p"])
ENDS = {tag: frozenset(["p"]) for tag in BLOCKS} | {
    "li": _ITEMS, "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]),
    "td": _CELLS, "th": _CELLS, "tr": _CELLS | {"tr"}, "body": frozenset(["head", "title"]),
}
#: Elements that hold no content, and words that name such parts of a page.
FURNITURE_TAGS = frozenset("head title nav menu header footer aside form button dialog".split())
FURNITURE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer header menu nav navbar navigation newsletter notice pagination popup promo promotion
    related reply sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
COMMENT_WORDS = frozenset(["comment", "comments", "reply"])
CONTENT_TAGS = ("article", "main")
#: Nodes deeper than this count as their ancestor at this depth.
DEPTH = 60
#: Wrappers merged in one task at most.
MERGED = 256
#: A text is the template's if so many pages and this share of a host's have it.
PAGES, SHARE = 10, 0.8
#: Share of linked characters above which a slot is a menu.
LINKED = 0.7

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|math|select|textarea|object|video|audio|canvas)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+')*+|[^<>]*+)>"
    r"|<[!?/][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.IGNORECASE)
SPACE = re.compile(r"[\x20\x09-\x0D]+")

#: A tree as (parent, label) of its nodes, parents first; node 0 is the page.
Tree = list[tuple[int, str]]
PARSED = "page_id long, url string, host string, shape string, blocks array<struct<slot int, linked int, text string>>"


@lru_cache(100_000)
def label(tag: str, attributes: str) -> str:
    """The tag, with the word for page furniture that its attributes hold, if any.
    Those of a whole page say what else is on it; an article can be a comment."""
    if attributes and tag not in ("html", "body", "main"):
        words = COMMENT_WORDS if tag == "article" else FURNITURE_WORDS
        for value in NAMES.findall(attributes):
            for name in "".join(value).lower().split():
                parts = re.split(r"[-_]+", name)
                if parts[0] not in ("has", "with", "no") and not words.isdisjoint(parts):
                    return f"{tag}.{next(p for p in parts if p in words)}"
    return tag


def parse(page: str) -> tuple[Tree, list[tuple[int, int, str]]]:
    """A page's tree and its blocks of text: node, linked characters and text."""
    nodes: Tree = [(0, "")]
    children: dict[tuple[int, str], int] = {}
    blocks, parts, open_tags, path, count = [], [], [], [0], {}
    linked = in_link = at = 0

    def flush():
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip(" ")
        if text:
            blocks.append((path[-1], min(linked, len(text)), text))
        parts.clear()
        linked = 0

    def close():
        count[open_tags.pop()] -= 1
        path.pop()

    for tag in MARKUP.finditer(page):
        start = tag.start()
        if start > at:
            parts.append(page[at:start])
            linked += in_link * (start - at)
        at, name = tag.end(), tag[3]
        if name is None:
            continue
        name = name.lower()
        if name not in BLOCKS:
            if name == "a":
                in_link = not tag[2]
            elif name == "br":
                parts.append(" ")
            continue
        flush()
        if tag[2]:
            if count.get(name):
                while open_tags[-1] != name:
                    close()
                close()
            continue
        ends = ENDS[name]
        while open_tags and open_tags[-1] in ends:
            close()
        if name == "hr":
            continue
        key = path[-1], label(name, tag[4])
        if len(path) <= DEPTH and key not in children:
            children[key] = len(nodes)
            nodes.append(key)
        path.append(children[key] if len(path) <= DEPTH else path[-1])
        open_tags.append(name)
        count[name] = count.get(name, 0) + 1
    parts.append(page[at:])
    flush()
    return nodes, blocks


def _children(tree: Tree) -> list[list[int]]:
    out = [[] for _ in tree]
    for node, (parent, _) in enumerate(tree[1:], 1):
        out[parent].append(node)
    return out


def match(a: Tree, b: Tree) -> dict[int, int]:
    """Simple tree matching: the nodes of ``b`` that have a counterpart in ``a``,
    so that parents and the order of siblings agree and the most nodes match."""
    below_a, below_b, sizes = _children(a), _children(b), {}

    def table(x: int, y: int) -> list[list[int]]:
        rows = [[0] * (len(below_b[y]) + 1)]
        for i in below_a[x]:
            row = [0]
            for k, j in enumerate(below_b[y]):
                row.append(max(rows[-1][k + 1], row[k], rows[-1][k] + size(i, j)))
            rows.append(row)
        return rows

    def size(x: int, y: int) -> int:
        if a[x][1] != b[y][1]:
            return 0
        if (x, y) not in sizes:
            sizes[x, y] = table(x, y)[-1][-1] + 1
        return sizes[x, y]

    found, waiting = {0: 0}, [(0, 0)]
    while waiting:
        x, y = waiting.pop()
        rows, i, k = table(x, y), len(below_a[x]), len(below_b[y])
        while i and k:
            if rows[i][k] == rows[i - 1][k]:
                i -= 1
            elif rows[i][k] == rows[i][k - 1]:
                k -= 1
            else:
                i, k = i - 1, k - 1
                found[below_b[y][k]] = below_a[x][i]
                waiting.append((below_a[x][i], below_b[y][k]))
    return found


def merge(wrapper: Tree, tree: Tree) -> Tree:
    """The wrapper with the nodes of ``tree`` that have no counterpart in it, each
    after the sibling it follows."""
    found, below, beneath = match(wrapper, tree), _children(wrapper), _children(tree)
    labels = [name for _, name in wrapper]
    for node in range(len(tree)):  # parents come first
        last = None
        for child in beneath[node]:
            if child not in found:
                found[child] = len(labels)
                labels.append(tree[child][1])
                below.append([])
                siblings = below[found[node]]
                siblings.insert(siblings.index(last) + 1 if last is not None else 0, found[child])
            last = found[child]
    merged, waiting = [(0, "")], [(0, 0)]
    for node, number in waiting:
        for child in below[node]:
            waiting.append((child, len(merged)))
            merged.append((number, labels[child]))
    return merged


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks_type = pa.list_(pa.struct([("slot", pa.int32()), ("linked", pa.int32()), ("text", pa.string())]))
    for batch in batches:
        shapes, found = [], []
        for page in batch["html"].to_pylist():
            tree, blocks = parse(page or "")
            shapes.append(json.dumps(tree, separators=(",", ":")))
            found.append([{"slot": s, "linked": n, "text": t} for s, n, t in blocks])
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], batch["host"], pa.array(shapes, pa.string()), pa.array(found, blocks_type)],
            ["page_id", "url", "host", "shape", "blocks"],
        )


def induce(shapes: DataFrame) -> DataFrame:
    """``shapes (host, shape)`` merged into one wrapper per host, at most about
    ``MERGED`` at a time, until no host has more than one."""
    def merged(part: pd.DataFrame) -> pd.DataFrame:
        trees = [[tuple(node) for node in json.loads(s)] for s in sorted(part["shape"], key=lambda s: (-len(s), s))]
        wrapper = trees[0]
        for tree in trees[1:]:
            wrapper = merge(wrapper, tree)
        return pd.DataFrame({"host": part["host"][:1], "shape": json.dumps(wrapper, separators=(",", ":"))})

    while (most := shapes.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        part = F.pmod(F.xxhash64("shape"), F.lit(-(-most // MERGED)))
        shapes = stored(shapes.groupBy("host", part.alias("part")).applyInPandas(merged, "host string, shape string"), "wrappers")
    return shapes


def _in_article(wrapper: Tree) -> tuple[list[bool], list[bool]]:
    """For each slot whether it is page furniture, and whether it is in an article."""
    furniture, article = [False], [False]
    for parent, name in wrapper[1:]:
        tag, _, word = name.partition(".")
        own = tag in FURNITURE_TAGS and not (tag == "header" and article[parent] and not word)
        furniture.append(furniture[parent] or own or bool(word))
        article.append(article[parent] or tag in CONTENT_TAGS)
    return furniture, article


def _content(part: pd.DataFrame) -> pd.DataFrame:
    """For each shape of one wrapper its slots, and which of its nodes hold content
    as far as their names tell."""
    out = []
    for host, shape, wrapper in zip(part["host"], part["shape"], part["wrapper"], strict=True):
        tree, slots = json.loads(shape), [tuple(node) for node in json.loads(wrapper)]
        found = match(slots, [tuple(node) for node in tree])
        furniture, article = _in_article(slots)
        here = any(article[found[i]] and not furniture[found[i]] for i in range(len(tree)))
        out.append((host, shape, [found[i] for i in range(len(tree))],
                    [not furniture[found[i]] and (article[found[i]] or not here) for i in range(len(tree))], [article[found[i]] for i in range(len(tree))]))
    return pd.DataFrame(out, columns=["host", "shape", "slots", "content", "article"])


def extract(pages: DataFrame) -> DataFrame:
    """``pages (page_id, url, html)`` as page_id, url and ``text``: the blocks of the
    main text in page order, one per line, white space within a block as one space.

    Pages without html give an empty text. Pages of which nothing but template text
    would be left keep it, since their host may hold copies of one article. Other
    columns are left out."""
    pages = in_small_batches(pages.select("page_id", "url", "html", split_url(F.col("url"))[0].alias("host")))
    parsed = stored(pages.mapInArrow(_parsed, PARSED), "parsed-pages")
    shapes = stored(parsed.groupBy("host", "shape").agg(F.count("*").alias("pages")), "shapes")
    wrappers = induce(shapes.select("host", "shape")).withColumnRenamed("shape", "wrapper")
    columns = "host string, shape string, slots array<int>, content array<boolean>, article array<boolean>"
    aligned = stored(shapes.select("host", "shape").join(wrappers, "host").mapInPandas(lambda parts: map(_content, parts), columns), "aligned")

    text = F.array_distinct(F.transform("blocks", lambda b: F.struct(
        F.get("slots", b["slot"]).alias("slot"), F.xxhash64(b["text"]).alias("hash"), b["linked"].alias("linked"), F.length(b["text"]).alias("length"))))
    seen = parsed.join(small(aligned, 2_000), ["host", "shape"]).select("host", F.inline(text))
    sums = [F.sum(c).alias(c) for c in ("linked", "length")]
    seen = seen.groupBy("host", "slot", "hash").agg(F.count("*").alias("on"), *sums)
    n_pages = shapes.groupBy("host").agg(F.sum("pages").alias("pages"))
    constant = F.when((F.col("on") >= PAGES) & (F.col("on") >= SHARE * F.col("pages")), F.struct("slot", "hash"))
    slots = seen.join(n_pages, "host").groupBy("host", "slot").agg(F.collect_set(constant).alias("template"), *sums)
    menu = F.when(F.col("linked") > LINKED * F.col("length"), F.col("slot"))
    hosts = slots.groupBy("host").agg(F.flatten(F.collect_list("template")).alias("template"), F.collect_set(menu).alias("menus"))
    rules = stored(aligned.join(hosts, "host", "left"), "page-rules")

    kept = F.filter("blocks", lambda b: F.get("content", b["slot"]) & (F.get("article", b["slot"]) | ~F.array_contains("menus", F.get("slots", b["slot"]))))
    varying = F.filter("kept", lambda b: ~F.array_contains("template", F.struct(F.get("slots", b["slot"]).alias("slot"), F.xxhash64(b["text"]).alias("hash"))))
    found = parsed.join(small(rules, 3_000), ["host", "shape"]).withColumn("kept", kept).withColumn("varying", varying)
    blocks = F.when(F.size("varying") > 0, F.col("varying")).otherwise(F.col("kept"))
    return found.select("page_id", "url", F.array_join(F.transform(blocks, lambda b: b["text"]), "\n").alias("text"))
