"""URL filters: fixed host and path rules, and a tree of path templates.

Pages without a rule are judged by their host's path templates, which learn from
the pages' addresses and contents: those that name unwanted goods, or hold little
but symbols or links, are bad. Paths are first
counted by shape (numbers as ``<n>``), so a busy host is a few rows. Then the
tree is walked from the root: segments that vary from page to page become the
wildcard ``*``, and so do sibling branches whose labels do not differ
significantly. A template is rejected when its labelled pages are almost all
bad, with the overall share as smoothing. All of it is built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_bayes.llm.tables import small, stored

#: Levels of the tree; what is left of a deeper path is one segment of the last.
DEPTH = 8
#: A parent's segments vary if there are so many of them, and so few pages each.
VARIED, PAGES_EACH = 20, 5
#: Standard errors by which a branch must differ from its siblings to stand alone.
ERRORS = 3.0
#: Pages that the overall share of bad labels counts for in a template: a template
#: needs about nine pages, all bad, to be rejected.
SMOOTHING = 1.0
LEAST_BAD = 0.9
#: Share of letters in the characters of a page's text, and words for each link,
#: below which a page is bad.
LEAST_LETTERS, WORDS_PER_LINK = 0.7, 3
#: Words that name unwanted sites in a host or path.
BAD_WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "gambling", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")
#: What a browser does not show as text; an open end reaches to the page's end.
MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)|</?[a-z!?][^>]*+(?:>|\z)"

Rule = tuple[str, str]  # verdict ("block" or "allow") and "host/path"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (``A-Z`` lower-cased) and path of a URL; both empty without
    ``://`` or for NULL."""
    url = F.coalesce(url, F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule for the host or a parent domain whose path begins the
    URL's; NULL if none fits."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def bad_page(html: Column) -> Column:
    """Whether a page holds little but symbols or links, by counts over all of it;
    NULL without text."""
    text = F.regexp_replace(html, MARKUP, " ")
    characters = F.length(F.regexp_replace(text, r"\s+", ""))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", ""))
    links, words = F.regexp_count(html, F.lit(r"(?i)<a\s")), F.regexp_count(text, F.lit(r"\S++"))
    return F.when(characters > 0, (letters < LEAST_LETTERS * characters) | (words < WORDS_PER_LINK * links))


def bad_address(host: Column, path: Column, words: Sequence[str] = BAD_WORDS) -> Column:
    """Whether one of the words stands alone in a host or path."""
    return F.lower(F.concat(host, F.lit("/"), path)).rlike(rf"(?<![a-z0-9])(?:{'|'.join(words)})(?![a-z0-9])")


def templates(shapes: DataFrame) -> DataFrame:
    """``shapes (host, segments, pages, labelled, bad)`` with each path's
    ``template``."""
    rows = stored(shapes.withColumn("template", F.lit("")), "shapes")
    for depth in range(DEPTH):
        rows = rows.withColumn("segment", F.coalesce(F.get("segments", F.lit(depth)), F.lit("")))
        sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "bad")]
        branches = rows.groupBy("host", "template", "segment").agg(*sums)
        parents = branches.groupBy("host", "template").agg(F.count("*").alias("n"), *(F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "bad")))
        joined = branches.join(parents, ["host", "template"])

        def alike(part: str, whole: str) -> Column:
            share = F.col(f"all_{part}") / F.greatest(F.col(f"all_{whole}"), F.lit(1))
            error = F.sqrt(share * (1 - share) * F.col(whole)) + 0.5
            return F.abs(F.col(part) - share * F.col(whole)) <= ERRORS * error

        same_labels = alike("labelled", "pages") & alike("bad", "labelled")
        varied = (F.col("n") >= VARIED) & (F.col("all_pages") < PAGES_EACH * F.col("n"))
        name = F.when(F.col("segment") == "", "").when(same_labels | varied, "/*").otherwise(F.concat(F.lit("/"), "segment"))
        names = joined.select("host", "template", "segment", name.alias("name"))
        rows = rows.join(names, ["host", "template", "segment"]).withColumn("template", F.concat("template", "name"))
        rows = stored(rows.select("host", "segments", "pages", "labelled", "bad", "template"), "shapes")
    return rows


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``pages (page_id, url, html)`` with host, path, ``rule`` (NULL if none
    fits), ``template`` (NULL for pages with a rule) and ``verdict``.

    ``bad_address`` and ``bad_page`` label the pages that the templates learn from,
    whether a rule fits them or not; without a column ``html`` only bad addresses have
    a label. Templates without labelled pages are allowed, and so are NULL URLs."""
    host, path = split_url(F.col("url"))
    content = bad_page(F.col("html")) if "html" in pages.columns else F.lit(None).cast("boolean")
    bad = F.when(bad_address(host, path), True).otherwise(content)
    pages = pages.select("page_id", "url", host.alias("host"), path.alias("path"), bad.alias("bad"))
    pages = pages.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([r for v, r in rules if v == "block"])
    shape = F.regexp_replace("path", "[0-9]+", "<n>")
    parts = F.filter(F.split(shape, "/"), lambda s: s != "")
    rest = F.array_join(F.slice(parts, DEPTH, F.greatest(F.size(parts), F.lit(1))), "/")
    deep = F.concat(F.slice(parts, 1, DEPTH - 1), F.array(rest))
    pages = pages.withColumn("segments", F.when(F.size(parts) > DEPTH, deep).otherwise(parts))
    shapes = pages.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    found = templates(shapes)
    overall = found.agg(F.sum("bad") / F.greatest(F.sum("labelled"), F.lit(1))).first()[0] or 0.0
    bad = found.groupBy("host", "template").agg(((F.sum("bad") + SMOOTHING * overall) / (F.sum("labelled") + SMOOTHING)).alias("bad_share"))
    judged = stored(found.select("host", "segments", "template").join(bad, ["host", "template"]), "templates")
    pages = pages.drop("bad").join(small(judged, 300), ["host", "segments"], "left")
    verdict = F.when(F.col("rule").isNotNull(), F.when(blocked, "block").otherwise("allow"))
    verdict = verdict.when(F.col("bad_share") >= LEAST_BAD, "block").otherwise("allow")
    return pages.select("page_id", "host", "path", "rule", verdict.alias("verdict"), F.when(F.col("rule").isNull(), F.col("template")).alias("template"))
