"""Quality rules: repetition, and distance from how a language is written.

Base counts describe a text's words, symbols and repetitions. Beyond them, each
document's shares of character classes and of its language's commonest words
are compared with those of the language as a whole by the Jensen-Shannon
distance. Texts too short for stable shares are not compared. All of it is
built-in column expressions; nothing is exploded per document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_bayes.llm.tables import small, stored
from corpus_bayes.llm.words import WORD

SYMBOLS = "[#*$%&|<>]"
#: Commonest words of a language that have a share of their own.
COMMON_WORDS = 16
#: Items that the frequency sketch tracks per language; a word's count is off
#: by less than 0.1% of all words.
TRACKED = 10_000
#: Below so many words (for word shares) or characters (for classes) a text is
#: not compared.
LEAST_WORDS, LEAST_CHARACTERS = 60, 300
#: Distances (0 to 1) above which a text is not its language.
MOST_CLASS_DISTANCE, MOST_WORD_DISTANCE = 0.27, 0.33


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def repeated_words(hashes: Column, window: int = 5) -> Column:
    """Words that lie in a run of ``window`` words which the text has twice or
    more; ``hashes`` are the words' 64-bit hashes in order."""
    def runs(h: Column) -> Column:
        return F.transform(F.slice(h, F.lit(1), F.greatest(F.size(h) - (window - 1), F.lit(0))), lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, window))))

    def covered(r: Column) -> Column:
        ordered = F.array_sort(F.transform(r, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        again = bound(ordered, lambda s: F.filter(s, lambda e, k: F.coalesce(F.get(s, k + 1)["x"] == e["x"], F.lit(False)) | F.coalesce(F.when(k > 0, F.get(s, k - 1)["x"] == e["x"]), F.lit(False))))
        at = F.array_sort(F.transform(again, lambda e: e["i"]))
        return bound(at, lambda p: F.aggregate(F.transform(p, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - x, F.lit(window)))), F.lit(0), lambda a, b: a + b))

    return bound(bound(hashes, runs), lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the base counts and the character classes of each whole
    text; a NULL text counts like an empty one."""
    docs = docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_words", words(F.col("_text")))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD))
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.transform("_words", lambda w: F.xxhash64(w))).cast("long"),
        "_upper": F.regexp_count("_text", F.lit("[A-Z]")).cast("long"),
        "_digits": F.regexp_count("_text", F.lit("[0-9]")).cast("long"),
        "_marks": F.regexp_count("_text", F.lit("[.,;:!?'\"()-]")).cast("long"),
        "_characters": F.length("_text").cast("long"),
    })
    return docs.withColumn("_classes", F.array(
        F.col("_characters") - F.col("word_chars"), "_upper", "_digits", "_marks", "n_symbols",
        F.col("word_chars") - F.col("_upper") - F.col("_digits") - F.col("_marks") - F.col("n_symbols"),
    ))


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum."""
    return bound(counts, lambda c: bound(F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b), lambda total: F.transform(c, lambda x: x / F.greatest(total, F.lit(1)))))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, from 0 to 1."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def common_words(docs: DataFrame) -> DataFrame:
    """``(lang, common, common_shares)``: the commonest words of each language
    over all its documents, with their shares of all words and the rest's share.
    One row per language; a frequency sketch per language is all that is kept."""
    found = docs.where("lang is not null").select("lang", F.explode(words(F.col("text"))).alias("word"))
    found = found.groupBy("lang").agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, {TRACKED})").alias("top"), F.count("*").alias("n"))
    shares = F.transform("top", lambda t: t["count"] / F.col("n"))
    rest = F.greatest(F.lit(0.0), 1 - F.aggregate(shares, F.lit(0.0), lambda a, b: a + b))
    return found.select("lang", F.transform("top", lambda t: t["item"]).alias("common"), F.concat(shares, F.array(rest)).alias("common_shares"))


def judge(docs: DataFrame) -> DataFrame:
    """Base counts and a verdict for each row of ``docs (doc_id, text, lang)``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under ten words, or over a fifth of them in
    repeated runs), class_distance, word_distance (NULL if the text is too
    short or its language unknown) and kept. NULL and empty texts have no words
    and fail."""
    references = stored(common_words(docs), "common-words")
    rows = measured(docs.select("doc_id", "text", "lang").join(small(references, 1000), "lang", "left"))
    hits = F.filter("_words", lambda w: F.array_contains("common", w))
    counts = bound(hits, lambda h: F.transform("common", lambda c: F.size(F.filter(h, lambda w: w == c)).cast("long")))
    rest = bound(counts, lambda c: F.concat(c, F.array(F.col("n_words") - F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b))))
    rows = rows.withColumn("word_distance", F.when(
        (F.col("n_words") >= LEAST_WORDS) & F.col("common").isNotNull(), js_distance(_shares(rest), F.col("common_shares"))))
    rows = stored(rows.select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "_classes", "_characters", "word_distance"), "measures")
    classes = rows.where("lang is not null").groupBy("lang").agg(*(F.sum(F.col("_classes")[i]).alias(f"c{i}") for i in range(6)))
    classes = stored(classes.select("lang", _shares(F.array(*(f"c{i}" for i in range(6)))).alias("class_shares")), "class-shares")
    rows = rows.join(small(classes, 200), "lang", "left").withColumns({
        "class_distance": F.when((F.col("_characters") >= LEAST_CHARACTERS) & F.col("class_shares").isNotNull(), js_distance(_shares(F.col("_classes")), F.col("class_shares"))),
        "base_failed": F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"),
    })
    far = F.coalesce(F.col("class_distance") > MOST_CLASS_DISTANCE, F.lit(False)) | F.coalesce(F.col("word_distance") > MOST_WORD_DISTANCE, F.lit(False))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~far).alias("kept"), "class_distance", "word_distance",
    )
