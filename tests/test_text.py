"""Cleaning and tokenising rules, checked on hand-made strings."""

import pytest
from pyspark.sql import functions as F

from corpus_bayes.functions import text as tx

TOKEN_CASES = [
    ("Hello, WORLD!", ["hello", "world"]),
    ("don't e-mail a_b", ["dont", "email", "ab"]),
    ("Caf\xe9 Stra\xdfe", ["caf", "strae"]),
    ("a\xa0b", ["ab"]),
    ("\N{KELVIN SIGN} x", ["x"]),
    ("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}stanbul", ["stanbul"]),
    ("a\x0bb\x0cc\td\r\ne", ["a", "b", "c", "d", "e"]),
    ("a\x1fb", ["ab"]),
    ("a​b", ["ab"]),
    ("$1,000.50", ["100050"]),
    ("!!!", []),
    ("", []),
    (None, []),
    ("spam spam  SPAM", ["spam", "spam", "spam"]),
]


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "text string")
    return df.select(expr("text").alias("v")).first()["v"]


@pytest.mark.parametrize("text,tokens", TOKEN_CASES)
def test_preprocess_tokens(spark, text, tokens):
    assert _one(spark, text, tx.preprocess_tokens) == tokens


def test_lowercase_keeps_non_ascii(spark):
    s = "\xc9cole \N{KELVIN SIGN} \N{LATIN CAPITAL LETTER I WITH DOT ABOVE} ABC"
    out = _one(spark, s, tx.fold_ascii_case)
    assert out == "\xc9cole \N{KELVIN SIGN} \N{LATIN CAPITAL LETTER I WITH DOT ABOVE} abc"
    assert len(out) == len(s)
    assert _one(spark, None, tx.fold_ascii_case) == ""


def test_strip_special_chars_is_idempotent(spark):
    s = "e-mail $1,000.50 Caf\xe9\ta\xa0b\x1f"
    once = _one(spark, s, tx.strip_special_chars)
    assert once == "email 100050 Caf\tab"
    assert _one(spark, once, tx.strip_special_chars) == once


def test_tokenize_keeps_unicode_spaces_and_punctuation(spark):
    assert _one(spark, " a\xa0b,  C​d\t\n", tx.split_words) == ["a\xa0b,", "C​d"]
    assert _one(spark, " \t ", tx.split_words) == []


def test_remove_stop_words_exact_case_and_entries(spark):
    stop = ["the", "The ", "", "cat", "cat"]
    df = spark.createDataFrame([("The cat the  cat dog",), (None,), ("   ",)], "text string")
    out = [r["v"] for r in df.select(tx.remove_stop_words("text", stop).alias("v")).collect()]
    assert out == ["The dog", "", ""]


def test_clean_text_strips_then_drops(spark):
    df = spark.createDataFrame([("The cat, the\tcat!",)], "text string")
    assert df.select(tx.clean_text("text", ["the"]).alias("v")).first()["v"] == "The cat cat"
    assert df.select(tx.clean_text("text").alias("v")).first()["v"] == "The cat the cat"
