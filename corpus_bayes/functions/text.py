"""Column expressions for cleaning and tokenising message text.

All rules work on ASCII only, so every step is a built-in Spark expression
(``regexp_replace``, ``translate``, ``regexp_extract_all``, higher-order
``filter``) that stays inside whole-stage code generation.

Whitespace is exactly tab, LF, VT, FF, CR and space; Unicode spaces such as
the no-break space are ordinary characters.
"""

from __future__ import annotations

from collections.abc import Iterable
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: tab, LF, VT, FF, CR and space.
WHITESPACE_CLASS = "\\t\\n\\x0B\\f\\r "

# A run of characters that cleaning deletes: anything but ASCII letters,
# digits and whitespace (deleting a run at once is cheaper than one by one).
KEEP_PATTERN = "[^A-Za-z0-9" + WHITESPACE_CLASS + "]+"

# A word is a maximal run of non-whitespace characters.
WORD_PATTERN = "[^" + WHITESPACE_CLASS + "]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_null_text(text: str | Column) -> Column:
    """NULL text counts as the empty string."""
    return F.coalesce(_col(text), F.lit(""))


def fold_ascii_case(text: str | Column) -> Column:
    """Replace A-Z by a-z and leave every other character, including
    non-ASCII capitals, untouched (so the length is preserved)."""
    return F.translate(non_null_text(text), string.ascii_uppercase, string.ascii_lowercase)


def strip_special_chars(text: str | Column) -> Column:
    """Delete every character except ASCII letters, digits and whitespace.

    Deleting joins neighbours: ``e-mail`` becomes ``email``."""
    return F.regexp_replace(non_null_text(text), KEEP_PATTERN, "")


def split_words(text: str | Column) -> Column:
    """Maximal runs of non-whitespace characters, in order, never empty."""
    return F.regexp_extract_all(non_null_text(text), F.lit(WORD_PATTERN), 0)


def drop_words(words: Column, stop_words: Iterable[str]) -> Column:
    """Drop every word equal (case-sensitively) to an entry of ``stop_words``.

    Repeats inside ``words`` are kept or dropped together; the list is used as
    a set, so repeated entries act once."""
    stop = sorted(set(stop_words))
    if not stop:
        return words
    return F.filter(words, lambda w: ~w.isin(stop))


def join_words(words: Column) -> Column:
    """Rejoin words with single spaces."""
    return F.array_join(words, " ")


def remove_stop_words(text: str | Column, stop_words: Iterable[str] = ()) -> Column:
    """Split into words, drop stop words and rejoin with single spaces."""
    return join_words(drop_words(split_words(text), stop_words))


def clean_text(text: str | Column, stop_words: Iterable[str] = ()) -> Column:
    """Strip special characters, then drop stop words; case is kept."""
    return remove_stop_words(strip_special_chars(text), stop_words)


def preprocess_tokens(text: str | Column, stop_words: Iterable[str] = ()) -> Column:
    """The token list every model stage uses.

    Special characters are deleted *before* folding case, so no non-ASCII
    letter (Kelvin sign, dotted capital I) can turn into an ASCII one. Every
    token matches ``[a-z0-9]+``. Stop words, if any, are matched against the
    folded tokens."""
    return drop_words(split_words(fold_ascii_case(strip_special_chars(text))), stop_words)
