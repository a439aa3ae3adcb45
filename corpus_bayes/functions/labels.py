"""Label and hashing expressions shared by the jobs."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw label cells that mean "spam"; the match is exact and untrimmed.
POSITIVE_LABELS = ("spam", "Spam", "1")


def binary_label(raw_label: str | Column, positives: Iterable[str] = POSITIVE_LABELS) -> Column:
    """1 when the raw cell is exactly one of ``positives``, else 0 (NULL too)."""
    c = F.col(raw_label) if isinstance(raw_label, str) else raw_label
    return F.when(c.isin(list(positives)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def seeded_md5(id_col: str | Column, seed: int = 42) -> Column:
    """Lowercase hex MD5 of ``"<seed>:<id>"``: a repeatable, partition-free key."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))


def seeded_hash32(id_col: str | Column, seed: int = 42) -> Column:
    """The first 8 hex digits of :func:`seeded_md5`, as an unsigned 32-bit
    number held in a bigint."""
    return F.conv(F.substring(seeded_md5(id_col, seed), 1, 8), 16, 10).cast("bigint")


def normalized_sender(sender: str | Column) -> Column:
    """Sender key: spaces trimmed from both ends, ASCII letters lower-cased.
    NULL stays NULL."""
    c = F.col(sender) if isinstance(sender, str) else sender
    return F.translate(F.trim(c), string.ascii_uppercase, string.ascii_lowercase)


def utc_month(ts: str | Column) -> Column:
    """``YYYY-MM`` of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM")
