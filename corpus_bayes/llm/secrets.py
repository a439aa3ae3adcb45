"""Secrets in whole texts: fixed patterns, and character Markov models.

The patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. The models find what has no fixed form: the characters of
a long run are compared under a first-order Markov model of random strings and
one of ordinary identifiers, and a run that random characters explain much
better is a secret too. All of it is built-in column expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
#: Pattern, capturing group whose length counts, least length, and a cheaper
#: pattern that every text with a match has.
PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 6, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]{16}"),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24, r"[0-9a-f]{24}"),
    "random": (r"[A-Za-z0-9+/_=-]{20,}+", 0, 20, r"[A-Za-z0-9+/_=-]{20}"),
}
SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string>>"
#: Texts whose words train the model of ordinary identifiers, on average; a hash
#: of doc_id chooses them.
TRAINING_TEXTS = 500
#: Mean log-likelihood ratio per character pair above which a run is a secret.
LEAST_RATIO = 0.9


def _found(text: Column, kind: str) -> Column:
    """Spans of one pattern's leftmost matches, positions in code points."""
    pattern, group, least, hint = PATTERNS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["match"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))
        spans = F.when(F.length(part["value"]) >= least, F.concat(state["spans"], F.array(span).cast(SPANS))).otherwise(state["spans"])
        return F.struct(F.coalesce(end, begin).alias("at"), spans.alias("spans"))

    spans = F.aggregate(parts, start, step, lambda state: state["spans"])
    return F.when(text.rlike(hint), spans).otherwise(F.array().cast(SPANS))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, from labelled samples.

    ``samples (value, random)`` holds random strings (true) and ordinary
    identifiers (false). Each model counts which character follows which, with
    one added to every pair; entry ``128 a + b`` of the result says how much
    likelier ``b`` follows ``a`` in a random string. Only ASCII characters
    count; NULL rows are ignored."""
    pairs = samples.where("random is not null and length(value) > 1").select(
        "random", F.posexplode(F.split("value", "")).alias("at", "b"), "value"
    )
    pairs = pairs.where("at > 0").select("random", F.ascii(F.expr("substring(value, at, 1)")).alias("a"), F.ascii("b").alias("b"))
    rows = pairs.where("a < 128 and b < 128").groupBy("random", "a", "b").count().collect()  # at most 2 * 128 * 128
    count = {(r["random"], r["a"], r["b"]): r["count"] for r in rows}
    total: dict[tuple[bool, int], int] = {}
    for (random, a, _), n in count.items():
        total[random, a] = total.get((random, a), 0) + n
    alphabet = 66  # characters that a run can hold

    def log_share(random: bool, a: int, b: int) -> float:
        return math.log((count.get((random, a, b), 0) + 1) / (total.get((random, a), 0) + alphabet))

    return [log_share(True, a, b) - log_share(False, a, b) for a in range(128) for b in range(128)]


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Samples for ``train``: words, numbers and identifiers of about
    ``TRAINING_TEXTS`` texts, outside of what the patterns find, as they are and in
    capitals, and for each of them a digest, whose characters are random, in the
    alphabets of base 64, base 32, small letters with digits, and hexadecimal
    numbers of both cases."""
    one_in = -(-docs.count() // TRAINING_TEXTS) or 1
    texts = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select("text")
    for kind in ("assign", "access", "hex"):
        texts = texts.withColumn("text", F.regexp_replace("text", PATTERNS[kind][0], " "))
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_=-]{6,}"), F.lit(0))).alias("value")).distinct()
    digest = F.sha2("value", 256)
    base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    small, base32 = F.regexp_replace(F.lower(base64), "[^a-z0-9]", ""), F.regexp_replace(F.upper(base64), "[^A-Z2-7]", "")
    random = [base64, small, base32, F.substring(digest, 1, 32), F.upper(F.substring(digest, 33, 32))]
    samples = [(F.col("value"), False), (F.upper("value"), False), *((value, True) for value in random)]
    made = F.array(*[F.struct(value.alias("value"), F.lit(kind).alias("random")) for value, kind in samples])
    return words.select(F.explode(made).alias("sample")).select("sample.*")


def _ratio(value: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio of a run's character pairs."""
    table = F.from_json(F.lit(json.dumps([round(x, 4) for x in model])), "array<double>")
    at = F.sequence(F.lit(1), F.length(value) - 1)

    def pair(i: Column) -> Column:
        return F.get(table, F.ascii(value.substr(i, F.lit(1))) * 128 + F.ascii(value.substr(i + 1, F.lit(1))))

    return F.aggregate(at, F.lit(0.0), lambda total, i: total + pair(i)) / (F.length(value) - 1)


def find_secrets(docs: DataFrame, model: list[float], name: str = "secrets") -> DataFrame:
    """``docs`` with a column ``name`` (in place of any of that name): spans
    of each whole text by start, then kind.

    ``start`` and ``end`` are code points, the end exclusive. Spans of the model
    (kind ``random``) never overlap those of the patterns. NULL and empty texts
    have none; repeated rows each get their own."""
    text = F.coalesce("text", F.lit(""))
    fixed = F.concat(*(_found(text, kind) for kind in KINDS[:3]))
    docs = docs.withColumn(name, F.struct(fixed.alias("fixed"), _found(text, "random").alias("runs")))
    fixed, runs = F.col(f"{name}.fixed"), F.col(f"{name}.runs")
    random = F.filter(runs, lambda r: (_ratio(r["value"], model) >= LEAST_RATIO) & ~F.exists(
        fixed, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
    some = F.size(fixed) + F.size(runs) > 0
    return docs.withColumn(name, F.when(some, F.array_sort(F.concat(fixed, random))).otherwise(F.array().cast(SPANS)))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every stretch that sorted ``spans`` cover replaced."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = text.substr((state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(gap, F.lit(mark)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    done = F.aggregate(spans, start, step, lambda s: F.concat(F.array_join(s["parts"], ""), text.substr((s["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
