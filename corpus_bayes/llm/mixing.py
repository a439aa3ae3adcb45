"""Mixing sources to target weights, in fixed-length blocks of words.

The words of a source, document after document, are cut into blocks. The mix is
dealt to shards; each shard draws how many blocks it takes from every source at
random by the sources' weights, out of what their targets leave. A source's
slots are sent through a pseudorandom permutation of its block numbers, so
every block is taken once before any is taken again, and joined with the blocks
by number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from corpus_bayes.llm.tables import in_small_batches, small, stored
from corpus_bayes.llm.words import WORD, mix

WEIGHTS = (5, 2, 1)
#: No source, and so no document, is taken more often than this.
MOST_TIMES = 3
BLOCK = 256
SHARDS = 256
#: Documents whose offsets one task adds up.
RUN = 50_000


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_TIMES) -> list[float]:
    """Shares of the sum of ``sizes`` by weight; what exceeds ``most`` times a
    source's size goes to the others by weight, until none is above."""
    left, open_, out = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def permuted(at: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """``at`` below ``n`` through a permutation of ``0..n-1`` that ``key``
    chooses: four Feistel rounds, repeated until the result is in range."""
    half = np.maximum((np.ceil(np.log2(np.maximum(n, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2), np.uint64(1))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = at.astype(np.uint64), np.ones(len(at), bool)
    while todo.any():
        h, mask, x = half[todo], low[todo], out[todo]
        a, b = x >> h, x & mask
        for step in range(4):
            a, b = b, a ^ (mix(b + key[todo] * np.uint64(4) + np.uint64(step)) & mask)
        out[todo] = a << h | b
        todo[todo] = out[todo] >= n.astype(np.uint64)[todo]
    return out.astype(np.int64)


def draw(slots: np.ndarray, shards: int = SHARDS, seed: int = 1) -> np.ndarray:
    """How many of each source's ``slots`` every shard takes: multinomial draws
    by what is left of each source, so that the totals come out exactly."""
    rng, left, out = np.random.default_rng(seed), slots.astype(np.int64).copy(), []
    for shard in range(shards):
        took, missing = np.zeros_like(left), -(-int(left.sum()) // (shards - shard))
        while missing:
            rest = left - took
            took += np.minimum(rng.multinomial(missing, rest / rest.sum()), rest)
            missing = -(-int(left.sum()) // (shards - shard)) - int(took.sum())
        left -= took
        out.append(took)
    return np.array(out)


def mix_sources(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs (row, doc_id, source, size)``: ``row`` is unique and
    ``size`` the number of words; pass a stored table.

    Returns the documents with ``source_size`` and ``target`` (the source's
    words, and how many the mix shall take), and the pieces taken: ``row``,
    the ``shard`` of the mix that they go to, ``epoch`` (0 for the first pass over a
    source, and so on) and the words ``begin`` to ``end`` (exclusive, from 0) of the
    document. Sources count by code point, NULL last, and weigh ``WEIGHTS``,
    repeating. Sources are kinds of origin, not hosts: the driver holds a row and the
    draws of each."""
    found = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    size = np.array([r["size"] for r in found], np.int64)
    goal = targets([int(s) for s in size], [WEIGHTS[i % len(WEIGHTS)] for i in range(len(found))])
    known = docs.sparkSession.createDataFrame(
        [(i, r["source"], int(r["size"]), goal[i]) for i, r in enumerate(found)],
        "source_no int, source string, source_size long, target double")
    docs = docs.join(small(known.withColumnRenamed("source", "_source"), 200), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    runs = max(1, -(-sum(r["n"] for r in found) // RUN))
    placed = docs.where("size > 0").withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    before = placed.groupBy("source_no", "run").agg(F.sum("size").alias("all"))
    by_run = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(before.select("source_no", "run", F.coalesce(F.sum("all").over(by_run), F.lit(0)).alias("before")), "runs")
    inside = Window.partitionBy("source_no", "run").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("to", F.sum("size").over(inside)).join(small(before, 24), ["source_no", "run"])
    placed = placed.select("row", "source_no", (F.col("before") + F.col("to") - F.col("size")).alias("at"), "size")
    parts = placed.withColumn("block", F.explode(F.expr(f"sequence(at div {BLOCK}, (at + size - 1) div {BLOCK})")))

    take = np.rint(goal).astype(np.int64)
    blocks = -(-size // BLOCK)
    rest = np.where(size > 0, take % np.maximum(size, 1), 0)
    slots = np.where(size > 0, take // np.maximum(size, 1), 0) * blocks + -(-rest // BLOCK)
    taken = parts.join(_slots(docs, slots, blocks, rest), ["source_no", "block"])
    start = F.col("block") * BLOCK - F.col("at")
    taken = taken.select("row", "shard", "epoch", F.greatest(start, F.lit(0)).alias("begin"), F.least(start + F.col("upto"), F.col("size")).alias("end"))
    return docs.drop("source_no"), taken.where("begin < end")


def _slots(docs: DataFrame, slots: np.ndarray, blocks: np.ndarray, rest: np.ndarray) -> DataFrame:
    """The block of each slot: ``source_no, block, epoch, shard`` and ``upto``,
    the words taken of it, which are fewer in a source's last slot only."""
    shares = draw(slots) if slots.sum() else np.zeros((SHARDS, len(slots)), np.int64)
    ends = np.cumsum(shares.reshape(-1))
    before = (np.cumsum(shares, axis=0) - shares).reshape(-1)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            slot = part["id"].to_numpy()
            cell = np.searchsorted(ends, slot, side="right")
            source = cell % len(slots)
            k = before[cell] + slot - np.where(cell > 0, ends[cell - 1], 0)
            n = blocks[source]
            epoch, at = k // n, k % n
            # the last, shorter block of a source ends every pass over it
            inner = at < n - 1
            key = mix((source * 8 + epoch).astype(np.uint64))
            block = at.copy()
            block[inner] = permuted(at[inner], n[inner] - 1, key[inner])
            last = (k == slots[source] - 1) & (rest[source] > 0)
            upto = np.where(last, (rest[source] - 1) % BLOCK + 1, BLOCK)
            yield pd.DataFrame({"source_no": source, "block": block, "epoch": epoch, "shard": cell // len(slots), "upto": upto})

    return docs.sparkSession.range(int(slots.sum())).mapInPandas(run, "source_no int, block long, epoch int, shard int, upto long")


def words_of(text: Column) -> Column:
    """The number of words of a whole text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def stretches(text: str, taken: list[tuple[int, int]]) -> list[str]:
    """The parts of ``text`` that sorted word ranges cover, adjacent ranges as
    one; a part ends where its last word ends, the text's own end included."""
    joined: list[list[int]] = []
    for begin, end in taken:
        if joined and joined[-1][1] == begin:
            joined[-1][1] = end
        else:
            joined.append([begin, end])
    words = [m.span() for m in re.finditer(WORD, text)]
    return [text[words[a][0] if a else 0 : words[b - 1][1] if b < len(words) else len(text)] for a, b in joined]


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents, shard after shard: each pass over a source gives a row
    for every stretch taken of a document, most often its whole text, in the shard
    that its first words were drawn for. Other columns stay, ``n_chars`` is counted
    anew. Documents without a word are never taken."""
    columns, name = docs.schema, docs.columns
    at = name.index("text")
    # the document's own columns stay apart from those of the mix, whatever their names
    whole = F.struct(*[F.col(f"`{c}`") for c in name]).alias("doc")
    docs = stored(docs.select(whole, F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("size")), "documents")
    _, pieces = mix_sources(docs.select("row", "doc.doc_id", "doc.source", "size"))
    spans = F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("taken")
    taken = pieces.groupBy("row", "epoch").agg(spans, F.min_by("shard", "begin").alias("shard"))
    rows = docs.select("doc", "row").join(small(stored(taken, "taken"), 100), "row")
    rows = rows.repartitionByRange("shard").sortWithinPartitions("shard", F.xxhash64("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch["doc"]
            parts = [stretches(t, [(x["begin"], x["end"]) for x in k]) for t, k in zip(doc.field(at).to_pylist(), batch["taken"].to_pylist(), strict=True)]
            doc = doc.take(pa.array(np.repeat(np.arange(len(parts)), [len(p) for p in parts])))
            cells = [doc.field(i) for i in range(doc.type.num_fields)]
            cells[at] = pa.array([t for p in parts for t in p], doc.type.field(at).type)
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(cells, fields=list(doc.type))], ["doc"])

    rows = in_small_batches(rows).select("doc", "taken").mapInArrow(run, StructType([StructField("doc", columns)])).select("doc.*")
    return rows.withColumn("n_chars", F.length("text").cast(columns["n_chars"].dataType)) if "n_chars" in name else rows
