"""Ranked search for words: posting lists with range-maximum tables.

The index cuts the documents into shards of bounded size. A shard numbers its
documents so that similar ones are neighbours (by their most frequent term, then by
length) and keeps one posting list per term. A search takes the lists of the items'
terms, turns every posting into the score it adds, and lays a sparse table over each
list that tells the largest addition between any two documents. The sum of these
over an item's terms bounds every score within an interval of documents. Intervals
are taken best bound first and split at the document with the largest addition;
short ones are scored whole. The search of a shard ends when no bound reaches the
``k``-th best score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpus_bayes.llm.tables import in_small_batches, small, stored
from corpus_bayes.llm.words import chunks, cut_words

#: A shard's most bytes of text (a longer text stands alone) and documents.
SHARD_BYTES, SHARD_DOCS = 16 << 20, 1 << 16
#: Items searched together, and documents of an interval that is scored whole.
ITEMS, WHOLE = 1_000, 256

INDEX = "shard long, term long, n_docs long, n_terms long, places binary, counts binary, doc_ids array<long>"

_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[:48] = _SPACED[58:65] = _SPACED[91:97] = _SPACED[123:128] = 32


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of some texts, in order, and the bounds of each text's.
    A term is a run of ASCII letters and digits and of all other characters beyond
    ASCII, with ``A-Z`` as ``a-z``."""
    texts = texts.fill_null("")
    valid, offsets, data = texts.buffers()
    if data is None:
        return cut_words(texts, True)[3:]
    spaced = pa.py_buffer(_SPACED[np.frombuffer(data, np.uint8)])
    return cut_words(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, spaced], offset=texts.offset), True)[3:]


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where rows differ from the row before."""
    new = np.zeros(len(sorted_columns[0]), bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _shard(number: int, doc_ids: list, hashes: list[np.ndarray]) -> pa.RecordBatch:
    """The rows of one shard: a posting list per term, and one without term that
    has the documents and their lengths in the shard's order."""
    length = np.array([len(h) for h in hashes])
    doc, term = np.repeat(np.arange(len(hashes)), length), np.concatenate(hashes).view(np.int64)
    order = np.lexsort((term, doc))
    doc, term = doc[order], term[order]
    at = _starts(doc, term)
    count = np.diff(at, append=len(doc))
    doc, term = doc[at], term[at]
    by_count = np.lexsort((term, -count, doc))
    frequent = term[by_count][_starts(doc)]
    order = np.lexsort((length, frequent))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    doc = place[doc]
    by_term = np.lexsort((doc, term))
    doc, term, count = doc[by_term], term[by_term], count[by_term]
    at = _starts(term)

    def cut(values: np.ndarray, kind: str, last: np.ndarray) -> pa.Array:
        data = np.concatenate((values.astype(kind), last.astype(kind)))
        ends = np.append(at, [len(values), len(data)]).astype(np.int64) * data.itemsize
        large = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
        return large.cast(pa.binary())

    ids = pa.ListArray.from_arrays(pa.array([0] * len(at) + [0, len(order)], pa.int32()), pa.array([doc_ids[i] for i in order], pa.int64()))
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(at) + 1, number)), pa.array([*term[at].tolist(), None], pa.int64()),
        pa.array(np.append(np.diff(at, append=len(term)), len(order))), pa.array(np.append(np.add.reduceat(count, at), length.sum())),
        cut(doc, "<u2", np.empty(0)), cut(count, "<u4", length[order]), ids,
    ], [c.split()[0] for c in INDEX.split(", ")])


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, size, doc_ids, hashes = TaskContext.get().partitionId() << 24, 0, [], []
    for batch in batches:
        texts = batch["text"]
        for start, stop in chunks(texts):
            part = texts.slice(start, stop - start)
            found, at = terms(part)
            ids = batch["doc_id"].slice(start, stop - start).to_pylist()
            more = part.nbytes
            if hashes and (size + more > SHARD_BYTES or len(hashes) + len(ids) > SHARD_DOCS):
                yield _shard(number, doc_ids, hashes)
                number, size, doc_ids, hashes = number + 1, 0, [], []
            size += more
            for i, doc_id in enumerate(ids):
                if at[i] < at[i + 1]:
                    doc_ids.append(doc_id)
                    hashes.append(found[at[i] : at[i + 1]])
    if hashes:
        yield _shard(number, doc_ids, hashes)


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs (doc_id, text)``. Whole texts count; documents
    without any term or without doc_id are in no shard, repeated rows each are. Rows
    without ``term`` describe a shard's documents."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    return stored(in_small_batches(docs).mapInArrow(_shards, INDEX), "search-index")


class ShardSearch:
    """Posting lists of one shard, each sorted by document, as scores to add."""

    def __init__(self, terms: np.ndarray, places: list[np.ndarray], scores: list[np.ndarray], doc_ids: np.ndarray):
        self.doc_ids, self.list_of = doc_ids, {t: i for i, t in enumerate(terms.tolist())}
        self.start = np.cumsum([0, *map(len, places)])
        self.place, self.score = np.concatenate(places).astype(np.int64), np.concatenate(scores)
        self.key = self.place + np.repeat(np.arange(len(places)) * SHARD_DOCS, np.diff(self.start))
        self.best = [np.arange(len(self.place), dtype=np.int32)]
        while 2 << len(self.best) - 1 <= np.diff(self.start).max():
            half, now = 1 << len(self.best) - 1, self.best[-1]
            left, right = now[:-half], now[half:]
            self.best.append(np.where(self.score[left] >= self.score[right], left, right))

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the largest score of each range of postings is; -1 for empty ones."""
        out = np.full(low.shape, -1)
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        for i in np.unique(level[high > low]):
            here = (level == i) & (high > low)
            left, right = self.best[i][low[here]], self.best[i][high[here] - (1 << i)]
            out[here] = np.where(self.score[left] >= self.score[right], left, right)
        return out

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval (a row of ranges, one per term) the sum of the largest
        scores, and the document that has the largest of them."""
        at = self.largest(low, high)
        score = np.where(at >= 0, self.score[at], 0)
        top = at[np.arange(len(at)), score.argmax(axis=1)]
        return score.sum(axis=1), self.place[top]

    def top(self, wanted: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for some terms, best first,
        ties to the smaller id."""
        lists = np.array([self.list_of[t] for t in wanted if t in self.list_of], np.int64)
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(lists):
            return ids, scores
        low, high = self.start[lists][None], self.start[lists + 1][None]
        first, last = np.array([0]), np.array([len(self.doc_ids)])
        bound, middle = self.bounds(low, high)
        while len(bound):
            least = scores[-1] if len(scores) == k else 1
            now = np.argsort(-bound, kind="stable")[:16]
            now = now[bound[now] >= least]
            if not len(now):
                break
            rest = np.ones(len(bound), bool)
            rest[now] = False
            rest &= bound >= least
            whole = last[now] - first[now] <= WHOLE
            for i in now[whole]:
                size = high[i] - low[i]
                at = np.repeat(low[i] - np.cumsum(size) + size, size) + np.arange(size.sum())
                # sums of whole numbers far below 2**53, which doubles hold exactly
                total = np.bincount(self.place[at] - first[i], self.score[at]).astype(np.int64)
                good = np.flatnonzero(total >= least)
                ids, scores = self._merge(ids, scores, self.doc_ids[good + first[i]], total[good], k)
            cut = now[~whole]
            at = np.searchsorted(self.key, middle[cut, None] + lists * SHARD_DOCS)
            inside = at < high[cut]
            inside[inside] = self.place[at[inside]] == np.broadcast_to(middle[cut, None], at.shape)[inside]
            total = np.where(inside, self.score[np.minimum(at, len(self.score) - 1)], 0).sum(axis=1)
            ids, scores = self._merge(ids, scores, self.doc_ids[middle[cut]], total, k)
            lows, highs = np.concatenate((low[cut], at + inside)), np.concatenate((at, high[cut]))
            bounds, middles = self.bounds(lows, highs)
            low, high = np.concatenate((low[rest], lows)), np.concatenate((high[rest], highs))
            first = np.concatenate((first[rest], first[cut], middle[cut] + 1))
            last = np.concatenate((last[rest], middle[cut], last[cut]))
            bound, middle = np.concatenate((bound[rest], bounds)), np.concatenate((middle[rest], middles))
        return ids, scores

    @staticmethod
    def _merge(ids: np.ndarray, scores: np.ndarray, more: np.ndarray, their: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        ids, scores = np.concatenate((ids, more)), np.concatenate((scores, their))
        best = np.lexsort((ids, -scores))[:k]
        best = best[scores[best] > 0]
        return ids[best], scores[best]


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, at = terms(batch["text"])
        words = [np.unique(found[at[i] : at[i + 1]].view(np.int64)) for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(words, pa.list_(pa.int64()))], ["item_id", "terms"])


def _search_shard(lists: pd.DataFrame, shard: pd.DataFrame, mean: tuple[int, int], k: int) -> pd.DataFrame:
    """The best documents of one shard for each item of a block. ``mean`` is the
    number of terms and of documents in the whole index."""
    found = []
    if len(lists) and len(shard):
        about = shard.iloc[0]
        length = 10 + 90 * np.frombuffer(about["lengths"], "<u4").astype(np.int64) * mean[1] // mean[0]
        places = [np.frombuffer(p, "<u2") for p in lists["places"]]
        scores = []
        for weight, place, count in zip(lists["weight"], places, lists["counts"], strict=True):
            count = np.frombuffer(count, "<u4").astype(np.int64)
            scores.append(weight * (10**9 * count // (1000 * count + 8 * length[place])))
        search = ShardSearch(lists["term"].to_numpy(), places, scores, np.asarray(about["doc_ids"], np.int64))
        for item in about["items"]:
            ids, best = search.top(item["terms"], k)
            found.append(pd.DataFrame({"item_id": item["item_id"], "doc_id": ids, "score": best}))
    empty = pd.DataFrame({"item_id": [], "doc_id": [], "score": []}).astype("int64")
    return pd.concat(found) if found else empty


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of an index for every item of ``items (item_id, text)``.

    A term weighs ``floor(1000 ln((2N+2) / (2df+1)))`` for N documents, df with the
    term. With tf occurrences in a document of n terms, L in all documents, it adds
    that times ``10**9 tf div (1000 tf + 8 m)``, where ``m = 10 + 90 n N div L``.
    Returns item_id, rank (from 1), doc_id and score, above 0 only, ties to the
    smaller doc_id. Rows with one item_id are one item, rows without take no part.
    Items are searched in blocks of about ``ITEMS``, each against every shard."""
    words, shards = index.where("term is not null"), index.where("term is null")
    n_docs, n_terms = shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    asked = items.select("item_id", "text").where("item_id is not null").mapInArrow(_item_terms, "item_id long, terms array<long>")
    asked = stored(asked.select("item_id", F.explode("terms").alias("term")).distinct(), "search-items")
    blocks = -(-asked.agg(F.count_distinct("item_id")).first()[0] // ITEMS) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    wanted = asked.select("term").distinct()
    known = words.select("term", "n_docs").join(small(wanted, 16), "term").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * (n_docs or 0) + 2) / (2 * F.col("df") + 1)))
    weights = stored(known.select("term", weight.alias("weight")).join(asked.select("term", "block").distinct(), "term"), "search-weights")
    lists = words.select("shard", "term", "places", "counts").join(small(weights, 32), "term")
    by_item = asked.groupBy("block", "item_id").agg(F.collect_list("term").alias("terms"))
    by_block = stored(by_item.groupBy("block").agg(F.collect_list(F.struct("item_id", "terms")).alias("items")), "search-blocks")
    shards = shards.select(F.col("shard").alias("part"), F.col("counts").alias("lengths"), "doc_ids", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"))
    shards = shards.join(small(by_block, ITEMS * 1_000), "block")
    mean = n_terms or 1, n_docs or 0
    found = lists.groupBy("shard", "block").cogroup(shards.groupBy("part", "block")).applyInPandas(
        lambda lists, shard: _search_shard(lists, shard, mean, k), "item_id long, doc_id long, score long"
    )
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
