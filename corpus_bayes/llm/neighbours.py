"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order of its nearest pivots, which all share. Each
shard of the index posts its vectors under these pivots, with their ranks. A query
collects the postings of its own pivots, ranks the shard's vectors by the footrule
distance of the two orders, and the best candidates are compared exactly.
Equal vectors are one entry of the index, so that copies of a vector do not take
the places of other candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpus_bayes.llm.tables import stored

#: Vectors that serve as pivots, a sample of fixed size, and the nearest of them that
#: a vector is posted under: one list has a sixteenth of all vectors on average.
PIVOTS, NEAREST = 1024, 64
#: Vectors of a shard that are compared exactly with a query.
CANDIDATES = 500
SHARD, QUERIES = 10_000, 10_000


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class PermutationIndex:
    """Pivot inverted files over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        self.vectors, self.units, self.pivots = vectors, unit(vectors), unit(pivots)
        self.nearest = min(NEAREST, len(self.pivots))
        order = self.order(self.units)
        entry = np.argsort(order, axis=None, kind="stable")
        self.row = (entry // self.nearest).astype(np.int32)
        self.rank = (entry % self.nearest).astype(np.int32)
        self.start = np.searchsorted(order.reshape(-1)[entry], np.arange(len(self.pivots) + 1))

    def order(self, units: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        return np.argsort(-(units @ self.pivots.T), axis=1, kind="stable")[:, : self.nearest]

    def candidates(self, units: np.ndarray, count: int):
        """For each query, the ``count`` rows at the least footrule distance. A
        pivot that only one of two vectors posts counts as ranked last."""
        for pivots in self.order(units):
            gain = np.zeros(len(self.units), np.int32)
            for rank, pivot in enumerate(pivots):
                here = slice(self.start[pivot], self.start[pivot + 1])
                other = self.rank[here]
                gain[self.row[here]] += 2 * self.nearest - rank - other - np.abs(rank - other)
            yield np.argpartition(-gain, count - 1)[:count] if count < len(gain) else np.arange(len(gain))


def search(part: pd.DataFrame, pivots: dict[int, np.ndarray], k: int) -> pd.DataFrame:
    """The ``k`` best of one shard for one block of queries. Each row of the shard
    is a distinct vector with its ``vec_ids``, each query has one. Vectors of a length
    that no pivot has are their own pivots."""
    index, queries = part[~part["is_query"]], part[part["is_query"]]
    out = []
    if len(index) and len(queries):
        ids, asked = index["vec_ids"].to_numpy(), queries["vec_ids"].str[0].to_numpy()
        sizes = index["vec_ids"].str.len().to_numpy()
        embedded = np.stack(index["embedding"]).astype(float)
        found = PermutationIndex(embedded, pivots.get(embedded.shape[1], embedded[:PIVOTS]))
        vectors = np.stack(queries["embedding"]).astype(float)
        norms = np.sqrt((found.vectors * found.vectors).sum(axis=1))
        count = min(len(ids), CANDIDATES + k + 1)
        for query, vector, rows in zip(asked, vectors, found.candidates(unit(vectors), count), strict=True):
            score = (found.vectors[rows] * vector).sum(axis=1) / (norms[rows] * np.sqrt((vector * vector).sum()))
            near, score = np.concatenate(ids[rows]), np.repeat(score, sizes[rows])
            near, score = near[near != query], score[near != query]
            best = np.lexsort((near, -score))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": near[best], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Each distinct embedding with its smallest ``vec_ids``, in order: enough for
    ``k`` neighbours of any query, which may be one of them. A repeated vec_id
    appears up to ``k`` times."""
    copies = vectors.groupBy("embedding", "vec_id").agg(F.least(F.count("*"), F.lit(k)).cast("int").alias("copies"))
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    copies = copies.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    ids = F.sort_array(F.flatten(F.collect_list(F.array_repeat("vec_id", F.col("copies")))))
    return copies.groupBy("embedding").agg(ids.alias("vec_ids"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of ``vectors (vec_id, embedding)`` with the largest
    cosine to each of ``queries``, a selection of the same rows.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller
    vec_id. Vectors that are NULL, zero, or hold a NULL or non-finite component
    take no part, nor do rows without vec_id; vectors of different lengths are
    not compared. A query that is repeated counts once; repeated candidates each
    count. Every pair of an index shard and a block of queries is one group."""
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return df.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))

    vectors = stored(distinct_vectors(usable(vectors), k), "vectors")
    queries = stored(usable(queries).dropDuplicates(["vec_id"]).select(F.array("vec_id").alias("vec_ids"), "embedding"), "queries")
    shards, blocks = -(-vectors.count() // SHARD) or 1, -(-queries.count() // QUERIES) or 1

    sample = vectors.orderBy(F.xxhash64("vec_ids"), "vec_ids").limit(PIVOTS).select("embedding").toPandas()["embedding"]
    pivots = {n: np.stack(found.tolist()).astype(float) for n, found in sample.groupby(sample.map(len))}

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int, is_query: bool) -> DataFrame:
        return df.select("vec_ids", "embedding", F.lit(is_query).alias("is_query"), F.size("embedding").alias("length"),
                         F.pmod(F.xxhash64("vec_ids", "embedding"), F.lit(parts)).alias(own), F.explode(F.expr(f"sequence(0L, {copies - 1}L)")).alias(other))

    both = dealt(vectors, "shard", shards, "block", blocks, False).unionByName(dealt(queries, "block", blocks, "shard", shards, True))
    found = both.groupBy("shard", "block", "length").applyInPandas(lambda part: search(part, pivots, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
