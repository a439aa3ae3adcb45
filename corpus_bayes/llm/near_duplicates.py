"""Near-duplicate documents by HyperMinHash sketches.

Every document is the set of its distinct word shingles. A sketch deals the
shingle hashes to buckets and keeps, per bucket, the smallest hash as a
leading-zero count with some mantissa bits (16 bits together). Bands of equal
registers propose pairs, a Jaccard estimate corrected for chance collisions
drops the hopeless ones, and the full shingle sets decide.

Equal sets are one node from the start. Within a bucket of a band, members are
compared with one central member only, so a group of copies costs a number of
comparisons in proportion to its size. A member that the estimate sets far from the
centre stays if it is near another member. Members of the group that are not linked
with the centre are then compared by what they differ in from it, in blocks;
only links that join groups are kept, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_bayes.llm.components import connected_components
from corpus_bayes.llm.tables import in_small_batches, small, stored, unused
from corpus_bayes.llm.words import chunks, mix, shingles, word_hashes

BANDS = 24
ROWS = 6
REGISTERS = BANDS * ROWS
MANTISSA = 10
#: The estimate's standard error is 0.03 at 144 registers; pairs this far below
#: the threshold are not verified.
MARGIN = 0.13
#: Members of one group, and bytes of what they differ in, that one task compares
#: with those of another block.
BLOCK, BLOCK_BYTES = 20_000, 64 << 20


def distinct_shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for start, end in chunks(texts):
        words, at = word_hashes(texts.slice(start, end - start))
        for i in range(end - start):
            yield np.unique(shingles(words[at[i] : at[i + 1]], size))


def node_of(elements: np.ndarray) -> int | None:
    """One number for equal sets; None for the empty set."""
    if not len(elements):
        return None
    return int(mix(mix(elements).sum(keepdims=True) + np.uint64(len(elements))).view(np.int64)[0])


def _probe_order() -> np.ndarray:
    """For each register, the order in which it looks for another to copy."""
    cells = np.arange(REGISTERS * REGISTERS, dtype=np.uint64)
    return np.argsort(mix(cells + np.uint64(77)).reshape(REGISTERS, REGISTERS), axis=1)


_ORDER = _probe_order()


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers, one row per set. An empty register copies the
    first filled one in its own fixed random order, so that any two sets agree
    in a register with a probability equal to their similarity, however small
    they are. The empty set has zeros."""
    out = np.full((len(sets), REGISTERS), 0xFFFF, np.uint16)
    if sets:
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        values = np.concatenate(sets)
        cell = ((values >> np.uint64(33)) % np.uint64(REGISTERS)).astype(np.int64)
        rest = (mix(values ^ np.uint64(0x5DEECE66D)) >> np.uint64(2)) | np.uint64(1)
        # a float's exponent and first mantissa bits are exactly the register
        code = (rest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)) - np.uint64(1023 << MANTISSA)
        np.minimum.at(out, (row, cell), code.astype(np.uint16))
    filled = out != 0xFFFF
    out[~filled.any(axis=1)] = 0
    row, cell = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for step in range(REGISTERS):
        if not len(row):
            break
        source = _ORDER[cell, step]
        found = filled[row, source]
        out[row[found], cell[found]] = out[row[found], source[found]]
        row, cell = row[~found], cell[~found]
    return out


def chance_agreement(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The share of registers in which disjoint sets of ``n`` and ``m`` elements
    agree because registers keep only a few bits."""
    n, m = np.maximum(n / REGISTERS, 1e-9)[:, None], np.maximum(m / REGISTERS, 1e-9)[:, None]
    top = 2.0 ** -np.arange(0, 62)
    inside = np.exp(-(n + m) * top / 2) - np.exp(-(n + m) * top)
    return (n * m / (n + m) * top * inside).sum(axis=1) / (1 << (MANTISSA + 1))


def estimate(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sketched sets, corrected for chance agreement."""
    chance = chance_agreement(n, m)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            for start, end in chunks(texts):
                sets = list(distinct_shingles(texts.slice(start, end - start), size))
                node = [node_of(s) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(2).slice(start, end - start),
                    batch.column(0).slice(start, end - start),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(node, pa.int64()),
                    pa.array([r.tobytes() for r in sketch(sets)], pa.binary()),
                ], ["row", "doc_id", "n_shingles", "node", "registers"])

    return in_small_batches(docs).mapInArrow(run, "row long, doc_id long, n_shingles long, node long, registers binary")


def _likely(pairs: DataFrame, least: float) -> DataFrame:
    """Whether the estimated similarity of each pair is at least ``least``."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = {name: batch.column(name) for name in ("registers", "hub_registers", "n", "hub_n")}
                a, b = (np.frombuffer(b"".join(x[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("registers", "hub_registers"))
                likely = estimate(a, b, x["n"].to_numpy().astype(float), x["hub_n"].to_numpy().astype(float)) >= least
                yield batch.select(["node", "hub"]).append_column("likely", pa.array(likely))

    return pairs.mapInArrow(run, "node long, hub long, likely boolean")


def _in_blocks(members: DataFrame, settled: str, size: Column) -> DataFrame:
    """The groups of ``members`` by hub in which not all are ``settled``. Groups of
    many members or bytes (``size`` is a member's) are cut into blocks, and ``hub, i,
    j`` is each pair of blocks."""
    groups = members.groupBy("hub").agg(F.count("*").alias("members"), F.sum(size).alias("bytes"), F.bool_and(settled).alias("done"))
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("bytes") / BLOCK_BYTES))
    groups = groups.where("not done and members > 1").select("hub", blocks.alias("blocks"))
    rows = members.join(groups, "hub").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    return rows.select(*members.columns, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def distances(sets: list[np.ndarray], wanted: np.ndarray) -> Iterator[np.ndarray]:
    """For each wanted set the number of elements in which every set differs from it.

    Elements that most sets have are turned into elements that few sets lack, which
    leaves the differences as they are. What a group shares then costs nothing, and a
    set is compared through the lists of its own elements only."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    row, count = np.repeat(np.arange(n), sizes), np.bincount(element)
    common = np.flatnonzero(2 * count > n)
    order = np.argsort(element, kind="stable")
    ends = np.cumsum(count)
    elements, rows = [element[order]], [row[order]]
    keep = np.repeat(2 * count <= n, count)
    elements[0], rows[0] = elements[0][keep], rows[0][keep]
    for e in common:
        lacking = np.ones(n, bool)
        lacking[row[order[ends[e] - count[e] : ends[e]]]] = False
        rows.append(np.flatnonzero(lacking))
        elements.append(np.full(len(rows[-1]), e))
    element, row = np.concatenate(elements), np.concatenate(rows)
    order = np.argsort(element, kind="stable")
    lists, count = row[order], np.bincount(element, minlength=len(count))
    start = np.cumsum(count) - count
    by_row, sizes = element[np.argsort(row, kind="stable")], np.bincount(row, minlength=n)
    first = np.cumsum(sizes) - sizes
    for x in wanted:
        mine = by_row[first[x] : first[x] + sizes[x]]
        length = count[mine]
        at = np.repeat(start[mine] - np.cumsum(length) + length, length) + np.arange(length.sum())
        yield sizes + sizes[x] - 2 * np.bincount(lists[at], minlength=n)


def pairs_to_compare(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """The ``pairs (node, hub)`` whose estimated similarity is at least ``least``,
    and those of nodes that agree as much with another member of the hub's group."""
    mine = nodes.select("node", F.col("n_shingles").alias("n"), "registers")
    its = mine.toDF("hub", "hub_n", "hub_registers")
    pairs = stored(_likely(pairs.join(mine, "node").join(its, "hub"), least), "estimates")

    def run(members: pd.DataFrame) -> pd.DataFrame:
        registers = np.frombuffer(b"".join(members["registers"]), np.uint16).reshape(-1, REGISTERS)
        far = np.flatnonzero(~members["likely"].to_numpy(bool))
        cells = list(registers.astype(np.int64) + np.arange(REGISTERS) * 65536)
        most = 2 * (1 - least) * REGISTERS  # two registers that disagree are two cells apart
        near = [x for x, apart in zip(far, distances(cells, far), strict=True) if np.count_nonzero(apart <= most) > 1]
        return members.iloc[near][["node", "hub"]]

    rows = _in_blocks(pairs, "likely", F.lit(2 * REGISTERS)).join(nodes.select("node", "registers"), "node")
    beside = rows.groupBy("hub", "i", "j").applyInPandas(run, "node long, hub long").distinct()
    return pairs.where("likely").select("node", "hub").union(beside)


def _compared(pairs: DataFrame, percent: int) -> DataFrame:
    """Exact comparison of each node's set with its hub's: whether they are
    linked, and the elements in which they differ."""
    def run(batches):
        for batch in batches:
            rows = []
            for node, hub, mine, its in zip(*(batch.column(c).to_pylist() for c in ("node", "hub", "set", "hub_set")), strict=True):
                a, b = np.frombuffer(mine, np.uint64), np.frombuffer(its, np.uint64)
                differ = np.setxor1d(a, b, assume_unique=True)
                both = (len(a) + len(b) - len(differ)) // 2
                rows.append((node, hub, 100 * both >= percent * (both + len(differ)), len(a), len(b), differ.tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(_COMPARED.names, r, strict=True)) for r in rows], _COMPARED)

    return pairs.mapInArrow(run, "node long, hub long, linked boolean, n long, hub_n long, differ binary")


_COMPARED = pa.schema([("node", pa.int64()), ("hub", pa.int64()), ("linked", pa.bool_()), ("n", pa.int64()), ("hub_n", pa.int64()), ("differ", pa.binary())])


def links_beside_hub(members: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links among the members of one hub's group that the hub itself does not
    give: for each member that is not linked with the hub, one link into every
    separate group that it belongs to.

    Two sets differ by as much as the sets of what they differ in from the hub."""
    differ = [np.frombuffer(d, np.uint64) for d in members["differ"]]
    nodes, sizes, linked = (members[c].to_numpy() for c in ("node", "n", "linked"))
    group = np.where(linked, -1, np.arange(len(members)))
    unlinked, found = np.flatnonzero(~linked), []
    for x, apart in zip(unlinked, distances(differ, unlinked), strict=True):
        both = (sizes + sizes[x] - apart) // 2
        near = np.flatnonzero((100 * both >= percent * (both + apart)) & (group != group[x]))
        if len(near):
            groups, first = np.unique(group[near], return_index=True)
            found += [(int(nodes[x]), int(nodes[near[i]])) for i in first]
            group[np.isin(group, np.append(groups, group[x]))] = groups.min() if -1 in groups else group[x]
    return found


def _links_beside_hubs(compared: DataFrame, percent: int) -> DataFrame:
    """``links_beside_hub`` for all groups with an unlinked member."""
    rows = _in_blocks(compared.select("hub", "node", "n", "linked", "differ"), "linked", F.octet_length("differ"))

    def run(members: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(links_beside_hub(members, percent), columns=["a", "b"], dtype="int64")

    return rows.groupBy("hub", "i", "j").applyInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, row: Column | None = None) -> DataFrame:
    """The group of near-duplicates of each document of ``docs (doc_id, text)``.

    Documents are linked when their sets of distinct ``shingle``-word shingles
    (``A-Z`` folded; a shorter text is one shingle) have a Jaccard similarity of
    at least ``percent`` per cent. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id that links lead to),
    ``kept`` (``doc_id = component_id``), ``group`` (a number for the group, NULL
    without shingles) and ``row``, what that expression says of the input row.
    NULL and blank texts have no shingles, link with nothing and are kept.
    Rows with a repeated doc_id are documents of their own; a NULL doc_id is
    linked like any other but never names a group unless it stands alone."""
    docs = docs.select("doc_id", "text", (F.lit(None) if row is None else row).cast("long").alias("row"))
    rows = stored(_sketches(docs, shingle), "sketches")
    nodes = rows.where("node is not null").dropDuplicates(["node"]).select("node", "n_shingles", "registers")
    width = 2 * ROWS
    banded = nodes.select("node", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    banded = banded.select("node", F.xxhash64("band", F.expr(f"substring(registers, band * {width} + 1, {width})")).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(banded.join(shared, "bucket"), "buckets")
    # the member that meets most others in its buckets stands in the middle of a group
    central = shared.groupBy("node").agg(F.sum("members").alias("met"))
    ranked = shared.join(central, "node").select("bucket", "node", F.struct("met", "node").alias("rank"))
    hubs = ranked.groupBy("bucket").agg(F.max("rank").alias("top")).select("bucket", F.col("top.node").alias("hub"))
    pairs = shared.select("bucket", "node").join(hubs, "bucket").where("node <> hub").select("node", "hub").distinct()
    pairs = stored(pairs_to_compare(pairs, nodes, percent / 100 - MARGIN), "pairs")

    wanted = pairs.select("node").union(pairs.select("hub")).distinct()
    first = rows.join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    sets = stored(_sets(docs, stored(first, "wanted"), shingle), "sets")
    compared = pairs.join(sets, "node").join(sets.toDF("hub", "hub_set"), "hub")
    compared = stored(_compared(compared, percent), "compared")
    links = compared.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    roots = connected_components(links.union(_links_beside_hubs(compared, percent)))

    rows = rows.drop("registers").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    rows = rows.join(lowest, "root", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return rows.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), F.col("root").alias("group"), "row")


def without_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest
    doc_id (any one of equals). Documents without a word all stay."""
    number = unused(docs, "row")
    docs = stored(docs.withColumn(number, F.monotonically_increasing_id()), "documents")
    found = stored(near_duplicates(docs, shingle, percent, F.col(number)).select("row", "doc_id", "group"), "groups")
    first = found.where("group is not null").groupBy("group").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"))
    kept = first.select("first.row").union(found.where("group is null").select("row"))
    kept = stored(kept.withColumnRenamed("row", number), "kept")
    return docs.join(small(kept, 16), number, "left_semi").drop(number)


def _sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``(node, set)`` of the wanted nodes, from one document of each."""
    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            for start, end in chunks(texts):
                nodes = batch.column(0).slice(start, end - start).to_pylist()
                sets = distinct_shingles(texts.slice(start, end - start), size)
                # another document with the same doc_id has another set
                found = [(n, s.tobytes()) for n, s in zip(nodes, sets, strict=True) if node_of(s) == n]
                yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())], ["node", "set"])

    wanted = small(wanted.select("node", F.col("doc_id").alias("_id")), 40)
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")))
    return texts.select("node", "text").mapInArrow(run, "node long, set binary").dropDuplicates(["node"])
