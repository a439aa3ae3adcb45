"""Packing documents into as few token sequences as possible.

Only the histogram of lengths decides, and it has at most one entry per
possible length, however many documents there are. Following the linear
grouping scheme for bin packing, large lengths are rounded up to the largest of
groups of equal cardinality; sequences are configured from those few sizes;
actual documents, longest first, take the places of their group; and small
documents go where they fit best. The plan consists of runs of equal
sequences. Documents are numbered within their length and find their place in
the plan by a join.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpus_bayes.llm.tables import in_small_batches, small, stored
from corpus_bayes.llm.words import chunks, cut_words

LENGTH = 4096
#: Lengths up to this share of a sequence count as small.
SMALL = 1 / 4
GROUPS = 1024
#: Words whose ids a Python worker keeps, some 40 bytes each, give or take a batch.
KEPT_WORDS = 400_000
#: Words that are encoded at once.
ENCODED_WORDS = 5_000
#: Pieces that one task numbers.
RUN = 100_000


def _is(*ranges: tuple[int, int]) -> np.ndarray:
    return np.isin(np.arange(256), [c for a, b in ranges for c in range(a, b + 1)])


#: Words of these letters, ASCII and Latin-1, are the same in every normal form.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_ASCII_LETTER = _is((65, 90), (97, 122))
_SECOND = _is((0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF))  # of a Latin-1 letter, behind 0xC3
#: Byte-level vocabularies write a visible byte as itself, others from 256 on;
#: the space, which parts words here, stays.
_BYTES = np.arange(256, dtype="<u4")
_HIDDEN = ~_is((33, 126), (161, 172), (174, 255))
_BYTES[_HIDDEN] = 256 + np.arange(_HIDDEN.sum())
_BYTES[32] = 32


def letter_joints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where letters meet marks or digits inside words. Words with an apostrophe
    or a character beyond ASCII and Latin-1 letters stay whole."""
    second = np.zeros(len(data), bool)
    second[1:] = (data[:-1] == 0xC3) & _SECOND[data[1:]]
    letter = _ASCII_LETTER[data] | second
    letter[:-1] |= second[1:]
    whole = np.concatenate(([0], np.cumsum((data >= 0x80) & ~letter | (data == ord("'")))))
    at = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    word = np.searchsorted(starts, at, side="right") - 1
    at, word = at[word >= 0], word[word >= 0]
    start, end = starts[word], ends[word]
    return at[(at > start) & (at < end) & (whole[end] == whole[start])]


class WordIds:
    """Token ids of texts under a tokenizer that never joins text across white
    space: every distinct word, or run of letters in it, is encoded once."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        # letters that need no more than lower case go to the model as they are
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        end = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that end a word
        self.last[[i for t, i in self.tokenizer.get_vocab().items() if end and t.endswith(end)]] = True
        # whether letters are lower-cased and apart from marks and digits
        whole, marks = (e.tolist() for e in self._encode(["WörD$,1É", "$,1"]))
        self.plain = bool(end) and whole == [*self._letters(["WörD"])[0].tolist(), *marks, *self._letters(["É"])[0].tolist()]
        self.clear()

    def _encode(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of runs of letters, and how many each has."""
        text = _BYTES[np.frombuffer(" ".join(words).lower().encode(), np.uint8)].tobytes().decode("utf-32-le")
        ids = np.array(self.letters.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        return ids, np.diff(np.flatnonzero(self.last[ids]) + 1, prepend=0)

    def clear(self) -> None:
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int64)  # of known words, by hash
        self.starts, self.ids = np.zeros(1, np.int64), np.empty(0, np.uint32)  # by number

    def _learn(self, words: list[str]) -> np.ndarray:
        """Keeps the ids of new words and returns the words' numbers."""
        plain = np.array([self.plain and LETTERS.fullmatch(w) is not None for w in words], bool)
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        ids, sizes = [self.ids], []
        for at in range(0, len(words), ENCODED_WORDS):
            some = order[at : at + ENCODED_WORDS]
            letters, other = [words[i] for i in some if plain[i]], [words[i] for i in some if not plain[i]]
            if letters:
                found, size = self._letters(letters)
                ids.append(found)
                sizes.append(size)
            if other:
                found = self._encode(other)
                ids.extend(found)
                sizes.append(np.array([len(f) for f in found], np.int64))
        number = np.empty(len(words), np.int64)
        number[order] = len(self.starts) - 1 + np.arange(len(words))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))))
        self.ids = np.concatenate(ids)
        return number

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; NULL has none."""
        if len(self.hashes) > KEPT_WORDS:
            self.clear()
        # texts that spell out a special token are encoded whole
        special = np.flatnonzero(pc.match_substring_regex(texts.fill_null(""), self.special)) if self.special else []
        data, begin, end, hashes, bounds = cut_words(texts, self.plain, letter_joints if self.plain else None)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        if len(new):
            raw, at = data.tobytes(), np.searchsorted(self.hashes, distinct[new])
            numbers = self._learn([raw[a:b].decode() for a, b in zip(begin[first[new]].tolist(), end[first[new]].tolist(), strict=True)])
            self.hashes, self.numbers = np.insert(self.hashes, at, distinct[new]), np.insert(self.numbers, at, numbers)
        at = self.numbers[np.searchsorted(self.hashes, distinct)][which]
        start, size = self.starts[at], self.starts[at + 1] - self.starts[at]
        stop = np.cumsum(size)
        ids = self.ids[np.repeat(start - (stop - size), size) + np.arange(size.sum())]
        stop = np.concatenate(([0], stop))[bounds]
        out = [ids[a:b] for a, b in zip(stop[:-1], stop[1:], strict=True)]
        for i in special:
            out[i] = self._encode([texts[int(i)].as_py()])[0]
        return out


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """One encoder for all tasks of a Python worker, with the words it knows."""
    return WordIds(tokenizer)


def pieces(docs: DataFrame, tokenizer_path: str, end: int = 1, length: int = LENGTH) -> DataFrame:
    """The token ids of each whole text of ``docs (doc_id, text)`` with ``end``
    behind them, cut into pieces only where they exceed ``length``.

    ``tokenizer_path`` names a tokenizer file on the driver. Returns doc_id,
    piece (from 0), start, length, ids_crc32 (of little-endian 32-bit ids) and
    ids. NULL and blank texts consist of ``end`` alone."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()

    def run(batches):
        encoder = word_ids(tokenizer)
        for batch in batches:
            for a, b in chunks(batch.column(1), 1 << 20):
                rows = []
                for doc_id, ids in zip(batch.column(0).slice(a, b - a).to_pylist(), encoder.encode(batch.column(1).slice(a, b - a)), strict=True):
                    ids = np.append(ids, end).astype("<u4")
                    for at in range(0, len(ids), length):
                        part = ids[at : at + length]
                        rows.append((doc_id, at // length, at, len(part), zlib.crc32(part.tobytes()), part))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE.types, strict=True)], schema=_PIECE)

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")


_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))])


def configure(sizes: list[int], left: list[int], length: int) -> list[int]:
    """The fullest sequence that holds the largest size still left: indexes of
    ``sizes`` (descending), by the sums that can be reached."""
    first = next(i for i, n in enumerate(left) if n)
    chosen, room = [first], length - sizes[first]
    steps, sums = [], 1  # bit s: the sum s can be reached
    for i in range(first, len(sizes)):
        for _ in range(min(left[i] - (i == first), room // sizes[i])):
            steps.append((i, sums))
            sums |= sums << sizes[i] & ((2 << room) - 1)
    at = sums.bit_length() - 1
    for i, before in reversed(steps):
        if not before >> at & 1:
            chosen.append(i)
            at -= sizes[i]
    return chosen


def plan(histogram: dict[int, int], length: int = LENGTH, groups: int = GROUPS) -> list[tuple[int, int, int, int, int]]:
    """Places for ``histogram[n]`` pieces of each length ``n``, as runs
    ``(n, first, count, sequence, offset)``: the pieces numbered ``first`` to
    ``first + count - 1`` of length ``n`` go to ``sequence`` and the following
    sequences, one to each, at ``offset``."""
    out: list[tuple[int, int, int, int, int]] = []
    used: dict[int, int] = defaultdict(int)  # pieces of a length that have a place
    bins: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: (sequence, count)
    sequences = 0

    def put(n: int, count: int, sequence: int, offset: int) -> None:
        out.append((n, used[n], count, sequence, offset))
        used[n] += count

    large = sorted((n for n in histogram if n > length * SMALL), reverse=True)
    share = max(1, -(-sum(histogram[n] for n in large) // groups))
    queues: list[list[list[int]]] = []  # per group, lengths and counts, longest first
    room = 0
    for n in large:
        count = histogram[n]
        while count:
            if not room:
                queues.append([])
                room = share
            took = min(room, count)
            queues[-1].append([n, took])
            count, room = count - took, room - took
    sizes, left = [q[0][0] for q in queues], [sum(c for _, c in q) for q in queues]
    for queue in queues:
        queue.reverse()
    while any(left):
        chosen = configure(sizes, left, length)
        times = min(left[i] // chosen.count(i) for i in set(chosen))
        runs = [(sequences, times, 0)]
        sequences += times
        for i in chosen:
            left[i] -= times
            filled = []
            for sequence, count, offset in runs:
                while count:
                    n, there = queues[i][-1]
                    took = min(count, there)
                    put(n, took, sequence, offset)
                    filled.append((sequence, took, offset + n))
                    sequence, count = sequence + took, count - took
                    queues[i][-1][1] -= took
                    if took == there:
                        queues[i].pop()
            runs = filled
        for sequence, count, offset in runs:
            bins[length - offset].append((sequence, count))

    rooms = sorted(bins)
    for n in sorted((n for n in histogram if n <= length * SMALL), reverse=True):
        count = histogram[n]
        while count:
            at = bisect_left(rooms, n)
            if at == len(rooms):
                more = -(-count // (length // n))
                bins[length].append((sequences, more))
                sequences += more
                insort(rooms, length)
            free = rooms[at]
            sequence, there = bins[free].pop()
            took = min(there, count)
            if took < there:
                bins[free].append((sequence + took, there - took))
            if not bins[free]:
                rooms.pop(at)
            each = max(1, min(free // n, count // took))
            for k in range(each):
                put(n, took, sequence, length - free + k * n)
            count -= each * took
            if free > each * n:
                if not bins[free - each * n]:
                    insort(rooms, free - each * n)
                bins[free - each * n].append((sequence, took))
    return out


def pack(parts: DataFrame, length: int = LENGTH) -> DataFrame:
    """A stored table of ``pieces`` with ``sequence_id`` and ``offset``: each
    piece's place, without gaps from 0 and at most ``length`` tokens together.
    Equal pieces may swap places; an empty table stays empty."""
    counts = {r["length"]: r["count"] for r in parts.groupBy("length").count().collect()}  # at most ``length`` rows
    runs = max(1, -(-sum(counts.values()) // RUN))
    rows = parts.withColumn("_run", F.pmod(F.xxhash64("doc_id", "start"), F.lit(runs)))
    by_run = Window.partitionBy("length").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("length", "_run").count().select("length", "_run", F.coalesce(F.sum("count").over(by_run), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_run").orderBy("doc_id", "start", "ids_crc32")
    rows = rows.withColumn("_number", F.row_number().over(inside)).join(small(stored(before, "numbers"), 24), ["length", "_run"])
    rows = rows.withColumn("_number", F.col("_number") + F.col("_before") - 1)
    places = parts.sparkSession.createDataFrame(plan(counts, length), "_n long, _first long, _count long, _sequence long, offset long")
    here = (F.col("length") == F.col("_n")) & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_first") + F.col("_count"))
    placed = rows.join(small(places, 40), here)
    return placed.select(*parts.columns, (F.col("_sequence") + F.col("_number") - F.col("_first")).alias("sequence_id"), "offset")
