"""Words of whole texts as 64-bit hashes, computed for an Arrow batch at once.

A word is a run of characters other than the six ASCII white-space characters
(``WORD``). White space and ``A-Z`` are single bytes in UTF-8 and never part of
another character, so words can be cut and folded to lower case on the bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers; every output bit depends on
    every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**bits`` powers of the base and of its inverse."""
    def run(base: int) -> np.ndarray:
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


@cache
def _codes(fold: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold:
        codes[65:91] = codes[97:123]
    return codes


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``limit`` bytes together; a longer
    text stands alone."""
    sizes = np.diff(_offsets(texts))
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield start, len(sizes)


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def cut_words(
    texts: pa.Array, fold: bool, joints: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts: the texts' bytes, where each word starts and
    ends in them, its hash, and the bounds of each text's words. ``fold`` makes
    ``A-Z`` count as ``a-z``. ``joints`` gets bytes, starts and ends, and names
    places inside words where they are cut further."""
    none = np.empty(0, np.int64)
    texts = texts.fill_null("")
    at = _offsets(texts) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]] if len(texts) else np.empty(0, np.uint8)
    at = at - at[0]
    n = len(data)
    if n == 0:
        return data, none, none, np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    inside = ~_SPACE[data]
    cut = np.zeros(n + 1, bool)  # a text begins here
    cut[at] = True
    before = np.concatenate(([False], inside[:-1])) & ~cut[:-1]
    after = np.concatenate((inside[1:], [False])) & ~cut[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    if joints:
        more = joints(data, starts, ends)
        starts, ends = np.sort(np.concatenate((starts, more))), np.sort(np.concatenate((ends, more)))
    power, inverse = _powers(max(16, int(n - 1).bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_codes(fold)[data] * power[:n], out=total[1:])
    return data, starts, ends, mix((total[ends] - total[starts]) * inverse[starts]), np.searchsorted(starts, at)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, ``A-Z`` folded, and the bounds of each
    text's words: those of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
    NULL texts have no words."""
    return cut_words(texts, True)[3:]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; for fewer words the whole
    sequence counts as one; nothing for none."""
    if len(words) == 0:
        return words
    size_here = min(size, len(words))
    out = np.full(len(words) - size_here + 1, size_here, np.uint64)
    for i in range(size_here):
        out = mix(out * np.uint64(_BASE) + words[i : len(words) - size_here + 1 + i])
    return out
