"""Token counts under a unigram model, without encoding any text.

A word's tokens are its likeliest segmentation into vocabulary pieces. The
distinct words of a batch are visited in the order of a trie: the forward
scores of a prefix are computed once for all words that share it, and each
word's count is kept where it ends. A text's count is the sum over its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from corpus_bayes.llm.tables import in_small_batches
from corpus_bayes.llm.words import chunks

#: Words whose counts a Python worker keeps, at most.
KEPT_WORDS = 500_000
START = "▁"  # stands for the white space before a word


def unigram_pieces(model_path: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary on the driver with log-likelihoods
    by Zipf's law of their rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = [model.id_to_piece(i) for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {text: -math.log(rank + 2) for rank, text in enumerate(texts)}


def count_tokens(words: Iterable[str], pieces: dict[str, float], longest: int) -> dict[str, int]:
    """The number of tokens of each distinct word.

    A character in no piece costs more than any piece and counts as one token
    for each of its UTF-8 bytes; of equally likely segmentations the one with
    fewer tokens counts."""
    unknown = min(pieces.values(), default=0.0) - 10
    out, before = {}, ""
    best: list[tuple[float, int]] = [(0.0, 0)]  # score and minus the tokens of each prefix
    for word in sorted(words):
        shared, most = 0, min(len(word), len(before))
        while shared < most and word[shared] == before[shared]:
            shared += 1
        del best[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            score, tokens = best[end - 1]
            top = (score + unknown, tokens - len(word[end - 1].encode()))
            for start in range(max(0, end - longest), end):
                value = pieces.get(word[start:end])
                if value is not None:
                    score, tokens = best[start]
                    top = max(top, (score + value, tokens - 1))
            best.append(top)
        out[word], before = -best[-1][1], word
    return out


@lru_cache(1)
def _kept(key: int) -> dict[bytes, int]:
    """Counts that later tasks of a Python worker find filled."""
    return {}


def token_counts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each whole text of ``docs``;
    NULL and blank texts have none."""
    longest, key = max(map(len, pieces), default=1), hash(frozenset(pieces.items()))

    def run(batches):
        known = _kept(key)
        for batch in batches:
            for a, b in chunks(batch.column(1)):
                words = [(text or "").encode().split() for text in batch.column(1).slice(a, b - a).to_pylist()]
                if len(known) > KEPT_WORDS:
                    known.clear()
                new = set(chain.from_iterable(words)).difference(known)
                found = count_tokens((START + w.decode() for w in new), pieces, longest)
                known.update((w[1:].encode(), n) for w, n in found.items())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(map(len, words), pa.int64()),
                    pa.array([sum(map(known.__getitem__, text)) for text in words], pa.int64()),
                ], ["doc_id", "n_words", "n_tokens"])

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
