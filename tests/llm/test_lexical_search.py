"""Ranked search against scores computed document by document, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from corpus_bayes.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranking(docs, items, k=10):
    docs = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, holding = sum(c.total() for _, c in docs), Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[t] + 1))) for t in {*terms(text)} & {*holding}}
        scores = []
        for i, c in docs:
            m = 10 + 90 * c.total() * len(docs) // total
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items())
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Ü", "é9", "a_b", "x\x7fy", "İ"]
    docs = [(i, " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(1, 40)))) for i in range(3000)]
    docs += [(3000, None), (3001, ""), (3002, "-- !"), (3003, "w1 " * 100_000), (7, docs[7][1]), *((i, "w3, W4 copy") for i in range(4000, 5000))]
    items = [(1, "w3 w4 copy"), (2, "w59 w58 ü É9 i"), (3, None), (4, "nothing known"), (5, " ".join(words)), (6, "")]
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as term"))
    asked = spark.createDataFrame([*items, (None, "w3")], "item_id long, text string")
    got = sorted(tuple(r) for r in lexical_search.search(index, asked).collect())
    assert got == ranking(docs, items)


def test_terms_are_cut_at_ascii_marks_only():
    texts = ["It's A-b_c", "ß x €5", None, "", "KK"]
    hashes, at = lexical_search.terms(pa.array(texts))
    assert np.diff(at).tolist() == [len(terms(t)) for t in texts]
    assert len(np.unique(hashes)) == len({t for text in texts for t in terms(text)})


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(docs), items).count() == 0
    index = lexical_search.build_index(spark.createDataFrame([(1, "word")], "doc_id long, text string"))
    assert lexical_search.search(index, items.limit(0)).count() == 0
