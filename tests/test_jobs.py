"""Jobs without reference SQL, checked against brute-force Python versions,
round trips and the laws they promise, on the smallest data folder."""

import csv
import hashlib
import io
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpus_bayes.plans import common, corpus, files, sketches, spam, topics, tuning
from corpus_bayes.session import fresh_dir


@pytest.fixture(scope="module")
def messages(spark, small_dir):
    return [r.asDict() for r in common.messages(spark, small_dir).dropDuplicates(["msg_id"]).collect()]


def _py_tokens(text):
    import re

    kept = re.sub(r"[^A-Za-z0-9\t\n\x0b\x0c\r ]", "", text or "")
    return re.findall(r"[^\t\n\x0b\x0c\r ]+", kept.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def test_remove_stop_words_brute_force(spark, small_dir, messages):
    stop = {r["word"] for r in common.read_table(spark, small_dir, "stop_words").collect()}
    import re

    got = {r["msg_id"]: r["text"] for r in corpus.remove_stop_words(spark, small_dir).collect()}
    for m in messages:
        words = re.findall(r"[^\t\n\x0b\x0c\r ]+", m["text"] or "")
        assert got[m["msg_id"]] == " ".join(w for w in words if w not in stop)


def test_filter_rare_words_same_words_as_vocabulary(spark, small_dir):
    kept = {r["word"]: r["feature_id"] for r in corpus.filter_rare_words_job(spark, small_dir).collect()}
    vocab = {r["word"] for r in corpus.build_vocabulary_job(spark, small_dir).collect()}
    assert set(kept) == vocab
    assert len(set(kept.values())) == len(kept)


def test_vectors_round_trip_to_term_counts(spark, small_dir, messages):
    vectors = corpus.vectorize_corpus(spark, small_dir)
    assert vectors.count() == len(messages)
    flat = sorted(tuple(r) for r in corpus.flatten_vectors(spark, small_dir).collect())
    terms = sorted(tuple(r) for r in corpus.term_counts_job(spark, small_dir).collect())
    assert flat == terms


def test_class_probabilities_and_misclassified(spark, small_dir):
    probs = spam.class_probabilities(spark, small_dir)
    sums = probs.groupBy("msg_id").agg(F.sum("probability").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums)
    wrong = spam.misclassified_messages(spark, small_dir).collect()
    preds = {r["msg_id"]: r for r in spam.predict_batch(spark, small_dir).collect()}
    assert {r["msg_id"] for r in wrong} == {k for k, r in preds.items() if r["label"] != r["prediction"]}
    assert all(r["margin"] >= -1e-9 for r in wrong)


def test_top_class_words_brute_force(spark, small_dir):
    lik = defaultdict(dict)
    for r in spam.feature_log_likelihoods(spark, small_dir).collect():
        lik[r["label"]][r["feature_id"]] = r["log_likelihood"]
    words = {r["feature_id"]: r["word"] for r in corpus.build_vocabulary_job(spark, small_dir).collect()}
    got = sorted((r["label"], r["rank"], r["word"]) for r in spam.top_class_words(spark, small_dir).collect())
    want = []
    for c, o in ((0, 1), (1, 0)):
        ranked = sorted(words, key=lambda f: (-(lik[c][f] - lik[o][f]), words[f]))[:20]
        want += [(c, i + 1, words[f]) for i, f in enumerate(ranked)]
    assert got == sorted(want)


def test_top_spam_senders_ranks(spark, small_dir):
    rows = spam.top_spam_senders(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["n_spam"], r["sender"]) for r in rows]
    assert keys == sorted(keys)


def test_split_corpus_sizes_and_round_trip(spark, small_dir, messages):
    train = [m for m in messages if m["dataset"] == "train"]
    out = fresh_dir(spark, "split-test")
    rows = files.split_corpus(spark, small_dir, out).collect()
    sides = Counter(r["side"] for r in rows)
    assert sides["test"] == math.ceil(0.2 * len(train)) and sum(sides.values()) == len(train)
    keys = sorted(hashlib.md5(f"42:{m['msg_id']}".encode()).hexdigest() for m in train)
    cut = keys[sides["test"] - 1]
    for r in rows:
        k = hashlib.md5(f"42:{r['msg_id']}".encode()).hexdigest()
        assert (k <= cut) == (r["side"] == "test")


def test_merge_csv_tables_round_trip(spark, small_dir, messages):
    got = {r["msg_id"]: r for r in files.merge_csv_tables(spark, small_dir).collect()}
    train = {str(m["msg_id"]): m for m in messages if m["dataset"] == "train"}
    assert set(got) == set(train)
    for k, m in train.items():
        assert (got[k]["text"] or "") == (m["text"] or "")


def test_write_table_csv_round_trip(spark, small_dir, messages):
    back = {r["msg_id"]: r.asDict() for r in files.write_table_csv(spark, small_dir).collect()}
    assert len(back) == len(messages)
    for m in messages:
        b = back[m["msg_id"]]
        for c, v in m.items():
            assert (b[c] if b[c] is not None else "") == (v if v is not None else ""), c


def test_written_vocabulary_and_features(spark, small_dir):
    vocab = sorted((r["word"], r["feature_id"]) for r in corpus.build_vocabulary_job(spark, small_dir).collect())
    assert sorted(tuple(r) for r in files.write_vocabulary(spark, small_dir).collect()) == vocab
    feats = files.write_features(spark, small_dir).collect()
    exported = sorted(tuple(r) for r in files.export_features(spark, small_dir).collect())
    n_train = common.unique_messages(spark, small_dir, [], ["train"]).count()
    assert sorted(tuple(r) for r in feats if r["vectorIndex"] < n_train) == exported


def test_read_vocabulary_brute_force(spark, small_dir):
    lines = defaultdict(list)
    for r in common.read_table(spark, small_dir, "vocab_lines").collect():
        lines[r["file_name"]].append((r["line_no"], r["line"]))
    import re

    want = {}
    for name, rows in lines.items():
        cells = []
        ok = True
        for no, line in sorted(rows)[1:]:
            line = line[:-1] if line.endswith("\r") else line
            parts, cur, quoted = [], "", False
            for ch in line:
                if ch == '"':
                    quoted = not quoted
                elif ch == "," and not quoted:
                    parts.append(cur)
                    cur = ""
                else:
                    cur += ch
            parts.append(cur)
            if len(parts) != 2:
                ok = False
                break
            cells.append((no, parts))
        if not ok:
            continue
        for no, (a, b) in cells:
            word = re.match(r"[\t\n\x0b\x0c\r ]*([^\t\n\x0b\x0c\r ]*)", a).group(1)
            m = re.match(r"[\t\n\x0b\x0c\r ]*([+-]?[0-9]+)", b)
            want[(name, word)] = int(m.group(1)) if m else 0
    got = {(r["file_name"], r["word"]): r["feature_id"] for r in files.read_vocabulary(spark, small_dir).collect()}
    assert got == want


def test_merge_corpus_files_brute_force(spark, small_dir):
    lines = defaultdict(list)
    for r in common.read_table(spark, small_dir, "csv_lines").collect():
        lines[r["file_name"]].append((r["line_no"], r["line"]))
    want = {}
    for name, rows in lines.items():
        text = "\n".join(line for _, line in sorted(rows))
        try:
            records = [rec for rec in csv.reader(io.StringIO(text, newline=""), strict=True)]
        except csv.Error:
            continue
        records = [rec for rec in records if rec]
        header = [h.strip().lower() for h in records[0]]
        if any(len(rec) > len(header) for rec in records[1:]):
            continue
        for i, rec in enumerate(records[1:], start=1):
            want[(name, i)] = {h: (rec[j] if j < len(rec) and rec[j] != "" else None) for j, h in enumerate(header)}
    got = {(r["file_name"], r["record_no"]): r.asDict() for r in files.merge_corpus_files(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, rec in want.items():
        for h, v in rec.items():
            assert got[k][h] == v, (k, h)


def test_sketches_within_bounds(spark, small_dir, messages):
    counts = Counter(t for m in messages for t in _py_tokens(m["text"]))
    total = sum(counts.values())
    got = {r["word"]: r["frequency"] for r in sketches.approx_word_frequency(spark, small_dir).collect()}
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert w in got and abs(got[w] - c) <= 0.01 * c
        if c < 0.0005 * total:
            assert w not in got
    by_ds = defaultdict(list)
    for m in messages:
        by_ds[m["dataset"]].append(_py_tokens(m["text"]))
    distinct = {r["dataset"]: r for r in sketches.approx_distinct_words(spark, small_dir).collect()}
    quant = {r["dataset"]: r for r in sketches.approx_token_quantiles(spark, small_dir).collect()}
    for ds, docs in by_ds.items():
        exact = len({t for d in docs for t in d})
        assert distinct[ds]["n_messages"] == len(docs)
        assert abs(distinct[ds]["distinct_words"] - exact) <= 0.05 * exact
        lengths = sorted(len(d) for d in docs)
        n = len(lengths)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = quant[ds][col]
            assert v in lengths
            assert sum(1 for x in lengths if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in lengths if x < v) <= (q + 0.01) * n


def test_tuning_laws(spark, small_dir):
    evaluation = spam.evaluate_model(spark, small_dir).first()
    smoothing = {r["alpha"]: r for r in tuning.tune_smoothing(spark, small_dir).collect()}
    for m in ("accuracy", "precision", "recall", "f1"):
        a, b = smoothing[1.0][m], evaluation[m]
        assert (math.isnan(a) and math.isnan(b)) or a == b
    sizes = [r["vocabulary_size"] for r in tuning.tune_min_frequency(spark, small_dir).orderBy("min_frequency").collect()]
    assert sizes == sorted(sizes, reverse=True)
    curve = tuning.learning_curve(spark, small_dir).orderBy("fraction").collect()
    assert [r["n_train"] for r in curve] == sorted(r["n_train"] for r in curve)
    assert curve[-1]["accuracy"] == evaluation["accuracy"]
    folds = tuning.cross_validate(spark, small_dir).collect()
    n_train = common.unique_messages(spark, small_dir, [], ["train"]).count()
    assert all(r["n_train"] + r["n_test"] == n_train for r in folds)
    assert sum(r["n_test"] for r in folds) == n_train


def test_update_model_equals_retraining(spark, small_dir):
    from corpus_bayes.operators.model import train
    from corpus_bayes.operators.vocabulary import build_vocabulary

    docs = common.labelled_docs(spark, small_dir, ["train"], ["loaded_at"])
    base = docs.filter(F.col("loaded_at") < F.lit(spam.SECOND_QUARTER))
    full = train(docs, vocabulary=build_vocabulary(base)).model_table().collect()
    got = {(r["label"], r["feature_id"]): r for r in spam.update_model(spark, small_dir).collect()}
    assert len(got) == len(full)
    for r in full:
        g = got[(r["label"], r["feature_id"])]
        assert (g["word"], g["n_docs"], g["n"]) == (r["word"], r["n_docs"], r["n"])
        assert g["log_likelihood"] == pytest.approx(r["log_likelihood"], abs=1e-12)


def test_topics(spark, small_dir):
    report = topics.topic_classifier(spark, small_dir).collect()
    assert len({r["accuracy"] for r in report}) == 1
    labels = topics.label_input_topics(spark, small_dir).collect()
    n_input = common.unique_messages(spark, small_dir, [], ["input"]).count()
    assert len(labels) == n_input and all(r["topic"] is not None for r in labels)


def test_predict_text_equals_label_input(spark, small_dir):
    by_text = {r["msg_id"]: r["prediction"] for r in spam.predict_text(spark, small_dir).collect()}
    labelled = {r["msg_id"]: r["prediction"] for r in spam.label_input_messages(spark, small_dir).collect()}
    assert all(by_text[k] == v for k, v in labelled.items())


def test_probability_calibration_counts_all_test_messages(spark, small_dir):
    rows = spam.probability_calibration(spark, small_dir).collect()
    n_test = common.unique_messages(spark, small_dir, [], ["test"]).count()
    assert sum(r["n"] for r in rows) == n_test
    assert all(0 <= r["mean_probability"] <= 1 and r["lower"] <= r["mean_probability"] <= r["upper"] + 1e-12 for r in rows)


def _loop_metrics(model, test_docs):
    from corpus_bayes.operators import evaluation as ev

    r = ev.binary_metrics(ev.confusion_matrix(model.predict(test_docs, keep=["label"])), 1).first()
    return r["accuracy"], r["precision"], r["recall"], r["f1"]


def _same_metrics(a, b):
    return all((x is None and y is None) or (x == y) or (math.isnan(x) and math.isnan(y)) for x, y in zip(a, b))


def test_sweeps_equal_separate_trainings(spark, small_dir):
    """The one-plan sweeps give what training each variant on its own gives."""
    from corpus_bayes.functions.labels import utc_month
    from corpus_bayes.operators.corpus import hash_fold
    from corpus_bayes.operators.model import train

    docs = common.labelled_docs(spark, small_dir, ["train"]).withColumn("fold", hash_fold("msg_id", 5, 42))
    for r in tuning.cross_validate(spark, small_dir).collect():
        model = train(docs.filter(F.col("fold") != r["fold"]))
        assert model.vocabulary_size == r["vocabulary_size"] and model.n_docs == r["n_train"]
        got = (r["accuracy"], r["precision"], r["recall"], r["f1"])
        assert _same_metrics(got, _loop_metrics(model, docs.filter(F.col("fold") == r["fold"])))
    test = common.labelled_docs(spark, small_dir, ["test"])
    for r in tuning.tune_min_frequency(spark, small_dir).collect():
        model = train(docs, min_frequency=r["min_frequency"])
        assert model.vocabulary_size == r["vocabulary_size"]
        assert _same_metrics((r["accuracy"], r["precision"], r["recall"], r["f1"]), _loop_metrics(model, test))
    dated = common.labelled_docs(spark, small_dir, ["train", "test"], ["sent_at"]).filter(F.col("sent_at").isNotNull())
    dated = dated.withColumn("month", utc_month("sent_at"))
    for r in tuning.rolling_backtest(spark, small_dir).collect():
        part = dated.filter((F.col("dataset") == "train") & (F.col("month") < r["month"]))
        assert part.count() == r["n_train"]
        if r["n_train"] == 0:
            continue
        model = train(part)
        m = _loop_metrics(model, dated.filter((F.col("dataset") == "test") & (F.col("month") == r["month"])))
        assert _same_metrics((r["accuracy"], r["f1"]), (m[0], m[3]))


def test_evaluate_saved_features_equals_direct_evaluation(spark, small_dir):
    def rows(df):
        return {r["positive_class"]: tuple(r)[1:] for r in df.collect()}

    saved = rows(spam.evaluate_saved_features(spark, small_dir))
    direct = rows(spam.train_and_evaluate(spark, small_dir))
    assert saved.keys() == direct.keys()
    assert all(_same_metrics(saved[k], direct[k]) for k in direct)


def test_read_features_strict_brute_force(spark, small_dir):
    import re

    ws = "[\\t\\n\\x0b\\x0c\\r ]"
    strict = re.compile(
        rf"{ws}*([+-]?[0-9]+){ws}*[^\t\n\x0b\x0c\r ]{ws}*([+-]?[0-9]+){ws}*,{ws}*([+-]?[0-9]+)"
    )
    lines = defaultdict(list)
    for r in common.read_table(spark, small_dir, "feature_lines").collect():
        lines[r["file_name"]].append((r["line_no"], r["line"]))
    want = {}
    for name, rows in lines.items():
        parsed = []
        for no, line in sorted(rows)[1:]:
            line = line[:-1] if line.endswith("\r") else line
            m = strict.match(line)
            if m is None:
                parsed = None
                break
            parsed.append((no, int(m.group(1)), int(m.group(2)), int(m.group(3))))
        if parsed is None:
            continue
        vectors = defaultdict(dict)
        for _, doc, key, value in sorted(parsed):
            vectors[doc][key] = value
        top = max(vectors) if vectors else -1
        for doc in range(top + 1):
            want[(name, doc)] = vectors.get(doc, {})
    got = {(r["file_name"], r["vectorIndex"]): r["features"] for r in files.read_features_strict(spark, small_dir).collect()}
    assert got == want


def test_saved_feature_audit_brute_force(spark, small_dir):
    import re

    ws = "[\\t\\n\\x0b\\x0c\\r ]"
    sep = rf"{ws}*[^\t\n\x0b\x0c\r ]{ws}*"
    strict = re.compile(rf"{ws}*([+-]?[0-9]+){sep}([+-]?[0-9]+){ws}*,{ws}*([+-]?[0-9]+)")
    lenient = re.compile(rf"{ws}*([+-]?[0-9]+){sep}([+-]?[0-9]+){sep}([+-]?[0-9]+)")
    lines = defaultdict(list)
    for r in common.read_table(spark, small_dir, "feature_lines").collect():
        lines[r["file_name"]].append((r["line_no"], r["line"]))
    got = {r["file_name"]: r.asDict() for r in files.saved_feature_audit(spark, small_dir).collect()}
    assert set(got) == set(lines)
    for name, rows in lines.items():
        body = [(line[:-1] if line.endswith("\r") else line) for _, line in sorted(rows)[1:]]
        ok = [m for m in (lenient.match(b) for b in body) if m]
        triples = [tuple(int(g) for g in m.groups()) for m in ok]
        n_bad_strict = sum(1 for b in body if not strict.match(b))
        g = got[name]
        assert g["n_lines"] == len(body)
        assert g["n_bad_strict"] == n_bad_strict and g["strict_valid"] == (n_bad_strict == 0)
        assert g["n_bad_lenient"] == len(body) - len(ok) and g["n_entries"] == len(ok)
        assert g["n_pairs"] == len({(d, k) for d, k, _ in triples})
        assert g["n_docs"] == len({d for d, _, _ in triples})
        assert g["max_doc"] == (max(d for d, _, _ in triples) if triples else None)


def test_ingest_numbers_records_in_landing_order(spark, small_dir):
    valid = {(r["file_name"], r["line_no"]) for r in files.read_labeled_csv(spark, small_dir).collect()}
    landed = {(r["file_name"], r["line_no"]): r["landed_at"] for r in common.read_table(spark, small_dir, "csv_lines").collect()}
    order = sorted(valid, key=lambda k: (landed[k], k[0], k[1]))
    got = {(r["file_name"], r["line_no"]): r for r in files.ingest_corpus_files(spark, small_dir).collect()}
    assert {k: got[k]["doc_id"] for k in got} == {k: i for i, k in enumerate(order)}
    assert all(r["label"] == (1 if r["raw_label"] in ("spam", "Spam", "1") else 0) for r in got.values())


def _py_model(messages, min_frequency):
    """Vocabulary by first appearance, and counts and log likelihoods by (class, id)."""
    rows = sorted((m["msg_id"], m["raw_label"] in ("spam", "Spam", "1"), _py_tokens(m["text"])) for m in messages if m["dataset"] == "train")
    frequency = Counter(t for _, _, tokens in rows for t in tokens)
    vocabulary = {}
    for _, _, tokens in rows:
        for t in tokens:
            if frequency[t] >= min_frequency:
                vocabulary.setdefault(t, len(vocabulary))
    counts = Counter((int(spam), vocabulary[t]) for _, spam, tokens in rows for t in tokens if t in vocabulary)
    total = {c: sum(n for (k, _), n in counts.items() if k == c) + len(vocabulary) for c in (0, 1)}
    return vocabulary, counts, {(c, i): math.log((counts[c, i] + 1) / total[c]) for c in (0, 1) for i in vocabulary.values()}


def test_training_writes_vocabulary_and_both_feature_sets(spark, small_dir, messages, scratch):
    spam.train_and_evaluate(spark, small_dir, scratch)
    vocabulary, _, _ = _py_model(messages, 3)

    def written(name, schema):
        read = spark.read.option("header", name == "vocabulary").schema(schema).csv(os.path.join(scratch, name))
        return sorted(tuple(r) for r in read.where(f"{schema.split()[0]} <> 'vectorIndex'").collect())

    assert written("vocabulary", "word string, index bigint") == sorted(vocabulary.items())
    for side in ("train", "test"):
        docs = sorted((m["msg_id"], m["text"]) for m in messages if m["dataset"] == side)
        want = [(str(i), vocabulary[t], n) for i, (_, text) in enumerate(docs) for t, n in Counter(_py_tokens(text)).items() if t in vocabulary]
        assert written(f"features-{side}", "id string, key bigint, value bigint") == sorted(want)


def test_comparisons_equal_brute_force(spark, small_dir, messages):
    reports = [{r["positive_class"]: r for r in spam.train_and_evaluate(spark, small_dir, min_frequency=mf).collect()} for mf in (3, 5)]
    metrics = {(r["positive_class"], r["metric"]): (r["value_a"], r["value_b"], r["equal"]) for r in spam.compare_metrics(spark, small_dir).collect()}
    assert metrics == {(c, m): (a[m], reports[1][c][m], a[m] == reports[1][c][m]) for c, a in reports[0].items() for m in ("accuracy", "precision", "recall", "f1")}
    a, b = _py_model(messages, 3), _py_model(messages, 5)
    got = {r["component"]: (r["n_compared"], r["n_mismatched"]) for r in spam.compare_models(spark, small_dir).collect()}
    want = {"class_counts": (2, 0), "priors": (2, 0), "metrics": (len(metrics), sum(not equal for *_, equal in metrics.values()))}
    for name, x, y in zip(("vocabulary", "feature_counts", "likelihoods"), a, b, strict=True):
        keys = set(x) | set(y)
        same = [k for k in keys if k in x and k in y and abs(x[k] - y[k]) < 1e-12]
        want[name] = len(keys), len(keys) - len(same)
    assert got == want


def test_input_topics_are_the_best_scoring_ones(spark, small_dir, messages):
    got = {r["msg_id"]: (r["topic"], r["score"]) for r in topics.label_input_topics(spark, small_dir).collect()}
    train = [(m["topic"], _py_tokens(m["text"])) for m in messages if m["dataset"] == "train" and m["topic"]]
    frequency, docs = Counter(t for _, tokens in train for t in tokens), Counter(topic for topic, _ in train)
    known = {t for t, n in frequency.items() if n >= 3}
    counts = {topic: Counter(t for k, tokens in train for t in tokens if k == topic and t in known) for topic in docs}
    for m in messages:
        if m["dataset"] == "input":
            words = [t for t in _py_tokens(m["text"]) if t in known]
            scores = {c: math.log(n / len(train)) + sum(math.log((counts[c][t] + 1) / (counts[c].total() + len(known))) for t in words) for c, n in docs.items()}
            best = max(scores.values())
            topic = min(c for c, s in scores.items() if s >= best - 1e-11 * max(1, abs(best)))
            assert got[m["msg_id"]] == (topic, pytest.approx(scores[topic]))
