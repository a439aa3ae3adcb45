"""Earlier training runs, judged and compared by the files they left behind.

A run is a folder of five files: its vocabulary, and the features and labels of its
training and test documents. They arrive as tables of physical lines.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from corpus_bayes.operators.model import TIE_TOLERANCE, NaiveBayesModel, model_from_stats
from corpus_bayes.operators.ordering import dense_index
from corpus_bayes.operators.variants import metrics_by_variant
from corpus_bayes.plans.common import read_table
from corpus_bayes.session import fresh_dir, stored
from corpus_bayes.sources import saved
from corpus_bayes.sources.dialect import strip_trailing_cr
from corpus_bayes.sources.standard_csv import file_faults, resolve_quotes

log = logging.getLogger(__name__)

#: The files of a run and what they hold.
RUN_FILES = {
    "vocabulary.csv": "vocabulary",
    "features-train.csv": "features",
    "features-test.csv": "features",
    "labels-train.csv": "labels",
    "labels-test.csv": "labels",
}
#: How each kind is checked, and its table.
SAVED_KINDS = {
    "vocabulary": (saved.vocabulary_file_failures, "vocab_lines"),
    "features": (saved.feature_file_failures, "feature_lines"),
    "labels": (saved.label_file_failures, "label_lines"),
}


def run_of(file_name: str | Column) -> Column:
    """The folder of a saved file."""
    return F.regexp_extract(file_name, r"(?s)\A(.*)/[^/]*\z", 1)


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name).select("file_name", "line_no", "line")


def _run_faults(tables: dict[str, DataFrame]) -> DataFrame:
    """``(kind, file_name, line_no)`` of every saved file that fails, with its first
    bad line, and of every file that a run lacks, with none."""
    failed = [
        check(tables[kind]).select(F.lit(kind).alias("kind"), "file_name", F.col("first_bad_line").alias("line_no"))
        for kind, (check, _) in SAVED_KINDS.items()
    ]
    there = reduce(DataFrame.union, [t.select("file_name").distinct() for t in tables.values()])
    name = F.substring_index("file_name", "/", -1)
    runs = there.where(name.isin(list(RUN_FILES))).groupBy(run_of("file_name").alias("run")).agg(F.collect_set(name).alias("names"))
    wanted = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(file).alias("file")) for file, kind in RUN_FILES.items()])
    missing = runs.select("run", F.inline(F.filter(wanted, lambda w: ~F.array_contains("names", w["file"]))))
    missing = missing.select("kind", F.concat_ws("/", "run", "file").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"))
    return reduce(DataFrame.union, [*failed, missing])


def failed_input_files(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every landed or saved file that does not load, with the line of its first
    fault, and every file that a run lacks.

    The rows are added to the table in ``table_dir``, each check as a partition of
    its own (``checked``, its time), so earlier findings stay. Gives the rows of this
    check."""
    landed = _lines(spark, data_dir, "csv_lines")
    tables = {kind: _lines(spark, data_dir, name) for kind, (_, name) in SAVED_KINDS.items()}
    corpus = file_faults(resolve_quotes(landed)).select(F.lit("corpus").alias("kind"), "file_name", "line_no")
    faults = stored(corpus.union(_run_faults(tables)), "file-faults")
    sources = {"corpus": landed} | tables
    lines = reduce(DataFrame.union, [t.withColumn("kind", F.lit(kind)) for kind, t in sources.items()])
    columns = "kind", "file_name", "line_no", "line"
    found = lines.join(faults, ["kind", "file_name", "line_no"]).select(*columns)
    missing = faults.where("line_no is null").withColumn("line", F.lit(None).cast("string")).select(*columns)
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    path = os.path.join(table_dir or fresh_dir(spark, "failed-files"), f"checked={now}")
    found.union(missing).write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def _saved_models(vocabulary: DataFrame, entries: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(classes, weights)`` of the models of all runs at once: per run and class
    the documents and log prior, and per vocabulary entry the log likelihood.

    All tables are keyed by ``run``; a run's counts never leave its keys."""
    counts = entries.join(labels, ["run", "document"]).groupBy("run", "class", "feature_id").agg(F.sum("value").alias("n"))
    totals = counts.groupBy("run", "class").agg(F.sum("n").alias("n_tokens"))
    sizes = vocabulary.groupBy("run").agg(F.count("*").alias("vocabulary_size"))
    per_run = labels.groupBy("run").agg(F.count("*").alias("n_train"))
    classes = (
        labels.groupBy("run", "class").agg(F.count("*").alias("n_docs"))
        .join(per_run, "run").join(sizes, "run", "left").join(totals, ["run", "class"], "left")
        .select("run", "class", F.log(F.col("n_docs") / F.col("n_train")).alias("log_prior"),
                (F.coalesce("n_tokens", F.lit(0)) + F.coalesce("vocabulary_size", F.lit(0))).alias("smoothed_total"))
    )
    classes = stored(classes, "run-classes")
    ids = vocabulary.select("run", "feature_id").distinct()
    weights = ids.join(classes, "run").join(counts, ["run", "class", "feature_id"], "left")
    return classes, weights.select(
        "run", "class", "feature_id", F.log((F.coalesce("n", F.lit(0)) + 1) / F.col("smoothed_total")).alias("weight")
    )


def evaluate_saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of every earlier run, by the model that its own saved vocabulary,
    training features and training labels give.

    The models of all runs are trained and applied in one plan, keyed by run. A
    feature id that a run's vocabulary lacks says nothing about any class. Runs with
    a missing or malformed file, or without training documents, do not pass; their
    files are listed in a table and named in the log."""
    tables = {kind: _lines(spark, data_dir, name) for kind, (_, name) in SAVED_KINDS.items()}
    faults = stored(_run_faults(tables), "run-faults")
    log.warning("files of runs that are missing or do not load: %s, listed in %s", faults.count(), faults.inputFiles()[:1])
    failed = faults.select(run_of("file_name").alias("run")).distinct()
    runs = reduce(DataFrame.union, [t.select(run_of("file_name").alias("run")).distinct() for t in tables.values()]).distinct()

    def of(df: DataFrame, name: str, *columns: Column | str) -> DataFrame:
        rows = df.where(F.substring_index("file_name", "/", -1) == name)
        return rows.select(run_of("file_name").alias("run"), *columns).join(failed, "run", "left_anti")

    vocabulary = stored(of(saved.read_vocabulary_strict(tables["vocabulary"], report=False), "vocabulary.csv", "word", "feature_id"), "run-vocabularies")
    entries = saved.read_feature_entries(tables["features"], report=False)
    triplet = F.col("vectorIndex").alias("document"), F.col("key").alias("feature_id"), "value"
    labels = saved.read_labels_strict(tables["labels"])
    train = stored(of(labels, "labels-train.csv", "document", F.col("label").alias("class")), "run-labels")
    classes, weights = _saved_models(vocabulary, of(entries, "features-train.csv", *triplet), train)

    test = of(labels, "labels-test.csv", "document", "label")
    sums = of(entries, "features-test.csv", *triplet).join(weights, ["run", "feature_id"])
    sums = sums.groupBy("run", "document", "class").agg(F.sum(F.col("value") * F.col("weight")).alias("sum"))
    scores = test.join(classes, "run").join(sums, ["run", "document", "class"], "left")
    score = F.col("log_prior") + F.coalesce("sum", F.lit(0.0))
    scores = scores.groupBy("run", "document", "label").agg(F.collect_list(F.struct("class", score.alias("score"))).alias("scores"))
    best = F.array_max(F.transform("scores", lambda s: s["score"]))
    near = F.filter("scores", lambda s: s["score"] >= best - TIE_TOLERANCE * F.greatest(F.lit(1.0), F.abs(best)))
    predicted = scores.select(F.col("run").alias("variant"), "label", F.array_min(F.transform(near, lambda s: s["class"])).alias("prediction"))
    metrics = metrics_by_variant(predicted).withColumnRenamed("variant", "run")

    sizes = vocabulary.groupBy("run").agg(F.count("*").alias("vocabulary_size"))
    trained = train.groupBy("run").agg(F.count("*").alias("n_train"))
    out = runs.join(trained, "run", "left").join(sizes, "run", "left").join(metrics, "run", "left")
    passed = F.col("n_train").isNotNull()

    def unless_failed(name: str, nothing: float) -> Column:
        return F.when(passed, F.coalesce(name, F.lit(nothing))).alias(name)

    counts = [unless_failed(c, 0) for c in ("vocabulary_size", "n_train", "n_test")]
    return out.select("run", passed.alias("passed"), *counts, *[unless_failed(c, float("nan")) for c in ("accuracy", "precision", "recall", "f1")])


def _repaired(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(kept, faulty)`` lines of all saved files, with their ``kind``."""
    parts = [saved.split_faulty(_lines(spark, data_dir, name), kind) for kind, (_, name) in SAVED_KINDS.items()]
    named = [[part.select(F.lit(kind).alias("kind"), "*") for part in pair] for kind, pair in zip(SAVED_KINDS, parts, strict=True)]
    kept, faulty = (reduce(DataFrame.union, column) for column in zip(*named, strict=True))
    return kept, faulty


def repair_saved_runs(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rewrite saved files without malformed lines and superseded entries, so that the
    strict readers take them again; gives the kept lines.

    The repaired files, headers included, are text folders under ``files`` whose parts
    follow each other in line order, so a large file is written by many tasks. Faulty
    lines are listed under ``quarantine``; the originals stay as they are."""
    out = output_dir or fresh_dir(spark, "repaired-runs")
    kept, faulty = _repaired(spark, data_dir)
    faulty.write.parquet(os.path.join(out, "quarantine"))
    kept.write.parquet(os.path.join(out, "kept"))
    kept = spark.read.schema(kept.schema).parquet(os.path.join(out, "kept"))
    headers = [
        _lines(spark, data_dir, name).where("line_no = 1").select(F.lit(kind).alias("kind"), "file_name", "line_no", strip_trailing_cr("line").alias("line"))
        for kind, (_, name) in SAVED_KINDS.items()
    ]
    whole = reduce(DataFrame.union, headers, kept).repartitionByRange("file_name", "line_no")
    files = whole.sortWithinPartitions("file_name", "line_no").select("file_name", "line")
    files.write.partitionBy("file_name").text(os.path.join(out, "files"))
    return kept


def merge_saved_runs(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One spam model from the saved training sets of all runs that have a vocabulary,
    training features and training labels.

    Every run numbered its words on its own, so features are matched by the word that
    has their id in the same run (the lowest if several do). Features without a word
    and counts below 1 are ignored. The merged vocabulary, numbered anew, and the
    model are stored; gives every (class, word) pair of the model."""
    kept = stored(_repaired(spark, data_dir)[0], "kept-lines")
    there = reduce(DataFrame.union, [_lines(spark, data_dir, name).select("file_name").distinct() for _, name in SAVED_KINDS.values()])
    wanted, name = ["vocabulary.csv", "features-train.csv", "labels-train.csv"], F.substring_index("file_name", "/", -1)
    whole = there.where(name.isin(wanted)).groupBy(run_of("file_name").alias("run")).count()
    whole = whole.where(F.col("count") == len(wanted)).select("run")

    def of(rows: DataFrame, file: str, *columns: Column | str) -> DataFrame:
        return rows.where(name == file).select(run_of("file_name").alias("run"), *columns).join(whole, "run", "left_semi")

    lines = {kind: kept.where(F.col("kind") == kind) for kind in SAVED_KINDS}
    words = stored(of(saved.read_vocabulary_strict(lines["vocabulary"], report=False), wanted[0], "word", "feature_id"), "run-words")
    triplet = F.col("vectorIndex").alias("document"), F.col("key").alias("feature_id"), F.col("value").alias("n")
    features = of(saved.read_feature_entries(lines["features"], report=False), wanted[1], *triplet).where("n >= 1")
    labels = stored(of(saved.read_labels_strict(lines["labels"]), wanted[2], "document", F.col("label").cast("int").alias("label")), "run-labels")
    by_id = words.groupBy("run", "feature_id").agg(F.min("word").alias("word"))
    used = features.join(labels, ["run", "document"]).join(by_id, ["run", "feature_id"])
    counts = used.groupBy("label", "word").agg(F.sum("n").alias("n"))
    docs = labels.groupBy("label").agg(F.lit(None).cast("string").alias("word"), F.count("*").alias("n"))
    vocabulary = dense_index(words.select("word").distinct(), ["word"], "feature_id")
    model = model_from_stats(stored(counts.unionByName(docs), "merged-counts"), vocabulary, IntegerType(), min_frequency=1)
    path = output_dir or fresh_dir(spark, "merged-model")
    model.save(path)
    model.unpersist()
    return NaiveBayesModel.load(spark, path).model_table().drop("feature_id")
