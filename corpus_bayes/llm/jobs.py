"""Jobs that apply each operator to its whole table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_bayes.llm import lexical_search, main_text, mixing, neighbours, packing, quality_model, quality_rules, secrets, token_counts, url_filters, web_archive
from corpus_bayes.llm.near_duplicates import near_duplicates
from corpus_bayes.llm.tables import read, stored

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each fixed pattern, a digest of
    where they are, and all spans, those of the character models included."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = secrets.train(secrets.labelled_samples(docs))
    found = secrets.find_secrets(docs, model)
    fixed = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.describe(fixed), 256).alias("base_sha256"), secrets.describe(F.col("secrets")).alias("spans"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    parts = packing.pieces(read(spark, data_dir, "documents"), tokenizer).drop("ids")
    return packing.pack(stored(parts, "pieces"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and for which of
    its shards, when they weigh 5, 2, 1 and so on and it is as large as all documents
    together."""
    row, size = F.monotonically_increasing_id().alias("row"), mixing.words_of(F.col("text")).alias("size")
    sizes = read(spark, data_dir, "documents").select(row, "doc_id", "source", size)
    docs, pieces = mixing.mix_sources(stored(sizes, "sizes"))
    taken = pieces.groupBy("row").agg(F.sum(F.col("end") - F.col("begin")).alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards"))
    columns = "doc_id", "source", "size", "source_size", "target", "taken", "shards"
    return docs.join(taken, "row", "left").fillna(0, ["taken"]).select(*columns)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition, symbols and distance from the language, with a verdict."""
    return quality_rules.judge(read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    found = near_duplicates(read(spark, data_dir, "documents"), shingle=3, percent=85)
    return found.drop("group", "row")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that four fifths of the labels
    train; the other fifth (by a checksum of doc_id) is held out for testing."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    weights = quality_model.train(docs, read(spark, data_dir, "labels").where(~held_out))
    scored = quality_model.score(docs, weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by path template."""
    return url_filters.judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    pieces = token_counts.unigram_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.token_counts(read(spark, data_dir, "documents"), pieces)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back as a capture index. The
    pages have no dates, so they count as captured by one crawl at one time."""
    crawled = F.timestamp_seconds(F.lit(1_767_225_600)).alias("captured_at")
    path = web_archive.write_archives(read(spark, data_dir, "pages").select("page_id", "url", "html", crawled))
    return web_archive.read_captures(spark, path)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, word by word."""
    index = lexical_search.build_index(read(spark, data_dir, "documents"))
    return lexical_search.search(index, read(spark, data_dir, "benchmark"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text.extract(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
