"""Queries that run each operator with production settings on the full tables in a data directory."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.llm.decontamination import find_contamination
from civicmill.llm.language_id import identify_languages, with_page_evidence
from civicmill.llm.language_model import train_language_model, with_scores
from civicmill.llm.language_profiles import learn_profiles
from civicmill.llm.mixing import assign_round_robin_weights, plan_source_mix
from civicmill.llm.near_duplicates import cluster_near_duplicates
from civicmill.llm.quality_rules import apply_quality_rules, learn_quality_rules
from civicmill.llm.repeated_passages import remove_repeated_passages
from civicmill.llm.subword_classifier import train_classifier, with_probabilities
from civicmill.llm.token_files import read_token_files, write_token_files
from civicmill.llm.unigram_baseline import add_baseline_scores
from civicmill.llm.url_filter import build_host_blocklist, classify_urls
from civicmill.operators.columns import alias_columns, union_all
from civicmill.sources.raw import raw_path
from civicmill.sources.scratch import scratch_path

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MIN_GOOD_SCORE = 0.3

# This tokenizer is uncased and its tokens never span words, so it can be applied word by word.
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

URL_RULES = """
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/') AS rules(verdict, host, path)
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(raw_path(data_dir, table))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base and learned quality rules."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a bigram model and a unigram baseline, both trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", (_fold_id(7) == 2).alias("held_out")
    )
    train_docs = docs.filter(~F.col("held_out"))
    scored = add_baseline_scores(
        with_scores(docs, train_language_model(train_docs)), train_docs
    )
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        perplexity,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept after deduplication."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap: matched word count, benchmark items and spans."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_cols = alias_columns(
        n_items=F.size("item_ids").cast("long"),
        items_sha256=F.sha2(F.array_join("item_ids", ","), 256),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        *item_cols,
        "contaminated",
        F.to_json("spans").alias("spans")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all occurrences of repeated passages of at least 200 bytes."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=200, keep_first=False
    )
    summary_cols = alias_columns(
        n_removed=F.col("n_bytes") - F.length("kept_bytes"),
        n_spans=F.size("spans").cast("long"),
        kept_sha256=F.sha2("kept_bytes", 256),
    )
    return deduplicated.select("doc_id", "n_bytes", *summary_cols)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to a blocklist of spam-like hostnames."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(pages, spark.sql(URL_RULES), build_host_blocklist(pages))
    return classified.select("page_id", "host", "path", "rule", "verdict", "listed")


def url_verdicts_sql() -> str:
    """Return DuckDB SQL that reproduces ``url_verdicts`` with a plain join."""
    return files(__package__).joinpath("url_verdicts.sql").read_text()


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token IDs to binary files and summarise their contents."""
    return encode_and_verify(read_table(spark, data_dir, "documents"))


def encode_and_verify(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back to get each document's ``start``, ``n_tokens`` and checksum.

    If ``output_dir`` is omitted, the files are stored under ``spark.checkpoint.dir`` for the lifetime of
    the application. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    output_dir = output_dir or scratch_path(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_dir, tokenizer_path, EOS_TOKEN_ID, word_by_word=True)
    stored_tokens = read_token_files(docs.sparkSession, output_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on at most four of five label folds."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    scored = with_probabilities(
        docs, train_classifier(docs, labels.filter(_fold_id(5) != 0), "quality")
    )
    score = F.col("probabilities")[1]
    predicted = (score >= MIN_GOOD_SCORE).cast("int")
    return scored.select(
        "doc_id",
        *alias_columns(held_out=_fold_id(5) == 0, score=score, predicted=predicted)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document, using profiles learned from the documents' ``lang``.

    Each row has a ``page_id`` or a ``doc_id``. Documents have no declared language and use their source as the host.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = with_page_evidence(read_table(spark, data_dir, "pages")).select(
        "page_id", "host", "declared", "text"
    )
    evidence = union_all(
        [pages, docs.select("doc_id", F.col("source").alias("host"), "text")]
    )
    predictions = identify_languages(evidence, learn_profiles(docs))
    return predictions.select(
        "doc_id",
        "page_id",
        "host",
        "declared",
        "text_language",
        "language",
        "confidence",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    mix = plan_source_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def _fold_id(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Null IDs get -1 and belong to no fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(-1))
