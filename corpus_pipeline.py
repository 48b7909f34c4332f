"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes the Spark session, the previous stage's output and the data directory, which
contains ``labels`` and ``benchmark``. All stages but the last return document rows with the input
columns unchanged, regardless of their names. Every stage returns an empty result for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civicmill.llm.decontamination import drop_contaminated
from civicmill.llm.mixing import assign_round_robin_weights, resample_documents
from civicmill.llm.near_duplicates import drop_near_duplicates
from civicmill.llm.quality_rules import drop_low_quality, learn_quality_rules
from civicmill.llm.queries import SOURCE_WEIGHTS, encode_and_verify, read_table
from civicmill.session import build_session
from civicmill.sources.scratch import scratch_path, materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the base rules or the rules learned from the labels, including null and empty texts.

    The rules depend only on the text, so duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single copy of the row with the lowest ID in each near-duplicate cluster.

    Null IDs sort last. Null and empty texts form one cluster.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to approximate its target weight.

    Upsampled rows keep their IDs. Null and empty texts are dropped.
    """
    return resample_documents(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row to token files, and return its position, length and checksum in those files.

    Duplicate IDs are adjacent and null IDs sort last. A null or empty text is encoded as just the end token ID.
    """
    return encode_and_verify(docs, folder)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet.

    The token files persist after the application exits only if a new directory is passed as ``token_dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = (
            {"folder": token_dir or scratch_path(spark, "tokens")}
            if stage is write_tokens
            else {}
        )
        docs = materialize_result(
            spark, partial(stage, spark, docs, sf_dir, **stage_kwargs), name
        )
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and save its result as the ``index`` table alongside the token files."""
    parser = argparse.ArgumentParser(description="Turn a corpus into token files.")
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("tokens", help="a new folder for the token files")
    args = parser.parse_args(argv)
    run(build_session("corpus pipeline"), args.data, args.tokens).write.parquet(
        f"{args.tokens}/index"
    )


if __name__ == "__main__":
    main()
