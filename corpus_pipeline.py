"""Pipeline that converts raw documents to token ids in training order.

Each stage consumes the full output of the previous stage and is materialized before the next one starts. All stages
except the last return the five `documents` columns; extra input columns are dropped regardless of name. Every stage
processes text without truncation, treats null text as empty, accepts nulls in any other column, and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.files import exists, list_names, get_size_bytes
from loadbay.llm.documents import read_documents
from loadbay.llm.line_dedup import remove_duplicate_chunks
from loadbay.llm.mixing import (
    with_file_sequence,
    mix_sources,
    plan_mix,
    build_ramp_schedules,
)
from loadbay.llm.quality_classifier import fit_corpus_quality_model, score_quality
from loadbay.llm.sentence_pieces import Vocabulary, encode_pieces
from loadbay.llm.simhash import drop_near_duplicates
from loadbay.session import build_session
from loadbay.sources.folders import table_path
from loadbay.staging import stage, staging_scope, unique_name

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# A document retaining less than this fraction was mostly a duplicate, and its remaining text would look unique.
LEAST_REMAINING_SHARE = 1 / 3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows rejected by the quality classifier, which is trained on the documents and labels in `sf_dir`."""
    scored_df = score_quality(
        docs.select(DOCUMENT_COLUMNS), fit_corpus_quality_model(spark, sf_dir)
    )
    return scored_df.filter("accepted").select(DOCUMENT_COLUMNS)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line chunks that also occur in a document with a smaller id, and recompute `n_chars` for changed rows.

    A document is dropped if less than `LEAST_REMAINING_SHARE` of its characters remain. Rows with the same id and text
    are treated identically.
    """
    deduped_df = remove_duplicate_chunks(
        docs.select(*DOCUMENT_COLUMNS, F.length("text").alias("whole_length"))
    )
    is_modified = F.col("n_removed_chunks") > 0
    return (
        deduped_df.filter(
            ~is_modified
            | (F.length("text") >= LEAST_REMAINING_SHARE * F.col("whole_length"))
        )
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per SimHash component. Duplicate rows and empty texts are deduplicated too."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, most_bits=3
    )


def order_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times by source weight, in training order. Texts with no words are dropped."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return mix_sources(docs, plan_mix(docs, build_ramp_schedules(docs))).select(
        DOCUMENT_COLUMNS
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the SentencePiece ids and training-order `sequence` number of every row, including duplicates."""
    encoded_df = encode_pieces(
        with_file_sequence(docs.select(DOCUMENT_COLUMNS)), Vocabulary.load()
    )
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", "sequence", "token_ids", n_tokens, "round_trips"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_passages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", order_by_curriculum),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's `documents`. Each result is written under `spark.checkpoint.dir`."""
    docs = read_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, str]:
    """Run all stages, write their results under `output_dir`, and return the output paths by stage name.

    Stages already completed for the same input are skipped. Each attempt writes to a new directory, and partial
    output from interrupted attempts is neither read nor deleted.
    """
    docs = read_documents(spark, sf_dir)
    fingerprint = _fingerprint_input(spark, sf_dir)
    output_paths = {}
    for name, apply_stage in STAGES:
        stage_dir = f"{output_dir.rstrip('/')}/{name}"
        attempt_paths = [
            f"{stage_dir}/{attempt}"
            for attempt in list_names(spark, stage_dir, fingerprint)
        ]
        completed_paths = [
            path for path in attempt_paths if exists(spark, f"{path}/_SUCCESS")
        ]
        output_paths[name] = (
            completed_paths[0]
            if completed_paths
            else f"{stage_dir}/{unique_name(fingerprint)}"
        )
        if not completed_paths:
            with staging_scope(spark):
                apply_stage(spark, docs, sf_dir).write.parquet(output_paths[name])
        docs = spark.read.parquet(output_paths[name])
    return output_paths


def _fingerprint_input(spark: SparkSession, sf_dir: str) -> str:
    """Return a hash of each input table's file paths and total size."""
    table_paths = [table_path(sf_dir, name) for name in ("documents", "labels")]
    listing = [
        (sorted(spark.read.parquet(path).inputFiles()), get_size_bytes(spark, path))
        for path in table_paths
    ]
    return sha256(repr(listing).encode()).hexdigest()[:16]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids. After a stop, run it again."
    )
    parser.add_argument(
        "input", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a shared folder for the result of each stage")
    args = parser.parse_args(argv)

    spark = build_session("loadbay-corpus")
    for name, path in run_pipeline(spark, args.input, args.output).items():
        print(f"{name}: {spark.read.parquet(path).count()} rows in {path}")


if __name__ == "__main__":
    main()
