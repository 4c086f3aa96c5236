"""Queries that run each operator with standard settings on a directory of <name>.parquet tables.

The queries return counts and digests instead of long texts and lists of ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import bpe
from ordermill.llm.chat import format_chats, summarise_chats
from ordermill.llm.contamination import flag_contamination
from ordermill.llm.identifiers import IDENTIFIER_KINDS
from ordermill.llm.near_duplicates import group_near_duplicates
from ordermill.llm.pii import sanitise
from ordermill.llm.quality import assess_quality
from ordermill.llm.repeats import remove_repeats
from ordermill.llm.shards import text_bytes, write_shards
from ordermill.llm.sketches import SimilarityConfig
from ordermill.llm.token_files import read_token_files, write_token_files
from ordermill.llm.toxicity import score_toxicity, train_toxicity
from ordermill.llm.words import WHITESPACE
from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import scratch_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_FOLDS = 5


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_table(spark, data_dir), get_tokenizer_path()
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one of five label folds held out."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def audit_chats(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse the formatted texts and summarise the result."""
    return summarise_chats(format_chats(turns))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at an 85% similarity threshold."""
    return group_near_duplicates(
        read_table(spark, data_dir), SimilarityConfig(percent=85)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap a benchmark item."""
    return flag_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files and read back each document's location and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir),
        output_dir,
        get_tokenizer_path(),
        END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, output_dir).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as repeats of earlier documents, and hash each remaining text."""
    normalised_text = F.trim(F.regexp_replace("text", f"[{WHITESPACE}]+", " "))
    return remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes all quality rules."""
    return assess_quality(read_table(spark, data_dir)).drop("rejected_by")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document identifier counts by kind, a digest of their spans, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])
        )
        return F.array_join(entries, ",")

    docs = read_table(spark, data_dir).select("doc_id", "text")
    return sanitise(docs).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and read back each document's shard and that shard's size."""
    sharded_docs, manifest = write_shards(
        read_table(spark, data_dir), scratch_path(spark, "shards")
    )
    shards = manifest.withColumnsRenamed(
        {"n_rows": "shard_rows", "n_bytes": "shard_bytes"}
    )
    assignments = sharded_docs.select("doc_id", "shard", text_bytes().alias("n_bytes"))
    return lookup_join(assignments, shards, ["shard"]).select(
        "doc_id", "n_bytes", *shards.columns
    )
