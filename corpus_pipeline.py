"""From raw documents to token ids: filter, deduplicate, decontaminate, sanitise and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR contains documents.parquet and benchmark.parquet. Each stage consumes the full output of
the previous stage and is materialised as Parquet before the next one reads it.

All stages process full texts of any length and return empty output for empty input. All but the
last pass other columns through unchanged, including nulls. Rows with a null id are processed
normally, except that they are never treated as duplicates.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.bpe import encode_and_decode
from ordermill.llm.contamination import drop_contaminated
from ordermill.llm.near_duplicates import drop_near_duplicates
from ordermill.llm.pii import sanitise
from ordermill.llm.quality import drop_low_quality
from ordermill.llm.queries import read_table, get_tokenizer_path
from ordermill.session import get_session
from ordermill.sources.scratch import stage_dataframe


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, with one row per id."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose own text overlaps a benchmark item. Empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, then recompute n_chars. Nulls are preserved."""
    masked_df = sanitise(docs, spans_column=None)
    return masked_df.withColumn("n_chars", F.length("text").cast("bigint"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text) and the SHA-256 of the decoded text."""
    encoded_df = encode_and_decode(docs, get_tokenizer_path())
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage_dataframe(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
