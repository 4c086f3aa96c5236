"""Helpers for selecting operator inputs from a document table and joining results back to it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.dedup import deduplicate_by_key
from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import SizedDataFrame, stage_with_stats


def select_texts(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def join_doc_results(
    docs: DataFrame, results: DataFrame | SizedDataFrame, how: str, **join_keys: Column
) -> DataFrame:
    """Join results for a subset of documents, nesting the original columns in a `doc` struct."""
    key_columns = (key.alias(name) for name, key in join_keys.items())
    nested_docs = docs.select(*key_columns, F.struct("*").alias("doc"))
    return lookup_join(
        nested_docs, results, list(join_keys), how, null_safe=True, rare=True
    )


def exclude_ids(docs: DataFrame, ids: DataFrame | SizedDataFrame) -> DataFrame:
    return join_doc_results(
        docs, ids, "left_anti", doc_id=F.expr("bigint(doc_id)")
    ).select("doc.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the first row per doc_id, ordered by text with nulls last. Keep all rows with null ids.

    Only the id column and the rows with duplicate ids are shuffled.
    """
    id_counts = select_texts(docs).groupBy("doc_id").count()
    duplicate_ids = stage_with_stats(
        id_counts.where("doc_id IS NOT NULL AND count > 1").select("doc_id")
    )
    if not duplicate_ids.rows:
        return docs
    duplicates = join_doc_results(
        docs, duplicate_ids, "left_semi", doc_id=F.expr("bigint(doc_id)")
    )
    deduplicated = deduplicate_by_key(
        duplicates, ["doc_id"], [F.asc_nulls_last("doc.text"), F.expr("string(doc)")]
    )
    return exclude_ids(docs, duplicate_ids).union(deduplicated.select("doc.*"))
