"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Each feature is multiplied by its log-count ratio between toxic and non-toxic texts (Wang and
Manning, "Baselines and Bigrams", 2012). N-grams are extracted within space-padded words, so they
generalise to inflected and misspelt forms in any language.

The ratios are computed over all labelled texts. Only the regression is fitted on a bounded sample.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.batches import Columns, split_batches, map_batches
from ordermill.llm.documents import select_texts
from ordermill.llm.logistic import fit_logistic, sigmoid
from ordermill.llm.ragged import Ragged, run_start_mask
from ordermill.llm.words import code_points, reduce_sliding_windows, split_words
from ordermill.operators.joins import lookup_join
from ordermill.sources.frames import create_small_dataframe
from ordermill.sources.scratch import scratch_scope, stage_dataframe

NGRAM_SIZES = (3, 4, 5, 6, 7)
HASH_BITS = 20

# Feature selection keeps n-grams whose G statistic between the classes is at least MIN_EVIDENCE
# (a p-value of about 1e-4). The feature count is clipped to [MIN_FEATURES, MAX_FEATURES].
MIN_EVIDENCE = 15.0
MIN_FEATURES = 300
MAX_FEATURES = 1 << 15

# The regression is fitted on a random sample of labelled texts with about this many feature values.
SAMPLE_VALUES = 3_000_000
L2_PENALTY = 5.0

_NUM_BUCKETS = 1 << HASH_BITS
_NUM_SLICES = 64
_BATCH_BYTES = 1 << 20
_COUNTS_SCHEMA = "slice int, counts array<bigint>"
_MODEL_SCHEMA = (
    "ngrams array<int>, ratios array<double>, weights array<double>, bias double"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the selected n-grams, their log-count ratios and weights, and the bias."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the sparse feature indices and values for each text.

        Term frequency and length normalisation are both sublinear: a repeated insult weighs less
        than several different ones, and values decay only slowly with text length.
        """
        words, ngrams = _hash_char_ngrams(texts)
        feature_ids = self._numbers[ngrams.values]
        matches = words.expand(
            ngrams.with_values(feature_ids).where(feature_ids >= 0)
        ).sorted()
        is_first = run_start_mask(matches.values, matches.row_numbers())
        indices = matches.where(is_first)
        counts = np.diff(np.flatnonzero(is_first), append=len(is_first))
        length_norm = np.repeat((100 / (words.lengths + 20)) ** 0.25, indices.lengths)
        return indices, np.sqrt(counts) * length_norm * self.ratios[indices.values]

    def scores(self, texts: pa.Array) -> np.ndarray:
        indices, values = self.features(texts)
        weighted_sums = indices.with_values(
            values * self.weights[indices.values]
        ).reduce(np.add)
        return sigmoid(weighted_sums + self.bias)

    @cached_property
    def _numbers(self) -> np.ndarray:
        bucket_to_feature = np.full(_NUM_BUCKETS, -1, np.int32)
        bucket_to_feature[self.ngrams] = np.arange(len(self.ngrams))
        return bucket_to_feature


def train_toxicity(
    docs: DataFrame, labels: DataFrame, sample_values: int = SAMPLE_VALUES
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Other labels and null ids are ignored. An id with both labels is treated as toxic. Texts are
    deduplicated per label. Without examples of both classes, every text gets the same score: the
    smoothed fraction of toxic examples. `sample_values` bounds the sample collected to the driver.
    """
    with scratch_scope(docs.sparkSession):
        examples = stage_dataframe(_build_training_examples(docs, labels))
        counts = _count_document_frequencies(examples)
        ngrams, ratios = _select_discriminative_ngrams(counts)
        model = ToxicityModel(ngrams, ratios, np.zeros(len(ngrams)), 0.0)

        fraction = sample_values / max(counts[:, ngrams].sum() + examples.count(), 1)
        sample = examples.where(
            F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < fraction * (1 << 40)
        )
        schema = "toxic int, present array<int>, values array<float>"
        table = map_batches(
            sample, partial(_featurise, model), schema, limit=_BATCH_BYTES
        ).toArrow()
    indices = Ragged.from_arrow(table["present"])
    values = Ragged.from_arrow(table["values"]).values
    weights, bias = fit_logistic(
        indices, values, table["toxic"].to_numpy(), len(ngrams), L2_PENALTY
    )
    return replace(model, weights=weights, bias=bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full text, returning doc_id, score (0 to 1) and predicted (1 if >= 0.5).

    A null or empty text is scored from the bias alone. Rows are scored independently without a
    shuffle, so ids may be duplicated or null. Other columns are ignored, and empty input gives
    empty output.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}

    scored = map_batches(select_texts(docs), score_batch, "doc_id bigint, score double")
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    row = (
        model.ngrams.tolist(),
        model.ratios.tolist(),
        model.weights.tolist(),
        model.bias,
    )
    create_small_dataframe(spark, [row], _MODEL_SCHEMA).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    ngrams, ratios, weights, bias = (
        spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    )
    return ToxicityModel(
        np.array(ngrams, np.int32), np.array(ratios), np.array(weights), bias
    )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return distinct (text, toxic) rows, deduplicating by hash to avoid shuffling the text."""
    typed_labels = labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
    doc_labels = (
        typed_labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = select_texts(docs)
    digests = texts.select("doc_id", F.xxhash64("text").alias("digest"))
    deduplicated = (
        lookup_join(digests, doc_labels, ["doc_id"], "inner")
        .groupBy("digest", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    training_labels = deduplicated.select("doc_id", "toxic").distinct()
    return lookup_join(texts, training_labels, ["doc_id"], "inner").select(
        "text", "toxic"
    )


def _count_document_frequencies(examples: DataFrame) -> np.ndarray:
    """Return each n-gram's document frequency per class, using fixed-size partial aggregates."""

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((_NUM_SLICES, 2 * _NUM_BUCKETS // _NUM_SLICES), np.int64)
        for batch in batches:
            counts = Ragged.from_arrow(batch["counts"])
            for row_idx, slice_idx in enumerate(batch["slice"].to_pylist()):
                totals[slice_idx] += counts[row_idx]
        yield from _to_slice_batches(totals)

    partial_counts = examples.mapInArrow(_count_ngrams, _COUNTS_SCHEMA).repartition(
        "slice"
    )
    merged_counts = partial_counts.mapInArrow(merge_counts, _COUNTS_SCHEMA).toArrow()
    totals = np.zeros((_NUM_SLICES, 2 * _NUM_BUCKETS // _NUM_SLICES), np.int64)
    slices = Ragged.from_arrow(merged_counts["counts"]).values.reshape(
        -1, totals.shape[1]
    )
    totals[merged_counts["slice"].to_numpy()] = slices
    return totals.reshape(2, _NUM_BUCKETS)


def _select_discriminative_ngrams(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by G statistic and their smoothed log-count ratios."""
    if not counts.any(axis=1).all():
        return np.zeros(0, np.int32), np.zeros(0)
    class_shares = counts.sum(axis=1) / counts.sum()
    ngram_totals = np.maximum(counts.sum(axis=0), 1)
    g_statistic = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / (ngram_totals * share))
        for observed, share in zip(counts, class_shares, strict=True)
    )
    num_features = np.clip(
        (g_statistic >= MIN_EVIDENCE).sum(), MIN_FEATURES, MAX_FEATURES
    )
    ngrams = np.argsort(-g_statistic, kind="stable")[:num_features].astype(np.int32)
    log_non_toxic, log_toxic = np.log(counts[:, ngrams] / class_shares[:, None] + 2)
    return ngrams, log_toxic - log_non_toxic


def _hash_char_ngrams(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return each text's vocabulary indices and each vocabulary word's hashed n-grams."""
    words = split_words(pc.utf8_lower(texts))
    chars = code_points([f" {word} " for word in words.vocabulary.to_pylist()])
    chars = chars.with_values(chars.values.astype(np.uint64))
    hashes = Ragged.concat(
        [reduce_sliding_windows(chars, size) for size in NGRAM_SIZES]
    )
    buckets = hashes.with_values((hashes.values >> 64 - HASH_BITS).astype(np.int32))
    row_indices_by_word = np.arange(len(hashes)).reshape(len(NGRAM_SIZES), -1).T
    return words.codes, Ragged.from_matrix(row_indices_by_word).expand(buckets)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(2 * _NUM_BUCKETS, np.int64)
    for batch in split_batches(batches, limit=_BATCH_BYTES):
        words, ngrams = _hash_char_ngrams(batch["text"])
        distinct_ngrams = words.distinct().expand(ngrams).distinct()
        classes = np.repeat(batch["toxic"].to_numpy(), distinct_ngrams.lengths)
        np.add.at(totals, distinct_ngrams.values + _NUM_BUCKETS * classes, 1)
    yield from _to_slice_batches(totals.reshape(_NUM_SLICES, -1))


def _to_slice_batches(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
    nonzero_slices = np.flatnonzero(totals.any(axis=1)).astype(np.int32)
    if len(nonzero_slices):
        counts = Ragged.from_matrix(totals[nonzero_slices]).to_arrow()
        yield pa.record_batch({"slice": nonzero_slices, "counts": counts})


def _featurise(model: ToxicityModel, batch: pa.RecordBatch) -> Columns:
    indices, values = model.features(batch["text"])
    values = indices.with_values(values.astype(np.float32))
    return {
        "toxic": batch["toxic"],
        "present": indices.to_arrow(),
        "values": values.to_arrow(),
    }
