"""Text quality filters, run as a cascade that short-circuits at the first rule to reject a text.

Each rule's cost and selectivity are measured on a sample, and the rules are then ordered by
rejections per second. The order affects only performance, never which texts are rejected.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property, partial
from time import perf_counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermill.llm.batches import Columns, split_batches, map_batches
from ordermill.llm.documents import select_texts
from ordermill.llm.ragged import Ragged, concat_ranges, run_start_mask
from ordermill.llm.words import (
    WHITESPACE,
    IndexedWords,
    combine,
    count_words,
    range_coverage_mask,
    is_in_byte_set,
    reduce_sliding_windows,
    split_words,
    utf8_bytes,
)

SYMBOL_BYTES = b"#*$%&|<>"
PHRASE_WORDS = 5
SAMPLE_ROWS = 1000

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# In UTF-8, these bytes continue a multi-byte character and never start a code point.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class Texts:
    """A batch of texts whose metrics are computed lazily and cached."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.cast(pa.string()).fill_null("")

    def take(self, indices: np.ndarray) -> "Texts":
        """Select texts by index, carrying over their cached metrics."""
        subset = Texts(self.texts.take(indices))
        for name, cached in vars(self).items():
            if isinstance(cached, np.ndarray):
                setattr(subset, name, cached[indices])
            elif isinstance(cached, IndexedWords):
                setattr(subset, name, cached._replace(codes=cached.codes.take(indices)))
        return subset

    @cached_property
    def words(self) -> IndexedWords:
        return split_words(self.texts)

    @cached_property
    def n_words(self) -> np.ndarray:
        return count_words(self.texts)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """The number of non-whitespace code points."""
        data = utf8_bytes(self.texts)
        return data.count(
            ~is_in_byte_set(data.values, WHITESPACE.encode() + _UTF8_CONTINUATION_BYTES)
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        data = utf8_bytes(self.texts)
        return data.count(is_in_byte_set(data.values, SYMBOL_BYTES))

    @cached_property
    def lines(self) -> IndexedWords:
        """The non-blank lines, dictionary-encoded like `words`."""
        split_lines = pc.split_pattern(self.texts, "\n")
        encoded = split_lines.flatten().dictionary_encode()
        codes = Ragged(encoded.indices.to_numpy(), split_lines.offsets.to_numpy())
        return IndexedWords(
            codes.where(count_words(encoded.dictionary)[codes.values] > 0),
            encoded.dictionary,
        )

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """The number of non-blank lines that duplicate an earlier line."""
        return self.lines.codes.lengths - self.lines.codes.distinct().lengths

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words covered by repeated 5-grams, including their first occurrences."""
        codes = self.words.codes
        row_word_hashes = combine(
            codes.row_numbers().view(np.uint64), codes.values.astype(np.uint64)
        )
        ngrams = reduce_sliding_windows(
            codes.with_values(row_word_hashes), PHRASE_WORDS
        )
        sorted_ngrams = np.sort(ngrams.values)
        is_repeated = pc.is_in(
            ngrams.values, pa.array(sorted_ngrams[~run_start_mask(sorted_ngrams)])
        )
        starts = concat_ranges(codes.offsets[:-1], ngrams.lengths)[
            is_repeated.to_numpy(False)
        ]
        return codes.count(
            range_coverage_mask(len(codes.values), starts, starts + PHRASE_WORDS)
        )

    @cached_property
    def n_echoes(self) -> np.ndarray:
        """The number of words that repeat the immediately preceding word."""
        codes = self.words.codes
        return codes.count(~run_start_mask(codes.values, codes.row_numbers()))

    @cached_property
    def top_word_count(self) -> np.ndarray:
        """The number of occurrences of the most frequent word."""
        sorted_codes = self.words.codes.sorted()
        is_run_start = run_start_mask(sorted_codes.values, sorted_codes.row_numbers())
        counts = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        return sorted_codes.where(is_run_start).with_values(counts).reduce(np.maximum)

    def words_that(self, predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        """Count the words in each text that satisfy an Arrow predicate."""
        codes, vocabulary = self.words
        return codes.count(
            predicate(vocabulary).to_numpy(zero_copy_only=False)[codes.values]
        )


Rule = Callable[[Texts], np.ndarray]

_has_letter = partial(pc.match_substring_regex, pattern=r"\pL")

# Each rule returns a boolean mask of the texts it rejects. The first two are the base rules.
BASE_RULES: Mapping[str, Rule] = {
    "too_few_words": lambda t: t.n_words < 10,
    "repeated_phrases": lambda t: 100 * t.n_repeat_words > 20 * t.n_words,
}
RULES: Mapping[str, Rule] = {
    **BASE_RULES,
    "many_symbols": lambda t: 100 * t.n_symbols > 10 * t.n_words,
    "repeated_lines": lambda t: (t.n_dup_lines > 2)
    & (2 * t.n_dup_lines > t.lines.codes.lengths),
    "odd_word_length": lambda t: (t.word_chars < 2 * t.n_words)
    | (t.word_chars > 15 * t.n_words),
    "mostly_capitals": lambda t: 2 * t.words_that(pc.utf8_is_upper) > t.n_words,
    "few_letters": lambda t: 2 * t.words_that(_has_letter) < t.n_words,
    "stuttering": lambda t: 5 * t.n_echoes > 2 * t.n_words,
    "one_word_dominates": lambda t: 100 * t.top_word_count
    > 30 * np.maximum(t.n_words, 30),
}


class CascadeStep(NamedTuple):
    """A rule's cost in seconds per text and its rejection rate among the texts that reach it."""

    rule: str
    seconds: float
    rejection_rate: float


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[CascadeStep]:
    """Profile the rules on about `sample_rows` random documents and choose an execution order."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = select_texts(docs).sample(fraction, seed=0).repartition(1)
    schema = "seconds array<double>, rejected array<boolean>"
    profiles = map_batches(sample, partial(_profile_rules, rules), schema).collect()
    seconds = np.array([profile.seconds for profile in profiles], float).reshape(
        -1, len(rules)
    )
    rejected = np.array([profile.rejected for profile in profiles], bool).reshape(
        -1, len(rules)
    )
    return order_rules(
        list(rules), seconds.sum(axis=0) / max(len(profiles), 1), rejected
    )


def order_rules(
    names: Sequence[str], seconds: np.ndarray, rejected: np.ndarray
) -> list[CascadeStep]:
    """Order the rules greedily by rejections per second on the remaining texts.

    `rejected` has one row per sampled text. Counting only the remaining texts avoids crediting a
    rule with an earlier rule's rejections. Rules that reject nothing are ordered cheapest first.
    """
    steps, remaining = [], list(range(len(names)))
    while remaining:
        rates = rejected.sum(axis=0) / max(len(rejected), 1)
        rejections_per_second = rates / np.maximum(seconds, 1e-12)
        best = max(remaining, key=lambda i: (rejections_per_second[i], -seconds[i]))
        steps.append(CascadeStep(names[best], float(seconds[best]), float(rates[best])))
        remaining.remove(best)
        rejected = rejected[~rejected[:, best]]
    return steps


def assess_quality(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Return doc_id, the `QUALITY_METRICS`, base_failed, kept and rejected_by for each row.

    `rejected_by` names the first failing rule in this run's cascade. Null texts have no words.
    Rows are evaluated independently without a shuffle, so ids may be duplicated or null. Other
    columns are ignored, and empty input produces empty output.
    """
    cascade = _build_cascade(docs, rules)

    def assess_batch(batch: pa.RecordBatch) -> Columns:
        texts = Texts(batch["text"])
        metrics = {name: getattr(texts, name) for name in QUALITY_METRICS}
        reasons = run_cascade(cascade, texts)
        return {
            "doc_id": batch["doc_id"],
            **metrics,
            "base_failed": np.any(
                [rule(texts) for rule in BASE_RULES.values()], axis=0
            ),
            "kept": reasons.is_null(),
            "rejected_by": reasons,
        }

    metric_fields = ", ".join(f"{name} bigint" for name in QUALITY_METRICS)
    schema = f"doc_id bigint, {metric_fields}, base_failed boolean, kept boolean, rejected_by string"
    return map_batches(select_texts(docs), assess_batch, schema)


def drop_low_quality(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, with all columns. Metrics are computed on demand."""
    cascade = _build_cascade(docs, rules)

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.filter(run_cascade(cascade, Texts(batch["text"])).is_null())

    # Spark cannot pass a column with a dot in its name to Python.
    safe_names = (
        name if name == "text" else f"c{i}" for i, name in enumerate(docs.columns)
    )
    renamed = docs.toDF(*safe_names)
    return renamed.mapInArrow(filter_batches, renamed.schema).toDF(*docs.columns)


def run_cascade(rules: Mapping[str, Rule], texts: Texts) -> pa.Array:
    """Return the name of the first rule that rejects each text, or null if none does."""
    reasons = np.full(len(texts.texts), None, object)
    indices = np.arange(len(reasons))
    for name, rule in rules.items():
        rejected = rule(texts)
        reasons[indices[rejected]] = name
        if rejected.all():
            break
        if rejected.any():
            indices = indices[~rejected]
            texts = texts.take(np.flatnonzero(~rejected))
    return pa.array(reasons, pa.string())


def _build_cascade(docs: DataFrame, rules: Mapping[str, Rule]) -> dict[str, Rule]:
    return {step.rule: rules[step.rule] for step in plan_cascade(docs, rules)}


def _profile_rules(rules: Mapping[str, Rule], batch: pa.RecordBatch) -> Columns:
    """Profile each rule on uncached texts, so its timing includes every metric it needs."""
    seconds, rejected = [], []
    for rule in rules.values():
        start_time = perf_counter()
        rejected.append(rule(Texts(batch["text"])))
        seconds.append((perf_counter() - start_time) / len(batch))
    return {
        "seconds": [seconds] * len(batch),
        "rejected": np.transpose(rejected).tolist(),
    }
