"""Redaction of PII and of terms that could re-identify it, implemented entirely in Spark SQL.

Masking a phone number is of little use if a rare name next to it only ever occurs with that number.
Corpus statistics measure how much a term t discloses about an entity c (Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization", 2016):

    disclosure = PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

The score is 1 for a term that determines the entity, and 0 or less for an uninformative term.
Probabilities are fractions of all documents, and p(c, t) counts co-occurrence at any distance.
In a document containing c, a term at or above the threshold is generalised to its stem (a prefix)
if the stem scores below the threshold, and is removed otherwise. Documents without PII are unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.documents import select_texts, join_doc_results
from ordermill.llm.identifiers import (
    IDENTIFIER_KINDS,
    find_identifiers,
    find_matches,
    has_identifier,
)
from ordermill.operators.joins import lookup_join, prefilter_by_keys
from ordermill.sources.scratch import stage_dataframe, stage_result, stage_with_stats

GENERALISED = "generalised"
REMOVED = "removed"

# Tie-break order for spans with the same start offset.
SPAN_KINDS = (*IDENTIFIER_KINDS, GENERALISED, REMOVED)

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_ALPHANUMERIC_PATTERN}+"
_ELLIPSIS = "…"


@dataclass(frozen=True)
class RedactionPolicy:
    """Disclosure thresholds and the prefix length to keep when generalising a term.

    A term and an entity must co-occur in at least `min_texts` distinct texts. The default is 1
    because most PII appears in a single text.
    """

    threshold: float = 0.9
    min_texts: int = 1
    stem_chars: int = 3


DEFAULT_POLICY = RedactionPolicy()


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = DEFAULT_POLICY,
    spans_column: str | None = "pii_spans",
) -> DataFrame:
    """Redact `text`, keeping all rows and columns, and record the spans in `spans_column` if set.

    Each span has a kind, and start and stop offsets in code points of the original text.
    Identifiers of different kinds may overlap. Null texts stay null and have no spans. Identical
    texts get the same redactions regardless of their ids, which may be duplicated or null. An
    existing `spans_column` is overwritten, and empty input produces empty output.
    """
    edits = stage_result(
        docs.sparkSession, lambda: _compute_redactions(select_texts(docs), policy)
    )
    joined = join_doc_results(docs, edits, "left", text_id=_text_id())
    segments_expr = "transform(edits, e -> substring(doc.text, e.done + 1, e.start - e.done) || e.put)"
    suffix_expr = "substring(doc.text, array_max(edits.stop) + 1)"
    redacted_text = F.expr(
        f"if(edits IS NULL, doc.text, array_join({segments_expr}, '') || {suffix_expr})"
    )
    spans = F.expr(
        "coalesce(transform(edits, e -> struct(e.kind, e.start, e.stop)), array())"
    )
    redacted_doc = F.col("doc").withField("text", redacted_text)
    if spans_column:
        redacted_doc = redacted_doc.withField(spans_column, spans)
    return joined.select(redacted_doc.alias("doc")).select("doc.*")


def _compute_redactions(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the ordered spans and their replacements for each distinct text containing PII."""
    pii_texts = stage_dataframe(
        texts.where(has_identifier(F.col("text")))
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
        .withColumn("text_id", _text_id())
    )
    mentions = stage_dataframe(find_identifiers(pii_texts))
    text_entities = stage_dataframe(_get_text_entities(pii_texts, mentions, policy))
    n_docs = F.lit(float(texts.count()))
    risky_terms = _find_disclosing_terms(
        _count_cooccurrences(texts, pii_texts, text_entities, n_docs, policy),
        n_docs,
        policy,
    )
    identifier_spans = mentions.select(
        "text_id", "kind", "start", "stop", _placeholder(F.col("kind")).alias("put")
    )
    spans = identifier_spans.unionByName(
        _find_term_spans(pii_texts, text_entities, stage_dataframe(risky_terms), policy)
    )

    ranked = spans.withColumn(
        "rank", F.array_position(F.lit(list(SPAN_KINDS)), F.col("kind"))
    )
    span_window = Window.partitionBy("text_id").orderBy("start", "rank")
    prev_max_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    edit_expr = "struct(start, rank, kind, stop, done, if(stop > done, put, '') AS put)"
    return (
        ranked.withColumn("done", F.coalesce(prev_max_stop, F.lit(0)))
        .where(F.col("kind").isin(*IDENTIFIER_KINDS) | F.expr("stop > done"))
        .groupBy("text_id")
        .agg(F.expr(f"sort_array(collect_list({edit_expr})) AS edits"))
    )


def _get_text_entities(
    pii_texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each text's entities, with their document frequency in `with_entity`.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only one
    representative is kept. This avoids pairing every name with every address in a long directory.
    """
    text_entities = mentions.select("entity", "text_id").distinct()
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "text_id")) for seed in range(2))
    )
    entities = (
        text_entities.join(pii_texts.drop("text"), "text_id")
        .groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.count("*").alias("texts"),
            digest.alias("set"),
        )
        .where(F.col("texts") >= policy.min_texts)
        .groupBy("with_entity", "set")
        .agg(F.min("entity").alias("entity"))
    )
    return lookup_join(text_entities, entities.drop("set"), ["entity"], "inner")


def _count_cooccurrences(
    texts: DataFrame,
    pii_texts: DataFrame,
    text_entities: DataFrame,
    n_docs: Column,
    policy: RedactionPolicy,
) -> DataFrame:
    """For each entity and form (term or stem), count documents with the entity, the form and both.

    Since p(c, t) <= p(c), no form with p(t) > p(c) ^ threshold can reach the threshold. This prunes
    only pairs above that `limit`, which is rounded up so that rounding errors cannot drop a pair.
    """
    limit = F.ceil(n_docs * F.pow(F.col("with_entity") / n_docs, policy.threshold))
    entity_limits = text_entities.withColumn("limit", limit)
    max_limit = F.max("limit").alias("limit")
    within_limit = F.col("with_form") <= F.col("limit")
    form = F.explode(_extract_terms_and_stems(F.col("text"), policy)).alias("form")

    texts_with_limit = lookup_join(
        pii_texts, entity_limits.groupBy("text_id").agg(max_limit), ["text_id"], "inner"
    )
    forms = stage_dataframe(texts_with_limit.select("text_id", "copies", "limit", form))
    form_limits = stage_with_stats(forms.groupBy("form").agg(max_limit))
    corpus_forms = prefilter_by_keys(
        texts.select(form), ["form"], form_limits.frame, form_limits.rows
    )
    frequencies = corpus_forms.groupBy("form").agg(F.count("*").alias("with_form"))
    rare_forms = (
        lookup_join(frequencies, form_limits, ["form"], "inner")
        .where(within_limit)
        .drop("limit")
    )
    candidates = (
        lookup_join(forms, rare_forms, ["form"], "inner")
        .where(within_limit)
        .drop("limit")
    )
    return (
        candidates.join(entity_limits, "text_id")
        .where(within_limit)
        .groupBy("entity", "form", "with_entity", "with_form")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .where(F.col("texts") >= policy.min_texts)
    )


def _find_disclosing_terms(
    cooccurrences: DataFrame, n_docs: Column, policy: RedactionPolicy
) -> DataFrame:
    """Return (entity, form) for each disclosing term, flagging those whose stem also discloses."""
    pmi = F.log(F.col("with_both") * n_docs / F.col("with_entity") / F.col("with_form"))
    disclosure = F.try_divide(pmi, F.log(n_docs / F.col("with_entity")))
    risky_forms = stage_dataframe(
        cooccurrences.where(disclosure >= policy.threshold).select("entity", "form")
    )

    is_stem = F.col("form").endswith(_ELLIPSIS)
    stems = risky_forms.where(is_stem).selectExpr(
        "entity", "form AS stem", "true AS stem_discloses"
    )
    terms = risky_forms.where(~is_stem).withColumn("stem", _stem(F.col("form"), policy))
    return lookup_join(terms, stems, ["entity", "stem"]).drop("stem")


def _find_term_spans(
    pii_texts: DataFrame,
    text_entities: DataFrame,
    risky_terms: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return a span for each occurrence of a term that discloses an entity in the same text."""
    at_risk = lookup_join(
        text_entities, risky_terms.select("entity").distinct(), ["entity"], "left_semi"
    )
    terms = find_matches(
        pii_texts.join(at_risk, "text_id", "left_semi"), {"term": _TERM_PATTERN}
    )
    matched_terms = lookup_join(
        terms.withColumn("form", F.lower("value")), risky_terms, ["form"], "inner"
    )
    too_short = F.length("value") <= policy.stem_chars
    should_remove = F.bool_or(F.col("stem_discloses").isNotNull() | too_short)
    replacement = F.when(should_remove, _placeholder(F.lit(REMOVED))).otherwise(
        _stem(F.col("value"), policy)
    )
    return (
        matched_terms.join(text_entities, ["text_id", "entity"], "left_semi")
        .groupBy("text_id", "start", "stop", "value")
        .agg(
            F.when(should_remove, REMOVED).otherwise(GENERALISED).alias("kind"),
            replacement.alias("put"),
        )
        .drop("value")
    )


def _extract_terms_and_stems(text: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct lowercase terms of a text and their stems."""

    def term_and_stem(term: Column) -> Column:
        return F.array(F.lower(term), _stem(F.lower(term), policy))

    terms = F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0))
    return F.array_distinct(F.flatten(F.transform(terms, term_and_stem)))


def _stem(term: Column, policy: RedactionPolicy) -> Column:
    return F.concat(F.substring(term, 1, policy.stem_chars), F.lit(_ELLIPSIS))


def _placeholder(kind: Column) -> Column:
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))


def _text_id() -> Column:
    return F.unhex(F.sha2(F.col("text").cast("string"), 256))
