"""Brute-force reference implementations of the operators, for up to a few hundred documents."""

import re
import string
import unicodedata
from collections import Counter
from collections.abc import Mapping
from hashlib import sha256
from itertools import combinations, product
from math import log

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(items[start : start + n]) for start in range(len(items) - n + 1)]


def least_reachable(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def near_duplicate_groups(
    texts: Mapping[int, str | None], threshold_pct: int
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        doc_words = words((text or "").translate(_LOWER))
        return set(ngrams(doc_words, min(5, len(doc_words)))) if doc_words else set()

    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    roots = least_reachable(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def remove_repeated_spans(
    texts: Mapping[int, str | None], n: int
) -> dict[int, list[str]]:
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        doc_words = words(texts[doc_id])
        repeat_starts = [
            start for start, ngram in enumerate(ngrams(doc_words, n)) if ngram in seen
        ]
        removed_indices = {
            start + offset for start in repeat_starts for offset in range(n)
        }
        remaining_words[doc_id] = [
            word for i, word in enumerate(doc_words) if i not in removed_indices
        ]
        seen.update(ngrams(doc_words, n))
    return remaining_words


def quality_measures(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(doc_words, 5))
    repeat_starts = [
        start for start, ngram in enumerate(ngrams(doc_words, 5)) if counts[ngram] > 1
    ]
    repeated_word_count = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(doc_words) < 10 or 100 * repeated_word_count > 20 * len(doc_words),
    )


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", text or "").lower())


def overlaps(doc_tokens: list[str], item_tokens: list[str]) -> bool:
    min_matches = min(13, max(8, -(-4 * len(item_tokens) // 5)))
    item_positions = {}
    for item_pos, token in enumerate(item_tokens):
        item_positions.setdefault(token, []).append(item_pos)
    alignments = {}
    for doc_pos, token in enumerate(doc_tokens):
        for item_pos in item_positions.get(token, ()):
            alignments.setdefault(doc_pos - item_pos, []).append(doc_pos)
    return any(
        last - first < min_matches + 4
        for match_positions in alignments.values()
        for first, last in zip(
            match_positions, match_positions[min_matches - 1 :], strict=False
        )
    )


def identifier_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])
        )
        match kind:
            case "ip":
                return all(int(octet) <= 255 for octet in value.split("."))
            case "card":
                return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
            case "phone":
                return 10 <= len(digits) <= 15
        return True

    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def sanitised_spans(texts: list[str], threshold: float) -> list[list[tuple]]:
    """Return each text's identifier and disclosing-term spans, scoring every entity-term pair."""

    def normalise_entity(text: str, kind: str, start: int, stop: int) -> tuple:
        value = text[start:stop].lower()
        return kind, re.sub("[^0-9]", "", value) if kind in ("card", "phone") else value

    def is_disclosing(form: str, entities: set) -> bool:
        ratios = (
            (
                pair_freq[e, form] * num_docs / doc_freq[e] / doc_freq[form],
                num_docs / doc_freq[e],
            )
            for e in entities
        )
        return any(
            inverse_freq > 1 and log(lift) / log(inverse_freq) >= threshold
            for lift, inverse_freq in ratios
        )

    num_docs = len(texts)
    doc_freq = Counter()
    pair_freq = Counter()
    parsed = []
    for text in texts:
        spans, terms = identifier_spans(text), list(re.finditer(r"[^\W_]+", text))
        entities = {normalise_entity(text, *span) for span in spans}
        forms = {
            form
            for term in terms
            for form in (term[0].lower(), f"{term[0].lower()[:3]}…")
        }
        doc_freq.update(entities | forms)
        pair_freq.update(product(entities, forms))
        parsed.append((spans, terms, entities))

    for spans, terms, entities in parsed:
        masked_spans = list(spans)
        for term in terms:
            form = term[0].lower()
            is_masked = any(
                start <= term.start() and term.end() <= stop
                for _, start, stop in masked_spans
            )
            if not is_masked and is_disclosing(form, entities):
                should_remove = len(term[0]) <= 3 or is_disclosing(
                    f"{form[:3]}…", entities
                )
                spans.append(
                    ("removed" if should_remove else "generalised", *term.span())
                )
    return [sorted(spans, key=lambda span: span[1]) for spans, _, _ in parsed]
