"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) in pure Spark SQL."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class IdentifierKind(NamedTuple):
    """The regex pattern, validator and canonicalisation function for one kind of identifier."""

    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0)
    return (
        F.aggregate(
            F.transform(reversed_digits, apply_weight), F.lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


# The possessive quantifiers and lookbehinds do not affect which text matches. They keep matching
# time linear and stack depth constant on very long runs of letters or digits.
IDENTIFIER_KINDS: Mapping[str, IdentifierKind] = {
    "email": IdentifierKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: value.isNotNull(),
        F.lower,
    ),
    "ip": IdentifierKind(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
        lambda value: value,
    ),
    "card": IdentifierKind(
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: F.length(_extract_digits(value)).between(14, 19)
        & _passes_luhn(_extract_digits(value)),
        _extract_digits,
    ),
    "phone": IdentifierKind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        _extract_digits,
    ),
}


def has_identifier(text: Column) -> Column:
    conditions = (
        F.exists(_extract_all_matches(text, kind.pattern), kind.is_valid)
        for kind in IDENTIFIER_KINDS.values()
    )
    return text.rlike("[0-9@]") & reduce(or_, conditions)


def find_identifiers(texts: DataFrame) -> DataFrame:
    """Find identifiers in (text_id, text) rows, returning (text_id, kind, start, stop, entity).

    `entity` is a hash of the kind and canonical value. Matches are leftmost and do not overlap
    within a kind. A match that fails validation is dropped entirely.
    """
    matches = find_matches(
        texts, {name: kind.pattern for name, kind in IDENTIFIER_KINDS.items()}
    )
    value = F.col("value")
    canonical = F.coalesce(
        *(
            F.when(
                (F.col("kind") == name) & kind.is_valid(value), kind.canonical(value)
            )
            for name, kind in IDENTIFIER_KINDS.items()
        )
    )
    valid_matches = matches.withColumn("value", canonical).where(value.isNotNull())
    return valid_matches.withColumn("entity", F.xxhash64("kind", "value")).drop("value")


def find_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return (text_id, kind, start, stop, value) for each match of the named patterns.

    Offsets are in code points. Spark does not expose match offsets, but matches alternate with the
    segments from splitting on the same pattern, so a running sum of their lengths recovers them.
    """
    text = F.col("text")
    matches_by_kind = (
        F.struct(
            F.lit(name).alias("kind"),
            F.arrays_zip(
                _extract_all_matches(text, pattern).alias("value"),
                F.transform(F.split(text, pattern), F.length).alias("gap"),
            ).alias("pairs"),
        )
        for name, pattern in patterns.items()
    )
    running_window = Window.partitionBy("text_id", "kind").orderBy("pos")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        texts.select("text_id", F.inline(F.array(*matches_by_kind)))
        .select("text_id", "kind", F.posexplode("pairs"))
        .where("col.value IS NOT NULL")
        .select("text_id", "kind", "pos", "col.*")
        .withColumn(
            "stop",
            F.sum(F.col("gap") + F.length("value")).over(running_window).cast("int"),
        )
        .selectExpr("text_id", "kind", "stop - length(value) AS start", "stop", "value")
    )


def _extract_all_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)
