"""SQL expressions that split CSV lines and parse their fields into typed values.

Exports differ in column order and count, so no single schema can be passed to Spark's CSV reader.
Spark's casts are also too lenient for amounts and ids (they accept "NaN", "1f" or a bare year), so
each field is validated against a regex before it is cast.
"""

from string import ascii_lowercase, ascii_uppercase

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DATE_PATTERN = r"\A *+(?!0000)\d{4}-\d\d-\d\d(?:[ T]|\z)"


def split_fields(line: str) -> str:
    """Split a CSV line into fields, preserving their quotes."""
    quote_aware_split = f"regexp_extract_all({line} || ',', r'{_FIELD_PATTERN}', 1)"
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def unquote_field(field: str) -> str:
    """Strip enclosing quotes and unescape doubled quotes. Empty fields become null."""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
                    WHEN startswith({field}, '"') AND {field} LIKE '"%"'
                    THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
                    ELSE {field} END"""


def normalise_column_name(text: str) -> str:
    """Lowercase A-Z in a header. Avoids `lower`, which takes seconds to load Unicode tables."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def to_integer(text: str) -> str:
    """Parse a 64-bit integer with an optional sign; null if invalid."""
    return f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS bigint), NULL)"


def to_amount(text: str) -> str:
    """Parse a finite number with an optional decimal point and exponent; null if invalid."""
    parsed = f"try_cast({text} AS double)"
    cannot_overflow = (
        f"octet_length({text}) < 300 AND {text} NOT LIKE ALL ('%e%', '%E%')"
    )
    is_finite = f"{cannot_overflow} OR abs({parsed}) < double('Infinity')"
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}' AND ({is_finite}), {parsed}, NULL)"


def to_date(text: str) -> str:
    """Parse a yyyy-MM-dd calendar date, ignoring any time component; null if invalid."""
    return f"if({text} RLIKE r'{_DATE_PATTERN}', try_cast(left(ltrim({text}), 10) AS date), NULL)"


# Ordered from narrowest to widest type; schema inference tries them in this order.
PARSERS_BY_TYPE = {"bigint": to_integer, "double": to_amount, "date": to_date}
