"""Parse CSV export lines, given as (file_name, line_no, line_text), using each file's header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.csv_text import (
    PARSERS_BY_TYPE,
    normalise_column_name,
    unquote_field,
    split_fields,
)
from ordermill.operators.joins import lookup_join
from ordermill.sources.schemas import ORDER_COLUMNS, ORDERS

LINE_KEY = ("file_name", "line_no")

_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in ORDERS}
_COLUMN_READERS = {
    name: PARSERS_BY_TYPE[dtype]
    for name, dtype in _COLUMN_TYPES.items()
    if dtype in PARSERS_BY_TYPE
}


def _parse_headers(lines: DataFrame) -> DataFrame:
    names = f"transform({split_fields('line_text')}, field -> {unquote_field('field')})"
    return lines.where("line_no = 1").selectExpr("file_name", f"{names} AS names")


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.where("line_no <> 1 AND line_text <> ''")


def _matching_names_sql(conditions: dict[str, str]) -> str:
    """Build SQL for a comma-separated list of the names whose condition is true."""
    names = (
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"concat_ws(',', {', '.join(names)})"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into the five typed order columns.

    `bad_columns` lists the non-empty fields that failed to parse, and is an empty string for a
    well-formed line. Missing columns and fields are null; extra ones are ignored.
    """
    normalised = f"transform(names, name -> {normalise_column_name('name')})"
    positions = (
        f"int(array_position({normalised}, '{n}')) - 1 AS place_of_{n}"
        for n in ORDER_COLUMNS
    )
    layouts = _parse_headers(lines).selectExpr("file_name", *positions).distinct()

    line_cols = (*LINE_KEY, "line_text")
    parsed = (
        lookup_join(_filter_data_lines(lines), layouts, ["file_name"])
        .selectExpr("*", f"{split_fields('line_text')} AS fields")
        .selectExpr(
            *line_cols,
            *(f"get(fields, place_of_{name}) AS {name}" for name in ORDER_COLUMNS),
        )
        .selectExpr(
            *line_cols,
            *(f"{unquote_field(name)} AS {name}_text" for name in ORDER_COLUMNS),
        )
        .selectExpr(
            "*",
            *(f"{parser(f'{n}_text')} AS {n}" for n, parser in _COLUMN_READERS.items()),
        )
    )
    bad_columns = _matching_names_sql(
        {n: f"{n}_text IS NOT NULL AND {n} IS NULL" for n in _COLUMN_READERS}
    )
    values = ", ".join(
        [*_COLUMN_READERS, "city_text AS city", f"{bad_columns} AS bad_columns"]
    )
    # Use a generator to block predicate pushdown. A filter on a plain column would be pushed down
    # and re-parse each line for every field.
    return parsed.selectExpr(*line_cols, f"inline(array(struct({values})))")


def select_parsed_orders(parsed: DataFrame) -> DataFrame:
    """Select the successfully parsed orders, with their file name and line number."""
    return parsed.where("bad_columns = ''").select(*LINE_KEY, *ORDER_COLUMNS)


def validate_lines(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Add the `reason` a line is rejected from bronze, or null if it is accepted.

    Malformed lines are always rejected. If `strict`, so are orders that would fail the quality
    gate: incomplete ones and those with a non-positive amount. Only rejected lines keep their text.
    """
    checks = {"unreadable": "bad_columns"}
    if strict:
        checks["incomplete"] = _matching_names_sql(
            {name: f"{name} IS NULL" for name in ORDER_COLUMNS}
        )
        checks["non_positive_amount"] = _matching_names_sql({"amount": "amount <= 0"})
    cases = (
        f"WHEN {columns} <> '' THEN struct(line_text, {columns} AS bad_columns, '{reason}' AS reason)"
        for reason, columns in checks.items()
    )
    validated = parsed.selectExpr(
        *LINE_KEY, *ORDER_COLUMNS, f"CASE {' '.join(cases)} END AS fault"
    )
    return validated.select(*LINE_KEY, *ORDER_COLUMNS, "fault.*")


def select_accepted_orders(validated: DataFrame) -> DataFrame:
    """Select the orders accepted by `validate_lines`, with their file name and line number."""
    return validated.where("reason IS NULL").select(*LINE_KEY, *ORDER_COLUMNS)


def select_rejected_lines(validated: DataFrame) -> DataFrame:
    """Select the raw lines rejected by `validate_lines`, with the invalid columns and reason."""
    return validated.where("reason IS NOT NULL").select(
        *LINE_KEY, "line_text", "bad_columns", "reason"
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    The result includes the type that bronze expects for the column, to expose schema drift.
    """
    parse_counts = (
        _filter_data_lines(lines)
        .selectExpr(
            "file_name", f"posexplode({split_fields('line_text')}) AS (place, field)"
        )
        .selectExpr("file_name", "place", f"{unquote_field('field')} AS text")
        .groupBy("file_name", "place")
        .agg(
            F.count("text").alias("filled"),
            *(
                F.expr(f"count({parser('text')}) AS as_{dtype}")
                for dtype, parser in PARSERS_BY_TYPE.items()
            ),
        )
    )
    columns = _parse_headers(lines).selectExpr(
        "file_name", "posexplode(names) AS (place, name)"
    )
    inferred_cases = " ".join(
        f"WHEN as_{dtype} THEN '{dtype}'" for dtype in PARSERS_BY_TYPE
    )
    expected_cases = " ".join(
        f"WHEN '{name}' THEN '{dtype}'" for name, dtype in _COLUMN_TYPES.items()
    )
    return (
        columns.distinct()
        .join(parse_counts, ["file_name", "place"], "left")
        .selectExpr(
            "file_name",
            "place + 1 AS column_no",
            "name AS column_name",
            "coalesce(filled, 0) AS filled_values",
            f"CASE nullif(filled, 0) {inferred_cases} ELSE 'string' END AS inferred_type",
            f"CASE {normalise_column_name('name')} {expected_cases} END AS expected_type",
        )
    )
