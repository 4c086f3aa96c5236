"""Sample data and input builders for tests. All orders, names and malformed lines are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.sources import schemas
from ordermill.sources.frames import create_small_dataframe

TODAY = date(2026, 4, 1)
JAN = date(2026, 1, 15)
FEB = date(2026, 2, 15)
MAR = date(2026, 3, 15)
HEADER = "id,customer_id,city,order_date,amount"

# One year of data for a small shop: 18 valid orders from 9 customers, few enough to verify by hand.
SHOP_CSV = f"""{HEADER}
501,89,Corwen,2025-03-11,42
502,64,Ashby,2025-06-19,85.40
503,95,Dunmere,2025-08-02,85.40
504,41,Corwen,2025-11-03,820.50
505,17,Ashby,2025-12-14,710
506,36,Corwen,2025-12-28,480
507,41,Corwen,2026-01-09,640
508,58,Ashby,2026-01-17,449.99
509,17,Ashby,2026-01-30,560
510,23,Dunmere,2026-02-06,515
511,72,Dunmere,2026-02-14,600
512,41,Corwen,2026-02-21,905.25
513,23,Dunmere,2026-02-26,735
514,17,Ashby,2026-03-02,880
515,58,Ashby,2026-03-08,750.01
516,36,Corwen,2026-03-12,500
517,17,Ashby,2026-03-22,650
518,41,Corwen,2026-03-27,734.25
"""

# Expected gold rows as of TODAY, plus each customer's cluster (regular, occasional or lapsed buyers).
HIGH = "High Value"
MEDIUM = "Medium Value"
LOW = "Low Value"
SHOP_SEGMENTS = [
    (41, "Corwen", 4, 3100.0, 775.0, date(2026, 3, 27), 5, HIGH, 1, 1, HIGH),
    (17, "Ashby", 4, 2800.0, 700.0, date(2026, 3, 22), 10, HIGH, 1, 2, HIGH),
    (23, "Dunmere", 2, 1250.0, 625.0, date(2026, 2, 26), 34, HIGH, 1, 3, MEDIUM),
    (58, "Ashby", 2, 1200.0, 600.0, date(2026, 3, 8), 24, MEDIUM, 2, 4, MEDIUM),
    (36, "Corwen", 2, 980.0, 490.0, date(2026, 3, 12), 20, MEDIUM, 2, 5, MEDIUM),
    (72, "Dunmere", 1, 600.0, 600.0, date(2026, 2, 14), 46, LOW, 2, 6, MEDIUM),
    (64, "Ashby", 1, 85.4, 85.4, date(2025, 6, 19), 286, LOW, 3, 7, LOW),
    (95, "Dunmere", 1, 85.4, 85.4, date(2025, 8, 2), 242, LOW, 3, 7, LOW),
    (89, "Corwen", 1, 42.0, 42.0, date(2025, 3, 11), 386, LOW, 3, 9, LOW),
]
SHOP_GOLD = [row[:-1] for row in SHOP_SEGMENTS]

SCHEMAS = {
    "bronze_orders": schemas.ORDERS,
    "incoming_orders": schemas.INCOMING_ORDERS,
    "order_file_lines": schemas.FILE_LINES,
    "api_requests": schemas.API_REQUESTS,
    "segment_models": schemas.SEGMENT_MODELS,
}

_CITIES = [
    "Ash",
    "ash",
    " Ash",
    "Öl",
    "Öl",
    "",
    " ",
    'Old "Kiln", East',
    "￮",
    "😀",
    None,
]
_AMOUNTS = [
    600.0,
    300.0,
    0.1,
    0.2,
    1.005,
    2.675,
    0.0,
    -0.0,
    -700.0,
    nan,
    inf,
    -inf,
    None,
    None,
]
_DATES = [
    JAN,
    FEB,
    TODAY,
    date(2026, 1, 1),
    date(2025, 4, 1),
    date(2026, 5, 9),
    None,
    None,
]
_MALFORMED_FIELDS = [
    "",
    " ",
    "x",
    "NaN",
    "1e999",
    "1f",
    "+007",
    " 12 ",
    "1.",
    ".5",
    "1E2",
    "9" * 19,
    '""',
]
_MALFORMED_FIELDS += [
    "2026-02-30",
    "2026-1-5",
    "0000-01-01",
    " 2026-01-05T9",
    '"1,5"',
    '"open',
    'a"b',
    "1\t",
]


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    return create_small_dataframe(
        spark, rows, schema if isinstance(schema, str) else schema.toDDL()
    )


def make_orders_df(spark: SparkSession, *rows: Sequence) -> DataFrame:
    return frame(spark, rows, schemas.ORDERS)


def shop_orders() -> list[tuple]:
    fields = (line.split(",") for line in SHOP_CSV.splitlines()[1:])
    return [
        (
            int(order_id),
            int(customer_id),
            date.fromisoformat(order_date),
            float(amount),
            city,
        )
        for order_id, customer_id, city, order_date, amount in fields
    ]


def make_delivery_rows(*rows: Sequence, delivery_no: int = 1) -> list[tuple]:
    """Add metadata for a single delivery to order rows, assigning row IDs in input order."""
    first_row_id = 1000 * delivery_no
    return [
        (*row, first_row_id + i, delivery_no, datetime(2026, 3, 16))
        for i, row in enumerate(rows)
    ]


def lines(spark: SparkSession, **files: Sequence[str]) -> DataFrame:
    rows = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    return frame(spark, rows, schemas.FILE_LINES)


def land(directory: Path, **files: str) -> str:
    """Write each file's content to <name>.csv in the landing directory and return the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / f"{name}.csv").write_bytes(content.encode())
    return str(directory)


def write_parquet(path: Path, rows: Iterable[Sequence], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(directory: Path, tables: dict[str, list[tuple]]) -> None:
    for name, schema in SCHEMAS.items():
        write_parquet(directory / f"{name}.parquet", tables.get(name, []), schema)


def make_edge_case_order(rng: random.Random, ids: int = 300) -> tuple:
    """Generate a random order in which any field may be null or an edge-case value.

    Keys are skewed: about a third of the rows share an order ID, and a third a customer ID.
    """
    return (
        rng.choice([7, 7, 7, None, *(rng.randrange(ids) for _ in range(5))]),
        rng.choice([1, 1, 1, None, *(rng.randrange(40) for _ in range(5))]),
        rng.choice([rng.choice(_DATES), TODAY - timedelta(rng.randrange(500))]),
        rng.choice([rng.choice(_AMOUNTS), rng.randrange(-20_000, 90_000) / 100]),
        rng.choice(["Ash", rng.choice(_CITIES)]),
    )


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all five input tables: small, with many hot keys, ties, nulls, NaNs and malformed lines."""
    rng = random.Random(seed)
    bronze = [make_edge_case_order(rng) for _ in range(400)]
    bronze += rng.sample(bronze, 30)

    def make_incoming_order() -> tuple:
        new_order = make_edge_case_order(rng, ids=450)
        existing_order = rng.choice(bronze)
        mixed_order = tuple(
            rng.choice([new, old, old])
            for new, old in zip(new_order, existing_order, strict=True)
        )
        return rng.choice([new_order, mixed_order])

    start = datetime(2026, 3, 8)
    incoming = [
        (*make_incoming_order(), 10 * i, 1 + i // 60, start + timedelta(minutes=97 * i))
        for i in range(360)
    ]
    return {
        "bronze_orders": bronze,
        "incoming_orders": incoming,
        "order_file_lines": _make_edge_case_lines(
            rng, [make_incoming_order() for _ in range(300)]
        ),
        "api_requests": _make_edge_case_requests(rng),
        "segment_models": [_make_model_row(rng, version) for version in (9, 2, 4)],
    }


def _make_edge_case_lines(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    files = {
        "a.csv": [HEADER],
        "B 100%+ü=[1].csv": ['"AMOUNT",note,City,Order_Date,"id",customer_id'],
        "c/d.csv": ["id,customer_id,order_date,amount"],
        "e.csv": [f"{HEADER},amount,"],
    }
    for row in rows:
        file_lines = rng.choice(list(files.values()))
        values = dict(zip(schemas.ORDER_COLUMNS, row, strict=True))
        fields = [
            values.get(name.strip('"').lower()) for name in file_lines[0].split(",")
        ]
        fields = ["" if value is None else str(value) for value in fields]
        fields = [
            '"' + field.replace('"', '""') + '"' if '"' in field else field
            for field in fields
        ]
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_FIELDS)
        full_line = ",".join(fields)
        file_lines.append(
            rng.choice(
                [*[full_line] * 20, f"{full_line},more", fields[0], "", file_lines[0]]
            )
        )
    files["header-only.csv"] = [HEADER]
    return [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]


def _make_edge_case_requests(rng: random.Random) -> list[tuple]:
    endpoints = [
        *["top-customers"] * 2,
        "customer-segments",
        "customer",
        "revenue-by-city",
    ]
    return [
        (
            request_id,
            datetime(2026, 4, 1),
            rng.choice(endpoints),
            rng.choice([None, None, "Ash", "Nowhere", *_CITIES]),
            rng.choice([None, 0, 1, 7, 100, 101, -5]),
            rng.choice([None, 0, 3, 99, 100, 5000, -1, 2**31 - 1]),
            rng.choice([None, "", "High Value", "Low Value", "high value"]),
            rng.choice([None, 1, 999, rng.randrange(40)]),
        )
        for request_id in range(300)
    ]


def _make_model_row(rng: random.Random, version: int) -> tuple:
    centroids = [
        [1.0, 1.2, 0.9, -0.5],
        [-0.4, -0.4, -0.6, 0.8],
        [-0.2, -0.1, 0.4, -0.4],
    ]
    jittered = [
        [value + rng.uniform(-0.2, 0.2) for value in centroid] for centroid in centroids
    ]
    means = [3.0, 600.0, 200.0, 150.0]
    scales = [4.0, 900.0, 250.0, 140.0]
    return version, datetime(2025, 1, version), means, scales, rng.sample(jittered, 3)
