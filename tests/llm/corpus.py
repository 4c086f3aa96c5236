"""Synthetic documents and DataFrame builders for the tests."""

import os
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import frame

ODD_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "  Leading,\ttrailing \n\n and inner space  ",
    "no break\x1cor\x85other\u3000space \x00",
    "İstanbul ΟΔΟΣ Straße é e\N{COMBINING ACUTE ACCENT} it's 12345",
    "😀 漢字 𠮷 עברית",
    "<|endoftext|> in<|startoftext|>side <|ENDOFTEXT|>",
    "a" * 5001,
    "ha " * 3000,
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "count",
    "root",
    "kept",
    "text_id",
    "text_hash",
    "edits",
    "slot",
    "_lane",
    "a.b",
)


def generate_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate a deterministic list of synthetic words containing only letters."""
    rng = random.Random(seed)
    syllables = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zü")
    word_ids = (f"{rng.randrange(vocabulary):02d}" for _ in range(n_words))
    return ["".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids]


def text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(generate_words(seed, n_words, vocabulary))


def replace_words(
    words: Sequence[str], positions: Iterable[int], tag: object = ""
) -> str:
    to_replace = set(positions)
    return " ".join(
        f"other{tag}x{i}" if i in to_replace else word for i, word in enumerate(words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    docs_df = frame(spark, rows, "doc_id bigint, text string").coalesce(3)
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
