"""Builders for small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from spendmart.llm.corpus import DOCUMENTS_SCHEMA
from tests.building import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and trailing  ",
    "no break spaces\x85stay 　 inside\x1c \x1f words     x",
    "Ação ÇÃO é ΟΔΟΣ İstanbul ß ǅ 😀😀 𝒜𝒜 漢字かな ́ \U00011f04 ½ ² �",
    "it's we'll THEY'RE 'quoted' x's's '' 12345 3.14",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>  <|ENDOFTEXT|> <|endoftext",
    "line\nline\r\nline\n\n \nline\n\x00 nul",
    "a " * 40,
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> str:
    """Generate random words with occasional line breaks."""
    return "".join(
        f"w{rng.randrange(vocab_size)}{rng.choice('       \n')}"
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples starting with ``(doc_id, text)``. Omitted columns are null."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def numbered(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame using each text's index as its ``doc_id``."""
    return documents(spark, list(enumerate(texts)))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted by ``doc_id``."""
    rows = df.select("doc_id", *columns).collect()
    return [
        row[1] if len(columns) == 1 else tuple(row[1:])
        for row in sorted(rows, key=lambda row: row[0])
    ]


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus a map column whose name requires quoting."""
    return docs.withColumns(
        {"odd.`name": create_map(lit(1), lit(2)), **dict.fromkeys(names, lit("extra"))}
    )
