"""Small synthetic text corpora for tests."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    " one\ttwo\n",
    "É é é \x00 \x1f 😀",
    "x" * 50_000,
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def documents(
    spark: SparkSession,
    rows,
    schema: str = "doc_id long, text string",
    n_partitions: int = 3,
) -> DataFrame:
    schema = DataType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(n_partitions)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with internal and output column names, plus a map column whose name needs quoting."""
    extra_cols = {
        name: lit("extra")
        for name in (
            "row",
            "key",
            "count",
            "block",
            "piece",
            "place",
            "text_hash",
            *names,
        )
    }
    return df.withColumns(extra_cols | {"a.b c": create_map(lit(1), lit(2))})


def random_words(rng: random.Random, count: int, vocabulary: int = 300) -> list[str]:
    """Generate words with a Zipf-like frequency distribution, as in natural language."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(count)]


def mutate_words(
    rng: random.Random, words: list[str], n_edits: int, vocabulary: int = 300
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), vocabulary
        )
    return words


def generate_near_duplicates(
    seed: int, count: int = 25, vocabulary: int = 300
) -> list[tuple[int, str | None]]:
    """Generate texts of varying length with exact, near and chained duplicates, plus edge cases, under random ids."""
    rng = random.Random(seed)
    texts = EDGE_CASE_TEXTS * 2
    for _ in range(count):
        words = random_words(rng, int(200 ** rng.random()), vocabulary)
        for _ in range(rng.randrange(1, 9)):
            variant = mutate_words(rng, words, rng.randrange(4), vocabulary)
            texts.append(rng.choice([" ", " ", "\n", "  "]).join(variant))
            words = rng.choice([words, variant])
    return list(zip(rng.sample(range(-50, 5 * len(texts)), len(texts)), texts))
