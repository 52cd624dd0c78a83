"""Helpers for building synthetic test documents from random syllables."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators.frames import create_literal_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row digest size words score keep good target chunk class hash text_hash passage block dims "
    "code shared host path page_hash draw weight place start found component _salt _bucket"
).split()


def words(count: int, seed: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: int, syllables: Sequence[str] = SYLLABLES) -> str:
    return " ".join(words(count, seed, syllables))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with num_edits randomly chosen words replaced."""
    rng = random.Random(seed)
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(10**5)}"
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame using each text's index as its doc_id."""
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_column(df: DataFrame, column) -> list:
    """Collect the values of a column expression, ordered by doc_id."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]
