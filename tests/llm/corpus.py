"""Small corpora for the operator tests. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import table

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    *(
        "row",
        "key",
        "size",
        "shard",
        "slot",
        "serial",
        "group",
        "digest",
        "node",
        "bucket",
        "count",
        "draw",
        "place",
    ),
    *(
        "score",
        "kept",
        "keep",
        "n_tokens",
        "n_words",
        "notices",
        "words",
        "terms",
        "number",
        "hash",
        "item",
        "a.b",
    ),
)
SYLLABLES = {
    "ka": ("ka", "ki", "ku", "to", "ta", "mi", "ra", "no"),
    "wel": ("wy", "ddl", "ll", "gw", "eth", "yn", "ch", "wr"),
    "sla": ("зо", "ва", "ни", "ск", "ой", "пр", "ет", "ль"),
}


def words(rng: random.Random, count: int, lang: str = "ka") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(rng: random.Random, n_sentences: int, lang: str = "ka") -> str:
    sentences = (
        " ".join(words(rng, rng.randint(5, 14), lang)).capitalize() + "."
        for _ in range(n_sentences)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from strings (assigned sequential IDs) or tuples (trailing columns optional)."""
    tuples = (
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    )
    return table(spark, SCHEMA, [(*row, None, None)[:4] for row in tuples])


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("given") for name in CLASHING_NAMES})


def _build_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    duplicate_row = (8, generate_prose(rng, 9), "ka", "web")
    return [
        (0, None, None, None),
        (1, "", "ka", "web"),
        (2, " \t\r\n\x0b\x0c ", "ka", None),
        (3, "12 + 34 = 46", "ka", "web"),
        (4, "Kato", None, "web"),
        (
            5,
            "İstanbul ΟΔΟΣ straße é 🌶🌶 日本語。 a b c\x00d\x1ce\x85 it's  'll\n\n x <|endoftext|>y",
            None,
            None,
        ),
        (6, generate_prose(rng, 20_000), "ka", "books"),
        (7, "ka" * 3_000, "ka", "web"),
        duplicate_row,
        duplicate_row,
        (None, generate_prose(rng, 7), "ka", "web"),
        (None, generate_prose(rng, 8), "ka", "web"),
    ]


EDGE_CASE_ROWS = _build_edge_case_rows()
