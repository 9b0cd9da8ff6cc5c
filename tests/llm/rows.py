"""Helpers for small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "block",
    "body",
    "digest",
    "key",
    "kept",
    "label",
    "row",
    "score",
    "text_hash",
    "ids",
]


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random words of 1 to 20 bytes, some containing non-ASCII characters."""
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return [f"{'wéq語'[n % 4] * (n % 6)}{n:x}" for n in word_ids]


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return edge-case document rows.

    Covers null, empty, blank and very long texts; null, duplicate and negative IDs; and
    duplicate rows.
    """
    rng = random.Random(99)
    duplicate_text = " ".join(generate_words(rng, 50))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n\x0b\x0c"),
        (first_id + 3, " ".join(generate_words(rng, 30_000))),
        (first_id + 4, duplicate_text),
        (first_id + 4, duplicate_text),
        (first_id + 4, "another text under the same id"),
        (None, "a text without an id"),
        (None, None),
        (-first_id, "no\u00a0break \x00 null\x1cbyte 😀 e\u0301"),
    ]


def table(spark, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.selectExpr(
        "*", *(f"'clash' AS `{c}`" for c in CONFLICTING_COLUMNS if c not in df.columns)
    )


def sort_null_safe(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, allowing null values."""
    return sorted(map(tuple, rows), key=repr)
