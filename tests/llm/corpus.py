"""Small test corpora. All text is generated from random syllables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

type Rows = list[tuple[int | None, str | None]]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "KEY_",
    "row",
    "spans",
    "masked",
    "measured",
    "failure_bits",
    "n_words",
    "fingerprint",
    "score",
    "length",
    "shape",
    "host",
    "piece",
    "a.b",
)


def generate_text(
    rng: Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po ve du an el"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows(long_text_words: int = 30_000) -> Rows:
    """Return rows covering nulls, blanks, a very long text, a duplicate row, a duplicate id and non-ASCII text."""
    rng = Random(0)
    duplicate_text = generate_text(rng, 90)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (None, generate_text(rng, 70)),
        (None, generate_text(rng, 80)),
        (None, None),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9004, generate_text(rng, 60)),
        (-(2**63), "İß 😀\u00a0ÉÉ \0 e\u0301 日本語 ΟΔΟΣ"),
        (2**63 - 1, generate_text(rng, long_text_words)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus ``CONFLICTING_COLUMNS`` to test for name collisions."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )


def read_parquet_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_same_multiset(actual: Iterable, expected: Iterable) -> None:
    """Assert that both iterables contain the same rows with the same counts, ignoring order."""
    actual, expected = (Counter(map(repr, rows)) for rows in (actual, expected))
    assert (
        [row[:300] for row in actual - expected],
        [row[:300] for row in expected - actual],
    ) == ([], [])
