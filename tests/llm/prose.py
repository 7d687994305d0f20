"""Synthetic text generators, edge-case data and assertion helpers for the tests."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ce di fo gu ha ki lo mu na pe ri so tu va ze mar sol ten lin".split()
_STOP_WORDS = "the of and to in a is that".split()

# Column names that could collide with the operators' internal columns, or that need quoting.
CLASHING_COLUMNS = (
    "key",
    "count",
    "total",
    "row",
    "line",
    "digest",
    "weight",
    "version",
    "a.b",
    "_cell",
    "my col",
)


def words(num_words: int, seed: int) -> list[str]:
    """Generate a list of mostly rare synthetic words interspersed with stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    """Generate synthetic text by grouping the output of `words` into sentences."""
    tokens = words(num_words, seed)
    return " ".join(
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )


def replace_random_words(text: str, num_changes: int, seed: int) -> str:
    """Return the text with ``num_changes`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for pos, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_changes),
        words(num_changes, seed + 10**6),
    ):
        tokens[pos] = f"{word}x"
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` tuples. ``source`` is null when omitted."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CLASHING_COLUMNS
    )


def assert_no_python_or_cartesian_nodes(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("EvalPython", "InArrow", "InPandas", "CartesianProduct")
        if node in plan
    ]
