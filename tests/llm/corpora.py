"""Small test corpora. All texts are synthetic, including the low-quality and toxic ones."""

import random
from itertools import product
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.fleet import create_df

SYLLABLES = {
    "north": "th er on an re ing ea".split(),
    "south": "qué lla ño za mi çu bo".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "naïve ÉCOLE 東京 𝒳\0 it's   we'll\n\n  go\u00a0 \u3000 on\u2028 \x85 ... <|endoftext|> 12,345.6!",
    "x" * 30_000,
    "long " * 20_000 + "end",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "key content rank score kept lane node length piece rate n_copies label fingerprint chosen_id copy".split()


def generate_prose(seed: int, n_words: int = 120, dialect: str = "north") -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(syllables)
        for size in (1, 2, 3)
        for syllables in product(SYLLABLES[dialect], repeat=size)
    ]
    words = rng.choices(
        vocabulary, [1 / (rank + 5) for rank in range(len(vocabulary))], k=n_words
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame in up to two partitions, with extra columns to expose name collisions."""
    docs = create_df(spark, "doc_id long, text string", rows).coalesce(2)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def with_invalid_rows(rows: list[tuple]) -> list[tuple]:
    """Append rows that operators keyed by id must ignore: a duplicate, a null text for an existing id, and a null id."""
    return [*rows, rows[-1], (rows[-2][0], None), (None, "a text without an id")]


def brute_force_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if components[src] != components[dst]
    ]:
        for src, dst in unmerged_edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return components


def run_corpus_sql(corpus_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in a directory and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(corpus_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).fetchall()
