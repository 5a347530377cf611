"""Synthetic text generators and reference helpers for the corpus operator tests."""

import random
import re
from collections.abc import Iterable

import duckdb

from mastgrid.sources.tables import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th he in er an re on at ing ly wh sh".split(),
    "de": "sch ung keit ein ch ge ver ä ü ß zu pf".split(),
    "fr": "eau oi ment é è ç que eux ai elle ou tre".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate deterministic synthetic text from the given language's syllables."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with up to `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), min(num_replacements, len(words))):
        words[index] = f"x{rng.randrange(3)}"
    return " ".join(words)


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from the rows, with at most three partitions."""
    return create_local_df(spark, list(rows), schema).coalesce(3)


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def words_of(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace into UTF-8 encoded words, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def run_reference_sql(data_dir: str, table_name: str, sql: str) -> list[tuple]:
    """Run the SQL in DuckDB against one table of a dataset and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{data_dir}/{table_name}.parquet')"
        )
        return sorted(connection.execute(sql).fetchall())


def collect_sorted(df) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
