import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from mastgrid.llm import queries, queries_sql
from mastgrid.llm.jaccard_join import (
    _build_index_entries,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from mastgrid.llm.shingle_sets import JaccardPartitioning, TokenSets
from mastgrid.scratch import stored
from tests.llm.corpus import (
    run_reference_sql,
    replace_random_words,
    connected_components,
    generate_text,
    table,
    collect_sorted,
    words_of,
)


def brute_force(texts, width, threshold):
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if not set_a.isdisjoint(set_b)
        and len(set_a & set_b) >= Fraction(str(threshold)) * len(set_a | set_b)
    ]
    component = connected_components(range(len(shingle_sets)), edges)
    degree = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles), component[doc_id], degree[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_edge_case_texts():
    rng = random.Random(1)
    boilerplate = generate_text(999, 90)
    texts = [
        None,
        "",
        " \n\t",
        "One",
        "one",
        "ONE  two",
        "one\ntwo",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a a a",
    ]
    for seed in range(25):
        base = generate_text(seed, rng.choice([6, 12, 25, 40, 70, 130, 300, 1500]))
        words = base.split(" ")
        texts += [base, base.upper()] + [
            replace_random_words(base, rng.random(), 1 + len(words) // 70)
            for _ in range(3)
        ]
        texts += [
            " ".join(words[: int(len(words) * fraction)])
            for fraction in (0.7, 0.8, 0.86, 0.93)
        ]
    texts += [
        f"{boilerplate} {generate_text(seed, rng.randint(1, 40))}"
        for seed in range(100, 140)
    ]
    texts += [
        replace_random_words(generate_text(500, 120), seed, rng.randint(1, 4))
        for seed in range(150)
    ]
    texts += [
        " ".join(generate_text(600, 400).split(" ")[start : start + 100])
        for start in range(0, 300, 6)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, block_sets", [(4, 0.85, 1024), (5, 0.8, 16), (1, 0.5, 40)]
)
def test_groups_and_link_counts_match_brute_force(spark, width, threshold, block_sets):
    texts = make_edge_case_texts()
    groups_df = find_near_duplicate_groups(
        table(spark, enumerate(texts)), width, threshold, block_sets
    )
    assert collect_sorted(groups_df) == brute_force(texts, width, threshold)


def test_finds_cross_partition_pairs_with_and_without_boilerplate(spark):
    rng = random.Random(2)
    base_texts = [
        f"{generate_text(0, rng.choice([0, 0, 40, 80]))} {generate_text(seed, rng.randint(3, 60))}"
        for seed in range(1, 250)
    ]
    texts = base_texts + [
        replace_random_words(base, seed, rng.randint(1, 3))
        for seed, base in enumerate(base_texts)
    ]
    rows = list(enumerate(texts))
    docs = table(spark, rows[: len(base_texts)]).union(
        table(spark, rows[len(base_texts) :]).repartition(40)
    )
    assert collect_sorted(find_near_duplicate_groups(docs, 3, 0.8)) == brute_force(
        texts, 3, 0.8
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(103)]
    long_text = generate_text(1, 200_000)
    texts = [
        " ".join(words),
        " ".join(words[:88]),
        " ".join(words[16:]),
        long_text,
        f"{long_text} x",
        f"{long_text} {generate_text(2, 60_000)}",
    ]
    groups_df = find_near_duplicate_groups(table(spark, enumerate(texts)), 4, 0.85)
    assert [row[2] for row in collect_sorted(groups_df)] == [0, 0, 2, 3, 3, 5]


def test_keeps_one_row_per_group_with_duplicate_ids_null_ids_and_extra_columns(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    text_c = generate_text(3, 200)
    rows = [
        (7, text_a),
        (7, text_a),
        (9, replace_random_words(text_a, 1, 1)),
        (None, text_a),
        (7, text_b),
        (None, text_c),
        (3, None),
        (4, None),
    ]
    docs = table(
        spark,
        [(*row, "k", 1) for row in rows],
        "doc_id long, text string, key string, n_shingles int",
    )
    expected = [
        (3, None),
        (4, None),
        *sorted([(7, text_a), (7, text_b)]),
        (None, text_c),
    ]
    assert collect_sorted(drop_near_duplicates(docs)) == [
        (*row, "k", 1) for row in expected
    ]
    groups = collect_sorted(find_near_duplicate_groups(docs).drop("n_shingles"))
    assert groups == [
        (3, 3, 0),
        (4, 4, 0),
        (7, 7, 0),
        (7, 7, 3),
        (7, 7, 3),
        (9, 7, 3),
        (None, 7, 3),
        (None, None, 0),
    ]


def test_jaccard_groups_query_matches_reference_sql(spark, small_data):
    assert collect_sorted(
        queries.jaccard_groups(spark, small_data)
    ) == run_reference_sql(small_data, "documents", queries_sql.JACCARD_GROUPS)


def test_index_entries_are_deterministic_regardless_of_row_order(spark):
    token_sets = TokenSets.of_texts(
        pa.array(
            [
                replace_random_words(generate_text(seed % 3, 120), seed, 2)
                for seed in range(12)
            ]
        ),
        5,
    )
    rows = [
        (node, tokens, node % 2 == 0) for node, tokens in enumerate(token_sets.pack())
    ]
    schema = "node long, tokens binary, hemmed_in boolean"
    forward_entries, reversed_entries = (
        collect_sorted(
            _build_index_entries(
                table(spark, ordered_rows, schema).coalesce(1),
                JaccardPartitioning(0.8),
                stored,
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_entries and forward_entries == reversed_entries
