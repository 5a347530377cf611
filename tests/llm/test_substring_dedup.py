import random
import re

import numpy as np
import pytest

from mastgrid.llm import queries
from mastgrid.llm.substring_dedup import (
    content_defined_chunks,
    gear_hashes,
    remove_duplicate_substrings,
)
from tests.llm.corpus import replace_random_words, generate_text, table, collect_sorted


def brute_force(texts, min_words):
    seen, spans_per_text = set(), []
    for text in (text.encode() for text in texts):
        word_spans = [word.span() for word in re.finditer(rb"\S[^\s\xe3-\xe9]*", text)]
        spans = []
        for (start, _), (_, end) in zip(word_spans, word_spans[min_words - 1 :]):
            if text[start:end] in seen:
                spans.append(
                    (spans.pop()[0] if spans and start <= spans[-1][1] else start, end)
                )
            seen.add(text[start:end])
        spans_per_text.append(spans)
    return spans_per_text


def make_edge_case_texts():
    """Generate texts with shared lines, near-duplicates, repeated phrases, very long words and unspaced CJK text."""
    rng = random.Random(1)
    lines = [generate_text(seed, rng.randint(5, 40)) for seed in range(6)]
    lines += [
        "".join(chr(0x4E00 + rng.randrange(50)) for _ in range(30)),
        generate_text(9, 30).replace("e", "e" * 200),
    ]
    texts = ["", " \n", "one"]
    for seed in range(100):
        texts.append(
            rng.choice(["\n", "\n", "  ", ""]).join(
                rng.choices(lines, k=rng.randint(1, 6))
            )
        )
        texts.append(
            replace_random_words(
                generate_text(20 + seed % 4, 300, "de"), seed, rng.randint(0, 8)
            )
        )
        texts.append(
            "".join(
                rng.choice(["a ", "the ", "to be "]) * rng.randint(10, 60)
                for _ in range(3)
            )
        )
    return rng.sample(texts, len(texts))


def test_vectorised_gear_hash_matches_rolling_hash():
    data = np.random.default_rng(0).integers(0, 256, 200).astype(np.uint8)
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (
            2 * rolling_hash + int(gear_hashes(np.array([byte]))[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_chunks_cover_text_contiguously_and_are_stable_under_insertion(spark):
    text = generate_text(1, 2000)
    texts = [text, f"new words {text[:5000]} and more {text[5000:]}"]
    chunks = (
        content_defined_chunks(table(spark, enumerate(texts)))
        .orderBy("start")
        .collect()
    )
    chunks_by_doc = [
        [chunk for chunk in chunks if chunk.key.place == doc_id] for doc_id in (0, 1)
    ]
    for text, doc_chunks in zip(texts, chunks_by_doc):
        assert [0, *np.cumsum([chunk.size for chunk in doc_chunks])] == [
            *(chunk.start for chunk in doc_chunks),
            len(text),
        ]
    assert (
        len(chunks_by_doc[0]) > 150
        and len(
            {chunk.digest for chunk in chunks_by_doc[0]}
            - {chunk.digest for chunk in chunks_by_doc[1]}
        )
        <= 5
    )


def test_removes_exact_spans_of_long_passages_after_first_occurrence(spark):
    rng, rows, expected = random.Random(0), [], []
    for seed in range(120):
        passage = generate_text(
            seed, rng.choice([30, 49, 50, 51, 70, 200]), rng.choice(["en", "de"])
        )
        for occurrence in range(3):
            doc_id = len(rows)
            prefix = f"{generate_text(1000 + doc_id, rng.randint(0, 60))} <{doc_id}> "
            suffix = f"\n[{doc_id}] {generate_text(2000 + doc_id, rng.randint(0, 60))}"
            rows.append((doc_id, prefix + passage + suffix))
            is_removed = occurrence > 0 and len(passage.split()) >= 50
            spans = [(len(prefix), len(prefix) + len(passage.encode()))] * is_removed
            expected.append(
                (
                    doc_id,
                    prefix + passage * (not is_removed) + suffix,
                    spans,
                    len(passage.encode()) * is_removed,
                )
            )
    assert collect_sorted(remove_duplicate_substrings(table(spark, rows))) == expected


@pytest.mark.parametrize("min_words, cut_radius", [(50, 4), (30, 1), (2, 4)])
def test_removed_spans_match_brute_force(spark, min_words, cut_radius):
    texts = make_edge_case_texts()
    actual = collect_sorted(
        remove_duplicate_substrings(
            table(spark, enumerate(texts)), min_words, cut_radius
        )
    )
    assert [row[2] for row in actual] == brute_force(texts, min_words)


def test_substring_dedup_query_matches_brute_force(spark, medium_data):
    texts = [
        row[1] or ""
        for row in collect_sorted(queries.read(spark, medium_data, "documents"))
    ]
    assert [
        row[2] for row in collect_sorted(queries.substring_dedup(spark, medium_data))
    ] == brute_force(texts, 50)


def test_remove_duplicate_substrings_handles_edge_case_rows(spark):
    passage = generate_text(1, 80, "fr")
    long_text = generate_text(2, 250_000)
    cjk_text = "".join(
        chr(0x4E00 + random.Random(seed).randrange(3000)) for seed in range(100)
    )
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, f"{passage} middle {passage}", f"{passage} middle "),
        (3, f"{passage} middle {passage}", f"{passage} middle "),
        (4, passage, ""),
        (None, f"first {passage}", "first "),
        (5, f"{long_text} {passage} last", f"{long_text}  last"),
        # Only the first occurrence of a consecutively repeated word or phrase is kept.
        (8, "spam " * 500 + "end", "spam  end"),
        (9, "buy it now " * 100 + "end", "buy it now  end"),
        (6, cjk_text, cjk_text),
        (7, f"あ{cjk_text}い", "あい"),
    ]
    schema = "doc_id long, text string, wanted string, key int, runs int, removed_bytes string"
    result_df = remove_duplicate_substrings(
        table(spark, [(*case, 1, 2, "old") for case in cases], schema)
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "wanted",
        "key",
        "runs",
        "removed_bytes",
        "removed_spans",
    ]
    assert [
        (row.text == row.wanted, row.key, row.runs) for row in result_df.collect()
    ] == [(True, 1, 2)] * len(cases)
