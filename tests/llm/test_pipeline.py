import inspect

import pytest

import corpus_pipeline
from mastgrid.llm import bpe, queries
from mastgrid.llm.vocabulary import Vocabulary
from mastgrid.scratch import stored
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    generate_text,
    table,
)

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    and function is not queries.read
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in TABLE_SCHEMAS.items():
        table(spark, [], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_produces_expected_output(spark, empty_corpus):
    passage = generate_text(100, 60)
    clean_texts = {
        doc_id: generate_text(doc_id, 150, "de" if doc_id % 2 else "en")
        for doc_id in range(40)
    }
    edge_cases = {
        50: None,
        51: "",
        52: "1 2 3",
        53: clean_texts[0],
        54: replace_random_words(clean_texts[2], 0, 1),
        55: passage,
    }
    edge_cases |= {
        41: f"{generate_text(41, 90)} one {passage}",
        42: f"{generate_text(42, 200_000)} two {passage}",
        None: generate_text(43, 70),
    }
    rows = [
        (
            doc_id,
            text,
            "de" if doc_id in range(1, 40, 2) else "en",
            "small" if doc_id in clean_texts else None,
            len(text or ""),
        )
        for doc_id, text in [
            *clean_texts.items(),
            *edge_cases.items(),
            (1, clean_texts[1]),
        ]
    ]
    docs = table(
        spark,
        [(*row, 1, "a", "b") for row in rows],
        f"{DOCUMENTS_SCHEMA}, row int, score string, copies string",
    )

    stage_outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, empty_corpus))
        stage_outputs.append(docs.collect())
    lang_filtered, doc_deduped, substring_deduped, resampled, _ = stage_outputs

    assert {row[0] for row in rows} - {row.doc_id for row in lang_filtered} == {
        50,
        51,
        52,
    }
    assert len(doc_deduped) == 44 and {row.doc_id for row in lang_filtered} - {
        row.doc_id for row in doc_deduped
    } == {53, 54}
    expected_texts = {
        **clean_texts,
        41: edge_cases[41],
        42: edge_cases[42].removesuffix(passage),
        None: edge_cases[None],
    }
    assert {
        row.doc_id: row.text for row in substring_deduped
    } == expected_texts and all(
        row.n_chars == len(row.text) for row in substring_deduped
    )
    assert set(resampled) <= set(substring_deduped) and sum(
        row.source == "small" for row in resampled
    ) > 2 * len(clean_texts)
    decoded = docs.select(
        "doc_id", bpe.decode("ids", Vocabulary.load(queries.VOCABULARY_FILE))
    ).collect()
    assert len(decoded) == len(resampled) and all(
        text_bytes.decode() == expected_texts[doc_id] for doc_id, text_bytes in decoded
    )


def test_pipeline_tokenises_dataset(spark, small_data):
    rows = corpus_pipeline.run(spark, small_data).collect()
    assert len(rows) > 100 and all(row.n_tokens == len(row.ids) > 0 for row in rows)
