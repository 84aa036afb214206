"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

import pytest

import corpus_pipeline
from ownergraph.llm.queries import SURROGATE_KEY_CONF
from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    records,
    with_conflicting_columns,
)
from tests.support import make_df

BENCHMARK_ITEM = prose(1, 25)


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(docs):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark_df = make_df(
            spark, "item_id bigint, text string", [(0, " ".join(BENCHMARK_ITEM))]
        )
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path))

    spark.conf.set(SURROGATE_KEY_CONF, "a key made up for the test")
    yield run_pipeline
    spark.conf.unset(SURROGATE_KEY_CONF)


def test_pipeline_filters_pseudonymizes_and_tokenizes_documents(
    spark, run, library_tokenizer
):
    clean_words = prose(2, 80)
    long_words = prose(3, 100_000)
    # The email address is synthetic test data.
    pii_words = prose(4, 30) + ["jq@example.com"]
    texts = [
        clean_words,
        long_words,
        pii_words,
        clean_words,
        replace_random_words(clean_words, 1, 0),
        prose(5, 10) * 5,
        prose(6, 50) + BENCHMARK_ITEM,
    ]
    extra_docs = make_df(
        spark, DOCUMENTS, [(0, " ".join(clean_words)), (None, " ".join(prose(7, 20)))]
    )
    docs = documents(spark, texts + EDGE_CASE_TEXTS).union(extra_docs)

    rows = records(run(with_conflicting_columns(docs, "kept", "key", "entities")))

    decoded = [library_tokenizer.decode(row["token_ids"]).split() for row in rows]
    assert [row["doc_id"] for row in rows] == [0, 1, 2, None]
    assert decoded[:2] == [clean_words, long_words]
    assert decoded[2][:-1] == pii_words[:-1] and decoded[2][-1] != pii_words[-1]
    assert {(row["kept"], row["key"], row["entities"]) for row in rows} == {
        ("mine",) * 3
    }


def test_empty_corpus_returns_no_rows(spark, run):
    assert run(documents(spark, [])).count() == 0
