"""Tests for Viterbi decoding, mixed-language texts and accuracy on held-out documents."""

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from ownergraph.llm.arrays import sizes_to_bounds
from ownergraph.llm.language_id import LanguageIdentifier
from ownergraph.llm.queries import document_languages
from ownergraph.llm.viterbi import decode_spans
from tests.llm.support import DOCUMENTS, documents, records, with_conflicting_columns
from tests.support import make_df, sample_dir

# Synthetic test sentences.
SENTENCES = {
    "de": "Der Hund läuft über die Straße und sucht seinen Knochen zwischen den Häusern.",
    "en": "The weather was thoroughly wet, so they stayed in with their books and things.",
    "ja": "今日は雨なので家で本を読みます。",
    "ru": "Собака бежит через улицу и ищет свою кость.",
    "zh": "今天下雨所以我们在家看书。",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(0, text, lang) for lang, text in SENTENCES.items()]
    return LanguageIdentifier.fit(
        make_df(spark, DOCUMENTS, [*rows, (1, None, "fr"), (2, "text", None)])
    )


def test_viterbi_path_scores_match_brute_force_optimum():
    rng, penalty = np.random.default_rng(1), 1.5
    bounds = sizes_to_bounds(rng.integers(0, 7, 80))
    scores = rng.integers(-4, 4, (bounds[-1], 3)).astype(np.float32)
    scores[rng.random(len(scores)) < 0.2, 1] = -np.inf
    span_bounds, labels = decode_spans(scores, bounds, penalty)
    decoded = np.repeat(labels, np.diff(span_bounds))

    for start, end in pairwise(bounds):

        def score(path, emissions=scores[start:end]):
            n_switches = sum(a != b for a, b in pairwise(path))
            return (
                sum(row[label] for row, label in zip(emissions, path))
                - penalty * n_switches
            )

        assert score(decoded[start:end]) == max(
            map(score, product(range(3), repeat=end - start))
        )


def test_spans_split_on_language_and_script_changes_but_not_loanwords(spark, model):
    langs = ["de", "en", "ru", "en", "ja", "zh"]
    mixed = " ".join(SENTENCES[lang] for lang in langs)
    with_loanword = SENTENCES["en"].replace("books", "Knochen")
    mixed_row, loanword_row = records(
        model.predict(documents(spark, [mixed, with_loanword]))
    )
    spans = [
        (span["lang"], mixed[span["start"] : span["end"]])
        for span in mixed_row["spans"]
    ]
    assert spans == [(lang, SENTENCES[lang]) for lang in langs]
    assert mixed_row["lang_pred"] == "en" and 0.4 < mixed_row["score"] < 0.6
    assert [span["lang"] for span in loanword_row["spans"]] == ["en"]


def test_cjk_span_boundaries_do_not_require_whitespace(spark, model):
    langs = ["zh", "en", "ja", "ru", "zh"]
    mixed = "".join(SENTENCES[lang] for lang in langs)
    for row in records(model.predict(documents(spark, [mixed, mixed]))):
        spans = [
            (span["lang"], mixed[span["start"] : span["end"]]) for span in row["spans"]
        ]
        assert spans == [(lang, SENTENCES[lang]) for lang in langs]


def test_handles_edge_case_rows(spark, model):
    non_alphabetic = [None, "", " \n", "12 + 3 😀"]
    long_text = f"{SENTENCES['en']} " * 2_000 + f"{SENTENCES['de']} " * 3_000
    texts = [*non_alphabetic, long_text, "Ελλάδα", "Ελλάδα", "да 今天"]
    docs = with_conflicting_columns(documents(spark, texts), "score", "spans")

    actual = [(row["lang_pred"], row["score"]) for row in records(model.predict(docs))]

    assert model.languages == list(SENTENCES)
    assert actual[:4] == [("und", 0)] * 4 and actual[4] == (
        "de",
        pytest.approx(0.6, abs=0.02),
    )
    assert actual[5] == actual[6] and actual[5][0] in SENTENCES and actual[5][1] < 0.5
    assert actual[7][0] == "ru"
    assert model.predict(docs.limit(0)).count() == 0


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    untrained = LanguageIdentifier.fit(documents(spark, []))
    assert (
        records(untrained.predict(documents(spark, ["text"])))[0]["lang_pred"] == "und"
    )


def test_accuracy_on_held_out_sample_documents(spark):
    table = pq.read_table(f"{sample_dir()}/documents.parquet").sort_by("doc_id")
    rows = records(document_languages(spark, sample_dir()))
    assert [r["held_out"] for r in rows] == [
        zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1 for r in rows
    ]
    is_correct = [
        r["lang_pred"] == lang
        for r, lang in zip(rows, table["lang"].to_pylist())
        if r["held_out"]
    ]
    assert np.mean(is_correct) > 0.95 and all(0 <= row["score"] <= 1 for row in rows)
