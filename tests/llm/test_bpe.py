"""Tests for the backtracking BPE encoder and the decoder against the ``tokenizers`` library."""

import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ownergraph.llm import bpe
from ownergraph.llm.queries import bpe_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, sample_dir

FRAGMENTS = [
    "a",
    "aa",
    "e",
    "er",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "0",
    "00",
    "=",
    "-",
    "é",
    "語",
    "😀",
]


@pytest.fixture(scope="module")
def own_ids(vocabulary):
    encoder = bpe.Encoder(vocabulary)
    return lambda text: np.frombuffer(encoder.encode(text), "<u4").tolist()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(), max_size=40)
)
def test_token_ids_match_reference_for_arbitrary_text(own_ids, library_ids, parts):
    assert own_ids("".join(parts)) == library_ids("".join(parts))


def test_backtracking_on_long_pretokens_matches_reference(own_ids, library_ids):
    rng = random.Random(1)
    for alphabet in ("a", "ab", "etaoinsr", "01", "=-*", " ", "語日本"):
        text = "".join(rng.choices(alphabet, k=20_001))
        assert own_ids(text) == library_ids(text)


def test_tokenization_of_recent_unicode_letters_matches_reference(own_ids, library_ids):
    code_points = [0x88F, 0x1C89, 0xA7CE, 0x105C0, 0x10D40, 0x11DE0, 0x2EBF0, 0x323B0]
    text = " ".join(
        f"{chr(code_point)}'s" for code_point in [*code_points, *range(1, 0xD800, 23)]
    )
    assert own_ids(text) == library_ids(text)


def test_round_trip_preserves_edge_case_rows(spark, vocabulary, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "a<|endoftext|> b",
        "long text " * 150_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "token_ids", "N_TOKENS", "decoded"
    )
    rows = records(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    assert [row["token_ids"] for row in rows] == list(map(library_ids, texts))
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]
    assert all(
        row["n_tokens"] == len(row["token_ids"]) and row["a.b c"] == "mine"
        for row in rows
    )
    assert bpe.decode(bpe.encode(docs.limit(0), vocabulary), vocabulary).count() == 0


def test_decode_handles_invalid_utf8_and_unknown_ids(
    spark, vocabulary, library_tokenizer
):
    rng = random.Random(2)
    seqs = [
        rng.choices([*range(94, 260), 50256, 60000], k=rng.randrange(9))
        for _ in range(300)
    ]
    df = make_df(
        spark, "n int, token_ids array<int>", enumerate([*seqs, None, [None, 64, -1]])
    )
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in seqs
    ]
    assert [row["decoded"] for row in records(bpe.decode(df, vocabulary))] == [
        *expected,
        "",
        "a",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_corpus_digests_match_reference(spark, library_ids):
    def expected_row(row):
        ids = np.array(library_ids(row["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (ids, (row["text"] or "").encode())
        ]
        return row["doc_id"], len(ids), *digests

    rows = pq.read_table(f"{sample_dir()}/documents.parquet").to_pylist()
    assert sorted(collect_rows(bpe_round_trip(spark, sample_dir()))) == sorted(
        map(expected_row, rows)
    )
