"""Tests for tokenization, text normalisation and UTC date conversion."""

import unicodedata
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from ownergraph.functions.labels import to_warehouse_label
from ownergraph.functions.text import (
    first_word,
    folded_words,
    strip_accents,
    tokenize_upper,
)
from ownergraph.functions.times import utc_date
from ownergraph.operators.tokens import explode_parts, explode_words, with_word_key
from ownergraph.rules import COMPATIBLE, CORRECTED
from tests.support import row_multiset, make_df, collect_rows

SPLIT_CASES = {
    "a, b": ["a", "b"],
    "London": ["London"],
    "A York": ["A York"],
    "𠀀𠀁": ["𠀀𠀁"],
    "A": ["A"],
    "a,": ["a"],
    "a, ": ["a", ""],
    "a,,": ["a", ""],
    ",": [""],
    ",a": ["", "a"],
    "a,,b": ["a", "", "b"],
    "\ta, b,\n": ["\ta", " b", "\n"],
    "x," * 300: ["x"] * 300,
    "": [""],
    None: [None],
}
SINGLE_PART_SUFFIX_CASES = [("London", "ondon"), ("A York", "York"), ("𠀀𠀁", "𠀁")]


def make_text_df(spark, values):
    return make_df(spark, "text string", [(value,) for value in values])


def apply_to_texts(spark, function, cases):
    return dict(
        collect_rows(make_text_df(spark, cases).select("text", function(F.col("text"))))
    )


@pytest.mark.parametrize("echo", [False, True])
def test_explode_parts_splits_on_commas(spark, echo):
    expected = Counter(
        (text, part) for text, parts in SPLIT_CASES.items() for part in parts
    )
    expected.update(SINGLE_PART_SUFFIX_CASES if echo else [])
    assert (
        row_multiset(
            explode_parts(make_text_df(spark, SPLIT_CASES), F.col("text"), echo)
        )
        == expected
    )


def test_explode_words_splits_on_spaces_and_commas(spark):
    words = explode_words(make_text_df(spark, ["Unit 9, Dock "]), F.col("text"))
    assert [token for _, token in collect_rows(words)] == ["Unit", "9", "", "Dock"]


def test_first_word(spark):
    cases = {"New York": "New", "Bay,The": "Bay", "York": "York", " x": "", None: None}
    assert apply_to_texts(spark, first_word, cases) == cases


def test_folding_ignores_case_accents_and_unicode_form(spark):
    cases = {
        "São-Paulo, 12": ["SAO", "PAULO", "12"],
        "São paulo": ["SAO", "PAULO"],
        "Λεμεσός": ["ΛΕΜΕΣΟΣ"],
        "Straße Łódź": ["STRASSE", "ŁODZ"],
        "...": [],
        None: None,
    }
    assert apply_to_texts(spark, folded_words, cases) == cases


def test_strip_accents_matches_unicodedata_for_all_composed_characters(spark):
    composed = [
        chr(n) for n in range(0x30000) if not unicodedata.is_normalized("NFD", chr(n))
    ]
    chunks = [
        "".join(composed[start::200]) + "\n𠀀" for start in range(200)
    ] + composed[:100]

    def strip_combining_marks(text):
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )

    assert apply_to_texts(spark, strip_accents, chunks) == {
        chunk: strip_combining_marks(chunk) for chunk in chunks
    }


def test_word_key_ignores_order_and_duplicates_and_requires_min_words(spark):
    df = make_text_df(spark, ["b, A a", "a-B", "a a", None])
    keyed_df = with_word_key(df, "key", tokenize_upper(F.col("text")), fewest=2)
    assert dict(collect_rows(keyed_df)) == {"b, A a": "A B", "a-B": "A B"}


def test_leak_label_mapping_under_both_rule_sets(spark):
    cases = {
        "officer_of": ["officer", "officer"],
        "head_office": ["headfice", "head_office"],
        "a_of_of": ["a", "a_of"],
        "a_o_off": ["a_of", "a_o_off"],
        "a_of\n": ["a\n", "a_of\n"],
        "likely_same_party": ["same", "same"],
        "Same_As": ["Same_As", "Same_As"],
        None: [None, None],
    }

    def map_with_both_rule_sets(label):
        return F.array(
            to_warehouse_label(label, COMPATIBLE), to_warehouse_label(label, CORRECTED)
        )

    assert apply_to_texts(spark, map_with_both_rule_sets, cases) == cases


def test_dates_change_at_utc_midnight(spark):
    timestamps = [
        "2023-12-31 23:59:59.999999",
        "2024-01-01 00:00:00",
        "1969-12-31 23:59:59.500",
    ]
    dates = make_df(spark, "t timestamp", [(ts,) for ts in timestamps]).select(
        utc_date("t")
    )
    assert collect_rows(dates) == [
        (date(2023, 12, 31),),
        (date(2024, 1, 1),),
        (date(1969, 12, 31),),
    ]
