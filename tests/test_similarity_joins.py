"""Tests comparing substring, edit-distance, trigram and vector joins with brute-force results."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest

from ownergraph.operators import joins
from ownergraph.operators.edit_distance import edit_distance_join
from ownergraph.operators.minhash import find_similar_pairs
from ownergraph.operators.neighbours import find_nearest_neighbours
from ownergraph.operators.substring import SubstringIndex
from tests.brute_force import edit_distance, trigram_similarity
from tests.support import row_multiset, final_plan, make_df, plan_metric, collect_rows


def random_texts(seed, alphabet, count, max_length):
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


def fits_pattern(text, name):
    wildcards = {"%": ".*", "_": "."}
    tokens = re.findall(r"\\.|.", f"%{name}%", re.DOTALL)
    pattern = "".join(wildcards.get(token) or re.escape(token[-1]) for token in tokens)
    return re.fullmatch(pattern, text, re.DOTALL) is not None


@pytest.mark.parametrize("wildcards", [False, True])
def test_substring_join_matches_brute_force(spark, wildcards):
    alphabet = "aaaabbb_%\\é𠀀\n."
    texts, names = random_texts(1, alphabet, 300, 30), random_texts(2, alphabet, 300, 5)
    names += [text[1:13] for text in texts[::10]]
    index = SubstringIndex(
        make_df(spark, "name string", zip([*names, None])), "name", wildcards
    )
    joined = index.join(make_df(spark, "text string", zip([*texts, None])), "text")

    contains = fits_pattern if wildcards else str.__contains__
    assert set(collect_rows(joined)) == {
        pair for pair in product(texts, names) if contains(*pair)
    }


@pytest.mark.parametrize(
    "limit, strategy", [(1 << 20, "BroadcastHash"), (0, "ShuffledHash")]
)
def test_substring_join_uses_equi_join_and_broadcasts_only_small_index(
    spark, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")
    names = make_df(
        session,
        "name string, home string",
        [("York", "GB"), ("York", None), ("", "US")],
    )
    texts = make_df(
        session, "text string, stated string", [("York", c) for c in ("GB", "US", None)]
    )

    joined = SubstringIndex(names, "name").join(texts, "text", {"stated": "home"})

    assert set(collect_rows(joined)) == {
        ("York", "GB", "York", "GB"),
        ("York", "US", "", "US"),
    }
    assert strategy in final_plan(joined)


def test_substring_join_matches_at_end_of_long_text(spark):
    index = SubstringIndex(
        make_df(spark, "name string", [("Limassol",), ("Paphos",)]), "name"
    )
    texts = make_df(spark, "text string", [("λ" * 500_000 + "Limassol",)])
    assert collect_rows(index.join(texts, "text").select("name")) == [("Limassol",)]


@pytest.mark.parametrize("max_distance", [0, 1, 2])
def test_edit_distance_join_finds_all_pairs_within_max_distance(spark, max_distance):
    rng = random.Random(3)
    left = random_texts(4, "ab𠀀", 120, 14)

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "c"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    right = sorted({apply_random_edits(text) for text in left for _ in range(4)})
    joined = edit_distance_join(
        make_df(spark, "a string", zip([*left, None])),
        "a",
        make_df(spark, "b string", zip([*right, None])),
        "b",
        max_distance,
    )
    pairs = [(a, b, edit_distance(a, b, max_distance)) for a, b in product(left, right)]
    assert sorted(collect_rows(joined)) == [
        pair for pair in pairs if pair[2] <= max_distance
    ]


def test_find_similar_pairs_has_high_recall_and_no_false_positives(spark):
    rng = random.Random(5)
    base_texts = [
        "".join(rng.choices("abcdefgh 𠀀", k=rng.randint(20, 400))) for _ in range(40)
    ]
    texts = [
        base[rng.randrange(8) :] + "z" * rng.randrange(4)
        for base in base_texts
        for _ in range(8)
    ]
    rows = [(n, rng.choice("xy"), text) for n, text in enumerate(texts)]
    edge_cases = [
        (-1, "x", None),
        (-2, "x", "ab"),
        (-3, "x", "ab"),
        (-4, None, texts[0]),
    ]

    df = make_df(spark, "id bigint, block string, text string", rows + edge_cases)
    actual = collect_rows(find_similar_pairs(df, 0.8))

    scored = (
        (a[0], b[0], trigram_similarity(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    )
    expected = {pair for pair in scored if pair[2] >= 0.8}
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.98 * len(expected) > 300


def test_non_broadcast_substring_join_shuffle_scales_linearly_with_text_length(
    spark, monkeypatch
):
    rng = random.Random(5)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    text = "".join(rng.choices("abcdefghij", k=8_000))
    names = [(text[n : n + 3 + n % 9], n % 2) for n in range(0, 8_000, 50)] + [
        ("a_c%j", 0),
        ("", 0),
    ]
    index = SubstringIndex(
        make_df(session, "name string, area int", names), "name", wildcards=True
    )

    def join_prefix(length):
        texts = make_df(
            session, "text string, zone int", [(text[:length], 0)] * 2 + [(None, 0)]
        )
        return index.join(texts, "text", {"zone": "area"}).drop("text")

    broadcast_result = row_multiset(join_prefix(8_000))
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    short_bytes, long_bytes = (
        plan_metric(join_prefix(n), "ShuffleExchange", "dataSize")
        for n in (2_000, 8_000)
    )
    assert (
        row_multiset(join_prefix(8_000)) == broadcast_result
        and long_bytes < 4.5 * short_bytes
    )


@pytest.mark.parametrize("count, dimensions", [(1_000, 8), (20_000, 8), (3_000, 2)])
def test_nearest_neighbours_match_brute_force(spark, count, dimensions):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(count, dimensions)) + 6 * rng.integers(
        0, 2, size=(count, 1)
    )
    # Multiples of 0.25 are exact in floating point, so rounding error cannot break the many ties.
    vectors = np.round(4 * vectors) / 4
    rows = [(n, "many", list(vector)) for n, vector in enumerate(vectors)]
    rows += [
        (-1, "alone", rows[0][2]),
        (-2, "pair", rows[0][2]),
        (-3, "pair", rows[0][2]),
    ]
    points = make_df(spark, "id bigint, block string, vector array<double>", rows)

    actual = collect_rows(find_nearest_neighbours(points, k=3, cell_size=128))

    expected = {(-2, -3, 0.0), (-3, -2, 0.0)}
    for point in range(500):
        distances = np.linalg.norm(vectors - vectors[point], axis=1)
        distances[point] = np.inf
        expected |= {
            (point, n, distances[n]) for n in distances.argsort(kind="stable")[:3]
        }
    assert (
        len(actual) == 3 * count + 2
        and {row for row in actual if row[0] < 500} == expected
    )
