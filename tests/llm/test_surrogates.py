"""Tests for PII detection and pseudonymization invariants.

All names, addresses, numbers and credentials in this module are synthetic test data.
"""

import random
import re
import time
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ownergraph.llm import entities
from ownergraph.llm.entities import GENDER_OF_NAME, GIVEN_NAMES, find_entities
from ownergraph.llm.surrogates import (
    FeistelCycle,
    Pseudonymizer,
    pseudonymize,
    replace_personal_data,
)
from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    records,
    with_conflicting_columns,
)
from tests.support import make_df

KEY = b"a key made up for the tests"
MENTIONS = [
    ("write to {}.", "Jo.Bloggs+41@mail2.example.com", "email"),
    ("{}!!", "ÉCOLE.ß7@EXAMPLE.ORG", "email"),
    ("write to '{}'", "sean.o'quill%desk@example.com", "email"),
    ("Tel.: {}", "020 7946 0958", "phone"),
    ("call +1 {} today", "(528) 555-3435", "phone"),
    ("call {}", "528.555.3435", "phone"),
    ("call +44 {}, please", "20 7946 0958", "phone"),
    ("from {}.", "203.0.113.7", "ipv4"),
    ("from {} on", "2001:db8::8a2e:370:7334", "ipv6"),
    ("pay {}$$$", "4111 1111 1111 1111", "card"),
    ("pay {}", "0759539412582376", "card"),
    ("pay {}", "378282246310005", "card"),
    ("pay {}.", "3782 822463 10005", "card"),
    ("device {} joined", "00:00:5E:00:53:AF", "mac"),
    ("device {}", "00-00-5e-00-53-af", "mac"),
    (
        "-----BEGIN PRIVATE KEY-----\n{}-----END PRIVATE KEY-----",
        "MadeUp+For/\nTests\n",
        "secret",
    ),
    ("to {} now", "GB82 WEST 1234 5698 7654 32", "iban"),
    ("id {}", "078-05-1120", "national_id"),
    ('TOKEN = "{}"', "27660C51FEB63980DFAEE7464F9621054", "secret"),
    ("password: {}", "hunter2hunter2", "secret"),
    ("password={} ok", "correcthorse", "secret"),
    ("Bearer {}.", "abcd1234efgh.ijkl5678.mnop", "secret"),
    ("open db://admin:{}@localhost/shop", "made!up:word", "secret"),
    ("see https://admin:{}@example.com", "madeup", "secret"),
    ("send eyJmadeUpHeader.eyJ{} along", "madeUpClaims.made-Up_Signature", "secret"),
    ("lives at {} Road, Nowhere", "48b Upper Quill", "street"),
    ("id AKIA{}", "MADEUPFORTHETEST", "secret"),
    ("use ghp_{}", "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0eF3hJ6", "secret"),
]


def extract_surrogates(text, key=KEY):
    rewritten, spans = Pseudonymizer(key).rewrite(text)
    return [rewritten[span["start"] : span["end"]] for span in spans]


@pytest.mark.parametrize("context, value, kind", MENTIONS)
def test_surrogate_preserves_entity_type_and_format(context, value, kind):
    text = context.format(value)
    (surrogate,) = extract_surrogates(text)
    assert Pseudonymizer(KEY).rewrite(text)[0] == context.format(surrogate) != text
    assert pc.match_substring_regex(pa.scalar(text), entities.PREFILTER_PATTERN).as_py()
    for sample in (text, context.format(surrogate)):
        assert [entity.kind for entity in find_entities(sample)] == [kind]
    if kind != "ipv4":
        assert re.sub(r"\w", "x", surrogate) == re.sub(r"\w", "x", value)
    if kind == "card":
        assert entities.luhn_remainder(surrogate) == entities.luhn_remainder(value)
    assert extract_surrogates(text, b"another key made up here") != [surrogate]


def test_text_without_pii_is_unchanged():
    text = (
        "Version 2.0 of the Apache License, 2024-01-07 at 12:30:45, costs 1,250.00 (+15%). "
        "See 1.2.3.4.5 or 999.1.1.1, order 1234567890123, the key: understanding. Paul went home. "
        "The draw was 03-11-19-27-35-42. In 2008 Wall Street fell, and my name is not on "
        "https://example.com:8080/list."
    )
    assert Pseudonymizer(KEY).rewrite(text) == (text, [])


def test_adjacent_entities_are_detected_separately():
    text = "+1 (528) 555-3435 4031065727380220 9.122.68.47 +1 (528) 555-3435 123.43.25.46 a.9@b.org"
    kinds = [entity.kind for entity in find_entities(text)]
    assert kinds == ["phone", "card", "ipv4", "phone", "ipv4", "email"]


def test_name_surrogates_preserve_gender_and_script():
    text = "Mary Quill, Hans von Feder, Ольга Перова, Νίκος Φτερός and Mrs. Xanthe Plume met."
    originals = [text[entity.start : entity.end] for entity in find_entities(text)]
    names = extract_surrogates(text)
    genders = [GENDER_OF_NAME[name.casefold()] for name in names[::2]]
    assert genders == ["female", "male", "female", "male", "female"]
    assert names[5].endswith("ова") and not set(names) & set(originals)
    for original, surrogate in zip(originals, names, strict=True):
        assert (
            len(
                {unicodedata.name(letter).split()[0] for letter in original + surrogate}
            )
            == 1
        )


def test_chinese_name_surrogates_preserve_order_and_honorific_gender():
    names = extract_surrogates("王羽先生和李墨女士")
    assert set(names[::2]) <= set(entities.HAN_FAMILY_NAMES) - set("王李")
    assert [GENDER_OF_NAME[name] for name in names[1::2]] == ["male", "female"]


def test_surrogates_are_consistent_within_and_across_documents():
    first = extract_surrogates(
        "John Quill (jq@example.com, 528-555-3435). Later QUILL and John left."
    )
    second = extract_surrogates("Mr Quill has JQ@EXAMPLE.COM and +1 (528) 555-3435")
    assert first[4:] == [first[1].upper(), first[0]]
    assert second[:2] == [first[1], first[2].upper()]
    assert re.findall(r"\d", second[2]) == re.findall(r"\d", first[3])


def test_name_based_emails_reuse_name_surrogates():
    given_name, family_name = extract_surrogates("Mary Quill")
    plain_email, numbered_email = extract_surrogates(
        "mary.quill@example.com or Mary_QUILL41@example.org"
    )
    assert plain_email.startswith(f"{given_name}.{family_name}@".lower())
    assert re.match(rf"{given_name}_{family_name.upper()}(?!41)\d\d@", numbered_email)


def test_name_based_emails_get_unique_surrogates():
    names = GIVEN_NAMES["LATIN", "male"].lower().split()
    originals = [f"{name}.{initial}@a.org" for name in names for initial in "aeiouy"]
    assert len(set(extract_surrogates(" ".join(originals))) - set(originals)) == len(
        originals
    )


@pytest.mark.parametrize(
    "text, names",
    [
        ("My name is Xanthe Plume. Ask for Plume.", ["Xanthe", "Plume", "Plume"]),
        ("Hallo, ich heiße Wendelin und wohne hier.", ["Wendelin"]),
        ("Меня зовут Ярополк Перов", ["Ярополк", "Перов"]),
        ("my name is Dr. Plume", ["Plume"]),
        (
            "Ask Mary Ann Plume or Juan Pluma Tinta.",
            "Mary Ann Plume Juan Pluma Tinta".split(),
        ),
        (
            "Seats: John Quill Mary Plume Dr Ink Jr.",
            ["John", "Quill", "Mary", "Plume", "Ink"],
        ),
        ("王羽先生和李女士来了。王羽说李子很高", ["王", "羽", "李", "王", "羽"]),
    ],
)
def test_detects_all_name_parts(text, names):
    assert [text[entity.start : entity.end] for entity in find_entities(text)] == names
    assert pc.match_substring_regex(pa.scalar(text), entities.PREFILTER_PATTERN).as_py()


def test_small_value_spaces_cause_no_collisions_or_leaked_originals():
    people = [f"{name} Li" for name in GIVEN_NAMES["LATIN", "female"].split()]
    text = ", ".join(
        [*people, *(f"{digit}@a.org" for digit in range(10)), "Mr Lu, Mr La, Mr Lo"]
    )
    originals = [text[entity.start : entity.end] for entity in find_entities(text)]
    pairs = set(zip(originals, extract_surrogates(text), strict=True))
    assert (
        len(pairs)
        == len(set(originals))
        == len({surrogate for _, surrogate in pairs} - set(originals))
    )


@pytest.mark.parametrize("size", [1, 2, 10, 257])
def test_feistel_cycle_visits_every_value(size):
    cycle, value, seen = FeistelCycle(KEY), 0, []
    for _ in range(size):
        seen.append(value := cycle.step(value, size, 1, "test"))
    assert sorted(seen) == list(range(size))


def test_detection_runs_in_linear_time_on_adversarial_input():
    start = time.process_time()
    for (
        pattern
    ) in "a|1|a.|1 |@a|A|Mr |key=|+1|aaaa:|://a:|eyJ-|1 Aa |my name is ".split("|"):
        find_entities(pattern * 30_000 + "@")
    assert time.process_time() - start < 20


def test_replaces_name_in_script_missing_from_python_unicode_database():
    name = "\U00010d50\U00010d70\U00010d71"
    (surrogate,) = extract_surrogates(f"Dr {name} came")
    assert surrogate != name and len(surrogate) == len(name)


def test_fuzzed_text_changes_only_within_entity_spans():
    fragments = [
        *(context.format(value) for context, value, _ in MENTIONS),
        *"Dr |Mrs. |John |Ольга |key=|@|.|-|:|::|+|_| |\n|0|41|a.org|O'|X|y".split("|"),
        *"İıßẞǅǆſςΣΐﬁÅK²٣ⅧⒶʰ\u0301\u200d\u0345𠀀\U00010d50\U00010d70\ua7cb",
    ]
    fragments += ["王", "李", "羽", "先生", "女士", "my name is ", "mary."]
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randrange(1, 12)))
        detected = find_entities(text)
        restored, spans = Pseudonymizer(KEY).rewrite(text)
        for entity, span in reversed(list(zip(detected, spans, strict=True))):
            original = text[entity.start : entity.end]
            assert restored[span["start"] : span["end"]] != original
            restored = restored[: span["start"]] + original + restored[span["end"] :]
        assert restored == text


def test_replace_personal_data_handles_edge_cases(spark):
    mention = "é reach me at jq@example.com"
    texts = [*EDGE_CASE_TEXTS, mention, mention, "filler 1 " * 100_000 + mention]
    docs = with_conflicting_columns(documents(spark, texts), "entities")

    rows = records(replace_personal_data(docs, KEY))

    (surrogate,) = extract_surrogates(mention)
    expected = [text and text.replace("jq@example.com", surrogate) for text in texts]
    assert [row["text"] for row in rows] == expected
    spans = [
        row["text"][e["start"] : e["end"]] for row in rows for e in row["entities"]
    ]
    assert spans == [surrogate] * 3
    assert replace_personal_data(docs.limit(0), KEY).count() == 0


def test_pseudonymize_preserves_columns_and_updates_n_chars_for_changed_text(spark):
    rows = [(1, "at 1.1.1.1", None, None, 10), (2, "clean", "en", None, None)]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS, rows), "entities")
    changed_row, clean_row = records(pseudonymize(docs, KEY))
    assert list(changed_row) == docs.columns and clean_row == records(docs)[1]
    assert changed_row["n_chars"] == len(changed_row["text"]) > 10
