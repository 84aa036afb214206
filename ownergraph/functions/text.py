"""Tokenize and normalise addresses and names."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{Nd}]+"

# Hangul syllable code points are ordered by leading consonant, vowel and trailing consonant.
HANGUL_FIRST, HANGUL_LAST = "가", "힣"
HANGUL_LEADS = "".join(map(chr, range(0x1100, 0x1113)))
HANGUL_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
HANGUL_TAILS = "".join(map(chr, range(0x11A8, 0x11C3)))


def split_on_commas(text: Column, echo_single_part: bool = False) -> Column:
    """Split on commas without trimming, dropping the empty part after a trailing comma.

    With ``echo_single_part``, text with no comma also yields a copy without its first
    character.
    """
    body = F.when(text.endswith(","), F.left(text, F.length(text) - 1)).otherwise(text)
    parts = F.split(body, ",")
    if not echo_single_part:
        return parts
    is_single_part = ~text.contains(",") & (F.length(text) > 1)
    return F.when(is_single_part, F.array(text, F.substr(text, F.lit(2)))).otherwise(
        parts
    )


def spaces_to_commas(text: Column) -> Column:
    """Replace spaces with commas, so that splitting on commas yields words."""
    return F.replace(text, F.lit(" "), F.lit(","))


def first_word(text: Column) -> Column:
    """Return the text before the first space or comma, or the whole text if it has neither."""
    return F.substring_index(spaces_to_commas(text), ",", 1)


def distinct_comma_parts(text: Column) -> Column:
    """Split on commas, then trim and deduplicate the parts."""
    return F.array_distinct(F.transform(F.split(text, ","), lambda part: F.trim(part)))


def tokenize_upper(text: Column) -> Column:
    """Extract upper-cased alphanumeric tokens in order."""
    return F.regexp_extract_all(F.upper(text), F.lit(WORD_PATTERN), 0)


def folded_words(text: Column) -> Column:
    """Tokenize text into upper-cased words without accents or punctuation."""
    return tokenize_upper(strip_accents(text))


def strip_accents(text: Column) -> Column:
    """Apply canonical decomposition (NFD) and remove combining marks.

    Spark has no Unicode normalisation, but without the marks it reduces to a per-character mapping.
    """
    unaccented = F.regexp_replace(
        F.translate(text, *_build_base_letter_mapping()), r"\p{M}", ""
    )
    decomposed = F.array_join(
        F.transform(F.split(unaccented, ""), _decompose_hangul), ""
    )
    return (
        F.when(F.octet_length(text) == F.length(text), text)
        .when(text.rlike(f"[{HANGUL_FIRST}-{HANGUL_LAST}]"), decomposed)
        .otherwise(unaccented)
    )


@cache
def _build_base_letter_mapping() -> tuple[str, str]:
    """Build the ``translate`` arguments that map characters to their single NFD base character."""
    base_by_char = {}
    for char in filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))):
        parts = unicodedata.normalize("NFD", char)
        base = "".join(
            part for part in parts if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != char:
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def _decompose_hangul(character: Column) -> Column:
    """Decompose a Hangul syllable into two or three jamo, leaving other characters unchanged."""
    syllable_index = F.ascii(character) - ord(HANGUL_FIRST)
    tail_index = syllable_index % (len(HANGUL_TAILS) + 1)
    lead_vowel_index = F.floor(syllable_index / (len(HANGUL_TAILS) + 1))
    jamo = F.concat(
        F.substring(
            F.lit(HANGUL_LEADS), F.floor(lead_vowel_index / len(HANGUL_VOWELS)) + 1, 1
        ),
        F.substring(F.lit(HANGUL_VOWELS), lead_vowel_index % len(HANGUL_VOWELS) + 1, 1),
        F.when(
            tail_index > 0, F.substring(F.lit(HANGUL_TAILS), tail_index, 1)
        ).otherwise(""),
    )
    return F.when(character.between(HANGUL_FIRST, HANGUL_LAST), jamo).otherwise(
        character
    )
