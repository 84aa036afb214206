"""Pseudonymize personal data with keyed surrogates of the same type, gender, script and format.

The key defines a secret cyclic permutation over all values of a format, and each value maps to its
successor. The mapping needs no lookup table or shuffle, is consistent across documents, is
one-to-one, and never maps a value to itself. If the successor collides with another entity or
surrogate in the same document, the next unused value in the cycle is chosen.
"""

from __future__ import annotations

import hashlib
import hmac
import math
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from ipaddress import IPv4Address
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownergraph.llm import entities
from ownergraph.llm.entities import Entity, find_entities
from ownergraph.llm.tasks import (
    Columns,
    add_columns,
    unique_column_name,
    select_matching_columns,
)

# Interchangeable characters. Vowels map to vowels to keep words pronounceable.
_ALPHABETS = [
    "0123456789",
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
]
_HEX = "0123456789abcdef"
# Use the same regex engine as entity detection: it supports newer scripts than Python's str methods.
_LETTER_OR_DIGIT = regex.compile(r"[\p{L}\p{N}]")
_FULL_NAME_USERNAME = regex.compile(
    r"(?P<given>[A-Za-z]++)(?P<gap>[._-])(?P<family>\p{L}++)(?P<rest>.*)"
)
# Gendered name suffixes to preserve, longer ones first.
_NAME_SUFFIXES = (
    "dóttir ская ский ova eva ina ska ski son ова ева ина ov ev ов ев ин ος ου ης ας a а я α η"
).split()
_FEISTEL_ROUNDS, _SYMBOLS_AT_ONCE = 10, 64


class FeistelCycle:
    """A keyed cyclic permutation of ``range(size)`` for any size, built on a Feistel network."""

    def __init__(self, key: bytes):
        if len(key) < 16:
            raise ValueError("the key needs at least 16 bytes")
        self._key = key

    def draw(self, *context) -> int:
        """Return a pseudorandom 512-bit integer determined only by the key and the context."""
        return int.from_bytes(
            hmac.digest(self._key, repr(context).encode(), hashlib.sha512), "big"
        )

    def step(self, value: int, size: int, steps: int, context: str) -> int:
        """Return the integer ``steps`` positions after ``value`` in the cycle."""
        position = self._permute(value, size, context, range(_FEISTEL_ROUNDS))
        return self._permute(
            (position + steps) % size, size, context, range(_FEISTEL_ROUNDS)[::-1]
        )

    def _permute(self, value: int, size: int, context: str, rounds: range) -> int:
        """Permute ``value``, cycle-walking until it is below ``size``. Reverse ``rounds`` to invert."""
        modulus = 1 << ((size - 1).bit_length() + 1) // 2
        while True:
            left, right = divmod(value, modulus)
            for round_index in rounds:
                left, right = (
                    right,
                    left ^ self.draw(context, size, round_index, right) % modulus,
                )
            value = right * modulus + left
            if value < size:
                return value


class Pseudonymizer:
    """Replaces the entities detected by ``find_entities``. Reversible by anyone with the key."""

    def __init__(self, key: bytes):
        self._cycle = FeistelCycle(key)

    def rewrite(self, text: str) -> tuple[str, list[dict]]:
        """Return the pseudonymized text and each surrogate's ``kind``, ``start`` and ``end``."""
        detected = find_entities(text)
        unique_entities = {
            _canonicalize_entity(text[e.start : e.end], e.kind): e for e in detected
        }
        used, params = set(unique_entities), {}
        for canonical, entity in sorted(unique_entities.items()):
            candidates = self._offers(text[entity.start : entity.end], entity)
            params[canonical], chosen = next(c for c in candidates if c[1] not in used)
            used.add(chosen)

        parts, spans, input_pos, output_pos = [], [], 0, 0
        for entity in detected:
            value = text[entity.start : entity.end]
            surrogate = self._surrogate(
                value, entity, *params[_canonicalize_entity(value, entity.kind)]
            )
            start = output_pos + entity.start - input_pos
            parts += text[input_pos : entity.start], surrogate
            input_pos = entity.end
            output_pos = start + len(surrogate)
            spans.append({"kind": entity.kind, "start": start, "end": output_pos})
        return "".join([*parts, text[input_pos:]]), spans

    def _offers(
        self, value: str, entity: Entity
    ) -> Iterator[tuple[tuple[int, int], str]]:
        """Yield ``((padding, steps), candidate)`` forever, adding padding when a cycle is exhausted."""
        for padding in count():
            seen = set()
            for steps in count(1):
                candidate = _canonicalize_entity(
                    self._surrogate(value, entity, padding, steps), entity.kind
                )
                if candidate in seen:
                    break
                seen.add(candidate)
                yield (padding, steps), candidate

    def _surrogate(self, value: str, entity: Entity, padding: int, steps: int) -> str:
        first = _LETTER_OR_DIGIT.search(value).start()
        value = value[: first + 1] + value[first].lower() * padding + value[first + 1 :]
        match entity.kind:
            case "given_name" if not padding:
                return self._listed_name(value, entity.gender, steps) or self._name(
                    value, steps
                )
            case "family_name" if len(value) == 1 and value in (
                pool := entities.HAN_FAMILY_NAMES
            ):
                return pool[
                    self._cycle.step(pool.index(value), len(pool), steps, entity.kind)
                ]
            case "given_name" | "family_name":
                return self._name(value, steps)
            case "email":
                return self._email(value, steps)
            case "ipv4":
                return self._ipv4(value, steps)
            case "card":
                return self._card(value, steps)
            case "iban":
                return self._iban(value, steps)
            case "mac":
                return self._respell(value, entity.kind, steps, _hex_class_alphabet)
            case "ipv6" | "secret" if set(value.lower()) <= {*_HEX, ":"}:
                return self._respell(value, entity.kind, steps, _hex_alphabet)
        return self._respell(value, entity.kind, steps)

    def _email(self, address: str, steps: int) -> str:
        """Pseudonymize an email address, mapping hosts consistently and keeping the top-level domain.

        A username containing a person's name uses that name's surrogate, so the two stay linked.
        """
        user, _, host = address.partition("@")
        domain, _, tld = host.rpartition(".")
        name_match = _FULL_NAME_USERNAME.fullmatch(user)
        if gender := name_match and entities.GENDER_OF_NAME.get(
            name_match["given"].casefold()
        ):
            user = (
                self._listed_name(name_match["given"], gender, steps)
                + name_match["gap"]
                + self._name(name_match["family"], steps)
                + self._respell(name_match["rest"], host.lower(), steps)
            )
        else:
            user = self._respell(user, host.lower(), steps)
        return f"{user}@{self._respell(domain, 'domain', 1)}.{tld}"

    def _ipv4(self, address: str, steps: int) -> str:
        number = int.from_bytes(bytes(map(int, address.split("."))), "big")
        return str(IPv4Address(self._cycle.step(number, 1 << 32, steps, "ipv4")))

    def _card(self, number: str, steps: int) -> str:
        """Pseudonymize a card number, preserving its leading network digit and Luhn validity."""
        stem = number[0] + self._respell(number[1:-1], "card", steps)
        checksum_delta = entities.luhn_remainder(number) - entities.luhn_remainder(
            stem + "0"
        )
        return f"{stem}{checksum_delta % 10}"

    def _iban(self, iban: str, steps: int) -> str:
        country = iban[:2]
        account = self._respell(iban[4:], "iban", steps)
        check_digits = 98 - entities.iban_remainder(f"{country}00{account}")
        return f"{country}{check_digits:02}{account}"

    def _name(self, name: str, steps: int) -> str:
        """Generate a synthetic name with the same script and suffix."""
        suffix = next(
            (suffix for suffix in _NAME_SUFFIXES if name[2:].lower().endswith(suffix)),
            "",
        )
        stem_length = len(name) - len(suffix)
        return self._respell(name[:stem_length], "name", steps) + name[stem_length:]

    def _listed_name(self, name: str, gender: str | None, steps: int) -> str | None:
        """Pick a known given name of the same script and gender, or None if there is no name list."""
        script, folded = _script(name[0]), name.casefold()
        genders = [gender] if gender else ["female", "male"]
        pool = " ".join(
            entities.GIVEN_NAMES.get((script, g), "") for g in genders
        ).split()
        if not pool:
            return None
        index_by_name = {
            candidate.casefold(): index for index, candidate in enumerate(pool)
        }
        index = index_by_name.get(folded, self._cycle.draw(folded) % len(pool))
        chosen = pool[self._cycle.step(index, len(pool), steps, f"{script} {gender}")]
        return (
            chosen.upper()
            if name.isupper()
            else chosen.lower() if name.islower() else chosen
        )

    def _respell(
        self,
        value: str,
        context: str,
        steps: int,
        get_alphabet: Callable[[str], str] | None = None,
    ) -> str:
        """Encode letters and digits as a mixed-radix integer, advance it in the cycle and decode it."""
        lowered = [_safe_lower(character) for character in value]
        alphabets = list(map(get_alphabet or _replacement_alphabet, lowered))
        positions = [pos for pos, alphabet in enumerate(alphabets) if alphabet]
        result = list(value)
        for offset in range(0, len(positions), _SYMBOLS_AT_ONCE):
            chunk, number = positions[offset : offset + _SYMBOLS_AT_ONCE], 0
            for pos in chunk:
                number = number * len(alphabets[pos]) + alphabets[pos].index(
                    lowered[pos]
                )
            size = math.prod(len(alphabets[pos]) for pos in chunk)
            number = self._cycle.step(number, size, steps, f"{context} {offset}")
            for pos in reversed(chunk):
                number, digit = divmod(number, len(alphabets[pos]))
                symbol = alphabets[pos][digit]
                result[pos] = symbol if value[pos] == lowered[pos] else symbol.upper()
        return "".join(result)


def replace_personal_data(
    docs: DataFrame, key: bytes, text_col: str = "text", spans_col: str = "entities"
) -> DataFrame:
    """Pseudonymize ``text_col`` and add ``spans_col`` with surrogate kinds and code point offsets.

    Texts are scanned in full regardless of length. Null texts, empty texts and texts without
    personal data are unchanged. When entities overlap, the kind listed first in ``entities`` takes
    precedence. Rows map one-to-one, so duplicates stay identical and empty input gives empty output.
    An existing ``spans_col`` is overwritten; all other columns pass through. No shuffle is needed.
    """
    pseudonymizer = Pseudonymizer(key)

    def rewrite_batch(texts: pa.Array) -> Columns:
        candidate_mask = pc.match_substring_regex(
            texts, entities.PREFILTER_PATTERN
        ).fill_null(False)
        rewritten = [
            pseudonymizer.rewrite(text)
            for text in texts.filter(candidate_mask).to_pylist()
        ]
        new_texts = pa.array([new_text for new_text, _ in rewritten], texts.type)
        spans_iter = (spans for _, spans in rewritten)
        row_spans = [
            next(spans_iter) if is_candidate else []
            for is_candidate in candidate_mask.to_pylist()
        ]
        return pc.replace_with_mask(texts, candidate_mask, new_texts), row_spans

    schema = f"{text_col} string, {spans_col} array<struct<kind: string, start: int, end: int>>"
    return add_columns(docs, text_col, rewrite_batch, schema.lower())


def pseudonymize(
    docs: DataFrame, key: bytes, text_col: str = "text", length_col: str = "n_chars"
) -> DataFrame:
    """Pseudonymize ``text_col`` without adding columns. Update any ``length_col`` in changed rows."""
    spans_col = unique_column_name(docs, "entities")
    replaced = replace_personal_data(docs, key, text_col, spans_col)
    if length_col in docs.columns:
        new_length = F.length(text_col).cast(docs.schema[length_col].dataType)
        changed = F.size(spans_col) > 0
        replaced = replaced.withColumn(
            length_col, F.when(changed, new_length).otherwise(F.col(length_col))
        )
    return select_matching_columns(replaced, docs)


def _canonicalize_entity(value: str, kind: str) -> str:
    """Return the canonical form shared by all spellings of an entity."""
    if kind in ("card", "iban", "mac", "phone"):
        return "".join(filter(str.isalnum, value)).upper()
    return value if kind == "secret" else value.casefold()


def _safe_lower(character: str) -> str:
    lowered = character.lower()
    return lowered if lowered.upper() == character else character


def _script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


def _hex_alphabet(character: str) -> str:
    return _HEX if character in _HEX else ""


def _hex_class_alphabet(character: str) -> str:
    return next(
        (alphabet for alphabet in (_HEX[:10], _HEX[10:]) if character in alphabet), ""
    )


def _replacement_alphabet(character: str) -> str:
    """Return the possible replacements for ``character``, or an empty string for punctuation."""
    return _alphabets_of_block(ord(character) >> 7).get(character, "")


@cache
def _alphabets_of_block(block: int) -> dict[str, str]:
    """Map characters to alphabets, grouping similar unlisted alphanumerics per 128 code points."""
    predefined = {
        character: alphabet for alphabet in _ALPHABETS for character in alphabet
    }
    groups = defaultdict(str)
    for character in filter(
        _LETTER_OR_DIGIT.match, map(chr, range(block << 7, block + 1 << 7))
    ):
        if character not in predefined and _safe_lower(character) == character:
            has_uppercase = (
                character != character.upper()
                and character.upper().lower() == character
            )
            groups[
                _script(character), unicodedata.category(character), has_uppercase
            ] += character
    return predefined | {
        character: group for group in groups.values() for character in group
    }
