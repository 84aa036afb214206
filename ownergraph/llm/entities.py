"""PII detection in text: contact details, account numbers, secrets and person names."""

from __future__ import annotations

import ipaddress
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import regex

# Common given names by script and gender, used both for detection and as replacement values.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): "Alice Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily "
    "Emma Fatima Giulia Helga Ingrid Isabel Jane Jennifer Jessica Julia Karen Katrin Laura Linda "
    "Lucia Margaret Maria Marie Mary Monika Olivia Patricia Priya Sarah Sophie Susan",
    (
        "LATIN",
        "male",
    ): "Ahmed Andrew Antonio Carlos Charles Daniel David Diego Francisco George "
    "Giovanni Hans Jacques James Javier John Joseph Juan Klaus Luis Marco Michael Miguel Mohammed "
    "Pablo Paul Pedro Peter Pierre Rahul Richard Robert Stefan Thomas William Wolfgang",
    (
        "CYRILLIC",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга "
    "Светлана Татьяна Юлия",
    (
        "CYRILLIC",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил "
    "Николай Павел Сергей",
    ("GREEK", "female"): "Αγγελική Βασιλική Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία",
    (
        "GREEK",
        "male",
    ): "Ανδρέας Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
    ("CJK", "female"): "芳 娜 静 丽 艳 娟 秀英 桂英 玉兰 雪梅",
    ("CJK", "male"): "伟 强 磊 军 勇 涛 建国 志强 俊杰 浩然",
}
# The most common single-character Chinese family names.
HAN_FAMILY_NAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗高"
# Honorifics, keyed by the gender they imply.
TITLES = {
    "female": "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Госпожа Κυρία 女士 小姐",
    "male": "Herr Herrn Monsieur Mr Señor Sr Господин Κύριος 先生",
    None: "Dr Prof",
}
# Self-introduction phrases that precede a name.
_INTRODUCTION_PATTERN = "my name is|mein name ist|ich heiße|je m['’]appelle|me llamo|mi chiamo|меня зовут|με λένε"
# English street name suffixes.
_STREET_SUFFIXES = "Avenue|Boulevard|Crescent|Drive|Lane|Road|Street|Terrace"
GENDER_OF_NAME = {
    name.casefold(): gender
    for (_, gender), names in GIVEN_NAMES.items()
    for name in names.split()
}
_GENDER_OF_TITLE = {
    title.casefold(): gender
    for gender, titles in TITLES.items()
    for title in titles.split()
}


def _build_alternation(word_lists) -> str:
    words = " ".join(word_lists).split()
    return "|".join([*words, *map(str.upper, words)])


_CAPITALISED = r"\p{Lu}[\p{Lu}\p{Ll}\p{Lt}\p{Lm}\p{M}]++"
_NAME = rf"{_CAPITALISED}(?:['’-]{_CAPITALISED})?"
_FAMILY_NAME = (
    rf"(?:(?:von|van|de|del|da|di) )?(?!Jr\b)(?P<family>(?:[OD]['’])?{_NAME})"
)
_TITLE = _build_alternation(TITLES.values())
_GIVEN = _build_alternation(GIVEN_NAMES.values())
# A second word is either another family name or the actual one after an unlisted middle name.
_COMPOUND_FAMILY_NAME = (
    rf"{_FAMILY_NAME}(?: (?!(?:{_TITLE}|{_GIVEN}|{_STREET_SUFFIXES})\b){_FAMILY_NAME})?"
)
_PERSON = regex.compile(
    rf"\b(?=\p{{Lu}})(?:(?P<title>{_TITLE})\.? (?:(?:{_TITLE})\.? ){{0,3}}(?:(?P<given>{_NAME}) )?"
    rf"|(?P<given>{_GIVEN}) )(?:(?P<given>{_GIVEN}) |\p{{Lu}}\. )?{_COMPOUND_FAMILY_NAME}"
)
_INTRODUCED_PERSON = regex.compile(
    rf"\b(?i:{_INTRODUCTION_PATTERN}) (?!(?:{_TITLE})\b)(?P<given>{_NAME})(?: {_COMPOUND_FAMILY_NAME})?"
)
_HAN_FAMILY_NAME = regex.compile(f"[{HAN_FAMILY_NAMES}]")
_HAN_PERSON = regex.compile(
    rf"(?P<name>{_HAN_FAMILY_NAME.pattern}\p{{Han}}{{0,2}}?)(?=\p{{Han}})(?P<title>{_TITLE})"
)
_SECRET_NAME = "key|secret|token|password|passwd|pwd"
# Access key prefixes of well-known services.
_KEY_PREFIX = "AKIA|gh[oprsu]_|sk-|xox[abprs]-"
_PRIVATE_KEY_MARKER = "PRIVATE KEY-----"
# Prefix of both the header and the payload of a JSON Web Token.
_JWT_PREFIX = "eyJ"
# Numbers that look like years are not treated as house numbers.
_HOUSE_NUMBER = r"(?<![\w.,])(?!(?:19|20)[0-9]{2} )[0-9]{1,5}[A-Za-z]?"
_UNQUOTED_SECRET = r"[\w+/=-]{8,}+(?:\.[\w+/=-]++)*+"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_NORTH_AMERICAN_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}\b"
_PHONE_DIGITS = r"\(?[0-9](?:\)?[ .-]?\(?[0-9]){6,12}\b"
# (kind, pattern) pairs. ``\K`` excludes leading context. Earlier entries take priority on overlap.
_PATTERNS = [
    ("secret", rf"{_PRIVATE_KEY_MARKER}\s*+\K(?:[A-Za-z0-9+/=]++\s*+)++(?=-----END)"),
    ("secret", r"://[^\s/:@]{0,64}+:\K[^\s/@]++(?=@)"),
    ("email", r"(?<![\w.+%-])[\w.+%-]++(?:'[\w.+%-]++)?@(?:[\w-]++\.){1,16}\p{L}{2,}+"),
    (
        "secret",
        rf"""(?i)(?:{_SECRET_NAME})["']? {{0,3}}[:=] {{0,3}}["']\K[^\s"']{{8,}}+""",
    ),
    (
        "secret",
        rf"(?i)(?:(?:{_SECRET_NAME}) {{0,3}}[:=] {{0,3}}|bearer )\K{_UNQUOTED_SECRET}",
    ),
    ("secret", rf"\b(?:{_KEY_PREFIX})\K[A-Za-z0-9_-]{{16,}}+"),
    (
        "secret",
        rf"(?<![\w.-]){_JWT_PREFIX}[\w-]{{8,}}+\.{_JWT_PREFIX}\K[\w-]++\.[\w-]*+",
    ),
    ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ("ipv4", rf"(?<!\w|[0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.[0-9])"),
    ("ipv6", r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
    ("mac", r"(?i)(?<![\w-])[0-9a-f]{2}([:-])[0-9a-f]{2}(?:\1[0-9a-f]{2}){4}(?![\w-])"),
    ("card", r"(?<![\w+]|[0-9]\.)3[0-9]{3}([ -])[0-9]{6}\1[0-9]{4,5}\b"),
    (
        "card",
        r"(?<![\w+]|[0-9]\.)(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
    ),
    ("national_id", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    ("phone", r"(?:\+1[ .-]?\K|(?<!\w|\+[0-9]{1,3} ))" + _NORTH_AMERICAN_PHONE),
    ("phone", r"(?<!\w)\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})\K" + _PHONE_DIGITS),
    (
        "phone",
        r"(?i)\b(?:fax|mobile|phone|tel|telefon|telephone)\.?:? {0,3}\K"
        + _PHONE_DIGITS,
    ),
    ("street", rf"{_HOUSE_NUMBER}(?: {_NAME}){{1,3}}?(?= (?:{_STREET_SUFFIXES})\b)"),
]
_COMPILED_PATTERNS = [(kind, regex.compile(pattern)) for kind, pattern in _PATTERNS]
# Every entity contains or follows a match of this RE2 pattern, so other texts can be skipped.
PREFILTER_PATTERN = (
    rf"[0-9@:=]|{_KEY_PREFIX}|{_PRIVATE_KEY_MARKER}|{_JWT_PREFIX}|(?i:{_INTRODUCTION_PATTERN})"
    rf"|(?:{_TITLE}|{_GIVEN})\.? (?:\p{{Lu}}|v[oa]n |d[eai]l? )|\p{{Han}}(?:{_TITLE})"
)


class Entity(NamedTuple):
    """A PII mention at ``text[start:end]``. ``gender`` is set only for given names, when known."""

    start: int
    end: int
    kind: str
    gender: str | None = None


def find_entities(text: str) -> list[Entity]:
    """Return the non-overlapping PII entities in a text, sorted by position."""
    entities: list[Entity] = []
    for kind, pattern in _COMPILED_PATTERNS:

        def record_and_mask(match: regex.Match, kind: str = kind) -> str:
            if not _is_plausible(kind, match):
                return match[0]
            entities.append(Entity(*match.span(), kind))
            return "\n" * len(match[0])

        text = pattern.sub(record_and_mask, text)
    return sorted([*entities, *_find_names(text), *_find_han_names(text)])


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for valid card numbers."""
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for valid IBANs."""
    symbols = (iban[4:] + iban[:4]).replace(" ", "")
    return int("".join(str(int(symbol, 36)) for symbol in symbols)) % 97


def _is_plausible(kind: str, match: regex.Match) -> bool:
    value = match[0]
    if kind == "secret":
        # "key: " is often followed by an ordinary word, so require a digit in that case.
        may_be_prose = match.string[match.start() - 1] == " "
        return any(map(str.isdigit if may_be_prose else str.isalnum, value))
    if kind == "card":
        # A mistyped card number is almost as sensitive as a valid one.
        return sum(map(str.isdigit, value)) == 16 or not luhn_remainder(value)
    if kind == "mac":
        # An all-digit match is more likely a timestamp or a list of numbers.
        return any(map(str.isalpha, value)) and any(map(str.isdigit, value))
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return kind != "email" or any(map(str.isalnum, value.partition("@")[0]))


def _find_names(text: str) -> Iterator[Entity]:
    """Yield all mentions of names identified by a title, known given name or introduction."""
    labels: dict[str, tuple[str, str | None]] = {}
    for match in chain(_PERSON.finditer(text), _INTRODUCED_PERSON.finditer(text)):
        title_gender = _GENDER_OF_TITLE.get(
            (match.groupdict().get("title") or "").casefold()
        )
        for name in map(str.casefold, match.captures("given")):
            labels.setdefault(
                name, ("given_name", GENDER_OF_NAME.get(name, title_gender))
            )
        for name in map(str.casefold, match.captures("family")):
            labels.setdefault(name, ("family_name", None))
    for match in regex.finditer(rf"\b(?:[OD]['’])?{_NAME}", text) if labels else ():
        if label := labels.get(match[0].casefold()):
            yield Entity(*match.span(), *label)


def _find_han_names(text: str) -> Iterator[Entity]:
    """Yield Chinese names followed by a title and, for full names, all their other mentions."""
    titled = {match.start(): match for match in _HAN_PERSON.finditer(text)}
    genders = {
        match["name"]: _GENDER_OF_TITLE[match["title"]] for match in titled.values()
    }
    end = 0
    while titled and (family_match := _HAN_FAMILY_NAME.search(text, end)):
        start, end = family_match.span()
        candidates = (
            text[start : start + size] for size in (3, 2) if start + size <= len(text)
        )
        name = (
            titled[start]["name"]
            if start in titled
            else next(filter(genders.get, candidates), "")
        )
        if name:
            yield Entity(start, end, "family_name")
        if len(name) > 1:
            yield Entity(end, start + len(name), "given_name", genders[name])
            end = start + len(name)
