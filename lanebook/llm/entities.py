"""PII detection in text using regex patterns, check digits, honorifics and common given names."""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from lanebook.llm.person_names import (
    GENDER_BY_NAME,
    GENDER_BY_TITLE,
    SURNAME,
    SURNAME_ENDINGS,
    UNKNOWN,
)


class Mention(NamedTuple):
    """A PII match at character offsets ``[start, end)``. All variants of an entity share a ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _normalize_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written)).lower()


def _normalize_address(written: str) -> str:
    return " ".join(regex.findall(r"\w+", written.lower()))


def _normalize_card_number(written: str) -> str | None:
    """Return the digits, or None if invalid. Any 16 digits pass, as a mistyped number still identifies its holder."""
    digits = _normalize_alphanumeric(written)
    return (
        digits
        if len(digits) == 16 or (digits[0] in "23456" and luhn_remainder(digits) == 0)
        else None
    )


def _normalize_iban(written: str) -> str | None:
    return (
        _normalize_alphanumeric(written)
        if iban_remainder(_normalize_alphanumeric(written)) == 1
        else None
    )


def _normalize_ipv6(written: str) -> str | None:
    try:
        return (
            ipaddress.IPv6Address(written).compressed
            if any(map(str.isdigit, written))
            else None
        )
    except ValueError:
        return None


def _normalize_phone(written: str) -> str | None:
    return (
        _normalize_alphanumeric(written)
        if 7 <= len(_normalize_alphanumeric(written)) <= 14
        else None
    )


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_GROUPED_CARD = r"\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
_NUMBER_START = r"(?<![\w+])(?<!\d[.-])"
_NUMBER_END = r"(?!\w|[.-]\d)"
_SECRET_ASSIGNMENT_PREFIX = r"""(?i:token|secret|passw(?:or)?d|(?:api|access|private|secret)[_-]?key)["']? ?[=:] ?"""
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:-?\p{Lu}\p{Ll}+)?\b"

# Street address keywords and particles in English, French, German, Spanish and Russian.
_ENGLISH_STREET = "Street|Avenue|Road|Boulevard|Lane|Drive|St|Ave|Rd|Blvd"
_FRENCH_STREET = "rue|avenue|boulevard|allée|impasse"
_GERMAN_STREET = "straße|strasse|gasse|allee"
_LEADING_STREET = "calle|avenida|paseo|улица|ул|проспект"
_PARTICLE = "de|del|des|du|la|las|le|los|d|l|д"

# Non-identifying parts of a lowercased address, which are preserved in its surrogate.
ADDRESS_WORDS = regex.compile(
    rf"((?:\b(?:{_ENGLISH_STREET.lower()}|{_FRENCH_STREET}|{_LEADING_STREET}|{_PARTICLE})|{_GERMAN_STREET})\b)"
)

_HOUSE = r"[1-9][0-9]{0,4}[A-Za-z]?\b"
_STREET_NAME = rf"(?:(?:{_PARTICLE})[ '’]){{0,2}}{_NAME}(?: {_NAME}){{0,2}}"
_NOT_A_YEAR = r"(?!(?<=\b(?i:in|since|until|by|of|the) )[12]\d{3} )"
_ADDRESSES = [
    rf"{_NOT_A_YEAR}{_HOUSE} (?:{_NAME} ){{1,3}}(?:{_ENGLISH_STREET})\b",
    rf"{_HOUSE},? (?i:{_FRENCH_STREET}) {_STREET_NAME}",
    rf"\p{{Lu}}\p{{Ll}}+(?:{_GERMAN_STREET}| Straße| Strasse) {_HOUSE}",
    rf"(?i:{_LEADING_STREET})\.? {_STREET_NAME},? (?:д\. )?{_HOUSE}",
]

# (kind, pattern, normalizer) tuples; a normalizer returns None to reject a match. Only the ``value`` group is
# replaced, which preserves country codes and key prefixes. Earlier patterns take precedence when matches overlap.
_DETECTORS: list[tuple[str, regex.Pattern, Callable[[str], str | None]]] = [
    (
        kind,
        regex.compile(pattern, 0 if kind in ("email", "address") else regex.ASCII),
        normalize,
    )
    for kind, pattern, normalize in [
        (
            "email",
            r"(?<![\w.%+-])[.%+-]*+(?P<value>[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,})",
            str.lower,
        ),
        (
            "secret",
            _SECRET_ASSIGNMENT_PREFIX
            + r"""(?:["']|(?=[\w+/=-]*?\d))(?P<value>[^\W_][\w+/=.-]{6,}[\w=])""",
            str,
        ),
        (
            "secret",
            r"\b(?:AKIA|gh[opsu]_|sk-|sk_live_|xox[bp]-)(?=[\w-]*?[\dA-Z])(?P<value>[\w-]{16,})",
            str,
        ),
        (
            "iban",
            r"\b(?P<value>[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
            _normalize_iban,
        ),
        (
            "ipv4",
            rf"(?<!\w)(?<!\d\.)(?P<value>{_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.\d)",
            str,
        ),
        (
            "ipv6",
            r"(?i)(?<![\w:])(?P<value>[\da-f]{4}(?:::?[\da-f]{1,4}){1,7})(?![\w:])",
            _normalize_ipv6,
        ),
        (
            "card",
            rf"{_NUMBER_START}(?P<value>\d{{13,19}}){_NUMBER_END}",
            _normalize_card_number,
        ),
        (
            "card",
            rf"{_NUMBER_START}(?P<value>{_GROUPED_CARD}){_NUMBER_END}",
            _normalize_card_number,
        ),
        (
            "ssn",
            rf"{_NUMBER_START}(?P<value>\d{{3}}-\d\d-\d{{4}}){_NUMBER_END}",
            _normalize_alphanumeric,
        ),
        (
            "phone",
            rf"(?P<value>\(\d{{2,4}}\)[ .-]?\d{{3,4}}[ .-]?\d{{4}}){_NUMBER_END}",
            _normalize_phone,
        ),
        (
            "phone",
            rf"{_NUMBER_START}(?:\+?1[ .-])?(?P<value>\d{{3}}[.-]\d{{3}}[.-]\d{{4}}){_NUMBER_END}",
            _normalize_phone,
        ),
        (
            "phone",
            r"(?<!\w)\+(?:\d{1,3}[ .-]|[17]|\d\d)(?P<value>\d{7,12}|\d{1,4}(?:[ .-]\d{2,8}){1,4})(?!\w)",
            _normalize_phone,
        ),
        ("address", rf"\b(?P<value>{'|'.join(_ADDRESSES)})", _normalize_address),
    ]
]

_CAPITALISED = regex.compile(rf"\b{_NAME}")
_FOLLOWING_NAMES = regex.compile(rf"(?P<dot>\.)?(?: (?P<name>{_NAME})){{1,3}}")

# Prefilter: a text that does not match has no mentions. The syntax is compatible with Arrow's fast regex engine.
_NAME_PREFIXES = "|".join(
    word.capitalize() for word in [*GENDER_BY_TITLE, *GENDER_BY_NAME]
)
MENTION_PREFILTER_PATTERN = (
    rf"""[0-9@_]|[=:] ?["']|AKIA|sk-|xox|(?:{_NAME_PREFIXES})\.? \p{{Lu}}"""
)


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping mentions in a text, sorted by position."""
    mentions = []
    for kind, pattern, normalize in _DETECTORS:
        candidates = (
            Mention(*match.span("value"), kind, normalize(match["value"]))
            for match in pattern.finditer(text)
        )
        valid_mentions = [mention for mention in candidates if mention.value]
        text = replace_spans(
            text,
            [(start, end, "\0" * (end - start)) for start, end, _, _ in valid_mentions],
        )
        mentions += valid_mentions
    return sorted([*mentions, *_find_name_mentions(text)])


def replace_spans(text: str, replacements: list[tuple[int, int, str]]) -> str:
    """Apply ``(start, end, replacement)`` tuples to a text. They must be sorted by position."""
    parts, offset = [], 0
    for start, end, replacement in replacements:
        parts += [text[offset:start], replacement]
        offset = end
    return "".join([*parts, text[offset:]])


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield mentions of person names that start with an honorific or a known given name. Each name part is then
    matched throughout the text, so "Ms. Quill" and a bare "Quill" resolve to the same surname as "Mary Quill".
    """
    words = list(_CAPITALISED.finditer(text))
    kind_by_name: dict[str, str] = {}
    for word in words:
        prefix = word[0].lower()
        gender = GENDER_BY_TITLE.get(prefix) or GENDER_BY_NAME.get(prefix)
        following = gender and _FOLLOWING_NAMES.match(text, word.end())
        if not following or (following["dot"] and prefix not in GENDER_BY_TITLE):
            continue
        parts = [
            part
            for part in (prefix, *map(str.lower, following.captures("name")))
            if part not in GENDER_BY_TITLE
        ]
        for part in parts:
            if kind_by_name.get(part, UNKNOWN) == UNKNOWN:
                kind_by_name[part] = GENDER_BY_NAME.get(part) or (
                    SURNAME if part == parts[-1] else gender
                )

    for word in words:
        name = word[0].lower()
        if kind := kind_by_name.get(name):
            suffixes = (
                suffix
                for suffix in SURNAME_ENDINGS
                if kind == SURNAME and name[1:].endswith(suffix)
            )
            suffix = next(suffixes, "")
            yield Mention(
                word.start(), word.end() - len(suffix), kind, name.removesuffix(suffix)
            )
