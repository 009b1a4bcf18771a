"""Generate surrogate values for entities from a keyed hash, preserving their kind, script, gender and format."""

import hashlib
import hmac
import re
import string
import struct
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache
from itertools import count

from lanebook.llm.entities import ADDRESS_WORDS, iban_remainder, luhn_remainder
from lanebook.llm.person_names import (
    FEMALE,
    GENDER_BY_NAME,
    MALE,
    SURNAME,
    UNKNOWN,
    detect_script,
)

# A corpus can exhaust the possible values of a short format, so it is widened each time this many attempts fail.
ATTEMPTS_PER_FORMAT = 16

_OCTETS_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}

Sampler = Callable[[Sequence], object]


def generate_surrogate(secret: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a surrogate for an entity value, in the same normalized form. Each attempt is sampled independently."""
    sample = _create_keyed_sampler(secret, f"{kind}\0{attempt}\0{value}")
    extra_length = attempt // ATTEMPTS_PER_FORMAT
    if kind in (FEMALE, MALE, UNKNOWN, SURNAME):
        use_name_list = attempt == 0 and GENDER_BY_NAME.get(value) == kind
        return (
            _permute_given_name(secret, kind, value)
            if use_name_list
            else _generate_synthetic_name(sample, kind, value, extra_length)
        )
    match kind:
        case "email":
            address, tld = value.rsplit(".", 1)
            return (
                f"{_randomize_characters(sample, 'x' * extra_length + address)}.{tld}"
            )
        case "address":
            parts = enumerate(
                ADDRESS_WORDS.split(re.sub(r"\b(?=\d)", "1" * extra_length, value))
            )
            randomized = "".join(
                part if index % 2 else _randomize_characters(sample, part)
                for index, part in parts
            )
            return re.sub(r"\b0", sample("123456789"), randomized)
        case "ipv4":
            octet_ranges = (
                range(1, 255) if extra_length else _OCTETS_BY_LENGTH[len(octet)]
                for octet in value.split(".")
            )
            return ".".join(str(sample(octet_range)) for octet_range in octet_ranges)
        case "ipv6":
            return "".join(
                char if char == ":" else sample("123456789abcdef") for char in value
            )
        case "card":
            payload = value[0] + _randomize_characters(sample, value[1:-1])
            return f"{payload}{-luhn_remainder(payload + '0') % 10}"
        case "iban":
            account = _randomize_characters(sample, value[4:])
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02d}{account}"
        case "secret" if set(value) <= set(string.hexdigits):
            return apply_mention_format(
                "".join(
                    sample(string.digits if char.isdigit() else "abcdef")
                    for char in value
                ),
                value,
            )
    return _randomize_characters(sample, value + "0" * extra_length)


def apply_mention_format(surrogate: str, mention: str) -> str:
    """Format a surrogate with the separators and capitalization of the original mention."""
    alnum_chars = [char for char in surrogate if char.isalnum()]
    if len(alnum_chars) != sum(map(str.isalnum, mention)):
        return (
            surrogate.upper()
            if mention.isupper()
            else surrogate.capitalize() if mention[0].isupper() else surrogate
        )
    replacements = iter(alnum_chars)
    formatted_chars = (next(replacements) if old.isalnum() else old for old in mention)
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(mention, formatted_chars)
    )


def _create_keyed_sampler(secret: bytes, message: str) -> Sampler:
    """Create a deterministic sampler whose output is unpredictable without the secret."""
    seed = hmac.digest(secret, message.encode(), "sha256")
    blocks = (
        hashlib.sha256(seed + counter.to_bytes(8)).digest() for counter in count()
    )
    numbers = (number for block in blocks for number in struct.unpack(">8I", block))
    return lambda options: options[next(numbers) % len(options)]


def _randomize_characters(sample: Sampler, value: str) -> str:
    return "".join(sample(_replacement_alphabet(char)) for char in value)


@cache
def _replacement_alphabet(sign: str) -> str:
    """Return a character's possible replacements: digits for a digit, letters of the same script and case for a letter."""
    if not sign.isalnum():
        return sign
    if sign.isalpha() and (script := detect_script(sign)):
        letters = (
            script.vowels
            if unicodedata.normalize("NFD", sign.lower())[0] in script.vowels
            else script.consonants
        )
        return letters.upper() if sign.isupper() else letters
    nearby_chars = map(chr, range(ord(sign) // 128 * 128, ord(sign) // 128 * 128 + 128))
    return "".join(
        char
        for char in nearby_chars
        if unicodedata.category(char) == unicodedata.category(sign)
    )


def _permute_given_name(secret: bytes, gender: str, name: str) -> str:
    """Map a name through a keyed cyclic permutation of the listed names for its gender and script, so no two collide."""
    names = detect_script(name[0]).given_names[gender]
    cycle = sorted(
        names, key=lambda given_name: hmac.digest(secret, given_name.encode(), "sha256")
    )
    return cycle[cycle.index(name) - 1]


def _generate_synthetic_name(
    sample: Sampler, kind: str, name: str, extra_length: int
) -> str:
    script = detect_script(name[0])
    if script is None:
        return _randomize_characters(sample, name + name[-1] * extra_length)
    syllables = [
        sample(script.consonants) + sample(script.vowels)
        for _ in range(max(2, len(name) // 2) + extra_length)
    ]
    return "".join(syllables) + script.endings[kind]
