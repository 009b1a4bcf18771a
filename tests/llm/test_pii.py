"""All names, addresses, numbers and keys in this file are synthetic test data."""

import re
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from lanebook.llm.entities import (
    MENTION_PREFILTER_PATTERN,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from lanebook.llm.person_names import FEMALE, GENDER_BY_NAME, MALE
from lanebook.llm.pii import assign_surrogates, replace_personal_data
from lanebook.llm.queries import texts_with_surrogates
from lanebook.llm.surrogates import generate_surrogate, apply_mention_format
from tests.llm.support import corpus, sort_rows, odd_rows, random_text
from tests.support import read_rows, values

SECRET = b"made-up test key"

EXAMPLES = [
    ("Write to {}.", "Ann.Lee+news@mail3.example.com", "email"),
    ("({})", "иван@пример.рф", "email"),
    ("Call +1 {}!", "(051) 555-0588", "phone"),
    ("Call {}.", "202-555-0143", "phone"),
    ("Tel. +44 {} now", "20 7946 0958", "phone"),
    ("from {}.", "196.3.67.149", "ipv4"),
    ("[{}]", "2001:db8::8a2e:370", "ipv6"),
    ("card {}$$$", "1694893019727317", "card"),
    ("card {}", "4111 1111 1111 1111", "card"),
    ("ssn {}", "078-05-1120", "ssn"),
    ("IBAN {}.", "DE89 3704 0044 0532 0130 00", "iban"),
    ('TOKEN = "{}"!!', "9233A8ECF7C5B09FE5949719B6B82BC439E9329B", "secret"),
    ("id AKIA{}", "EXAMPLEEXAMPLE00", "secret"),
    ("at {}, Dovem", "418B Old Quarry Road", "address"),
    ("au {} à Lunel", "12, rue de la Brume", "address"),
    ("in der {} und", "Nebelstraße 5a", "address"),
    ("en {}.", "Calle del Cierzo, 45", "address"),
    ("адрес: {}", "ул. Туманная, д. 7", "address"),
]


def replaced(spark, texts: list[str], secret: bytes = SECRET) -> list[str]:
    result = replace_personal_data(corpus(spark, list(enumerate(texts))), secret)
    return [text for _, text in values(result, "doc_id", "text")]


def mask_word_chars(text: str) -> str:
    return re.sub(r"\w", "x", text)


@pytest.mark.parametrize(("context", "written", "kind"), EXAMPLES)
def test_surrogate_changes_value_and_preserves_kind_and_format(context, written, kind):
    text = context.format(written)
    assert pc.match_substring_regex(text, MENTION_PREFILTER_PATTERN).as_py()
    (mention,) = find_mentions(text)
    assert (text[mention.start : mention.end], mention.kind) == (written, kind)
    surrogate = apply_mention_format(
        generate_surrogate(SECRET, kind, mention.value), written
    )
    assert (
        surrogate != written
        and mask_word_chars(surrogate) == mask_word_chars(written)
        and surrogate.isascii() == written.isascii()
    )
    assert [detected[:3] for detected in find_mentions(context.format(surrogate))] == [
        mention[:3]
    ]


def test_check_digits_are_valid():
    assert luhn_remainder(generate_surrogate(SECRET, "card", "1694893019727317")) == 0
    assert (
        iban_remainder(generate_surrogate(SECRET, "iban", "de89370400440532013000"))
        == 1
    )


def test_address_variants_share_a_surrogate(spark):
    surrogate, variant_surrogate, other_surrogate = replaced(
        spark, ["12, rue de la Brume", "12 Rue de la Brume", "14, rue de la Brume"]
    )
    assert (
        re.fullmatch(r"[1-9]\d, rue de la [A-Z][a-z]{4}", surrogate)
        and "Brume" not in surrogate
    )
    assert (
        variant_surrogate == surrogate.replace(", rue", " Rue")
        and other_surrogate != surrogate
    )


def test_ignores_non_pii_numbers_and_capitalized_words():
    text = """Version 2.0.1 of 2026-05-04 at 12:30:45, 1.2.3.4.5, 300.1.1.1, pi 3.1415926535897932, 1700000000000 ms.
        The Apache License. We saw Mary. Then a token = something. The secret: patience.
        In 1929 Wall Street fell, 3 roads closed and Arbeitsplatz 4 stayed empty."""
    assert find_mentions(text) == []


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Quill met John Quill . Ms. Quill said Mary",
        "Mary Quill",
        "Иван Петров и Анна Петрова",
    ]
    english, repeated_name, russian = (text.split() for text in replaced(spark, texts))
    female_name, surname, _, male_name = english[:4]
    assert english == [
        female_name,
        surname,
        "met",
        male_name,
        surname,
        ".",
        "Ms.",
        surname,
        "said",
        female_name,
    ] and repeated_name == [female_name, surname]
    assert not {"Mary", "John", "Quill", "Иван", "Анна", "Петров"} & {
        *english,
        *russian,
    }
    assert [
        GENDER_BY_NAME[name.lower()]
        for name in (female_name, male_name, russian[0], russian[3])
    ] == [FEMALE, MALE, MALE, FEMALE]
    assert re.fullmatch("[А-Я][а-я]+ов", russian[1]) and russian[4] == russian[1] + "а"


def test_entity_variants_share_a_key_dependent_surrogate(spark):
    texts = [
        "+1 (202) 555-0143",
        "1-202-555-0143",
        "ann@example.org",
        "ANN@EXAMPLE.ORG",
    ]
    phone, phone_variant, lower_email, upper_email = replaced(spark, texts)
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", phone_variant) != "12025550143"
    assert lower_email.upper() == upper_email != texts[3]
    assert not {phone, lower_email} & set(
        replaced(spark, texts, b"another made-up key")
    )


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_value_space(spark):
    addresses = [".".join(octets) for octets in product("123456", *["123456789"] * 3)]
    mentions = spark.createDataFrame(
        pa.table({"kind": ["ipv4"] * len(addresses), "value": addresses})
    )
    surrogates = dict(values(assign_surrogates(mentions, SECRET), "value", "surrogate"))
    assert sorted(surrogates) == addresses
    assert len(set(surrogates.values()) - set(addresses)) == len(addresses)


def test_preserves_text_and_columns_of_edge_case_rows(spark):
    long_text = f"{random_text(1, 70_000)} 10.0.0.1"
    documents = corpus(
        spark,
        [*odd_rows(), (60, long_text), (None, "10.0.0.1"), (None, "10.0.0.1")],
        clashing=True,
    )
    result = replace_personal_data(documents, SECRET, count_column="count")
    assert result.columns == documents.columns
    rows = values(result, "doc_id", "text", "count")
    assert [row[:2] for row in rows if not row[2]] == sort_rows(odd_rows())
    surrogate_ips = [text.split()[-1] for _, text, count in rows if count == 1]
    assert surrogate_ips == [surrogate_ips[0]] * 3 and surrogate_ips[0] != "10.0.0.1"


def test_handles_empty_input_and_rejects_empty_secret(spark):
    assert replaced(spark, []) == []
    with pytest.raises(ValueError, match="secret"):
        replaced(spark, [], b"")


def test_query_replaces_all_pii_and_preserves_other_text(spark, small_corpus):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b\d{16}\b|\b[0-9a-fA-F]{40}\b"
    )
    after = dict(values(texts_with_surrogates(spark, small_corpus), "doc_id", "text"))
    before = {
        row["doc_id"]: row["text"] for row in read_rows(small_corpus, "documents")
    }
    assert after != before
    for doc_id, text in before.items():
        assert not any(value in after[doc_id] for value in pii_pattern.findall(text))
        assert pii_pattern.sub("", after[doc_id]) == pii_pattern.sub("", text)
