import zlib

import numpy as np
import pytest

from lanebook.llm.language import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)
from lanebook.llm.queries import document_languages
from tests.llm.support import corpus, odd_rows, random_text
from tests.support import read_rows, collect_records, values

# Synthetic languages, each with its own alphabet.
LETTERS = {"aa": "bdgklaei", "bb": "mnprsoui", "cc": "tvzhfaoy", "ru": "бвгдаеио"}
LABELLED_DOCS = [
    (n, random_text(n, 60, letters), lang)
    for n, (lang, letters) in enumerate([*LETTERS.items()] * 12)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [*odd_rows(), (90, None, "aa"), (91, "123", "zz")]
    return fit_language_model(
        corpus(spark, LABELLED_DOCS + invalid_rows, clashing=True)
    )


@pytest.mark.parametrize("count", [4, 6, 7, 40])
def test_decode_corrects_single_bit_errors(count):
    codes = codewords(count)
    model = LanguageModel(
        [], codes, np.full(codes.shape, 1 / codes.shape[1]), np.empty(0)
    )
    for language, code in enumerate(codes):
        for bit in range(len(code)):
            assert (
                model.decode(
                    np.where(np.arange(len(code)) == bit, -3 * code, 3 * code)
                ).argmax()
                == language
            )


def test_classifies_unseen_documents_using_full_text(spark, model):
    rows = [
        (n, random_text(900 + n, 12, letters), lang)
        for n, (lang, letters) in enumerate(LETTERS.items())
    ]
    rows.append(
        (
            9,
            f"{random_text(1, 3000, LETTERS['aa'])} {random_text(2, 30_000, LETTERS['bb'])}",
            "bb",
        )
    )
    for row in collect_records(
        identify_languages(corpus(spark, rows, clashing=True), model)
    ):
        assert (row["lang_pred"], row["ambiguous"], row["rank"]) == (
            row["lang"],
            False,
            "extra",
        )
        assert 0.9 < row["score"] <= 1


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    valid_text = random_text(7, 20, LETTERS["cc"])
    documents = corpus(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 ² !"),
            (4, "日本語のテキスト"),
            (None, valid_text),
            (None, valid_text),
        ],
    )
    predictions = identify_languages(documents, model)
    assert (
        values(predictions.filter("doc_id < 4"), "lang_pred", "score")
        == [("und", 0.0)] * 3
    )
    assert values(predictions.filter("ambiguous"), "doc_id") == [4]
    assert (
        values(filter_identified_languages(documents, model))
        == [(None, valid_text, None)] * 2
    )


def test_training_is_independent_of_partitioning_and_ignores_invalid_rows(spark, model):
    retrained_model = fit_language_model(
        corpus(spark, LABELLED_DOCS[::-1] * 2).repartition(7)
    )
    assert retrained_model.languages == model.languages == sorted(LETTERS)
    assert np.array_equal(retrained_model.weights, model.weights)


def test_handles_empty_and_single_language_models(spark):
    documents = corpus(spark, [(1, "some words"), (2, "42")])
    empty_model = fit_language_model(corpus(spark, []))
    assert values(identify_languages(documents, empty_model), "lang_pred") == [
        "und",
        "und",
    ]
    assert values(filter_identified_languages(documents, empty_model), "doc_id") == [1]
    english_model = fit_language_model(corpus(spark, [(1, "words", "en")]))
    assert values(
        identify_languages(documents, english_model), "lang_pred", "score"
    ) == [("en", 1.0), ("und", 0.0)]
    assert values(identify_languages(corpus(spark, []), english_model)) == []


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    held_out = [
        row
        for row in collect_records(document_languages(spark, data_dir))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in held_out} == {
        n for n in labels if zlib.crc32(str(n).encode()) % 3 == 1
    }
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) > 0.99
    )
    assert np.mean([row["ambiguous"] for row in held_out]) < 0.01
