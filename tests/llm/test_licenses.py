import re
import string

import pytest

from lanebook.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from lanebook.llm.licenses import license_report, find_license_spans
from lanebook.llm.queries import document_licenses
from tests.llm.support import corpus, sort_rows, odd_rows, random_text
from tests.support import get_query_plan, read_rows, values

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
MIT = next(notice.text for notice in LICENSE_NOTICES if notice.label == "mit").split()


def expected_base_matches(doc_id, text) -> tuple:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, PHRASES[phrase])
        for start in range(len(words))
        for phrase in {" ".join(words[start : start + length]) for length in (2, 3)}
        & set(PHRASES)
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_counts_every_base_phrase_occurrence(spark):
    rows = [
        *odd_rows(),
        (100, "cc by CC-BY cc_by\nby cc"),
        (
            101,
            "All\trights,  RESERVED. all rights; all rights were reserved; general public licensed",
        ),
        (102, "cc by accby cc bý"),
        (103, "cc by " * 2000),
        (None, "GNU General Public License"),
        *[
            (200 + offset, f"{random_text(offset, 508 + offset)} all rights reserved")
            for offset in range(6)
        ],
    ]
    report = license_report(corpus(spark, rows, clashing=True))
    assert values(report, *BASE_COLUMNS) == sort_rows(
        expected_base_matches(*row) for row in set(rows)
    )


def test_fuzzy_matches_are_merged_across_diagonals_and_verified(spark):
    texts = [
        ["intro", *MIT],
        [*MIT[:10], "two", "more", *MIT[10:20], *MIT[21:]],
        [*MIT, *MIT],
        MIT[:12],
        [*MIT[20:], *MIT[10:20], *MIT[:10]],
    ]
    spans = find_license_spans(
        corpus(spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)])
    )
    word_count = len(MIT)
    assert values(
        spans, "doc_id", "label", "first_word", "last_word", "similarity"
    ) == [
        (0, "mit", 1, word_count, 1.0),
        (1, "mit", 0, word_count, pytest.approx(1 - 3 / word_count)),
        (2, "mit", 0, word_count - 1, 1.0),
        (2, "mit", word_count, 2 * word_count - 1, 1.0),
    ]


def test_reports_additional_labels_alongside_base_labels(spark):
    documents = corpus(
        spark,
        [
            (1, "Licensed under CC BY-NC 4.0 or the MIT License."),
            (2, "No licence here."),
        ],
    )
    assert values(
        license_report(documents), "doc_id", "base_labels", "labels", "score"
    ) == [
        (1, "cc-by", "cc-by,cc-by-nc,mit", 1.0),
        (2, "", "", 0.0),
    ]
    assert values(
        find_license_spans(documents, [LicenseTemplate("own", "licence")]),
        "doc_id",
        "first_word",
    ) == [(2, 1)]


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert license_report(corpus(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least one word"):
        license_report(corpus(spark, []), [LicenseTemplate("blank", "...")])


def test_query_matches_brute_force_in_single_scan_without_python_udfs(
    spark, small_corpus
):
    report = document_licenses(spark, small_corpus)
    assert not re.search("Python|Arrow|Pandas|RDD", get_query_plan(report))
    assert get_query_plan(report).count("documents.parquet") == 1
    expected = [
        expected_base_matches(row["doc_id"], row["text"])
        for row in read_rows(small_corpus, "documents")
    ]
    assert values(report, *BASE_COLUMNS) == sort_rows(expected)
