import random

import pytest

from lanebook.llm.queries import texts_without_repeats
from lanebook.llm.repeated_spans import SpanRule, remove_repeated_spans, split_sentences
from tests.llm.support import corpus, sort_rows, odd_rows, random_text
from tests.support import read_rows, values


def remove_spans_brute_force(
    texts: dict[int, str], rule: SpanRule, longest: int
) -> list[tuple]:
    """Deduplicate spans of up to ``longest`` sentences by matching normalized text against all earlier spans."""
    seen, result = set(), []
    for doc_id, text in sorted(texts.items()):
        sentences = split_sentences(text)
        normalized, duplicate_indices = [
            " ".join(sentence.lower().split()) + "\n" for sentence in sentences
        ], set()
        for start in range(len(normalized)):
            for end in range(start + 1, min(start + longest, len(normalized)) + 1):
                span = "".join(normalized[start:end])
                if len(span) >= rule.long_chars or (
                    end - start >= rule.sentences and len(span) >= rule.min_chars
                ):
                    duplicate_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
        remaining_text = "".join(
            sentence
            for index, sentence in enumerate(sentences)
            if index not in duplicate_indices
        )
        result.append((doc_id, remaining_text.split(), len(duplicate_indices)))
    return result


def collect_remaining_words(result) -> list[tuple]:
    rows = values(result, "doc_id", "text", "removed_sentences")
    return [(doc_id, text.split(), count) for doc_id, text, count in rows]


def test_splits_sentences_on_punctuation_and_line_breaks():
    text = 'Pi is 3.14. "Really?" Yes...\n\n A line\n好。好'
    assert split_sentences(text) == [
        "Pi is 3.14. ",
        '"Really?" ',
        "Yes...\n\n ",
        "A line\n",
        "好。",
        "好",
    ]


def test_preserves_first_occurrence_and_short_phrases(spark):
    passage = " ".join(f"{random_text(seed, 9)}." for seed in range(4))
    long_sentence = random_text(9, 55) + "."
    rows = [
        (5, f"Start. {passage.upper()}\nNext line. Yes. Thanks. Bye."),
        (2, f"{passage} Own end. Yes. Thanks. Bye."),
        (7, f"{long_sentence} Between. {long_sentence} After."),
        (None, passage),
    ]
    assert values(remove_repeated_spans(corpus(spark, rows)).drop("lang")) == [
        (2, rows[1][1], 0, 0),
        (5, "Start.\nNext line. Yes. Thanks. Bye.", 4, len(passage) + 1),
        (7, f"{long_sentence} Between. After.", 1, len(long_sentence) + 1),
        (None, "", 4, len(passage)),
    ]


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(2, 1, 10**6)])
def test_matches_brute_force_on_randomly_sampled_sentences(spark, rule):
    rng = random.Random(3)
    sentence_pool = [
        random_text(seed, word_count) + "."
        for seed, word_count in enumerate([1, 1, 2, 4, 7, 11, 18])
    ]
    texts = {
        doc_id: " ".join(rng.choices(sentence_pool, k=rng.randint(1, 14)))
        for doc_id in range(60)
    }
    result = remove_repeated_spans(corpus(spark, list(texts.items())), rule)
    assert collect_remaining_words(result) == remove_spans_brute_force(
        texts, rule, longest=14
    )


def test_preserves_edge_case_rows_and_ties(spark):
    documents = corpus(spark, odd_rows(), clashing=True)
    result = remove_repeated_spans(documents)
    assert result.columns == [*documents.columns, "removed_sentences", "removed_chars"]
    assert values(result, "doc_id", "text", "removed_chars") == sort_rows(
        (*row, 0) for row in odd_rows()
    )


def test_handles_empty_input(spark):
    assert values(remove_repeated_spans(corpus(spark, []))) == []


def test_query_matches_brute_force(spark, small_corpus):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_corpus, "documents")}
    expected = remove_spans_brute_force(texts, SpanRule(), longest=50)
    assert (
        collect_remaining_words(texts_without_repeats(spark, small_corpus)) == expected
    )
