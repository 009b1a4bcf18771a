import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import corpus, odd_rows, random_text, tokenizer_path
from tests.support import collect_records

LEAKED_TEXT = random_text(99, 30)
TOKEN_COLUMNS = ["doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"]


@pytest.fixture
def folder(spark, tmp_path):
    corpus(spark, [(1, LEAKED_TEXT)], id_column="item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return tmp_path


def test_pipeline_applies_all_stages(spark, folder):
    # The email address is synthetic.
    text_with_email = f"{random_text(5, 100)} ann@example.org"
    rows = [
        (1, random_text(1, 4000), "aa"),
        (2, random_text(1, 4000) + " tail", "aa"),
        (3, "12345 !!!", "aa"),
        (4, f"{random_text(4, 100)} {LEAKED_TEXT}", "aa"),
        (5, text_with_email, "aa"),
        (6, random_text(6, 100, "бвгдаеио"), "ru"),
        (7, random_text(7, 100), None),
        (8, None, None),
    ]
    corpus(spark, rows).write.parquet(str(folder / "documents.parquet"))
    corpus_pipeline.main([str(folder), str(folder / "tokens")])
    result = {
        row["doc_id"]: row["ids"]
        for row in collect_records(spark.read.parquet(str(folder / "tokens")))
    }
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    original_token_ids = {
        doc_id: tokenizer.encode(text).ids for doc_id, text, _ in rows if text
    }
    assert sorted(result) == [1, 5, 6, 7]
    assert [
        doc_id for doc_id, ids in result.items() if ids != original_token_ids[doc_id]
    ] == [5]


@pytest.mark.parametrize("rows", [[], odd_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_empty_input_and_edge_case_rows(
    spark, folder, rows, name, stage
):
    documents = corpus(spark, rows, clashing=True)
    result = stage(spark, documents, str(folder))
    dropped_count = (
        {"language_id": 5, "simhash_near_dedup": 4}.get(name, 0) if rows else 0
    )
    assert len(collect_records(result)) == len(rows) - dropped_count
    assert result.columns == (
        TOKEN_COLUMNS if name == "bpe_encoding" else documents.columns
    )
