"""Tests that each pipeline stage removes exactly the rows or passages it targets."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from paysieve.llm.frames import stored
from paysieve.llm.queries import PIECE_MODEL, get_tokenizer_path
from tests.helpers import collect_records, table, values, write_table
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    prose,
    with_colliding_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE, LEAK = prose(100, 60), prose(101, 12)
LONG_TEXT = " ".join(f"no{i}" for i in range(30_000))


@pytest.fixture
def data_dir(tmp_path):
    write_table(
        tmp_path, "benchmark", [(1, LEAK), (2, None)], "item_id bigint, text string"
    )
    write_table(tmp_path, "documents", [], SCHEMA)
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    texts = {
        1: prose(1, 100),
        2: None,
        3: "",
        4: "12 34",
        5: prose(1, 100) + " more",
        6: f"{prose(6, 50)}({PASSAGE})",
        7: f"{prose(7, 50)}[{PASSAGE}]",
        8: f"{prose(8, 50)} {LEAK}",
        9: LONG_TEXT,
        None: prose(10, 30),
    }
    rows = [
        (doc_id, text, None if doc_id == 6 else "xx", None, -1)
        for doc_id, text in texts.items()
    ]
    docs = with_colliding_columns(table(spark, [*rows, rows[0]], SCHEMA))
    columns, doc_ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, data_dir), name)
        doc_ids_by_stage[name] = values(docs, "doc_id", "doc_id")
    assert doc_ids_by_stage == {
        "language_id": [None, 1, 1, 5, 6, 7, 8, 9],
        "near_duplicates": [None, 1, 6, 7, 8, 9],
        "repeated_passages": [None, 1, 6, 7, 8, 9],
        "decontamination": [None, 1, 6, 7, 9],
        "sentencepiece": [None, 1, 6, 7, 9],
    }

    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    result = collect_records(docs)
    texts |= {6: f"{prose(6, 50)}()", 7: f"{prose(7, 50)}[]"}
    assert_colliding_columns_preserved(result)
    for row in result:
        text = texts[row["doc_id"]]
        assert (
            tokenizer.decode(row["token_ids"]),
            row["n_chars"],
            row["round_trip"],
        ) == (text, len(text), True)


def test_pipeline_handles_empty_corpus(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    assert result.count() == 0 and "token_ids" in result.columns
