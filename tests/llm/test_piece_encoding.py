"""Tests that lattice encoding matches SentencePiece token IDs and that decoding restores the original text."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from paysieve.llm.piece_encoding import decode_pieces, encode_pieces
from paysieve.llm.piece_lattice import segment_words
from paysieve.llm.piece_vocabulary import Piece, PieceVocabulary
from paysieve.llm.queries import PIECE_MODEL, piece_encodings, get_tokenizer_path
from paysieve.sources.tables import read_table
from tests.helpers import collect_records, table, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    prose,
)


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


def test_token_ids_match_sentencepiece_and_round_trip(spark, vocabulary, library):
    rng = random.Random(4)
    alphabets = ["ab", "ethinor ", "-=*/ ", " \n\t", "梦の😀é\x00 1", "<s>/0x4"]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 400)))
        for _ in range(200)
    ]
    texts += [
        char * size + "x"
        for char in " a="
        for size in (1, 2, 3, 14, 15, 16, 17, 33, 127, 128, 5_000)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0], prose(1, 500) * 100]
    docs = documents(spark, texts, ids=[None] * len(texts))
    rows = collect_records(
        decode_pieces(
            encode_pieces(docs, vocabulary, verify=True, common_words=100), vocabulary
        )
    )
    assert sorted(row["text"] or "" for row in rows) == sorted(
        text or "" for text in texts
    )
    assert_colliding_columns_preserved(rows)
    for row in rows:
        assert (
            row["decoded"] == row["text"]
            and row["round_trip"]
            and row["n_tokens"] == len(row["token_ids"] or [])
        )
        if row["text"] is None:
            assert row["token_ids"] is None
        elif "▁" not in row["text"]:
            assert row["token_ids"] == library.encode(row["text"])


def test_segmentation_without_merges_finds_highest_scoring_path(spark):
    rng = random.Random(2)
    subwords = sorted(
        {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(40)}
        | set("abc")
    )
    pieces = [
        Piece(subword, 256 + i, -rng.randint(1, 9) / 2)
        for i, subword in enumerate(subwords)
    ]
    texts = {
        "".join(rng.choices("abc", k=size)) for size in [*range(1, 40), 128, 129, 700]
    }
    segmented_df = segment_words(
        table(spark, [(text,) for text in texts], "word string"),
        PieceVocabulary.of(pieces, 0),
    )
    for word, ids in segmented_df.collect():
        best_scores = [0.0]
        for end in range(1, len(word) + 1):
            candidates = (
                piece for piece in pieces if word.endswith(piece.piece, 0, end)
            )
            best_scores.append(
                max(
                    best_scores[end - len(piece.piece)] + piece.score
                    for piece in candidates
                )
            )
        path = [pieces[token_id - 256] for token_id in ids]
        assert (
            "".join(piece.piece for piece in path),
            sum(piece.score for piece in path),
        ) == (word, best_scores[-1])


def test_decoding_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("a b"), None, -5, 10**9, 2],
        [vocabulary.first_byte_id + 0xFF],
    ]
    decoded_df = decode_pieces(
        table(spark, [(ids,) for ids in id_lists], "token_ids array<int>"), vocabulary
    )
    assert values(decoded_df, "decoded") == [None, "", "a b", "�"]


def test_handles_empty_input(spark, vocabulary):
    assert encode_pieces(documents(spark, []), vocabulary).count() == 0


def test_query_encodes_sample_documents(spark, small_data, library):
    rows = collect_records(
        piece_encodings(spark, small_data).join(
            read_table(spark, small_data, "documents"), "doc_id"
        )
    )
    assert rows and all(
        row["round_trip"] and row["token_ids"] == library.encode(row["text"])
        for row in rows
    )
