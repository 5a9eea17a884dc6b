"""Test encoding against the SentencePiece library, decoding by round trip, and Viterbi search against brute force."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_fixture_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_folder, table
from tickerchorus.llm import queries, tokenization
from tickerchorus.llm.viterbi import Segmenter


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], tokenization.DEFAULT_MODEL))
    )


def test_corpus_token_ids_match_sentencepiece(spark, library):
    encoded = [
        (doc_id, library.encode(text))
        for doc_id, text in load_fixture_rows(
            "documents", "doc_id", "text", scale="sf0.01"
        )
    ]
    assert_same_rows(
        queries.token_ids(spark, get_data_folder("sf0.01")),
        [(doc_id, len(ids), ids, True) for doc_id, ids in encoded],
    )


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, library):
    rng = random.Random(1)
    fragments = [
        library.id_to_piece(rng.randrange(259, len(library))).replace("▁", " ")
        for _ in range(3000)
    ]
    fragments += [
        " ",
        "  ",
        "\n",
        "\r",
        "\t",
        "\x00",
        "🦩",
        "<s>",
        "<0x41>",
        "=",
        "-",
    ] * 150
    texts = [
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
        *(" " * n + "a" + " " * n for n in range(40)),
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, "twice"), (None, "twice")]
    encoded_df = tokenization.encode(
        with_conflicting_columns(
            create_documents_df(spark, rows), "token_ids", "round_trip"
        )
    )
    expected = [(doc_id, library.encode(text or ""), True) for doc_id, text in rows]
    assert_same_rows(encoded_df.select("doc_id", "token_ids", "round_trip"), expected)
    decoded_df = tokenization.decode(encoded_df.select("doc_id", "token_ids")).drop(
        "token_ids"
    )
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])


def test_literal_word_boundary_marker_fails_round_trip(spark, library):
    assert_same_rows(
        tokenization.encode(create_documents_df(spark, [(1, "a▁b")])),
        [(1, "a▁b", library.encode("a b"), False)],
    )


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    cases = [
        (None, ""),
        ([1, *library.encode("hi"), 2], "hi"),
        ([0, None, -1, 10**6, 258], "�" * 5),
    ]
    assert_same_rows(
        tokenization.decode(
            table(spark, "token_ids array<int>", [case[:1] for case in cases])
        ),
        cases,
    )


def test_unigram_segmentation_maximizes_likelihood():
    rng = random.Random(2)
    pieces = {
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(15)),
    }
    scores = {piece: -rng.uniform(1, 6) for piece in sorted(pieces)}

    def compute_best_score(word):
        return max(
            (
                scores[piece] + compute_best_score(word[len(piece) :])
                for piece in scores
                if word.startswith(piece)
            ),
            default=0,
        )

    words = {"".join(rng.choices("ab", k=rng.randint(1, 10))) for _ in range(300)}
    segmentations = dict(Segmenter(scores, merges=False).segment(words))
    assert all("".join(segmentations[word]) == word for word in words)
    assert [
        sum(map(scores.get, segmentations[word])) for word in words
    ] == pytest.approx(list(map(compute_best_score, words)))


def test_encode_and_decode_handle_empty_input(spark):
    assert (
        tokenization.decode(
            tokenization.encode(create_documents_df(spark, []))
        ).collect()
        == []
    )
