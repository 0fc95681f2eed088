import os
from itertools import cycle, islice, repeat
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from loadbay.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    Vocabulary,
    decode_pieces,
    encode_pieces,
    encoded_documents,
)
from loadbay.llm.streaming_viterbi import viterbi_segment, build_piece_trie
from tests.llm.corpus import EDGE_CASE_ROWS, read_stored_texts
from tests.support import assert_rows, data_folder, rows

SCORES = {
    "a": -2.1,
    "b": -2.3,
    " ": -1.7,
    "aa": -3.9,
    "ab": -3.1,
    "ba": -4.7,
    "aba": -5.3,
    " ab": -4.4,
    "bbab": -6.2,
}
UNIGRAM = Vocabulary(
    {piece: 256 + index for index, piece in enumerate(SCORES)},
    SCORES,
    list(range(256)),
    False,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def tokenizer():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def best_score(text):
    prefixes = [
        (len(piece), score) for piece, score in SCORES.items() if text.startswith(piece)
    ]
    return max(
        (score + best_score(text[length:]) for length, score in prefixes), default=0.0
    )


def search(characters):
    return viterbi_segment(characters, build_piece_trie(SCORES), UNIGRAM.step_score())


def test_viterbi_finds_highest_scoring_segmentation():
    rng = Random(0)
    texts = ["".join(rng.choices("aab ", k=rng.randint(1, 13))) for _ in range(400)]
    for text, ids in zip(
        texts, PieceCodec(UNIGRAM).encode(pa.array(texts)).to_pylist()
    ):
        for pieces in list(search(f" {text}")), [
            list(SCORES)[token_id - 256] for token_id in ids
        ]:
            assert "".join(pieces) == f" {text}"
            assert sum(map(SCORES.get, pieces)) == pytest.approx(best_score(f" {text}"))


def test_emits_pieces_incrementally_from_unbounded_stream():
    consumed = []
    pieces = list(
        islice(
            search(
                consumed.append(character) or character
                for character in cycle("abab ba?")
            ),
            1000,
        )
    )
    assert len(consumed) - len("".join(pieces)) <= 2 * max(map(len, SCORES))


def test_non_converging_paths_are_resolved_at_end_of_input():
    assert list(search(repeat("a", 100_000))) == ["aa"] * 50_000


def test_token_ids_match_sentencepiece(vocabulary, tokenizer):
    rng = Random(1)
    edge_cases = [
        " ",
        "  ",
        " " * 19,
        "\n",
        "\t",
        "\x00",
        "\U0001f9ff",
        "=" * 9,
        "a" * 7,
        "中",
        "ﬁ",
    ]
    parts = list(vocabulary.ids) + edge_cases * 1000
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(2000)]
    assert PieceCodec(vocabulary).encode(
        pa.array(texts)
    ).to_pylist() == tokenizer.encode(texts)


def test_corpus_encoding_matches_sentencepiece(spark, tokenizer):
    expected = [
        (key, ids, len(ids), True)
        for key, text in read_stored_texts().items()
        for ids in [tokenizer.encode(text)]
    ]
    assert_rows(encoded_documents(spark, data_folder("sf0.01")), expected)


def test_edge_case_rows_and_empty_input_round_trip(odd_docs, no_docs, vocabulary):
    decoded = decode_pieces(
        encode_pieces(odd_docs, vocabulary).drop("text"), vocabulary
    )
    assert_rows(
        decoded.select("doc_id", "text", "round_trips"),
        [(row[0], row[1] or "", True) for row in EDGE_CASE_ROWS],
    )
    assert rows(decode_pieces(encode_pieces(no_docs, vocabulary), vocabulary)) == []


def test_decode_skips_control_and_invalid_token_ids(frame, vocabulary):
    word_id = vocabulary.ids[" word"]
    lead_byte_id = vocabulary.byte_ids[0xC3]
    encoded = frame(
        [(None,), ([],), ([1, word_id, None, -5, 10**9, 2],), ([lead_byte_id],)],
        "token_ids array<int>",
    )
    assert_rows(
        decode_pieces(encoded, vocabulary).select("text"),
        [("",), ("",), ("word",), ("�",)],
    )
