"""Per-row results are independent of how texts are batched into blocks."""

import pytest

from loadbay.llm import documents as blocks
from loadbay.llm.personal_data import fit_span_model, redact_personal_data
from loadbay.llm.quality_rules import apply_quality_rules, fit_line_model
from loadbay.llm.sentence_pieces import Vocabulary, decode_pieces, encode_pieces
from tests.llm.corpus import make_document_rows, documents, random_prose
from tests.support import rows

# The email addresses are synthetic test data.
TEXTS = [
    text
    for n in range(12)
    for text in (
        "",
        f"\xe9 {random_prose(n, 3 * n)}\nkim{n}@example.org",
        random_prose(n, 70),
        None,
    )
]


@pytest.fixture(scope="module")
def all_results(spark):
    span_model = fit_span_model(
        spark.createDataFrame(
            [], "text string, spans array<struct<start: int, end: int>>"
        )
    )
    line_model = fit_line_model(
        spark.createDataFrame([], "text string, boilerplate array<boolean>")
    )
    vocabulary = Vocabulary.load()

    def process_texts(texts):
        docs = documents(spark, make_document_rows(texts)).coalesce(1)
        encoded = encode_pieces(
            apply_quality_rules(redact_personal_data(docs, span_model), line_model),
            vocabulary,
        )
        return rows(decode_pieces(encoded, vocabulary))

    return process_texts


def test_small_and_empty_text_blocks_do_not_change_results(all_results, monkeypatch):
    single_block_rows = all_results(TEXTS)
    assert all_results(TEXTS[:1]) == single_block_rows[:1]
    monkeypatch.setattr(blocks, "_BLOCK_BYTES", 300)
    assert sorted(all_results(TEXTS)) == sorted(single_block_rows)
