"""Test PII detection and redaction. All addresses and numbers in this file are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pytest

from loadbay.llm.documents import read_documents
from loadbay.llm.personal_data import (
    fit_span_model,
    personal_data_findings,
    redact_personal_data,
)
from loadbay.llm.personal_data_patterns import (
    iter_candidate_spans,
    find_rule_spans,
    extract_span_features,
)
from loadbay.llm.personal_data_surrogates import generate_surrogate_examples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    documents,
    read_stored_texts,
)
from tests.support import assert_rows, data_folder, rows


def is_card(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 14 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def random_texts(count):
    rng = Random(0)
    fragments = [
        *"@.-+_( \n\U0001f600",
        "a",
        "a@b.c",
        "1.",
        "255.",
        "256",
        "0004",
        "4111",
        "+1",
        "1111 ",
    ]
    return ["".join(rng.choices(fragments, k=50)) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        generate_surrogate_examples(read_documents(spark, data_folder("sf0.01")))
    )


def redact_texts(spark, model, texts):
    redacted = redact_personal_data(documents(spark, make_document_rows(texts)), model)
    return [
        text for _, text in sorted(rows(redacted.select("doc_id", "redacted_text")))
    ]


def test_linear_time_rules_match_reference_regexes():
    texts = random_texts(5000)
    assert {span[0] for text in texts for span in reference_spans(text)} == set(RULES)
    for text in texts:
        assert [
            span[:3]
            for span in sorted(find_rule_spans(text), key=lambda span: span.start)
        ] == reference_spans(text)


def test_rule_spans_are_preserved_regardless_of_model_predictions(spark, model):
    redacted = redact_personal_data(
        documents(spark, make_document_rows(random_texts(400))), model
    )
    for text, spans in rows(redacted.select("text", "personal_data")):
        assert [span[:3] for span in spans if span[3] is None] == reference_spans(text)


def test_model_redacts_pii_missed_by_rules_without_false_positives(spark, model):
    expected_redactions = {
        "\U0001f600\nPlease call (415) 555-0134 today": "\U0001f600\nPlease call [NUMBER] today",
        "write to robin [at] example [dot] com soon": "write to [MAILBOX] soon",
        "pay into DE89 3704 0044 0532 0130 00 or ask kim@example.org": "pay into [ACCOUNT] or ask [EMAIL]",
        "the client 2001:db8:85a3:8d3:1319:8a2e:37:7348 left": "the client [HOST] left",
    }
    non_pii_texts = [
        "sold 1,250,000 units on 2024-03-15 and",
        "the years 1998-2004 were",
        "see order 482910573628 for",
    ]
    assert redact_texts(spark, model, [*expected_redactions, *non_pii_texts]) == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_precision_and_recall_on_surrogates_in_held_out_documents(spark, model):
    examples = generate_surrogate_examples(
        read_documents(spark, data_folder("sf0.001")), examples=1500
    )
    true_positives = num_labeled = num_predicted = 0
    for labeled_spans, predicted_spans in rows(
        redact_personal_data(examples, model).select("spans", "personal_data")
    ):
        labeled = {
            offset for start, end in labeled_spans for offset in range(start, end)
        }
        predicted = {
            offset
            for _, start, end, _ in predicted_spans
            for offset in range(start, end)
        }
        true_positives = true_positives + len(labeled & predicted)
        num_labeled = num_labeled + len(labeled)
        num_predicted = num_predicted + len(predicted)
    assert true_positives > 0.97 * num_predicted and true_positives > 0.95 * num_labeled


def test_candidate_span_covers_full_number_for_any_digit_grouping():
    for number in ("00 33 1 23 45 67 89", "4 1 5 5 5 5 0 1 3 4", "-".join("7" * 19)):
        assert ("number", 0, len(number), None) in iter_candidate_spans(number)


def test_unseen_number_formats_are_classified_by_context(spark, model):
    rng = Random(3)
    formats = [
        "##########",
        "#########",
        "0### ### ###",
        "00 ## # ## ## ## ##",
        "# # # # # # # # # #",
        "######-####",
    ]
    formats += [
        "###.###.###-##",
        "(0#) #### ####",
        "0##/### ## ##",
        "## ### ### ###",
        "#-####-#####-##-#",
    ]
    numbers = [
        re.sub("#", lambda _: str(rng.randrange(10)), template)
        for template in formats * 20
    ]
    pii_texts = [
        f"{rng.choice(['call', 'my ssn is', 'Phone:', 'passport no.'])} {number} now"
        for number in numbers
    ]
    non_pii_texts = [
        f"{rng.choice(['the order', 'Invoice no.', 'its serial is'])} {number} now"
        for number in numbers
    ]
    is_redacted = [
        not re.search("[0-9]", text)
        for text in redact_texts(spark, model, pii_texts + non_pii_texts)
    ]
    true_positives = sum(is_redacted[: len(numbers)])
    false_positives = sum(is_redacted[len(numbers) :])
    assert (
        true_positives >= 0.9 * len(numbers)
        and false_positives <= 0.05 * true_positives
    )


def test_model_spans_match_greedy_reference_over_all_candidates(spark, model):
    def select_spans_greedily(text):
        rule_offsets = {
            offset
            for _, start, end in reference_spans(text)
            for offset in range(start, end)
        }
        selected_offsets = set()
        features = {
            span: np.array([extract_span_features(text, span)], np.float32)
            for span in iter_candidate_spans(text)
        }
        probabilities = {
            span: model.chances(span_features)[0]
            for span, span_features in features.items()
        }
        for span in sorted(
            probabilities,
            key=lambda span: (-probabilities[span], span.start - span.end, span.start),
        ):
            offsets = set(range(span.start, span.end))
            if (
                probabilities[span] >= model.thresholds[span.kind]
                and not offsets & selected_offsets
                and not offsets <= rule_offsets
            ):
                selected_offsets |= offsets
                yield span[:3]

    examples = generate_surrogate_examples(
        read_documents(spark, data_folder("sf0.001")), examples=400
    )
    for text, spans in rows(
        redact_personal_data(examples, model).select("text", "personal_data")
    ):
        assert {span[:3] for span in spans if span[3] is not None} == set(
            select_spans_greedily(text)
        )


def test_long_repetitive_inputs_are_processed_in_linear_time(spark, model):
    non_pii_texts = ["a" * 300_000 + "@", "7" * 300_000, "+1" + " " * 300_000]
    texts = [*non_pii_texts, "0" * 9000 + "1.2.3.4", "kim@example.org, " * 5000]
    assert redact_texts(spark, model, texts) == [
        *non_pii_texts,
        "[IP]",
        "[EMAIL], " * 5000,
    ]


def test_edge_case_rows_support_training_and_are_not_redacted(odd_docs):
    redacted = redact_personal_data(
        odd_docs, fit_span_model(generate_surrogate_examples(odd_docs, examples=300))
    )
    expected = [(row[0], row[1] or "", []) for row in EDGE_CASE_ROWS]
    assert_rows(redacted.select("doc_id", "redacted_text", "personal_data"), expected)


def test_empty_training_set_falls_back_to_rules_only(spark, no_docs):
    model = fit_span_model(generate_surrogate_examples(no_docs))
    assert redact_texts(spark, model, ["call 415-555-0134 or 10.0.0.1"]) == [
        "call 415-555-0134 or [IP]"
    ]
    assert rows(redact_personal_data(no_docs, model)) == []


def test_corpus_findings_match_reference_and_do_not_flag_clean_documents(spark):
    findings = personal_data_findings(spark, data_folder("sf0.01")).toArrow()
    expected = []
    for doc_id, text in read_stored_texts().items():
        spans = reference_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *[sum(span[0] == kind for span in spans) for kind in RULES],
                digest,
            )
        )
    assert_rows(findings.drop_columns("spans"), expected)
    assert all(bool(row[-1]) == any(row[1:5]) for row in rows(findings))
