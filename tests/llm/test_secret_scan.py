"""All keys and passwords in this file are synthetic test data."""

import hashlib
import math
import re
import string
from collections import Counter
from importlib import import_module
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from loadbay.llm.documents import read_documents
from loadbay.llm.secret_scan import (
    generate_training_samples,
    find_secrets,
    fit_randomness_model,
    secret_findings,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    documents,
    read_stored_texts,
)
from tests.support import assert_rows, data_folder, get_physical_plan, rows

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def reference_spans(text):
    rules = {
        "assign": (ASSIGNMENT_PATTERN, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secrets(docs, model):
    return rows(find_secrets(docs, model).select("text", "secrets"))


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        generate_training_samples(read_documents(spark, data_folder("sf0.01")))
    )


def test_rule_spans_match_reference_regexes(spark, model, odd_docs):
    rng = Random(1)
    parts = [
        "token",
        "PassWd",
        "api_key",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\U0001f600",
        "AKIA",
        "ABC1234",
    ]
    parts += ["0a1b2c3d", "\N{KELVIN SIGN}"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)] + [
        "token=secret: abcdefghijklmnop",
        "\U0001f600\xe9 secret = 'abcdefghijk' secret = 'abcdefghijkl'",
        "0123456789abcdef " * 3000,
    ]
    findings = collect_secrets(
        documents(spark, make_document_rows(texts)), model
    ) + collect_secrets(odd_docs, model)
    assert len(findings) == len(texts) + len(EDGE_CASE_ROWS)
    for text, spans in findings:
        assert [span[:3] for span in spans if span[0] != "random"] == reference_spans(
            text
        )


def test_detects_random_keys_but_not_identifiers(spark, model):
    rng = Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 48)))
        for _ in range(200)
    ]
    words = re.findall(
        r"\b[a-z]{6,}\b", " ".join(read_stored_texts("sf0.001").values())
    )
    styles = [
        "_".join,
        "-".join,
        lambda parts: "".join(map(str.title, parts)),
        lambda parts: "_".join(parts).upper(),
    ]
    names = [rng.choice(styles)(rng.sample(words, 3)) for _ in range(200)]
    findings = dict(
        collect_secrets(
            documents(
                spark, make_document_rows([f"\xe9 {token}." for token in keys + names])
            ),
            model,
        )
    )
    assert (
        sum(
            ("random", 2, 2 + len(key))
            in [span[:3] for span in findings[f"\xe9 {key}."]]
            for key in keys
        )
        >= 196
    )
    assert sum(bool(findings[f"\xe9 {name}."]) for name in names) <= 2


def test_score_is_markov_chain_log_likelihood_ratio(spark, frame):
    samples = [
        ("ab", True),
        ("ac", True),
        ("aa", False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    model = fit_randomness_model(
        frame(samples, "sample string, is_random boolean"), smoothing=0.5
    )
    unseen_prob = 0.5 / 67
    [(score,)] = rows(spark.range(1).select(model.score(F.lit("ab"))))
    assert score == pytest.approx(
        math.log((0.25 + unseen_prob) / unseen_prob), abs=0.01
    )


def test_false_positive_rate_is_low_on_stdlib_identifiers(spark, model):
    modules = "argparse asyncio builtins decimal inspect logging os re socket sqlite3 ssl traceback typing unittest"
    names = {
        name
        for module in modules.split()
        for name in dir(import_module(module))
        if len(name) >= 16
    }
    flagged = [
        name
        for name, spans in collect_secrets(
            documents(spark, make_document_rows(sorted(names))), model
        )
        if spans
    ]
    assert len(names) > 500 and len(flagged) < 0.01 * len(names)


def test_training_and_scanning_match_reference_markov_chains(spark):
    samples = rows(
        generate_training_samples(
            read_documents(spark, data_folder("sf0.001")), most_phrases=500
        )
    )
    transitions = Counter(
        (is_random, *pair)
        for sample, is_random in samples
        for pair in pairwise(f" {sample}")
    )
    totals = Counter(transition[:2] for transition in transitions.elements())

    def log_likelihood(is_random, token):
        probs = [
            transitions[is_random, *pair] / max(totals[is_random, pair[0]], 1)
            for pair in pairwise(f" {token}")
        ]
        return sum(math.log(0.9 * prob + 0.1 / 67) for prob in probs)

    model = fit_randomness_model(
        spark.createDataFrame(samples, "sample string, is_random boolean")
    )
    text = " \xe9 ".join(sample[::-1] for sample, _ in samples[:300])
    tokens = re.finditer("[A-Za-z0-9+/_-]{16,}", text)
    ratios = {
        token.span(): log_likelihood(True, token[0]) - log_likelihood(False, token[0])
        for token in tokens
    }
    [(_, spans)] = collect_secrets(documents(spark, make_document_rows([text])), model)
    scores = {
        (start, end): score for kind, start, end, score in spans if kind == "random"
    }
    assert (
        {span for span, ratio in ratios.items() if ratio > 8.05}
        <= scores.keys()
        < ratios.keys()
    )
    assert all(
        score >= 8 and score == pytest.approx(ratios[span], abs=0.05)
        for span, score in scores.items()
    )


def test_empty_input_yields_neutral_model_and_no_findings(no_docs):
    model = fit_randomness_model(generate_training_samples(no_docs))
    assert not any(model.log_ratios) and collect_secrets(no_docs, model) == []


def test_scan_plan_has_no_python_udf_or_shuffle(odd_docs, model):
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(find_secrets(odd_docs, model))
    )


def test_corpus_findings_match_reference_and_do_not_flag_clean_documents(spark):
    findings = secret_findings(spark, data_folder("sf0.01")).toArrow()
    expected = []
    for doc_id, text in read_stored_texts().items():
        spans = reference_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append((doc_id, *counts, digest))
    assert_rows(findings.drop_columns("spans"), expected)
    # The model also detects the keys matched by the rules, but not plain numbers that only match the hex rule.
    assert all(
        ("random" in spans) == bool(assign or access)
        for _, assign, access, *_, spans in rows(findings)
    )
