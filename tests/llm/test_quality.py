import re
import zlib
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadbay.llm.boosting import fit_trees, logistic
from loadbay.llm.chain_crf import ChainCrf, fit_crf
from loadbay.llm.documents import bounded_sample, sizes_to_offsets
from loadbay.llm.quality_classifier import (
    fit_corpus_quality_model,
    extract_document_features,
    fit_quality_model,
    quality_scores,
    score_quality,
)
from loadbay.llm.quality_rules import (
    apply_quality_rules,
    fit_line_model,
    quality_verdicts,
    build_weak_line_labels,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    documents,
    random_paragraphs,
    random_prose,
    stored,
    read_stored_texts,
    split_words,
)
from tests.support import (
    assert_rows,
    data_folder,
    get_physical_plan,
    rows,
    write_tables,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id bigint, quality int"
EXAMPLE_SCHEMA = "text string, boilerplate array<boolean>"


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * repeats > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def menu(seed):
    return " | ".join(random_prose(seed, 12).title().split())


@pytest.fixture(scope="module")
def line_model(spark):
    examples = [(None, None), ("a\nb", [True]), ("a", [None])]
    for seed in range(60):
        flags = [True] * (seed % 3) + [False] * (seed % 50) + [True] * (1 + seed % 4)
        lines = [
            menu(seed + i) if flag else random_prose(seed + i, 10 + i)
            for i, flag in enumerate(flags)
        ]
        examples.append(("\n".join(lines), flags))
    return fit_line_model(spark.createDataFrame(examples, EXAMPLE_SCHEMA))


def test_crf_decoding_and_expectations_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = sizes_to_offsets([1, 6, 2, 4, 1, 6])
    features = rng.normal(size=(offsets[-1], 3))
    crf = ChainCrf(rng.normal(size=(3, 2)), rng.normal(size=2), rng.normal(size=(2, 2)))
    labels, (marginals, transition_counts) = crf.decode(
        features, offsets
    ), crf.expectations(features, offsets)
    emissions = features @ crf.weights + crf.bias
    expected_zero_to_one = 0.0
    for start, end in pairwise(offsets):
        paths = np.array(list(product([0, 1], repeat=end - start)))
        transitions = crf.transitions[paths[:, :-1], paths[:, 1:]]
        weights = np.exp(
            emissions[np.arange(start, end), paths].sum(axis=1)
            + transitions.sum(axis=1)
        )
        assert labels[start:end].tolist() == paths[weights.argmax()].tolist()
        assert marginals[start:end, 1] == pytest.approx(weights @ paths / weights.sum())
        expected_zero_to_one += (
            weights @ (np.diff(paths) == 1).sum(axis=1) / weights.sum()
        )
    assert transition_counts[0, 1] == pytest.approx(expected_zero_to_one)


def test_crf_outperforms_independent_line_classification():
    rng = np.random.default_rng(1)
    offsets = sizes_to_offsets([20] * 200)
    labels = np.cumsum(rng.random(4000) < 0.08) % 2
    training, held_out = labels[:, None] + rng.normal(scale=0.7, size=(2, 4000, 1))
    decoded = fit_crf(training, labels, offsets).decode(held_out, offsets)
    assert (decoded == labels).mean() > ((held_out[:, 0] > 0.5) == labels).mean() + 0.08


def test_rule_counts_match_reference(spark, line_model, odd_docs):
    rng, parts = Random(0), [
        "a",
        "b",
        "\xe9#",
        "<\U0001f600",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "a b a\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 200))) for _ in range(300)]
    texts += ["a b", "a", "b a", "a b", "a"]
    for docs, inputs in (documents(spark, make_document_rows(texts)), texts), (
        odd_docs,
        [row[1] for row in EDGE_CASE_ROWS],
    ):
        result = apply_quality_rules(docs, line_model)
        assert_rows(result.select(COUNT_COLUMNS), map(plain_counts, inputs))
        assert result.filter("base_failed and kept").isEmpty()


def test_content_ratio_determines_whether_document_is_kept(spark, line_model):
    article = [menu(1), *random_paragraphs(7, 4), menu(2)]
    listing = [*map(menu, range(8)), random_prose(3, 30)]
    result = apply_quality_rules(
        documents(spark, make_document_rows(["\n".join(article), "\n".join(listing)])),
        line_model,
    )
    assert_rows(
        result.select("base_failed", "kept", "boilerplate"),
        [
            (False, True, [True, False, False, False, False, True]),
            (False, False, [True] * 8 + [False]),
        ],
    )


def test_weak_labels_flag_low_quality_documents_and_frequent_corpus_lines(spark, frame):
    docs = documents(
        spark, make_document_rows([f"Home\nstory {i}" for i in range(12)] + [None])
    )
    labels = frame([(0, 1), (1, 0), (2, None), (None, 0), (12, 1)], LABEL_SCHEMA)
    assert_rows(
        build_weak_line_labels(docs, labels).select("text", "boilerplate"),
        [
            ("Home\nstory 0", [True, False]),
            ("Home\nstory 1", [True, True]),
            (None, [False]),
        ],
    )


def test_long_prose_template_is_boilerplate_but_duplicated_content_is_not(spark, frame):
    notice = random_prose(0, 110)
    original = random_paragraphs(1, 5, words=110)
    stories = [random_paragraphs(seed, 4, words=110) for seed in range(2, 62)]
    texts = [
        [*lines[: seed % 5], notice, *lines[seed % 5 :]]
        for seed, lines in enumerate(stories)
    ]
    texts += [
        [*original, random_prose(seed, 110 if seed % 3 else 900)]
        for seed in range(100, 140)
    ]
    docs = documents(spark, make_document_rows(list(map("\n".join, texts))))
    model = fit_line_model(
        build_weak_line_labels(
            docs, frame([(doc_id, 1) for doc_id in range(40)], LABEL_SCHEMA)
        )
    )
    expected = [
        (doc_id, [line == notice for line in lines], True)
        for doc_id, lines in enumerate(texts)
    ]
    assert len(notice) > 500
    assert_rows(
        apply_quality_rules(docs, model).select("doc_id", "boilerplate", "kept"),
        expected,
    )


def test_million_line_document_is_not_truncated(spark, line_model):
    result = apply_quality_rules(
        documents(spark, make_document_rows(["|\n" * 999_999])), line_model
    )
    assert rows(result.select("n_symbols", F.size("boilerplate"), "kept")) == [
        (999_999, 1_000_000, False)
    ]


def test_document_features_match_reference():
    def reference_features(text):
        words, lines = split_words(text), text.split("\n")
        char_classes = [
            "[a-z]",
            "[A-Z]",
            "[0-9]",
            "[#*$%&|<>]",
            "[.,]",
            "[!?]",
            "[^\x00-\x7f]",
        ]
        class_counts = [len(re.findall(pattern, text)) for pattern in char_classes]
        n_words, word_chars, _, n_dup_lines, n_repeats, _ = plain_counts(text)
        n_short = sum(len(word.encode()) <= 3 for word in words)
        n_doubled = sum(a == b for a, b in pairwise(words))
        ratios = [
            count / max(word_chars, 1)
            for count in (word_chars - sum(class_counts), *class_counts)
        ]
        ratios += [
            count / max(n_words, 1)
            for count in (word_chars, n_short, len(set(words)), n_doubled, n_repeats)
        ]
        ratios += [
            count / len(lines)
            for count in (n_dup_lines, sum(line.endswith(".") for line in lines))
        ]
        max_line_words = max(len(split_words(line)) for line in lines)
        return [
            *np.log1p([n_words, *ratios]),
            n_words / len(lines),
            max_line_words / max(n_words, 1),
        ]

    texts = [
        *read_stored_texts("sf0.001").values(),
        *[row[1] or "" for row in EDGE_CASE_ROWS],
    ]
    np.testing.assert_allclose(
        extract_document_features(pa.array(texts)),
        list(map(reference_features, texts)),
        rtol=1e-6,
    )


def test_rules_keep_high_quality_and_drop_low_quality_documents(spark):
    verdicts = quality_verdicts(spark, data_folder("sf0.01")).toArrow()
    expected = [
        (doc_id, *plain_counts(text)) for doc_id, text in read_stored_texts().items()
    ]
    assert_rows(verdicts.select(["doc_id", *COUNT_COLUMNS]), expected)
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in verdicts.to_pylist()
        if not row["base_failed"]
    }
    labels = [row for row in stored("labels") if row["doc_id"] in kept_by_id]
    for quality, min_recall in (1, 0.99), (0, 0.9):
        predictions = [
            kept_by_id[row["doc_id"]] for row in labels if row["quality"] == quality
        ]
        assert predictions.count(bool(quality)) >= min_recall * len(predictions)


def test_trees_learn_interaction_and_vectorized_margins_match_traversal():
    features = np.random.default_rng(2).random((3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(float)
    model = fit_trees(features[:2000], labels[:2000])
    held_out = features[2000:]

    def walk(row, tree, node=0):
        if node >= model.feature.shape[1]:
            return model.leaf_value[tree, node - model.feature.shape[1]]
        return walk(
            row,
            tree,
            2 * node
            + (
                2 if row[model.feature[tree, node]] > model.threshold[tree, node] else 1
            ),
        )

    expected = [
        model.prior + sum(walk(row, tree) for tree in range(len(model.feature)))
        for row in held_out[:50]
    ]
    assert model.margins(held_out[:50]) == pytest.approx(expected)
    assert (logistic(model.margins(held_out)).round() == labels[2000:]).mean() > 0.97


def test_held_out_accuracy_is_high_without_label_leakage(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    scores = rows(quality_scores(spark, data_folder("sf0.01")))
    labels = stored("labels")
    assert all(
        (holdout, verdict) == (is_held_out(doc_id), score >= 0.3)
        for doc_id, holdout, score, verdict in scores
    )
    predicted = {row[0]: row[3] for row in scores}
    assert (
        np.mean(
            [
                predicted[row["doc_id"]] == row["quality"]
                for row in labels
                if is_held_out(row["doc_id"])
            ]
        )
        > 0.97
    )

    flipped = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    without_metadata = [
        row | {"lang": None, "source": None} for row in stored("documents")
    ]
    assert_rows(
        quality_scores(
            spark, write_tables(tmp_path, documents=without_metadata, labels=flipped)
        ),
        scores,
    )


def test_edge_case_rows_are_scored_once_and_usable_for_training(spark, frame, odd_docs):
    labels = frame(
        [(101, 0), (109, 1), (109, 0), (109, 1), (None, 1), (108, None), (7, 1)],
        LABEL_SCHEMA,
    )
    for model in fit_corpus_quality_model(
        spark, data_folder("sf0.001")
    ), fit_quality_model(odd_docs, labels):
        scored = score_quality(odd_docs, model)
        scores = rows(scored.select("doc_id", "score", F.size("`a.b`")))
        assert len(scores) == len(EDGE_CASE_ROWS) and all(
            0 < score < 1 and extra == 1 for _, score, extra in scores
        )
        assert len({score for doc_id, score, _ in scores if doc_id in (101, 102)}) == 1
    assert (
        len(
            re.findall(
                r"^\(\d+\) ArrowEvalPython",
                get_physical_plan(scored.filter("accepted")),
                re.MULTILINE,
            )
        )
        == 1
    )


def test_models_without_labels_reject_nothing_and_handle_empty_input(
    spark, frame, no_docs
):
    labels = frame([], LABEL_SCHEMA)
    docs = documents(spark, make_document_rows([random_prose(1, 80)]))
    trees = fit_quality_model(no_docs, labels)
    crf = fit_line_model(build_weak_line_labels(no_docs, labels))
    assert_rows(
        apply_quality_rules(score_quality(docs, trees), crf).select("score", "kept"),
        [(0.5, True)],
    )
    assert rows(apply_quality_rules(score_quality(no_docs, trees), crf)) == []


def test_bounded_sample_respects_limit_regardless_of_duplicates_and_partitioning(spark):
    numbers = spark.range(5000)
    sample = rows(bounded_sample(numbers, 200))
    assert 150 < len(sample) <= 200 and sample == rows(
        bounded_sample(numbers.repartition(3), 200)
    )
    assert (
        bounded_sample(
            numbers.select(F.lit(sample[0][0]).cast("bigint").alias("id")), 200
        ).count()
        == 200
    )
