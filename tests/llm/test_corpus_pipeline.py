import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadbay.llm.boosting import logistic
from loadbay.llm.documents import read_documents
from loadbay.llm.mixing import plan_mix, build_ramp_schedules
from loadbay.llm.quality_classifier import (
    fit_corpus_quality_model,
    extract_document_features,
)
from loadbay.llm.sentence_pieces import Vocabulary, decode_pieces
from loadbay.staging import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    documents,
    random_paragraphs,
    stored,
    split_words,
)
from tests.llm.test_line_dedup import reference_deduplicate
from tests.llm.test_simhash import reference_components, reference_fingerprint
from tests.support import assert_rows, data_folder, rows, settings


@pytest.fixture(scope="module")
def results(spark):
    """Return each stage's stored output. Partition coalescing is disabled so that outputs span multiple files."""
    docs = read_documents(spark, data_folder("sf0.01"))
    by_stage = {}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for name, apply_stage in corpus_pipeline.STAGES:
            docs = by_stage[name] = stage(
                apply_stage(spark, docs, data_folder("sf0.01"))
            )
    return by_stage


def collect_texts(docs):
    return dict(rows(docs.select("doc_id", "text")))


def test_all_stages_except_last_preserve_document_schema(spark, results):
    expected_dtypes = read_documents(spark, data_folder("sf0.01")).dtypes
    assert all(docs.dtypes == expected_dtypes for docs in list(results.values())[:-1])


def test_classifier_keeps_high_quality_and_drops_low_quality_documents(results):
    retained_texts = collect_texts(results["quality_classifier"])
    labels = stored("labels")
    assert sum(
        (row["doc_id"] in retained_texts) == row["quality"] for row in labels
    ) > 0.99 * len(labels)


def test_line_dedup_removes_duplicate_chunks_and_mostly_duplicate_documents(results):
    input_texts = collect_texts(results["quality_classifier"])
    deduplicated = reference_deduplicate(input_texts)
    expected = [
        (doc_id, text, len(text))
        for doc_id, text, *_ in deduplicated
        if 3 * len(text) >= len(input_texts[doc_id])
    ]
    assert_rows(results["line_dedup"].select("doc_id", "text", "n_chars"), expected)


def test_line_dedup_drops_residual_fragments_of_near_duplicates(spark):
    originals = ["\n".join(random_paragraphs(seed, 40)) for seed in range(50)]
    docs = documents(
        spark,
        make_document_rows(
            originals + [f"{text[:3000]} edited {text[3000:]}" for text in originals]
        ),
    )
    assert collect_texts(
        corpus_pipeline.remove_repeated_passages(spark, docs, "")
    ) == dict(enumerate(originals))


def test_near_dedup_keeps_first_document_per_component(results):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in collect_texts(results["line_dedup"]).items()
    }
    components = reference_components(fingerprints.values())
    first_ids = {
        min(components[fingerprint]): doc_id
        for doc_id, fingerprint in sorted(fingerprints.items(), reverse=True)
    }
    assert_rows(
        results["simhash_near_dedup"].select("doc_id"),
        [(doc_id,) for doc_id in first_ids.values()],
    )


def test_token_table_decodes_to_mixed_documents_in_position_order(results):
    docs = results["simhash_near_dedup"]
    planned = sorted(
        rows(
            plan_mix(docs, build_ramp_schedules(docs)).selectExpr(
                "explode(positions)", "doc_id"
            )
        )
    )
    decoded = decode_pieces(results["sentencepiece_encoding"], Vocabulary.load())
    text_by_id = collect_texts(docs)
    assert len(results["source_mixing"].inputFiles()) > 1
    assert_rows(
        decoded.select("sequence", "text"),
        [(i, text_by_id[doc_id]) for i, (_, doc_id) in enumerate(planned)],
    )


def test_training_order_sorts_part_files_numerically(spark, tmp_path):
    part_numbers = [(20_000, 999), (20_000, 1000), (99_999, 0), (100_000, 0)]
    for row, (task_id, file_index) in zip(
        make_document_rows(["some text"] * len(part_numbers)), part_numbers
    ):
        table = pa.Table.from_pylist([dict(zip(corpus_pipeline.DOCUMENT_COLUMNS, row))])
        pq.write_table(
            table,
            tmp_path
            / f"part-{task_id:05}-5bd1e995-c100-4000-c{file_index:03}.snappy.parquet",
        )
    encoded = corpus_pipeline.encode_documents(
        spark, spark.read.parquet(str(tmp_path)), str(tmp_path)
    )
    assert_rows(
        encoded.select("doc_id", "sequence"), [(i, i) for i in range(len(part_numbers))]
    )


def run_stage_on_edge_cases(spark, edge_case_docs, stage_name):
    return dict(corpus_pipeline.STAGES)[stage_name](
        spark, edge_case_docs, data_folder("sf0.001")
    )


def test_classifier_filters_edge_case_rows_by_score_threshold(spark, odd_docs):
    model = fit_corpus_quality_model(spark, data_folder("sf0.001"))
    scores = logistic(
        model.margins(
            extract_document_features(
                pa.array([row[1] or "" for row in EDGE_CASE_ROWS])
            )
        )
    )
    expected = [row for row, score in zip(EDGE_CASE_ROWS, scores) if score >= 0.3]
    assert_rows(
        run_stage_on_edge_cases(spark, odd_docs, "quality_classifier"), expected
    )
    assert [row[0] for row in expected].count(109) == 3


def test_line_dedup_drops_only_null_id_duplicate_from_edge_cases(spark, odd_docs):
    assert_rows(
        run_stage_on_edge_cases(spark, odd_docs, "line_dedup"),
        EDGE_CASE_ROWS[:7] + EDGE_CASE_ROWS[8:],
    )


def test_near_dedup_keeps_one_blank_text_and_one_row_per_duplicate_group(
    spark, odd_docs
):
    expected = [
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (1, 2, 3, 7, 11)
    ]
    assert_rows(
        run_stage_on_edge_cases(spark, odd_docs, "simhash_near_dedup"), expected
    )


def test_mixing_repeats_non_blank_edge_case_rows_up_to_source_limits(spark, odd_docs):
    # The long document dominates the corpus, so every other source is upsampled to three full epochs.
    expected = [
        row
        for row in EDGE_CASE_ROWS
        if split_words(row[1])
        for _ in range(1 if row[3] == "long" else 3)
    ]
    assert_rows(run_stage_on_edge_cases(spark, odd_docs, "source_mixing"), expected)


def test_edge_case_rows_are_encoded_once_and_round_trip(spark, odd_docs):
    decoded = decode_pieces(
        run_stage_on_edge_cases(spark, odd_docs, "sentencepiece_encoding"),
        Vocabulary.load(),
    )
    expected = [
        (doc_id, text or "", lang, source)
        for doc_id, text, lang, source, _ in EDGE_CASE_ROWS
    ]
    assert_rows(decoded.select("doc_id", "text", "lang", "source"), expected)


def test_pipeline_handles_empty_corpus(spark, no_docs, frame, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    frame([], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_cli_writes_and_reports_each_stage_output(spark, results, tmp_path, capsys):
    corpus_pipeline.main([data_folder("sf0.01"), str(tmp_path)])
    for line, (name, expected) in zip(
        capsys.readouterr().out.splitlines(), results.items(), strict=True
    ):
        report, output_dir = line.split(" rows in ")
        assert report == f"{name}: {expected.count()}"
        assert spark.read.parquet(output_dir).exceptAll(expected).isEmpty()


def test_pipeline_resumes_from_failed_stage_and_restarts_on_new_input(
    spark, frame, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name):
        def apply_stage(_, docs, __):
            started_stages.append(name)
            return docs.filter(
                F.assert_true(F.lit(len(started_stages) != 2), "stopped").isNull()
            )

        return name, apply_stage

    def run_and_read_texts():
        output_dirs = corpus_pipeline.run_pipeline(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return spark.read.parquet(output_dirs["second"]).select("text")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    documents(spark, make_document_rows(["a", "b"])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    frame([], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    with pytest.raises(Exception, match="stopped"):
        run_and_read_texts()
    assert_rows(run_and_read_texts(), [("a",), ("b",)])
    assert started_stages == ["first", "second", "second"]

    documents(spark, make_document_rows(["c"])).write.parquet(
        str(tmp_path / "documents.parquet"), mode="append"
    )
    assert_rows(run_and_read_texts(), [("a",), ("b",), ("c",)])
