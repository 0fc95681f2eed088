"""Tests for batch and streaming ingestion of CSV adjustment files. All files, including malformed ones, are synthetic."""

import os
from decimal import Decimal

import pytest

from loadbay.plans.finance.adjustments import (
    HEADER,
    apply_adjustment_files,
    header_differences,
    parse_lines,
)
from loadbay.plans.replay import FULL_LOAD_RUN
from loadbay.sources.csv_files import scan_csv
from loadbay.sources.drop_folder import read_lines
from loadbay.streaming import inbox
from tests.support import (
    Stopped,
    assert_rows,
    measured_work,
    rows,
    settings,
    stopping_before,
)

ACCOUNTS = [(1, "Retail", "Ann", Decimal(1)), (2, None, "Bo", None)]
FILES = {
    "z first+older.csv": ["1.0,Early,Cy,5,", "9,Unknown,,,"],
    "a later.csv": ['1,"Late, ""x""",,,', "", "2,,,-0.5,"],
    "twice.csv": ["2,A,,,", "2.0,B,,,"],
    "broken.csv": ["1,Lost,,,", '2,"open,,,'],
    "header only.csv": [],
}
EXPECTED_ACCOUNTS = [
    (1, 'Late, "x"', "Cy", Decimal(5), 2),
    (2, None, "Bo", Decimal("-0.5"), 1),
]


def drop(ready_dir, names=tuple(FILES)):
    ready_dir.mkdir(exist_ok=True)
    for name in names:
        (ready_dir / name).write_text("\r\n".join([",".join(HEADER), *FILES[name]]))
        os.utime(ready_dir / name, (0, 1_700_000_000 + list(FILES).index(name)))


def list_files_by_folder(root):
    return {
        folder.name: sorted(file.name for file in folder.iterdir())
        for folder in root.iterdir()
    }


EXPECTED_ARCHIVE = {
    "ready": [],
    "ready_claimed": [],
    "failed": ["broken.csv", "twice.csv"],
    "succeeded": ["a later.csv", "header only.csv", "z first+older.csv"],
}


@pytest.fixture
def accounts(frame, warehouse):
    table = warehouse.snapshot("accounts")
    table.replace(
        frame(
            ACCOUNTS,
            "account_id bigint, segment string, owner string, balance decimal(18,2)",
        )
    )
    return table


def test_parse_lines_returns_typed_values_or_first_error(frame):
    valid_lines = {
        '"007.0", a ,"",-1.5,"x,""y"""': (7, " a ", None, Decimal("-1.5"), 'x,"y"')
    }
    valid_lines['1,,,,"' + 'long ""' * 20_000 + '"'] = (
        1,
        None,
        None,
        None,
        'long "' * 20_000,
    )
    invalid_lines = {
        "shape": ["1,,,", "1,,,,,", '1,a"b,,,', '1,"a"b,,,', " "],
        "account_id": [",,,x,", "1e3,,,,", " 1,,,,", "1.00,,,,"],
    }
    invalid_lines["balance"] = ["1,,,1.234,", "1,,,+1,", '1,,,"1,000",']
    expected = [(text, *values, None) for text, values in valid_lines.items()]
    expected += [
        (text, *[None] * 5, problem)
        for problem, texts in invalid_lines.items()
        for text in texts
    ]
    parsed_df = parse_lines(
        frame([(2, text) for text, *_ in expected], "line_no int, line_text string")
    )
    assert_rows(parsed_df.select("line_text", *HEADER, "problem"), expected)


def test_reports_header_mismatches(frame):
    headers = {
        "quoted": '"account_id",segment,owner,balance,note',
        "other": "account_id,segment,owner,amount,note",
    }
    lines_df = frame(
        [(name, 1, text) for name, text in headers.items()],
        "file_name string, line_no int, line_text string",
    )
    assert rows(header_differences(lines_df)) == [
        ("other", headers["other"], ("balance",), ("amount",))
    ]


def test_read_lines_preserves_line_numbers_across_file_splits(
    spark, tmp_path, as_if_large
):
    (tmp_path / "long.csv").write_text("\n".join(map(str, range(1, 501))))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        lines_df = read_lines(spark, str(tmp_path))
    assert_rows(
        lines_df.select("line_no", "line_text"),
        [(line_no, str(line_no)) for line_no in range(1, 501)],
    )


def test_scan_csv_infers_schema_or_validates_header(spark, tmp_path):
    (tmp_path / "export.csv").write_text('id,note\n1,"a ""b"", c"\n')
    assert rows(scan_csv(spark, str(tmp_path))) == [(1, 'a "b", c')]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        rows(scan_csv(spark, str(tmp_path), "id int, other string"))


def test_scan_csv_supports_null_marker_and_multiline_values(spark, tmp_path):
    (tmp_path / "export.csv").write_text('id,note\n1,""\n2,NULL\n3,"a\nb"\n')
    csv_df = scan_csv(
        spark, str(tmp_path), "id int, note string", null_marker="NULL", multi_line=True
    )
    assert rows(csv_df) == [(1, ""), (2, None), (3, "a\nb")]


@pytest.mark.parametrize("stopped_table", ["applied_adjustments", "accounts_changes"])
def test_applies_files_in_arrival_order_before_archiving(
    warehouse, accounts, tmp_path, stopped_table
):
    ready_dir = tmp_path / "ready"
    drop(ready_dir, [])
    initial_rows = rows(
        apply_adjustment_files(warehouse, str(ready_dir), FULL_LOAD_RUN)
    )
    drop(ready_dir)
    with stopping_before(stopped_table):
        apply_adjustment_files(warehouse, str(ready_dir), FULL_LOAD_RUN)
    file_counts = {
        folder: len(names) for folder, names in list_files_by_folder(tmp_path).items()
    }
    assert file_counts == {"ready": 0, "ready_claimed": len(FILES)}
    assert_rows(accounts.read(), initial_rows)

    assert_rows(
        apply_adjustment_files(warehouse, str(ready_dir), FULL_LOAD_RUN),
        EXPECTED_ACCOUNTS,
    )
    assert list_files_by_folder(tmp_path) == EXPECTED_ARCHIVE
    assert rows(warehouse.read("unknown_accounts")) == [(9, 1)]
    assert_rows(
        warehouse.read("rejected_adjustment_files").select("file_name"),
        [("broken.csv",), ("twice.csv",)],
    )


def test_redelivered_file_is_idempotent_and_does_not_overwrite_archive(
    warehouse, accounts, tmp_path
):
    for names in (FILES, ["z first+older.csv"]):
        drop(tmp_path / "ready", names)
        assert_rows(
            apply_adjustment_files(warehouse, str(tmp_path / "ready"), FULL_LOAD_RUN),
            EXPECTED_ACCOUNTS,
        )
    assert len(list_files_by_folder(tmp_path)["succeeded"]) == 4


def test_reapplies_repeated_line_from_new_file_with_same_name(
    warehouse, accounts, tmp_path
):
    drop(tmp_path / "ready", [])
    for week, owner in enumerate(["Bo", "Cy", "Bo"]):
        weekly_file = tmp_path / "ready" / "weekly.csv"
        weekly_file.write_text(f"{','.join(HEADER)}\n1,,{owner},,\n2,,,{week},")
        os.utime(weekly_file, (0, 1_700_000_000 + week))
        adjusted_df = apply_adjustment_files(
            warehouse, str(tmp_path / "ready"), FULL_LOAD_RUN
        )
    assert_rows(
        adjusted_df,
        [(1, "Retail", "Bo", Decimal(1), 3), (2, None, "Bo", Decimal(2), 3)],
    )


def test_single_adjustment_writes_incrementally_after_full_dimension_load(
    spark, warehouse, tmp_path
):
    drop(tmp_path / "ready", [])
    for load in range(2):
        columns = [
            "id AS account_id",
            f"'load {load}' AS segment",
            "'Ann' AS owner",
            "decimal(0) + 0.00 AS balance",
        ]
        warehouse.snapshot("accounts").replace(spark.range(50_000).selectExpr(*columns))
        (tmp_path / "ready" / f"{load}.csv").write_text(
            f"{','.join(HEADER)}\n{load},,Cy,,"
        )
        with measured_work(spark) as metrics:
            adjusted_df = apply_adjustment_files(
                warehouse, str(tmp_path / "ready"), FULL_LOAD_RUN
            )
        counts_df = adjusted_df.groupBy("segment", "owner", "adjustments").count()
        assert_rows(
            counts_df,
            [(f"load {load}", "Ann", 0, 49_999), (f"load {load}", "Cy", 1, 1)],
        )
        assert metrics.rows_written < 30


def test_accepts_any_file_name_and_rejects_invalid_headers(
    warehouse, accounts, tmp_path
):
    header = ",".join(HEADER)
    ready_dir = tmp_path / "ready"
    valid = {
        "_fix.csv": f"{header}\n1,Fixed,,,",
        ".10%: a+b._COPYING_": f"\ufeff{header}\n2,Hidden,,,",
    }
    invalid = {
        "swapped.csv": "account_id,owner,segment,balance,note\n1,Di,Other,,",
        "empty 1%": "",
        "mark": "\ufeff",
    }
    ready_dir.mkdir()
    for name, text in (valid | invalid).items():
        (ready_dir / name).write_text(text, encoding="utf-8")
    adjusted_df = apply_adjustment_files(warehouse, str(ready_dir), FULL_LOAD_RUN)
    assert_rows(
        adjusted_df.select("segment", "owner"), [("Fixed", "Ann"), ("Hidden", "Bo")]
    )
    assert list_files_by_folder(tmp_path) == {
        "ready": [],
        "ready_claimed": [],
        "succeeded": sorted(valid),
        "failed": sorted(invalid),
    }
    assert_rows(
        warehouse.read("rejected_adjustment_files").select("file_name"),
        [(name,) for name in invalid],
    )


def test_ledger_records_corrected_hidden_and_empty_files(warehouse, accounts, tmp_path):
    header = ",".join(HEADER)
    ready_dir = tmp_path / "ready"
    ready_dir.mkdir()
    for files in (
        {"a.csv": f"{header}\n1,,,x,", "_b.csv": header},
        {"a.csv": f"{header}\n1,,,2,", "c.csv": ""},
        {},
    ):
        for name, text in files.items():
            (ready_dir / name).write_text(text)
            os.utime(
                ready_dir / name,
                (0, 1_700_000_000 if "_b.csv" in files else 1_000_000_000),
            )
        ledger_df = inbox.stream_adjustment_inbox(
            warehouse, str(ready_dir), accounts.read()
        )
    expected = [
        ("a.csv", "failed"),
        ("_b.csv", "succeeded"),
        ("a.csv", "succeeded"),
        ("c.csv", "failed"),
    ]
    assert_rows(ledger_df.select("file_name", "outcome"), expected)
    assert (
        not list_files_by_folder(tmp_path)["ready"]
        + list_files_by_folder(tmp_path)["ready_claimed"]
    )


def test_inbox_processes_each_file_exactly_once_across_restarts(
    warehouse, accounts, tmp_path, monkeypatch
):
    ready_dir = tmp_path / "ready"
    original_archive_files = inbox.archive_files

    def run_stream():
        return inbox.stream_adjustment_inbox(
            warehouse, str(ready_dir), accounts.read(), files_per_batch=3
        )

    def archive_one_then_crash(files_df):
        original_archive_files(files_df.limit(1))
        raise Stopped("stopped on purpose")

    drop(ready_dir, [])
    assert not rows(run_stream())
    drop(ready_dir)
    with stopping_before("inbox_ledger"):
        run_stream()
    with monkeypatch.context() as patches, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patches.setattr(inbox, "archive_files", archive_one_then_crash)
        run_stream()

    expected_entries = [
        (2, 0, 0, 1, "succeeded"),
        (2, 0, 0, 0, "succeeded"),
        (2, 0, 1, 0, "failed"),
        (2, 1, 0, 0, "failed"),
        (0, 0, 0, 0, "succeeded"),
    ]
    assert_rows(
        run_stream(), [(name, *entry) for name, entry in zip(FILES, expected_entries)]
    )
    assert list_files_by_folder(tmp_path) == EXPECTED_ARCHIVE
    assert_rows(
        warehouse.read("inbox_adjustments").select("account_id"),
        [(1,), (9,), (1,), (2,)],
    )
