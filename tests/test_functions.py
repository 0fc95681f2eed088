import base64
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadbay.functions import strings, times
from loadbay.functions.names import column, sql_literal
from loadbay.functions.times import utc
from tests.support import rows, settings


@pytest.fixture
def apply(frame):
    """Provide a helper that applies a column function to a list of values and collects the results."""

    def apply_to_values(column_func, values, data_type="string"):
        df = frame([(value,) for value in values], f"value {data_type}")
        return [result for (result,) in rows(df.select(column_func(F.col("value"))))]

    return apply_to_values


@pytest.fixture(autouse=True)
def far_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        yield


def test_parses_iso_timestamps_with_offsets(apply):
    texts = [
        "2024-02-29T23:30:00Z",
        "2024-03-01T05:00:00+05:30",
        "2024-02-29T18:30:00-05:00",
    ]
    assert apply(times.iso_instant, texts) == [utc(2024, 2, 29, 23, 30)] * 3


def test_invalid_or_unsupported_timestamps_parse_to_null(apply):
    texts = [
        None,
        "",
        "unknown",
        "2023-02-30T08:00:00Z",
        "0000-00-00T00:00:00Z",
        "2024-01-01T24:00:00Z",
    ]
    texts += [
        "2024-01-01",
        "2024-01-01T00:00:00",
        "2024-01-01T00:00:00.5Z",
        "2024-01-01T00:00:00Z\n",
    ]
    assert set(apply(times.iso_instant, texts)) == {None}


def test_date_and_epoch_conversions_use_utc(apply):
    ts = utc(2024, 1, 31, 23, 59, 59).replace(microsecond=999_999)
    assert apply(times.utc_date, [ts, utc(1969, 12, 31, 1)], "timestamp") == [
        date(2024, 1, 31),
        date(1969, 12, 31),
    ]
    assert apply(times.utc_month, [ts], "timestamp") == [date(2024, 1, 1)]
    assert apply(times.to_epoch, [ts], "timestamp") == [1706745599]
    assert apply(
        lambda col: times.to_epoch(col, fractional=True), [ts], "timestamp"
    ) == [Decimal("1706745599.999999")]


def test_month_end_subtracts_calendar_months(apply):
    days = [date(2024, 3, 31), date(2024, 1, 1)]
    assert apply(lambda day: times.month_end(day, 1), days, "date") == [
        date(2024, 2, 29),
        date(2023, 12, 31),
    ]


@pytest.mark.parametrize(
    ("zone", "text", "kind", "instant"),
    [
        ("America/New_York", "2024-03-10 02:30:00", "skipped", utc(2024, 3, 10, 7, 30)),
        ("America/New_York", "2024-03-10 03:00:00", "plain", utc(2024, 3, 10, 7)),
        ("America/New_York", "2023-11-05 01:00:00", "doubled", utc(2023, 11, 5, 5)),
        ("America/New_York", "2023-11-05 02:00:00", "plain", utc(2023, 11, 5, 7)),
        ("America/New_York", "2023-11-5 02:00:00", "unreadable", None),
        (
            "Australia/Lord_Howe",
            "2024-04-07 01:45:00",
            "doubled",
            utc(2024, 4, 6, 14, 45),
        ),
    ],
)
def test_local_times_around_dst_transitions(apply, zone, text, kind, instant):
    def classify_and_convert(value):
        local_ts = times.parse_local_timestamp(value)
        return F.struct(
            times.classify_local_time(local_ts, zone), times.to_utc(local_ts, zone)
        )

    assert apply(classify_and_convert, [text]) == [(kind, instant)]


def test_list_to_text_joins_non_null_elements(apply):
    assert apply(
        strings.list_to_text, [[1, None, 2], [], [None], None], "array<bigint>"
    ) == ["1, 2", "", "", None]
    quoted = apply(
        lambda tags: strings.list_to_text(tags, True),
        [["a", "it's"], [""], [None], None],
        "array<string>",
    )
    assert quoted == ["'a', 'it's'", "''", "", None]


def test_encode_pii_base64_encodes_addresses(apply):
    # These addresses are synthetic.
    addresses = ["aa[", "", " Zoë@Mail.example ", "x" * 200 + "@mail.example"]
    assert apply(strings.encode_pii, addresses) == [
        base64.b64encode(text.encode()).decode() for text in addresses
    ]
    assert apply(strings.encode_pii, [None]) == ["bm9fZW1haWw="]


def test_normalize_id_removes_float_formatting(apply):
    assert apply(strings.normalize_id, ["12.0", "12.05", "120", None]) == [
        "12",
        "12.05",
        "120",
        None,
    ]
    assert apply(strings.normalize_id, [12345678.0, 1.5], "double") == [
        "12345678",
        "1.5",
    ]


def test_string_helpers(apply):
    assert apply(strings.strip_chars, ["d'Orlä'".encode()], "binary") == ["dOrlä"]
    assert apply(
        lambda name: strings.replace_prefix(name, "ops_", "x_"), ["ops_a", "a_ops_"]
    ) == ["x_a", "a_ops_"]
    assert apply(
        lambda code: strings.decode_codes(code, {"v": "View"}, "?"), ["v", "q", None]
    ) == ["View", "?", "?"]


def test_words_split_only_at_ascii_separators(apply):
    texts = ["It's 2\tÉTÉ_a\\b]c\nd", "a\r\nb c—d", " ?! ", None]
    assert apply(strings.words, texts) == [
        ("it's", "2", "été", "a", "b", "c", "d"),
        ("a\r", "b c—d"),
        (),
        (),
    ]


def test_quoting_preserves_special_characters_in_identifiers_and_literals(spark):
    text = "a.b `c`, it's \\"
    assert rows(
        spark.sql(f"SELECT {sql_literal(text)}").toDF(text).select(column(text))
    ) == [(text,)]
