"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.sources.folders import literal_rows
from tests.support import data_folder

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns, plus one that needs quoting.
CLASHING_NAMES = """
    row_key own results score accepted size shard slot rank serial digest hash first end chunks document fingerprint
    leader position epoch origin count kept secrets spans n_words boilerplate token_ids n_removed_lines quality
    personal_data sequence _slice _lane a.b
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_prose(seed: int, words: int) -> str:
    rng = Random(seed)
    syllables = "th er on an re he in ed nd ha at en es ou ing tion".split()
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
        ).capitalize()
        + "."
    )


def random_paragraphs(seed: int, count: int, words: int = 30) -> list[str]:
    return [random_prose(1000 * seed + i, words) for i in range(count)]


def make_document_rows(texts: list[str | None], source: str = "a") -> list[tuple]:
    return [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


EDGE_CASE_ROWS = [
    (101, None, None, None, None),
    (102, "", "en", "a", 0),
    (103, " \t\r\n\x0b\x0c ", "en", "a", 7),
    (104, "\n\n\n\n", "en", "", 4),
    (105, "one", "en", "b", 3),
    (106, "Two  WORDS", "de", "B", 10),
    (107, "\U0001f600 caf\xe9\xa0中文 \x00 ▁x \x1c\x85 \xc9", "fr", "\xe9", None),
    (None, "\n".join(random_paragraphs(1, 6)), "en", "a", 1),
    (None, "\n".join(random_paragraphs(2, 6)), "en", None, 1),
    (108, "\n".join(random_paragraphs(1, 6)), "en", "b", 1),
    (109, "\n".join(random_paragraphs(3, 6)), "en", "a", 2),
    (109, "\n".join(random_paragraphs(3, 6)), "en", "a", 2),
    (109, "\n".join(random_paragraphs(4, 6)), "en", "a", 2),
    (-(2**63), "\n".join(random_paragraphs(5, 8000)), "en", "long", 2**63 - 1),
    (2**63 - 1, "x" * 200_000, "en", "a", -1),
]


def documents(spark: SparkSession, records: list[tuple]) -> DataFrame:
    return literal_rows(spark, records, DOCUMENT_SCHEMA)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *[
            F.create_map(F.lit("extra"), F.lit(1)).alias(name)
            for name in CLASHING_NAMES
        ],
    )


def stored(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pylist()


def read_stored_texts(scale: str = "sf0.01") -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in stored("documents", scale)}
