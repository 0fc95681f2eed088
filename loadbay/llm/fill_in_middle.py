"""Fill-in-the-middle (FIM): move a random span of each text to the end so a left-to-right model learns infilling.

Implements the transformation from Bavarian et al., "Efficient Training of Language Models to Fill in the Middle"
(2022). Valid split points are stored as a Roaring set of byte offsets, from which two are selected per text.
Python returns offsets rather than texts; Spark does the splitting and concatenation, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.names import column
from loadbay.llm.documents import (
    flatten_strings,
    read_documents,
    text_or_empty,
    map_column_blocks,
)
from loadbay.llm.roaring import RoaringSet
from loadbay.operators.nested import with_column_once

# Output formats: prefix-suffix-middle, suffix-prefix-middle, and untransformed.
PSM, SPM, PLAIN = "psm", "spm", "plain"

# Maps UTF-8 bytes to a boolean mask of unit starts. The first byte of a text is always treated as a unit start.
UnitSplitter = Callable[[np.ndarray], np.ndarray]

_RANDOM_HEX_DIGITS = 8


def code_points(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def words(data: np.ndarray) -> np.ndarray:
    """Mark the start of each word. Trailing whitespace belongs to the preceding word."""
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    return np.roll(is_space, 1) & ~is_space


def lines(data: np.ndarray) -> np.ndarray:
    return np.roll(data == ord("\n"), 1)


@dataclass(frozen=True)
class SentinelTokens:
    """Tokens that precede each segment. None may contain or overlap another, or a split could create a false one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        pairs = product(astuple(self), repeat=2)
        has_overlap = any(
            right.startswith(left[start:])
            for left, right in pairs
            for start in range(1, len(left))
        )
        if has_overlap or any(
            inner in outer for inner, outer in permutations(astuple(self), 2)
        ):
            raise ValueError(
                f"These markers hold or overlap one another: {astuple(self)}"
            )


def cut_offsets(drawn: pa.StructArray, units: UnitSplitter) -> list[np.ndarray]:
    """Return the unit count of each `text` and the sorted byte offsets of the split points its two `draws` select."""
    data, text_offsets = flatten_strings(drawn.field("text"))
    is_boundary = np.append(units(data), True)
    is_boundary[text_offsets] = True
    boundaries = RoaringSet.of(is_boundary)

    unit_offsets = boundaries.rank(text_offsets)
    counts = np.diff(unit_offsets)
    draws = drawn.field("draws").flatten().to_numpy().reshape(-1, 2).T
    return [
        counts,
        *boundaries.select(unit_offsets[:-1] + np.sort(draws % (counts + 1), axis=0))
        - text_offsets[:-1],
    ]


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    units: UnitSplitter = code_points,
    markers: SentinelTokens = SentinelTokens(),
) -> DataFrame:
    """Add `output`, its `form`, the text length `n` in `units`, and `prefix_chars` and `middle_chars` for split texts.

    About `percent` percent of texts are transformed, and `spm_percent` percent of those use SPM order. A text is left
    unchanged if it is empty or contains a sentinel token; null is treated as empty. Texts are never truncated, and any
    segment may be empty.

    Split points and format derive from the SHA-256 of the seed and id, so reruns are deterministic and rows with the
    same id and text get the same result; a null id is treated as empty. All rows are preserved, and empty input returns
    no rows. New columns overwrite existing ones with the same name; the rest pass through.
    """
    output_cols = ["n", "form", "prefix_chars", "middle_chars", "output"]
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    passthrough = F.struct(*map(column, docs.drop(*output_cols).columns)).alias(
        "document"
    )
    draws = [
        F.conv(
            F.substring("digest", 1 + i * _RANDOM_HEX_DIGITS, _RANDOM_HEX_DIGITS),
            16,
            10,
        ).cast("bigint")
        for i in range(4)
    ]
    with_offsets = map_column_blocks(
        docs.select(passthrough, text_or_empty().alias("text"), digest.alias("digest")),
        F.struct("text", F.array(*draws[:2]).alias("draws")),
        lambda batch: pc.binary_length(batch.field("text")),
        partial(cut_offsets, units=units),
        "n bigint, first_cut int, second_cut int",
    )

    text = F.col("text")
    first_cut = F.col("first_cut")
    second_cut = F.col("second_cut")
    prefix, middle, suffix = (
        F.substring(text.cast("binary"), start + 1, end - start).cast("string")
        for start, end in (
            (F.lit(0), first_cut),
            (first_cut, second_cut),
            (second_cut, F.octet_length(text)),
        )
    )
    skip_transform = reduce(
        or_,
        map(text.contains, astuple(markers)),
        (text == "") | (draws[2] % 100 >= percent),
    )
    form = (
        F.when(skip_transform, PLAIN)
        .when(draws[3] % 100 < spm_percent, SPM)
        .otherwise(PSM)
    )
    tagged_prefix, tagged_suffix, tagged_middle = (
        (F.lit(marker), part)
        for marker, part in zip(astuple(markers), (prefix, suffix, middle))
    )
    is_transformed = F.col("form") != PLAIN
    output = (
        F.when(
            F.col("form") == PSM,
            F.concat(*tagged_prefix, *tagged_suffix, *tagged_middle),
        )
        .when(
            F.col("form") == SPM,
            F.concat(*tagged_suffix, *tagged_prefix, *tagged_middle),
        )
        .otherwise(text)
    )
    return with_offsets.withColumn("form", form).select(
        "document.*",
        "n",
        "form",
        F.when(is_transformed, F.length(prefix)).cast("bigint").alias("prefix_chars"),
        F.when(is_transformed, F.length(middle)).cast("bigint").alias("middle_chars"),
        output.alias("output"),
    )


def restore_text(
    output: Column, form: Column, markers: SentinelTokens = SentinelTokens()
) -> Column:
    """Reconstruct the original text from the `output` and `form` produced by `fill_in_middle`."""

    def extract(start_token: str, end_token: str) -> Column:
        return F.substring_index(
            F.substring_index(output, end_token, 1), start_token, -1
        )

    prefix, suffix, middle = astuple(markers)
    middle_text = F.substring_index(output, middle, -1)
    return (
        F.when(
            form == PSM,
            F.concat(extract(prefix, suffix), middle_text, extract(suffix, middle)),
        )
        .when(
            form == SPM,
            F.concat(extract(prefix, middle), middle_text, extract(suffix, prefix)),
        )
        .otherwise(output)
    )


def fim_transformed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM split, with digests of the transformed and restored texts."""
    transformed = fill_in_middle(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    output = F.col("output")
    digests = {
        "output_sha256": F.sha2(output, 256),
        "restored_sha256": F.sha2(restore_text(output, F.col("form")), 256),
    }
    return (
        with_column_once(transformed, "output", output)
        .withColumns(digests)
        .drop("output")
    )
