"""Generate labelled PII training examples from an unannotated corpus.

Real PII should not be copied into a training set. Instead, synthetic values and non-PII hard negatives are inserted
into corpus passages, so the model trains on the same kind of context that it sees at inference time.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.documents import sample_texts, map_text_blocks
from loadbay.llm.personal_data_patterns import (
    NON_PERSONAL_CUES,
    PERSONAL_CUES,
    iban_checksum,
    passes_luhn,
    find_rule_spans,
)
from loadbay.staging import stage, stage_with_metrics

# Surrogate format placeholders: # is a digit, % a digit from 2 to 9, ^ a hex digit and * a word from the passage.
# A trailing ! is replaced with a Luhn check digit, and ?? with IBAN check digits.
_PERSONAL_FORMATS = """
    (%##) ###-#### | %##-###-#### | %##.###.#### | %## ### #### | 1-%##-###-#### | 0%# ######## | 0%## / #######
    0% ## ## ## ## | 0%# #### #### | 00%# ### ####### | +1 (%##) ###-#### | +%# ## #### #### | +%##########
    ###-##-#### | 4##############! | 5### #### #### ###! | 4###-####-####-###! | 5###.####.####.###!
    4###########! | 37## ###### ####! | 4### #### #### ####
    *@*.com | *.*##@*.*.org | * @ *.net | * [at] * [dot] com | *.*(at)*.de | *{at}*{dot}org | * at * dot com
    *## AT * DOT net | *é@*.fr
    2001:db8:^^^^:^^^:^^^^:^^^^:^^:^^^^ | 2a0#:^^^^:^^^::^^^^ | fe80::^^^^:^^^^:^^^^:^^^^
    DE?? #### #### #### #### ## | GB??BANK############## | ES?? #### #### #### #### #### | NL?? BANK #### #### ##
"""
_NON_PERSONAL_FORMATS = """
    20##-0%-1# | 1#.0%.19## | 0%/2#/20## | 20##0%1# | 20##-0%-1# 1#:0#:3# | 19##-20## | 19## - 20## | 1#:4#:0#
    %,###,### | %#,###,###.## | %.###.### | % ### ### | %###### | %####### | %#.###### | 0.######### | 1#########
    978-#-###-#####-# | %#.#.#####.### | %##.#.####.## | %########### | %############### | ## ## ## ## | ### ###
    ## ### # #### ## ### | %### %### | ^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^ | a^#########^^f^^^^ | key=^^^^########^^^^
    *@%.#.## | * at %.## | * at *.* | * @ %#.## | *::* | a::b | XY######## | AB## #### #### | PO##############
"""
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": string.digits[2:],
    "^": string.hexdigits[:16],
}
_CONTEXT_CHARACTERS = 60
_CUE_PROBABILITY = 0.4
_CUE_SUFFIXES = ("", "", ":", " is", " no.", " number", " me on")

# Fraction of values that are randomly grouped numbers. They occur in both classes, so only a cue distinguishes them.
_RANDOM_FORMAT_PROBABILITY = 0.3


def generate_surrogate_examples(
    docs: DataFrame, examples: int = 8000, max_documents: int = 1000
) -> DataFrame:
    """Generate about `examples` rows of `text` and `spans` from at most `max_documents` documents."""
    sample_df, metrics = stage_with_metrics(sample_texts(docs, max_documents))
    examples_per_doc = math.ceil(examples / max(metrics["rows"], 1))

    def generate_block_examples(texts: pa.Array) -> list[list]:
        return [
            [
                _generate_text_examples(text, examples_per_doc)
                for text in texts.to_pylist()
            ]
        ]

    schema = "examples array<struct<text: string, spans: array<struct<start: int, end: int>>>>"
    return stage(
        map_text_blocks(sample_df, generate_block_examples, schema).select(
            F.inline("examples")
        )
    )


def _generate_text_examples(
    text: str, count: int
) -> list[tuple[str, list[tuple[int, int]]]]:
    rng = Random(zlib.crc32(text.encode()))
    examples = []
    pii_formats, non_pii_formats = (
        re.split(r" \| |\n +", formats.strip())
        for formats in (_PERSONAL_FORMATS, _NON_PERSONAL_FORMATS)
    )
    for _ in range(count):
        is_pii = rng.random() < 0.5
        use_random_format = rng.random() < _RANDOM_FORMAT_PROBABILITY
        insert_pos = rng.randint(0, len(text))
        before = text[max(0, insert_pos - _CONTEXT_CHARACTERS) : insert_pos].split()
        after = text[insert_pos : insert_pos + _CONTEXT_CHARACTERS].split()
        fmt = (
            _generate_number_format(rng)
            if use_random_format
            else rng.choice(pii_formats if is_pii else non_pii_formats)
        )
        value = _generate_surrogate(fmt, before + after, rng)
        if (use_random_format and is_pii) or rng.random() < _CUE_PROBABILITY:
            before.append(
                rng.choice(PERSONAL_CUES if is_pii else NON_PERSONAL_CUES)
                + rng.choice(_CUE_SUFFIXES)
            )
        passage, end = " ".join([*before, value, *after]), len(
            " ".join([*before, value])
        )
        rule_spans = [(span.start, span.end) for span in find_rule_spans(passage)]
        examples.append((passage, rule_spans + [(end - len(value), end)] * is_pii))
    return examples


def _generate_number_format(rng: Random) -> str:
    """Generate a format of 8 to 14 randomly grouped digits, from a single group to one group per digit."""
    separator = rng.choice("  -.")
    split_probability = rng.choice([0, 0.2, 0.2, 0.35, 0.5, 0.9])
    return "#" + "".join(
        separator * (rng.random() < split_probability) + "#"
        for _ in range(rng.randint(7, 13))
    )


def _generate_surrogate(fmt: str, words: list[str], rng: Random) -> str:
    choices = _PLACEHOLDER_ALPHABETS | {
        "*": [word.lower() for word in words if word.isalpha() and len(word) > 3]
        or ["someone"]
    }
    value = "".join(rng.choice(choices.get(character, character)) for character in fmt)
    if value.endswith("!"):
        digits = re.sub("[^0-9]", "", value)
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(digits + digit)
        )
    return (
        value.replace("??", f"{98 - iban_checksum(value.replace('??', '00')):02}")
        if "??" in value
        else value
    )
