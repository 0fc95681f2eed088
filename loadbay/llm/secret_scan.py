"""Detect credentials using regex rules and a model that distinguishes random strings from identifiers.

Two character-level Markov chains, one trained on random strings and one on ordinary identifiers, score every long
token by log-likelihood ratio. Training and scanning use only built-in Spark functions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.llm.documents import read_documents, sample_texts, text_or_empty
from loadbay.llm.spans import SPAN_SCHEMA, regexp_spans, summarise_spans
from loadbay.operators.nested import let, with_column_once

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_STRING_PATTERN = "[0-9a-f]{16,}"
RULE_KINDS = ("assign", "access", "hex")
_KINDS = (*RULE_KINDS, "random")
_MIN_ASSIGNED_VALUE_LENGTH = 12

# State 0 is the start of a token, or a character outside the alphabet.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_STATES = len(_ALPHABET) + 1

# Words that are common in identifiers but rare in prose.
PROGRAMMING_WORDS = """
    abstract access adapter address allocate argument array async attribute authorize backend binary block buffer
    builder byte cache callback check child class client close collection column command compile config connection
    context convert copy count create current cursor database debug decode default delete descriptor directory dispatch
    display document dynamic element empty encode entry environment equal error event exception execute exit export
    expression extension factory field file filter finder flag flush format frame function future generator get global
    graph group handler hash header helper import index initialize input instance interface invalid iterator job join
    key keyword length library list loader local lock logger lookup manager mapping match maximum memory message
    metadata method minimum module name namespace network next node null number object offset option output overflow
    package parameter parser path pattern pipe policy prefix process property protocol proxy query queue range reader
    record reference register request response result runtime schema sequence server session set signal size socket
    source stack state stream string subtype support switch symbol syntax system table temporary thread timeout token
    trace type unique unknown update user valid value variable version view warning window worker wrapper writer zero
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-probability ratio of each character transition in random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio. A positive score means it is more likely to be random."""
        # A single string that Spark constant-folds into an array is far cheaper to plan than thousands of literals.
        ratio_table = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return let(
            ratio_table,
            lambda ratios: F.aggregate(
                _encode_transitions(token), F.lit(0.0), lambda acc, i: acc + ratios[i]
            ),
        )


def _encode_transitions(token: Column) -> Column:
    """Encode each character transition in a token as `_STATES * previous_state + current_state`."""
    char_states = F.transform(
        F.split(token, ""), lambda character: F.instr(F.lit(_ALPHABET), character)
    )
    return let(
        char_states,
        lambda states: F.transform(
            states,
            lambda state, i: _STATES * F.zeroifnull(F.get(states, i - 1)) + state,
        ),
    )


def fit_randomness_model(samples: DataFrame, smoothing: float = 0.1) -> RandomnessModel:
    """Fit both Markov chains on the `sample` (string) and `is_random` columns, skipping rows with a null in either.

    Each chain is mixed with a uniform distribution of weight `smoothing`, which bounds the effect of an unseen
    transition. One value per chain and character pair is collected to the driver. With no samples, every token
    scores 0.
    """
    valid_samples = samples.filter(
        F.col("is_random").isNotNull() & (F.col("sample") != "")
    )
    source_state_window = Window.partitionBy(
        "is_random", F.floor(F.col("step") / _STATES)
    )
    transition_probs = (
        valid_samples.select(
            "is_random", F.explode(_encode_transitions(F.col("sample"))).alias("step")
        )
        .groupBy("is_random", "step")
        .count()
        .select(
            "is_random",
            "step",
            F.col("count") / F.sum("count").over(source_state_window),
        )
    )
    observed_probs = {
        (is_random, transition): prob
        for is_random, transition, prob in transition_probs.collect()
    }

    def log_prob(is_random: bool, transition: int) -> float:
        return math.log(
            (1 - smoothing) * observed_probs.get((is_random, transition), 0.0)
            + smoothing / _STATES
        )

    return RandomnessModel(
        tuple(
            round(log_prob(True, t) - log_prob(False, t), 3) for t in range(_STATES**2)
        )
    )


def generate_training_samples(
    docs: DataFrame, max_documents: int = 1000, most_phrases: int = 8000
) -> DataFrame:
    """Generate synthetic labelled samples from up to `most_phrases` word pairs in up to `max_documents` texts.

    Each pair is combined with up to three `PROGRAMMING_WORDS` in a common naming convention to form an identifier
    sample. Its digest, in a common encoding, is the corresponding random-string sample.
    """
    pairs = F.regexp_extract_all(
        text_or_empty(), F.lit(r"(?<!\S)[A-Za-z]{2,}+ [A-Za-z]{2,}+(?!\S)"), 0
    )
    texts = sample_texts(docs, max_documents)
    all_phrases = texts.select(F.explode(pairs).alias("phrase")).distinct()
    vocabulary = F.split(F.lit(" ".join(PROGRAMMING_WORDS)), " ")
    word_indices = [
        F.pmod(F.hash("phrase", F.lit(salt)), F.lit(len(PROGRAMMING_WORDS) * 3 // 2))
        for salt in range(3)
    ]
    prefix, *suffixes = (F.get(vocabulary, index) for index in word_indices)
    phrases = all_phrases.orderBy(F.xxhash64("phrase")).limit(most_phrases)
    phrases = with_column_once(
        phrases, "phrase", F.concat_ws(" ", prefix, "phrase", *suffixes)
    )

    def choose_by_hash(*styles: Column) -> Column:
        return F.array(*styles)[F.pmod(F.hash("phrase"), F.lit(len(styles)))]

    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    lower = F.lower("phrase")
    upper = F.upper("phrase")
    camel = join_words(F.initcap("phrase"), "")
    numbered = F.concat_ws(" ", lower, F.crc32("phrase") % 3000)
    identifier = choose_by_hash(
        camel,
        F.concat(F.left(lower, F.lit(1)), F.substr(camel, F.lit(2))),
        *[F.concat(F.lit("_"), name) for name in (camel, join_words(lower, "_"))],
        F.concat(F.lit("__"), join_words(lower, "_"), F.lit("__")),
        *[join_words(lower, separator) for separator in ("", "_", "-", "/")],
        *[join_words(upper, separator) for separator in ("", "_")],
        *[join_words(numbered, separator) for separator in ("_", "-")],
    )
    digest = F.sha1("phrase")
    base64 = F.base64(F.unhex(F.substring(digest, 1, 36)))
    url_safe = F.translate(base64, "+/", "-_")
    alnum = F.translate(base64, "+/", "")
    key = choose_by_hash(
        digest, F.upper(digest), base64, url_safe, alnum, F.upper(alnum), F.lower(alnum)
    )
    return phrases.select(
        F.stack(F.lit(2), identifier, F.lit(False), key, F.lit(True)).alias(
            "sample", "is_random"
        )
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_token_length: int = 16,
    min_log_ratio: float = 8.0,
) -> DataFrame:
    """Add a `secrets` column of spans detected in the full text, sorted by start and then kind. Does not shuffle.

    The kinds are `assign` (a password or key assignment), `access` (a cloud access key), `hex`, and `random` (a token
    of at least `min_token_length` characters with a `score` of at least `min_log_ratio`). Different kinds may overlap.

    Null and empty texts have no spans. Rows are scanned independently, including duplicates and rows with a null id.
    An existing `secrets` column is replaced. Empty input returns no rows.
    """

    def find_matches(
        kind: str,
        pattern: str,
        score_fn: Callable[[Column], Column] = lambda _: F.lit(None),
    ) -> Column:
        return F.transform(
            regexp_spans(text_or_empty(), pattern),
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(_KINDS.index(kind)).alias("rank"),
                match["value"].alias("value"),
                F.struct(
                    F.lit(kind),
                    match["start"],
                    match["end"],
                    score_fn(match["value"]).cast("double"),
                )
                .cast(SPAN_SCHEMA)
                .alias("span"),
            ),
        )

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    tokens = find_matches(
        "random", f"[A-Za-z0-9+/_-]{{{min_token_length},}}", model.score
    )
    matches = F.concat(
        F.filter(find_matches("assign", ASSIGNMENT_PATTERN), has_min_value_length),
        find_matches("access", ACCESS_KEY_PATTERN),
        find_matches("hex", HEX_STRING_PATTERN),
        F.filter(tokens, lambda match: match["span"]["score"] >= min_log_ratio),
    )
    return docs.withColumn("secrets", F.sort_array(matches)["span"])


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, using a model trained on the corpus."""
    docs = read_documents(spark, data_dir)
    scanned = find_secrets(docs, fit_randomness_model(generate_training_samples(docs)))
    return scanned.select("doc_id", *summarise_spans(F.col("secrets"), RULE_KINDS))
