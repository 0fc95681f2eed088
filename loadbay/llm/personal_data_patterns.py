"""PII detection patterns: strict rules that need no model, and permissive candidate generators scored by a model."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float | None = None


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _is_valid_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


# Maps each PII kind to (leading character class, pattern, validator).
_RULES: dict[str, tuple[str, str, Callable[[str], bool]]] = {
    "email": (
        r"[A-Za-z0-9._%+-]",
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": (
        r"[0-9]",
        r"[0-9]++(?:\.[0-9]++){3}",
        lambda value: all(map(_is_valid_octet, value.split("."))),
    ),
    "card": (
        r"[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: 14 <= len(digits := extract_digits(value)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        r"(?!)",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
RULE_KINDS = tuple(_RULES)

_AT = r"(?: ?(?:@|[\[({]at[\])}]) ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_EMAIL_PATTERN = re.compile(
    rf"(?<![\w.%+-])(?=([\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}}))",
    re.I,
)
_IPV6_PATTERN = re.compile(
    r"(?<![\w:])[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])", re.I
)
_IBAN_PATTERN = re.compile(
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
)
_DIGIT_GROUP_PATTERN = re.compile(r"\([0-9]++\)|\+?[0-9]++")
_GROUP_SEPARATORS = {"", " ", "-", ".", "/", ",", " - ", " / "}
_NUMBER_DIGITS = range(7, 20)
GENERATORS = ("mailbox", "number", "host", "account")

# Every rule and generator requires one of these tokens, so lines without any can be skipped.
_EMAIL_PREFILTER_PATTERN = r"@|[\[({](?:at|dot)[\])}]| dot | at [^ \n.]+\.[^ \n]"
PREFILTER_PATTERN = rf"(?i)[0-9:]|{_EMAIL_PREFILTER_PATTERN}"


def find_rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches that pass validation. Invalid matches are not retried."""
    return [
        Span(kind, *match.span())
        for kind, (leading_chars, pattern, is_valid) in _RULES.items()
        for match in _iter_matches(text, leading_chars, pattern)
        if is_valid(match[0])
    ]


def _iter_matches(text: str, leading_chars: str, pattern: str) -> Iterator[re.Match]:
    """Linear-time `re.finditer`: inside a run of `leading_chars`, a match can only start where the last one ended."""
    regex = re.compile(pattern)
    run_start_regex = re.compile(f"(?<!{leading_chars}){pattern}")
    position = 0
    while match := regex.match(text, position) or run_start_regex.search(
        text, position
    ):
        yield match
        position = match.end()


def iter_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate spans for emails (including obfuscated ones), long numbers, IPv6 addresses and IBANs."""
    if re.search(_EMAIL_PREFILTER_PATTERN, text, re.I):
        yield from (
            Span("mailbox", *match.span(1)) for match in _EMAIL_PATTERN.finditer(text)
        )
    yield from _iter_number_spans(text)
    yield from (Span("host", *match.span()) for match in _IPV6_PATTERN.finditer(text))
    yield from (
        Span("account", *match.span()) for match in _IBAN_PATTERN.finditer(text)
    )


def _iter_number_spans(text: str) -> Iterator[Span]:
    """Yield every run of adjacent digit groups whose digit count fits a phone, card or ID number."""
    open_runs: list[tuple[int, int]] = []
    end = 0
    for group in _DIGIT_GROUP_PATTERN.finditer(text):
        candidates = [
            *(open_runs if text[end : group.start()] in _GROUP_SEPARATORS else []),
            (group.start(), 0),
        ]
        group_size, end = len(group[0].strip("+()")), group.end()
        open_runs = [
            (start, size + group_size)
            for start, size in candidates
            if size + group_size <= _NUMBER_DIGITS[-1]
        ]
        yield from (
            Span("number", start, end)
            for start, size in open_runs
            if size in _NUMBER_DIGITS
        )


# Context words that indicate PII, and context words that indicate similarly formatted non-PII values.
PERSONAL_CUES = "call phone tel mobile fax contact mail email write card visa ssn passport account iban client".split()
NON_PERSONAL_CUES = "order invoice isbn version build serial sku ticket total price date population tracking part".split()

_PERSONAL_CUE, _OTHER_CUE = (
    re.compile(rf"\b(?:{'|'.join(cues)})\b", re.I)
    for cues in (PERSONAL_CUES, NON_PERSONAL_CUES)
)
_CONTEXT_CHARACTERS = 30
_PUNCTUATION = " -./,:(+@["
_YEAR_PATTERN = re.compile(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])")
_ALPHA_SUFFIX_PATTERN = re.compile(r"[a-z]*\Z", re.I)
NUM_FEATURES = 22 + len(_PUNCTUATION)


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return `NUM_FEATURES` features describing a candidate span's format and context."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
    after = text[span.end : span.end + 2]
    groups = re.findall("[0-9]+", value)
    digits = "".join(groups)
    lengths = [len(group) for group in groups] or [0]
    return [
        GENERATORS.index(span.kind),
        len(value),
        len(digits),
        len(groups),
        *(lengths + [0, 0])[:3],
        lengths[-1],
        max(lengths),
        int(digits[:2] or -1),
        passes_luhn(digits),
        span.kind == "account" and iban_checksum(value) == 1,
        bool(_YEAR_PATTERN.search(value)),
        len(_ALPHA_SUFFIX_PATTERN.search(value[-8:])[0]),
        "dot" in value.lower(),
        *map(value.count, _PUNCTUATION),
        before[-1:].isalnum(),
        after[:1].isalnum(),
        any(character.isdigit() for character in before[-3:]),
        any(character.isdigit() for character in after),
        before[-1:] not in " \n",
        bool(_PERSONAL_CUE.search(before)),
        bool(_OTHER_CUE.search(before)),
    ]


def iban_checksum(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    normalised = iban.replace(" ", "")
    return (
        int(
            "".join(
                str(int(character, 36)) for character in normalised[4:] + normalised[:4]
            )
        )
        % 97
    )
