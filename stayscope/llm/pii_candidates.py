"""Find candidate PII spans in text.

Strict patterns with validation produce the base spans, which are always reported. Looser patterns
generate additional candidates for the labelers and the classifier to accept or reject.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from stayscope.llm import pii_gazetteers as gazetteers

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret", "address", "name")


class Candidate(NamedTuple):
    """A candidate PII span from ``start`` to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int
    is_base: bool


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def _has_valid_octets(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15


# Possessive quantifiers and lookbehinds keep the search linear without changing the matches.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_BOUNDARY = re.compile(f"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL.pattern}")
_VALIDATED_PATTERNS = (
    ("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _has_valid_octets),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)

_AT = r"(?: ?[\[(](?i:at)[\])] ?| @ )"
_DOT = r"(?: ?[\[(](?i:dot)[\])] ?| dot )"
_HEX, _LABEL = "[0-9A-Fa-f]{1,4}", r"[\w-]{1,63}+"
_STREETS = "|".join(sorted(word.title() for word in gazetteers.STREET_WORDS))
# When matches overlap, the earlier pattern takes precedence.
_LOOSE_PATTERNS = tuple(
    (kind, re.compile(rf"(?<![\w+-])(?<!\w\.)(?:{pattern})(?!\w|[.-][0-9])"))
    for kind, pattern in (
        ("email", rf"[\w.+-]{{1,64}}+{_AT}{_LABEL}(?:(?:{_DOT}|\.){_LABEL}){{1,4}}"),
        ("email", rf"[\w.+-]{{1,64}}+ at {_LABEL}(?:{_DOT}{_LABEL}){{1,4}}"),
        ("ip", rf"(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}}"),
        (
            "phone",
            r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}",
        ),
        ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
        (
            "secret",
            r"(?=[\w-]{0,99}[A-Za-z])(?=[\w-]{0,99}[0-9]|AKIA)[A-Za-z0-9_-]{20,}+",
        ),
        (
            "card",
            r"[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{13,19}",
        ),
        ("national_id", r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        (
            "phone",
            r"(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])?[0-9]{3}[ .-][0-9]{4}(?! [0-9])",
        ),
        ("phone", r"\(?0[0-9]{1,4}\)?(?:[ /.-][0-9]{2,8}){1,4}|[0-9]{9,12}"),
        ("address", rf"[0-9]{{1,5}} (?:[A-Z][a-z]{{1,20}} ){{1,3}}(?:{_STREETS})"),
    )
)
_CANDIDATE_PREFILTER = re.compile(r"[0-9@(\[]")
_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"
_CAPITALISED_RUN = re.compile(rf"{_CAPITALISED}(?:[ -]{_CAPITALISED})++")
MAX_NAME_WORDS = 3


def _find_emails(line: str) -> Iterator[re.Match]:
    """Yield leftmost non-overlapping emails. A match starts mid-word only right after another."""
    position = 0
    while match := _EMAIL.match(line, position) or _EMAIL_AT_BOUNDARY.search(
        line, position
    ):
        yield match
        position = match.end()


def _find_names(line: str) -> Iterator[tuple[int, int]]:
    """Yield spans of short capitalised phrases, starting at the first known given name, if any."""
    for match in _CAPITALISED_RUN.finditer(line):
        words = match[0].split(" ")
        hits = (
            i
            for i, word in enumerate(words[:-1])
            if word.lower() in gazetteers.GIVEN_NAMES
        )
        start_index = next(
            hits, int(words[0].lower() in gazetteers.CONTEXT_KEYWORDS["name"])
        )
        if 2 <= len(words) - start_index <= MAX_NAME_WORDS:
            yield match.end() - len(" ".join(words[start_index:])), match.end()


def _find_line_candidates(line: str) -> Iterator[Candidate]:
    if _CANDIDATE_PREFILTER.search(line) or " dot " in line or "AKIA" in line:
        yield from (
            Candidate("email", *match.span(), True) for match in _find_emails(line)
        )
        for kind, pattern, is_valid in _VALIDATED_PATTERNS:
            for match in pattern.finditer(line):
                if is_valid(match[0]):
                    yield Candidate(kind, *match.span(), True)
        for kind, pattern in _LOOSE_PATTERNS:
            yield from (
                Candidate(kind, *match.span(), False)
                for match in pattern.finditer(line)
            )
    for start, end in _find_names(line):
        yield Candidate("name", start, end, False)


def find_candidates(text: str) -> list[Candidate]:
    """Return all base spans, plus other candidates that do not overlap an earlier candidate."""
    candidates = []
    offset = 0
    covered = bytearray(len(text))
    for line in text.split("\n"):
        for kind, start, end, is_base in _find_line_candidates(line):
            start, end = start + offset, end + offset
            if is_base or covered.find(1, start, end) < 0:
                candidates.append(Candidate(kind, start, end, is_base))
                covered[start:end] = b"\1" * (end - start)
        offset += len(line) + 1
    return candidates
