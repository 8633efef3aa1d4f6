"""Weak supervision labeling functions. Each votes 1 (PII), -1 (not PII) or 0 (abstain)."""

import re
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from stayscope.llm import pii_gazetteers as gazetteers
from stayscope.llm.pii_candidates import Candidate, extract_digits, passes_luhn

CONTEXT_CHARS = 40
CONTEXT_WORDS = 4

_WORD = re.compile(r"[^\W_]+")
_REPEATED_CHARS = re.compile(r"(.)\1+")
_WORD_SHAPE_TABLE = str.maketrans(
    "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "9" * 10 + "a" * 26 + "A" * 26,
)
# Formats that rarely match anything other than the given kind.
_DISTINCTIVE_FORMATS = {
    "email": re.compile(r".*[@\[(].*"),
    "ip": re.compile(r"[23fF]\w{3}:.*"),
    "card": re.compile(r"[0-9]{4}[ .-].*"),
    "phone": re.compile(
        r"\+.*|(1.)?(\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}|0[1-9](.\d\d){4}"
    ),
    "national_id": re.compile(".*"),
    "secret": re.compile(r"[A-Z]{4}[A-Z0-9]{16}|[a-z_]{2,8}[_-][A-Za-z0-9]{20,}"),
    "address": re.compile(".*"),
}


class Mention(NamedTuple):
    """A candidate span with its text, lowercase context words and adjacent characters."""

    kind: str
    is_base: bool
    value: str
    before: list[str]
    after: list[str]
    edges: str

    @classmethod
    def of(cls, text: str, candidate: Candidate) -> "Mention":
        kind, start, end, is_base = candidate
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        return cls(
            kind,
            is_base,
            text[start:end],
            _WORD.findall(before.lower())[-CONTEXT_WORDS:],
            _WORD.findall(after.lower())[:CONTEXT_WORDS],
            before[-1:] + after[:1],
        )


def strict_pattern(mention: Mention) -> int:
    return int(mention.is_base)


def layout(mention: Mention) -> int:
    """Vote 1 if the value matches a distinctive format for its kind."""
    pattern = _DISTINCTIVE_FORMATS.get(mention.kind)
    return int(pattern is not None and pattern.fullmatch(mention.value) is not None)


def check_digits(mention: Mention) -> int:
    """Vote 1 for a valid card number, IBAN or national ID, and -1 for an invalid one."""
    if mention.kind == "card":
        is_valid = passes_luhn(extract_digits(mention.value))
    elif mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        is_valid = (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    elif mention.kind == "national_id":
        area, group, serial = map(int, mention.value.split("-"))
        is_valid = 0 < area < 900 and area != 666 and group > 0 and serial > 0
    else:
        return 0
    return 1 if is_valid else -1


def look_alike(mention: Mention) -> int:
    """Vote -1 for placeholders, dates, repeated words, and parts of paths or prices."""
    words = mention.value.split()
    digits = extract_digits(mention.value)
    if mention.kind == "name":
        return -(len(set(words)) < len(words) or any(map(str.isalnum, mention.edges)))
    if mention.kind not in ("card", "phone", "national_id"):
        return 0
    is_date = re.fullmatch(r"\d\d[./-]\d\d[./-]\d{2,4}", mention.value) is not None
    is_embedded = any(char in "/$€%" for char in mention.edges)
    return -(len(set(digits)) < 2 or len(digits) < 7 or is_date or is_embedded)


def known_prefix(mention: Mention) -> int:
    """Vote 1 for a known access token prefix, and -1 for a non-base card of an unknown network."""
    value = mention.value.lower()
    if mention.kind == "card":
        return -(not value.startswith(gazetteers.CARD_PREFIXES) and not mention.is_base)
    return int(mention.kind == "secret" and value.startswith(gazetteers.TOKEN_PREFIXES))


def known_given_name(mention: Mention) -> int:
    first_word = mention.value.lower().partition(" ")[0]
    return int(mention.kind == "name" and first_word in gazetteers.GIVEN_NAMES)


def known_ending(mention: Mention) -> int:
    """Vote 1 for a known surname, street suffix or TLD, and -1 for a place or institution name.

    Non-base emails with an unknown TLD also get -1.
    """
    suffix = (_WORD.findall(mention.value.lower()) or [""])[-1]
    if mention.kind == "name":
        is_place = (
            suffix in gazetteers.INSTITUTION_WORDS or suffix in gazetteers.STREET_WORDS
        )
        return (suffix in gazetteers.SURNAMES) - is_place
    if mention.kind == "email":
        return 1 if suffix in gazetteers.TOP_LEVEL_DOMAINS else -(not mention.is_base)
    return int(mention.kind == "address" and suffix in gazetteers.STREET_WORDS)


def announced(mention: Mention) -> int:
    """Vote 1 if a context keyword precedes the span.

    Names use a smaller context window because capitalised words are common.
    """
    context_words = mention.before[-2:] if mention.kind == "name" else mention.before
    return int(not gazetteers.CONTEXT_KEYWORDS[mention.kind].isdisjoint(context_words))


def announced_as_other(mention: Mention) -> int:
    is_code = mention.kind not in ("email", "address", "name")
    return -(
        is_code
        and not gazetteers.NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(mention.before[-2:])
    )


REGEX_LABELERS = (strict_pattern, layout, check_digits, look_alike)
GAZETTEER_LABELERS = (known_prefix, known_given_name, known_ending)
CONTEXT_LABELERS = (announced, announced_as_other)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)
# Feature 0 is the bias term, and each labeler has one positive and one negative vote feature.
VOTE_FEATURES = 1 + 2 * len(LABELERS)
# Assumed accuracy of each labeler before fitting on a corpus.
PRIOR_RELIABILITY = {
    strict_pattern: 0.97,
    layout: 0.88,
    check_digits: 0.97,
    look_alike: 0.97,
    known_prefix: 0.9,
    known_given_name: 0.7,
    known_ending: 0.85,
    announced: 0.9,
    announced_as_other: 0.95,
}


def apply_labelers(mention: Mention) -> list[int]:
    return [labeler(mention) for labeler in LABELERS]


def span_features(mention: Mention, votes: list[int]) -> list[int]:
    """Return active feature IDs: bias, one per vote cast, then hashed span and context features."""
    shape = _REPEATED_CHARS.sub(r"\1", mention.value.translate(_WORD_SHAPE_TABLE))
    features = [
        f"shape {shape}",
        f"length {len(mention.value).bit_length()}",
        f"votes {votes}",
        *(f"before {word}" for word in mention.before[-2:]),
        *(f"after {word}" for word in mention.after[:1]),
    ]
    vote_features = [
        1 + 2 * index + (vote < 0) for index, vote in enumerate(votes) if vote
    ]
    hashes = (
        xxh3_64_intdigest(f"{mention.kind} {feature}".encode()) for feature in features
    )
    return [
        0,
        *vote_features,
        *sorted({VOTE_FEATURES + (value >> 2) for value in hashes}),
    ]
