"""Find maximal repeats in a block of strings using an enhanced suffix array.

Suffixes with a common prefix form nested longest common prefix (LCP) intervals in the suffix array.
A single stack-based scan visits them all (Abouelhoda, Kurtz and Ohlebusch, 2004). An interval's
prefix is right-maximal; it is a maximal repeat if the bytes preceding its suffixes also differ.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

LEFT_DIVERSE = -1


class Suffix(NamedTuple):
    """An entry of the enhanced suffix array.

    ``before`` is the preceding byte, or ``LEFT_DIVERSE`` at the start of a string. ``shared`` is
    the length of the longest common prefix with the next entry.
    """

    string: int
    offset: int
    length: int
    before: int
    shared: int


class Repeat(NamedTuple):
    """A maximal repeat whose occurrences are the ``size`` entries starting at index ``first``."""

    length: int
    first: int
    size: int


def common_prefix_length(left: bytes, right: bytes, min_length: int = 0) -> int:
    """Return the common prefix length in bytes, or 0 if it is less than ``min_length``."""
    if left[:min_length] != right[:min_length]:
        return 0
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def enhanced_suffix_array(
    strings: Sequence[bytes], starts: Iterable[tuple[int, int]], min_length: int
) -> list[Suffix]:
    """Build an enhanced suffix array from the given (string index, offset) start positions.

    Each suffix must be at least ``min_length`` bytes long, and shorter common prefixes are recorded
    as 0. Suffixes never cross string boundaries.
    """
    sorted_suffixes = sorted(
        (strings[string_idx][offset:], string_idx, offset)
        for string_idx, offset in starts
    )
    next_suffixes = [suffix for suffix, _, _ in sorted_suffixes[1:]] + [b""]
    return [
        Suffix(
            string_idx,
            offset,
            len(suffix),
            strings[string_idx][offset - 1] if offset else LEFT_DIVERSE,
            common_prefix_length(suffix, next_suffix, min_length),
        )
        for (suffix, string_idx, offset), next_suffix in zip(
            sorted_suffixes, next_suffixes
        )
    ]


def interval_trees(
    suffixes: Sequence[Suffix], string_counts: Sequence[int]
) -> Iterator[tuple[Sequence[Suffix], list[Repeat]]]:
    """Yield (entries, repeats) for each top-level LCP interval that contains maximal repeats.

    Repeats are ordered innermost first. ``string_counts`` gives each string's occurrence count. A
    suffix of a duplicated string forms an interval by itself.
    """
    open_intervals: list[list[int]] = []
    repeats, root_start = [], 0
    for idx, (string_idx, _, length, prev_byte, lcp) in enumerate(suffixes):
        enclosing_lcp = max(lcp, open_intervals[-1][0] if open_intervals else 0)
        if (
            string_counts[string_idx] > 1
            and prev_byte == LEFT_DIVERSE
            and length > enclosing_lcp
        ):
            repeats.append(Repeat(length, idx - root_start, 1))
        start = idx
        while open_intervals and open_intervals[-1][0] >= lcp:
            interval_lcp, start, interval_prev_byte = open_intervals.pop()
            if interval_prev_byte != prev_byte:
                prev_byte = LEFT_DIVERSE
            if interval_lcp > lcp and prev_byte == LEFT_DIVERSE:
                repeats.append(
                    Repeat(interval_lcp, start - root_start, idx - start + 1)
                )
        if lcp:
            open_intervals.append([lcp, start, prev_byte])
            continue
        if repeats:
            yield suffixes[root_start : idx + 1], repeats
        repeats, root_start = [], idx + 1


def longest_repeat_lengths(size: int, repeats: Sequence[Repeat]) -> list[int]:
    """Return the length of the longest maximal repeat starting at each interval tree entry."""
    max_lengths = [0] * size
    for length, start, count in reversed(repeats):
        max_lengths[start : start + count] = [length] * count
    return max_lengths
