"""A task's batch of texts stored in a contiguous byte buffer, with lazily computed statistics.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

SYMBOLS = b"#*$%&|<>"
# Each non-ASCII character counts as one letter, matched by its UTF-8 leading byte.
LETTERS = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))
BULLETS = tuple(bullet.encode() for bullet in "-*•‣◦·")
ELLIPSES = (b"...", "…".encode())


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based indices within consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the byte slices between consecutive offsets as a zero-copy Arrow array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class cached_measure(cached_property):
    """A cached array with one value per text, which ``Texts.subset`` filters and reuses."""


class Texts:
    """A batch where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Nulls are read as empty."""

    def __init__(self, values: pa.Array):
        self.values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = self.values.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(values) + 1, 8 * self.values.offset
        )
        self.data = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.values)

    def subset(self, mask: np.ndarray) -> Texts:
        """Filter the texts by a boolean mask, preserving any cached measures."""
        filtered = Texts(self.values.filter(mask))
        for name, value in vars(self).items():
            if isinstance(getattr(Texts, name, None), cached_measure):
                setattr(filtered, name, value[mask])
        return filtered

    def is_among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_set``."""
        table = bytes(byte in byte_set for byte in range(256))
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def count_positions(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions within each text. ``positions`` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        return self.count_positions(np.flatnonzero(self.is_among(byte_set)))

    @cached_property
    def in_word(self) -> np.ndarray:
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    @cached_property
    def word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Start (inclusive) and stop (exclusive) byte offsets of each word."""
        is_mid_word = np.zeros(len(self.data) + 1, bool)
        is_mid_word[1:-1] = self.in_word[:-1] & self.in_word[1:]
        is_mid_word[self.offsets] = False
        starts = np.flatnonzero(self.in_word & ~is_mid_word[:-1])
        return starts, np.flatnonzero(self.in_word & ~is_mid_word[1:]) + 1

    @cached_property
    def words(self) -> pa.DictionaryArray:
        """All words in order, as a dictionary-encoded array."""
        starts, stops = self.word_bounds
        offsets = np.append(0, np.cumsum(stops - starts))
        return split_at_offsets(self.data[self.in_word], offsets).dictionary_encode()

    @cached_property
    def word_owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self), dtype=np.int32), self.n_words)

    @cached_property
    def lines(self) -> list[list[bytes]]:
        """The non-blank lines of each text."""
        texts = self.values.to_pylist()
        return [[line for line in text.split(b"\n") if line.strip()] for text in texts]

    @cached_measure
    def n_words(self) -> np.ndarray:
        return self.count_positions(self.word_bounds[0])

    @cached_measure
    def word_chars(self) -> np.ndarray:
        """Number of Unicode code points in each text's words."""
        is_excluded = ~self.in_word | (self.data & 0xC0 == 0x80)
        return np.diff(self.offsets) - self.count_positions(np.flatnonzero(is_excluded))

    @cached_measure
    def n_symbols(self) -> np.ndarray:
        return self.count_bytes(SYMBOLS)

    @cached_measure
    def n_capitals(self) -> np.ndarray:
        return self.count_bytes(string.ascii_uppercase.encode())

    @cached_measure
    def n_digits(self) -> np.ndarray:
        return self.count_bytes(string.digits.encode())

    @cached_measure
    def n_letterless_words(self) -> np.ndarray:
        starts = self.word_bounds[0]
        return self.count_positions(
            starts[~np.logical_or.reduceat(self.is_among(LETTERS), starts)]
        )

    @cached_measure
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a word trigram that is repeated within the same text."""
        text_ids = self.word_owners
        word_ids = self.words.indices.to_numpy()
        starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
        trigrams = np.stack(
            [text_ids[starts], *(word_ids[starts + i] for i in range(3))], axis=1
        )
        keys = split_at_offsets(
            trigrams.ravel().view(np.uint8), 16 * np.arange(len(starts) + 1)
        )
        trigram_ids = keys.dictionary_encode().indices.to_numpy()
        repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
        is_covered = np.zeros(len(word_ids), bool)
        is_covered[np.add.outer(repeat_starts, np.arange(3))] = True
        return np.bincount(text_ids[is_covered], minlength=len(self))

    @cached_measure
    def top_word_count(self) -> np.ndarray:
        """Number of occurrences of each text's most frequent word."""
        pairs = self.word_owners.astype(np.int64) << 32 | self.words.indices.to_numpy()
        pairs, counts = np.unique(pairs, return_counts=True)
        max_counts = np.zeros(len(self), np.int64)
        np.maximum.at(max_counts, pairs >> 32, counts)
        return max_counts

    @cached_measure
    def n_lines(self) -> np.ndarray:
        return np.array([len(lines) for lines in self.lines], np.int64)

    @cached_measure
    def n_dup_lines(self) -> np.ndarray:
        """Number of lines that duplicate an earlier line in the same text."""
        return self.n_lines - np.array(
            [len(set(lines)) for lines in self.lines], np.int64
        )

    @cached_measure
    def n_bullet_lines(self) -> np.ndarray:
        counts = (
            sum(line.lstrip().startswith(BULLETS) for line in lines)
            for lines in self.lines
        )
        return np.fromiter(counts, np.int64)

    @cached_measure
    def n_ellipsis_lines(self) -> np.ndarray:
        counts = (
            sum(line.rstrip().endswith(ELLIPSES) for line in lines)
            for lines in self.lines
        )
        return np.fromiter(counts, np.int64)
