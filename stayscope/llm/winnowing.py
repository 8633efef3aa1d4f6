"""Split texts into segments by winnowing, so that identical byte windows always get the same key.

A window is a fixed-length substring. Its anchor is its k-gram with the minimum hash, taking the
leftmost on ties (Schleimer, Wilkerson and Aiken, 2003), so the anchor depends only on the window's
bytes. A segment spans the consecutive windows that share an anchor, and its key is the anchor's
hash. Every window belongs to exactly one segment.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from stayscope.llm.texts import Texts

WINDOW_BATCH_SIZE = 2**15
# The rolling hash base can be any odd number with well-mixed bits.
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_MASK = np.uint64(2**32 - 1)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, start, window count, anchor offset and hash.

    In a periodic text, one entry represents ``times`` identical segments spaced ``windows`` bytes
    apart.
    """

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    times: np.ndarray

    def subset(self, selection: np.ndarray) -> "Segments":
        return Segments(*(column[selection] for column in self))

    def contents(self, texts: Texts, window_size: int) -> list[bytes]:
        data = texts.data.tobytes()
        starts = texts.offsets[self.owner] + self.start
        stops = starts + self.windows + window_size - 1
        return [
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the hash base and of its inverse, modulo 2 ** 64."""
    powers = np.cumprod(np.full(count, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(count, pow(_HASH_BASE, -1, 2**64), np.uint64))
    return powers * np.uint64(_HASH_BASE), inverse_powers


def _find_anchors(
    data: np.ndarray, window_size: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset of each window's anchor, and the k-gram hash at every offset."""
    powers, inverse_powers = _powers(WINDOW_BATCH_SIZE + window_size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=sums[1:])
    hashes = (sums[gram_size:] - sums[:-gram_size]) * inverse_powers[
        : len(sums) - gram_size
    ]
    rolling_min = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    grams_per_window = window_size - gram_size + 1
    while span < grams_per_window:
        step = min(span, grams_per_window - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span += step
    return (rolling_min & _LOW_32_MASK).view(np.int64), hashes


def split_into_segments(texts: Texts, window_size: int, gram_size: int) -> Segments:
    """Return the segments of all texts, in order. Texts shorter than a window produce none."""
    n_windows = len(texts.data) - window_size + 1
    is_text_start = np.zeros(len(texts.data) + 1, bool)
    is_text_start[texts.offsets] = True
    results = [np.empty((3, 0), np.int64)]
    last_anchor = -1
    for offset in range(0, n_windows, WINDOW_BATCH_SIZE):
        batch = texts.data[offset : offset + WINDOW_BATCH_SIZE + window_size - 1]
        anchors, hashes = _find_anchors(batch, window_size, gram_size)
        is_new_anchor = np.diff(anchors, prepend=last_anchor - offset) != 0
        splits = np.flatnonzero(
            is_new_anchor | is_text_start[offset : offset + len(anchors)]
        )
        results.append(
            [
                offset + splits,
                anchors[splits] - splits,
                hashes[anchors[splits]].view(np.int64),
            ]
        )
        last_anchor = offset + anchors[-1]
    starts, anchors, keys = np.hstack(results)
    text_ids = np.searchsorted(texts.offsets, starts, side="right") - 1
    stops = np.minimum(
        np.append(starts, n_windows)[1:], texts.offsets[text_ids + 1] - window_size + 1
    )
    segments = Segments(
        text_ids,
        starts - texts.offsets[text_ids],
        stops - starts,
        anchors,
        keys,
        np.ones_like(keys),
    )
    return segments.subset(stops > starts)


def collapse_repeated_segments(
    segments: Segments, texts: Texts, window_size: int
) -> Segments:
    """Run-length encode identical adjacent segments, so 'aaaa...' doesn't yield one per byte."""
    matches_next = (np.diff([segments.owner, segments.key, segments.windows]) == 0).all(
        axis=0
    )
    candidates = np.flatnonzero(matches_next)
    data = texts.data.tobytes()
    starts = texts.offsets[segments.owner[candidates]] + segments.start[candidates]
    is_repeat = np.zeros(len(segments.key), bool)
    is_repeat[candidates + 1] = [
        data.startswith(data[start : start + step + window_size - 1], start + step)
        for start, step in zip(starts.data, segments.windows[candidates].data)
    ]
    run_starts = np.flatnonzero(~is_repeat)
    return segments.subset(run_starts)._replace(
        times=np.diff(run_starts, append=len(is_repeat))
    )
