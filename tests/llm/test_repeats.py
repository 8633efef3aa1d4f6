import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayscope.llm import queries
from stayscope.llm.repeat_groups import find_repeat_groups
from stayscope.llm.repeats import index_repeats, remove_repeats
from stayscope.llm.suffix_array import enhanced_suffix_array, interval_trees
from stayscope.llm.texts import Texts
from stayscope.llm.winnowing import split_into_segments, collapse_repeated_segments
from tests.llm.corpora import make_edge_case_rows, documents, prose

STRINGS = st.lists(st.text("ab", max_size=14).map(str.encode), max_size=5)


def brute_force_remove_repeats(
    texts: list, min_length: int
) -> list[tuple[list, bytes]]:
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        c[i : i + min_length] for c in contents for i in range(len(c) - min_length + 1)
    )
    results = []
    for content in contents:
        is_repeated = np.zeros(len(content), bool)
        for i in range(len(content) - min_length + 1):
            if window_counts[content[i : i + min_length]] > 1:
                is_repeated[i : i + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(content, np.uint8)[~is_repeated].tobytes()
        results.append((list(zip(boundaries[::2], boundaries[1::2])), kept_bytes))
    return results


def brute_force_maximal_repeats(
    strings: list[bytes], min_length: int
) -> dict[bytes, set]:
    """Map maximal repeats to their occurrences, treating string boundaries as unique sentinels."""
    occurrences = defaultdict(list)
    for string_id, text in enumerate(strings):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                prev_byte = text[:start][-1:] or string_id
                next_byte = text[end:][:1] or string_id
                occurrences[text[start:end]].append(
                    ((text, start), prev_byte, next_byte)
                )
    contexts = {
        repeat: list(map(set, zip(*matches))) for repeat, matches in occurrences.items()
    }
    return {
        repeat: positions
        for repeat, (positions, left, right) in contexts.items()
        if len(left) > 1 < len(right)
    }


@given(STRINGS, st.integers(1, 4))
def test_interval_trees_find_all_maximal_repeats_and_occurrences(strings, min_length):
    distinct = list(Counter(strings))
    starts = [
        (n, i)
        for n, text in enumerate(distinct)
        for i in range(len(text) - min_length + 1)
    ]
    suffixes = enhanced_suffix_array(distinct, starts, min_length)
    actual = []
    for entries, repeats in interval_trees(suffixes, list(Counter(strings).values())):
        for length, first, count in repeats:
            occurrences = {
                (distinct[entry.string], entry.offset)
                for entry in entries[first : first + count]
            }
            text, offset = min(occurrences)
            actual.append((text[offset : offset + length], occurrences))
    assert sorted(actual) == sorted(
        brute_force_maximal_repeats(strings, min_length).items()
    )


def assert_equal_windows_share_anchor(
    strings: list[bytes], window_size: int, gram_size: int
) -> None:
    texts = Texts(pa.array(strings, pa.binary()))
    covered_windows, anchors = [], defaultdict(set)
    for string_id, start, num_windows, anchor, key, repetitions in zip(
        *collapse_repeated_segments(
            split_into_segments(texts, window_size, gram_size), texts, window_size
        )
    ):
        for offset in range(num_windows * repetitions):
            covered_windows.append((string_id, start + offset))
            content = strings[string_id][start + offset : start + offset + window_size]
            anchors[content].add((key, anchor - offset % num_windows))
    assert covered_windows == [
        (n, i)
        for n, text in enumerate(strings)
        for i in range(len(text) - window_size + 1)
    ]
    assert all(len(window_anchors) == 1 for window_anchors in anchors.values())


@given(STRINGS, st.integers(1, 3), st.integers(0, 4))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    strings, gram_size, extra_bytes
):
    assert_equal_windows_share_anchor(strings, gram_size + extra_bytes, gram_size)


def test_segments_are_independent_of_offset_in_large_batch():
    text = prose(0, 7000).encode()
    assert_equal_windows_share_anchor([text, b"x" + text, b"ab" * 20_000], 200, 50)


@pytest.mark.parametrize("block_segments", [4096, 12])
def test_remove_repeats_is_exact_with_and_without_key_splitting(spark, block_segments):
    common_line = "é a common line of 39 bytes, or about."
    passage = prose(1, 30)
    base = prose(2, 60)
    texts = [prose(10 + i, 12) + common_line + prose(90 + i, 12) for i in range(50)]
    texts += [prose(200 + i, 9) + passage + prose(300 + i, 9) for i in range(30)]
    texts += [base[: 7 * i] + "#" + base[7 * i :] for i in range(30)]
    texts += [
        prose(3, 20) * 2,
        "z" * 40,
        "y" * 41,
        "abc" * 99,
        None,
        "",
        base[:20],
        base[20:40],
    ]
    docs_df = documents(spark, texts)
    index = index_repeats(docs_df, 40, block_segments)
    rows = remove_repeats(docs_df, index).orderBy("doc_id").collect()
    actual = [(list(map(tuple, row.removed_spans)), row.kept_bytes) for row in rows]
    assert actual == brute_force_remove_repeats(texts, 40)
    assert (index.parts is not None) == (block_segments == 12)


def test_repeat_group_covers_full_passage_and_all_occurrences(spark):
    passage = prose(1, 300)
    duplicate_text = prose(2, 200)
    texts = [
        f"1{passage}2",
        f"33{passage}4{passage}",
        passage + "5",
        duplicate_text,
        duplicate_text,
        prose(3, 200),
    ]
    groups = defaultdict(list)
    index = index_repeats(documents(spark, texts))
    for row in find_repeat_groups(index).orderBy("doc_id", "start").collect():
        groups[row.length, row.n_occurrences, row.group_id].append(
            (row.doc_id, row.start)
        )
    assert sorted((*key[:2], occurrences) for key, occurrences in groups.items()) == [
        (len(duplicate_text), 2, [(3, 0), (4, 0)]),
        (len(passage), 4, [(0, 1), (1, 2), (1, len(passage) + 3), (2, 0)]),
    ]


def test_repeat_groups_are_maximal_and_complete_for_nested_passages(spark):
    a, b, c, shared = (prose(seed, 9) for seed in range(4))
    texts = [
        a + shared + b,
        a + shared + b + "!",
        a + shared + c,
        f"-{shared}-",
        c + shared[:30],
        "xyz" * 15,
    ]
    contents = [text.encode() for text in texts]
    groups = defaultdict(set)
    for row in find_repeat_groups(
        index_repeats(documents(spark, texts), 12, 2)
    ).collect():
        text = contents[row.doc_id]
        groups[row.group_id, text[row.start : row.start + row.length]].add(
            (text, row.start)
        )
    actual = {passage: occurrences for (_, passage), occurrences in groups.items()}
    expected = brute_force_maximal_repeats(contents, 12)
    assert len(actual) == len(groups) and actual == expected
    window_counts = Counter(
        text[i : i + 12] for text in contents for i in range(len(text) - 11)
    )
    for window, count in window_counts.items():
        assert count == 1 or any(
            window in repeat and len(actual[repeat]) == count for repeat in actual
        )


def test_long_repeat_is_reported_when_covered_by_shorter_repeats(spark):
    passage = prose(1, 900)[:3000]
    index = index_repeats(
        documents(spark, [passage, passage, passage[:2000], passage[1000:]])
    )
    groups = defaultdict(list)
    for row in find_repeat_groups(index).orderBy("doc_id").collect():
        groups[row.length, row.n_occurrences, row.group_id].append(
            (row.doc_id, row.start)
        )
    assert sorted((*key[:2], occurrences) for key, occurrences in groups.items()) == [
        (1000, 4, [(0, 1000), (1, 1000), (2, 1000), (3, 0)]),
        (2000, 3, [(0, 0), (1, 0), (2, 0)]),
        (2000, 3, [(0, 1000), (1, 1000), (3, 0)]),
        (3000, 2, [(0, 0), (1, 0)]),
    ]


def test_finds_all_overlapping_maximal_repeats_across_chunks(spark):
    rng = np.random.default_rng(0)
    base = prose(5, 40)[:100]
    texts = ["".join(rng.choice(["a", "b"], size)) for size in range(0, 90, 6)]
    texts += [base[:offset] + "#" + base[offset:] for offset in range(0, 100, 8)]
    texts += [base, base, base[:64], base[:8], "z" * 70, "abc" * 25]
    contents = [text.encode() for text in texts]
    groups = defaultdict(list)
    for row in find_repeat_groups(
        index_repeats(documents(spark, texts), 6), piece_bytes=8
    ).collect():
        text = contents[row.doc_id]
        passage = text[row.start : row.start + row.length]
        groups[row.group_id, row.n_occurrences, passage].append((text, row.start))
    actual = {
        passage: set(occurrences) for (*_, passage), occurrences in groups.items()
    }
    assert actual == brute_force_maximal_repeats(contents, 6)
    assert len({group_id for group_id, *_ in groups}) == len(groups) == len(actual)
    assert all(
        count == len(occurrences) for (_, count, _), occurrences in groups.items()
    )


def test_repeat_groups_use_byte_offsets_and_include_duplicate_rows_and_null_ids(spark):
    # In each pair, the accented letters differ in only one of their two UTF-8 bytes.
    passage = prose(1, 120, "south")
    duplicate_text = prose(2, 90, "east")
    texts = [f"é{passage}ö", f"ĩ{passage}ü", duplicate_text, duplicate_text, None, ""]
    rows = find_repeat_groups(
        index_repeats(documents(spark, texts, [None, 1, 2, 2, 3, 4]))
    ).collect()
    assert Counter(
        (row.doc_id, row.start, row.length, row.n_occurrences) for row in rows
    ) == {
        (None, 1, len(passage.encode()) + 2, 2): 1,
        (1, 1, len(passage.encode()) + 2, 2): 1,
        (2, 0, len(duplicate_text.encode()), 2): 2,
    }


def test_empty_table_has_no_repeat_groups(spark):
    assert find_repeat_groups(index_repeats(documents(spark, []))).collect() == []


def test_repeated_passages_handles_edge_case_rows(spark, corpus_dir):
    ids, texts, *_ = zip(*make_edge_case_rows())
    expected = Counter()
    for doc_id, text, (spans, kept_bytes) in zip(
        ids, texts, brute_force_remove_repeats(texts, 200)
    ):
        num_bytes = len((text or "").encode())
        expected[
            doc_id,
            num_bytes,
            num_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ] += 1
    assert (
        Counter(map(tuple, queries.repeated_passages(spark, corpus_dir).collect()))
        == expected
    )
