"""Test distributed ranks, running aggregates, quantiles and joins against single-task results."""

from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from stayscope.operators.joins import as_of_join, join_lookup
from stayscope.operators.ordering import (
    SLICE_COLUMN,
    block_number,
    build_ordered_groups,
)
from stayscope.operators.quantiles import (
    value_counts_for_quantiles,
    compute_equal_frequency_edges,
    interpolated_quantile,
    with_cumulative_counts,
    value_counts,
)
from stayscope.sources.tables import create_local_dataframe
from tests.builders import at, collect_sorted_rows

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@few_examples
@given(st.lists(st.tuples(st.sampled_from("aaab"), st.integers(-5, 5)), max_size=60))
def test_window_functions_are_correct_across_slices(spark, entries):
    rows = [(group, row_id, value) for row_id, (group, value) in enumerate(entries)]
    ordered_groups = build_ordered_groups(
        create_local_dataframe(spark, rows, "g string, id int, v int"), ["g"], ["-id"]
    )
    expected = []
    for group in "ab":
        ids = [row_id for row_group, row_id, _ in reversed(rows) if row_group == group]
        values = [rows[row_id][2] for row_id in ids]
        padded = [None, *values, None]
        expected += [
            (
                ids[i],
                i + 1,
                len(ids),
                running_total,
                sum(values),
                max(values[:i], default=None),
                *padded[i : i + 3 : 2],
            )
            for i, running_total in enumerate(accumulate(values))
        ]
    results = [
        collect_sorted_rows(
            ordered_groups.numbered().rows(), "id", "position", "group_size"
        ),
        collect_sorted_rows(
            ordered_groups.running_totals("v").rows(), "id", "v_so_far", "v_total"
        ),
        collect_sorted_rows(
            ordered_groups.greatest_before("v", "best").rows(), "id", "best"
        ),
        collect_sorted_rows(
            ordered_groups.neighbours(F.col("v")).rows(), "id", "previous", "next"
        ),
    ]
    assert [a + b[1:] + c[1:] + d[1:] for a, b, c, d in zip(*results)] == sorted(
        expected
    )


def test_hot_key_is_distributed_across_slices(spark):
    df = spark.range(20_000).selectExpr("'hot' AS g", "0.5 AS score", "id")
    slice_sizes_df = (
        build_ordered_groups(df, ["g"], ["score", "id"])
        .sliced.groupBy(SLICE_COLUMN)
        .count()
    )
    assert max(size for _, size in slice_sizes_df.collect()) < 20_000 / 4


@pytest.mark.parametrize("blocks", [3, 10])
def test_block_number_matches_ntile(spark, blocks):
    df = spark.range(1, 25).selectExpr(
        "id AS group_size", "explode(sequence(1, id)) AS position"
    )
    ntile = F.ntile(blocks).over(Window.partitionBy("group_size").orderBy("position"))
    assert (
        df.withColumn("tile", ntile)
        .filter(block_number(blocks) + 1 != F.col("tile"))
        .isEmpty()
    )


@few_examples
@given(
    st.lists(
        st.sampled_from([-2.5, 0.0, 1.0, 1.0, 7.0]) | st.floats(-99, 99), min_size=1
    )
)
def test_quantiles_are_exact(spark, values):
    rows = [(value,) for value in [*values, None, np.nan, np.inf]]
    df = create_local_dataframe(spark, rows, "x double")
    cumulative_counts_df = with_cumulative_counts(value_counts(df, ["x"]))
    actual = cumulative_counts_df.agg(
        *map(interpolated_quantile, [0.25, 0.5, 0.75])
    ).first()
    assert list(actual) == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]))
    deciles = {sorted(values)[-(-k * len(values) // 10) - 1] for k in range(1, 10)}
    assert compute_equal_frequency_edges(df, ["x"], 10) == {"x": sorted(deciles)}


def test_quantiles_from_merged_bins_match_full_value_counts(spark):
    def compute_quantiles(counts):
        quantiles_df = (
            with_cumulative_counts(counts)
            .groupBy("g")
            .agg(*map(interpolated_quantile, probabilities))
        )
        return np.array([row[1:] for row in sorted(quantiles_df.collect())], float)

    groups = {
        "single": [0.3],
        "far apart": [-1e300, 1e-300],
        "one cell": [1 + step * 1e-12 for step in range(40)],
        "around zero": [-1e-15, -0.0, 0.0, 0.0, 1e-20, 5e-324],
        "ties": [0.5] * 30 + [step / 7 for step in range(-20, 20)],
        "some null": [None] * 9 + [float(step) for step in range(20)],
        "all null": [None, None],
        "not finite": [-np.inf, np.inf, np.nan, *map(float, range(30))],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_local_dataframe(spark, rows, "g string, value double")
    probabilities = [0, 0.25, 0.5, 0.95, 1]
    full_counts = build_ordered_groups(
        df.groupBy("g", "value").agg(F.expr("count(*) n")), ["g"], ["value"]
    )
    np.testing.assert_equal(
        compute_quantiles(value_counts_for_quantiles(df, ["g"], probabilities)),
        compute_quantiles(full_counts),
    )


def test_join_lookup_matches_left_join_above_broadcast_threshold(spark):
    df = spark.range(500).selectExpr("id", "IF(id % 3 = 0, 0, id % 40) AS k")
    lookup_df = spark.range(30).selectExpr("id AS k", "-id AS found")
    skew_joined_df = join_lookup(df, lookup_df, ["k"], broadcast_bytes=0, busy_keys=3)
    assert collect_sorted_rows(skew_joined_df) == collect_sorted_rows(
        join_lookup(df, lookup_df, ["k"])
    )
    assert collect_sorted_rows(skew_joined_df) == collect_sorted_rows(
        df.join(lookup_df, "k", "left")
    )


timelines = st.lists(
    st.tuples(st.sampled_from([1, 1, 2, None]), st.integers(0, 9)), max_size=30
)


@pytest.mark.parametrize(("direction", "sign"), [("backward", 1), ("forward", -1)])
@few_examples
@given(timelines, timelines)
def test_as_of_join_finds_nearest_event(
    spark, direction, sign, left_events, right_events
):
    def make_events_df(events):
        rows = [(key, at(days=day), row_id) for row_id, (key, day) in enumerate(events)]
        return create_local_dataframe(spark, rows, "k int, t timestamp, id int")

    def find_nearest_event_id(key, day):
        candidates = [
            (sign * event_day, row_id)
            for row_id, (event_key, event_day) in enumerate(right_events)
            if key is not None
            and event_key == key
            and 0 <= sign * (day - event_day) <= 2
        ]
        return max(candidates)[1] if candidates else None

    order_cols = ("t", "id")
    joined_df = as_of_join(
        make_events_df(left_events),
        make_events_df(right_events),
        "k",
        order_cols,
        order_cols,
        direction,
        timedelta(days=2),
    )
    assert collect_sorted_rows(joined_df.selectExpr("id", "match.id AS event")) == [
        (row_id, find_nearest_event_id(*event))
        for row_id, event in enumerate(left_events)
    ]
