"""Skew-tolerant ranking and running aggregates over groups of any size.

A window function sorts each group in a single task, which fails when the data is skewed towards one
model, class or customer. This module instead range-partitions rows into contiguous, evenly sized
slices. Windows run within each slice, and for the few groups that span a slice boundary, one
summary row per slice supplies the aggregates from the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stayscope.session import checkpointed, checkpoint_with_total

SLICE_COLUMN = "slice_no"
SAMPLES_PER_SLICE = 1_000
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class _WindowAggregate(NamedTuple):
    """Within-slice and cross-slice window expressions, and the function that combines them."""

    nearby: Column
    carried: Column
    combine: Callable[[Column, Column], Column]


def _assign_range_slices(df: DataFrame, along: str) -> DataFrame:
    """Checkpoint rows and bucket them into evenly sized slices without shuffling them.

    The target slice count is the partition count. As in range partitioning, sampling affects only
    the slice boundaries.
    """
    # Import lazily: Python workers also import this module and should not have to load Spark ML.
    from pyspark.ml.feature import Bucketizer

    checkpointed_df, num_rows = checkpoint_with_total(df)
    num_slices = max(checkpointed_df.rdd.getNumPartitions(), 1)
    keyed_df = checkpointed_df.withColumn("along", F.expr(f"double({along})"))
    sample_df = keyed_df.sample(
        min(SAMPLES_PER_SLICE * num_slices / max(num_rows, 1), 1.0), seed=0
    )
    quantiles = [i / num_slices for i in range(1, num_slices)]
    boundaries = (
        sample_df.approxQuantile("along", quantiles, 0.02 / num_slices)
        if quantiles
        else []
    )
    splits = sorted({-inf, *boundaries, inf})
    if len(splits) == 2:
        return checkpointed_df.withColumn(SLICE_COLUMN, F.lit(0))
    bucketizer = Bucketizer(
        splits=splits, inputCol="along", outputCol=SLICE_COLUMN, handleInvalid="keep"
    )
    # Match Spark's sort order: nulls first, NaN last.
    return (
        bucketizer.transform(keyed_df)
        .withColumn(SLICE_COLUMN, F.zeroifnull(SLICE_COLUMN).cast("int"))
        .drop("along")
    )


def build_ordered_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    along: str | None = None,
) -> OrderedGroups:
    """Split each group into range slices by the SQL expressions in ``order_by``, all ascending.

    Group columns must not be null, and the sort key must be unique within each group.

    Passing ``along`` avoids a shuffle. It is a numeric SQL expression that must be non-decreasing
    both within and across groups, so that each row's slice can be computed in place.
    """
    if along:
        return OrderedGroups(_assign_range_slices(df, along), group_cols, order_by)
    partitioned_df = df.repartitionByRange(*group_cols, *map(F.expr, order_by))
    # Range bounds are sampled, so checkpoint the slices to keep them consistent across both reads.
    return OrderedGroups(
        checkpointed(partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())),
        group_cols,
        order_by,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for window aggregates over sliced rows. ``rows`` applies them all at once."""

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    figures: dict[str, _WindowAggregate] = field(default_factory=dict)

    def rows(self) -> DataFrame:
        return self._evaluated().drop(SLICE_COLUMN)

    def numbered_where(self, condition: str) -> DataFrame:
        """Apply aggregates, filter by ``condition``, and add a one-based ``position`` per group."""
        filtered_df = self._evaluated().filter(condition)
        filtered_df = checkpointed(
            filtered_df.withColumn("position", F.row_number().over(self._within))
        )
        offset = (
            F.sum(F.count("*"))
            .over(self._across.rowsBetween(*_PRECEDING_FRAME))
            .alias("before")
        )
        joined_df = filtered_df.join(
            self._crossing(filtered_df, [offset]), [*self.group, SLICE_COLUMN], "left"
        )
        position = F.col("position") + F.zeroifnull("carried.before")
        return joined_df.withColumn("position", position).drop(SLICE_COLUMN, "carried")

    def running_totals(self, *columns: str) -> OrderedGroups:
        """Add the inclusive running sum ``<column>_so_far`` and the group's ``<column>_total``."""
        return self._summed(
            {(f"{name}_so_far", f"{name}_total"): F.sum(name) for name in columns}
        )

    def numbered(self) -> OrderedGroups:
        """Add the one-based row number ``position`` and ``group_size``."""
        return self._summed({("position", "group_size"): F.count("*")})

    def greatest_before(self, value_col: str, output_col: str) -> OrderedGroups:
        """Add the maximum non-null ``value_col`` over the group's preceding rows."""
        window_agg = _WindowAggregate(
            nearby=F.max(value_col).over(self._within.rowsBetween(*_PRECEDING_FRAME)),
            carried=F.max(F.max(value_col)).over(
                self._across.rowsBetween(*_PRECEDING_FRAME)
            ),
            combine=F.greatest,
        )
        return self._with_figures({output_col: window_agg})

    def neighbours(self, value: Column) -> OrderedGroups:
        """Add the ``previous`` (lag) and ``next`` (lead) values, null only at group boundaries."""
        sort_key = F.struct(*map(F.expr, self.order))

        def build_offset_agg(
            offset_fn: Callable, boundary_fn: Callable
        ) -> _WindowAggregate:
            cross_slice_col = offset_fn(boundary_fn(value, sort_key)).over(self._across)
            return _WindowAggregate(
                offset_fn(value).over(self._within), cross_slice_col, F.coalesce
            )

        return self._with_figures(
            {
                "previous": build_offset_agg(F.lag, F.max_by),
                "next": build_offset_agg(F.lead, F.min_by),
            }
        )

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self.group, SLICE_COLUMN).orderBy(
            *map(F.expr, self.order)
        )

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(SLICE_COLUMN)

    def _summed(self, sums: dict[tuple[str, str], Column]) -> OrderedGroups:
        window_aggs = {}
        for (cumulative_col, total_col), aggregate in sums.items():
            window_aggs[cumulative_col] = _WindowAggregate(
                nearby=aggregate.over(self._within.rowsBetween(*_CUMULATIVE_FRAME)),
                carried=F.sum(aggregate).over(
                    self._across.rowsBetween(*_PRECEDING_FRAME)
                ),
                combine=lambda local, cross_slice: local + F.zeroifnull(cross_slice),
            )
            window_aggs[total_col] = _WindowAggregate(
                nearby=aggregate.over(self._within.rowsBetween(*_UNBOUNDED_FRAME)),
                carried=F.sum(aggregate).over(
                    self._across.rowsBetween(*_UNBOUNDED_FRAME)
                ),
                combine=lambda local, cross_slice: F.coalesce(cross_slice, local),
            )
        return self._with_figures(window_aggs)

    def _with_figures(self, window_aggs: dict[str, _WindowAggregate]) -> OrderedGroups:
        return replace(self, figures=self.figures | window_aggs)

    def _crossing(
        self, sliced_df: DataFrame, cross_slice_cols: list[Column]
    ) -> DataFrame:
        """Compute cross-slice aggregates for each slice of the groups that span multiple slices."""
        summaries = sliced_df.groupBy(*self.group, SLICE_COLUMN).agg(
            F.count(F.max(SLICE_COLUMN))
            .over(self._across.rowsBetween(*_UNBOUNDED_FRAME))
            .alias("slices"),
            F.struct(*cross_slice_cols).alias("carried"),
        )
        # Only a slice's first and last groups can extend past it, so at most two rows per slice.
        return F.broadcast(summaries.filter("slices > 1").drop("slices"))

    def _evaluated(self) -> DataFrame:
        if not self.figures:
            return self.sliced
        cross_slice_cols = [
            window_agg.carried.alias(name) for name, window_agg in self.figures.items()
        ]
        local_cols = {
            name: window_agg.nearby for name, window_agg in self.figures.items()
        }
        combined_cols = {
            name: window_agg.combine(F.col(name), F.col(f"carried.{name}"))
            for name, window_agg in self.figures.items()
        }
        # Hash partitioning by slice number would give some tasks three slices and others none.
        partitioned_df = self.sliced.repartitionById(
            max(self.sliced.rdd.getNumPartitions(), 1), SLICE_COLUMN
        )
        summaries = self._crossing(self.sliced, cross_slice_cols)
        joined_df = partitioned_df.withColumns(local_cols).join(
            summaries, [*self.group, SLICE_COLUMN], "left"
        )
        return joined_df.withColumns(combined_cols).drop("carried")


def block_number(num_blocks: int) -> Column:
    """Split each group of numbered rows into contiguous blocks and return the zero-based index.

    As with ``ntile``, block sizes differ by at most one, and earlier blocks get the extra rows.
    """
    size = f"(group_size DIV {num_blocks})"
    remainder = f"(group_size % {num_blocks})"
    return F.expr(
        f"""int(CASE WHEN position <= {remainder} * ({size} + 1) THEN (position - 1) DIV ({size} + 1)
                     ELSE (position - 1 - {remainder}) DIV greatest({size}, 1) END)"""
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank in ``place``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(f"place <= {n}")
