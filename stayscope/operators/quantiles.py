"""Exact order statistics computed without collecting a column's values on a single node."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.values import is_finite
from stayscope.operators.ordering import OrderedGroups, build_ordered_groups
from stayscope.session import checkpointed

# Histogram bin width as a fraction of value magnitude, down to ``MIN_MAGNITUDE``. Both constants
# affect only how many values are ranked individually, never the result.
HISTOGRAM_BIN_WIDTH = 0.01
MIN_MAGNITUDE = 1e-9


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite value, with its ``column_name`` and the ``id_cols``."""
    numeric_df = df.selectExpr(
        *id_cols, *(f"double(`{name}`) AS `{name}`" for name in columns)
    )
    return numeric_df.unpivot(list(id_cols), None, "column_name", "value").filter(
        is_finite("value")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> OrderedGroups:
    """Return each column's distinct values in ascending order, with their count ``n``."""
    counts = (
        unpivot_numeric_columns(df, columns)
        .groupBy("column_name", "value")
        .agg(F.expr("count(*) n"))
    )
    return build_ordered_groups(counts, ["column_name"], ["value"])


def value_counts_for_quantiles(
    df: DataFrame, group_cols: Sequence[str], quantiles: Sequence[float]
) -> OrderedGroups:
    """Return ``value`` and count ``n`` per group, at the granularity these exact quantiles need.

    A histogram locates the bins containing the quantiles, and only their values are counted
    individually. Every other bin is collapsed to its minimum value. The input is read twice, so it
    should be cached or checkpointed.
    """
    bin_keys = [*group_cols, "cell"]
    bin_sql = f"signum(value) * rint(log1p(abs(value) / {MIN_MAGNITUDE}D) / {HISTOGRAM_BIN_WIDTH}D)"
    df = df.withColumn("cell", F.expr(bin_sql))
    group_window = Window.partitionBy(*group_cols)
    contains_quantile = " OR ".join(
        f"n_so_far > floor({position}) AND n_so_far - n <= ceil({position})"
        for position in map(_quantile_position_sql, quantiles)
    )
    histogram_df = checkpointed(
        df.groupBy(*bin_keys)
        .agg(F.expr("min(value) AS value"), F.expr("count(*) AS n"))
        .withColumn("n_so_far", F.sum("n").over(group_window.orderBy("cell")))
        .withColumn("n_total", F.sum("n").over(group_window))
        .selectExpr(
            *bin_keys,
            "value",
            "n",
            f"cell IS NOT NULL AND ({contains_quantile}) AS is_wanted",
        )
    )
    # Safe to broadcast: at most two bins per group and quantile, regardless of row count.
    target_bins = F.broadcast(histogram_df.filter("is_wanted").select(*bin_keys))
    exact_counts = (
        df.join(target_bins, bin_keys, "left_semi")
        .groupBy(*group_cols, "value")
        .agg(F.expr("count(*) n"))
    )
    bin_counts = histogram_df.filter("NOT is_wanted").select(*group_cols, "value", "n")
    return build_ordered_groups(
        exact_counts.unionByName(bin_counts), group_cols, ["value"]
    )


def with_cumulative_counts(counts: OrderedGroups) -> DataFrame:
    """Add the cumulative count ``n_so_far`` and the group total ``n_total``.

    Each value occupies the one-based positions ``n_so_far - n + 1`` through ``n_so_far``.
    """
    return counts.running_totals("n").rows()


def _quantile_position_sql(share: float) -> str:
    return f"((n_total - 1) * {share}D)"


def interpolated_quantile(share: float) -> Column:
    """Aggregate ranked values to the quantile interpolated at zero-based position (n - 1) * share."""
    position = _quantile_position_sql(share)
    lower = f"min(CASE WHEN n_so_far > floor({position}) THEN value END)"
    upper = f"min(CASE WHEN n_so_far > ceil({position}) THEN value END)"
    return F.expr(
        f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
    )


def compute_equal_frequency_edges(
    df: DataFrame, columns: Sequence[str], bins: int, distinct: bool = True
) -> dict[str, list[float]]:
    """Return each column's bin edges: the values at positions ceil(k * n / bins), 0 < k < bins."""
    edge_count_sql = f"""least(n_so_far * {bins} DIV n_total, {bins - 1})
                - (n_so_far - n) * {bins} DIV n_total AS times"""
    edge_counts = with_cumulative_counts(value_counts(df, columns)).selectExpr(
        "column_name", "value", edge_count_sql
    )
    edges = {name: [] for name in columns}
    for name, value, count in sorted(edge_counts.filter("times > 0").collect()):
        edges[name] += [value] * (1 if distinct else count)
    return edges
