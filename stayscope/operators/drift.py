"""Input drift (population stability index, PSI) and score drift (Kolmogorov-Smirnov distance)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.metrics import DECISION_THRESHOLD
from stayscope.functions.values import encode_category
from stayscope.operators.ordering import build_ordered_groups
from stayscope.operators.quantiles import compute_equal_frequency_edges
from stayscope.schema import ATTRIBUTES, CATEGORY_LEVELS, NUMERIC_COLUMNS
from stayscope.session import checkpointed
from stayscope.sources.tables import overwrite_table, create_local_dataframe

NUM_BINS = 10

# Lower bound on bin proportions, so that the logarithm stays finite for empty bins.
MIN_BIN_PROPORTION = 1e-6

BASELINE_SCHEMA = "attribute_name string, edges array<double>, counts array<bigint>"


def _pack_bin_indices(edges: dict[str, list[float]]) -> Column:
    """Pack a complete row's ten bin indices into one integer's digits to reduce shuffle size."""

    def get_bin_index(attribute: str) -> Column:
        if attribute in CATEGORY_LEVELS:
            return encode_category(attribute)
        bin_index_sql = " + ".join(
            f"int({attribute} > {edge}D)" for edge in edges[attribute]
        )
        return F.expr(bin_index_sql or "0")

    digits = (
        get_bin_index(name).cast("long") * NUM_BINS**i
        for i, name in enumerate(ATTRIBUTES)
    )
    return sum(digits).alias("bin_code")


def _count_rows_per_bin(
    binned_df: DataFrame,
    group_cols: Sequence[str],
    condition: str = "true",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group and attribute, with an array of row counts per bin."""
    digits = [
        f"bin_code DIV {NUM_BINS**i} % {NUM_BINS}" for i in range(len(ATTRIBUTES))
    ]
    bins_sql = f"IF({condition}, array({', '.join(digits)}), array(NULL))"
    counts_sql = ", ".join(
        f"count_if(bin = {bin_index})" for bin_index in range(NUM_BINS)
    )
    aggs = [
        F.expr(f"array({counts_sql}) AS counts"),
        F.expr(f"count_if({condition}) AS n_current"),
    ]
    return (
        binned_df.selectExpr("*", f"posexplode({bins_sql}) AS (attribute_no, bin)")
        .groupBy(*group_cols, "attribute_no")
        .agg(*aggs, *extra_aggs)
    )


@dataclass(frozen=True)
class Baseline:
    """Bin edges and training row counts for each attribute.

    Numeric attributes are binned at their exact deciles and categorical attributes by level.
    """

    edges: dict[str, list[float]]
    counts: dict[str, list[int]]

    @classmethod
    def fit(cls, df: DataFrame) -> Baseline:
        df = checkpointed(df.select(*ATTRIBUTES))
        edges = compute_equal_frequency_edges(df, NUMERIC_COLUMNS, NUM_BINS)
        counts = {name: [0] * NUM_BINS for name in ATTRIBUTES}
        for row in _count_rows_per_bin(
            df.select(_pack_bin_indices(edges)), []
        ).collect():
            counts[ATTRIBUTES[row.attribute_no]] = row.counts
        return cls(edges, counts)

    @property
    def size(self) -> int:
        return sum(self.counts[ATTRIBUTES[0]])

    def bin_code(self) -> Column:
        return _pack_bin_indices(self.edges)

    def stability(
        self,
        binned_df: DataFrame,
        group_cols: Sequence[str] = (),
        condition: str = "true",
        extra_aggs: Sequence[Column] = (),
    ) -> DataFrame:
        """Compute the PSI per group and attribute from rows with a ``bin_code`` column.

        This uses a single aggregation, so it also supports streaming. ``extra_aggs`` are computed
        in the same aggregation. Rows that fail ``condition`` are excluded from every PSI, but are
        included in the ``extra_aggs`` of the first attribute.
        """
        baseline = F.array(
            *(F.expr(f"array{tuple(self.counts[name])}") for name in ATTRIBUTES)
        )

        def compute_psi_term(baseline_count: Column, current_count: Column) -> Column:
            p = F.greatest(
                F.try_divide(baseline_count, F.lit(self.size)),
                F.lit(MIN_BIN_PROPORTION),
            )
            q = F.greatest(
                current_count / F.col("n_current"), F.lit(MIN_BIN_PROPORTION)
            )
            return (q - p) * F.ln(q / p)

        terms = F.zip_with(F.get(baseline, "attribute_no"), "counts", compute_psi_term)
        psi = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
        bin_counts = _count_rows_per_bin(binned_df, group_cols, condition, extra_aggs)
        return bin_counts.select(
            *group_cols,
            F.expr(f"array{ATTRIBUTES}[attribute_no] AS attribute_name"),
            *bin_counts.drop(*group_cols, "attribute_no", "counts").columns,
            F.when(F.lit(self.size > 0) & (F.col("n_current") > 0), psi).alias("psi"),
        )

    def compare(self, df: DataFrame) -> DataFrame:
        """Compute each attribute's PSI over the whole DataFrame; null if either side is empty."""
        sizes = [(name, self.size) for name in ATTRIBUTES]
        schema = "attribute_name string, n_baseline bigint"
        attributes = create_local_dataframe(df.sparkSession, sizes, schema)
        psi_df = self.stability(df.select(self.bin_code()))
        return attributes.join(psi_df, "attribute_name", "left").fillna(
            0, ["n_current"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(name, self.edges.get(name), self.counts[name]) for name in ATTRIBUTES]
        overwrite_table(create_local_dataframe(spark, rows, BASELINE_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Baseline:
        rows = spark.read.schema(BASELINE_SCHEMA).parquet(path).collect()
        return cls(
            edges={name: edges for name, edges, _ in rows if name in NUMERIC_COLUMNS},
            counts={name: counts for name, _, counts in rows},
        )


def compute_weekly_score_drift(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compare each ``week_start``'s scores with the previous calendar week's. Needs no labels."""
    week_keys = [*group_cols, "week_start"]
    stack_sql = """stack(2, week_start, 1, 0, date_add(week_start, 7), 0, 1)
                    AS (week_start, now, before)"""
    counts = (
        scores.selectExpr(*group_cols, "probability", stack_sql)
        .groupBy(*week_keys, "probability")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    cdf_diff_sql = (
        "abs(now_so_far / now_total - try_divide(before_so_far, before_total))"
    )
    return (
        build_ordered_groups(counts, week_keys, ["probability"])
        .running_totals("now", "before")
        .rows()
        .filter("now_total > 0")
        .groupBy(*week_keys)
        .agg(
            F.expr("sum(now) AS n_rows"),
            F.expr("sum(before) AS n_previous"),
            F.expr("sum(now * probability) / sum(now) AS mean_probability"),
            F.expr(
                f"sum(IF(probability > {DECISION_THRESHOLD}D, now, 0)) / sum(now) AS predicted_ratio"
            ),
            F.expr(f"max({cdf_diff_sql}) AS ks_distance"),
        )
    )
