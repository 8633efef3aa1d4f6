"""Category indexing, one-hot encoding, class weights and folds for cleaned customer rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.request_json import build_request_body
from stayscope.functions.values import (
    feature_columns,
    encode_form_gender,
    has_numeric_attributes,
    encode_category,
    level_name,
)
from stayscope.operators.cleaning import get_split_keys
from stayscope.operators.joins import join_lookup
from stayscope.operators.ordering import block_number, build_ordered_groups
from stayscope.schema import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    INDICATORS,
    LABEL,
    CATEGORY_LEVELS,
    RECORD_COLUMNS,
    REQUEST_FIELDS,
    require_columns,
)
from stayscope.session import checkpoint_with_total

FOLDS = 3

# Fixed weight of the positive (churn) class, used when classes are not balanced by frequency.
CHURNER_WEIGHT = 1.13

# Maximum number of distinct values to rank in a single task.
FEW_SPELLINGS = 10_000


def index_by_frequency(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Index a column's values from 0 by descending frequency, breaking ties lexicographically.

    Free text has unbounded cardinality, so large sets of values are ranked across range slices.
    """
    grouped_df = df.groupBy(*group_cols, column).agg(F.expr("count(*) AS n_rows"))
    counts, cardinality = checkpoint_with_total(grouped_df)
    order_by = ["-n_rows", column]
    if cardinality > FEW_SPELLINGS:
        ranked_df = (
            build_ordered_groups(counts, group_cols, order_by)
            .running_totals("n_rows")
            .numbered()
            .rows()
        )
    else:
        group_window = Window.partitionBy(*group_cols)
        position = F.row_number().over(group_window.orderBy(*map(F.expr, order_by)))
        window_cols = {
            "n_rows_total": F.sum("n_rows").over(group_window),
            "position": position,
        }
        ranked_df = counts.coalesce(1).withColumns(window_cols)
    return ranked_df.selectExpr(
        *group_cols,
        column,
        "n_rows",
        "n_rows / n_rows_total AS share",
        "int(position - 1) AS frequency_code",
    )


def fit_gender_codes(df: DataFrame) -> DataFrame:
    """Fit a frequency-based ``gender_index`` for each gender, separately per split if present."""
    split_keys = get_split_keys(df)
    codes = index_by_frequency(df, "gender", split_keys)
    return codes.selectExpr(
        *split_keys, "gender", "double(frequency_code) AS gender_index"
    )


def with_gender_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the fitted gender codes. Unseen genders get null."""
    encoded_df = join_lookup(df, codes, [*get_split_keys(codes), "gender"])
    return encoded_df.select(*df.columns, "gender_index")


def with_plan_codes(df: DataFrame) -> DataFrame:
    """Add the fixed codes for subscription type and contract length. Unknown levels get null."""
    return df.withColumns(
        {
            f"{name}_index": encode_category(name)
            for name in ("subscription_type", "contract_length")
        }
    )


def with_form_codes(df: DataFrame) -> DataFrame:
    """Add the three category codes using the form's fixed encoding, which needs no fitting."""
    return with_plan_codes(df.withColumn("gender_index", encode_form_gender()))


def with_form_requests(customers: DataFrame) -> DataFrame:
    """Add the codes and JSON request ``body`` the form would send, or a validation ``error``."""
    has_unknown_level = F.expr(
        "subscription_type_index IS NULL OR contract_length_index IS NULL"
    )
    error = F.when(has_unknown_level, "unknown_level").when(
        ~has_numeric_attributes(), "missing_number"
    )
    validated_df = with_form_codes(customers).withColumn("error", error)
    return validated_df.withColumn(
        "body", F.when(F.isnull("error"), build_request_body())
    )


def summarize_category_levels(df: DataFrame) -> DataFrame:
    """List each categorical column's distinct values with frequency codes and any fixed codes."""
    split_keys = get_split_keys(df)
    unpivoted_df = df.unpivot(
        split_keys, list(CATEGORICAL_COLUMNS), "attribute_name", "level_name"
    )
    fixed_codes = [
        F.when(F.col("attribute_name") == name, encode_category(name, "level_name"))
        for name in CATEGORICAL_COLUMNS
    ]
    codes = index_by_frequency(
        unpivoted_df, "level_name", [*split_keys, "attribute_name"]
    )
    return codes.withColumn("form_code", F.coalesce(*fixed_codes))


def build_feature_table(df: DataFrame) -> DataFrame:
    """Select the row key, features in fixed order, and label. One-hot encoding drops no level."""
    require_columns(df, RECORD_COLUMNS)
    return df.select(*get_split_keys(df), "row_key", *feature_columns(), LABEL)


def decode_one_hot_features(features: DataFrame) -> DataFrame:
    """Invert ``build_feature_table``. A category is null unless exactly one indicator is set."""
    require_columns(features, [*FEATURES, LABEL])

    def decode_level(category: str) -> Column:
        indicators = {
            name: level
            for name, (source_col, level) in INDICATORS.items()
            if source_col == category
        }
        levels = [F.when(F.col(name) == 1, level) for name, level in indicators.items()]
        return F.when(sum(map(F.abs, indicators)) == 1, F.coalesce(*levels))

    return features.withColumns(
        {name: decode_level(name) for name in CATEGORICAL_COLUMNS}
    ).drop(*INDICATORS)


def decode_category_codes(encoded_df: DataFrame, gender_codes: DataFrame) -> DataFrame:
    """Decode the three category codes back into levels. Codes with no known level become null.

    Gender codes are fitted to the data, so they are decoded using the saved ``gender_codes``.
    """
    require_columns(encoded_df, REQUEST_FIELDS)
    known_genders = gender_codes.filter(
        F.col("gender").isin(*CATEGORY_LEVELS["gender"])
    ).collect()
    gender_cases = [
        F.when(F.col("gender_index") == row.gender_index, row.gender)
        for row in known_genders
    ]
    levels = {name: level_name(name) for name in CATEGORICAL_COLUMNS}
    levels["gender"] = F.coalesce(*gender_cases, F.lit(None).cast("string"))
    return encoded_df.withColumns(levels).drop(
        *(f"{name}_index" for name in CATEGORICAL_COLUMNS)
    )


def compute_balanced_weights(class_sizes: Sequence[float]) -> list[float]:
    """Compute per-class row weights so that each class gets half of the total weight."""
    return [sum(class_sizes) / (2 * size) if size else 0.0 for size in class_sizes]


def class_weight(weights: Sequence[float]) -> Column:
    """Return each row's class weight, given ``weights`` ordered as (non-churn, churn)."""
    return F.when(F.col(LABEL) == 1, float(weights[1])).otherwise(float(weights[0]))


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add each usable row's ``balanced_weight`` and its fixed ``positive_weight``."""
    class_sizes = df.selectExpr("count_if(churn = 0)", "count_if(churn = 1)").first()
    return df.withColumns(
        {
            "balanced_weight": class_weight(compute_balanced_weights(class_sizes)),
            "positive_weight": class_weight([1.0, CHURNER_WEIGHT]),
        }
    )


def with_stratified_folds(df: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add ``fold`` by splitting each class, ordered by ``row_key``, into contiguous blocks."""
    numbered_df = build_ordered_groups(df, [LABEL], ["row_key"]).numbered().rows()
    return numbered_df.select(*df.columns, block_number(num_folds).alias("fold"))
