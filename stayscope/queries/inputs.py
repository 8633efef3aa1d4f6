"""Shared query inputs and their equivalent DuckDB SQL fragments."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.models.model import ChurnModel
from stayscope.operators.cleaning import get_usable_rows
from stayscope.plans.selection import load_best_model
from stayscope.schema import (
    ATTRIBUTES,
    INDICATORS,
    CATEGORY_LEVELS,
    NUMERIC_COLUMNS,
    RECORD_COLUMNS,
)
from stayscope.sources.tables import read_table

PRODUCTION_EXPERIMENT = "churn_prod"

RECORD_SQL = ", ".join(RECORD_COLUMNS)
HAS_NUMBERS_SQL = " AND ".join(
    f"coalesce(isfinite({name}::DOUBLE), false)" for name in NUMERIC_COLUMNS
)
KNOWN_LEVELS_SQL = " AND ".join(
    f"{name} IN {levels}" for name, levels in CATEGORY_LEVELS.items()
)
COMPLETE_SQL = f"{HAS_NUMBERS_SQL} AND {KNOWN_LEVELS_SQL}"
FILLED_SQL = " AND ".join(
    [HAS_NUMBERS_SQL, *(f"{name} IS NOT NULL" for name in (*CATEGORY_LEVELS, "churn"))]
)
FEATURE_SQL = {name: name for name in NUMERIC_COLUMNS} | {
    name: f"({category} = '{level}')::INT"
    for name, (category, level) in INDICATORS.items()
}

SPLITS_SQL = """(
    SELECT 'train' AS split, * FROM churn_train UNION ALL SELECT 'test', * FROM churn_test)"""
CLEANED_SQL = f"""(
    SELECT * FROM {SPLITS_SQL} WHERE {FILLED_SQL}
    QUALIFY row_key = min(row_key) OVER (PARTITION BY split, {RECORD_SQL}))"""
USABLE_SQL = (
    f"(SELECT * FROM {CLEANED_SQL} WHERE {KNOWN_LEVELS_SQL} AND churn IN (0, 1))"
)

PREDICTIONS_SQL = """(
    SELECT DISTINCT *,
           (scored_at AT TIME ZONE 'UTC')::DATE AS score_day,
           date_trunc('week', scored_at AT TIME ZONE 'UTC')::DATE AS week_start,
           (probability > 0.5)::INT AS prediction
    FROM prediction_log)"""
SCORED_SQL = f"(SELECT * FROM {PREDICTIONS_SQL} WHERE probability BETWEEN 0 AND 1)"
LABELLED_SQL = f"(SELECT * FROM {SCORED_SQL} WHERE churn IN (0, 1))"

CELLS_SQL = """
    count(*) FILTER (churn = 1 AND prediction = 1) AS tp,
    count(*) FILTER (churn = 0 AND prediction = 1) AS fp,
    count(*) FILTER (churn = 0 AND prediction = 0) AS tn,
    count(*) FILTER (churn = 1 AND prediction = 0) AS fn"""
METRICS_SQL = """
    coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""
RATIOS_SQL = """
    coalesce((tp + fn) / nullif(tp + fp + tn + fn, 0), 0) AS actual_ratio,
    coalesce((tp + fp) / nullif(tp + fp + tn + fn, 0), 0) AS predicted_ratio"""


def finite_sql(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def code_sql(category: str) -> str:
    return f"(list_position({list(CATEGORY_LEVELS[category])}, {category}) - 1)::INT"


PLAN_CODES_SQL = f"""{code_sql("subscription_type")} AS subscription_type_index,
    {code_sql("contract_length")} AS contract_length_index"""

RUNS_SQL = f"""(
    SELECT * REPLACE ({finite_sql("accuracy", "precision_score", "recall", "f1_score")})
    FROM experiment_runs)"""
BY_RECALL_SQL = "recall DESC NULLS LAST, started_at DESC, run_id"


def read_usable_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return get_usable_rows(read_table(spark, data_dir, f"churn_{split}"))


def read_model_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the experiment runs and saved models tables."""
    runs = read_table(spark, data_dir, "experiment_runs")
    return runs, read_table(spark, data_dir, "saved_models")


def load_production_model(spark: SparkSession, data_dir: str) -> ChurnModel:
    """Load the saved model from the production experiment's best run by recall."""
    return load_best_model(*read_model_history(spark, data_dir), PRODUCTION_EXPERIMENT)


PRODUCTION_MODEL_SQL = f"""(
    SELECT saved_models.* FROM saved_models JOIN {RUNS_SQL} USING (run_id)
    WHERE experiment = '{PRODUCTION_EXPERIMENT}' ORDER BY {BY_RECALL_SQL} LIMIT 1)"""


def probabilities_sql(rows_sql: str, key_column: str, models_sql: str) -> str:
    """Build a subquery that scores complete rows with each saved model.

    The subquery returns the key column, ``run_id`` and ``probability``.
    """
    features_sql = ", ".join(
        f"{sql}::DOUBLE AS {name}" for name, sql in FEATURE_SQL.items()
    )
    return f"""(
    WITH RECURSIVE
    model AS {models_sql},
    term AS (SELECT run_id, unnest(terms, recursive := true) FROM model),
    node AS (SELECT run_id, unnest(nodes, recursive := true) FROM model),
    scaled AS (
        SELECT id, term.*, (x - center) / spread AS z
        FROM (SELECT {key_column} AS id, {features_sql} FROM {rows_sql})
             UNPIVOT (x FOR feature IN ({", ".join(FEATURE_SQL)}))
        JOIN term USING (feature)),
    linear AS (
        SELECT id, run_id, sum(weight * z + square_weight * z * z) AS margin
        FROM scaled GROUP BY ALL),
    walk AS (
        SELECT id, run_id, tree_no, node_no FROM linear JOIN node USING (run_id) WHERE node_no = 0
        UNION ALL
        SELECT id, run_id, tree_no, CASE WHEN z <= threshold THEN left_no ELSE right_no END
        FROM walk JOIN node USING (run_id, tree_no, node_no)
                  JOIN scaled USING (id, run_id, feature)),
    leaves AS (
        SELECT id, run_id, sum(leaf_value) AS total, avg(leaf_value) AS mean
        FROM walk JOIN node USING (run_id, tree_no, node_no) GROUP BY ALL)
    SELECT id AS {key_column}, run_id,
           CASE link_kind WHEN 'mean' THEN mean
                ELSE 1 / (1 + exp(least(-(intercept + margin + coalesce(total, 0)), 700)))
           END AS probability
    FROM linear JOIN model USING (run_id) LEFT JOIN leaves USING (id, run_id))"""


VERDICT_SQL = """(probability > 0.5)::INT AS prediction,
    CASE WHEN probability > 0.5 THEN 'churn' WHEN probability <= 0.5 THEN 'stay' END AS verdict"""


def psi_sql(current_sql: str, group_by: str) -> str:
    """Build a query for the population stability index (PSI) per group and attribute.

    The rows of ``current_sql`` are compared against the training split.
    """
    attributes_sql = ", ".join(
        f"{code_sql(name) if name in CATEGORY_LEVELS else name}::DOUBLE AS {name}"
        for name in ATTRIBUTES
    )
    unpivot_sql = f"UNPIVOT (x FOR attribute_name IN ({', '.join(ATTRIBUTES)}))"
    bin_index_sql = f"""CASE WHEN attribute_name IN {tuple(CATEGORY_LEVELS)} THEN x::INT
                      ELSE len([edge FOR edge IN edges IF edge < x]) END"""
    proportions_sql = ", ".join(
        f"greatest(avg((bin = {bin_index})::INT), 1e-6)" for bin_index in range(10)
    )
    return f"""
    WITH baseline AS (FROM (SELECT {attributes_sql} FROM {USABLE_SQL} WHERE split = 'train') {unpivot_sql}),
    latest AS (FROM (SELECT {group_by}, {attributes_sql} FROM {current_sql}) {unpivot_sql}),
    deciles AS (
        SELECT attribute_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (SELECT attribute_name, list(x ORDER BY x) AS sorted FROM baseline GROUP BY ALL)),
    expected AS (
        SELECT attribute_name, count(*) AS n_baseline, [{proportions_sql}] AS p
        FROM (SELECT *, {bin_index_sql} AS bin FROM baseline JOIN deciles USING (attribute_name))
        GROUP BY ALL),
    observed AS (
        SELECT {group_by}, attribute_name, count(*) AS n_current, [{proportions_sql}] AS q
        FROM (SELECT *, {bin_index_sql} AS bin FROM latest JOIN deciles USING (attribute_name))
        GROUP BY ALL)
    SELECT {group_by}, attribute_name, n_baseline, n_current,
           list_sum([(q[i] - p[i]) * ln(q[i] / p[i]) FOR i IN range(1, 11)]) AS psi
    FROM observed JOIN expected USING (attribute_name)"""
