"""Views of the prediction log, which contains exact duplicates, invalid scores and unknown labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.metrics import (
    DECISION_THRESHOLD,
    has_valid_probability,
    verdict,
)
from stayscope.functions.values import has_label, encode_category
from stayscope.operators.ordering import top_n_per_group

SCORE_COLUMNS = ("prediction_id", "model_name", "scored_at", "probability")


def deduplicate_predictions(log_df: DataFrame, *columns) -> DataFrame:
    """Return one row per prediction, with ``prediction_id`` and the given columns.

    Rows with the same id are exact duplicates, so ``distinct`` is sufficient. It partially
    deduplicates before the shuffle and shuffles only the requested columns.
    """
    return log_df.select("prediction_id", *columns).distinct()


def get_scored_predictions(log_df: DataFrame, *columns) -> DataFrame:
    """Return the id, model, probability and given columns of predictions with a valid score."""
    return deduplicate_predictions(
        log_df.filter(has_valid_probability()), "model_name", "probability", *columns
    )


def get_labelled_predictions(log_df: DataFrame, *columns) -> DataFrame:
    """Return scored predictions whose outcome is known, with ``churn`` and the given columns."""
    return get_scored_predictions(log_df.filter(has_label()), "churn", *columns)


def _latest_prediction_agg(*columns: str):
    return F.max(F.struct("scored_at", "prediction_id", *columns)).alias("latest")


def merge_customer_scores(scores: DataFrame) -> DataFrame:
    """Merge score rows into one row per customer. The result does not depend on merge order."""
    merged_df = scores.groupBy("customerid").agg(
        _latest_prediction_agg("model_name", "probability"),
        F.sum("n_predictions").alias("n_predictions"),
        F.min("first_scored_at").alias("first_scored_at"),
    )
    return merged_df.select(
        "customerid",
        *(f"latest.{name}" for name in SCORE_COLUMNS),
        verdict("latest.probability").alias("verdict"),
        "n_predictions",
        "first_scored_at",
    )


def customer_scores(predictions: DataFrame) -> DataFrame:
    """Return each customer's latest prediction, prediction count and first scoring time.

    The input must already be deduplicated.
    """
    return merge_customer_scores(
        predictions.selectExpr(
            "*", "1L AS n_predictions", "scored_at AS first_scored_at"
        )
    )


def get_top_risk_customers(log_df: DataFrame, limit_per_segment: int = 50) -> DataFrame:
    """Return the highest-risk customers per subscription and contract, based on latest score."""
    segment_cols = ["subscription_type", "contract_length"]
    latest_df = (
        log_df.filter(has_valid_probability())
        .dropna(subset=["customerid"])
        .groupBy("customerid")
        .agg(_latest_prediction_agg("model_name", "probability", *segment_cols))
        .select("customerid", "latest.*")
    )
    at_risk_df = latest_df.filter(F.col("probability") > DECISION_THRESHOLD)
    for category in segment_cols:
        at_risk_df = at_risk_df.filter(encode_category(category).isNotNull())
    ranked_df = top_n_per_group(
        at_risk_df,
        segment_cols,
        [F.desc("probability"), "customerid"],
        limit_per_segment,
    )
    return ranked_df.select(*segment_cols, "place", "customerid", *SCORE_COLUMNS)


def summarize_traffic_approx(
    predictions: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Count rows exactly; estimate distinct customers and score deciles with fixed-size sketches."""
    deciles = F.percentile_approx("probability", [0.1, 0.5, 0.9], accuracy=1_000)
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customerid", lgConfigK=15)).alias(
            "n_customers"
        ),
        *(deciles[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])),
    )
