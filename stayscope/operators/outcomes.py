"""Join predictions to the outcomes that billing reports later."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.metrics import predicted_class
from stayscope.functions.times import utc_day
from stayscope.functions.values import has_label
from stayscope.operators.joins import as_of_join, join_lookup
from stayscope.operators.predictions import deduplicate_predictions

# Time window after scoring in which an outcome can label a prediction.
LABEL_HORIZON = timedelta(days=30)

OUTCOME_COLUMNS = ("outcome_id", "customerid", "observed_at", "churn")
_PREDICTION_ORDER = ("scored_at", "prediction_id")
_OUTCOME_ORDER = ("observed_at", "outcome_id")


def filter_valid_outcomes(outcomes: DataFrame) -> DataFrame:
    """Keep outcomes with a customer id and a valid churn label. Duplicates are not removed."""
    return (
        outcomes.filter(has_label())
        .dropna(subset=["customerid"])
        .select(*OUTCOME_COLUMNS)
    )


def filter_by_customers(
    df: DataFrame, batch_df: DataFrame, customer_agg: Column | None = None
) -> DataFrame:
    """Keep the rows whose customer appears in ``batch_df``.

    ``customer_agg`` is a non-null aggregate over a customer's batch rows, added as ``arrived``.
    """
    agg_expr = F.lit(True) if customer_agg is None else customer_agg
    customers = batch_df.groupBy("customerid").agg(agg_expr.alias("arrived"))
    matched_df = join_lookup(df, customers, ["customerid"]).filter(
        "arrived IS NOT NULL"
    )
    return matched_df.drop("arrived") if customer_agg is None else matched_df


def get_affected_labels(labels: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the labels that the given valid outcomes could update, including any they already set.

    A label can be updated by outcomes up to the day of its current outcome or, if it has none,
    the end of its horizon.
    """
    first_outcome_date = F.min(utc_day("observed_at"))
    cutoff_date = F.coalesce(
        utc_day("observed_at"), F.date_add(utc_day("scored_at"), LABEL_HORIZON.days)
    )
    candidates = filter_by_customers(
        labels.filter("label_source != 'log'"), outcomes, first_outcome_date
    )
    return candidates.filter(F.col("arrived") <= cutoff_date).drop("arrived")


def get_logged_labels(log_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated predictions with the label recorded in the log, if any."""
    label = F.when(has_label(), F.col("churn")).alias("churn")
    return deduplicate_predictions(
        log_df, "customerid", "scored_at", label, *extra_cols
    ).selectExpr(
        "*",
        "bigint(NULL) AS outcome_id",
        "IF(churn IS NULL, 'none', 'log') AS label_source",
        "timestamp(NULL) AS observed_at",
    )


def label_changes(labels: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the label rows that the outcomes backfill or correct, with their updated values.

    The earliest outcome within the horizon sets the label, with ties broken by the highest
    ``outcome_id`` (the correction). This also holds across calls, so merge order does not matter.
    """
    joined_df = as_of_join(
        labels.filter("label_source != 'log'"),
        filter_valid_outcomes(outcomes).distinct(),
        "customerid",
        _PREDICTION_ORDER,
        _OUTCOME_ORDER,
        "forward",
        LABEL_HORIZON,
    )
    should_update = """match IS NOT NULL AND (
        observed_at IS NULL
        OR match.observed_at < observed_at
        OR match.observed_at = observed_at AND match.outcome_id > outcome_id)"""
    updates = {
        name: F.col(f"match.{name}") for name in ("churn", "outcome_id", "observed_at")
    }
    updated_df = joined_df.filter(should_update).withColumns(
        updates | {"label_source": F.lit("outcome")}
    )
    return updated_df.drop("match")


def with_last_prediction(outcomes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each outcome to the customer's latest prior prediction and flag if it was correct."""
    joined_df = as_of_join(
        outcomes,
        predictions,
        "customerid",
        _OUTCOME_ORDER,
        _PREDICTION_ORDER,
        "backward",
        LABEL_HORIZON,
    )
    return joined_df.select(
        *OUTCOME_COLUMNS,
        *("match.prediction_id", "match.model_name", "match.probability"),
        (predicted_class("match.probability") == F.col("churn")).alias("is_correct"),
    )
