"""Predicted classes, confusion matrices and classification metrics. Churn is class 1."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5


def has_valid_probability() -> Column:
    """Check that the probability is in [0, 1]. NaN fails, as Spark orders it above all numbers."""
    return F.expr("probability >= 0 AND probability <= 1")


def predicted_class(probability_col: str = "probability") -> Column:
    """Return 1 strictly above the decision threshold, so exactly 0.5 predicts no churn."""
    return F.expr(f"int({probability_col} > {DECISION_THRESHOLD}D)")


def verdict(probability_col: str = "probability") -> Column:
    """Return the predicted label, 'churn' or 'stay', or null if the probability is null."""
    return F.expr(
        f"elt(1 + int({probability_col} > {DECISION_THRESHOLD}D), 'stay', 'churn')"
    )


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 if the result is undefined."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def confusion_matrix_counts(probability_col: str = "probability") -> list[Column]:
    """Return aggregate expressions for the four confusion matrix counts."""
    return [
        F.expr(
            f"count_if(churn = 1 AND {probability_col} > {DECISION_THRESHOLD}D) AS tp"
        ),
        F.expr(
            f"count_if(churn = 0 AND {probability_col} > {DECISION_THRESHOLD}D) AS fp"
        ),
        F.expr(
            f"count_if(churn = 0 AND {probability_col} <= {DECISION_THRESHOLD}D) AS tn"
        ),
        F.expr(
            f"count_if(churn = 1 AND {probability_col} <= {DECISION_THRESHOLD}D) AS fn"
        ),
    ]


def quality_metrics() -> list[Column]:
    """Compute accuracy, precision, recall and F1 from confusion matrix counts."""
    return [
        safe_divide("tp + tn", "tp + fp + tn + fn").alias("accuracy"),
        safe_divide("tp", "tp + fp").alias("precision_score"),
        safe_divide("tp", "tp + fn").alias("recall"),
        safe_divide("2 * tp", "2 * tp + fp + fn").alias("f1_score"),
    ]


def churn_ratios() -> list[Column]:
    """Compute the actual and predicted churn rates from confusion matrix counts."""
    return [
        safe_divide("tp + fn", "tp + fp + tn + fn").alias("actual_ratio"),
        safe_divide("tp + fp", "tp + fp + tn + fn").alias("predicted_ratio"),
    ]
