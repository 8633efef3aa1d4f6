"""Score tables from their raw columns. Invalid rows get an error instead of failing the job."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.metrics import (
    DECISION_THRESHOLD,
    predicted_class,
    safe_divide,
    verdict,
)
from stayscope.functions.values import form_refuses, form_validation_error, is_complete
from stayscope.models.model import ChurnModel, probability, probability_array
from stayscope.operators.curves import roc_area, roc_points, roc_steps
from stayscope.operators.evaluation import confusion_cells
from stayscope.operators.joins import join_lookup
from stayscope.operators.predictions import get_scored_predictions
from stayscope.schema import ATTRIBUTES
from stayscope.session import checkpointed, repartition_evenly
from stayscope.sources.saved_models import (
    GROUP_NODES,
    iter_model_groups,
    assign_model_numbers,
)


def find_form_violations(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per value failing form validation, with ``attribute_name`` and ``reason``."""
    invalid_rows = df.filter(reduce(or_, map(form_refuses, ATTRIBUTES)))
    reasons = invalid_rows.select(
        *keep, *(form_validation_error(name).alias(name) for name in ATTRIBUTES)
    )
    return reasons.unpivot(list(keep), None, "attribute_name", "reason").dropna(
        subset=["reason"]
    )


def with_scores(df: DataFrame, model: ChurnModel) -> DataFrame:
    """Add ``probability`` and ``prediction`` to complete rows."""
    scores = df.withColumn("probability", probability(df.sparkSession, model))
    return scores.withColumn("prediction", predicted_class())


def with_responses(validated: DataFrame, model: ChurnModel) -> DataFrame:
    """Add response columns to validated rows, scoring only those whose ``error`` is null."""
    success = F.isnull("error")
    responses = validated.select(
        *(name for name in validated.columns if name != "error"),
        success.alias("success"),
        "error",
        F.when(success, probability(validated.sparkSession, model)).alias(
            "probability"
        ),
    )
    return responses.withColumns(
        {"prediction": predicted_class(), "verdict": verdict()}
    )


def score_customers(customers: DataFrame, model: ChurnModel) -> DataFrame:
    """Score rows that pass form validation; for the rest, list invalid attributes in ``error``."""
    invalid_attributes = [F.when(form_refuses(name), name) for name in ATTRIBUTES]
    error = F.nullif(F.concat_ws(",", *invalid_attributes), F.lit(""))
    validated = customers.withColumns({"run_id": F.lit(model.run_id), "error": error})
    return with_responses(validated, model)


def score_with_models(df: DataFrame, models: Sequence[ChurnModel]) -> DataFrame:
    """Return one row per complete input row and model, replacing attributes with ``probability``.

    ``churn_votes`` counts the models that predict churn for the row. It is computed before the
    score array is exploded to avoid a shuffle.
    """

    def lookup_model_field(name: str) -> Column:
        values = F.lit([getattr(model, name) for model in models]).cast("array<string>")
        return F.get(values, "model_no").alias(name)

    return (
        repartition_evenly(df, "row_key")
        .withColumn("scores", probability_array(df.sparkSession, models))
        .withColumn(
            "churn_votes",
            F.expr(f"size(filter(scores, score -> score > {DECISION_THRESHOLD}D))"),
        )
        .selectExpr("*", "posexplode(scores) AS (model_no, probability)")
        .select("*", lookup_model_field("run_id"), lookup_model_field("model_name"))
        .drop("scores", *ATTRIBUTES)
    )


def score_with_saved_models(
    df: DataFrame, saved_models: DataFrame, max_nodes: int = GROUP_NODES
) -> DataFrame:
    """Apply ``score_with_models`` using a table of saved models.

    ``model_no`` matches the numbering from ``assign_model_numbers``. If the models are too large
    to distribute at once, each group's scores are checkpointed before the next group is scored.
    """
    group_scores, model_offset = [], 0
    for models in iter_model_groups(saved_models, max_nodes):
        if group_scores:
            group_scores[-1] = checkpointed(group_scores[-1])
        scores = score_with_models(df, models)
        group_scores.append(
            scores.withColumn("model_no", scores.model_no + model_offset)
        )
        model_offset += len(models)
    if len(group_scores) == 1:
        return group_scores[0]
    total_votes = F.sum(predicted_class()).over(Window.partitionBy("row_key"))
    return reduce(DataFrame.union, group_scores).withColumn(
        "churn_votes", total_votes.cast("int")
    )


def compare_models(customers: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Score every complete customer row with every model, ignoring labels."""
    scores = score_with_saved_models(customers.filter(is_complete()), saved_models)
    return scores.withColumn("prediction", predicted_class()).select(
        "run_id", "row_key", "model_name", "probability", "prediction", "churn_votes"
    )


def compute_confusion_counts_by_model(
    df: DataFrame, saved_models: DataFrame
) -> DataFrame:
    """Compute each model's confusion matrix counts on labelled, complete rows."""
    confusion_counts = confusion_cells(
        score_with_saved_models(checkpointed(df), saved_models), ["run_id"]
    )
    model_names = saved_models.select("run_id", "model_name").distinct()
    return model_names.join(confusion_counts, "run_id", "left").fillna(0)


def compute_auc_by_model(df: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Compute each model's exact ROC AUC on labelled, complete rows."""
    scores = score_with_saved_models(checkpointed(df), saved_models)
    return roc_area(roc_steps(scores, ["run_id", "model_name"]))


def compute_roc_curve_by_model(
    df: DataFrame, saved_models: DataFrame, decimals: int = 9
) -> DataFrame:
    """Compute each model's exact ROC points on labelled, complete rows.

    Empty input yields only the origin for each model. Probabilities are rounded so that scores
    differing only by floating-point summation order share a point. They are scaled to whole
    numbers, which compress well in shuffles; this is exact for up to 15 decimals.
    """
    df = checkpointed(df)
    model_cols = ["run_id", "model_name"]
    scale = 10.0**decimals
    scores = score_with_saved_models(df, saved_models)
    rounded = scores.withColumn(
        "probability", F.rint(F.round("probability", decimals) * scale)
    )
    # Model numbers order the curves consecutively on one sort key and avoid shuffling names.
    steps = roc_steps(rounded, ["model_no"], along=f"model_no - probability / {scale}D")
    points = roc_points(steps).withColumn("threshold", F.col("threshold") / scale)
    points = join_lookup(points, assign_model_numbers(saved_models), ["model_no"])
    if df.isEmpty():
        origins = saved_models.selectExpr(
            *model_cols, "0L AS point_no", "0L AS fp", "0L AS tp"
        )
        points = points.unionByName(origins.distinct(), allowMissingColumns=True)
    return points.select(
        "run_id", "point_no", "model_name", "threshold", "fp", "tp", "fpr", "tpr"
    )


def summarize_prediction_changes(log: DataFrame, model: ChurnModel) -> DataFrame:
    """Summarise how each deployed model's logged predictions would change under ``model``."""
    new_probability = probability(log.sparkSession, model).alias("new_probability")
    # Score first so that deduplication shuffles one probability instead of ten attributes.
    rescored = get_scored_predictions(
        log.filter(is_complete()), "churn", new_probability
    )
    old_class = predicted_class().alias("old")
    new_class = predicted_class("new_probability").alias("new")
    predictions = rescored.select("*", old_class, new_class)
    return predictions.groupBy("model_name").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(old = new) AS n_same"),
        F.expr("count_if(old < new) AS n_to_churn"),
        F.expr("count_if(old > new) AS n_to_stay"),
        F.expr("avg(abs(new_probability - probability)) AS mean_abs_change"),
        safe_divide("count_if(churn = 1 AND old = 1)", "count_if(churn = 1)").alias(
            "old_recall"
        ),
        safe_divide("count_if(churn = 1 AND new = 1)", "count_if(churn = 1)").alias(
            "new_recall"
        ),
    )
