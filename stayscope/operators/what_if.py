"""Model sensitivity analysis: vary one form input at a time while holding the others fixed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.metrics import DECISION_THRESHOLD
from stayscope.models.model import ChurnModel, probability
from stayscope.operators.quantiles import compute_equal_frequency_edges
from stayscope.schema import ATTRIBUTES, FORM_LIMITS, CATEGORY_LEVELS
from stayscope.session import checkpointed, repartition_evenly


def build_sweep_grid(df: DataFrame) -> dict[str, list[float]]:
    """Return each form input's allowed values, or its deciles if it has no upper bound."""
    unbounded_cols = [name for name, (_, high) in FORM_LIMITS.items() if high is None]
    grid = compute_equal_frequency_edges(df, unbounded_cols, bins=10)
    for name, (low, high) in FORM_LIMITS.items():
        if high is not None:
            grid[name] = list(range(low, high + 1))
    return grid | {
        name: list(range(len(levels))) for name, levels in CATEGORY_LEVELS.items()
    }


def _perturb_attribute(attribute: str) -> Column:
    """Return the row's ``setting`` if this attribute is being swept, else its original value."""
    sweep_value = F.expr(
        f"array{CATEGORY_LEVELS[attribute]}[int(setting)]"
        if attribute in CATEGORY_LEVELS
        else "setting"
    )
    is_swept = F.col("attribute_no") == ATTRIBUTES.index(attribute)
    return F.when(is_swept, sweep_value).otherwise(F.col(attribute))


def compute_response_curves(df: DataFrame, model: ChurnModel) -> DataFrame:
    """Compute mean churn probability and prediction change counts per attribute and setting.

    Input rows must be complete. Each is expanded and scored at every setting within its
    partition, so only per-setting partial aggregates are shuffled afterwards.
    """
    df = checkpointed(df.select("row_key", *ATTRIBUTES))
    grid_sql = ", ".join(
        f"({ATTRIBUTES.index(name)}, {value}D)"
        for name, values in build_sweep_grid(df).items()
        for value in values
    )
    churn_probability = probability(df.sparkSession, model)
    return (
        repartition_evenly(df, "row_key")
        .withColumn("left_before", churn_probability > DECISION_THRESHOLD)
        .selectExpr("*", f"inline(array({grid_sql})) AS (attribute_no, setting)")
        .withColumns({name: _perturb_attribute(name) for name in ATTRIBUTES})
        .withColumn("probability", churn_probability)
        .withColumn("leaves", F.col("probability") > DECISION_THRESHOLD)
        .groupBy(
            F.expr(f"array{ATTRIBUTES}[attribute_no] AS attribute_name"), "setting"
        )
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("avg(probability) AS mean_probability"),
            F.expr("count_if(leaves) AS n_churn"),
            F.expr("count_if(leaves AND NOT left_before) AS n_to_churn"),
            F.expr("count_if(left_before AND NOT leaves) AS n_to_stay"),
        )
    )
