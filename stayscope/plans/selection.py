"""Model selection for serving."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.models.model import ChurnModel
from stayscope.operators.runs import SELECTION_METRIC, best_runs
from stayscope.sources.saved_models import load_models


def select_best(
    runs: DataFrame, experiment: str | None = None, metric: str = SELECTION_METRIC
) -> DataFrame:
    """Return the best run of each experiment, or only of ``experiment`` if given.

    Raises ``LookupError`` if the given experiment has no runs.
    """
    if experiment is not None:
        runs = runs.filter(F.col("experiment") == experiment)
        if runs.isEmpty():
            raise LookupError(f"experiment {experiment!r} has no runs")
    return best_runs(runs, metric)


def load_best_model(
    runs: DataFrame,
    saved_models: DataFrame,
    experiment: str,
    metric: str = SELECTION_METRIC,
) -> ChurnModel:
    """Load the experiment's best model of any family, skipping runs without a saved model."""
    candidates = runs.filter(F.col("experiment") == experiment)
    best_run = best_runs(
        candidates.join(saved_models, "run_id", "left_semi"), metric
    ).first()
    if best_run is None:
        raise LookupError(f"experiment {experiment!r} has no run with a saved model")
    (model,) = load_models(saved_models.filter(F.col("run_id") == best_run.run_id))
    return model
