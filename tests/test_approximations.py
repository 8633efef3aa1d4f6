"""Test that sketch-based queries stay within their documented error bounds."""

import numpy as np
import pytest

from stayscope.queries.evaluation import roc_auc_to_date_approx
from stayscope.queries.exploration import describe_approx
from stayscope.queries.inputs import LABELLED_SQL, SCORED_SQL, SPLITS_SQL
from stayscope.queries.monitoring import serving_traffic_approx
from tests.brute_force import auc
from tests.comparison import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_rank_error(
    estimate: float, values: np.ndarray, quantile: float, relative_error: float
) -> None:
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tolerance = relative_error * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_describe_approx_is_within_error_bounds(spark, data_dir):
    splits_pdf = run_sql(f"FROM {SPLITS_SQL}", data_dir).to_pandas()
    rows = describe_approx(spark, data_dir).collect()
    assert len(rows) == 14
    for row in rows:
        values = splits_pdf[splits_pdf.split == row.split][row.attribute_name].to_numpy(
            float
        )
        values = values[np.isfinite(values)]
        assert (row.n_present, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        assert (row.mean_value, row.sd) == pytest.approx(
            (values.mean(), values.std(ddof=1))
        )
        for estimate, quantile in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            assert_within_rank_error(estimate, values, quantile, 0.001)


def test_serving_traffic_approx_is_within_error_bounds(spark, data_dir):
    weekly_groups = (
        run_sql(f"FROM {SCORED_SQL}", data_dir)
        .to_pandas()
        .groupby(["model_name", "week_start"])
    )
    rows = serving_traffic_approx(spark, data_dir).collect()
    assert len(rows) == len(weekly_groups)
    for row in rows:
        week_pdf = weekly_groups.get_group((row.model_name, row.week_start))
        assert row.n_rows == len(week_pdf)
        assert row.n_customers == pytest.approx(
            week_pdf.customerid.nunique(), rel=0.05, abs=2
        )
        for estimate, quantile in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
            assert_within_rank_error(
                estimate, week_pdf.probability.to_numpy(), quantile, 0.005
            )


def test_roc_auc_to_date_approx_is_within_error_bounds(spark, data_dir):
    log_pdf = run_sql(f"FROM {LABELLED_SQL}", data_dir).to_pandas()
    rows = roc_auc_to_date_approx(spark, data_dir).collect()
    assert len(rows) == len(log_pdf.groupby(["model_name", "score_day"]))
    for row in rows:
        history_pdf = log_pdf[
            (log_pdf.model_name == row.model_name)
            & (log_pdf.score_day <= row.score_day)
        ]
        assert (row.n_positive, row.n_negative) == (
            sum(history_pdf.churn),
            sum(1 - history_pdf.churn),
        )
        if row.n_positive and row.n_negative:
            min_auc, max_auc = (
                auc(history_pdf.churn, history_pdf.probability, margin)
                for margin in (0.001, -0.001)
            )
            assert min_auc - 1e-12 <= row.auc <= max_auc + 1e-12
        else:
            assert row.auc is None
