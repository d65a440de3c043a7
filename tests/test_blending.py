"""Tests for regression metrics and blend weights."""

import itertools

import numpy as np
import pytest
from cellcast.operators.metrics import compute_regression_metrics
from cellcast.plans import scoring
from cellcast.plans.scoring_sql import ALIGNED_SCORES_SQL
from cellcast.runtime import create_local_df
from cellcast.schema import SCORE_COLUMNS
from tests.support import index_by_key, run_sql


def create_predictions_df(spark, **columns):
    return create_local_df(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} double" for name in columns),
    )


def test_metrics_match_hand_computed_values(spark):
    row = compute_regression_metrics(
        create_predictions_df(spark, demand=[0.0, 0.5, 1.0], guess=[0.25, 0.5, 0.75]),
        ["guess"],
    ).first()
    assert row[1:] == pytest.approx((3, 0.204124, 0.166667, 0.75), abs=1e-6)


def test_r2_is_one_or_zero_for_constant_demand(spark):
    predictions_df = create_predictions_df(
        spark, demand=[0.1] * 3, exact=[0.1] * 3, close=[0.1, 0.1, 0.11]
    )
    metrics = index_by_key(
        compute_regression_metrics(predictions_df, ["exact", "close"]), "model"
    )
    assert (metrics["exact"].r2, metrics["close"].r2) == (1, 0)


def assert_optimal(weights, residuals):
    """Assert that the weights form a convex combination and shifting weight to any model cannot lower squared error."""
    blend_residuals = residuals @ weights
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert (residuals.T @ blend_residuals).min() >= (
        blend_residuals @ blend_residuals
    ) * (1 - 1e-9)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_refined_weights_are_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores_pdf = run_sql(data_dir, ALIGNED_SCORES_SQL).to_pandas().dropna()
    residuals = (
        scores_pdf[list(SCORE_COLUMNS)].sub(scores_pdf.demand, axis=0).to_numpy()
    )
    *weights, rmse, scored_count = scoring.blend_refine(spark, data_dir).first()
    assert_optimal(np.array(weights), residuals)
    assert (rmse, scored_count) == (
        pytest.approx(np.sqrt(np.mean((residuals @ weights) ** 2))),
        len(scores_pdf),
    )


def test_blend_refine_returns_no_rows_without_scores(spark, empty_dir):
    assert scoring.blend_refine(spark, empty_dir).isEmpty()
