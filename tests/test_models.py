"""Test model error on held-out days and the invariants of model outputs."""

from dataclasses import replace

import numpy as np
import pytest
from cellcast.models.linear import LinearModel
from cellcast.models.training import predict
from cellcast.plans import features_sql
from cellcast.schema import FORECAST_FEATURES
from tests.support import run_sql


def rmse(prediction, demand):
    return np.sqrt(np.mean((prediction - demand) ** 2))


def load_labelled_rows(data_dir):
    query = """
        SELECT row_index, day_no, coalesce(day_no, (SELECT median(day_no) FROM train_readings)) AS day, demand
        FROM train_readings WHERE isfinite(demand)"""
    return run_sql(data_dir, query).to_pandas()


def check_holdout_predictions(result, data_dir):
    labelled_pdf = load_labelled_rows(data_dir)
    expected = labelled_pdf[labelled_pdf.day == 49].drop_duplicates("row_index")
    assert sorted(zip(result.row_index, result.demand)) == sorted(
        zip(expected.row_index, expected.demand)
    )
    assert result.prediction.between(0, 1).all()
    assert rmse(result.prediction, result.demand) <= 0.9 * rmse(
        labelled_pdf[labelled_pdf.day == 48].demand.mean(), result.demand
    )


def check_validation(result, data_dir):
    labelled_pdf = load_labelled_rows(data_dir)
    report = result.set_index("model")
    fit_pdf = labelled_pdf[labelled_pdf.day == 48]
    validation_pdf = labelled_pdf[labelled_pdf.day == 49]
    base_models = report.drop("blend")
    assert list(base_models.index) == ["deep", "sampled", "plain"]
    assert set(zip(report.fit_rows, report.scored_rows)) == {
        (len(fit_pdf), len(validation_pdf))
    }
    assert np.allclose(
        report.baseline_rmse, rmse(fit_pdf.demand.mean(), validation_pdf.demand)
    )
    assert base_models.weight.sum() == pytest.approx(1) and np.allclose(
        base_models.weight * 50, (base_models.weight * 50).round()
    )
    assert report.rmse["blend"] <= base_models.rmse.min() + 1e-12
    assert (report.mae <= report.rmse).all() and (
        report.rmse <= 0.9 * report.baseline_rmse
    ).all()


def check_test_predictions(result, data_dir):
    history_pdf = (
        run_sql(data_dir, features_sql.HISTORY_FEATURES_SQL)
        .to_pandas()
        .query("is_train == 0")
    )
    predictions = result.set_index("row_index").loc[history_pdf.row_index]
    assert len(result) == len(history_pdf) and not predictions.T.duplicated().any()
    for column in predictions:
        assert predictions[column].between(0, 1).all()
        assert np.corrcoef(predictions[column], history_pdf.hist_geo_hour)[0, 1] >= 0.5


def check_importance(result, data_dir):
    assert sorted(result.feature) == sorted(FORECAST_FEATURES) and list(
        result.rank_no
    ) == list(range(1, 57))
    assert (
        result.importance.is_monotonic_decreasing
        and result.importance.sum() == pytest.approx(1)
    )
    assert result.feature[:10].str.match("hist_geo|geohash_target_mean").any()


def check_splits(result, expected_splits):
    assert list(result.iloc[:, 0]) == list(expected_splits)
    for row, (fit_pdf, holdout_pdf) in zip(
        result.itertuples(), expected_splits.values(), strict=True
    ):
        assert (row.fit_rows, row.scored_rows) == (len(fit_pdf), len(holdout_pdf))
        assert row.baseline_rmse == pytest.approx(
            rmse(fit_pdf.demand.mean(), holdout_pdf.demand)
        )
    assert result.rmse.mean() <= 0.9 * result.baseline_rmse.mean()


def check_cross_validation(result, data_dir):
    labelled_pdf = load_labelled_rows(data_dir).merge(
        run_sql(data_dir, features_sql.DAY_FOLDS_SQL).to_pandas(), on="day_no"
    )
    check_splits(
        result,
        {
            fold: (labelled_pdf[labelled_pdf.fold != fold], holdout_pdf)
            for fold, holdout_pdf in labelled_pdf.groupby("fold")
        },
    )


def check_backtest(result, data_dir):
    labelled_pdf = load_labelled_rows(data_dir)
    check_splits(
        result,
        {
            day: (labelled_pdf[labelled_pdf.day_no < day], holdout_pdf)
            for day, holdout_pdf in list(labelled_pdf.groupby("day_no"))[1:]
        },
    )


@pytest.fixture
def curve(spark):
    """Return data with an all-null feature and demand that is linear in ``x`` and out of range at both ends."""
    return spark.range(400).selectExpr(
        "id AS row_index",
        "48 AS day",
        "0 AS fold",
        "sin(id) AS x",
        "double(NULL) AS blank",
        "0.5 + x AS demand",
    )


def test_linear_model_converges_to_least_squares_or_raises(spark):
    train_df = spark.range(2000).selectExpr(
        "sin(id) AS x",
        "x + 0.1 * cos(3 * id) AS twin",
        "int(sqrt(id)) AS cell",
        "0.5 + 0.1 * twin + 0.2 * cos(cell) + hash(id) / 3e10 AS demand",
    )
    scored_pdf = (
        LinearModel.fit(train_df, ["x", "twin"], ["cell"], penalty=0)
        .predict(train_df)
        .toPandas()
    )
    design_matrix = np.column_stack(
        [scored_pdf.x, scored_pdf.twin, np.eye(45)[scored_pdf.cell]]
    )
    assert (
        np.abs(
            design_matrix @ np.linalg.lstsq(design_matrix, scored_pdf.demand)[0]
            - scored_pdf.prediction
        ).max()
        < 1e-4
    )
    with pytest.raises(RuntimeError, match="not converged"):
        LinearModel.fit(train_df, ["x", "twin"], ["cell"], max_steps=2)


def test_linear_model_learns_per_category_effects(spark):
    train_df = spark.range(3000).selectExpr(
        "sin(id) AS x",
        "5 AS constant",
        "int(id % 30) AS cell",
        "int(id % 7) AS road",
        "0.4 + 0.1 * x + 0.2 * cos(7 * cell) + IF(road = 3, 0.2, 0) AS demand",
    )
    model = LinearModel.fit(train_df, ["x", "constant"], ["cell", "road"])
    scored_pdf = model.predict(
        train_df.selectExpr("* EXCEPT (constant)", "-80 AS constant")
    ).toPandas()
    assert rmse(scored_pdf.prediction, scored_pdf.demand) < 0.01

    unseen_pdf = model.predict(
        train_df.selectExpr("* EXCEPT (cell)", "cell + 30 AS cell")
    ).toPandas()
    assert (
        rmse(
            unseen_pdf.prediction,
            0.4 + 0.1 * unseen_pdf.x + 0.2 * (unseen_pdf.road == 3),
        )
        < 0.02
    )


def test_linear_model_converges_quickly_with_nested_categories_and_collinear_features(
    spark,
):
    train_df = spark.range(4000).selectExpr(
        "sin(id) AS x",
        "x + 0.01 * cos(3 * id) AS twin",
        "int(id % 200) AS cell",
        "int(cell DIV 10) AS area",
        "cos(cell) + 0.01 * sin(7 * id) AS cell_mean",
        "0.5 + 5 * (twin - x) + 0.1 * cell_mean + 0.1 * sin(area) + hash(id) / 3e10 AS demand",
    )
    numeric_columns = ["x", "twin", "cell_mean"]
    scored_pdf = (
        LinearModel.fit(train_df, numeric_columns, ["cell", "area"], max_steps=25)
        .predict(train_df)
        .toPandas()
    )
    design_matrix = np.column_stack(
        [
            scored_pdf[numeric_columns],
            np.eye(200)[scored_pdf.cell],
            np.eye(20)[scored_pdf.area],
        ]
    )
    design_matrix = (design_matrix - design_matrix.mean(axis=0)) / design_matrix.std(
        axis=0, ddof=1
    )
    ridge_penalty = np.eye(design_matrix.shape[1]) / scored_pdf.demand.std()
    expected = scored_pdf.demand.mean() + design_matrix @ np.linalg.solve(
        design_matrix.T @ design_matrix + ridge_penalty,
        design_matrix.T @ scored_pdf.demand,
    )
    assert np.abs(expected - scored_pdf.prediction).max() < 1e-6
