"""Regression metrics for demand predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cellcast.operators.reshape import unpivot_levels

ERROR_SEGMENTS = ("hour", "roadtype", "weather", "geohash_prefix_4")


def compute_regression_metrics(
    df: DataFrame, prediction_cols: Sequence[str], label_col: str = "demand"
) -> DataFrame:
    """Compute (``model``, ``scored_rows``, ``rmse``, ``mae``, ``r2``) per prediction column in a single aggregation.

    Labels and predictions must not be null. A constant label has zero variance, so ``r2`` is 1 for a perfect
    prediction and 0 otherwise. Metrics are null for empty input.
    """

    def build_metrics_sql(prediction_col: str) -> str:
        error = f"({prediction_col} - {label_col})"
        mse = f"avg({error} * {error})"
        r2 = f"IF(min({label_col}) = max({label_col}), double({mse} = 0), 1 - try_divide({mse}, var_pop({label_col})))"
        return f"""struct('{prediction_col}' AS model, count(*) AS scored_rows,
                          sqrt({mse}) AS rmse, avg(abs({error})) AS mae, {r2} AS r2)"""

    return df.selectExpr(
        f"array({', '.join(map(build_metrics_sql, prediction_cols))}) AS models"
    ).selectExpr("inline(models)")


def compute_error_by_segment(
    df: DataFrame, prediction_col: str, segments: Sequence[str] = ERROR_SEGMENTS
) -> DataFrame:
    """Compute the row count, RMSE, MAE and bias of a prediction column for each level of the ``segments`` columns."""
    errors_df = unpivot_levels(
        df.withColumn("error", expr(f"{prediction_col} - demand")),
        segments,
        keep=["error"],
    )
    return errors_df.groupBy("column_name", "level").agg(
        expr("count(*) AS scored_rows"),
        expr("sqrt(avg(error * error)) AS rmse"),
        expr("avg(abs(error)) AS mae"),
        expr("avg(error) AS bias"),
    )
