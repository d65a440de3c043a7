"""Utilities for training, scoring and evaluating MLlib models on a feature matrix."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.base import PredictionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cellcast.functions.numbers import clip, double
from cellcast.operators.metrics import compute_regression_metrics
from cellcast.operators.skew import Sharding
from cellcast.runtime import checkpoint

VECTOR_COL = "feature_vector"
LABEL_COL = "label"

# One row in _HOLDOUT_MODULUS, selected by a hash of its id, is held out to tune the number of boosting rounds.
HOLDOUT_COL = "set_aside"
_HOLDOUT_MODULUS = 5

# Training runs thousands of short jobs, in which every partition shuffles a full histogram per tree node regardless of
# its row count. Partitions are therefore filled before more are added, one full wave of tasks at a time.
_MIN_PARTITION_ROWS = 40_000
_MAX_PARTITION_ROWS = 1_000_000
_WAVE_PARTITIONS = 12


class HoldoutErrors(NamedTuple):
    """Error metrics for a model trained on ``fit_rows`` rows and evaluated on ``scored_rows`` holdout rows."""

    fit_rows: int
    scored_rows: int
    rmse: float | None
    mae: float | None
    r2: float | None
    baseline_rmse: float | None


HOLDOUT_ERRORS_SCHEMA = "fit_rows bigint, scored_rows bigint, rmse double, mae double, r2 double, baseline_rmse double"


def _require_rows(row_count: int) -> None:
    if row_count == 0:
        raise ValueError("There are no labelled readings to fit a model on.")


def training_partition_count(row_count: int) -> int:
    """Return the training partition count. MLlib samples per partition, so it must not depend on the cluster."""
    _require_rows(row_count)
    num_waves = math.ceil(row_count / (_WAVE_PARTITIONS * _MAX_PARTITION_ROWS))
    return min(num_waves * _WAVE_PARTITIONS, math.ceil(row_count / _MIN_PARTITION_ROWS))


def filter_labelled(
    features_df: DataFrame, day: int | None = None, label_col: str = "demand"
) -> DataFrame:
    """Return the rows with a non-null label, optionally for a single day. Test rows are unlabelled."""
    labelled_df = features_df.where(f"{label_col} IS NOT NULL")
    return labelled_df if day is None else labelled_df.where(f"day = {day}")


def assemble_features(features_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble the feature vector, filling nulls with 0. A feature is null only if it has no values in train."""
    values_sql = ", ".join(
        f"coalesce(double({feature}), 0)" for feature in feature_cols
    )
    return features_df.withColumn(
        VECTOR_COL, array_to_vector(expr(f"array({values_sql})"))
    )


def predict(
    features_df: DataFrame, feature_cols: Sequence[str], *models: PredictionModel
) -> DataFrame:
    """Add each model's prediction column, clipped to the valid demand range, in one pass without a shuffle."""
    scored_df = assemble_features(features_df, feature_cols)
    for model in models:
        scored_df = model.transform(scored_df)
    prediction_cols = [model.getPredictionCol() for model in models]
    return scored_df.withColumns(
        {column: clip(col(column)) for column in prediction_cols}
    ).drop(VECTOR_COL)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors with their row count, mean label and holdout row count."""

    vectors: DataFrame
    feature_count: int
    row_count: int
    mean_label: float
    set_aside_count: int

    @classmethod
    def build(
        cls,
        materialized_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str = "demand",
        split_cols: Sequence[str] = (),
    ) -> "TrainingSet":
        """Build a reusable training set from labelled rows, retaining ``split_cols`` for selecting subsets.

        Rows are evenly partitioned and sorted by id, so sampling, and hence the model, is independent of input layout.
        Checkpointing truncates the lineage so that it is not shipped with every training task.
        """
        row_count = materialized_df.count()
        sharding = Sharding.measure(
            materialized_df, "row_index", training_partition_count(row_count), row_count
        )
        vectors_df = assemble_features(
            sharding.scatter(materialized_df).sortWithinPartitions("row_index"),
            feature_cols,
        )
        holdout_expr = f"pmod(xxhash64(row_index, 'rounds'), {_HOLDOUT_MODULUS}) = 0 AS {HOLDOUT_COL}"
        checkpointed_df = checkpoint(
            vectors_df.selectExpr(
                VECTOR_COL, f"{label_col} AS {LABEL_COL}", holdout_expr, *split_cols
            )
        )
        return cls._measure(checkpointed_df, len(feature_cols))

    @classmethod
    def _measure(cls, vectors_df: DataFrame, feature_count: int) -> "TrainingSet":
        stats = vectors_df.selectExpr(
            "count(*)", f"avg({LABEL_COL})", f"count_if({HOLDOUT_COL})"
        ).first()
        training_set = cls(vectors_df, feature_count, *stats)
        _require_rows(training_set.row_count)
        return training_set

    def where(self, condition: str) -> "TrainingSet":
        """Filter by a condition on the split columns, without shuffling or checkpointing the vectors again."""
        return self._measure(self.vectors.where(condition), self.feature_count)

    def holdout_errors(
        self, scored_df: DataFrame, prediction_cols: Sequence[str]
    ) -> dict[str, HoldoutErrors]:
        """Evaluate models trained on this set using :func:`compute_holdout_errors`."""
        return compute_holdout_errors(
            scored_df, prediction_cols, self.row_count, self.mean_label
        )


def compute_holdout_errors(
    scored_df: DataFrame,
    prediction_cols: Sequence[str],
    fit_rows: int,
    mean_label: float,
) -> dict[str, HoldoutErrors]:
    """Compute holdout metrics for each prediction column, along with the RMSE of a mean-label baseline."""
    with_baseline_df = scored_df.withColumn("baseline", double(mean_label))
    metrics = {
        row.model: row
        for row in compute_regression_metrics(
            with_baseline_df, [*prediction_cols, "baseline"]
        ).collect()
    }
    baseline = metrics.pop("baseline")
    return {
        name: HoldoutErrors(
            fit_rows, row.scored_rows, row.rmse, row.mae, row.r2, baseline.rmse
        )
        for name, row in metrics.items()
    }
