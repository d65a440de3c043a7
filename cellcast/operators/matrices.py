"""Transforms that are fitted on tagged raw readings and build the two all-numeric feature matrices.

Every lookup is fitted on the parsed readings, never on the output of another join. The fits are therefore independent,
run concurrently and scan only the columns they need, and the wide matrix is produced in a single final pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, log1p

from cellcast.operators.cleaning import Cleaner, get_extra_columns
from cellcast.operators.correlation import target_correlations
from cellcast.operators.encoding import (
    EARLIER_DAYS,
    OTHER_FOLDS,
    EncodingConfig,
    LevelEncoder,
)
from cellcast.operators.folds import DayFolds
from cellcast.operators.history import DemandHistory
from cellcast.operators.imputation import (
    TemperatureStats,
    fill_nulls,
    fill_lanes,
    fit_lane_median,
)
from cellcast.operators.lookups import apply_steps
from cellcast.operators.parsing import parse_readings, with_coordinates
from cellcast.operators.quantiles import compute_column_medians
from cellcast.operators.reshape import unpivot_values, filter_train_rows
from cellcast.runtime import run_concurrently, create_local_df
from cellcast.schema import (
    CATEGORICAL_FEATURES,
    CLEANED_COLUMNS,
    FOLD_ENCODED,
    FOLD_FEATURES,
    FORECAST_FEATURES,
    FREQUENCY_ENCODED,
    FREQUENCY_FEATURES,
    HISTORY_DAY,
    TARGET_ENCODED,
    TRAINING_FEATURES,
    csv_name,
)

EXPANDING_MEANS = EncodingConfig(target=TARGET_ENCODED, scope=EARLIER_DAYS)
OUT_OF_FOLD_MEANS = EncodingConfig(
    target=FOLD_ENCODED, scope=OTHER_FOLDS, target_suffix="_target_mean_oof"
)
FORECAST_ENCODINGS = replace(
    EXPANDING_MEANS, frequency=FREQUENCY_ENCODED, codes=CATEGORICAL_FEATURES
)
TRAINING_ENCODINGS = replace(
    OUT_OF_FOLD_MEANS, frequency=FREQUENCY_ENCODED, codes=CATEGORICAL_FEATURES
)

# Features that can still be null after cleaning. Others are null only if the training set has no value to impute from.
MEDIAN_IMPUTED_FEATURES = ("day", "geo_lat", "geo_lon")

TOP_FEATURE_COUNT = 30


def fit_feature_medians(train_df: DataFrame) -> dict[str, float | None]:
    """Compute the day and coordinate medians from raw training rows, aggregating before decoding geohashes."""
    counts_df = train_df.groupBy("geohash", col("day_no").alias("day")).count()
    return compute_column_medians(
        with_coordinates(counts_df), MEDIAN_IMPUTED_FEATURES, weight="count"
    )


def impute_features(df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Add the ``day`` feature, and impute missing days and coordinates with their medians."""
    return fill_nulls(df.withColumn("day", expr("double(day_no)")), medians)


def with_log_demand(df: DataFrame) -> DataFrame:
    """Add the log-transformed label ``demand_log1p``."""
    return df.withColumn("demand_log1p", log1p("demand"))


def _get_feature_type(name: str) -> str:
    return "categorical_label_encoded" if name in CATEGORICAL_FEATURES else "numeric"


def build_feature_metadata(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Return each feature's CSV column name and type, in a single partition to preserve feature order."""
    rows = [(csv_name(name), _get_feature_type(name)) for name in features]
    return create_local_df(spark, rows, "feature string, type string").coalesce(1)


def build_feature_catalog(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the position and type of each feature in a tagged matrix, with null count, min and max per split."""
    agg_exprs = [
        expr(f"{expression} FILTER (WHERE is_train = {is_train}) AS {split}_{name}")
        for split, is_train in (("train", 1), ("test", 0))
        for name, expression in (
            ("nulls", "count_if(value IS NULL)"),
            ("min", "min(value)"),
            ("max", "max(value)"),
        )
    ]
    unpivoted_df = unpivot_values(matrix, features, keep=["is_train"])
    stats_df = unpivoted_df.groupBy(expr("column_name AS feature")).agg(*agg_exprs)
    rows = [
        (name, position, _get_feature_type(name))
        for position, name in enumerate(features, start=1)
    ]
    metadata_df = create_local_df(
        matrix.sparkSession, rows, "feature string, position int, type string"
    )
    return metadata_df.join(stats_df, "feature", "left").fillna(
        0, subset=["train_nulls", "test_nulls"]
    )


def get_top_correlated_features(
    matrix: DataFrame, count: int = TOP_FEATURE_COUNT
) -> DataFrame:
    """Return the features of a training-ready matrix that are most strongly correlated with demand."""
    return target_correlations(matrix, TRAINING_FEATURES, count=count).select(
        "rank_no", "feature", "correlation"
    )


@dataclass(frozen=True)
class ForecastFeatures:
    """The 56 forecast model features: cleaned columns, history, and frequency, expanding target and label encodings."""

    cleaner: Cleaner
    history: DemandHistory
    encoder: LevelEncoder
    medians: Mapping[str, float | None]

    names = FORECAST_FEATURES

    @classmethod
    def fit(
        cls,
        tagged_df: DataFrame,
        history_day: int = HISTORY_DAY,
        cleaner: Cleaner | None = None,
    ) -> Self:
        """Fit all lookups, and a cleaner if none is provided. Test rows affect only frequency and label encodings."""
        parsed_df = parse_readings(tagged_df)
        parsed_train_df = filter_train_rows(parsed_df)

        def fit_lanes_and_history() -> tuple[float | None, DemandHistory]:
            median = (
                cleaner.lane_median if cleaner else fit_lane_median(parsed_train_df)
            )
            return median, DemandHistory.fit(
                fill_lanes(parsed_train_df, median), history_day
            )

        (lane_median, history), temperature_stats, encoder, medians = run_concurrently(
            tagged_df.sparkSession,
            fit_lanes_and_history,
            lambda: (
                cleaner.temperatures
                if cleaner
                else TemperatureStats.fit(parsed_train_df)
            ),
            lambda: LevelEncoder.fit(parsed_df, FORECAST_ENCODINGS),
            lambda: fit_feature_medians(filter_train_rows(tagged_df)),
        )
        return cls(Cleaner(lane_median, temperature_stats), history, encoder, medians)

    def for_new_readings(self) -> "ForecastFeatures":
        """Return a copy that applies the fitted lookups to test rows not seen during fitting."""
        return replace(self, encoder=self.encoder.for_new_readings())

    def apply(self, tagged_df: DataFrame) -> DataFrame:
        """Return one row per tagged raw reading, with its pass-through columns, id, demand and features."""
        encoded_df = apply_steps(
            tagged_df,
            self.cleaner.temperatures,
            self.history,
            self.encoder,
            parse=self.cleaner.parse,
        )
        matrix = impute_features(encoded_df, self.medians)
        return matrix.selectExpr(
            *get_extra_columns(tagged_df), "row_index", "demand", *self.names
        )


@dataclass(frozen=True)
class TrainingFeatures:
    """The 45 features of the exported matrix: cleaned columns plus frequency, out-of-fold target and label encodings."""

    cleaner: Cleaner
    folds: DayFolds
    encoder: LevelEncoder
    medians: Mapping[str, float | None]

    names = TRAINING_FEATURES

    @classmethod
    def fit(cls, tagged_df: DataFrame, cleaner: Cleaner | None = None) -> Self:
        """Fit all lookups, and a cleaner if none is provided. Test rows affect only frequency and label encodings."""
        train_df = filter_train_rows(tagged_df)

        def fit_folds_and_encoder() -> tuple[DayFolds, LevelEncoder]:
            folds = DayFolds.fit(train_df)
            return folds, LevelEncoder.fit(
                folds.assign_or_shuffle(parse_readings(tagged_df)), TRAINING_ENCODINGS
            )

        (folds, encoder), fitted_cleaner, medians = run_concurrently(
            tagged_df.sparkSession,
            fit_folds_and_encoder,
            lambda: cleaner or Cleaner.fit(train_df),
            lambda: fit_feature_medians(train_df),
        )
        return cls(fitted_cleaner, folds, encoder, medians)

    def _in_folds(self, tagged_df: DataFrame) -> DataFrame:
        return self.folds.assign_or_shuffle(self.cleaner.parse(tagged_df))

    def _encoded(self, tagged_df: DataFrame, encoder: LevelEncoder) -> DataFrame:
        return with_log_demand(
            apply_steps(
                tagged_df, self.cleaner.temperatures, encoder, parse=self._in_folds
            )
        )

    def engineer(self, tagged_df: DataFrame) -> DataFrame:
        """Return cleaned readings with frequency and target encodings, leaving categorical columns as strings."""
        encoder_without_codes = replace(
            self.encoder, encodings=replace(self.encoder.encodings, codes=())
        )
        added_columns = (*FREQUENCY_FEATURES, *FOLD_FEATURES, "demand_log1p")
        return self._encoded(tagged_df, encoder_without_codes).select(
            *get_extra_columns(tagged_df), *CLEANED_COLUMNS, *added_columns
        )

    def apply(self, tagged_df: DataFrame) -> DataFrame:
        """Return one row per tagged raw reading, with its pass-through columns, id, demand, ``demand_log1p`` and features."""
        matrix = impute_features(self._encoded(tagged_df, self.encoder), self.medians)
        return matrix.selectExpr(
            *get_extra_columns(tagged_df),
            "row_index",
            "demand",
            "demand_log1p",
            *self.names,
        )
