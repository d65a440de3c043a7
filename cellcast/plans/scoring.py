"""Jobs that evaluate and blend scores from three external models, and evaluate history profile baselines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cellcast.functions.numbers import clip, double
from cellcast.operators import blending, metrics
from cellcast.operators.audit import preview, row_counts
from cellcast.operators.blending import GRID_STEP, Blend, ErrorMoments
from cellcast.operators.cleaning import parse_and_fill_lanes
from cellcast.operators.history import DemandHistory
from cellcast.operators.parsing import parse_readings
from cellcast.runtime import checkpoint, resolve_output_dir, create_local_df
from cellcast.schema import HISTORY_PROFILES, SCORE_COLUMNS, VALIDATION_DAY
from cellcast.sources.csv_files import write_submission
from cellcast.sources.tables import read_table, read_test, read_train, save_tables


def _load_validation_scores(
    spark: SparkSession, data_dir: str, day: int, *columns: str
) -> DataFrame:
    readings = parse_readings(read_train(spark, data_dir).where(f"day_no = {day}"))
    scores = read_table(spark, data_dir, "holdout_scores")
    return blending.align_scores(
        readings.select("row_index", "demand", *columns), scores
    )


def _load_scored_rows(
    spark: SparkSession, data_dir: str, day: int, *columns: str
) -> DataFrame:
    """Load validation rows with non-null demand and scores, so all models are evaluated on the same rows."""
    return _load_validation_scores(spark, data_dir, day, *columns).dropna(
        subset=["demand", *SCORE_COLUMNS]
    )


def _fit_blend(scored_df: DataFrame) -> Column:
    """Grid-search the weights and return the blended score column, or a null column if there are no rows to fit."""
    moments = ErrorMoments.measure(scored_df, SCORE_COLUMNS)
    return blending.blended(moments.best_on_grid().weights) if moments else double(None)


def _build_blend_table(
    scored_df: DataFrame, select_blend: Callable[[ErrorMoments], Blend]
) -> DataFrame:
    moments = ErrorMoments.measure(scored_df, SCORE_COLUMNS)
    blends = [select_blend(moments)] if moments else []
    rows = [
        (*blend.weights.values(), blend.rmse, blend.scored_rows) for blend in blends
    ]
    schema = "weight_a double, weight_b double, weight_c double, rmse double, scored_rows bigint"
    return create_local_df(scored_df.sparkSession, rows, schema)


def align_scores(
    spark: SparkSession, data_dir: str, day: int = VALIDATION_DAY
) -> DataFrame:
    """Return every reading from the validation day with its demand and three clipped scores."""
    return _load_validation_scores(spark, data_dir, day)


def regression_metrics(
    spark: SparkSession, data_dir: str, day: int = VALIDATION_DAY
) -> DataFrame:
    """Compute RMSE, MAE and R2 for the three models and their best blend."""
    scored_df = checkpoint(_load_scored_rows(spark, data_dir, day))
    return metrics.compute_regression_metrics(
        scored_df.withColumn("blend", _fit_blend(scored_df)), [*SCORE_COLUMNS, "blend"]
    )


def blend_search(
    spark: SparkSession,
    data_dir: str,
    day: int = VALIDATION_DAY,
    step: float = GRID_STEP,
) -> DataFrame:
    """Run a grid search for the blend weights that minimize RMSE."""
    return _build_blend_table(
        _load_scored_rows(spark, data_dir, day),
        lambda moments: moments.best_on_grid(step),
    )


def blend_refine(
    spark: SparkSession, data_dir: str, day: int = VALIDATION_DAY
) -> DataFrame:
    """Find the optimal blend weights without restricting them to a grid."""
    return _build_blend_table(
        _load_scored_rows(spark, data_dir, day), ErrorMoments.best_overall
    )


def error_by_segment(
    spark: SparkSession, data_dir: str, day: int = VALIDATION_DAY
) -> DataFrame:
    """Compute the best blend's error metrics by hour, road type, weather and area."""
    scored_df = checkpoint(
        _load_scored_rows(spark, data_dir, day, *metrics.ERROR_SEGMENTS)
    )
    return metrics.compute_error_by_segment(
        scored_df.withColumn("blend", _fit_blend(scored_df)), "blend"
    )


def blend_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: int = VALIDATION_DAY,
) -> DataFrame:
    """Blend the test scores with the tuned weights, write ``submission.csv`` and read it back.

    A row count and a preview are saved alongside it. Readings with a missing score are written with null demand.
    """
    output_path = resolve_output_dir(spark, output_dir, "blend")
    test_ids = read_test(spark, data_dir).select("row_index")
    scores = blending.align_scores(test_ids, read_table(spark, data_dir, "test_scores"))
    demand = _fit_blend(_load_scored_rows(spark, data_dir, day))
    submission_df = write_submission(
        checkpoint(scores.select("row_index", demand.alias("demand"))), output_path
    )
    save_tables(
        spark,
        {
            "row_count": row_counts({"submission": submission_df}, "file"),
            "preview": preview(submission_df),
        },
        output_path,
    )
    return submission_df


def history_baselines(
    spark: SparkSession, data_dir: str, day: int = VALIDATION_DAY
) -> DataFrame:
    """Compute baseline error metrics by using each history profile as the forecast."""
    cleaned_df = parse_and_fill_lanes(
        read_train(spark, data_dir).selectExpr("1 AS is_train", "*")
    )
    scored_df = DemandHistory.fit(cleaned_df).apply(
        cleaned_df.where(f"day_no = {day} AND demand IS NOT NULL")
    )
    clipped_df = scored_df.withColumns(
        {profile: clip(col(profile)) for profile in HISTORY_PROFILES}
    )
    return metrics.compute_regression_metrics(
        clipped_df, list(HISTORY_PROFILES)
    ).withColumnRenamed("model", "profile")
