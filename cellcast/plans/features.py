"""Feature jobs: encodings, folds, demand history, and the training and forecast feature matrices."""

from pyspark.sql import DataFrame, SparkSession

from cellcast.operators import encoding, folds, history, matrices
from cellcast.operators.audit import replace_nan_with_null
from cellcast.operators.cleaning import parse_and_fill_lanes
from cellcast.operators.parsing import parse_readings, with_coordinates
from cellcast.operators.reshape import (
    filter_test_rows,
    split_train_test,
    filter_train_rows,
    union_tagged,
)
from cellcast.plans.cleaning import ROW_KEY
from cellcast.runtime import resolve_output_dir, ensure_min_partitions
from cellcast.schema import (
    CATEGORICAL_FEATURES,
    FIT_DAY,
    FOLD_FEATURES,
    FREQUENCY_ENCODED,
    FREQUENCY_FEATURES,
    HISTORY_DAY,
    HISTORY_FEATURES,
    HISTORY_PROFILES,
    READING_COLUMNS,
    TARGET_ENCODED,
    TARGET_FEATURES,
    TRAINING_FEATURES,
    VALIDATION_DAY,
)
from cellcast.sources.csv_files import write_csv
from cellcast.sources.tables import read_tagged, read_test, read_train, save_tables


def _load_parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_readings(read_tagged(spark, data_dir))


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the geohash, its prefixes and the road-weather pair as relative frequencies across all readings."""
    encoded_df = encoding.encode(
        _load_parsed_readings(spark, data_dir),
        encoding.EncodingConfig(frequency=FREQUENCY_ENCODED),
    )
    return encoded_df.select(*ROW_KEY, *FREQUENCY_FEATURES)


def target_encode_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode test readings with smoothed mean demand from the full training set."""
    train_df = parse_readings(read_train(spark, data_dir))
    test_df = parse_readings(read_test(spark, data_dir))
    encoder = encoding.LevelEncoder.fit(
        train_df, encoding.EncodingConfig(target=TARGET_ENCODED)
    )
    return encoder.apply(test_df).select("row_index", *TARGET_FEATURES)


def target_encode_expanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed target encodings from strictly earlier days. Test rows use the full training set."""
    return encoding.encode(
        _load_parsed_readings(spark, data_dir), matrices.EXPANDING_MEANS
    ).select(*ROW_KEY, *TARGET_FEATURES)


def group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training set into up to five folds of similar size, grouped by day."""
    return folds.DayFolds.fit(read_train(spark, data_dir)).table(spark)


def random_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training reading to one of five reproducible random folds."""
    return (
        read_train(spark, data_dir)
        .select("row_index")
        .distinct()
        .withColumn("fold", folds.random_fold())
    )


def target_encode_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed out-of-fold target encodings with folds grouped by day. Test rows use the full training set."""
    with_folds_df = folds.DayFolds.fit(read_train(spark, data_dir)).assign_or_shuffle(
        _load_parsed_readings(spark, data_dir)
    )
    return encoding.encode(with_folds_df, matrices.OUT_OF_FOLD_MEANS).select(
        *ROW_KEY, *FOLD_FEATURES
    )


def target_encode_one_day(
    spark: SparkSession, data_dir: str, day: int = FIT_DAY
) -> DataFrame:
    """Compute out-of-fold target encodings for a single day, using random folds instead of grouping by day."""
    day_df = (
        read_train(spark, data_dir)
        .where(f"day_no = {day}")
        .selectExpr("1 AS is_train", "*")
    )
    with_folds_df = parse_readings(day_df).withColumn("fold", folds.random_fold())
    encoded_df = encoding.encode(with_folds_df, matrices.OUT_OF_FOLD_MEANS)
    return encoded_df.select("row_index", "fold", *FOLD_FEATURES).dropDuplicates(
        ["row_index"]
    )


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each level of the nine categorical columns to an integer code."""
    return encoding.build_label_vocabulary(
        _load_parsed_readings(spark, data_dir), CATEGORICAL_FEATURES
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the nine categorical columns with a vocabulary shared by train and test."""
    encoded_df = encoding.encode(
        _load_parsed_readings(spark, data_dir),
        encoding.EncodingConfig(codes=CATEGORICAL_FEATURES),
    )
    return encoded_df.select(*ROW_KEY, *CATEGORICAL_FEATURES)


def impute_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's day and coordinates, imputing missing values with the training medians."""
    medians = matrices.fit_feature_medians(read_train(spark, data_dir))
    imputed_df = matrices.impute_features(
        with_coordinates(read_tagged(spark, data_dir)), medians
    )
    return imputed_df.select(*ROW_KEY, *matrices.MEDIAN_IMPUTED_FEATURES)


def history_profiles(
    spark: SparkSession, data_dir: str, day: int = HISTORY_DAY
) -> DataFrame:
    """Build the nine lookup tables of mean demand on the history day."""
    return history.build_demand_profiles(
        parse_and_fill_lanes(read_train(spark, data_dir)).where(f"day_no = {day}")
    )


def history_features(
    spark: SparkSession, data_dir: str, day: int = HISTORY_DAY
) -> DataFrame:
    """Look up the history day's profiles for each reading, mask them for that day's training rows, and impute nulls."""
    cleaned_df = parse_and_fill_lanes(read_tagged(spark, data_dir))
    return (
        history.DemandHistory.fit(filter_train_rows(cleaned_df), day)
        .apply(cleaned_df)
        .select(*ROW_KEY, *HISTORY_FEATURES)
    )


def history_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the previous day's demand profiles for each reading."""
    cleaned_df = parse_and_fill_lanes(read_tagged(spark, data_dir))
    with_history_df = history.PreviousDayHistory.fit(
        filter_train_rows(cleaned_df)
    ).apply(cleaned_df)
    return with_history_df.select(*ROW_KEY, "day_no", *HISTORY_PROFILES)


def history_coverage(
    spark: SparkSession, data_dir: str, day: int = HISTORY_DAY
) -> DataFrame:
    """Report each profile's match rate and fill value for training rows after ``day`` and for test rows."""
    cleaned_df = parse_and_fill_lanes(read_tagged(spark, data_dir))
    scopes = {
        "validation": filter_train_rows(cleaned_df).where(f"day_no > {day}"),
        "test": filter_test_rows(cleaned_df),
    }
    return history.DemandHistory.fit(filter_train_rows(cleaned_df), day).coverage(
        scopes
    )


def temporal_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fit_day: int = FIT_DAY,
    validation_day: int = VALIDATION_DAY,
) -> DataFrame:
    """Assign each training reading to a split, and save the ``fit``, ``validation`` and ``full`` sets."""
    with_splits_df = folds.assign_splits(
        replace_nan_with_null(read_train(spark, data_dir)), fit_day, validation_day
    )
    save_tables(
        spark,
        folds.split_holdout(with_splits_df)._asdict(),
        resolve_output_dir(spark, output_dir, "holdout"),
    )
    return with_splits_df.select("row_index", "split_name", *READING_COLUMNS[1:])


def forecast_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 56-feature matrix, save ``train``, ``test`` and the feature list, and return the tagged union."""
    matrix_dir = resolve_output_dir(spark, output_dir, "forecast-matrix")
    tagged_df = read_tagged(spark, data_dir)
    features = matrices.ForecastFeatures.fit(tagged_df)
    saved_tables = save_tables(
        spark,
        split_train_test(
            tagged_df, lambda df: features.apply(ensure_min_partitions(df))
        )._asdict(),
        matrix_dir,
    )
    write_feature_list(spark, matrix_dir)
    return union_tagged(**saved_tables)


def write_feature_list(spark: SparkSession, folder: str) -> None:
    """Write the names of the forecast features, in order, as ``features.csv``."""
    feature_names_df = matrices.build_feature_metadata(
        spark, matrices.ForecastFeatures.names
    ).select("feature")
    write_csv(feature_names_df, folder, "features")


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 45 training features in order, with their types and their null counts and ranges in train and test."""
    tagged_df = read_tagged(spark, data_dir)
    return matrices.build_feature_catalog(
        matrices.TrainingFeatures.fit(tagged_df).apply(
            ensure_min_partitions(tagged_df)
        ),
        TRAINING_FEATURES,
    )


def feature_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 training features most strongly correlated with demand."""
    tagged_df = read_tagged(spark, data_dir)
    return matrices.get_top_correlated_features(
        matrices.TrainingFeatures.fit(tagged_df).apply(
            ensure_min_partitions(filter_train_rows(tagged_df))
        )
    )
