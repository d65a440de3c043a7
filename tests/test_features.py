"""Tests for feature values on a small, hand-computed dataset and for target leakage prevention."""

import math

import pytest
from cellcast.operators.encoding import encode
from cellcast.operators.folds import DayFolds
from cellcast.operators.matrices import (
    EXPANDING_MEANS,
    ForecastFeatures,
    TrainingFeatures,
)
from cellcast.operators.parsing import parse_readings
from cellcast.operators.reshape import union_tagged
from cellcast.plans import cleaning, features
from cellcast.plans.cleaning_sql import CLEANED_TRAIN_SQL
from cellcast.runtime import create_local_df
from cellcast.schema import (
    FOLD_ENCODED,
    FORECAST_FEATURES,
    READING_COLUMNS,
    TRAIN_SCHEMA,
    TRAINING_FEATURES,
    csv_name,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_reading,
    run_sql,
    write_tables,
)

TRAIN = [
    (0, "qp02z1", 48, "7:0", 0.25, "Street", "2", "Allowed", "Yes", "10", "Sunny"),
    (1, "qp02z1", 48, "7:15", 0.5, "Street", "2", "Allowed", "Yes", "20", "Sunny"),
    (2, "qp03x5", 48, "7:0", 0.125, "Highway", "4", "Not Allowed", "No", None, "Sunny"),
    (3, "qp02z1", 49, "7:0", 0.875, None, None, "ALLOWED", None, "40", "Rainy"),
    (4, "qp03x5", 49, "7:0", 0.25, "Highway", "3", "Not Allowed", "No", None, None),
    (5, "qp03x5", 49, "16:45", 1.0, " Street ", None, None, "No", None, "Rainy"),
]
# These test rows include a demand value, which must not affect the features.
TEST = [
    (0, "qp02z1", 49, "7:15", 9.0, "Street", "2", "Allowed", "Yes", "99", "Sunny"),
    (1, "qp09zz", 49, "bad", 9.0, "Residential", "5", "Allowed", "No", None, "Snowy"),
]
EXPECTED_SHARED_FEATURES = {
    "demand": [0.25, 0.5, 0.125, 0.875, 0.25, 1.0, None, None],
    "time_index": [28, 29, 28, 28, 28, 67, 29, 0],
    "numberoflanes": [2, 2, 4, 2, 3, 2, 2, 5],
    "temperature": [10, 20, 15, 40, 20, 40, 99, 20],
    "temp_capped": [10.2, 20, 15, 39.6, 20, 39.6, 39.6, 20],
    "large_vehicle_allowed": [1, 1, 0, 1, 0, 0, 1, 1],
    "geohash_freq": [0.5, 0.5, 0.375, 0.5, 0.375, 0.375, 0.5, 0.125],
    "roadtype": [2, 2, 0, 3, 0, 2, 2, 1],
}
EXPECTED_FEATURES_BY_MATRIX = {
    ForecastFeatures: {
        "geohash_target_mean": [
            0.5,
            0.5,
            0.5,
            0.492188,
            0.487903,
            0.487903,
            0.503788,
            0.5,
        ],
        "hist_geo_time": [0.1875, 0.1875, 0.1875, 0.25, 0.125, 0.1875, 0.5, 0.1875],
        "hist_geo": [0.125, 0.125, 0.125, 0.375, 0.125, 0.125, 0.375, 0.125],
    },
    TrainingFeatures: {
        "geohash_target_mean_oof": [
            0.512097,
            0.512097,
            0.507813,
            0.492188,
            0.487903,
            0.487903,
            0.503788,
            0.5,
        ],
        "timestamp_invalid": [0, 0, 0, 0, 0, 0, 0, 1],
    },
}


def table(spark, readings):
    return create_local_df(
        spark,
        ([row[name] for name in READING_COLUMNS] for row in readings),
        TRAIN_SCHEMA,
    )


@pytest.mark.parametrize("matrix", EXPECTED_FEATURES_BY_MATRIX)
def test_features_match_hand_computed_values(spark, matrix):
    tagged_df = union_tagged(
        create_local_df(spark, TRAIN, TRAIN_SCHEMA),
        create_local_df(spark, TEST, TRAIN_SCHEMA),
    )
    rows = sorted(
        matrix.fit(tagged_df).apply(tagged_df).collect(),
        key=lambda row: (-row.is_train, row.row_index),
    )
    for column, expected in {
        **EXPECTED_SHARED_FEATURES,
        **EXPECTED_FEATURES_BY_MATRIX[matrix],
    }.items():
        assert [row[column] for row in rows] == pytest.approx(
            expected, abs=1e-6
        ), column


def test_feature_counts_and_csv_column_names():
    assert (len(set(FORECAST_FEATURES)), len(set(TRAINING_FEATURES))) == (56, 45)
    expected = [
        "NumberofLanes",
        "has_many_lanes",
        "Temperature",
        "temp_capped",
        "RoadType_was_missing",
    ]
    assert [csv_name(name) for name in FORECAST_FEATURES[13:18]] == expected
    expected = [
        "RoadType_target_mean_oof",
        "Weather_target_mean_oof",
        "road_weather_target_mean_oof",
        "geohash",
    ]
    assert [csv_name(name) for name in TRAINING_FEATURES[33:37]] == expected


def test_later_labels_affect_train_encoding_only_through_global_mean(spark):
    def encode_second_day(later_labels):
        samples = zip(
            [1, 1, 2, 2, 3, 3], [0.25, 0.75, *later_labels], "sususu", strict=True
        )
        rows = [
            make_reading(i, day_no=day, demand=label, geohash=cell)
            for i, (day, label, cell) in enumerate(samples)
        ]
        encoded_df = encode(
            parse_readings(table(spark, rows).selectExpr("1 AS is_train", "*")),
            EXPANDING_MEANS,
        )
        return index_by_key(
            encoded_df.where("day_no = 2").select("row_index", "geohash_target_mean"),
            "row_index",
        )

    assert encode_second_day([0.0, 1.0, 0.5, 0.5]) == encode_second_day(
        [1.0, 0.5, 0.0, 0.5]
    )


def test_days_are_assigned_to_smallest_fold(spark):
    row_counts = {1: 9, 2: 5, 3: 4, 4: 4, None: 4, 5: 2, 6: 1}
    rows = [
        make_reading(0, day_no=day)
        for day, count in row_counts.items()
        for _ in range(count)
    ]
    folds = {day.day_no: day.fold for day in DayFolds.fit(table(spark, rows)).days}
    assert folds == {1: 0, 2: 1, 3: 2, 4: 3, None: 4, 5: 2, 6: 3}


def test_random_folds_are_balanced_and_independent_of_row_order(spark, medium_dir):
    folds = [
        fold
        for _, fold in sorted(
            index_by_key(features.random_folds(spark, medium_dir), "row_index").values()
        )
    ]
    expected_count = pytest.approx(len(folds) / 5, abs=2 * math.sqrt(len(folds)) + 1)
    assert (
        len(folds)
        == run_sql(medium_dir, "SELECT DISTINCT row_index FROM train_readings").num_rows
    )
    assert all(folds.count(fold) == expected_count for fold in range(5))
    assert (
        sum(first == second for first, second in zip(folds, folds[1:], strict=False))
        == expected_count
    )


def test_single_day_target_encoding_is_out_of_fold(spark, awkward_dir):
    encoded_df = features.target_encode_one_day(spark, awkward_dir)
    means_sql = ", ".join(
        f"""(SELECT (coalesce(sum(demand), 0) + 30 * (SELECT avg(demand) FROM day)) / (count(demand) + 30)
             FROM day other WHERE other.{column} = this.{column} AND other.fold != this.fold)
            AS {column}_target_mean_oof"""
        for column in FOLD_ENCODED
    )
    query = f"""
        WITH day AS (SELECT * FROM ({CLEANED_TRAIN_SQL}) LEFT JOIN folds USING (row_index) WHERE day_no = 48)
        SELECT DISTINCT ON (row_index) row_index, fold, {means_sql} FROM day this"""
    folds = features.random_folds(spark, awkward_dir).toArrow()
    assert_same_rows(encoded_df, run_sql(awkward_dir, query, folds=folds))


def test_single_day_falls_back_to_random_folds(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, train_readings=[make_reading(i, demand=i / 40) for i in range(40)]
    )
    expected = features.target_encode_one_day(spark, data_dir).drop("fold").toArrow()
    assert len(set(expected["geohash_target_mean_oof"].to_pylist())) == 5
    assert_same_rows(
        features.target_encode_oof(spark, data_dir).drop("is_train"), expected
    )


def test_nulls_are_not_imputed_without_valid_training_values(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        train_readings=[make_reading(0, numberoflanes="two", temperature="warm")],
        test_readings=[make_reading(0, numberoflanes="6", temperature="30")],
    )
    cleaned_df = cleaning.clean_observations(spark, data_dir)
    columns = [
        "is_train",
        "numberoflanes",
        "has_many_lanes",
        "temperature",
        "temp_capped",
        "temperature_was_missing",
    ]
    assert set(map(tuple, cleaned_df.select(*columns).collect())) == {
        (1, None, 0, None, None, 0),
        (0, 6, 1, 30, 30, 0),
    }
