"""Jobs for each cleaning step and for the full pipeline. Train and test readings get the same transformations."""

from pyspark.sql import DataFrame, SparkSession

from cellcast.operators import parsing, sketches
from cellcast.operators.audit import build_null_report
from cellcast.operators.cleaning import (
    Cleaner,
    clean_tagged_readings,
    parse_and_fill_lanes,
)
from cellcast.operators.imputation import TemperatureStats
from cellcast.operators.reshape import split_train_test, filter_train_rows, union_tagged
from cellcast.runtime import resolve_output_dir, ensure_min_partitions
from cellcast.schema import (
    CATEGORY_COLUMNS,
    CLOCK_FEATURES,
    DAYPART_FEATURES,
    LOCATION_COLUMNS,
)
from cellcast.sources.tables import read_tagged, read_train, save_table, save_tables

ROW_KEY = ("is_train", "row_index")


def stack_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the tagged union of train and test, and save a lossless split of it as ``train`` and ``test``."""
    tagged_df = read_tagged(spark, data_dir)
    save_tables(
        spark,
        split_train_test(tagged_df)._asdict(),
        resolve_output_dir(spark, output_dir, "readings"),
    )
    return tagged_df


def numeric_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lane and temperature strings as numbers and flag unparseable values."""
    source_cols = {"lanes": "numberoflanes", "temperature": "temperature"}
    coerced_df = parsing.coerce_numbers(read_tagged(spark, data_dir), source_cols)
    return coerced_df.select(
        *ROW_KEY, "lanes_value", "temperature_value", "lanes_junk", "temperature_junk"
    )


def clock_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour, minute and 15-minute slot of each reading, with a flag for invalid timestamps."""
    return parsing.with_time_features(read_tagged(spark, data_dir)).select(
        *ROW_KEY, *CLOCK_FEATURES, "timestamp_invalid"
    )


def daypart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cyclical time encodings and peak and late-night flags for each reading."""
    readings_df = parsing.with_dayparts(
        parsing.with_time_features(read_tagged(spark, data_dir))
    )
    return readings_df.select(*ROW_KEY, "hour", "time_index", *DAYPART_FEATURES)


def geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct geohashes in train and test with their centre coordinates."""
    return parsing.build_cell_locations(read_tagged(spark, data_dir))


def geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geohash, geohash prefixes and coordinates of each reading."""
    return parsing.with_location(read_tagged(spark, data_dir)).select(
        *ROW_KEY, *LOCATION_COLUMNS, "geo_lat", "geo_lon"
    )


def category_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's normalized categories, derived flags and road-weather interaction."""
    flag_cols = (
        "roadtype_was_missing",
        "weather_was_missing",
        "large_vehicle_allowed",
        "has_landmark",
    )
    normalized_df = parsing.with_categories(read_tagged(spark, data_dir))
    return normalized_df.select(*ROW_KEY, *CATEGORY_COLUMNS, "road_weather", *flag_cols)


def impute_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lane counts with the train median and add the ``has_many_lanes`` flag."""
    return parse_and_fill_lanes(read_tagged(spark, data_dir)).select(
        *ROW_KEY, "numberoflanes", "has_many_lanes"
    )


def _load_imputed_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_df = parsing.parse_readings(read_tagged(spark, data_dir))
    return TemperatureStats.fit(filter_train_rows(parsed_df)).apply(parsed_df)


def impute_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperatures with train medians by weather and hour, falling back to weather, then overall."""
    imputed_df = _load_imputed_temperatures(spark, data_dir)
    return imputed_df.select(
        *ROW_KEY, "temperature", "temperature_was_missing", "filled_from"
    )


def cap_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's imputed temperature and a copy clipped to the 1st and 99th train percentiles."""
    return _load_imputed_temperatures(spark, data_dir).select(
        *ROW_KEY, "temperature", "temp_capped"
    )


def clean_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all readings, save ``train``, ``test`` and a ``nulls`` report, and return the tagged train/test union."""
    output_path = resolve_output_dir(spark, output_dir, "cleaned")
    tagged_df = read_tagged(spark, data_dir)
    cleaner = Cleaner.fit(filter_train_rows(tagged_df))
    saved_tables = save_tables(
        spark,
        split_train_test(
            tagged_df, lambda df: cleaner.apply(ensure_min_partitions(df))
        )._asdict(),
        output_path,
    )
    save_table(
        build_null_report(saved_tables, columns=len(saved_tables["train"].columns)),
        output_path,
        "nulls",
    )
    return union_tagged(**saved_tables)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 15 columns with the most nulls in each of the cleaned train and test tables."""
    return build_null_report(
        split_train_test(clean_tagged_readings(read_tagged(spark, data_dir)))._asdict()
    )


def approx_cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation medians and clipping bounds in a single pass over the train data."""
    return sketches.approx_cleaning_stats(
        parsing.parse_readings(read_train(spark, data_dir))
    )
