"""Stateless, row-level cleaning transformations. They never shuffle and also work on streaming DataFrames.

Each step adds columns, and Spark prunes those that a job does not use. Building a column expression requires a JVM
call, so static expressions are built once and cached.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from cellcast.functions import clock, geohash
from cellcast.functions.numbers import finite_or_null, parse_number
from cellcast.functions.text import clean_category, missing_flag, word_flag
from cellcast.runtime import once_per_context
from cellcast.schema import CATEGORY_COLUMNS

# Larger lane counts are invalid and could overflow an integer column.
_LANE_LIMIT = 1e6


def parse_readings(df: DataFrame) -> DataFrame:
    """Apply all parsing steps. Lane counts and temperatures are converted to numbers but not yet imputed."""
    parsed_df = with_measurements(
        with_categories(with_dayparts(with_time_features(with_location(df))))
    )
    return with_finite_demand(parsed_df) if "demand" in df.columns else parsed_df


def with_finite_demand(df: DataFrame) -> DataFrame:
    """Replace NaN or infinite demand with null. Finite values outside [0, 1] are real observations and are kept."""
    return df.withColumn("demand", _finite_demand())


def with_time_features(df: DataFrame) -> DataFrame:
    """Add hour, minute, time slot and minute of day. Unparseable parts default to 0 and set ``timestamp_invalid``."""
    time_parts, features = _time_columns()
    return df.withColumns(time_parts).withColumns(features)


def with_dayparts(df: DataFrame) -> DataFrame:
    """Add cyclical time encodings and peak and late-night flags. Expects the output of :func:`with_time_features`."""
    return df.withColumns(_daypart_columns())


def with_areas(df: DataFrame) -> DataFrame:
    """Replace missing geohashes with a placeholder key and add geohash prefixes at three precision levels."""
    return df.withColumns(_area_columns())


def with_coordinates(df: DataFrame) -> DataFrame:
    """Add the cell centre as ``geo_lat`` and ``geo_lon``; both are null if the geohash cannot be decoded."""
    return df.withColumns(_coordinate_columns())


def with_location(df: DataFrame) -> DataFrame:
    """Add geohash prefixes and coordinates. Decoding inline is cheaper than a shuffle join with a lookup table."""
    return df.withColumns({**_area_columns(), **_coordinate_columns()})


def with_categories(df: DataFrame) -> DataFrame:
    """Normalize categorical columns and add missing-value indicators, binary flags and the road-weather interaction."""
    normalized_cols, derived_cols = _category_columns()
    return df.withColumns(normalized_cols).withColumns(derived_cols)


def with_measurements(df: DataFrame) -> DataFrame:
    """Parse lane and temperature strings as numbers. Invalid values become null but are not flagged as missing."""
    return df.withColumns(_measurement_columns())


def coerce_numbers(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Parse each source column in ``columns`` into ``<name>_value`` and flag unparseable strings in ``<name>_junk``."""
    for name, source_col in columns.items():
        is_invalid = expr(f"int({source_col} IS NOT NULL AND {name}_value IS NULL)")
        df = df.withColumn(f"{name}_value", parse_number(col(source_col))).withColumn(
            f"{name}_junk", is_invalid
        )
    return df


def build_cell_locations(df: DataFrame) -> DataFrame:
    """Build a lookup table of distinct geohashes and their centre coordinates."""
    return with_coordinates(with_areas(df).select("geohash").distinct())


@once_per_context
def _finite_demand() -> Column:
    return finite_or_null(col("demand"))


@once_per_context
def _time_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    time_parts = dict(
        zip(("hour", "minute"), clock.parse_clock_parts(col("clock")), strict=True)
    )
    features = {
        "hour": expr("coalesce(hour, 0)"),
        "minute": expr("coalesce(minute, 0)"),
        "time_index": clock.time_slot(col("hour"), col("minute")),
        "total_minutes": expr("60 * coalesce(hour, 0) + coalesce(minute, 0)"),
        "timestamp_invalid": expr("int(hour IS NULL OR minute IS NULL)"),
    }
    return time_parts, features


@once_per_context
def _daypart_columns() -> dict[str, Column]:
    hour = col("hour")
    hour_sin, hour_cos = clock.cyclical_encoding(hour, clock.HOURS_PER_DAY)
    slot_sin, slot_cos = clock.cyclical_encoding(col("time_index"), clock.SLOTS_PER_DAY)
    is_morning_peak = hour.between(*clock.MORNING_PEAK)
    is_evening_peak = hour.between(*clock.EVENING_PEAK)
    return {
        "hour_sin": hour_sin,
        "hour_cos": hour_cos,
        "time_index_sin": slot_sin,
        "time_index_cos": slot_cos,
        "is_morning_peak": is_morning_peak.cast("int"),
        "is_evening_peak": is_evening_peak.cast("int"),
        "is_late_night": hour.between(*clock.LATE_NIGHT).cast("int"),
        "is_peak_hour": (is_morning_peak | is_evening_peak).cast("int"),
    }


@once_per_context
def _area_columns() -> dict[str, Column]:
    cell = col("geohash")
    prefix_cols = {
        f"geohash_prefix_{length}": geohash.area_key(cell, length)
        for length in geohash.AREA_LENGTHS
    }
    return {"geohash": geohash.cell_key(cell), **prefix_cols}


@once_per_context
def _coordinate_columns() -> dict[str, Column]:
    latitude, longitude = geohash.cell_centre(col("geohash"))
    return {"geo_lat": latitude, "geo_lon": longitude}


@once_per_context
def _category_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    normalized_cols = {
        **{column: clean_category(col(column)) for column in CATEGORY_COLUMNS},
        "roadtype_was_missing": missing_flag(col("roadtype")),
        "weather_was_missing": missing_flag(col("weather")),
    }
    derived_cols = {
        "road_weather": expr("concat(roadtype, '_', weather)"),
        "large_vehicle_allowed": word_flag(col("largevehicles"), "allowed"),
        "has_landmark": word_flag(col("landmarks"), "yes"),
    }
    return normalized_cols, derived_cols


@once_per_context
def _measurement_columns() -> dict[str, Column]:
    temperature = col("temperature")
    return {
        "numberoflanes": parse_number(col("numberoflanes"), below=_LANE_LIMIT),
        "temperature": parse_number(temperature),
        "temperature_was_missing": missing_flag(temperature),
    }
