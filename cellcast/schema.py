"""Table schemas, CSV header mappings and ordered feature lists."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRAIN_SCHEMA = StructType(
    [
        StructField("row_index", LongType()),
        StructField("geohash", StringType()),
        StructField("day_no", IntegerType()),
        StructField("clock", StringType()),
        StructField("demand", DoubleType()),
        StructField("roadtype", StringType()),
        StructField("numberoflanes", StringType()),
        StructField("largevehicles", StringType()),
        StructField("landmarks", StringType()),
        StructField("temperature", StringType()),
        StructField("weather", StringType()),
    ]
)
TEST_SCHEMA = StructType([field for field in TRAIN_SCHEMA if field.name != "demand"])
FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("received_at", TimestampType()),
        *TRAIN_SCHEMA,
    ]
)
DELIVERY_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("csv_text", StringType()),
    ]
)
SUBMISSION_SCHEMA = StructType([TRAIN_SCHEMA["row_index"], TRAIN_SCHEMA["demand"]])

SCORE_COLUMNS = ("score_a", "score_b", "score_c")
SCORES_SCHEMA = StructType(
    [
        TRAIN_SCHEMA["row_index"],
        *(StructField(name, DoubleType()) for name in SCORE_COLUMNS),
    ]
)

READING_COLUMNS = tuple(TRAIN_SCHEMA.names)

# Maps each reading column to its CSV header.
CSV_HEADERS = {
    "row_index": "Index",
    "geohash": "geohash",
    "day_no": "day",
    "clock": "timestamp",
    "demand": "demand",
    "roadtype": "RoadType",
    "numberoflanes": "NumberofLanes",
    "largevehicles": "LargeVehicles",
    "landmarks": "Landmarks",
    "temperature": "Temperature",
    "weather": "Weather",
}

# The last fully labelled day supplies the history profiles and the training set. The next day is used for validation.
HISTORY_DAY = 48
FIT_DAY = 48
VALIDATION_DAY = 49

SEED = 42

LOCATION_COLUMNS = (
    "geohash",
    "geohash_prefix_3",
    "geohash_prefix_4",
    "geohash_prefix_5",
)
DERIVED_FROM = dict.fromkeys(LOCATION_COLUMNS[1:], "geohash")
CATEGORY_COLUMNS = ("roadtype", "largevehicles", "landmarks", "weather")
CATEGORICAL_FEATURES = (*LOCATION_COLUMNS, *CATEGORY_COLUMNS, "road_weather")

CLOCK_FEATURES = ("hour", "minute", "time_index", "total_minutes")
DAYPART_FEATURES = (
    "hour_sin",
    "hour_cos",
    "time_index_sin",
    "time_index_cos",
    "is_morning_peak",
    "is_evening_peak",
    "is_late_night",
    "is_peak_hour",
)
CLEANED_NUMERIC_COLUMNS = (
    *CLOCK_FEATURES,
    *DAYPART_FEATURES,
    "numberoflanes",
    "has_many_lanes",
    "temperature",
    "temp_capped",
    "roadtype_was_missing",
    "weather_was_missing",
    "temperature_was_missing",
    "timestamp_invalid",
    "large_vehicle_allowed",
    "has_landmark",
    "lane_vehicle_interaction",
    "peak_lane_interaction",
    "geo_lat",
    "geo_lon",
)
CLEANED_COLUMNS = (
    "row_index",
    "day_no",
    "clock",
    "demand",
    *CLEANED_NUMERIC_COLUMNS,
    *CATEGORICAL_FEATURES,
)

# Input columns for frequency, target and out-of-fold target encoding.
FREQUENCY_ENCODED = ("geohash", "geohash_prefix_4", "geohash_prefix_5", "road_weather")
TARGET_ENCODED = (
    "geohash",
    "geohash_prefix_4",
    "geohash_prefix_5",
    "roadtype",
    "weather",
    "road_weather",
)
FOLD_ENCODED = ("geohash", "geohash_prefix_4", "roadtype", "weather", "road_weather")

FREQUENCY_FEATURES = tuple(f"{column}_freq" for column in FREQUENCY_ENCODED)
TARGET_FEATURES = tuple(f"{column}_target_mean" for column in TARGET_ENCODED)
FOLD_FEATURES = tuple(f"{column}_target_mean_oof" for column in FOLD_ENCODED)

# Maps each history profile to its grouping keys: (category key, time key).
HISTORY_PROFILES = {
    "hist_geo_time": ("geohash", "time_index"),
    "hist_geo_hour": ("geohash", "hour"),
    "hist_geo": ("geohash", None),
    "hist_prefix5_time": ("geohash_prefix_5", "time_index"),
    "hist_prefix4_time": ("geohash_prefix_4", "time_index"),
    "hist_road_weather_time": ("road_weather", "time_index"),
    "hist_lane_time": ("numberoflanes", "time_index"),
    "hist_time": (None, "time_index"),
    "hist_hour": (None, "hour"),
}
HISTORY_FEATURES = (
    *HISTORY_PROFILES,
    "hist_geo_time_diff_from_geo",
    "hist_geo_time_ratio",
)

# The 56 features that the forecast models use.
FORECAST_FEATURES = (
    "day",
    *(name for name in CLEANED_NUMERIC_COLUMNS if name != "timestamp_invalid"),
    *FREQUENCY_FEATURES,
    *TARGET_FEATURES,
    *HISTORY_FEATURES,
    *CATEGORICAL_FEATURES,
)

# The 45 features in the exported training matrix.
TRAINING_FEATURES = (
    "day",
    *CLEANED_NUMERIC_COLUMNS,
    *FREQUENCY_FEATURES,
    *FOLD_FEATURES,
    *CATEGORICAL_FEATURES,
)


def csv_name(column: str) -> str:
    """Return a column's CSV header, e.g. ``RoadType_was_missing`` for ``roadtype_was_missing``."""
    if column in CSV_HEADERS:
        return CSV_HEADERS[column]
    prefix, separator, suffix = column.partition("_")
    return CSV_HEADERS.get(prefix, prefix) + separator + suffix
