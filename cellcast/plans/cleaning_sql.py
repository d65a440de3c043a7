"""What the cleaning jobs return, stated as DuckDB SQL over views of the input tables. Tests compare the two."""

_DECIMAL_PATTERN = (
    r"[ \t\n\v\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\v\f\r]*"
)
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def parse_number_sql(text: str, below: str = "'inf'") -> str:
    """SQL for the decimal number in a text, or null."""
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}') AND abs({value}) < {below}::DOUBLE THEN {value} END"


def _normalize_category_sql(column: str) -> str:
    return f"regexp_replace(coalesce({column}, 'Unknown'), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS {column}"


def _cyclic_encoding_sql(function: str, column: str, period: int) -> str:
    value = f"{function}(2 * pi() * {column} / {period})"
    return (
        f"CASE WHEN abs({value}) < 1e-12 THEN 0 ELSE {value} END AS {column}_{function}"
    )


def cell_locations_sql(readings: str) -> str:
    """SQL for the distinct cells of a query. The k-th bit of an axis moves the centre by its half-width over 2^k."""
    return f"""
    WITH cells AS (SELECT DISTINCT coalesce(geohash, 'nan') AS geohash FROM ({readings})),
    bits AS (
        SELECT geohash, place,
               strpos('0123456789bcdefghjkmnpqrstuvwxyz', substr(lower(geohash), place // 5 + 1, 1)) - 1 AS digit
        FROM (SELECT geohash, unnest(range(5 * length(geohash))) AS place FROM cells)),
    moves AS (
        SELECT geohash, min(digit) AS lowest_digit,
               sum((2 * ((digit >> (4 - place % 5)) & 1) - 1) / pow(2, place // 2 + 1) * (place % 2)) AS north,
               sum((2 * ((digit >> (4 - place % 5)) & 1) - 1) / pow(2, place // 2 + 1) * (1 - place % 2)) AS east
        FROM bits GROUP BY geohash)
    SELECT geohash,
           CASE WHEN geohash = '' THEN 0 WHEN lowest_digit >= 0 THEN 90 * north END AS geo_lat,
           CASE WHEN geohash = '' THEN 0 WHEN lowest_digit >= 0 THEN 180 * east END AS geo_lon
    FROM cells LEFT JOIN moves USING (geohash)"""


def clean_readings_sql(tagged: str) -> str:
    """SQL for every cleaned column of a query of tagged raw readings, whose other columns pass through."""
    return f"""
    WITH pieces AS (
        SELECT * REPLACE (
                   coalesce(geohash, 'nan') AS geohash,
                   CASE WHEN isfinite(demand) THEN demand END AS demand,
                   {parse_number_sql("numberoflanes", "1e6")} AS numberoflanes,
                   {parse_number_sql("temperature")} AS temperature,
                   {_normalize_category_sql("roadtype")}, {_normalize_category_sql("largevehicles")}, {_normalize_category_sql("landmarks")}, {_normalize_category_sql("weather")}),
               trunc({parse_number_sql("string_split(clock, ':')[1]", "1e6")})::INT AS hour_piece,
               trunc({parse_number_sql("string_split(clock, ':')[2]", "1e6")})::INT AS minute_piece,
               (raw.roadtype IS NULL)::INT AS roadtype_was_missing,
               (raw.weather IS NULL)::INT AS weather_was_missing,
               (raw.temperature IS NULL)::INT AS temperature_was_missing
        FROM ({tagged}) raw),
    parsed AS (
        SELECT *, coalesce(hour_piece, 0) AS hour, coalesce(minute_piece, 0) AS minute,
               (4 * hour + floor(minute / 15))::INT AS time_index
        FROM pieces),
    fitted AS (
        SELECT *,
               median(numberoflanes) FILTER (is_train = 1) OVER () AS lane_median,
               median(temperature) FILTER (is_train = 1) OVER (PARTITION BY weather, hour) AS hour_median,
               median(temperature) FILTER (is_train = 1) OVER (PARTITION BY weather) AS weather_median,
               median(temperature) FILTER (is_train = 1) OVER () AS overall_median,
               quantile_cont(temperature, [0.01, 0.99]) FILTER (is_train = 1) OVER () AS caps,
               trunc(coalesce(numberoflanes, lane_median))::INT AS lanes,
               coalesce(temperature, hour_median, weather_median, overall_median) AS degrees
        FROM parsed)
    SELECT * REPLACE (lanes AS numberoflanes, degrees AS temperature),
           60 * hour + minute AS total_minutes,
           (hour_piece IS NULL OR minute_piece IS NULL)::INT AS timestamp_invalid,
           {_cyclic_encoding_sql("sin", "hour", 24)}, {_cyclic_encoding_sql("cos", "hour", 24)},
           {_cyclic_encoding_sql("sin", "time_index", 96)}, {_cyclic_encoding_sql("cos", "time_index", 96)},
           (hour BETWEEN 7 AND 10)::INT AS is_morning_peak,
           (hour BETWEEN 16 AND 19)::INT AS is_evening_peak,
           (hour BETWEEN 0 AND 5)::INT AS is_late_night,
           is_morning_peak + is_evening_peak AS is_peak_hour,
           coalesce(lanes >= 4, false)::INT AS has_many_lanes,
           CASE WHEN degrees < caps[1] THEN caps[1] WHEN degrees > caps[2] THEN caps[2] ELSE degrees END AS temp_capped,
           CASE WHEN fitted.temperature IS NOT NULL THEN 'observed' WHEN hour_median IS NOT NULL THEN 'weather_hour'
                WHEN weather_median IS NOT NULL THEN 'weather' WHEN overall_median IS NOT NULL THEN 'overall'
           END AS filled_from,
           (lower(largevehicles) = 'allowed')::INT AS large_vehicle_allowed,
           (lower(landmarks) = 'yes')::INT AS has_landmark,
           lanes * large_vehicle_allowed AS lane_vehicle_interaction,
           lanes * is_peak_hour AS peak_lane_interaction,
           substr(geohash, 1, 3) AS geohash_prefix_3,
           substr(geohash, 1, 4) AS geohash_prefix_4,
           substr(geohash, 1, 5) AS geohash_prefix_5,
           roadtype || '_' || weather AS road_weather
    FROM fitted JOIN ({cell_locations_sql(tagged)}) USING (geohash)"""


TAGGED_READINGS_SQL = """
    SELECT 1 AS is_train, * REPLACE (CASE WHEN NOT isnan(demand) THEN demand END AS demand) FROM train_readings
    UNION ALL BY NAME
    SELECT 0 AS is_train, * FROM test_readings"""

CLEANED_ROWS_SQL = clean_readings_sql(TAGGED_READINGS_SQL)
CLEANED_TRAIN_SQL = f"SELECT * FROM ({CLEANED_ROWS_SQL}) WHERE is_train = 1"

CLEANED_COLUMN_LIST = """
    row_index, day_no, clock, demand, hour, minute, time_index, total_minutes, hour_sin, hour_cos, time_index_sin,
    time_index_cos, is_morning_peak, is_evening_peak, is_late_night, is_peak_hour, numberoflanes, has_many_lanes,
    temperature, temp_capped, roadtype_was_missing, weather_was_missing, temperature_was_missing, timestamp_invalid,
    large_vehicle_allowed, has_landmark, lane_vehicle_interaction, peak_lane_interaction, geo_lat, geo_lon, geohash,
    geohash_prefix_3, geohash_prefix_4, geohash_prefix_5, roadtype, largevehicles, landmarks, weather, road_weather"""

CLEAN_OBSERVATIONS_SQL = (
    f"SELECT is_train, {CLEANED_COLUMN_LIST} FROM ({CLEANED_ROWS_SQL})"
)

COERCED_NUMBERS_SQL = f"""
    SELECT is_train, row_index,
           {parse_number_sql("numberoflanes")} AS lanes_value, {parse_number_sql("temperature")} AS temperature_value,
           (numberoflanes IS NOT NULL AND lanes_value IS NULL)::INT AS lanes_junk,
           (temperature IS NOT NULL AND temperature_value IS NULL)::INT AS temperature_junk
    FROM ({TAGGED_READINGS_SQL})"""

CLOCK_FEATURES_SQL = f"""
    SELECT is_train, row_index, hour, minute, time_index, total_minutes, timestamp_invalid FROM ({CLEANED_ROWS_SQL})"""

DAYPART_FEATURES_SQL = f"""
    SELECT is_train, row_index, hour, time_index, hour_sin, hour_cos, time_index_sin, time_index_cos,
           is_morning_peak, is_evening_peak, is_late_night, is_peak_hour
    FROM ({CLEANED_ROWS_SQL})"""

GEO_CELLS_SQL = cell_locations_sql(TAGGED_READINGS_SQL)

LOCATED_READINGS_SQL = f"""
    SELECT is_train, row_index, geohash, geohash_prefix_3, geohash_prefix_4, geohash_prefix_5, geo_lat, geo_lon
    FROM ({CLEANED_ROWS_SQL})"""

CLEAN_CATEGORIES_SQL = f"""
    SELECT is_train, row_index, roadtype, largevehicles, landmarks, weather, road_weather,
           roadtype_was_missing, weather_was_missing, large_vehicle_allowed, has_landmark
    FROM ({CLEANED_ROWS_SQL})"""

FILLED_LANES_SQL = f"SELECT is_train, row_index, numberoflanes, has_many_lanes FROM ({CLEANED_ROWS_SQL})"

FILLED_TEMPERATURES_SQL = f"""
    SELECT is_train, row_index, temperature, temperature_was_missing, filled_from FROM ({CLEANED_ROWS_SQL})"""

CAPPED_TEMPERATURES_SQL = (
    f"SELECT is_train, row_index, temperature, temp_capped FROM ({CLEANED_ROWS_SQL})"
)

NULL_AUDIT_SQL = f"""
    WITH cleaned AS ({CLEAN_OBSERVATIONS_SQL}),
    wide AS (
        SELECT 'train' AS dataset, * FROM (SELECT count(*) - count(COLUMNS(*)) FROM cleaned WHERE is_train = 1)
        UNION ALL
        SELECT 'test', * FROM (SELECT count(*) - count(COLUMNS(*)) FROM cleaned WHERE is_train = 0)),
    long AS (UNPIVOT wide ON COLUMNS(* EXCLUDE dataset) INTO NAME column_name VALUE missing_count)
    SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY missing_count DESC, column_name)::INT AS rank_no,
           column_name, missing_count, sum(missing_count) OVER (PARTITION BY dataset)::BIGINT AS total_missing
    FROM long
    WHERE column_name != 'is_train' AND NOT (dataset = 'test' AND column_name = 'demand')
    QUALIFY rank_no <= 15"""
