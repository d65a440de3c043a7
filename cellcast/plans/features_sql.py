"""What the feature jobs return, stated as DuckDB SQL over views of the input tables. Tests compare the two.

The builders take a query of tagged readings. Rows whose ``is_train`` is neither 0 nor 1 get the features of a test row
without entering any statistic. The out-of-fold statements assume that train has more than one day.
"""

from cellcast.plans.audit_sql import unpivot_levels_sql
from cellcast.plans.cleaning_sql import (
    CLEANED_ROWS_SQL,
    TAGGED_READINGS_SQL,
    clean_readings_sql,
)
from cellcast.plans.exploration_sql import (
    unpivot_values_sql,
    rank_correlations_sql,
    append_null_row_sql,
)
from cellcast.schema import (
    CATEGORICAL_FEATURES,
    FOLD_ENCODED,
    FOLD_FEATURES,
    FORECAST_FEATURES,
    FREQUENCY_ENCODED,
    FREQUENCY_FEATURES,
    HISTORY_FEATURES,
    HISTORY_PROFILES,
    TARGET_ENCODED,
    TARGET_FEATURES,
    TRAINING_FEATURES,
)

_PROFILE_KEYS = {
    profile: [key for key in keys if key] for profile, keys in HISTORY_PROFILES.items()
}

DAY_FOLDS_SQL = """
    WITH RECURSIVE days AS (
        SELECT day_no, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, day_no NULLS LAST) AS turn
        FROM train_readings GROUP BY day_no),
    dealt(turn, fold, loads) AS (
        SELECT 0::BIGINT, NULL::INT, [0, 0, 0, 0, 0]::BIGINT[]
        UNION ALL
        SELECT days.turn, list_position(loads, list_min(loads)) - 1,
               [loads[place] + if(place = list_position(loads, list_min(loads)), row_count, 0) FOR place IN range(1, 6)]
        FROM dealt JOIN days ON days.turn = dealt.turn + 1)
    SELECT day_no, row_count, fold FROM days JOIN dealt USING (turn)"""


def _frequency_sql(column: str) -> str:
    return f"(SELECT count(*) FROM fitted WHERE {column} = this.{column}) / (SELECT count(*) FROM fitted)"


def _smoothed_mean_sql(column: str, visible: str) -> str:
    return f"""(
        SELECT (coalesce(sum(total), 0) + 30 * (SELECT avg(demand) FROM train)) / (coalesce(sum(labels), 0) + 30)
        FROM (SELECT {column} AS level, day_no, fold, sum(demand) AS total, count(demand) AS labels
              FROM train GROUP BY ALL) other
        WHERE other.level = this.{column} AND (this.is_train != 1 OR {visible}))"""


def _profile_mean_sql(profile: str, day: str) -> str:
    same_keys = " AND ".join(
        f"other.{key} IS NOT DISTINCT FROM this.{key}" for key in _PROFILE_KEYS[profile]
    )
    return f"(SELECT avg(demand) FROM train other WHERE other.day_no = {day} AND {same_keys})"


def _profile_fill_value_sql(profile: str) -> str:
    return f"""coalesce((SELECT median(matched_{profile}) FROM readings WHERE is_train = 1 AND day_no > 48),
                        (SELECT avg(demand) FROM train WHERE day_no = 48))"""


def _imputed_profile_sql(profile: str) -> str:
    visible = f"CASE WHEN this.is_train = 1 AND this.day_no = 48 THEN NULL ELSE this.matched_{profile} END"
    return f"coalesce({visible}, {_profile_fill_value_sql(profile)})"


def _label_code_sql(column: str) -> str:
    levels = f"SELECT DISTINCT {column} AS level FROM fitted"
    codes = (
        f"SELECT level, row_number() OVER (ORDER BY level) - 1 AS code FROM ({levels})"
    )
    return (
        f"coalesce((SELECT code FROM ({codes}) WHERE level = this.{column}), -1)::INT"
    )


_GEO_TIME_DIFF_EXPR = (
    f"({_imputed_profile_sql('hist_geo_time')} - {_imputed_profile_sql('hist_geo')})"
)

_FEATURE_EXPRS = {
    "demand_log1p": "CASE WHEN demand > -1 THEN ln(1 + demand) END",
    "day": "coalesce(day_no, (SELECT median(day_no) FROM train))::DOUBLE",
    "geo_lat": "coalesce(this.geo_lat, (SELECT median(geo_lat) FROM train))",
    "geo_lon": "coalesce(this.geo_lon, (SELECT median(geo_lon) FROM train))",
    **{f"{column}_freq": _frequency_sql(column) for column in FREQUENCY_ENCODED},
    **{
        f"{column}_target_mean": _smoothed_mean_sql(
            column, "other.day_no < this.day_no"
        )
        for column in TARGET_ENCODED
    },
    **{
        f"{column}_target_mean_oof": _smoothed_mean_sql(
            column, "other.fold != this.fold"
        )
        for column in FOLD_ENCODED
    },
    **{profile: _imputed_profile_sql(profile) for profile in HISTORY_PROFILES},
    "hist_geo_time_diff_from_geo": f"CASE WHEN abs({_GEO_TIME_DIFF_EXPR}) < 1e-12 THEN 0 ELSE {_GEO_TIME_DIFF_EXPR} END",
    "hist_geo_time_ratio": f"{_imputed_profile_sql('hist_geo_time')} / nullif({_imputed_profile_sql('hist_geo')} + 1e-6, 0)",
    **{column: _label_code_sql(column) for column in CATEGORICAL_FEATURES},
}


def _readings_ctes_sql(tagged: str) -> str:
    matches = ", ".join(
        f"{_profile_mean_sql(profile, '48')} AS matched_{profile}"
        for profile in HISTORY_PROFILES
    )
    return f"""
    WITH cleaned AS MATERIALIZED (
        SELECT rows.*, fold
        FROM ({clean_readings_sql(tagged)}) rows
        LEFT JOIN ({DAY_FOLDS_SQL}) days ON rows.day_no IS NOT DISTINCT FROM days.day_no),
    train AS (SELECT * FROM cleaned WHERE is_train = 1),
    fitted AS (SELECT * FROM cleaned WHERE is_train IN (0, 1)),
    readings AS MATERIALIZED (SELECT *, {matches} FROM cleaned this)"""


def select_features_sql(tagged: str, *columns: str) -> str:
    """SQL for the named features, and any plain cleaned columns, of every row of a query of tagged readings."""
    selected = ", ".join(
        f"{_FEATURE_EXPRS.get(column, f'this.{column}')} AS {column}"
        for column in columns
    )
    return f"{_readings_ctes_sql(tagged)} SELECT {selected} FROM readings this"


def _select_tagged_features_sql(*columns: str) -> str:
    return select_features_sql(TAGGED_READINGS_SQL, "is_train", "row_index", *columns)


FREQUENCIES_SQL = _select_tagged_features_sql(*FREQUENCY_FEATURES)
EXPANDING_MEANS_SQL = _select_tagged_features_sql(*TARGET_FEATURES)
FULL_MEANS_SQL = (
    f"SELECT * EXCLUDE is_train FROM ({EXPANDING_MEANS_SQL}) WHERE is_train = 0"
)
OUT_OF_FOLD_MEANS_SQL = _select_tagged_features_sql(*FOLD_FEATURES)
LABEL_CODES_SQL = _select_tagged_features_sql(*CATEGORICAL_FEATURES)
FILLED_FEATURES_SQL = _select_tagged_features_sql("day", "geo_lat", "geo_lon")
HISTORY_FEATURES_SQL = _select_tagged_features_sql(*HISTORY_FEATURES)
FORECAST_MATRIX_SQL = _select_tagged_features_sql("demand", *FORECAST_FEATURES)
TRAINING_MATRIX_SQL = _select_tagged_features_sql(
    "demand", "demand_log1p", *TRAINING_FEATURES
)

LABEL_VOCABULARY_SQL = f"""
    WITH cleaned AS MATERIALIZED ({CLEANED_ROWS_SQL})
    SELECT column_name, level, (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS code
    FROM ({unpivot_levels_sql("cleaned", " ".join(CATEGORICAL_FEATURES), "is_train")})
    GROUP BY column_name, level"""

HISTORY_PROFILES_SQL = _readings_ctes_sql(TAGGED_READINGS_SQL) + " UNION ALL ".join(
    f"""
    SELECT '{profile}' AS profile, {level or "NULL"}::VARCHAR AS level, {time or "NULL"}::INT AS time_key,
           avg(demand) AS mean_demand, count(*) AS demand_count
    FROM train WHERE day_no = 48 AND demand IS NOT NULL GROUP BY ALL"""
    for profile, (level, time) in HISTORY_PROFILES.items()
)

_PREVIOUS_DAY_EXPRS = [
    f"{_profile_mean_sql(profile, 'this.day_no::BIGINT - 1')} AS {profile}"
    for profile in HISTORY_PROFILES
]

PREVIOUS_DAY_SQL = f"""
    {_readings_ctes_sql(TAGGED_READINGS_SQL)}
    SELECT is_train, row_index, day_no, {", ".join(_PREVIOUS_DAY_EXPRS)} FROM cleaned this"""

HISTORY_COVERAGE_SQL = _readings_ctes_sql(TAGGED_READINGS_SQL) + " UNION ALL ".join(
    f"""
    SELECT '{profile}' AS profile, '{scope}' AS scope, count(*) AS row_count, count(matched_{profile}) AS matched_rows,
           matched_rows / nullif(row_count, 0) AS matched_share, {_profile_fill_value_sql(profile)} AS fill_value
    FROM readings WHERE {within}"""
    for profile in HISTORY_PROFILES
    for scope, within in {
        "validation": "is_train = 1 AND day_no > 48",
        "test": "is_train = 0",
    }.items()
)

HOLDOUT_SPLITS_SQL = f"""
    SELECT row_index,
           CASE coalesce(day_no, (SELECT median(day_no) FROM train_readings))
                WHEN 48 THEN 'fit' WHEN 49 THEN 'validation' ELSE 'refit_only' END AS split_name,
           * EXCLUDE (is_train, row_index)
    FROM ({TAGGED_READINGS_SQL}) WHERE is_train = 1"""

FEATURE_CATALOG_SQL = f"""
    SELECT feature, list_position({list(TRAINING_FEATURES)}, feature) AS position,
           if(position > 36, 'categorical_label_encoded', 'numeric') AS type,
           count(*) FILTER (is_train = 1 AND value IS NULL) AS train_nulls,
           min(value) FILTER (is_train = 1) AS train_min, max(value) FILTER (is_train = 1) AS train_max,
           count(*) FILTER (is_train = 0 AND value IS NULL) AS test_nulls,
           min(value) FILTER (is_train = 0) AS test_min, max(value) FILTER (is_train = 0) AS test_max
    FROM (SELECT is_train, {unpivot_values_sql(list(TRAINING_FEATURES), "feature", "value")}
          FROM ({append_null_row_sql(TRAINING_MATRIX_SQL)}))
    GROUP BY feature"""

FEATURE_RELEVANCE_SQL = f"""
    SELECT rank_no, feature, correlation
    FROM ({rank_correlations_sql(TRAINING_MATRIX_SQL, list(TRAINING_FEATURES))}) WHERE rank_no <= 30"""
