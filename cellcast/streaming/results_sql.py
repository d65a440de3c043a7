"""Reference DuckDB queries that tests compare with the streaming jobs' output once the whole feed is processed."""

from cellcast.plans.audit_sql import unpivot_levels_sql
from cellcast.plans.cleaning_sql import (
    CLEANED_COLUMN_LIST,
    CLEANED_TRAIN_SQL,
    TAGGED_READINGS_SQL,
    clean_readings_sql,
)
from cellcast.plans.features_sql import select_features_sql
from cellcast.plans.ingestion_sql import LATEST_MESSAGES_SQL
from cellcast.schema import FORECAST_FEATURES

_CATEGORY_COLUMNS = "roadtype weather largevehicles landmarks"

# Feed messages are tagged with is_train = 2 to exclude them from all fitted statistics.
_READINGS_AND_MESSAGES_SQL = f"{TAGGED_READINGS_SQL} UNION ALL BY NAME SELECT DISTINCT 2 AS is_train, * FROM reading_feed"

CURRENT_READINGS_SQL = LATEST_MESSAGES_SQL

CLEANED_MESSAGES_SQL = f"""
    SELECT message_id, {CLEANED_COLUMN_LIST} FROM ({clean_readings_sql(_READINGS_AND_MESSAGES_SQL)}) WHERE is_train = 2"""

MESSAGE_FEATURES_SQL = f"""
    SELECT * FROM ({select_features_sql(_READINGS_AND_MESSAGES_SQL, "message_id", "row_index", *FORECAST_FEATURES)})
    WHERE message_id IS NOT NULL"""

AREA_DEMAND_SQL = f"""
    SELECT geohash_prefix_4, day_no, time_index, count(*) AS reading_count, count(demand) AS demand_count,
           avg(demand) AS mean_demand
    FROM ({clean_readings_sql(f"SELECT 2 AS is_train, * FROM ({LATEST_MESSAGES_SQL})")})
    WHERE day_no IS NOT NULL GROUP BY ALL"""

FEED_QUALITY_SQL = f"""
    SELECT to_timestamp(floor(epoch(received_at) / 900) * 900) AS window_start, count(*) AS row_count,
           count(*) - count(DISTINCT message_id) AS duplicate_rows,
           count(*) FILTER (raw_demand IS NULL OR isnan(raw_demand)) AS target_missing,
           count(*) FILTER (NOT isnan(raw_demand) AND raw_demand NOT BETWEEN 0 AND 1) AS target_out_of_range,
           count(*) FILTER (timestamp_invalid = 1) AS invalid_clocks,
           count(*) FILTER (known IS NULL) AS unseen_cell_rows
    FROM ({clean_readings_sql("SELECT 2 AS is_train, *, geohash AS raw_geohash, demand AS raw_demand FROM reading_feed")})
    LEFT JOIN (SELECT DISTINCT geohash AS train_geohash, true AS known FROM train_readings)
      ON raw_geohash IS NOT DISTINCT FROM train_geohash
    GROUP BY 1"""

FEED_DRIFT_SQL = f"""
    WITH train AS MATERIALIZED ({CLEANED_TRAIN_SQL}),
    feed AS MATERIALIZED (
        SELECT *, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start
        FROM ({clean_readings_sql("SELECT 2 AS is_train, * FROM reading_feed")})),
    feed_levels AS (
        SELECT window_start, column_name, level, count(*) AS level_rows
        FROM ({unpivot_levels_sql("feed", _CATEGORY_COLUMNS, "window_start")}) GROUP BY ALL),
    train_levels AS (
        SELECT column_name, level, 100 * count(*) / (SELECT count(*) FROM train) AS share
        FROM ({unpivot_levels_sql("train", _CATEGORY_COLUMNS, "is_train")}) GROUP BY column_name, level),
    hours AS (SELECT window_start, column_name, sum(level_rows)::BIGINT AS row_count FROM feed_levels GROUP BY ALL),
    expected AS (SELECT window_start, train_levels.* FROM hours JOIN train_levels USING (column_name))
    SELECT window_start, column_name, level, row_count, 100 * coalesce(level_rows, 0) / row_count AS feed_pct,
           coalesce(share, 0) AS train_pct, abs(feed_pct - train_pct) AS abs_diff_pct
    FROM feed_levels FULL JOIN expected USING (window_start, column_name, level)
    JOIN hours USING (window_start, column_name)
    QUALIFY row_number() OVER (
        PARTITION BY window_start, column_name ORDER BY round(abs_diff_pct, 9) DESC, level) = 1"""
