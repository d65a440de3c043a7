"""What the correction jobs return, stated as DuckDB SQL over views of the input tables. Tests compare the two."""

from cellcast.plans.audit_sql import unpivot_levels_sql
from cellcast.plans.cleaning_sql import clean_readings_sql

LATEST_MESSAGES_SQL = """
    SELECT row_index, * EXCLUDE row_index REPLACE (CASE WHEN NOT isnan(demand) THEN demand END AS demand)
    FROM reading_feed
    QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY message_id DESC) = 1"""

MERGED_READINGS_SQL = f"""
    SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(demand) THEN demand END AS demand), 'kept' AS change_kind
    FROM train_readings ANTI JOIN reading_feed USING (row_index)
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id, received_at),
           if(row_index IN (SELECT row_index FROM train_readings), 'updated', 'inserted') AS change_kind
    FROM ({LATEST_MESSAGES_SQL})"""

CURRENT_TARGET_MEANS_SQL = f"""
    WITH cleaned AS MATERIALIZED ({clean_readings_sql(f"SELECT 1 AS is_train, * FROM ({MERGED_READINGS_SQL})")})
    SELECT column_name, level, count(*) AS demand_count,
           (sum(demand) + 30 * (SELECT avg(demand) FROM cleaned)) / (count(*) + 30) AS target_mean
    FROM ({unpivot_levels_sql("cleaned", "geohash geohash_prefix_4 geohash_prefix_5 roadtype weather road_weather", "demand")})
    WHERE demand IS NOT NULL
    GROUP BY column_name, level"""
