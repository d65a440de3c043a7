"""DuckDB reference queries over views of the input tables. Tests compare their results with the audit jobs' output."""

from cellcast.plans.cleaning_sql import TAGGED_READINGS_SQL
from cellcast.schema import SUBMISSION_SCHEMA, TEST_SCHEMA, TRAIN_SCHEMA

_SCHEMAS = {
    "train_readings": TRAIN_SCHEMA,
    "test_readings": TEST_SCHEMA,
    "submission_draft": SUBMISSION_SCHEMA,
}


def unpivot_levels_sql(relation: str, columns: str, keep: str) -> str:
    """Build SQL that unpivots the space-separated ``columns`` of a relation into (``column_name``, ``level``) rows."""
    return " UNION ALL ".join(
        f"SELECT '{column}' AS column_name, {column}::VARCHAR AS level, {keep} FROM {relation}"
        for column in columns.split()
    )


def _column_value_sql(column: str) -> str:
    return (
        "CASE WHEN NOT isnan(demand) THEN demand END" if column == "demand" else column
    )


def _table_measures_sql(table: str) -> str:
    columns = _SCHEMAS[table].names
    distinct_rows_sql = (
        f"SELECT DISTINCT {', '.join(map(_column_value_sql, columns))} FROM {table}"
    )
    null_count_sql = " + ".join(
        f"count(*) - count({_column_value_sql(column)})" for column in columns
    )
    return f"""
    SELECT '{table}' AS table_name, unnest(['rows', 'columns', 'duplicate_rows', 'missing_values']) AS measure,
           unnest([count(*), {len(columns)}, count(*) - (SELECT count(*) FROM ({distinct_rows_sql})), {null_count_sql}]) AS amount
    FROM {table}"""


UNSEEN_CELLS_SQL = """
    SELECT geohash, count(*) AS test_rows
    FROM test_readings test
    WHERE NOT EXISTS (SELECT 1 FROM train_readings train WHERE train.geohash IS NOT DISTINCT FROM test.geohash)
    GROUP BY geohash"""

RAW_MEASURES_SQL = f"""
    {" UNION ALL ".join(map(_table_measures_sql, _SCHEMAS))}
    UNION ALL
    SELECT 'train_readings', 'target_missing', count(*) FROM train_readings WHERE demand IS NULL OR isnan(demand)
    UNION ALL
    SELECT 'train_readings', 'target_out_of_range', count(*)
    FROM train_readings WHERE NOT isnan(demand) AND demand NOT BETWEEN 0 AND 1
    UNION ALL
    SELECT 'test_readings', 'unseen_geohashes', count(*) FROM ({UNSEEN_CELLS_SQL})"""

FIRST_READINGS_SQL = f"""
    SELECT * FROM ({TAGGED_READINGS_SQL}) QUALIFY row_number() OVER (PARTITION BY is_train ORDER BY row_index) <= 5"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
           count(*) - count({_column_value_sql(field.name)}) AS missing_count,
           round_even(10000 * missing_count / nullif(count(*), 0), 0) / 100 AS missing_pct,
           count(DISTINCT {_column_value_sql(field.name)}) AS unique_count
    FROM {table}"""
    for table in ("train_readings", "test_readings")
    for field in _SCHEMAS[table]
)

DEMAND_SUMMARY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS demand_count, avg(demand) AS mean_demand,
           stddev_samp(demand) AS std_demand, min(demand) AS min_demand,
           quantile_cont(demand, 0.01) AS p01, quantile_cont(demand, 0.05) AS p05, quantile_cont(demand, 0.25) AS p25,
           quantile_cont(demand, 0.5) AS p50, quantile_cont(demand, 0.75) AS p75, quantile_cont(demand, 0.95) AS p95,
           quantile_cont(demand, 0.99) AS p99, max(demand) AS max_demand
    FROM {table} WHERE isfinite(demand)"""
    for table in ("train_readings", "submission_draft")
)

CATEGORY_SHARES_SQL = f"""
    WITH tagged AS ({TAGGED_READINGS_SQL}),
    counts AS (
        SELECT column_name, level, sum(is_train) AS train_rows, sum(1 - is_train) AS test_rows
        FROM ({unpivot_levels_sql("tagged", "roadtype largevehicles landmarks weather numberoflanes", "is_train")})
        GROUP BY ALL)
    SELECT column_name, level,
           round_even(10000 * train_rows / (SELECT greatest(count(*), 1) FROM train_readings), 0) / 100 AS train_pct,
           round_even(10000 * test_rows / (SELECT greatest(count(*), 1) FROM test_readings), 0) / 100 AS test_pct,
           row_number() OVER (PARTITION BY column_name ORDER BY train_rows DESC, level NULLS LAST)::INT AS rank_no
    FROM counts"""

SUBMISSION_PROBLEMS_SQL = """
    SELECT row_index, 'missing' AS problem, 0::BIGINT AS draft_rows
    FROM test_readings ANTI JOIN submission_draft USING (row_index)
    UNION ALL
    SELECT row_index, 'unknown', count(*) FROM submission_draft ANTI JOIN test_readings USING (row_index) GROUP BY 1
    UNION ALL
    SELECT row_index, 'repeated', count(*) FROM submission_draft GROUP BY 1 HAVING count(*) > 1
    UNION ALL
    SELECT row_index, 'no_value', count(*) FROM submission_draft WHERE demand IS NULL OR isnan(demand) GROUP BY 1
    UNION ALL
    SELECT row_index, 'out_of_range', count(*)
    FROM submission_draft WHERE NOT isnan(demand) AND demand NOT BETWEEN 0 AND 1 GROUP BY 1"""
