"""Reference DuckDB queries over views of the input tables. Tests compare their results with the scoring jobs' output.

The blend search evaluates every candidate on every row, as a brute-force check of the job's optimized search.
"""

from cellcast.plans.audit_sql import unpivot_levels_sql
from cellcast.plans.cleaning_sql import CLEANED_TRAIN_SQL, TAGGED_READINGS_SQL
from cellcast.plans.features_sql import select_features_sql
from cellcast.schema import HISTORY_PROFILES


def _clip_sql(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN least(greatest({expr}, 0), 1) END"


def _clipped_scores_sql(table: str) -> str:
    scores = ", ".join(
        f"{_clip_sql(f'score_{suffix}')} AS score_{suffix}" for suffix in "abc"
    )
    return f"SELECT DISTINCT row_index, {scores} FROM {table}"


def _error_metrics_sql(
    name_column: str, name: str, prediction_expr: str, table: str
) -> str:
    return f"""
    SELECT '{name}' AS {name_column}, count(*) AS scored_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
           CASE WHEN count(DISTINCT demand) = 1 THEN (max(abs(miss)) = 0)::DOUBLE
                ELSE 1 - sum(miss * miss) / sum(deviation * deviation) END AS r2
    FROM (SELECT demand, {prediction_expr} - demand AS miss, demand - avg(demand) OVER () AS deviation FROM {table})"""


_BLEND_EXPR = "(weight_a * score_a + weight_b * score_b + weight_c * score_c)"

_VALIDATION_ROWS_SQL = f"""
    SELECT * FROM ({CLEANED_TRAIN_SQL}) LEFT JOIN ({_clipped_scores_sql("holdout_scores")}) USING (row_index)
    WHERE day_no = 49"""

_BEST_BLEND_CTES = f"""
    WITH scored AS MATERIALIZED (
        SELECT demand, score_a, score_b, score_c, hour, roadtype, weather, geohash_prefix_4
        FROM ({_VALIDATION_ROWS_SQL}) WHERE demand + score_a + score_b + score_c IS NOT NULL),
    candidates AS (
        SELECT weight_a, weight_b, weight_c, avg(pow({_BLEND_EXPR} - demand, 2)) AS mse, count(*) AS scored_rows
        FROM (SELECT *, a / 50 AS weight_a, b / 50 AS weight_b, (50 - a - b) / 50 AS weight_c
              FROM (SELECT *, unnest(range(51 - a)) AS b FROM (SELECT *, unnest(range(51)) AS a FROM scored)))
        GROUP BY ALL),
    best AS MATERIALIZED (
        SELECT weight_a, weight_b, weight_c, sqrt(mse) AS rmse, scored_rows
        FROM candidates QUALIFY mse <= min(mse) OVER () + 1e-14 ORDER BY weight_a, weight_b LIMIT 1),
    blended AS (SELECT *, (SELECT {_BLEND_EXPR} FROM best) AS blend FROM scored)"""

ALIGNED_SCORES_SQL = (
    f"SELECT row_index, demand, score_a, score_b, score_c FROM ({_VALIDATION_ROWS_SQL})"
)

BEST_BLEND_SQL = f"{_BEST_BLEND_CTES} SELECT * FROM best"

FORECASTER_ERRORS_SQL = _BEST_BLEND_CTES + " UNION ALL ".join(
    _error_metrics_sql("model", model, model, "blended")
    for model in ("score_a", "score_b", "score_c", "blend")
)

SEGMENT_ERRORS_SQL = f"""
    {_BEST_BLEND_CTES}
    SELECT column_name, level, count(*) AS scored_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
           avg(miss) AS bias
    FROM ({unpivot_levels_sql("blended", "hour roadtype weather geohash_prefix_4", "blend - demand AS miss")})
    GROUP BY ALL"""

BLENDED_SUBMISSION_SQL = f"""
    {_BEST_BLEND_CTES}
    SELECT row_index, (SELECT {_clip_sql(_BLEND_EXPR)} FROM best) AS demand
    FROM test_readings LEFT JOIN ({_clipped_scores_sql("test_scores")}) USING (row_index)"""

HISTORY_BASELINES_SQL = f"""
    WITH scored AS MATERIALIZED (
        SELECT * FROM ({select_features_sql(TAGGED_READINGS_SQL, "day_no", "demand", *HISTORY_PROFILES)})
        WHERE day_no = 49 AND demand IS NOT NULL)
    {" UNION ALL ".join(_error_metrics_sql("profile", profile, _clip_sql(profile), "scored") for profile in HISTORY_PROFILES)}"""
