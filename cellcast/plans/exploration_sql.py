"""What the exploration jobs return, stated as DuckDB SQL over views of the input tables. Tests compare the two."""

from cellcast.plans.audit_sql import unpivot_levels_sql
from cellcast.plans.cleaning_sql import CLEANED_ROWS_SQL, CLEANED_TRAIN_SQL

_TRAIN_CTE = f"train AS MATERIALIZED ({CLEANED_TRAIN_SQL})"

_NUMERIC_COLUMNS = """day_no hour minute time_index total_minutes numberoflanes temperature temp_capped geo_lat geo_lon
    large_vehicle_allowed has_landmark is_peak_hour is_morning_peak is_evening_peak is_late_night
    lane_vehicle_interaction peak_lane_interaction""".split()


def unpivot_values_sql(columns: list[str], name: str, value: str) -> str:
    """SQL for a select list that gives one row per column, with its ``name`` and its ``value``."""
    return f"unnest({columns}) AS {name}, unnest([{', '.join(f'{column}::DOUBLE' for column in columns)}]) AS {value}"


def append_null_row_sql(rows: str) -> str:
    """SQL that adds a row of nulls to a query, so that per-column results also exist for an empty table."""
    return f"SELECT * FROM ({rows}) UNION ALL BY NAME SELECT NULL::DOUBLE AS demand"


_PEARSON_EXPR = """CASE WHEN count(DISTINCT a) FILTER (b IS NOT NULL) > 1 AND count(DISTINCT b) FILTER (a IS NOT NULL) > 1
                   THEN corr(a, b) END"""


def rank_correlations_sql(rows: str, features: list[str]) -> str:
    """SQL that ranks the features of a query by the size of their correlation with demand."""
    return f"""
    SELECT feature, {_PEARSON_EXPR} AS correlation,
           row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::INT AS rank_no
    FROM (SELECT {unpivot_values_sql(features, "feature", "a")}, demand AS b FROM ({append_null_row_sql(rows)}))
    GROUP BY feature"""


DEMAND_BY_SLOT_SQL = f"""
    WITH {_TRAIN_CTE}
    SELECT time_index, avg(demand) AS mean_demand, median(demand) AS median_demand, count(demand) AS demand_count
    FROM train GROUP BY time_index"""

DEMAND_BY_HOUR_SQL = f"""
    WITH {_TRAIN_CTE} SELECT hour, avg(demand) AS mean_demand, count(demand) AS demand_count FROM train GROUP BY hour"""

DEMAND_BY_DAY_SLOT_SQL = f"""
    WITH {_TRAIN_CTE}
    SELECT day_no, time_index, avg(demand) AS mean_demand, count(*) AS demand_count
    FROM train WHERE day_no IS NOT NULL AND demand IS NOT NULL GROUP BY ALL"""

DEMAND_LEVELS_SQL = f"""
    WITH {_TRAIN_CTE}
    {unpivot_levels_sql("train", "roadtype weather largevehicles landmarks numberoflanes is_peak_hour", "demand")}"""

DEMAND_BY_CATEGORY_SQL = f"""
    SELECT column_name, level, avg(demand) AS mean_demand, count(demand) AS demand_count,
           row_number() OVER (PARTITION BY column_name ORDER BY round(mean_demand, 12) DESC NULLS LAST, level)::INT
               AS rank_no
    FROM ({DEMAND_LEVELS_SQL}) GROUP BY column_name, level"""

CELL_SUMMARY_SQL = f"""
    WITH {_TRAIN_CTE}
    SELECT geohash, count(*) AS row_count, avg(demand) AS mean_demand, median(demand) AS median_demand, geo_lat, geo_lon
    FROM train GROUP BY ALL"""

TOP_LOCATIONS_SQL = f"""
    SELECT row_number() OVER (ORDER BY round(mean_demand, 12) DESC NULLS LAST, geohash)::INT AS rank_no, *
    FROM ({CELL_SUMMARY_SQL}) QUALIFY rank_no <= 20"""

AREA_PEAK_DEMAND_SQL = f"""
    WITH {_TRAIN_CTE}
    SELECT prefix_length, substr(geohash, 1, prefix_length) AS area, count(DISTINCT geohash) AS cell_count,
           count(*) AS row_count, avg(demand) AS mean_demand,
           avg(demand) FILTER (hour BETWEEN 7 AND 10) AS morning_mean,
           avg(demand) FILTER (hour BETWEEN 16 AND 19) AS evening_mean,
           avg(demand) FILTER (hour NOT BETWEEN 7 AND 10 AND hour NOT BETWEEN 16 AND 19) AS offpeak_mean
    FROM (SELECT *, unnest([3, 4, 5]) AS prefix_length FROM train) GROUP BY 1, 2"""

_SERIES_CTES = f"""
    {_TRAIN_CTE},
    observed AS (
        SELECT 'demand' AS series, 60 AS bins, demand AS value FROM train WHERE demand IS NOT NULL
        UNION ALL SELECT 'log1p', 60, ln(1 + demand) FROM train WHERE demand > -1
        UNION ALL SELECT 'cell_mean', 50, avg(demand) FROM train WHERE demand IS NOT NULL GROUP BY geohash),
    ranges AS (
        SELECT series, bins, min(value) AS low, max(value) AS high, stddev_samp(value) * pow(count(*), -0.2) AS h
        FROM observed GROUP BY ALL)"""

HISTOGRAMS_SQL = f"""
    WITH {_SERIES_CTES},
    edges AS (
        SELECT series, bin_no::INT AS bin_no, bin_no = bins - 1 AS is_last,
               first_edge + bin_no * ((last_edge - first_edge) / bins) AS bin_low,
               first_edge + (bin_no + 1) * ((last_edge - first_edge) / bins) AS bin_high
        FROM (SELECT *, if(low = high, low - 0.5, low) AS first_edge, if(low = high, high + 0.5, high) AS last_edge,
                     unnest(range(bins)) AS bin_no
              FROM ranges))
    SELECT edges.series, bin_no, bin_low, bin_high, count(value) AS value_count
    FROM edges LEFT JOIN observed
      ON observed.series = edges.series AND value >= bin_low AND (value < bin_high OR is_last)
    GROUP BY ALL"""

DENSITIES_SQL = f"""
    WITH {_SERIES_CTES},
    points AS (
        SELECT *, low + point_no * (high - low) / 199 AS x
        FROM (SELECT *, unnest(range(200)) AS point_no FROM ranges WHERE low < high)),
    curves AS (
        SELECT series, point_no::INT AS point_no, x,
               sum(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi())) * (high - low) / points.bins) AS height
        FROM points JOIN observed USING (series) GROUP BY ALL)
    SELECT * REPLACE (if(height < 1e-9, 0, height) AS height) FROM curves"""

BOX_STATS_SQL = f"""
    WITH {_TRAIN_CTE},
    scoped AS (SELECT unnest(['all', day_no::VARCHAR]) AS scope, demand FROM train WHERE demand IS NOT NULL),
    quartiles AS (
        SELECT scope, quantile_cont(demand, 0.25) AS q1, median(demand) AS median_demand,
               quantile_cont(demand, 0.75) AS q3
        FROM scoped GROUP BY scope),
    placed AS (
        SELECT *, demand BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM scoped JOIN quartiles USING (scope))
    SELECT scope, count(*) AS demand_count, q1, median_demand, q3, min(demand) FILTER (inside) AS whisker_low,
           max(demand) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
    FROM placed GROUP BY ALL"""

CORRELATION_MATRIX_SQL = f"""
    WITH train AS ({append_null_row_sql(CLEANED_TRAIN_SQL)}),
    first_columns AS (SELECT *, {unpivot_values_sql(["demand", *_NUMERIC_COLUMNS], "column_a", "a")} FROM train)
    SELECT column_a, column_b, {_PEARSON_EXPR} AS correlation
    FROM (SELECT column_a, a, {unpivot_values_sql(["demand", *_NUMERIC_COLUMNS], "column_b", "b")} FROM first_columns)
    GROUP BY ALL"""

TARGET_CORRELATION_SQL = rank_correlations_sql(CLEANED_TRAIN_SQL, _NUMERIC_COLUMNS)

DISTRIBUTION_DRIFT_SQL = f"""
    WITH cleaned AS MATERIALIZED ({CLEANED_ROWS_SQL}),
    levels AS (
        {unpivot_levels_sql("cleaned", "hour time_index roadtype weather numberoflanes largevehicles landmarks", "is_train")}),
    shares AS (
        SELECT column_name, level,
               10000 * sum(is_train) / (SELECT greatest(count(*), 1) FROM train_readings) AS train_share,
               10000 * sum(1 - is_train) / (SELECT greatest(count(*), 1) FROM test_readings) AS test_share
        FROM levels GROUP BY column_name, level)
    SELECT column_name,
           row_number() OVER (
               PARTITION BY column_name ORDER BY round(abs(train_share - test_share) / 100, 9) DESC, level)::INT
               AS rank_no,
           level, round_even(train_share, 0) / 100 AS train_pct, round_even(test_share, 0) / 100 AS test_pct,
           round_even(abs(train_share - test_share), 0) / 100 AS abs_diff_pct
    FROM shares QUALIFY rank_no <= 15"""

REPORT_QUERIES = {
    "demand_histograms": HISTOGRAMS_SQL,
    "demand_density": DENSITIES_SQL,
    "demand_box_stats": BOX_STATS_SQL,
    "demand_by_slot": DEMAND_BY_SLOT_SQL,
    "demand_by_hour": DEMAND_BY_HOUR_SQL,
    "demand_by_day_slot": DEMAND_BY_DAY_SLOT_SQL,
    "demand_by_category": DEMAND_BY_CATEGORY_SQL,
    "category_mean_interval": f"SELECT * FROM ({DEMAND_BY_CATEGORY_SQL}) WHERE demand_count > 0",
    "geo_summary": CELL_SUMMARY_SQL,
    "top_locations": TOP_LOCATIONS_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "target_correlation": TARGET_CORRELATION_SQL,
    "distribution_drift": DISTRIBUTION_DRIFT_SQL,
}

REPORT_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count FROM ({rows})"
    for report, rows in REPORT_QUERIES.items()
)
