"""Single-pass approximations of expensive statistics, using sketches with fixed memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from cellcast.operators.audit import replace_nan_with_null
from cellcast.operators.imputation import LOWER_CAP, UPPER_CAP
from cellcast.operators.quantiles import SUMMARY_PERCENTILES
from cellcast.operators.reshape import explode_day_scopes
from cellcast.runtime import create_local_df

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
PERCENTILE_ACCURACY = 5000


def approx_column_profile(
    df: DataFrame, precision: int = DISTINCT_PRECISION
) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts for each column, per day and overall.

    Daily sketches are built in one pass and merged for the overall estimates. Values are hashed first because the
    HLL sketch supports neither doubles nor empty strings.
    """
    column_stats_sql = ", ".join(
        f"""struct('{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS missing_count,
                   hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {precision}) AS sketch)"""
        for column in df.columns
    )
    daily_df = (
        replace_nan_with_null(df)
        .groupBy("day_no")
        .agg(expr(f"array({column_stats_sql}) AS columns"))
    )
    sketches_df = explode_day_scopes(daily_df).selectExpr("scope", "inline(columns)")
    placeholder_rows = [("all", column) for column in df.columns]
    placeholder_df = create_local_df(
        df.sparkSession, placeholder_rows, "scope string, column_name string"
    )
    return (
        sketches_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("scope", "column_name")
        .agg(
            expr("coalesce(sum(row_count), 0) AS row_count"),
            expr("coalesce(sum(missing_count), 0) AS missing_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS unique_estimate"),
        )
    )


def approx_demand_percentiles(
    parsed_df: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate demand percentiles overall and per day, time slot and geohash."""
    groupings_sql = """stack(4,
        'all', 'all',
        'day_no', string(day_no),
        'time_index', string(time_index),
        'geohash', geohash) AS (grouping_name, level)"""
    percentile_exprs = [
        f"estimates[{index}] AS {name}"
        for index, name in enumerate(SUMMARY_PERCENTILES)
    ]
    estimates = percentile_approx(
        "demand", list(SUMMARY_PERCENTILES.values()), accuracy
    )
    return (
        parsed_df.where("demand IS NOT NULL")
        .selectExpr(groupings_sql, "demand")
        .where("level IS NOT NULL")
        .groupBy("grouping_name", "level")
        .agg(expr("count(*) AS demand_count"), estimates.alias("estimates"))
        .selectExpr("* EXCEPT (estimates)", *percentile_exprs)
    )


def approx_cleaning_stats(
    parsed_train_df: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate the median lane count, temperature medians at all three grains and the temperature clipping bounds."""
    groupings_sql = """stack(4,
        'lanes_median', NULL, NULL, numberoflanes,
        'temperature_median', NULL, NULL, temperature,
        'weather_median', weather, NULL, temperature,
        'weather_hour_median', weather, hour, temperature) AS (median_of, weather, hour, value)"""
    statistics_sql = """stack(3,
        median_of, estimates[1],
        IF(median_of = 'temperature_median', 'temperature_p01', NULL), estimates[0],
        IF(median_of = 'temperature_median', 'temperature_p99', NULL), estimates[2]) AS (statistic, estimate)"""
    estimates = percentile_approx("value", [LOWER_CAP, 0.5, UPPER_CAP], accuracy)
    return (
        parsed_train_df.selectExpr(groupings_sql)
        .where("value IS NOT NULL")
        .groupBy("median_of", "weather", "hour")
        .agg(expr("count(*) AS value_count"), estimates.alias("estimates"))
        .selectExpr("*", statistics_sql)
        .where("statistic IS NOT NULL")
        .select("statistic", "weather", "hour", "value_count", "estimate")
    )
