"""Data quality checks on stored tables: sizes, duplicates, nulls, target quality and ids. NaN counts as missing."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, desc, expr, isnull, lit

from cellcast.functions.numbers import (
    finite_or_null,
    nan_to_null,
    outside_unit_range,
    rounded_percentage,
)
from cellcast.operators.quantiles import SUMMARY_PERCENTILES, compute_exact_quantiles
from cellcast.operators.ranking import get_top_n_per_group
from cellcast.operators.reshape import unpivot_values, union_all, union_with_table_name
from cellcast.operators.skew import count_row_occurrences, get_max_rows_in_memory
from cellcast.runtime import create_local_df

PREVIEW_ROWS = 5
NULL_REPORT_COLUMNS = 15


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return (
        df.withColumns({name: nan_to_null(col(name)) for name in float_cols})
        if float_cols
        else df
    )


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ``row_index``."""
    return df.orderBy("row_index").limit(num_rows)


def row_counts(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the ``row_count`` of each table."""
    return union_with_table_name(
        {name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()},
        name_col,
    )


def table_shapes(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the ``row_count``, ``column_count`` and ``null_count`` of each table."""

    def compute_shape(df: DataFrame) -> DataFrame:
        nulls_per_row = " + ".join(f"int({column} IS NULL)" for column in df.columns)
        return df.selectExpr(
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"coalesce(sum({nulls_per_row}), 0) AS null_count",
        )

    return union_with_table_name(
        {name: compute_shape(df) for name, df in tables.items()}, name_col
    )


def compute_table_metrics(df: DataFrame, **checks: Column) -> DataFrame:
    """Count rows, columns, duplicate rows, missing values and rows flagged by ``checks`` as (``measure``, ``amount``).

    Duplicates are rows identical in all columns, excluding the first occurrence. The number of rows held by each task
    is bounded regardless of table size or skew.
    """
    nulls_per_row = " + ".join(f"int({column} IS NULL)" for column in df.columns)
    totals_df = (
        count_row_occurrences(replace_nan_with_null(df), "_copies")
        .select(
            "*", *(condition.alias(f"_{name}") for name, condition in checks.items())
        )
        .selectExpr(
            "coalesce(sum(_copies), 0) AS rows",
            f"{len(df.columns)}L AS columns",
            "coalesce(sum(_copies - 1), 0) AS duplicate_rows",
            f"coalesce(sum(_copies * ({nulls_per_row})), 0) AS missing_values",
            *(
                f"coalesce(sum(_copies) FILTER (WHERE _{name}), 0) AS {name}"
                for name in checks
            ),
        )
    )
    return totals_df.unpivot([], None, "measure", "amount")


def find_unseen_cells(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return the raw geohashes in test but not in train, with their ``test_rows``. The comparison is null-safe."""
    cells_df = train_df.selectExpr("geohash", "true AS in_train").union(
        test_df.selectExpr("geohash", "false AS in_train")
    )
    return (
        cells_df.groupBy("geohash")
        .agg(expr("count(*) AS test_rows"), expr("bool_or(in_train) AS in_train"))
        .where("NOT in_train")
        .drop("in_train")
    )


def compute_raw_metrics(
    train_df: DataFrame, test_df: DataFrame, submission_df: DataFrame
) -> DataFrame:
    """Return table metrics, target quality and the unseen cell count as (``table_name``, ``measure``, ``amount``)."""
    unseen_df = find_unseen_cells(train_df, test_df).selectExpr(
        "'unseen_geohashes' AS measure", "count(*) AS amount"
    )
    is_missing = nan_to_null(col("demand")).isNull()
    is_out_of_range = outside_unit_range(col("demand"))
    metrics = {
        "train_readings": compute_table_metrics(
            train_df, target_missing=is_missing, target_out_of_range=is_out_of_range
        ),
        "test_readings": compute_table_metrics(test_df).unionByName(unseen_df),
        "submission_draft": compute_table_metrics(submission_df),
    }
    return union_with_table_name(metrics, "table_name")


class LevelCounts(NamedTuple):
    """Precomputed value counts for ``columns``, as (``column_name``, ``level``, ``count``) rows."""

    columns: Sequence[str]
    counts: DataFrame


def _get_high_cardinality_columns(df: DataFrame) -> list[str]:
    """Return columns whose cardinality exceeds the per-task limit. The estimate only selects the counting strategy."""
    limit = get_max_rows_in_memory(df.sparkSession)
    if not df.columns or df.count() <= limit:
        return []
    estimates = df.select(*map(approx_count_distinct, df.columns)).first()
    return [
        column
        for column, estimate in zip(df.columns, estimates, strict=True)
        if estimate > limit
    ]


def _compute_column_counts(
    df: DataFrame, level_counts: LevelCounts | None
) -> DataFrame:
    """Count rows, nulls and distinct values per column. Low-cardinality columns of one type share an aggregation."""
    precomputed_cols = [
        name
        for name, data_type in df.dtypes
        if level_counts and name in level_counts.columns and data_type == "string"
    ]
    high_cardinality_cols = _get_high_cardinality_columns(df.drop(*precomputed_cols))
    cols_by_type = defaultdict(list)
    for column, data_type in df.drop(*precomputed_cols, *high_cardinality_cols).dtypes:
        cols_by_type[data_type].append(column)
    value_counts = [
        replace_nan_with_null(df)
        .unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .selectExpr("column_name", "count", "value IS NULL AS missing")
        for columns in cols_by_type.values()
    ]
    for column in high_cardinality_cols:
        counts_df = count_row_occurrences(
            replace_nan_with_null(df).select(col(column).alias("value"))
        )
        value_counts.append(
            counts_df.select(
                lit(column).alias("column_name"),
                "count",
                isnull("value").alias("missing"),
            )
        )
    if precomputed_cols:
        levels_df = level_counts.counts.where(
            col("column_name").isin(precomputed_cols)
        ).where("count > 0")
        value_counts.append(
            levels_df.selectExpr("column_name", "count", "level IS NULL AS missing")
        )
    types_df = create_local_df(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    return (
        union_all(value_counts)
        .unionByName(types_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            expr("max(data_type) AS data_type"),
            expr("sum(count) AS row_count"),
            expr("sum(IF(missing, count, 0)) AS missing_count"),
            expr("count_if(NOT missing) AS unique_count"),
        )
    )


def profile_columns(
    tables: Mapping[str, DataFrame],
    level_counts: Mapping[str, LevelCounts] | None = None,
) -> DataFrame:
    """Report the data type, missing values and exact distinct count for every column of each table.

    String columns with precomputed ``level_counts`` are not rescanned.
    """
    counts_by_table = {
        name: _compute_column_counts(df, (level_counts or {}).get(name))
        for name, df in tables.items()
    }
    counts_df = union_with_table_name(counts_by_table, "table_name")
    missing_pct = rounded_percentage(col("missing_count"), col("row_count")).alias(
        "missing_pct"
    )
    return counts_df.select(
        "table_name",
        "column_name",
        "data_type",
        "missing_count",
        missing_pct,
        "unique_count",
    )


def describe_demand(
    tables: Mapping[str, DataFrame],
    percentiles: Mapping[str, float] = SUMMARY_PERCENTILES,
) -> DataFrame:
    """Summarise finite demand per table: count, mean, sample standard deviation, min, max and exact percentiles."""
    demand_by_table = {
        name: unpivot_values(
            df.select(finite_or_null(col("demand")).alias(name)), [name]
        ).toDF("table_name", "demand")
        for name, df in tables.items()
    }
    stats_df = union_all(
        demand_df.selectExpr(
            f"'{name}' AS table_name",
            "count(demand) AS demand_count",
            "avg(demand) AS mean_demand",
            "stddev_samp(demand) AS std_demand",
            "min(demand) AS min_demand",
            "max(demand) AS max_demand",
        )
        for name, demand_df in demand_by_table.items()
    )
    quantiles_df = compute_exact_quantiles(
        union_all(demand_by_table.values()), "demand", percentiles, by=["table_name"]
    )
    columns = [
        "demand_count",
        "mean_demand",
        "std_demand",
        "min_demand",
        *percentiles,
        "max_demand",
    ]
    combined_df = stats_df.unionByName(quantiles_df, allowMissingColumns=True)
    return combined_df.groupBy("table_name").agg(
        *(expr(f"max({column}) AS {column}") for column in columns)
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return the null count of every column as (``column_name``, ``missing_count``)."""
    counts_df = df.selectExpr(
        *(f"count(*) - count({column}) AS {column}" for column in df.columns)
    )
    return counts_df.unpivot([], None, "column_name", "missing_count")


def build_null_report(
    datasets: Mapping[str, DataFrame], columns: int = NULL_REPORT_COLUMNS
) -> DataFrame:
    """Return each dataset's top ``columns`` columns by null count, with its total null count across all columns."""
    counts_df = union_with_table_name(
        {name: count_nulls(df) for name, df in datasets.items()}, "dataset"
    )
    with_totals_df = counts_df.selectExpr(
        "*", "sum(missing_count) OVER (PARTITION BY dataset) AS total_missing"
    )
    ranked_df = get_top_n_per_group(
        with_totals_df, ["dataset"], [desc("missing_count"), "column_name"], columns
    )
    return ranked_df.select(
        "dataset", "rank_no", "column_name", "missing_count", "total_missing"
    )


def submission_problems(test_df: DataFrame, submission_df: DataFrame) -> DataFrame:
    """Return (``row_index``, ``problem``, ``draft_rows``) per validation error, or no rows for a valid submission.

    The tables are unioned and aggregated by id, which avoids the skew a heavily duplicated id would cause in a join.
    """
    demand = col("demand")
    flags_df = submission_df.select(
        "row_index",
        nan_to_null(demand).isNull().alias("blank"),
        outside_unit_range(demand).alias("outside"),
    )
    id_counts_df = (
        flags_df.unionByName(
            test_df.selectExpr("row_index", "true AS expected"),
            allowMissingColumns=True,
        )
        .groupBy("row_index")
        .agg(
            expr("count(expected) > 0 AS expected"),
            expr("count(blank) AS entries"),
            expr("count_if(blank) AS blank"),
            expr("count_if(outside) AS outside"),
        )
    )
    problems_expr = """stack(5,
        'missing', entries = 0, entries,
        'unknown', NOT expected, entries,
        'repeated', entries > 1, entries,
        'no_value', blank > 0, blank,
        'out_of_range', outside > 0, outside) AS (problem, found, draft_rows)"""
    return (
        id_counts_df.selectExpr("row_index", problems_expr).where("found").drop("found")
    )
