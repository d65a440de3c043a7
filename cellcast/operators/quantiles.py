"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in a single task's memory. Here, oversized groups are first
narrowed to the few small value ranges that contain the target ranks, using histogram passes that shuffle only bin
counts. Only those ranges and the small groups are then sorted.
"""

from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cellcast.operators.lookups import Lookup, join_lookups
from cellcast.operators.reshape import unpivot_values
from cellcast.runtime import checkpoint, get_max_task_rows

# Percentiles reported in demand summaries.
SUMMARY_PERCENTILES = {
    "p01": 0.01,
    "p05": 0.05,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
}

_LOW_CARDINALITY_THRESHOLD = 1000
_NUM_BINS = 4096

# Halve before subtracting to avoid overflow. The maximum gets its own bin, so every pass splits the range.
_BIN_EXPR = f"""IF(value = high, {_NUM_BINS + 1},
              coalesce(floor(try_divide(value / 2 - low / 2, high / 2 - low / 2) * {_NUM_BINS}), 0))"""

# A range spans `low` to `high` and contains `entries` rows with a weighted count of `weight`. `total` is the weighted
# count of the whole group, and `below` is the weighted count of the group's values less than `low`.
_RANGE_AGG_EXPRS = (
    "min(value) AS low",
    "max(value) AS high",
    "count(*) AS entries",
    "sum(weight) AS weight",
)


def compute_exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with non-null values, with one quantile column per name in ``probabilities``.

    Quantile ``p`` lies at position ``p * (n - 1)`` among the ``n`` sorted values. Values must be finite or null, and
    nulls are ignored. ``weight`` names an optional frequency weight column. ``df`` is read more than once, so it
    should be a plain scan or already materialized.
    """
    values_df = df.selectExpr(
        *by, f"CAST({value_col} AS DOUBLE) AS value", f"{weight or '1L'} AS weight"
    )
    candidates_df = _find_quantile_candidates(
        values_df.where("value IS NOT NULL"), by, probabilities.values()
    )
    partition_sql = f"PARTITION BY {', '.join(by)}, low"
    ranked_df = candidates_df.selectExpr(
        *by,
        "value",
        "weight",
        f"coalesce(below, 0) + sum(weight) OVER ({partition_sql} ORDER BY value ROWS UNBOUNDED PRECEDING) - weight AS below",
        f"""coalesce(total, sum(weight) OVER (
                {partition_sql} ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS total""",
    )
    return (
        ranked_df.where(_contains_target_rank_sql(probabilities.values()))
        .groupBy(*by, "total")
        .agg(
            *(
                _interpolate(name, probability)
                for name, probability in probabilities.items()
            )
        )
        .drop("total")
    )


def compute_column_medians(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, float | None]:
    """Compute each column's exact median in a single pass over ``df``; ``None`` if it has no non-null values."""
    values_df = unpivot_values(df, columns, keep=[weight] if weight else [])
    counts_df = checkpoint(
        values_df.groupBy("column_name", "value").agg(
            expr(f"sum({weight or '1L'}) AS count")
        )
    )
    medians_df = compute_exact_quantiles(
        counts_df, "value", {"median": 0.5}, by=["column_name"], weight="count"
    )
    return {**dict.fromkeys(columns), **dict(medians_df.collect())}


def compute_discrete_median(df: DataFrame, column: str) -> float | None:
    """Compute a column's median in one job, falling back to :func:`compute_column_medians` for high cardinality."""
    counts = dict(df.groupBy(column).count().take(_LOW_CARDINALITY_THRESHOLD + 1))
    if len(counts) > _LOW_CARDINALITY_THRESHOLD:
        return compute_column_medians(df, [column])[column]
    values = sorted(counts.keys() - {None})
    if not values:
        return None
    cum_counts = list(accumulate(counts[value] for value in values))
    lower, upper = (
        values[bisect_right(cum_counts, rank)]
        for rank in ((cum_counts[-1] - 1) // 2, cum_counts[-1] // 2)
    )
    return lower / 2 + upper / 2


def _find_quantile_candidates(
    values_df: DataFrame, by: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Return the values to sort, each with its range's ``low``, ``below`` and ``total`` (null for small groups)."""
    max_rows = get_max_task_rows(values_df.sparkSession)
    needs_split = f"entries > {max_rows} AND low < high"
    large_groups_df = (
        values_df.groupBy(*by)
        .agg(*map(expr, _RANGE_AGG_EXPRS))
        .where(f"entries > {max_rows}")
    )
    ranges = Lookup.compute(
        large_groups_df.selectExpr("*", "0L AS below", "weight AS total"), by
    )
    if ranges.table.isEmpty():
        return values_df.selectExpr(
            "*", "double(NULL) AS low", "bigint(NULL) AS below", "bigint(NULL) AS total"
        )

    while not ranges.table.where(needs_split).isEmpty():
        narrowed_df = _narrow_ranges(
            values_df,
            replace(ranges, table=ranges.table.where(needs_split)),
            probabilities,
        )
        ranges = Lookup.compute(
            narrowed_df.unionByName(ranges.table.where(f"NOT ({needs_split})")), by
        )

    # A range of tied values can be arbitrarily large, so represent it as a single weighted row.
    ties_df = ranges.table.where("low = high").selectExpr(
        *by, "low AS value", "weight", "low", "below", "total"
    )
    remaining_df = _with_ranges(values_df, ranges).where(
        "low IS NULL OR (low < high AND value BETWEEN low AND high)"
    )
    return remaining_df.drop("high").unionByName(ties_df)


def _with_ranges(values_df: DataFrame, ranges: Lookup) -> DataFrame:
    return join_lookups(
        values_df, replace(ranges, table=ranges.table.drop("entries", "weight"))
    )


def _narrow_ranges(
    values_df: DataFrame, ranges: Lookup, probabilities: Iterable[float]
) -> DataFrame:
    """Split each range into equal-width bins and return those containing a target rank as the new ranges."""
    window_sql = f"PARTITION BY {', '.join(ranges.keys)}, below ORDER BY bin"
    return (
        _with_ranges(values_df, ranges)
        .where("value BETWEEN low AND high")
        .groupBy(*ranges.keys, "below", "total", expr(f"{_BIN_EXPR} AS bin"))
        .agg(*map(expr, _RANGE_AGG_EXPRS))
        .withColumn("below", expr(f"below + sum(weight) OVER ({window_sql}) - weight"))
        .where(_contains_target_rank_sql(probabilities))
        .drop("bin")
    )


def _quantile_position_sql(probability: float) -> str:
    return f"({probability!r}D * (total - 1))"


def _contains_target_rank_sql(probabilities: Iterable[float]) -> str:
    positions = map(_quantile_position_sql, probabilities)
    return " OR ".join(
        f"(below <= ceil({position}) AND floor({position}) < below + weight)"
        for position in positions
    )


def _interpolate(name: str, probability: float) -> Column:
    position = _quantile_position_sql(probability)
    lower = f"max(IF(below <= floor({position}), value, NULL))"
    upper = f"max(IF(below <= ceil({position}), value, NULL))"
    fraction = f"({position} - floor({position}))"
    return expr(
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction}) AS {name}"
    )
