"""Ranking and top-N operators that avoid sending a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number, spark_partition_id

from cellcast.operators.lookups import Lookup, join_lookups
from cellcast.runtime import materialize, get_max_task_rows


def dense_rank(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str = "rank_no",
) -> DataFrame:
    """Add a 1-based dense rank within each group, sorted by ``order``.

    Input too large for one task is range-partitioned and ranked per partition, then offset by the number of ranks in
    the preceding partitions. ``df`` is read more than once, so it should be materialized.
    """
    if df.count() <= get_max_task_rows(df.sparkSession):
        return df.withColumn(
            rank_col, F.dense_rank().over(Window.partitionBy(*by).orderBy(*order))
        )

    partition_keys = ["_slice", *by]
    local_ranks_df = materialize(
        df.repartitionByRange(*by, *order)
        .withColumn("_slice", spark_partition_id())
        .withColumn(
            rank_col,
            F.dense_rank().over(Window.partitionBy(*partition_keys).orderBy(*order)),
        )
    )
    offsets_df = (
        local_ranks_df.groupBy(*partition_keys)
        .agg(F.max(rank_col).alias("used"))
        .selectExpr(
            *partition_keys,
            f"sum(used) OVER (PARTITION BY {', '.join(by)} ORDER BY _slice) - used AS _offset",
        )
    )
    return (
        join_lookups(local_ranks_df, Lookup.compute(offsets_df, partition_keys))
        .withColumn(rank_col, expr(f"CAST({rank_col} + _offset AS INT)"))
        .drop("_slice", "_offset")
    )


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``rank_no``. Spark applies the group limit before the shuffle."""
    ranked_df = df.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.where(f"rank_no <= {n}")


def get_top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows overall, ranked in ``rank_no``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("rank_no", row_number().over(Window.orderBy(*order)))
    )
