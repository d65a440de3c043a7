"""Skew-aware partitioning that salts hot keys."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from cellcast.runtime import get_shuffle_partitions, create_local_df, get_max_task_rows

SHARD_COLUMN = "_shard"

# Number of hot-key shards that make up an average-sized partition.
_SHARDS_PER_PARTITION = 4

# Approximate sample size per shard for estimating key counts. Sampling affects only shard sizing, never results.
_SAMPLES_PER_SHARD = 1000

# Row limit for a task that sorts or hashes all its input, as a multiple of the maximum group size.
_GROUPS_IN_MEMORY = 5


def get_max_rows_in_memory(spark: SparkSession) -> int:
    """Return the maximum number of rows that one task may sort or hash."""
    return _GROUPS_IN_MEMORY * get_max_task_rows(spark)


@dataclass(frozen=True)
class Sharding:
    """Hash partitioning on ``key`` that splits each hot key into shards in proportion to its row count.

    ``hot_keys`` is bounded at about four rows per partition regardless of the data, because a key is hot only if its
    row count exceeds a quarter of the average partition size.
    """

    key: str
    partitions: int
    hot_keys: DataFrame | None

    @classmethod
    def measure(
        cls, df: DataFrame, key: str, num_partitions: int, row_count: int
    ) -> "Sharding":
        """Sample ``df``, which has ``row_count`` rows, to detect hot keys and choose their shard counts."""
        spark = df.sparkSession
        rows_per_shard = max(
            get_max_task_rows(spark),
            math.ceil(row_count / (_SHARDS_PER_PARTITION * num_partitions)),
        )
        hot_keys = []
        if row_count > rows_per_shard:
            samples_per_shard = min(rows_per_shard, _SAMPLES_PER_SHARD)
            sample_df = df.select(key).sample(
                samples_per_shard / rows_per_shard, seed=0
            )
            counts_df = (
                sample_df.groupBy(xxhash64(key))
                .count()
                .where(col("count") > samples_per_shard)
            )
            hot_keys = [
                (key_hash, min(math.ceil(count / samples_per_shard), num_partitions))
                for key_hash, count in counts_df.collect()
            ]
        return cls(
            key,
            num_partitions,
            (
                create_local_df(spark, hot_keys, "_key_hash long, _pieces int")
                if hot_keys
                else None
            ),
        )

    @classmethod
    def within_memory(cls, df: DataFrame, key: str) -> "Sharding | None":
        """Plan partitions of at most about :func:`get_max_rows_in_memory` rows; ``None`` if ``df`` fits in one."""
        spark, row_count = df.sparkSession, df.count()
        min_partitions = math.ceil(row_count / get_max_rows_in_memory(spark))
        return (
            cls.measure(
                df, key, max(get_shuffle_partitions(spark), min_partitions), row_count
            )
            if min_partitions > 1
            else None
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into hot-key rows and all remaining rows, without a shuffle."""
        if self.hot_keys is None:
            return df.limit(0), df
        hot_keys_df = broadcast(self.hot_keys)
        is_hot = xxhash64(self.key) == col("_key_hash")
        return df.join(hot_keys_df, is_hot, "left_semi"), df.join(
            hot_keys_df, is_hot, "left_anti"
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Repartition ``df``, salting hot keys to spread their rows across shards.

        The salt is derived from ``row_index``, if present, and the input partition ID. The partition ID spreads even
        identical rows, and unlike a random salt, both are deterministic across task retries.
        """
        id_hash_sql = "bigint(hash(row_index))" if "row_index" in df.columns else "0"
        return self._partition(
            df, f"int(pmod({id_hash_sql} + spark_partition_id(), coalesce(_pieces, 1)))"
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Repartition the other side of a salted join, replicating each hot-key row to all of that key's shards."""
        return self._partition(df, "explode(sequence(0, coalesce(_pieces, 1) - 1))")

    def _partition(self, df: DataFrame, salt_sql: str) -> DataFrame:
        base_partition_sql = f"int(pmod(xxhash64({self.key}), {self.partitions}))"
        if self.hot_keys is None:
            sharded_df = df.withColumn(SHARD_COLUMN, expr(base_partition_sql))
        else:
            sharded_df = (
                df.join(
                    broadcast(self.hot_keys),
                    xxhash64(self.key) == col("_key_hash"),
                    "left",
                )
                .withColumn("_piece", expr(salt_sql))
                .withColumn(
                    SHARD_COLUMN,
                    expr(f"({base_partition_sql} + _piece) % {self.partitions}"),
                )
                .drop("_key_hash", "_pieces", "_piece")
            )
        return sharded_df.repartitionById(self.partitions, SHARD_COLUMN)


def count_row_occurrences(df: DataFrame, count_col: str = "count") -> DataFrame:
    """Count the occurrences of each distinct row in a materialized DataFrame whose rows may be mostly unique.

    A plain aggregation would hold a fixed fraction of such data in every task, so rows are first repartitioned with a
    partition count that scales with the row count. Only heavily duplicated rows are aggregated before the shuffle.
    """
    count_expr = F.count("*").alias(count_col)
    hashed_df = df.withColumn("_row_hash", xxhash64(*df.columns))
    sharding = Sharding.within_memory(hashed_df, "_row_hash")
    if sharding is None:
        return df.groupBy(*df.columns).agg(count_expr)
    hot_df, remaining_df = sharding.split(hashed_df)
    repartitioned_df = replace(sharding, hot_keys=None).scatter(remaining_df)
    counts_df = (
        repartitioned_df.groupBy(SHARD_COLUMN, *df.columns)
        .agg(count_expr)
        .drop(SHARD_COLUMN)
    )
    return counts_df.unionByName(hot_df.groupBy(*df.columns).agg(count_expr))
