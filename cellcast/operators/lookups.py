"""Lookup joins that add fitted statistics to readings and scale with the size of either side.

Each lookup tracks its measured size. Small lookups are broadcast. Large ones use a shuffle join with hot keys salted,
and all large lookups with the same leading join key reuse one partitioning of the readings. Cell and area lookups also
share a partitioning: by the coarsest area if each area's lookup rows fit in a task, and by cell otherwise.
"""

import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, expr, lit

from cellcast.operators.reshape import (
    pack_string_columns,
    union_all,
    unpack_string_columns,
)
from cellcast.operators.skew import SHARD_COLUMN, Sharding, get_max_rows_in_memory
from cellcast.runtime import (
    get_broadcast_threshold,
    map_concurrently,
    materialize,
    get_shuffle_partitions,
    get_max_task_rows,
)
from cellcast.schema import DERIVED_FROM

_MAX_LOCAL_ROWS = 10_000
_LOOKUP_BYTES_PER_TASK = 32 * 2**20

# Maximum number of joins in one generated Java method; see `_break_codegen_stage`.
_MAX_JOINS_PER_CODEGEN_STAGE = 7
_NOOP_COALESCE_PARTITIONS = 2**30


def _fixed_row_bytes(table: DataFrame) -> int:
    return 8 * (len(table.columns) + 2)


def _total_bytes(table: DataFrame) -> Column:
    string_lengths = [
        f"coalesce(octet_length({name}), 0)"
        for name, data_type in table.dtypes
        if data_type == "string"
    ]
    return expr(
        f"coalesce(sum({' + '.join([f'{_fixed_row_bytes(table)}L', *string_lengths])}), 0)"
    )


def measure_bytes(table: DataFrame) -> int:
    """Return the uncompressed size in bytes of a table with numeric and string columns."""
    return table.agg(_total_bytes(table)).first()[0]


@dataclass(frozen=True)
class Lookup:
    """A lookup table whose join ``keys`` match the readings in name and type. ``size`` is an upper bound in bytes.

    ``follows_from`` is the readings column that the leading key is derived from, e.g. the cell for an area key.
    """

    table: DataFrame
    keys: Sequence[str]
    size: int
    follows_from: str | None = None

    @classmethod
    def store(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize a lookup table to shared storage and measure its size."""
        materialized_df = materialize(table)
        return cls(materialized_df, keys, measure_bytes(materialized_df))

    @classmethod
    def compute(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Collect a typically small lookup into a local relation, or materialize it if it has too many rows."""
        spark = table.sparkSession
        max_local_rows = min(_MAX_LOCAL_ROWS, get_max_task_rows(spark))
        arrow_table = table.limit(max_local_rows + 1).toArrow()
        if arrow_table.num_rows <= max_local_rows:
            size_bytes = arrow_table.nbytes + arrow_table.num_rows * _fixed_row_bytes(
                table
            )
            return cls(
                spark.createDataFrame(arrow_table, table.schema), keys, size_bytes
            )
        return cls.store(table, keys)


@dataclass(frozen=True)
class StackedLookups:
    """Multiple lookups in one materialized long-format table, identified by ``name_column``, with their sizes."""

    table: DataFrame
    name_column: str
    sizes: Mapping[str, int]

    @classmethod
    def store(cls, table: DataFrame, name_column: str) -> "StackedLookups":
        """Materialize a long-format table partitioned by lookup name, and measure the size of each lookup."""
        return cls.measure(materialize(table, partition_by=[name_column]), name_column)

    @classmethod
    def measure(cls, materialized_df: DataFrame, name_column: str) -> "StackedLookups":
        """Measure the size of each lookup in a long-format table, which should be cheap to rescan."""
        sizes_df = materialized_df.groupBy(name_column).agg(
            _total_bytes(materialized_df.drop(name_column))
        )
        return cls(materialized_df, name_column, dict(sizes_df.collect()))

    def lookup(
        self, name: str, keys: Mapping[str, str], values: Mapping[str, str]
    ) -> Lookup:
        """Return the named lookup. ``keys`` and ``values`` map its columns to SQL expressions over the stacked table."""
        select_exprs = [
            f"{expression} AS {column}"
            for column, expression in {**keys, **values}.items()
        ]
        table = self.table.where(f"{self.name_column} = '{name}'").selectExpr(
            *select_exprs
        )
        return Lookup(
            table,
            tuple(keys),
            self.sizes.get(name, 0),
            DERIVED_FROM.get(next(iter(keys))),
        )


class LookupStep(ABC):
    """A fitted transform that joins lookups to readings and derives its output columns from the joined values."""

    @abstractmethod
    def lookups(self) -> list[Lookup]:
        """Return the lookups to join."""

    @abstractmethod
    def finish(self, joined_df: DataFrame) -> DataFrame:
        """Derive the step's output columns from the joined lookup values."""

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply this step on its own."""
        return apply_steps(df, self)


def apply_steps(
    df: DataFrame,
    *steps: LookupStep,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply independent steps, joining their lookups together so that they share shuffles.

    For raw readings, pass a ``parse`` function. It must be row-wise and preserve the row id and any unknown columns.
    """
    lookups = [lookup for step in steps for lookup in step.lookups()]
    result = (
        _parse_and_join_lookups(df, parse, lookups)
        if parse
        else join_lookups(df, *lookups)
    )
    for step in steps:
        result = step.finish(result)
    return result


def _parse_and_join_lookups(
    raw_df: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    lookups: Sequence[Lookup],
) -> DataFrame:
    """Parse raw readings and join lookups to them.

    Parsing makes rows much wider, so they are shuffled raw and packed, and join keys are re-parsed after each shuffle.
    """
    broadcast_threshold = get_broadcast_threshold(raw_df.sparkSession)
    if large_lookups := [
        lookup for lookup in lookups if lookup.size > broadcast_threshold
    ]:
        alias_to_name = {
            f"_raw_{name}": name for name in raw_df.columns if name != "row_index"
        }
        join_keys = {
            key
            for lookup in large_lookups
            for key in (*lookup.keys, lookup.follows_from)
            if key
        }
        string_columns = [
            alias
            for alias, name in alias_to_name.items()
            if (name, "string") in raw_df.dtypes
        ]

        def parse_join_keys(df: DataFrame) -> DataFrame:
            non_key_columns = [name for name in df.columns if name not in join_keys]
            parsed_df = parse(
                df.select(
                    *non_key_columns,
                    *(col(alias).alias(name) for alias, name in alias_to_name.items()),
                )
            )
            return parsed_df.select(
                *non_key_columns,
                *(name for name in parsed_df.columns if name in join_keys),
            )

        def reparse_join_keys(packed_df: DataFrame) -> DataFrame:
            return parse_join_keys(
                unpack_string_columns(packed_df, string_columns, keep_packed=True)
            ).drop(*string_columns)

        # Pack string columns once for all shuffles, because Spark traces join key lineage through every repacking.
        keyed_df = parse_join_keys(
            raw_df.withColumnsRenamed(
                {name: alias for alias, name in alias_to_name.items()}
            )
        )
        joined_df = _sort_merge_join_lookups(
            pack_string_columns(keyed_df, string_columns),
            large_lookups,
            reparse_join_keys,
        )
        raw_df = _break_codegen_stage(
            unpack_string_columns(
                joined_df.drop(*join_keys), string_columns
            ).withColumnsRenamed(alias_to_name)
        )
    return join_lookups(
        parse(raw_df),
        *(lookup for lookup in lookups if lookup.size <= broadcast_threshold),
    )


def join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join lookups to ``df`` using null-safe equality. Unmatched rows get nulls."""
    broadcast_threshold = get_broadcast_threshold(df.sparkSession)
    nullable_columns = _get_nullable_columns(df)
    joined_df = _shuffle_join_lookups(
        df, [lookup for lookup in lookups if lookup.size > broadcast_threshold]
    )
    for index, lookup in enumerate(
        lookup for lookup in lookups if lookup.size <= broadcast_threshold
    ):
        if index > 0 and index % _MAX_JOINS_PER_CODEGEN_STAGE == 0:
            joined_df = _break_codegen_stage(joined_df)
        joined_df = _left_join(
            joined_df, broadcast(lookup.table), lookup.keys, nullable_columns
        )
    return joined_df


def _add_common_leading_key(df: DataFrame, lookups: Sequence[Lookup]) -> list[Lookup]:
    """Add a common leading key to lookups whose leading keys derive from the same column, without adding rows."""
    lookups_by_source = defaultdict(list)
    for lookup in lookups:
        lookups_by_source[lookup.follows_from or lookup.keys[0]].append(lookup)
    return [
        lookup
        for group in lookups_by_source.values()
        for lookup in _prepend_coarsest_key(df, group)
    ]


def _prepend_coarsest_key(df: DataFrame, lookups: Sequence[Lookup]) -> Sequence[Lookup]:
    """Prepend the lowest-cardinality leading key, unless any of its values has too many lookup rows for one task."""
    spark = df.sparkSession
    leading_keys = list(dict.fromkeys(lookup.keys[0] for lookup in lookups))
    if len(leading_keys) == 1:
        return lookups
    distinct_keys_df = materialize(df.select(*leading_keys).distinct())
    _, coarsest_key = min(
        zip(
            distinct_keys_df.select(*map(approx_count_distinct, leading_keys)).first(),
            leading_keys,
            strict=True,
        )
    )

    def build_key_mapping(key: str) -> tuple[str, Lookup]:
        return key, Lookup.store(
            distinct_keys_df.select(key, coarsest_key)
            .distinct()
            .withColumn("_placed", lit(True)),
            [key],
        )

    key_mappings = dict(
        map_concurrently(
            spark,
            build_key_mapping,
            [key for key in leading_keys if key != coarsest_key],
        )
    )

    def prepend_key(lookup: Lookup) -> Lookup:
        if lookup.keys[0] == coarsest_key:
            return replace(lookup, follows_from=None)
        matched_df = (
            join_lookups(lookup.table, key_mappings[lookup.keys[0]])
            .where("_placed")
            .drop("_placed")
        )
        return Lookup(matched_df, (coarsest_key, *lookup.keys), lookup.size)

    rekeyed_lookups = map_concurrently(spark, prepend_key, lookups)
    key_counts_df = (
        union_all(lookup.table.select(coarsest_key) for lookup in rekeyed_lookups)
        .groupBy(coarsest_key)
        .count()
    )
    return (
        rekeyed_lookups
        if key_counts_df.where(col("count") > get_max_rows_in_memory(spark)).isEmpty()
        else lookups
    )


def _rekey_by_source_column(df: DataFrame, lookups: Sequence[Lookup]) -> list[Lookup]:
    """Rekey lookups by the source column of their leading key when that avoids a shuffle of the wide rows.

    Only the distinct keys are shuffled and joined to the area-level values.
    """
    leading_keys_by_source = defaultdict(set)
    for lookup in lookups:
        leading_keys_by_source[lookup.follows_from or lookup.keys[0]].add(
            lookup.keys[0]
        )
    unchanged_lookups = []
    lookups_by_new_keys = defaultdict(list)
    for lookup in lookups:
        if (
            lookup.follows_from in df.columns
            and len(leading_keys_by_source[lookup.follows_from]) > 1
        ):
            lookups_by_new_keys[lookup.follows_from, *lookup.keys[1:]].append(
                replace(lookup, follows_from=None)
            )
        else:
            unchanged_lookups.append(lookup)

    def build_rekeyed_lookup(keys: tuple[str, ...]) -> Lookup:
        derived_keys = dict.fromkeys(
            lookup.keys[0] for lookup in lookups_by_new_keys[keys]
        )
        distinct_keys_df = materialize(df.select(*keys, *derived_keys).distinct())
        return Lookup.store(
            join_lookups(distinct_keys_df, *lookups_by_new_keys[keys]).drop(
                *derived_keys
            ),
            keys,
        )

    return [
        *unchanged_lookups,
        *map_concurrently(df.sparkSession, build_rekeyed_lookup, lookups_by_new_keys),
    ]


def _plan_shuffles(
    df: DataFrame, lookups: Sequence[Lookup], rows_per_partition: float = math.inf
) -> list[tuple[Sharding, list[Lookup]]]:
    """Plan one shuffle of ``df`` per leading join key, with enough partitions for its rows and lookups to fit."""
    if not lookups:
        return []
    spark, row_count = df.sparkSession, df.count()
    min_partitions = max(
        get_shuffle_partitions(spark), math.ceil(row_count / rows_per_partition)
    )
    lookups_by_key = defaultdict(list)
    for lookup in _rekey_by_source_column(df, _add_common_leading_key(df, lookups)):
        lookups_by_key[lookup.keys[0]].append(lookup)

    def plan_shuffle(key: str) -> tuple[Sharding, list[Lookup]]:
        lookup_partitions = math.ceil(
            sum(lookup.size for lookup in lookups_by_key[key]) / _LOOKUP_BYTES_PER_TASK
        )
        return (
            Sharding.measure(
                df, key, max(min_partitions, lookup_partitions), row_count
            ),
            lookups_by_key[key],
        )

    return map_concurrently(spark, plan_shuffle, lookups_by_key)


def _shuffle_join_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    for sharding, lookup_group in _plan_shuffles(df, lookups):
        df = sharding.scatter(df)
        for lookup in lookup_group:
            df = _join_shards(df, sharding, lookup, "shuffle_hash")
        df = df.drop(SHARD_COLUMN)
    return df


def _sort_merge_join_lookups(
    df: DataFrame,
    lookups: Sequence[Lookup],
    add_join_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Shuffle into partitions that sort in memory, then sort-merge join the largest lookup and hash join the rest.

    Sorting clusters rows with the same lookup values, so the output compresses much better.
    """
    for sharding, lookup_group in _plan_shuffles(
        df, lookups, get_max_rows_in_memory(df.sparkSession)
    ):
        largest_lookup, *other_lookups = sorted(
            lookup_group, key=lambda lookup: -lookup.size
        )
        df = _join_shards(
            add_join_keys(sharding.scatter(df)), sharding, largest_lookup, "merge"
        )
        for lookup in other_lookups:
            df = _join_shards(df, sharding, lookup, "shuffle_hash")
        df = df.drop(SHARD_COLUMN)
    return df


def _join_shards(
    sharded_df: DataFrame, sharding: Sharding, lookup: Lookup, join_hint: str
) -> DataFrame:
    replicated_df = sharding.replicate(lookup.table).hint(join_hint)
    return _left_join(
        sharded_df,
        replicated_df,
        (*lookup.keys, SHARD_COLUMN),
        _get_nullable_columns(sharded_df) - {SHARD_COLUMN},
    )


def _get_nullable_columns(df: DataFrame) -> set[str]:
    return {field.name for field in df.schema if field.nullable}


def _left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], nullable_columns: set[str]
) -> DataFrame:
    # Use `=` for non-nullable keys: it is cheaper to hash than `<=>`, and Spark only recognises co-partitioning with `=`.
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        f"{key} {'<=>' if key in nullable_columns else '='} {alias}"
        for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        expr(" AND ".join(conditions)),
        "left",
    ).drop(*key_aliases.values())


def _break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary using a no-op coalesce.

    Spark would otherwise fuse parsing and a long chain of broadcast joins into one Java method. The JVM does not
    JIT-compile methods over 8,000 bytes, and interpreting one makes building a feature matrix nearly three times slower.
    """
    return df.coalesce(_NOOP_COALESCE_PARTITIONS)
