"""Validation splits for labelled readings: holdout by day, folds grouped by day, and random folds."""

import heapq
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, when, xxhash64

from cellcast.functions.numbers import double
from cellcast.operators.lookups import Lookup, join_lookups
from cellcast.operators.quantiles import compute_discrete_median
from cellcast.runtime import create_local_df
from cellcast.schema import FIT_DAY, SEED, VALIDATION_DAY

FOLD_COUNT = 5

# Fold balancing is sequential, so per-day counts are collected to the driver. This limit covers over 2,700 years.
_MAX_DAYS = 1_000_000
_BYTES_PER_DAY = 32


class HoldoutSplit(NamedTuple):
    """The training set, the validation set, and the full dataset for the final refit."""

    fit: DataFrame
    validation: DataFrame
    full: DataFrame


def assign_splits(
    train_df: DataFrame, fit_day: int = FIT_DAY, validation_day: int = VALIDATION_DAY
) -> DataFrame:
    """Add ``split_name``: ``fit``, ``validation`` or ``refit_only``. A null day is treated as the median day."""
    day = coalesce("day_no", double(compute_discrete_median(train_df, "day_no")))
    split_name = (
        when(day == fit_day, "fit")
        .when(day == validation_day, "validation")
        .otherwise("refit_only")
    )
    return train_df.withColumn("split_name", split_name)


def split_holdout(df: DataFrame) -> HoldoutSplit:
    """Split the output of :func:`assign_splits` into the fit, validation and full datasets."""
    fit_df = df.where("split_name = 'fit'")
    validation_df = df.where("split_name = 'validation'")
    return HoldoutSplit(
        *(split_df.drop("split_name") for split_df in (fit_df, validation_df, df))
    )


def random_fold(fold_count: int = FOLD_COUNT, seed: int = SEED) -> Column:
    """Return a fold hashed from the row id and seed only, so duplicate readings get the same fold in every run."""
    return pmod(xxhash64(lit(seed), "row_index"), lit(fold_count)).cast("int")


class DayFold(NamedTuple):
    """A day with its row count and assigned fold."""

    day_no: int | None
    row_count: int
    fold: int


@dataclass(frozen=True)
class DayFolds:
    """Folds grouped by day and balanced by row count. Rows with a null day form their own group."""

    days: tuple[DayFold, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, fold_count: int = FOLD_COUNT) -> "DayFolds":
        """Greedily assign each day, in descending order of row count, to the fold with the fewest rows."""
        day_counts = train_df.groupBy("day_no").count().take(_MAX_DAYS + 1)
        if len(day_counts) > _MAX_DAYS:
            raise ValueError(
                f"day_no has more than {_MAX_DAYS:,} distinct values, so it cannot be a day number."
            )
        day_counts.sort(key=lambda row: (-row["count"], row.day_no is None, row.day_no))
        fold_heap = [(0, fold) for fold in range(fold_count)]
        assignments = []
        for day_no, row_count in day_counts:
            fold_size, fold = fold_heap[0]
            heapq.heapreplace(fold_heap, (fold_size + row_count, fold))
            assignments.append(DayFold(day_no, row_count, fold))
        return cls(tuple(assignments))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the fold assignments as a DataFrame with one row per day."""
        return create_local_df(
            spark, self.days, "day_no int, row_count bigint, fold int"
        )

    def assign(self, readings: DataFrame) -> DataFrame:
        """Add the ``fold`` assigned to each reading's day, or null for an unseen day."""
        folds_df = self.table(readings.sparkSession).drop("row_count")
        return join_lookups(
            readings, Lookup(folds_df, ["day_no"], len(self.days) * _BYTES_PER_DAY)
        )

    def assign_or_shuffle(self, readings: DataFrame) -> DataFrame:
        """Like :meth:`assign`, but fall back to random folds for a single day, which would have no out-of-fold data."""
        return (
            self.assign(readings)
            if len(self.days) > 1
            else readings.withColumn("fold", random_fold())
        )
