"""Frequency, smoothed target and label encoding of categorical columns.

All encodings are derived from a single table of totals per category level and day or fold. The target mean for a
training row is a window aggregate over those totals, so readings are aggregated once, regardless of the number of
days or folds, and then joined once per column.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit, try_divide, when

from cellcast.functions.numbers import double
from cellcast.operators.lookups import Lookup, LookupStep, StackedLookups, join_lookups
from cellcast.operators.ranking import dense_rank
from cellcast.operators.reshape import unpivot_levels, union_all
from cellcast.runtime import checkpoint
from cellcast.schema import LOCATION_COLUMNS

# Weight of the prior in each level's smoothed mean, as a pseudo-count of readings.
SMOOTHING = 30

UNSEEN_CODE = -1


@dataclass(frozen=True)
class LabelScope:
    """Restricts a training row's target mean to the labels in the window ``frames``, ordered by column ``part``."""

    part: str
    frames: tuple[str, ...]


_BEFORE = "UNBOUNDED PRECEDING AND 1 PRECEDING"
_AFTER = "1 FOLLOWING AND UNBOUNDED FOLLOWING"
EARLIER_DAYS = LabelScope("day_no", (_BEFORE,))
OTHER_FOLDS = LabelScope("fold", (_BEFORE, _AFTER))


@dataclass(frozen=True)
class EncodingConfig:
    """Specifies which encodings to apply to which columns.

    Columns in ``frequency`` add ``<column>_freq``, those in ``target`` add ``<column><target_suffix>``, and those in
    ``codes`` are label-encoded in place. If ``scope`` is set, rows with ``is_train = 1`` use only the labels in scope.
    If ``smoothing`` is 0, the global mean is not used at all, and a level without labels is encoded as null.
    """

    frequency: Sequence[str] = ()
    target: Sequence[str] = ()
    codes: Sequence[str] = ()
    scope: LabelScope | None = None
    target_suffix: str = "_target_mean"
    smoothing: float = SMOOTHING

    @property
    def columns(self) -> list[str]:
        """The distinct columns to encode."""
        return list(dict.fromkeys([*self.codes, *self.target, *self.frequency]))

    @property
    def parts(self) -> list[str]:
        """The additional grouping column for level totals, if a scope is set."""
        return [self.scope.part] if self.scope else []


def aggregate_level_totals(
    cleaned_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``demand_sum`` and ``demand_count`` per ``column_name``, ``level`` and ``by`` group.

    The cell determines its areas, and road conditions have few distinct combinations. Each of these two column groups
    is therefore pre-aggregated as a whole, and only its totals are unpivoted.
    """
    metrics = {
        "row_count": "count(*)",
        "demand_sum": "coalesce(sum(demand), 0)",
        "demand_count": "count(demand)",
    }
    location_columns = [column for column in columns if column in LOCATION_COLUMNS]
    condition_columns = [column for column in columns if column not in LOCATION_COLUMNS]
    agg_exprs = [
        expr(f"{expression} AS {name}") for name, expression in metrics.items()
    ]
    partial_totals = [
        unpivot_levels(
            cleaned_df.groupBy(*by, *column_group).agg(*agg_exprs),
            column_group,
            keep=[*by, *metrics],
        )
        for column_group in (location_columns, condition_columns)
        if column_group
    ]
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in metrics]
    return (
        union_all(partial_totals).groupBy("column_name", "level", *by).agg(*sum_exprs)
    )


def smoothed_mean(
    total: Column, count: Column, prior: float | None, smoothing: float = SMOOTHING
) -> Column:
    """Return the mean shrunk toward ``prior``, using ``smoothing`` as the prior's pseudo-count."""
    return try_divide(total + double(prior) * smoothing, count + smoothing)


def with_label_codes(materialized_levels: DataFrame) -> DataFrame:
    """Add ``code``, the zero-based rank of each level within its column, in code point order."""
    return dense_rank(
        materialized_levels, ["column_name"], ["level"], "code"
    ).withColumn("code", expr("code - 1"))


def build_label_vocabulary(cleaned_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the vocabulary (``column_name``, ``level``, ``code``) used to label-encode and decode ``columns``."""
    return with_label_codes(
        checkpoint(
            aggregate_level_totals(cleaned_df, columns).select("column_name", "level")
        )
    )


def decode_levels(
    encoded_df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Map the codes in ``columns`` back to their levels. Out-of-vocabulary codes become null."""
    stacked = StackedLookups.store(vocabulary, "column_name")
    joined_df = join_lookups(
        encoded_df,
        *(
            stacked.lookup(name, {name: "code"}, {f"_{name}_level": "level"})
            for name in columns
        ),
    )
    return joined_df.selectExpr(
        *(
            f"_{name}_level AS {name}" if name in columns else name
            for name in encoded_df.columns
        )
    )


@dataclass(frozen=True)
class LevelEncoder(LookupStep):
    """A fitted categorical encoder. Unseen levels get frequency 0, the ``prior`` mean demand and code -1.

    A scoped encoder applies only to the readings it was fitted on; use :meth:`for_new_readings` for other data.
    """

    encodings: EncodingConfig
    levels: StackedLookups
    prior: float | None

    @classmethod
    def fit(cls, cleaned_df: DataFrame, config: EncodingConfig) -> "LevelEncoder":
        """Fit on readings with cleaned levels. Unlabelled rows, such as test rows, contribute to frequencies and codes."""
        totals = checkpoint(
            aggregate_level_totals(cleaned_df, config.columns, config.parts)
        )
        first_column_totals = totals.where(f"column_name = '{config.columns[0]}'")
        row_count, prior = first_column_totals.selectExpr(
            "sum(row_count)", "try_divide(sum(demand_sum), sum(demand_count))"
        ).first()

        def smoothed_mean_over(*windows: str) -> Column:
            total, count = (
                expr(
                    " + ".join(
                        f"coalesce(sum({name}) OVER ({window}), 0)"
                        for window in windows
                    )
                )
                for name in ("demand_sum", "demand_count")
            )
            return smoothed_mean(total, count, prior, config.smoothing)

        level_window = "PARTITION BY column_name, level"
        column_exprs = {
            "share": expr(f"sum(row_count) OVER ({level_window})") / row_count,
            "full_mean": smoothed_mean_over(level_window),
        }
        column_exprs["first_of_level"] = lit(True)
        if scope := config.scope:
            windows = [
                f"{level_window} ORDER BY {scope.part} NULLS LAST ROWS BETWEEN {frame}"
                for frame in scope.frames
            ]
            column_exprs["scoped_mean"] = when(
                isnotnull(scope.part), smoothed_mean_over(*windows)
            )
            column_exprs["first_of_level"] = expr(
                f"row_number() OVER ({level_window} ORDER BY {scope.part} NULLS LAST) = 1"
            )
        encodings_df = (
            with_label_codes(totals) if config.codes else totals
        ).withColumns(column_exprs)
        levels = StackedLookups.store(
            encodings_df.drop("row_count", "demand_sum", "demand_count"), "column_name"
        )
        return cls(config, levels, prior if config.smoothing else None)

    def for_new_readings(self) -> "LevelEncoder":
        """Return an unscoped encoder that treats every row as a test row, regardless of its day or fold."""
        table = self.levels.table.where("first_of_level").drop(
            "scoped_mean", *self.encodings.parts
        )
        return LevelEncoder(
            replace(self.encodings, scope=None),
            replace(self.levels, table=table),
            self.prior,
        )

    def vocabulary(self) -> DataFrame:
        """Return the fitted label codes in the same format as :func:`build_label_vocabulary`."""
        return self.levels.table.where("first_of_level").select(
            "column_name", "level", "code"
        )

    def lookups(self) -> list[Lookup]:
        """Return one lookup per column, containing all of that column's encodings."""
        return [self._lookup(column) for column in self.encodings.columns]

    def finish(self, joined_df: DataFrame) -> DataFrame:
        """Add the frequency and target encodings, and replace levels with their label codes."""
        config = self.encodings
        column_exprs = {
            column: column
            for column in joined_df.columns
            if not column.startswith("_level_")
        }
        for column in config.frequency:
            column_exprs[f"{column}_freq"] = f"coalesce(_level_{column}_share, 0)"
        for column in config.target:
            mean_expr = f"_level_{column}_full_mean"
            if config.scope:
                mean_expr = (
                    f"IF(is_train = 1, _level_{column}_scoped_mean, {mean_expr})"
                )
            column_exprs[column + config.target_suffix] = (
                f"coalesce({mean_expr}, _prior)"
            )
        for column in config.codes:
            column_exprs[column] = f"coalesce(_level_{column}_code, {UNSEEN_CODE})"
        with_prior_df = joined_df.withColumn("_prior", double(self.prior))
        return with_prior_df.selectExpr(
            *(f"{expression} AS {name}" for name, expression in column_exprs.items())
        )

    def _lookup(self, column: str) -> Lookup:
        config = self.encodings
        if config.scope and column not in config.target:
            return self.for_new_readings()._lookup(column)
        columns_by_encoding = {
            "share": config.frequency,
            "full_mean": config.target,
            "scoped_mean": config.target if config.scope else (),
            "code": config.codes,
        }
        keys = {column: "level", **{part: part for part in config.parts}}
        values = {
            f"_level_{column}_{encoding}": encoding
            for encoding, columns in columns_by_encoding.items()
            if column in columns
        }
        return self.levels.lookup(column, keys, values)


def encode(cleaned_df: DataFrame, config: EncodingConfig) -> DataFrame:
    """Fit an encoder on the readings and apply it to the same readings."""
    return LevelEncoder.fit(cleaned_df, config).apply(cleaned_df)
