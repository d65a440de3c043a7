"""Historical demand features: mean demand on an earlier day by location, time and road conditions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from cellcast.functions.numbers import snap_to_zero
from cellcast.operators.imputation import fill_nulls
from cellcast.operators.lookups import Lookup, LookupStep, StackedLookups, join_lookups
from cellcast.operators.quantiles import compute_column_medians
from cellcast.runtime import map_concurrently, create_local_df
from cellcast.schema import HISTORY_DAY, HISTORY_PROFILES

# Avoids division by zero in the ratio to a cell's daily mean when the cell has no demand.
RATIO_OFFSET = 1e-6


def build_demand_profiles(cleaned_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build all nine profiles in one pass, as a long table of mean and count by ``profile``, ``level`` and ``time_key``."""
    stack_args = ", ".join(
        f"'{profile}', string({level_column or 'NULL'}), int({time_column or 'NULL'})"
        for profile, (level_column, time_column) in HISTORY_PROFILES.items()
    )
    return (
        cleaned_df.where("demand IS NOT NULL")
        .selectExpr(
            *by,
            "demand",
            f"stack({len(HISTORY_PROFILES)}, {stack_args}) AS (profile, level, time_key)",
        )
        .groupBy(*by, "profile", "level", "time_key")
        .agg(expr("avg(demand) AS mean_demand"), expr("count(*) AS demand_count"))
    )


def _materialize_profiles(
    cleaned_df: DataFrame, by: Sequence[str] = ()
) -> StackedLookups:
    return StackedLookups.store(
        build_demand_profiles(cleaned_df, by).drop("demand_count"), "profile"
    )


def _build_profile_lookups(profiles: StackedLookups, **extra_keys: str) -> list[Lookup]:
    def build_lookup(
        profile: str, level_column: str | None, time_column: str | None
    ) -> Lookup:
        level_key = (
            {level_column: "int(level)" if level_column == "numberoflanes" else "level"}
            if level_column
            else {}
        )
        time_key = {time_column: "time_key"} if time_column else {}
        return profiles.lookup(
            profile, {**level_key, **time_key, **extra_keys}, {profile: "mean_demand"}
        )

    return [build_lookup(profile, *keys) for profile, keys in HISTORY_PROFILES.items()]


@dataclass(frozen=True)
class PreviousDayHistory(LookupStep):
    """Adds the previous day's profiles to each reading, or nulls if missing. Same-day and future labels never leak."""

    profiles: StackedLookups

    @classmethod
    def fit(cls, cleaned_train_df: DataFrame) -> "PreviousDayHistory":
        """Build the profiles for each day, keyed by the following day."""
        shifted_df = cleaned_train_df.withColumn(
            "day_no", expr("try_add(day_no, 1)")
        ).where("day_no IS NOT NULL")
        return cls(_materialize_profiles(shifted_df, by=["day_no"]))

    def lookups(self) -> list[Lookup]:
        """Return the nine profile lookups, with ``day_no`` as an additional join key."""
        return _build_profile_lookups(self.profiles, day_no="day_no")

    def finish(self, joined_df: DataFrame) -> DataFrame:
        """Return the joined rows unchanged, without imputing nulls."""
        return joined_df


@dataclass(frozen=True)
class DemandHistory(LookupStep):
    """Demand profiles for a fixed history day, with an imputation value for each profile."""

    day: int
    profiles: StackedLookups
    fills: Mapping[str, float | None]

    @classmethod
    def fit(
        cls, cleaned_train_df: DataFrame, day: int = HISTORY_DAY
    ) -> "DemandHistory":
        """Build the profiles. Each fill value is the profile's median over later training rows, or else the day's mean."""
        history_df = cleaned_train_df.where(f"day_no = {day}")
        profiles = _materialize_profiles(history_df)
        later_days_df = join_lookups(
            cleaned_train_df.where(f"day_no > {day}"), *_build_profile_lookups(profiles)
        )
        fill_values = compute_column_medians(later_days_df, list(HISTORY_PROFILES))
        if None in fill_values.values():
            day_mean = history_df.agg(avg("demand")).first()[0]
            fill_values = {
                profile: day_mean if median is None else median
                for profile, median in fill_values.items()
            }
        return cls(day, profiles, fill_values)

    def lookups(self) -> list[Lookup]:
        """Return the nine profile lookups."""
        return _build_profile_lookups(self.profiles)

    def finish(self, joined_df: DataFrame) -> DataFrame:
        """Impute the profile columns of tagged readings, and add the difference and ratio features.

        Training rows from the history day always get the fill values, to prevent target leakage.
        """
        leakage_condition = f"is_train = 1 AND day_no <=> {self.day}"
        masked_df = joined_df.withColumns(
            {
                profile: expr(f"IF({leakage_condition}, NULL, {profile})")
                for profile in HISTORY_PROFILES
            }
        )
        return fill_nulls(masked_df, self.fills).withColumns(
            {
                "hist_geo_time_diff_from_geo": snap_to_zero(
                    expr("hist_geo_time - hist_geo")
                ),
                "hist_geo_time_ratio": expr(
                    f"try_divide(hist_geo_time, hist_geo + {RATIO_OFFSET}D)"
                ),
            }
        )

    def coverage(self, datasets: Mapping[str, DataFrame]) -> DataFrame:
        """Report each profile's join match rate and fill value for each named dataset of cleaned readings."""
        spark = self.profiles.table.sparkSession
        count_exprs = [
            "count(*) AS row_count",
            *(f"count({profile}) AS {profile}" for profile in HISTORY_PROFILES),
        ]
        count_dfs = [
            join_lookups(readings, *self.lookups()).selectExpr(*count_exprs)
            for readings in datasets.values()
        ]
        match_counts = map_concurrently(spark, lambda df: df.first(), count_dfs)
        rows = [
            (profile, scope, counts.row_count, counts[profile], fill_value)
            for scope, counts in zip(datasets, match_counts, strict=True)
            for profile, fill_value in self.fills.items()
        ]
        schema = "profile string, scope string, row_count bigint, matched_rows bigint, fill_value double"
        return create_local_df(spark, rows, schema).selectExpr(
            "* EXCEPT (fill_value)",
            "try_divide(matched_rows, row_count) AS matched_share",
            "fill_value",
        )
