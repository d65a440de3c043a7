"""Data cleaning as a fitted transform: statistics are fitted on training readings and can be applied to any readings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cellcast.operators.imputation import TemperatureStats, fill_lanes, fit_lane_median
from cellcast.operators.parsing import parse_readings
from cellcast.operators.reshape import filter_train_rows
from cellcast.runtime import checkpoint, run_concurrently
from cellcast.schema import CLEANED_COLUMNS, READING_COLUMNS


def get_extra_columns(readings: DataFrame) -> list[str]:
    """Return the pass-through columns that are not in the reading schema, such as a tag or a message id."""
    return [column for column in readings.columns if column not in READING_COLUMNS]


@dataclass(frozen=True)
class Cleaner:
    """Cleans readings using fitted imputation medians and outlier caps."""

    lane_median: float | None
    temperatures: TemperatureStats

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Cleaner":
        """Fit the cleaning statistics on raw training readings."""
        parsed_df = parse_readings(train_df)
        stats = run_concurrently(
            train_df.sparkSession,
            lambda: fit_lane_median(parsed_df),
            lambda: TemperatureStats.fit(parsed_df),
        )
        return cls(*stats)

    @classmethod
    def from_estimates(cls, estimates: DataFrame) -> "Cleaner":
        """Build a cleaner from the single-pass estimates of :func:`cellcast.operators.sketches.approx_cleaning_stats`."""
        predicates = {
            "lanes": "statistic = 'lanes_median'",
            "median": "statistic IN ('temperature_median', 'weather_median', 'weather_hour_median')",
            "lower_cap": "statistic = 'temperature_p01'",
            "upper_cap": "statistic = 'temperature_p99'",
        }
        agg_exprs = [
            expr(f"max(estimate) FILTER (WHERE {predicate}) AS {name}")
            for name, predicate in predicates.items()
        ]
        stats_df = checkpoint(estimates.groupBy("weather", "hour").agg(*agg_exprs))
        return cls(
            stats_df.agg(F.max("lanes")).first()[0],
            TemperatureStats.from_table(stats_df.drop("lanes")),
        )

    def parse(self, readings: DataFrame) -> DataFrame:
        """Apply the cleaning steps that need no join: everything except temperature imputation and capping."""
        return fill_lanes(parse_readings(readings), self.lane_median)

    def apply(self, readings: DataFrame) -> DataFrame:
        """Clean raw readings. Each row is processed independently, and no rows are added or dropped."""
        cleaned_df = self.temperatures.apply(self.parse(readings))
        available_columns = set(cleaned_df.columns)
        return cleaned_df.selectExpr(
            *get_extra_columns(readings),
            *(name for name in CLEANED_COLUMNS if name in available_columns),
        )


def clean_tagged_readings(tagged_df: DataFrame) -> DataFrame:
    """Clean tagged training and test readings using statistics fitted on the training rows."""
    return Cleaner.fit(filter_train_rows(tagged_df)).apply(tagged_df)


def parse_and_fill_lanes(tagged_df: DataFrame) -> DataFrame:
    """Clean everything except temperature, which is expensive to fit. Untagged rows are treated as training rows."""
    parsed_df = parse_readings(tagged_df)
    return fill_lanes(
        parsed_df,
        fit_lane_median(
            filter_train_rows(parsed_df)
            if "is_train" in tagged_df.columns
            else parsed_df
        ),
    )
