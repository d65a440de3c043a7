"""Missing-value imputation and outlier capping using exact statistics from the training rows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cellcast.functions.numbers import clip, double
from cellcast.operators.lookups import Lookup, LookupStep, measure_bytes
from cellcast.operators.quantiles import (
    compute_discrete_median,
    compute_exact_quantiles,
)
from cellcast.runtime import checkpoint

MANY_LANES_THRESHOLD = 4

# Quantiles of the observed temperatures used as the clipping bounds for `temp_capped`.
LOWER_CAP, UPPER_CAP = 0.01, 0.99


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls in double columns, skipping any column whose fill value is ``None``."""
    replacements = {
        column: value for column, value in fill_values.items() if value is not None
    }
    return df.fillna(replacements) if replacements else df


def fit_lane_median(parsed_train_df: DataFrame) -> float | None:
    """Compute the median of the successfully parsed lane counts, before truncation to integers."""
    return compute_discrete_median(parsed_train_df, "numberoflanes")


def fill_lanes(parsed_df: DataFrame, median: float | None) -> DataFrame:
    """Impute and truncate the lane count, and add ``has_many_lanes`` and the two lane interaction features."""
    return fill_nulls(parsed_df, {"numberoflanes": median}).withColumns(
        {
            "numberoflanes": expr("int(numberoflanes)"),
            "has_many_lanes": expr(
                f"IF(numberoflanes >= {MANY_LANES_THRESHOLD}, 1, 0)"
            ),
            "lane_vehicle_interaction": expr(
                "int(numberoflanes) * large_vehicle_allowed"
            ),
            "peak_lane_interaction": expr("int(numberoflanes) * is_peak_hour"),
        }
    )


@dataclass(frozen=True)
class TemperatureStats(LookupStep):
    """Medians of the observed training temperatures at three grains, plus the outlier caps.

    ``table`` has one row per weather and hour, one per weather (null hour) and one overall (null weather).
    """

    table: DataFrame
    size: int
    overall: float | None = None
    lower_cap: float | None = None
    upper_cap: float | None = None

    @classmethod
    def fit(cls, parsed_train_df: DataFrame) -> "TemperatureStats":
        """Count temperature values by weather and hour in one pass, then compute all quantiles from those counts."""
        keys = ["weather", "hour"]
        counts_df = checkpoint(
            parsed_train_df.groupBy(*keys, "temperature")
            .count()
            .selectExpr(
                "stack(3, weather, hour, weather, NULL, NULL, NULL) AS (weather, hour)",
                "temperature",
                "count",
            )
            .groupBy(*keys, "temperature")
            .agg(expr("sum(count) AS count"))
        )
        probabilities = {"median": 0.5, "lower_cap": LOWER_CAP, "upper_cap": UPPER_CAP}
        quantiles = Lookup.compute(
            compute_exact_quantiles(
                counts_df, "temperature", probabilities, by=keys, weight="count"
            ),
            keys,
        )
        return cls.from_table(quantiles.table, quantiles.size)

    @classmethod
    def from_table(
        cls, table: DataFrame, size_bytes: int | None = None
    ) -> "TemperatureStats":
        """Restore the statistics from a saved ``table``."""
        overall_stats = (
            table.where("weather IS NULL")
            .select("median", "lower_cap", "upper_cap")
            .first()
        )
        return cls(
            table,
            measure_bytes(table) if size_bytes is None else size_bytes,
            *(overall_stats or ()),
        )

    def lookups(self) -> list[Lookup]:
        """Return the median lookups: one keyed by weather and hour, and one by weather only."""
        hourly_medians = self.table.where("hour IS NOT NULL").selectExpr(
            "weather", "hour", "median AS _hour_median"
        )
        weather_medians = self.table.where("hour IS NULL").selectExpr(
            "weather", "median AS _weather_median"
        )
        return [
            Lookup(hourly_medians, ["weather", "hour"], self.size),
            Lookup(weather_medians, ["weather"], self.size),
        ]

    def finish(self, joined_df: DataFrame) -> DataFrame:
        """Impute with the most granular median available, record the source in ``filled_from``, and add ``temp_capped``."""
        imputed = expr(
            "coalesce(temperature, _hour_median, _weather_median, _overall_median)"
        )
        imputation_source = expr("""CASE WHEN temperature IS NOT NULL THEN 'observed'
                    WHEN _hour_median IS NOT NULL THEN 'weather_hour'
                    WHEN _weather_median IS NOT NULL THEN 'weather'
                    WHEN _overall_median IS NOT NULL THEN 'overall' END""")
        capped = clip(imputed, self.lower_cap, self.upper_cap)
        return (
            joined_df.withColumn("_overall_median", double(self.overall))
            .withColumns(
                {
                    "temperature": imputed,
                    "temp_capped": capped,
                    "filled_from": imputation_source,
                }
            )
            .drop("_hour_median", "_weather_median", "_overall_median")
        )
