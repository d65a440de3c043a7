"""Exploration jobs: chart data for demand by time, category and location, and for train/test drift."""

from pyspark.sql import DataFrame, SparkSession

from cellcast.operators import bootstrap, correlation, drift, sketches, summaries
from cellcast.operators.audit import row_counts
from cellcast.operators.cleaning import Cleaner, parse_and_fill_lanes
from cellcast.operators.distribution import DemandSeries, box_stats
from cellcast.operators.parsing import parse_readings
from cellcast.operators.reshape import filter_train_rows
from cellcast.runtime import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    ensure_min_partitions,
)
from cellcast.sources.tables import (
    Source,
    load_tagged,
    read_tagged,
    read_test,
    read_train,
    save_reports,
    save_table,
)


def run_exploration(
    spark: SparkSession,
    train: Source,
    test: Source,
    output_dir: str,
    cleaner: Cleaner | None = None,
) -> dict[str, DataFrame]:
    """Clean raw readings once, save the 13 exploration reports as tables, and return them by name.

    Dependent reports are derived from the saved tables. Pass a fitted ``cleaner`` to avoid refitting.
    """
    tagged_df = load_tagged(spark, train, test)
    cleaned_df = materialize(
        (cleaner or Cleaner.fit(filter_train_rows(tagged_df))).apply(
            ensure_min_partitions(tagged_df)
        )
    )
    train_df = filter_train_rows(cleaned_df)

    def save_cell_reports() -> dict[str, DataFrame]:
        cell_summary_df = save_table(
            summaries.cell_summary(train_df), output_dir, "geo_summary"
        )
        series = DemandSeries.measure(train_df, cell_summary_df)
        derived_builders = {
            "demand_histograms": series.histograms,
            "demand_density": series.densities,
            "top_locations": lambda: summaries.busiest_cells(cell_summary_df),
        }
        return {
            "geo_summary": cell_summary_df,
            **save_reports(spark, derived_builders, output_dir),
        }

    def save_correlation_reports() -> dict[str, DataFrame]:
        matrix_df = save_table(
            correlation.correlation_matrix(train_df), output_dir, "correlation_matrix"
        )
        ranked_df = save_table(
            correlation.target_row(matrix_df), output_dir, "target_correlation"
        )
        return {"correlation_matrix": matrix_df, "target_correlation": ranked_df}

    independent_builders = {
        "demand_box_stats": lambda: box_stats(train_df),
        "category_mean_interval": lambda: bootstrap.mean_intervals(train_df),
        "demand_by_slot": lambda: summaries.demand_by_slot(train_df),
        "demand_by_hour": lambda: summaries.demand_by_hour(train_df),
        "demand_by_day_slot": lambda: summaries.demand_by_day_slot(train_df),
        "demand_by_category": lambda: summaries.demand_by_category(train_df),
        "distribution_drift": lambda: drift.distribution_drift(cleaned_df),
    }
    report_groups = run_concurrently(
        spark,
        save_cell_reports,
        save_correlation_reports,
        lambda: save_reports(spark, independent_builders, output_dir),
    )
    return {
        name: report for reports in report_groups for name, report in reports.items()
    }


def explore_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full exploration and return the row count of each saved report."""
    report_dir = resolve_output_dir(spark, output_dir, "exploration")
    return row_counts(
        run_exploration(
            spark, read_train(spark, data_dir), read_test(spark, data_dir), report_dir
        ),
        "report",
    )


def _load_parsed_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_readings(read_train(spark, data_dir))


def _load_cleaned_train(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = read_train(spark, data_dir)
    return Cleaner.fit(train_df).apply(ensure_min_partitions(train_df))


def demand_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and count of demand for each 15-minute slot of the day."""
    # Exact medians take several passes, so materialize to avoid reparsing the timestamps.
    return summaries.demand_by_slot(
        materialize(_load_parsed_train(spark, data_dir).select("time_index", "demand"))
    )


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand for each hour of the day."""
    return summaries.demand_by_hour(_load_parsed_train(spark, data_dir))


def demand_by_day_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand by day and time slot."""
    return summaries.demand_by_day_slot(_load_parsed_train(spark, data_dir))


def demand_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the levels of six road and time attributes by mean demand."""
    return summaries.demand_by_category(
        parse_and_fill_lanes(read_train(spark, data_dir))
    )


def category_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the mean demand of each level in ``demand_by_category``."""
    return bootstrap.mean_intervals(parse_and_fill_lanes(read_train(spark, data_dir)))


def geo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand statistics and coordinates per geohash cell for the demand map."""
    return summaries.cell_summary(_load_parsed_train(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 cells with the highest mean demand."""
    return summaries.top_locations(_load_parsed_train(spark, data_dir))


def area_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate peak and off-peak demand by area at three geohash prefix lengths."""
    return summaries.area_peak_demand(_load_parsed_train(spark, data_dir))


def demand_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of demand, log1p(demand) and mean demand per cell."""
    return DemandSeries.measure(_load_parsed_train(spark, data_dir)).histograms()


def demand_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimates that overlay the three histograms."""
    return DemandSeries.measure(
        parse_readings(ensure_min_partitions(read_train(spark, data_dir)))
    ).densities()


def demand_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand quartiles, whiskers and outlier counts, overall and per day."""
    return box_stats(_load_parsed_train(spark, data_dir))


def approx_demand_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate demand percentiles overall, by day, by slot and by cell."""
    return sketches.approx_demand_percentiles(
        parse_readings(ensure_min_partitions(read_train(spark, data_dir)))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among demand and 18 cleaned numeric columns."""
    return correlation.correlation_matrix(_load_cleaned_train(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 18 cleaned numeric columns by absolute correlation with demand."""
    return correlation.target_correlations(_load_cleaned_train(spark, data_dir))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 levels whose share differs most between train and test for each of seven cleaned columns."""
    return drift.distribution_drift(parse_and_fill_lanes(read_tagged(spark, data_dir)))
