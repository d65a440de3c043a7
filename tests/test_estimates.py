"""Tests that compare quantile sketches and bootstrap confidence intervals with exact statistics."""

import math

import numpy as np
import pytest
from cellcast.operators.cleaning import Cleaner
from cellcast.operators.quantiles import SUMMARY_PERCENTILES
from cellcast.plans import cleaning, exploration
from cellcast.plans.cleaning_sql import (
    CLEANED_TRAIN_SQL,
    clean_readings_sql,
    parse_number_sql,
)
from cellcast.plans.exploration_sql import DEMAND_LEVELS_SQL
from cellcast.sources.tables import read_test
from tests.support import index_by_key, make_reading, run_sql, write_tables


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, probability):
    tolerance = 0.001 + 2 / len(values)
    low, high = np.quantile(
        values, np.clip([probability - tolerance, probability + tolerance], 0, 1)
    )
    assert low <= estimate <= high


def test_percentile_estimates(spark, data_dir):
    query = f"""
        SELECT name, level, list(demand) AS demand
        FROM (SELECT unnest(['all', 'day_no', 'time_index', 'geohash']) AS name, demand,
                     unnest(['all', day_no::VARCHAR, time_index::VARCHAR, geohash]) AS level FROM ({CLEANED_TRAIN_SQL}))
        WHERE demand IS NOT NULL AND level IS NOT NULL GROUP BY ALL"""
    groups = {
        (row["name"], row["level"]): row["demand"]
        for row in run_sql(data_dir, query).to_pylist()
    }
    estimates = index_by_key(
        exploration.approx_demand_percentiles(spark, data_dir), "grouping_name", "level"
    )
    assert set(estimates) == set(groups)
    for group, row in estimates.items():
        assert row.demand_count == len(groups[group])
        assert list(row[3:]) == sorted(row[3:])
        for name, probability in SUMMARY_PERCENTILES.items():
            assert_near_rank(row[name], groups[group], probability)


def test_cleaning_estimates(spark, data_dir):
    tagged_sql = f"SELECT 1 AS is_train, *, {parse_number_sql('numberoflanes', '1e6')} AS read_lanes FROM train_readings"
    train_pdf = run_sql(data_dir, clean_readings_sql(tagged_sql)).to_pandas()
    observed_pdf = train_pdf[train_pdf.filled_from == "observed"]
    groups = {
        ("lanes_median", None, None): train_pdf.read_lanes.dropna(),
        **{
            (f"temperature_{name}", None, None): observed_pdf.temperature
            for name in ("median", "p01", "p99")
        },
        **{
            ("weather_median", weather, None): values
            for weather, values in observed_pdf.groupby("weather").temperature
        },
        **{
            ("weather_hour_median", *key): values
            for key, values in observed_pdf.groupby(["weather", "hour"]).temperature
        },
    }
    estimates = index_by_key(
        cleaning.approx_cleaning_stats(spark, data_dir), "statistic", "weather", "hour"
    )
    assert set(estimates) == set(groups)
    for group, row in estimates.items():
        assert row.value_count == len(groups[group])
        probability = {"temperature_p01": 0.01, "temperature_p99": 0.99}.get(
            row.statistic, 0.5
        )
        assert_near_rank(row.estimate, groups[group], probability)


def test_cleaner_from_estimates_matches_exact_fit_without_interpolation(
    spark, tmp_path
):
    train_rows = (
        [("Sunny", "7:0", "10")] * 3
        + [("Sunny", "8:0", "20")] * 4
        + [("Rainy", "7:0", "5")] * 4
    )
    test_rows = [
        ("Sunny", "7:0", None),
        ("Sunny", "9:0", None),
        ("Snowy", "7:0", None),
        ("Rainy", "7:0", "99"),
    ]
    tables = {
        name: [
            make_reading(
                index,
                weather=weather,
                clock=clock,
                temperature=temperature,
                numberoflanes=lanes,
            )
            for index, (weather, clock, temperature) in enumerate(rows)
        ]
        for name, rows, lanes in (
            ("train_readings", train_rows, "3"),
            ("test_readings", test_rows, None),
        )
    }
    data_dir = write_tables(tmp_path, **tables)
    cleaner = Cleaner.from_estimates(cleaning.approx_cleaning_stats(spark, data_dir))
    cleaned = sorted(cleaner.apply(read_test(spark, data_dir)).collect())
    expected = [(3, 10, 10), (3, 20, 20), (3, 10, 10), (3, 99, 20)]
    assert [
        (row.numberoflanes, row.temperature, row.temp_capped) for row in cleaned
    ] == expected


def assert_valid_confidence_interval(row, values):
    assert (row.demand_count, row.mean_demand) == (
        len(values),
        pytest.approx(np.mean(values)),
    )
    if len(values) == 1:
        assert (row.ci_low, row.ci_high) == (None, None)
        return
    assert min(values) <= row.ci_low <= row.mean_demand <= row.ci_high <= max(values)
    if len(values) >= 1000:
        standard_error = np.std(values, ddof=1) / math.sqrt(len(values))
        expected = (
            row.mean_demand - 1.96 * standard_error,
            row.mean_demand + 1.96 * standard_error,
        )
        assert (row.ci_low, row.ci_high) == pytest.approx(
            expected, abs=0.4 * standard_error
        )


def test_bootstrap_intervals(spark, data_dir):
    levels_pdf = run_sql(data_dir, DEMAND_LEVELS_SQL).to_pandas().dropna()
    groups = {
        level: list(values)
        for level, values in levels_pdf.groupby(["column_name", "level"]).demand
    }
    intervals = index_by_key(
        exploration.category_mean_interval(spark, data_dir), "column_name", "level"
    )
    assert set(intervals) == set(groups)
    for level, row in intervals.items():
        assert_valid_confidence_interval(row, groups[level])
