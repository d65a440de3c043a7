"""Test that incremental table loads and streams match a single full run, including after restarts."""

import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from cellcast.operators.matrices import ForecastFeatures
from cellcast.streaming import monitors
from tests.support import make_message, make_reading, write_tables


def test_training_category_missing_from_hourly_window_can_have_largest_drift(
    spark, tmp_path
):
    train_weather = ["Sunny"] * 5 + ["Rainy"] * 4 + ["Foggy"]
    stream_weather = ["Sunny", "Sunny", "Foggy", "Hail"]
    data_dir = write_tables(
        tmp_path,
        train_readings=[
            make_reading(index, weather=weather)
            for index, weather in enumerate(train_weather)
        ],
        reading_feed=[
            make_message(index, index, weather=weather)
            for index, weather in enumerate(stream_weather)
        ],
    )
    row = (
        monitors.stream_drift_monitor(spark, data_dir)
        .where("column_name = 'weather'")
        .first()
    )
    assert row[2:] == ("Rainy", 4, 0, 40, 40)
