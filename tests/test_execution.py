"""Tests for query plan and runtime problems that would not show up as slow runs on small datasets."""

import re
from types import SimpleNamespace

import pytest

from cellcast.operators.history import PreviousDayHistory
from cellcast.operators.matrices import ForecastFeatures, TrainingFeatures
from cellcast.plans import exploration, features
from cellcast.runtime import run_concurrently, materialize, get_shared_dir
from cellcast.sources.tables import read_tagged
from tests.support import plan_of


@pytest.fixture(scope="module")
def wide_tables(spark, small_dir):
    tagged_df = read_tagged(spark, small_dir)
    forecast, training = run_concurrently(
        spark,
        lambda: ForecastFeatures.fit(tagged_df),
        lambda: TrainingFeatures.fit(tagged_df),
    )
    parsed_df = forecast.cleaner.parse(tagged_df)
    return [
        forecast.apply(tagged_df),
        training.apply(tagged_df),
        forecast.cleaner.apply(tagged_df),
        forecast.history.apply(parsed_df),
        PreviousDayHistory.fit(parsed_df).apply(parsed_df),
    ]


def test_small_lookups_are_applied_in_one_pass_without_a_shuffle(wide_tables):
    for plan in map(plan_of, wide_tables):
        assert len(re.findall(r"FileScan parquet \[row_index", plan)) == 2
        assert not re.search(
            r"(?<!Broadcast)Exchange|Cartesian|NestedLoop|Python", plan
        )


def test_codegen_methods_stay_below_jit_size_limit(spark, wide_tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        codegen_plans = [plan_of(df.select("*"), "codegen") for df in wide_tables]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    max_method_sizes = [
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan)))
        for plan in codegen_plans
    ]
    assert max(max_method_sizes) < 8000, max_method_sizes


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    assert "ReadSchema: struct<clock:string,demand:double>" in plan_of(
        exploration.demand_by_hour(spark, small_dir)
    )
    assert "EqualTo(day_no,48)" in plan_of(
        features.history_profiles(spark, small_dir), "formatted"
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_failed_action_cancels_concurrent_actions(spark):
    def fail():
        raise ValueError("no readings")

    long_running_df = spark.range(0, 10**15, numPartitions=1).selectExpr(
        "max(hash(id))"
    )
    with pytest.raises(ValueError, match="no readings"):
        run_concurrently(
            spark, lambda: run_concurrently(spark, long_running_df.collect), fail
        )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
