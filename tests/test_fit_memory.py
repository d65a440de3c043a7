"""Tests for the cache reservations that limit concurrent model fits to the available cache capacity."""

from threading import Barrier

import pytest
from pyspark.ml.regression import GBTRegressor

from cellcast import runtime


@pytest.fixture
def rows(spark):
    return spark.range(300).selectExpr(
        "id AS row_index", "int(id % 3) AS fold", "sin(id) AS x", "x * x AS demand"
    )


@pytest.fixture
def fits_at_once(monkeypatch):
    """Record the number of concurrent fits at the start of each ``GBTRegressor.fit`` call."""
    original_fit = GBTRegressor.fit
    active_fits = []
    counts = []

    def count_and_fit(estimator, train_df):
        active_fits.append(estimator)
        counts.append(len(active_fits))
        try:
            return original_fit(estimator, train_df)
        finally:
            active_fits.remove(estimator)

    monkeypatch.setattr(GBTRegressor, "fit", count_and_fit)
    return counts


def test_reservations_within_cache_capacity_are_held_concurrently(spark):
    barrier = Barrier(3, timeout=60)

    def reserve_and_wait(size_bytes):
        with runtime.room_in_cache(spark, size_bytes):
            return barrier.wait()

    assert 2**30 < runtime.get_cache_capacity_bytes(spark) < 6 * 2**30
    assert sorted(
        runtime.map_concurrently(
            spark, reserve_and_wait, [runtime.get_cache_capacity_bytes(spark) // 3] * 3
        )
    ) == [0, 1, 2]


def test_reservation_is_released_on_failure(spark):
    with pytest.raises(ValueError, match="failed"), runtime.room_in_cache(
        spark, runtime.get_cache_capacity_bytes(spark)
    ):
        raise ValueError("The fit failed.")
    assert runtime._CACHE_RESERVATIONS == []
