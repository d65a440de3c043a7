"""Tests that training uses few, large partitions, since each one adds its own histograms to every shuffle."""

import pytest

from cellcast.models.training import training_partition_count


@pytest.mark.parametrize(
    ("row_count", "partitions"),
    [(1, 1), (300_000, 8), (3_000_000, 12), (12_000_001, 24), (10**9, 1008)],
)
def test_training_partition_count_scales_with_row_count(row_count, partitions):
    assert training_partition_count(row_count) == partitions
