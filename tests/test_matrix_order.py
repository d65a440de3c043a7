"""Test that a shuffled matrix has bounded partitions and is clustered by cell, which keeps its files small."""

from itertools import groupby

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from cellcast.operators.lookups import Lookup, LookupStep, apply_steps, measure_bytes
from cellcast.operators.matrices import ForecastFeatures, TrainingFeatures
from cellcast.sources.tables import read_tagged
from tests.support import assert_same_rows


class CellValues(LookupStep):
    def __init__(self, table):
        self.table = table

    def lookups(self):
        return [Lookup(self.table, ["cell"], measure_bytes(self.table))]

    def finish(self, joined_df):
        return joined_df


def test_readings_are_clustered_by_cell_in_bounded_partitions(spark, as_if_large):
    raw_df = spark.range(5000).selectExpr(
        "id AS row_index", "string(id % 1000) AS cell"
    )
    step = CellValues(spark.range(1000).selectExpr("id AS cell", "-id AS value"))
    joined_df = apply_steps(
        raw_df, step, parse=lambda df: df.withColumn("cell", expr("bigint(cell)"))
    )
    rows = joined_df.withColumn("part", spark_partition_id()).collect()
    assert sorted((row.row_index, -row.value) for row in rows) == [
        (index, index % 1000) for index in range(5000)
    ]
    assert len(list(groupby(row.cell for row in rows))) == 1000
    assert len({row.part for row in rows}) == 40


@pytest.mark.parametrize("kind", [TrainingFeatures, ForecastFeatures])
def test_shuffle_and_broadcast_joins_produce_same_matrix(
    spark, awkward_dir, request, kind
):
    tagged_df = read_tagged(spark, awkward_dir)
    features = kind.fit(tagged_df)
    expected = features.apply(tagged_df).toArrow()
    request.getfixturevalue("as_if_large")
    assert_same_rows(features.apply(tagged_df), expected)
