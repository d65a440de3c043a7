"""Tests that large cell and area lookup joins are co-partitioned by area unless an area is too big for one task."""

import pytest
from pyspark.sql.functions import spark_partition_id

from cellcast.operators.lookups import Lookup, join_lookups, measure_bytes


def collect_joined_locations(spark, area_expr):
    df = spark.range(6000).selectExpr(
        "nullif(id % 3000, 7) AS cell", f"{area_expr} AS area"
    )
    ids_df = spark.range(-1, 2990)
    lookup_dfs = {
        key: ids_df.selectExpr(f"nullif(id, -1) AS {key}", f"id AS by_{key}")
        for key in df.columns
    }
    source_columns = {"cell": None, "area": "cell"}
    joined_df = join_lookups(
        df,
        *(
            Lookup(lookup_df, [key], measure_bytes(lookup_df), source_columns[key])
            for key, lookup_df in lookup_dfs.items()
        ),
    )
    return joined_df.withColumn("part", spark_partition_id()).collect()


@pytest.mark.parametrize(("area", "parts"), [("cell DIV 5", 1), ("cell DIV 1500", 8)])
def test_area_uses_one_partition_only_if_entries_fit_in_one_task(
    spark, as_if_large, area, parts
):
    def expected_value(key):
        return -1 if key is None else key if key < 2990 else None

    rows = collect_joined_locations(spark, area)
    assert len(rows) == 6000
    assert all(
        (row.by_cell, row.by_area)
        == (expected_value(row.cell), expected_value(row.area))
        for row in rows
    )
    assert len({row.part for row in rows if row.area == 0}) == parts
