"""Tests for column profiling in the audit reports."""

import pytest

from cellcast.operators import audit
from tests.support import plan_of


def test_profile_scales_partition_count_for_high_cardinality_column(spark, as_if_large):
    edge_cases_sql = "WHEN 0 THEN 0D WHEN 1 THEN double('-0') WHEN 2 THEN double('nan') WHEN 3 THEN NULL"
    df = spark.range(5000).selectExpr(
        f"CASE id % 1000 {edge_cases_sql} ELSE id END AS demand", "id % 2 AS side"
    )
    profile_df = audit.profile_columns({"train": df})
    assert ", 40), REPARTITION_BY_NUM" in plan_of(profile_df)
    actual = {
        row.column_name: (row.missing_count, row.unique_count)
        for row in profile_df.collect()
    }
    assert actual == {"demand": (10, 4981), "side": (0, 2)}
