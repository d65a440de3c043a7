"""Test that duplicate rows are counted exactly and partition sizes stay bounded as the table grows."""

from pyspark.sql.functions import spark_partition_id

from cellcast.operators.audit import compute_table_metrics
from cellcast.operators.skew import count_row_occurrences, get_max_rows_in_memory


def test_counts_duplicates_in_bounded_partitions_despite_skew(spark, as_if_large):
    skewed_df = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS row_index", "IF(id % 3 = 0, NULL, 'x') AS text"
    )
    partition_sizes = (
        count_row_occurrences(skewed_df).groupBy(spark_partition_id()).count().collect()
    )
    assert max(size for _, size in partition_sizes) <= get_max_rows_in_memory(spark)
    expected = {
        "rows": 6000,
        "columns": 2,
        "duplicate_rows": 1999,
        "missing_values": 2000,
    }
    assert dict(compute_table_metrics(skewed_df).collect()) == expected
