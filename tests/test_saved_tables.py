"""Test that saved tables are compact on disk and preserve all rows."""

from cellcast.sources.tables import save_table
from tests.support import assert_same_rows


def test_saved_table_is_smaller_than_default_parquet(spark, tmp_path):
    df = spark.range(50_000).selectExpr("id AS row_index", "sqrt(id % 1000) AS feature")
    df.write.parquet(str(tmp_path / "default"))
    assert_same_rows(save_table(df, str(tmp_path), "saved"), df.toArrow())
    bytes_by_table = {
        table_dir.name: sum(
            part_file.stat().st_size for part_file in table_dir.glob("part-*")
        )
        for table_dir in tmp_path.iterdir()
    }
    assert bytes_by_table["saved"] < 0.7 * bytes_by_table["default"]
