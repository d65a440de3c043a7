"""Helpers for reading input tables from a data directory and saving job output tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellcast.operators.reshape import union_tagged
from cellcast.runtime import COMPACT_CODEC, map_concurrently
from cellcast.schema import (
    DELIVERY_SCHEMA,
    FEED_SCHEMA,
    SCORES_SCHEMA,
    SUBMISSION_SCHEMA,
    TEST_SCHEMA,
    TRAIN_SCHEMA,
)
from cellcast.sources.csv_files import read_csv

TABLE_SCHEMAS = {
    "train_readings": TRAIN_SCHEMA,
    "test_readings": TEST_SCHEMA,
    "reading_feed": FEED_SCHEMA,
    "reading_files": DELIVERY_SCHEMA,
    "holdout_scores": SCORES_SCHEMA,
    "test_scores": SCORES_SCHEMA,
    "submission_draft": SUBMISSION_SCHEMA,
}

_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")

# A DataFrame, or a path to a CSV or Parquet file or directory.
Source = DataFrame | str


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet`` in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled training readings."""
    return read_table(spark, data_dir, "train_readings")


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test readings to forecast."""
    return read_table(spark, data_dir, "test_readings")


def read_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train and test readings and union them with an ``is_train`` flag."""
    return union_tagged(read_train(spark, data_dir), read_test(spark, data_dir))


def load(spark: SparkSession, source: Source, schema: StructType) -> DataFrame:
    """Load a DataFrame or path and cast it to ``schema``. Paths without a CSV suffix are read as Parquet.

    Jobs scan a few input columns repeatedly, so CSV input is parsed once and materialized as Parquet.
    """
    if not isinstance(source, DataFrame):
        path = str(source)
        if path.rstrip("/").lower().endswith(_CSV_SUFFIXES):
            return read_csv(spark, path, schema)
        source = spark.read.parquet(path)
    return source.select(
        *(source[field.name].cast(field.dataType).alias(field.name) for field in schema)
    )


def load_tagged(spark: SparkSession, train: Source, test: Source) -> DataFrame:
    """Load raw train and test readings and union them with an ``is_train`` flag."""
    return union_tagged(
        load(spark, train, TRAIN_SCHEMA), load(spark, test, TEST_SCHEMA)
    )


def save_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Save tables concurrently with :func:`save_table` and return the saved DataFrames by name."""
    saved_dfs = map_concurrently(
        spark, lambda name: save_table(tables[name], output_dir, name), tables
    )
    return dict(zip(tables, saved_dfs, strict=True))


def save_reports(
    spark: SparkSession,
    report_builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Build and save reports concurrently. Like :func:`save_tables`, for reports whose builders trigger Spark jobs."""
    saved_dfs = map_concurrently(
        spark,
        lambda name: save_table(report_builders[name](), output_dir, name),
        report_builders,
    )
    return dict(zip(report_builders, saved_dfs, strict=True))


def save_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a DataFrame as Parquet to ``<output_dir>/<name>``, overwriting existing data, and read it back."""
    path = f"{output_dir}/{name}"
    df.write.parquet(path, mode="overwrite", compression=COMPACT_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)
