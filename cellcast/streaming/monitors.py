"""Streaming quality and drift monitors. Each micro-batch adds its windowed counts, including late data, to a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, window

from cellcast.functions.numbers import nan_to_null, outside_unit_range
from cellcast.operators.drift import TrainShares, level_counts
from cellcast.operators.lookups import Lookup, join_lookups, measure_bytes
from cellcast.operators.parsing import with_categories, with_time_features
from cellcast.runtime import checkpoint, resolve_output_dir
from cellcast.schema import CATEGORY_COLUMNS
from cellcast.sources.batch_table import MergedTable
from cellcast.sources.current_readings import summed_table
from cellcast.sources.sorted_files import (
    files_holding,
    read_files,
    sorted_files,
    write_sorted,
)
from cellcast.sources.tables import read_train
from cellcast.streaming.feed import CATCH_UP, Pace, new_messages, read_feed, run_stream

QUALITY_WINDOW = "15 minutes"
DRIFT_WINDOW = "1 hour"

_QUALITY_COUNT_COLUMNS = (
    "target_missing",
    "target_out_of_range",
    "invalid_clocks",
    "unseen_cell_rows",
)
_CELL_HASH_EXPR = "xxhash64(geohash)"
_WINDOW_EPOCH_EXPR = "unix_seconds(window_start)"
_DRIFT_KEYS = ("window_start", "column_name")
_DRIFT_SCHEMA = """window_start timestamp, column_name string, level string, row_count bigint,
                   feed_pct double, train_pct double, abs_diff_pct double"""


def _window_start(duration: str) -> Column:
    return window("received_at", duration).start


def _compute_quality_counts(
    batch_df: DataFrame, new_messages_df: DataFrame, known_cells: Lookup
) -> DataFrame:
    """Compute a batch's quality count increments. Rows are pre-aggregated by window and cell before the lookup join."""
    demand = col("demand")
    window_start = _window_start(QUALITY_WINDOW).alias("window_start")
    cell_counts = (
        with_time_features(batch_df.select("*", window_start))
        .groupBy("window_start", "geohash")
        .agg(
            count("*").alias("row_count"),
            count_if(nan_to_null(demand).isNull()).alias("target_missing"),
            count_if(outside_unit_range(demand)).alias("target_out_of_range"),
            F.sum("timestamp_invalid").alias("invalid_clocks"),
        )
    )
    quality_counts = join_lookups(cell_counts, known_cells).withColumn(
        "unseen_cell_rows", expr("IF(known, 0, row_count)")
    )
    message_counts = new_messages_df.select(window_start, expr("1L AS messages"))
    return (
        quality_counts.drop("geohash", "known")
        .unionByName(message_counts, allowMissingColumns=True)
        .fillna(0)
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Count duplicates, invalid targets, invalid times and unseen-cell rows per 15-minute ``received_at`` window."""
    output_path = resolve_output_dir(spark, output_dir, "quality-monitor")
    if sorted_files(spark, f"{output_path}/cells") is None:
        write_sorted(
            read_train(spark, data_dir).select("geohash").distinct(),
            f"{output_path}/cells",
            _CELL_HASH_EXPR,
        )
    cell_files = sorted_files(spark, f"{output_path}/cells")
    counts_ddl = ", ".join(
        f"{name} bigint" for name in ("row_count", "messages", *_QUALITY_COUNT_COLUMNS)
    )
    counts_table = summed_table(
        spark,
        f"{output_path}/counts",
        {"window_start": "timestamp"},
        counts_ddl,
        _WINDOW_EPOCH_EXPR,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cells = read_files(
            spark,
            files_holding(cell_files, batch_df, _CELL_HASH_EXPR),
            "geohash string",
        )
        known_cells = Lookup(
            cells.selectExpr("geohash", "true AS known"),
            ["geohash"],
            measure_bytes(cells),
        )
        counts_table.write(
            _compute_quality_counts(
                batch_df, new_messages(batch_df, batch_id, output_path), known_cells
            ),
            batch_id,
        )

    run_stream(read_feed(spark, data_dir, pace), process_batch, output_path, pace)
    duplicate_count_expr = "row_count - messages AS duplicate_rows"
    return counts_table.read().selectExpr(
        "window_start", "row_count", duplicate_count_expr, *_QUALITY_COUNT_COLUMNS
    )


def get_drift_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the output table of :func:`stream_drift_monitor`, which can be read while the stream is running."""

    def get_latest_records(drift_df: DataFrame) -> DataFrame:
        # A window's row count only increases, so the record with the highest count is the latest.
        return (
            drift_df.groupBy(*_DRIFT_KEYS)
            .agg(expr("max_by(struct(*), row_count) AS latest"))
            .select("latest.*")
        )

    return MergedTable(
        spark,
        f"{output_dir}/drift",
        _DRIFT_SCHEMA,
        _DRIFT_KEYS,
        get_latest_records,
        _WINDOW_EPOCH_EXPR,
    )


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Report the level whose share deviates most from the training data, per categorical column and hourly window.

    Windows are based on ``received_at``. Each micro-batch updates the affected windows in :func:`get_drift_table`.
    """
    output_path = resolve_output_dir(spark, output_dir, "drift-monitor")
    key_types = {
        "window_start": "timestamp",
        "column_name": "string",
        "level": "string",
    }
    counts_table = summed_table(
        spark,
        f"{output_path}/counts",
        key_types,
        "level_rows bigint",
        _WINDOW_EPOCH_EXPR,
    )
    drift_table = get_drift_table(spark, output_path)
    train_shares = TrainShares.fit(
        with_categories(read_train(spark, data_dir)), CATEGORY_COLUMNS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.write(
            level_counts(batch_df, CATEGORY_COLUMNS, by=["window_start"]), batch_id
        )
        updated_counts = checkpoint(
            counts_table.merge(
                counts_table.read_unmerged(batch_df, before=batch_id + 1)
            )
        )
        drift_table.write(
            train_shares.furthest_levels(updated_counts, by=["window_start"]), batch_id
        )

    feed = with_categories(read_feed(spark, data_dir, pace))
    run_stream(
        feed.select(
            _window_start(DRIFT_WINDOW).alias("window_start"), *CATEGORY_COLUMNS
        ),
        process_batch,
        output_path,
        pace,
    )
    return drift_table.read()
