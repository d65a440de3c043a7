"""Streaming jobs that apply corrections to maintain each reading's latest version and demand by area and time slot."""

from pyspark.sql import DataFrame, SparkSession

from cellcast.operators.corrections import delivered_versions
from cellcast.operators.parsing import with_areas, with_time_features
from cellcast.runtime import resolve_output_dir
from cellcast.schema import READING_COLUMNS
from cellcast.sources.current_readings import RunningTotals, current_readings
from cellcast.streaming.feed import CATCH_UP, Pace, read_feed, run_stream

_AREA_SLOT_KEY_TYPES = {
    "geohash_prefix_4": "string",
    "day_no": "int",
    "time_index": "int",
}


def stream_upsert_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert into ``readings``, keeping each reading's highest message ID. Batch writes do not read the table."""
    output_path = resolve_output_dir(spark, output_dir, "current-readings")
    readings_table = current_readings(spark, f"{output_path}/readings")
    versions = delivered_versions(read_feed(spark, data_dir, pace))
    run_stream(
        versions, lambda batch_df, _: readings_table.write(batch_df), output_path, pace
    )
    return readings_table.read().select(
        "row_index", "message_id", "received_at", *READING_COLUMNS[1:]
    )


def _with_area_and_slot(readings: DataFrame) -> DataFrame:
    return with_time_features(with_areas(readings.where("day_no IS NOT NULL")))


def stream_area_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain mean demand per area, day and time slot. A correction can move a reading to a different group."""
    output_path = resolve_output_dir(spark, output_dir, "area-demand")
    totals = RunningTotals(
        spark, output_path, _AREA_SLOT_KEY_TYPES, _with_area_and_slot
    )
    versions = delivered_versions(read_feed(spark, data_dir, pace))
    run_stream(
        versions, lambda batch_df, _: totals.take_in(batch_df), output_path, pace
    )
    mean_demand_expr = "try_divide(demand_sum, demand_count) AS mean_demand"
    return totals.read().selectExpr(
        *_AREA_SLOT_KEY_TYPES, "reading_count", "demand_count", mean_demand_expr
    )
