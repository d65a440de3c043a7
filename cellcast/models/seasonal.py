"""Day-ahead seasonal forecast from each cell's demand history, for days that have no readings yet.

Demand is modelled as a global daily profile times a per-cell scaling factor. The factor varies by time slot: it is
estimated over a centred window of slots and shrunk toward the cell's all-day factor where data is sparse. Weights
decay with age, as in exponential smoothing, and missing observations have zero weight.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
)

from cellcast.functions.clock import SLOTS_PER_DAY
from cellcast.functions.numbers import clip
from cellcast.runtime import materialize

DAILY_DECAY = 0.85
NEIGHBOURING_SLOTS = 3

# Prior weight of the all-day factor, as an equivalent number of previous-day observations.
PRIOR_POINTS = 1.0

# Lower bound on the decayed weight, so that a cell with only old observations still gets a level estimate.
_MIN_WEIGHT = 1e-6


def cell_series(parsed_df: DataFrame, before_day: int) -> DataFrame:
    """Return the mean ``demand`` per cell, day and slot before ``before_day``, excluding invalid timestamps."""
    has_valid_time = (
        f"timestamp_invalid = 0 AND time_index BETWEEN 0 AND {SLOTS_PER_DAY - 1}"
    )
    valid_df = parsed_df.where(
        f"demand IS NOT NULL AND day_no < {before_day} AND {has_valid_time}"
    )
    return valid_df.groupBy("geohash", "day_no", "time_index").agg(
        avg("demand").alias("demand")
    )


def forecast_day(
    parsed_df: DataFrame, day: int, decay: float = DAILY_DECAY
) -> DataFrame:
    """Return a ``prediction`` per slot of ``day`` for each cell with history, and its size as ``series_points``."""
    weight = greatest(F.pow(lit(decay), day - 1.0 - col("day_no")), lit(_MIN_WEIGHT))
    sum_exprs = {"points": lit(1), "weight": weight, "total": weight * col("demand")}
    grouped = cell_series(parsed_df, day).groupBy("geohash", "time_index")
    slot_totals_df = materialize(
        grouped.agg(*(F.sum(value).alias(name) for name, value in sum_exprs.items()))
    )

    slot_means = dict(
        slot_totals_df.groupBy("time_index")
        .agg(F.sum("total") / F.sum("weight"))
        .collect()
    )
    global_mean = sum(slot_means.values()) / max(len(slot_means), 1)
    daily_profile = lit(
        [slot_means.get(slot, global_mean) for slot in range(SLOTS_PER_DAY)]
    )[col("time_index")]

    totals_by_slot = map_from_entries(
        collect_list(struct("time_index", struct("total", "expected")))
    )
    cell_slots_df = (
        slot_totals_df.withColumn("expected", daily_profile * col("weight"))
        .groupBy("geohash")
        .agg(
            F.sum("points").alias("series_points"),
            try_divide(F.sum("total"), F.sum("expected")).alias("all_day_factor"),
            totals_by_slot.alias("slots"),
        )
        .withColumn("time_index", explode(sequence(lit(0), lit(SLOTS_PER_DAY - 1))))
        .selectExpr("* EXCEPT (slots)", "try_element_at(slots, time_index) AS slot")
    )
    window = (
        Window.partitionBy("geohash")
        .orderBy("time_index")
        .rowsBetween(-NEIGHBOURING_SLOTS, NEIGHBOURING_SLOTS)
    )
    total, expected = (
        coalesce(F.sum(f"slot.{name}").over(window), lit(0.0))
        for name in ("total", "expected")
    )
    factor = try_divide(
        total + PRIOR_POINTS * global_mean * col("all_day_factor"),
        expected + PRIOR_POINTS * global_mean,
    )
    prediction = coalesce(clip(daily_profile * factor), lit(0.0))
    return cell_slots_df.select(
        "geohash", "time_index", "series_points", prediction.alias("prediction")
    )
