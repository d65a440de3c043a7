"""Ridge regression on standardised numeric features and one-hot encoded categorical features.

The same least-squares objective is used at every data size. Spark aggregates the rows into sufficient statistics once,
and the conjugate gradient method then minimises the objective to a tolerance without rescanning the data. The
statistics stay distributed; the coefficients, one per category level, are held in a single vector.
"""

import logging
import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.feature import StandardScaler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from cellcast.functions.numbers import clip
from cellcast.models.training import (
    VECTOR_COL,
    training_partition_count,
    assemble_features,
)
from cellcast.operators.lookups import Lookup, join_lookups

logger = logging.getLogger(__name__)

# The L2 penalty on standardised coefficients, in units of rows, so its effect shrinks as the training set grows.
L2_PENALTY = 1.0
MAX_ITERATIONS = 5000

# Stop once a window of iterations reduces the objective by less than this fraction of its initial value.
_CONVERGENCE_WINDOW = 20
_TOLERANCE = 1e-8

# Target minimum of input rows per block of statistics, since every iteration launches one task per block.
_BLOCK_ROWS = 500_000


@dataclass(frozen=True)
class LinearModel:
    """A fitted ``intercept``, numeric feature ``means`` and ``slopes``, and category ``effects`` indexed by code."""

    intercept: float
    means: Mapping[str, float]
    slopes: Mapping[str, float]
    effects: Mapping[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        materialized_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        penalty: float = L2_PENALTY,
        max_steps: int = MAX_ITERATIONS,
    ) -> "LinearModel":
        """Fit demand on labelled rows with label-encoded categories. Raise if not converged within ``max_steps``."""
        row_count, *cardinalities = materialized_df.select(
            count("*"), *(F.max(name) + 1 for name in categorical_cols)
        ).first()
        num_partitions = min(
            training_partition_count(row_count), math.ceil(row_count / _BLOCK_ROWS)
        )
        scaler_cols = ["demand", *numeric_cols]
        scaler = StandardScaler(inputCol=VECTOR_COL).fit(
            assemble_features(materialized_df, scaler_cols)
        )
        means = dict(zip(scaler_cols, scaler.mean.tolist(), strict=True))
        stds = {
            name: std
            for name, std in zip(scaler_cols, scaler.std.tolist(), strict=True)
            if 0 < std < math.inf
        }
        if "demand" not in stds:
            return cls(means["demand"], means, {}, {})

        offsets = np.cumsum([0, *cardinalities]).tolist()
        levels = [
            col(name).cast("long") + offset
            for name, offset in zip(categorical_cols, offsets, strict=False)
        ]
        scaled_cols = [
            _centre_column(name, means[name]) / std for name, std in stds.items()
        ]
        label_std = stds.pop("demand")
        blocks = _build_level_blocks(
            materialized_df, levels, scaled_cols, num_partitions
        ).cache()
        try:
            gram = _compute_gram_matrix(materialized_df, scaled_cols)
            intercept, slopes, effects = _solve_ridge(
                gram, blocks, offsets[-1], row_count, penalty / label_std, max_steps
            )
        finally:
            blocks.unpersist()
        return cls(
            means["demand"] + label_std * intercept,
            means,
            {
                name: label_std * slope / stds[name]
                for name, slope in zip(stds, slopes.tolist(), strict=True)
            },
            dict(
                zip(
                    categorical_cols,
                    np.split(label_std * effects, offsets[1:])[:-1],
                    strict=True,
                )
            ),
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add ``prediction``, clipped to the valid demand range. Unseen category levels contribute zero."""
        terms = [
            slope * _centre_column(name, self.means[name])
            for name, slope in self.slopes.items()
        ]
        lookups = []
        for name, effects in self.effects.items():
            table = pa.table(
                {
                    name: np.arange(len(effects), dtype=np.int32),
                    f"_{name}_effect": effects,
                }
            )
            lookups.append(
                Lookup.compute(features_df.sparkSession.createDataFrame(table), [name])
            )
            terms.append(expr(f"coalesce(_{name}_effect, 0)"))
        prediction = clip(sum(terms, lit(self.intercept)))
        return join_lookups(features_df, *lookups).select(
            *features_df.columns, prediction.alias("prediction")
        )


def _centre_column(name: str, mean: float) -> Column:
    return expr(f"coalesce(double({name}), 0)") - mean


def _compute_gram_matrix(df: DataFrame, values: Sequence[Column]) -> np.ndarray:
    """Compute the Gram matrix of ``values``: their pairwise products summed over all rows."""
    num_cols = len(values)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((num_cols, num_cols))
        for batch in batches:
            columns = np.array([column.to_numpy() for column in batch.columns])
            gram += columns @ columns.T
        yield pa.record_batch(
            {"position": np.arange(gram.size), "product": gram.ravel()}
        )

    values_df = df.select(
        *(value.alias(f"value_{position}") for position, value in enumerate(values))
    )
    totals_df = (
        values_df.mapInArrow(compute_partial_gram, "position long, product double")
        .groupBy("position")
        .sum("product")
    )
    return np.array([total for _, total in sorted(totals_df.collect())]).reshape(
        num_cols, num_cols
    )


def _build_level_blocks(
    df: DataFrame,
    levels: Sequence[Column],
    values: Sequence[Column],
    num_partitions: int,
) -> RDD:
    """Aggregate by level combination and range-partition into blocks, so that each block covers few levels.

    Each block is a tuple of its level ids, the combinations as indices into those ids, the row count per combination,
    and the totals per level: the row count followed by the sum of each value.
    """
    if not levels:
        return df.sparkSession.sparkContext.emptyRDD()
    keys = [f"level_{position}" for position in range(len(levels))]

    def build_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(batches).columns
            ]
            level_ids, indices = np.unique(
                np.concatenate(columns[: len(keys)]), return_inverse=True
            )
            aggregates = columns[len(keys) :]
            totals = np.array(
                [
                    np.bincount(indices, np.tile(aggregate, len(keys)))
                    for aggregate in aggregates
                ]
            )
            combinations = indices.reshape(len(keys), -1).astype(
                np.min_scalar_type(len(level_ids))
            )
            yield pa.record_batch(
                {
                    "block": [
                        pickle.dumps((level_ids, combinations, aggregates[0], totals))
                    ]
                }
            )

    sums = [
        F.sum(value).alias(f"sum_{position}") for position, value in enumerate(values)
    ]
    grouped = df.groupBy(
        *(level.alias(key) for level, key in zip(levels, keys, strict=True))
    )
    blocks_df = (
        grouped.agg(count("*"), *sums)
        .repartitionByRange(num_partitions, *keys)
        .mapInArrow(build_block, "block binary")
    )
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def _multiply_level_blocks(
    blocks: RDD, slopes: np.ndarray, effects: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Multiply the coefficients by the normal matrix entries involving a level. Return the numeric and level parts."""
    broadcast_effects = blocks.context.broadcast(effects)

    def multiply_block(block: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        level_ids, combinations, counts, totals = block
        block_effects = broadcast_effects.value[level_ids]
        numeric_sums = totals[2:]
        fitted = counts * sum(block_effects[indices] for indices in combinations)
        level_sums = sum(
            np.bincount(indices, fitted, len(level_ids)) for indices in combinations
        )
        return (
            level_ids,
            numeric_sums @ block_effects,
            slopes @ numeric_sums + level_sums,
        )

    numeric_product = np.zeros_like(slopes)
    level_product = np.zeros_like(effects)
    for level_ids, numeric_part, level_part in blocks.map(multiply_block).collect():
        numeric_product += numeric_part
        level_product[level_ids] += level_part
    broadcast_effects.destroy()
    return numeric_product, level_product


def _solve_ridge(
    gram: np.ndarray,
    blocks: RDD,
    level_count: int,
    row_count: int,
    penalty: float,
    max_steps: int,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Solve for the intercept, slopes and level effects. The first standardised column is the label."""
    level_totals = np.zeros((2, level_count))
    numeric_count = len(gram) - 1
    for level_ids, totals in blocks.map(
        lambda block: (block[0], block[-1][:2])
    ).collect():
        level_totals[:, level_ids] += totals
    counts, label_sums = level_totals
    frequencies = counts / row_count
    variances = np.concatenate(
        [np.ones(numeric_count), counts * (1 - frequencies) / (row_count - 1)]
    )

    def apply_normal_matrix(coefficients: np.ndarray) -> np.ndarray:
        slopes, effects = np.split(coefficients, [numeric_count])
        numeric_product, level_product = _multiply_level_blocks(blocks, slopes, effects)
        centred = [
            numeric_product + gram[1:, 1:] @ slopes,
            level_product - counts * (frequencies @ effects),
        ]
        return np.concatenate(centred) + penalty * variances * coefficients

    rhs = np.concatenate([gram[0, 1:], label_sums])
    solution = _conjugate_gradients(
        apply_normal_matrix, rhs, variances * row_count, gram[0, 0], max_steps
    )
    slopes, effects = np.split(solution, [numeric_count])
    return -float(frequencies @ effects), slopes, effects


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    initial_loss: float,
    max_steps: int,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` with Jacobi preconditioning, starting from zero. Constant columns get coefficient 0."""
    preconditioner = np.divide(
        1, diagonal, out=np.zeros_like(diagonal), where=diagonal > 0
    )
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = preconditioner * rhs
    improvements = []
    rho = residual @ direction
    while rho > _TOLERANCE**2 * initial_loss:
        if (
            len(improvements) >= _CONVERGENCE_WINDOW
            and sum(improvements[-_CONVERGENCE_WINDOW:]) <= _TOLERANCE * initial_loss
        ):
            break
        if len(improvements) >= max_steps:
            raise RuntimeError(
                f"The linear model has not converged after {max_steps} steps."
            )
        product = matvec(direction)
        step_size = rho / (direction @ product)
        improvements.append(step_size * rho)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_rho = rho
        rho = residual @ (preconditioner * residual)
        direction = preconditioner * residual + rho / prev_rho * direction
    logger.info("The linear model converged after %d steps", len(improvements))
    return solution
