"""Exact cosine similarity self-join for embeddings, using the pigeonhole principle on subspaces.

Unit vectors have cosine similarity at least t if and only if their squared distance is at most 2 - 2t. That distance
is a sum over blocks of coordinates, so at least one block must be within its proportional share of the distance
budget. A random rotation first spreads the variance evenly across blocks. Each block is then range-joined on a grid,
and the candidate pairs are verified against the full vectors. Only the first block that finds a pair emits it, which
deduplicates candidates across blocks without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, inline, lit, md5

from cellcast.llm.arrays import lengths_to_offsets
from cellcast.llm.execution import sample_by_hash, map_batches, quoted_col
from cellcast.llm.similarity import (
    SimilarityJoin,
    belongs_to_tile,
    replicate_to_tiles,
    find_exact_duplicates,
    select_representatives,
)
from cellcast.llm.vectors import l2_normalise, to_matrix, select_valid_vectors
from cellcast.operators.lookups import Lookup, join_lookups
from cellcast.runtime import materialize

# Number of vectors sampled to compute the grid's quantile boundaries. Affects cell balance, never the results.
_GRID_SAMPLE_SIZE = 4096

# Added to the distance budget. Exceeds any floating-point error, so rounding cannot drop a pair.
_ROUNDING_TOLERANCE = 1e-9

_ROWS_PER_PRODUCT = 128
_ROWS_PER_PLACEMENT = 1024


@dataclass(frozen=True)
class Subspaces:
    """A grid index: a ``rotation``, coordinate ``blocks``, per-axis grid ``lines`` and the cosine ``threshold``."""

    rotation: np.ndarray
    blocks: list[np.ndarray]
    lines: list[np.ndarray]
    threshold: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        block_size: int,
        min_cells: float,
        threshold: float,
        seed: int,
    ) -> "Subspaces":
        """Fit a grid for each block, with at least ``min_cells`` cells holding roughly equal numbers of vectors."""
        dimensions = sample.shape[1]
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimensions, dimensions))
        ).Q
        blocks = np.array_split(
            np.arange(dimensions), math.ceil(dimensions / block_size)
        )
        rotated = l2_normalise(sample) @ rotation
        num_splits = math.ceil(math.log2(max(min_cells, 1)))
        bin_edges = []
        for block in blocks:
            for position, axis in enumerate(block):
                num_bins = 2 ** len(range(position, num_splits, len(block)))
                bin_edges.append(
                    np.quantile(rotated[:, axis], np.arange(1, num_bins) / num_bins)
                    if num_bins > 1
                    else np.empty(0)
                )
        return cls(rotation, blocks, bin_edges, threshold)

    def budget(self, block: np.ndarray) -> float:
        """Return the block's share of the maximum squared distance."""
        return (2 - 2 * self.threshold) * len(block) / len(
            self.rotation
        ) + _ROUNDING_TOLERANCE

    def _cells(self, rotated: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find each vector's home cell and the higher-numbered cells within the distance budget, axis by axis."""
        rows = np.arange(len(rotated))
        sq_distances = np.zeros(len(rotated))
        cells = np.zeros_like(rows)
        home_cells = np.zeros_like(rows)
        for axis in block:
            bin_edges = self.lines[axis]
            values = rotated[rows, axis][:, None]
            axis_distances = np.maximum(
                np.maximum(
                    np.append(-np.inf, bin_edges) - values,
                    values - np.append(bin_edges, np.inf),
                ),
                0,
            )
            bin_sq_distances = sq_distances[:, None] + axis_distances**2
            indices, bins = np.nonzero(bin_sq_distances <= self.budget(block))
            rows = rows[indices]
            sq_distances = bin_sq_distances[indices, bins]
            cells = cells[indices] * (len(bin_edges) + 1) + bins
            home_cells = home_cells * (len(bin_edges) + 1) + np.searchsorted(
                bin_edges, rotated[:, axis]
            )
        keep_mask = cells >= home_cells[rows]
        return rows[keep_mask], cells[keep_mask], (cells == home_cells[rows])[keep_mask]

    def place(self, batch: pa.RecordBatch) -> Iterator[list]:
        """Append a column listing the buckets each row must be compared in. A bucket is a (block, cell) pair."""
        for start in range(0, batch.num_rows, _ROWS_PER_PLACEMENT):
            chunk = batch.slice(start, _ROWS_PER_PLACEMENT)
            rotated = (
                l2_normalise(to_matrix(chunk["vector"], len(self.rotation)))
                @ self.rotation
            )
            block_assignments = []
            for block_idx, block in enumerate(self.blocks):
                rows, cells, is_home_cell = self._cells(rotated, block)
                block_assignments.append(
                    (rows, cells * len(self.blocks) + block_idx, is_home_cell)
                )
            rows, buckets, is_home_cell = map(
                np.concatenate, zip(*block_assignments, strict=True)
            )
            order = np.argsort(rows, kind="stable")
            assignments = pa.StructArray.from_arrays(
                [buckets[order], is_home_cell[order]], ["bucket", "at_home"]
            )
            yield [
                *chunk.columns,
                pa.LargeListArray.from_arrays(
                    lengths_to_offsets(np.bincount(rows)), assignments
                ),
            ]

    def match(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Range-join the vectors located in this cell against all vectors in the tile, then verify the candidates."""
        block_idx = tile["bucket"][0].as_py() % len(self.blocks)
        is_home_cell = tile["at_home"].to_numpy()
        unit_vectors = l2_normalise(to_matrix(tile["vector"], len(self.rotation)))
        projected = unit_vectors @ self.rotation[:, self.blocks[block_idx]]
        home_rows = np.flatnonzero(is_home_cell)
        left_factor, right_factor = _distance_factors(projected, projected)
        for start in range(0, len(home_rows), _ROWS_PER_PRODUCT):
            rows = home_rows[start : start + _ROWS_PER_PRODUCT]
            candidates = np.flatnonzero(
                left_factor[rows] @ right_factor <= self.budget(self.blocks[block_idx])
            )
            left = rows[candidates // len(projected)]
            right = candidates % len(projected)
            is_canonical = ((left < right) | ~is_home_cell[right]) & belongs_to_tile(
                tile, left, right
            )
            if is_canonical.any():
                yield self._verify(
                    unit_vectors,
                    left[is_canonical],
                    right[is_canonical],
                    self.blocks[:block_idx],
                )

    def _verify(
        self,
        unit_vectors: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        previous_blocks: list,
    ) -> tuple[np.ndarray, ...]:
        (rows, row_idx), (columns, col_idx) = np.unique(
            left, return_inverse=True
        ), np.unique(right, return_inverse=True)
        cosines = unit_vectors[rows] @ unit_vectors[columns].T
        match_matrix = cosines >= self.threshold
        for block in previous_blocks:
            axes = self.rotation[:, block]
            match_matrix &= np.matmul(
                *_distance_factors(
                    unit_vectors[rows] @ axes, unit_vectors[columns] @ axes
                )
            ) > self.budget(block)
        is_match = match_matrix[row_idx, col_idx]
        return (
            left[is_match],
            right[is_match],
            cosines[row_idx[is_match], col_idx[is_match]],
        )


def _distance_factors(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product is the pairwise squared distances between rows of ``left`` and ``right``."""
    return (
        np.column_stack([left, (left**2).sum(axis=1), np.ones(len(left))]),
        np.vstack([-2 * right.T, np.ones(len(right)), (right**2).sum(axis=1)]),
    )


def cosine_join(
    embeddings: DataFrame,
    threshold: float = 0.95,
    block_size: int = 8,
    cell_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    seed: int = 42,
) -> SimilarityJoin:
    """Match all vector pairs with double-precision cosine similarity of at least ``threshold``. No pair is missed.

    Grids are sized for about ``cell_rows`` vectors per cell, excluding replicas, and oversized cells are split into
    tiles. Vectors that are null, zero, or contain null or non-finite components never match; shorter vectors are
    zero-padded. Rows with a null id are ignored, and rows that share an id count once. Only the id and vector columns
    are read. Empty input gives empty results.
    """
    fingerprint = md5(col("vector").cast("string")).alias("fingerprint")
    valid_df = materialize(
        select_valid_vectors(embeddings, id_col, vector_col).select(
            "id", "vector", fingerprint
        )
    )
    # Give each id without a valid vector a unique fingerprint.
    ids_df = embeddings.select(quoted_col(id_col).cast("long").alias("id")).where(
        "id IS NOT NULL"
    )
    invalid_df = ids_df.join(
        valid_df.select("id").distinct(), "id", "left_anti"
    ).selectExpr("id", "concat('unusable ', id)")
    members_df = find_exact_duplicates(valid_df.drop("vector").union(invalid_df))
    distinct_df = materialize(select_representatives(valid_df, members_df))

    count, dimensions = distinct_df.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    sample = to_matrix(
        sample_by_hash(distinct_df, "id", _GRID_SAMPLE_SIZE, count).toArrow()["vector"],
        dimensions,
    )
    subspaces = Subspaces.fit(sample, block_size, count / cell_rows, threshold, seed)

    schema = f"{distinct_df.schema.toDDL()}, places array<struct<bucket long, at_home boolean>>"
    bucketed_df = materialize(map_batches(distinct_df, subspaces.place, schema)).select(
        *distinct_df.columns, inline("places")
    )
    rows_per_block = 4 * cell_rows
    oversized_df = (
        bucketed_df.groupBy("bucket")
        .agg(ceil(F.count("*") / rows_per_block).alias("blocks"))
        .where("blocks > 1")
    )
    tiles_df = replicate_to_tiles(
        join_lookups(bucketed_df, Lookup.compute(oversized_df, ["bucket"])),
        coalesce("blocks", lit(1)),
    )
    return SimilarityJoin(members_df, tiles_df, subspaces.match)
