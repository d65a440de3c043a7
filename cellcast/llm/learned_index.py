"""Approximate maximum inner product search using learned partitions (Dong et al., 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small neural network is trained
to predict which partitions contain a vector's neighbours. Each row is assigned to its most probable partition, and
each query is scored exactly against the rows in its top few. The probe count is calibrated against brute-force search.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from cellcast.llm.arrays import to_int_list_array, segment_positions
from cellcast.llm.execution import sample_by_hash, map_batches, map_cogroups
from cellcast.llm.learning import (
    Weights,
    optimise_adam,
    minibatches,
    init_layer_weights,
)
from cellcast.llm.vectors import l2_normalise, to_matrix, select_valid_vectors
from cellcast.runtime import materialize

logger = logging.getLogger(__name__)

_GRAPH_NEIGHBOURS = 15
_SAMPLE_ROWS_PER_PART = 256
_MAX_IMBALANCE = 1.05
_POWER_ITERATIONS = 40
_REFINEMENTS = 20
_HIDDEN_UNITS = 256
_TRAINING_STEPS = 500
_ROWS_PER_PRODUCT = 256

# Approximate limit on both the number of queries and the number of rows that one task scores.
_TILE_ROWS = 16_384


def build_knn_graph(unit_vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of the ``degree`` nearest neighbours of each unit vector, including itself."""
    chunks = np.split(
        unit_vectors.astype(np.float32),
        range(_ROWS_PER_PRODUCT, len(unit_vectors), _ROWS_PER_PRODUCT),
    )
    transposed = np.vstack(chunks).T
    return np.vstack(
        [
            np.argpartition(chunk @ transposed, -degree, axis=1)[:, -degree:].copy()
            for chunk in chunks
        ]
    )


def partition_graph(
    neighbours: np.ndarray, depth: int, rng: np.random.Generator
) -> np.ndarray:
    """Split a graph into ``2**depth`` balanced partitions by spectral bisection, then greedily reduce the edge cut."""
    num_nodes, degree = neighbours.shape
    nodes = np.repeat(np.arange(num_nodes), degree)
    sources = np.append(nodes, neighbours)
    targets = np.append(neighbours, nodes)
    labels = np.zeros(num_nodes, np.int64)
    for _ in range(depth):
        is_internal = labels[sources] == labels[targets]
        labels = _bisect(labels, sources[is_internal], targets[is_internal], rng)
    num_parts = 2**depth
    max_size = math.ceil(_MAX_IMBALANCE * num_nodes / 2**depth)
    for _ in range(_REFINEMENTS):
        edge_counts = np.bincount(
            sources * num_parts + labels[targets], minlength=num_nodes * num_parts
        ).reshape(num_nodes, num_parts)
        best_labels = edge_counts.argmax(axis=1)
        gain = edge_counts.max(axis=1) - edge_counts[np.arange(num_nodes), labels]
        sizes = np.bincount(labels, minlength=num_parts)
        for node in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain)]:
            if (
                sizes[best_labels[node]] < max_size
                and sizes[labels[node]] > num_nodes / num_parts / _MAX_IMBALANCE
            ):
                sizes[labels[node]] -= 1
                sizes[best_labels[node]] += 1
                labels[node] = best_labels[node]
    return labels


def _bisect(
    labels: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Bisect each partition at the median of the slowest-mixing eigenvector of a random walk within it."""
    sizes = np.bincount(labels)
    degrees = np.maximum(np.bincount(sources, minlength=len(labels)), 1)
    values = rng.normal(size=len(labels))
    for _ in range(_POWER_ITERATIONS):
        values = np.bincount(sources, values[targets], len(labels)) / degrees
        values -= (np.bincount(labels, values) / sizes)[labels]
        values /= np.sqrt(np.bincount(labels, values**2) + 1e-300)[labels]
    ranks = np.empty_like(labels)
    ranks[np.lexsort((values, labels))] = segment_positions(sizes)
    return 2 * labels + (2 * ranks >= sizes[labels])


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that predicts how likely each partition is to contain a vector's neighbours."""

    centre: np.ndarray
    scale: float
    weights: Weights

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> "Router":
        """Partition the sample's k-NN graph and learn the distribution of each vector's neighbours over partitions."""
        rng = np.random.default_rng(seed)
        unit_vectors = l2_normalise(sample)
        depth = int(math.log2(max(1, len(unit_vectors) / _SAMPLE_ROWS_PER_PART)) + 0.5)
        neighbours = build_knn_graph(
            unit_vectors, min(len(unit_vectors), _GRAPH_NEIGHBOURS + 1)
        )
        labels = partition_graph(neighbours, depth, rng)
        targets = np.zeros((len(unit_vectors), 2**depth), np.float32)
        np.add.at(
            targets,
            (np.arange(len(unit_vectors))[:, None], labels[neighbours]),
            1 / neighbours.shape[1],
        )

        weights = {
            "hidden": init_layer_weights(unit_vectors.shape[1] + 1, _HIDDEN_UNITS, rng),
            "output": np.zeros((_HIDDEN_UNITS, 2**depth), np.float32),
        }
        router = cls(
            unit_vectors.mean(axis=0),
            math.sqrt(unit_vectors.var(axis=0).mean()) + 1e-6,
            weights,
        )
        inputs = router._inputs(sample)
        batches = minibatches(len(unit_vectors), 256, _TRAINING_STEPS, rng)
        optimise_adam(
            weights,
            lambda batch: router._gradient(inputs[batch], targets[batch]),
            batches,
            rate=0.003,
            decay=0.1,
        )
        return router

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return self.weights["output"].shape[1]

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        standardised = (
            l2_normalise(vectors)[:, : len(self.centre)] - self.centre
        ) / self.scale
        return np.column_stack([standardised, np.ones(len(vectors))]).astype(np.float32)

    def _gradient(self, inputs: np.ndarray, targets: np.ndarray) -> Weights:
        hidden = np.maximum(inputs @ self.weights["hidden"], 0)
        logits = hidden @ self.weights["output"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets) / len(
            inputs
        )
        return {
            "output": hidden.T @ error,
            "hidden": inputs.T @ (error @ self.weights["output"].T * (hidden > 0)),
        }

    def route(self, vectors: DataFrame, probes: int) -> DataFrame:
        """Emit each ``id`` and ``vector`` once per top-ranked partition ``part``, with its 0-based rank as ``probe``."""

        def rank_partitions(batch: pa.RecordBatch) -> Iterator[list]:
            matrix = to_matrix(
                batch["vector"], max(len(self.centre), _max_dimensions(batch["vector"]))
            )
            logits = (
                np.maximum(
                    self._inputs(matrix).astype(float) @ self.weights["hidden"], 0
                )
                @ self.weights["output"]
            )
            top_parts = np.argsort(-logits, axis=1, kind="stable")[:, :probes]
            yield [
                *batch.columns,
                to_int_list_array(
                    top_parts.ravel(),
                    np.arange(len(top_parts) + 1) * top_parts.shape[1],
                ),
            ]

        ranked = map_batches(
            vectors, rank_partitions, f"{vectors.schema.toDDL()}, parts array<int>"
        )
        return ranked.select("id", "vector", posexplode("parts").alias("probe", "part"))


def _max_dimensions(vectors: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _top_k_in_tile(queries: pa.Table, rows: pa.Table, k: int) -> list[np.ndarray]:
    dimensions = max(
        _max_dimensions(queries["vector"]), _max_dimensions(rows["vector"])
    )
    query_matrix = to_matrix(queries["vector"], dimensions)
    row_matrix = to_matrix(rows["vector"], dimensions)
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    results = []
    # Matmul rounding depends on shape, so only shortlist with it. Rescoring by plain sum gives equal vectors equal scores.
    tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(row_matrix).max()
    for start in range(0, len(query_matrix), _ROWS_PER_PRODUCT):
        for query_idx, approx_scores in enumerate(
            query_matrix[start : start + _ROWS_PER_PRODUCT] @ row_matrix.T, start
        ):
            kth = max(0, len(row_ids) - k - 1)
            candidates = np.flatnonzero(
                approx_scores
                >= np.partition(approx_scores, kth)[kth] - tolerance[query_idx]
            )
            candidates = candidates[row_ids[candidates] != query_ids[query_idx]]
            scores = (row_matrix[candidates] * query_matrix[query_idx]).sum(axis=1)
            top_k = np.lexsort((row_ids[candidates], -scores))[:k]
            results.append(
                (
                    np.full(len(top_k), query_idx),
                    row_ids[candidates[top_k]],
                    scores[top_k],
                )
            )
    query_indices, neighbours, scores = map(np.concatenate, zip(*results, strict=True))
    return [
        query_ids[query_indices],
        neighbours,
        scores,
        queries["probe"].to_numpy()[query_indices],
    ]


@dataclass(frozen=True)
class LearnedIndex:
    """A vector index made up of a ``router``, the ``rows`` with their assigned partition, and the partition ``sizes``.

    Rows and queries are dropped if their id is null, or their vector is null, zero, or has a null or non-finite
    component. Rows are deduplicated by id, and shorter vectors are zero-padded. Other columns are not read.
    """

    router: Router
    rows: DataFrame
    sizes: list[int]

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_rows: int = 16_384,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        seed: int = 42,
    ) -> "LearnedIndex":
        """Fit the router on at most ``sample_rows`` rows, about 256 per partition, and assign every row a partition."""
        vectors = materialize(
            _deduplicate_by_id(select_valid_vectors(embeddings, id_col, vector_col))
        )
        count, dimensions = vectors.selectExpr("count(*)", "max(size(vector))").first()
        sample = sample_by_hash(vectors, "id", sample_rows, count).toArrow()["vector"]
        router = Router.fit(
            to_matrix(sample, dimensions) if count else np.ones((1, 1)), seed
        )
        rows = materialize(router.route(vectors, probes=1).drop("probe"))
        sizes = dict(rows.groupBy("part").count().collect())
        return cls(
            router,
            rows,
            [sizes.get(partition, 0) for partition in range(router.partitions)],
        )

    def recall_by_probes(self, k: int, queries: int = 256) -> np.ndarray:
        """Return recall@k for 1, 2, 3... probes, measured by brute-force search with sampled rows as queries."""
        query_vectors = (
            self.rows.select("id", "vector")
            .orderBy(xxhash64("id", lit("recall")))
            .limit(queries)
        )
        ground_truth = self._search(query_vectors, queries, k, self.router.partitions)
        hits = np.bincount(
            ground_truth.select("probe").toArrow()["probe"].to_numpy(),
            minlength=self.router.partitions,
        )
        return np.cumsum(hits) / hits.sum() if hits.any() else np.ones(len(hits))

    def probes_for(self, target_recall: float, k: int) -> int:
        """Return the smallest probe count whose measured recall@k is at least ``target_recall``."""
        curve = self.recall_by_probes(k)
        probes = int(np.searchsorted(curve, target_recall)) + 1
        logger.info(
            "Probing %d of %d partitions has a recall of %.3f",
            probes,
            len(curve),
            curve[probes - 1],
        )
        return probes

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return the ``rank``, ``id`` and ``score`` of the top ``k`` rows per ``query_id``. Ties go to the smaller id.

        The score is the double-precision inner product. A row with the query's own id is excluded. More partitions are
        probed if ``probes`` of them might hold fewer than ``k`` candidates. No queries or an empty index yield no rows.
        """
        query_vectors = materialize(
            _deduplicate_by_id(select_valid_vectors(queries, id_col, vector_col))
        )
        min_probes = int(np.searchsorted(np.cumsum(sorted(self.sizes)), k + 1)) + 1
        return self._search(
            query_vectors, query_vectors.count(), k, max(probes, min_probes)
        ).drop("probe")

    def _search(
        self, query_vectors: DataFrame, query_count: int, k: int, probes: int
    ) -> DataFrame:
        """Search in tiles: split large partitions into slices and queries into chunks, then score every pair."""
        num_chunks = max(1, math.ceil(query_count / _TILE_ROWS))
        num_slices = lit([max(1, math.ceil(size / _TILE_ROWS)) for size in self.sizes])[
            col("part")
        ]
        slice_id, chunk_id = (
            pmod(xxhash64("id"), n).cast("int") for n in (num_slices, lit(num_chunks))
        )
        all_slices, all_chunks = (
            explode(sequence(lit(0), n - 1)) for n in (num_slices, lit(num_chunks))
        )
        candidates = map_cogroups(
            self.router.route(query_vectors, probes)
            .withColumn("slice", all_slices)
            .withColumn("chunk", chunk_id),
            self.rows.withColumn("slice", slice_id).withColumn("chunk", all_chunks),
            ["part", "slice", "chunk"],
            partial(_top_k_in_tile, k=k),
            "query_id long, id long, score double, probe int",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "id", "score", "probe"
        ).where(f"rank <= {k}")
