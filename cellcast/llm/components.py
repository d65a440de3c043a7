"""Connected components of an edge list, for graphs of any size and degree skew."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from cellcast.llm.execution import map_groups
from cellcast.operators.lookups import Lookup, join_lookups
from cellcast.runtime import materialize, get_max_task_rows

# An edge is only two integers, so the per-task row limit is multiplied by this factor.
_EDGES_PER_ROW = 10
_LOOKUP_ROW_BYTES = 32


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node below ``num_nodes`` to the smallest node in its component, given edges ``(left, right)``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _to_star_edges(links: pa.Table) -> list[np.ndarray]:
    nodes, endpoints = np.unique(
        [links["id"].to_numpy(), links["root"].to_numpy()], return_inverse=True
    )
    roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
    return [nodes[nodes != roots], roots[nodes != roots]]


def connected_components(materialized_edges: DataFrame) -> Lookup:
    """Map each ``id`` to the smallest id in its component, as ``root``. Input edges must satisfy ``root <= id``.

    Component roots have no row of their own. Each iteration hash-partitions the edges by their larger endpoint, which
    spreads a high-degree node over all tasks, and replaces each task's edges with star graphs. Pointer jumping then
    redirects each edge to its root's root, halving path lengths. Iteration stops when every component is a star.
    """
    edges = materialized_edges.select("id", "root").where("id != root")
    edges_per_task = _EDGES_PER_ROW * get_max_task_rows(edges.sparkSession)
    while True:
        num_groups = max(1, math.ceil(edges.count() / edges_per_task))
        grouped_edges = edges.withColumn("group", pmod(xxhash64("id"), lit(num_groups)))
        star_edges = materialize(
            map_groups(grouped_edges, ["group"], _to_star_edges, "id long, root long")
        )
        if num_groups == 1:
            return Lookup(star_edges, ["id"], _LOOKUP_ROW_BYTES * edges_per_task)
        parent_lookup = Lookup.store(
            star_edges.groupBy(col("id").alias("root")).agg(
                F.min("root").alias("above")
            ),
            ["root"],
        )
        shortcut_edges = join_lookups(star_edges, parent_lookup).selectExpr(
            "id", "coalesce(above, root) AS root", "above IS NOT NULL AS moved"
        )
        edges = materialize(
            shortcut_edges.groupBy("id", "root").agg(F.max("moved").alias("moved"))
        )
        if (
            edges.groupBy("id")
            .agg(expr("count(*) > 1 OR max(moved) AS open"))
            .where("open")
            .isEmpty()
        ):
            return Lookup(
                edges.drop("moved"), ["id"], _LOOKUP_ROW_BYTES * edges.count()
            )
