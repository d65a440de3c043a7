"""Shared helpers for similarity joins: exact deduplication, tiled comparison within buckets, and clustering."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from cellcast.llm.components import connected_components, find_component_roots
from cellcast.llm.execution import map_groups, quoted_col
from cellcast.operators.lookups import Lookup, join_lookups
from cellcast.runtime import run_concurrently, materialize

TILE_KEYS = ("bucket", "low", "high")

# Yields (left row indices, right row indices, similarities) for a tile. Each matching pair must be emitted exactly
# once across all tiles.
Matcher = Callable[[pa.Table], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def find_exact_duplicates(materialized_df: DataFrame) -> DataFrame:
    """Group ids by ``fingerprint`` and return each ``id`` with its group's ``representative`` and size (``copies``).

    Rows that share an id count once, using their minimum fingerprint. ``repeats`` is the row count for that id.
    """
    by_id_df = materialized_df.groupBy("id").agg(
        F.min("fingerprint").alias("fingerprint"), count("*").alias("repeats")
    )
    fingerprints_df = materialize(by_id_df)
    groups_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("id").alias("first"), count("*").alias("copies")
    )
    return join_lookups(
        fingerprints_df, Lookup.store(groups_df.where("copies > 1"), ["fingerprint"])
    ).selectExpr(
        "id",
        "fingerprint",
        "repeats",
        "coalesce(first, id) AS representative",
        "coalesce(copies, 1) AS copies",
    )


def select_representatives(
    materialized_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Return one row per fingerprint from the input to :func:`find_exact_duplicates`, with its ``copies`` count."""
    representatives_df = members_df.where("id = representative").select(
        "id", "fingerprint", "copies"
    )
    return (
        materialized_df.dropDuplicates(["id", "fingerprint"])
        .join(representatives_df, ["id", "fingerprint"])
        .drop("fingerprint")
    )


def replicate_to_tiles(df: DataFrame, num_blocks: Column) -> DataFrame:
    """Hash-partition each ``bucket`` into blocks by ``id`` and replicate each row to every tile containing its block.

    A tile is a pair of blocks. Any two rows in a bucket share a tile, and no tile holds more than two blocks
    regardless of bucket size.
    """
    return (
        df.withColumn("block", pmod(xxhash64("id"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other")
    )


def belongs_to_tile(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the row pairs assigned to this tile: cross-block pairs, or all pairs in a single-block tile."""
    block = tile["block"].to_numpy()
    return (block[left] != block[right]) | (
        tile["low"][0].as_py() == tile["high"][0].as_py()
    )


def _collect_pairs(match: Matcher, tile: pa.Table) -> list[np.ndarray]:
    ids = tile["id"].to_numpy()
    pairs = [
        (np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b]), similarity)
        for a, b, similarity in match(tile)
    ]
    return [np.concatenate(column) for column in zip(*pairs, strict=True)] or [
        [],
        [],
        [],
    ]


def _summarise_links(match: Matcher, tile: pa.Table) -> list[np.ndarray]:
    """Aggregate a tile's pairs to one row per matched id, with its local component root (minimum id) and link count."""
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    num_rows = tile.num_rows
    link_counts = np.zeros(num_rows)
    roots = np.arange(num_rows)
    for left, right, _ in match(tile):
        link_counts += np.bincount(left, copies[right], num_rows) + np.bincount(
            right, copies[left], num_rows
        )
        roots = find_component_roots(num_rows, roots[left], roots[right])[roots]
    return [
        ids[link_counts > 0],
        ids[roots[link_counts > 0]],
        link_counts[link_counts > 0].astype(np.int64),
    ]


@dataclass(frozen=True)
class SimilarityJoin:
    """A prepared similarity join: all ``members`` with their duplicate counts, and candidate ``tiles`` to ``match``."""

    members: DataFrame
    tiles: DataFrame
    match: Matcher

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives, smaller id first.

        A large cluster of near-duplicates can produce a very large number of pairs.
        """
        schema = "left_id long, right_id long, similarity double"
        return map_groups(
            self.tiles, TILE_KEYS, partial(_collect_pairs, self.match), schema
        )

    def classes(self) -> DataFrame:
        """Return one row per ``id`` with its cluster (``class_id``) and match count (``n_links``).

        ``class_id`` is the minimum id in the connected component, and that id is flagged as ``kept``. ``n_links``
        includes exact duplicates. Pairs are never materialized, so shuffle size does not grow with the pair count.
        """
        schema = "id long, root long, links long"
        links_df = materialize(
            map_groups(
                self.tiles, TILE_KEYS, partial(_summarise_links, self.match), schema
            )
        )
        lookups = run_concurrently(
            links_df.sparkSession,
            lambda: connected_components(links_df),
            lambda: Lookup.store(
                links_df.groupBy("id").agg(F.sum("links").alias("links")), ["id"]
            ),
        )
        members_df = self.members.selectExpr(
            "id AS member", "representative AS id", "copies", "repeats"
        )
        return join_lookups(members_df, *lookups).selectExpr(
            "member AS id",
            "coalesce(root, id) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "member = coalesce(root, id) AS kept",
            "repeats",
        )

    def deduplicate(self, df: DataFrame, id_col: str) -> DataFrame:
        """Keep one row of the join's input per cluster, with all its columns. Rows with a null id are always kept."""
        duplicates_lookup = Lookup.store(
            self.classes().where("NOT kept OR repeats > 1").select("id", "kept"), ["id"]
        )
        flagged_df = join_lookups(
            df.select(
                quoted_col(id_col).cast("long").alias("id"), struct("*").alias("row")
            ),
            duplicates_lookup,
        )
        deduplicated_df = (
            flagged_df.where("kept")
            .groupBy("id")
            .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
        )
        return (
            flagged_df.where("kept IS NULL")
            .select("row.*")
            .union(deduplicated_df.select("row.*"))
        )
