"""Jaccard similarity self-join on word shingles, using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Shingle sets are recursively partitioned into a tree of buckets. At each node, a set is assigned to one child per
sampled token. Tokens are sampled by MinHash, so two sets land in the same child with a probability equal to their
similarity. A bucket is split until it is small, or until its sets are so similar that splitting no longer shrinks it,
and its MinHash signatures are then compared by brute force. The number of trees is chosen to reach the target recall.
Candidates are verified with the exact Jaccard similarity, so there are no false positives.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_hexdigest

from cellcast.llm.arrays import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    raw_bytes,
    splitmix64,
)
from cellcast.llm.components import connected_components
from cellcast.llm.execution import map_groups, map_texts, quoted_col, sanitised_text
from cellcast.llm.similarity import (
    TILE_KEYS,
    SimilarityJoin,
    belongs_to_tile,
    replicate_to_tiles,
    find_exact_duplicates,
    select_representatives,
)
from cellcast.operators.lookups import Lookup, join_lookups
from cellcast.runtime import materialize

SIGNATURE_SIZE = 128
_HASH_BYTES = 4

# Expected number of child buckets shared by a pair at the threshold. Above 1, the pair's collision probability does
# not decay to zero with depth, so recall holds however many times a large input has to be split.
_EXPECTED_SHARED_CHILDREN = 1.2

# Stop splitting a bucket that retains this fraction of its parent's sets: further splits would not separate them.
_STALLED_FRACTION = 2 / 3

# A pair remains a candidate if its estimated similarity is at most this many standard errors below the threshold.
_ESTIMATE_MARGIN = 4

# Limits per tile block: signatures for the brute-force stage, texts and shingles for exact verification.
_BLOCK_SIGNATURES = 2048
_BLOCK_TEXTS = 512
_BLOCK_SHINGLES = 2**18
_SHINGLES_PER_PRODUCT = 4096


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the count per text. Shorter texts yield one shingle."""
    words = Words.split(pc.ascii_lower(texts))
    padded = np.insert(
        words.hashes()[words.codes], np.repeat(np.cumsum(words.lengths), width), 0
    )
    hashes = padded[: len(padded) - width + 1]
    for shift in range(1, width):
        hashes = splitmix64(hashes) + padded[shift : shift + len(hashes)]
    counts = np.maximum(words.lengths - width + 1, 1)
    starts = lengths_to_offsets(words.lengths + width)[:-1]
    return hashes[np.repeat(starts, counts) + segment_positions(counts)], counts


def _compute_signatures(texts: pa.Array, width: int) -> list:
    """Compute the fingerprint, shingle count and one-permutation MinHash signature of each text.

    Signatures are densified: each empty bin copies the first non-empty bin in its own probe sequence.
    """
    hashes, counts = hash_shingles(texts, width)
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full((len(counts), SIGNATURE_SIZE), sentinel)
    bins = (hashes % np.uint64(SIGNATURE_SIZE)).view(np.int64)
    np.minimum.at(
        min_hashes.ravel(), segment_ids(counts) * SIGNATURE_SIZE + bins, hashes
    )

    probe_order = (
        splitmix64(np.arange(SIGNATURE_SIZE**2, dtype=np.uint64))
        .reshape(SIGNATURE_SIZE, -1)
        .argsort(axis=0)
    )
    densified, (rows, empty_bins) = min_hashes.copy(), np.nonzero(
        min_hashes == sentinel
    )
    for source_bins in probe_order:
        densified[rows, empty_bins] = probed = min_hashes[rows, source_bins[empty_bins]]
        rows = rows[probed == sentinel]
        empty_bins = empty_bins[probed == sentinel]

    signatures = to_binary_array(
        splitmix64(densified.ravel()).astype(np.uint32),
        np.arange(len(counts) + 1) * SIGNATURE_SIZE,
    )
    return [
        [
            xxh3_128_hexdigest(text_hashes)
            for text_hashes in np.split(hashes, np.cumsum(counts)[:-1])
        ],
        counts,
        signatures,
    ]


def runs_for_recall(threshold: float, recall: float) -> int:
    """Return the number of trees needed for a pair at the threshold to share a leaf with probability ``recall``."""
    min_samples, extra_sample_prob = divmod(_EXPECTED_SHARED_CHILDREN / threshold, 1)
    miss_prob = 0.0
    for _ in range(
        1000
    ):  # Converges from below to the probability that the pair is separated at some depth.
        child_miss_prob = 1 - threshold + threshold * miss_prob
        miss_prob = child_miss_prob**min_samples * (
            1 - extra_sample_prob + extra_sample_prob * child_miss_prob
        )
    return math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1


def _split(nodes: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to child buckets, keyed by its signature values at the positions sampled for its ``bucket``."""
    uniform_hash = pmod(xxhash64("bucket"), lit(2**20)) / 2**20
    samples = sequence(
        lit(1), floor(_EXPECTED_SHARED_CHILDREN / threshold + uniform_hash)
    )
    position = pmod(xxhash64("bucket", "sample"), lit(SIGNATURE_SIZE)).cast("int")
    token = substring("signature", position * _HASH_BYTES + 1, _HASH_BYTES)
    return nodes.withColumn("sample", explode(samples)).withColumn(
        "bucket", xxhash64("bucket", "sample", token)
    )


def _assign_leaf_buckets(
    materialized_sets: DataFrame, threshold: float, num_trees: int, small_bucket: int
) -> DataFrame:
    """Return the ``id`` and ``signature`` of the sets in each non-singleton leaf ``bucket``, building all trees at once."""
    roots = explode(sequence(lit(1), lit(num_trees))).alias("bucket")
    nodes = materialized_sets.select(
        "id", "signature", roots, lit(None).cast("long").alias("members")
    )
    leaves = []
    while True:
        children = _split(nodes, threshold).selectExpr(
            "id", "signature", "bucket", "members AS parent_members"
        )
        bucket_sizes = (
            children.groupBy("bucket")
            .agg(count("*").alias("members"))
            .where("members > 1")
        )
        is_leaf = f"members <= {small_bucket} OR coalesce(members >= {_STALLED_FRACTION}D * parent_members, false)"
        non_singletons = join_lookups(
            children, Lookup.store(bucket_sizes, ["bucket"])
        ).where("members > 1")
        level = materialize(
            non_singletons.selectExpr(
                "id", "signature", "bucket", "members", f"{is_leaf} AS is_leaf"
            )
        )
        leaves.append(level.where("is_leaf"))
        nodes = level.where("NOT is_leaf")
        if nodes.isEmpty():
            return reduce(DataFrame.union, leaves).drop("is_leaf")


def _cluster_signatures(signatures: np.ndarray, least_equal: int) -> np.ndarray:
    """Return the lowest index in each signature's cluster. A group of near-duplicates takes one vectorised comparison."""
    roots = np.arange(len(signatures))
    unvisited = np.arange(len(signatures))
    while len(unvisited) > 1:
        stack, unvisited = [unvisited[0]], unvisited[1:]
        while stack and len(unvisited):
            current = stack.pop()
            is_similar = (signatures[unvisited] == signatures[current]).sum(
                axis=1
            ) >= least_equal
            roots[unvisited[is_similar]] = roots[current]
            stack = [*stack, *unvisited[is_similar]]
            unvisited = unvisited[~is_similar]
    return roots


def _brute_force_edges(tiles: pa.Table, least_equal: int) -> list[np.ndarray]:
    tiles = tiles.sort_by([("tile", "ascending"), ("id", "ascending")])
    signatures = (
        raw_bytes(tiles["signature"].combine_chunks())[0]
        .view(np.uint32)
        .reshape(-1, SIGNATURE_SIZE)
    )
    _, starts, sizes = np.unique(
        tiles["tile"].to_numpy(), return_index=True, return_counts=True
    )
    roots = [
        start + _cluster_signatures(signatures[start : start + size], least_equal)
        for start, size in zip(starts, sizes, strict=True)
    ]
    ids = tiles["id"].to_numpy()
    return list(np.unique([ids, ids[np.concatenate(roots)]], axis=1))


def _find_candidate_groups(leaves: DataFrame, threshold: float) -> DataFrame:
    """Return each ``id`` with a signature match, and the smallest id in its connected component as ``bucket``."""
    std_error = math.sqrt(threshold * (1 - threshold) / SIGNATURE_SIZE)
    least_equal = math.floor(
        (threshold - _ESTIMATE_MARGIN * std_error) * SIGNATURE_SIZE
    )
    # Most leaves hold only two or three sets, so batch multiple tiles into each UDF call.
    num_tile_rows = (
        leaves.selectExpr(f"sum(ceil(members / {_BLOCK_SIGNATURES}))").first()[0] or 1
    )
    tiles = (
        replicate_to_tiles(leaves, ceil(col("members") / _BLOCK_SIGNATURES))
        .select("id", "signature", xxhash64(*TILE_KEYS).alias("tile"))
        .withColumn(
            "batch", pmod("tile", lit(math.ceil(num_tile_rows / _BLOCK_SIGNATURES)))
        )
    )
    edges = map_groups(
        tiles,
        ["batch"],
        partial(_brute_force_edges, least_equal=least_equal),
        "id long, root long",
    )
    components = connected_components(
        materialize(edges.where("id != root").distinct())
    ).table
    return components.selectExpr(
        "explode(array(id, root)) AS id", "root AS bucket"
    ).distinct()


def _find_jaccard_matches(
    tile: pa.Table, width: int, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a tile's matching pairs and their exact similarity, counting shared shingles by incidence matrix products."""
    hashes, counts = hash_shingles(tile["text"].combine_chunks(), width)
    _, tokens = np.unique(hashes, return_inverse=True)
    entries = np.sort(tokens * len(counts) + segment_ids(counts))
    tokens, text_indices = np.divmod(
        entries[np.diff(entries, prepend=-1) > 0], len(counts)
    )
    set_sizes = np.bincount(text_indices)
    is_shared = np.bincount(tokens) > 1
    columns = (np.cumsum(is_shared) - 1)[tokens[is_shared[tokens]]]
    text_indices = text_indices[is_shared[tokens]]

    intersection_sizes = np.zeros((len(counts), len(counts)))
    for start in range(0, is_shared.sum(), _SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT]))
        incidence = np.zeros((len(counts), columns[chunk][-1] - start + 1), np.float32)
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        intersection_sizes += incidence @ incidence.T
    similarity = intersection_sizes / (
        set_sizes[:, None] + set_sizes - intersection_sizes
    )
    left, right = np.nonzero(np.triu(similarity >= threshold, 1))
    in_tile = belongs_to_tile(tile, left, right)
    yield left[in_tile], right[in_tile], similarity[left[in_tile], right[in_tile]]


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.9999,
    small_bucket: int = 250,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarityJoin:
    """Match documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``recall`` is the target recall for pairs exactly at the threshold; more similar pairs are missed far less often.
    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``width`` words is one
    shingle, so null, empty and blank texts are duplicates of each other. Rows with a null id are ignored, and rows are
    deduplicated by id. Other columns are not read, and empty input gives empty results. Texts are never truncated.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1], and the recall in (0, 1).")
    texts = (
        docs.select(
            quoted_col(id_col).cast("long").alias("id"),
            sanitised_text(text_col).alias("text"),
        )
        .where("id IS NOT NULL")
        .withColumn("version", xxhash64("text"))
    )
    schema = "fingerprint string, shingles long, signature binary"
    signatures = materialize(
        map_texts(
            texts,
            col("text"),
            ["id", "version"],
            partial(_compute_signatures, width=width),
            schema,
        )
    )
    members = find_exact_duplicates(signatures)
    representatives = materialize(select_representatives(signatures, members))

    groups = _find_candidate_groups(
        _assign_leaf_buckets(
            representatives, threshold, runs_for_recall(threshold, recall), small_bucket
        ),
        threshold,
    )
    candidates = materialize(
        groups.join(representatives.select("id", "version", "copies", "shingles"), "id")
    )
    block_fraction = (
        f"least(1, greatest(shingles / {_BLOCK_SHINGLES}, 1 / {_BLOCK_TEXTS}))"
    )
    large_buckets = (
        candidates.groupBy("bucket")
        .agg(expr(f"ceil(sum({block_fraction})) AS blocks"))
        .where("blocks > 1")
    )
    candidate_lookup = Lookup.store(
        join_lookups(candidates, Lookup.compute(large_buckets, ["bucket"])),
        ["id", "version"],
    )
    candidate_texts = (
        join_lookups(texts, candidate_lookup)
        .where("bucket IS NOT NULL")
        .drop("version", "shingles")
        .distinct()
    )
    tiles = replicate_to_tiles(candidate_texts, coalesce("blocks", lit(1)))
    return SimilarityJoin(
        members, tiles, partial(_find_jaccard_matches, width=width, threshold=threshold)
    )
