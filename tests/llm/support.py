"""Shared test helpers: small corpus DataFrames and brute-force reference implementations."""

from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cellcast.runtime import create_local_df

# Synthetic texts that tokenizers and splitters often mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's we're they'LL 'r 'v''s !'s 1's o'clock 'l",
    "two  spaces   three\n\nlines \n mixed\ttab end  ",
    "\N{NO-BREAK SPACE} x\N{EM SPACE} y \N{IDEOGRAPHIC SPACE}\x85z \x1c\x1f \x00nul\x7f",
    "İSTANBUL ΟΔΟΣ Straße ǅ 12345 ½ ٣",
    "e\N{COMBINING ACUTE ACCENT}te\N{COMBINING ACUTE ACCENT}\N{COMBINING DOT BELOW} \N{ANGSTROM SIGN}",
    "\N{HANGUL CHOSEONG HIEUH}\N{HANGUL JUNGSEONG A}\N{HANGUL JONGSEONG NIEUN}글 日本語のテキスト 👩‍👩‍👧🙂",
    "a<|endoftext|>b !<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof </w>",
    "z" * 700 + " " + "=" * 300 + "-_" * 200,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "id row score ids spans bucket block shard count kept host wrapper vector part version _0 a.b".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' intermediate and output columns."""
    return df.select("*", *(lit("clash").alias(name) for name in _CONFLICTING_COLUMNS))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with conflicting columns added."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def create_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (vec_id, embedding) rows, with conflicting columns added."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def make_edge_case_rows(long_text: str) -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row and a null ID."""
    return [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (900, "said twice"),
        (900, "said twice"),
        (None, "no id"),
    ]


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    values = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return list(zip(*map(values.get, columns), strict=True))


def normalize_row_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples for null-safe, order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def compute_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to (minimum ID in its connected component, node degree)."""
    neighbours = {node: set() for node in node_ids}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return {node: (roots[node], len(neighbours[node])) for node in neighbours}
