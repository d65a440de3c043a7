"""Helpers for running Arrow functions on executors, over slices of text batches or groups of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellcast.filesystem import remove_at_exit, write_bytes
from cellcast.llm.arrays import release_memory
from cellcast.runtime import new_shared_path, once_per_context, get_shuffle_partitions

# Bytes of text that a task processes at a time. A longer text gets its own slice.
SLICE_BYTES = 2 * 2**20

# Spark allocates Arrow batches off-heap, and executors retain that memory. Default batches are far larger than a slice.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

Columns = Sequence[pa.Array | np.ndarray | list]


@once_per_context
def ship_library() -> None:
    """Distribute this library through the shared directory, so executors can import it without installing it."""
    spark = SparkSession.active()
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit has already shipped.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_shared_path(spark, 'code')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    remove_at_exit(spark, path)
    spark.sparkContext.addPyFile(path)


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def sanitised_text(name: str) -> Column:
    """Return a text column as all operators read it: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(quoted_col(name).cast("string"), lit("")))


def sample_by_hash(
    df: DataFrame, id_col: str, sample_size: int, row_count: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest id hashes.

    The ``row_count`` input rows are pre-filtered to a small multiple of the sample size before sorting.
    """
    uniform_hash = pmod(xxhash64(id_col, lit("sample")), lit(2**53)) / 2**53
    return (
        df.where(uniform_hash < (2 * sample_size + 100) / max(row_count, 1))
        .orderBy(uniform_hash)
        .limit(sample_size)
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, casting them to ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _byte_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_byte_lengths, values.flatten()))
    if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        return values.value_lengths().to_numpy() * values.type.value_type.byte_width
    return pc.binary_length(values).fill_null(0).to_numpy()


def slice_batch(
    batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into evenly sized slices of up to roughly ``max_bytes`` of text or token ids."""
    end_offsets = np.cumsum(_byte_lengths(batch[column]), dtype=np.int64)
    if len(end_offsets):
        split_offsets = np.linspace(
            0, end_offsets[-1], end_offsets[-1] // max_bytes + 2
        )[1:-1]
        boundaries = np.unique(
            [0, *np.searchsorted(end_offsets, split_offsets), len(end_offsets)]
        )
        for start, stop in zip(boundaries[:-1], boundaries[1:], strict=True):
            yield batch.slice(start, stop - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches up to ``max_bytes``. Larger batches pass through unchanged."""
    pending, pending_bytes = [], 0
    for batch in batches:
        if pending and pending_bytes + batch.nbytes > max_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
        if batch.nbytes >= max_bytes:
            yield batch
        else:
            pending.append(batch)
            pending_bytes += batch.nbytes
    if pending:
        yield pa.concat_batches(pending)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[Columns]],
    ddl: str,
    joined_bytes: int = 0,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df``, producing any number of batches with the schema ``ddl``.

    The session config determines the input batch size. Small batches are first coalesced, up to ``joined_bytes``.
    """
    ship_library()
    schema = ddl_to_arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, joined_bytes):
            yield from (to_record_batch(columns, schema) for columns in func(batch))

    return df.mapInArrow(process_partition, ddl)


def map_texts(
    df: DataFrame,
    text: Column,
    keep_cols: Sequence[str],
    func: Callable[[pa.Array], Columns],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the texts and return one row per input row: ``keep_cols``, then the result columns in ``ddl``.

    A result column replaces a passthrough column of the same name. No other columns of ``df`` are read. Also sets a
    small Arrow batch size limit on the session, unless one is already configured.
    """
    ship_library()
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    result_schema = StructType.fromDDL(ddl)
    passthrough_cols = [
        name for name in keep_cols if name.lower() not in result_schema.names
    ]
    input_df = df.select(
        text.alias("text"),
        *(quoted_col(name).alias(f"_{i}") for i, name in enumerate(passthrough_cols)),
    )
    output_schema = StructType([*input_df.schema.fields[1:], *result_schema.fields])
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(batch, "text", slice_bytes):
                result = to_record_batch(func(batch_slice["text"]), arrow_schema)
                yield pa.RecordBatch.from_arrays(
                    [*batch_slice.columns[1:], *result.columns], output_schema.names
                )
                release_memory()

    return input_df.mapInArrow(process_partition, output_schema).toDF(
        *passthrough_cols, *result_schema.names
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each group. Each group is loaded into memory, so the caller must bound its size."""
    ship_library()
    schema = ddl_to_arrow_schema(ddl)
    return _repartition_and_group(df, keys).applyInArrow(
        lambda group: pa.table(to_record_batch(func(group), schema)), ddl
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    ddl: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two cogrouped DataFrames. Keys present on only one side produce no rows."""
    ship_library()
    schema = ddl_to_arrow_schema(ddl)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if left_group.num_rows == 0 or right_group.num_rows == 0:
            return schema.empty_table()
        return pa.table(to_record_batch(func(left_group, right_group), schema))

    # Re-alias the right side's columns to avoid ambiguous references when both sides derive from the same DataFrame.
    return (
        _repartition_and_group(left, keys)
        .cogroup(_repartition_and_group(right.toDF(*right.columns), keys))
        .applyInArrow(process_cogroup, ddl)
    )


def _repartition_and_group(df: DataFrame, keys: Sequence[str]):
    # These groups cost far more to process than their size suggests, so AQE must not coalesce their partitions.
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)
