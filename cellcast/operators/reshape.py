"""Reshaping operators: train/test union and split, unpivoting and string column packing."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cellcast.functions.numbers import double, nan_to_null

# Control characters used as the field delimiter and null sentinel in packed strings.
_SEPARATOR, _NO_TEXT = "chr(31)", "chr(30)"


class TrainTestSplit(NamedTuple):
    """Separate train and test DataFrames. ``test`` has no demand column."""

    train: DataFrame
    test: DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_table_name(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union DataFrames with the same columns, adding the source table name as the first column."""
    return union_all(
        df.select(lit(name).alias(name_col), "*") for name, df in tables.items()
    )


def union_tagged(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union train (``is_train`` = 1) and test (``is_train`` = 0), nulling test demand to prevent target leakage."""
    labelled_df = train.withColumn("demand", nan_to_null(col("demand"))).selectExpr(
        "1 AS is_train", "*"
    )
    unlabelled_df = test.withColumn("demand", double(None)).selectExpr(
        "0 AS is_train", "*"
    )
    return labelled_df.unionByName(unlabelled_df)


def filter_train_rows(tagged_df: DataFrame) -> DataFrame:
    """Return the train rows, keeping the ``is_train`` column."""
    return tagged_df.where("is_train = 1")


def filter_test_rows(tagged_df: DataFrame) -> DataFrame:
    """Return the test rows, keeping the ``is_train`` column."""
    return tagged_df.where("is_train = 0")


def split_train_test(
    tagged_df: DataFrame, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> TrainTestSplit:
    """Split on ``is_train``. A fitted ``transform`` is applied after the split, so neither side scans the other."""
    return TrainTestSplit(
        transform(filter_train_rows(tagged_df)).drop("is_train"),
        transform(filter_test_rows(tagged_df)).drop("is_train", "demand"),
    )


def unpivot_levels(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into (``column_name``, ``level``) rows so that a single aggregation covers them all.

    Levels are cast to strings. The ``keep`` columns are repeated on each row.
    """
    strings_df = df.selectExpr(
        *keep, *(f"CAST({column} AS STRING) AS {column}" for column in columns)
    )
    return strings_df.unpivot(list(keep), None, "column_name", "level")


def unpivot_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like :func:`unpivot_levels`, but into (``column_name``, ``value``) rows with values cast to double."""
    numeric_df = df.selectExpr(
        *keep, *(f"CAST({column} AS DOUBLE) AS {column}" for column in columns)
    )
    return numeric_df.unpivot(list(keep), None, "column_name", "value")


def pack_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack string columns into one to reduce shuffle size, since offsets and padding dominate for short strings.

    Rows whose values would not round-trip exactly fall back to an array.
    """
    if not columns:
        return df
    columns_sql = ", ".join(columns)
    packed_sql = f"concat_ws({_SEPARATOR}, {', '.join(f'coalesce({column}, {_NO_TEXT})' for column in columns)})"
    has_reserved_char = " OR ".join(
        f"contains(concat_ws('', {columns_sql}), {char})"
        for char in (_SEPARATOR, _NO_TEXT)
    )
    fallback_sql = f"IF({has_reserved_char} OR NOT is_valid_utf8(_texts), array({columns_sql}), NULL)"
    return (
        df.withColumn("_texts", expr(packed_sql))
        .withColumn("_odd_texts", expr(fallback_sql))
        .drop(*columns)
    )


def unpack_string_columns(
    df: DataFrame, columns: Sequence[str], keep_packed: bool = False
) -> DataFrame:
    """Invert :func:`pack_string_columns`, appending the restored columns. ``keep_packed`` retains the packed ones."""
    if not columns:
        return df
    string_cols = {
        column: expr(
            f"IF(_odd_texts IS NULL, nullif(_split[{index}], {_NO_TEXT}), _odd_texts[{index}])"
        )
        for index, column in enumerate(columns)
    }
    unpacked_df = (
        df.withColumn("_split", expr(f"split(_texts, {_SEPARATOR})"))
        .withColumns(string_cols)
        .drop("_split")
    )
    return unpacked_df if keep_packed else unpacked_df.drop("_texts", "_odd_texts")


def explode_day_scopes(df: DataFrame) -> DataFrame:
    """Emit each row with ``scope`` set to ``'all'``, and again with ``scope`` set to its ``day_no`` if not null."""
    scopes = expr("explode(array('all', CAST(day_no AS STRING)))")
    return df.withColumn("scope", scopes).where("scope IS NOT NULL")
