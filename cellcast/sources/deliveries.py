"""Parsing of untrusted CSV deliveries, where each file has its own header and any line may be malformed.

Spark's CSV reader applies one header to all files, silently repairs stray quotes and does not provide line numbers.
This module splits files into numbered lines and validates them with SQL functions to reject bad lines individually.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
    xxhash64,
)

from cellcast.operators.lookups import Lookup, join_lookups
from cellcast.runtime import materialize, get_shuffle_partitions
from cellcast.schema import CSV_HEADERS, TRAIN_SCHEMA
from cellcast.sources.csv_files import typed_fields

# A field is either quoted, with inner quotes escaped by doubling, or contains no quotes or commas.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_WELL_FORMED_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_LINE_END_PATTERN = r"\r?\n"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Lines from files above this size are repartitioned across tasks. Smaller files are parsed without a shuffle.
LARGE_FILE_BYTES = 8 * 2**20


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read data lines from a directory of files of any size, in the same format as :func:`split_files_into_lines`.

    File IDs are path hashes. Lines are numbered within each file split, then offset by the earlier splits' line counts.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            xxhash64("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("part"),
            monotonically_increasing_id().alias("counter"),
            regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    split_stats = lines.groupBy("file_id", "part").agg(
        expr("count(*) AS size"), expr("min(counter) AS counter")
    )
    file_window = "OVER (PARTITION BY file_id ORDER BY part)"
    split_offsets = split_stats.join(
        lines.select("counter", "line"), "counter"
    ).selectExpr(
        "file_id",
        "part",
        f"sum(size) {file_window} - size - counter AS shift",
        f"first(line) {file_window} AS header",
    )
    lines_with_offsets = join_lookups(
        lines, Lookup.store(_with_header_layout(split_offsets), ["file_id", "part"])
    )
    return _filter_data_lines(
        lines_with_offsets.selectExpr(
            "* EXCEPT (part, counter, shift)", "counter + shift + 1 AS line_no"
        )
    )


def split_files_into_lines(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Split ``csv_text`` into non-empty data lines, each with its line number and its file's header layout."""
    is_large = f"octet_length(csv_text) > {large_file_bytes}"
    num_partitions = get_shuffle_partitions(files.sparkSession)
    large_file_lines = _explode_data_lines(files.where(is_large)).repartition(
        num_partitions, "file_id", "line_no"
    )
    return _explode_data_lines(files.where(f"NOT ({is_large})")).unionByName(
        large_file_lines
    )


def parse_deliveries(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Split a DataFrame of files into lines and parse them with :func:`parse_lines`."""
    return parse_lines(split_files_into_lines(files, large_file_bytes))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``file_id``, ``line_no``, ``is_train``, the reading columns, ``problem`` and ``line``.

    A file holds training data if its header contains ``demand``. Missing trailing fields are allowed and become null.
    For rejected lines, ``problem`` is ``bad_header``, ``bad_quotes`` or ``surplus_fields`` and ``line`` holds the raw
    text. Both are null for valid lines.
    """
    problem_expr = """CASE WHEN width IS NULL THEN 'bad_header'
                      WHEN fields IS NULL THEN 'bad_quotes'
                      WHEN size(fields) > width THEN 'surplus_fields' END"""
    validated_df = lines.withColumn("fields", _parse_fields(col("line"))).withColumn(
        "problem", expr(problem_expr)
    )
    raw_fields_df = validated_df.selectExpr(
        "file_id",
        "line_no",
        "int(demand_at >= 0) AS is_train",
        *(f"get(fields, {column}_at) AS {column}" for column in CSV_HEADERS),
        "problem",
        "IF(problem IS NULL, NULL, line) AS line",
    )
    return typed_fields(raw_fields_df, TRAIN_SCHEMA)


def get_accepted_readings(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid readings from :func:`parse_deliveries` with their ``is_train`` flag, file ID and line number."""
    return parsed_lines.where("problem IS NULL").drop("problem", "line")


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines from :func:`parse_deliveries` with their file ID, line number, reason and raw text."""
    return parsed_lines.where("problem IS NOT NULL").select(
        "file_id", "line_no", "problem", "line"
    )


def _with_header_layout(df: DataFrame) -> DataFrame:
    """Replace ``header`` with its ``width`` and each column's index (-1 if absent). Malformed headers yield nulls."""
    header_fields = _parse_fields(
        regexp_replace("header", rf"\A{_BYTE_ORDER_MARK}", "")
    )
    positions = [
        f"int(array_position(header, '{name}')) - 1 AS {column}_at"
        for column, name in CSV_HEADERS.items()
    ]
    return df.withColumn("header", header_fields).selectExpr(
        "* EXCEPT (header)", "array_size(header) AS width", *positions
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.where("line_no > 1 AND line != ''")


def _explode_data_lines(files: DataFrame) -> DataFrame:
    files_with_layout = _with_header_layout(
        files.select(
            "file_id",
            "csv_text",
            split("csv_text", _LINE_END_PATTERN, 2)[0].alias("header"),
        )
    )
    lines = files_with_layout.select(
        "*", posexplode(split("csv_text", _LINE_END_PATTERN)).alias("line_no", "line")
    ).drop("csv_text")
    return _filter_data_lines(lines.withColumn("line_no", expr("line_no + 1")))


def _parse_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has unclosed or stray quotes."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE_PATTERN), transform(quoted_fields, unquote)
    )
