"""DuckDB reference queries for the results and saved tables of the preparation jobs."""

from cellcast.plans.cleaning_sql import CLEAN_OBSERVATIONS_SQL, NULL_AUDIT_SQL
from cellcast.plans.features_sql import (
    FEATURE_RELEVANCE_SQL,
    LABEL_VOCABULARY_SQL,
    TRAINING_MATRIX_SQL,
)
from cellcast.schema import CATEGORICAL_FEATURES, FOLD_FEATURES, FREQUENCY_FEATURES

DECODED_CATEGORIES_SQL = f"""
    SELECT is_train, row_index, demand, {", ".join(CATEGORICAL_FEATURES)} FROM ({CLEAN_OBSERVATIONS_SQL})"""

_CLEAN_TRAIN_SQL = (
    f"SELECT * EXCLUDE (is_train) FROM ({CLEAN_OBSERVATIONS_SQL}) WHERE is_train = 1"
)
_TRAIN_MATRIX_SQL = (
    f"SELECT * EXCLUDE (is_train) FROM ({TRAINING_MATRIX_SQL}) WHERE is_train = 1"
)
_ENGINEERED_COLUMN_LIST = ", ".join(
    ["row_index", *FREQUENCY_FEATURES, *FOLD_FEATURES, "demand_log1p"]
)
_PREVIEW_CLAUSE = "ORDER BY row_index LIMIT 5"

OUTPUT_TABLE_QUERIES = {
    "train_clean": _CLEAN_TRAIN_SQL,
    "test_clean": f"SELECT * EXCLUDE (is_train, demand) FROM ({CLEAN_OBSERVATIONS_SQL}) WHERE is_train = 0",
    "null_audit": NULL_AUDIT_SQL,
    "label_vocabulary": LABEL_VOCABULARY_SQL,
    "feature_relevance": FEATURE_RELEVANCE_SQL,
    "clean_preview": f"{_CLEAN_TRAIN_SQL} {_PREVIEW_CLAUSE}",
    "engineered_preview": f"""
        FROM ({_CLEAN_TRAIN_SQL}) JOIN (SELECT DISTINCT ON (row_index) {_ENGINEERED_COLUMN_LIST} FROM ({_TRAIN_MATRIX_SQL}))
        USING (row_index) {_PREVIEW_CLAUSE}""",
    "matrix_preview": f"SELECT * EXCLUDE (demand, demand_log1p) FROM ({_TRAIN_MATRIX_SQL}) {_PREVIEW_CLAUSE}",
}

OUTPUT_SHAPES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS output_name, row_count, len(filled)::INT AS column_count,
               (row_count * len(filled) - list_sum(filled))::BIGINT AS null_count
        FROM (SELECT row_count, list_value(*COLUMNS(* EXCLUDE (row_count))) AS filled
              FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({query})))"""
    for name, query in OUTPUT_TABLE_QUERIES.items()
)
