"""Brute-force DuckDB SQL reference implementations of the two similarity joins."""

# Requires the `members` and `links` CTEs. `links` must contain every edge in both directions.
_CONNECTED_COMPONENTS_SQL = """
    reachable(id, other) AS (
        SELECT id, id FROM members UNION SELECT reachable.id, b FROM reachable JOIN links ON other = a),
    classes AS (
        SELECT id, min(other) AS class_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
        FROM reachable GROUP BY id)"""

TEXT_CLASSES_SQL = rf"""
    WITH RECURSIVE members AS (
        SELECT doc_id AS id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^ \t-\r]+') AS words
        FROM documents),
    shingles AS (
        SELECT *, count(*) OVER (PARTITION BY id) AS size
        FROM (SELECT DISTINCT id, unnest([words[i + 1 : i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
              FROM members)),
    links AS (
        SELECT x.id AS a, y.id AS b FROM shingles x JOIN shingles y USING (shingle) WHERE x.id != y.id
        GROUP BY a, b, x.size, y.size HAVING count(*) / (x.size + y.size - count(*)) >= 0.8),
    {_CONNECTED_COMPONENTS_SQL}
    SELECT id AS doc_id, class_id, n_links FROM classes"""

VECTOR_CLASSES_SQL = f"""
    WITH RECURSIVE members AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
    usable AS MATERIALIZED (
        FROM members
        WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND [x FOR x IN vector IF x != 0] != []),
    links AS (
        SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON x.id != y.id
        WHERE list_cosine_similarity(x.vector, y.vector) >= 0.95),
    {_CONNECTED_COMPONENTS_SQL}
    SELECT id AS vec_id, n_links, class_id AS component_id, id = class_id AS kept FROM classes"""
