"""DuckDB reference queries for validating the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalised
"""

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query.vec_id AS query_id,
       row_number() OVER (
           PARTITION BY query.vec_id
           ORDER BY list_dot_product(query.vector, other.vector) DESC, other.vec_id
       )::INT AS rank,
       other.vec_id,
       list_dot_product(query.vector, other.vector)::BIGINT AS score
FROM usable query JOIN usable other ON query.vec_id <> other.vec_id
WHERE query.vec_id % 100 = 0
QUALIFY rank <= 10
"""
