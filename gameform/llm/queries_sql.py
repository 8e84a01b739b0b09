"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

EXACT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
        list_inner_product(asked.components, other.components)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON len(asked.components) = len(other.components)
    WHERE asked.vec_id % 50 = 0 AND asked.vec_id != other.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5"""


def _assignment_cte(step: int) -> str:
    """Build the `nearest_<step>` CTE, assigning subvectors to their nearest `books_<step>` entry."""
    return f"""nearest_{step} AS MATERIALIZED (
    SELECT vec_id, label, part, entry, point,
        list_sum(list_transform(point, lambda x, i: (x - centre[i]) * (x - centre[i]))) AS distance
    FROM parts JOIN books_{step} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1)"""


def _centroid_update_cte(step: int) -> str:
    """Build the CTEs for `books_<step + 1>`, setting used centroids to their floored cluster mean."""
    return f"""{_assignment_cte(step)}, books_{step + 1} AS MATERIALIZED (
    SELECT part, entry, coalesce(moved, centre) AS centre
    FROM books_{step} LEFT JOIN (
        SELECT part, entry, list(mean ORDER BY i) AS moved
        FROM (SELECT part, entry, i, floor(sum(x) / count(*))::BIGINT AS mean
              FROM (SELECT part, entry, generate_subscripts(point, 1) AS i, unnest(point) AS x
                    FROM nearest_{step})
              GROUP BY ALL)
        GROUP BY ALL) USING (part, entry))"""


VECTOR_CODES = f"""
WITH vectors AS (
    SELECT vec_id, label, len(embedding) // 8 AS width,
        list_transform(embedding, lambda x: floor(4096 * x::DOUBLE)::BIGINT) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), parts AS MATERIALIZED (
    SELECT vec_id, label, part, components[part * width + 1 : (part + 1) * width] AS point
    FROM vectors, range(8) AS positions(part)
), books_0 AS (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, point AS centre
    FROM parts QUALIFY entry < 16
), {", ".join(map(_centroid_update_cte, range(6)))}, {_assignment_cte(6)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry))
     FROM books_6) AS codebooks_sha256
FROM nearest_6 GROUP BY vec_id, label"""

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM (SELECT doc_id, len(words) AS length, generate_subscripts(words, 1) AS place,
                 unnest(words) AS word FROM split)
    QUALIFY place <= greatest(length - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, relative) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = relative
)
SELECT doc_id, n_shingles, min(relative) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM = f"unnest(regexp_extract_all({_LOWERCASE_TEXT}, '{_TERM_PATTERN}'))"

BENCHMARK_MATCHES = f"""
WITH counts AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERM} AS term FROM documents) GROUP BY ALL
), norms AS MATERIALIZED (
    SELECT doc_id, 10 + 90 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS norm
    FROM counts GROUP BY doc_id
), weights AS (
    SELECT term, (SELECT 2 * count(*) + 2 FROM norms) / (2 * count(*) + 1) AS rarity
    FROM counts GROUP BY term
), scored AS (
    SELECT item_id, doc_id,
        sum(floor(1000 * ln(rarity))::BIGINT
            * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERM} AS term FROM benchmark)
    JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL HAVING score > 0
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scored QUALIFY rank <= 10"""
