"""Simple DuckDB reference implementations of the `queries` expressible in SQL. The tests compare their results."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_IS_FINITE = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

NEAREST_VECTORS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE {_IS_FINITE}
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

BACKOFF_SCORES = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL.format(_LOWER_TEXT)} AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS c, unnest(range(len(words))) AS place FROM texts
), trigrams AS (
    SELECT *, lag(c) OVER in_text AS b, lag(c, 2) OVER in_text AS a
    FROM words WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), counts AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
        count(*) OVER (PARTITION BY c) - count(*) OVER (PARTITION BY c, doc_id) AS n1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc_id) AS n2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc_id) AS n3
    FROM trigrams
), scores AS (
    SELECT doc_id, n3,
        CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER in_text
             WHEN n2 > 0 THEN pow(0.4, least(place, 2) - 1) * n2 / lag(n1) OVER in_text
             ELSE pow(0.4, least(place, 2)) * greatest(n1, 0.4) / greatest(n0, 1) END AS score
    FROM counts WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (n3 > 0) AS n_top_order,
    coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""
