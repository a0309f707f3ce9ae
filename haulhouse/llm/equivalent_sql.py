"""Brute-force DuckDB SQL reference queries that produce the same results as the text jobs."""

NEAREST_EMBEDDINGS_SQL = """
WITH codes AS (
    SELECT vec_id, list_transform(embedding, lambda x: coalesce(x > 0 AND NOT isnan(x), false)) AS bits
    FROM embeddings WHERE len(embedding) > 0
),
distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbor_id,
           len(list_filter(list_zip(q.bits, c.bits), lambda p: coalesce(p[1], false) != coalesce(p[2], false)))::INT
               AS distance
    FROM codes q, codes c WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INT AS rank,
       neighbor_id, distance
FROM distances QUALIFY rank <= 10
"""

_UPPER_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_LOWER_TEXT = f"translate(coalesce(text, ''), {_UPPER_TO_LOWER})"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parsed AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_UPPER_TO_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_PATTERN}) AS w FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_PATTERN}) AS w FROM benchmark),
item_windows AS (
    SELECT item_id::VARCHAR AS item, least(len(w), 13) AS size,
           unnest(list_transform(range(greatest(len(w) - 12, 1)),
                                 lambda i: array_to_string(w[i + 1:i + 13], ' '))) AS run
    FROM items WHERE len(w) > 0
),
doc_words AS (SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place FROM docs),
following AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS w
    FROM doc_words
),
doc_windows AS (
    SELECT doc_id, place, size, array_to_string(w[:size], ' ') AS run
    FROM following, (SELECT DISTINCT size FROM item_windows)
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS hit FROM doc_windows JOIN item_windows USING (run, size)
),
totals AS (
    SELECT doc_id, count(DISTINCT hit) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS ids
    FROM hits GROUP BY 1
)
SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""

REPEATED_WORDS_SQL = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_WHITESPACE_PATTERN}) AS w FROM documents),
words AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS place FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
                  AS run
    FROM words
),
judged AS (SELECT *, place + 50 <= n AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_repeat FROM windows),
covered AS (
    SELECT doc_id, place, word,
           bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (doc_id) GROUP BY 1
"""
