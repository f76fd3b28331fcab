"""Brute-force DuckDB SQL reference queries for the exact corpus jobs."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parsed AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.row_no ORDER BY length(r.host || r.path) DESC) = 1
"""

# Compute each node's connected component and link count from `nodes(id)` and symmetric `links(a, b)`.
_LABELS = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other
), labelled AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
    FROM reached GROUP BY id
)"""

EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id FROM embeddings
), usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT l.vec_id AS a, r.vec_id AS b FROM usable l JOIN usable r ON l.vec_id != r.vec_id
    WHERE CASE WHEN len(l.v) = len(r.v) THEN list_cosine_similarity(l.v, r.v) >= 0.95 END
), {_LABELS}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM labelled
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM nodes
), shingles AS MATERIALIZED (
    SELECT DISTINCT id, string_agg(word, ' ') OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT id, count(*) AS size FROM shingles GROUP BY id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT l.id AS a, r.id AS b, count(*) AS shared
          FROM shingles l JOIN shingles r ON l.shingle = r.shingle AND l.id != r.id GROUP BY ALL)
    JOIN sizes l ON l.id = a JOIN sizes r ON r.id = b
    WHERE 100 * shared >= 75 * (l.size + r.size - shared)
), {_LABELS}
SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, component_id, n_links FROM labelled LEFT JOIN sizes USING (id)
"""
