"""DuckDB SQL reference implementations of five corpus queries, not optimised for scale."""

URL_VERDICTS = r"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites (site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), patterns AS (
    SELECT unnest(['^ads^*track', '^bets^', '^casino^', '^cheap^*pills^', '^adult-*', '^porn^',
                   '^xxx^', '^spam^']) AS pattern
), by_site AS (
    SELECT page_id, site || prefix AS rule, verdict
    FROM parts JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), by_pattern AS (
    SELECT page_id, pattern
    FROM parts JOIN patterns ON regexp_matches(
        host || path, replace(replace(pattern, '^', '([^a-z0-9]|^|$)'), '*', '.*'), 'is')
    WHERE page_id NOT IN (SELECT page_id FROM by_site)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(pattern) DESC, pattern DESC) = 1
)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM parts LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT *, len(passage) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows
), covered AS (
    SELECT doc_id, place, word, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = r"""
WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, words[place:place + 9] AS passage
    FROM split, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS places (place)
    WHERE item_id IS NOT NULL AND len(words) > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split WHERE doc_id IS NOT NULL
), doc_windows AS (
    SELECT doc_id, place, ahead[1:width] AS passage
    FROM (SELECT *, list(word) OVER (
              PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
          FROM placed),
         (SELECT DISTINCT len(passage) AS width FROM item_windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS hit
    FROM doc_windows JOIN item_windows USING (passage)
), totals AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
"""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END
), reached (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

BOILERPLATE_FREE_TEXTS = r"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines,
           count(*) OVER (PARTITION BY source) AS host_pages
    FROM documents
), placed AS (
    SELECT doc_id, source, host_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM split
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, trim(line, e' \t\r')) AS n_pages
    FROM placed
), judged AS (
    SELECT doc_id, line, place,
           trim(line, e' \t\r') <> '' AND n_pages / host_pages > 0.02
           AND (n_pages >= 5 OR (n_pages >= 2 AND n_pages / host_pages > 0.5)) AS removed
    FROM counted
)
SELECT doc_id, source,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '')
       END AS text,
       count(line) AS n_lines, count(*) FILTER (removed) AS n_removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source
"""
