WITH split AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
), ahead AS (
    SELECT * EXCLUDE (word, serial),
           list(word) OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT *, row_number() OVER () AS serial FROM split))
), windows AS (
    SELECT DISTINCT item_id, run FROM ahead WHERE is_item AND (len(run) = 13 OR place = 1)
), passages AS (
    SELECT doc_id, place, run[:width] AS run FROM ahead, (SELECT DISTINCT len(run) AS width FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered, count(DISTINCT item) AS n_found,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(run))) AS covered
          FROM passages JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_covered, 0) AS n_hit, coalesce(n_found, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE NOT is_item
