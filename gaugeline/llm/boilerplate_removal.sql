WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines
), spread AS (
    SELECT content, content <> '' AND count(DISTINCT [source]) >= 10 AS removed FROM trimmed GROUP BY content
)
SELECT doc_id, count(*) FILTER (removed) AS n_removed_lines,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text
FROM trimmed JOIN spread USING (content) GROUP BY doc_id
