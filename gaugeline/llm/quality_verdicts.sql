WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed_words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
), repeated_windows AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM repeated_windows) GROUP BY doc_id
), counted AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR n_symbols > 0.1::DOUBLE * n_words OR n_dup_lines > 0.3::DOUBLE * len(lines) AS failed
    FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT source, count(*)::DOUBLE AS n, count_if(failed)::DOUBLE AS f
    FROM counted WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT sum(f) / sum(n) AS mean,
           sum(f * f / n) - sum(n) * mean * mean - (count(*) - 1) * mean * (1 - mean) AS excess,
           mean * (1 - mean) * (sum(n) - sum(n * n) / sum(n) - (count(*) - 1)) AS greatest_excess,
           if(excess > 1e-9 * sum(n), least(greatest(greatest_excess / excess - 1, 2), 1000), 1000) AS weight
    FROM hosts
), verdicts AS (
    SELECT source, (f + mean * weight) / (n + weight) AS rate,
           rate - 2 * sqrt(rate * (1 - rate) / (n + weight + 1)) > 0.5 AS rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND rejected IS NOT TRUE AS kept, rate AS host_failure_rate, rejected IS TRUE AS host_rejected
FROM counted LEFT JOIN verdicts USING (source)
