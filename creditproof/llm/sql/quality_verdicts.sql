WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS phrase
    FROM placed
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    GROUP BY doc_id
), surplus_lines AS (
    SELECT doc_id, sum(times - 1) AS n, sum((times - 1) * strlen(line)) AS n_bytes
    FROM (
        SELECT doc_id, line, count(*) AS times
        FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
        GROUP BY ALL
    )
    GROUP BY doc_id
), top_words AS (
    SELECT doc_id, max(times) AS n
    FROM (SELECT doc_id, word, count(*) AS times FROM placed GROUP BY ALL)
    GROUP BY doc_id
), echoes AS (
    SELECT doc_id, count(*) AS n
    FROM (FROM placed QUALIFY word = lag(word) OVER (PARTITION BY doc_id ORDER BY place))
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(surplus_lines.n, 0)::BIGINT AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND coalesce(surplus_lines.n_bytes, 0) <= 0.3::DOUBLE * strlen(body)
        AND coalesce(top_words.n, 0) <= 0.4::DOUBLE * n_words
        AND 100 * coalesce(echoes.n, 0) <= 30 * n_words
        AND n_symbols <= 0.1::DOUBLE * n_words
        AND len(regexp_extract_all(body, '[A-Z]')) <= 0.4::DOUBLE * word_chars
        AND len(regexp_extract_all(body, '[0-9]')) <= 0.5::DOUBLE * word_chars
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM texts
LEFT JOIN repeats USING (doc_id)
LEFT JOIN surplus_lines USING (doc_id)
LEFT JOIN top_words USING (doc_id)
LEFT JOIN echoes USING (doc_id)
