WITH tokenized AS (
    SELECT id, list_filter(regexp_extract_all(tags, '[\p{L}\p{N}_]{2,}'), lambda t: t NOT IN ('и', 'или')) AS tokens
    FROM @clean_catalog
), starts AS (
    SELECT id, tokens, unnest(range(1, len(tokens) + 1)) AS i FROM tokenized
)
SELECT id, array_to_string(tokens[i:i + n - 1], ' ') AS term, n::INT AS n_words, count(*) AS occurrences
FROM starts, range(1, 4) lengths(n)
WHERE i + n - 1 <= len(tokens)
GROUP BY ALL
