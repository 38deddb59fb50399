"""DuckDB reference queries for testing the corpus jobs, covering the output SQL can express."""

PAGE_ARCHIVE = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
),
referred AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
              THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"

SITE_RULE_MATCHES = f"""
WITH rules(host, path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'),
           ('com', '/de/')
),
urls AS (
    SELECT page_id, {_ASCII_LOWER.format("parts.host")} AS host, parts.path AS path
    FROM (
        SELECT page_id,
               regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts
        FROM pages
    )
)
SELECT page_id, u.host, u.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
GROUP BY ALL
"""

TEXT_COUNTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format("coalesce(text, '')")} AS words
    FROM documents
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
),
windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS members
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(members) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, members) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM repeated) GROUP BY doc_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed FROM counts
"""

# Requires a `training` table with the training document IDs, since DuckDB has no CRC-32.
WORD_FREQUENCY_SCORES = f"""
WITH tokens AS (
    SELECT doc_id,
           unnest({_WORDS.format(_ASCII_LOWER.format("coalesce(text, '')"))} || ['']) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens SEMI JOIN training USING (doc_id) GROUP BY ALL),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, n
"""
