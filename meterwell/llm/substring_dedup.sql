-- Each word goes that lies in a run of 50 words which a document with a smaller id also has.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT text_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM texts
),
runs AS (
    SELECT *, CASE WHEN place + 49 <= n_words THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words
    WINDOW ahead AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT text_no, place, word, coalesce(run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run), false) AS repeats
    FROM runs
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY text_no ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT
    any_value(doc_id) AS doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (text_no)
GROUP BY text_no
