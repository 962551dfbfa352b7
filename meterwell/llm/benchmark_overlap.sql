WITH texts AS (
    SELECT NULL AS row_no, NULL AS doc_id, item_id::VARCHAR AS item_id, text FROM benchmark
    UNION ALL
    SELECT row_number() OVER (), doc_id, NULL, text FROM documents
), worded AS MATERIALIZED (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 10) AS width FROM worded WHERE row_no IS NULL AND len(words) > 0
), item_windows AS (
    SELECT item_id,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items
), document_words AS (
    SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded WHERE row_no IS NOT NULL
), ahead AS (
    SELECT row_no, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM document_words
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS hit
    FROM ahead JOIN (SELECT DISTINCT width FROM items) ON width <= len(next_words)
    JOIN item_windows ON run = array_to_string(next_words[:width], ' ')
), findings AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, findings.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN findings USING (row_no)
WHERE row_no IS NOT NULL
