WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
), item_starts AS (
    SELECT item_id, words, least(len(words), 10) AS size,
           unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS first
    FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT DISTINCT item_id, size, words[first:first + size - 1] AS passage FROM item_starts
), document_starts AS (
    SELECT doc_id, words, size, unnest(range(1, len(words) - size + 2)) AS first
    FROM split, (SELECT DISTINCT size FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT d.doc_id, w.item_id, unnest(range(d.first, d.first + d.size)) AS place
    FROM document_starts d JOIN windows w ON d.words[d.first:d.first + d.size - 1] = w.passage
), summaries AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN summaries USING (doc_id)
WHERE doc_id IS NOT NULL
