WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * list_unique(words) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order,
           unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
), applied AS (
    SELECT part, filter_order, step, failed, quality, toxic,
           contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS is_gone
    FROM judged LEFT JOIN labels USING (doc_id), steps
), counted AS (
    SELECT part, filter_order, step,
           count(*) FILTER (NOT is_gone AND NOT fails) AS kept,
           count(*) FILTER (NOT is_gone AND fails) AS removed,
           count(*) FILTER (is_gone AND fails) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (NOT is_gone AND fails AND quality = 1) AS good_lost,
           count(*) FILTER (NOT is_gone AND fails AND toxic = 1) AS toxic_lost
    FROM applied
    GROUP BY part, filter_order, step
)
SELECT *, CAST(sum(removed) OVER (PARTITION BY part, filter_order[step]) AS BIGINT) AS shapley
FROM counted
