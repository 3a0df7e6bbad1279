WITH digits AS (
    SELECT *, reverse(split_part(abs(amount)::VARCHAR, '.', 1)) AS backwards,
           split_part(amount::VARCHAR, '.', 2) AS fraction
    FROM cash_txns
)
SELECT txn_id,
       CASE WHEN amount < 0 THEN '-' ELSE '' END
       || reverse(backwards[:3] || regexp_replace(backwards[4:], '(\d\d?)', ',\1', 'g'))
       || rtrim('.' || rtrim(fraction, '0'), '.') AS amount_text
FROM digits
