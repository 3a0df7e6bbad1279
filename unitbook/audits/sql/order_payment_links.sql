WITH RECURSIVE dealt AS MATERIALIZED (
    SELECT order_id, account_id, business_date, amount,
           row_number() OVER (PARTITION BY account_id, amount ORDER BY business_date, order_id)
               AS turn
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND (lower(rtrim(kind, ' ')) = 'surr'
           OR (lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h'))
), turns AS (
    SELECT DISTINCT account_id, amount, 0::BIGINT AS turn, NULL::BIGINT AS order_id,
           NULL::BIGINT AS txn_id, NULL::DATE AS paid_on, []::BIGINT[] AS taken
    FROM dealt
    UNION ALL
    SELECT account_id, amount, turn, order_id, got.txn_id, got.business_date,
           list_append(taken, got.txn_id)
    FROM (
        SELECT o.account_id, o.amount, o.turn, o.order_id, any_value(t.taken) AS taken,
               min({business_date: c.business_date, txn_id: c.txn_id}) FILTER (
                   c.business_date - o.business_date BETWEEN 0 AND 7
                   AND NOT list_contains(t.taken, c.txn_id)) AS got
        FROM turns t
        JOIN dealt o ON o.account_id = t.account_id AND o.amount = t.amount AND o.turn = t.turn + 1
        JOIN cash_txns c ON c.account_id = o.account_id AND c.amount = o.amount
        GROUP BY ALL
    )
)
SELECT order_id, o.account_id, o.business_date, o.amount, t.txn_id,
       (t.paid_on - o.business_date)::INT AS days_to_clear
FROM dealt o LEFT JOIN turns t USING (order_id)
