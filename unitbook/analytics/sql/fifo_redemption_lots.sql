WITH booked AS (
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount
    FROM unit_orders
    WHERE lower(rtrim(status, ' ')) = 'approved'
      AND (lower(rtrim(kind, ' ')) IN ('div', 'surr')
           OR (lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h'))
), stretches AS (
    SELECT *, sum(units) OVER (PARTITION BY account_id, kind = 'surr'
                               ORDER BY business_date, order_id) AS upto
    FROM booked WHERE account_id IS NOT NULL AND business_date IS NOT NULL AND units > 0
), pairs AS (
    SELECT r, l, least(r.upto, l.upto) - greatest(r.upto - r.units, l.upto - l.units) AS shared
    FROM stretches r JOIN stretches l
      ON l.account_id = r.account_id AND l.upto > r.upto - r.units AND r.upto > l.upto - l.units
    WHERE r.kind = 'surr' AND l.kind <> 'surr'
)
SELECT r.order_id AS redemption_id, l.order_id AS lot_id, r.account_id AS account_id,
       shared::DECIMAL(18,4) AS units, (r.business_date - l.business_date)::INT AS days_held,
       l.amount::DOUBLE * shared::DOUBLE / l.units::DOUBLE AS cost,
       r.amount::DOUBLE * shared::DOUBLE / r.units::DOUBLE AS proceeds
FROM pairs
