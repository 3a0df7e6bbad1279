WITH entries AS (
    SELECT o.account_id, s.stock_id, s.business_date AS stock_date, s.remaining_units
    FROM unit_stock s JOIN unit_orders o USING (order_id)
    WHERE o.account_id IS NOT NULL
), compared AS (
    SELECT *, max(stock_date) OVER (PARTITION BY account_id ORDER BY stock_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM entries
)
SELECT stock_id, account_id, stock_date AS business_date, latest AS latest_prior_date,
       (latest - stock_date)::INT AS days_back,
       last_day(latest) <> last_day(stock_date) AS crosses_month
FROM compared WHERE stock_date < latest
